"""Catalog growth metrics, derived from the creation timestamps in a dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    floor,
    isnull,
    lit,
    struct,
    trunc,
    unix_seconds,
    when,
)

from larder.operators.normalize import clean_rows
from larder.operators.reshape import union_all
from larder.sources.dump import DumpSource, open_dump
from larder.sources.scratch import stage

_COUNT_COLUMNS = ("new_products", "contributors", "new_contributors")


def catalog_growth(spark: SparkSession, source: DumpSource) -> DataFrame:
    """Report new products, contributors, first-time contributors and the top contributor for each UTC month.

    Products are deduplicated by barcode, keeping the earliest row. Months with no new products are included.
    """
    rows = clean_rows(open_dump(spark, source), ["code", "creator", "created_datetime"])
    rows = rows.filter("code <> '' AND created_datetime IS NOT NULL")
    rows = rows.withColumn("creator", expr("nullif(creator, '')"))
    earliest_record = F.min(
        struct(
            unix_seconds("created_datetime").alias("seconds"),
            isnull("creator"),
            "creator",
        )
    )
    products = rows.groupBy("code").agg(earliest_record.alias("first"))
    month = trunc(
        date_from_unix_date(floor(col("first.seconds") / 86_400)), "month"
    ).alias("month")
    creator_counts = stage(
        products.select(month, "first.creator").groupBy("month", "creator").count(),
        "added",
    )

    creator_sort_key = when(
        col("creator").isNotNull(), struct((-col("count")).alias("negated"), "creator")
    )
    activity = creator_counts.groupBy("month").agg(
        F.sum("count").alias("new_products"),
        count("creator").alias("contributors"),
        F.min(creator_sort_key).alias("top"),
    )
    new_contributors = (
        creator_counts.dropna()
        .groupBy("creator")
        .agg(F.min("month").alias("month"), lit(1).alias("new_contributors"))
    )
    date_spine = creator_counts.select(
        explode(expr("sequence(min(month), max(month), INTERVAL 1 MONTH)")).alias(
            "month"
        )
    )
    sum_exprs = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    monthly_stats = (
        union_all([activity, new_contributors, date_spine])
        .groupBy("month")
        .agg(*sum_exprs, F.min("top").alias("top"))
    )
    # This unpartitioned window is safe: years have four digits, so there are at most 120,000 monthly rows.
    return monthly_stats.withColumn(
        "total_products", F.sum("new_products").over(Window.orderBy("month"))
    ).selectExpr(
        "left(STRING(month), 7) AS month",
        "new_products",
        "total_products",
        "contributors",
        "new_contributors",
        "top.creator AS top_creator",
        "coalesce(-top.negated, 0) AS top_creator_products",
    )
