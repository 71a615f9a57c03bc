"""Allergen statistics by category, computed directly from a dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, explode_outer, expr

from larder.functions import cells
from larder.operators.normalize import select_raw_columns
from larder.sources.dump import DumpSource, open_dump
from larder.sources.scratch import stage

_LIST_COLUMNS = ("categories_tags", "allergens", "traces_tags")


def allergen_exposure(spark: SparkSession, source: DumpSource) -> DataFrame:
    """Count products per category that contain each allergen, contain only traces, or declare no allergens or traces.

    `share` is the fraction of the category's products that contain the allergen or traces of it.
    """
    array_exprs = (
        f"coalesce({cells.tidy_tags(name)}, array()) AS {name}"
        for name in _LIST_COLUMNS
    )
    products = select_raw_columns(open_dump(spark, source), _LIST_COLUMNS).selectExpr(
        *array_exprs
    )
    # Add a null sentinel allergen to every product, so one scan yields both per-allergen counts and category totals.
    product_allergens = products.selectExpr(
        "*",
        "explode(array_union(concat(array(NULL), allergens), traces_tags)) AS allergen",
    ).selectExpr(
        "categories_tags",
        "allergen",
        "array_contains(allergens, allergen) AS is_contained",
        "size(allergens) + size(traces_tags) = 0 AS is_undeclared",
    )
    counts = product_allergens.withColumn(
        "category", explode_outer("categories_tags")
    ).groupBy("category", "allergen")
    count_exprs = (
        count("*").alias("exposed"),
        count_if("is_contained").alias("containing"),
        count_if("is_undeclared"),
    )
    counts = stage(
        counts.agg(*count_exprs).toDF(
            "category", "allergen", "exposed", "containing", "silent"
        ),
        "exposure",
    )
    totals = counts.filter("allergen IS NULL").selectExpr(
        "category", "exposed AS products", "silent AS undeclared"
    )
    return (
        counts.filter("allergen IS NOT NULL")
        .join(totals, "category")
        .withColumns(
            {
                "traces_only": expr("exposed - containing"),
                "share": expr("exposed / products"),
            }
        )
        .select(
            "category",
            "allergen",
            "containing",
            "traces_only",
            "products",
            "undeclared",
            "share",
        )
    )
