"""Analyses of the relationship between nutrition grades and environmental scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from larder.operators.joins import dedup_tags, join_products, join_tagged
from larder.operators.ranking import top_k_per_group
from larder.plans.environment.footprints import SCORE
from larder.sources.stores import CatalogSource, open_catalog

GOOD_GRADES = ("a", "b")


def nutrition_environment_crosstab(
    spark: SparkSession, source: CatalogSource
) -> DataFrame:
    """Count products by nutrition and environmental grade, with each count's share of its nutrition grade.

    Null grades form their own group.
    """
    products = join_products(
        open_catalog(spark, source), "nutritional_infos", "environmental_infos"
    )
    grades = products.selectExpr(
        "nutriscore_grade", "environmental_score_grade AS environmental_grade"
    )
    counts = grades.groupBy(*grades.columns).agg(count("*").alias("products"))
    grade_total = F.sum("products").over(Window.partitionBy("nutriscore_grade"))
    return counts.withColumn("share", col("products") / grade_total)


def healthy_sustainable_picks(
    spark: SparkSession,
    source: CatalogSource,
    *,
    grades: Sequence[str] = GOOD_GRADES,
    k: int = 3,
) -> DataFrame:
    """Return the top `k` products per category by environmental score, limited to the given nutrition `grades`."""
    catalog = open_catalog(spark, source)
    candidates = (
        join_tagged(
            catalog,
            "categories",
            "category",
            "nutritional_infos",
            "environmental_infos",
        )
        .filter(col("nutriscore_grade").isin(list(grades)) & col(SCORE).isNotNull())
        .select(
            "category",
            "id",
            "product_name",
            "nutriscore_grade",
            col(SCORE).alias("environmental_score"),
        )
    )
    ranked = top_k_per_group(
        dedup_tags(candidates, "category"),
        ["category"],
        "environmental_score",
        k,
        ["id"],
    )
    return ranked.select(
        "category",
        "rank",
        "id",
        "product_name",
        "nutriscore_grade",
        "environmental_score",
    )
