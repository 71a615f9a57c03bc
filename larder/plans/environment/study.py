"""The environment study: the core environmental analyses, run and published together."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.concurrency import run_concurrently
from larder.operators.reshape import stack_tables
from larder.plans.environment.footprints import (
    MEAT_FISH_FOOTPRINT,
    meat_fish_carbon_ranking,
    top_environmental_scores,
)
from larder.plans.environment.origins import (
    ORIGINS,
    environmental_grades_by_origin,
    origin_grade_counts,
    top_origins,
)
from larder.sources.stores import CatalogSource, Target, open_catalog, open_target

ANALYSES = {
    analysis.__name__: analysis
    for analysis in (
        top_origins,
        environmental_grades_by_origin,
        origin_grade_counts,
        top_environmental_scores,
        meat_fish_carbon_ranking,
    )
}

# Select expressions that map each result to the schema of the combined table.
REPORTED_COLUMNS = {
    "top_origins": ("origin", "DOUBLE(count) AS value"),
    "grades_by_origin": ("origin", "product_name", "environmental_grade AS grade"),
    "origin_grade_counts": (
        "origin",
        "environmental_grade AS grade",
        "DOUBLE(count) AS value",
    ),
    "top_scores": ("product_name", "environmental_score AS value"),
    "meat_fish_carbon": ("product_name", f"{MEAT_FISH_FOOTPRINT} AS value"),
}


def publish_environment_results(
    spark: SparkSession,
    source: CatalogSource,
    target: Target = None,
    origins: Sequence[str] = ORIGINS,
    origin_count: int = 10,
    product_count: int = 10,
) -> dict[str, DataFrame]:
    """Write each of the study's five results as a table, and return the written tables."""
    catalog = open_catalog(spark, source)
    store = open_target(spark, target)
    analyses = {
        "top_origins": partial(top_origins, k=origin_count),
        "grades_by_origin": partial(environmental_grades_by_origin, origins=origins),
        "origin_grade_counts": partial(origin_grade_counts, origins=origins),
        "top_scores": partial(top_environmental_scores, k=product_count),
        "meat_fish_carbon": meat_fish_carbon_ranking,
    }
    return run_concurrently(
        spark,
        analyses,
        lambda name: store.replace_table(name, analyses[name](spark, catalog)),
    )


def environment_study(
    spark: SparkSession,
    source: CatalogSource,
    target: Target = None,
    *,
    origins: Sequence[str] = ORIGINS,
    origin_count: int = 10,
    product_count: int = 10,
) -> DataFrame:
    """Run the five core environmental analyses and publish each result, overwriting existing tables.

    `origins` are compared by grade; `origin_count` and `product_count` limit the origin and product rankings.
    Returns the union of the written results, with null in columns that do not apply to a result.
    """
    written = publish_environment_results(
        spark, source, target, origins, origin_count, product_count
    )
    projected = {
        name: written[name].selectExpr(*columns)
        for name, columns in REPORTED_COLUMNS.items()
    }
    return stack_tables(projected, "analysis").select(
        "analysis", "origin", "product_name", "grade", "value"
    )
