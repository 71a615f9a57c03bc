"""Environmental scores and carbon footprints of products and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.operators.joins import dedup_tags, join_products, join_tagged
from larder.operators.numbering import assign_row_ids
from larder.operators.quantiles import describe_columns
from larder.operators.ranking import first_n_numbered, desc_sort_keys
from larder.operators.reshape import pivot_columns
from larder.sources.scratch import stage
from larder.sources.stores import CatalogSource, open_catalog

SCORE = "environmental_score_score"
FOOTPRINT = "carbon_footprint_100g"
MEAT_FISH_FOOTPRINT = "carbon_footprint_from_meat_or_fish_100g"


def _read_products(spark: SparkSession, source: CatalogSource) -> DataFrame:
    return join_products(open_catalog(spark, source), "environmental_infos")


def top_environmental_scores(
    spark: SparkSession, source: CatalogSource, *, k: int = 10
) -> DataFrame:
    """Rank the top `k` products by environmental score, breaking ties by lowest id."""
    scored = (
        _read_products(spark, source)
        .filter(col(SCORE).isNotNull())
        .select("id", "product_name", SCORE, FOOTPRINT)
    )
    top_products = first_n_numbered(
        scored, desc_sort_keys(SCORE, "id"), k, "rank"
    ).drop("id")
    return top_products.withColumnsRenamed(
        {SCORE: "environmental_score", FOOTPRINT: "carbon_footprint"}
    )


def meat_fish_carbon_ranking(spark: SparkSession, source: CatalogSource) -> DataFrame:
    """Rank products by their meat or fish carbon footprint, highest first, breaking ties by lowest id."""
    non_null_df = _read_products(spark, source).filter(
        col(MEAT_FISH_FOOTPRINT).isNotNull()
    )
    keyed_df = non_null_df.selectExpr(
        f"-{MEAT_FISH_FOOTPRINT} AS negated", "id", "product_name", MEAT_FISH_FOOTPRINT
    )
    return assign_row_ids(
        stage(keyed_df, "footprints"), "negated", ["id"], "rank"
    ).drop("negated", "id")


def meat_fish_carbon_comparison(
    spark: SparkSession, source: CatalogSource
) -> DataFrame:
    """Compare the total footprint and the score of products with and without a meat or fish footprint."""
    products = _read_products(spark, source).withColumn(
        "has_meat_or_fish", col(MEAT_FISH_FOOTPRINT).isNotNull()
    )
    return pivot_columns(
        describe_columns(products, ["has_meat_or_fish"], [FOOTPRINT, SCORE]),
        ["has_meat_or_fish"],
        {
            "products": (FOOTPRINT, "row_count"),
            "with_footprint": (FOOTPRINT, "known_count"),
            "avg_footprint": (FOOTPRINT, "mean"),
            "median_footprint": (FOOTPRINT, "median"),
            "avg_score": (SCORE, "mean"),
        },
    )


def environment_by_category(spark: SparkSession, source: CatalogSource) -> DataFrame:
    """Compare environmental scores and carbon footprints across categories, counting each product once per category."""
    products = join_tagged(
        open_catalog(spark, source), "categories", "category", "environmental_infos"
    )
    deduplicated_df = dedup_tags(
        products.select("id", "category", SCORE, FOOTPRINT), "category"
    )
    return pivot_columns(
        describe_columns(deduplicated_df, ["category"], [SCORE, FOOTPRINT]),
        ["category"],
        {
            "products": (SCORE, "row_count"),
            "scored": (SCORE, "known_count"),
            "avg_score": (SCORE, "mean"),
            "median_score": (SCORE, "median"),
            "avg_footprint": (FOOTPRINT, "mean"),
        },
    )
