"""Frequency and co-occurrence analyses of ingredients and additives."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, pmod, spark_partition_id

from larder.operators.cooccurrence import frequent_pairs
from larder.operators.joins import dedup_tags, join_tagged
from larder.operators.ranking import top_k_per_group, top_values
from larder.sources.stores import CatalogSource, open_catalog

# Per-task sketches are first merged into this many buckets, so that no single task receives them all.
SKETCH_MERGE_BUCKETS = 256


def top_additives(
    spark: SparkSession, source: CatalogSource, *, k: int = 10
) -> DataFrame:
    """Return the `k` most frequent additives."""
    return top_values(open_catalog(spark, source)["additives"], "additives_tags", k)


def top_ingredients(
    spark: SparkSession, source: CatalogSource, *, k: int = 10
) -> DataFrame:
    """Return the `k` most frequent ingredients."""
    return top_values(
        open_catalog(spark, source)["ingredients"], "ingredients_tags", k
    ).toDF("ingredient", "count")


def top_additives_by_category(
    spark: SparkSession, source: CatalogSource, *, k: int = 3
) -> DataFrame:
    """Return each category's top `k` additives by product count, with the share of its products containing each."""
    catalog = open_catalog(spark, source)
    product_categories = dedup_tags(
        join_tagged(catalog, "categories", "category").select("id", "category"),
        "category",
    )
    additives = dedup_tags(
        catalog["additives"].selectExpr("id", "additives_tags AS additive"), "additive"
    )
    counts = (
        product_categories.join(additives, "id")
        .groupBy("category", "additive")
        .agg(count("*").alias("products"))
    )
    ranked_additives = top_k_per_group(
        counts, ["category"], "products", k, ["additive"]
    )
    with_totals = ranked_additives.join(
        product_categories.groupBy("category").count(), "category"
    )
    return with_totals.selectExpr(
        "category", "rank", "additive", "products", "products / count AS share"
    )


def ingredient_pairs(
    spark: SparkSession, source: CatalogSource, *, min_products: int = 5
) -> DataFrame:
    """Return ingredient pairs that co-occur in at least `min_products` products, with their lift."""
    ingredients = open_catalog(spark, source)["ingredients"].filter(
        "ingredients_tags <> ''"
    )
    pairs = frequent_pairs(ingredients, "ingredients_tags", min_products)
    return pairs.withColumnsRenamed({"tag_a": "ingredient_a", "tag_b": "ingredient_b"})


def approx_frequent_ingredients(
    spark: SparkSession,
    source: CatalogSource,
    *,
    share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find ingredients with a relative frequency of at least `share`, using one fixed-size sketch per task.

    There are no false negatives, and no ingredient below `share - error` is reported. Each count is accurate to within
    `error` times the total number of ingredient occurrences.
    """
    if not 0 < error < share:
        raise ValueError("the error must lie between 0 and the share")
    # A sketch of m items miscounts or omits less than 6/m of its input rows; size it to keep that below error / 2.
    sketch_size = math.ceil(12 / error)
    threshold = share - error / 2
    ingredients = open_catalog(spark, source)["ingredients"].filter(
        "ingredients_tags IS NOT NULL"
    )
    total_rows = ingredients.count()
    summaries = ingredients.groupBy(
        pmod(spark_partition_id(), lit(SKETCH_MERGE_BUCKETS))
    ).agg(
        expr(f"approx_top_k(ingredients_tags, {sketch_size}, {sketch_size}) AS leaders")
    )
    estimates = (
        summaries.selectExpr("inline(leaders) AS (ingredient, count)")
        .groupBy("ingredient")
        .sum("count")
    )
    frequent = estimates.toDF("ingredient", "approx_count").filter(
        col("approx_count") >= threshold * total_rows
    )
    return frequent.withColumn("total_rows", lit(total_rows).cast("bigint"))
