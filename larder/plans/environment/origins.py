"""Environmental grades by product origin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when

from larder.operators.joins import distinct_product_tags, join_products, join_tagged
from larder.operators.ranking import asc_sort_keys, top_values
from larder.sources.scratch import stage
from larder.sources.stores import CatalogSource, open_catalog

# Default origins to compare.
ORIGINS = ("en:france", "en:italy", "en:european-union")


def _read_graded_products(
    spark: SparkSession, source: CatalogSource, origins: Sequence[str]
) -> DataFrame:
    products = join_tagged(
        open_catalog(spark, source), "origins", "origin", "environmental_infos"
    )
    filtered = products.filter(col("origin").isin(list(origins)))
    return filtered.selectExpr(
        "id",
        "origin",
        "product_name",
        "environmental_score_grade AS environmental_grade",
    )


def top_origins(
    spark: SparkSession, source: CatalogSource, *, k: int = 10
) -> DataFrame:
    """Return the `k` most frequent origins."""
    return top_values(open_catalog(spark, source)["origins"], "origins_tags", k).toDF(
        "origin", "count"
    )


def environmental_grades_by_origin(
    spark: SparkSession, source: CatalogSource, *, origins: Sequence[str] = ORIGINS
) -> DataFrame:
    """List products from the given origins with their environmental grades, sorted by origin and grade."""
    # Origin and grade have low cardinality. Adding id to the sort key lets Spark create more range partitions.
    return (
        _read_graded_products(spark, source, origins)
        .orderBy(asc_sort_keys("origin", "environmental_grade", "id"))
        .drop("id")
    )


def origin_grade_counts(
    spark: SparkSession, source: CatalogSource, *, origins: Sequence[str] = ORIGINS
) -> DataFrame:
    """Count products by environmental grade for each given origin, excluding null grades."""
    graded = _read_graded_products(spark, source, origins).filter(
        "environmental_grade IS NOT NULL"
    )
    return graded.groupBy("origin", "environmental_grade").count()


def origin_adjusted_scores(spark: SparkSession, source: CatalogSource) -> DataFrame:
    """Compare each origin's mean environmental score with the expected score for its category mix.

    A product is comparable if it has a score and a category. Its expected score is the mean of its category means.
    """
    catalog = open_catalog(spark, source)
    products = join_products(catalog, "environmental_infos").selectExpr(
        "id", "environmental_score_score AS score"
    )
    products = stage(products, "products")
    scored = stage(
        distinct_product_tags(catalog["categories"], "category").join(
            products.dropna(), "id"
        ),
        "scored",
    )
    means = stage(
        scored.groupBy("category").agg(avg("score").alias("mean")), "category_means"
    )
    expected = (
        scored.join(means, "category").groupBy("id").agg(avg("mean").alias("expected"))
    )
    joined = (
        distinct_product_tags(catalog["origins"], "origin")
        .join(products, "id")
        .join(expected, "id", "left")
    )
    return joined.groupBy("origin").agg(
        count("*").alias("products"),
        count("score").alias("scored"),
        count("expected").alias("comparable"),
        avg("score").alias("avg_score"),
        avg(when(col("expected").isNotNull(), col("score"))).alias("comparable_score"),
        avg("expected").alias("expected_score"),
    )
