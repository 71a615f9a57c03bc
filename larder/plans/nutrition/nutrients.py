"""Nutrient coverage, distributions and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from larder.models.clustering import assign_clusters
from larder.models.linear import least_squares
from larder.nutrients import ENERGY, MACRONUTRIENTS, NUTRIENTS, SUGARS, short_name
from larder.operators.correlation import correlation_matrix, pairwise_correlations
from larder.operators.quantiles import QUARTILES, describe_values
from larder.operators.reshape import unpivot_in_batches, add_placeholder_rows
from larder.sources.literals import create_literal_df
from larder.sources.stores import CatalogSource, open_catalog

CORRELATION_NUTRIENTS = (*MACRONUTRIENTS, "fiber_100g", "salt_100g", SUGARS, ENERGY)
CHECKED_NUTRIENTS = ("proteins_100g", SUGARS, "carbohydrates_100g", ENERGY)
PROFILE_NUTRIENTS = ("fat_100g", "carbohydrates_100g", SUGARS, "proteins_100g")


def _read_nutritional_values(spark: SparkSession, source: CatalogSource) -> DataFrame:
    return open_catalog(spark, source)["nutritional_values"]


def missing_nutrient_counts(
    spark: SparkSession,
    source: CatalogSource,
    *,
    nutrients: Sequence[str] = CHECKED_NUTRIENTS,
) -> DataFrame:
    """Return a single row with the total product count and the null count for each nutrient."""
    null_counts = (
        F.sum(isnull(name).cast("int")).alias(f"missing_{short_name(name)}")
        for name in nutrients
    )
    return _read_nutritional_values(spark, source).agg(
        count("*").alias("total_rows"), *null_counts
    )


def nutrient_distributions(
    spark: SparkSession, source: CatalogSource, *, nutrients: Sequence[str] = NUTRIENTS
) -> DataFrame:
    """Compute each nutrient's coverage, mean, range and exact quartiles."""
    nutrient_values = _read_nutritional_values(spark, source)
    unpivoted = add_placeholder_rows(
        unpivot_in_batches(nutrient_values, nutrients).filter("value IS NOT NULL"),
        "column_name",
        nutrients,
    )
    return describe_values(unpivoted, ["column_name"], QUARTILES).selectExpr(
        "column_name AS nutrient",
        "known_count",
        f"{nutrient_values.count()} - known_count AS missing_count",
        "mean AS avg_amount",
        *(f"{name} AS {name}_amount" for name in ("min", *QUARTILES, "max")),
    )


def nutrient_correlation_matrix(
    spark: SparkSession,
    source: CatalogSource,
    *,
    nutrients: Sequence[str] = CORRELATION_NUTRIENTS,
) -> DataFrame:
    """Compute the correlation matrix of `nutrients` over products where all of them are non-null."""
    return correlation_matrix(_read_nutritional_values(spark, source), nutrients)


def pairwise_nutrient_correlations(
    spark: SparkSession,
    source: CatalogSource,
    *,
    nutrients: Sequence[str] = NUTRIENTS,
    min_products: int = 30,
) -> DataFrame:
    """Compute the correlation of each nutrient pair over products where both values are non-null."""
    return pairwise_correlations(
        _read_nutritional_values(spark, source), nutrients, min_products
    ).withColumnRenamed("rows", "products")


def nutrient_profile_clusters(
    spark: SparkSession,
    source: CatalogSource,
    *,
    nutrients: Sequence[str] = PROFILE_NUTRIENTS,
    k: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Cluster products into `k` nutrient profiles using k-means, excluding rows with null or out-of-range values."""
    range_filter = " AND ".join(f"{name} BETWEEN 0 AND 100" for name in nutrients)
    return assign_clusters(
        _read_nutritional_values(spark, source)
        .select("id", *nutrients)
        .filter(range_filter),
        nutrients,
        k,
        seed,
    )


def energy_regression(
    spark: SparkSession,
    source: CatalogSource,
    *,
    response: str = ENERGY,
    nutrients: Sequence[str] = MACRONUTRIENTS,
) -> DataFrame:
    """Estimate the energy per gram of each macronutrient using least squares regression.

    Coefficients and `r_squared` are null if they cannot be determined from the data.
    """
    fit = least_squares(_read_nutritional_values(spark, source), response, nutrients)
    coefficients = [fit.intercept, *(fit.coefficients or [None] * len(nutrients))]
    rows = (
        (term, value, fit.rows, fit.r_squared)
        for term, value in zip(["intercept", *nutrients], coefficients)
    )
    return create_literal_df(
        spark,
        rows,
        "term string, coefficient double, products bigint, r_squared double",
    )
