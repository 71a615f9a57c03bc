"""Nutrient statistics by product category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, percentile_approx

from larder.nutrients import ENERGY, MACRONUTRIENTS, short_name
from larder.operators.clipping import ClippingRule, clipped_means
from larder.operators.joins import dedup_tags, join_tagged
from larder.operators.normalize import clean_rows
from larder.operators.quantiles import QUARTILES, describe_columns, describe_values
from larder.operators.ranking import top_k, top_k_per_group
from larder.operators.reshape import pivot_columns, unpivot_columns
from larder.sources.dump import DumpSource, open_dump
from larder.sources.scratch import stage
from larder.sources.stores import CatalogSource, open_catalog

ADDED_SUGARS = "added_sugars_100g"
MINERALS = ("iron_100g", "calcium_100g")


def _read_categorised_products(spark: SparkSession, source: CatalogSource) -> DataFrame:
    return join_tagged(
        open_catalog(spark, source), "categories", "category", "nutritional_values"
    )


def _compute_means_and_medians(
    products: DataFrame, nutrients: Sequence[str]
) -> DataFrame:
    columns = {
        f"{prefix}_{short_name(nutrient)}": (nutrient, statistic)
        for prefix, statistic in (("avg", "mean"), ("median", "median"))
        for nutrient in nutrients
    }
    return pivot_columns(
        describe_columns(products, ["category"], nutrients), ["category"], columns
    )


def macronutrients_by_category(
    spark: SparkSession,
    source: CatalogSource,
    *,
    nutrients: Sequence[str] = MACRONUTRIENTS,
) -> DataFrame:
    """Compute the mean and exact median of fat, carbohydrates and proteins per category.

    Nulls are ignored per nutrient. Categories with only null values are retained, with null statistics.
    """
    return _compute_means_and_medians(
        _read_categorised_products(spark, source), nutrients
    )


def dump_to_category_macronutrients(
    spark: SparkSession,
    source: DumpSource,
    *,
    nutrients: Sequence[str] = MACRONUTRIENTS,
) -> DataFrame:
    """Compute macronutrient statistics per category directly from a dump, without requiring ids or a catalog."""
    products = clean_rows(open_dump(spark, source), ["categories_tags", *nutrients])
    return _compute_means_and_medians(
        products.withColumnRenamed("categories_tags", "category"), nutrients
    )


def approx_category_medians(
    spark: SparkSession,
    source: CatalogSource,
    *,
    nutrients: Sequence[str] = MACRONUTRIENTS,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate macronutrient medians per category from sketches, with a relative rank error of up to 1 / `accuracy`."""
    medians = (
        percentile_approx(name, 0.5, accuracy).alias(f"median_{short_name(name)}")
        for name in nutrients
    )
    return (
        _read_categorised_products(spark, source)
        .groupBy("category")
        .agg(count("*").alias("row_count"), *medians)
    )


def added_sugars_by_category(spark: SparkSession, source: CatalogSource) -> DataFrame:
    """List each product's added sugar content under each of its categories, excluding null values."""
    products = _read_categorised_products(spark, source).filter(
        col(ADDED_SUGARS).isNotNull()
    )
    return products.select("category", col(ADDED_SUGARS).alias("added_sugars"))


def added_sugar_distribution(spark: SparkSession, source: CatalogSource) -> DataFrame:
    """Summarise added sugar per category: non-null count, zero count, mean and exact quartiles."""
    sugar_values = added_sugars_by_category(spark, source).withColumnRenamed(
        "added_sugars", "value"
    )
    return describe_values(sugar_values, ["category"], QUARTILES).selectExpr(
        "category",
        "known_count",
        "zero_count",
        "mean AS avg_added_sugars",
        *(f"{name} AS {name}_added_sugars" for name in QUARTILES),
    )


def nutrient_rich_products(
    spark: SparkSession,
    source: CatalogSource,
    *,
    nutrient: str = "iron_100g",
    threshold: float = 5,
    k: int = 10,
) -> DataFrame:
    """List products above `threshold` in the `k` categories with the most such products.

    Rows are sorted by category, then by nutrient content descending. The null category can count towards the top `k`,
    but its products are not listed.
    """
    products = _read_categorised_products(spark, source).select(
        "id", "category", "product_name", nutrient
    )
    above_threshold = stage(products.filter(col(nutrient) > threshold), "rich_products")
    top_categories = top_k(
        above_threshold.groupBy("category").count(), "count", k, ["category"]
    )
    sorted_products = above_threshold.join(
        top_categories, "category", "left_semi"
    ).orderBy("category", desc(nutrient), "id")
    return sorted_products.select(
        "category",
        "product_name",
        col(nutrient).alias(f"{short_name(nutrient)}_content"),
    )


def mineral_sources_by_category(
    spark: SparkSession,
    source: CatalogSource,
    *,
    nutrients: Sequence[str] = MINERALS,
    k: int = 5,
) -> DataFrame:
    """Return the top `k` products by content for each category and mineral, excluding values outside (0, 100]."""
    range_template = "{0} > 0 AND {0} <= 100"
    products = _read_categorised_products(spark, source).filter(
        " OR ".join(map(range_template.format, nutrients))
    )
    id_columns = ["category", "id", "product_name"]
    nutrient_values = unpivot_columns(
        dedup_tags(products.select(*id_columns, *nutrients), "category"),
        nutrients,
        id_columns,
    )
    top_products = top_k_per_group(
        nutrient_values.filter(range_template.format("value")),
        ["category", "column_name"],
        "value",
        k,
        ["id"],
    )
    return top_products.selectExpr(
        "category",
        "column_name AS nutrient",
        "rank",
        "id",
        "product_name",
        "value AS amount",
    )


def clipped_nutrient_means(
    spark: SparkSession,
    source: CatalogSource,
    *,
    nutrient: str = ENERGY,
    sigmas: float = ClippingRule.sigmas,
    max_passes: int = ClippingRule.max_passes,
) -> DataFrame:
    """Compute each category's mean after iterative sigma clipping of outliers, such as values in the wrong unit."""
    non_null_rows = _read_categorised_products(spark, source).filter(
        col(nutrient).isNotNull()
    )
    products = dedup_tags(non_null_rows.select("id", "category", nutrient), "category")
    clipped = clipped_means(
        products, "category", nutrient, ClippingRule(sigmas, max_passes=max_passes)
    )
    return clipped.withColumnsRenamed({"size": "products", "passes": "rounds"})
