"""Sugar content and nutrition grades by brand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from larder.functions.measures import exact_means
from larder.nutrients import SUGARS, short_name
from larder.operators.joins import dedup_tags, join_tagged
from larder.operators.ranking import top_k
from larder.sources.stores import Catalog, CatalogSource, open_catalog

SUGAR_CAP = 10
BRANDS = ("tavrelune", "3-plomvik", "ozkaret")


def _find_brands_within_cap(catalog: Catalog, nutrient: str, cap: float) -> DataFrame:
    """Return each `brand` whose exact mean is at most `cap`, with its `mean` rounded to two decimal places."""
    brand_nutrients = join_tagged(
        catalog, "brands_infos", "brand", "nutritional_values"
    )
    return (
        exact_means(brand_nutrients, "brand", nutrient, cap)
        .filter("within_cap")
        .drop("within_cap")
    )


def brands_under_sugar_cap(
    spark: SparkSession,
    source: CatalogSource,
    *,
    nutrient: str = SUGARS,
    cap: float = SUGAR_CAP,
    k: int = 20,
) -> DataFrame:
    """Return the `k` brands with the highest mean sugar content at or below `cap`."""
    top_brands = top_k(
        _find_brands_within_cap(open_catalog(spark, source), nutrient, cap),
        "mean",
        k,
        ["brand"],
    )
    return top_brands.withColumnRenamed("mean", f"avg_{short_name(nutrient)}")


def brand_nutriscores(
    spark: SparkSession, source: CatalogSource, *, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """List the products of the given brands with their Nutri-Score grades and scores."""
    products = join_tagged(
        open_catalog(spark, source), "brands_infos", "brand", "nutritional_infos"
    )
    selected_products = products.filter(col("brand").isin(list(brands)))
    return selected_products.selectExpr(
        "brand", "product_name AS product", "nutriscore_grade", "nutriscore_score"
    )


def low_sugar_brand_grades(
    spark: SparkSession,
    source: CatalogSource,
    *,
    nutrient: str = SUGARS,
    cap: float = SUGAR_CAP,
) -> DataFrame:
    """Count each low-sugar brand's products by nutrition grade, to check whether low sugar indicates a good grade."""
    catalog = open_catalog(spark, source)
    brand_products = join_tagged(catalog, "brands_infos", "brand", "nutritional_infos")
    deduplicated = dedup_tags(
        brand_products.select("id", "brand", "nutriscore_grade"), "brand"
    )
    counts = deduplicated.groupBy("brand", "nutriscore_grade").agg(
        count("*").alias("products")
    )
    return counts.join(
        _find_brands_within_cap(catalog, nutrient, cap), "brand", "left_semi"
    )
