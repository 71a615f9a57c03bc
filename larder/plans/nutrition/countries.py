"""Sugar content by country of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from larder.nutrients import SUGARS, short_name
from larder.operators.joins import dedup_tags, join_products, join_tagged, tag_column
from larder.operators.quantiles import describe_values
from larder.operators.ranking import first_n_by_id, desc_sort_keys
from larder.sources.stores import CatalogSource, open_catalog


def country_sugar_sample(
    spark: SparkSession,
    source: CatalogSource,
    *,
    nutrient: str = SUGARS,
    rows: int = 100,
) -> DataFrame:
    """Return the first `rows` (country, sugar content) pairs in id order, including null sugar values.

    Only the lowest ids are scanned. The id range expands until it has enough rows or covers the whole table.
    """
    catalog = open_catalog(spark, source)
    places = catalog["purchase_places"]
    country_column = tag_column(places)
    products = join_products(catalog, "purchase_places", "nutritional_values").select(
        "id", country_column, nutrient
    )
    min_id, max_id = places.agg(F.min("id"), F.max("id")).first()
    return first_n_by_id(
        products, min_id or 0, max_id or 0, rows, [country_column]
    ).drop("id")


def mean_sugar_by_country(
    spark: SparkSession, source: CatalogSource, *, nutrient: str = SUGARS
) -> DataFrame:
    """Rank countries by mean sugar content, highest first. Countries with only null values are excluded."""
    mean_column = f"avg_{short_name(nutrient)}"
    products = join_tagged(
        open_catalog(spark, source), "purchase_places", "country", "nutritional_values"
    )
    means = (
        products.filter(col(nutrient).isNotNull())
        .groupBy("country")
        .agg(avg(nutrient).alias(mean_column))
    )
    return means.orderBy(desc_sort_keys(mean_column, "country"))


def sugar_by_country_and_category(
    spark: SparkSession, source: CatalogSource, *, nutrient: str = SUGARS
) -> DataFrame:
    """Compute mean and median sugar content per country and category, alongside the category's overall mean."""
    catalog = open_catalog(spark, source)
    non_null_rows = join_tagged(
        catalog, "categories", "category", "nutritional_values"
    ).filter(col(nutrient).isNotNull())
    category_values = dedup_tags(
        non_null_rows.select("id", "category", col(nutrient).alias("value")), "category"
    )
    places = catalog["purchase_places"]
    product_countries = dedup_tags(
        places.select("id", col(tag_column(places)).alias("country")), "country"
    )

    country_stats = describe_values(
        category_values.join(product_countries, "id"), ["country", "category"]
    )
    category_means = category_values.groupBy("category").agg(
        avg("value").alias("overall")
    )
    suffix = short_name(nutrient)
    return country_stats.join(category_means, "category").selectExpr(
        "country",
        "category",
        "known_count AS products",
        f"mean AS avg_{suffix}",
        f"median AS median_{suffix}",
        f"overall AS category_avg_{suffix}",
    )
