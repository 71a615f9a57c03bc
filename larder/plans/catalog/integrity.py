"""Data quality checks for a stored catalog, which does not enforce key or range constraints."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udf, count, first, lit

from larder.concurrency import run_concurrently
from larder.functions.sql import array_of, literal
from larder.layout import STUDY_TABLES, STUDY_TAG_TABLES
from larder.operators.joins import tag_column
from larder.operators.ranking import desc_sort_keys
from larder.operators.reshape import stack_tables
from larder.sources.literals import create_literal_df
from larder.sources.stores import CatalogSource, open_catalog, open_tables

# Maximum possible amount per 100 g of food: 100 g, or 900 kcal for pure fat.
MAX_AMOUNTS = {
    "fat_100g": 100,
    "saturated_fat_100g": 100,
    "carbohydrates_100g": 100,
    "sugars_100g": 100,
    "fiber_100g": 100,
    "proteins_100g": 100,
    "salt_100g": 100,
    "energy_kcal_100g": 900,
}
# Maps each component nutrient to the parent nutrient that includes it.
PARENT_NUTRIENTS = {
    "sugars_100g": "carbohydrates_100g",
    "saturated_fat_100g": "fat_100g",
}

_INTEGRITY_SCHEMA = """table_name string, row_count bigint, product_count bigint,
    orphan_rows bigint, uncovered_products bigint, repeated_rows bigint"""


def catalog_integrity(
    spark: SparkSession, source: CatalogSource, *, tables: Sequence[str] = STUDY_TABLES
) -> DataFrame:
    """Count the orphan rows, missing products and duplicate rows in each table.

    Only the id column is read, unless a table has duplicate ids and may therefore contain duplicate rows.
    """
    catalog = open_catalog(spark, source)
    products = catalog["product_infos"].select("id", lit(True).alias("is_product"))
    total_products = products.count()

    def check_table(name: str) -> tuple:
        table = catalog[name]
        joined_df = table.groupBy("id").count().join(products, "id", "left")
        row_count, id_count, orphan_count, matched_count = joined_df.selectExpr(
            "coalesce(sum(count), 0)",
            "count(*)",
            "coalesce(sum(if(is_product, 0, count)), 0)",
            "count(is_product)",
        ).first()
        duplicate_count = (
            row_count - table.distinct().count() if row_count > id_count else 0
        )
        return (
            name,
            row_count,
            id_count,
            orphan_count,
            total_products - matched_count,
            duplicate_count,
        )

    results = run_concurrently(
        spark, (name for name in tables if name != "product_infos"), check_table
    )
    return create_literal_df(spark, results.values(), _INTEGRITY_SCHEMA)


def tag_spelling_variants(
    spark: SparkSession,
    source: CatalogSource,
    *,
    tables: Sequence[str] = STUDY_TAG_TABLES,
) -> DataFrame:
    """List the tags that are spelling variants of a more frequent tag and therefore split its counts.

    Variants differ only in case, Unicode normalization form, or leading and trailing spaces.
    """

    @arrow_udf("string")
    def normalize(tags: pa.Array) -> pa.Array:
        trimmed = (tag.strip(" \N{NO-BREAK SPACE}") for tag in tags.to_pylist())
        return pa.array(
            (unicodedata.normalize("NFC", tag).lower() for tag in trimmed), pa.string()
        )

    tags = {
        name: df.select(tag_column(df)).toDF("tag")
        for name, df in open_tables(spark, source, tables).items()
    }
    counts = (
        stack_tables(tags)
        .dropna()
        .groupBy("table_name", "tag")
        .agg(count("*").alias("mentions"))
    )
    window = Window.partitionBy("table_name", "folded").orderBy(
        desc_sort_keys("mentions", "tag")
    )
    canonical = {
        f"usual_{column}": first(column).over(window) for column in ("tag", "mentions")
    }
    return (
        counts.withColumn("folded", normalize("tag"))
        .withColumns(canonical)
        .filter("tag <> usual_tag")
        .drop("folded")
    )


def implausible_nutrients(spark: SparkSession, source: CatalogSource) -> DataFrame:
    """Flag impossible nutrient amounts, with one row per product, nutrient and violated rule.

    The rules are `out_of_range` (negative, or above the maximum per 100 g) and `exceeds_total` (greater than the
    parent nutrient).
    """
    rules = [
        (name, "out_of_range", f"{name} < 0 OR {name} > {limit}")
        for name, limit in MAX_AMOUNTS.items()
    ]
    rules += [
        (name, "exceeds_total", f"{name} > {parent}")
        for name, parent in PARENT_NUTRIENTS.items()
    ]
    rule_results = array_of(
        f"struct({literal(nutrient)} AS nutrient, {literal(rule)} AS rule, {nutrient} AS amount, {expr} AS broken)"
        for nutrient, rule, expr in rules
    )
    invalid_df = open_catalog(spark, source)["nutritional_values"].filter(
        " OR ".join(expr for *_, expr in rules)
    )
    return (
        invalid_df.selectExpr("id", f"inline({rule_results})")
        .filter("broken")
        .drop("broken")
    )
