"""Profile a dump's contents and measure drift against the stored catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from larder.functions import cells
from larder.layout import DEFAULT_LANGUAGE, ColumnKind, Layout
from larder.nutrients import NUTRIENTS
from larder.operators.cleaning import explode_tags, unpivot_raw_cells
from larder.operators.normalize import clean_rows
from larder.operators.profiling import value_counts
from larder.operators.quantiles import describe_values
from larder.operators.ranking import top_k_per_group
from larder.operators.reshape import unpivot_in_batches, add_placeholder_rows
from larder.sources.dump import DumpSource, open_dump_for_catalog, open_dump
from larder.sources.stores import CatalogSource, open_catalog


def top_tags(
    spark: SparkSession,
    source: DumpSource,
    *,
    k: int = 10,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Return the top `k` tags by product count for each list column, such as labels and allergens."""
    layout = Layout.standard(language, tidy_tags=True)
    tags = explode_tags(
        unpivot_raw_cells(
            open_dump(spark, source), layout.of_kind(layout.columns, ColumnKind.LIST)
        ),
        layout,
    )
    ranked_tags = top_k_per_group(
        value_counts(tags), ["column_name"], "count", k, ["value"]
    )
    return ranked_tags.selectExpr(
        "column_name", "rank", "value AS tag", "count AS products"
    )


def grades_by_processing(spark: SparkSession, source: DumpSource) -> DataFrame:
    """Compute the nutrition grade distribution per NOVA processing group, excluding rows where either is null."""
    products = clean_rows(
        open_dump(spark, source), ["nova_group", "nutriscore_grade"]
    ).dropna()
    counts = products.groupBy(*products.columns).agg(count("*").alias("products"))
    return counts.withColumn(
        "share",
        col("products") / F.sum("products").over(Window.partitionBy("nova_group")),
    )


def nutrient_drift(
    spark: SparkSession,
    source: CatalogSource,
    *,
    dump: DumpSource | None = None,
    nutrients: Sequence[str] = NUTRIENTS,
) -> DataFrame:
    """Compare each nutrient's coverage and median between a new dump and the stored catalog before reloading.

    Coverage is the fraction of products with a non-null value. A drop indicates a missing column or a new number
    format; a shift in the median indicates a unit change. `dump` defaults to the `product_dump` table of `source`.
    """
    catalog = open_catalog(spark, source)
    catalog_df = catalog["nutritional_values"]
    dump_df = open_dump_for_catalog(spark, catalog, dump)
    raw_values = unpivot_raw_cells(
        dump_df, [nutrient for nutrient in nutrients if nutrient in dump_df.columns]
    )

    def compute_stats(
        nutrient_values: DataFrame, product_count: int, prefix: str
    ) -> DataFrame:
        with_placeholders = add_placeholder_rows(
            nutrient_values.filter("value IS NOT NULL"), "column_name", nutrients
        )
        return describe_values(with_placeholders, ["column_name"]).selectExpr(
            "column_name AS nutrient",
            f"try_divide(known_count, {product_count}) AS {prefix}_coverage",
            f"median AS {prefix}_median",
        )

    catalog_stats = compute_stats(
        unpivot_in_batches(catalog_df, nutrients), catalog_df.count(), "catalog"
    )
    dump_stats = compute_stats(
        raw_values.withColumn("value", expr(cells.parse_number("value"))),
        dump_df.count(),
        "dump",
    )
    return catalog_stats.join(dump_stats, "nutrient")
