"""Summary data quality reports for a dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hll_sketch_agg, hll_sketch_estimate

from larder.functions import cells
from larder.functions.sql import array_of, identifier
from larder.layout import DEFAULT_LANGUAGE, STANDARD_LAYOUT, ColumnKind, Layout
from larder.operators.cleaning import explode_tags, unpivot_raw_cells
from larder.operators.normalize import PARSERS, has_barcode
from larder.operators.profiling import value_counts
from larder.operators.reshape import union_all, add_placeholder_rows
from larder.sources.dump import DumpSource, open_dump

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
SKETCH_BITS = 14


def profile_column_summary(spark: SparkSession, source: DumpSource) -> DataFrame:
    """Return one row of summary statistics per raw column, to help decide which columns to load.

    Each row has the non-null, null and distinct counts, the maximum length and the most frequent value.
    """
    dump_df = open_dump(spark, source)
    counts_df = add_placeholder_rows(
        value_counts(unpivot_raw_cells(dump_df, dump_df.columns)),
        "column_name",
        dump_df.columns,
    )
    return counts_df.groupBy("column_name").agg(
        expr("coalesce(sum(count), 0) AS filled_count"),
        expr(f"{dump_df.count()} - coalesce(sum(count), 0) AS null_count"),
        expr("count(value) AS distinct_count"),
        expr("max(char_length(value)) AS max_length"),
        expr(
            "min(if(value IS NULL, NULL, struct(-count AS rarity, value))).value AS top_value"
        ),
        expr("max(count) AS top_count"),
    )


def approx_column_cardinality(spark: SparkSession, source: DumpSource) -> DataFrame:
    """Estimate each raw column's cardinality in a single scan that shuffles only a small HLL sketch per column."""
    dump_df = open_dump(spark, source)
    values_df = add_placeholder_rows(
        unpivot_raw_cells(dump_df, dump_df.columns), "column_name", dump_df.columns
    )
    return values_df.groupBy("column_name").agg(
        count("value").alias("filled_count"),
        hll_sketch_estimate(hll_sketch_agg("value", SKETCH_BITS)).alias(
            "approx_distinct"
        ),
    )


def profile_cleaning_effect(
    spark: SparkSession, source: DumpSource, *, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Count the values changed, emptied or merged by trimming in each text and list column."""
    dump_df = open_dump(spark, source)
    layout = Layout.standard(language)
    text_cols = layout.of_kind(dump_df.columns, ColumnKind.TEXT)
    list_cols = layout.of_kind(dump_df.columns, ColumnKind.LIST)
    values_df = unpivot_raw_cells(dump_df, text_cols).union(
        explode_tags(unpivot_raw_cells(dump_df, list_cols), layout)
    )
    trim_stats_df = (
        value_counts(values_df)
        .selectExpr("*", f"{cells.trim_punctuation('value')} AS trimmed")
        .groupBy("column_name", "trimmed")
        .agg(
            expr("sum(count) AS value_count"),
            expr("sum(if(trimmed <> value, count, 0)) AS changed_count"),
            expr("sum(if(trimmed = '' AND value <> '', count, 0)) AS emptied_count"),
            expr("count(*) AS distinct_before"),
            expr("1L AS distinct_after"),
        )
        .drop("trimmed")
    )
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in trim_stats_df.columns[1:]
    )
    return (
        add_placeholder_rows(trim_stats_df, "column_name", text_cols + list_cols)
        .groupBy("column_name")
        .agg(*sum_exprs)
    )


def profile_malformed_values(spark: SparkSession, source: DumpSource) -> DataFrame:
    """Return value counts for the malformed numbers and timestamps that an import would silently convert to null."""
    dump_df = open_dump(spark, source)

    def find_malformed_values(kind: ColumnKind) -> DataFrame:
        values_df = unpivot_raw_cells(
            dump_df, STANDARD_LAYOUT.of_kind(dump_df.columns, kind)
        )
        return values_df.filter(f"{PARSERS[kind]('value')} IS NULL")

    return value_counts(union_all(map(find_malformed_values, PARSERS)))


def repeated_barcodes(spark: SparkSession, source: DumpSource) -> DataFrame:
    """Find duplicate barcodes, distinguishing exact duplicate rows from conflicting records.

    Rows are compared by SHA-256 digest to avoid shuffling all their columns.
    """
    dump_df = open_dump(spark, source)
    fields_expr = cells.replace_quotes_in_array(
        array_of(map(identifier, dump_df.columns))
    )
    hashed_df = dump_df.filter(has_barcode()).selectExpr(
        f"{cells.trim_punctuation(cells.replace_quotes('code'))} AS code",
        f"{cells.trim_punctuation(cells.replace_quotes('product_name'))} AS name",
        f"unhex(sha2(to_json({fields_expr}), 256)) AS digest",
    )
    digest_counts_df = hashed_df.groupBy("code", "name", "digest").count()
    name_counts_df = digest_counts_df.groupBy("code", "name").agg(
        F.sum("count").alias("rows"), count("*").alias("versions")
    )
    barcode_counts_df = name_counts_df.groupBy("code").agg(
        expr("sum(rows) AS row_count"),
        expr("sum(versions) AS distinct_rows"),
        expr("count_if(name <> '') AS distinct_names"),
    )
    return barcode_counts_df.filter("row_count > 1")
