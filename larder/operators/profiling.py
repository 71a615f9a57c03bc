"""Profiling statistics for dump values and catalog tables.

Dump profiles are materialized when computed, so they can be exported and queried without recomputation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StringType, StructField

from larder.functions.sql import array_of, identifier, literal
from larder.layout import STANDARD_LAYOUT, ColumnKind, Layout
from larder.operators.cleaning import clean_columns, list_items, unpivot_raw_cells
from larder.operators.reshape import (
    unpivot_columns,
    stack_tables,
    union_all,
    add_placeholder_rows,
)
from larder.sources.scratch import stage
from larder.sources.stores import Catalog, map_tables


def value_counts(long_df: DataFrame) -> DataFrame:
    """Count the occurrences of each `value`, including null, per `column_name`."""
    return long_df.groupBy("column_name", "value").count()


def raw_value_profile(dump: DataFrame) -> DataFrame:
    """Return the `value_counts` of every column before cleaning."""
    return _materialize_with_null_counts(
        unpivot_raw_cells(dump, dump.columns), dump.columns, dump.count()
    )


def clean_value_profile(dump: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return the `value_counts` of every cleaned column. Lists are counted per item, so they have no null count."""
    scalar_columns = [
        column for column in dump.columns if layout.kind(column) is not ColumnKind.LIST
    ]
    return _materialize_with_null_counts(
        clean_columns(dump, layout, nulls=False), scalar_columns, dump.count()
    )


def _materialize_with_null_counts(
    non_null_df: DataFrame, scalar_columns: Sequence[str], row_count: int
) -> DataFrame:
    """Materialize the value counts and derive null counts by subtraction from `row_count`, which halves the work."""
    non_null_counts = stage(value_counts(non_null_df), "value_counts")
    scalar_counts = add_placeholder_rows(
        non_null_counts, "column_name", scalar_columns
    ).filter(f"array_contains({array_of(map(literal, scalar_columns))}, column_name)")
    null_counts = scalar_counts.groupBy("column_name").agg(
        expr(f"{row_count} - coalesce(sum(count), 0) AS count")
    )
    return union_all([non_null_counts, null_counts.filter("count > 0")])


def multivalued_ids(numbered: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return the `column_name`, `id` and item `count` of every list with more than one item."""
    list_columns = {
        column: [column] for column in layout.of_kind(numbered.columns, ColumnKind.LIST)
    }
    return _multi_row_products(numbered, list_columns, layout, "column_name")


def table_fanout(numbered: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return the `table_name`, `id` and row `count` of every product that expands to multiple rows in a table."""
    list_columns = {
        name: layout.of_kind(columns, ColumnKind.LIST)
        for name, columns in layout.tables.items()
    }
    return _multi_row_products(
        numbered,
        {name: cols for name, cols in list_columns.items() if cols},
        layout,
        "table_name",
    )


def _multi_row_products(
    numbered: DataFrame,
    list_columns: Mapping[str, Sequence[str]],
    layout: Layout,
    label: str,
) -> DataFrame:
    """Find products that expand to multiple rows. Multiplying list lengths avoids an explode and aggregation."""

    def row_count_sql(columns: Sequence[str]) -> str:
        return " * ".join(
            f"BIGINT(array_size({list_items(identifier(column), layout)}))"
            for column in columns
        )

    counts = numbered.selectExpr(
        "id",
        *(
            f"{row_count_sql(list_columns[name])} AS {identifier(name)}"
            for name in list_columns
        ),
    )
    multi_row_df = unpivot_columns(counts, list(list_columns), ["id"]).filter(
        "value > 1"
    )
    return stage(
        multi_row_df.selectExpr(
            f"column_name AS {label}", "id", "BIGINT(value) AS count"
        ),
        "several_rows",
    )


def row_counts(tables: Catalog) -> DataFrame:
    """Return the `row_count` per `table_name`.

    Tables are counted with bounded concurrency, since a single plan would start all counts at once.
    """
    if not tables:
        raise ValueError("there is nothing to combine")
    spark = next(iter(tables.values())).sparkSession
    return summarise_tables(
        spark, tables, lambda table: table.selectExpr("count(*) AS row_count")
    )


def id_statistics(table: DataFrame) -> DataFrame:
    """Return one row with `row_count`, `product_count` (distinct ids) and the checksum `id_sum`.

    All three are 0 for an empty table. The checksum is null if it overflows 64 bits.
    """
    counts_by_id = table.groupBy("id").count()
    return counts_by_id.selectExpr(
        "coalesce(sum(count), 0) AS row_count",
        "count(*) AS product_count",
        "if(count(*) = 0, 0, try_sum(id * count)) AS id_sum",
    )


def column_statistics(table: DataFrame, *totals: str) -> DataFrame:
    """Profile every column except `id` in a single pass, returning one row per `column_name`.

    Each row has `row_count`, `filled_count` (non-null values), `empty_count` and `char_count` for strings, and
    `max_number`. `totals` are additional SQL aggregates to compute in the same pass.
    """

    def statistics_sql(field: StructField) -> str:
        name = identifier(field.name)
        is_string = isinstance(field.dataType, StringType)
        empty_count = f"count_if({name} = '')" if is_string else "0L"
        char_count = f"coalesce(sum(char_length({name})), 0)" if is_string else "0L"
        max_number = (
            f"max({name})" if isinstance(field.dataType, NumericType) else "NULL"
        )
        return f"""struct(
            {literal(field.name)} AS column_name, count({name}) AS filled_count, {empty_count} AS empty_count,
            {char_count} AS char_count, DOUBLE({max_number}) AS max_number)"""

    column_stats = array_of(
        statistics_sql(field) for field in table.schema if field.name != "id"
    )
    summary = table.selectExpr(
        "count(*) AS row_count", *totals, f"{column_stats} AS columns"
    )
    return summary.selectExpr("* EXCEPT (columns)", "inline(columns)")


def summarise_tables(
    spark: SparkSession, tables: Catalog, summary_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Collect a small summary of each table with `summary_fn`, and union them with a leading `table_name` column.

    The summaries run as separate concurrent jobs. In a single plan, every task would include the scans of all tables.
    """
    summaries = map_tables(
        spark,
        tables,
        lambda name, table: stack_tables({name: summary_fn(table)}).toArrow(),
    )
    return spark.createDataFrame(
        pa.concat_tables(summaries.values(), promote_options="default")
    )
