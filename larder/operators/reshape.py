"""Reshape DataFrames between wide and long formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions.sql import array_of, identifier, literal
from larder.sources.literals import create_literal_df

# Spark disables vectorized reads and whole-stage codegen on very wide scans; this limit keeps both enabled.
COLUMNS_PER_SCAN = 24


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to combine")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def stack_tables(
    tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union the tables, adding a leading column called `label` with each row's source table name."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label}", "*") for name, df in tables.items()
    )


def add_placeholder_rows(
    df: DataFrame, key: str, key_values: Iterable[str]
) -> DataFrame:
    """Append a row per key value, with all other columns null, so that grouping by `key` includes every value."""
    return union_all(
        [
            df,
            create_literal_df(
                df.sparkSession, ([value] for value in key_values), f"{key} string"
            ),
        ]
    )


def project_columns(
    df: DataFrame, columns: Iterable[str], aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Select `id` and `columns`, renaming those listed in `aliases`."""
    aliases = aliases or {}
    return df.selectExpr(
        "id",
        *(
            f"{identifier(name)} AS {identifier(aliases.get(name, name))}"
            for name in columns
        ),
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `id_columns`, `column_name` and `value`, retaining nulls."""
    id_exprs = [identifier(name) for name in id_columns]
    names = f"CAST({array_of(map(literal, columns))} AS ARRAY<STRING>)"
    exploded_df = df.selectExpr(
        *id_exprs,
        f"posexplode({array_of(map(identifier, columns))}) AS (_position, value)",
    )
    return exploded_df.selectExpr(
        *id_exprs, f"{names}[_position] AS column_name", "value"
    )


def unpivot_in_batches(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply `unpivot_columns` to a wide table stored in columnar files, using several narrow scans.

    Each column is still read only once, and this is several times faster than `unpivot`.
    """
    starts = range(0, max(len(columns), 1), COLUMNS_PER_SCAN)
    return union_all(
        unpivot_columns(df, columns[start : start + COLUMNS_PER_SCAN], id_columns)
        for start in starts
    )


def pivot_columns(
    long_df: DataFrame,
    keys: Sequence[str],
    column_mapping: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Pivot a table with one row per key and `column_name` into one row per key.

    `column_mapping` maps each output column to its source `column_name` and field.
    """
    return long_df.groupBy(*keys).agg(
        *(
            expr(
                f"max(if(column_name = {literal(column)}, {field}, NULL)) AS {identifier(output)}"
            )
            for output, (column, field) in column_mapping.items()
        )
    )
