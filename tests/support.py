"""Helpers for building small test inputs and comparing results."""

import math
from collections import ChainMap
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from larder.sources.literals import create_literal_df
from larder.sources.stores import FolderTableStore
from larder.statements import load_statements

STATEMENTS = load_statements()

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@cache
def database(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet file in `folder`."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def run_named_statement(folder: str, name: str) -> pd.DataFrame:
    """Run the named SQL statement in DuckDB and return its result."""
    return database(folder).sql(STATEMENTS[name]).df()


def make_string_df(spark, columns: str, *rows) -> DataFrame:
    """Create a DataFrame of string columns from space-separated column names."""
    return create_literal_df(
        spark, rows, ", ".join(f"{column} string" for column in columns.split())
    )


def override_tables(spark, folder: str, **overrides: DataFrame) -> ChainMap:
    """Return the catalog in `folder` with the given tables overridden."""
    return ChainMap(overrides, FolderTableStore(spark, folder))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in result order, with timestamps converted to naive UTC."""

    def normalize_value(value):
        return (
            datetime(*value.utctimetuple()[:6])
            if isinstance(value, datetime)
            else value
        )

    return list(
        zip(
            *(
                map(normalize_value, column.to_pylist())
                for column in df.toArrow().columns
            )
        )
    )


def assert_rows_equal(
    actual: DataFrame | list, expected: DataFrame | list, ordered: bool = False
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, within floating-point tolerance."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row!r:.600} instead of {expected_row!r:.600}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    expected = database(folder).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} instead of {expected.columns} {types}"
    assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so that floating-point error does not affect row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]
