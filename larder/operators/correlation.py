"""Pearson correlations between the columns of a table, computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from larder.functions.sql import array_of, identifier, literal
from larder.operators import pair_moments

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(pair_moments)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `x`, `y` and `r` for every ordered pair of `columns`, using only rows where all of them are non-null.

    `r` is null if either column is constant over those rows.
    """

    def build_entry(x: str, y: str) -> str:
        first, second = map(identifier, sorted((x, y)))
        both_vary = f"min({first}) < max({first}) AND min({second}) < max({second})"
        r = (
            "1D"
            if x == y
            else _pearson(
                f"covar_pop({first}, {second})",
                f"var_pop({first})",
                f"var_pop({second})",
            )
        )
        return f"struct({literal(x)} AS x, {literal(y)} AS y, if({both_vary}, {r}, NULL) AS r)"

    entries = array_of(build_entry(x, y) for x, y in product(columns, repeat=2))
    complete_rows = df.filter(
        " AND ".join(f"{identifier(column)} IS NOT NULL" for column in columns)
    )
    return complete_rows.selectExpr(f"{entries} AS entries").selectExpr(
        "inline(entries)"
    )


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str], min_rows: int
) -> DataFrame:
    """Return `x`, `y`, `rows` and `r` for each unordered pair of `columns` that are both non-null in at least `min_rows` rows.

    Each task pre-aggregates its rows into one set of moments per pair, so the shuffle size depends on the number of
    columns and tasks rather than the row count. `r` is null if either column is constant over the pair's rows.
    """
    names = sorted(columns)
    amounts = df.selectExpr(
        f"CAST({array_of(map(identifier, names))} AS ARRAY<DOUBLE>) AS amounts"
    )
    window = "OVER (PARTITION BY x, y)"
    partial_moments = amounts.mapInArrow(
        pair_moments.summarise, pair_moments.SCHEMA
    ).selectExpr(
        "*",
        *(
            f"mean_{side} - sum(rows * mean_{side}) {window} / sum(rows) {window} AS offset_{side}"
            for side in "xy"
        ),
    )
    pair_stats = partial_moments.groupBy("x", "y").agg(
        expr("sum(rows) AS rows"),
        expr("sum(comoment + rows * offset_x * offset_y) AS comoment"),
        expr("sum(squares_x + rows * offset_x * offset_x) AS squares_x"),
        expr("sum(squares_y + rows * offset_y * offset_y) AS squares_y"),
        expr("min(min_x) < max(max_x) AND min(min_y) < max(max_y) AS both_vary"),
    )
    names_array = array_of(map(literal, names))
    return pair_stats.filter(col("rows") >= min_rows).selectExpr(
        f"{names_array}[x] AS x",
        f"{names_array}[y] AS y",
        "rows",
        f"if(both_vary, {_pearson('comoment', 'squares_x', 'squares_y')}, NULL) AS r",
    )


def _pearson(covariance: str, variance_x: str, variance_y: str) -> str:
    """Return a SQL expression for Pearson's r, clamped to [-1, 1] because rounding can push it out of range."""
    r = f"nanvl(try_divide({covariance}, sqrt({variance_x}) * sqrt({variance_y})), NULL)"
    return f"signum({r}) * least(abs({r}), 1D)"
