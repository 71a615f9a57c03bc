"""Exact quantiles per group, for groups of any size.

Spark's `percentile` keeps all distinct values of a group in one task's memory. This module instead counts equal
values before the shuffle and partitions the counts into narrow value ranges (bands). Only a group's per-band totals
go to a single task. They identify the bands that contain the quantile positions, and only those bands are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from larder.operators.joins import join_large
from larder.operators.reshape import unpivot_columns

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A band spans about 1% of its values' magnitude. All finite doubles fit in fewer than 270,000 bands.
BANDS_PER_DOUBLING = 64
_SMALLEST_EXPONENT = -1075
_BAND = f"""coalesce(
    CAST(signum(value) * floor((log2(abs(value)) - ({_SMALLEST_EXPONENT})) * {BANDS_PER_DOUBLING}) AS INT), 0)"""

_TOTALS = ("row_count", "known_count", "zero_count", "mean", "min", "max")


def describe_values(
    long_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float] = MEDIAN
) -> DataFrame:
    """Compute summary statistics of `value` per group. Values must be finite or null; a null key forms its own group.

    Returns the keys, `row_count`, `known_count` (non-null values), `zero_count`, `mean`, `min`, `max` and one
    column per entry of `quantiles`. The p-quantile of n values lies at position 1 + p(n - 1), interpolated
    linearly. Groups with only null values are retained, with null statistics.
    """
    positions = {
        name: f"(1 + {float(p)}D * (known_count - 1))" for name, p in quantiles.items()
    }
    histogram = (
        long_df.groupBy(*keys, "value")
        .count()
        .select(
            F.expr(_BAND).alias("band"), struct(*keys).alias("key"), "value", "count"
        )
        .repartition("band", "key")
    )
    contains_quantile = " OR ".join(
        f"(below < ceil({pos}) AND floor({pos}) <= through)"
        for pos in positions.values()
    )
    quantile_bands = (
        _add_band_bounds(histogram)
        .filter(f"known_count = 0 OR {contains_quantile}")
        .drop("through")
    )

    cumulative_counts = join_large(
        histogram, quantile_bands, ["band", "key"]
    ).selectExpr(
        "*",
        f"below + {_running_total_sql('if(value IS NULL, 0, count)', 'band, key', 'value')} AS through",
    )
    return (
        cumulative_counts.groupBy("key")
        .agg(
            *(F.expr(f"max({name}) AS {name}") for name in _TOTALS),
            *(
                F.expr(f"{_interpolation_sql(pos)} AS {name}")
                for name, pos in positions.items()
            ),
        )
        .select("key.*", *_TOTALS, *positions)
    )


def describe_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float] = MEDIAN,
) -> DataFrame:
    """Apply `describe_values` to several columns in one pass, returning one row per group and `column_name`."""
    return describe_values(
        unpivot_columns(df, columns, keys), [*keys, "column_name"], quantiles
    )


def _add_band_bounds(histogram: DataFrame) -> DataFrame:
    """Return each band with its group's totals and the range of sorted positions it covers, (`below`, `through`]."""
    bands = histogram.groupBy("band", "key").agg(
        F.expr("sum(count) AS cells"),
        F.expr("sum(if(value IS NULL, 0, count)) AS known"),
        F.expr("sum(value * count) AS total"),
        F.expr("min(value) AS lowest"),
        F.expr("max(value) AS highest"),
    )
    group_window = "OVER (PARTITION BY key)"
    return bands.selectExpr(
        "band",
        "key",
        f"{_running_total_sql('known', 'key', 'band')} - known AS below",
        f"{_running_total_sql('known', 'key', 'band')} AS through",
        f"sum(cells) {group_window} AS row_count",
        f"sum(known) {group_window} AS known_count",
        f"sum(if(band = 0, known, 0)) {group_window} AS zero_count",
        f"try_divide(sum(total) {group_window}, sum(known) {group_window}) AS mean",
        f"min(lowest) {group_window} AS min",
        f"max(highest) {group_window} AS max",
    )


def _running_total_sql(expr: str, partition_by: str, order: str) -> str:
    return f"sum({expr}) OVER (PARTITION BY {partition_by} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"


def _interpolation_sql(position: str) -> str:
    lower, upper = (
        f"min(if(through >= {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    weight = f"max({position} - floor({position}))"
    return (
        f"if({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )
