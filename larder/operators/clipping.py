"""Sigma clipping: per-group means with iterative outlier removal.

Values are first aggregated into a histogram. A group with few distinct values is then collected into an array, and
all of its passes run within that row. Larger groups stay distributed and cost one job per pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from larder.sources.scratch import stage

MAX_VALUES_PER_ROW = 50_000


@dataclass(frozen=True)
class ClippingRule:
    """Clipping settings. Each pass drops values more than `sigmas` sample standard deviations plus `slack` from the mean."""

    sigmas: float = 3.0
    slack: float = 1e-6
    max_passes: int = 10

    def keeps(
        self, value: Column, size: Column, mean: Column, sum_squares: Column
    ) -> Column:
        """Return whether `value` is retained by a pass over `size` values with the given sum of squared deviations."""
        return (
            F.abs(value - mean)
            <= self.sigmas * sqrt(sum_squares / greatest(size - 1, lit(1))) + self.slack
        )


def clipped_means(
    df: DataFrame,
    key: str,
    column: str,
    rule: ClippingRule,
    max_values_per_row: int = MAX_VALUES_PER_ROW,
) -> DataFrame:
    """Return the count and mean of each non-null key's non-null values, before and after clipping.

    The columns are `size` and `raw_mean` before, `kept` and `clipped_mean` after, and `passes`, the number of
    passes that dropped at least one value.
    """
    values = (
        df.select(key, column)
        .toDF("key", "value")
        .filter("key IS NOT NULL AND value IS NOT NULL")
    )
    histogram = stage(
        values.groupBy("key", "value").agg(count("*").alias("weight")), "histogram"
    )
    large_keys = (
        histogram.groupBy("key").count().filter(col("count") > max_values_per_row)
    )
    if large_keys.isEmpty():
        result = _clip_in_arrays(histogram, rule)
    else:
        large_groups = stage(
            histogram.join(large_keys, "key", "left_semi"), "large_groups"
        )
        result = _clip_in_arrays(
            histogram.join(large_keys, "key", "left_anti"), rule
        ).unionByName(_clip_distributed(large_groups, rule))
    return result.select(
        col("key").alias(key), "size", "kept", "passes", "raw_mean", "clipped_mean"
    )


def _size_and_mean(size_alias: str, mean_alias: str) -> list[Column]:
    return [
        F.sum("weight").alias(size_alias),
        expr("sum(weight * value) / sum(weight)").alias(mean_alias),
    ]


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _clip_in_arrays(histogram: DataFrame, rule: ClippingRule) -> DataFrame:
    def run_pass(state: Column, pass_number: Column) -> Column:
        def update_state(retained: Column) -> Column:
            return _named_struct(
                kept=retained,
                passes=when(
                    F.size(retained) < F.size(state.kept), pass_number
                ).otherwise(state.passes),
            )

        has_converged = state.passes < pass_number - 1
        return when(has_converged, state).otherwise(
            _with_retained_values(state.kept, rule, update_state)
        )

    groups = histogram.groupBy("key").agg(
        *_size_and_mean("size", "raw_mean"),
        collect_list(struct("value", "weight")).alias("entries"),
    )
    pass_numbers = lit(list(range(1, rule.max_passes + 1))).cast("array<int>")
    clipped = groups.withColumn(
        "last",
        aggregate(
            pass_numbers, _named_struct(kept=col("entries"), passes=lit(0)), run_pass
        ),
    )
    totals = _with_totals(
        col("last.kept"), lambda size, mean: _named_struct(kept=size, clipped_mean=mean)
    )
    return clipped.withColumn("totals", totals).select(
        "key", "size", "raw_mean", "last.passes", "totals.*"
    )


def _with_totals(entries: Column, finish: Callable[[Column, Column], Column]) -> Column:
    """Return `finish(size, mean)` for an array of weighted values, aggregating the array only once."""
    return aggregate(
        entries,
        _named_struct(size=lit(0).cast("bigint"), total=lit(0.0)),
        lambda acc, entry: _named_struct(
            size=acc.size + entry.weight, total=acc.total + entry.weight * entry.value
        ),
        lambda acc: finish(acc.size, try_divide(acc.total, acc.size)),
    )


def _with_retained_values(
    entries: Column, rule: ClippingRule, finish: Callable[[Column], Column]
) -> Column:
    """Run one clipping pass over an array of weighted values and apply `finish` to the retained entries."""

    def clip(size: Column, mean: Column) -> Column:
        return aggregate(
            entries,
            lit(0.0),
            lambda acc, entry: acc + entry.weight * (entry.value - mean) ** 2,
            lambda sum_squares: finish(
                F.filter(
                    entries,
                    lambda entry: rule.keeps(entry.value, size, mean, sum_squares),
                )
            ),
        )

    return _with_totals(entries, clip)


def _clip_distributed(histogram: DataFrame, rule: ClippingRule) -> DataFrame:
    """Clip large groups. Retained values always form an interval, so each pass stages only group bounds and totals."""
    aggregates = [
        *_size_and_mean("kept", "clipped_mean"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    initial_state = stage(
        histogram.groupBy("key").agg(*aggregates, lit(0).alias("passes")), "clipping"
    )
    state = initial_state
    for pass_number in range(1, rule.max_passes + 1):
        active_groups = state.filter(col("passes") == pass_number - 1)
        if active_groups.isEmpty():
            break
        entries = histogram.join(active_groups, "key").filter(
            "value BETWEEN low AND high"
        )
        sum_squares = entries.groupBy("key").agg(
            expr("sum(weight * pow(value - clipped_mean, 2)) AS squares")
        )
        is_retained = rule.keeps(
            col("value"), col("kept"), col("clipped_mean"), col("squares")
        )
        retained_stats = (
            entries.join(sum_squares, "key")
            .filter(is_retained)
            .groupBy("key")
            .agg(*aggregates)
        )
        updated_groups = (
            active_groups.selectExpr("key", "kept AS before", "passes")
            .join(retained_stats, "key", "left")
            .fillna({"kept": 0})
            .withColumn("passes", expr("passes + INT(kept < before)"))
        )
        state = stage(
            state.filter(col("passes") < pass_number - 1).unionByName(
                updated_groups.drop("before")
            ),
            "clipping",
        )
    raw_stats = initial_state.selectExpr(
        "key", "kept AS size", "clipped_mean AS raw_mean"
    )
    return raw_stats.join(state, "key").drop("low", "high")
