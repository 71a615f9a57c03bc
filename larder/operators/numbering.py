"""Consecutive, globally ordered row numbers without a single-partition sort.

Rows are range-partitioned on the first sort key using sampled boundaries. Counting the rows per range scans only that
key and yields each range's starting offset. The full rows are then read and shuffled once, with one range per task.

If a frequent value skews a range, the boundaries are recomputed on the first few keys. Ranges that remain skewed are
repartitioned on all keys, with the source partition id as a salt to distribute identical rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    transform,
    when,
)

from larder.functions.sql import identifier
from larder.sources.scratch import stage

MIN_ROWS_PER_RANGE = 2_000
MAX_ROWS_PER_RANGE = 250_000
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 30
MIN_SAMPLES = 2_000
# Boundaries need not be actual key values, so only a prefix of each sampled string is collected.
BOUNDARY_CHARS = 64
# A range is skewed if its row count exceeds this multiple of the target size.
SKEW_FACTOR = 2
# Number of leading sort keys to partition on in the first and second attempts.
KEY_DEPTHS = (1, 3)
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class _Ranges:
    of_row: Column
    sizes: list[int]


def assign_row_ids(
    df: DataFrame,
    order_by: str,
    tiebreak: Sequence[str] = (),
    name: str = "id",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return a 1-based row number column called `name`, followed by `columns` (all columns by default).

    Keys and columns are SQL expressions, and the leading keys must be string or numeric. Rows are sorted ascending
    with nulls last, by `order_by` and then `tiebreak`. Rows that tie on every key get consecutive numbers. `df` is
    evaluated more than once, so it must be deterministic.
    """
    keys = [order_by, *tiebreak]
    order = [expr(key).asc_nulls_last() for key in keys]
    output_columns = [expr(column) for column in columns or map(identifier, df.columns)]

    row_count = df.count()
    num_partitions = task_count(
        row_count, df.sparkSession.sparkContext.defaultParallelism, MIN_ROWS_PER_RANGE
    )
    target_size = math.ceil(row_count / num_partitions)
    for depth in KEY_DEPTHS:
        ranges = _compute_ranges(df, keys[:depth], row_count, num_partitions)
        skew_flags = [size > SKEW_FACTOR * target_size for size in ranges.sizes]
        if not any(skew_flags):
            sorted_df, row_number = _sort_by_range(df, ranges, order)
            return sorted_df.select(row_number.alias(name), *output_columns)

    is_skewed = _literal_array(skew_flags, "boolean")[ranges.of_row]
    unskewed_sizes = [
        0 if skewed else size for size, skewed in zip(ranges.sizes, skew_flags)
    ]
    num_skewed_partitions = SKEW_FACTOR * math.ceil(
        (row_count - sum(unskewed_sizes)) / target_size
    )
    unskewed_df, row_number = _sort_by_range(df.filter(~is_skewed), ranges, order)
    skewed_df, skewed_row_number = _sort_by_all_keys(
        df.filter(is_skewed), num_skewed_partitions, order
    )
    unskewed_offset = _row_offsets(unskewed_sizes)[ranges.of_row]
    return unskewed_df.select(row_number.alias(name), *output_columns).union(
        skewed_df.select(unskewed_offset + skewed_row_number, *output_columns)
    )


def task_count(row_count: int, parallelism: int, min_rows: int) -> int:
    """Return enough partitions for each to fit in memory, and to use the whole cluster if there are enough rows."""
    tasks_for_parallelism = min(parallelism, row_count // min_rows)
    tasks_for_memory = math.ceil(row_count / MAX_ROWS_PER_RANGE)
    return min(MAX_RANGES, max(1, tasks_for_parallelism, tasks_for_memory))


def _compute_ranges(
    df: DataFrame, keys: Sequence[str], row_count: int, num_ranges: int
) -> _Ranges:
    """Compute up to `num_ranges` ranges of roughly equal size. The sample size depends only on `num_ranges`."""
    if num_ranges == 1:
        return _Ranges(lit(0), [row_count])
    dtypes = (dtype for _, dtype in df.selectExpr(*keys).dtypes)
    truncated = [
        f"left({key}, {BOUNDARY_CHARS})" if dtype == "string" else key
        for key, dtype in zip(keys, dtypes)
    ]
    fraction = min(1.0, max(MIN_SAMPLES, num_ranges * SAMPLES_PER_RANGE) / row_count)
    key = _nulls_last(keys)
    sample_df = df.select(_nulls_last(truncated)).sample(fraction, seed=0)
    sample = sorted(row[0] for row in sample_df.collect())
    boundaries = sorted(
        {sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)}
    )
    range_id = _bisect_right(
        key, [boundary.asDict() for boundary in boundaries], sample_df.dtypes[0][1]
    )
    return _Ranges(range_id, _count_by(df, range_id, len(boundaries) + 1))


def _nulls_last(keys: Sequence[str]) -> Column:
    return expr(
        f"struct({', '.join(f'{key} IS NULL AS null_{n}, {key} AS key_{n}' for n, key in enumerate(keys))})"
    )


def _bisect_right(key: Column, boundaries: list, key_type: str) -> Column:
    """Count the sorted boundaries that are less than or equal to `key`, using binary search."""
    bounds = _literal_array(boundaries, key_type)
    steps = _literal_array(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def binary_search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(value >= get(bounds, index + step - 1), index + step).otherwise(
                index
            )

        return aggregate(steps, lit(0), advance)

    # Wrap the key in a one-element array so it is evaluated once rather than at every step.
    return transform(array(key), binary_search)[0]


def _sort_by_range(
    df: DataFrame, ranges: _Ranges, order: list[Column]
) -> tuple[DataFrame, Column]:
    """Return `df` sorted with one partition per range, and a row number column that is stable across task retries."""
    sorted_df = df.repartitionById(
        len(ranges.sizes), ranges.of_row
    ).sortWithinPartitions(order)
    return (
        sorted_df,
        _row_offsets(ranges.sizes)[spark_partition_id()] + _row_number_in_partition(),
    )


def _sort_by_all_keys(
    df: DataFrame, num_partitions: int, order: list[Column]
) -> tuple[DataFrame, Column]:
    """Return `df` sorted with Spark's range partitioning, and a row number column.

    The result is materialized because the partition boundaries vary between runs.
    """
    sorted_df = stage(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(num_partitions, *order, "_origin")
        .sortWithinPartitions(order)
        .withColumns(
            {"_partition": spark_partition_id(), "_place": _row_number_in_partition()}
        ),
        "sorted_rows",
    )
    partition_id = col("_partition")
    return sorted_df, _row_offsets(_count_by(sorted_df, partition_id, num_partitions))[
        partition_id
    ] + col("_place")


def _count_by(df: DataFrame, partition_id: Column, num_partitions: int) -> list[int]:
    counts = dict(df.groupBy(partition_id.alias("slot")).count().collect())
    return [counts.get(index, 0) for index in range(num_partitions)]


def _row_offsets(sizes: list[int]) -> Column:
    return _literal_array([0, *accumulate(sizes)], "bigint")


def _row_number_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1


def _literal_array(values: list, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
