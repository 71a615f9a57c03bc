"""Sorting and top-k selection. Every sort uses a total order, so results never depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from larder.functions.sql import identifier

# Factor by which `first_n_by_id` widens the id range when it returns too few rows.
ID_RANGE_GROWTH_FACTOR = 32


def asc_sort_keys(*columns: str) -> list[Column]:
    """Return ascending sort keys (binary or numeric order) with nulls last."""
    return [asc_nulls_last(identifier(column)) for column in columns]


def desc_sort_keys(order_by: str, *tiebreak: str) -> list[Column]:
    """Return sort keys for `order_by` descending, then `tiebreak` ascending."""
    return [desc_nulls_last(identifier(order_by)), *asc_sort_keys(*tiebreak)]


def top_k(df: DataFrame, order_by: str, k: int, tiebreak: Sequence[str]) -> DataFrame:
    """Return the top `k` rows in descending order of `order_by`. Each task emits at most `k` rows."""
    return df.orderBy(desc_sort_keys(order_by, *tiebreak)).limit(k)


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the `k` most frequent non-null values of a column with their `count`, most frequent first."""
    return top_k(
        df.filter(col(column).isNotNull()).groupBy(column).count(), "count", k, [column]
    )


def first_n_numbered(
    df: DataFrame, order: Sequence[Column], n: int, row_number_column: str
) -> DataFrame:
    """Return the first `n` rows with a leading, 1-based `row_number_column`.

    Only the `n` selected rows are coalesced into a single partition.
    """
    limited_df = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return limited_df.select(
        (monotonically_increasing_id() + 1).alias(row_number_column), "*"
    )


def preview_table(table: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` rows of a catalog table, sorted by id and then its other columns, numbered in `row_no`.

    An upper bound on the id is computed first, so the full-row scan can skip nearly all of the table.
    """
    max_id = table.select("id").orderBy("id").limit(n).agg(F.max("id")).first()[0]
    candidates = table.filter(col("id") <= lit(max_id))
    order = asc_sort_keys("id", *(column for column in table.columns if column != "id"))
    return first_n_numbered(candidates, order, n, "row_no").withColumn(
        "row_no", col("row_no").cast("int")
    )


def first_n_by_id(
    df: DataFrame, min_id: int, max_id: int, n: int, tiebreak: Sequence[str]
) -> DataFrame:
    """Return the first `n` rows sorted by `id` and then `tiebreak`. Ids must lie between `min_id` and `max_id`.

    The id predicate is pushed down through joins, so the underlying scans can skip nearly all of their tables.
    """
    order = asc_sort_keys("id", *tiebreak)
    range_size = ID_RANGE_GROWTH_FACTOR * max(n, 1)
    while True:
        upper_bound = min(min_id + range_size, max_id)
        rows = df.filter(col("id") <= upper_bound).orderBy(order).limit(n).toArrow()
        if len(rows) == n or upper_bound == max_id:
            return df.sparkSession.createDataFrame(rows, df.schema)
        range_size *= ID_RANGE_GROWTH_FACTOR


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int, tiebreak: Sequence[str]
) -> DataFrame:
    """Return the `k` rows with the highest `order_by` in each group, with a 1-based `rank`.

    Large groups are limited to `k` rows per task before the shuffle. Spark does this automatically for `k` up to its
    window group limit threshold; above that, groups are first ranked within each input partition.
    """

    def rank_and_limit(input_df: DataFrame, *partition_keys: str) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(
            desc_sort_keys(order_by, *tiebreak)
        )
        return input_df.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= k
        )

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_origin", spark_partition_id()), *keys, "_origin"
        ).drop("_origin", "rank")
    return rank_and_limit(df, *keys)


def max_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum row per key, comparing non-key columns from left to right with nulls lowest."""
    value_columns = [column for column in df.columns if column not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*value_columns)).alias("_greatest"))
        .select(*keys, "_greatest.*")
    )
