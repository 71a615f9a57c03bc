"""Distributed suffix ranking by prefix doubling (Manber and Myers, 1993), with one round of Spark sorts per doubling.

A suffix's rank over 2h bytes is the rank of a pair: its own rank over h bytes and that of the suffix starting h bytes
later. A suffix is dropped as soon as its rank is unique, and iteration stops at the target length.

The suffix array is sparse. Each text has an alignment, a position with the same relative offset in any two identical
windows, and only suffixes a whole number of strides from it are ranked. The final round covers the windows in
between by combining the rank of each window's core with the remaining bytes at its two ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    substr,
    xxhash64,
)

from larder.sources.scratch import Workspace

# Target number of strides per window. Short windows can have up to twice as many.
STRIDES_PER_WINDOW = 8


def repeated_windows(texts: DataFrame, length: int, workspace: Workspace) -> DataFrame:
    """Return the `first` and `last` start offsets of duplicate `length`-byte windows for each text that has any.

    `texts` must have a unique `text_id`, binary `data`, an `alignment`, and an `is_copied` flag marking rows that
    represent several identical texts.
    """
    stride = max(1, length // STRIDES_PER_WINDOW)
    # Total length of the full strides that every window contains, regardless of its offset.
    core_length = (length - stride + 1) // stride * stride
    starts = sequence(
        col("alignment") % stride, octet_length("data") - stride, lit(stride)
    )
    suffixes = texts.select(
        "text_id", "is_copied", "data", explode(starts).alias("position")
    )
    suffixes = suffixes.withColumn(
        "prefix", _slice_bytes(col("position"), lit(stride))
    ).drop("data")

    ranks = _rerank(suffixes, ["prefix"], workspace)
    prefix_length = stride
    while prefix_length < core_length and not ranks.isEmpty():
        offset = min(prefix_length, core_length - prefix_length)
        pairs = workspace.stage(_pair_ranks(ranks, offset), "rank_pairs")
        workspace.release(ranks)
        ranks = _rerank(pairs, ["head", "tail"], workspace)
        prefix_length = prefix_length + offset
        workspace.release(pairs)

    windows = _candidate_windows(texts, ranks, length, stride, core_length)
    keys = ["head", "ends"]
    duplicates = windows.join(
        workspace.stage(_find_duplicate_keys(windows, keys), "shared_windows"),
        keys,
        "left_semi",
    )
    bounds = duplicates.groupBy("text_id").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    return workspace.stage(bounds, "repeats")


def _slice_bytes(position: Column, length: Column) -> Column:
    return substr("data", position + 1, length)


def _find_duplicate_keys(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Return the values of `keys` that occur more than once. Aggregating first avoids skew from hot keys."""
    counts = suffixes.groupBy(*keys).agg(
        F.sum(1 + col("is_copied").cast("int")).alias("count")
    )
    return counts.filter(col("count") > 1).select(*keys)


def _rerank(suffixes: DataFrame, keys: list[str], workspace: Workspace) -> DataFrame:
    """Replace `keys` with an order-preserving `rank` and drop suffixes whose key is unique."""
    sorted_keys = _find_duplicate_keys(suffixes, keys).orderBy(*keys)
    key_ranks = workspace.stage(
        sorted_keys.withColumn("rank", monotonically_increasing_id()), "order"
    )
    ranks = workspace.stage(
        suffixes.join(key_ranks, keys).select(
            "text_id", "is_copied", "position", "rank"
        ),
        "ranks",
    )
    workspace.release(key_ranks)
    return ranks


def _pair_ranks(ranks: DataFrame, offset: int) -> DataFrame:
    """Pair each suffix's rank (`head`) with the rank `offset` bytes later (`tail`).

    Suffixes whose tail was already dropped as unique are dropped too.
    """
    offset_window = (
        Window.partitionBy("text_id").orderBy("position").rangeBetween(offset, offset)
    )
    pairs = ranks.withColumn(
        "tail", first("rank").over(offset_window)
    ).withColumnRenamed("rank", "head")
    return pairs.filter(col("tail").isNotNull())


def _candidate_windows(
    texts: DataFrame, ranks: DataFrame, length: int, stride: int, core_length: int
) -> DataFrame:
    """Return the windows around each duplicate core, keyed by its rank (`head`) and a hash of the rest (`ends`)."""
    position, lead = col("position"), col("lead")
    cores = ranks.join(texts.select("text_id", "data"), "text_id")
    windows = cores.withColumn("lead", explode(lit(list(range(stride)))))
    windows = windows.filter(
        (position - lead).between(0, octet_length("data") - length)
    )
    ends_hash = xxhash64(
        lead,
        _slice_bytes(position - lead, lead),
        _slice_bytes(position + core_length, length - core_length - lead),
    )
    start = (position - lead).alias("position")
    return windows.select(
        "text_id",
        "is_copied",
        start,
        col("rank").alias("head"),
        ends_hash.alias("ends"),
    )
