"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each task processes one
block-shard pair and sorts the shard once per dimension. Each query scans the sorted lists from the highest-scoring
end, scores every vector it encounters, and stops when the upper bound at the current depth falls below its kth score.
A task emits at most k rows per query and shard. Vectors are quantised to integers, so scores and ties are exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from larder.sources.scratch import stage

# Vector components per shard or block, e.g. 8,192 vectors of 64 dimensions.
BLOCK_VALUES = 1 << 19
# Up to this squared norm, every inner product fits in 64 bits.
MAX_SQUARED_NORM = 2.0**62


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: int = 256,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A component x is quantised to
    floor(`scale` * x), and the score is the inner product. Ties are broken by ascending `vec_id`, and candidates with
    the query's own ID are excluded.

    Rows with a null ID or vector, a null or non-finite component, or a norm that could overflow a 64-bit score are
    dropped. Shorter vectors are zero-padded. Duplicate candidates are retained, queries are deduplicated, and distinct
    queries sharing an ID are ranked separately. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = stage(_with_serial_ids(_quantise(queries, scale).distinct()), "queries")
    candidates = stage(_with_serial_ids(_quantise(candidates, scale)), "candidates")
    n_blocks, n_shards = (
        _count_required_parts(vectors, block_values)
        for vectors in (queries, candidates)
    )
    query_blocks = queries.select(
        _hash_partition_id(n_blocks).alias("block"),
        _explode_partition_ids(n_shards).alias("shard"),
        "*",
    )
    candidate_shards = candidates.select(
        _explode_partition_ids(n_blocks).alias("block"),
        _hash_partition_id(n_shards).alias("shard"),
        "*",
    )

    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        candidate_shards.groupBy("block", "shard")
    )
    matches = cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k),
        "serial long, query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("serial").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """Index of a shard's vectors, sorted in ascending and descending order along each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        ascending = np.argsort(vectors.T, axis=1, kind="stable")
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k IDs, their scores, and the depth to which the lists were scanned."""
        dimensions = np.flatnonzero(query) if query.any() else np.array([0])
        directions = (query[dimensions] > 0).astype(int)
        weights = query[dimensions].tolist()
        unseen = self.ids != query_id
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        depth = 0
        while unseen.any():
            # Doubling the depth takes few array operations and scans at most twice as far as needed.
            entries = self._lists[directions, dimensions, depth : 2 * depth + k]
            depth += entries.shape[1]
            is_scanned = np.zeros(len(unseen), bool)
            is_scanned[entries] = True
            rows = np.flatnonzero(is_scanned & unseen)
            unseen[rows] = False
            ids, scores = _top_k(
                np.append(ids, self.ids[rows]),
                np.append(scores, self.vectors[rows] @ query),
                k,
            )
            frontier = self.vectors[entries[:, -1], dimensions].tolist()
            # Use a strict comparison: an unseen vector matching the kth score could still win the tie-break on ID.
            if len(ids) == k and sum(
                weight * value for weight, value in zip(weights, frontier)
            ) < int(scores[-1]):
                break
        return ids, scores, depth


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    n_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 0
            for table in (block, shard)
        ),
    )
    index = SortedLists(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], n_dims))
    results = {"serial": [], "query_id": [], "vec_id": [], "score": []}
    queries = zip(
        block["serial"].to_pylist(),
        block["vec_id"].to_pylist(),
        _to_matrix(block["vector"], n_dims),
    )
    for serial, query_id, query in queries:
        ids, scores, _ = index.search(query, query_id, k)
        results["serial"] += [serial] * len(ids)
        results["query_id"] += [query_id] * len(ids)
        results["vec_id"] += ids.tolist()
        results["score"] += scores.tolist()
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in results.items()}
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _quantise(vectors: DataFrame, scale: int) -> DataFrame:
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # This comparison also rejects null, infinity and NaN (which Spark orders above every number).
    is_valid = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) <= MAX_SQUARED_NORM
    )
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_valid)
    floored = transform(scaled, lambda x: floor(x))
    return valid_vectors.select(col("vec_id").cast("long"), floored.alias("vector"))


def _with_serial_ids(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("serial", monotonically_increasing_id())


def _count_required_parts(vectors: DataFrame, block_values: int) -> int:
    n_vectors, n_dims = vectors.agg(count("*"), F.max(size("vector"))).first()
    return max(1, min(n_vectors, math.ceil(n_vectors * (n_dims or 1) / block_values)))


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("serial"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))
