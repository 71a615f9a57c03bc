"""Executor-side part of `nearest_neighbours`: search the points of one grid cell for a batch of queries."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# Points are bisected until the point count or the number of unpruned query-point pairs is within its threshold.
SMALL_POINT_COUNT = 64
SMALL_PAIR_COUNT = 16_384


def contenders(
    axes: Sequence[str], tolerance: float, queries: pa.Table, points: pa.Table
) -> pa.Table:
    """For each query `id`, return the `neighbour_id` and `distance` of its nearest point and any that could win a tie."""
    points = points.sort_by("id")
    query_coords, point_coords = (
        np.stack([table[axis].to_numpy() for axis in axes])
        for table in (queries, points)
    )
    min_distances = np.full(len(queries), np.inf)
    matches = []

    def search_node(query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        node_queries = query_coords[:, query_idx]
        node_points = point_coords[:, point_idx]
        low = node_points.min(axis=1, keepdims=True)
        high = node_points.max(axis=1, keepdims=True)
        query_idx = query_idx[
            _euclidean_norm(node_queries - node_queries.clip(low, high))
            <= min_distances[query_idx] + tolerance
        ]
        if (
            len(point_idx) <= SMALL_POINT_COUNT
            or len(query_idx) * len(point_idx) <= SMALL_PAIR_COUNT
        ):
            distances = _euclidean_norm(
                query_coords[:, query_idx, None] - node_points[:, None, :]
            )
            # Points are sorted by id and ties go to the lowest id, so a point farther than an earlier one is never chosen.
            running_min = np.minimum.accumulate(distances, axis=1)
            min_distances[query_idx] = np.minimum(
                min_distances[query_idx], running_min[:, -1]
            )
            rows, columns = np.nonzero(
                (distances == running_min)
                & (distances <= min_distances[query_idx, None] + tolerance)
            )
            matches.append(
                (query_idx[rows], point_idx[columns], distances[rows, columns])
            )
            return
        split_axis = np.argmax(high - low)
        lower, upper = map(
            np.sort, np.array_split(point_idx[np.argsort(node_points[split_axis])], 2)
        )
        # Search each query's own half first, which usually allows the other half to be pruned.
        is_lower = (
            query_coords[split_axis, query_idx] < point_coords[split_axis, upper].min()
        )
        search_node(query_idx[is_lower], lower)
        search_node(query_idx, upper)
        search_node(query_idx[~is_lower], lower)

    search_node(np.arange(len(queries)), np.arange(len(points)))
    query_rows, point_rows, distance = map(np.concatenate, zip(*matches))
    pairs = pa.table(
        {
            "id": queries["id"].take(query_rows),
            "neighbour_id": points["id"].take(point_rows),
            "distance": distance,
        }
    )
    return pairs.filter(distance <= min_distances[query_rows] + tolerance)


def _euclidean_norm(offsets: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(offset * offset for offset in offsets))
