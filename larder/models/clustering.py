"""k-means with two guarantees that MLlib does not provide: no empty clusters and converged assignments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    expr,
    lit,
    max_by,
)

from larder.errors import TrainingError
from larder.functions.sql import array_of, identifier, double_literal

# Clustering has converged when another iteration would reassign at most this fraction of the points.
MAX_UNCONVERGED_FRACTION = 0.01
MAX_REFINEMENTS = 200

Centres = list[Sequence[float]]


def assign_clusters(
    points: DataFrame, columns: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Add a zero-based `cluster` index to each point. Identical points are assigned to the same cluster.

    Fewer than `k` clusters are used only if there are fewer than `k` distinct points.
    """
    coordinates = points.select(*columns)
    if coordinates.isEmpty():
        return points.withColumn("cluster", lit(0))
    vectors = coordinates.select(array_to_vector(array(*columns)).alias("features"))
    centres = [
        centre.tolist()
        for centre in KMeans(k=k, seed=seed).fit(vectors).clusterCenters()
    ]
    return points.withColumn(
        "cluster", _nearest_centre(columns, refine_centres(coordinates, centres, k))
    )


def refine_centres(coordinates: DataFrame, centres: Centres, k: int) -> Centres:
    """Run Lloyd's algorithm from `centres` until convergence, reseeding empty clusters at the farthest points."""
    columns = coordinates.columns
    for _ in range(MAX_REFINEMENTS):
        assignment = _nearest_centre(columns, centres)
        means = [
            list(row[1:])
            for row in sorted(
                coordinates.groupBy(assignment.alias("cluster")).avg(*columns).collect()
            )
        ]
        if len(means) < k and len(means) < coordinates.distinct().limit(k).count():
            farthest_point = max_by(
                array(*columns), array_min(_squared_distances(columns, means))
            )
            means.append(coordinates.agg(farthest_point).first()[0])
        else:
            is_reassigned = (assignment != _nearest_centre(columns, means)).cast("int")
            if (
                coordinates.agg(avg(is_reassigned)).first()[0]
                <= MAX_UNCONVERGED_FRACTION
            ):
                return centres
        centres = means
    raise TrainingError(f"the clustering did not settle within {MAX_REFINEMENTS} steps")


def _squared_distances(columns: Sequence[str], centres: Centres) -> Column:
    def squared_distance(centre: Sequence[float]) -> str:
        deltas = (
            f"({identifier(column)} - {double_literal(value)})"
            for column, value in zip(columns, centre)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return expr(array_of(map(squared_distance, centres)))


def _nearest_centre(columns: Sequence[str], centres: Centres) -> Column:
    distances = _squared_distances(columns, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
