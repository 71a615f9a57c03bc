"""Exact low-dimensional nearest neighbour search, using branch and bound over a hierarchical grid.

Each pool's candidates are split into cells until every cell fits in a task. A query first searches one cell, its
home cell, which gives an upper bound on its nearest distance. A cell's bounding box gives a lower bound for that
cell, so few queries need to search another. Query-candidate pairs are only enumerated within a task, so the full
set of pairs is never shuffled or materialised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from operator import add

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sqrt,
    struct,
    transform,
)

from larder.operators import cell_search
from larder.operators.joins import join_large
from larder.operators.reshape import union_all
from larder.sources.scratch import Workspace

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(cell_search)

# Number of subdivisions per axis each time a cell is split.
SPLITS = 4
# Maximum number of points, and approximate number of queries, per search.
POINTS_PER_CELL = 20_000
QUERIES_PER_SEARCH = 20_000
# At this depth, cells are narrower than the precision of a double.
MAX_DEPTH = 28


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    pool_cols: Sequence[str],
    axes: Sequence[str],
    extent: float,
    tolerance: float = 0.0,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """For each query `id`, return the `neighbour_id` and Euclidean `distance` of the nearest candidate in the same pool.

    Both tables must have `id`, the `pool_cols` and the `axes`, whose values lie between 0 and `extent`. Query ids must
    be unique. Candidates within `tolerance` of the minimum distance are tied, and ties are broken by lowest id.
    """

    def select_coordinates(df: DataFrame) -> DataFrame:
        return df.select(
            "id", *pool_cols, *(col(axis).cast("double") for axis in axes)
        ).dropna(subset=list(axes))

    with Workspace() as workspace:
        points = (
            select_coordinates(candidates)
            .groupBy(*pool_cols, *axes)
            .agg(F.min("id").alias("id"))
        )
        grid = _Grid(points, pool_cols, axes, extent, points_per_cell, workspace)
        home_cells = grid.homes(select_coordinates(queries))
        matches = grid.search(home_cells, tolerance)
        if grid.levels:
            search_radii = matches.groupBy("id").agg(
                (F.min("distance") + tolerance).alias("reach")
            )
            matches = matches.union(
                grid.search(
                    grid.others_in_reach(home_cells, search_radii, tolerance), tolerance
                )
            )

        ties = matches.withColumn(
            "least", F.min("distance").over(Window.partitionBy("id"))
        )
        ties = ties.filter(col("distance") <= col("least") + tolerance)
        tiebreak_aggs = F.min("neighbour_id").alias("neighbour_id"), min_by(
            "distance", "neighbour_id"
        ).alias("distance")
        return workspace.keep(ties.groupBy("id").agg(*tiebreak_aggs), "neighbours")


class _Grid:
    """A spatial index of each pool's points in bounded-size cells. A `cell` is its depth followed by its index on each axis.

    Attributes:
        roots: The root `cell` (depth 0) of each pool, with `is_small` set if it is a leaf that needs no splitting.
        levels: For each depth, the cells that were split, each with an array of its child cells in `parts`.
        points: Each point with the leaf `cell` that contains it.
    """

    def __init__(
        self,
        points: DataFrame,
        pool_cols: Sequence[str],
        axes: Sequence[str],
        extent: float,
        points_per_cell: int,
        workspace: Workspace,
    ):
        self.pool = list(pool_cols)
        self.key = [*pool_cols, "cell"]
        self.axes = axes
        self.extent = extent
        self.work = workspace

        def build_corner(agg_fn) -> Column:
            return struct(*(agg_fn(axis).alias(axis) for axis in axes))

        cell_stats = (
            build_corner(F.min).alias("low"),
            build_corner(F.max).alias("high"),
            F.min(struct(*axes)).alias("sample"),
        )
        children = collect_list(
            struct("cell", "is_small", "low", "high", "sample")
        ).alias("parts")
        self.levels, leaf_points = [], []
        for depth in range(MAX_DEPTH + 1):
            points = workspace.stage(points, "points").withColumn(
                "cell", self._cell(depth)
            )
            is_leaf = (count("*") <= points_per_cell) | lit(depth == MAX_DEPTH)
            cells = points.groupBy(
                *self.key, self._cell(max(depth - 1, 0)).alias("parent")
            )
            cells = cells.agg(is_leaf.alias("is_small"), *cell_stats)
            if depth:
                cells = workspace.stage(cells, "cells")
                self.levels.append(
                    workspace.stage(
                        cells.groupBy(*pool_cols, col("parent").alias("cell")).agg(
                            children
                        ),
                        "parts",
                    )
                )
            else:
                cells = self.roots = workspace.stage(
                    cells.select(*self.key, "is_small"), "cells"
                )
            oversized_cells = cells.filter("NOT is_small").select(*self.key)
            leaf_points.append(points.join(oversized_cells, self.key, "left_anti"))
            if oversized_cells.isEmpty():
                break
            points = points.join(oversized_cells, self.key, "left_semi").drop("cell")
        self.points = union_all(leaf_points)

    def homes(self, queries: DataFrame) -> DataFrame:
        """Assign each query its home `cell`: the leaf reached by always descending into the nearest child."""
        child_distances = transform(
            "parts",
            lambda child: struct(self._gap(child).alias("gap"), child.alias("part")),
        )
        root_queries = queries.join(self.roots, self.pool)
        return self._descend(
            root_queries,
            lambda df: df.withColumn("part", array_min(child_distances)["part"]),
        )

    def others_in_reach(
        self, home_cells: DataFrame, search_radii: DataFrame, tolerance: float
    ) -> DataFrame:
        """Pair each query with every non-home leaf `cell` that could contain a point within its search radius (`reach`)."""

        def distance_to_sample(child: Column) -> Column:
            return _euclidean_norm(
                col(axis) - child["sample"][axis] for axis in self.axes
            )

        def select_children(df: DataFrame) -> DataFrame:
            radius = least(
                "reach", array_min(transform("parts", distance_to_sample)) + tolerance
            )
            children = df.withColumn("reach", radius).withColumn(
                "part", explode("parts")
            )
            return children.filter(self._gap(col("part")) <= col("reach"))

        split_pool_queries = home_cells.filter(
            col("cell") != self._cell(0)
        ).withColumnRenamed("cell", "home")
        root_queries = join_large(split_pool_queries, search_radii, "id").withColumns(
            {"cell": self._cell(0), "is_small": lit(False)}
        )
        return self._descend(
            self.work.stage(root_queries, "reaches"), select_children
        ).filter("cell <> home")

    def search(self, query_cells: DataFrame, tolerance: float) -> DataFrame:
        """Run `contenders` for each query in each of its assigned cells. Cells with many queries are salted to avoid skew."""
        cell_loads = query_cells.groupBy(*self.key).agg(
            ceil(count("*") / QUERIES_PER_SEARCH).alias("slices")
        )
        cell_loads = self.work.stage(
            cell_loads.withColumn("cell_no", monotonically_increasing_id()), "loads"
        )

        def group_by_salted_cell(df: DataFrame, salt_expr: str):
            salted_df = df.join(cell_loads, self.key).withColumn(
                "slice", expr(salt_expr)
            )
            return salted_df.select(
                col("cell_no").alias("cell"), "slice", "id", *self.axes
            ).groupBy("cell", "slice")

        query_groups = group_by_salted_cell(query_cells, "pmod(xxhash64(id), slices)")
        point_groups = group_by_salted_cell(
            self.points, "explode(sequence(0L, slices - 1))"
        )
        id_types = (
            df.schema["id"].dataType.simpleString() for df in (query_cells, self.points)
        )
        schema = "id {}, neighbour_id {}, distance double".format(*id_types)
        matches = query_groups.cogroup(point_groups).applyInArrow(
            partial(cell_search.contenders, self.axes, tolerance), schema
        )
        return self.work.stage(matches, "contenders")

    def _descend(
        self, query_cells: DataFrame, select_children: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Route queries from root cells to leaf cells. `select_children` picks each `part` of `parts` to descend into."""
        leaf_queries = [query_cells.filter("is_small")]
        for level in self.levels:
            children = select_children(
                query_cells.filter("NOT is_small").join(level, self.key)
            )
            children = children.withColumns(
                {name: col("part")[name] for name in ("cell", "is_small")}
            )
            query_cells = self.work.stage(
                children.select(query_cells.columns), "visits"
            )
            leaf_queries.append(query_cells.filter("is_small"))
        return union_all(leaf_queries)

    def _cell(self, depth: int) -> Column:
        indices = (
            floor(col(axis) / self.extent * float(SPLITS**depth))
            for axis in self.axes
            if depth
        )
        return array(lit(depth), *indices).cast("array<bigint>")

    def _gap(self, child: Column) -> Column:
        """Return the distance from a query to the bounding box of a child cell's points, or 0 if it is inside."""
        low, high = child["low"], child["high"]
        return _euclidean_norm(
            greatest(low[axis] - col(axis), col(axis) - high[axis], lit(0.0))
            for axis in self.axes
        )


def _euclidean_norm(offsets: Iterable[Column]) -> Column:
    return sqrt(reduce(add, (offset * offset for offset in offsets)))
