"""Connected components via iterative hooking and pointer jumping, without collecting any node's adjacency list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from larder.sources.scratch import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Given (`node`, `other`) edges, map each non-root `node` to its `root`, the smallest node in its component."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "parent"
    )
    links = workspace.stage(
        edges.filter(col("node") != col("other")).select(*endpoints), "links"
    )
    while True:
        min_parents = workspace.stage(
            links.groupBy("node").agg(F.min("parent").alias("lowest")), "lowest"
        )
        # Keep each node's smallest parent and hook its other parents to that one.
        is_extra_parent = col("parent") != col("lowest")
        hooked = links.join(min_parents, "node").select(
            when(is_extra_parent, col("parent")).otherwise(col("node")).alias("node"),
            col("lowest").alias("parent"),
            is_extra_parent.alias("moved"),
        )
        with_grandparents = hooked.join(
            min_parents.toDF("parent", "grandparent"), "parent", "left"
        )
        has_changed = F.max(col("moved") | col("grandparent").isNotNull()).alias(
            "moved"
        )
        next_links = with_grandparents.groupBy(
            "node", coalesce("grandparent", "parent").alias("parent")
        ).agg(has_changed)
        previous_links = links
        links = workspace.stage(next_links, "links")
        workspace.release(previous_links, min_parents)
        if links.filter("moved").isEmpty():
            return links.select("node", col("parent").alias("root"))
