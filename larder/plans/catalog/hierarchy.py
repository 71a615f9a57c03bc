"""Infer the category hierarchy from product overlap between categories."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from larder.operators.joins import distinct_product_tags
from larder.sources.scratch import Workspace
from larder.sources.stores import CatalogSource, open_catalog


def category_hierarchy(
    spark: SparkSession, source: CatalogSource, *, coverage: float = 0.9
) -> DataFrame:
    """Infer each category's parent: the smallest larger category containing at least `coverage` of its products.

    A category without a parent is a root. `depth` is the distance from a category to its `root`.
    """
    if not 0 < coverage <= 1:
        raise ValueError("coverage must be above 0 and at most 1")
    with Workspace() as workspace:
        tags = workspace.stage(
            distinct_product_tags(
                open_catalog(spark, source)["categories"], "category"
            ),
            "held",
        )
        sizes = workspace.stage(
            tags.groupBy("category").agg(count("*").alias("products")), "sizes"
        )
        parents = _infer_parents(
            workspace.stage(tags.join(sizes, "category"), "sized"),
            Fraction(str(coverage)),
        )
        return workspace.keep(
            _add_depth_and_root(sizes.join(parents, "category", "left"), workspace),
            "hierarchy",
        )


def _infer_parents(product_categories: DataFrame, coverage: Fraction) -> DataFrame:
    """Find each category's parent by self-joining on product id. Pair counts are pre-aggregated before the shuffle."""
    candidates = product_categories.selectExpr(
        "id", "category AS parent", "products AS parent_products"
    )
    pairs = product_categories.join(candidates, "id").filter(
        "products < parent_products"
    )
    overlap_counts = pairs.groupBy(
        "category", "products", "parent", "parent_products"
    ).count()
    eligible = overlap_counts.filter(
        col("count") * coverage.denominator >= col("products") * coverage.numerator
    )
    parents = eligible.groupBy("category").agg(
        F.min(struct("parent_products", "parent", "count")).alias("cover")
    )
    return parents.select(
        "category", "cover.parent", col("cover.count").alias("shared_products")
    )


def _add_depth_and_root(categories: DataFrame, workspace: Workspace) -> DataFrame:
    """Add `depth` and `root` by pointer doubling, where each iteration traverses twice as many levels as the last."""
    has_parent = col("parent").isNotNull()
    initial_columns = {
        "depth": has_parent.cast("int"),
        "root": coalesce("parent", "category"),
        "climbs": has_parent,
    }
    paths = workspace.stage(categories.withColumns(initial_columns), "paths")
    while not paths.filter("climbs").isEmpty():
        ancestors = paths.select(
            col("category").alias("root"),
            struct("depth", "root", "climbs").alias("above"),
        )
        update_exprs = (
            "depth + above.depth AS depth",
            "above.root AS root",
            "above.climbs AS climbs",
        )
        paths = workspace.stage(
            paths.join(ancestors, "root").selectExpr(
                *categories.columns, *update_exprs
            ),
            "paths",
        )
    return paths.drop("climbs")
