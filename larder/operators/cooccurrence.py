"""Exact co-occurrence counts for product tags.

Only candidate pairs that can reach the minimum support are generated, and they are counted map-side:

- Tags below the minimum support are pruned before pairs are generated.
- A pair with support `s` still occurs after any `s - 1` products are excluded. So the `s - 1` longest tag lists
  generate no candidates, and are only checked against candidates from other lists. One huge list costs linear time.
- Other long lists are split into blocks, which are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)

from larder.operators.ranking import top_k
from larder.sources.scratch import stage

BLOCK_SIZE = 500


def frequent_pairs(
    df: DataFrame, tag_col: str, min_products: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs `tag_a` < `tag_b` that co-occur in at least `min_products` products, with `products` and `lift`.

    Lift is the ratio of the observed co-occurrence count to the count expected if the tags were independent. `df`
    must have non-null `id` and `tag_col` columns. Duplicate rows are ignored.
    """
    if min_products < 1:
        raise ValueError("min_products must be at least 1")
    product_tags = stage(
        df.select("id", col(tag_col).alias("tag")).distinct(), "held_tags"
    )
    list_sizes = product_tags.groupBy("id").count()
    is_long = col("count") > block_size
    num_products, num_long_lists = list_sizes.agg(count("*"), count_if(is_long)).first()
    longest_ids = [
        row.id
        for row in top_k(
            list_sizes, "count", min(num_long_lists, min_products - 1), ["id"]
        ).collect()
    ]

    tags = _frequent_tags(product_tags, min_products, longest_ids)
    encoded_tags = (
        product_tags.filter(~col("id").isin(longest_ids))
        .join(tags, "tag")
        .select("id", "code")
    )
    if num_long_lists > len(longest_ids):
        candidates = _candidates_by_block(
            encoded_tags, list_sizes.filter(is_long), block_size
        )
    else:
        candidates = _candidates_within_blocks(
            encoded_tags.groupBy("id").agg(collect_list("code").alias("codes"))
        )

    pair_counts = (
        candidates.groupBy("code_a", "code_b")
        .count()
        .filter(col("count") >= min_products - len(longest_ids))
    )
    for side in "ab":
        pair_counts = pair_counts.join(
            tags.toDF(*(f"{column}_{side}" for column in tags.columns)), f"code_{side}"
        )
    support = col("count") + size(array_intersect("in_longest_a", "in_longest_b"))
    return pair_counts.filter(support >= min_products).select(
        least("tag_a", "tag_b").alias("tag_a"),
        greatest("tag_a", "tag_b").alias("tag_b"),
        support.alias("products"),
        (
            support
            * float(num_products)
            / (col("holders_a").cast("double") * col("holders_b"))
        ).alias("lift"),
    )


def _frequent_tags(
    product_tags: DataFrame, min_products: int, longest_ids: list[int]
) -> DataFrame:
    """Return each frequent tag with its support (`holders`), a numeric `code` and the `longest_ids` that have it."""
    in_longest = (
        collect_list(when(col("id").isin(longest_ids), col("id")))
        if longest_ids
        else array()
    )
    tags = product_tags.groupBy("tag").agg(
        count("*").alias("holders"),
        in_longest.cast("array<bigint>").alias("in_longest"),
    )
    frequent_tags = tags.filter(col("holders") >= min_products)
    return stage(
        frequent_tags.withColumn("code", monotonically_increasing_id()), "frequent_tags"
    )


def _candidates_within_blocks(blocks: DataFrame) -> DataFrame:
    return (
        blocks.selectExpr("sort_array(codes) AS codes")
        .selectExpr("codes", "posexplode(codes) AS (place, code_a)")
        .selectExpr("code_a", "explode(slice(codes, place + 2, size(codes))) AS code_b")
    )


def _candidates_by_block(
    encoded_tags: DataFrame, long_list_sizes: DataFrame, block_size: int
) -> DataFrame:
    num_blocks = coalesce(ceil(col("count") / block_size), lit(1))
    blocks = (
        encoded_tags.join(long_list_sizes, "id", "left")
        .groupBy(
            "id",
            num_blocks.alias("blocks"),
            pmod(xxhash64("code"), num_blocks).alias("block"),
        )
        .agg(collect_list("code").alias("codes"))
    )
    left_blocks = blocks.filter("block < blocks - 1").selectExpr(
        "id",
        "block AS earlier",
        "explode(sequence(block + 1, blocks - 1)) AS later",
        "codes AS earlier_codes",
    )
    right_blocks = blocks.filter("block > 0").selectExpr(
        "id",
        "explode(sequence(0, block - 1)) AS earlier",
        "block AS later",
        "codes AS later_codes",
    )
    # Block pairs are small but expensive to expand, so fix the partition count rather than let AQE coalesce by size.
    num_partitions = int(
        encoded_tags.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = ["id", "earlier", "later"]
    cross_block_pairs = (
        left_blocks.repartition(num_partitions, *join_keys)
        .join(right_blocks.hint("merge"), join_keys)
        .selectExpr("explode(earlier_codes) AS one", "later_codes")
        .selectExpr("one", "explode(later_codes) AS other")
        .selectExpr("least(one, other) AS code_a", "greatest(one, other) AS code_b")
    )
    return _candidates_within_blocks(blocks).union(cross_block_pairs)
