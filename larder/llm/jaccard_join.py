"""Near-duplicate detection using a Jaccard similarity join on word shingles, with Bayesian candidate pruning.

1. Compute a MinHash signature for each text, and collapse texts with identical shingle sets into one node.
2. Treat nodes that share an LSH band as candidates, without materializing the pairs. Each node is assigned to a block
   of bounded size with its likely matches, then replicated to the tile (block pair) formed with each block containing
   one of its candidates. Each candidate pair is compared in exactly one tile, and large clusters span many tiles.
3. Within a tile, compare signatures incrementally and prune a pair as soon as its posterior probability of reaching
   the threshold falls below the tolerance.
4. Fetch texts only for nodes that still have a candidate, and verify their pairs on the full shingle sets.

When a bucket is larger than a block, its candidates are first verified in bulk (`cliques.py`). Nodes proven similar
to each other are never compared in a tile, so a large cluster of near duplicates takes linear time.

All functions handle edge cases the same way. Null texts and texts without words match nothing. Texts are never
truncated. A null `doc_id` sorts last, and different texts with the same id are ordered by hash. Repeated rows count
as duplicates of each other. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrow_udf,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from larder.llm.cliques import clique_links, find_cliques
from larder.llm.components import connected_components
from larder.llm.corpus import (
    DOC_KEY,
    MISSING_ID,
    attach,
    with_shuffle_hash_hint,
    select_keyed_texts,
    sanitize_text,
    flatten_with_results,
)
from larder.llm.minhash import (
    SIGNATURE_TYPE,
    MinHasher,
    Similarity,
    jaccard,
    prune_pairs,
    find_candidate_pairs,
    shingle_sets,
)
from larder.sources.literals import create_literal_df
from larder.sources.scratch import Workspace

DEFAULT_SIMILARITY = Similarity()
# Target number of texts per block. A long text counts as one extra text per 1,000 shingles.
TEXTS_PER_BLOCK = 512
SHINGLES_PER_TEXT = 1000

_TILE_KEY = ["low_block", "high_block"]
_GROUP_KEY = ["clique", "home"]
_NO_CLIQUE = 0


def near_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Add `class_id` and `n_links`, the number of other rows similar to each row, to `docs`.

    A class is a connected component of the similarity graph, identified by its smallest `doc_id`. Existing columns
    with the output names are overwritten.
    """
    joined = attach(docs, _cluster_documents(docs, similarity, texts_per_block))
    class_id = _doc_id(coalesce("leader.doc", "doc"))
    return flatten_with_results(
        joined, class_id=class_id, n_links=coalesce("n_links", lit(0))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `near_duplicate_classes` class, leaving the columns unchanged."""
    clusters = _cluster_documents(docs, similarity, TEXTS_PER_BLOCK)
    is_leader = coalesce(F.col("leader") == struct(*DOC_KEY), lit(True))
    is_duplicated = coalesce(F.col("n_rows") > 1, lit(False))
    leaders = attach(docs, clusters).filter(is_leader)
    if not clusters.filter(is_leader & is_duplicated).isEmpty():
        leaders = leaders.filter(~is_duplicated).union(
            leaders.filter(is_duplicated).dropDuplicates(DOC_KEY)
        )
    return flatten_with_results(leaders)


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Run the similarity join on one representative per distinct shingle set.

    Returns the similar pairs of representatives (`left_id`, `right_id`, `jaccard`), and a mapping from `doc_id` to
    `representative_id` for every document with at least one word.
    """
    with Workspace() as workspace:
        sketches, nodes = _build_sketches(docs, similarity, workspace)
        home_buckets = _assign_home_buckets(nodes, similarity, workspace).withColumn(
            "clique", lit(_NO_CLIQUE)
        )
        tiles = _tiles_with_texts(
            docs,
            nodes,
            _assign_tiles(home_buckets, texts_per_block, workspace),
            similarity,
            workspace,
        )
        pairs = _apply_per_tile(
            tiles,
            TileComparer(similarity).pairs,
            "left long, right long, jaccard double",
        )
        pairs = pairs.select(
            _doc_id("left").alias("left_id"),
            _doc_id("right").alias("right_id"),
            "jaccard",
        )
        members = sketches.select("doc", "content").join(nodes, "content")
        members = members.select(
            _doc_id("doc").alias("doc_id"),
            _doc_id("first.doc").alias("representative_id"),
        )
        return workspace.keep(pairs, "pairs"), workspace.keep(members, "members")


class TileComparer:
    """Compares the nodes in one tile: a pair of blocks, or a block paired with itself."""

    def __init__(self, similarity: Similarity):
        self._similarity = similarity
        self._steps = similarity.pruning_steps()

    def survivors(self, tile: pa.Table) -> pa.Table:
        """Return the rows that still belong to a candidate pair after pruning."""
        return tile.take(np.unique(self._plausible(tile)))

    def pairs(self, tile: pa.Table) -> pa.Table:
        """Return the document ids and Jaccard similarity of each verified pair."""
        pairs, scores = self._verified(tile)
        ids = np.sort(tile["doc"].to_numpy()[pairs], axis=1)
        return pa.table({"left": ids[:, 0], "right": ids[:, 1], "jaccard": scores})

    def links(self, tile: pa.Table) -> pa.Table:
        """Aggregate the verified pairs per node: `n_links` counts its similar rows, and `other` is the smallest node
        in its connected component within this tile."""
        pairs, _ = self._verified(tile)
        src, dst = pairs.ravel(), pairs[:, ::-1].ravel()
        n_links = np.zeros(len(tile), np.int64)
        labels = np.arange(len(tile))
        np.add.at(n_links, src, tile["copies"].to_numpy()[dst])
        while (labels[src] != labels[dst]).any():
            np.minimum.at(labels, labels[src], labels[dst])
            labels = labels[labels]
        nodes = tile["node"].to_numpy()
        min_node_by_label = np.full(len(tile), np.iinfo(np.int64).max)
        np.minimum.at(min_node_by_label, labels, nodes)
        return pa.table(
            {"node": nodes, "other": min_node_by_label[labels], "n_links": n_links}
        ).filter(n_links > 0)

    def _plausible(self, tile: pa.Table) -> np.ndarray:
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), SIGNATURE_TYPE
        ).reshape(len(tile), -1)
        low, high = (tile[name][0].as_py() for name in _TILE_KEY)
        block_rows = (
            np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
        )
        pairs = find_candidate_pairs(
            signatures, *block_rows, self._similarity.band_rows
        )
        return prune_pairs(
            pairs[pairs[:, 0] < pairs[:, 1]] if low == high else pairs,
            signatures,
            self._steps,
        )

    def _verified(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        pairs = self._plausible(tile)
        scores = jaccard(
            pairs,
            list(
                shingle_sets(
                    tile["text"].combine_chunks(), self._similarity.shingle_words
                )
            ),
        )
        is_similar = scores >= self._similarity.threshold
        return pairs[is_similar], scores[is_similar]


def _doc_id(doc: Column | str) -> Column:
    """Map `MISSING_ID` to null. `nullif` would add a projection that stops Spark pruning unused texts from the join below."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    return when(doc != MISSING_ID, doc)


def _apply_per_tile(
    tiles: DataFrame, func: Callable[[pa.Table], pa.Table], schema: object
) -> DataFrame:
    return tiles.groupBy(*_TILE_KEY).applyInArrow(lambda tile: func(tile), schema)


def _build_sketches(
    docs: DataFrame, similarity: Similarity, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return per-row sketches, with the shingle set digest as `content`, and one `node` id per distinct non-empty set."""

    @arrow_udf("content binary, n_shingles long, signature binary")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = MinHasher(similarity.n_hashes)
        sketch_type = pa.struct(
            {"content": pa.binary(), "n_shingles": pa.int64(), "signature": pa.binary()}
        )
        for texts in batches:
            batch_shingles = shingle_sets(texts, similarity.shingle_words)
            yield pa.array(
                [
                    (
                        xxhash.xxh3_128_digest(shingles),
                        len(shingles),
                        hasher.sign(shingles),
                    )
                    for shingles in batch_shingles
                ],
                sketch_type,
            )

    sketched = select_keyed_texts(docs).select(
        *DOC_KEY, sketch(sanitize_text("text")).alias("sketch")
    )
    sketches = workspace.stage(sketched.select(*DOC_KEY, "sketch.*"), "sketches")
    by_content = sketches.filter(F.col("n_shingles") > 0).groupBy(
        "content", "n_shingles", "signature"
    )
    nodes = by_content.agg(
        count("*").alias("copies"), F.min(struct(*DOC_KEY)).alias("first")
    )
    return sketches, workspace.stage(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )


def _assign_home_buckets(
    nodes: DataFrame, similarity: Similarity, workspace: Workspace
) -> DataFrame:
    """For each node with a candidate, return its shared LSH `buckets` and the largest as `home`, with `home_size` nodes."""
    band_bytes = similarity.band_rows * SIGNATURE_TYPE.itemsize
    starts = range(1, similarity.n_bands * band_bytes, band_bytes)
    bands = array(
        *(
            xxhash64(lit(start), substring("signature", start, band_bytes))
            for start in starts
        )
    )
    load = (1 + floor(F.col("n_shingles") / SHINGLES_PER_TEXT)).alias("load")
    members = nodes.select("node", load, explode(bands).alias("bucket"))
    shared_buckets = workspace.stage(
        members.groupBy("bucket").count().filter(F.col("count") > 1), "buckets"
    )

    largest_bucket = F.max(struct("count", "bucket"))
    home_cols = largest_bucket["bucket"].alias("home"), largest_bucket["count"].alias(
        "home_size"
    )
    by_node = members.join(with_shuffle_hash_hint(shared_buckets), "bucket").groupBy(
        "node", "load"
    )
    return workspace.stage(
        by_node.agg(*home_cols, collect_list("bucket").alias("buckets")), "homes"
    )


def _assign_parts(
    members: DataFrame,
    group_cols: list[str],
    texts_per_block: int,
    workspace: Workspace,
) -> DataFrame:
    """Hash each node to a `part` among its group's `n_parts`, each with a load of at most about `texts_per_block`."""
    part_counts = members.groupBy(*group_cols).agg(
        ceil(F.sum("load") / texts_per_block).alias("n_parts")
    )
    oversized_groups = workspace.stage(
        part_counts.filter(F.col("n_parts") > 1), "crowded"
    )
    with_part_counts = members.join(oversized_groups, group_cols, "left").fillna(
        {"n_parts": 1}
    )
    return with_part_counts.withColumn("part", pmod(xxhash64("node"), F.col("n_parts")))


def _find_large_bucket_cliques(
    docs: DataFrame,
    nodes: DataFrame,
    home_buckets: DataFrame,
    similarity: Similarity,
    texts_per_block: int,
    workspace: Workspace,
) -> DataFrame:
    """Find cliques among the nodes whose home bucket is larger than a block."""
    large_bucket_nodes = home_buckets.filter(F.col("home_size") > texts_per_block)
    if large_bucket_nodes.isEmpty():
        return create_literal_df(
            docs.sparkSession, [], "node long, copies long, clique long"
        )
    # A cluster of near duplicates spans several home buckets. Map each bucket to the largest home of any of its nodes.
    candidate_homes = large_bucket_nodes.select(
        struct("home_size", "home").alias("own"), explode("buckets").alias("home")
    )
    bucket_groups = workspace.stage(
        candidate_homes.groupBy("home").agg(F.max("own")["home"].alias("crowd")),
        "crowds",
    )
    members = _assign_parts(
        large_bucket_nodes.join(bucket_groups, "home"),
        ["crowd"],
        texts_per_block,
        workspace,
    ).join(nodes, "node")
    members = workspace.stage(
        members.select("node", "copies", "first.*", "crowd", "part", "n_parts"),
        "crowd_members",
    )
    texts = workspace.stage(_with_texts(members, docs), "crowd_texts")
    cliques = find_cliques(texts, similarity, workspace)
    workspace.release(bucket_groups, members, texts)
    return cliques


def _assign_tiles(
    home_buckets: DataFrame, texts_per_block: int, workspace: Workspace
) -> DataFrame:
    """Return one row per node and tile in which it is compared with a candidate outside its `clique`.

    A node's `block` is a partition of its clique, or of its home bucket if it has no clique.
    """
    clique = F.col("clique")
    has_no_clique = clique == _NO_CLIQUE
    partitioned = _assign_parts(
        home_buckets.withColumn(
            "home", when(has_no_clique, F.col("home")).otherwise(0)
        ),
        _GROUP_KEY,
        texts_per_block,
        workspace,
    )
    node_blocks = workspace.stage(
        partitioned.select(
            "node", xxhash64(*_GROUP_KEY, "part").alias("block"), clique, "buckets"
        ),
        "blocks",
    )

    members = node_blocks.select(
        "node", "block", clique, explode("buckets").alias("bucket")
    )
    bucket_blocks = members.groupBy("bucket").agg(
        sort_array(collect_set(struct("block", clique))).alias("present")
    )
    bucket_blocks = bucket_blocks.filter(size("present") > 1).withColumn(
        "clique", explode(array_distinct("present.clique"))
    )
    unverified_blocks = F.filter(
        "present", lambda other: has_no_clique | (other["clique"] != clique)
    )["block"]
    bucket_blocks = workspace.stage(
        bucket_blocks.select(
            "bucket", clique, unverified_blocks.alias("blocks")
        ).filter(size("blocks") > 0),
        "spread",
    )

    candidate_blocks = members.join(bucket_blocks, ["bucket", "clique"]).groupBy(
        "node", "block"
    )
    candidate_blocks = candidate_blocks.agg(collect_set("blocks").alias("blocks"))
    other_blocks = array_except(flatten("blocks"), array("block"))
    cross_block_assignments = candidate_blocks.select(
        "node", "block", explode(other_blocks).alias("other")
    )
    assignments = cross_block_assignments.union(
        node_blocks.filter(has_no_clique).select(
            "node", "block", F.col("block").alias("other")
        )
    )
    tile_key_cols = least("block", "other"), greatest("block", "other")
    return assignments.select(
        *(col.alias(name) for col, name in zip(tile_key_cols, _TILE_KEY)),
        "node",
        "block",
    )


def _tiles_with_texts(
    docs: DataFrame,
    nodes: DataFrame,
    assignments: DataFrame,
    similarity: Similarity,
    workspace: Workspace,
) -> DataFrame:
    """Return the tile assignments that remain after pruning, with each node's signature, copy count and text."""
    tiles = assignments.join(
        nodes.select("node", "signature", "copies", "first.*"), "node"
    )
    candidates = workspace.stage(
        _apply_per_tile(tiles, TileComparer(similarity).survivors, tiles.schema),
        "survivors",
    )
    return _with_texts(candidates, docs)


def _with_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    texts = (
        select_keyed_texts(docs)
        .join(with_shuffle_hash_hint(df.select(*DOC_KEY)), DOC_KEY, "left_semi")
        .dropDuplicates(DOC_KEY)
    )
    return df.join(texts.withColumn("text", sanitize_text("text")), DOC_KEY)


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, texts_per_block: int
) -> DataFrame:
    """For each document with a near duplicate, return its key, `n_rows`, `n_links` and the key of its class `leader`."""
    with Workspace() as workspace:
        sketches, nodes = _build_sketches(docs, similarity, workspace)
        home_buckets = _assign_home_buckets(nodes, similarity, workspace)
        cliques = _find_large_bucket_cliques(
            docs, nodes, home_buckets, similarity, texts_per_block, workspace
        )
        home_buckets = home_buckets.join(
            cliques.select("node", "clique"), "node", "left"
        ).fillna({"clique": _NO_CLIQUE})
        tiles = _tiles_with_texts(
            docs,
            nodes,
            _assign_tiles(home_buckets, texts_per_block, workspace),
            similarity,
            workspace,
        )
        links = _apply_per_tile(
            tiles, TileComparer(similarity).links, "node long, other long, n_links long"
        )
        links = workspace.stage(
            links.unionByName(clique_links(cliques, workspace)), "verified_links"
        )

        node_stats = links.unionByName(
            connected_components(links, workspace), allowMissingColumns=True
        )
        node_stats = node_stats.groupBy("node").agg(
            F.sum("n_links").alias("n_links"), F.min("root").alias("root")
        )
        n_links = (F.col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links")
        linked_nodes = nodes.join(node_stats, "node", "left")
        linked_nodes = linked_nodes.select(
            "content", "first", coalesce("root", "node").alias("root"), n_links
        )
        linked_nodes = workspace.stage(
            linked_nodes.filter(F.col("n_links") > 0), "linked"
        )
        leaders = workspace.stage(
            linked_nodes.groupBy("root").agg(F.min("first").alias("leader")), "leaders"
        )
        members = sketches.join(linked_nodes.join(leaders, "root"), "content")
        return workspace.keep(
            members.groupBy(*DOC_KEY, "leader", "n_links").agg(
                count("*").alias("n_rows")
            ),
            "classes",
        )
