"""Verify the candidates in an oversized bucket (a `crowd`) in bulk, in time linear in the candidate count.

A bucket's centre is the set of shingles found in a majority of its sampled texts. If the centre has c shingles, and
two texts are missing r and r' of them and have n and n' extra shingles, their Jaccard similarity is at least
(c - r - r') / (c + n + n'). That ratio lies between (c - 2r) / (c + 2n) and the same bound for the other text. All
texts whose bound meets the threshold are therefore pairwise similar and form a clique. A poor centre shrinks the
clique, but never changes which texts are linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, sequence, xxhash64

from larder.llm.minhash import Similarity, shingle_sets
from larder.sources.scratch import Workspace

# Number of texts sampled from each bucket to compute its centre.
CENTRE_SAMPLE_SIZE = 15


def find_cliques(
    candidates: DataFrame, similarity: Similarity, workspace: Workspace
) -> DataFrame:
    """Return `node`, `copies` and `clique` for texts close enough to their bucket's centre to form a clique.

    `candidates` must have `node`, `copies`, a non-null `text`, `crowd` (the bucket id) and `part` (one of the bucket's
    `n_parts` partitions). Each task holds one part and the centre.
    """
    sample_rank = row_number().over(
        Window.partitionBy("crowd").orderBy(xxhash64("text"))
    )
    samples = candidates.select(
        "crowd", "n_parts", "text", sample_rank.alias("lot")
    ).filter(col("lot") <= CENTRE_SAMPLE_SIZE)
    centres = samples.groupBy("crowd").applyInArrow(
        lambda sample: _compute_centre(sample, similarity),
        "crowd long, n_parts long, centre binary",
    )
    part_index = explode(sequence(lit(0), col("n_parts") - 1)).alias("part")
    centres = workspace.stage(centres, "centres").select("crowd", part_index, "centre")
    members = candidates.select("crowd", "part", "node", "copies", "text")
    cogrouped = members.groupBy("crowd", "part").cogroup(
        centres.groupBy("crowd", "part")
    )
    clique_members = cogrouped.applyInArrow(
        lambda part, centre: _filter_near_centre(part, centre, similarity),
        "node long, copies long, crowd long",
    )
    return workspace.stage(
        clique_members.withColumnRenamed("crowd", "clique"), "cliques"
    )


def clique_links(cliques: DataFrame, workspace: Workspace) -> DataFrame:
    """Link each `node` to its clique's representative, `other`. `n_links` counts the rows of the remaining members."""
    totals = cliques.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("copies").alias("total")
    )
    members = cliques.join(workspace.stage(totals, "clique_totals"), "clique")
    return members.select(
        "node", "other", (col("total") - col("copies")).alias("n_links")
    )


def similarity_lower_bound(shingles: np.ndarray, centre: np.ndarray) -> float:
    """Score a shingle set against `centre`. The lower of two sets' scores bounds their Jaccard similarity from below."""
    n_shared = len(np.intersect1d(shingles, centre, assume_unique=True))
    n_missing = len(centre) - n_shared
    n_extra = len(shingles) - n_shared
    return (len(centre) - 2 * n_missing) / (len(centre) + 2 * n_extra)


def _compute_centre(sample: pa.Table, similarity: Similarity) -> pa.Table:
    sets = list(shingle_sets(sample["text"].combine_chunks(), similarity.shingle_words))
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    centre = pa.array([shingles[2 * counts > len(sets)].tobytes()], pa.binary())
    return (
        sample.select(["crowd", "n_parts"]).slice(0, 1).append_column("centre", centre)
    )


def _filter_near_centre(
    part: pa.Table, centres: pa.Table, similarity: Similarity
) -> pa.Table:
    centre = np.frombuffer(centres["centre"][0].as_py(), np.uint64)
    sets = shingle_sets(part["text"].combine_chunks(), similarity.shingle_words)
    meets_threshold = [
        similarity_lower_bound(shingles, centre) >= similarity.threshold
        for shingles in sets
    ]
    return part.select(["node", "copies", "crowd"]).filter(
        pa.array(meets_threshold, pa.bool_())
    )
