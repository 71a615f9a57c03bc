"""Exact substring deduplication of a corpus (Lee et al., 2022) using distributed prefix doubling.

Sorting one row per byte would shuffle dozens of times the corpus size, so two lossless pruning steps run first:

1. Each window selects an anchor from its own bytes, and adjacent windows with the same anchor form a segment.
   Identical windows have identical anchors, so a segment with a unique anchor has no duplicates and is skipped.
2. Identical segments are deduplicated. If all segments sharing an anchor are identical, they are duplicates in full.

`prefix_doubling.py` ranks the suffixes of the remaining segments to find the exact byte range of each duplicate.
Anchors and segments are compared using two 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substr,
    transform,
)
from xxhash import xxh3_64_intdigest

from larder.llm.arrays import GOLDEN_GAMMA
from larder.llm.corpus import (
    DOC_KEY,
    attach,
    total_span_length,
    span_gaps,
    select_keyed_texts,
    merge_spans,
    spans_or_empty,
    flatten_with_results,
)
from larder.llm.prefix_doubling import repeated_windows
from larder.sources.scratch import Workspace

# Long texts are segmented in chunks of this many windows.
_WINDOWS_PER_BATCH = 1 << 18
_SEGMENTS_PER_BATCH = 100_000
_SEGMENT_COLUMNS = {
    "doc": "long",
    "version": "long",
    "start": "int",
    "length": "int",
    "alignment": "int",
    "anchor": "long",
    "digest": "long",
}


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every UTF-8 byte of `text` covered by a `min_bytes`-byte substring that also occurs elsewhere.

    Returns `docs` with `kept` (the remaining bytes; a removal can split a character), `removed_spans` (maximal byte
    ranges [`start`, `stop`)) and `n_removed`. Existing columns with these names are overwritten.

    All occurrences are removed, including the first, so no tie-breaking is needed. Occurrences may overlap or be in the
    same document, but never span documents, and all are matched against the original input. Duplicate rows count as
    copies of each other. IDs may be null or non-unique. Null text is treated as empty, texts are never truncated, and
    empty input produces empty output.
    """
    docs_with_spans = attach(docs, repeated_byte_spans(docs, min_bytes))
    data = coalesce("row.text", lit("")).cast("binary")
    spans = spans_or_empty("spans")
    docs_with_spans = docs_with_spans.select(
        "row", data.alias("data"), spans.alias("spans")
    )
    # Only strings can be concatenated in a single pass. The casts preserve the underlying bytes.
    fragments = transform(
        span_gaps(col("spans"), octet_length("data")),
        lambda gap: substr("data", gap["first"], gap["length"]).cast("string"),
    )
    remaining_bytes = array_join(fragments, "").cast("binary")
    return flatten_with_results(
        docs_with_spans,
        kept=remaining_bytes,
        removed_spans=col("spans"),
        n_removed=total_span_length(col("spans")),
    )


def repeated_byte_spans(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return the key of each document containing duplicate substrings, with their byte ranges as `spans`."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_keyed_texts(docs).select(
        *DOC_KEY, col("text").cast("binary").alias("data")
    )
    texts = texts.filter(octet_length("data") >= min_bytes)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _SEGMENT_COLUMNS.items())
    with Workspace() as workspace:
        segments = workspace.stage(
            texts.mapInArrow(partial(_segment_batches, min_bytes=min_bytes), schema),
            "segments",
        )
        duplicate_anchors = workspace.stage(
            segments.groupBy("anchor")
            .count()
            .filter(col("count") > 1)
            .select("anchor"),
            "anchors",
        )
        candidates = workspace.stage(
            segments.join(duplicate_anchors, "anchor", "left_semi"), "shared"
        )
        workspace.release(segments, duplicate_anchors)

        variants = _find_segment_variants(candidates, workspace)
        duplicate_bounds = repeated_windows(
            _with_bytes(variants, texts, workspace), min_bytes, workspace
        )
        variant_bounds = variants.select("anchor", "digest", "text_id").join(
            duplicate_bounds, "text_id", "left"
        )
        segment_bounds = candidates.join(
            workspace.stage(variant_bounds, "verdicts"), ["anchor", "digest"], "left"
        )
        # All windows in a segment overlap, so the first and last duplicate windows bound one contiguous span.
        spans = segment_bounds.filter(
            col("text_id").isNull() | col("first").isNotNull()
        ).select(
            *DOC_KEY,
            (col("start") + coalesce("first", lit(0))).alias("start"),
            (col("start") + coalesce(col("last") + min_bytes, "length")).alias("stop"),
        )
        return workspace.keep(merge_spans(spans), "byte_spans")


def split_into_segments(data: bytes, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Split `data` into segments and return their `start`, `length`, `alignment`, `anchor` and `digest` arrays.

    `data` must be at least one window long. A window's anchor is the half-length substring whose first 8 bytes have
    the smallest hash. The alignment is the anchor's offset within the segment.
    """
    anchor_bytes = (min_bytes + 1) // 2
    prefixes = np.ndarray(
        len(data) - anchor_bytes + 1, "<u8", data + bytes(7), strides=1
    )
    hashes = (
        (prefixes << np.uint64(8 * max(0, 8 - anchor_bytes))) ^ GOLDEN_GAMMA
    ) * GOLDEN_GAMMA
    position_mask = np.uint64(2**32 - 1)
    minimizers = (hashes & ~position_mask) | np.arange(len(prefixes), dtype=np.uint64)
    width = 1
    n_candidates = min_bytes // 2 + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    starts = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
    stops = np.append(starts[1:], len(minimizers)) + (min_bytes - 1)
    anchor_offsets = (minimizers[starts] & position_mask).astype(np.int64)
    anchors = np.array(
        [
            xxh3_64_intdigest(data[i : i + anchor_bytes])
            for i in anchor_offsets.tolist()
        ],
        np.uint64,
    )
    digests = np.array(
        [xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), stops.tolist())],
        np.uint64,
    )
    return (
        starts,
        stops - starts,
        anchor_offsets - starts,
        anchors.view(np.int64),
        digests.view(np.int64),
    )


def _segment_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(chunks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        dtypes = (
            np.int32 if dtype == "int" else np.int64
            for dtype in _SEGMENT_COLUMNS.values()
        )
        columns = [
            np.concatenate(column).astype(dtype)
            for column, dtype in zip(zip(*chunks), dtypes)
        ]
        return pa.record_batch(columns, list(_SEGMENT_COLUMNS))

    chunks, n_segments = [], 0
    for batch in batches:
        for doc, version, text in zip(
            batch["doc"].to_pylist(), batch["version"].to_pylist(), batch["data"]
        ):
            data = text.as_py()
            for offset in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH):
                starts, *rest = split_into_segments(
                    data[offset : offset + _WINDOWS_PER_BATCH + min_bytes - 1],
                    min_bytes,
                )
                chunks.append(
                    (
                        np.full(len(starts), doc),
                        np.full(len(starts), version),
                        starts + offset,
                        *rest,
                    )
                )
                n_segments += len(starts)
                if n_segments >= _SEGMENTS_PER_BATCH:
                    yield to_record_batch(chunks)
                    chunks, n_segments = [], 0
    if chunks:
        yield to_record_batch(chunks)


def _find_segment_variants(segments: DataFrame, workspace: Workspace) -> DataFrame:
    """Deduplicate segments, keep those whose anchor has multiple distinct segments, and assign each a `text_id`."""
    representative = F.min(struct(*DOC_KEY, "start", "length", "alignment")).alias(
        "example"
    )
    deduplicated = segments.groupBy("anchor", "digest").agg(
        representative, (count("*") > 1).alias("is_copied")
    )
    deduplicated = workspace.stage(
        deduplicated.select("anchor", "digest", "is_copied", "example.*"), "distinct"
    )
    multi_variant_anchors = workspace.stage(
        deduplicated.groupBy("anchor").count().filter(col("count") > 1), "mixed"
    )
    variants = deduplicated.join(
        multi_variant_anchors, "anchor", "left_semi"
    ).withColumn("text_id", monotonically_increasing_id())
    variants = workspace.stage(variants, "variants")
    workspace.release(deduplicated, multi_variant_anchors)
    return variants


def _with_bytes(
    variants: DataFrame, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the variants with their bytes extracted from the source documents."""
    segment_list = collect_list(
        struct("text_id", "is_copied", "alignment", "start", "length")
    ).alias("wanted")
    joined = texts.join(
        workspace.stage(variants.groupBy(*DOC_KEY).agg(segment_list), "wanted"), DOC_KEY
    ).select("data", inline("wanted"))
    data = substr("data", col("start") + 1, col("length")).alias("data")
    # Deduplicate, since duplicate input rows would emit the same segments more than once.
    return workspace.stage(
        joined.select("text_id", "is_copied", "alignment", data).distinct(),
        "segment_bytes",
    )
