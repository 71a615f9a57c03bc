"""Deduplicate runs of lines by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only Spark SQL functions.

A run qualifies if it has at least `min_lines` lines or `min_words` words; in prose, one line can be a whole passage.
Identical qualifying runs are guaranteed to share a fingerprint, the minimum hash of a window contained in both:

- for runs of `min_lines` lines, the window holds the hashes of line n-grams (short groups of consecutive lines);
- for shorter runs, it holds the hashes of as many single lines as it takes to reach `min_words`.

Positions with a shared fingerprint are selected by a join and extended in both directions to the qualifying runs
that contain them. There is no pairwise comparison: candidate runs are grouped, and only the first occurrence in each
group is kept. Overlapping runs are merged to cover the full duplicate span.

A single short line can repeat by chance, so it is only treated as boilerplate once it occurs `min_copies` times.
Winnowing can miss such lines, so boilerplate detection counts every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    count,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from larder.llm.corpus import (
    DOC_KEY,
    attach,
    prevent_inlining,
    total_span_length,
    span_gaps,
    select_keyed_texts,
    merge_spans,
    spans_or_empty,
    flatten_with_results,
)
from larder.sources.scratch import Workspace

MIN_LINES, MIN_WORDS, MIN_COPIES = 2, 50, 10
_LINE_PADDING = " \t\r"


def remove_repeated_lines(
    docs_df: DataFrame,
    min_lines: int = MIN_LINES,
    ngram_size: int | None = None,
    min_words: int = MIN_WORDS,
    min_copies: int | None = MIN_COPIES,
) -> DataFrame:
    """Remove duplicate runs of at least `min_lines` lines or `min_words` words, keeping the first occurrence.

    A line of any length that occurs at least `min_copies` times in the corpus is boilerplate, and only its first
    occurrence is kept. If `min_copies` is None, lines are only removed as part of a qualifying run.

    Returns `docs_df` with the remaining `text`, `removed_spans` (zero-based line ranges [`start`, `stop`)) and
    `n_removed_lines`, overwriting columns with the same names. `ngram_size` is the number of lines per n-gram and
    defaults to half of `min_lines`, rounded up. It affects performance only, not the result.

    Occurrences are ordered by `doc_id` (nulls last) and then by line, so duplicates within a document are removed too.
    Different texts with the same id are ordered by hash. Rows with the same id and text count as one document and get
    the same result. Spaces, tabs and carriage returns separate words and are trimmed before lines are compared. Blank
    lines are ignored when comparing and are only removed inside a run. Null and empty texts are unchanged, long texts
    are never truncated, and empty input gives empty output.
    """
    joined_df = attach(
        docs_df,
        repeated_line_runs(docs_df, min_lines, ngram_size, min_words, min_copies),
    )
    split_lines = when(col("spans").isNotNull(), split("row.text", "\n"))
    joined_df = joined_df.select(
        "row", "spans", prevent_inlining(split_lines).alias("lines")
    )
    retained_slices = transform(
        span_gaps(col("spans"), size("lines")),
        lambda gap: F.slice("lines", gap["first"], gap["length"]),
    )
    spans = spans_or_empty("spans")
    text = coalesce(array_join(flatten(retained_slices), "\n"), "row.text")
    return flatten_with_results(
        joined_df,
        text=text,
        removed_spans=spans,
        n_removed_lines=total_span_length(spans),
    )


def repeated_line_runs(
    docs_df: DataFrame,
    min_lines: int = MIN_LINES,
    ngram_size: int | None = None,
    min_words: int = MIN_WORDS,
    min_copies: int | None = MIN_COPIES,
) -> DataFrame:
    """Return the key and duplicate line ranges (`spans`) of each document that repeats earlier runs or boilerplate."""
    ngram_size = (min_lines + 1) // 2 if ngram_size is None else ngram_size
    if not 1 <= ngram_size <= min_lines or min_words < 1:
        raise ValueError(
            "gram_lines must lie between 1 and min_lines, and min_words must be positive"
        )
    with Workspace() as workspace:
        fingerprints_df = workspace.stage(
            winnow(docs_df, min_lines, ngram_size, min_words), "fingerprints"
        )
        counts_df = fingerprints_df.groupBy("fingerprint").count()
        shared_df = workspace.stage(
            counts_df.filter(col("count") > 1).select("fingerprint"), "shared"
        )
        matches_df = fingerprints_df.join(shared_df, "fingerprint", "left_semi")
        runs_df = workspace.stage(
            matches_df.select(*DOC_KEY, inline(_candidate_runs(min_lines, min_words))),
            "runs",
        )
        workspace.release(fingerprints_df, shared_df)

        position = struct(*DOC_KEY, "start")
        bounds_df = runs_df.groupBy("fingerprint", "run").agg(
            F.min(position).alias("earliest"), F.max(position).alias("latest")
        )
        repeated_df = workspace.stage(
            bounds_df.filter(col("earliest") != col("latest")).drop("latest"),
            "repeated",
        )
        duplicates_df = runs_df.join(repeated_df, ["fingerprint", "run"]).filter(
            position != col("earliest")
        )
        spans_df = duplicates_df.select(*DOC_KEY, "start", "stop")
        if min_copies is not None:
            spans_df = spans_df.unionByName(
                _find_boilerplate_duplicates(docs_df, min_copies, workspace)
            )
        return workspace.keep(merge_spans(spans_df), "line_runs")


def _find_boilerplate_duplicates(
    docs_df: DataFrame, min_copies: int, workspace: Workspace
) -> DataFrame:
    """Return the key and [`start`, `stop`) span of all but the first copy of lines seen at least `min_copies` times."""
    position = struct(*DOC_KEY, "number")
    lines_df = (
        _extract_non_blank_lines(docs_df, min_words=1)
        .select(*DOC_KEY, inline("lines"))
        .drop("words")
    )
    # Deduplicate so that a document ingested more than once is counted once.
    lines_df = workspace.stage(lines_df.distinct(), "lines")
    counts_df = lines_df.groupBy("hash").agg(
        count("*").alias("copies"), F.min(position).alias("earliest")
    )
    boilerplate_df = workspace.stage(
        counts_df.filter(col("copies") >= min_copies).drop("copies"), "frequent"
    )
    duplicates_df = lines_df.join(boilerplate_df, "hash").filter(
        position != col("earliest")
    )
    return duplicates_df.select(
        *DOC_KEY, col("number").alias("start"), (col("number") + 1).alias("stop")
    )


def winnow(
    docs_df: DataFrame, min_lines: int, ngram_size: int, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return one row per position selected by winnowing: the document key, `fingerprint`, `is_gram` (n-gram or single
    line), `around` (the surrounding lines a run can cover) and `at` (the one-based position within `around`).
    """
    hashes = transform(
        _slice_starts("lines", ngram_size),
        lambda start: _hash_lines(F.slice("lines", start, ngram_size)),
    )
    ngrams_df = _extract_non_blank_lines(docs_df, min_words).select(
        "*", prevent_inlining(hashes).alias("grams")
    )
    window_size = min_lines - ngram_size + 1

    def locate_min_ngram_hash(start: Column) -> Column:
        return _min_position(F.slice("grams", start, window_size), start)

    def locate_min_line_hash(start: Column) -> Column:
        valid_lengths = F.filter(
            _length_range(1, min_lines),
            lambda length: _words(F.slice("lines", start, length)) >= min_words,
        )
        return _min_position(
            F.slice("lines", start, get(valid_lengths, 0))["hash"], start
        )

    minima = {
        True: transform(_slice_starts("grams", window_size), locate_min_ngram_hash),
        False: transform(_slice_starts("lines", 1), locate_min_line_hash),
    }
    structs = (
        struct(lit(is_gram).alias("is_gram"), array_distinct(positions).alias("at"))
        for is_gram, positions in minima.items()
    )
    positions_df = (
        ngrams_df.select(*DOC_KEY, "lines", inline(array(*structs)))
        .withColumn("at", explode("at"))
        .dropna(subset="at")
    )

    position = col("at")
    n_lines = when(col("is_gram"), ngram_size).otherwise(1)
    max_run_length = when(col("is_gram"), min_lines).otherwise(min_lines - 1)
    context_start = greatest(position + n_lines - max_run_length, lit(1))
    return positions_df.select(
        *DOC_KEY,
        _hash_lines(F.slice("lines", position, n_lines)).alias("fingerprint"),
        "is_gram",
        F.slice(
            "lines", context_start, position + max_run_length - context_start
        ).alias("around"),
        (position - context_start + 1).alias("at"),
    )


def _extract_non_blank_lines(docs_df: DataFrame, min_words: int) -> DataFrame:
    """Return each row's key and non-blank `lines` as structs of `number`, `hash` and `words` (capped at `min_words`)."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        word_count = size(split(line, f"[{_LINE_PADDING}]+", min_words)).alias("words")
        return when(
            line != "",
            struct(
                line_number.alias("number"), xxhash64(line).alias("hash"), word_count
            ),
        )

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_LINE_PADDING))
    )
    return select_keyed_texts(docs_df).select(
        *DOC_KEY,
        prevent_inlining(array_compact(transform(trimmed, to_line_struct))).alias(
            "lines"
        ),
    )


def _slice_starts(values: Column | str, length: int) -> Column:
    """Return the valid start positions for a slice of `length` elements, or null if the array is too short."""
    return when(size(values) >= length, sequence(lit(1), size(values) - (length - 1)))


def _length_range(start: int, stop: int) -> Column:
    return lit(list(range(start, stop))).cast("array<int>")


def _min_position(window: Column, start: Column) -> Column:
    return (start - 1 + array_position(window, array_min(window))).cast("int")


def _hash_lines(lines: Column) -> Column:
    return xxhash64(lines["hash"])


def _words(lines: Column) -> Column:
    return aggregate(lines["words"], lit(0), lambda acc, word_count: acc + word_count)


def _candidate_runs(min_lines: int, min_words: int) -> Column:
    """Expand a fingerprint into the qualifying runs that contain it, at every possible offset."""

    def slice_runs(length: Column) -> Column:
        starts = sequence(greatest(col("at") - length + 1, lit(1)), col("at"))
        return transform(starts, lambda start: F.slice("around", start, length))

    def to_run_struct(run: Column) -> Column:
        start = run[0]["number"]
        stop = element_at(run, -1)["number"] + 1
        return struct(
            "fingerprint",
            _hash_lines(run).alias("run"),
            start.alias("start"),
            stop.alias("stop"),
        )

    lengths = when(col("is_gram"), _length_range(min_lines, min_lines + 1)).otherwise(
        _length_range(1, min_lines)
    )
    runs = flatten(transform(lengths, slice_runs))
    return transform(
        F.filter(
            runs, lambda run: (size(run) == min_lines) | (_words(run) >= min_words)
        ),
        to_run_struct,
    )
