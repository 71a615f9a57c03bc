"""Shared helpers for corpus operators: building document keys and joining results back to documents.

Operators work on narrow tables keyed by `DOC_KEY` and only join back to the documents at the end. The key combines
`doc_id` with a hash of the text, so rows with duplicate or null ids can still be distinguished. Rows that match on
both are treated as duplicate deliveries of the same document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

DOC_KEY = ["doc", "version"]
# Sentinel for a null `doc_id`, which sorts after all other ids.
MISSING_ID = 2**63 - 1


def key_columns() -> list[Column]:
    """Derive the `DOC_KEY` columns from `doc_id` and `text`."""
    return [
        coalesce(col("doc_id").cast("long"), lit(MISSING_ID)).alias("doc"),
        xxhash64("text").alias("version"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and `text` columns."""
    return docs.select(*key_columns(), "text")


def sanitize_text(text: Column | str) -> Column:
    """Make text safe to pass to Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def with_shuffle_hash_hint(results: DataFrame) -> DataFrame:
    """Mark `results` as the build side of a shuffle hash join to avoid sorting the document texts.

    Results are never broadcast because they grow with the corpus and their compressed files understate their size.
    """
    return results.hint("shuffle_hash")


def attach(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap each document in a `row` struct and left join `results`, which must be unique on `DOC_KEY`."""
    return docs.select(*key_columns(), struct("*").alias("row")).join(
        with_shuffle_hash_hint(results), DOC_KEY, "left"
    )


def flatten_with_results(joined: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `row` struct and append `results`. A result replaces an existing column of the same name."""
    # Compute results before flattening, or Spark would let the row's columns shadow names used in lambdas.
    computed = joined.select(
        "row", *(value.alias(name) for name, value in results.items())
    )
    remaining_results = {name: col(name) for name in results}
    field_names = joined.schema["row"].dataType.names
    columns = [
        remaining_results.pop(name.lower(), col("row")[name]).alias(name)
        for name in field_names
    ]
    return computed.select(*columns, *remaining_results.values())


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` for use in `select` so that the optimiser cannot inline it into downstream expressions.

    An array expression inlined into a lambda would be recomputed for each of its elements.
    """
    return explode(array(value))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals [`start`, `stop`) into one sorted `spans` array per document."""
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    endpoints = struct(
        sort_array("spans.start").alias("starts"),
        sort_array("spans.stop").alias("stops"),
    )
    starts = col("ends.starts")
    stops = col("ends.stops")
    # With starts and stops sorted independently, a gap occurs exactly where a start exceeds the previous stop.
    merged = zip_with(
        F.filter(
            starts, lambda start, i: coalesce(start > get(stops, i - 1), lit(True))
        ),
        F.filter(stops, lambda stop, i: coalesce(stop < get(starts, i + 1), lit(True))),
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )
    return spans_by_doc.select(
        *DOC_KEY, prevent_inlining(endpoints).alias("ends")
    ).select(*DOC_KEY, merged.alias("spans"))


def spans_or_empty(spans: Column | str) -> Column:
    """Replace null spans with an empty array, for documents missing from the `merge_spans` output."""
    return coalesce(spans, array().cast("array<struct<start:int,stop:int>>"))


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps that sorted spans leave in [0, `length`), as `first` (1-based) and `length`. Gaps may be empty."""
    return zip_with(
        concat(array(lit(0)), spans["stop"]),
        concat(spans["start"], array(length)),
        lambda start, stop: struct(
            (start + 1).alias("first"), (stop - start).alias("length")
        ),
    )
