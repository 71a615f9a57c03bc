"""Token counts from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per distinct length. Cumulative sums over the histogram then
give totals, quantiles and the effect of any context limit without rescanning the texts. A corpus of n tokens has
at most sqrt(2n) + 1 distinct lengths, so the histogram stays small even for large corpora.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lit,
    when,
)

from larder.llm.arrays import blocks
from larder.llm.corpus import sanitize_text
from larder.llm.tokenization import BLOCK_BYTES, Encoder, broadcast_tokenizer
from larder.sources.literals import create_literal_df
from larder.sources.scratch import stage

# Range of lengths per window partition (band) for the cumulative sums.
# A text has fewer than 2**31 tokens, so the number of bands is also bounded.
BAND_WIDTH = 1 << 14


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add the untruncated token count of `text` as `n_tokens`, overwriting any existing column of that name."""
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    @arrow_udf("long")
    def encoded_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_broadcast.value)
        for texts in batches:
            for block in blocks(texts, BLOCK_BYTES):
                yield pa.array(np.diff(encoder.encode(block)[1]))

    return docs.withColumn("n_tokens", encoded_length(sanitize_text("text")))


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return one row per distinct document length `n_tokens`, with:

    - `n_docs`: the number of documents of this length.
    - `next_length`: the next larger length, or null for the maximum.
    - `docs_longer`, `tokens_in_longer`: the document and token counts of all longer documents.
    - `tokens_if_truncated`: the corpus size if every document is truncated to this length.
    - `share_up_to`: the fraction of documents of this length or shorter.
    - `total_docs`, `total_tokens`: the corpus totals.

    Null and empty texts have length 0, and duplicate rows are counted separately. Only `text` is read. Empty input
    produces no rows.
    """
    counts = (
        count_tokens(docs.select("text"), tokenizer)
        .groupBy("n_tokens")
        .agg(count("*").alias("n_docs"))
    )
    counts = stage(
        counts.withColumn("band", floor(col("n_tokens") / BAND_WIDTH)), "lengths"
    )
    tokens = col("n_tokens") * col("n_docs")
    band_stats = (
        counts.groupBy("band")
        .agg(F.sum("n_docs"), F.sum(tokens), F.min("n_tokens"))
        .collect()
    )

    offset_rows = []
    total_docs = 0
    total_tokens = 0
    next_length = None
    for band, band_docs, band_tokens, min_length in sorted(band_stats, reverse=True):
        offset_rows.append((band, total_docs, total_tokens, next_length))
        total_docs = total_docs + band_docs
        total_tokens = total_tokens + band_tokens
        next_length = min_length
    band_offsets = create_literal_df(
        docs.sparkSession,
        offset_rows,
        "band long, docs_beyond long, tokens_beyond long, shortest long",
    )

    desc_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    docs_longer = col("docs_beyond") + F.sum("n_docs").over(desc_window) - col("n_docs")
    tokens_in_longer = col("tokens_beyond") + F.sum(tokens).over(desc_window) - tokens
    return counts.join(broadcast(band_offsets), "band").select(
        "n_tokens",
        "n_docs",
        coalesce(lag("n_tokens").over(desc_window), "shortest").alias("next_length"),
        docs_longer.alias("docs_longer"),
        tokens_in_longer.alias("tokens_in_longer"),
        (total_tokens - tokens_in_longer + docs_longer * col("n_tokens")).alias(
            "tokens_if_truncated"
        ),
        ((total_docs - docs_longer) / total_docs).alias("share_up_to"),
        lit(total_docs).cast("long").alias("total_docs"),
        lit(total_tokens).cast("long").alias("total_tokens"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the truncated document count (`docs_cut`), `tokens_kept` and `tokens_lost` for each `context_limit`."""
    if min(limits) < 0:
        raise ValueError("a context limit cannot be negative")
    limit = col("context_limit")
    length = col("n_tokens")
    is_longest_within_limit = (length <= limit) & coalesce(
        col("next_length") > limit, lit(True)
    )
    truncates_all = (length > limit) & (
        col("n_docs") + col("docs_longer") == col("total_docs")
    )
    docs_truncated = when(truncates_all, col("total_docs")).otherwise(
        col("docs_longer")
    )
    tokens_lost = (
        when(truncates_all, col("total_tokens")).otherwise(col("tokens_in_longer"))
        - docs_truncated * limit
    )
    with_limits = histogram.withColumn(
        "context_limit", explode(lit(sorted(set(limits))).cast("array<long>"))
    )
    return with_limits.filter(is_longest_within_limit | truncates_all).select(
        limit,
        docs_truncated.alias("docs_cut"),
        (col("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantile of `n_tokens` for each probability (`share`).

    This is the smallest length that covers at least that fraction of the documents, and at least one document.
    """
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("a share must lie between 0 and 1")
    exact_probabilities = array(
        *(
            lit(Decimal(str(p))).cast("decimal(16,15)")
            for p in sorted(set(probabilities))
        )
    )
    rank = greatest(ceil(col("share") * col("total_docs")), lit(1))
    cumulative_docs = col("total_docs") - col("docs_longer")
    with_probabilities = histogram.withColumn("share", explode(exact_probabilities))
    quantiles = with_probabilities.filter(
        (rank > cumulative_docs - col("n_docs")) & (rank <= cumulative_docs)
    )
    return quantiles.select(col("share").cast("double"), "n_tokens")
