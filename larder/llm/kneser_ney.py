"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), estimated by Spark and stored as sorted arrays."""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    floor,
    inline,
    left,
    lit,
    log2,
    right,
    struct,
    substr,
    when,
)

from larder.llm.arrays import hash_rows, lengths_to_offsets
from larder.sources.literals import create_literal_df
from larder.sources.scratch import Workspace

_SPACE = ord(" ")
_DISCOUNT_RANGE = 0.1, 0.9


class NGrams(NamedTuple):
    """Dictionary-encoded character n-grams for a batch of texts. `distinct` holds the unique n-grams, `occurrences`
    the index of the n-gram ending at each scored character, and `lengths` the number of scored characters per text.
    """

    distinct: np.ndarray
    occurrences: np.ndarray
    lengths: np.ndarray


def extract_character_ngrams(texts: list[str], order: int) -> NGrams:
    """Extract lowercased n-grams from a non-empty list of texts, collapsing word separators to a single space."""
    padding = " " * (order - 1)
    starts = lengths_to_offsets([len(text) + order for text in texts])[:-1]
    code_points = np.frombuffer(
        "".join(f"{padding}{text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    normalization_table = np.zeros(code_points.max() + 1, np.uint32)
    normalization_table[code_points] = 1
    alphabet = np.flatnonzero(normalization_table)
    normalization_table[alphabet] = [
        _normalize_character(chr(code_point)) for code_point in alphabet
    ]
    code_points = normalization_table[code_points]

    in_word = code_points != _SPACE
    is_scored = in_word | np.roll(in_word, 1)
    keep_mask = is_scored.copy()
    keep_mask[starts[:, None] + np.arange(order - 1)] = True
    windows = sliding_window_view(
        np.append(code_points[keep_mask], np.uint32(_SPACE)), order
    )
    rows = np.flatnonzero(is_scored[keep_mask][order - 1 :])
    encoded = pa.array(hash_rows(windows)[rows]).dictionary_encode()
    occurrences = encoded.indices.to_numpy()
    distinct_rows = np.empty(len(encoded.dictionary), np.int64)
    distinct_rows[occurrences] = rows
    return NGrams(
        windows[distinct_rows],
        occurrences,
        np.add.reduceat(is_scored, starts, dtype=np.int64),
    )


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


@dataclass(frozen=True)
class CharacterModel:
    """Model for one language: a discounted probability per n-gram and a backoff weight per context."""

    gram_hashes: np.ndarray
    shares: np.ndarray
    context_hashes: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def from_shares(
        cls, ngrams: list[str], discounted_probs: np.ndarray
    ) -> CharacterModel:
        """Build a model, using the probability mass freed by discounting and pruning as each context's backoff."""
        lengths = np.array([len(ngram) for ngram in ngrams])
        code_points = np.array(ngrams).view(np.uint32).reshape(len(ngrams), -1)
        hashes = np.empty(len(ngrams), np.uint64)
        contexts = np.empty(len(ngrams), np.uint64)
        for length in np.unique(lengths):
            mask = lengths == length
            hashes[mask], contexts[mask] = hash_rows(
                code_points[mask, :length]
            ), hash_rows(code_points[mask, : length - 1])
        sort_idx = np.argsort(hashes)
        context_hashes, context_idx = np.unique(contexts[sort_idx], return_inverse=True)
        backoffs = np.maximum(
            1 - np.bincount(context_idx, discounted_probs[sort_idx]),
            np.finfo(float).eps,
        )
        return cls(
            hashes[sort_idx], discounted_probs[sort_idx], context_hashes, backoffs
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each row's last code point given the preceding ones."""
        probs = np.full(len(ngrams), 1 / (sys.maxunicode + 1))
        for length in range(1, ngrams.shape[1] + 1):
            discounted = _look_up(
                self.gram_hashes, self.shares, hash_rows(ngrams[:, -length:]), 0.0
            )
            probs = discounted + probs * _look_up(
                self.context_hashes,
                self.backoffs,
                hash_rows(ngrams[:, -length:-1]),
                1.0,
            )
        return probs


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def estimate_models(
    counts_df: DataFrame, order: int, max_entries: int | None
) -> dict[str, CharacterModel]:
    """Estimate one model per language from the columns `lang`, `gram` (`order` characters) and `n` (its count).

    All counts contribute to the estimates, and nothing is pruned if `max_entries` is None. If the combined model size
    would exceed `max_entries`, each language keeps the most frequent n-grams that fit its budget, and pruned n-grams
    back off to lower orders. The budget is split equally, with any unused part reallocated to the larger languages.
    """
    with Workspace() as workspace:
        ngrams_df = workspace.stage(_adjusted_counts(counts_df, order), "ngrams")
        count_of_counts = (
            count_if(col("count") == count).alias(f"seen_{count}") for count in (1, 2)
        )
        summary = (
            ngrams_df.groupBy("lang", "length", "band")
            .agg(F.count("*").alias("size"), *count_of_counts)
            .collect()
        )
        params = _compute_estimation_params(summary, max_entries)
        params = create_literal_df(
            counts_df.sparkSession,
            params,
            "lang string, length int, discount double, least_band long",
        )
        retained_df = ngrams_df.join(broadcast(params), ["lang", "length"]).filter(
            col("band") >= col("least_band")
        )
        discounted_prob = (col("count") - col("discount")) / col("context_total")
        table = retained_df.select(
            "lang", "gram", discounted_prob.alias("share")
        ).toArrow()
    lang_tables = {
        lang: table.filter(pc.field("lang") == lang)
        for lang in sorted(pc.unique(table["lang"]).to_pylist())
    }
    return {
        lang: CharacterModel.from_shares(
            rows["gram"].to_pylist(), rows["share"].to_numpy()
        )
        for lang, rows in lang_tables.items()
    }


def _adjusted_counts(counts_df: DataFrame, order: int) -> DataFrame:
    """Compute the Kneser-Ney adjusted `count` and the frequency `band` for n-grams of every `length`.

    The highest order uses raw counts. Lower orders use continuation counts (distinct preceding characters).
    """
    suffixes = explode(
        array(*(right("gram", lit(length)) for length in range(2, order + 1)))
    )
    suffixes_df = (
        counts_df.select("lang", suffixes.alias("gram"), "n")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    continuation = struct(
        substr("gram", lit(2)).alias("gram"), lit(1).cast("long").alias("count")
    )
    raw_count = struct(col("gram"), col("n").alias("count"))
    increments = when(
        F.length("gram") == order, array(continuation, raw_count)
    ).otherwise(array(continuation))
    grouped = suffixes_df.select("lang", inline(increments), "n").groupBy(
        "lang", "gram"
    )
    adjusted_df = grouped.agg(
        F.sum("count").alias("count"), floor(4 * log2(F.sum("n"))).alias("band")
    )
    # Window partitions stay small: a context has at most one row per character of the alphabet.
    context_window = Window.partitionBy("lang", left("gram", F.length("gram") - 1))
    return adjusted_df.withColumns(
        {
            "length": F.length("gram"),
            "context_total": F.sum("count").over(context_window),
        }
    )


def _compute_estimation_params(
    summary: list[Row], max_entries: int | None
) -> list[tuple[str, int, float, int]]:
    """Return the discount and the minimum frequency band to retain for each language and n-gram length."""
    band_sizes = defaultdict(Counter)
    singletons = Counter()
    doubletons = Counter()
    for row in summary:
        band_sizes[row.lang][row.band] += row.size
        singletons[row.lang, row.length] += row.seen_1
        doubletons[row.lang, row.length] += row.seen_2
    min_bands = _min_frequency_bands(band_sizes, max_entries)
    params = []
    for (lang, length), n1 in singletons.items():
        discount = float(
            np.clip(
                (n1 + 1) / (n1 + 2 * doubletons[lang, length] + 2), *_DISCOUNT_RANGE
            )
        )
        params.append((lang, length, discount, min_bands[lang]))
    return params


def _min_frequency_bands(
    band_sizes: dict[str, Counter], max_entries: int | None
) -> dict[str, int]:
    """Return each language's minimum retained band, splitting the remaining budget equally, smallest language first."""
    totals = {lang: sizes.total() for lang, sizes in band_sizes.items()}
    budget = sum(totals.values()) if max_entries is None else max_entries
    min_bands = {}
    for lang in sorted(totals, key=lambda lang: (totals[lang], lang)):
        bands, sizes = zip(*sorted(band_sizes[lang].items(), reverse=True))
        n_retained = int(
            np.searchsorted(
                np.cumsum(sizes), budget // (len(totals) - len(min_bands)), "right"
            )
        )
        min_bands[lang] = bands[n_retained - 1] if n_retained else bands[0] + 1
        budget -= sum(sizes[:n_retained])
    return min_bands
