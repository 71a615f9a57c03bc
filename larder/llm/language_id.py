"""Language identification using character-level language models.

Each text is assigned the language whose Kneser-Ney model (`kneser_ney.py`) gives the lowest cross-entropy, in bits
per character. The text is rejected if even that cross-entropy exceeds a threshold, which is calibrated on held-out
labelled texts to meet a target false rejection rate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from larder.llm.arrays import blocks, lengths_to_offsets
from larder.llm.corpus import sanitize_text
from larder.llm.kneser_ney import (
    CharacterModel,
    extract_character_ngrams,
    estimate_models,
)
from larder.sources.scratch import Workspace

UNDETERMINED = "und"
BLOCK_BYTES = 2 << 20
# One in this many labelled texts is held out to calibrate the rejection threshold.
CALIBRATION_STRIDE = 10
MIN_CALIBRATION_TEXTS = 20
# Rejection margins in bits per character above a language's baseline: the lower bound and the uncalibrated default.
MIN_MARGIN, UNCALIBRATED_MARGIN = 1.0, 10.0
# Text length at which excess cross-entropy is weighted by 0.5. Short texts are noisy, so they are down-weighted.
HALF_EVIDENCE_CHARS = 32

_RESULT_COLUMNS = {
    "lang_pred": "string",
    "score": "double",
    "cross_entropy": "double",
    "n_scored": "long",
    "rejected": "boolean",
}


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with per-language models, baseline cross-entropies (`usual_bits`) and a rejection margin."""

    order: int
    models: dict[str, CharacterModel]
    usual_bits: dict[str, float] = field(default_factory=dict)
    margin: float = UNCALIBRATED_MARGIN

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a (texts, languages) matrix of bits per character and the number of scored characters per text."""
        ngrams = extract_character_ngrams(texts, self.order)
        has_ngrams = ngrams.lengths > 0
        starts = lengths_to_offsets(ngrams.lengths)[:-1][has_ngrams]
        totals = np.zeros((len(texts), len(self.models)))
        for lang_idx, model in enumerate(self.models.values()):
            bits = -np.log2(model.probabilities(ngrams.distinct))
            totals[has_ngrams, lang_idx] = np.add.reduceat(
                bits[ngrams.occurrences], starts
            )
        return totals / np.maximum(ngrams.lengths, 1)[:, None], ngrams.lengths

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Classify a batch of non-null texts and return the result columns of `identify_languages`."""
        entropies, lengths = self.cross_entropies(texts.to_pylist())
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_classifiable = has_letter & bool(self.models)
        languages = list(self.models) or [UNDETERMINED]
        entropies = entropies if self.models else lengths[:, None] * 0.0
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        # Adjacent characters are strongly correlated, so scale the log-odds by the square root of the length.
        odds = np.exp2((min_entropy[:, None] - entropies) * np.sqrt(lengths)[:, None])
        baseline = np.array(
            [self.usual_bits.get(language, 0.0) for language in languages]
        )[best_idx]
        excess_bits = (
            (min_entropy - baseline) * lengths / (lengths + HALF_EVIDENCE_CHARS)
        )
        columns = [
            pc.if_else(
                is_classifiable, pa.array(languages).take(best_idx), UNDETERMINED
            ),
            pa.array(np.where(is_classifiable, 1 / odds.sum(axis=1), 0.0)),
            pa.array(min_entropy, mask=~is_classifiable),
            pa.array(lengths),
            pa.array(~has_letter | (excess_bits > self.margin)),
        ]
        return pa.StructArray.from_arrays(columns, list(_RESULT_COLUMNS))


def fit_language_identifier(
    docs_df: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    max_entries: int | None = None,
) -> LanguageIdentifier:
    """Fit an identifier on the full `text` of every row with a non-null `lang`. No other column is read.

    About `false_rejection_rate` of in-distribution texts will be rejected, but none within `MIN_MARGIN` of the baseline.
    By default the models keep every observed n-gram and are collected and broadcast at up to 32 bytes per n-gram. Set
    `max_entries` to cap the total number of n-grams; pruning changes the scores. Rows are not deduplicated. If there
    is no labelled text, the identifier has no models.
    """
    if order < 2 or not 0 < false_rejection_rate < 0.5:
        raise ValueError(
            "order must be at least 2, and false_rejection_rate between 0 and 0.5"
        )
    labelled_df = docs_df.where("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    # Split on the text hash so duplicates cannot leak between the training and calibration sets.
    labelled_df = labelled_df.withColumn(
        "calibrates", pmod(xxhash64("text"), lit(CALIBRATION_STRIDE)) == 0
    )
    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_ngrams, order=order),
        "lang string, calibrates boolean, gram string, n long",
    )
    with Workspace() as workspace:
        counts_df = workspace.stage(
            partial_counts_df.groupBy("lang", "calibrates", "gram").agg(
                F.sum("n").alias("n")
            ),
            "counts",
        )
        uncalibrated = LanguageIdentifier(
            order,
            estimate_models(counts_df.where(~col("calibrates")), order, max_entries),
        )
        calibrated = _calibrate(
            uncalibrated, labelled_df.where("calibrates"), false_rejection_rate
        )
        return replace(
            calibrated, models=estimate_models(counts_df, order, max_entries)
        )


def identify_languages(docs_df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add language prediction columns to `docs_df`, based only on each row's full `text`:

    - `lang_pred`: the most likely language, with ties broken alphabetically;
    - `score`: its confidence from 0 to 1, normalized across languages;
    - `cross_entropy`: its bits per character over the `n_scored` letters and word separators;
    - `rejected`: whether the text matches no known language.

    Null texts and texts without letters are labelled `und`, score 0 and are rejected. If the identifier has no models,
    all other texts are also `und` but are not rejected. Rows are classified independently, so duplicates, nulls in
    other columns and empty input pass through. Existing columns with these names are overwritten.
    """
    models_bc = docs_df.sparkSession.sparkContext.broadcast(
        {lang: vars(model) for lang, model in identifier.models.items()}
    )
    settings = replace(identifier, models={})

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_COLUMNS.items())
    )
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_identifier = replace(
            settings,
            models={
                lang: CharacterModel(**arrays)
                for lang, arrays in models_bc.value.items()
            },
        )
        for texts in batches:
            yield from map(task_identifier.judge, blocks(texts, BLOCK_BYTES))

    prediction = predict_language(sanitize_text("text"))
    return docs_df.withColumns({name: prediction[name] for name in _RESULT_COLUMNS})


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in (
            pa.table(batch)
            .group_by(["lang", "calibrates"], use_threads=False)
            .aggregate([])
            .to_pylist()
        ):
            in_group = pc.and_(
                *(pc.equal(batch[name], value) for name, value in group.items())
            )
            for block in blocks(batch["text"].filter(in_group), BLOCK_BYTES):
                ngrams = extract_character_ngrams(block.to_pylist(), order)
                decoded = pa.array(
                    np.ascontiguousarray(ngrams.distinct)
                    .view(f"<U{order}")
                    .ravel()
                    .tolist(),
                    pa.string(),
                )
                group_columns = {
                    name: pa.repeat(value, len(decoded))
                    for name, value in group.items()
                }
                yield pa.record_batch(
                    group_columns
                    | {"gram": decoded, "n": np.bincount(ngrams.occurrences)}
                )


def _calibrate(
    identifier: LanguageIdentifier, held_out_df: DataFrame, target_rate: float
) -> LanguageIdentifier:
    """Calibrate the baseline cross-entropies and rejection margin from a bounded-size histogram of held-out texts."""
    length_weight = col("n_scored") / (col("n_scored") + HALF_EVIDENCE_CHARS)
    bin_keys = [
        "lang_pred",
        F.round("cross_entropy", 1).alias("bits"),
        F.round(length_weight, 1).alias("evidence"),
    ]
    bins = (
        identify_languages(held_out_df, identifier)
        .groupBy(*bin_keys)
        .count()
        .toArrow()
        .to_pandas()
        .dropna()
    )
    n_texts = int(bins["count"].sum())
    if n_texts < MIN_CALIBRATION_TEXTS:
        return identifier

    global_median = _weighted_quantile(bins["bits"], bins["count"], 0.5)
    baselines = dict.fromkeys(identifier.models, global_median)
    baselines |= {
        lang: _weighted_quantile(rows["bits"], rows["count"], 0.5)
        for lang, rows in bins.groupby("lang_pred")
    }
    excess_bits = (bins["bits"] - bins["lang_pred"].map(baselines)) * bins["evidence"]
    # If the sample is too small to observe the target rate, extrapolate from its maximum assuming an exponential tail.
    observable_rate = max(target_rate, 1 / (n_texts + 1))
    margin = (
        _weighted_quantile(excess_bits, bins["count"], 1 - observable_rate)
        * math.log(2 * target_rate)
        / math.log(2 * observable_rate)
    )
    return replace(identifier, usual_bits=baselines, margin=max(margin, MIN_MARGIN))


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> float:
    sort_idx = np.argsort(np.asarray(values))
    cumulative_weights = np.cumsum(np.asarray(weights)[sort_idx])
    return float(
        np.asarray(values)[sort_idx][
            np.searchsorted(cumulative_weights, quantile * cumulative_weights[-1])
        ]
    )
