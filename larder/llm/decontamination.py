"""Detect benchmark contamination with spaced seeds (Ma, Tromp and Li, 2002), using only Spark SQL functions.

A seed is the hash of the words at the 1 positions of a fixed mask; the 0 positions are wildcards. Seeds from every
corpus position are joined with the benchmark seeds, and each hit is verified word by word. The masks are lossless:
for any placement of the allowed substitutions in a passage, at least one mask still matches.

Corpus seeds are never shuffled. Benchmark seeds are broadcast in blocks sized by row count, one corpus scan per block.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from larder.llm.corpus import (
    DOC_KEY,
    attach,
    prevent_inlining,
    total_span_length,
    select_keyed_texts,
    merge_spans,
    spans_or_empty,
    flatten_with_results,
)
from larder.sources.scratch import Workspace

# Each seed takes about 300 bytes, including its context words.
SEEDS_PER_BLOCK = 1_000_000
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


def _require_lossless(masks: tuple[str, ...], window: int, substitutions: int) -> None:
    placements = [
        {shift + offset for offset in _mask_offsets(mask)}
        for mask in masks
        for shift in range(window - len(mask) + 1)
    ]
    for replaced in combinations(range(window), substitutions):
        if not any(positions.isdisjoint(replaced) for positions in placements):
            raise ValueError(
                f"the masks would miss a passage of {window} words with substitutions at {replaced}"
            )


@dataclass(frozen=True)
class OverlapRule:
    """Match criteria for contamination: `window` consecutive words of an item, with at most `substitutions` replaced.

    Shorter items must match over their full length. Those with at least `short_window` words are matched with
    `short_masks` and allow one substitution, unless `substitutions` is 0. Items with fewer than `min_words` words can
    match by chance, so they are skipped and counted in a warning. Set `min_words` to 1 to search for every item.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111101", "1011000111")
    short_window: int = 8
    short_masks: tuple[str, ...] = ("1111101", "110111")

    def __post_init__(self) -> None:
        masks = (*self.masks, *self.short_masks)
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1" for mask in masks
        ):
            raise ValueError("a mask is made of 0 and 1, and starts and ends with 1")
        if not 1 <= self.min_words <= self.window or self.short_window < 1:
            raise ValueError(
                "min_words must lie between 1 and the window, and short_window must be positive"
            )
        _require_lossless(self.masks, self.window, self.substitutions)
        _require_lossless(self.short_masks, self.short_window, self.short_substitutions)

    @property
    def short_substitutions(self) -> int:
        """Number of substitutions allowed in items with at least `short_window` but fewer than `window` words."""
        return min(self.substitutions, 1)

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """Return the masks that are lossless for an item of `n_words` words."""
        if n_words >= self.window:
            return self.masks
        return self.short_masks if n_words >= self.short_window else ("1" * n_words,)


DEFAULT_RULE = OverlapRule()


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Add `contaminated`, `leaked_spans` (zero-based word ranges [`start`, `stop`)) and `n_leaked_words` to `docs`.

    Words are lowercased runs of letters and digits, so punctuation and line breaks do not affect matching. Texts are
    never truncated. Null and empty texts on either side match nothing. Ids may be null or duplicated: each row is
    evaluated on its own text. Existing columns with the output names are overwritten. An empty benchmark flags no
    documents, and an empty corpus returns no rows.
    """
    joined = attach(docs, _find_leaked_spans(docs, benchmark, rule))
    spans = spans_or_empty("spans")
    return flatten_with_results(
        joined,
        contaminated=F.size(spans) > 0,
        leaked_spans=spans,
        n_leaked_words=total_span_length(spans),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving the columns unchanged."""
    return flatten_with_results(
        attach(docs, _find_leaked_spans(docs, benchmark, rule)).filter(
            col("spans").isNull()
        )
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    seeds_per_block: int = SEEDS_PER_BLOCK,
) -> DataFrame:
    """Return one row per verified window: the document key, `item_id`, and document word range [`start`, `stop`).

    Warns with the number of items that were too short to search for, if any.
    """
    with Workspace() as workspace:
        items = benchmark.select("item_id", "text").distinct()
        counts_by_size = dict(
            items.groupBy(_window_size(F.size(_words()), rule)).count().collect()
        )
        if n_short := sum(
            count for size, count in counts_by_size.items() if 0 < size < rule.min_words
        ):
            warnings.warn(
                f"benchmark items not searched, having under {rule.min_words} words: {n_short}",
                stacklevel=2,
            )
        # Each mask adds one seed per corpus word, so use only the masks that the benchmark items need.
        searched_sizes = [
            size for size in counts_by_size if size >= rule.min_words
        ] or [rule.window]
        masks = sorted(
            {mask for size in searched_sizes for mask in rule.masks_for(size)}
        )
        item_seeds = workspace.stage(_generate_item_seeds(items, masks, rule), "seeds")
        n_blocks = max(1, math.ceil(item_seeds.count() / seeds_per_block))
        block = pmod(xxhash64("item_id", "seed", "in_item"), lit(n_blocks))
        doc_seeds = _generate_seeds(select_keyed_texts(docs), DOC_KEY, masks, rule)
        windows = inline(_verified_windows(col("place"), col("in_item"), masks, rule))
        block_overlaps = []
        for block_index in range(n_blocks):
            hits = doc_seeds.join(
                broadcast(item_seeds.filter(block == block_index)), "seed"
            )
            block_overlaps.append(
                workspace.stage(hits.select(*DOC_KEY, "item_id", windows), "windows")
            )
        return workspace.keep(
            reduce(DataFrame.union, block_overlaps).distinct(), "overlaps"
        )


def _find_leaked_spans(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    with Workspace() as workspace:
        return workspace.keep(
            merge_spans(find_overlaps(docs, benchmark, rule)), "leaks"
        )


def _words() -> Column:
    return regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0)


def _window_size(n_words: Column, rule: OverlapRule) -> Column:
    return least(n_words, lit(rule.window))


def _generate_item_seeds(
    items: DataFrame, masks: list[str], rule: OverlapRule
) -> DataFrame:
    """Generate each item's seeds for the `masks` that apply to its length, with their location as `in_item`."""
    size = _window_size(col("place.n_words"), rule)
    mask_applies = lit(False)
    for mask_index, mask in enumerate(masks):
        applicable_sizes = [
            n_words
            for n_words in range(1, rule.window + 1)
            if mask in rule.masks_for(n_words)
        ]
        mask_applies |= (col("mask") == mask_index) & size.isin(applicable_sizes)
    seeds = _generate_seeds(items, ["item_id"], masks, rule).filter(mask_applies)
    return seeds.select("item_id", "seed", col("place").alias("in_item"))


def _generate_seeds(
    texts: DataFrame, key_cols: list[str], masks: list[str], rule: OverlapRule
) -> DataFrame:
    """Generate one `seed` per word and `mask` index, with a `place` struct (`position`, `n_words`, context `around`)."""
    hashes = transform(_words(), lambda word: xxhash64(word))
    tokenized = texts.select(*key_cols, prevent_inlining(hashes).alias("words")).filter(
        F.size("words") >= rule.min_words
    )
    starts = sequence(lit(0), greatest(F.size("words") - min(map(len, masks)), lit(0)))
    exploded = tokenized.select("*", explode(starts).alias("position"))

    position = col("position")
    seeds = (
        xxhash64(
            lit(mask),
            *(get("words", position + offset) for offset in _mask_offsets(mask)),
        )
        for mask in masks
    )
    context = F.slice("words", _context_start(position, rule) + 1, 2 * rule.window - 1)
    location = struct(
        position, F.size("words").alias("n_words"), context.alias("around")
    )
    return exploded.select(
        *key_cols,
        posexplode(array(*seeds)).alias("mask", "seed"),
        location.alias("place"),
    )


def _context_start(position: Column, rule: OverlapRule) -> Column:
    return greatest(position - (rule.window - 1), lit(0))


def _verified_windows(
    doc_location: Column, item_location: Column, masks: list[str], rule: OverlapRule
) -> Column:
    """Return the windows covering a seed hit that are in bounds for both texts and within the substitution limit."""
    size = _window_size(item_location["n_words"], rule)
    max_short_mismatches = when(
        size >= rule.short_window, rule.short_substitutions
    ).otherwise(0)
    max_mismatches = when(size == rule.window, rule.substitutions).otherwise(
        max_short_mismatches
    )

    def is_in_bounds(location: Column, offset: Column) -> Column:
        return (location["position"] - offset).between(0, location["n_words"] - size)

    def slice_words(location: Column, offset: Column) -> Column:
        return F.slice(
            location["around"],
            location["position"]
            - offset
            - _context_start(location["position"], rule)
            + 1,
            size,
        )

    def is_overlap(offset: Column) -> Column:
        mismatches = zip_with(
            slice_words(doc_location, offset),
            slice_words(item_location, offset),
            lambda doc_word, item_word: doc_word != item_word,
        )
        is_match = F.size(array_remove(mismatches, False)) <= max_mismatches
        return when(
            is_in_bounds(doc_location, offset) & is_in_bounds(item_location, offset),
            is_match,
        ).otherwise(False)

    def to_span(offset: Column) -> Column:
        return struct(
            (doc_location["position"] - offset).alias("start"),
            (doc_location["position"] - offset + size).alias("stop"),
        )

    seed_offsets = lit(list(range(rule.window - min(map(len, masks)) + 1)))
    return transform(F.filter(seed_offsets, is_overlap), to_span)
