"""Word shingles, MinHash signatures and the comparisons that run inside the tasks of the Jaccard join."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from larder.llm.arrays import blocks, hash_rows, mix64, lengths_to_offsets

SIGNATURE_TYPE = np.dtype("<u2")
# Number of MinHash values compared between posterior probability checks.
PRUNING_STEP_SIZE = 32
BLOCK_BYTES = 2 << 20
_SHINGLES_PER_BATCH = 1024
_BYTES_PER_BATCH = 16 << 20


@dataclass(frozen=True)
class Similarity:
    """MinHash LSH settings. Two texts match if the Jaccard similarity of their shingle sets is at least `threshold`.

    A shingle is `shingle_words` consecutive lowercased, whitespace-delimited words; a shorter text is one shingle.
    Texts are candidates if they match on a band of `band_rows` MinHash values. `tolerance` is both the LSH false
    negative rate for a pair exactly at the threshold and the posterior probability below which a candidate is pruned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    band_rows: int = 5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.tolerance < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(
                "threshold and tolerance must lie between 0 and 1, and the other settings be positive"
            )

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_rows

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum matches out of `n_compared` for which P(similarity >= threshold) is at least `tolerance`.

        Under a uniform prior, m matches give the posterior Beta(m + 1, n_compared - m + 1) (Satuluri and Parthasarathy,
        2012). Its mass above t is the probability of at most m successes in n_compared + 1 trials of probability t.
        """
        trials = n_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        pmf = (
            math.exp(math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q)
            for m in range(trials)
        )
        return next(
            (
                m
                for m, posterior in enumerate(accumulate(pmf))
                if posterior >= self.tolerance
            ),
            n_compared,
        )

    def pruning_steps(self) -> list[tuple[int, int, int]]:
        """Return (start, stop, minimum cumulative matches) for each consecutive signature range to compare."""
        boundaries = [*range(0, self.n_hashes, PRUNING_STEP_SIZE), self.n_hashes]
        return [
            (start, stop, self.least_matches(stop))
            for start, stop in pairwise(boundaries)
        ]


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each non-null text."""
    for block in blocks(texts, BLOCK_BYTES):
        tokens = pc.utf8_split_whitespace(pc.utf8_lower(block))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.cast(pa.binary()).dictionary_encode()
        hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.uint64,
        )
        word_hashes = np.append(
            hashes[encoded.indices.to_numpy()[is_word]],
            np.zeros(shingle_words, np.uint64),
        )
        shingles = hash_rows(sliding_window_view(word_hashes, shingle_words))
        for start, stop in pairwise(
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
        ):
            if stop - start >= shingle_words:
                sorted_shingles = np.sort(shingles[start : stop - shingle_words + 1])
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            else:
                yield hash_rows(word_hashes[None, start:stop])[: stop - start]


class MinHasher:
    """Computes MinHash signatures of `n_hashes` values, each truncated to 16 bits since collisions remain rare."""

    def __init__(self, n_hashes: int):
        constants = mix64(np.arange(2 * n_hashes)).astype(np.uint32)
        self._multipliers = constants[:n_hashes] | np.uint32(1)
        self._increments = constants[n_hashes:]

    def sign(self, shingles: np.ndarray) -> bytes:
        values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        minima = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = values[start : start + _SHINGLES_PER_BATCH] * self._multipliers
            permuted += self._increments
            np.minimum(minima, permuted.min(axis=0), out=minima)
        return minima.astype(SIGNATURE_TYPE).tobytes()


def find_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, band_rows: int
) -> np.ndarray:
    """Return the (`left`, `right`) row pairs that match on at least one LSH band, as an array of shape (pairs, 2)."""
    bands = hash_rows(signatures.reshape(len(signatures), -1, band_rows))
    left_idx, right_idx = np.nonzero(
        (bands[left, None] == bands[None, right]).any(axis=2)
    )
    return np.column_stack((left[left_idx], right[right_idx]))


def prune_pairs(
    pairs: np.ndarray, signatures: np.ndarray, steps: list[tuple[int, int, int]]
) -> np.ndarray:
    """Return the pairs that reach the minimum match count at every step of `Similarity.pruning_steps`."""
    matches = np.zeros(len(pairs), np.int64)
    for start, stop, min_matches in steps:
        values = signatures[:, start:stop]
        matches += np.count_nonzero(values[pairs[:, 0]] == values[pairs[:, 1]], axis=1)
        is_candidate = matches >= min_matches
        pairs = pairs[is_candidate]
        matches = matches[is_candidate]
    return pairs


def jaccard(pairs: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair of sets, using bitsets of the elements in more than one set."""
    sizes = np.array([len(members) for members in sets])
    _, element_idx, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Elements that occur in only one set map to column 0, which is dropped.
    columns = (np.cumsum(frequencies > 1) * (frequencies > 1))[element_idx]
    bitsets = np.zeros((len(sets), columns.max() // 64 + 1), np.uint64)
    for row, (start, stop) in zip(bitsets, pairwise(lengths_to_offsets(sizes))):
        is_member = np.zeros(64 * len(row) + 1, bool)
        is_member[columns[start:stop]] = True
        row[:] = np.packbits(is_member[1:]).view(np.uint64)

    intersections = np.zeros(len(pairs), np.int64)
    batch_size = max(1, _BYTES_PER_BATCH // bitsets[0].nbytes)
    for start in range(0, len(pairs), batch_size):
        left_idx, right_idx = pairs[start : start + batch_size].T
        intersections[start : start + batch_size] = np.bitwise_count(
            bitsets[left_idx] & bitsets[right_idx]
        ).sum(axis=1)
    return intersections / (sizes[pairs].sum(axis=1) - intersections)
