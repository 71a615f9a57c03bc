"""Hilbert curve sort keys that place documents with similar tokens close together."""

from __future__ import annotations

import numpy as np

from larder.llm.arrays import mix64

HASHED_DIMENSIONS = 256
CURVE_DIMENSIONS = 10
BITS_PER_DIMENSION = 6


def compute_hilbert_keys(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the Hilbert key of each document. Consecutive `offsets` delimit the documents in `token_ids`.

    Tokens are counted with feature hashing. The counts are square-rooted so that frequent tokens do not dominate,
    then L2-normalized and projected onto a few fixed random directions.
    """
    n_docs = len(offsets) - 1
    bucket_by_token = (
        mix64(np.arange(token_ids.max(initial=0) + 1)) % np.uint64(HASHED_DIMENSIONS)
    ).astype(np.int64)
    flat_indices = (
        np.repeat(np.arange(n_docs) * HASHED_DIMENSIONS, np.diff(offsets))
        + bucket_by_token[token_ids]
    )
    counts = np.bincount(flat_indices, minlength=n_docs * HASHED_DIMENSIONS).reshape(
        n_docs, HASHED_DIMENSIONS
    )
    # Integer sums are exact, so a key does not depend on the other documents in its batch.
    vectors = np.rint(16 * np.sqrt(counts)).astype(np.int64)
    sign_bits = mix64(
        mix64(np.arange(HASHED_DIMENSIONS * CURVE_DIMENSIONS))
    ) >> np.uint64(63)
    directions = np.where(sign_bits, 1, -1).reshape(HASHED_DIMENSIONS, CURVE_DIMENSIONS)
    # Center the directions to remove the component shared by all buckets, which reflects length more than content.
    directions = directions * HASHED_DIMENSIONS - directions.sum(axis=0)
    norms = np.sqrt(np.maximum((vectors * vectors).sum(axis=1, keepdims=True), 1))
    points = (1 + np.tanh(vectors @ directions / (norms * HASHED_DIMENSIONS))) / 2
    return hilbert_index(
        (points * (2**BITS_PER_DIMENSION - 1)).astype(np.int64), BITS_PER_DIMENSION
    )


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve distance for each row of coordinates in [0, 2**bits), following Skilling (2004)."""
    axes = points.T.copy()
    for level in range(bits - 1, 0, -1):
        lower_bits = (1 << level) - 1
        for axis in axes:
            is_upper_half = (axis >> level) & 1 == 1
            swap_mask = np.where(is_upper_half, 0, (axes[0] ^ axis) & lower_bits)
            axes[0] ^= np.where(is_upper_half, lower_bits, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the distance.
    index = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis >> level) ^ index) & 1)
    return index
