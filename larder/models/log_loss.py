"""Executor-side code for `fit_logistic`: computes each partition's log-loss and its derivatives."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa

SCHEMA = "place bigint, value double"


def task_sums(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the loss, gradient and Hessian over (class index, *features) rows and yield them as one flat vector."""
    sums = np.zeros(1 + weights.size + weights.size**2)
    for labels, design_matrix in map(_labels_and_terms, batches):
        sums += _batch_sums(weights, labels, design_matrix)
    yield _to_record_batch(sums)


def task_losses(
    trials: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum only the loss over (class index, *features) rows for each candidate weight matrix in `trials`."""
    losses = np.zeros(len(trials))
    for labels, design_matrix in map(_labels_and_terms, batches):
        for i, weights in enumerate(trials):
            logits = weights @ design_matrix
            losses[i] += (
                np.logaddexp.reduce(logits) - logits[labels, np.arange(len(labels))]
            ).sum()
    yield _to_record_batch(losses)


def _labels_and_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    labels, *features = (column.to_numpy() for column in batch.columns)
    return labels.astype(np.int64), np.stack([*features, np.ones(batch.num_rows)])


def _to_record_batch(sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"place": np.arange(sums.size), "value": sums})


def _batch_sums(
    weights: np.ndarray, labels: np.ndarray, design_matrix: np.ndarray
) -> np.ndarray:
    logits = weights @ design_matrix
    logits -= logits.max(axis=0)
    exp_logits = np.exp(logits)
    probs = exp_logits / exp_logits.sum(axis=0)
    one_hot = labels == np.arange(len(weights))[:, None]
    loss = np.log(exp_logits.sum(axis=0)).sum() - logits[one_hot].sum()
    gradient = (probs - one_hot) @ design_matrix.T
    hessian = np.empty(weights.shape * 2)
    for a, b in combinations_with_replacement(range(len(weights)), 2):
        hessian[a, :, b] = hessian[b, :, a] = (
            design_matrix * (probs[a] * ((a == b) - probs[b]))
        ) @ design_matrix.T
    return np.concatenate([[loss], gradient.ravel(), hessian.ravel()])
