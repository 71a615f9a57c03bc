"""Multinomial logistic regression for a small number of features, using Newton's method with one aggregation per step.

MLlib's `LogisticRegression` minimises the same objective, but takes about five times as many passes over a
catalog. Worse, a few outliers recorded in the wrong unit make it silently stall several percent above the minimum.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from larder.errors import TrainingError
from larder.models import log_loss

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(log_loss)

# The fit has converged once the expected decrease from another step is at most this fraction of the objective.
TOLERANCE = 1e-10
# Line search step sizes, all evaluated in a single pass when a step overshoots.
STEP_SIZES = 0.5 ** np.arange(1, 21)


def fit_logistic(
    train_df: DataFrame, num_classes: int, penalty: float, max_iterations: int
) -> np.ndarray:
    """Return the weights that minimise the total log-loss plus `penalty` times half their squared L2 norm.

    `train_df` contains the class index followed by the features, with no missing values. The result has one row per
    class, whose last element is the unpenalised intercept.
    """
    weights = step = np.zeros((num_classes, len(train_df.columns)))
    if num_classes == 1:
        return weights
    best_objective = expected_decrease = np.inf
    for _ in range(max_iterations):
        objective, gradient, hessian = _evaluate_objective(
            train_df, weights - step, penalty
        )
        if objective <= best_objective:
            best_objective = objective
            weights = weights - step
            step = _newton_step(gradient, hessian)
            expected_decrease = np.vdot(gradient, step) / 2
        else:
            step_size = _line_search(train_df, weights, step, penalty)
            step = step_size * step
            expected_decrease = step_size * expected_decrease
        if expected_decrease <= TOLERANCE * best_objective:
            return weights
    raise TrainingError(f"the fit did not converge within {max_iterations} iterations")


def _sum_across_partitions(train_df: DataFrame, partition_fn: Callable) -> np.ndarray:
    partial_sums = train_df.mapInArrow(partition_fn, log_loss.SCHEMA)
    return (
        partial_sums.groupBy("place")
        .sum("value")
        .toArrow()
        .sort_by("place")
        .column(1)
        .to_numpy()
    )


def _line_search(
    train_df: DataFrame, weights: np.ndarray, step: np.ndarray, penalty: float
) -> float:
    """Return the value in `STEP_SIZES` with the lowest objective, using a single pass without derivatives."""
    trials = weights - STEP_SIZES[:, None, None] * step
    losses = _sum_across_partitions(train_df, partial(log_loss.task_losses, trials))
    return STEP_SIZES[
        np.argsort(losses + penalty * (trials[..., :-1] ** 2).sum(axis=(1, 2)) / 2)[0]
    ]


def _evaluate_objective(
    train_df: DataFrame, weights: np.ndarray, penalty: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the objective, gradient and Hessian at `weights`. Tasks emit only partial sums."""
    sums = _sum_across_partitions(train_df, partial(log_loss.task_sums, weights))
    (loss,), gradient, hessian = np.split(sums, [1, 1 + weights.size])

    l2_strength = np.full_like(weights, penalty)
    l2_strength[:, -1] = 0
    return (
        loss + np.vdot(l2_strength, weights**2) / 2,
        gradient.reshape(weights.shape) + l2_strength * weights,
        hessian.reshape(weights.size, -1) + np.diag(l2_strength.ravel()),
    )


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Solve for the Newton step with diagonal scaling, then centre it, as shifting all classes equally has no effect."""
    scale = np.sqrt(np.diag(hessian))
    step = (
        np.linalg.lstsq(
            hessian / np.outer(scale, scale), gradient.ravel() / scale, rcond=None
        )[0]
        / scale
    )
    step = step.reshape(gradient.shape)
    return step - step.mean(axis=0)
