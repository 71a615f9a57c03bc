"""In-memory reference model that minimises the grade model's objective exactly using Newton's method."""

import numpy as np
import pandas as pd

from larder.models.features import FEATURES, LABEL


class ReferenceModel:
    """Multinomial logistic regression fitted on rows with no missing features.

    `weights` has one row per grade, with the intercept in the last column.
    """

    def __init__(self, train_df: pd.DataFrame):
        self.grades = sorted(set(train_df[LABEL]))
        self._train = train_df
        self._truth = (train_df[LABEL].to_numpy()[:, None] == self.grades).astype(float)
        self.weights = np.zeros((len(self.grades), len(FEATURES) + 1))
        for _ in range(80):
            step = self._newton_step()
            while self.objective(self.weights - step) > self.objective(self.weights):
                step /= 2
            self.weights -= step

    def objective(self, weights: np.ndarray) -> float:
        """Return the total log loss plus an L2 penalty of half the sum of squared weights, excluding intercepts."""
        return (
            -(self._truth * _log_probabilities(self._train, weights)).sum()
            + (weights[:, :-1] ** 2).sum() / 2
        )

    def probabilities(self, df: pd.DataFrame) -> pd.DataFrame:
        """Return the predicted probability of each grade for each row."""
        return pd.DataFrame(
            np.exp(_log_probabilities(df, self.weights)), df.index, self.grades
        )

    def assert_agrees(self, df: pd.DataFrame, predicted: pd.Series) -> None:
        """Assert that at least 99% of predicted grades are within 0.02 in probability of the most likely grade."""
        probabilities = self.probabilities(df).to_numpy()
        predicted_probs = probabilities[
            np.arange(len(df)),
            [self.grades.index(grade) for grade in predicted[df.index]],
        ]
        assert np.mean(probabilities.max(axis=1) - predicted_probs <= 0.02) >= 0.99

    def _newton_step(self) -> np.ndarray:
        design = _build_design_matrix(self._train)
        probs = np.exp(_log_probabilities(self._train, self.weights))
        penalty_mask = np.ones_like(self.weights)
        penalty_mask[:, -1] = 0
        gradient = (probs - self._truth).T @ design + self.weights * penalty_mask
        curvature = np.einsum(
            "na,ab->nab", probs, np.eye(len(self.grades))
        ) - np.einsum("na,nb->nab", probs, probs)
        hessian = np.einsum(
            "nab,ni,nj->aibj", curvature, design, design, optimize=True
        ).reshape(gradient.size, -1)
        hessian += np.diag(penalty_mask.ravel() + 1e-9 + 1e-13 * np.diag(hessian))
        step = np.linalg.solve(hessian, gradient.ravel())
        return step.reshape(gradient.shape)


def _build_design_matrix(df: pd.DataFrame) -> np.ndarray:
    return np.column_stack([df[list(FEATURES)].to_numpy(float), np.ones(len(df))])


def _log_probabilities(df: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    logits = _build_design_matrix(df) @ weights.T
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
