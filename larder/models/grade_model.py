"""The nutrition grade model: multinomial logistic regression on unscaled nutrients."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from larder.errors import TrainingError
from larder.functions.sql import array_of, literal
from larder.models.features import LABEL, impute_means
from larder.models.linear import linear_combination
from larder.models.logistic import fit_logistic
from larder.sources.literals import create_literal_df

PREDICTION = "predicted_nutriscore_grade"
INTERCEPT = "intercept"
WEIGHTS_SCHEMA = "grade string, feature string, weight double, fill_mean double, training_rows bigint"

MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class GradeModel:
    """A fitted model. Scoring uses only column expressions, so it supports both batch and streaming DataFrames.

    Attributes:
        weights: Unscaled feature weights and the `intercept`, keyed by grade.
        fill_means: Mean used to impute missing values, keyed by feature.
        training_rows: Number of products in the training set.
    """

    weights: Mapping[str, Mapping[str, float]]
    fill_means: Mapping[str, float]
    training_rows: int

    def predict(self, products: DataFrame) -> DataFrame:
        """Impute missing features and add the most likely grade as `predicted_nutriscore_grade`."""
        grades = sorted(self.weights)
        features = sorted(self.fill_means)

        def build_score_expr(terms: Mapping[str, float]) -> str:
            return linear_combination(
                features, [terms[feature] for feature in features], terms[INTERCEPT]
            )

        scores = array_of(build_score_expr(self.weights[grade]) for grade in grades)
        prediction = f"{array_of(map(literal, grades))}[INT(array_position(_scores, array_max(_scores))) - 1]"
        scored = impute_means(products, self.fill_means).withColumn(
            "_scores", expr(scores)
        )
        return scored.withColumn(PREDICTION, expr(prediction)).drop("_scores")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to its storage format, a DataFrame with one row per grade and term."""
        rows = (
            (grade, term, weight, self.fill_means.get(term), self.training_rows)
            for grade, terms in self.weights.items()
            for term, weight in terms.items()
        )
        return create_literal_df(spark, rows, WEIGHTS_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> GradeModel:
        """Load a model from a DataFrame produced by `to_table`."""
        rows = table.collect()
        weights: dict[str, dict[str, float]] = {}
        for row in rows:
            weights.setdefault(row.grade, {})[row.feature] = row.weight
        means = {row.feature: row.fill_mean for row in rows if row.feature != INTERCEPT}
        return cls(weights, means, rows[0].training_rows)


def fit_grade_model(
    train: DataFrame,
    fill_means: Mapping[str, float | None],
    penalty: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
) -> GradeModel:
    """Fit the grade model with L2 regularisation.

    Minimises the summed log-loss plus `penalty` times half the sum of squared weights. Intercepts are not penalised.
    The features are the keys of `fill_means`, and the classes are the grades present in `train`.

    Raises:
        TrainingError: If there are no rows, or a feature has no mean.
    """
    features = list(fill_means)
    missing_features = [feature for feature in features if fill_means[feature] is None]
    if missing_features:
        raise TrainingError(
            f"no graded product has a value for {', '.join(missing_features)}"
        )
    class_counts = dict(sorted(train.groupBy(LABEL).count().collect()))
    if not class_counts:
        raise TrainingError("there is no graded product to train on")

    label = f"INT(array_position({array_of(map(literal, class_counts))}, {LABEL})) - 1 AS label"
    imputed = impute_means(train.selectExpr(label, *features), fill_means).persist()
    try:
        weights = fit_logistic(imputed, len(class_counts), penalty, max_iterations)
    finally:
        imputed.unpersist()
    weights_by_grade = {
        grade: dict(zip([*features, INTERCEPT], row))
        for grade, row in zip(class_counts, weights.tolist())
    }
    return GradeModel(weights_by_grade, dict(fill_means), sum(class_counts.values()))
