"""Evaluation metrics for classification models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct

from larder.functions.measures import ratio_or_zero

_RATIOS = ("precision", "recall", "f1_score")


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return `precision`, `recall`, `f1_score` and `support` for each actual or predicted `label`.

    Three summary rows are appended: `accuracy`, `macro avg` and `weighted avg`. Undefined ratios are reported as 0.
    """
    confusion_matrix = df.groupBy(
        col(label_col).alias("truth"), col(prediction_col).alias("guess")
    ).count()
    class_counts = (
        confusion_matrix.selectExpr(
            "*", "explode(array_distinct(array(truth, guess))) AS label"
        )
        .groupBy("label")
        .agg(
            expr("sum(if(truth = guess, count, 0)) AS correct"),
            expr("sum(if(guess = label, count, 0)) AS predicted"),
            expr("sum(if(truth = label, count, 0)) AS support"),
        )
    )
    correct = col("correct")
    predicted = col("predicted")
    support = col("support")
    class_metrics = class_counts.withColumns(
        {
            "precision": ratio_or_zero(correct, predicted),
            "recall": ratio_or_zero(correct, support),
            "f1_score": ratio_or_zero(2 * correct, predicted + support),
        }
    )

    def average_metrics(
        name: str, weight: Column, metrics: tuple[str, ...] = _RATIOS
    ) -> Column:
        means = (
            ratio_or_zero(F.sum(col(metric) * weight), F.sum(weight))
            for metric in metrics
        )
        return struct(
            lit(name).alias("label"),
            *(mean.alias(column) for mean, column in zip(means, _RATIOS)),
            coalesce(F.sum(support), lit(0)).alias("support"),
        )

    # Accuracy equals support-weighted recall.
    averages = array(
        average_metrics("accuracy", support, ("recall",) * 3),
        average_metrics("macro avg", lit(1)),
        average_metrics("weighted avg", support),
    )
    summary = class_metrics.agg(averages.alias("averages")).select(inline("averages"))
    return class_metrics.select("label", *_RATIOS, "support").union(summary)
