"""Jobs that predict missing nutrition grades."""

from larder.plans.grading.prediction import (
    complete_grade_table,
    dump_to_predicted_grades,
    fit_grade_classifier,
    grade_confusion_matrix,
    grade_validation_report,
    predict_missing_grades,
    predicted_grade_counts,
    validate_model_on_dump,
)
from larder.plans.grading.preparation import (
    baseline_classification_report,
    distinct_grade_labels,
    imputed_grade_features,
    nutriscore_distribution,
    train_validation_split,
)

__all__ = [
    "baseline_classification_report",
    "complete_grade_table",
    "distinct_grade_labels",
    "dump_to_predicted_grades",
    "fit_grade_classifier",
    "grade_confusion_matrix",
    "grade_validation_report",
    "imputed_grade_features",
    "nutriscore_distribution",
    "predict_missing_grades",
    "predicted_grade_counts",
    "train_validation_split",
    "validate_model_on_dump",
]
