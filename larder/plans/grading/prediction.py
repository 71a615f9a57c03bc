"""Training, validating and applying the nutrition grade model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when

from larder.models.features import (
    FEATURES,
    LABEL,
    SEED,
    VALIDATION_FRACTION,
    feature_means,
    grade_features,
    grade_role,
    is_held_out,
    is_labelled,
    is_unlabelled,
    split_labelled,
)
from larder.models.grade_model import PREDICTION, GradeModel, fit_grade_model
from larder.models.metrics import classification_report
from larder.operators.joins import join_large, anti_join_known
from larder.operators.normalize import build_table, clean_rows, assign_dump_ids
from larder.sources.dump import DumpSource, open_dump_for_catalog, open_raw_dump
from larder.sources.literals import create_literal_df
from larder.sources.scratch import stage
from larder.sources.stores import CatalogSource, Target, open_catalog, open_target

MODEL_TABLE = "grade_model"
COMPLETED_TABLE = "completed_grades"


def _stage_products(
    spark: SparkSession,
    source: CatalogSource,
    features: Sequence[str],
    *extra_cols: str,
) -> DataFrame:
    """Stage each product's label, features and `extra_cols` so that training passes do not recompute the join."""
    return stage(
        grade_features(open_catalog(spark, source), features).select(
            *extra_cols, LABEL, *features
        ),
        "products",
    )


def fit_and_predict(
    products: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[GradeModel, DataFrame]:
    """Fit a model on all labelled products, and return it with its predictions for the unlabelled ones."""
    labelled, unlabelled = split_labelled(products)
    model = fit_grade_model(labelled, feature_means(labelled, features))
    return model, model.predict(unlabelled)


def fit_and_validate(
    products: DataFrame, features: Sequence[str], share: float, seed: int
) -> tuple[GradeModel, DataFrame]:
    """Fit a model on the training split, and return it with predictions for labelled and unlabelled products.

    The `role` column is `train`, `validation` or `predict`. Missing features are imputed with the means of all
    labelled products.
    """
    held_out = is_held_out(share, seed)
    labelled = products.filter(is_labelled())
    model = fit_grade_model(
        labelled.filter(~held_out), feature_means(labelled, features)
    )
    role = (
        when(is_unlabelled(), "predict").when(held_out, "validation").otherwise("train")
    )
    return model, model.predict(
        products.filter(is_labelled() | is_unlabelled()).withColumn("role", role)
    )


def publish_grade_results(
    spark: SparkSession,
    source: CatalogSource,
    target: Target = None,
    features: Sequence[str] = FEATURES,
    share: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> dict[str, DataFrame]:
    """Write and return the output tables of `predict_missing_grades`."""
    products = _stage_products(spark, source, features, "id", "product_name")
    model, predicted = fit_and_validate(products, features, share, seed)
    return open_target(spark, target).replace_tables(
        {
            "predictions": predicted.select(
                "id", "product_name", LABEL, "role", PREDICTION
            ),
            "validation_report": classification_report(
                predicted.filter("role = 'validation'"), LABEL, PREDICTION
            ),
            "predicted_grade_counts": predicted.filter("role = 'predict'")
            .groupBy(PREDICTION)
            .count(),
            "grade_labels": products.select(LABEL)
            .distinct()
            .withColumn("role", grade_role()),
            MODEL_TABLE: model.to_table(spark),
        }
    )


def predict_missing_grades(
    spark: SparkSession,
    source: CatalogSource,
    target: Target = None,
    *,
    features: Sequence[str] = FEATURES,
    share: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Train and validate the grade model, then predict a grade for every unlabelled product.

    Writes and returns `predictions`. Also writes `validation_report`, `predicted_grade_counts`, `grade_model`
    and `grade_labels`, which lists the distinct grade values and marks those used for training.
    """
    return publish_grade_results(spark, source, target, features, share, seed)[
        "predictions"
    ]


def fit_grade_classifier(
    spark: SparkSession, source: CatalogSource, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit the grade model on all labelled products, and return its weights and imputation values."""
    model, _ = fit_and_predict(_stage_products(spark, source, features), features)
    return model.to_table(spark)


def _predict_validation_set(
    spark: SparkSession,
    source: CatalogSource,
    features: Sequence[str],
    share: float,
    seed: int,
) -> DataFrame:
    _, predicted = fit_and_validate(
        _stage_products(spark, source, features, "id"), features, share, seed
    )
    return predicted.filter("role = 'validation'")


def grade_validation_report(
    spark: SparkSession,
    source: CatalogSource,
    *,
    features: Sequence[str] = FEATURES,
    share: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Report the model's precision, recall and F1 on the validation set."""
    return classification_report(
        _predict_validation_set(spark, source, features, share, seed), LABEL, PREDICTION
    )


def grade_confusion_matrix(
    spark: SparkSession,
    source: CatalogSource,
    *,
    features: Sequence[str] = FEATURES,
    share: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Compute the confusion matrix on the validation set, as product counts by true and predicted grade."""
    held_out = _predict_validation_set(spark, source, features, share, seed)
    return held_out.groupBy(LABEL, PREDICTION).agg(count("*").alias("products"))


def validate_model_on_dump(
    spark: SparkSession,
    source: CatalogSource,
    *,
    dump: DumpSource | None = None,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Evaluate a model trained on the catalog against a newer dump, to detect when it needs retraining.

    Only labelled rows whose barcode is not in the catalog are evaluated. `dump` defaults to the `product_dump` table
    in `source`.
    """
    catalog = open_catalog(spark, source)
    model, _ = fit_and_predict(_stage_products(spark, catalog, features), features)
    labelled = clean_rows(
        open_dump_for_catalog(spark, catalog, dump), ["code", LABEL, *features]
    ).filter(is_labelled())
    unseen = anti_join_known(labelled, catalog["product_infos"], "code")
    return classification_report(model.predict(unseen), LABEL, PREDICTION)


def predicted_grade_counts(
    spark: SparkSession, source: CatalogSource, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the distribution of predicted grades for unlabelled products."""
    _, predicted = fit_and_predict(_stage_products(spark, source, features), features)
    counts = dict(predicted.groupBy(PREDICTION).count().collect())
    rows = ((grade, counts[grade], sum(counts.values())) for grade in sorted(counts))
    return create_literal_df(
        spark, rows, f"{PREDICTION} string, count bigint, total bigint"
    )


def complete_grade_table(
    spark: SparkSession,
    source: CatalogSource,
    target: Target = None,
    *,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Write `completed_grades`, filling missing grades with predictions and recording provenance in `grade_source`.

    Predictions are written only to `final_grade`. `nutriscore_grade` is unchanged, so predictions cannot leak into
    future training labels, even if this table replaces `nutritional_infos`.
    """
    catalog = open_catalog(spark, source)
    _, predicted = fit_and_predict(
        _stage_products(spark, catalog, features, "id"), features
    )
    grade_source = (
        when(~is_unlabelled(), "given")
        .when(col(PREDICTION).isNotNull(), "predicted")
        .otherwise("missing")
    )
    grades = join_large(
        catalog["nutritional_infos"], predicted.select("id", PREDICTION), "id", "left"
    )
    completed = grades.select(
        "id",
        LABEL,
        grade_source.alias("grade_source"),
        coalesce(LABEL, PREDICTION).alias("final_grade"),
    )
    return open_target(spark, target).replace_table(COMPLETED_TABLE, completed)


def dump_to_predicted_grades(
    spark: SparkSession, source: DumpSource, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Train on a dump's labelled rows and predict grades for its unlabelled rows, using the same ids as an import."""
    columns = ["product_name", LABEL, *features]
    products = stage(
        build_table(assign_dump_ids(open_raw_dump(spark, source), columns), columns),
        "products",
    )
    _, predicted = fit_and_predict(products, features)
    return predicted.select("id", "product_name", PREDICTION)
