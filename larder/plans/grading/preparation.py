"""Label profiling, data preparation and baseline evaluation for the grade model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from larder.models.features import (
    FEATURES,
    LABEL,
    SEED,
    VALIDATION_FRACTION,
    feature_means,
    grade_features,
    grade_role,
    impute_means,
    is_held_out,
    is_labelled,
    is_unlabelled,
)
from larder.models.metrics import classification_report
from larder.nutrients import ENERGY
from larder.operators.ranking import desc_sort_keys
from larder.sources.stores import CatalogSource, open_catalog


def nutriscore_distribution(spark: SparkSession, source: CatalogSource) -> DataFrame:
    """Count products per non-null nutrition grade, most frequent first."""
    graded = open_catalog(spark, source)["nutritional_infos"].filter(
        col(LABEL).isNotNull()
    )
    return graded.groupBy(LABEL).count().orderBy(desc_sort_keys("count", LABEL))


def distinct_grade_labels(spark: SparkSession, source: CatalogSource) -> DataFrame:
    """List the distinct grade values and whether their rows are used for training, predicted or dropped."""
    grades = grade_features(open_catalog(spark, source), ()).select(LABEL).distinct()
    return grades.withColumn("role", grade_role())


def imputed_grade_features(
    spark: SparkSession, source: CatalogSource, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return features for labelled and unlabelled products, imputing missing values with the labelled set's means."""
    products = grade_features(open_catalog(spark, source), features).filter(
        is_labelled() | is_unlabelled()
    )
    imputed = impute_means(
        products, feature_means(products.filter(is_labelled()), features)
    )
    return imputed.select(
        "id", "product_name", LABEL, grade_role().alias("role"), *features
    )


def train_validation_split(
    spark: SparkSession,
    source: CatalogSource,
    *,
    share: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each labelled product to `train` or `validation` using a reproducible random split."""
    labelled = grade_features(open_catalog(spark, source), ()).filter(is_labelled())
    return labelled.select(
        "id",
        LABEL,
        when(is_held_out(share, seed), "validation").otherwise("train").alias("role"),
    )


def baseline_classification_report(
    spark: SparkSession, source: CatalogSource
) -> DataFrame:
    """Report classification metrics for a calorie-only baseline to compare the model against.

    The prediction drops one grade per 100 kcal, down to d. Products with null calories get the middle grade, c.
    """
    kcal = col(ENERGY)
    prediction = (
        when(kcal < 100, "a")
        .when(kcal < 200, "b")
        .when((kcal < 300) | kcal.isNull(), "c")
        .otherwise("d")
    )
    labelled = grade_features(open_catalog(spark, source), [ENERGY]).filter(
        is_labelled()
    )
    return classification_report(
        labelled.withColumn("guess", prediction), LABEL, "guess"
    )
