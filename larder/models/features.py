"""Training data preparation for the nutrition grade model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from larder.operators.joins import join_products
from larder.sources.stores import Catalog

LABEL = "nutriscore_grade"

# The model's target classes and nutrient feature columns.
GRADES = ("a", "b", "c", "d", "e")
FEATURES = (
    "proteins_100g",
    "sugars_100g",
    "carbohydrates_100g",
    "energy_kcal_100g",
    "fat_100g",
    "fiber_100g",
    "saturated_fat_100g",
    "salt_100g",
)

VALIDATION_FRACTION = 0.2
SEED = 42


def grade_features(catalog: Catalog, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return the `id`, name, grade and features of every product that has both a grade row and a nutrient row."""
    products = join_products(catalog, "nutritional_values", "nutritional_infos")
    return products.select("id", "product_name", LABEL, *features)


def is_labelled() -> Column:
    """Return whether a product's grade is a valid training label."""
    return col(LABEL).isin(*GRADES)


def is_unlabelled() -> Column:
    """Return whether a product's grade is null and needs predicting.

    A grade such as `unknown` is neither labelled nor unlabelled.
    """
    return col(LABEL).isNull()


def grade_role() -> Column:
    """Classify a product as `labelled`, `unlabelled` or `dropped` based on its grade."""
    return (
        when(is_labelled(), "labelled")
        .when(is_unlabelled(), "unlabelled")
        .otherwise("dropped")
    )


def split_labelled(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split products into labelled and unlabelled DataFrames."""
    return products.filter(is_labelled()), products.filter(is_unlabelled())


def feature_means(
    labelled: DataFrame, features: Sequence[str] = FEATURES
) -> dict[str, float | None]:
    """Return the mean of each feature's non-null values, or `None` if it has none."""
    return (
        labelled.agg(*(avg(feature).alias(feature) for feature in features))
        .first()
        .asDict()
    )


def impute_means(products: DataFrame, means: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls in each feature with its mean."""
    return products.withColumns(
        {name: coalesce(name, lit(mean)) for name, mean in means.items()}
    )


def is_held_out(fraction: float = VALIDATION_FRACTION, seed: int = SEED) -> Column:
    """Return whether a product is in the validation set. Depends only on its ID and the seed, not on partitioning."""
    if not 0 <= fraction <= 1:
        raise ValueError("the validation share must lie between 0 and 1")
    uniform = shiftrightunsigned(xxhash64(lit(seed), col("id")), 11) / float(1 << 53)
    return uniform < fraction
