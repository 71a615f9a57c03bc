"""Recommend healthier product substitutes using nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct

from larder.models.features import GRADES, LABEL, is_labelled
from larder.nutrients import MACRONUTRIENTS
from larder.operators.joins import distinct_product_tags, join_large, join_products
from larder.operators.nearest import nearest_neighbours
from larder.sources.scratch import Workspace
from larder.sources.stores import CatalogSource, open_catalog

MAX_GRAMS = 100
# Distances within this tolerance of each other are treated as equal.
DISTANCE_TOLERANCE = 1e-6


def healthier_substitutes(
    spark: SparkSession,
    source: CatalogSource,
    *,
    nutrients: Sequence[str] = MACRONUTRIENTS,
) -> DataFrame:
    """Find each graded product's nearest neighbour by nutrient values among products with a better nutrition grade.

    The substitute comes from the product's smallest category that contains a better-graded product. Products with null
    or out-of-range nutrient values are excluded.
    """
    catalog = open_catalog(spark, source)
    range_filter = " AND ".join(
        f"{name} BETWEEN 0 AND {MAX_GRAMS}" for name in nutrients
    )
    graded_products = (
        join_products(catalog, "nutritional_infos", "nutritional_values")
        .filter(is_labelled())
        .filter(range_filter)
    )
    with Workspace() as workspace:
        products = workspace.stage(
            graded_products.select("id", col(LABEL).alias("grade"), *nutrients),
            "products",
        )
        category_products = workspace.stage(
            join_large(
                distinct_product_tags(catalog["categories"], "category"), products, "id"
            ),
            "members",
        )
        category_stats = category_products.groupBy("category").agg(
            count("*").alias("size"), F.min("grade").alias("best")
        )
        eligible_products = category_products.join(
            workspace.stage(category_stats, "categories"), "category"
        ).filter("best < grade")
        smallest_category = F.min(struct("size", "category"))["category"].alias(
            "category"
        )
        query_products = workspace.stage(
            eligible_products.groupBy("id", "grade", *nutrients).agg(smallest_category),
            "seekers",
        )

        # Replicate each candidate for every worse grade, keeping only (category, grade) keys that have a query product.
        join_keys = ["category", "grade"]
        worse_grades = F.filter(lit(list(GRADES)), lambda grade: grade > col("grade"))
        candidates = category_products.withColumn("grade", explode(worse_grades))
        candidates = candidates.join(
            workspace.stage(query_products.select(*join_keys).distinct(), "pools"),
            join_keys,
            "left_semi",
        )
        neighbours = nearest_neighbours(
            query_products,
            candidates,
            join_keys,
            nutrients,
            MAX_GRAMS,
            DISTANCE_TOLERANCE,
        )
        substitutes = products.selectExpr(
            "id AS neighbour_id", "grade AS substitute_grade"
        )
        recommendations = join_large(
            join_large(query_products, neighbours, "id"), substitutes, "neighbour_id"
        )
        columns = (
            "id",
            f"grade AS {LABEL}",
            "category",
            "neighbour_id AS substitute_id",
            "substitute_grade",
            "distance",
        )
        return workspace.keep(recommendations.selectExpr(*columns), "substitutes")
