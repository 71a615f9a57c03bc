"""Run the core nutrition analyses as a single study and publish the results."""

from __future__ import annotations

import inspect
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from larder.concurrency import run_concurrently
from larder.errors import ChoiceError
from larder.operators.joins import SharedJoins, join_products
from larder.operators.reshape import stack_tables
from larder.plans.nutrition.brands import brand_nutriscores, brands_under_sugar_cap
from larder.plans.nutrition.categories import (
    ADDED_SUGARS,
    added_sugars_by_category,
    macronutrients_by_category,
    nutrient_rich_products,
)
from larder.plans.nutrition.countries import country_sugar_sample, mean_sugar_by_country
from larder.plans.nutrition.ingredients import top_additives, top_ingredients
from larder.plans.nutrition.nutrients import (
    missing_nutrient_counts,
    nutrient_correlation_matrix,
)
from larder.sources.scratch import Workspace
from larder.sources.stores import (
    Catalog,
    CatalogSource,
    Target,
    open_catalog,
    open_target,
)

ANALYSES = {
    analysis.__name__: analysis
    for analysis in (
        macronutrients_by_category,
        top_additives,
        country_sugar_sample,
        mean_sugar_by_country,
        added_sugars_by_category,
        top_ingredients,
        brands_under_sugar_cap,
        brand_nutriscores,
        nutrient_rich_products,
        nutrient_correlation_matrix,
        missing_nutrient_counts,
    )
}

# A result's control total is the sum of the first of these columns present, falling back to its last column.
CONTROL_COLUMNS = ("median_fat", "missing_sugars")

AnalysisOptions = Mapping[str, Mapping[str, object]]


def validate_analysis_names(names: Iterable[str], valid_names: Iterable[str]) -> None:
    """Raise `ChoiceError` if any requested analysis is not in `valid_names`."""
    unknown_names = sorted(set(names).difference(valid_names))
    if unknown_names:
        raise ChoiceError(
            f"there is no analysis {', '.join(unknown_names)}; choose from {', '.join(valid_names)}"
        )


def publish_nutrition_results(
    spark: SparkSession,
    source: CatalogSource,
    target: Target = None,
    options: AnalysisOptions | None = None,
) -> dict[str, DataFrame]:
    """Run all `ANALYSES`, write each result to a table named after its analysis, and return the written tables."""
    options = options or {}
    validate_analysis_names(options, ANALYSES)
    with Workspace() as workspace:
        catalog = _with_shared_joins(open_catalog(spark, source), options, workspace)
        results = run_concurrently(
            spark,
            ANALYSES,
            lambda name: ANALYSES[name](spark, catalog, **options.get(name, {})),
        )
        return open_target(spark, target).replace_tables(results)


def _with_shared_joins(
    catalog: Catalog, options: AnalysisOptions, workspace: Workspace
) -> SharedJoins:
    """Stage the product-nutrient and category joins once for reuse, keeping only the required nutrient columns."""
    nutrients = {ADDED_SUGARS}
    for name, analysis in ANALYSES.items():
        bound_args = inspect.signature(analysis).bind_partial(**options.get(name, {}))
        bound_args.apply_defaults()
        nutrients.update(
            bound_args.kwargs.get(
                "nutrients", [bound_args.kwargs.get("nutrient", ADDED_SUGARS)]
            )
        )
    shared_catalog = SharedJoins(catalog)
    nutrient_tables = ("nutritional_values",)
    category_tables = ("categories", "nutritional_values")
    product_nutrients = join_products(shared_catalog, *nutrient_tables).select(
        "id", "product_name", *sorted(nutrients)
    )
    shared_catalog.joined[nutrient_tables] = workspace.stage(
        product_nutrients, "amounts"
    )
    shared_catalog.joined[category_tables] = workspace.stage(
        join_products(shared_catalog, *category_tables), "categorised"
    )
    return shared_catalog


def nutrition_study(
    spark: SparkSession,
    source: CatalogSource,
    target: Target = None,
    *,
    options: AnalysisOptions | None = None,
) -> DataFrame:
    """Run the eleven core nutrition analyses and publish each result, overwriting earlier versions.

    `options` maps analysis names to keyword arguments (nutrients, brands, thresholds and limits), for example
    `{"nutrient_rich_products": {"nutrient": "calcium_100g", "threshold": 1}, "top_additives": {"k": 25}}`.
    Returns the row count and a control total for each written table.
    """

    def compute_control_totals(result: DataFrame) -> DataFrame:
        column = next(
            (name for name in CONTROL_COLUMNS if name in result.columns),
            result.columns[-1],
        )
        return result.selectExpr(
            "count(*) AS row_count", f"DOUBLE(sum({column})) AS total"
        )

    written_tables = publish_nutrition_results(spark, source, target, options)
    return stack_tables(
        {
            name: compute_control_totals(result)
            for name, result in written_tables.items()
        },
        "analysis",
    )
