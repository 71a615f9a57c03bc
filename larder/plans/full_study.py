"""Multi-study jobs: run the full pipeline on a new dump, or selected analyses on an existing catalog."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.concurrency import run_concurrently
from larder.layout import DEFAULT_LANGUAGE, Layout
from larder.models.features import FEATURES
from larder.operators.profiling import row_counts
from larder.operators.reshape import stack_tables
from larder.plans.environment.origins import ORIGINS
from larder.plans.environment.study import ANALYSES as ENVIRONMENT_ANALYSES
from larder.plans.environment.study import publish_environment_results
from larder.plans.grading.prediction import publish_grade_results
from larder.plans.ingest.catalog_import import (
    EXPORT_FOLDER,
    export_imported,
    import_tables,
)
from larder.plans.nutrition.study import ANALYSES as NUTRITION_ANALYSES
from larder.plans.nutrition.study import (
    AnalysisOptions,
    publish_nutrition_results,
    validate_analysis_names,
)
from larder.sources.dump import DumpSource
from larder.sources.scratch import resolve_output_path
from larder.sources.stores import CatalogSource, Target, open_catalog, open_target

__all__ = ["dump_to_chosen_study", "dump_to_full_study", "run_analyses"]

CATALOG_FOLDER = "catalog"
STUDIES = ("nutrition", "environment")
SECTIONS = ("grades", *STUDIES, EXPORT_FOLDER)
ANALYSES = NUTRITION_ANALYSES | ENVIRONMENT_ANALYSES

# Example configuration for a study of salt, calcium, two brands and three origins.
EXAMPLE_OPTIONS = {
    "brand_nutriscores": {"brands": ["quorvane", "ozkaret"]},
    "mean_sugar_by_country": {"nutrient": "salt_100g"},
    "nutrient_rich_products": {"nutrient": "calcium_100g", "threshold": 0.1, "k": 12},
}
EXAMPLE_ORIGINS = ("en:spain", "en:germany", "en:italy")


def run_full_study(
    spark: SparkSession,
    source: DumpSource,
    target: str,
    layout: Layout,
    sections: Sequence[str] = SECTIONS,
    *,
    resume: bool = False,
    options: AnalysisOptions | None = None,
    features: Sequence[str] = FEATURES,
    **environment_choices,
) -> dict[str, dict[str, DataFrame]]:
    """Import a dump and publish `sections` from it. Returns the written tables, keyed by subfolder of `target`."""
    validate_analysis_names(options or {}, NUTRITION_ANALYSES)
    catalog_path = f"{target}/{CATALOG_FOLDER}"
    catalog = import_tables(spark, source, catalog_path, layout, resume)
    publishers = {
        "grades": partial(publish_grade_results, spark, catalog, features=features),
        "nutrition": partial(
            publish_nutrition_results, spark, catalog, options=options
        ),
        "environment": partial(
            publish_environment_results, spark, catalog, **environment_choices
        ),
        EXPORT_FOLDER: partial(export_imported, spark, catalog, catalog_path),
    }
    return {CATALOG_FOLDER: catalog} | run_concurrently(
        spark, sections, lambda name: publishers[name](f"{target}/{name}")
    )


def dump_to_full_study(
    spark: SparkSession,
    source: DumpSource,
    target: str | None = None,
    *,
    layout: Layout | str | None = None,
    language: str = DEFAULT_LANGUAGE,
    resume: bool = False,
    options: AnalysisOptions | None = None,
    origins: Sequence[str] = ORIGINS,
    origin_count: int = 10,
    product_count: int = 10,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Import a dump, then publish its CSV exports, both studies, the model report and the predicted grades.

    See `nutrition_study`, `environment_study` and `predict_missing_grades` for the parameters. Returns a manifest of
    the tables written: `section` (their folder under `target`), `table_name` and `row_count`.
    """
    target = resolve_output_path(spark, target)
    layout = Layout.resolve(layout, language)
    params = {
        "origins": origins,
        "origin_count": origin_count,
        "product_count": product_count,
        "features": features,
    }
    written = run_full_study(
        spark, source, target, layout, resume=resume, options=options, **params
    )
    # Skip the exports: they contain the same rows as the catalog, and counting them would reparse every file.
    del written[EXPORT_FOLDER]
    return stack_tables(
        {name: row_counts(tables) for name, tables in written.items()}, "section"
    )


def dump_to_chosen_study(
    spark: SparkSession,
    source: DumpSource,
    target: str | None = None,
    *,
    layout: Layout | str | None = None,
    language: str = DEFAULT_LANGUAGE,
    options: AnalysisOptions = EXAMPLE_OPTIONS,
    origins: Sequence[str] = EXAMPLE_ORIGINS,
    origin_count: int = 10,
    product_count: int = 10,
) -> DataFrame:
    """Import a dump and publish both studies with a custom layout, brands, nutrients and origins.

    Settings omitted from `options` use the study's defaults. Returns the union of the four results most affected by
    these parameters, labelled by `analysis`, with null in columns that do not apply to a result.
    """
    target = resolve_output_path(spark, target)
    layout = Layout.resolve(layout, language)
    params = {
        "origins": origins,
        "origin_count": origin_count,
        "product_count": product_count,
    }
    written = run_full_study(
        spark, source, target, layout, STUDIES, options=options, **params
    )
    nutrition, environment = (written[study] for study in STUDIES)
    results = {
        "brand_nutriscores": nutrition["brand_nutriscores"].toDF(
            "subject", "product_name", "grade", "value"
        ),
        "mean_sugar_by_country": nutrition["mean_sugar_by_country"].toDF(
            "subject", "value"
        ),
        "nutrient_rich_products": nutrition["nutrient_rich_products"].toDF(
            "subject", "product_name", "value"
        ),
        "environmental_grades_by_origin": environment["grades_by_origin"].toDF(
            "subject", "product_name", "grade"
        ),
    }
    return stack_tables(results, "analysis")


def run_analyses(
    spark: SparkSession,
    source: CatalogSource,
    target: Target = None,
    *,
    analyses: Sequence[str],
    options: AnalysisOptions | None = None,
) -> DataFrame:
    """Run the given analyses from either study, creating or overwriting a table named after each analysis.

    `source` can be `tables:<database>.<prefix>` for a catalog of database tables. Returns each result's row count.
    """
    options = options or {}
    validate_analysis_names([*analyses, *options], ANALYSES)
    catalog = open_catalog(spark, source)
    store = open_target(spark, target)

    def publish(name: str) -> DataFrame:
        return store.replace_table(
            name, ANALYSES[name](spark, catalog, **options.get(name, {}))
        )

    return row_counts(run_concurrently(spark, dict.fromkeys(analyses), publish))
