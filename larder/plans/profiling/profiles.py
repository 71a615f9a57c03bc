"""The four full profiles of a dump, covering the raw, cleaned and normalized stages."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.concurrency import run_concurrently
from larder.layout import DEFAULT_LANGUAGE, ColumnKind, Layout
from larder.operators.normalize import normalize_tables, assign_dump_ids
from larder.operators.profiling import (
    clean_value_profile,
    multivalued_ids,
    raw_value_profile,
    table_fanout,
)
from larder.operators.reshape import stack_tables, union_all
from larder.sources.csv_export import export_by_subject, export_csv, export_tables
from larder.sources.dump import DumpSource, open_dump
from larder.sources.literals import create_literal_df
from larder.sources.scratch import Workspace, resolve_output_path, stage

# Output folder for each profile: origin is the raw stage, alpha the cleaned stage and beta the normalized stage.
PROFILE_FOLDERS = {
    "raw_values": "origin/raw_values",
    "clean_values": "alpha/clean_values",
    "multivalued": "alpha/multivalued",
    "table_fanout": "beta/table_fanout",
}
TABLES_FOLDER = "beta/tables"


def profile_raw_values(
    spark: SparkSession, source: DumpSource, target: str | None = None
) -> DataFrame:
    """Compute value counts for each column before cleaning, including nulls, and export them as CSV."""
    return _export_profile(
        raw_value_profile(open_dump(spark, source)), "raw_values", target
    )


def profile_clean_values(
    spark: SparkSession,
    source: DumpSource,
    target: str | None = None,
    *,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Compute value and individual tag counts for each column after cleaning, and export them as CSV."""
    return _export_profile(
        clean_value_profile(open_dump(spark, source), Layout.standard(language)),
        "clean_values",
        target,
    )


def profile_multivalued(
    spark: SparkSession,
    source: DumpSource,
    target: str | None = None,
    *,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """For each column, find the products with multiple values and export them as CSV."""
    dump_df = open_dump(spark, source)
    layout = Layout.standard(language)
    dump_with_ids_df = assign_dump_ids(
        dump_df, layout.of_kind(dump_df.columns, ColumnKind.LIST)
    )
    return _export_profile(
        multivalued_ids(dump_with_ids_df, layout), "multivalued", target
    )


def profile_table_fanout(
    spark: SparkSession,
    source: DumpSource,
    target: str | None = None,
    *,
    layout: Layout | str | None = None,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """For each table, find the products with multiple rows, which cause join fan-out, and export them as CSV."""
    layout = Layout.resolve(layout, language)
    dump_with_ids_df = assign_dump_ids(
        open_dump(spark, source), layout.of_kind(layout.columns, ColumnKind.LIST)
    )
    return _export_profile(
        table_fanout(dump_with_ids_df, layout), "table_fanout", target
    )


def profile_dump(dump_with_ids_df: DataFrame, layout: Layout) -> dict[str, DataFrame]:
    """Return all four profiles, keyed by name, from the materialized output of `assign_dump_ids`."""
    dump_df = dump_with_ids_df.drop("id")
    profilers = {
        "raw_values": partial(raw_value_profile, dump_df),
        "clean_values": partial(clean_value_profile, dump_df, layout),
        "multivalued": partial(multivalued_ids, dump_with_ids_df, layout),
        "table_fanout": partial(table_fanout, dump_with_ids_df, layout),
    }
    return run_concurrently(
        dump_with_ids_df.sparkSession, profilers, lambda name: profilers[name]()
    )


def explore_dump(
    spark: SparkSession,
    source: DumpSource,
    target: str | None = None,
    *,
    layout: Layout | str | None = None,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Export all four profiles and the normalized tables as CSV, in one folder per stage.

    Type casting is skipped so that malformed numbers remain visible. Returns the number of `entries` and the
    `total` of their counts for each profile and subject (a column or table).
    """
    target = resolve_output_path(spark, target)
    layout = replace(Layout.resolve(layout, language), cast_types=False)
    dump_df = open_dump(spark, source)
    dump_with_ids_df = stage(assign_dump_ids(dump_df), "numbered_dump")
    tables = normalize_tables(dump_with_ids_df, layout)
    profiles = profile_dump(dump_with_ids_df, layout)

    run_concurrently(
        spark, profiles, lambda name: _export_profile(profiles[name], name, target)
    )
    export_tables(
        spark, tables, f"{target}/{TABLES_FOLDER}", last_id=dump_with_ids_df.count()
    )

    subjects = {
        name: layout.tables if name == "table_fanout" else dump_df.columns
        for name in profiles
    }
    zero_counts_df = create_literal_df(
        spark,
        ((name, subject, 0, 0) for name in profiles for subject in subjects[name]),
        "profile string, subject string, entries bigint, total bigint",
    )
    entries = {
        name: profile_df.selectExpr(
            f"{profile_df.columns[0]} AS subject", "1L AS entries", "count AS total"
        )
        for name, profile_df in profiles.items()
    }
    return (
        zero_counts_df.union(stack_tables(entries, "profile"))
        .groupBy("profile", "subject")
        .sum()
        .toDF(*zero_counts_df.columns)
    )


def export_column_profiles(
    spark: SparkSession,
    source: DumpSource,
    target: str | None = None,
    *,
    layout: Layout | str | None = None,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Export each profile partitioned by subject (a column or table), so that subjects can be read independently.

    Each partition is written to `<stage>/<profile>/subject=<column or table>`. Returns all rows read back from the
    exports, plus a row with count 0 for each header-only partition.
    """
    target, layout, dump_df = (
        resolve_output_path(spark, target),
        Layout.resolve(layout, language),
        open_dump(spark, source),
    )
    with Workspace() as workspace:
        profiles = profile_dump(
            workspace.stage(assign_dump_ids(dump_df), "numbered_dump"), layout
        )

    def export_partitioned(name: str) -> DataFrame:
        subject_col, value_col, _ = profiles[name].columns
        subjects = layout.tables if name == "table_fanout" else dump_df.columns
        headers = {
            subject: [subject if value_col == "value" else value_col, "count"]
            for subject in subjects
        }
        folder = f"{target}/{PROFILE_FOLDERS[name]}"
        exported_df = export_by_subject(
            profiles[name].withColumnRenamed(subject_col, "subject"), folder, headers
        )
        nonempty_subjects = {
            row[0] for row in profiles[name].select(subject_col).distinct().collect()
        }
        zero_counts_df = create_literal_df(
            spark,
            (
                (empty_subject, 0)
                for empty_subject in headers.keys() - nonempty_subjects
            ),
            "subject string, count bigint",
        )
        return union_all([exported_df, zero_counts_df])

    exports = {
        f"profile_{name}": exported_df
        for name, exported_df in run_concurrently(
            spark, profiles, export_partitioned
        ).items()
    }
    return stack_tables(exports, "profile").select(
        "profile", "subject", "value", "id", "count"
    )


def _export_profile(profile_df: DataFrame, name: str, target: str | None) -> DataFrame:
    export_csv(
        profile_df,
        f"{resolve_output_path(profile_df.sparkSession, target)}/{PROFILE_FOLDERS[name]}",
    )
    return profile_df
