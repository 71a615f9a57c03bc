"""Validation, loading and recovery of dump files with inconsistent headers or malformed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.functions import cells
from larder.functions.lines import FIELDS, field_at
from larder.functions.sql import array_of, identifier, literal
from larder.layout import DEFAULT_LANGUAGE, Layout
from larder.operators.numbering import assign_row_ids
from larder.sources.dump import DumpSource, open_dump_lines
from larder.sources.dump_lines import DumpFileReader, merge_column_names, read_headers
from larder.sources.scratch import stage
from larder.sources.stores import Target, open_target
from larder.sources.text_dump import split_fields

PREVIEW_COLUMNS = ("code", "product_name", "brands_tags", "energy_kcal_100g")
_METADATA_COLUMNS = ("id", "file_id", "line_no", "filled_fields")


def dump_header_schemas(spark: SparkSession, source: DumpSource) -> DataFrame:
    """List each file's raw header fields with their normalized column names, and flag name collisions."""
    return (
        read_headers(open_dump_lines(spark, source))
        .selectExpr("*", "posexplode(names) AS (place, column_name)")
        .selectExpr(
            "file_id",
            "place + 1 AS field_no",
            "raw_names[place] AS raw_name",
            "column_name",
            "size(names) - size(array_remove(names, column_name)) > 1 AS clashes",
        )
    )


def validate_dump_files(
    spark: SparkSession,
    source: DumpSource,
    *,
    layout: Layout | str | None = None,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Report whether each file is loadable, with its malformed lines, name collisions and missing column count."""
    required_columns = array_of(map(literal, Layout.resolve(layout, language).columns))
    report = DumpFileReader(open_dump_lines(spark, source)).report()
    return report.selectExpr(
        "file_id",
        "column_count",
        "data_lines",
        "ragged_lines",
        "first_ragged_line",
        "name_clashes",
        f"size(array_except({required_columns}, names)) AS missing_columns",
        "problem IS NULL AS loadable",
    )


def import_dump_files(
    spark: SparkSession,
    source: DumpSource,
    target: Target = None,
    *,
    preview_cols: Sequence[str] = PREVIEW_COLUMNS,
) -> DataFrame:
    """Load the valid files into `raw_products`, aligning columns by name and assigning row ids.

    A malformed file is rejected entirely and recorded in `refused_files` with the reason. Returns each loaded row's
    id, source file, line number, `preview_cols` and non-null field count.
    """
    store = open_target(spark, target)
    reader = DumpFileReader(open_dump_lines(spark, source))
    report = stage(reader.report(), "file_report")
    store.replace_table(
        "refused_files",
        report.filter("problem IS NOT NULL").selectExpr("file_id", "problem AS reason"),
    )

    valid_files = report.filter("problem IS NULL")
    columns = list(
        dict.fromkeys(["code", *merge_column_names(valid_files), *preview_cols])
    )
    output_names = _deduplicate_column_names(columns)
    numbered = assign_row_ids(
        reader.aligned_lines(valid_files, columns), field_at(0), ["file_id", "line_no"]
    )
    column_indices = {
        output_names[column]: index for index, column in enumerate(columns)
    }
    non_null_count_expr = "size(array_compact(fields)) AS filled_fields"
    table = split_fields(
        numbered, column_indices, ["id", "file_id", "line_no", non_null_count_expr]
    )
    return store.replace_table("raw_products", table).select(
        "id",
        "file_id",
        "line_no",
        *(identifier(output_names[column]) for column in preview_cols),
        "filled_fields",
    )


def read_dump_cells(
    spark: SparkSession, source: DumpSource, target: Target = None
) -> DataFrame:
    """Extract the non-empty fields from every file, as one row per field.

    Lines with the wrong field count cannot be aligned with the header and are written to `quarantine` unchanged.
    """
    lines = DumpFileReader(open_dump_lines(spark, source)).data_lines()
    open_target(spark, target).replace_table(
        "quarantine", lines.filter("field_count <> column_count").drop("names")
    )
    return (
        lines.filter("field_count = column_count")
        .selectExpr(
            "file_id", "line_no", "names", f"posexplode({FIELDS}) AS (place, value)"
        )
        .filter("value <> ''")
        .selectExpr(
            "file_id",
            "line_no",
            "place + 1 AS field_no",
            "names[place] AS column_name",
            f"{cells.replace_quotes('value')} AS value",
        )
    )


def _deduplicate_column_names(columns: Sequence[str]) -> dict[str, str]:
    """Map columns to unique output names by appending underscores to empty, reserved or duplicate names.

    Names are compared case-insensitively to match Spark's column resolution.
    """
    used_names = {"", *_METADATA_COLUMNS}
    output_names = {}
    for column in columns:
        name = column
        while name.casefold() in used_names:
            name += "_"
        used_names.add(name.casefold())
        output_names[column] = name
    return output_names
