"""Read a dump from plain or gzipped TSV files with headers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, when

from larder.errors import DumpError
from larder.functions import lines
from larder.functions.sql import identifier, literal
from larder.sources.dump_lines import (
    DumpFileReader,
    merge_column_names,
    number_lines,
    stage_lines,
)
from larder.sources.scratch import Stager, stage


@dataclass(frozen=True)
class TextDump:
    """Validated data lines. Each row has a `code` and a `line_text` with exactly the fields in `columns`."""

    lines: DataFrame
    columns: Sequence[str]

    def to_columns(self) -> DataFrame:
        """Parse the lines into one string column per field."""
        return split_fields(
            self.lines, {name: index for index, name in enumerate(self.columns)}
        )


def scan_tsv(spark: SparkSession, path: str, stager: Stager = stage) -> TextDump:
    """Read and validate dump files, aligning columns across files by header name.

    Raises:
        DumpError: If column names are duplicated, `code` is missing, or a line has the wrong number of fields.
    """
    header = (
        spark.read.text(path)
        .toDF("line_text")
        .selectExpr("line_text", f"{lines.HEADER_NAMES} AS names")
        .first()
    )
    if header is None:
        raise DumpError(f"cannot load {path}: there is no header")
    names = header.names
    is_valid_header = "code" in names and len(set(names)) == len(names)
    line_exprs = [
        f"line_text = {literal(header.line_text)} AS is_header",
        f"{lines.FIELD_COUNT} AS field_count",
    ]
    staged_df = stage_lines(
        spark,
        path,
        [*line_exprs, _code_field_sql(names)] if is_valid_header else [],
        stager,
    )
    if is_valid_header and _has_consistent_schema(staged_df, len(names)):
        return TextDump(
            staged_df.filter("NOT is_header").select("line_text", "code"), names
        )

    reader = DumpFileReader(number_lines(staged_df))
    report = stager(reader.report(), "file_report")
    invalid_file = (
        report.filter("problem IS NOT NULL")
        .select("file_id", "problem")
        .orderBy("file_id")
        .first()
    )
    if invalid_file:
        raise DumpError(f"cannot load {invalid_file.file_id}: {invalid_file.problem}")
    columns = merge_column_names(report)
    return TextDump(
        reader.aligned_lines(report, columns, stager).selectExpr(
            "line_text", _code_field_sql(columns)
        ),
        columns,
    )


def _code_field_sql(names: Sequence[str]) -> str:
    return f"{lines.field_at(names.index('code'))} AS code"


def _has_consistent_schema(staged_df: DataFrame, num_fields: int) -> bool:
    """Check that every file starts with the same header, never repeats it, and has `num_fields` fields per line.

    This is the common case and needs no line numbering or joins.
    """
    is_header = col("is_header")
    position = col("position")
    starts_with_header = F.min(when(is_header, position)).eqNullSafe(
        F.min(when(col("block") == 0, position))
    )
    is_valid = (
        starts_with_header
        & (count_if(is_header) == 1)
        & every(col("field_count") == num_fields)
    )
    return (
        staged_df.groupBy("file_id")
        .agg(is_valid.alias("is_sound"))
        .filter("NOT is_sound")
        .isEmpty()
    )


def split_fields(
    df: DataFrame, field_indices: dict[str, int], keep: Sequence[str] = ()
) -> DataFrame:
    """Split `line_text` into raw field values, with one column per entry in `field_indices`.

    The `keep` expressions are selected first and may reference the `fields` array.
    """
    columns = (
        f"get(fields, {index}) AS {identifier(name)}"
        for name, index in field_indices.items()
    )
    return df.selectExpr("*", f"{lines.RAW_FIELDS} AS fields").selectExpr(
        *keep, *columns
    )
