"""Read TSV dump files as a table of lines: `file_id`, `line_no` and `line_text`.

A file's first line is its header, and fields are never quoted. Parsing lines directly, instead of using Spark's CSV
reader, allows per-file headers and catches the blank lines and field count mismatches that the reader would accept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, posexplode, struct

from larder.functions.lines import FIELD_COUNT, FIELDS, HEADER_NAMES
from larder.functions.sql import array_of, literal
from larder.operators.joins import LookupTable
from larder.sources.scratch import Stager, stage

LINES_PER_SLICE = 100_000


def stage_lines(
    spark: SparkSession,
    path: str,
    extra_exprs: Sequence[str] = (),
    stager: Stager = stage,
) -> DataFrame:
    """Stage the lines of plain or compressed files with their file path, `block` offset and an increasing `position`.

    Gzip is not splittable, so a single task must decompress each file. The lines are staged as read so that all
    downstream work, including retries, can read them in parallel. `extra_exprs` are expressions over `line_text` to
    store as additional columns, so that passes which need only those columns never read the text.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    return stager(lines_df.selectExpr("*", *extra_exprs), "lines")


def number_lines(staged_df: DataFrame) -> DataFrame:
    """Assign line numbers to the output of `stage_lines`, starting at 1 in each file."""
    blocks_df = staged_df.groupBy("file_id", "block").agg(
        F.min("position").alias("first"), count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("block")
    )
    offsets_df = blocks_df.select(
        "file_id",
        "block",
        (cumulative_lines - col("lines") - col("first") + 1).alias("shift"),
    )
    joined_df = LookupTable(offsets_df, "file_id", "block").attach(
        staged_df, expr(f"position DIV {LINES_PER_SLICE}")
    )
    return joined_df.selectExpr("file_id", "position + shift AS line_no", "line_text")


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with `header_line_no`, the header's `raw_names` and the derived column `names`.

    Header line numbers are computed first, so that predicate pushdown can skip nearly all data lines.
    """
    first_lines_df = lines_df.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    max_header_line_no = first_lines_df.agg(F.max("line_no")).first()[0]
    return (
        lines_df.filter(col("line_no") <= lit(max_header_line_no))
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_line_no"),
            min_by("line_text", "line_no").alias("line_text"),
        )
        .selectExpr(
            "file_id",
            "header_line_no",
            f"{FIELDS} AS raw_names",
            f"{HEADER_NAMES} AS names",
        )
    )


class DumpFileReader:
    """Validates and reads a set of dump files, using each file's own header."""

    def __init__(self, lines_df: DataFrame):
        self._lines = lines_df
        self._headers = LookupTable(read_headers(lines_df).drop("raw_names"), "file_id")

    def data_lines(self) -> DataFrame:
        """Return each non-header line with its `field_count` and its file's `names` and `column_count`."""
        return self._below_header(self._headers).selectExpr(
            "file_id",
            "line_no",
            "line_text",
            "names",
            "size(names) AS column_count",
            f"{FIELD_COUNT} AS field_count",
        )

    def report(self) -> DataFrame:
        """Return one row per file with its column `names`, counts and any `problem` that prevents it from loading."""
        line_counts_df = (
            self.data_lines()
            .selectExpr(
                "file_id", "if(field_count <> column_count, line_no, NULL) AS ragged"
            )
            .groupBy("file_id")
            .agg(
                count("*").alias("lines"),
                count("ragged").alias("ragged"),
                F.min("ragged").alias("first_ragged"),
            )
        )
        file_stats_df = self._headers.table.join(
            line_counts_df, "file_id", "left"
        ).selectExpr(
            "file_id",
            "header_line_no",
            "names",
            "size(names) AS column_count",
            "coalesce(lines, 0) AS data_lines",
            "coalesce(ragged, 0) AS ragged_lines",
            "first_ragged AS first_ragged_line",
            "size(names) - size(array_distinct(names)) AS name_clashes",
        )
        return file_stats_df.selectExpr(
            "*",
            """CASE
                WHEN name_clashes > 0 THEN 'header names clash'
                WHEN NOT array_contains(names, 'code') THEN 'no column is named code'
                WHEN ragged_lines > 0
                    THEN format_string('line %d does not have %d fields', first_ragged_line, column_count)
            END AS problem""",
        )

    def aligned_lines(
        self, files_df: DataFrame, columns: Sequence[str], stager: Stager = stage
    ) -> DataFrame:
        """Stage the data lines of the files in `files_df` (rows of `report`), reordering fields to match `columns`.

        Columns missing from a file become empty fields.
        """
        indices_expr = f"transform({array_of(map(literal, columns))}, name -> INT(array_position(names, name)) - 1)"
        file_lookup = LookupTable(
            files_df.selectExpr(
                "file_id", "header_line_no", f"{indices_expr} AS places"
            ),
            "file_id",
        )
        # Wrap the fields in a single-element array so each line is split once instead of once per column.
        reordered_expr = f"transform(array({FIELDS}), fields -> transform(places, place -> get(fields, place)))[0]"
        line_expr = rf"array_join({reordered_expr}, '\t', '') AS line_text"
        return stager(
            self._below_header(file_lookup).selectExpr("file_id", "line_no", line_expr),
            "aligned_lines",
        )

    def _below_header(self, file_lookup: LookupTable) -> DataFrame:
        return file_lookup.attach(
            self._lines, expr(f"line_no DIV {LINES_PER_SLICE}")
        ).filter("line_no > header_line_no")


def merge_column_names(files_df: DataFrame) -> list[str]:
    """Return the union of the files' column names, in order of first appearance."""
    name_rows = (
        files_df.select("file_id", posexplode("names").alias("place", "name"))
        .groupBy("name")
        .agg(F.min(struct("file_id", "place")).alias("first_seen"))
        .orderBy("first_seen")
        .collect()
    )
    return [row.name for row in name_rows]
