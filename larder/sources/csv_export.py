"""CSV exports with headers that round-trip losslessly.

Fields are quoted where needed and embedded quotes are doubled. Null is an empty field and an empty string is `""`.
Timestamps are written as in the dump: in UTC, with second precision.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    replace,
    sequence,
    transform,
    when,
)
from pyspark.sql.types import StructType

from larder.functions.sql import identifier
from larder.operators.numbering import task_count
from larder.sources.literals import create_literal_df
from larder.sources.stores import Catalog, map_tables

MIN_PRODUCTS_PER_FILE = 25_000
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str, order_by: str | None = None) -> DataFrame:
    """Write `df` as CSV, overwriting any existing export, and return a DataFrame that reads the output.

    If `order_by` is set, rows are globally sorted by that column when the files are read in name order.
    """
    output_df = df if order_by is None else df.orderBy(order_by)
    output_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return read_csv_export(df.sparkSession, path, df.schema)


def export_tables(
    spark: SparkSession, tables: Catalog, folder: str, last_id: int | None = None
) -> dict[str, DataFrame]:
    """Export each table to `<folder>/<name>` sorted by id, and return DataFrames that read the exports.

    If ids are known to run from 1 to `last_id`, rows are partitioned into fixed id ranges, which avoids sampling.
    """

    def export_table(name: str, df: DataFrame) -> DataFrame:
        if last_id is None:
            return export_csv(df, f"{folder}/{name}", order_by="id")
        n_files = task_count(
            last_id, spark.sparkContext.defaultParallelism, MIN_PRODUCTS_PER_FILE
        )
        partition_id = expr(f"INT((id - 1) DIV {last_id // n_files + 1})")
        partitioned_df = (
            df.coalesce(1)
            if n_files == 1
            else df.repartitionById(n_files, partition_id)
        )
        return export_csv(partitioned_df.sortWithinPartitions("id"), f"{folder}/{name}")

    return map_tables(spark, tables, export_table)


def export_by_subject(
    df: DataFrame,
    path: str,
    headers: Mapping[str, Sequence[str]],
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Export each `subject` to `<path>/subject=<subject>` with its own header, and read all partitions back.

    A single write produces all partitions and overwrites any existing ones. Large subjects are split across files and
    tasks, and empty subjects get a header-only file. All other columns must be strings or numbers.
    """
    spark = df.sparkSession
    data_cols = [identifier(name) for name in df.columns if name != "subject"]
    row_counts = dict(df.groupBy("subject").count().collect())
    file_counts = [
        max(1, math.ceil(row_counts.get(subject, 0) / rows_per_file))
        for subject in headers
    ]
    subject_rows = zip(
        headers,
        map(list, headers.values()),
        accumulate(file_counts, initial=0),
        file_counts,
    )
    subjects_df = create_literal_df(
        spark,
        subject_rows,
        "subject string, _header array<string>, _first_file int, _n_files int",
    )

    header_file_id = explode(
        sequence("_first_file", col("_first_file") + col("_n_files") - 1)
    )
    header_lines_df = subjects_df.select(
        "subject", header_file_id, lit(False), _format_csv_line(col("_header"))
    )
    data_file_id = col("_first_file") + pmod(F.hash(*data_cols), "_n_files")
    fields = array(*(col(name).cast("string") for name in data_cols))
    data_lines_df = df.join(broadcast(subjects_df), "subject").select(
        "subject", data_file_id, lit(True), _format_csv_line(fields)
    )
    # Use at least as many partitions as any subject has files, so no partition gets two headers for the same subject.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        sum(row_counts.values()) // rows_per_file,
        *file_counts,
    )
    lines_df = header_lines_df.union(data_lines_df).toDF(
        "subject", "file", "is_data", "line"
    )
    lines_df = lines_df.repartitionById(
        n_partitions, col("file") % n_partitions
    ).sortWithinPartitions("subject", "is_data")
    lines_df.select("subject", "line").write.mode("overwrite").partitionBy(
        "subject"
    ).text(path)
    return read_csv_export(spark, path, df.schema)


def _format_csv_line(fields: Column) -> Column:
    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when((field == "") | field.rlike('[,"\r\n]'), quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ",", "")


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export using its table's schema."""
    # Spark reads `""` as null unless `nullValue` is non-empty, so use a sentinel that never occurs in the data. It also
    # treats NUL as the character that escapes an escape, and drops it, unless `charToEscapeQuoteEscaping` is set.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        charToEscapeQuoteEscaping='"',
    )
    return reader.csv(path, schema=schema)
