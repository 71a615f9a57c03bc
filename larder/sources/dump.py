"""Readers for a product dump: a single wide table of string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from larder.errors import MissingTableError
from larder.sources import filesystem
from larder.sources.dump_lines import number_lines, stage_lines
from larder.sources.scratch import Stager, Workspace, stage
from larder.sources.stores import Catalog, FolderTableStore
from larder.sources.text_dump import TextDump, scan_tsv

DUMP_TABLE = "product_dump"
LINES_TABLE = "dump_lines"

DumpSource = str | DataFrame


def open_dump(spark: SparkSession, source: DumpSource) -> DataFrame:
    """Load a dump in columnar form.

    `source` is a DataFrame, a folder with a `product_dump` table, a path ending in `.parquet`, or a path to TSV
    files. TSV is converted to Parquet once, since jobs read a dump several times, a few columns at a time.
    """
    with Workspace() as workspace:
        dump = open_raw_dump(spark, source, workspace.stage)
        return (
            stage(dump.to_columns(), DUMP_TABLE) if isinstance(dump, TextDump) else dump
        )


def open_raw_dump(
    spark: SparkSession, source: DumpSource, stager: Stager = stage
) -> DataFrame | TextDump:
    """Load a dump without converting TSV, for jobs that only assign row ids. `stager` stages the decompressed lines."""
    if isinstance(source, DataFrame):
        return source
    path = _resolve_source_path(spark, source, DUMP_TABLE)
    return (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else scan_tsv(spark, path, stager)
    )


def open_dump_for_catalog(
    spark: SparkSession, catalog: Catalog, source: DumpSource | None
) -> DataFrame:
    """Load the dump from `source`, or from the catalog's `product_dump` table if `source` is None."""
    return catalog[DUMP_TABLE] if source is None else open_dump(spark, source)


def open_dump_lines(spark: SparkSession, source: DumpSource) -> DataFrame:
    """Load unparsed dump lines from a DataFrame, a folder with a `dump_lines` table, or text files."""
    if isinstance(source, DataFrame):
        return source
    path = _resolve_source_path(spark, source, LINES_TABLE)
    return (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else number_lines(stage_lines(spark, path))
    )


def fingerprint_dump(spark: SparkSession, source: DumpSource) -> str:
    """Return a fingerprint that changes whenever the dump's files do. A DataFrame is scanned to checksum its rows."""
    if isinstance(source, DataFrame):
        checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38,0)"))
        return repr((source.columns, *source.agg(count("*"), checksum).first()))
    return repr(
        filesystem.list_entries(spark, _resolve_source_path(spark, source, DUMP_TABLE))
    )


def _resolve_source_path(spark: SparkSession, source: str, table_name: str) -> str:
    table_store = FolderTableStore(spark, source)
    if table_name in table_store:
        return table_store.path(table_name)
    if not table_store.root.endswith(".parquet") and filesystem.list_entries(
        spark, table_store.path("*")
    ):
        raise MissingTableError(
            f"{table_store.root} holds Parquet data, but no table {table_name}"
        )
    return table_store.root
