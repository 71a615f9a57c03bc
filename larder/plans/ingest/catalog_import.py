"""Full import of a dump into a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.errors import LayoutError
from larder.functions.sql import identifier
from larder.layout import (
    DEFAULT_LANGUAGE,
    STANDARD_LAYOUT,
    ColumnKind,
    Layout,
    require_columns,
)
from larder.operators.normalize import clean_value, normalize_tables, assign_dump_ids
from larder.operators.profiling import (
    column_statistics,
    id_statistics,
    row_counts,
    summarise_tables,
)
from larder.operators.reshape import unpivot_in_batches, stack_tables
from larder.sources.csv_export import export_tables
from larder.sources.dump import DumpSource, fingerprint_dump, open_raw_dump
from larder.sources.literals import create_literal_df
from larder.sources.scratch import Workspace, resolve_output_path
from larder.sources.stores import (
    TABLE_PREFIX,
    Catalog,
    FolderTableStore,
    DatabaseTableStore,
    map_tables,
    list_table_names,
)

RAW_FOLDER = "raw"
EXPORT_FOLDER = "export"
NUMBERED_TABLE = "numbered_dump"


def import_tables(
    spark: SparkSession,
    source: DumpSource,
    target: str,
    layout: Layout = STANDARD_LAYOUT,
    resume: bool = False,
) -> dict[str, DataFrame]:
    """Write the dump with row ids under `<target>/raw`, build the layout's tables from it, and return them.

    Each table is marked complete after it is written. With `resume`, completed tables with the same dump fingerprint
    and cleaning rules are reused. All others, including partial writes, are rewritten. If an interrupted import or a
    smaller layout leaves stale tables from another dump, they cannot be opened together with the new ones.
    """
    store = FolderTableStore(spark, target)
    version = fingerprint_dump(spark, source)

    def write_or_reuse_table(name: str, table: DataFrame) -> DataFrame:
        rules = [
            (layout.kind(column).value, clean_value(column, layout))
            for column in layout.tables[name]
        ]
        build_signature = repr((version, rules, layout.tidy_tags))
        if (
            resume
            and store.is_sealed(name, build_signature)
            and store.is_imported(name)
        ):
            return store[name]
        stored = store.import_table(name, table, version)
        store.seal(name, build_signature)
        return stored

    numbered = _write_numbered_dump(spark, source, target, layout, version, resume)
    return map_tables(spark, normalize_tables(numbered, layout), write_or_reuse_table)


def _write_numbered_dump(
    spark: SparkSession,
    source: DumpSource,
    target: str,
    layout: Layout,
    version: str,
    resume: bool,
) -> DataFrame:
    raw_store = FolderTableStore(spark, f"{target}/{RAW_FOLDER}")
    if not (resume and raw_store.is_sealed(NUMBERED_TABLE, version)):
        with Workspace() as workspace:
            dump = open_raw_dump(spark, source, workspace.stage)
            require_columns(dump.columns, layout.columns)
            raw_store.replace_table(NUMBERED_TABLE, assign_dump_ids(dump))
        raw_store.seal(NUMBERED_TABLE, version)
    return raw_store[NUMBERED_TABLE]


def export_imported(
    spark: SparkSession, tables: Catalog, target: str, folder: str
) -> dict[str, DataFrame]:
    """Export the tables imported under `target` to `folder` as CSV, partitioned by id range."""
    product_count = FolderTableStore(spark, f"{target}/{RAW_FOLDER}")[
        NUMBERED_TABLE
    ].count()
    return export_tables(spark, tables, folder, last_id=product_count)


def import_catalog(
    spark: SparkSession,
    source: DumpSource,
    target: str | None = None,
    *,
    layout: Layout | str | None = None,
    language: str = DEFAULT_LANGUAGE,
    resume: bool = False,
    database: str | None = None,
    prefix: str = TABLE_PREFIX,
    buckets: int | None = None,
) -> DataFrame:
    """Load a dump into cleaned, typed tables keyed by id, and export them as CSV under `<target>/export`.

    Tables are written to `target` or, if `database` is set, replace all its tables whose names start with `prefix`.
    Set `buckets` to bucket database tables so that analyses can join them without a shuffle. A malformed dump is
    rejected before any table is modified. Returns statistics with one row per written column: the table's row and
    product counts, and the column's value and character counts.
    """
    if buckets and not database:
        raise LayoutError("only the named tables of a database can have buckets")
    target, layout = resolve_output_path(spark, target), Layout.resolve(
        layout, language
    )
    if database:
        numbered = _write_numbered_dump(
            spark, source, target, layout, fingerprint_dump(spark, source), resume
        )
        tables = DatabaseTableStore(spark, database, prefix, buckets).reload(
            normalize_tables(numbered, layout)
        )
    else:
        tables = import_tables(spark, source, target, layout, resume)
    export_imported(spark, tables, target, f"{target}/{EXPORT_FOLDER}")

    def profile_table(table: DataFrame) -> DataFrame:
        count_expr = (
            "count(DISTINCT id)"
            if layout.of_kind(table.columns, ColumnKind.LIST)
            else "count(*)"
        )
        return column_statistics(table, f"{count_expr} AS product_count")

    stats = summarise_tables(spark, tables, profile_table)
    return stats.select(
        "table_name",
        "column_name",
        "row_count",
        "product_count",
        "filled_count",
        "char_count",
    )


def import_catalog_text(
    spark: SparkSession,
    source: DumpSource,
    target: str | None = None,
    *,
    layout: Layout | str | None = None,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Load a dump into string-typed tables, for compatibility with legacy catalogs that have no numeric types.

    Punctuation trimming strips the sign from numbers, and barcodes are split on commas. Returns every non-null cell
    written, so that two catalogs can be compared with `exceptAll`.
    """
    layout = Layout.resolve(layout, language).all_text()
    tables = import_tables(spark, source, resolve_output_path(spark, target), layout)
    cells = stack_tables(
        {
            name: unpivot_in_batches(tables[name], columns, ["id"])
            for name, columns in layout.tables.items()
        }
    )
    return cells.filter("value IS NOT NULL")


def import_catalog_restart(
    spark: SparkSession,
    source: DumpSource,
    target: str | None = None,
    *,
    stop_after: int = 9,
    layout: Layout | str | None = None,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Simulate a restart: stop an import after `stop_after` tables, then resume it on the same target.

    Returns each table's row count, product count and id checksum, which match those of an uninterrupted import.
    """
    target = resolve_output_path(spark, target)
    layout = Layout.resolve(layout, language)
    import_tables(spark, source, target, layout.only(*list(layout.tables)[:stop_after]))
    return summarise_tables(
        spark, import_tables(spark, source, target, layout, resume=True), id_statistics
    )


def drop_catalog(
    spark: SparkSession, database: str, *, prefix: str = TABLE_PREFIX
) -> DataFrame:
    """Drop the tables in `database` whose names start with `prefix`. Returns the dropped table names."""
    dropped = DatabaseTableStore(spark, database, prefix).drop_all()
    return create_literal_df(spark, ([name] for name in dropped), "table_name string")


def reload_catalog(
    spark: SparkSession,
    source: DumpSource,
    *,
    database: str,
    prefix: str = TABLE_PREFIX,
    buckets: int | None = None,
    layout: Layout | str | None = None,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Fully refresh a catalog of database tables from a new dump, dropping any that are no longer in the layout.

    Existing tables are dropped only after the dump has been read and assigned ids. Returns before and after row
    counts for every table in the database, or null where it does not exist. Catalog table names omit the prefix.
    """
    layout = Layout.resolve(layout, language)
    store = DatabaseTableStore(spark, database, prefix, buckets)
    with Workspace() as workspace:
        dump = open_raw_dump(spark, source, workspace.stage)
        numbered = workspace.stage(
            assign_dump_ids(dump, layout.columns), NUMBERED_TABLE
        )
        before = _count_table_rows(spark, database)
        store.reload(normalize_tables(numbered, layout))
    after = _count_table_rows(spark, database)

    rows = (
        (name.removeprefix(store.prefix), before.get(name), after.get(name))
        for name in sorted(before | after)
    )
    return create_literal_df(
        spark, rows, "table_name string, rows_before bigint, rows_after bigint"
    )


def _count_table_rows(spark: SparkSession, database: str) -> dict[str, int]:
    tables = {
        name: spark.table(f"{identifier(database)}.{identifier(name)}")
        for name in list_table_names(spark, database)
    }
    return dict(row_counts(tables).collect()) if tables else {}
