"""Catalog storage backends: a directory of Parquet tables, or named tables in a database."""

from __future__ import annotations

import hashlib
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from larder.concurrency import Result, run_concurrently
from larder.errors import MissingTableError, MixedCatalogError
from larder.functions.sql import identifier
from larder.sources import filesystem
from larder.sources.scratch import resolve_output_path

TABLE_PREFIX = "food_"
# A source of the form `tables:<database>` or `tables:<database>.<prefix>` refers to a database-backed catalog.
NAMED_TABLES = "tables:"
_SUFFIX = ".parquet"

Catalog = Mapping[str, DataFrame]
CatalogSource = str | Catalog


def map_tables(
    spark: SparkSession, tables: Catalog, action: Callable[[str, DataFrame], Result]
) -> dict[str, Result]:
    """Run `action` on all tables concurrently, starting with the widest to avoid stragglers."""
    widest_first = sorted(tables, key=lambda name: -len(tables[name].columns))
    results = run_concurrently(
        spark, widest_first, lambda name: action(name, tables[name])
    )
    return {name: results[name] for name in tables}


class TableStore(Mapping[str, DataFrame]):
    """Base class for writable catalogs."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored table."""

    def replace_tables(self, tables: Catalog) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return the stored tables once all writes finish."""
        return map_tables(self.spark, tables, self.replace_table)

    def import_table(self, name: str, df: DataFrame, dump_version: str) -> DataFrame:
        """Overwrite a table whose ids come from `dump_version`. Subclasses may record the version."""
        return self.replace_table(name, df)

    def import_tables(self, tables: Catalog, dump_version: str) -> dict[str, DataFrame]:
        """Run `import_table` on several tables concurrently."""
        return map_tables(
            self.spark,
            tables,
            lambda name, df: self.import_table(name, df, dump_version),
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)


class FolderTableStore(TableStore):
    """Tables stored as `<root>/<name>.parquet`, each a single file or a directory.

    Imports, loads and merges record the dump version of each table's ids under `<root>/_imports`. A store instance
    refuses to open tables from different versions. Tables with no recorded version are exempt from this check.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = str(root).rstrip("/")
        self._opened: dict[str, DataFrame] = {}
        self._dump_versions: dict[str, str] = {}

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{name}{_SUFFIX}"

    def __contains__(self, name: object) -> bool:
        return filesystem.exists(self.spark, self.path(str(name)))

    def __iter__(self) -> Iterator[str]:
        names = (entry.name for entry in filesystem.list_entries(self.spark, self.root))
        return (name.removesuffix(_SUFFIX) for name in names if name.endswith(_SUFFIX))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self:
                raise MissingTableError(f"there is no table {name} in {self.root}")
            self._check_import(name)
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        self._opened[name] = self._write(name, df)
        return self._opened[name]

    def import_table(self, name: str, df: DataFrame, dump_version: str) -> DataFrame:
        """Overwrite the table and record its dump version.

        The table cannot be opened until the import completes, and is revalidated on the next access.
        """
        self._opened.pop(name, None)
        self._dump_versions.pop(name, None)
        filesystem.write_text(self.spark, self._record_path(name), "")
        stored_df = self._write(name, df)
        filesystem.write_text(
            self.spark,
            self._record_path(name),
            hashlib.sha256(dump_version.encode()).hexdigest(),
        )
        return stored_df

    def is_imported(self, name: str) -> bool:
        """Return whether the last `import_table` call for this table completed."""
        return bool(filesystem.read_text(self.spark, self._record_path(name)))

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def _record_path(self, name: str) -> str:
        return f"{self.root}/_imports/{name}"

    def _check_import(self, name: str) -> None:
        version = filesystem.read_text(self.spark, self._record_path(name))
        if version is None:
            return
        if not version:
            raise MixedCatalogError(
                f"the import of {name} into {self.root} has not finished; resume it"
            )
        self._dump_versions[name] = version
        for other, other_version in self._dump_versions.copy().items():
            if other_version != version:
                self._dump_versions.pop(name, None)
                raise MixedCatalogError(
                    f"{other} and {name} in {self.root} come from different dumps; import both"
                )

    def seal(self, name: str, build_key: str) -> None:
        """Write a completion marker for the table's current files and `build_key`."""
        filesystem.touch(self.spark, self._seal_path(name, build_key))

    def is_sealed(self, name: str, build_key: str) -> bool:
        """Return whether a completion marker matches `build_key` and the table's current file names and sizes."""
        return filesystem.exists(self.spark, self._seal_path(name, build_key))

    def _seal_path(self, name: str, build_key: str) -> str:
        files = [
            (entry.name, entry.size)
            for entry in filesystem.list_entries(self.spark, self.path(name))
        ]
        return f"{self.path(name)}/_sealed-{hashlib.sha256(repr((build_key, files)).encode()).hexdigest()}"


class DatabaseTableStore(TableStore):
    """Tables stored as `<prefix><name>` in a database of the session catalog.

    If `buckets` is set, tables are bucketed and sorted by `id` so that downstream joins avoid a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        prefix: str = TABLE_PREFIX,
        buckets: int | None = None,
    ):
        if not prefix:
            raise ValueError("an empty prefix would claim every table of the database")
        super().__init__(spark)
        self.database = database
        self.prefix = prefix.lower()
        self.buckets = buckets

    def qualified_name(self, name: str) -> str:
        """Return the table's database-qualified SQL identifier."""
        return f"{identifier(self.database)}.{identifier(self.prefix + name)}"

    def __iter__(self) -> Iterator[str]:
        names = list_table_names(self.spark, self.database)
        return (
            name.removeprefix(self.prefix)
            for name in names
            if name.startswith(self.prefix)
        )

    def __getitem__(self, name: str) -> DataFrame:
        if not self.spark.catalog.tableExists(self.qualified_name(name)):
            raise MissingTableError(f"there is no table {self.qualified_name(name)}")
        return self.spark.table(self.qualified_name(name))

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        writer = df.write
        if self.buckets and "id" in df.columns:
            writer = (
                df.repartition(self.buckets, "id")
                .write.bucketBy(self.buckets, "id")
                .sortBy("id")
            )
        writer.saveAsTable(
            self.qualified_name(name), format="parquet", mode="overwrite"
        )
        return self[name]

    def reload(self, tables: Catalog) -> dict[str, DataFrame]:
        """Replace the entire catalog with `tables`.

        Existing tables are dropped first, so an interruption may leave tables missing but never mixes versions.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(self.database)}")
        self.drop_all()
        return self.replace_tables(tables)

    def drop_all(self) -> list[str]:
        """Drop all tables with the prefix and return their names. No-op if the catalog does not exist."""
        names = sorted(self)
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified_name(name)}")
        return names


Target = str | TableStore | None


def list_table_names(spark: SparkSession, database: str) -> list[str]:
    """Return the names of a database's permanent tables, or an empty list if it does not exist."""
    if not spark.catalog.databaseExists(identifier(database)):
        return []
    tables = spark.sql(f"SHOW TABLES IN {identifier(database)}").collect()
    return [table.tableName for table in tables if not table.isTemporary]


def open_catalog(spark: SparkSession, source: CatalogSource) -> Catalog:
    """Open an input catalog from a directory, a `NAMED_TABLES` reference, or a mapping of names to DataFrames."""
    if isinstance(source, Mapping):
        return source
    if str(source).startswith(NAMED_TABLES):
        database, _, prefix = source.removeprefix(NAMED_TABLES).partition(".")
        return DatabaseTableStore(spark, database, prefix or TABLE_PREFIX)
    return FolderTableStore(spark, source)


def open_tables(
    spark: SparkSession, source: CatalogSource, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Open the given catalog tables, listing their files and reading their schemas concurrently."""
    catalog = open_catalog(spark, source)
    return run_concurrently(spark, names, lambda name: catalog[name])


def open_target(spark: SparkSession, target: Target) -> TableStore:
    """Resolve the output store from an existing store, a directory path, or `None` for a scratch directory."""
    return (
        target
        if isinstance(target, TableStore)
        else FolderTableStore(spark, resolve_output_path(spark, target))
    )
