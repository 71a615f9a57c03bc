"""Intermediate tables staged on the cluster's shared storage, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.session import session_settings
from larder.sources.filesystem import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Small row groups keep read parallelism high even when only a few tasks wrote the data.
ROW_GROUP_LIMITS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.block.row.count.limit": 100_000,
}
# Applied to each step of a long computation: optimize skewed joins and clean up shuffle files after the write.
STAGING_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Either `stage` or `Workspace.stage`.
Stager = Callable[[DataFrame, str], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return sc.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> OwnedFolder:
    folder = OwnedFolder(
        spark, f"{get_shared_folder(spark).rstrip('/')}/larder-{uuid.uuid4().hex}"
    )
    folder.remove_on_exit()
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted when the application exits."""
    return f"{_get_scratch_folder(spark).path}/{label}"


def resolve_output_path(spark: SparkSession, target: str | None) -> str:
    """Return `target`, or a scratch path if it is None (for callers that only need the returned result)."""
    return new_scratch_path(spark, "output") if target is None else str(target)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage, makes partition-dependent values stable, and enables column pruning in
    downstream steps.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, label))


class Workspace:
    """Context manager for a computation's staged tables. They are deleted on exit, or earlier via `release`."""

    def __init__(self) -> None:
        self._tables: dict[int, tuple[DataFrame, OwnedFolder]] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*(staged_df for staged_df, _ in self._tables.values()))

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize `df` to a scratch table and return a DataFrame that is valid until it is released."""
        folder = _get_scratch_folder(df.sparkSession)
        with session_settings(df.sparkSession, STAGING_SETTINGS):
            staged_df = _write_and_read(df, f"{folder.path}/{label}")
        self._tables[id(staged_df)] = staged_df, folder
        return staged_df

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Stage the computation's result and retain it until the application exits."""
        return self._tables.pop(id(self.stage(df, label)))[0]

    def release(self, *staged_dfs: DataFrame) -> None:
        """Delete tables returned by `stage`. They must not be read afterwards."""
        for staged_df in staged_dfs:
            self._tables.pop(id(staged_df))[1].remove()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**ROW_GROUP_LIMITS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
