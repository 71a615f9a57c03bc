"""File operations on the cluster's storage, using the Hadoop FileSystem API."""

from __future__ import annotations

from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder in a listing."""

    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List the entries for a file, folder or glob pattern, sorted by path, excluding those Spark treats as hidden."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    entries = [
        FileEntry(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for match in fs.globStatus(hadoop_path) or []
        for status in fs.listStatus(match.getPath())
    ]
    return sorted(entry for entry in entries if not entry.name.startswith(("_", ".")))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file unless it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing contents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class OwnedFolder:
    """A folder created by this object and therefore safe to delete. Raises `FileExistsError` if the path exists."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._storage, self._location = _get_filesystem_and_path(spark, path)
        if self._storage.exists(self._location):
            raise FileExistsError(path)
        self._storage.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._storage.delete(self._location, True)
        self._storage.cancelDeleteOnExit(self._location)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._storage.deleteOnExit(self._location)
