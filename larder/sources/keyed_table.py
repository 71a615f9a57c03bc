"""A Parquet table that supports streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.operators.ranking import max_row_per_key
from larder.sources.filesystem import OwnedFolder
from larder.sources.stores import FolderTableStore


class KeyedTable:
    """A merge-on-read table that keeps the maximum upserted row per key, comparing non-key columns in order.

    Each batch writes only its own keys to a separate folder, so write cost does not grow with the table. Readers
    merge the folders. Every `snapshot_interval` batches the table is compacted into a full snapshot, and readers
    ignore anything older. Older folders written by this instance are then deleted. Folders from previous runs are
    left for the table owner to expire; `superseded` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key_cols: Sequence[str],
        snapshot_interval: int = 32,
    ):
        self._parts = FolderTableStore(spark, path)
        self._schema = schema
        self._keys = key_cols
        self._snapshot_every = snapshot_interval
        self._written: dict[str, OwnedFolder] = {}

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Atomically upsert a batch. Replaying a batch is idempotent, so this is safe to use with `foreachBatch`."""
        self._publish(f"{batch_id:012d}_changes", max_row_per_key(batch_df, self._keys))
        if (batch_id + 1) % self._snapshot_every == 0:
            self._publish(f"{batch_id:012d}_snapshot", self.read())
            for path in self._written.keys() & self.superseded():
                self._written.pop(path).remove()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch. The result is valid until the next snapshot is written."""
        paths = map(self._parts.path, self._current_parts())
        return max_row_per_key(
            self._parts.spark.read.schema(self._schema).parquet(*paths), self._keys
        )

    def superseded(self) -> list[str]:
        """List the folders superseded by a committed snapshot."""
        oldest_active_part = min(self._current_parts(), default="")
        return [
            self._parts.path(name) for name in self._parts if name < oldest_active_part
        ]

    def _current_parts(self) -> list[str]:
        names = []
        for name in sorted(self._parts, reverse=True):
            if self._parts.is_sealed(name, name):
                names.append(name)
                if name.endswith("_snapshot"):
                    break
        return names

    def _publish(self, name: str, df: DataFrame) -> None:
        if self._parts.is_sealed(name, name):
            # A stateful streaming query only commits its state if the batch is consumed.
            df.write.format("noop").mode("overwrite").save()
        else:
            if name not in self._parts:
                self._written[self._parts.path(name)] = OwnedFolder(
                    self._parts.spark, self._parts.path(name)
                )
            self._parts.replace_table(name, df)
            self._parts.seal(name, name)
