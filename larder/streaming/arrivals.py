"""Read incoming dump files as a stream and run the queries that consume them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from larder.errors import DumpError
from larder.functions.lines import FIELD_COUNT, HEADER_NAMES
from larder.functions.sql import array_of, identifier, literal
from larder.sources import filesystem
from larder.sources.text_dump import split_fields

CHECKPOINT_FOLDER = "checkpoints"
_POLL_SECONDS = 1


@dataclass(frozen=True)
class DumpStreamSource:
    """A streaming source over a directory of dump files that share one schema.

    Attributes:
        path: The input directory.
        format: `parquet`, or `tsv` for plain or gzipped TSV files with headers. The oldest TSV file
            defines the columns, and a file with a different header fails its micro-batch.
        columns: Parquet column names. If omitted, the directory must already contain a file to infer them from.
        files_per_batch: Maximum number of files per micro-batch.
        every: Trigger interval, such as `5 minutes`. If omitted, the job processes all available files and returns.
    """

    path: str
    format: str = "parquet"
    columns: Sequence[str] | None = None
    files_per_batch: int = 10_000
    every: str | None = None

    def __post_init__(self) -> None:
        if self.format not in ("parquet", "tsv"):
            raise ValueError(f"dump files arrive as parquet or tsv, not {self.format}")

    @classmethod
    def at(cls, source: DumpStreamSource | str) -> DumpStreamSource:
        """Return an existing source unchanged, or create one with default settings from a path."""
        return source if isinstance(source, DumpStreamSource) else cls(str(source))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the incoming rows as a streaming DataFrame of string columns."""
        reader = spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        if self.format == "parquet":
            columns = self.columns or spark.read.parquet(self.path).columns
            return reader.schema(
                ", ".join(f"{identifier(column)} STRING" for column in columns)
            ).parquet(self.path)
        return _parse_lines(
            reader.text(self.path), _read_oldest_header(spark, self.path)
        )

    def run(self, writers: Mapping[str, DataStreamWriter], target: str) -> None:
        """Run streaming queries until they have caught up, or until one of them fails or is stopped.

        Each query checkpoints to `<target>/checkpoints/<name>`, and later runs resume from that checkpoint.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        queries = []
        try:
            for name, writer in writers.items():
                checkpoint = f"{target}/{CHECKPOINT_FOLDER}/{name}"
                queries.append(
                    writer.trigger(**trigger)
                    .option("checkpointLocation", checkpoint)
                    .start()
                )
            if self.every:
                while not any(
                    query.awaitTermination(_POLL_SECONDS) for query in queries
                ):
                    continue
            else:
                for query in queries:
                    query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def _read_oldest_header(spark: SparkSession, path: str) -> list[str]:
    """Read column names from the oldest file, so that later files cannot change the schema, even after a restart."""
    for entry in sorted(
        filesystem.list_entries(spark, path), key=lambda entry: entry.modified
    ):
        header = (
            spark.read.text(entry.path)
            .selectExpr("value AS line_text")
            .selectExpr(HEADER_NAMES)
            .first()
        )
        if header and len(set(header[0])) < len(header[0]):
            raise DumpError(f"the header names of {entry.path} clash")
        if header:
            return header[0]
    raise DumpError(f"no file with a header has arrived in {path} yet")


def _parse_lines(text_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse a stream of lines into the columns in `names`.

    A mismatched header or field count fails the micro-batch with an error that names the file.
    """

    def mark_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Flag each file's first line. Streams have no line numbers, but a task reads each file block in order."""
        previous_file = pa.array([""])
        for batch in filter(len, batches):
            first_block_files = pc.if_else(batch["in_first_block"], batch["file"], "")
            is_header = pc.and_(
                batch["in_first_block"],
                pc.not_equal(
                    first_block_files,
                    pa.concat_arrays([previous_file, first_block_files[:-1]]),
                ),
            )
            previous_file = first_block_files[-1:]
            yield batch.select(["file", "line_text"]).append_column(
                "is_header", is_header
            )

    lines_df = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start = 0 AS in_first_block",
        "value AS line_text",
    )
    is_valid_data = f"""CASE
        WHEN is_header AND {HEADER_NAMES} <> {array_of(map(literal, names))}
            THEN raise_error('the header of ' || file || ' differs from that of the earlier files')
        WHEN {FIELD_COUNT} <> {len(names)}
            THEN raise_error('a line of ' || file || ' does not have {len(names)} fields')
        ELSE NOT is_header
    END"""
    valid_df = lines_df.mapInArrow(
        mark_headers, "file string, line_text string, is_header boolean"
    ).filter(is_valid_data)
    return split_fields(valid_df, {name: index for index, name in enumerate(names)})
