"""Pipeline that turns raw documents into packed training sequences.

`STAGES` lists the stages in order. Each takes the session, the previous stage's output and the table directory.
All but the last preserve the input columns. See each operator's docstring for how it handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from larder.llm.decontamination import drop_contaminated
from larder.llm.jaccard_join import drop_near_duplicates
from larder.llm.language_id import fit_language_identifier, identify_languages
from larder.llm.line_dedup import remove_repeated_lines
from larder.llm.packing import pack_documents
from larder.sources.scratch import Workspace
from larder.sources.stores import FolderTableStore


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents with no known language or no letters."""
    predictions = identify_languages(
        docs.select("text", struct("*").alias("original")),
        fit_language_identifier(docs),
    )
    return predictions.filter(~col("rejected")).select("original.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that become blank.

    If present, `n_chars` is recomputed for modified texts. Rows with no removed lines pass through unchanged.
    """
    deduplicated = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    is_unchanged = col("n_removed_lines") == 0
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("original.n_chars")).otherwise(n_chars)
        )
    return (
        deduplicated.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, FolderTableStore(spark, sf_dir)["benchmark"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 1,024-token sequences, returning one row per chunk with its ids."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    *filters, (last_name, last_stage) = STAGES
    source = docs = FolderTableStore(spark, sf_dir)["documents"]
    with Workspace() as workspace:
        for name, stage in filters:
            previous, docs = docs, workspace.stage(stage(spark, docs, sf_dir), name)
            if previous is not source:
                workspace.release(previous)
        return workspace.keep(last_stage(spark, docs, sf_dir), last_name)
