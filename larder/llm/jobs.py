"""Jobs that run the corpus operators on a folder of Parquet tables. Each returns a report on its full input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from larder.llm.decontamination import flag_contamination
from larder.llm.html_extraction import extract_main_text
from larder.llm.jaccard_join import near_duplicate_classes
from larder.llm.language_id import fit_language_identifier, identify_languages
from larder.llm.line_dedup import (
    MIN_COPIES,
    MIN_LINES,
    MIN_WORDS,
    remove_repeated_lines,
)
from larder.llm.minhash import Similarity
from larder.llm.packing import pack_documents
from larder.llm.substring_dedup import remove_repeated_substrings
from larder.llm.threshold_search import top_k_inner_products
from larder.llm.token_counts import length_histogram
from larder.sources.stores import FolderTableStore

__all__ = [
    "predict_languages",
    "deduplicate_lines",
    "group_near_duplicates",
    "extract_articles",
    "find_benchmark_leaks",
    "deduplicate_substrings",
    "token_length_histogram",
    "pack_corpus",
    "nearest_embeddings",
]


def predict_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    docs = FolderTableStore(spark, source)["documents"]
    docs = docs.withColumn(
        "held_out", coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    )
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def deduplicate_lines(
    spark: SparkSession,
    source: str,
    *,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Remove duplicate runs of lines and frequent lines from each document, keeping their first occurrence."""
    docs = FolderTableStore(spark, source)["documents"].select("doc_id", "text")
    deduplicated = remove_repeated_lines(
        docs, min_lines, min_words=min_words, min_copies=min_copies
    )
    return deduplicated.select("doc_id", "text", "n_removed_lines")


def group_near_duplicates(
    spark: SparkSession, source: str, *, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    docs = FolderTableStore(spark, source)["documents"].select("doc_id", "text")
    return near_duplicate_classes(docs, Similarity(threshold)).select(
        "doc_id", "class_id", "n_links"
    )


def extract_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(FolderTableStore(spark, source)["pages"]).select(
        "page_id", "url", "text", "n_chars"
    )


def find_benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document contains benchmark passages, and how many words they cover."""
    tables = FolderTableStore(spark, source)
    flagged = flag_contamination(
        tables["documents"].select("doc_id", "text"), tables["benchmark"]
    )
    return flagged.select("doc_id", "contaminated", "n_leaked_words")


def deduplicate_substrings(
    spark: SparkSession, source: str, *, min_bytes: int = 200
) -> DataFrame:
    """Remove long duplicate substrings and report per-document removal counts with a digest of the remaining text."""
    docs = FolderTableStore(spark, source)["documents"].select("doc_id", "text")
    return remove_repeated_substrings(docs, min_bytes).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_length_histogram(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Count documents by token length, with the totals, quantiles and truncated totals at each length."""
    return length_histogram(FolderTableStore(spark, source)["documents"], tokenizer)


def pack_corpus(
    spark: SparkSession,
    source: str,
    *,
    sequence_length: int = 1024,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack the corpus into sequences of related documents and return the position of each document chunk."""
    return pack_documents(
        FolderTableStore(spark, source)["documents"],
        sequence_length,
        tokenizer,
        with_ids=False,
    )


def nearest_embeddings(
    spark: SparkSession, source: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top `k` matches by inner product for each vector whose id is a multiple of `query_every`."""
    vectors = FolderTableStore(spark, source)["embeddings"]
    return top_k_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )
