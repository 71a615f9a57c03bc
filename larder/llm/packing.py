"""Pack documents into training sequences, ordered along a space-filling curve.

Each document is tokenized once and assigned a Hilbert key (`hilbert.py`). A range-partitioned sort of the keys alone
orders the documents into one token stream, which is split every `sequence_length` tokens. This keeps related documents
adjacent, and only the last sequence needs padding. The token ids themselves are shuffled only once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from tokenizers import Tokenizer

from larder.llm.arrays import to_binary_array, blocks, lengths_to_offsets
from larder.llm.corpus import key_columns, sanitize_text
from larder.llm.hilbert import compute_hilbert_keys
from larder.llm.tokenization import BLOCK_BYTES, Encoder, broadcast_tokenizer
from larder.sources.literals import create_literal_df
from larder.sources.scratch import stage

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs_df: DataFrame,
    sequence_length: int = 1024,
    tokenizer: str | None = None,
    separator_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents, append `separator_id` to each, and split them into pieces that fill sequences without gaps.

    Returns one row per piece: `doc_id`; `start` (token offset in the document); `length`; `ids_crc32` (checksum of the
    ids as little-endian 32-bit integers); `doc_tokens` (including the separator); `sequence_id` (zero-based); `offset`
    within that sequence; and `ids`, if `with_ids` is True.

    A null or empty text yields only the separator, and a long text spans several sequences. Duplicate rows and rows
    with a null id are all packed. Ties are broken by `doc_id`, so the result does not depend on partitioning.
    Other columns are ignored, and empty input gives empty output.
    """
    if sequence_length < 1 or not 0 <= separator_id < 2**31:
        raise ValueError(
            "sequence_length must be positive, and separator_id a token id"
        )
    tokenizer_bc = broadcast_tokenizer(docs_df.sparkSession, tokenizer)
    max_token_id = max(
        separator_id, *Tokenizer.from_str(tokenizer_bc.value).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 2**16 else "<u4"
    encoded_df = stage(_encode(docs_df, tokenizer_bc, separator_id, id_type), "encoded")
    positioned_df = encoded_df.select("serial", "doc_id", "ids").join(
        _stream_positions(encoded_df), "serial"
    )
    split_documents = partial(
        _cut_pieces, sequence_length=sequence_length, id_type=id_type, with_ids=with_ids
    )
    return positioned_df.drop("serial").mapInArrow(
        split_documents, PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    )


def assemble_sequences(
    pieces_df: DataFrame, sequence_length: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, padded `ids`, and its pieces' `doc_ids` and `offsets`.

    Sequences are padded to `sequence_length` unless their length is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_length - col("n_tokens"))
        .cast("int")
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        concat(flatten("pieces.ids"), array_repeat(lit(padding_id), pad_length)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _encode(
    docs_df: DataFrame, tokenizer_bc: Broadcast, separator_id: int, id_type: str
) -> DataFrame:
    @arrow_udf("curve_key long, n_tokens long, ids binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_bc.value)
        for texts in batches:
            for block in blocks(texts, BLOCK_BYTES):
                ids, offsets = encoder.encode(block)
                lengths = np.diff(offsets) + 1
                packed_ids = to_binary_array(
                    np.insert(ids.astype(id_type), offsets[1:], separator_id),
                    lengths_to_offsets(lengths),
                )
                columns = [
                    pa.array(compute_hilbert_keys(ids, offsets)),
                    pa.array(lengths),
                    packed_ids,
                ]
                yield pa.StructArray.from_arrays(
                    columns, ["curve_key", "n_tokens", "ids"]
                )

    encoded_df = docs_df.select(
        col("doc_id").cast("long"),
        *key_columns(),
        encode(sanitize_text("text")).alias("encoding"),
    )
    return encoded_df.select(
        monotonically_increasing_id().alias("serial"),
        "doc_id",
        "doc",
        "version",
        "encoding.*",
    )


def _stream_positions(encoded_df: DataFrame) -> DataFrame:
    """Return the global token offset (`position`) of each `serial`, with documents concatenated in Hilbert order."""
    # `serial` is the final tiebreaker so that even identical rows can be spread across range partitions.
    sort_keys = ["curve_key", "doc", "version", "serial"]
    partitioned_df = encoded_df.select(*sort_keys, "n_tokens").repartitionByRange(
        *sort_keys
    )
    partitioned_df = stage(
        partitioned_df.withColumn("range", spark_partition_id()), "curve"
    )
    # Collects only one row per shuffle partition.
    totals = sorted(partitioned_df.groupBy("range").agg(F.sum("n_tokens")).collect())
    offsets = zip(
        (partition_id for partition_id, _ in totals),
        accumulate((n_tokens for _, n_tokens in totals), initial=0),
    )
    offsets_df = create_literal_df(
        encoded_df.sparkSession, offsets, "range int, range_start long"
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = (
        col("range_start") + F.sum("n_tokens").over(running_window) - col("n_tokens")
    )
    return partitioned_df.join(broadcast(offsets_df), "range").select(
        "serial", position.alias("position")
    )


def _cut_pieces(
    batches: Iterator[pa.RecordBatch],
    sequence_length: int,
    id_type: str,
    with_ids: bool,
) -> Iterator[pa.RecordBatch]:
    column_names = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    for batch in batches:
        pieces, piece_ids = [], []
        for doc_id, packed_ids, position in zip(
            batch["doc_id"].to_pylist(), batch["ids"], batch["position"].to_pylist()
        ):
            ids = np.frombuffer(packed_ids.as_buffer(), id_type).astype("<i4")
            start = 0
            while start < len(ids):
                sequence_id, offset = divmod(position + start, sequence_length)
                piece = ids[start : start + sequence_length - offset]
                pieces.append(
                    (
                        doc_id,
                        start,
                        len(piece),
                        zlib.crc32(piece),
                        len(ids),
                        sequence_id,
                        offset,
                    )
                )
                if with_ids:
                    piece_ids.append(piece)
                start += len(piece)
        if pieces:
            columns = {
                name: pa.array(values, pa.int64())
                for name, values in zip(column_names, zip(*pieces))
            }
            yield pa.record_batch(
                columns
                | (
                    {"ids": pa.array(piece_ids, pa.list_(pa.int32()))}
                    if with_ids
                    else {}
                )
            )
