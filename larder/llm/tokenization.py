"""Fast corpus-scale tokenization using a `tokenizers` file.

A byte-level tokenizer never merges across word boundaries, so texts are split into words, each distinct word is
encoded once per task, and the token IDs are assembled with array operations. Other tokenizers encode whole texts. Both
paths produce exactly the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`.
"""

from __future__ import annotations

import codecs
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from larder.llm.arrays import to_binary_array, blocks, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BLOCK_BYTES = 4 << 20
MAX_CACHE_BYTES = 24 << 20

_SPACES, _STOPS = " \n", ".,;:!?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Batch size for `tokenizers`, which needs about 100 bytes of memory per input byte.
_LIBRARY_BYTES = 32 << 10
# Latin, Greek or Cyrillic letters with an optional leading space. The byte-level pre-tokenizer never splits these.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(n) if n in _UNPRINTABLE else n) for n in range(256)
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the tokenizer JSON (a few megabytes) to the executors. The default file is in `$TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to a folder that holds {DEFAULT_TOKENIZER}"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text("utf-8"))


class Encoder:
    """Encodes batches of texts within a single Spark task."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(self._tokenizer)
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return a flat array of token IDs and the offsets delimiting each text."""
        if self._by_word:
            words, text_offsets = _split_into_words(texts)
            dict_encoded = words.dictionary_encode()
            token_ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        else:
            token_ids = self._encode_each(texts)
            text_offsets = np.arange(len(texts) + 1)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses).cast(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(False)
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._words
        ) + np.arange(len(misses))
        new_word_ids = [
            self._encode_plain(plain_words),
            self._encode_each(other_words.cast(pa.string())),
        ]
        word_ids = pa.concat_arrays([self._word_ids, *new_word_ids])
        # Frequent words appear early, so a full cache stops accepting entries instead of evicting.
        if self._words.nbytes + self._word_ids.nbytes < MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, plain_words, other_words]),
                word_ids,
            )
        return word_ids.take(indices)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words by calling the model directly, which is four times as fast as the full pipeline."""
        mapped_text, _ = codecs.charmap_decode(
            b"\0".join(words.to_numpy(False)), "strict", _BYTE_TO_UNICODE
        )
        tokenize = self._tokenizer.model.tokenize
        separator = _BYTE_TO_UNICODE[0]
        ids = (
            [token.id for token in tokenize(word)]
            for word in mapped_text.split(separator)
            if word
        )
        return pa.array(ids, self._word_ids.type)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [self._word_ids[:0]]
        for block in blocks(texts, _LIBRARY_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                block.to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._word_ids.type)
            )
        return pa.concat_arrays(chunks)


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    has_context_sensitive_tokens = any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    )
    has_text_like_tokens = any(
        token.content.isalpha() or set(token.content) & set(_SPACES + _STOPS)
        for token in added_tokens
    )
    return (
        is_plain_byte_level
        and tokenizer.normalizer is None
        and not has_context_sensitive_tokens
        and not has_text_like_tokens
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before whitespace that follows non-whitespace, and before punctuation that follows an ASCII letter.

    Returns the words and an offsets array holding the index of each text's first word, then the total word count.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = lengths_to_offsets([len(text) for text in encoded])
    delimiter_offsets = np.flatnonzero(_byte_mask(data, (_SPACES + _STOPS).encode()))
    prev_byte = data.take(delimiter_offsets - 1, mode="clip")
    second_prev_byte = data.take(delimiter_offsets - 2, mode="clip")
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    after_non_space = (prev_byte > 0x20) & (
        (prev_byte < 0x80)
        | ~_byte_mask(second_prev_byte, bytes(_MULTIBYTE_SPACE_BYTES))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_offsets] = after_letter | (
        after_non_space & (data[delimiter_offsets] <= 0x20)
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _byte_mask(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    table = bytes(value in target_bytes for value in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)
