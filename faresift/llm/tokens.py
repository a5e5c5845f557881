"""Tokenise documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from faresift.llm.texts import (
    WHITE_SPACE,
    TextBuffer,
    TokenizedTexts,
    hash_strings,
    map_text_chunks,
    lengths_to_offsets,
    concat_ranges,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
# Byte limit and hash table slot count of each worker's cache of words and their token ids.
MEMORY_BYTES = 40 << 20
MEMORY_SLOTS = 1 << 22

_TOKEN_ID_LIST_TYPE = pa.large_list(pa.uint32())


@dataclass(frozen=True)
class TokenizerConfig:
    """The `path` of a `tokenizers` file available on every executor, and the end-of-document id.

    Set `by_word` if the tokenizer drops whitespace and never uses context across it. Each distinct
    word is then tokenised once per worker, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def tokenize_documents(
    docs_df: DataFrame, vocabulary: TokenizerConfig, max_length: int = 4096
) -> DataFrame:
    """Tokenise each `text`, append the end id, and split documents longer than `max_length`.

    Each output row has `doc_id`, `piece` (zero-based), `start` (token offset in the document),
    `length` and `ids` (packed little-endian uint32). A null or empty text yields only the end id.
    Duplicate rows and rows with null ids are kept. Other columns are ignored.
    """

    def tokenize_and_split(batch: pa.RecordBatch, texts: TextBuffer) -> Iterator[tuple]:
        ids, offsets = _get_encoder(vocabulary).encode(texts)
        ids = np.insert(ids, offsets[1:], vocabulary.end_id)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // max_length)
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * max_length, max_length)
        packed_ids = _to_binary_array(
            ids, lengths_to_offsets(lengths * TOKEN_ID_DTYPE.itemsize)
        )
        yield batch["doc_id"].take(
            doc_idx
        ), piece_idx, piece_idx * max_length, lengths, packed_ids

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    texts_df = docs_df.selectExpr("doc_id", "make_valid_utf8(text) AS text")
    return map_text_chunks(texts_df, tokenize_and_split, schema)


class _CachingEncoder:
    """An encoder that caches words in flat arrays, which use far less memory than a dict."""

    def __init__(self, vocabulary: TokenizerConfig) -> None:
        # Each task has one core, so tokenizer threads would only add time and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(vocabulary.path)
        self._by_word = vocabulary.by_word
        self._letters_pass = vocabulary.by_word and _preserves_lowercase_words(
            self._tokenizer
        )
        self._slots = np.zeros(MEMORY_SLOTS, np.int32)
        self._words = _ByteStringPool()
        self._ids = _ByteStringPool()

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, with per-text offsets."""
        if not self._by_word:
            return _unpack_binary_array(
                self._tokenise([text.decode() for text in texts.each()])
            )
        words = TokenizedTexts.of(texts, WHITE_SPACE, lower=False)
        ids, offsets = _unpack_binary_array(
            self._look_up(words.vocabulary).take(words.codes)
        )
        return ids, offsets[words.offsets]

    def _look_up(self, words: pa.Array) -> pa.Array:
        slots = (hash_strings(words) % MEMORY_SLOTS).view(np.int64)
        entries = self._slots.take(slots)
        word_bytes = words.cast(pa.large_binary())
        is_miss = pc.not_equal(self._words.items().take(entries), word_bytes)
        misses = np.flatnonzero(is_miss)
        encoded = self._tokenise(words.take(misses).to_numpy(zero_copy_only=False))

        cacheable = np.flatnonzero(entries[misses] == 0)
        to_cache = word_bytes.take(misses[cacheable]), encoded.take(cacheable)
        if self._words.has_room(to_cache[0]) and self._ids.has_room(to_cache[1]):
            self._slots[slots[misses[cacheable]]] = self._words.add(to_cache[0])
            self._ids.add(to_cache[1])
        return pc.replace_with_mask(self._ids.items().take(entries), is_miss, encoded)

    def _tokenise(self, texts: Sequence[str]) -> pa.Array:
        """Return each text's token ids as packed bytes."""
        fast_path_mask = [
            self._letters_pass and not text.strip(string.ascii_lowercase)
            for text in texts
        ]
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        slow_path_batches = batched(
            (text for text, is_fast in zip(texts, fast_path_mask) if not is_fast), 512
        )
        encodings = chain.from_iterable(map(encode, slow_path_batches))
        tokenize_word = self._tokenizer.model.tokenize
        ids_per_text = [
            (
                [token.id for token in tokenize_word(text)]
                if is_fast
                else next(encodings).ids
            )
            for text, is_fast in zip(texts, fast_path_mask)
        ]
        ids = pa.array(ids_per_text, _TOKEN_ID_LIST_TYPE)
        return _to_binary_array(
            ids.values.to_numpy(), ids.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize
        )


def _preserves_lowercase_words(tokenizer: Tokenizer) -> bool:
    """Return whether a-z words reach the model unchanged and can therefore skip preprocessing."""
    word = string.ascii_lowercase
    normalized = (
        tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
    )
    parts = (
        tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        if tokenizer.pre_tokenizer
        else []
    )
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return [part for part, _ in parts] == [word] and not any(
        map(str.isalpha, added_tokens)
    )


class _ByteStringPool:
    """Byte strings in a fixed-size buffer. Item 0 is an empty sentinel that marks a free slot."""

    def __init__(self) -> None:
        self._data = np.empty(MEMORY_BYTES // 2, np.uint8)
        self._offsets = np.zeros(MEMORY_SLOTS // 2, np.int64)
        self._count = 1

    def items(self) -> pa.Array:
        return _to_binary_array(self._data, self._offsets[: self._count + 1])

    def has_room(self, items: pa.Array) -> bool:
        data_fits = self._offsets[self._count] + items.nbytes <= len(self._data)
        return data_fits and self._count + len(items) < len(self._offsets)

    def add(self, items: pa.Array) -> np.ndarray:
        """Append the items and return their indices."""
        (data, offsets), first_idx = (
            _unpack_binary_array(items, np.dtype(np.uint8)),
            self._count,
        )
        start, self._count = self._offsets[first_idx], first_idx + len(items)
        self._data[start : start + len(data)] = data
        self._offsets[first_idx : self._count + 1] = start + offsets
        return np.arange(first_idx, self._count)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _unpack_binary_array(
    items: pa.Array, kind: np.dtype = TOKEN_ID_DTYPE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values of an unsliced binary array as dtype `kind`, with per-item offsets."""
    _, offsets, data = items.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(items) + 1) // kind.itemsize
    return np.frombuffer(data, kind, offsets[-1]), offsets


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: TokenizerConfig) -> _CachingEncoder:
    return _CachingEncoder(vocabulary)
