"""Flat byte, word and shingle arrays for processing text with NumPy kernels in Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faresift.runtime import ship_package

# Approximate amount of text per kernel call, small enough for its arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 20
# Spark's default batches of 10,000 texts take tens of megabytes in both the JVM and the worker.
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_ALL_BYTES = bytes(range(256))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """Return all bytes that match a regex character class."""
    return b"".join(re.findall(pattern, _ALL_BYTES))


WHITE_SPACE = byte_class(rb"[\x20\x09-\x0D]")


class TextBuffer(NamedTuple):
    """Concatenated UTF-8 texts. Text i is `data[offsets[i]:offsets[i + 1]]`; nulls become empty."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        texts = (
            column.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        return cls.joined(texts)

    @classmethod
    def joined(cls, texts: Sequence[bytes]) -> TextBuffer:
        return cls(b"".join(texts), lengths_to_offsets([len(text) for text in texts]))

    @property
    def array(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def each(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words. Text i has words `offsets[i]` to `offsets[i + 1]`.

    Word j spans bytes `starts[j]` to `ends[j]` and has the value `vocabulary[codes[j]]`.
    """

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(
        cls, texts: TextBuffer, separators: bytes, lower: bool = True
    ) -> TokenizedTexts:
        """Split on runs of the ASCII `separators`, lowercasing A-Z if `lower` is set."""
        is_word_byte = bytes(byte not in separators for byte in _ALL_BYTES)
        word_mask = np.frombuffer(
            b"\0" + texts.data.translate(is_word_byte) + b"\0", bool
        )
        prev_in_word = word_mask[:-1]
        next_in_word = word_mask[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        word_bytes = texts.data.translate(
            _ALL_BYTES.lower() if lower else None, separators
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(word_bytes),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(starts), buffers
        ).dictionary_encode()
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(
            starts, ends, offsets, encoded.indices.to_numpy(), encoded.dictionary
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary).take(self.codes)

    def runs(self, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the words in each span as a list of strings."""
        return to_list_array(
            self.vocabulary.take(self.codes[concat_ranges(starts, lengths)]), lengths
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of `size` word hashes."""
    n_shingles = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:n_shingles].copy()
    for shift in range(1, size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[shift : shift + n_shingles]
    return hashes


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def iter_chunk_slices(
    column: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about `max_bytes` each. Texts are never split, so the last may overrun."""
    starts = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(starts // max_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(column)])
    )


def map_text_chunks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch, TextBuffer], Iterable[Sequence]],
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `kernel` to each chunk of `df` and its `text`. It must yield the columns of `schema`."""
    _configure_session(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], chunk_bytes):
                for columns in kernel(
                    batch[chunk], TextBuffer.of(batch["text"][chunk])
                ):
                    yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def with_text_results(
    df: DataFrame,
    text_col: Column,
    kernel: Callable[[TextBuffer], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of `schema`, computed per text by `kernel`. Only `text_col` leaves the JVM."""
    _configure_session(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def apply_kernel(column: pa.Array) -> pa.Array:
        results = (
            kernel(TextBuffer.of(column[chunk]))
            for chunk in iter_chunk_slices(column, chunk_bytes)
        )
        batches = (
            pa.RecordBatch.from_arrays(list(result), schema=arrow_schema)
            for result in results
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic, or Spark inlines it into later filters and evaluates it twice.
    kernel_udf = F.arrow_udf(apply_kernel, result_type).asNondeterministic()
    result_col = unique_column_name(df, "result")
    fields = {field: F.col(result_col)[field] for field in result_type.names}
    return (
        df.withColumn(result_col, kernel_udf(F.make_valid_utf8(text_col)))
        .withColumns(fields)
        .drop(result_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _configure_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless it is already configured."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
