"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles, ordered by ascending corpus
frequency. A document can reach the containment threshold only if it contains one of the rarest few
(the window's prefix), so only prefix shingles are joined. Length and position filters then prune
candidates where the window cannot fit, and the remaining ones are verified word by word.

The corpus is scanned twice and its text is never shuffled. Each scan emits only the shingles that
pass a size-bounded Bloom filter. The benchmark can be any size; a very large one only raises the
filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresift.llm.documents import KEY_TYPE, document_key, without
from faresift.llm.texts import (
    TextBuffer,
    TokenizedTexts,
    byte_class,
    to_list_array,
    map_text_chunks,
    concat_ranges,
    shingle_hashes,
)
from faresift.runtime import materialise

# All non-alphanumeric ASCII characters.
SEPARATORS = byte_class(rb"[^0-9A-Za-z\x80-\xFF]")
# Minimum and maximum number of 64-bit Bloom filter cells, which caps its size at 32 MiB.
FILTER_CELLS = (1 << 16, 1 << 22)


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark windows against documents.

    `containment` is the minimum fraction of a window's shingles that must match at their offsets;
    1 requires an exact match.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.window_words
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                f"{self} needs shingles within windows and a containment in (0, 1]"
            )


def find_contamination(
    docs: DataFrame, benchmark_df: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find where windows of `benchmark_df` (item_id, text) occur in `docs` (doc_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than a window is treated as one window. Returns one row per row of `docs`, including
    duplicates, with `key`, `doc_id`, `n_words`, `n_hit` (the number of words inside a match),
    `spans` (their word position ranges, end exclusive) and the sorted distinct `item_ids`.

    Null and empty texts have no words. A null doc_id is preserved. An item with a null id still
    matches but is omitted from `item_ids`. An empty benchmark matches nothing. Other columns are
    ignored.
    """
    texts = docs.select(document_key(), "text")
    windows_df = materialise(_build_benchmark_windows(benchmark_df, overlap))
    prefixes_df = materialise(_select_prefix_shingles(windows_df, texts, overlap))
    probe_fn = partial(
        _generate_probes, _ShingleBloomFilter.broadcast(prefixes_df), overlap
    )
    schema = f"""key {KEY_TYPE}, n_words bigint, position bigint, shingle bigint,
        context_start bigint, context array<string>"""
    probes_df = materialise(map_text_chunks(texts, probe_fn, schema))

    matches_df = (
        _find_occurrences(probes_df, prefixes_df)
        .join(windows_df.select("window", "item_id"), "window")
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("start", "end")).alias("places"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    covered_positions = F.flatten(
        F.transform("places", lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    hit_positions = F.coalesce(
        F.sort_array(F.array_distinct(covered_positions)), F.array()
    )
    return (
        probes_df.filter("shingle IS NULL")
        .select("key", "n_words")
        .join(matches_df, "key", "left")
        .withColumn("hit", hit_positions)
        .select(
            "key",
            "key.doc_id",
            "n_words",
            F.size("hit").cast("bigint").alias("n_hit"),
            _positions_to_spans(F.col("hit")).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of `docs` that match no benchmark window, preserving all columns."""
    return without(
        docs, find_contamination(docs, benchmark_df, overlap).filter("n_hit > 0")
    )


def _build_benchmark_windows(
    benchmark_df: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return each item's sliding windows, with their words and `width`-word shingle hashes."""

    def generate_windows(batch: pa.RecordBatch, texts: TextBuffer) -> Iterator[tuple]:
        words = TokenizedTexts.of(texts, SEPARATORS)
        hashes = words.hashes()
        window_sizes = np.minimum(words.counts, overlap.window_words)
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            size_mask = window_sizes == size
            starts = concat_ranges(
                words.offsets[:-1][size_mask], words.counts[size_mask] - size + 1
            )
            width = min(size, overlap.shingle_words)
            lengths = np.full(len(starts), size)
            shingles = shingle_hashes(hashes, width)[
                concat_ranges(starts, lengths - width + 1)
            ]
            yield (
                batch["item_id"].take(words.text_of(starts)),
                words.runs(starts, lengths),
                np.full(len(starts), width),
                to_list_array(shingles.view(np.int64), lengths - width + 1),
            )

    items_df = benchmark_df.select("item_id", "text")
    schema = f"item_id {items_df.dtypes[0][1]}, words array<string>, width int, shingles array<bigint>"
    window_hash = F.unhex(F.sha2(F.array_join("words", " "), 256))
    return map_text_chunks(items_df, generate_windows, schema).withColumn(
        "window", window_hash
    )


def _select_prefix_shingles(
    windows_df: DataFrame, texts: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Select each distinct window's rarest shingles, so that any match contains at least one."""
    shingles_df = materialise(
        windows_df.drop("item_id")
        .dropDuplicates(["window"])
        .select("*", F.size("shingles").alias("n_shingles"))
        .select("*", F.posexplode("shingles").alias("offset", "shingle"))
        .drop("shingles")
    )
    frequencies_df = (
        map_text_chunks(
            texts,
            partial(_count_shingles, _ShingleBloomFilter.broadcast(shingles_df)),
            "shingle bigint, n bigint",
        )
        .groupBy("shingle")
        .agg(F.sum("n").alias("frequency"))
    )
    by_frequency = Window.partitionBy("window").orderBy(
        "frequency", "shingle", "offset"
    )
    return (
        shingles_df.join(frequencies_df, "shingle", "left")
        .withColumn(
            "needed", F.ceil(F.round(F.col("n_shingles") * overlap.containment, 9))
        )
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter("rank <= n_shingles - needed + 1 AND frequency IS NOT NULL")
        .drop("rank", "frequency")
    )


def _find_occurrences(probes_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Join on prefix shingles, filter by length and position, and verify against the words."""
    matching_shingles_sql = "filter(sequence(1, n_shingles), i -> slice(seen, i, width) = slice(words, i, width))"
    return (
        probes_df.join(prefixes_df, "shingle")
        .filter("n_words >= size(words)")
        .selectExpr(
            "*", "position - offset AS start", "position - offset + size(words) AS end"
        )
        .filter("start >= 0 AND end <= n_words")
        .selectExpr(
            "*", "slice(context, int(start - context_start + 1), size(words)) AS seen"
        )
        .filter(f"size({matching_shingles_sql}) >= needed")
        .select("key", "window", "start", "end")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted distinct positions into contiguous ranges (end exclusive)."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )


class _ShingleBloomFilter(NamedTuple):
    """A blocked Bloom filter (three bits in one cell per shingle) and the shingle widths in it."""

    cells: np.ndarray
    widths: list[int]

    @classmethod
    def broadcast(cls, shingles_df: DataFrame) -> Broadcast:
        count, widths = shingles_df.agg(F.count("*"), F.collect_set("width")).first()
        n_cells = int(np.clip(4 << count.bit_length(), *FILTER_CELLS))
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shingle >> {shift} & 63))" for shift in (0, 6, 12)
        )
        nonzero_cells = (
            shingles_df.groupBy(F.expr(f"shingle >> 18 & {n_cells - 1}").alias("cell"))
            .agg(F.expr(f"bit_or({bitmask_sql})").alias("bits"))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return shingles_df.sparkSession.sparkContext.broadcast(cls(cells, widths))

    def sift(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (width, positions, hashes) of the shingles that may be in the filter, per width."""
        hashes = words.hashes()
        for width in self.widths:
            shingles = shingle_hashes(hashes, width).view(np.int64)
            cells = self.cells.take(shingles >> 18 & len(self.cells) - 1)
            positions = np.flatnonzero(cells)
            for shift in (0, 6, 12):
                positions = positions[
                    cells[positions] >> (shingles[positions] >> shift & 63) & 1 == 1
                ]
            positions = positions[
                positions + width <= words.offsets[words.text_of(positions) + 1]
            ]
            yield width, positions, shingles[positions]


def _count_shingles(
    sieve: Broadcast, _: pa.RecordBatch, texts: TextBuffer
) -> Iterator[tuple]:
    for *_, shingles in sieve.value.sift(TokenizedTexts.of(texts, SEPARATORS)):
        yield np.unique(shingles, return_counts=True)


def _generate_probes(
    sieve: Broadcast, overlap: OverlapConfig, docs: pa.RecordBatch, texts: TextBuffer
) -> Iterator[tuple]:
    """Emit a null-shingle row per document and a context row per shingle that passes the filter."""
    words = TokenizedTexts.of(texts, SEPARATORS)
    yield docs["key"], words.counts, *[pa.nulls(len(docs))] * 4
    for width, positions, shingles in sieve.value.sift(words):
        doc_indices = words.text_of(positions)
        doc_starts = words.offsets[doc_indices]
        context_starts = np.maximum(
            positions + width - overlap.window_words, doc_starts
        )
        context_ends = np.minimum(
            positions + overlap.window_words, words.offsets[doc_indices + 1]
        )
        location_cols = (
            docs["key"].take(doc_indices),
            words.counts[doc_indices],
            positions - doc_starts,
        )
        yield *location_cols, shingles, context_starts - doc_starts, words.runs(
            context_starts, context_ends - context_starts
        )
