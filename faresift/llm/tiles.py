"""Candidate pair verification within a tile, a bounded group of documents handled by one task.

Pairs are never materialised. A document is compared only with candidates outside its current
connected component, so a cluster of near-duplicates costs about one exact comparison per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from faresift.llm.sketches import SimilarityConfig
from faresift.llm.texts import TextBuffer, iter_chunk_slices


def iter_candidate_matches(
    tile: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row with the earlier rows that pass the sketch filter and share an LSH band.

    Candidates are sorted closest first. Rows with the same `side` need no comparison and are skipped.
    """
    sketches = np.frombuffer(TextBuffer.of(tile["sketch"]).data, np.uint64).reshape(
        len(tile), -1
    )
    sketches = np.ascontiguousarray(sketches.T)
    max_distance = config.max_odd_bits
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    sides = tile["side"].to_numpy()
    for row in range(1, len(tile)):
        distances = np.bitwise_count(sketches[:, :row] ^ sketches[:, row, None]).sum(
            axis=0
        )
        candidates = np.flatnonzero(
            (distances <= max_distance) & (sides[:row] != sides[row])
        )
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if len(candidates):
            yield row, candidates[np.argsort(distances[candidates], kind="stable")]


def has_candidate_match(tile: pa.Table, config: SimilarityConfig) -> np.ndarray:
    """Return a mask of the rows in a candidate pair, whose text is needed for verification."""
    has_candidate = np.zeros(len(tile), bool)
    for row, candidates in iter_candidate_matches(tile, config):
        has_candidate[row] = has_candidate[candidates] = True
    return has_candidate


def find_connected_components(tile: pa.Table, config: SimilarityConfig) -> np.ndarray:
    """Label each row with its component's lowest row index, verifying edges on full shingle sets."""
    labels, shingle_sets = np.arange(len(tile)), None
    for row, candidates in iter_candidate_matches(tile, config):
        shingle_sets = shingle_sets or _ShingleSets(
            tile["text"].combine_chunks(), config
        )
        shingle_sets.focus(row)
        while len(candidates):
            match_idx = next(
                (
                    i
                    for i, candidate in enumerate(candidates)
                    if shingle_sets.is_linked(candidate)
                ),
                None,
            )
            if match_idx is None:
                break
            min_label, max_label = sorted((labels[row], labels[candidates[match_idx]]))
            labels[labels == max_label] = min_label
            candidates = candidates[match_idx:][
                labels[candidates[match_idx:]] != min_label
            ]
    return labels


class _ShingleSets:
    """A tile's shingle sets, mapped to dense ids so that the active set can be stored as a bitmap."""

    def __init__(self, texts: pa.Array, config: SimilarityConfig) -> None:
        sets = [
            hashes
            for chunk in iter_chunk_slices(texts)
            for hashes in config.sets(TextBuffer.of(texts[chunk]))
        ]
        unique_hashes, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._sets = np.split(
            shingle_ids, np.cumsum([len(hashes) for hashes in sets[:-1]])
        )
        self._held = np.zeros(len(unique_hashes), bool)
        self._own = shingle_ids[:0]
        self._similarity = config

    def focus(self, row: int) -> None:
        self._held[self._own] = False
        self._own = self._sets[row]
        self._held[self._own] = True

    def is_linked(self, row: int) -> bool:
        intersection_size = np.count_nonzero(self._held.take(self._sets[row]))
        return self._similarity.is_reached(
            intersection_size, len(self._own) + len(self._sets[row])
        )
