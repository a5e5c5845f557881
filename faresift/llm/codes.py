"""Binary vector quantization and multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from faresift.llm.texts import lengths_to_offsets, concat_ranges

SUBSTRING_DTYPE = np.dtype("<u2")
SUBSTRING_BITS = 16

_SUBSTRING_VALUES = np.arange(1 << SUBSTRING_BITS)
_FLIP_MASKS = [
    _SUBSTRING_VALUES[np.bitwise_count(_SUBSTRING_VALUES) == bits]
    for bits in range(SUBSTRING_BITS + 1)
]


class Rotation(NamedTuple):
    """Encodes a vector as the sign bits of its centered, rotated coordinates."""

    centre: np.ndarray
    matrix: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_bits: int, n_iterations: int = 20, seed: int = 0
    ) -> Rotation:
        """Fit the rotation by iterative quantization (Gong and Lazebnik, 2011)."""
        mean = sample.mean(axis=0)
        points = sample - mean
        points /= np.abs(points).max() or 1
        matrix = _orthogonalize(
            np.random.default_rng(seed).normal(size=(len(mean), n_bits))
        )
        # With too few distinct points, iterating would collapse all bits onto a few directions.
        for _ in range(n_iterations if len(np.unique(points, axis=0)) > n_bits else 0):
            matrix = _orthogonalize(points.T @ np.sign(points @ matrix))
        return cls(mean, matrix)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bit-packed codes, one row of bytes per vector."""
        return np.packbits((vectors - self.centre) @ self.matrix > 0, axis=1)


class MultiIndex:
    """A Hamming distance index with one hash table per 16-bit substring of the codes.

    If a code differs from the query in fewer than m(s + 1) bits, one of its m substrings differs in
    at most s. Probing every table with up to s flipped bits therefore finds all such codes.
    """

    def __init__(self, codes: np.ndarray) -> None:
        substrings = codes.view(SUBSTRING_DTYPE)
        self._words = np.ascontiguousarray(codes.view(np.uint64).T)
        self._tables = np.arange(substrings.shape[1]) << SUBSTRING_BITS
        keys = (substrings + self._tables).ravel()
        self._rows = (np.argsort(keys, kind="stable") // len(self._tables)).astype(
            np.int32
        )
        bucket_sizes = np.bincount(keys, minlength=len(self._tables) << SUBSTRING_BITS)
        self._starts = lengths_to_offsets(bucket_sizes).astype(np.int32)
        self._filled = bucket_sizes > 0

    def ball(self, query_code: np.ndarray, min_results: int) -> np.ndarray:
        """Return the row indices in the smallest Hamming ball with at least `min_results` codes."""
        n_rows = self._words.shape[1]
        unvisited = 8 * len(query_code) + 1
        min_results = min(min_results, n_rows)
        distances = np.full(n_rows, unvisited)
        query_keys = (query_code.view(SUBSTRING_DTYPE) + self._tables)[:, None]
        for n_flipped, flip_masks in enumerate(_FLIP_MASKS):
            keys = (query_keys ^ flip_masks).ravel()
            keys = keys.compress(self._filled.take(keys))
            starts = self._starts.take(keys)
            is_candidate = np.zeros(n_rows, bool)
            is_candidate[
                self._rows.take(
                    concat_ranges(starts, self._starts.take(keys + 1) - starts)
                )
            ] = True
            new_rows = np.flatnonzero(is_candidate & (distances == unvisited))
            diff_bits = (
                self._words.take(new_rows, axis=1) ^ query_code.view(np.uint64)[:, None]
            )
            distances[new_rows] = np.bitwise_count(diff_bits).sum(axis=0)
            if (
                np.count_nonzero(distances < len(self._tables) * (n_flipped + 1))
                >= min_results
            ):
                break
        return np.flatnonzero(
            distances <= np.partition(distances, min_results - 1)[min_results - 1]
        )


def _orthogonalize(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
