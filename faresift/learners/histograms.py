"""Sparse node histograms that sum row statistics per cell. Only non-empty cells are stored."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np

from faresift.learners.bins import BinnedColumns, HistogramLayout

# Features are aggregated in batches of about this many entries, so that they fit in the CPU cache.
ENTRIES_PER_BATCH = 1 << 15
# Above this many cells per entry, use sort-based aggregation instead of a dense array.
SPARSE_THRESHOLD = 64
# Features with at most this many cells always use a dense array.
DENSE_THRESHOLD = 1 << 12
# Low-cardinality features are bundled into a joint histogram, subject to this maximum number of
# cells and minimum number of rows per cell.
MAX_JOINT_CELLS = 1 << 13
ROWS_PER_JOINT_CELL = 16


class Histogram(NamedTuple):
    """A sparse histogram: sorted `cells` indices, with one column of `sums` per cell.

    For cells that span multiple values, `ends` holds the minimum and the negated maximum value. It
    is infinite for all other cells.
    """

    cells: np.ndarray
    sums: np.ndarray
    ends: np.ndarray | None = None

    @classmethod
    def tally(
        cls, indices: np.ndarray, sums: np.ndarray, bounds: np.ndarray | None = None
    ) -> Histogram:
        """Sum entries by cell index. The cost scales with the entry count, not the index range."""
        unique_cells, size = None, indices.max() + 1
        if size > SPARSE_THRESHOLD * len(indices):
            unique_cells, indices = np.unique(indices, return_inverse=True)
            size = len(unique_cells)
        non_empty, sums = _filled(
            sum_packed_statistics(indices, pack_statistics(sums), size)
        )
        if bounds is not None:
            minima = np.full((2, size), np.inf)
            # Without the view, an unpickled array would take NumPy's slow path.
            for row, values in zip(minima, bounds.view(float)):
                np.fmin.at(row, indices, values)
            bounds = minima.take(non_empty, axis=1)
        cells = non_empty if unique_cells is None else unique_cells[non_empty]
        return cls(cells, sums, bounds)

    @classmethod
    def of(
        cls,
        columns: BinnedColumns,
        statistics: np.ndarray,
        rows: np.ndarray,
        features: Sequence[int],
        layout: HistogramLayout,
        min_max_features: Collection[int] = (),
    ) -> Histogram:
        """Build a histogram over sorted `features`. `statistics` has one column per row in `rows`."""
        parts = []
        group_size = max(1, ENTRIES_PER_BATCH // len(rows))

        def is_dense(feature: int) -> bool:
            return feature not in min_max_features and layout.sizes[feature] <= max(
                DENSE_THRESHOLD, SPARSE_THRESHOLD * len(rows)
            )

        for dense, group in groupby(features, is_dense):
            if dense:
                parts.append(
                    cls._dense(
                        columns, statistics, rows, list(group), layout, group_size
                    )
                )
                continue
            for feature in group:
                bounds = (
                    columns.values[feature].take(rows) * [[1], [-1]]
                    if feature in min_max_features
                    else None
                )
                part = cls.tally(
                    columns.bins[feature].take(rows).astype(np.intp), statistics, bounds
                )
                parts.append(part._replace(cells=part.cells + layout.offsets[feature]))
        return parts[0] if len(parts) == 1 else cls._chained(parts)

    @classmethod
    def _dense(
        cls,
        columns: BinnedColumns,
        statistics: np.ndarray,
        rows: np.ndarray,
        features: list[int],
        layout: HistogramLayout,
        group_size: int,
    ) -> Histogram:
        """Aggregate into dense arrays, with the cells of all `features` laid out contiguously."""
        sizes = tuple(layout.sizes[feature] for feature in features)
        bins = [columns.bins[feature] for feature in features]
        starts = np.cumsum([0, *sizes])
        if group_size > 1:
            totals = _sum_by_feature_group(bins, starts, statistics, rows, group_size)
        else:
            totals = _sum_by_feature_bundle(bins, sizes, statistics, rows)
        non_empty, sums = _filled(totals)
        shifts = layout.offsets[features] - starts[:-1]
        return cls(
            non_empty + shifts.repeat(np.diff(non_empty.searchsorted(starts))), sums
        )

    @classmethod
    def merge(cls, parts: Sequence[Histogram]) -> Histogram:
        return parts[0] if len(parts) == 1 else cls.tally(*cls._chained(parts))

    def only(self, features: Sequence[int], layout: HistogramLayout) -> Histogram:
        """Return the histogram restricted to `features`, which must be sorted."""
        offsets = self.cells.searchsorted(layout.offsets)
        indices = np.concatenate(
            [np.arange(*offsets[feature : feature + 2]) for feature in features]
        )
        return Histogram(
            *(None if array is None else array.take(indices, axis=-1) for array in self)
        )

    def lacking(self, features: Sequence[int], layout: HistogramLayout) -> Histogram:
        """Return the histogram with `features` excluded."""
        if not features:
            return self
        offsets = self.cells.searchsorted(layout.offsets)
        mask = np.ones(len(self.cells), bool)
        for feature in features:
            mask[offsets[feature] : offsets[feature + 1]] = False
        return Histogram(
            *(
                None if array is None else array.compress(mask, axis=-1)
                for array in self
            )
        )

    def shifted(self, n_cells: int) -> Histogram:
        return self._replace(cells=self.cells + n_cells)

    def parted(self, n_cells: int) -> tuple[Histogram, Histogram | None]:
        """Split at cell `n_cells` and shift the second part, if any, back to its original indices."""
        split_idx = self.cells.searchsorted(n_cells)
        if split_idx == len(self.cells):
            return self, None
        first, second = (
            Histogram(*(None if array is None else array[..., part] for array in self))
            for part in (slice(split_idx), slice(split_idx, None))
        )
        return first, second.shifted(-n_cells)

    def without(self, subset: Histogram) -> Histogram:
        """Subtract `subset` and return the histogram of the remaining rows."""
        sums = self.sums.copy()
        indices = self.cells.searchsorted(subset.cells)
        for total, subtotal in zip(sums, subset.sums):
            total[indices] -= subtotal
        non_empty = np.flatnonzero(sums[0] > 0)
        return Histogram(self.cells.take(non_empty), sums.take(non_empty, axis=1))

    @classmethod
    def _chained(cls, parts: Sequence[Histogram]) -> Histogram:
        cells, sums, bounds = zip(*parts)
        combined = cls(np.concatenate(cells), np.concatenate(sums, axis=1))
        if all(array is None for array in bounds):
            return combined
        bounds = [
            np.full((2, len(p.cells)), np.inf) if p.ends is None else p.ends
            for p in parts
        ]
        return combined._replace(ends=np.concatenate(bounds, axis=1))


def _sum_by_feature_group(
    bins: Sequence[np.ndarray],
    starts: np.ndarray,
    statistics: np.ndarray,
    rows: np.ndarray,
    group_size: int,
) -> list[np.ndarray]:
    """Compute packed totals for a small number of rows, `group_size` features per NumPy call."""
    packed = [
        np.tile(values, min(group_size, len(bins)))
        for values in pack_statistics(statistics)
    ]
    totals = [np.zeros(starts[-1], values.dtype) for values in packed]
    for first in range(0, len(bins), group_size):
        indices = np.array(
            [column.take(rows) for column in bins[first : first + group_size]], np.intp
        )
        indices += starts[first : first + len(indices), None]
        for total, values in zip(totals, packed):
            np.add.at(total, indices.ravel(), values[: indices.size])
    return totals


def _sum_by_feature_bundle(
    bins: Sequence[np.ndarray],
    sizes: tuple[int, ...],
    statistics: np.ndarray,
    rows: np.ndarray,
) -> list[np.ndarray]:
    """Compute packed totals for many rows, as the marginals of one joint histogram per bundle."""
    cell_budget = (1 << len(rows).bit_length() - 1) // ROWS_PER_JOINT_CELL
    bundles = _bundle_features(sizes, min(MAX_JOINT_CELLS, cell_budget))
    dtypes = [values.dtype for values in pack_statistics(statistics[:, :0])]
    tables = [
        [np.zeros([sizes[i] for i in bundle], dtype) for dtype in dtypes]
        for bundle in bundles
    ]
    for start in range(0, len(rows), ENTRIES_PER_BATCH):
        batch = slice(start, start + ENTRIES_PER_BATCH)
        packed = pack_statistics(statistics[:, batch])
        for (first, *others), bundle_tables in zip(bundles, tables):
            indices = bins[first].take(rows[batch], mode="clip")
            for i in others:
                indices = indices * np.uint16(sizes[i]) + bins[i].take(
                    rows[batch], mode="clip"
                )
            indices = indices.astype(np.intp)
            for table, values in zip(bundle_tables, packed):
                np.add.at(table.reshape(-1), indices, values)
    marginals = {
        i: [np.einsum(table, range(table.ndim), [axis]) for table in bundle_tables]
        for bundle, bundle_tables in zip(bundles, tables)
        for axis, i in enumerate(bundle)
    }
    return list(map(np.concatenate, zip(*map(marginals.get, range(len(sizes))))))


@lru_cache(maxsize=1 << 10)
def _bundle_features(sizes: tuple[int, ...], most: int) -> list[list[int]]:
    """Group the indices of `sizes` into bundles whose product of sizes does not exceed `most`.

    A feature that fits in no existing bundle starts a new one, even if it exceeds the limit.
    """
    bundles: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        for bundle in bundles:
            if math.prod(sizes[j] for j in (i, *bundle)) <= most:
                bundle.insert(0, i)
                break
        else:
            bundles.append([i])
    return bundles


def pack_statistics(statistics: np.ndarray) -> list[np.ndarray]:
    """Pack the first two statistics into a complex array, so both are summed for the cost of one."""
    if len(statistics) == 1:
        return [statistics[0].astype(float)]
    pairs = np.empty(statistics.shape[1], complex)
    pairs.real, pairs.imag = statistics[:2]
    return [pairs, *statistics[2:].astype(float)]


def unpack_statistics(packed: Sequence[np.ndarray]) -> Sequence[np.ndarray]:
    first, *rest = packed
    return [first.real, first.imag, *rest] if np.iscomplexobj(first) else packed


def sum_packed_statistics(
    indices: np.ndarray, packed: Sequence[np.ndarray], size: int
) -> list[np.ndarray]:
    totals = [np.zeros(size, values.dtype) for values in packed]
    for total, values in zip(totals, packed):
        np.add.at(total, indices, values)
    return totals


def _filled(totals: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack `totals` and return the indices and sums of the non-empty cells."""
    sums = unpack_statistics(totals)
    non_empty = np.flatnonzero(sums[0] > 0)
    return non_empty, np.array([values[non_empty] for values in sums])
