"""Exact best-split search for a node, regardless of feature cardinality.

A histogram gives the best split between bins. A bin with several distinct values may contain a
better one, but its sums give an upper bound on that gain, because a split's gain is convex in the
sums of one child. The few bins whose bound reaches the best gain remain as candidate ranges.
Further passes refine them into finer bins until no candidates remain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from faresift.learners.bins import MISSING_BIN, Bins, midpoint_threshold
from faresift.learners.histograms import Histogram
from faresift.learners.rules import IMPURITIES, TIE_TOLERANCE, GrowthRule
from faresift.learners.trees import Split

# Refinement divides each range into REFINEMENT_BINS bins, and a histogram covers at most RANGES ranges.
REFINEMENT_BINS = 256
RANGES = 256


class CandidateRanges(NamedTuple):
    """Sorted value ranges of a feature, each with an upper bound on the gain of a split inside it."""

    feature: int
    low: np.ndarray
    high: np.ndarray
    gains: np.ndarray

    @property
    def n_cells(self) -> int:
        return len(self.low) * (REFINEMENT_BINS + 1) + 2

    def zoom(self, values: np.ndarray, statistics: np.ndarray) -> Histogram:
        """Build a refined histogram with fine bins inside the ranges and one bin for each gap."""
        range_idx = self.high.searchsorted(values)
        bin_ids = 1 + range_idx * (REFINEMENT_BINS + 1)
        inside_idx = np.flatnonzero(
            (range_idx < len(self.low))
            & (values >= self.low.take(range_idx, mode="clip"))
        )
        inside_values = values[inside_idx]
        low = self.low[range_idx[inside_idx]]
        high = self.high[range_idx[inside_idx]]
        fraction = (inside_values / 2 - low / 2) / np.maximum(
            high / 2 - low / 2, np.finfo(float).tiny
        )
        bin_ids[inside_idx] += (
            1
            + (fraction * (REFINEMENT_BINS - 2)).astype(np.intp)
            + (inside_values == high)
        )
        bin_ids[np.isnan(values)] = MISSING_BIN
        return Histogram.tally(bin_ids, statistics, values * [[1], [-1]])


class SplitSearchResult(NamedTuple):
    """A node's sums, its best split so far with both children's sums, and ranges left to refine."""

    sums: np.ndarray
    split: Split | None = None
    gain: float = -np.inf
    sides: tuple[np.ndarray, ...] = ()
    doubts: tuple[CandidateRanges, ...] = ()

    def open_doubts(self) -> Iterator[CandidateRanges]:
        """Yield the ranges that could still beat or tie the best split, in batches of at most RANGES."""
        for feature, *arrays in self.doubts:
            viable_idx = np.flatnonzero(
                arrays[-1] >= self.gain - TIE_TOLERANCE * self.sums[0]
            )
            for start in range(0, len(viable_idx), RANGES):
                yield CandidateRanges(
                    feature,
                    *(array[viable_idx[start : start + RANGES]] for array in arrays),
                )

    def joined(self, other: SplitSearchResult) -> SplitSearchResult:
        """Merge two results for one node, keeping the better split and the candidate ranges of both."""
        best = self if other.split is None else other
        if self.split and other.split:
            if abs(self.gain - other.gain) > TIE_TOLERANCE * self.sums[0]:
                best = max(self, other, key=lambda result: result.gain)
            else:
                best = min(
                    self,
                    other,
                    key=lambda result: (result.split.feature, result.split.threshold),
                )
        return best._replace(doubts=self.doubts + other.doubts)


def find_best_split(
    histogram: Histogram, bins: Bins, rule: GrowthRule, seed: Sequence[int] = ()
) -> SplitSearchResult:
    """Find the best split across all features of a node's histogram in one vectorised pass.

    Each feature's bins are sorted by value or, for categorical features, by mean gradient. A
    candidate split separates a prefix or suffix of that order from the feature's other bins.
    """
    sorted_bins = _SortedCells(histogram, bins, rule)
    if rule.random_cuts:
        begin, end, thresholds, candidate_ranges = sorted_bins.random_stretches(
            np.random.default_rng(seed)
        )
    else:
        (begin, end), thresholds, candidate_ranges = (
            sorted_bins.all_stretches(),
            None,
            sorted_bins.doubts(),
        )
    prefix_sums = np.zeros((len(sorted_bins.total), len(sorted_bins.order) + 1))
    histogram.sums.take(sorted_bins.order, axis=1).cumsum(
        axis=1, out=prefix_sums[:, 1:]
    )
    gains = rule.gains(
        prefix_sums.take(end, axis=1) - prefix_sums.take(begin, axis=1),
        sorted_bins.total,
    )

    result = SplitSearchResult(sorted_bins.total, doubts=tuple(candidate_ranges))
    if (best_idx := _argmax_with_tolerance(gains, sorted_bins.total)) is not None:
        split = sorted_bins.split_for(
            int(begin[best_idx]),
            int(end[best_idx]),
            thresholds and thresholds[best_idx],
        )
        feature_slice = slice(*sorted_bins.bounds[split.feature : split.feature + 2])
        is_left = split.goes_left(
            histogram.cells[feature_slice] - bins.layout.offsets[split.feature]
        )
        child_sums = (
            histogram.sums[:, feature_slice] @ is_left,
            histogram.sums[:, feature_slice] @ ~is_left,
        )
        result = result._replace(
            split=split, gain=max(0.0, float(gains[best_idx])), sides=child_sums
        )
    return result._replace(doubts=tuple(result.open_doubts()))


def best_zoomed_split(
    histogram: Histogram, doubt: CandidateRanges, rule: GrowthRule
) -> SplitSearchResult:
    """Find the best split in a refined histogram built by `doubt.zoom`.

    For a random split, the only range is the sampled threshold.
    """
    total = histogram.sums.sum(axis=1)
    not_missing = histogram.cells != MISSING_BIN
    sums, (low, high) = histogram.sums[:, not_missing], histogram.ends[
        :, not_missing
    ] * [[1], [-1]]
    gains = rule.gains(sums.cumsum(axis=1)[:, :-1], total)
    result = SplitSearchResult(total)
    sampled_threshold = float(doubt.low[0])
    if rule.random_cuts:
        gains[(high[:-1] > sampled_threshold) | (low[1:] <= sampled_threshold)] = (
            -np.inf
        )
    else:
        is_refined = histogram.cells[not_missing] % (REFINEMENT_BINS + 1) != 1
        subranges = _bound_cell_gains(
            doubt.feature, sums, low, np.where(is_refined, high, low), total, rule
        )
        result = result._replace(doubts=(subranges,))
    if (best_idx := _argmax_with_tolerance(gains, total)) is not None:
        threshold = (
            sampled_threshold
            if rule.random_cuts
            else midpoint_threshold(high[best_idx], low[best_idx + 1])
        )
        is_left = not_missing & (histogram.ends[0] <= threshold)
        child_sums = histogram.sums[:, is_left].sum(axis=1), histogram.sums[
            :, ~is_left
        ].sum(axis=1)
        split = Split(doubt.feature, False, threshold)
        result = result._replace(
            split=split, gain=max(0.0, float(gains[best_idx])), sides=child_sums
        )
    return result._replace(doubts=tuple(result.open_doubts()))


def _argmax_with_tolerance(gains: np.ndarray, total: np.ndarray) -> int | None:
    max_gain = gains.max(initial=-np.inf)
    return (
        None
        if max_gain == -np.inf
        else int((gains >= max_gain - TIE_TOLERANCE * total[0]).argmax())
    )


def _bound_cell_gains(
    feature: int,
    sums: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    total: np.ndarray,
    rule: GrowthRule,
) -> CandidateRanges:
    """Bound the gain of splits inside each bin, using the vertices of the feasible left-child sums.

    Labels lie in [0, 1] and gradients in [-1, 1], so at best a split separates the rows at one
    extreme from those at the other. A bin's edges matter only if their gain clearly exceeds that
    of every valid split, which happens when they violate the minimum leaf size.
    """
    sums_after = sums[:2].cumsum(axis=1)
    sums_before = sums_after - sums[:2]
    allows_min_leaf = (
        np.minimum(sums_after[0], total[0] - sums_before[0]) > rule.min_samples_leaf
    )
    splittable_idx = np.flatnonzero((low < high) & allows_min_leaf)
    sums_before, sums_after, (n_rows, target_sum) = (
        sums_before[:, splittable_idx],
        sums_after[:, splittable_idx],
        sums[:2, splittable_idx],
    )
    min_target = 0 if rule.criterion in IMPURITIES else -1
    n_at_max = (target_sum - min_target * n_rows) / (1 - min_target)
    vertices = (
        sums_before + n_at_max,
        sums_before + (n_rows - n_at_max) * [[1], [min_target]],
        sums_before,
        sums_after,
    )
    gains = [rule.gains(vertex, total[:2], checked=False) for vertex in vertices]
    interior_gains = np.where(
        (n_at_max > 0) & (n_at_max < n_rows), np.maximum(*gains[:2]), -np.inf
    )
    edge_gains = np.maximum(*gains[2:]) - 2 * TIE_TOLERANCE * total[0]
    return CandidateRanges(
        feature,
        low[splittable_idx],
        high[splittable_idx],
        np.maximum(interior_gains, edge_gains),
    )


class _SortedCells:
    """Histogram bins sorted within each feature, excluding missing values and rare categories.

    `order` holds their indices in the histogram, and the entries of feature f begin at `starts[f]`.
    """

    def __init__(self, histogram: Histogram, bins: Bins, rule: GrowthRule) -> None:
        self._histogram = histogram
        self._bins = bins
        self._rule = rule
        layout, (bin_ids, sums, _) = bins.layout, histogram
        self.bounds = bin_ids.searchsorted(layout.offsets)
        sizes = np.diff(self.bounds)
        feature_ids = np.arange(len(sizes)).repeat(sizes)
        self.total = sums[:, : sizes[feature_ids[0]]].sum(axis=1)

        is_categorical = np.repeat(layout.nominal, sizes)
        not_missing = bin_ids != layout.offsets[:-1].repeat(sizes)
        self.order = np.flatnonzero(
            not_missing & (~is_categorical | (sums[0] >= rule.min_category_rows))
        )
        self._feature, self._nominal = feature_ids.take(
            self.order
        ), is_categorical.take(self.order)
        self.starts = self._feature.searchsorted(np.arange(len(sizes) + 1))
        if len(positions := np.flatnonzero(self._nominal)):
            category_idx = self.order.take(positions)
            # arctan preserves the order of the means and bounds them, so features' sort keys never overlap.
            bounded_means = np.arctan2(
                sums[1].take(category_idx),
                sums[2].take(category_idx) + rule.category_smoothing,
            )
            self.order[positions] = category_idx.take(
                (4 * feature_ids.take(category_idx) + bounded_means).argsort()
            )

    def all_stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the (begin, end) indices of every proper prefix of each feature's bins.

        Second-order trees also try the full range and suffixes, up to `max_set_size` categories.
        """
        sizes = np.diff(self.starts)
        positions = np.arange(len(self.order))
        start = self.starts[:-1].repeat(sizes)
        stop = self.starts[1:].repeat(sizes)
        if self._rule.criterion != "newton":
            not_last = positions + 1 < stop
            return start.compress(not_last), positions.compress(not_last) + 1
        is_ordered = ~self._nominal
        max_set_size = self._rule.max_set_size
        prefix_last = np.flatnonzero(is_ordered | (positions - start < max_set_size))
        suffix_first = np.flatnonzero(
            (positions > start) & (is_ordered | (stop - positions <= max_set_size))
        )
        return np.concatenate([start.take(prefix_last), suffix_first]), np.concatenate(
            [prefix_last + 1, stop.take(suffix_first)]
        )

    def random_stretches(
        self, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray, list[float], list[CandidateRanges]]:
        """Sample one threshold per feature, uniformly over the node's value range.

        A threshold that falls inside a bin is returned as a candidate range to refine.
        """
        begin = []
        end = []
        thresholds = []
        candidate_ranges = []
        for slot in np.flatnonzero(np.diff(self.starts)).tolist():
            low, high = self._ranges(slot)
            if low[0] == high[-1]:
                continue
            threshold = min(
                rng.uniform(low[0], high[-1]), np.nextafter(high[-1], -np.inf)
            )
            n_left = low.searchsorted(threshold, "right")
            if high[n_left - 1] > threshold:
                candidate_ranges.append(
                    CandidateRanges(
                        slot, *np.array([[threshold], [threshold], [np.inf]])
                    )
                )
            else:
                begin.append(self.starts[slot])
                end.append(self.starts[slot] + n_left)
                thresholds.append(float(threshold))
        return (
            np.array(begin, np.intp),
            np.array(end, np.intp),
            thresholds,
            candidate_ranges,
        )

    def doubts(self) -> Iterator[CandidateRanges]:
        for slot in (
            sorted(self._bins.coarse) if self._histogram.ends is not None else ()
        ):
            sums = self._histogram.sums.take(self._places(slot), axis=1)
            yield _bound_cell_gains(
                slot, sums, *self._ranges(slot), self.total, self._rule
            )

    def split_for(self, begin: int, end: int, at: float | None) -> Split:
        """Build the split that separates bins [begin, end) from the rest, including missing values."""
        slot = int(self._feature[begin])
        feature_bins = self._bins.features[slot]
        bin_ids = self._numbers(slot)
        start = self.starts[slot]
        if self._nominal[begin]:
            return Split(
                slot, False, members=np.sort(bin_ids[begin - start : end - start])
            )
        is_suffix = bool(begin > start)
        split_idx = (begin if is_suffix else end) - start
        if split_idx == len(bin_ids):
            return Split(slot, False, float(np.finfo(float).max), len(feature_bins) + 1)
        lower_bin, upper_bin = bin_ids[split_idx - 1 : split_idx + 1].tolist()
        if not self._has_ends(slot):
            return Split(
                slot, is_suffix, *feature_bins.cut_between(lower_bin, upper_bin, at)
            )
        low, high = self._ranges(slot)
        return Split(
            slot,
            False,
            (
                midpoint_threshold(high[split_idx - 1], low[split_idx])
                if at is None
                else at
            ),
            lower_bin,
        )

    def _places(self, slot: int) -> np.ndarray:
        return self.order[self.starts[slot] : self.starts[slot + 1]]

    def _numbers(self, slot: int) -> np.ndarray:
        return (
            self._histogram.cells.take(self._places(slot))
            - self._bins.layout.offsets[slot]
        )

    def _has_ends(self, slot: int) -> bool:
        return self._histogram.ends is not None and slot in self._bins.coarse

    def _ranges(self, slot: int) -> Sequence[np.ndarray]:
        """Return the node's minimum and maximum value in each of a feature's bins."""
        if self._has_ends(slot):
            return self._histogram.ends.take(self._places(slot), axis=1) * [[1], [-1]]
        return [self._bins.features[slot].low.take(self._numbers(slot) - 1)] * 2
