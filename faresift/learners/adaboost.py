"""Discrete AdaBoost with Gini stumps (Freund and Schapire, 1997), several rounds per data pass.

One pass per round would take ten thousand scans, but boosting tends to reuse a few splits. Each
pass therefore aggregates sample weights by histogram cell and by pattern, a bitmask of a row's
label and its side of each split in a watched set. A stump on a watched split rescales whole
patterns without rescanning the data, and the next stump can still be chosen from all splits. Only
a stump on an unwatched split triggers a new pass. The watched set affects speed, never the result.

When a bin holds several distinct values and could contain a better split, the round refines that
bin as the tree learner does, so every stump is exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from operator import methodcaller
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from faresift.learners.base import FitResult, Learner, TrainingSet
from faresift.learners.bins import (
    SEARCH_BINS,
    BinningConfig,
    BinnedColumns,
    HistogramLayout,
)
from faresift.learners.blocks import Block
from faresift.learners.boosting import load_saved_trees
from faresift.learners.growth import TreeGrower, TreePlan
from faresift.learners.histograms import Histogram
from faresift.learners.models import TreeModel, trees_to_node_rows
from faresift.learners.reweighting import (
    TREE_ROUNDS_SCHEMA,
    BoostingRound,
    boost_trees,
    log_weight_normalizer,
    tree_rounds_to_df,
    evaluate_leaves,
)
from faresift.learners.rules import TIE_TOLERANCE, EPSILON, GrowthRule
from faresift.learners.search import find_best_split
from faresift.learners.trees import ROOT, NodeRow, Split, Tree
from faresift.runtime import create_small_dataframe
from faresift.schema import TREE_NODES_SCHEMA
from faresift.settings import POSITIVE, validated_field, int_at_least
from faresift.sources.folders import Folder

ROUNDS = (
    "round_no int, feature string, threshold double, left_class int, right_class int, "
    "weighted_error double, alpha double"
)
SAVE_EVERY = 1000
SAVE_TREES_EVERY = 20
MAX_WATCHED = 36
# Lookahead rounds simulated without scanning the data, to predict which splits to watch.
FORESEEN_ROUNDS = 16
# Watched splits are chosen so that a pass is guaranteed to return at most this many sums.
MAX_SUMS = 1 << 20
# Each sum is keyed by its cell index, followed by one bit per watched split and one for the label.
PATTERN_BITS = 37
# Number of adjacent cells whose sums are merged by a single task.
CELLS_PER_KEY = 1024
# A pattern is stored densely if it has at least one entry per this many cells.
CELLS_PER_ENTRY = 8
STUMP_RULE = GrowthRule("gini", max_depth=1, min_samples_leaf=0)


class Stump(NamedTuple):
    feature: str
    threshold: float
    left_class: int
    right_class: int
    weighted_error: float
    alpha: float

    @classmethod
    def weigh(
        cls,
        feature: str,
        threshold: float,
        sides: Sequence[Sequence[float]],
        learning_rate: float = 1.0,
    ) -> Stump | None:
        """Build a stump from per-side (non-fraud, fraud) weights; None unless it beats chance."""
        if (evaluation := evaluate_leaves(sides, learning_rate)) is None:
            return None
        classes, error, alpha = evaluation
        return cls(feature, threshold, *classes, error, alpha)

    @property
    def votes(self) -> tuple[float, float]:
        """The log-odds contributions of the left and right leaves."""
        return self.alpha * (2 * self.left_class - 1), self.alpha * (
            2 * self.right_class - 1
        )


def stump_rounds_to_df(spark: SparkSession, stumps: Iterable[Stump]) -> DataFrame:
    return create_small_dataframe(
        spark, [(i, *stump) for i, stump in enumerate(stumps, 1)], ROUNDS
    )


def build_stump_model(stumps: Iterable[Stump]) -> TreeModel:
    """Build a log-odds model. Stumps on the same split are merged, with total alpha as the gain."""
    totals: dict[tuple[str, float], np.ndarray] = defaultdict(lambda: np.zeros(3))
    for stump in stumps:
        totals[stump.feature, stump.threshold] += (stump.alpha, *stump.votes)
    nodes = []
    for i, ((feature, threshold), (alpha, left, right)) in enumerate(totals.items()):
        nodes.append(
            NodeRow(i, 0, feature, threshold, left_no=1, right_no=2, gain=alpha)
        )
        nodes += [NodeRow(i, 1, node_value=left), NodeRow(i, 2, node_value=right)]
    return TreeModel("logit", 0.0, nodes or [NodeRow(0, 0)])


class _SplitPoint(NamedTuple):
    """A split threshold and the last histogram cell with values to its left."""

    cell: int
    threshold: float


class StumpBooster:
    """Iterable that fits and yields one AdaBoost stump per round."""

    def __init__(
        self,
        grower: TreeGrower,
        learning_rate: float = 1.0,
        fitted_stumps: Iterable[Stump] = (),
    ):
        self._grower = grower
        self._blocks = grower.blocks
        self._bins = grower.bins
        self._layout = grower.bins.layout
        self._learning_rate = learning_rate
        offsets = self._layout.offsets
        self._not_a_cut = np.unique([offsets[:-1], offsets[1:] - 2, offsets[1:] - 1])
        count_fn = partial(_count_rows_per_bin, self._layout)
        counts = self._blocks.aggregate(
            count_fn, sum, 8 * offsets[-1] * self._blocks.n_partitions
        )
        sizes = enumerate(self._layout.sizes)
        self._rows = np.concatenate(
            [counts.get(slot, np.zeros(size)) for slot, size in sizes]
        )
        self._n_rows = self._rows[: offsets[1]].sum()
        self._rows_left = self._left_sums(self._rows[None])[0]
        self._vote = _StumpEnsemble(self._layout)
        for stump in fitted_stumps:
            self._vote.add(self._cut_of(stump), stump)

    def __iter__(self) -> Iterator[Stump]:
        n_cells = len(self._rows)
        impurities = np.full(n_cells, np.inf)
        histogram = None
        while self._bins.coarse or len(self._not_a_cut) < n_cells:
            watched, n_sums = self._choose_watched(
                self._likely_cuts(impurities, histogram)
            )
            pattern_weights = _PatternWeights(
                *self._sum_weights(watched, n_sums), n_cells
            )
            is_fraud = pattern_weights.patterns & 1 == 1
            while True:
                histogram = pattern_weights.histogram()
                impurities = self._gini(histogram)
                if self._bins.coarse:
                    stump = self._zoomed(histogram)
                else:
                    stump = self._best(histogram, impurities)
                if stump is None:
                    return
                split = self._cut_of(stump)
                self._vote.add(split, stump)
                yield stump
                if stump.weighted_error == 0:
                    return
                misclassified = is_fraud != bool(stump.right_class)
                if stump.left_class != stump.right_class:
                    if split not in watched:
                        break
                    misclassified ^= (
                        pattern_weights.patterns & (2 << watched.index(split)) != 0
                    )
                log_norm = log_weight_normalizer(stump.weighted_error, stump.alpha)
                pattern_weights.factors *= np.exp(
                    stump.alpha * (misclassified - 0.5) - log_norm
                )

    def _cut_of(self, stump: Stump) -> _SplitPoint:
        slot = self._bins.slots[stump.feature]
        last_bin = self._bins.features[slot].low.searchsorted(stump.threshold, "right")
        return _SplitPoint(int(self._layout.offsets[slot] + last_bin), stump.threshold)

    def _cut_after(self, cell: int) -> _SplitPoint:
        slot = self._layout.feature_of(cell)
        bin_idx = cell - self._layout.offsets[slot]
        return _SplitPoint(
            cell, self._bins.features[slot].cut_between(bin_idx, bin_idx + 1)[0]
        )

    def _left_sums(self, histogram: np.ndarray) -> np.ndarray:
        """Return the cumulative sums over each feature's regular cells."""
        starts = self._layout.offsets[:-1]
        increments = histogram.copy()
        increments[:, starts] = 0
        increments[:, starts[1:]] = -np.add.reduceat(increments, starts, axis=1)[:, :-1]
        return increments.cumsum(axis=1, out=increments)

    def _gini(self, histogram: np.ndarray) -> np.ndarray:
        """Return the weighted Gini impurity of splitting after each cell."""
        total = histogram[:, : self._layout.sizes[0]].sum(axis=1, keepdims=True)
        left = np.abs(self._left_sums(histogram))
        right = np.abs(total - left)
        impurities = sum(
            side[0] * side[1] / (side[0] + side[1] + EPSILON) for side in (left, right)
        )
        impurities[self._not_a_cut] = np.inf
        return impurities * (2 / total.sum())

    def _best(self, histogram: np.ndarray, impurities: np.ndarray) -> Stump | None:
        """Find the best stump when every cell holds a single distinct value."""
        cell, threshold = self._cut_after(
            int((impurities <= impurities.min() + TIE_TOLERANCE).argmax())
        )
        slot = self._layout.feature_of(cell)
        feature, (start, end) = (
            self._bins.features[slot],
            self._layout.offsets[slot : slot + 2],
        )
        left = histogram[:, start + 1 : cell + 1].sum(axis=1)
        right = histogram[:, cell + 1 : end].sum(axis=1) + histogram[:, start]
        return Stump.weigh(feature.name, threshold, (left, right), self._learning_rate)

    def _zoomed(self, histogram: np.ndarray) -> Stump | None:
        """Find the best stump with coarse bins. Only cells that may contain it are rescanned."""
        sums = np.array([histogram.sum(axis=0), histogram[1]])
        bounds = np.hstack(
            [np.pad([f.low, -f.high], ((0, 0), (1, 1))) for f in self._bins.features]
        )
        cells = np.flatnonzero(self._rows)
        candidate = find_best_split(
            Histogram(cells, sums[:, cells], bounds[:, cells]), self._bins, STUMP_RULE
        )
        plan = TreePlan(STUMP_RULE, self._vote)
        ((_, split, _, sides, _),) = self._grower.settle(
            [candidate], [(0, ROOT)], [plan], [Tree()]
        )
        class_weights = [(max(0.0, weight - fraud), fraud) for weight, fraud in sides]
        name = self._bins.features[split.feature].name
        return Stump.weigh(name, split.threshold, class_weights, self._learning_rate)

    def _foreseen_cuts(self, histogram: np.ndarray) -> Iterator[_SplitPoint]:
        """Predict the splits after the best one, assuming class-conditional feature independence."""
        for round_no in range(FORESEEN_ROUNDS):
            stump = self._best(histogram, self._gini(histogram))
            if stump is None or stump.weighted_error == 0:
                return
            split = self._cut_of(stump)
            slot = self._bins.slots[stump.feature]
            if round_no and stump.left_class != stump.right_class:
                yield split
            start, end = self._layout.offsets[slot : slot + 2]
            votes = np.full(end - start, stump.votes[1])
            before = histogram[:, start:end]
            votes[1 : split.cell + 1 - start] = stump.votes[0]
            log_norm = log_weight_normalizer(stump.weighted_error, stump.alpha)
            after = before * np.exp(votes * [[0.5], [-0.5]] - log_norm)
            histogram = (
                histogram
                * (after.sum(axis=1) / (before.sum(axis=1) + EPSILON))[:, None]
            )
            histogram[:, start:end] = after

    def _likely_cuts(
        self, impurities: np.ndarray, histogram: np.ndarray | None
    ) -> Iterable[_SplitPoint]:
        """Return the lookahead, recently used and per-feature best splits, most likely first."""
        feature_ranges = pairwise(self._layout.offsets.tolist())
        cells = [
            start + int(impurities[start:end].argmin()) for start, end in feature_ranges
        ]
        cells = sorted(
            (cell for cell in cells if impurities[cell] < np.inf),
            key=impurities.__getitem__,
        )
        best_splits = list(map(self._cut_after, cells))
        recent = list(islice(reversed(self._vote.jumps), 4 * MAX_WATCHED))
        lookahead = (
            self._foreseen_cuts(histogram)
            if best_splits and not self._bins.coarse
            else ()
        )
        return dict.fromkeys(
            [*lookahead, *recent[:3], *best_splits[:3], *recent, *best_splits]
        )

    def _choose_watched(
        self, candidates: Iterable[_SplitPoint]
    ) -> tuple[list[_SplitPoint], float]:
        """Return as many `candidates` as MAX_SUMS allows, and an upper bound on the number of sums.

        A split that takes a feature from m to m + 1 intervals multiplies the pattern count by at
        most (m + 1) / m. Alternatively, it adds at most one sum per feature for each row between it
        and the nearest watched split or end of the feature's range. The smaller bound is its cost.
        """
        watched: list[_SplitPoint] = []
        boundaries = defaultdict(lambda: [(0, 0), (self._n_rows, self._n_rows)])
        n_intervals = defaultdict(lambda: 1)
        pattern_bound, row_bound = 2 * len(self._rows), 0
        for split in candidates:
            feature, max_left = (
                self._layout.feature_of(split.cell),
                self._rows_left[split.cell],
            )
            min_left = max_left - self._rows[split.cell] * (
                feature in self._bins.coarse
            )
            rows_between = min(
                max(max_left - lower, upper - min_left)
                for lower, upper in boundaries[feature]
            )
            row_cost = len(self._layout.sizes) * rows_between
            pattern_cost = pattern_bound / n_intervals[feature]
            if pattern_bound + row_bound + min(row_cost, pattern_cost) > MAX_SUMS:
                continue
            if row_cost < pattern_cost:
                row_bound += row_cost
            else:
                pattern_bound += pattern_cost
                n_intervals[feature] += 1
            boundaries[feature].append((min_left, max_left))
            watched.append(split)
            if len(watched) == MAX_WATCHED:
                break
        return watched, pattern_bound + row_bound

    def _sum_weights(
        self, watched: list[_SplitPoint], n_sums: float
    ) -> Iterator[np.ndarray]:
        sum_fn = partial(_pattern_sums, self._vote, watched)
        max_entries = min(
            n_sums * self._blocks.n_partitions, self._n_rows * len(self._layout.sizes)
        )
        merged = self._blocks.aggregate(sum_fn, _merge_sums, 16 * max_entries)
        return map(np.concatenate, zip(*(merged[key] for key in sorted(merged))))


class _PatternWeights:
    """Weight sums from one pass, with each pattern's reweighting factor from later rounds.

    The few frequent patterns are stored as rows of a dense matrix per label. The rest stay sparse.
    """

    def __init__(self, keys: np.ndarray, weights: np.ndarray, n_cells: int) -> None:
        self.patterns, pattern_ids = _unique_with_inverse(
            keys & (1 << PATTERN_BITS) - 1
        )
        self.factors = np.ones(len(self.patterns))
        cells = keys >> PATTERN_BITS
        labels = self.patterns & 1
        is_dense = np.bincount(pattern_ids) * CELLS_PER_ENTRY >= n_cells
        by_label = [np.flatnonzero(is_dense & (labels == label)) for label in (0, 1)]
        dense_ids = np.concatenate(by_label)
        matrix_rows = np.full(len(labels), len(dense_ids))
        matrix_rows[dense_ids] = np.arange(len(dense_ids))
        matrix = np.zeros((len(dense_ids) + 1, n_cells))
        matrix.reshape(-1)[(matrix_rows * n_cells).take(pattern_ids) + cells] = weights
        self._common = list(zip(by_label, np.split(matrix[:-1], [len(by_label[0])])))
        sparse_idx = np.flatnonzero((~is_dense).take(pattern_ids))
        self._group = pattern_ids.take(sparse_idx)
        self._weights = weights.take(sparse_idx)
        self._slots = cells.take(sparse_idx) + n_cells * labels.take(self._group)
        self._n_cells = n_cells

    def histogram(self) -> np.ndarray:
        """Return the current weight of each label in each cell."""
        sparse = self._weights * self.factors.take(self._group)
        dense = [
            np.einsum("p,pc->c", self.factors[ids], sums) for ids, sums in self._common
        ]
        return (
            np.bincount(self._slots, sparse, 2 * self._n_cells).reshape(2, -1) + dense
        )


def _unique_with_inverse(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct patterns and the index of each input entry among them."""
    encoded = pa.array(patterns).dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse.take(encoded.indices.to_numpy())


class _StumpEnsemble:
    """The fitted stumps. A row's log-odds is a constant plus a delta per split it falls left of."""

    def __init__(self, layout: HistogramLayout) -> None:
        self.layout = layout
        self._constant = 0.0
        self._log_scale = 0.0
        self.jumps: dict[_SplitPoint, float] = {}

    def add(self, split: _SplitPoint, stump: Stump) -> None:
        left, right = stump.votes
        self._constant += right
        self.jumps[split] = self.jumps.pop(split, 0.0) + left - right
        self._log_scale += log_weight_normalizer(stump.weighted_error, stump.alpha)

    def __call__(self, block: Block) -> np.ndarray:
        """Return each row's sample weight, and that weight multiplied by its fraud label."""
        log_odds = self._constant + _sum_left_contributions(
            self.layout, block.inputs, self.jumps
        )
        weights = block.copies["copies"] * np.exp(
            (0.5 - block.label) * log_odds - self._log_scale
        )
        return np.array([weights, weights * block.label])


def _count_rows_per_bin(
    layout: HistogramLayout, block: Block
) -> Iterator[tuple[int, np.ndarray]]:
    for slot, size in enumerate(layout.sizes):
        yield slot, np.bincount(block.inputs.bins[slot], minlength=size)


def _sum_left_contributions(
    layout: HistogramLayout,
    columns: BinnedColumns,
    contributions: dict[_SplitPoint, float],
) -> np.ndarray:
    """For each row, sum the contributions of all splits that send it left."""
    total = np.zeros(columns.n_rows)
    splits = sorted(contributions)
    cells, thresholds = np.array(splits).reshape(-1, 2).T
    deltas = np.array([contributions[split] for split in splits])
    for slot, (start, end) in enumerate(
        pairwise(cells.searchsorted(layout.offsets).tolist())
    ):
        if start == end:
            continue
        suffix_sums = np.append(deltas[start:end][::-1].cumsum()[::-1], 0)
        if slot in columns.values:
            total += suffix_sums.take(
                thresholds[start:end].searchsorted(columns.values[slot])
            )
        else:
            edges = [
                layout.offsets[slot] - 1,
                *cells[start:end],
                layout.offsets[slot + 1],
            ]
            per_bin = suffix_sums.repeat(np.diff(edges).astype(np.intp))
            per_bin[0] = 0
            total += per_bin.take(columns.bins[slot], mode="clip")
    return total


def _encode_patterns(
    layout: HistogramLayout, watched: Sequence[_SplitPoint], block: Block
) -> np.ndarray:
    """Encode each row as a bitmask: its label, then one bit per watched split (set if left)."""
    mask_bytes = np.zeros((8, len(block.label)), np.uint8)
    mask_bytes[0] = block.label
    for bit, (cell, threshold) in enumerate(watched, 1):
        slot = layout.feature_of(cell)
        is_left = Split(slot, False, threshold, int(cell - layout.offsets[slot])).route(
            block.inputs
        )
        mask_bytes[bit // 8] |= is_left.view(np.uint8) * np.uint8(1 << bit % 8)
    return np.stack(mask_bytes, axis=1).view("<i8")[:, 0]


def _pattern_sums(
    vote: _StumpEnsemble, watched: list[_SplitPoint], block: Block
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Sum a block's weights by (cell, pattern) and yield the sums keyed by cell range."""
    layout, weights = vote.layout, vote(block)[0]
    row_patterns = _encode_patterns(layout, watched, block)
    patterns, pattern_ids = _unique_with_inverse(row_patterns)
    # For features with many bins, rare patterns go to a dummy bucket and are summed sparsely instead.
    is_dense = np.bincount(pattern_ids) * CELLS_PER_ENTRY >= max(layout.sizes)
    dense_patterns = patterns[is_dense]
    sparse_rows = np.flatnonzero((~is_dense).take(pattern_ids))
    dense_ids = np.where(is_dense, is_dense.cumsum() - 1, len(dense_patterns)).take(
        pattern_ids
    )
    parts, flat_idx = [], np.empty_like(pattern_ids)
    for bins, size, offset in zip(block.inputs.bins, layout.sizes, layout.offsets):
        is_wide = size * len(patterns) > len(pattern_ids)
        bucket_patterns, bucket_ids = (
            (dense_patterns, dense_ids) if is_wide else (patterns, pattern_ids)
        )
        width = len(bucket_patterns) + 1
        np.add(
            np.multiply(bins, np.intp(width), out=flat_idx), bucket_ids, out=flat_idx
        )
        totals = np.bincount(flat_idx, weights)
        totals[width - 1 :: width] = 0
        nonzero = np.flatnonzero(totals > 0)
        bin_idx = nonzero // width
        keys = (bin_idx + offset) << PATTERN_BITS | bucket_patterns.take(
            nonzero - bin_idx * width
        )
        part = keys, totals.take(nonzero)
        if is_wide and len(sparse_rows):
            sparse_keys = (
                bins.take(sparse_rows) + offset
            ) << PATTERN_BITS | row_patterns.take(sparse_rows)
            part = _merge_sums([part, (sparse_keys, weights.take(sparse_rows))])
        parts.append(part)
    keys, sums = map(np.concatenate, zip(*parts))
    range_starts = (
        np.arange(0, layout.offsets[-1] + CELLS_PER_KEY, CELLS_PER_KEY) << PATTERN_BITS
    )
    for range_id, (start, end) in enumerate(
        pairwise(keys.searchsorted(range_starts).tolist())
    ):
        if start < end:
            yield range_id, (keys[start:end], sums[start:end])


def _merge_sums(
    parts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, sums = map(np.concatenate, zip(*parts))
    order = keys.argsort(kind="stable")
    keys = keys.take(order)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys.take(starts), np.add.reduceat(sums.take(order), starts)


@dataclass(frozen=True)
class AdaBoost(Learner):
    """AdaBoost with Gini trees of `max_depth` (default: stumps). Deeper trees need a pass per level.

    Training stops early if a tree has zero error or is no better than chance.
    """

    name: ClassVar[str] = "adaboost"

    n_estimators: int = validated_field(10_000, int_at_least(1))
    learning_rate: float = validated_field(1.0, POSITIVE)
    max_bins: int = validated_field(SEARCH_BINS, int_at_least(2))
    max_depth: int = validated_field(1, int_at_least(1))

    def fit(self, data: TrainingSet, checkpoint_dir: Folder) -> FitResult:
        with data.grower(BinningConfig.for_rounds(self.max_bins)) as grower:
            if self.max_depth == 1:
                return self._fit_stumps(grower, checkpoint_dir)
            return self._fit_trees(
                grower, data.sizes["resampled"].total, checkpoint_dir
            )

    def _fit_stumps(self, grower: TreeGrower, checkpoint_dir: Folder) -> FitResult:
        checkpoint = checkpoint_dir.latest()
        stumps = (
            [Stump(*row[1:]) for row in sorted(checkpoint.read(ROUNDS).collect())]
            if checkpoint
            else []
        )
        booster = StumpBooster(grower, self.learning_rate, stumps)
        for stump in islice(booster, self.n_estimators - len(stumps)):
            stumps.append(stump)
            if len(stumps) % SAVE_EVERY == 0 and stump.weighted_error:
                (checkpoint_dir / len(stumps)).write(
                    stump_rounds_to_df(checkpoint_dir.spark, stumps)
                )
        return FitResult(
            build_stump_model(stumps),
            {"rounds": stump_rounds_to_df(checkpoint_dir.spark, stumps)},
        )

    def _fit_trees(
        self, grower: TreeGrower, n_samples: int, checkpoint_dir: Folder
    ) -> FitResult:
        spark = checkpoint_dir.spark
        bins = grower.bins
        trees = []
        rounds = []
        if checkpoint := checkpoint_dir.latest():
            saved_rounds = sorted(
                (checkpoint / "rounds").read(TREE_ROUNDS_SCHEMA).collect()
            )
            trees = load_saved_trees(checkpoint_dir, bins)
            rounds = [BoostingRound(*row[1:]) for row in saved_rounds]
        rule = GrowthRule("gini", self.max_depth, learning_rate=self.learning_rate)
        booster = boost_trees(grower, rule, n_samples, tuple(trees), tuple(rounds))
        for tree, boosting_round in islice(booster, self.n_estimators - len(trees)):
            trees.append(tree)
            rounds.append(boosting_round)
            if len(trees) % SAVE_TREES_EVERY == 0:
                start = len(trees) - SAVE_TREES_EVERY
                nodes_df = create_small_dataframe(
                    spark,
                    trees_to_node_rows(trees[start:], bins, start),
                    TREE_NODES_SCHEMA,
                )
                tables = {"nodes": nodes_df, "rounds": tree_rounds_to_df(spark, rounds)}
                (checkpoint_dir / len(trees)).publish(methodcaller("fill", tables))
        model = TreeModel.of("logit", 0.0, trees or [Tree()], bins)
        return FitResult(model, {"rounds": tree_rounds_to_df(spark, rounds)})
