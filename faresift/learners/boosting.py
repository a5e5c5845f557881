"""Gradient-boosted trees with log loss: first-order, second-order and leaf-wise variants."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby, islice
from typing import ClassVar

import numpy as np

from faresift.learners.base import FitResult, Learner, TrainingSet, resolve_count
from faresift.learners.bins import SEARCH_BINS, BinningConfig, Bins, narrowed
from faresift.learners.blocks import Block, Blocks
from faresift.learners.growth import TreeGrower, TreePlan
from faresift.learners.history import LossHistory, mean_loss
from faresift.learners.models import TreeModel, margin_loss, trees_to_node_rows, sigmoid
from faresift.learners.rules import GrowthRule
from faresift.learners.trees import Tree
from faresift.runtime import run_in_parallel, create_small_dataframe
from faresift.schema import TREE_NODES_SCHEMA
from faresift.settings import (
    FRACTION_OR_COUNT,
    BOOLEAN,
    NONE,
    NON_NEGATIVE,
    POSITIVE,
    POSITIVE_FRACTION,
    Preparation,
    one_of,
    validated_field,
    int_at_least,
)
from faresift.sources.folders import Folder
from faresift.sources.models import collect_model_table, read_nodes

SAVE_EVERY = 20
# Gradients and hessians are rounded to multiples of this step. Sums over millions of rows are then
# exact, so histogram subtraction leaves no floating-point error in small nodes.
QUANTIZATION_STEP = 2.0**-30


@dataclass(frozen=True)
class GradientSampler:
    """Samples the training rows for one tree and returns their (count, gradient, hessian).

    Draws `size` rows without replacement, or all rows if None. With `one_side` = (top_rate,
    other_rate), applies gradient-based one-side sampling (GOSS; Ke et al., 2017): the top fraction
    by absolute gradient plus a reweighted random fraction from the remaining rows. Each block is a
    random sample of the table, so the top fraction is selected per block.
    """

    size: int | None = None
    seed: tuple[int, ...] = ()
    one_side: tuple[float, float] | None = None

    def __call__(self, block: Block) -> np.ndarray:
        return _gradients(*self.draw(block), block.margin, block.label)

    def draw(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's sample count and gradient weight."""
        weights = counts = narrowed(
            block.draw("copies", self.size, self.seed, replace=False)
        )
        if self.one_side and counts.any():
            top_rate, other_rate = self.one_side
            gradient = sigmoid(block.margin) - block.label
            rng = block.random("copies", *self.seed)
            order = np.lexsort((rng.random(len(counts)), -np.abs(gradient)))
            is_top = np.zeros(len(counts), bool)
            is_top[order] = counts[order].cumsum() <= top_rate * counts.sum()
            counts = np.where(
                is_top, counts, rng.binomial(counts, other_rate / (1 - top_rate))
            )
            weights = np.where(is_top, counts, counts * (1 - top_rate) / other_rate)
        return counts, weights


def _gradients(
    counts: np.ndarray, weights: np.ndarray, margin: np.ndarray, label: np.ndarray
) -> np.ndarray:
    p = sigmoid(margin)
    return np.array([counts, weights * (p - label), weights * p * (1 - p)])


def _quantize_gradients(*arrays: np.ndarray) -> np.ndarray:
    stats = _gradients(*arrays)
    stats *= 1 / QUANTIZATION_STEP
    return np.multiply(np.rint(stats, out=stats), QUANTIZATION_STEP, out=stats)


@dataclass(frozen=True)
class Booster(Learner):
    """Adds trees one round at a time, starting from the log-odds of the resampled rows.

    With `early_stopping_rounds`, training monitors the validation loss, stops after that many
    rounds without improvement and keeps the model from the best round.
    """

    shares_passes: ClassVar[bool] = True

    n_estimators: int = validated_field(100, int_at_least(1))
    learning_rate: float = validated_field(0.1, POSITIVE)
    max_depth: int = validated_field(6, int_at_least(1))
    max_features: str | float | int | None = validated_field(1.0, FRACTION_OR_COUNT)
    subsample: float = validated_field(1.0, POSITIVE_FRACTION)
    max_bins: int = validated_field(255, int_at_least(2))
    early_stopping_rounds: int | None = validated_field(None, int_at_least(1) | NONE)
    random_state: int = validated_field(42, int_at_least(0))

    @property
    def rule(self) -> GrowthRule:
        raise NotImplementedError

    @property
    def splits_sets(self) -> bool:
        return False

    @property
    def trees_per_round(self) -> int:
        return 1

    def sample(self, n_rows: int, seed: tuple[int, ...]) -> GradientSampler:
        if self.subsample == 1:
            return GradientSampler()
        return GradientSampler(resolve_count(self.subsample, n_rows), seed)

    def fit(self, data: TrainingSet, checkpoint_dir: Folder) -> FitResult:
        return _fit_boosters([(self, checkpoint_dir)], data, self._binning(data))[0]

    @classmethod
    def fit_together(
        cls, fits: Sequence[tuple[Booster, Folder]], data: TrainingSet
    ) -> list[FitResult]:
        """Fit several boosters, sharing each round's passes among those with the same binning."""
        binnings = [booster._binning(data) for booster, _ in fits]
        groups = defaultdict(list)
        for binning, fit in zip(binnings, fits):
            groups[binning].append(fit)
        jobs = [
            partial(_fit_boosters, group, data, binning)
            for binning, group in groups.items()
        ]
        results_by_binning = dict(
            zip(groups, run_in_parallel(data.rows.sparkSession, jobs))
        )
        return [results_by_binning[binning].pop(0) for binning in binnings]

    def _binning(self, data: TrainingSet) -> BinningConfig:
        eval_subsets = ("validation",) if self.early_stopping_rounds else ()
        if not set(eval_subsets) <= set(data.sizes):
            raise ValueError("early stopping needs a validation share")
        if self.rule.is_exact:
            binning = BinningConfig.for_rounds(self.max_bins)
        else:
            binning = BinningConfig(self.max_bins, is_exact=False)
        nominal = tuple(data.spec.categorical) if self.splits_sets else ()
        return binning._replace(nominal=nominal, held_out=eval_subsets)


class _BoosterState:
    """One booster's trees and loss history. Its per-block state is keyed by `number`."""

    def __init__(
        self, number: int, booster: Booster, checkpoint_dir: Folder, bins: Bins
    ) -> None:
        self.number = number
        self.booster = booster
        self._progress = checkpoint_dir
        self._bins = bins
        self.trees, self._history = _restore_checkpoint(checkpoint_dir, bins)

    @property
    def n_rounds(self) -> int:
        return len(self.trees) // self.booster.trees_per_round

    @property
    def is_done(self) -> bool:
        is_stalled = self._history.is_stalled(self.booster.early_stopping_rounds)
        return is_stalled or self.n_rounds >= self.booster.n_estimators

    @property
    def seeds(self) -> list[tuple[int, ...]]:
        """One seed for each tree in the next round."""
        round_seed = self.booster.random_state, self.n_rounds + 1
        return [
            (*round_seed, tree_no) for tree_no in range(self.booster.trees_per_round)
        ]

    def plan(self, seed: tuple[int, ...]) -> TreePlan:
        max_features = resolve_count(
            self.booster.max_features, len(self._bins.features)
        )
        sampler = _CachedSampler(self.number, seed[-1])
        return TreePlan(
            self.booster.rule, sampler, seed, None, max_features, _quantize_gradients
        )

    def end_round(self, blocks: Blocks) -> None:
        if self.booster.early_stopping_rounds:
            self._history.add(*_compute_losses(blocks, self.number))
        if (
            self.n_rounds % SAVE_EVERY == 0
            and self.n_rounds < self.booster.n_estimators
        ):
            first_tree_no = len(self.trees) - SAVE_EVERY * self.booster.trees_per_round
            _save_checkpoint(
                self._progress / self.n_rounds,
                self.trees,
                first_tree_no,
                self._bins,
                self._history,
            )

    def result(self, base_margin: float) -> FitResult:
        trees, tables = self.trees, {}
        if self.booster.early_stopping_rounds:
            trees = trees[: self._history.best_step * self.booster.trees_per_round]
            tables["loss_history"] = self._history.to_frame(
                self._progress.spark, "round_no"
            )
        return FitResult(TreeModel.of("logit", base_margin, trees, self._bins), tables)


def _fit_boosters(
    boosters: Sequence[tuple[Booster, Folder]],
    data: TrainingSet,
    binning: BinningConfig,
) -> list[FitResult]:
    n_legit, n_fraud = data.sizes["resampled"]
    base_margin = math.log((n_fraud or 0.5) / (n_legit or 0.5))
    with data.grower(binning) as grower:

        def begin_round(new_trees: Mapping[_BoosterState, Sequence[Tree]]) -> None:
            updates = {}
            for state, trees in new_trees.items():
                samplers = [
                    state.booster.sample(n_legit + n_fraud, seed)
                    for seed in state.seeds
                ]
                updates[state.number] = [tree.bare() for tree in trees], samplers
            grower.blocks.update(partial(_compute_next_state, updates, base_margin))

        states = [
            _BoosterState(fit_no, *fit, grower.bins)
            for fit_no, fit in enumerate(boosters)
        ]
        begin_round({state: state.trees for state in states})
        while active := [state for state in states if not state.is_done]:
            tree_iter = iter(
                grower.grow(
                    [state.plan(seed) for state in active for seed in state.seeds]
                )
            )
            new_trees = {
                state: list(islice(tree_iter, state.booster.trees_per_round))
                for state in active
            }
            for state, trees in new_trees.items():
                state.trees += trees
            begin_round(new_trees)
            for state in active:
                state.end_round(grower.blocks)
    return [state.result(base_margin) for state in states]


@dataclass(frozen=True)
class _CachedSampler:
    """Returns the sample cached for one tree at the start of the round, with margins and labels.

    Gradients are not cached: computing them for the required rows is cheaper than reading them all.
    """

    fit_no: int
    tree_no: int

    def __call__(self, block: Block) -> tuple[np.ndarray, ...]:
        sample = block.statistics[self.fit_no][self.tree_no]
        return *sample, block.margin[self.fit_no], block.label


def _compute_next_state(
    steps: Mapping[int, tuple[Sequence[Tree], Sequence[GradientSampler]]],
    base_margin: float,
    block: Block,
) -> dict[str, object]:
    """Add each fit's new trees to its margins and draw its samples, storing shared samples once."""
    margins = {}
    samples = {}
    draw_cached = cache(lambda sampler: sampler.draw(block))
    for fit_no, (new_trees, samplers) in steps.items():
        prev_margin = (
            block.margin[fit_no]
            if block.margin
            else np.full(len(block.label), base_margin)
        )
        margins[fit_no] = sum(
            (tree.predict(block.inputs) for tree in new_trees), prev_margin
        )
        fit_block = block._replace(margin=margins[fit_no])
        samples[fit_no] = [
            sampler.draw(fit_block) if sampler.one_side else draw_cached(sampler)
            for sampler in samplers
        ]
    return {"margin": margins, "statistics": samples}


def _compute_losses(blocks: Blocks, fit_no: int) -> list[float | None]:
    """Return the mean log loss of the training rows and of the held-out rows."""

    def sum_losses(block: Block) -> list[tuple[str, np.ndarray]]:
        loss = margin_loss(block.margin[fit_no], block.label)
        return [
            (count_col, np.array([loss @ n, n.sum()]))
            for count_col, n in block.copies.items()
        ]

    totals = blocks.aggregate(sum_losses, sum, 512 * blocks.n_partitions)
    return [mean_loss(totals.get(count_col)) for count_col in ("copies", "held_out")]


def _save_checkpoint(
    path: Folder,
    trees: Sequence[Tree],
    first_tree_no: int,
    bins: Bins,
    history: LossHistory,
) -> None:
    nodes_df = create_small_dataframe(
        path.spark,
        trees_to_node_rows(trees[first_tree_no:], bins, first_tree_no),
        TREE_NODES_SCHEMA,
    )
    path.publish(
        lambda target: target.fill(
            {"nodes": nodes_df, "losses": history.to_frame(path.spark)}
        )
    )


def load_saved_trees(checkpoint_dir: Folder, bins: Bins) -> list[Tree]:
    """Load the trees from the `nodes` table of every numbered checkpoint. At least one must exist."""
    table = collect_model_table(
        (checkpoint_dir / "[0-9]*/nodes").read(TREE_NODES_SCHEMA)
    )
    nodes_by_tree = groupby(
        read_nodes(table.sort_by("tree_no")), lambda node: node.tree_no
    )
    return [Tree.from_rows(nodes, bins) for _, nodes in nodes_by_tree]


def _restore_checkpoint(
    checkpoint_dir: Folder, bins: Bins
) -> tuple[list[Tree], LossHistory]:
    latest = checkpoint_dir.latest()
    if latest is None:
        return [], LossHistory()
    return load_saved_trees(checkpoint_dir, bins), LossHistory.from_frame(
        (latest / "losses").read()
    )


@dataclass(frozen=True)
class GradientBoosting(Booster):
    """Stochastic gradient boosting (Friedman, 2002): least-squares trees, Newton-step leaf values."""

    name: ClassVar[str] = "gradient_boosting"

    learning_rate: float = validated_field(1.0, POSITIVE)
    max_depth: int = validated_field(5, int_at_least(1))
    subsample: float = validated_field(0.7, POSITIVE_FRACTION)
    max_bins: int = validated_field(SEARCH_BINS, int_at_least(2))
    min_samples_split: int = validated_field(2, int_at_least(2))
    min_samples_leaf: int = validated_field(1, int_at_least(1))
    min_impurity_decrease: float = validated_field(0.0, NON_NEGATIVE)
    ccp_alpha: float = validated_field(0.0, NON_NEGATIVE)

    @property
    def rule(self) -> GrowthRule:
        return GrowthRule(
            "squared_error",
            self.max_depth,
            min_samples_split=self.min_samples_split,
            min_samples_leaf=self.min_samples_leaf,
            min_impurity_decrease=self.min_impurity_decrease,
            ccp_alpha=self.ccp_alpha,
            learning_rate=self.learning_rate,
        )


@dataclass(frozen=True)
class NewtonBoosting(Booster):
    """Regularised second-order boosting (Chen and Guestrin, 2016) with level-wise tree growth.

    `gamma` is the gain that a split must exceed, `min_child_weight` is the minimum hessian sum per
    leaf, and `reg_alpha` and `reg_lambda` are the L1 and L2 penalties on leaf values.
    With `enable_categorical`, categorical splits use sets of at most `max_set_size` categories.
    """

    name: ClassVar[str] = "newton_boosting"

    n_estimators: int = validated_field(10, int_at_least(1))
    learning_rate: float = validated_field(0.3, POSITIVE)
    gamma: float = validated_field(0.0, NON_NEGATIVE)
    min_child_weight: float = validated_field(1.0, NON_NEGATIVE)
    reg_alpha: float = validated_field(0.0, NON_NEGATIVE)
    reg_lambda: float = validated_field(1.0, NON_NEGATIVE)
    num_parallel_tree: int = validated_field(1, int_at_least(1))
    enable_categorical: bool = validated_field(True, BOOLEAN)
    max_set_size: int = validated_field(64, int_at_least(1))

    @property
    def splits_sets(self) -> bool:
        return self.enable_categorical

    @property
    def trees_per_round(self) -> int:
        return self.num_parallel_tree

    @property
    def rule(self) -> GrowthRule:
        return GrowthRule(
            "newton",
            self.max_depth,
            learning_rate=self.learning_rate / self.num_parallel_tree,
            min_gain=self.gamma,
            min_hessian=self.min_child_weight,
            l1=self.reg_alpha,
            l2=self.reg_lambda,
            max_set_size=self.max_set_size,
            category_smoothing=self.reg_lambda,
        )


@dataclass(frozen=True)
class LeafwiseBoosting(Booster):
    """Second-order boosting with leaf-wise (best-first) growth and gradient-based row sampling.

    Categorical splits use sets of at most `max_set_size` categories. `category_smoothing` shrinks
    the mean gradient of rare categories, and is also the minimum row count for inclusion in a set.
    """

    name: ClassVar[str] = "leafwise_boosting"
    preparation: ClassVar[Preparation] = Preparation(scaling="maxabs")

    max_depth: int = validated_field(100, int_at_least(1))
    num_leaves: int = validated_field(100, int_at_least(2))
    min_data_in_leaf: int = validated_field(50, int_at_least(1))
    min_child_weight: float = validated_field(0.001, NON_NEGATIVE)
    min_gain_to_split: float = validated_field(0.0, NON_NEGATIVE)
    reg_lambda: float = validated_field(0.1, NON_NEGATIVE)
    sample_strategy: str = validated_field("one_side", one_of("one_side", "bagging"))
    top_rate: float = validated_field(0.8, POSITIVE_FRACTION)
    other_rate: float = validated_field(0.2, POSITIVE_FRACTION)
    max_set_size: int = validated_field(32, int_at_least(1))
    category_smoothing: int = validated_field(10, int_at_least(0))

    def __post_init__(self) -> None:
        super().__post_init__()
        if self._sampled_share > 1:
            raise ValueError("top_rate and other_rate must not add up to more than 1")

    @property
    def _sampled_share(self) -> float:
        return round(self.top_rate + self.other_rate, 9)

    @property
    def splits_sets(self) -> bool:
        return True

    def sample(self, n_rows: int, seed: tuple[int, ...]) -> GradientSampler:
        if self.sample_strategy == "one_side" and self._sampled_share < 1:
            return GradientSampler(None, seed, (self.top_rate, self.other_rate))
        return super().sample(n_rows, seed)

    @property
    def rule(self) -> GrowthRule:
        return GrowthRule(
            "newton",
            self.max_depth,
            max_leaves=self.num_leaves,
            min_samples_leaf=self.min_data_in_leaf,
            learning_rate=self.learning_rate,
            min_gain=self.min_gain_to_split,
            min_hessian=self.min_child_weight,
            l2=self.reg_lambda,
            max_set_size=self.max_set_size,
            min_category_rows=self.category_smoothing,
            category_smoothing=self.category_smoothing,
        )
