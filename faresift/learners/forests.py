"""Decision trees, random forests and extra trees. Categories are ordinal-encoded in sorted order.

Spark ML's trees are limited to depth 30, merge leaves that predict the same class, and have neither
a minimum node size nor cost-complexity pruning, so these learners use the library's `TreeGrower`.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from faresift.learners.base import FitResult, Learner, TrainingSet, resolve_count
from faresift.learners.bins import SEARCH_BINS, BinningConfig
from faresift.learners.blocks import Block
from faresift.learners.growth import TreePlan
from faresift.learners.models import TreeModel
from faresift.learners.rules import IMPURITIES, GrowthRule
from faresift.settings import (
    FRACTION_OR_COUNT,
    BOOLEAN,
    NON_NEGATIVE,
    one_of,
    validated_field,
    int_at_least,
)
from faresift.sources.folders import Folder


@dataclass(frozen=True)
class LabelSampler:
    """Per-row (sample, fraud) counts for a training set, or a bootstrap sample of `size` rows."""

    pool: str
    size: int | None = None
    seed: tuple[int, ...] = ()

    def __call__(self, block: Block) -> np.ndarray:
        counts = block.draw(self.pool, self.size, self.seed, replace=True)
        return np.array([counts, counts * block.label], float)


@dataclass(frozen=True)
class DecisionTree(Learner):
    """A single tree whose leaves predict their fraud rate. Row counts include resampled duplicates.

    `min_impurity_decrease` applies to the impurity decrease weighted by the node's fraction of the
    rows. Split thresholds are exact; `max_bins` only sets the initial resolution of the search.
    """

    name: ClassVar[str] = "decision_tree"
    random_cuts: ClassVar[bool] = False

    criterion: str = validated_field("gini", one_of(*IMPURITIES))
    max_depth: int = validated_field(5, int_at_least(1))
    min_samples_split: int = validated_field(2, int_at_least(2))
    min_samples_leaf: int = validated_field(1, int_at_least(1))
    min_impurity_decrease: float = validated_field(0.0, NON_NEGATIVE)
    ccp_alpha: float = validated_field(0.0, NON_NEGATIVE)
    max_bins: int = validated_field(SEARCH_BINS, int_at_least(2))
    random_state: int = validated_field(42, int_at_least(0))

    @property
    def rule(self) -> GrowthRule:
        return GrowthRule(
            self.criterion,
            self.max_depth,
            min_samples_split=self.min_samples_split,
            min_samples_leaf=self.min_samples_leaf,
            min_impurity_decrease=self.min_impurity_decrease,
            ccp_alpha=self.ccp_alpha,
            random_cuts=self.random_cuts,
        )

    def plans(
        self,
        pool: str,
        pool_size: int,
        n_features: int,
        features: frozenset[int] | None = None,
    ) -> list[TreePlan]:
        """Return a plan for each tree to grow, using all `n_features` or only `features`."""
        return [TreePlan(self.rule, LabelSampler(pool), features=features)]

    def fit(self, data: TrainingSet, progress: Folder | None = None) -> FitResult:
        plans = self.plans(
            "copies", data.sizes["resampled"].total, len(data.spec.features)
        )
        with data.grower(BinningConfig(self.max_bins)) as grower:
            return FitResult(TreeModel.of("mean", 0.0, grower.grow(plans), grower.bins))


TUNED_TREE = DecisionTree(
    criterion="entropy",
    max_depth=50,
    min_samples_split=1000,
    min_samples_leaf=20,
    min_impurity_decrease=0.0001,
)


@dataclass(frozen=True)
class RandomForest(DecisionTree):
    """An average of trees, each fitted on `max_samples` rows with `max_features` per split."""

    name: ClassVar[str] = "random_forest"

    n_estimators: int = validated_field(10, int_at_least(1))
    bootstrap: bool = validated_field(True, BOOLEAN)
    max_samples: float | int | None = validated_field(0.5, FRACTION_OR_COUNT)
    max_features: str | float | int | None = validated_field("sqrt", FRACTION_OR_COUNT)

    def plans(
        self,
        pool: str,
        pool_size: int,
        n_features: int,
        features: frozenset[int] | None = None,
    ) -> list[TreePlan]:
        n_candidates = resolve_count(
            self.max_features, n_features if features is None else len(features)
        )
        n_samples = resolve_count(self.max_samples, pool_size)
        rule = self.rule
        plans = []
        for tree_idx in range(self.n_estimators):
            seed = (self.random_state, tree_idx)
            sampler = (
                LabelSampler(pool, n_samples, seed)
                if self.bootstrap
                else LabelSampler(pool)
            )
            plans.append(TreePlan(rule, sampler, seed, features, n_candidates))
        return plans


@dataclass(frozen=True)
class ExtraTrees(RandomForest):
    """A forest that splits on the best of one random threshold per feature (Geurts et al., 2006)."""

    name: ClassVar[str] = "extra_trees"
    random_cuts: ClassVar[bool] = True

    bootstrap: bool = validated_field(False, BOOLEAN)
    max_samples: float | int | None = validated_field(7000, FRACTION_OR_COUNT)
    max_features: str | float | int | None = validated_field(1.0, FRACTION_OR_COUNT)
