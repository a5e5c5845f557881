"""Split criteria and stopping conditions for tree growth.

Per-row statistics are (count, fraud count) for classification trees and (count, gradient, hessian)
for boosted trees. Rules operate on their sums, given as one column or as a matrix of columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from faresift.learners.trees import depth

# Per-row gains within this tolerance are tied. Ties go to the first feature, then the lowest threshold.
TIE_TOLERANCE = 1e-12
EPSILON = 1e-150

IMPURITIES = ("gini", "entropy")


@dataclass(frozen=True)
class GrowthRule:
    """Hyperparameters that determine split gains, stopping conditions and leaf values.

    `criterion` is gini, entropy, squared_error (of the gradients) or newton (second-order, after
    Chen and Guestrin, 2016).
    """

    criterion: str
    max_depth: int
    max_leaves: int | None = None
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    min_impurity_decrease: float = 0.0
    ccp_alpha: float = 0.0
    random_cuts: bool = False
    learning_rate: float = 1.0
    min_gain: float = 0.0
    min_hessian: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    max_set_size: int = 64
    min_category_rows: int = 1
    category_smoothing: float = 1.0

    @property
    def is_exact(self) -> bool:
        """Whether every distinct value is a split candidate. Second-order trees split only between bins."""
        return self.criterion != "newton"

    def gains(
        self, child_sums: np.ndarray, total: np.ndarray, checked: bool = True
    ) -> np.ndarray:
        """Return the gain of splitting each column of `child_sums` off from `total`.

        If `checked`, splits that violate `min_samples_leaf` or `min_hessian` get -inf.
        """
        sibling_sums = total[:, None] - child_sums
        gains = self.cost(total) - self.cost(child_sums) - self.cost(sibling_sums)
        if checked:
            gains[
                np.minimum(child_sums[0], sibling_sums[0]) < self.min_samples_leaf
            ] = -np.inf
            if self.min_hessian:
                gains[np.minimum(child_sums[2], sibling_sums[2]) < self.min_hessian] = (
                    -np.inf
                )
        return gains

    def cost(self, sums: np.ndarray) -> np.ndarray:
        """Return the loss of a leaf with these sums, up to a constant."""
        n_rows = np.maximum(sums[0], EPSILON)
        if self.criterion == "gini":
            return 2 * sums[1] * np.clip(n_rows - sums[1], 0, n_rows) / n_rows
        if self.criterion == "entropy":
            class_counts = np.array([sums[1], n_rows - sums[1]])
            return -(
                class_counts * np.log2(np.maximum(class_counts / n_rows, EPSILON))
            ).sum(axis=0)
        if self.criterion == "squared_error":
            return -np.square(sums[1]) / np.maximum(n_rows, np.abs(sums[1]))
        return (
            -0.5 * np.square(self._pull(sums)) / np.maximum(sums[2] + self.l2, EPSILON)
        )

    def leaf_value(self, sums: np.ndarray) -> float:
        if self.criterion in IMPURITIES:
            return sums[1] / sums[0]
        regularized_hessian = sums[2] + self.l2
        return (
            -self.learning_rate * self._pull(sums) / regularized_hessian
            if regularized_hessian > EPSILON
            else 0.0
        )

    def may_split(self, node: int, sums: Sequence[float]) -> bool:
        if self.criterion in IMPURITIES:
            is_splittable = 0 < sums[1] < sums[0]
        else:
            is_splittable = sums[2] >= 2 * self.min_hessian
        has_min_samples = sums[0] >= max(
            self.min_samples_split, 2 * self.min_samples_leaf
        )
        return is_splittable and has_min_samples and depth(node) < self.max_depth

    def is_worthwhile(self, gain: float, n_root_rows: float) -> bool:
        impurity_decrease = gain / n_root_rows
        if self.criterion in IMPURITIES:
            return impurity_decrease >= self.min_impurity_decrease - np.finfo(float).eps
        return (
            impurity_decrease >= self.min_impurity_decrease
            and gain > self.min_gain + TIE_TOLERANCE
        )

    def _pull(self, sums: np.ndarray) -> np.ndarray:
        """Return the gradient sum, soft-thresholded by the L1 penalty."""
        return sums[1] - np.clip(sums[1], -self.l1, self.l1) if self.l1 else sums[1]
