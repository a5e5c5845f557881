"""AdaBoost rounds: estimator weights and the boosting loop for trees deeper than stumps."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from faresift.learners.blocks import Block
from faresift.learners.growth import TreeGrower, TreePlan
from faresift.learners.rules import TIE_TOLERANCE, GrowthRule
from faresift.learners.trees import Tree
from faresift.runtime import create_small_dataframe

TREE_ROUNDS_SCHEMA = "round_no int, n_leaves int, weighted_error double, alpha double"
# Sample weights are integers with roughly this total, so their sums and differences are exact.
TOTAL_WEIGHT = 2.0**50


class BoostingRound(NamedTuple):
    n_leaves: int
    weighted_error: float
    alpha: float


def evaluate_leaves(
    leaf_weights: Sequence[Sequence[float]], learning_rate: float
) -> tuple[list[int], float, float] | None:
    """Return (classes, weighted error, estimator weight) from per-leaf (non-fraud, fraud) weights.

    Each leaf predicts its weighted majority class, or 0 on a tie. Returns None if the predictions
    are no better than chance.
    """
    classes = [
        int(fraud > legit * (1 + TIE_TOLERANCE)) for legit, fraud in leaf_weights
    ]
    misclassified_weight = sum(
        weights[1 - predicted] for weights, predicted in zip(leaf_weights, classes)
    )
    error = float(misclassified_weight / sum(map(sum, leaf_weights)))
    if error >= 0.5 - TIE_TOLERANCE:
        return None
    return (
        classes,
        error,
        learning_rate * math.log((1 - error) / error) if error else 1.0,
    )


def log_weight_normalizer(error: float, alpha: float) -> float:
    """Return the log of the factor by which reweighting scales the total sample weight.

    Weights are multiplied by exp(alpha / 2) for misclassified rows and divided by it for the rest.
    """
    return math.log(error * math.exp(alpha) + 1 - error) - alpha / 2


def tree_rounds_to_df(
    spark: SparkSession, rounds: Sequence[BoostingRound]
) -> DataFrame:
    return create_small_dataframe(
        spark,
        [(round_no, *stats) for round_no, stats in enumerate(rounds, 1)],
        TREE_ROUNDS_SCHEMA,
    )


def boost_trees(
    grower: TreeGrower,
    rule: GrowthRule,
    n_samples: int,
    trees: Sequence[Tree],
    rounds: Sequence[BoostingRound],
) -> Iterator[tuple[Tree, BoostingRound]]:
    """Resume boosting from the completed `trees` and `rounds`, yielding each new tree and round.

    Stops when a tree has zero error or is no better than chance. A tree's leaves hold its vote in
    log-odds, and its split gains are normalised to sum to its estimator weight.
    """
    if not n_samples or any(stats.weighted_error == 0 for stats in rounds):
        return
    log_scale = math.log(n_samples / TOTAL_WEIGHT)
    log_scale += sum(
        log_weight_normalizer(stats.weighted_error, stats.alpha) for stats in rounds
    )
    while True:
        grower.blocks.update(
            partial(_reweight_block, [tree.bare() for tree in trees], log_scale)
        )
        (grown_tree,) = grower.grow([TreePlan(rule, _get_stored_weights)])
        leaves = grown_tree.leaves()
        leaf_weights = [
            (total - fraud, fraud) for total, fraud in map(grown_tree.sums.get, leaves)
        ]
        if (evaluation := evaluate_leaves(leaf_weights, rule.learning_rate)) is None:
            return
        classes, error, alpha = evaluation
        leaf_values = {
            leaf: alpha * (2 * predicted - 1)
            for leaf, predicted in zip(leaves, classes)
        }
        total_gain = sum(grown_tree.gains[node] for node in grown_tree.splits) or 1.0
        gains = {
            node: alpha * grown_tree.gains[node] / total_gain
            for node in grown_tree.splits
        }
        tree = Tree(
            grown_tree.splits,
            gains,
            dict.fromkeys(grown_tree.splits, 0.0) | leaf_values,
        )
        yield tree, BoostingRound(len(leaves), error, alpha)
        if error == 0:
            return
        trees, log_scale = [tree], log_scale + log_weight_normalizer(error, alpha)


def _reweight_block(
    added: Sequence[Tree], log_scale: float, block: Block
) -> dict[str, object]:
    margin = np.zeros(len(block.label)) if block.margin is None else block.margin
    margin = sum((tree.predict(block.inputs) for tree in added), margin)
    weights = block.copies["copies"] * np.ceil(
        np.exp((0.5 - block.label) * margin - log_scale)
    )
    return {
        "margin": margin,
        "statistics": [np.array([weights, weights * block.label])],
    }


def _get_stored_weights(block: Block) -> np.ndarray:
    return block.statistics[0]
