"""Fit a Gini tree or boosted stumps on all input rows, with no train/test split or resampling."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresift.learners.adaboost import StumpBooster, stump_rounds_to_df
from faresift.learners.bins import SEARCH_BINS, Bins
from faresift.learners.forests import DecisionTree
from faresift.learners.growth import TreeGrower
from faresift.learners.trees import depth
from faresift.runtime import create_small_dataframe

RULES_SCHEMA = "node_no int, depth int, feature string, threshold double, n_tickets bigint, n_fraud bigint"


def fit_exact_tree(
    df: DataFrame,
    features: Sequence[str],
    max_depth: int = 5,
    max_bins: int = SEARCH_BINS,
) -> DataFrame:
    """Fit a Gini tree on labelled, encoded rows and return its rules. The root is node 1."""
    n_rows = df.count()
    bins = Bins.fit(df, features, max_bins=max_bins)
    plans = DecisionTree(max_depth=max_depth).plans("copies", n_rows, len(features))
    with TreeGrower.on(df.withColumn("copies", F.lit(1)), n_rows, bins) as grower:
        (tree,) = grower.grow(plans)
    rules = []
    for node in tree.nodes() if n_rows else ():
        split = tree.splits.get(node)
        split_fields = (
            (features[split.feature], split.threshold) if split else (None, None)
        )
        rules.append((node, depth(node), *split_fields, *map(round, tree.sums[node])))
    return create_small_dataframe(df.sparkSession, rules, RULES_SCHEMA)


def fit_exact_stumps(
    df: DataFrame,
    features: Sequence[str],
    n_rounds: int = 50,
    max_bins: int = SEARCH_BINS,
) -> DataFrame:
    """Fit AdaBoost stumps on labelled, encoded rows.

    Return each round's rule, weighted error and estimator weight.
    """
    bins = Bins.fit(df, features, max_bins=max_bins)
    with TreeGrower.on(df.withColumn("copies", F.lit(1)), df.count(), bins) as grower:
        return stump_rounds_to_df(
            df.sparkSession, islice(StumpBooster(grower), n_rounds)
        )
