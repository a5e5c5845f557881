"""Tests for learners on high-cardinality columns that far exceed the initial histogram size."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faresift.learners import blocks
from faresift.learners.adaboost import AdaBoost
from faresift.learners.blocks import Blocks
from faresift.learners.boosting import (
    GradientBoosting,
    LeafwiseBoosting,
    NewtonBoosting,
)
from faresift.learners.forests import DecisionTree
from faresift.learners.models import sigmoid
from faresift.learners.network import EmbeddingNetwork
from faresift.learners.trees import ROOT
from faresift.operators import dealing
from faresift.plans.preparation import prepare
from faresift.schema import FeatureSpec
from faresift.settings import Preparation
from faresift.sources.folders import Folder
from tests.brute_force import find_least_squares_split

NUMERIC_SPEC = FeatureSpec((), ("x", "y"))
DESKS_SPEC = FeatureSpec(("desk",), ())
N_DESKS = 60_000


def prepare_dataset(spark, data_dir, spec, columns, fraud):
    table = pa.table(
        {"row_id": np.arange(len(fraud)), **columns, "fraud": fraud.astype(np.int32)}
    )
    pq.write_table(table, data_dir / "tickets.parquet")
    return prepare(
        spark, data_dir, data_dir, Preparation(test_share=0.01, fraud_ratio=0), spec
    ).data


@pytest.fixture(scope="module")
def numbers(spark, tmp_path_factory):
    rng = np.random.default_rng(0)
    x, y = rng.lognormal(size=(2, 120_000))
    y[::9] = np.nan
    fraud = rng.random(len(x)) < 0.05 + 0.4 * (x > 1.2345) + 0.3 * (y < 0.4321)
    return prepare_dataset(
        spark, tmp_path_factory.mktemp("numbers"), NUMERIC_SPEC, {"x": x, "y": y}, fraud
    )


@pytest.fixture(scope="module")
def desks(spark, tmp_path_factory):
    """Return a dataset where 10,000 desks have 16 tickets each and all fraud is in 20 desks with 14."""
    desk = np.repeat(np.arange(N_DESKS), [16] * 10_000 + [14] * 20 + [1] * 49_980)
    columns = {"desk": [f"{desk_id:05}" for desk_id in desk]}
    fraud = (desk >= 10_000) & (desk < 10_020)
    return prepare_dataset(
        spark, tmp_path_factory.mktemp("desks"), DESKS_SPEC, columns, fraud
    )


def to_arrays(data):
    table = data.subset("train").toArrow()
    return (
        table,
        table.select(NUMERIC_SPEC.numeric).to_pandas().to_numpy(),
        table["fraud"].to_numpy(),
    )


def assert_optimal_splits(model, tree, features, targets, node=ROOT):
    if split := tree.splits.get(node):
        feature_idx, threshold = find_least_squares_split(
            features, targets, np.ones(len(targets))
        )
        assert model.features[split.feature] == NUMERIC_SPEC.numeric[feature_idx]
        assert split.threshold == pytest.approx(threshold, abs=1e-14)
        left_mask = features[:, feature_idx] <= threshold
        for child, mask in ((2 * node, left_mask), (2 * node + 1, ~left_mask)):
            assert_optimal_splits(model, tree, features[mask], targets[mask], child)


def test_decision_tree_finds_exact_splits_on_high_cardinality_features(numbers):
    model, (_, features, labels) = DecisionTree(max_depth=3).fit(
        numbers
    ).model, to_arrays(numbers)
    assert len(model.trees[0].splits) == 7
    assert_optimal_splits(model, model.trees[0], features, labels)


def test_gradient_boosting_finds_exact_splits_on_high_cardinality_features(
    spark, numbers, tmp_path
):
    learner = GradientBoosting(n_estimators=3, max_depth=2, subsample=1.0)
    model = learner.fit(numbers, Folder(spark, tmp_path)).model
    table, features, labels = to_arrays(numbers)
    for tree, margin in zip(
        model.trees, [model.base_margin, *model.staged_margins(table)]
    ):
        assert len(tree.splits) >= 2
        assert_optimal_splits(model, tree, features, labels - sigmoid(margin))


def test_adaboost_stumps_are_exact_and_aggregation_is_distributed(
    spark, numbers, tmp_path, monkeypatch
):
    for module in (dealing, blocks):
        monkeypatch.setattr(module, "MAX_PARTITION_ROWS", 1800)
    original_aggregate = Blocks.aggregate
    max_key_fractions = []

    def spy_aggregate(store, summarise, *args):
        results = original_aggregate(store, summarise, *args)
        assert store.n_partitions > blocks.FAN_IN
        if summarise.func.__name__ == "_pattern_sums":
            sizes = [len(keys) for keys, _ in results.values()]
            max_key_fractions.append(max(sizes) / sum(sizes))
        return results

    monkeypatch.setattr(Blocks, "aggregate", spy_aggregate)
    rounds = (
        AdaBoost(4).fit(numbers, Folder(spark, tmp_path)).tables["rounds"].collect()
    )
    assert len(rounds) == 4 and max(max_key_fractions) < 0.1
    _, features, labels = to_arrays(numbers)
    weights = np.ones(len(labels))
    for _, feature, threshold, left, right, error, alpha in rounds:
        feature_idx, expected = find_least_squares_split(features, labels, weights)
        assert (feature, threshold) == (
            NUMERIC_SPEC.numeric[feature_idx],
            pytest.approx(expected, abs=1e-14),
        )
        misclassified = (
            np.where(features[:, feature_idx] <= threshold, left, right) != labels
        )
        assert error == pytest.approx(np.average(misclassified, weights=weights))
        weights *= np.exp(alpha * misclassified)


@pytest.mark.parametrize(
    "settings",
    [NewtonBoosting(1, min_child_weight=0.1), LeafwiseBoosting(1)],
    ids=lambda x: x.name,
)
def test_booster_splits_on_categories_outside_the_10_000_most_frequent(
    spark, desks, tmp_path, settings
):
    root = settings.fit(desks, Folder(spark, tmp_path)).model.nodes(spark).first()
    assert root.left_values == [str(code) for code in range(10_000, 10_020)]


def test_each_category_gets_a_distinct_embedding(spark, desks, tmp_path):
    learner = EmbeddingNetwork(units=(4,), activation="tanh", epochs=1, batch_size=512)
    codes, vectors = learner.fit(desks, Folder(spark, tmp_path)).model.embeddings[
        "desk"
    ]
    assert len(codes) == len(np.unique(vectors, axis=0)) == N_DESKS
    initial = learner.architecture([N_DESKS], 0).initial(learner.random_state)[
        "embeddings"
    ][0]
    deltas = np.abs(vectors - initial).max(axis=1)
    unseen_codes = np.setdiff1d(range(N_DESKS), desks.subset("train").toArrow()["desk"])
    assert len(unseen_codes) and not deltas[unseen_codes].any()
    assert (deltas > 1e-6).mean() > 1 - 1.5 * learner.validation_share
