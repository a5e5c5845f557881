"""Test tree learners against brute-force references on data with missing values and duplicates."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from faresift.learners import adaboost, blocks, boosting, growth, search
from faresift.learners.adaboost import AdaBoost
from faresift.learners.bins import Bins
from faresift.learners.blocks import Block, Blocks
from faresift.learners.boosting import (
    GradientBoosting,
    GradientSampler,
    LeafwiseBoosting,
    NewtonBoosting,
)
from faresift.learners.exact import fit_exact_stumps
from faresift.learners.forests import DecisionTree, ExtraTrees, RandomForest
from faresift.learners.models import trees_to_node_rows, sigmoid
from faresift.learners.reweighting import boost_trees
from faresift.learners.rules import GrowthRule
from faresift.learners.trees import ROOT
from faresift.operators import dealing
from faresift.operators.dealing import ShardOffset
from faresift.plans.preparation import prepare
from faresift.runtime import create_small_dataframe
from faresift.settings import Preparation
from faresift.sources.folders import Folder
from faresift.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows, is_close
from tests.tables import NAN, TOY_SPEC, read, write_toy_tickets


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = write_toy_tickets(tmp_path_factory.mktemp("toy"))
    return prepare(
        spark, data_dir, data_dir, Preparation(validation_share=0.2), TOY_SPEC
    ).data


@pytest.fixture(scope="module")
def train(data):
    return data.subset("train").toArrow()


@pytest.fixture
def progress(spark, tmp_path):
    return Folder(spark, tmp_path)


def to_arrays(table):
    features = table.select(TOY_SPEC.features).to_pandas().to_numpy(float)
    return features, table["fraud"].to_numpy(), table["copies"].to_numpy()


def nodes_of(fitted):
    return list(trees_to_node_rows(fitted.model.trees, fitted.model.bins))


def test_bins_are_exact_up_to_max_bins_then_use_quantiles(spark):
    values = [*range(100), *[None, NAN] * 200]
    df = create_small_dataframe(spark, zip(values, [7] * 500), "x double, code int")
    assert not Bins.fit(df, ["x", "code"], max_bins=100).coarse
    coarse_bins = Bins.fit(df, ["x", "code"], ["code"], max_bins=4)
    assert coarse_bins.coarse == {0} and coarse_bins.features[0].high.tolist() == [
        24,
        49,
        74,
        99,
    ]
    new_rows = pa.table({"x": [None, NAN, -5, 25, 100], "code": [None, 7, 7, -1, 8]})
    assert coarse_bins.assign(new_rows).bins.tolist() == [
        [0, 0, 1, 2, 5],
        [0, 8, 8, 9, 9],
    ]


@pytest.mark.parametrize(
    "settings",
    [
        DecisionTree(),
        DecisionTree("entropy", 50, 30, 7, 0.002),
        DecisionTree("gini", 40, min_samples_leaf=25),
    ],
)
@pytest.mark.parametrize("max_bins", [2, 16, 8192])
def test_decision_tree_matches_brute_force(
    data, train, monkeypatch, settings, max_bins
):
    monkeypatch.setattr(search, "RANGES", 3)
    model = replace(settings, max_bins=max_bins).fit(data).model
    (tree,) = model.trees
    splits = {
        node: (TOY_SPEC.features.index(model.features[split.feature]), split.threshold)
        for node, split in tree.splits.items()
    }
    node_rows = [
        (node, *splits.get(node, (None, None)), *tree.sums[node])
        for node in tree.nodes()
    ]
    assert_same_rows(
        node_rows, brute_force.fit_classification_tree(*to_arrays(train), settings)
    )


@pytest.mark.parametrize(
    "values, labels, expected",
    [
        ([1, 2, 3], [0, 0, 1], [(1, "x", 2.5, 0, 1, 0.0, 1.0)]),
        ([1, 1, 2, 2, 3, 3], [0, 1, 0, 1, 0, 1], []),
        ([1, 1, None], [0, 0, 1], []),
        ([], [], []),
    ],
)
@pytest.mark.parametrize("max_bins", [2, 8])
def test_boosting_stops_on_perfect_or_uninformative_stump(
    spark, values, labels, expected, max_bins
):
    df = create_small_dataframe(
        spark, zip(range(9), values, labels), "row_id bigint, x double, fraud int"
    )
    assert fit_exact_stumps(df, ["x"], max_bins=max_bins).collect() == expected


@pytest.mark.parametrize(
    "learning_rate, max_watched, max_bins",
    [(1.0, 36, 8192), (0.5, 2, 8192), (1.0, 36, 16)],
)
def test_adaboost_matches_brute_force_regardless_of_max_watched(
    data, train, progress, monkeypatch, learning_rate, max_watched, max_bins
):
    monkeypatch.setattr(adaboost, "MAX_WATCHED", max_watched)
    fitted = AdaBoost(120, learning_rate, max_bins).fit(data, progress)
    features, labels, weights = to_arrays(train)
    stumps = list(
        brute_force.fit_adaboost_stumps(features, labels, weights, 120, learning_rate)
    )
    expected = [
        (round_no, TOY_SPEC.features[index], *rest)
        for round_no, (index, *rest) in enumerate(stumps, 1)
    ]
    assert_same_rows(fitted.tables["rounds"].collect(), expected)
    expected_margin = sum(
        alpha * (2 * np.where(features[:, index] <= threshold, left, right) - 1)
        for index, threshold, left, right, _, alpha in stumps
    )
    assert np.allclose(fitted.model.margin(train), expected_margin)


@pytest.mark.parametrize(
    "max_depth, learning_rate, max_bins", [(3, 1.0, 8192), (2, 0.5, 16)]
)
def test_adaboost_with_deeper_trees_matches_brute_force_after_resume(
    data, train, progress, monkeypatch, max_depth, learning_rate, max_bins
):
    monkeypatch.setattr(adaboost, "SAVE_TREES_EVERY", 2)
    AdaBoost(5, learning_rate, max_bins, max_depth).fit(data, progress)
    assert sorted(progress.numbers()) == [2, 4]
    fitted = AdaBoost(7, learning_rate, max_bins, max_depth).fit(data, progress)
    rounds = list(
        brute_force.fit_adaboost_trees(*to_arrays(train), 7, max_depth, learning_rate)
    )
    expected = [(round_no, *result[:3]) for round_no, result in enumerate(rounds, 1)]
    assert_same_rows(fitted.tables["rounds"].collect(), expected)
    expected_margin = sum(
        alpha * (2 * predicted - 1) for *_, alpha, predicted in rounds
    )
    assert np.allclose(fitted.model.margin(train), expected_margin)


@pytest.mark.parametrize(
    "values, labels, expected",
    [
        ([1, 2, 3], [0, 1, 0], [(3, 0.0, 1.0)]),
        ([1, 1, 2, 2], [0, 1, 0, 1], []),
        ([], [], []),
    ],
)
def test_boosting_stops_on_perfect_or_uninformative_tree(
    spark, values, labels, expected
):
    schema = "row_id bigint, x double, fraud int, copies int"
    df = create_small_dataframe(spark, zip(range(9), values, labels, [1] * 9), schema)
    with growth.TreeGrower.on(df, len(values), Bins.fit(df, ["x"])) as grower:
        rounds = boost_trees(grower, GrowthRule("gini", 2), len(values), [], [])
        assert [round_stats for _, round_stats in rounds] == expected


def test_leafwise_trees_match_exhaustive_best_first_search(data, train, progress):
    settings = LeafwiseBoosting(
        n_estimators=3,
        num_leaves=7,
        min_data_in_leaf=1,
        reg_lambda=1e-9,
        category_smoothing=0,
        max_bins=1000,
    )
    features, labels, weights = to_arrays(train)
    margin = np.full(len(labels), np.log((weights @ labels) / (weights @ (1 - labels))))
    for staged_margin in settings.fit(data, progress).model.staged_margins(train):
        p = sigmoid(margin)
        gradient = weights * (p - labels)
        hessian = weights * p * (1 - p)
        for leaf_rows in brute_force.grow_leafwise_tree(
            features, 2, gradient, hessian, 1e-9, 7
        ):
            margin[leaf_rows] -= (
                0.1 * gradient[leaf_rows].sum() / hessian[leaf_rows].sum()
            )
        assert np.allclose(staged_margin, margin)


def test_newton_boosting_applies_regularisation_to_leaves(data, train, progress):
    settings = NewtonBoosting(
        1, reg_alpha=2.0, reg_lambda=5, min_child_weight=8, gamma=1
    )
    model = settings.fit(data, progress).model
    _, labels, weights = to_arrays(train)
    p = sigmoid(model.base_margin)
    leaf_values = model.margin(train) - model.base_margin
    assert min(model.trees[0].gains.values()) > 1
    for leaf_value in set(leaf_values) - {0}:
        weights_in_leaf = weights * (leaf_values == leaf_value)
        residual_sum = weights_in_leaf @ (labels - p)
        hessian_sum = p * (1 - p) * weights_in_leaf.sum()
        assert hessian_sum >= 8
        assert leaf_value == pytest.approx(
            0.3 * (residual_sum - 2 * np.sign(residual_sum)) / (hessian_sum + 5)
        )


def test_first_gradient_boosting_tree_matches_gini_tree_splits(data, progress):
    boosted = GradientBoosting(n_estimators=1, max_depth=3, subsample=1.0).fit(
        data, progress
    )
    gini_tree = DecisionTree(max_depth=3).fit(data)
    assert [node[:4] for node in nodes_of(boosted)] == [
        node[:4] for node in nodes_of(gini_tree)
    ]


def test_heavy_pruning_yields_constant_model(data, progress):
    assert (
        len(
            nodes_of(
                GradientBoosting(n_estimators=1, ccp_alpha=0.5).fit(data, progress)
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "settings", [ExtraTrees(n_estimators=3), DecisionTree(max_bins=4)]
)
def test_random_and_coarse_splits_route_values_and_bins_consistently(
    data, train, settings
):
    model = settings.fit(data).model
    _, labels, weights = to_arrays(train)
    assert len({tree.splits[ROOT].threshold for tree in model.trees}) == len(
        model.trees
    )
    for tree in model.trees:
        scores = tree.predict(model.bins.assign(train))
        for score in set(scores):
            mask = scores == score
            assert score == pytest.approx(
                np.average(labels[mask], weights=weights[mask])
            )


@pytest.mark.parametrize(
    "settings",
    [
        ExtraTrees(n_estimators=3),
        RandomForest(n_estimators=3),
        GradientBoosting(4, 0.3),
    ],
)
def test_exact_trees_are_independent_of_max_bins(data, progress, settings):
    coarse_fit = replace(settings, max_bins=3).fit(data, progress)
    assert is_close(nodes_of(coarse_fit), nodes_of(settings.fit(data, progress)))


@pytest.mark.parametrize(
    "settings", [LeafwiseBoosting(3, min_data_in_leaf=5), GradientBoosting(3)]
)
def test_histogram_subtraction_does_not_change_trees(
    data, progress, monkeypatch, settings
):
    expected = nodes_of(settings.fit(data, progress))
    monkeypatch.setattr(growth, "KEPT_BYTES", 0)
    assert nodes_of(settings.fit(data, progress)) == expected


def test_monitoring_validation_loss_does_not_change_trees(data, progress):
    settings = NewtonBoosting(n_estimators=2, learning_rate=0.1, max_bins=8)
    monitored_fit = replace(settings, early_stopping_rounds=5).fit(data, progress)
    assert is_close(nodes_of(monitored_fit), nodes_of(settings.fit(data, progress)))


def test_forest_trees_use_different_bootstrap_samples_of_half_the_rows(data):
    root_sums = [tree.sums[ROOT] for tree in RandomForest().fit(data).model.trees]
    assert {n_rows for n_rows, _ in root_sums} == {data.sizes["resampled"].total // 2}
    assert len(set(root_sums)) > 3


def test_one_side_sampling_preserves_large_gradients_and_total_weight():
    n_rows = 20_000
    margin = np.linspace(-3, 3, 20_000)
    copies = {"copies": np.ones(n_rows, int)}
    offsets = {"copies": ShardOffset(0, n_rows)}
    block = Block(None, np.zeros(n_rows), copies, offsets, margin)
    counts, gradient, _ = GradientSampler(None, (1,), (0.2, 0.1))(block)
    weights = (gradient / sigmoid(margin)).round(9)
    assert (weights[-4000:] == 1).all() and set(weights[:-4000]) == {0, 8}
    assert counts.sum() == pytest.approx(0.3 * n_rows, rel=0.03)


@pytest.mark.parametrize("settings", [RandomForest(max_depth=3), AdaBoost(8)])
def test_shuffle_aggregation_matches_driver_aggregation(
    data, progress, monkeypatch, settings
):
    monkeypatch.setattr(dealing, "MIN_PARTITION_ROWS", 100)
    monkeypatch.setattr(dealing, "HAND_ROWS", 70)
    expected = nodes_of(settings.fit(data, progress))
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    monkeypatch.setattr(growth, "TASK_BYTES", 50_000)
    assert is_close(nodes_of(settings.fit(data, progress)), expected)


def test_boosting_recovers_from_eviction_of_all_cached_blocks(
    spark, data, progress, monkeypatch
):
    settings = GradientBoosting(n_estimators=6, max_depth=2)
    expected = nodes_of(settings.fit(data, progress))
    original_aggregate = Blocks.aggregate

    def unpersist_and_aggregate(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_aggregate(*args)

    monkeypatch.setattr(blocks, "CHECKPOINT_EVERY", 3)
    monkeypatch.setattr(Blocks, "aggregate", unpersist_and_aggregate)
    assert is_close(nodes_of(settings.fit(data, progress)), expected)


@pytest.mark.parametrize(
    "settings",
    [
        AdaBoost(7),
        GradientBoosting(n_estimators=7, max_depth=2, max_bins=9),
        NewtonBoosting(n_estimators=7, max_depth=2, num_parallel_tree=2, subsample=0.8),
        LeafwiseBoosting(
            n_estimators=7, num_leaves=3, top_rate=0.3, early_stopping_rounds=9
        ),
    ],
    ids=lambda settings: settings.name,
)
def test_boosting_resumes_from_checkpoint(data, progress, monkeypatch, settings):
    for module in (adaboost, boosting):
        monkeypatch.setattr(module, "SAVE_EVERY", 2)
    expected = nodes_of(settings.fit(data, progress / "whole"))
    replace(settings, n_estimators=5).fit(data, progress / "stopped")
    assert (progress / "stopped").numbers() == [2, 4]
    assert is_close(nodes_of(settings.fit(data, progress / "stopped")), expected)


def test_early_stopping_keeps_best_round(data, progress):
    settings = LeafwiseBoosting(
        learning_rate=0.8, min_data_in_leaf=5, early_stopping_rounds=3
    )
    fitted = settings.fit(data, progress)
    history = fitted.tables["loss_history"].toPandas()
    (best,) = history[history.is_best].itertuples()
    assert best.val_loss == history.val_loss.min() and len(history) == best.round_no + 3
    assert (
        history.train_loss.is_monotonic_decreasing
        and len(fitted.model.trees) == best.round_no
    )
    validation = data.subset("validation").toArrow()
    scores = fitted.model.score(validation)
    labels = validation["fraud"].to_numpy()
    assert -np.log(np.where(labels, scores, 1 - scores)).mean() == pytest.approx(
        best.val_loss
    )
