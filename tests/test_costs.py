"""Tests of training cost: number of passes, bytes read and collected, and per-task work."""

import pickle
from dataclasses import replace
from itertools import batched
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, TaskContext

from faresift.learners import adaboost, blocks, growth
from faresift.learners.adaboost import AdaBoost
from faresift.learners.bins import (
    BinningConfig,
    Bins,
    BinnedColumns,
    HistogramLayout,
    NumericBins,
    narrowed,
)
from faresift.learners.blocks import Blocks
from faresift.learners.boosting import (
    GradientBoosting,
    LeafwiseBoosting,
    NewtonBoosting,
)
from faresift.learners.forests import RandomForest
from faresift.learners.growth import TreeGrower
from faresift.learners.histograms import Histogram
from faresift.learners.models import margin_loss
from faresift.learners.trees import ROOT, Split, Tree
from faresift.operators import dealing
from faresift.plans.preparation import prepare
from faresift.schema import FeatureSpec
from faresift.settings import Preparation
from faresift.sources.folders import Folder
from tests.compare import is_close
from tests.test_many_values import prepare_dataset
from tests.test_trees import nodes_of

PRICES_SPEC = FeatureSpec(("desk",), ("price", "days", "seats"))


@pytest.fixture(scope="module")
def price_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("prices")


@pytest.fixture(scope="module")
def prices(spark, price_folder):
    """Return a synthetic tickets dataset with about 20,000 distinct prices."""
    rng, n_rows = np.random.default_rng(0), 20_000
    price = rng.lognormal(size=n_rows)
    days, seats, desk = rng.integers(30, size=(3, n_rows))
    fraud = (
        rng.random(n_rows)
        < 0.05 + 0.3 * (price > 1.2) + 0.2 * (days < 9) + desk % 3 / 9
    )
    columns = {
        "desk": desk.astype(str),
        "price": price,
        "days": days / 1,
        "seats": seats / 1,
    }
    return prepare_dataset(spark, price_folder, PRICES_SPEC, columns, fraud)


@pytest.fixture
def progress(spark, tmp_path):
    return Folder(spark, tmp_path)


@pytest.fixture
def passes(monkeypatch):
    """Record the task count and bytes read per row for each pass over the blocks."""
    aggregate, pass_stats = Blocks.aggregate, []

    def spy(store, *args):
        results = aggregate(store, *args)
        n_bytes = aggregate(
            store, lambda block: [(0, len(pickle.dumps(block)))], sum, 0
        )[0]
        pass_stats.append(
            SimpleNamespace(
                n_tasks=store.n_partitions, row_bytes=n_bytes / store.n_rows
            )
        )
        return results

    monkeypatch.setattr(Blocks, "aggregate", spy)
    return pass_stats


def record_calls(monkeypatch, target, name):
    """Spy on a function and return a list that collects the positional arguments of each call."""
    original, calls = getattr(target, name), []

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_gradient_boosting_takes_one_lightweight_pass_per_level(
    prices, progress, passes
):
    booster = GradientBoosting(n_estimators=2, max_depth=2)
    fitted = booster.fit(prices, progress)
    assert len(passes) == 4 and max(stats.row_bytes for stats in passes) < 18
    refined = replace(booster, max_bins=99).fit(prices, progress)
    assert is_close(nodes_of(fitted), nodes_of(refined))


def test_early_stopping_reads_bins_and_few_raw_values(
    spark, prices, price_folder, progress, passes
):
    settings = Preparation(validation_share=0.1)
    data = prepare(spark, price_folder, price_folder, settings, PRICES_SPEC).data
    fitted = LeafwiseBoosting(2, num_leaves=6, early_stopping_rounds=5).fit(
        data, progress
    )
    assert max(stats.row_bytes for stats in passes) < 18
    validation = data.subset("validation").toArrow()
    expected = margin_loss(
        fitted.model.margin(validation), validation["fraud"].to_numpy()
    ).mean()
    (best,) = fitted.tables["loss_history"].filter("is_best").collect()
    assert best.val_loss == pytest.approx(expected, rel=1e-12)


def test_values_outside_bin_ranges_are_routed_by_threshold():
    bins = Bins((NumericBins("x", np.array([1.0, 5.0]), np.array([2.0, 6.0])),))
    table = pa.table({"x": [None, 0.0, 1.5, 3.0, 4.0, 5.0, 7.0]})
    columns = bins.assign(table)._replace(strays=bins.strays(table))
    tree = Tree(
        {ROOT: Split(0, False, *bins.features[0].cut_between(1, 2))}, {}, {2: 0, 3: 1}
    )
    assert columns.strays[0].tolist() == [1, 3, 4, 6]
    assert tree.predict(columns).tolist() == [1, 0, 0, 0, 1, 1, 1]


def test_stumps_on_high_cardinality_feature_need_no_bin_refinement(
    prices, progress, monkeypatch
):
    expected = (
        AdaBoost(8, max_bins=999).fit(prices, progress).tables["rounds"].collect()
    )
    refinement_calls = record_calls(monkeypatch, TreeGrower, "settle")
    assert is_close(
        AdaBoost(8).fit(prices, progress).tables["rounds"].collect(), expected
    )
    assert not refinement_calls


def test_deep_levels_use_histogram_subtraction_with_small_cache(
    prices, progress, monkeypatch
):
    booster = LeafwiseBoosting(1, num_leaves=30)
    pass_calls = record_calls(monkeypatch, TreeGrower, "_pass")
    expected = nodes_of(booster.fit(prices, progress))
    n_histograms = sum(len(jobs) for _, jobs, *_ in pass_calls)
    n_cells = sum(pass_calls[0][0].bins.layout.sizes)
    max_level_width = 2 * max(len(jobs) for _, jobs, *_ in pass_calls)
    monkeypatch.setattr(
        growth, "KEPT_BYTES", max_level_width * n_cells * growth.CELL_BYTES
    )
    pass_calls.clear()
    assert nodes_of(booster.fit(prices, progress)) == expected
    assert sum(len(jobs) for _, jobs, *_ in pass_calls) == n_histograms


def test_partial_histograms_of_large_table_are_not_collected(
    prices, progress, monkeypatch
):
    booster = NewtonBoosting(1, max_depth=3)
    collect = RDD.collect
    collected = []
    expected = nodes_of(booster.fit(prices, progress))

    def spy(rdd):
        collected.extend(results := collect(rdd))
        return results

    monkeypatch.setattr(blocks, "MANY_ROWS", 10_000)
    monkeypatch.setattr(blocks, "TINY_BYTES", 2500)
    monkeypatch.setattr(RDD, "collect", spy)
    assert nodes_of(booster.fit(prices, progress)) == expected
    assert collected and not any(isinstance(value, Histogram) for _, value in collected)


def test_block_packing_uses_one_task_per_partition_and_preserves_order(
    spark, monkeypatch
):
    monkeypatch.setattr(dealing, "HAND_ROWS", 100)
    n_cores = spark.sparkContext.defaultParallelism
    n_rows = 300 * n_cores
    df = spark.range(n_rows).selectExpr("id AS row_id", "0 AS fraud", "1 AS copies")
    with Blocks.pack(
        df, n_rows, ["copies"], lambda _: TaskContext.get().partitionId()
    ) as store:
        stored_blocks = store._blocks.collect()
    assert store.n_partitions == n_cores
    assert {block.inputs for block in stored_blocks} == set(
        range(dealing.partition_count(n_rows))
    )
    offsets = np.cumsum([0, *(len(block.label) for block in stored_blocks)]).tolist()
    assert [
        *(block.shares["copies"].before for block in stored_blocks),
        n_rows,
    ] == offsets


def test_shuffled_partial_aggregates_are_merged_incrementally(spark):
    def merge(partials):
        totals, peak_buffered = zip(*partials)
        return sum(totals), max(len(partials), *peak_buffered)

    rdd = spark.sparkContext.parallelize([("key", (1, 1))] * 9, 9)
    assert blocks._tree_reduce_by_key(rdd, merge).collect() == [("key", (9, 2))]


def build_tree_plans(data, feature_sets, forest):
    size = data.sizes["resampled"].total
    n_features = len(data.spec.features)
    forest_plans = [
        forest.plans("copies", size, n_features, frozenset(features))
        for features in feature_sets
    ]
    return [plan for plans in forest_plans for plan in plans]


def test_multi_pass_level_draws_each_sample_about_once(prices, monkeypatch):
    plans = build_tree_plans(
        prices, [{0}, {2}, {3}], RandomForest(n_estimators=6, max_depth=1)
    )
    monkeypatch.setattr(growth, "TASK_BYTES", 5 * 33 * growth.CELL_BYTES)
    pass_calls = record_calls(monkeypatch, TreeGrower, "_pass")
    with prices.grower(BinningConfig(64)) as grower:
        grower.grow(plans)
    n_draws = sum(
        len({plans[job.tree_no].sample for job in jobs}) for _, jobs, *_ in pass_calls
    )
    assert len(pass_calls) == 3 and n_draws == 6


def extract_tree_rules(trees):
    return [
        (tree.splits, {leaf: tree.values[leaf] for leaf in tree.leaves()})
        for tree in trees
    ]


def test_leave_one_feature_out_trees_share_histograms(prices, monkeypatch):
    forest = RandomForest(n_estimators=1, max_depth=2, max_features=2)
    plans = build_tree_plans(
        prices, [{0, 1, 2, 3} - {excluded} for excluded in range(4)], forest
    )
    pass_calls = record_calls(monkeypatch, TreeGrower, "_pass")
    with prices.grower(BinningConfig(64)) as grower:
        batched_trees = grower.grow(plans)
        assert [len(job.subject) for job in pass_calls[0][1]] == [3]
        assert extract_tree_rules(batched_trees) == extract_tree_rules(
            grower.grow([plan])[0] for plan in plans
        )


@pytest.mark.parametrize("features", [{0}, {2, 3}, {1, 2}])
def test_trees_on_few_features_route_each_distinct_combination_once(
    prices, monkeypatch, features
):
    plans = build_tree_plans(
        prices, [features], RandomForest(n_estimators=8, max_depth=3, max_features=2)
    )
    with prices.grower(BinningConfig(64)) as grower:
        stored_blocks = grower.blocks._blocks.collect()

    def aggregate_locally(_, summarise, merge, max_bytes, finish, batch_size):
        partials = (
            partial
            for batch in batched(stored_blocks, batch_size)
            for partial in summarise(batch)
        )
        return {
            key: finish(key, merged)
            for key, merged in blocks._merge_partition(merge, partials)
        }

    monkeypatch.setattr(Blocks, "aggregate", aggregate_locally)
    with monkeypatch.context() as patch:
        patch.setattr(growth, "FEW_FEATURES", 0)
        expected = extract_tree_rules(grower.grow(plans))
    monkeypatch.setattr(growth, "MANY_JOBS", 0)
    routing_calls = record_calls(monkeypatch, growth, "descend")
    assert extract_tree_rules(grower.grow(plans)) == expected
    n_combinations = (
        prices.rows.select(*(PRICES_SPEC.features[x] for x in features))
        .distinct()
        .count()
    )
    assert max(len(rows) for *_, rows in routing_calls) <= n_combinations


def test_batched_booster_fits_match_individual_fits(prices, progress):
    goss_booster = LeafwiseBoosting(2, num_leaves=2, top_rate=0.3)
    boosters = [
        goss_booster,
        GradientBoosting(1, max_depth=1),
        replace(goss_booster, learning_rate=1.0),
    ]
    boosters.append(NewtonBoosting(1, max_depth=2, num_parallel_tree=2, subsample=0.5))
    fits = [(booster, progress / i) for i, booster in enumerate(boosters)]
    batched_results = LeafwiseBoosting.fit_together(fits, prices)
    assert list(map(nodes_of, batched_results)) == [
        nodes_of(booster.fit(prices, path)) for booster, path in fits
    ]


def test_low_cardinality_features_are_aggregated_jointly(monkeypatch):
    rng = np.random.default_rng(0)
    sizes = (5, 900, 30, 4, 3)
    n_rows = 80_000
    bins = [narrowed(rng.integers(size, size=n_rows)) for size in sizes]
    rows = np.flatnonzero(rng.random(n_rows) < 0.9)
    statistics = rng.integers(1, 9, size=(3, len(rows))).astype(float)
    layout = HistogramLayout(sizes, (False,) * 5)
    update_sizes = []
    add_at = np.add.at
    with monkeypatch.context() as patch:
        add_spy = SimpleNamespace(
            at=lambda *args: update_sizes.append(len(args[1])) or add_at(*args)
        )
        patch.setattr(np, "add", add_spy)
        actual = Histogram.of(
            BinnedColumns(bins, {}, n_rows), statistics, rows, range(5), layout
        )
    expected = np.hstack(
        [
            [np.bincount(codes[rows], weights) for weights in statistics]
            for codes in bins
        ]
    )
    assert np.array_equal(actual.sums, expected) and sum(update_sizes) == 4 * len(rows)


def test_split_lookahead_reduces_passes_without_changing_stumps(
    prices, progress, monkeypatch
):
    monkeypatch.setattr(adaboost, "MAX_SUMS", 1 << 18)
    pass_calls = record_calls(monkeypatch, adaboost.StumpBooster, "_sum_weights")
    rounds = AdaBoost(60).fit(prices, progress).tables["rounds"].collect()
    n_passes = len(pass_calls)
    pass_calls.clear()
    monkeypatch.setattr(adaboost, "FORESEEN_ROUNDS", 0, raising=False)
    assert is_close(
        rounds, AdaBoost(60).fit(prices, progress).tables["rounds"].collect()
    )
    assert n_passes < 0.8 * len(pass_calls)


def test_main_path_of_unbalanced_tree_is_routed_without_copying_rows(monkeypatch):
    codes = narrowed(np.arange(20_000) % 200)
    splits = {
        2 ** (depth + 1) - 1: Split(0, False, members=np.array([depth + 1]))
        for depth in range(9)
    }
    tree = Tree(
        splits,
        values={2 * node: depth + 1 for depth, node in enumerate(splits)} | {1023: 0},
    )
    split_calls = record_calls(monkeypatch, Split, "goes_left")
    assert np.array_equal(
        tree.predict(BinnedColumns([codes], {}, len(codes))), codes * (codes < 10)
    )
    assert len(split_calls) == 9 and all(column is codes for _, column in split_calls)


@pytest.mark.parametrize("most_cells", [0, 1 << 14])
def test_high_cardinality_histograms_are_collected_only_for_large_nodes(
    prices, progress, monkeypatch, most_cells
):
    booster = NewtonBoosting(1, max_depth=4, max_bins=30_000)
    monkeypatch.setattr(growth, "KEPT_CELLS", most_cells, raising=False)
    aggregate, result_bytes = Blocks.aggregate, []

    def spy(*args):
        result_bytes.append(len(pickle.dumps(results := aggregate(*args))))
        return results

    monkeypatch.setattr(Blocks, "aggregate", spy)
    nodes = nodes_of(booster.fit(prices, progress))
    assert result_bytes[2] < 0.6 * result_bytes[0]
    monkeypatch.setattr(growth, "KEPT_BYTES", 0)
    assert nodes == nodes_of(booster.fit(prices, progress))
