import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from faresift.operators import dealing, resampling, splitting
from faresift.operators.dealing import ShardOffset
from faresift.operators.splitting import ClassSizes
from faresift.queries import sampling
from faresift.queries.shared import read_labelled_tickets
from tests.tables import read


def make_labelled_df(spark, n_legit, n_fraud):
    ids_df = spark.range(n_legit + n_fraud)
    return ids_df.selectExpr("id AS row_id", f"int(id < {n_fraud}) AS fraud")


def assert_uniform_sample(is_sampled: pd.Series, groups: pd.Series) -> None:
    n_sampled = is_sampled.groupby(groups).sum()
    sizes = is_sampled.groupby(groups).size()
    assert ((n_sampled - is_sampled.mean() * sizes).abs() <= 4 * sizes**0.5).all()


@pytest.mark.parametrize(
    "sizes, test",
    [
        ((0, 0), (0, 0)),
        ((1, 0), (1, 0)),
        ((5, 5), (1, 2)),
        ((10, 0), (3, 0)),
        ((93, 8), (29, 2)),
    ],
)
def test_split_sizes_round_as_documented(spark, sizes, test):
    df, subsets = splitting.split(make_labelled_df(spark, *sizes))
    assert subsets["test"] == test == ClassSizes.of(df.where("subset_name = 'test'"))


@given(st.integers(0, 10**13), st.integers(0, 10**12))
def test_per_class_rounding_error_is_at_most_one_row(n_legit, n_fraud):
    sizes = ClassSizes(n_legit, n_fraud)
    subsets = splitting.subset_sizes(sizes, 0.2, 0.1, per_class=True)
    for name, percent in (("test", 20), ("validation", 8), ("train", 72)):
        assert all(
            abs(100 * n_subset - percent * n) <= 100
            for n_subset, n in zip(subsets[name], sizes)
        )


def test_split_is_exact_with_multiple_scans(spark, monkeypatch):
    df = make_labelled_df(spark, 4000, 1001)
    expected, subsets = splitting.split(df, 0.2, 0.1)
    monkeypatch.setattr(splitting, "DIGIT_BITS", 3)
    actual, _ = splitting.split(df.repartition(5), 0.2, 0.1)
    assert sorted(actual.collect()) == sorted(expected.collect())
    assert subsets == {
        "test": (801, 200),
        "validation": (320, 80),
        "train": (2879, 721),
    }
    assert {
        name: ClassSizes.of(actual.where(f"subset_name = '{name}'")) for name in subsets
    } == subsets


def test_split_rejects_duplicate_ids_at_boundary(spark):
    with pytest.raises(ValueError, match="not unique"):
        splitting.split(spark.range(10).selectExpr("1L AS row_id", "0 AS fraud"))


@pytest.mark.parametrize("sizes", [(2, 1), (13, 4), (1004, 63)])
def test_fold_sizes_differ_by_at_most_one(spark, sizes):
    folds, _ = splitting.assign_folds(make_labelled_df(spark, *sizes))
    folds = folds.toPandas()
    for subset in (folds, folds[folds.fraud == 0], folds[folds.fraud == 1]):
        assert np.ptp(np.bincount(subset.fold_no, minlength=5)) <= 1


@given(
    st.lists(st.lists(st.integers(0, 60), max_size=6), min_size=1, max_size=5),
    st.floats(0, 1),
    st.booleans(),
)
def test_shard_samples_sum_to_requested_size(shards, fraction, replace):
    total = sum(map(sum, shards))
    sample_size = int(total * fraction * (3 if replace else 1))
    offset = 0
    n_sampled = 0
    for weights in (np.array(shard, int) for shard in shards):
        counts = ShardOffset(offset, total).draw(weights, sample_size, (1,), replace)
        assert not counts[weights == 0].any() and (replace or (counts <= weights).all())
        offset = offset + int(weights.sum())
        n_sampled = n_sampled + counts.sum()
    assert n_sampled == sample_size


def test_oversampling_draws_are_independent_and_partition_invariant(
    spark, medium, monkeypatch
):
    monkeypatch.setattr(dealing, "HAND_ROWS", 200)
    df = read_labelled_tickets(spark, medium).select("row_id", "fraud")
    sizes = ClassSizes.of(df)
    targets = resampling.oversampled_sizes(sizes)
    first, second = (
        resampling.oversample(input_df, sizes, targets)
        .toPandas()
        .set_index("row_id")
        .sort_index()
        for input_df in (df, df.repartition(13))
    )
    assert first.equals(second)
    assert tuple(first.groupby("fraud").copies.sum()) == (
        sizes.legit,
        2 * sizes.legit // 5,
    )
    variance = first.copies[first.fraud == 1].var()
    assert variance == pytest.approx(targets.fraud / sizes.fraud - 1, rel=0.15)


@pytest.mark.parametrize(
    "sizes, kept", [((100, 7), 17), ((10, 7), 10), ((10, 0), 0), ((0, 3), 0)]
)
def test_undersampling_keeps_all_fraud_rows_and_exact_legit_count(spark, sizes, kept):
    df, _ = resampling.undersample(make_labelled_df(spark, *sizes))
    assert ClassSizes.of(df.where("kept")) == (kept, sizes[1])


def test_tree_samples_have_exact_sizes_and_are_independent(spark, medium):
    samples = sampling.bootstrap_tree_samples(spark, medium).toPandas()
    counts = np.vstack(samples.bootstrap_counts)
    in_subsample = np.vstack(samples.in_subsample).astype(int)
    assert (counts.sum(axis=0) == len(samples) // 2).all()
    assert (in_subsample.sum(axis=0) == 7 * len(samples) // 10).all()
    assert np.allclose((counts == 0).mean(axis=0), math.exp(-0.5), atol=0.01)
    assert np.allclose(
        (in_subsample.T @ in_subsample)[np.triu_indices(10, 1)] / len(samples),
        0.49,
        atol=0.01,
    )
    assert_uniform_sample(pd.Series(in_subsample[:, 0]), samples.fraud)


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_goss_keeps_top_gradients_and_reweights_sampled_rows(
    spark, request, as_if_large, tables
):
    sample = sampling.gradient_one_side_sample(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    sample["ease"] = -sample.gradient.abs()
    for (top_pct, _), group in sample.sort_values(["ease", "row_id"]).groupby(
        ["top_pct", "scorer"]
    ):
        other_pct = dict(sampling.ONE_SIDE_SETTINGS)[top_pct]
        n_top = len(group) * top_pct // 100
        assert group.is_top.tolist() == [True] * n_top + [False] * (len(group) - n_top)
        sampled_weights = [(100 - top_pct) / other_pct] * (
            len(group) * other_pct // 100
        )
        assert group.weight[group.weight > 0].tolist() == [1] * n_top + sampled_weights
