from collections import Counter

import numpy as np
import pandas as pd
import pytest
from faresift.queries import sampling
from faresift.schema import TICKET_SPEC
from faresift.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows
from tests.tables import filter_labelled, read

POINTS_SCHEMA = "row_id bigint, fraud int, is_query boolean, point array<double>"

parametrize_datasets = pytest.mark.parametrize("tables", ["medium", "awkward"])


def lookup_pair_values(matrix: pd.DataFrame, row_ids, column_ids) -> np.ndarray:
    return matrix.to_numpy()[
        matrix.index.get_indexer(row_ids), matrix.columns.get_indexer(column_ids)
    ]


def fifth_neighbour_distance(distances: pd.DataFrame) -> pd.Series:
    return pd.Series(np.sort(distances.to_numpy())[:, 4], distances.index)


def fraud_points(tickets: pd.DataFrame) -> pd.DataFrame:
    return brute_force.standardise(tickets).loc[tickets.row_id[tickets.fraud == 1]]


def assert_exact_neighbours(actual: pd.DataFrame, points: pd.DataFrame) -> None:
    distances = brute_force.pairwise_distances(points.sort_index())
    k = min(5, len(points) - 1)
    actual = actual.sort_values(["row_id", "distance", "neighbour_id"])
    assert actual.neighbour_no.tolist() == list(range(1, k + 1)) * len(points)
    assert not actual.duplicated(["row_id", "neighbour_id"]).any()
    assert np.allclose(
        actual.distance,
        lookup_pair_values(distances, actual.row_id, actual.neighbour_id),
    )
    assert np.allclose(actual.distance, np.sort(distances.to_numpy())[:, :k].ravel())


@parametrize_datasets
def test_fraud_neighbours_are_exact(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    actual = sampling.fraud_nearest_neighbours(spark, tables_dir).toPandas()
    assert_exact_neighbours(actual, fraud_points(read(tables_dir)))


@parametrize_datasets
def test_mixed_smote_uses_categorical_distance_and_neighbour_mode(
    spark, request, tables
):
    tables_dir = request.getfixturevalue(tables)
    tickets = read(tables_dir)
    synthetic = sampling.smote_mixed_oversample(spark, tables_dir).toPandas()
    points = fraud_points(tickets)
    categories = tickets.set_index("row_id").loc[
        points.index, list(TICKET_SPEC.categorical)
    ]
    distances = brute_force.pairwise_distances(
        points, categories, points.std(ddof=0).median()
    )
    pairs = synthetic.explode("neighbour_ids")
    max_distance = 1.1 * fifth_neighbour_distance(distances)[pairs.base_id].to_numpy()
    assert (
        lookup_pair_values(distances, pairs.base_id, pairs.neighbour_ids)
        <= max_distance
    ).mean() >= 0.97
    for row in synthetic.drop_duplicates("base_id").itertuples():
        assert (
            row.neighbour_id in row.neighbour_ids and len(set(row.neighbour_ids)) == 5
        )
        for category, values in zip(
            row.categories, categories.loc[row.neighbour_ids].to_numpy().T
        ):
            assert Counter(values)[category] == max(Counter(values).values())


def test_smote_is_independent_of_input_partitioning(spark, medium, tmp_path):
    read_table(spark, medium, "tickets").repartition(7).write.parquet(
        f"{tmp_path}/tickets.parquet"
    )
    assert_same_rows(
        *(sampling.smote_oversample(spark, x).collect() for x in (medium, tmp_path))
    )


def test_adasyn_generates_more_samples_near_majority_class(spark, small):
    tickets = read(small)
    result = sampling.adasyn_oversample(spark, small).toPandas()
    labels = filter_labelled(tickets).set_index("row_id").fraud
    all_distances = brute_force.pairwise_distances(
        brute_force.standardise(tickets).loc[labels.index]
    )
    n_required = 2 * (labels == 0).sum() // 5 - labels.sum()
    weights = result.n_legit_near / result.n_legit_near.sum()
    assert np.allclose(result.n_synthetic, n_required * weights, atol=0.5)
    points = fraud_points(tickets)
    fraud_distances = brute_force.pairwise_distances(points)
    assert sorted(result.row_id) == sorted(points.index)
    for row in result.itertuples():
        assert (
            row.n_legit_near
            == 5 - labels[all_distances[row.row_id].nsmallest(5).index].sum()
        )
        assert len(row.new_points) == row.n_synthetic
        base_point = points.loc[row.row_id]
        base_distances = fraud_distances[row.row_id].nsmallest(5)
        for sample in map(np.array, row.new_points):
            sample_distances = np.linalg.norm(
                points.loc[base_distances.index] - sample, axis=1
            )
            assert np.isclose(
                np.linalg.norm(sample - base_point) + sample_distances, base_distances
            ).any()
