import numpy as np
import pytest

from faresift.operators import curves, encoding
from faresift.operators.encoding import CategoryDictionary
from faresift.operators.scaling import Scaler
from faresift.queries import evaluation, features
from faresift.runtime import create_small_dataframe
from faresift.schema import TICKET_SPEC, FeatureSpec
from faresift.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows
from tests.tables import NAN, read


@pytest.mark.parametrize(
    "constant_bytes, broadcast_bytes", [(9999, 9999), (0, 9999), (0, 0)]
)
def test_all_lookup_strategies_return_same_codes(
    spark, monkeypatch, constant_bytes, broadcast_bytes
):
    monkeypatch.setattr(encoding, "CONSTANT_BYTES", constant_bytes)
    schema = "row_id int, `the word` string"
    train_df = create_small_dataframe(
        spark, enumerate(["2", "10", "10", "", 'a"\\']), schema
    )
    entries = CategoryDictionary.fit(train_df, ["the word"]).entries
    dictionary = CategoryDictionary(entries, ("the word",), broadcast_bytes)
    new_df = create_small_dataframe(
        spark, enumerate(["", "10", "2", 'a"\\', None, "2 "]), schema
    )
    assert [code for _, code in sorted(dictionary.encode(new_df).collect())] == [
        0,
        1,
        2,
        3,
        4,
        -1,
    ]
    assert [row.hot_slots for row in sorted(dictionary.one_hot(new_df).collect())][
        3:
    ] == [[3], [], []]


def test_shuffle_join_matches_broadcast_join_for_multiple_dictionaries(
    spark, awkward, as_if_large
):
    columns = TICKET_SPEC.categorical[:3]
    df = read_table(spark, awkward, "tickets").select("row_id", *columns)
    broadcast = CategoryDictionary.fit(df, columns)
    shuffled = CategoryDictionary(broadcast.entries, columns, broadcast_bytes=0)
    assert_same_rows(shuffled.encode(df).collect(), broadcast.encode(df).collect())


@pytest.mark.parametrize("method", ["standard", "maxabs"])
def test_scaling_is_idempotent(spark, awkward, method):
    df = (
        read_table(spark, awkward, "tickets")
        .select("row_id", *TICKET_SPEC.numeric)
        .repartition(7)
    )
    scaled_df = Scaler.fit(df, TICKET_SPEC.numeric).scale(df, method)
    rescaled_df = Scaler.fit(scaled_df, TICKET_SPEC.numeric).scale(scaled_df, method)
    assert_same_rows(rescaled_df.collect(), scaled_df.collect())
    assert {row.frais_dossier for row in scaled_df.collect()} == {
        0.0 if method == "standard" else 1.0
    }


@pytest.mark.parametrize(
    "schema, complaint",
    [
        ("row_id int, a string, fraud int", "missing"),
        (
            "row_id int, a string, x int, fraud int, note string",
            "without a declared role",
        ),
        ("row_id int, a string, x string, fraud int", "type"),
    ],
)
def test_feature_spec_rejects_mismatched_schema(spark, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        FeatureSpec(("a",), ("x",)).conform(create_small_dataframe(spark, [], schema))


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_cardinality_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    values = read(data_dir)[list(TICKET_SPEC.features)]
    exact = values.nunique(dropna=False).to_dict() | {
        "all_features": len(values.drop_duplicates())
    }
    estimates = dict(features.approx_feature_cardinality(spark, data_dir).collect())
    assert estimates == pytest.approx(exact, rel=0.03)


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_quantile_edges_are_observed_values_at_expected_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    numeric_pdf = read(data_dir)[list(TICKET_SPEC.numeric)].dropna(axis=1, how="all")
    edges = (
        features.approx_quantile_bins(spark, data_dir).toPandas().sort_values("edge_no")
    )
    assert edges.feature.value_counts().to_dict() == dict.fromkeys(numeric_pdf, 254)
    for name, group in edges.groupby("feature"):
        values = np.sort(numeric_pdf[name].dropna())
        quantile = group.edge_no / 255
        assert group.edge.isin(values).all() and group.edge.is_monotonic_increasing
        assert (group.n_values == len(values)).all()
        assert (values.searchsorted(group.edge) / len(values) <= quantile + 0.001).all()
        assert (
            values.searchsorted(group.edge, "right") / len(values) >= quantile - 0.001
        ).all()


@pytest.fixture(scope="module")
def hard_scores(spark):
    """Return synthetic edge-case scores: narrow range, heavy ties, small sample and single class."""
    rng = np.random.default_rng(5)
    fraud = (rng.random(30_000) < 0.1).astype(int)
    signal = rng.normal(fraud)
    groups = {"narrow": 0.4 + 1e-9 * signal, "tied": (signal > 0) / 2}
    groups["few"] = 0.5 + signal[:23] / 20
    rows = [
        (name, *pair) for name, scores in groups.items() for pair in zip(fraud, scores)
    ]
    rows += [("calm", 0, 0.3), ("grim", 1, 0.3)]
    return create_small_dataframe(
        spark, rows, "g string, fraud int, score double"
    ).repartition(8)


def test_approximate_auc_is_within_error_bound(hard_scores):
    exact_df = curves.summarise_points(
        curves.operating_points(hard_scores, ["g"]), ["g"]
    )
    expected = {
        row.g: (row.n_fraud, row.n_legit, row.auc) for row in exact_df.collect()
    }
    estimates = {
        row.g: row[1:] for row in curves.approximate_auc(hard_scores, ["g"]).collect()
    }
    assert estimates == {
        g: pytest.approx(row, abs=0.0012) for g, row in expected.items()
    }


def test_approximate_roc_points_are_within_error_bound(hard_scores):
    scores = hard_scores.toPandas()
    points = (
        curves.approximate_roc_points(hard_scores, ["g"])
        .toPandas()
        .sort_values("fpr_pct")
    )
    assert points.g.value_counts().to_dict() == {"narrow": 99, "tied": 99, "few": 99}
    for name, curve in points.groupby("g"):
        group = scores[scores.g == name]
        legit, fraud = (
            group.score[group.fraud == label].to_numpy() for label in (0, 1)
        )
        thresholds = curve.threshold.to_numpy()[:, None]
        target_fpr = curve.fpr_pct / 100
        assert (
            curve.threshold.isin(legit).all()
            and curve.threshold.is_monotonic_decreasing
        )
        assert ((legit > thresholds).mean(axis=1) <= target_fpr + 0.002).all()
        assert ((legit >= thresholds).mean(axis=1) >= target_fpr - 0.002).all()
        assert np.allclose(curve.fpr, (legit >= thresholds).mean(axis=1), atol=0.002)
        assert np.allclose(curve.tpr, (fraud >= thresholds).mean(axis=1), atol=0.002)


def test_auc_matches_area_under_roc_curve(spark, small):
    curve = evaluation.roc_curve(spark, small).toPandas().sort_values(["fp", "tp"])
    areas = {
        key: np.trapezoid(group.tpr, group.fpr)
        for key, group in curve.groupby(evaluation.GROUP_KEYS)
    }
    auc_rows = evaluation.roc_auc(spark, small).fillna(NAN).collect()
    assert {row[:2]: row.auc for row in auc_rows} == pytest.approx(areas, nan_ok=True)


def test_training_set_is_encoded_scaled_and_oversampled(spark, awkward):
    tickets = read(awkward)
    result = (
        features.prepare_training_set(spark, awkward).toPandas().set_index("row_id")
    )
    assert sorted(result.index) == sorted(tickets.row_id[tickets.fraud.isin([0, 1])])
    codes = brute_force.encode(tickets).set_index("row_id")
    columns = list(TICKET_SPEC.categorical)
    assert (result[columns] == codes.loc[result.index, columns]).all(axis=None)
    scaled = result[list(TICKET_SPEC.numeric)].astype(float).fillna(0)
    assert np.allclose(scaled, brute_force.standardise(tickets).loc[result.index])
    copies = result.groupby(["subset_name", "fraud"]).copies.sum()
    assert (
        copies["test"].sum() == 0 and copies["train", 1] == 2 * copies["train", 0] // 5
    )
