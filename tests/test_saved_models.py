import shutil
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from faresift.plans import scoring
from faresift.sources import models
from tests import brute_force
from tests.compare import assert_same_rows
from tests.tables import read


def weakest_link_leaf_risks(nodes: dict[int, dict], alpha: float) -> dict[int, float]:
    """Return each leaf's risk after weakest-link (cost-complexity) pruning at the given alpha."""
    n_total = nodes[0]["n_legit"] + nodes[0]["n_fraud"]
    pruned = set()
    risk = {
        node_no: 2
        * node["n_legit"]
        * node["n_fraud"]
        / (node["n_legit"] + node["n_fraud"])
        / n_total
        for node_no, node in nodes.items()
    }

    def collect_leaves(node_no, effective_alphas):
        node = nodes[node_no]
        if node["feature"] is None or node_no in pruned:
            return [node_no]
        leaves = collect_leaves(node["left_no"], effective_alphas) + collect_leaves(
            node["right_no"], effective_alphas
        )
        effective_alphas[node_no] = (risk[node_no] - sum(map(risk.get, leaves))) / (
            len(leaves) - 1
        )
        return leaves

    while True:
        effective_alphas = {}
        remaining_leaves = collect_leaves(0, effective_alphas)
        if not alpha or min(effective_alphas.values(), default=9) > alpha:
            return {node_no: risk[node_no] for node_no in remaining_leaves}
        pruned.add(min(effective_alphas, key=effective_alphas.get))


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_pruning_matches_weakest_link_reference(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    trees = read(data_dir, "saved_models").query("model_name == 'decision_tree'")
    latest_model_filter = [("model_id", "=", trees.model_id[trees.version_no.idxmax()])]
    table = pq.read_table(data_dir / "tree_nodes.parquet", filters=latest_model_filter)
    nodes = {node["node_no"]: node for node in table.to_pylist()}
    tickets = pq.read_table(data_dir / "tickets.parquet").to_pylist()
    expected = []
    for alpha in scoring.CCP_ALPHAS:
        risks = weakest_link_leaf_risks(nodes, alpha)
        confusion = Counter(
            (
                ticket["fraud"],
                brute_force.find_leaf(ticket, nodes, risks)["node_value"] > 0.5,
            )
            for ticket in tickets
        )
        counts = confusion[1, 1], confusion[0, 1], confusion[0, 0], confusion[1, 0]
        expected.append((alpha, len(risks), sum(risks.values()), *counts))
    assert_same_rows(scoring.prune_tree(spark, data_dir, tmp_path).collect(), expected)
    stored_nodes = pd.read_parquet(tmp_path / "pruned/decision_tree/1/tree_nodes")
    assert stored_nodes.ccp_alpha.value_counts().to_dict() == {
        row[0]: 2 * row[1] - 1 for row in expected
    }


def test_rerun_replaces_scores_and_reports(spark, awkward, tmp_path):
    for _ in range(2):
        assert (
            scoring.score_tickets(spark, awkward, tmp_path, "mean").count() == 3 * 300
        )
    assert (
        tmp_path / "scores/mean/2/scores/model_name=random_forest/version_no=3"
    ).is_dir()
    scoring.evaluate_models(spark, awkward, tmp_path)
    report_names = {
        path.parent.name for path in tmp_path.glob("evaluation/1/*/model_name=adaboost")
    }
    assert {"confusion_matrix", "class_report", "metrics"} < report_names
    assert {"roc_curve", "precision_recall_curve"} < report_names


def test_scoring_rejects_missing_feature_column(spark, awkward, tmp_path):
    data_dir = shutil.copytree(awkward, tmp_path / "in")
    read(awkward).drop(columns="montant").to_parquet(data_dir / "tickets.parquet")
    for kind in ("logit", "network"):
        with pytest.raises(ValueError, match="montant"):
            scoring.score_tickets(spark, data_dir, tmp_path, kind)


def test_empty_registry_returns_empty_results(spark, awkward, tmp_path):
    data_dir = shutil.copytree(awkward, tmp_path / "in")
    registry_path = data_dir / "saved_models.parquet"
    pq.write_table(pq.read_schema(registry_path).empty_table(), registry_path)
    results = [
        scoring.score_tickets(spark, data_dir, tmp_path, "mean"),
        scoring.evaluate_models(spark, data_dir, tmp_path),
        scoring.prune_tree(spark, data_dir, tmp_path),
        scoring.compare_versions(spark, data_dir),
        scoring.staged_losses(spark, data_dir),
    ]
    assert all(result.isEmpty() for result in results)


def test_oversized_model_is_neither_collected_nor_broadcast(spark, small, monkeypatch):
    store = models.SavedModelStore(spark, small)
    version, *_ = store.newest(["logit"])
    monkeypatch.setattr("faresift.learners.models.MAX_MODEL_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        store.newest(["logit"])
    with pytest.raises(ValueError, match="too large"):
        version.model.transform(store.table("tickets"), ["row_id"])
