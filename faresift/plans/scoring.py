"""Batch jobs that score, evaluate, compare and prune saved models on the tickets table.

`input_path` contains the tickets and, unless `models_path` is given, the model tables. Each job
applies all of its models in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.functions.labels import PROBABILITY_FLOOR, predict_label, is_labelled
from faresift.learners.models import (
    NetworkModel,
    TreeModel,
    map_with_models,
    trees_to_node_rows,
    score_rows,
    sigmoid,
)
from faresift.learners.trees import ROOT, Tree, children
from faresift.operators import metrics
from faresift.operators.scaling import Scaler
from faresift.plans.reports import build_score_reports
from faresift.runtime import create_small_dataframe, ensure_parallelism
from faresift.schema import TICKET_SPEC, TREE_NODES_SCHEMA, FeatureSpec, require_columns
from faresift.sources.folders import Folder
from faresift.sources.models import TREE_MODEL_KINDS, SavedModelStore, ModelVersion
from faresift.sources.tables import read_table

VERSION_KEYS = ["model_name", "version_no"]
SCORE_DECIMALS = 12

# Cost-complexity pruning alphas for the decision tree sweep.
CCP_ALPHAS = (0.0, 0.001, 0.01, 0.1, 0.3, 0.6)


def score_versions(
    df: DataFrame, versions: Sequence[ModelVersion], keep_cols: Sequence[str]
) -> DataFrame:
    """Score each row with each version; return `keep_cols`, `model_name`, `version_no` and `score`."""
    models = {f"score_{i}": version.model for i, version in enumerate(versions)}
    score_structs = [
        F.struct(F.lit(name), F.lit(version_no), F.col(score_col).alias("score"))
        for (name, version_no, _), score_col in zip(versions, models)
    ]
    score_array = F.array(*score_structs).cast(
        "array<struct<model_name:string,version_no:int,score:double>>"
    )
    return score_rows(df, models, keep_cols).select(*keep_cols, F.inline(score_array))


def score_tickets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    kind: str,
    spec: FeatureSpec = TICKET_SPEC,
    models_path: str | None = None,
) -> DataFrame:
    """Write ticket scores from the latest models of `kind`, partitioned by name and version."""
    versions = SavedModelStore(spark, models_path or input_path, spec).newest([kind])
    tickets = read_table(spark, input_path, "tickets")
    require_columns(
        tickets, (name for version in versions for name in version.model.features)
    )
    input_df = ensure_parallelism(tickets, "row_id")
    if kind == NetworkModel.kind:
        input_df = Scaler.fit(tickets, spec.numeric).scale(input_df)
    scores = score_versions(input_df, versions, ["row_id"]).select(
        "model_name",
        "row_id",
        "version_no",
        "score",
        predict_label().alias("prediction"),
    )
    output_dir = Folder(spark, output_path) / "scores" / kind
    return output_dir.replace({"scores": scores}, VERSION_KEYS)["scores"]


def evaluate_models(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    models_path: str | None = None,
) -> DataFrame:
    """Write reports and `metrics` for each tree model's latest version, and return the summary."""
    versions = SavedModelStore(spark, models_path or input_path).newest(
        TREE_MODEL_KINDS
    )
    scores = score_versions(
        _read_labelled_tickets(spark, input_path), versions, ["fraud"]
    )
    # Round so that scores differing only by floating-point summation order are treated as ties.
    scale = 10.0**SCORE_DECIMALS
    rounded_score = F.rint(F.col("score") * scale) / scale
    tables = build_score_reports(
        scores.withColumn("score", rounded_score), VERSION_KEYS
    )
    versions_df = create_small_dataframe(
        spark, [v[:2] for v in versions], "model_name string, version_no int"
    )
    zero_fill_cols = [
        name for name in tables["summary"].columns if name not in (*VERSION_KEYS, "auc")
    ]
    tables["summary"] = versions_df.join(
        tables["summary"], VERSION_KEYS, "left"
    ).fillna(0, zero_fill_cols)
    tables["metrics"] = metrics.unpivot_metrics(
        tables["summary"].drop(*metrics.METRICS), VERSION_KEYS
    )
    output_dir = Folder(spark, output_path) / "evaluation"
    return output_dir.replace(tables, ["model_name"])["summary"]


def compare_versions(
    spark: SparkSession, input_path: str, models_path: str | None = None
) -> DataFrame:
    """Cross-tabulate the predictions of each tree model's two latest versions by label."""
    versions = SavedModelStore(spark, models_path or input_path).newest(
        TREE_MODEL_KINDS, n_versions=2
    )
    version_groups = (
        list(group)
        for _, group in groupby(versions, lambda version: version.model_name)
    )
    version_pairs = [group for group in version_groups if len(group) == 2]
    cells = [
        (
            old.model_name,
            *outcome,
            old.version_no,
            new.version_no,
            8 * pair_idx + outcome_idx,
        )
        for pair_idx, (old, new) in enumerate(version_pairs)
        for outcome_idx, outcome in enumerate(product((0, 1), repeat=3))
    ]

    def count_outcomes(models: Sequence[TreeModel], batch: pa.Table) -> pa.Table:
        counts = np.zeros((len(models) // 2, 8), np.int64)
        for pair_counts, old, new in zip(counts, models[::2], models[1::2]):
            outcome_idx = (
                4 * batch["fraud"].to_numpy()
                + 2 * old.decide(batch)
                + new.decide(batch)
            )
            pair_counts += np.bincount(outcome_idx, minlength=8)
        return pa.table({"cell": np.arange(counts.size), "n": counts.ravel()})

    models = [version.model for pair in version_pairs for version in pair]
    tickets = _read_labelled_tickets(spark, input_path)
    batch_counts = map_with_models(
        tickets, models, ["fraud"], count_outcomes, "cell bigint, n bigint"
    )
    schema = (
        "model_name string, fraud int, old_prediction int, new_prediction int, old_version int, "
        "new_version int, cell bigint"
    )
    return (
        create_small_dataframe(spark, cells, schema)
        .join(
            batch_counts.groupBy("cell").agg(F.sum("n").alias("n_tickets")),
            "cell",
            "left",
        )
        .fillna(0, ["n_tickets"])
        .drop("cell")
    )


def staged_losses(
    spark: SparkSession, input_path: str, models_path: str | None = None
) -> DataFrame:
    """Compute log loss and accuracy after each boosting round for the latest boosted models.

    Each batch of tickets is pre-aggregated to one row per tree before the shuffle.
    """
    versions = SavedModelStore(spark, models_path or input_path).newest(["logit"])
    stages = [
        (name, n_trees)
        for name, _, model in versions
        for n_trees in range(1, len(model.trees) + 1)
    ]

    def aggregate_batch(models: Sequence[TreeModel], batch: pa.Table) -> pa.Table:
        is_fraud = batch["fraud"].to_numpy() == 1
        sums = np.empty((len(stages), 2))
        margins = (margin for model in models for margin in model.staged_margins(batch))
        for stage_idx, margin in enumerate(margins):
            p = sigmoid(margin).clip(PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
            sums[stage_idx] = (
                -np.log(np.where(is_fraud, p, 1 - p)).sum(),
                ((margin > 0) == is_fraud).sum(),
            )
        return pa.table(
            {
                "model_name": pa.array([name for name, _ in stages], pa.string()),
                "n_trees": pa.array([n_trees for _, n_trees in stages], pa.int32()),
                "n": np.full(len(stages), len(batch)),
                "loss": sums[:, 0],
                "hits": sums[:, 1],
            }
        )

    schema = "model_name string, n_trees int, n bigint, loss double, hits double"
    models = [version.model for version in versions]
    return (
        map_with_models(
            _read_labelled_tickets(spark, input_path),
            models,
            ["fraud"],
            aggregate_batch,
            schema,
        )
        .groupBy("model_name", "n_trees")
        .agg(
            F.expr("sum(loss) / sum(n) AS log_loss"),
            F.expr("100 * sum(hits) / sum(n) AS accuracy_score"),
        )
    )


def prune_tree(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_name: str = "decision_tree",
    alphas: Sequence[float] = CCP_ALPHAS,
    models_path: str | None = None,
) -> DataFrame:
    """Prune a saved tree at each cost-complexity alpha; write `tree_nodes` and return `results`."""
    tree_stats = []
    pruned_versions = []
    node_rows = []
    for _, _, model in SavedModelStore(spark, models_path or input_path).newest(
        TREE_MODEL_KINDS, model_name
    ):
        for alpha_idx, alpha in enumerate(alphas):
            tree, risk = _prune_by_gini(model.trees[0], alpha)
            tree_stats.append((alpha_idx, alpha, len(tree.leaves()), risk))
            pruned_model = TreeModel.of("mean", 0.0, [tree], model.bins)
            pruned_versions.append(ModelVersion(model_name, alpha_idx, pruned_model))
            node_rows += [
                (alpha, *node) for node in trees_to_node_rows([tree], model.bins)
            ]

    scores = score_versions(
        _read_labelled_tickets(spark, input_path), pruned_versions, ["fraud"]
    )
    schema = "version_no int, ccp_alpha double, n_leaves int, total_risk double"
    results = (
        create_small_dataframe(spark, tree_stats, schema)
        .join(metrics.confusion_counts(scores, ["version_no"]), "version_no", "left")
        .fillna(0, list(metrics.CONFUSION_CELLS))
        .drop("version_no")
    )
    nodes_df = create_small_dataframe(
        spark, node_rows, f"ccp_alpha double, {TREE_NODES_SCHEMA}"
    )
    output_dir = Folder(spark, output_path) / "pruned" / model_name
    return output_dir.replace({"results": results, "tree_nodes": nodes_df})["results"]


def _prune_by_gini(tree: Tree, alpha: float) -> tuple[Tree, float]:
    """Return the pruned tree and its total leaf risk.

    Uses exact fractions so that ties resolve to the smaller tree.
    """
    n_total = tree.sums[ROOT][0]
    risks = {
        node: Fraction(2 * n_fraud * (n - n_fraud), n * n_total)
        for node, (n, n_fraud) in tree.sums.items()
    }
    risk_decreases = {
        node: risks[node] - sum(map(risks.get, children(node))) for node in tree.splits
    }
    pruned_tree = Tree(tree.splits, risk_decreases).pruned(Fraction(str(alpha)))
    return tree.cut_back(pruned_tree.splits.__contains__), float(
        sum(map(risks.get, pruned_tree.leaves()))
    )


def _read_labelled_tickets(spark: SparkSession, input_path: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, input_path, "tickets").filter(is_labelled()), "row_id"
    )
