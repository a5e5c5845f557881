"""Tests that a retrained model is published alongside the saved models and scores raw tickets."""

import numpy as np
import pandas as pd
import pytest

from faresift.learners.boosting import NewtonBoosting
from faresift.learners.forests import RandomForest
from faresift.plans import ingestion, scoring
from faresift.plans.publishing import retrain_and_publish
from faresift.plans.training import TrainingRun
from faresift.queries import training
from tests.compare import assert_same_rows
from tests.tables import read


@pytest.mark.parametrize(
    "tables, learner",
    [
        ("small", NewtonBoosting()),
        ("awkward", NewtonBoosting()),
        ("awkward", RandomForest()),
    ],
)
def test_published_model_matches_trained_model_on_raw_tickets(
    spark, request, tmp_path, tables, learner
):
    data_dir = request.getfixturevalue(tables)
    published = retrain_and_publish(spark, data_dir, tmp_path, learner)
    (version,) = published.models.newest(["mean", "logit"], learner.name)
    run = TrainingRun.registered(spark, tmp_path, learner.name)
    merged_df = ingestion.merge_feed(spark, data_dir, tmp_path)
    scores_df = version.model.transform(merged_df, ["row_id"])
    assert_same_rows(scores_df.collect(), run.score(merged_df).collect())

    nodes = published.nodes().toPandas().set_index(["tree_no", "node_no"])
    counts = nodes[["n_legit", "n_fraud"]]
    internal_nodes = nodes.dropna(subset="feature").reset_index()
    parent, left, right = (
        counts.loc[list(zip(internal_nodes.tree_no, internal_nodes[name]))].to_numpy()
        for name in ("node_no", "left_no", "right_no")
    )
    assert (parent == left + right).all() and counts.sum(axis=1).all()
    resampled_counts = run.table("scores").toPandas().groupby("fraud").copies.sum()
    assert np.array_equal(counts.loc[0, 0], resampled_counts)


def test_publishing_is_idempotent_and_preserves_older_versions(
    spark, awkward, tmp_path
):
    published = retrain_and_publish(spark, awkward, tmp_path)
    assert retrain_and_publish(spark, awkward, tmp_path) == published
    (published_dir,) = tmp_path.glob("published/*")
    for name in ("saved_models", "tree_nodes"):
        older_df = published.models.table(name).where(
            f"model_id != {published.model_id}"
        )
        assert_same_rows(
            older_df.collect(),
            spark.read.parquet(f"{awkward}/{name}.parquet").collect(),
        )
    prev_version = (
        read(awkward, "saved_models")
        .query("model_name == 'newton_boosting'")
        .version_no.max()
    )
    comparison_df = scoring.compare_versions(spark, awkward, published_dir)
    comparison_df = comparison_df.where("model_name = 'newton_boosting'")
    assert comparison_df["old_version", "new_version"].distinct().collect() == [
        (prev_version, prev_version + 1)
    ]
    summary = scoring.evaluate_models(
        spark, awkward, tmp_path, published_dir
    ).toPandas()
    assert ("newton_boosting", prev_version + 1) in pd.MultiIndex.from_frame(
        summary[scoring.VERSION_KEYS]
    )
    query_df = training.retrain_and_publish_model(spark, awkward)
    assert_same_rows(query_df.collect(), published.nodes().collect())
