"""End-to-end tests for the training job, from raw tickets to a registered model."""

from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faresift.__main__ import JOBS, build_job_arguments, main
from faresift.learners.forests import DecisionTree
from faresift.operators.metrics import METRICS
from faresift.operators.votes import VOTE_COLUMNS
from faresift.plans import reports
from faresift.plans.export_training import train_on_exports
from faresift.plans.preparation import prepare
from faresift.plans.training import LEARNERS, TrainingRun, predict, train
from faresift.queries import ingestion, training
from faresift.schema import FeatureSpec
from faresift.settings import Preparation
from faresift.sources.runlog import ModelRegistry, RunLog
from faresift.sources.tables import read_table, read_tickets
from tests.compare import assert_same_rows, auc
from tests.tables import TOY_SPEC, filter_labelled, read, write_toy_tickets

# Use fewer rounds for the slow boosting learners; rounds are checked against brute force elsewhere.
FAST_TRAINING_PARAMS = {
    "adaboost": {"n_estimators": 100},
    "gradient_boosting": {"n_estimators": 8},
    "leafwise_boosting": {"n_estimators": 6},
    "stacked_ensemble": {"leafwise.n_estimators": 8, "newton.n_estimators": 3},
}


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.fixture
def toy(tmp_path):
    return write_toy_tickets(tmp_path / "in")


@pytest.mark.parametrize("name", LEARNERS)
def test_learner_detects_fraud_and_reproduces_scores_after_reload(
    spark, medium, shared_output, name
):
    run = train(
        spark,
        medium,
        shared_output,
        LEARNERS[name].changed(FAST_TRAINING_PARAMS.get(name, {})),
    )
    scores = run.table("scores").toPandas().set_index("row_id")
    assert sorted(scores.index) == sorted(filter_labelled(read(medium)).row_id)
    assert (scores.prediction == (scores.score > 0.5)).all()
    test_rows = scores[scores.subset_name == "test"]
    summary = run.table("reports/summary").first()
    assert summary.auc == pytest.approx(auc(test_rows))
    assert summary.auc > (0.65 if name == "stacked_ensemble" else 0.78)
    assert summary.accuracy_score == pytest.approx(
        100 * (test_rows.prediction == test_rows.fraud).mean()
    )
    rescored = (
        run.score(read_table(spark, medium, "tickets")).toPandas().set_index("row_id")
    )
    assert np.allclose(rescored.score[scores.index], scores.score, rtol=0, atol=1e-12)
    if name == "stacked_ensemble":
        assert (scores.groupby(list(VOTE_COLUMNS)).score.nunique() == 1).all()
        assert run.table("reports/voter_confusion_matrices").count() == 12
        assert run.table("model/loss_history").dropna().count() >= 4
    elif name != "embedding_network":
        assert run.table(
            "reports/importances"
        ).toPandas().importance.sum() == pytest.approx(1)


def test_reruns_are_idempotent_and_new_settings_register_new_version(
    spark, toy, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(1).selectExpr("string(raise_error('stopped')) AS x")
        patch.setattr(reports, "importance_report", lambda *_: failing_df)
        train(spark, toy, output_dir, DecisionTree(), spec=TOY_SPEC)
    assert sorted(path.name for path in output_dir.glob("runs/*/*")) == [
        "model",
        "scores",
    ]
    assert not (output_dir / "registry").exists()

    first_run = train(spark, toy, output_dir, DecisionTree(), spec=TOY_SPEC)
    mtimes = get_file_mtimes(output_dir)
    assert train(spark, toy, output_dir, DecisionTree(), spec=TOY_SPEC) == first_run
    assert get_file_mtimes(output_dir) == mtimes

    second_run = train(spark, toy, output_dir, DecisionTree(max_depth=2), spec=TOY_SPEC)
    versions = (
        ModelRegistry(first_run.output / "registry").versions("decision_tree").collect()
    )
    assert {row.version_no: row.run_id for row in versions} == {
        1: first_run.run_id,
        2: second_run.run_id,
    }
    assert (
        TrainingRun.registered(spark, output_dir, "decision_tree", spec=TOY_SPEC)
        == second_run
    )
    assert len(list(output_dir.glob("prepared/*"))) == 1
    log = RunLog(first_run.output / "log")
    run_filter = f"run_id = {second_run.run_id}"
    assert ("max_depth", "2") in [
        row[1:] for row in log.table("run_params").where(run_filter).collect()
    ]
    assert set(METRICS) < {
        row.metric_name for row in log.table("run_metrics").where(run_filter).collect()
    }
    predictions_df = predict(spark, toy, output_dir, "decision_tree", 1, TOY_SPEC)
    assert_same_rows(
        predictions_df.collect(),
        first_run.table("scores")[predictions_df.columns].collect(),
    )


def test_csv_and_parquet_inputs_train_same_model(spark, toy, tmp_path):
    csv_dir = tmp_path / "text"
    csv_dir.mkdir()
    # The last line is deliberately corrupt.
    (csv_dir / "data.csv").write_text(
        read(toy).to_csv(sep=";", index=False) + "5;a;b\n"
    )
    runs = [
        train(spark, data_dir, data_dir, DecisionTree(), spec=TOY_SPEC)
        for data_dir in (toy, csv_dir)
    ]
    assert_same_rows(*(run.table("scores").collect() for run in runs))
    (rejected,) = pd.read_parquet(next(csv_dir.glob("prepared/*/rejected"))).itertuples(
        index=False
    )
    assert tuple(rejected) == ("data.csv", 902, "5;a;b", "bad_width")
    with pytest.raises(ValueError, match="has the columns"):
        train(spark, csv_dir, csv_dir, DecisionTree())


def test_csv_input_supports_reordered_columns_missing_ids_and_part_files(
    spark, toy, tmp_path
):
    columns = ["fraud", *reversed(TOY_SPEC.features)]
    tickets = read(toy).astype({"fraud": float})[columns]
    (tmp_path / "data.csv").mkdir()
    for name, part in (("a", tickets[:500]), ("b", tickets[500:])):
        part.to_csv(tmp_path / "data.csv" / name, sep=";", index=False)
    rows = read_tickets(spark, tmp_path, TOY_SPEC).rows.toPandas()
    assert rows.row_id.is_unique
    assert_same_rows(
        rows[columns].fillna(-9).values, read(toy)[columns].fillna(-9).values
    )


def test_held_out_features_do_not_leak_when_fitting_on_train_split(
    spark, toy, tmp_path
):
    settings = Preparation(fit_on="train", legit_target=700, fraud_target=500)
    first_run = train(spark, toy, tmp_path, DecisionTree(), settings, TOY_SPEC)
    scores = first_run.table("scores").toPandas()
    assert scores.groupby("fraud").copies.sum().tolist() == [700, 500]
    tickets = read(toy)
    is_held_out = tickets.row_id.isin(scores.row_id[scores.copies == 0])
    tickets.loc[is_held_out, ["colour", "size"]] = "A", 99
    pq.write_table(pa.table(tickets), toy / "tickets.parquet")
    second_run = train(spark, toy, tmp_path, DecisionTree(), settings, TOY_SPEC)
    assert second_run.run_id != first_run.run_id
    assert_same_rows(
        *(run.table("model/tree_nodes").collect() for run in (first_run, second_run))
    )


def test_preparation_writes_unlabelled_rows_separately(spark, awkward, shared_output):
    prepared_dir = Path(prepare(spark, awkward, shared_output).folder.path)
    tickets = read(awkward)
    assert len(pd.read_parquet(prepared_dir / "unlabelled")) == len(tickets) - len(
        filter_labelled(tickets)
    )
    counts = (
        pd.read_parquet(prepared_dir / "class_counts").groupby("stage").n_rows.sum()
    )
    for subset in ("train", "test"):
        assert (
            len(pd.read_parquet(prepared_dir / f"rows/subset_name={subset}"))
            == counts[subset]
        )


@pytest.mark.parametrize(
    "name", ["random_forest", "adaboost", "embedding_network", "stacked_ensemble"]
)
@pytest.mark.parametrize("n_rows", [0, 4])
def test_learners_handle_empty_and_tiny_datasets(spark, tmp_path, name, n_rows):
    learner = LEARNERS[name].changed(FAST_TRAINING_PARAMS.get(name, {}))
    run = train(
        spark, write_toy_tickets(tmp_path, n_rows), tmp_path, learner, spec=TOY_SPEC
    )
    assert run.table("scores").where("score BETWEEN 0 AND 1").count() == n_rows


def test_new_tickets_are_scored_by_registered_model(spark, awkward, tmp_path):
    scores = training.score_feed_with_new_model(spark, awkward).toPandas()
    latest_revisions = read(awkward, "ticket_feed").groupby("row_id").revision.max()
    assert sorted(zip(scores.row_id, scores.revision)) == list(latest_revisions.items())
    run = train(spark, awkward, tmp_path, LEARNERS["random_forest"])
    join_keys = ("row_id", "revision")
    expected = run.score(
        read_table(spark, awkward, "ticket_feed"), join_keys
    ).toPandas()
    joined = scores.merge(expected, on=join_keys)
    assert np.allclose(joined.score_x, joined.score_y) and scores.score.nunique() > 10


def test_export_training_uses_all_accepted_labelled_lines(spark, small):
    scores = training.train_from_exports(spark, small).toPandas()
    lines = filter_labelled(ingestion.ingest_ticket_exports(spark, small).toPandas())
    key_columns = ["file_name", "line_no", "row_id", "fraud"]
    assert_same_rows(scores[key_columns].values, lines[key_columns].values)
    train_rows = scores[scores.subset_name == "train"]
    assert len(scores) - len(train_rows) == -(-3 * len(scores) // 10)
    assert (
        train_rows.copies @ train_rows.fraud == 2 * (train_rows.fraud == 0).sum() // 5
    )
    assert 2 < scores.score.nunique() <= 32
    for score, group in train_rows.groupby("score"):
        assert score == pytest.approx(np.average(group.fraud, weights=group.copies))


def test_keep_unlisted_adds_extra_export_columns_as_unscaled_features(
    spark, toy, tmp_path
):
    (tmp_path / "text/lot").mkdir(parents=True)
    # All lines have the same row_id, and the last line is deliberately corrupt.
    csv_text = read(toy).assign(row_id=1).to_csv(sep=";", index=False) + "5;a;b\n"
    (tmp_path / "text/lot/data.csv").write_text("\ufeff" + csv_text)
    partial_spec = FeatureSpec(TOY_SPEC.categorical, ("weight",))
    job = partial(
        train_on_exports, spark, tmp_path / "text", tmp_path / "out", spec=partial_spec
    )
    with pytest.raises(ValueError, match="have the columns"):
        job()
    result = job(keep_unlisted=True)
    assert job(keep_unlisted=True).run == result.run
    assert (result.scores().count(), result.store.rejected().count()) == (900, 1)
    assert list(result.run.encoders().scaler.statistics) == ["weight"]
    importances_df = result.run.table("reports/importances")
    assert importances_df.where("feature = 'size'").first().importance > 0.2
    rescored = (
        result.run.score(read_table(spark, toy, "tickets"))
        .toPandas()
        .sort_values("row_id")
    )
    assert (
        rescored.score.tolist()
        == result.scores().toPandas().sort_values("line_no").score.tolist()
    )


@pytest.mark.parametrize(
    "name, changes",
    [
        ("decision_tree", {"criterion": "Gini"}),
        ("decision_tree", {"max_depth": 2.5}),
        ("decision_tree", {"depth": 2}),
        ("random_forest", {"bootstrap": "False"}),
        ("leafwise_boosting", {"top_rate": 0.9}),
        ("stacked_ensemble", {"combiner.dropout": 1}),
    ],
)
def test_invalid_settings_are_rejected(name, changes):
    with pytest.raises(ValueError):
        LEARNERS[name].changed(changes)


@pytest.mark.parametrize("name", JOBS)
def test_jobs_have_valid_defaults_and_reject_unknown_arguments(name):
    required_args = {
        "train": {"learner": DecisionTree()},
        "predict": {"model_name": "decision_tree"},
        "score-saved": {"kind": "mean"},
    }.get(name, {})
    assert (
        build_job_arguments(JOBS[name], required_args).items() >= required_args.items()
    )
    with pytest.raises(ValueError, match="the job takes"):
        build_job_arguments(JOBS[name], {"colour": 1})


def test_cli_passes_paths_and_settings(spark, toy, tmp_path, capsys):
    command = ["train", "--input", str(toy), "--output", str(tmp_path)]
    command += ["--learner", "decision_tree"]
    command += ["--categorical", *TOY_SPEC.categorical, "--numeric", *TOY_SPEC.numeric]
    main([*command, "--set", "learner.max_depth=1", "preparation.test_share=0.5"])
    run = TrainingRun.registered(spark, tmp_path, "decision_tree", spec=TOY_SPEC)
    assert str(run.run_id) in capsys.readouterr().out
    assert run.table("model/tree_nodes").count() == 3
    assert run.table("scores").where("subset_name = 'test'").count() == 450
    with pytest.raises(SystemExit):
        main([*command, "--set", "learner.max_depth=0"])
