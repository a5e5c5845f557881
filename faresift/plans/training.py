"""Training pipeline: prepare, fit, score, report, log and register.

The output directory contains `prepared`, `runs`, `log` and `registry`. The run ID is derived from
the input files and settings, and each step is committed atomically. The job is therefore
idempotent: a rerun resumes after the last completed step without writing duplicates. Different
data or settings create a new run and a new model version.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.learners.adaboost import AdaBoost
from faresift.learners.base import FitResult, Learner
from faresift.learners.boosting import (
    GradientBoosting,
    LeafwiseBoosting,
    NewtonBoosting,
)
from faresift.learners.forests import TUNED_TREE, DecisionTree, ExtraTrees, RandomForest
from faresift.learners.history import LossHistory
from faresift.learners.models import Model, StackedModel, TreeModel
from faresift.learners.network import EmbeddingNetwork
from faresift.learners.stacking import StackedEnsemble
from faresift.operators.metrics import METRICS
from faresift.operators.tracking import UNREGISTERED_MODELS
from faresift.plans import reports
from faresift.plans.preparation import Encoders, PreparedDataset, prepare
from faresift.schema import TICKET_SPEC, FeatureSpec
from faresift.settings import Preparation
from faresift.sources.folders import Folder
from faresift.sources.models import load_model
from faresift.sources.runlog import ModelRegistry, RunLog, RunRecord
from faresift.sources.tables import read_tickets, stable_id

LEARNERS: dict[str, Learner] = {
    "decision_tree": DecisionTree(),
    "tuned_decision_tree": TUNED_TREE,
    "random_forest": RandomForest(),
    "extra_trees": ExtraTrees(),
    "adaboost": AdaBoost(),
    "gradient_boosting": GradientBoosting(),
    "newton_boosting": NewtonBoosting(),
    "leafwise_boosting": LeafwiseBoosting(),
    "embedding_network": EmbeddingNetwork(),
    "stacked_ensemble": StackedEnsemble(),
}

SCORED_COLUMNS = ("row_id", "fraud", "subset_name", "copies")


@dataclass(frozen=True)
class TrainingRun:
    """Handle to a training run, whose directory contains `model`, `scores` and `reports`."""

    output: Folder
    run_id: int
    spec: FeatureSpec = TICKET_SPEC

    @classmethod
    def registered(
        cls,
        spark: SparkSession,
        output_path: str,
        model_name: str,
        version_no: int | None = None,
        spec: FeatureSpec = TICKET_SPEC,
    ) -> TrainingRun:
        """Look up the run for a registered model version, defaulting to the latest."""
        output_dir = Folder(spark, output_path)
        return cls(
            output_dir,
            ModelRegistry(output_dir / "registry").run_id(model_name, version_no),
            spec,
        )

    @property
    def folder(self) -> Folder:
        return self.output / "runs" / self.run_id

    def table(self, name: str) -> DataFrame:
        """A table of the run, such as `scores`, `reports/summary` or `model/loss_history`."""
        return (self.folder / name).read()

    def model(self) -> Model:
        return load_model(self.folder / "model", self.spec)

    def encoders(self) -> Encoders:
        return Encoders.load(self.folder / "model", self.spec)

    def score(
        self, tickets: DataFrame, keep_cols: tuple[str, ...] = ("row_id",)
    ) -> DataFrame:
        """Score raw tickets with the saved encoders and model."""
        return self.model().transform(self.encoders().apply(tickets), keep_cols)

    def register(self, model_name: str) -> int | None:
        """Register the model and return its version, or None if it is in `UNREGISTERED_MODELS`."""
        if model_name in UNREGISTERED_MODELS:
            return None
        return ModelRegistry(self.output / "registry").register(model_name, self.run_id)


def write_model(to: Folder, fit_result: FitResult, encoders: Encoders) -> None:
    """Write a model with its encoders so that the directory is self-contained for scoring."""
    to.fill(
        {
            **fit_result.model.tables(to.spark),
            **fit_result.tables,
            **encoders.tables(to.spark),
        }
    )


def flatten_run_params(learner: Learner, preparation: Preparation) -> dict[str, object]:
    return learner.flat() | {
        f"data.{name}": value for name, value in preparation.flat().items()
    }


def train(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    learner: Learner,
    preparation: Preparation | None = None,
    spec: FeatureSpec = TICKET_SPEC,
) -> TrainingRun:
    """Train `learner` on the `tickets.parquet` or `data.csv` of `input_path`."""
    started_at = datetime.now(UTC)
    prepared = prepare(
        spark, input_path, output_path, preparation or learner.preparation, spec
    )
    run = TrainingRun(
        Folder(spark, output_path), stable_id(prepared.set_id, learner), spec
    )

    def fit_and_save(to: Folder) -> None:
        write_model(
            to, learner.fit(prepared.data, run.folder / "progress"), prepared.encoders
        )

    (run.folder / "model").publish(fit_and_save)
    # Score with the reloaded model to guarantee that the saved model reproduces these scores.
    model = run.model()
    prepared_df = prepared.data.rows
    scores = (run.folder / "scores").keep(
        lambda: model.transform(prepared_df, SCORED_COLUMNS)
    )
    (run.folder / "reports").publish(partial(_write_reports, prepared, model, scores))

    (summary,) = run.table("reports/summary").collect()
    run_metrics = {name: summary[name] for name in (*METRICS, "auc", "train_accuracy")}
    run_metrics["test_accuracy"] = summary.accuracy_score
    history_path = run.folder / "model" / "loss_history"
    losses = (
        LossHistory.from_frame(history_path.read()).losses
        if history_path.exists()
        else ()
    )
    params = flatten_run_params(learner, prepared.settings)
    record = RunRecord(
        run.run_id, learner.name, params, run_metrics, started_at, None, losses
    )
    RunLog(run.output / "log").record(run.run_id, [record])
    if prepared.data.sizes["train"].total:
        run.register(learner.name)
    return run


def predict(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_name: str,
    version_no: int | None = None,
    spec: FeatureSpec = TICKET_SPEC,
) -> DataFrame:
    """Score the tickets in `input_path` with a model registered in `output_path`."""
    run = TrainingRun.registered(spark, output_path, model_name, version_no, spec)
    source = read_tickets(spark, input_path, spec)
    return (run.folder / "predictions" / source.fingerprint()).keep(
        lambda: run.score(source.rows)
    )


def _write_reports(
    prepared: PreparedDataset, model: Model, scores: DataFrame, to: Folder
) -> None:
    """Write reports for the test set, or for the validation set if the split has no test set."""
    holdout_subset = "test" if "test" in prepared.data.sizes else "validation"
    holdout_scores = scores.filter(F.col("subset_name") == holdout_subset)
    tables = reports.build_score_reports(holdout_scores)
    accuracy_expr = (
        "try_divide(100 * sum(if(prediction = fraud, copies, 0)), sum(copies))"
    )
    train_accuracy = F.lit(scores.selectExpr(accuracy_expr).collect()[0][0]).cast(
        "double"
    )
    tables["summary"] = tables["summary"].withColumn("train_accuracy", train_accuracy)
    tables["class_counts"] = (prepared.folder / "class_counts").read()
    if isinstance(model, TreeModel):
        features = prepared.data.spec.features
        tables["importances"] = reports.importance_report(to.spark, model, features)
    if isinstance(model, StackedModel):
        tables["voter_confusion_matrices"] = reports.build_base_model_report(
            holdout_scores
        )
    to.fill(tables)
