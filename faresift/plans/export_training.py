"""End-to-end job that ingests raw text exports, then trains and registers a model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.learners.base import Learner
from faresift.learners.forests import DecisionTree
from faresift.plans.ingestion import ExportStore, export_lines
from faresift.plans.training import TrainingRun, train
from faresift.schema import TICKET_SPEC, FeatureSpec
from faresift.settings import Preparation
from faresift.sources import exports
from faresift.sources.folders import Folder
from faresift.sources.tables import stable_id


@dataclass(frozen=True)
class ExportTrainingRun:
    """A training run and the store holding its accepted and rejected input lines."""

    run: TrainingRun
    store: ExportStore

    def scores(self) -> DataFrame:
        """Return the run's scores with their source `file_name`, `line_no` and `row_id`."""
        lines_df = self.store.traced().select(
            "file_name", "line_no", "row_id", _line_id("line_id")
        )
        scores_df = self.run.table("scores").withColumnRenamed("row_id", "line_id")
        return lines_df.join(scores_df, "line_id").drop("line_id")


def train_on_exports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    learner: Learner = DecisionTree(),
    preparation: Preparation | None = None,
    keep_unlisted: bool = False,
    spec: FeatureSpec = TICKET_SPEC,
) -> ExportTrainingRun:
    """Load the exports of `input_path`, quarantine bad lines, and train on all lines loaded so far.

    Header columns that are not in `spec` raise an error, unless `keep_unlisted` adds them as
    unscaled numeric features. Duplicate IDs and duplicate lines are kept.
    """
    lines_df = export_lines(spark, input_path)
    header = exports.get_common_header(lines_df) or spec.columns
    if keep_unlisted:
        spec = spec.with_unscaled([name for name in header if name not in spec.columns])
    if {"row_id", *header} != set(spec.columns):
        raise ValueError(f"the exports have the columns {header}, not {spec.columns}")

    job_dir = Folder(spark, output_path) / "export_training" / stable_id(spec)
    store = ExportStore(job_dir / "exports", spec, header)
    store.add_new_files(lines_df, Folder(spark, input_path).address)
    tickets_dir = job_dir / "tickets" / max(store.folder.numbers())
    tickets_df = store.traced().select(_line_id("row_id"), *spec.features, "fraud")
    (tickets_dir / "tickets.parquet").write(tickets_df)
    return ExportTrainingRun(
        train(spark, tickets_dir.path, output_path, learner, preparation, spec), store
    )


def _line_id(alias: str) -> Column:
    """Build a surrogate key per line, as training needs unique IDs and exported ones may repeat."""
    file_id = F.shiftrightunsigned(F.xxhash64("load_no", "file_name"), 2)
    return (file_id + F.col("line_no")).alias(alias)
