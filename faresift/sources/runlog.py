"""Experiment tracking for an output folder: runs, parameters, metrics and model versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresift.runtime import create_small_dataframe
from faresift.schema import RUN_METRICS_SCHEMA, RUN_PARAMS_SCHEMA, TRAIN_RUNS_SCHEMA
from faresift.sources.folders import Folder

LOG_TABLE_SCHEMAS = {
    "train_runs": TRAIN_RUNS_SCHEMA,
    "run_params": RUN_PARAMS_SCHEMA,
    "run_metrics": RUN_METRICS_SCHEMA,
}
REGISTRY_SCHEMA = (
    "model_name string, version_no int, run_id bigint, registered_at timestamp"
)


class RunRecord(NamedTuple):
    """A finished run. `epoch_losses` holds a (training, validation) pair per epoch."""

    run_id: int
    model_name: str
    settings: Mapping[str, Any]
    metrics: Mapping[str, float]
    started_at: datetime
    sweep_id: int | None = None
    epoch_losses: Sequence[tuple[float, float | None]] = ()


@dataclass(frozen=True)
class RunLog:
    """The `train_runs`, `run_params` and `run_metrics` tables read by `operators.tracking`."""

    folder: Folder

    def record(self, batch_name: object, runs: Sequence[RunRecord]) -> None:
        """Atomically append runs to all three tables. Repeating a `batch_name` is a no-op."""
        now = datetime.now(UTC)
        rows: dict[str, list[tuple]] = {table: [] for table in LOG_TABLE_SCHEMAS}
        for run in runs:
            run_id = run.run_id
            time_range = (run.started_at, now)
            rows["train_runs"] += [
                (run_id, run.sweep_id, run.model_name, "FINISHED", *time_range)
            ]
            rows["run_params"] += [
                (run_id, key, str(value)) for key, value in run.settings.items()
            ]
            entries = [
                (key, epoch_no, value)
                for epoch_no, losses in enumerate(run.epoch_losses, 1)
                for key, value in zip(("loss", "val_loss"), losses)
            ]
            entries += [(key, None, value) for key, value in run.metrics.items()]
            rows["run_metrics"] += [
                (run_id, i, *entry, now) for i, entry in enumerate(entries, 1)
            ]

        def write_tables(dest: Folder) -> None:
            dest.fill(
                {
                    name: create_small_dataframe(dest.spark, rows[name], schema)
                    for name, schema in LOG_TABLE_SCHEMAS.items()
                }
            )

        (self.folder / batch_name).publish(write_tables)

    def table(self, name: str) -> DataFrame:
        return self.folder.read_parts(name, LOG_TABLE_SCHEMAS[name])


@dataclass(frozen=True)
class ModelRegistry:
    """Maps each model name and version number to the run that holds the model."""

    folder: Folder

    def versions(self, model_name: str) -> DataFrame:
        return (self.folder / model_name).read_parts("", REGISTRY_SCHEMA)

    def register(self, model_name: str, run_id: int) -> int:
        """Return the run's version number, registering it as the next version if it has none."""
        model_dir = self.folder / model_name
        while True:
            versions = model_dir.numbers()
            existing = (
                versions
                and self.versions(model_name)
                .filter(F.col("run_id") == run_id)
                .collect()
            )
            if existing:
                return existing[0].version_no
            version = max(versions, default=0) + 1
            entry = (model_name, version, run_id, datetime.now(UTC))
            if (model_dir / version).write(
                create_small_dataframe(model_dir.spark, [entry], REGISTRY_SCHEMA)
            ):
                return version

    def newest(self, model_name: str) -> int:
        if not (versions := (self.folder / model_name).numbers()):
            raise LookupError(f"{model_name} has no version in {self.folder.path}")
        return versions[-1]

    def run_id(self, model_name: str, version_no: int | None = None) -> int:
        """Return the run ID for a model version, defaulting to the latest."""
        version = self.newest(model_name) if version_no is None else version_no
        if not (version_path := self.folder / model_name / version).exists():
            raise LookupError(f"{model_name} has no such version in {self.folder.path}")
        return version_path.read(REGISTRY_SCHEMA).collect()[0].run_id
