"""Jobs that sync the model version and final metric tables with the run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.operators import tracking
from faresift.sources.folders import Folder
from faresift.sources.tables import read_table
from faresift.sources.upserts import UpsertTable

VERSIONS_SCHEMA = "model_name string, version_no int, model_id bigint, run_id bigint"
METRIC_ENTRIES_SCHEMA = (
    "run_id bigint, metric_name string, metric_value double, entry_no int"
)


def register_runs(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Append a version for each finished, unregistered run and return all versions.

    The table is append-only and is seeded from `saved_models` the first time the job runs.
    """
    versions_dir = Folder(spark, output_path) / "model_versions"
    runs_df = read_table(spark, input_path, "train_runs")
    batch_ids = versions_dir.numbers()
    if batch_ids:
        new_versions_df = tracking.assign_next_versions(
            versions_dir.read_parts("", VERSIONS_SCHEMA), runs_df
        )
    else:
        saved_df = read_table(spark, input_path, "saved_models").selectExpr(
            "model_name", "version_no", "model_id", "bigint(NULL) AS run_id"
        )
        new_versions_df = saved_df.unionByName(
            tracking.assign_next_versions(saved_df, runs_df)
        )
    if not (versions_dir / (max(batch_ids, default=0) + 1)).write(new_versions_df):
        raise RuntimeError(
            "another job registered versions meanwhile; run this one again"
        )
    return tracking.mark_latest(versions_dir.read_parts("", VERSIONS_SCHEMA))


def merge_metrics(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Upsert the final metrics of `run_metrics` into a table with one row per run and metric.

    Log entries are also stored so that replays can be deduplicated. Each affected metric is
    recomputed from all its entries. The entry count only grows, so it serves as the row version.
    """
    metrics_dir = Folder(spark, output_path) / "run_metrics"
    keys = ("run_id", "metric_name")
    entries_table = UpsertTable(
        metrics_dir / "entries",
        METRIC_ENTRIES_SCHEMA,
        ("run_id", "entry_no"),
        "entry_no",
    )
    current_table = UpsertTable(
        metrics_dir / "current",
        f"{METRIC_ENTRIES_SCHEMA}, n_entries bigint",
        keys,
        "n_entries",
    )
    metrics_df = tracking.filter_reported_metrics(
        read_table(spark, input_path, "run_metrics")
    )
    incoming_df = metrics_df.filter(F.isnull("epoch_no")).select(
        *keys, "metric_value", "entry_no"
    )
    entries_table.upsert(incoming_df)
    affected_keys_df = incoming_df.select(*keys).distinct()
    current_table.upsert(
        tracking.get_current_metrics(entries_table.read()).join(
            affected_keys_df, list(keys)
        )
    )
    return current_table.read()
