"""Streaming monitors for ticket data drift, model performance and hyperparameter sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.functions.values import utc_date
from faresift.operators import metrics, tracking
from faresift.operators.encoding import category_counts
from faresift.operators.scaling import (
    Scaler,
    unpivot_numeric_features,
    statistics_aggregates,
)
from faresift.schema import (
    RUN_METRICS_SCHEMA,
    SCORE_LOG_SCHEMA,
    TICKET_SPEC,
    FeatureSpec,
)
from faresift.sources.folders import Folder
from faresift.sources.tables import read_table, read_tickets, table_path
from faresift.sources.upserts import UpsertTable, get_latest_per_key
from faresift.streaming.core import (
    Pace,
    StreamHandle,
    read_parquet_stream,
    start_upsert_stream,
    start,
    upsert_batch,
)
from faresift.streaming.tickets import read_ticket_stream

RUN_SCORES_SCHEMA = "run_id bigint, entry_no int, f1_score double, sweep_id bigint"
LEADERBOARD_SCHEMA = "sweep_id bigint, n_reported bigint, best_run_id bigint, best_f1 double, batch_no bigint"


def scaler_statistics(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: Pace = Pace(),
    spec: FeatureSpec = TICKET_SPEC,
) -> StreamHandle:
    """Maintain daily numeric feature statistics and count values outside the fitted range.

    The scaler is fitted and saved on the first run, so a restart uses the same range.
    """
    folder = Folder(spark, output_path) / "number_stream"
    scaler_df = (folder / "scaler").keep(
        lambda: Scaler.fit(
            read_tickets(spark, input_path, spec).rows, spec.numeric
        ).to_frame(spark)
    )
    feature_stats = Scaler.from_frame(scaler_df, spec.numeric).statistics.items()
    limits = F.create_map(
        *(F.lit(x) for name, stats in feature_stats for x in (name, stats.max_abs))
    )
    is_out_of_range = F.abs("value") > limits[F.col("feature")]
    revisions_df = (
        read_ticket_stream(spark, input_path, pace, spec)
        .select(
            "row_id",
            "revision",
            utc_date("changed_at").alias("change_date"),
            *spec.numeric,
        )
        .dropDuplicates(["row_id", "revision"])
    )
    daily_df = (
        unpivot_numeric_features(revisions_df, spec.numeric, keep=["change_date"])
        .groupBy("change_date", "feature")
        .agg(
            *statistics_aggregates("value"),
            F.count_if(is_out_of_range).alias("n_out_of_range"),
        )
    )
    return start_upsert_stream(daily_df, ["change_date", "feature"], folder, pace)


def unseen_categories(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: Pace = Pace(),
    spec: FeatureSpec = TICKET_SPEC,
) -> StreamHandle:
    """Track incoming category values that were not in the tickets when the stream first started."""
    folder = Folder(spark, output_path) / "category_stream"
    known_df = (folder / "known").keep(
        lambda: category_counts(
            read_tickets(spark, input_path, spec).rows, spec.categorical
        )
    )
    keys = ["feature", "category"]
    # Aggregate before the anti join so that a frequent value reaches the join as a single row.
    observed_df = (
        read_ticket_stream(spark, input_path, pace, spec)
        .select(
            "row_id", "revision", utc_date("changed_at").alias("day"), *spec.categorical
        )
        .dropDuplicates(["row_id", "revision"])
        .unpivot(["day"], list(spec.categorical), *keys)
        .filter(F.isnotnull("category"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    return start_upsert_stream(
        observed_df.join(known_df, keys, "left_anti"), keys, folder, pace
    )


def daily_confusion(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = Pace()
) -> StreamHandle:
    """Maintain confusion matrix counts and F1 per scorer, subset and day as scores arrive."""
    keys = ["scorer", "subset_name", "score_date"]
    scores_df = (
        read_parquet_stream(
            spark, table_path(input_path, "score_log"), SCORE_LOG_SCHEMA, pace
        )
        .filter(metrics.is_valid_score())
        .dropDuplicates(["row_id", "scorer"])
        .withColumn("score_date", utc_date("scored_at"))
    )
    daily_df = metrics.confusion_counts(scores_df, keys).select(
        "*", metrics.metric("f1_score")
    )
    return start_upsert_stream(
        daily_df, keys, Folder(spark, output_path) / "confusion_stream", pace
    )


def sweep_leaders(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = Pace()
) -> StreamHandle:
    """Maintain a leaderboard with the best trial of each sweep.

    A corrected metric can change the best trial, so each run's latest F1 is stored and the sweeps
    affected by a batch are re-ranked. `train_runs` is re-read every batch to pick up new trials.
    """
    folder = Folder(spark, output_path) / "sweep_stream"
    run_scores = UpsertTable(
        folder / "runs", RUN_SCORES_SCHEMA, ("run_id",), "entry_no"
    )
    leaderboard = UpsertTable(
        folder / "table", LEADERBOARD_SCHEMA, ("sweep_id",), "batch_no"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        trials_df = tracking.filter_sweep_runs(
            read_table(spark, input_path, "train_runs")
        ).drop("status")
        scores_df = get_latest_per_key(batch_df, ["run_id"], "entry_no").join(
            trials_df, "run_id"
        )
        run_scores.upsert(scores_df, batch_id + 1)
        best_runs_df = (
            run_scores.read()
            .groupBy("sweep_id")
            .agg(F.count("*").alias("n_reported"), *tracking.best_run_aggregates())
            .join(scores_df.select("sweep_id").distinct(), "sweep_id")
        )
        upsert_batch(leaderboard, best_runs_df, batch_id)

    metrics_df = read_parquet_stream(
        spark, table_path(input_path, "run_metrics"), RUN_METRICS_SCHEMA, pace
    )
    query = start(
        tracking.filter_f1_entries(metrics_df).writeStream.foreachBatch(process_batch),
        folder,
        pace,
    )
    return StreamHandle(query, lambda: leaderboard.read().drop("batch_no"))
