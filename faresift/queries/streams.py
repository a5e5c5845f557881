"""Streaming jobs that process all available input files and then return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresift.plans.training import LEARNERS, train
from faresift.queries.ingestion import EXPORT_OUTCOMES_CTE
from faresift.queries.scoring import tree_traversal_sql
from faresift.queries.shared import (
    METRIC_FORMULAS,
    LATEST_REVISIONS_CTE,
    VALID_SCORES_CTE,
    VALUE_STATISTICS_SQL,
    unpivot_categorical_sql,
    confusion_counts_sql,
    new_output_path,
    unpivot_numeric_sql,
)
from faresift.queries.tracking import LATEST_F1_CTE
from faresift.streaming import monitors, tickets

REVISIONS_CTE = """revisions AS (
    SELECT DISTINCT ON (row_id, revision) *,
           make_timestamp(epoch_us(changed_at))::DATE AS change_date
    FROM ticket_feed)"""


def stream_ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest export lines as a stream and return the ingestion counts for each file."""
    file_counts_df = tickets.ingest_exports(
        spark, folder, new_output_path(spark)
    ).finish()
    rejected_expr = "n_lines - n_skipped - n_accepted AS n_rejected"
    return file_counts_df.selectExpr(
        "file_name", "n_accepted", rejected_expr, "n_fraud", "n_unlabelled"
    )


FILE_COUNTS_SQL = f"""
WITH {EXPORT_OUTCOMES_CTE}
SELECT file_name, count(*) FILTER (outcome = 'accepted') AS n_accepted,
       count(*) FILTER (outcome NOT IN ('accepted', 'skipped')) AS n_rejected,
       count(*) FILTER (outcome = 'accepted' AND f[27] = '1') AS n_fraud,
       count(*) FILTER (outcome = 'accepted' AND f[27] IS NULL) AS n_unlabelled
FROM checked GROUP BY file_name
"""


def stream_score_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Score each incoming ticket revision once with the latest second-order booster."""
    return tickets.score_tickets(spark, folder, new_output_path(spark)).finish()


REVISION_SCORES_SQL = f"""
WITH RECURSIVE {REVISIONS_CTE},
{tree_traversal_sql("revisions", "age = 1 AND model_name = 'newton_boosting'", "row_id, revision")}
SELECT row_id, revision, version_no, score, prediction FROM scored
"""


def stream_score_with_trained_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and register the second-order booster, then score each incoming revision with it."""
    output_path = new_output_path(spark)
    train(spark, folder, output_path, LEARNERS["newton_boosting"]).register(
        "newton_boosting"
    )
    scores_df = tickets.score_with_registered(spark, folder, output_path).finish()
    return scores_df.drop("model_name", "version_no")


def stream_upsert_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stream of revisions into the current tickets table and return that table."""
    return tickets.upsert_tickets(spark, folder, new_output_path(spark)).finish()


CURRENT_TICKETS_SQL = f"WITH {LATEST_REVISIONS_CTE} SELECT * FROM newest"


def stream_scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily numeric feature statistics with the scaler's range, to decide when to refit."""
    return monitors.scaler_statistics(spark, folder, new_output_path(spark)).finish()


DAILY_STATISTICS_SQL = f"""
WITH {REVISIONS_CTE}
SELECT change_date, feature, {VALUE_STATISTICS_SQL}, count(*) FILTER (abs(x) > fitted) AS n_out_of_range
FROM {unpivot_numeric_sql("revisions")}
LEFT JOIN (SELECT feature, max(abs(x)) AS fitted FROM {unpivot_numeric_sql("tickets")} GROUP BY feature)
    USING (feature)
GROUP BY change_date, feature
"""


def stream_unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Report incoming categories absent from the training table, with counts and date ranges."""
    return monitors.unseen_categories(spark, folder, new_output_path(spark)).finish()


UNSEEN_CATEGORIES_SQL = f"""
WITH {REVISIONS_CTE}
SELECT feature, category, count(*) AS n_rows, min(change_date) AS first_date,
       max(change_date) AS last_date
FROM {unpivot_categorical_sql("revisions")} ANTI JOIN {unpivot_categorical_sql("tickets")} USING (feature, category)
WHERE category IS NOT NULL GROUP BY feature, category
"""


def stream_daily_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update confusion counts and F1 per scorer, subset and day as scores arrive."""
    return monitors.daily_confusion(spark, folder, new_output_path(spark)).finish()


DAILY_CONFUSION_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT scorer, subset_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date, {confusion_counts_sql()},
       {METRIC_FORMULAS["f1_score"]} AS f1_score
FROM usable GROUP BY scorer, subset_name, score_date
"""


def stream_sweep_leader(spark: SparkSession, folder: str) -> DataFrame:
    """Track the best trial of each sweep as new metrics are logged."""
    return monitors.sweep_leaders(spark, folder, new_output_path(spark)).finish()


SWEEP_LEADERS_SQL = f"""
WITH {LATEST_F1_CTE}
SELECT sweep_id, count(*) AS n_reported,
       first(run_id ORDER BY f1_score DESC, run_id) AS best_run_id, max(f1_score) AS best_f1
FROM train_runs JOIN f1 USING (run_id) WHERE sweep_id IS NOT NULL GROUP BY sweep_id
"""
