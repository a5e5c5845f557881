"""Queries over the experiment tracking logs of training runs and hyperparameter sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresift.operators import tracking
from faresift.operators.tracking import TREE_GRID
from faresift.plans import bookkeeping
from faresift.queries.shared import parse_decimal_sql, each, new_output_path
from faresift.sources.tables import read_table

INTEGER_PARAMS = ("max_depth", "min_samples_split", "min_samples_leaf")

REPORTED_METRICS_CTE = (
    "reported AS (SELECT DISTINCT * FROM run_metrics WHERE NOT isnan(metric_value))"
)

LATEST_F1_CTE = f"""{REPORTED_METRICS_CTE},
f1 AS (
    SELECT run_id, arg_max(metric_value, entry_no) AS f1_score
    FROM reported WHERE metric_name = 'f1_score' GROUP BY run_id)"""

TRIALS_CTE = f"""
settings AS (
    SELECT run_id,
           max(param_value) FILTER (param_name = 'criterion' AND param_value IN ('gini', 'entropy'))
               AS criterion,
           {each("max(whole) FILTER (param_name = '{name}') AS {name}", INTEGER_PARAMS)},
           max(x) FILTER (param_name = 'min_impurity_decrease') AS min_impurity_decrease
    FROM (SELECT *, {parse_decimal_sql("param_value")} AS x,
                 if(x = floor(x), try_cast(x AS INT), NULL) AS whole FROM run_params)
    GROUP BY run_id),
trials AS (
    SELECT run_id, sweep_id, status, settings.* EXCLUDE (run_id)
    FROM train_runs LEFT JOIN settings USING (run_id) WHERE sweep_id IS NOT NULL)"""

EPOCHS_CTE = f"""{REPORTED_METRICS_CTE},
epochs AS (
    SELECT run_id, epoch_no,
           arg_max(metric_value, entry_no) FILTER (metric_name = 'loss') AS loss,
           arg_max(metric_value, entry_no) FILTER (metric_name = 'val_loss') AS val_loss
    FROM reported WHERE epoch_no IS NOT NULL AND metric_name IN ('loss', 'val_loss')
    GROUP BY run_id, epoch_no)"""


def _read_tracking_tables(
    spark: SparkSession, folder: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in table_names]


def register_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Register each finished run as the next version of its model and return the registry."""
    return bookkeeping.register_runs(spark, folder, new_output_path(spark))


MODEL_VERSIONS_SQL = f"""
WITH versions AS (
    SELECT model_name, version_no, model_id, NULL::BIGINT AS run_id FROM saved_models
    UNION ALL
    SELECT model_name,
           (coalesce(highest, 0) + row_number() OVER (
               PARTITION BY model_name ORDER BY ended_at NULLS LAST, run_id))::INT,
           NULL, run_id
    FROM train_runs
    LEFT JOIN (SELECT model_name, max(version_no) AS highest FROM saved_models GROUP BY ALL)
        USING (model_name)
    WHERE status = 'FINISHED' AND model_name NOT IN {tracking.UNREGISTERED_MODELS})
SELECT *, version_no = max(version_no) OVER (PARTITION BY model_name) AS is_latest FROM versions
"""


def upsert_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert one value per run and final metric from a log with duplicates and corrections."""
    return bookkeeping.merge_metrics(spark, folder, new_output_path(spark))


CURRENT_METRICS_SQL = f"""
WITH {REPORTED_METRICS_CTE}
SELECT run_id, metric_name, metric_value, entry_no,
       count(*) OVER (PARTITION BY run_id, metric_name) AS n_entries
FROM reported WHERE epoch_no IS NULL
QUALIFY row_number() OVER (PARTITION BY run_id, metric_name
                           ORDER BY if(metric_name = 'recall_score', entry_no, -entry_no)) = 1
"""


def sweep_trial_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return every sweep trial with its typed hyperparameters and F1 score."""
    return tracking.build_trial_table(
        *_read_tracking_tables(spark, folder, "train_runs", "run_params", "run_metrics")
    )


SWEEP_TRIALS_SQL = f"""
WITH {LATEST_F1_CTE}, {TRIALS_CTE} SELECT * FROM trials LEFT JOIN f1 USING (run_id)
"""


def best_sweep_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best finished run of each sweep and its F1 score."""
    return tracking.best_trials(
        *_read_tracking_tables(spark, folder, "train_runs", "run_metrics")
    )


BEST_TRIALS_SQL = f"""
WITH {LATEST_F1_CTE}
SELECT sweep_id, count(*) AS n_runs, count(f1_score) AS n_scored,
       first(f1.run_id ORDER BY f1_score DESC NULLS LAST, f1.run_id) AS best_run_id,
       max(f1_score) AS best_f1
FROM train_runs r LEFT JOIN f1 ON f1.run_id = r.run_id AND status = 'FINISHED'
WHERE sweep_id IS NOT NULL GROUP BY sweep_id
"""


def sweep_remaining_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grid points that have no finished trial in each sweep."""
    return tracking.remaining_trials(
        *_read_tracking_tables(spark, folder, "train_runs", "run_params")
    )


REMAINING_TRIALS_SQL = f"""
WITH {TRIALS_CTE}
SELECT * REPLACE (min_impurity_decrease::DOUBLE AS min_impurity_decrease)
FROM (SELECT DISTINCT sweep_id FROM trials),
     {", ".join(f"(SELECT unnest({list(values)}) AS {name})" for name, values in TREE_GRID.items())}
EXCEPT
SELECT sweep_id, {", ".join(TREE_GRID)} FROM trials WHERE status = 'FINISHED'
"""


def sweep_parameter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate F1 by sweep and hyperparameter value, to narrow the next search."""
    tracking_dfs = _read_tracking_tables(
        spark, folder, "train_runs", "run_params", "run_metrics"
    )
    return tracking.parameter_effects(*tracking_dfs)


PARAMETER_EFFECTS_SQL = f"""
WITH {LATEST_F1_CTE},
choices(param_name, choice) AS (
    VALUES {", ".join(str((name, str(x))) for name, values in TREE_GRID.items() for x in values)})
SELECT sweep_id, param_name, choice, count(*) AS n_trials, avg(f1_score) AS mean_f1,
       max(f1_score) AS best_f1
FROM train_runs JOIN f1 USING (run_id)
JOIN (SELECT DISTINCT * FROM run_params) USING (run_id) JOIN choices USING (param_name)
WHERE sweep_id IS NOT NULL AND status = 'FINISHED'
  AND (param_value = choice OR {parse_decimal_sql("param_value")} = try_cast(choice AS DOUBLE))
GROUP BY sweep_id, param_name, choice
"""


def loss_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training and validation loss curves of all network runs."""
    return tracking.loss_curves(read_table(spark, folder, "run_metrics"))


LOSS_CURVES_SQL = f"""
WITH {EPOCHS_CTE}
SELECT *, min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch_no) AS best_val_loss FROM epochs
"""


def early_stopping_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Find the epoch at which early stopping with patience 3 would have ended each network run."""
    return tracking.simulate_early_stopping(read_table(spark, folder, "run_metrics"))


EARLY_STOPS_SQL = f"""
WITH {EPOCHS_CTE},
lows AS (
    SELECT *, min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch_no) AS best_val_loss
    FROM epochs WHERE val_loss IS NOT NULL),
waits AS (
    SELECT run_id, epoch_no AS stop_epoch, row_number() OVER streak = 4 AS stopped,
           min(epoch_no) OVER streak AS best_epoch, best_val_loss
    FROM lows WINDOW streak AS (PARTITION BY run_id, best_val_loss ORDER BY epoch_no))
SELECT * FROM waits
QUALIFY row_number() OVER (
    PARTITION BY run_id ORDER BY stopped DESC, if(stopped, stop_epoch, -stop_epoch)) = 1
"""
