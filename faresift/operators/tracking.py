"""Queries over training run logs: final metrics, loss curves, sweep trials and model versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresift.functions.values import parse_double, nan_to_null, parse_int
from faresift.operators.ordering import with_running_aggregates

# Hyperparameter grid for the decision-tree sweep.
TREE_GRID = {
    "criterion": ("gini", "entropy"),
    "max_depth": (50, 150, 500, 1000),
    "min_samples_split": (10, 50, 100, 300, 500, 1000),
    "min_samples_leaf": (20, 50, 100, 300, 500, 800),
    "min_impurity_decrease": (0.0001, 0.001, 0.01, 0.1),
}

# Models that are evaluated by their jobs but never registered.
UNREGISTERED_MODELS = ("embedding_network", "stacked_ensemble")

ParamGrid = Mapping[str, Sequence]


def is_finished() -> Column:
    return F.col("status") == "FINISHED"


def filter_reported_metrics(metrics_df: DataFrame) -> DataFrame:
    """Drop log entries whose metric value is null or NaN."""
    return metrics_df.filter(nan_to_null("metric_value").isNotNull())


def get_current_metrics(entries_df: DataFrame) -> DataFrame:
    """Return the latest value per run and metric from deduplicated log entries.

    For `recall_score` the first value is used instead, because some trainers log their specificity
    as a second `recall_score`.
    """
    entry_no = F.col("entry_no").cast("bigint")
    precedence = F.when(F.col("metric_name") == "recall_score", -entry_no).otherwise(
        entry_no
    )
    return entries_df.groupBy("run_id", "metric_name").agg(
        F.max_by("metric_value", precedence).alias("metric_value"),
        F.max_by("entry_no", precedence).alias("entry_no"),
        F.count("*").alias("n_entries"),
    )


def filter_f1_entries(metrics_df: DataFrame) -> DataFrame:
    entries_df = filter_reported_metrics(metrics_df).filter(
        F.col("metric_name") == "f1_score"
    )
    return entries_df.selectExpr("run_id", "entry_no", "metric_value AS f1_score")


def get_latest_f1(metrics_df: DataFrame) -> DataFrame:
    """Return the latest reported `f1_score` for each run."""
    latest_f1 = F.max_by("f1_score", "entry_no").alias("f1_score")
    return filter_f1_entries(metrics_df).groupBy("run_id").agg(latest_f1)


def filter_sweep_runs(runs_df: DataFrame) -> DataFrame:
    return runs_df.filter(F.isnotnull("sweep_id")).select(
        "run_id", "sweep_id", "status"
    )


def pivot_run_params(params_df: DataFrame, grid: ParamGrid = TREE_GRID) -> DataFrame:
    """Pivot parameters to one row per run, cast to the grid's types. Invalid values become null."""

    def parse_param(name: str) -> Column:
        raw_value, choices = F.col(name), grid[name]
        if isinstance(choices[0], str):
            return F.when(raw_value.isin(*choices), raw_value)
        return (
            parse_int(raw_value)
            if isinstance(choices[0], int)
            else parse_double(raw_value)
        )

    pivot_exprs = [
        F.max(F.when(F.col("param_name") == name, F.col("param_value"))).alias(name)
        for name in grid
    ]
    pivoted_df = (
        params_df.filter(F.col("param_name").isin(*grid))
        .groupBy("run_id")
        .agg(*pivot_exprs)
    )
    return pivoted_df.withColumns({name: parse_param(name) for name in grid})


def build_trial_table(
    runs_df: DataFrame,
    params_df: DataFrame,
    metrics_df: DataFrame,
    grid: ParamGrid = TREE_GRID,
) -> DataFrame:
    """Join each sweep run with its hyperparameters and F1 score."""
    trials_df = filter_sweep_runs(runs_df).join(
        pivot_run_params(params_df, grid), "run_id", "left"
    )
    return trials_df.join(get_latest_f1(metrics_df), "run_id", "left")


def best_run_aggregates() -> list[Column]:
    """Return aggregates for `best_run_id` and `best_f1`, breaking F1 ties by lowest `run_id`."""
    sort_key = F.when(F.isnotnull("f1_score"), F.struct(-F.col("f1_score"), "run_id"))
    return [
        F.min_by("run_id", sort_key).alias("best_run_id"),
        F.max("f1_score").alias("best_f1"),
    ]


def best_trials(runs_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return the best finished run of each sweep."""
    return (
        filter_sweep_runs(runs_df)
        .join(get_latest_f1(metrics_df), "run_id", "left")
        .withColumn("f1_score", F.when(is_finished(), F.col("f1_score")))
        .groupBy("sweep_id")
        .agg(
            F.count("*").alias("n_runs"),
            F.count("f1_score").alias("n_scored"),
            *best_run_aggregates(),
        )
    )


def remaining_trials(
    runs_df: DataFrame, params_df: DataFrame, grid: ParamGrid = TREE_GRID
) -> DataFrame:
    """Return the grid points of each sweep that have no finished run."""
    trials_df = filter_sweep_runs(runs_df)
    finished_df = trials_df.filter(is_finished()).join(
        pivot_run_params(params_df, grid), "run_id"
    )
    # Each sweep explodes into a full grid, so repartition to stop the few IDs coalescing into one task.
    parallelism = runs_df.sparkSession.sparkContext.defaultParallelism
    grid_df = (
        trials_df.select("sweep_id")
        .distinct()
        .repartition(parallelism, F.xxhash64("sweep_id"))
    )
    for name, choices in grid.items():
        grid_df = grid_df.withColumn(name, F.explode(F.lit(list(choices))))
    return grid_df.join(
        finished_df.select(*grid_df.columns).distinct(), grid_df.columns, "left_anti"
    )


def parameter_effects(
    runs_df: DataFrame,
    params_df: DataFrame,
    metrics_df: DataFrame,
    grid: ParamGrid = TREE_GRID,
) -> DataFrame:
    """Return the finished trial count and mean and best F1 per sweep, parameter and value."""
    trials_df = build_trial_table(runs_df, params_df, metrics_df, grid).filter(
        is_finished() & F.isnotnull("f1_score")
    )
    params_as_strings = {
        name: F.coalesce(
            *(F.when(F.col(name) == choice, str(choice)) for choice in choices)
        )
        for name, choices in grid.items()
    }
    return (
        trials_df.withColumns(params_as_strings)
        .unpivot(["sweep_id", "f1_score"], list(grid), "param_name", "choice")
        .filter(F.isnotnull("choice"))
        .groupBy("sweep_id", "param_name", "choice")
        .agg(
            F.count("*").alias("n_trials"),
            F.avg("f1_score").alias("mean_f1"),
            F.max("f1_score").alias("best_f1"),
        )
    )


def epoch_losses(metrics_df: DataFrame) -> DataFrame:
    """Return the latest logged `loss` and `val_loss` for each run and epoch."""
    loss_names = ("loss", "val_loss")
    loss_exprs = [
        F.expr(
            f"max_by(metric_value, entry_no) FILTER (WHERE metric_name = '{name}') AS {name}"
        )
        for name in loss_names
    ]
    entries_df = filter_reported_metrics(metrics_df).filter(
        F.isnotnull("epoch_no") & F.col("metric_name").isin(*loss_names)
    )
    return entries_df.groupBy("run_id", "epoch_no").agg(*loss_exprs)


def loss_curves(metrics_df: DataFrame) -> DataFrame:
    """Return both losses per run and epoch, with the running minimum of the validation loss."""
    losses_df = epoch_losses(metrics_df)
    curves_df = with_running_aggregates(
        losses_df, ["run_id"], ["epoch_no"], minima=["val_loss"]
    )
    return curves_df.selectExpr(*losses_df.columns, "lowest_val_loss AS best_val_loss")


def simulate_early_stopping(metrics_df: DataFrame, patience: int = 3) -> DataFrame:
    """Find where each run would stop after `patience` epochs without a lower validation loss."""
    val_losses_df = (
        epoch_losses(metrics_df)
        .filter(F.isnotnull("val_loss"))
        .select("run_id", "epoch_no", F.struct("val_loss", "epoch_no").alias("result"))
    )
    epochs_df = with_running_aggregates(
        val_losses_df, ["run_id"], ["epoch_no"], minima=["result"]
    )
    # Early stopping triggers when the best epoch so far is exactly `patience` positions back.
    stop_positions_df = epochs_df.filter("result = lowest_result").select(
        "run_id",
        (F.col("position") + patience).alias("position"),
        F.col("epoch_no").alias("improved_at"),
    )
    stop_candidates_df = (
        epochs_df.join(stop_positions_df, ["run_id", "position"], "left")
        .withColumn("stopped", F.expr("improved_at <=> lowest_result.epoch_no"))
        .filter("stopped OR position = group_size")
    )
    stop_struct = F.expr(
        "struct(epoch_no AS stop_epoch, stopped, lowest_result.epoch_no AS best_epoch, "
        "lowest_result.val_loss AS best_val_loss)"
    )
    return (
        stop_candidates_df.groupBy("run_id")
        .agg(F.min(stop_struct).alias("end"))
        .select("run_id", "end.*")
    )


def assign_next_versions(registered_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Assign version numbers to finished, unregistered runs in order of end time."""
    pending_df = (
        runs_df.filter(is_finished() & ~F.col("model_name").isin(*UNREGISTERED_MODELS))
        .join(registered_df.filter(F.isnotnull("run_id")), "run_id", "left_anti")
        .select(
            "model_name",
            F.isnull("ended_at").alias("never_ended"),
            "ended_at",
            "run_id",
        )
    )
    max_versions_df = registered_df.groupBy("model_name").agg(
        F.max("version_no").alias("step")
    )
    # Each model's highest version sorts first and seeds the running sum; each pending run adds one.
    increments_df = pending_df.withColumn("step", F.lit(1)).unionByName(
        max_versions_df, allowMissingColumns=True
    )
    numbered_df = with_running_aggregates(
        increments_df,
        ["model_name"],
        ["never_ended", "ended_at", "run_id"],
        sums=["step"],
    )
    return numbered_df.filter(F.isnotnull("run_id")).selectExpr(
        "model_name",
        "int(running_step) AS version_no",
        "bigint(NULL) AS model_id",
        "run_id",
    )


def mark_latest(versions_df: DataFrame) -> DataFrame:
    """Add `is_latest`, true for the highest `version_no` of each `model_name`."""
    latest_df = versions_df.groupBy("model_name").agg(
        F.max("version_no").alias("version_no"), F.lit(True).alias("is_latest")
    )
    return versions_df.join(latest_df, ["model_name", "version_no"], "left").fillna(
        False, ["is_latest"]
    )
