"""ROC and precision-recall curves, ROC AUC, and threshold tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresift.functions.labels import DECISION_THRESHOLD, class_counts
from faresift.functions.values import double_array_literal, safe_divide
from faresift.operators.joins import lookup_join
from faresift.operators.metrics import CONFUSION_CELLS, confusion_aggregates, metric
from faresift.operators.ordering import with_running_aggregates
from faresift.runtime import materialise

# Number of evenly spaced quantiles in each class's sketch. The error in any derived rate is at most
# 1 / (2 * SKETCH_POINTS) + 1 / SKETCH_ACCURACY = 0.0006, and the AUC error is at most twice that.
SKETCH_POINTS = 1000
SKETCH_ACCURACY = 10_000


def operating_points(scores_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct score, from which all exact curves are derived.

    `n_fraud` and `n_legit` count the rows scoring exactly `threshold`; `tp`, `fp`, `tn` and `fn`
    are the confusion counts for `score >= threshold`. `is_corner` is false for intermediate points
    in a run of identical ROC steps.
    """
    count_cols = ("n_fraud", "n_legit")
    score_counts_df = scores_df.groupBy(*group_cols, "score").agg(*class_counts())
    cumulative_df = with_running_aggregates(
        score_counts_df.withColumn("falling", -F.col("score")),
        group_cols,
        ["falling"],
        sums=count_cols,
        following=count_cols,
    )
    return cumulative_df.selectExpr(
        *group_cols,
        "score AS threshold",
        *count_cols,
        "running_n_fraud AS tp",
        "running_n_legit AS fp",
        "total_n_legit - running_n_legit AS tn",
        "total_n_fraud - running_n_fraud AS fn",
        "position = 1 AS is_highest",
        "position = 1 OR NOT (n_fraud <=> next_n_fraud AND n_legit <=> next_n_legit) AS is_corner",
    )


def _with_origin_point(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add an origin point to each group, with a null threshold and no predicted positives."""
    point = F.struct("threshold", *CONFUSION_CELLS)
    origin = F.expr(
        "struct(double(NULL) AS threshold, 0L AS tp, 0L AS fp, fp + tn AS tn, tp + fn AS fn)"
    )
    point_array = F.when(F.col("is_highest"), F.array(origin, point)).otherwise(
        F.array(point)
    )
    return points_df.select(*group_cols, F.inline(point_array))


def roc_points(points_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the corner points of the ROC curve. A rate is null if its class is absent."""
    return _with_origin_point(points_df.filter("is_corner"), group_cols).selectExpr(
        *group_cols,
        "tp",
        "fp",
        "threshold",
        "try_divide(tp, tp + fn) AS tpr",
        "try_divide(fp, fp + tn) AS fpr",
    )


def precision_recall_points(
    points_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the precision-recall curve, including the endpoint at precision 1 and recall 0."""
    tp = F.col("tp")
    n_flagged = tp + F.col("fp")
    recall = F.when(n_flagged == 0, 0.0).otherwise(
        safe_divide(tp, tp + F.col("fn"), otherwise=1.0)
    )
    return _with_origin_point(points_df, group_cols).select(
        *group_cols,
        n_flagged.alias("n_flagged"),
        "threshold",
        "tp",
        safe_divide(tp, n_flagged, otherwise=1.0).alias("precision_score"),
        recall.alias("recall_score"),
    )


def _auc_expr() -> Column:
    """Compute Mann-Whitney AUC: each fraud outranks `tn` non-frauds, and ties count as half."""
    return F.expr(
        "try_divide(sum(n_fraud * (tn + n_legit / 2)), double(sum(n_fraud)) * sum(n_legit))"
    )


def summarise_points(points_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return class counts, confusion counts at `DECISION_THRESHOLD`, and `auc` for each group."""
    is_flagged = F.col("threshold") > DECISION_THRESHOLD
    confusion_counts = [
        F.sum(
            F.when(
                is_flagged == bool(predicted), F.col("n_fraud" if label else "n_legit")
            )
        )
        for label, predicted in CONFUSION_CELLS.values()
    ]
    counts = zip(
        ("n_fraud", "n_legit", *CONFUSION_CELLS),
        (F.sum("n_fraud"), F.sum("n_legit"), *confusion_counts),
    )
    return points_df.groupBy(*group_cols).agg(
        *(F.zeroifnull(count).alias(name) for name, count in counts),
        _auc_expr().alias("auc"),
    )


def tune_thresholds(
    validation_df: DataFrame, test_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the threshold with the best validation F1 (highest on ties) and its test metrics."""
    best = F.max(F.struct(metric("f1_score").alias("validation_f1"), "threshold"))
    thresholds_df = materialise(
        operating_points(validation_df, group_cols)
        .groupBy(*group_cols)
        .agg(best.alias("best"))
        .select(*group_cols, "best.threshold", "best.validation_f1")
    )
    joined_df = lookup_join(test_df, thresholds_df, group_cols, "row_id")
    counts_df = joined_df.groupBy(*group_cols).agg(
        *confusion_aggregates(F.expr("int(score >= threshold)"))
    )
    return (
        thresholds_df.join(counts_df, list(group_cols), "left")
        .fillna(0, list(CONFUSION_CELLS))
        .withColumn("test_f1", metric("f1_score"))
    )


def _sketch_points(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return operating points from per-class quantiles, at most 2 * SKETCH_POINTS per group."""
    probabilities = double_array_literal(
        (i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)
    )
    sketches_df = scores_df.groupBy(*group_cols, "fraud").agg(
        F.count("*").alias("class_size"),
        F.percentile_approx("score", probabilities, SKETCH_ACCURACY).alias("quantiles"),
    )
    threshold_counts_df = (
        (sketches_df.repartition(*group_cols) if group_cols else sketches_df)
        .select(
            *group_cols,
            "fraud",
            "class_size",
            F.explode("quantiles").alias("threshold"),
        )
        .groupBy(*group_cols, "threshold")
        .agg(
            *class_counts(),
            F.expr("max(if(fraud = 1, class_size, 0)) AS all_fraud"),
            F.expr("max(if(fraud = 0, class_size, 0)) AS all_legit"),
        )
    )
    window = Window.partitionBy(*group_cols).orderBy(F.desc("threshold"))
    cumulative_counts = {
        "tp": F.sum("n_fraud").over(window),
        "fp": F.sum("n_legit").over(window),
    }
    return threshold_counts_df.withColumns(cumulative_counts).withColumn(
        "tn", SKETCH_POINTS - F.col("fp")
    )


def approximate_auc(scores_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Estimate ROC AUC from quantile sketches without a full sort. Class counts are exact."""
    return (
        _sketch_points(scores_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.max("all_fraud").alias("n_fraud"),
            F.max("all_legit").alias("n_legit"),
            _auc_expr().alias("approx_auc"),
        )
    )


def approximate_roc_points(
    scores_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Estimate the operating point for each target FPR from 1% to 99% using quantile sketches."""
    points_per_percent = SKETCH_POINTS // 100
    fpr_range_cols = {
        "first_pct": F.expr(f"int((fp - n_legit) div {points_per_percent}) + 1"),
        "last_pct": F.expr(f"least(int(fp div {points_per_percent}), 99)"),
        "has_fraud": F.max("all_fraud").over(Window.partitionBy(*group_cols)) > 0,
    }
    return (
        _sketch_points(scores_df, group_cols)
        .withColumns(fpr_range_cols)
        .filter("has_fraud AND first_pct <= last_pct")
        .select(
            *group_cols,
            F.explode(F.sequence("first_pct", "last_pct")).alias("fpr_pct"),
            "threshold",
            (F.col("fp") / SKETCH_POINTS).alias("fpr"),
            (F.col("tp") / SKETCH_POINTS).alias("tpr"),
        )
    )
