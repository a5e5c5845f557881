"""Confusion counts and the classification metrics derived from them.

The input has a `fraud` label of 0 or 1 and a `score`. One aggregation reduces it to four counts
per group; the reports are projections of those counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresift.functions.labels import predict_label, is_labelled, log_loss
from faresift.functions.values import safe_divide

# Maps each confusion matrix cell to its (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}

# Each formula returns (numerator, denominator) and accepts counts as numbers or columns.
METRICS = {
    "accuracy_score": lambda tp, fp, tn, fn: (tp + tn, tp + fp + tn + fn),
    "f1_score": lambda tp, fp, tn, fn: (2 * tp, 2 * tp + fp + fn),
    "precision_score": lambda tp, fp, tn, fn: (tp, tp + fp),
    "recall_score": lambda tp, fp, tn, fn: (tp, tp + fn),
    "specificity_score": lambda tp, fp, tn, fn: (tn, tn + fp),
}

SUBSETS = ("train", "validation", "test")


class ConfusionMatrix(NamedTuple):
    """The collected confusion counts of one model."""

    tp: int
    fp: int
    tn: int
    fn: int

    def metrics(self) -> dict[str, float]:
        """Return each metric in `METRICS` as a percentage, or 0 where it is undefined."""
        fractions = {name: formula(*self) for name, formula in METRICS.items()}
        return {
            name: 100 * num / denom if denom else 0.0
            for name, (num, denom) in fractions.items()
        }


def is_valid_score() -> Column:
    """Check that a row is labelled and its score is in [0, 1].

    NaN sorts above every number, so the range check excludes it.
    """
    return is_labelled() & F.col("score").between(0, 1)


def filter_valid_scores(score_log_df: DataFrame) -> DataFrame:
    """Return the valid rows of a score log, deduplicated."""
    valid_df = score_log_df.filter(is_valid_score())
    return valid_df.select(
        "row_id", "scorer", "subset_name", "fraud", "score"
    ).distinct()


def confusion_aggregates(prediction: Column) -> list[Column]:
    """Return the `tp`, `fp`, `tn` and `fn` aggregate expressions for a 0/1 prediction."""
    return [
        F.count_if((F.col("fraud") == label) & (prediction == predicted)).alias(cell)
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_counts(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return scores_df.groupBy(*by).agg(*confusion_aggregates(predict_label()))


def metric(name: str) -> Column:
    """Compute the named metric from the confusion counts as a percentage, or 0 if undefined."""
    numerator, denominator = METRICS[name](*map(F.col, CONFUSION_CELLS))
    return safe_divide(100 * numerator, denominator).alias(name)


def with_metrics(counts_df: DataFrame) -> DataFrame:
    return counts_df.select("*", *map(metric, METRICS))


def unpivot_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and metric in `METRICS`."""
    return with_metrics(counts_df).unpivot(
        list(by), list(METRICS), "metric_name", "metric_value"
    )


def unpivot_confusion_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix with one row per cell, including cells with a zero count."""
    cells = [
        F.expr(
            f"struct({label} AS fraud, {predicted} AS prediction, {cell} AS n_tickets)"
        )
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    ]
    return counts_df.select(*by, F.inline(F.array(*cells)))


def class_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages.

    Metrics are fractions rather than percentages.
    """
    tp, fp, tn, fn = map(F.col, CONFUSION_CELLS)
    n_legit, n_fraud = tn + fp, tp + fn
    n_rows = n_legit + n_fraud

    def precision_recall_f1(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        return [
            safe_divide(true_pos, true_pos + false_pos),
            safe_divide(true_pos, true_pos + false_neg),
            safe_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        ]

    def build_row(name: str, values: Sequence[Column], support: Column) -> Column:
        fields = (
            "report_line",
            "precision_score",
            "recall_score",
            "f1_score",
            "support",
        )
        columns = (F.lit(name), *values, support)
        return F.struct(
            *(column.alias(field) for column, field in zip(columns, fields))
        )

    legit_metrics = precision_recall_f1(tn, fn, fp)
    fraud_metrics = precision_recall_f1(tp, fp, fn)
    pairs = list(zip(legit_metrics, fraud_metrics))
    null_value = F.lit(None).cast("double")
    report_rows = F.array(
        build_row("0", legit_metrics, n_legit),
        build_row("1", fraud_metrics, n_fraud),
        build_row(
            "accuracy", [null_value, null_value, safe_divide(tp + tn, n_rows)], n_rows
        ),
        build_row("macro avg", [(a + b) / 2 for a, b in pairs], n_rows),
        build_row(
            "weighted avg",
            [safe_divide(a * n_legit + b * n_fraud, n_rows) for a, b in pairs],
            n_rows,
        ),
    )
    return counts_df.select(*by, F.inline(report_rows))


def compare_subsets(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return accuracy and log loss per subset, and the train-test accuracy gap to flag overfitting."""
    metric_exprs = {
        "accuracy": 100 * (predict_label() == F.col("fraud")).cast("int"),
        "loss": log_loss(),
    }
    mean_exprs = [
        F.avg(F.when(F.col("subset_name") == subset, value)).alias(f"{subset}_{name}")
        for name, value in metric_exprs.items()
        for subset in SUBSETS
    ]
    accuracy_gap = F.col("train_accuracy") - F.col("test_accuracy")
    return (
        scores_df.groupBy(*by).agg(*mean_exprs).withColumn("accuracy_gap", accuracy_gap)
    )
