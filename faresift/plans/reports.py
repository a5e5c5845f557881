"""Build model evaluation reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.learners.models import TreeModel
from faresift.operators import curves, importance, metrics
from faresift.operators.votes import BASE_MODELS, VOTE_COLUMNS
from faresift.runtime import materialise, create_small_dataframe


def build_score_reports(
    scores: DataFrame, by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build all reports for labelled scores, ranking them once. `summary` has one row per group."""
    points = materialise(curves.operating_points(scores, by))
    summary = materialise(metrics.with_metrics(curves.summarise_points(points, by)))
    return {
        "summary": summary,
        "confusion_matrix": metrics.unpivot_confusion_counts(summary, by),
        "class_report": metrics.class_report(summary, by),
        "roc_curve": curves.roc_points(points, by),
        "precision_recall_curve": curves.precision_recall_points(points, by),
    }


def importance_report(
    spark: SparkSession, model: TreeModel, features: Sequence[str]
) -> DataFrame:
    """Rank features by share of total gain, mean gain and split count."""
    nodes = model.nodes(spark).withColumn("model_id", F.lit(0))
    model_metadata = create_small_dataframe(
        spark, [(0, model.kind)], "model_id int, kind string"
    )
    return (
        importance.gain_importances(model_metadata, nodes, features)
        .join(importance.split_statistics(nodes), ["model_id", "feature"], "left")
        .fillna(0, ["n_splits"])
        .drop("model_id", "kind")
        .coalesce(1)
        .sortWithinPartitions("rank_no")
    )


def build_base_model_report(votes: DataFrame) -> DataFrame:
    """Return the confusion matrix for each base model in an ensemble."""
    renamed_votes = votes.withColumnsRenamed(dict(zip(VOTE_COLUMNS, BASE_MODELS)))
    scores = renamed_votes.unpivot(["fraud"], list(BASE_MODELS), "voter", "score")
    return metrics.unpivot_confusion_counts(
        metrics.confusion_counts(scores, ["voter"]), ["voter"]
    )
