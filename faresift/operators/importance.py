"""Feature importances computed from tree node tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresift.functions.values import safe_divide


def _feature_rank(by: Sequence[str], value: Column | str) -> Column:
    """Rank features within each model by descending value, breaking ties by name."""
    return F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc(value), "feature")
    )


def gain_importances(
    models_df: DataFrame, nodes_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per model and feature, with the model's columns, `importance` and `rank_no`.

    For a `logit` model, gains are normalised by the model's total gain. For a `mean` model, they
    are normalised per tree and averaged over the trees with positive gain.
    """
    normalisation_key = F.when(F.col("kind") == "mean", F.col("tree_no")).alias("unit")
    gains_df = (
        nodes_df.filter(F.isnotnull("feature"))
        .join(models_df, "model_id")
        .repartition("model_id")
        .groupBy("model_id", normalisation_key, "feature")
        .agg(F.sum("gain").alias("gain"))
        .withColumn(
            "unit_gain", F.sum("gain").over(Window.partitionBy("model_id", "unit"))
        )
    )
    gain_shares_df = (
        gains_df.filter("unit_gain > 0")
        .groupBy("model_id", "feature")
        .agg(F.expr("sum(gain / unit_gain) AS share"))
    )
    importance = safe_divide(
        F.col("share"), F.sum("share").over(Window.partitionBy("model_id"))
    )
    return (
        models_df.withColumn("feature", F.explode(F.lit(list(features))))
        .join(gain_shares_df, ["model_id", "feature"], "left")
        .withColumn("importance", importance)
        .withColumn("rank_no", _feature_rank(["model_id"], F.round("importance", 9)))
        .drop("share")
    )


def split_statistics(nodes_df: DataFrame) -> DataFrame:
    """Return the split count, mean gain and rank by each, per model and split feature."""
    return (
        nodes_df.filter(F.isnotnull("feature"))
        .groupBy("model_id", "feature")
        .agg(F.count("*").alias("n_splits"), F.avg("gain").alias("mean_gain"))
        .withColumn("gain_rank", _feature_rank(["model_id"], "mean_gain"))
        .withColumn("weight_rank", _feature_rank(["model_id"], "n_splits"))
    )
