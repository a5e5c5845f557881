"""Single-scan cardinality and quantile sketches for sizing dictionaries and bins before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresift.functions.values import double_array_literal, nan_to_null
from faresift.operators.scaling import unpivot_numeric_features
from faresift.schema import FeatureSpec

# 2^14 registers give a standard error of 0.8%.
CARDINALITY_SKETCH_BITS = 14
QUANTILE_ACCURACY = 4000


def approximate_cardinality(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Estimate the distinct values per feature, and the distinct feature rows as `all_features`.

    Each column is hashed separately first, so that missing values are counted and rows that differ
    only in which column is missing remain distinct.
    """
    feature_cols = [
        *map(F.col, spec.categorical),
        *(nan_to_null(name) + 0.0 for name in spec.numeric),
    ]
    hashed_df = df.select(*map(F.xxhash64, feature_cols)).toDF(*spec.features)
    hashed_df = hashed_df.withColumn("all_features", F.xxhash64(*spec.features))
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(name, CARDINALITY_SKETCH_BITS)).alias(
            name
        )
        for name in hashed_df.columns
    ]
    return hashed_df.agg(*estimates).unpivot(
        [], hashed_df.columns, "feature", "approx_distinct"
    )


def quantile_edges(
    df: DataFrame, features: Sequence[str], n_bins: int = 255
) -> DataFrame:
    """Return the inner edges of equal-frequency bins, accurate to 1 / QUANTILE_ACCURACY in rank."""
    probabilities = double_array_literal(
        edge_no / n_bins for edge_no in range(1, n_bins)
    )
    return (
        unpivot_numeric_features(df, features)
        .filter(F.isnotnull("value"))
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "edges"
            ),
        )
        .select("feature", "n_values", F.posexplode("edges").alias("slot", "edge"))
        .selectExpr("feature", "slot + 1 AS edge_no", "n_values", "edge")
    )
