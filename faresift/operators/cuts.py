"""Exact split search using only DataFrame operations, for features of any cardinality.

Rows are aggregated per distinct value, a distributed cumulative sum gives the left-side totals of
every candidate split, and a final aggregation selects the best split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresift.functions.labels import entropy_mass, gini_mass
from faresift.operators.joins import lookup_join
from faresift.operators.ordering import with_running_aggregates
from faresift.operators.tallies import (
    NUMERIC_EXPR,
    TEXT_EXPR,
    aggregate_by_feature_value,
)

TIE_TOLERANCE = 1e-12
GAIN_TOLERANCE = 1e-9
IMPURITY_MASS = {"gini": gini_mass, "entropy": entropy_mass}


def candidate_splits(
    df: DataFrame,
    features: Sequence[str],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return a split at each midpoint between adjacent values, per group and `feature`.

    Each measure x is summed as `left_x`, `right_x` and `total_x`. Missing values go right.
    """
    sum_exprs = (F.sum(measure).alias(name) for name, measure in measures.items())
    value_sums_df = aggregate_by_feature_value(
        df, features, NUMERIC_EXPR, *sum_exprs, by=by
    )
    ranked_df = with_running_aggregates(
        value_sums_df.withColumn("is_missing", F.isnull("value")),
        [*by, "feature"],
        ["is_missing", "value"],
        sums=list(measures),
        following=["value"],
    )
    # The midpoint of two adjacent doubles can round up, which would send both values left.
    midpoint = "value / 2 + next_value / 2"
    return ranked_df.filter(F.isnotnull("next_value")).selectExpr(
        *by,
        "feature",
        f"if({midpoint} < next_value, {midpoint}, value) AS threshold",
        *(f"running_{name} AS left_{name}" for name in measures),
        *(f"total_{name} - running_{name} AS right_{name}" for name in measures),
        *(f"total_{name}" for name in measures),
    )


def select_best_splits(
    splits_df: DataFrame,
    by: Sequence[str],
    tiebreak_cols: Sequence[str],
    tolerance: float = TIE_TOLERANCE,
) -> DataFrame:
    """Return the split with the highest `gain` in each group.

    Splits within `tolerance` of the maximum are tied, and the first by `tiebreak_cols` is selected.
    """
    max_gain_df = splits_df.groupBy(*by).agg(F.max("gain").alias("top_gain"))
    value_cols = [name for name in splits_df.columns if name not in by]
    return (
        lookup_join(splits_df, max_gain_df, by, "threshold")
        .filter(F.col("gain") >= F.col("top_gain") - tolerance)
        .groupBy(*by)
        .agg(
            F.min_by(F.struct(*value_cols, "top_gain"), F.struct(*tiebreak_cols)).alias(
                "cut"
            )
        )
        .select(*by, "cut.*")
    )


def class_weights(weight: Column) -> dict[str, Column]:
    """Return the per-class weight measures required by `impurity_decrease`."""
    return {
        "n_fraud": weight * F.col("fraud"),
        "n_legit": weight * (1 - F.col("fraud")),
    }


def impurity_decrease(criterion: str) -> Column:
    """Return the parent impurity minus the weighted mean impurity of a split's two children."""
    parent, left, right = (
        IMPURITY_MASS[criterion](F.col(f"{side}_n_fraud"), F.col(f"{side}_n_legit"))
        for side in ("total", "left", "right")
    )
    return (parent - left - right) / (F.col("total_n_fraud") + F.col("total_n_legit"))


def best_impurity_splits(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the split with the largest impurity decrease per numeric feature and criterion."""
    splits_df = candidate_splits(df, features, class_weights(F.lit(1))).select(
        "feature",
        "threshold",
        F.expr("left_n_fraud + left_n_legit AS n_left"),
        F.expr("left_n_fraud AS n_left_fraud"),
        *(impurity_decrease(criterion).alias(criterion) for criterion in IMPURITY_MASS),
    )
    id_cols = [name for name in splits_df.columns if name not in IMPURITY_MASS]
    gains_df = splits_df.unpivot(id_cols, list(IMPURITY_MASS), "criterion", "gain")
    best_df = select_best_splits(gains_df, ["criterion", "feature"], ["threshold"])
    return best_df.select("criterion", *id_cols, F.col("gain").alias("decrease"))


def best_newton_splits(
    scores_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    l2: float = 1.0,
    min_hessian: float = 1.0,
) -> DataFrame:
    """Return the best split per group and feature for the next second-order boosting step."""
    measures = {"g": F.expr("score - fraud"), "h": F.expr("score * (1 - score)")}

    def leaf_value(side: str) -> Column:
        return -F.col(f"{side}_g") / (F.col(f"{side}_h") + l2)

    left, right, parent = (
        -F.col(f"{side}_g") * leaf_value(side) for side in ("left", "right", "total")
    )
    splits_df = (
        candidate_splits(scores_df, features, measures, by)
        .filter(F.least("left_h", "right_h") >= min_hessian)
        .select(
            *by,
            "feature",
            "threshold",
            ((left + right - parent) / 2).alias("gain"),
            leaf_value("left").alias("left_value"),
            leaf_value("right").alias("right_value"),
        )
    )
    best_df = select_best_splits(
        splits_df, [*by, "feature"], ["threshold"], GAIN_TOLERANCE
    )
    return best_df.filter("top_gain > 0").drop("top_gain")


def rank_categories_by_fraud_rate(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank categories by ascending fraud rate, with the Gini decrease of splitting after each.

    For two classes, the optimal binary split is always one of these (Breiman et al., 1984).
    """
    agg_exprs = F.count("*").alias("n_tickets"), F.sum("fraud").alias("n_fraud")
    rates_df = (
        aggregate_by_feature_value(df, features, TEXT_EXPR, *agg_exprs)
        .withColumnRenamed("value", "category")
        .selectExpr(
            "*", "n_fraud / n_tickets AS fraud_rate", "category IS NULL AS is_null"
        )
    )
    count_cols = ["n_tickets", "n_fraud"]
    ranked_df = with_running_aggregates(
        rates_df, ["feature"], ["fraud_rate", "is_null", "category"], sums=count_cols
    )
    n_total = F.col("total_n_tickets")
    n_left = F.col("running_n_tickets")
    right_rate = F.try_divide(
        F.expr("total_n_fraud - running_n_fraud"), n_total - n_left
    )
    rate_diff = F.col("running_n_fraud") / n_left - right_rate
    return ranked_df.select(
        "feature",
        F.col("position").cast("int").alias("order_no"),
        "category",
        *count_cols,
        "fraud_rate",
        (
            2
            * (n_left / n_total)
            * ((n_total - n_left) / n_total)
            * rate_diff
            * rate_diff
        ).alias("decrease"),
    )
