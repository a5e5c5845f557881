"""Column expressions for labels, predictions, log loss and split impurity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5
PROBABILITY_FLOOR = 1e-7


def is_labelled() -> Column:
    return F.col("fraud").isin(0, 1)


def class_counts() -> tuple[Column, Column]:
    """Return the aggregate expressions `n_fraud` and `n_legit`."""
    return F.expr("count_if(fraud = 1) AS n_fraud"), F.expr(
        "count_if(fraud = 0) AS n_legit"
    )


def predict_label(score_col: str = "score") -> Column:
    """Return 1 where the score is strictly greater than 0.5, else 0."""
    return (F.col(score_col) > DECISION_THRESHOLD).cast("int")


def log_loss(score_col: str = "score") -> Column:
    """Return the per-row log loss (natural log), with the score clipped away from 0 and 1."""
    p = F.least(
        F.greatest(score_col, F.lit(PROBABILITY_FLOOR)), F.lit(1 - PROBABILITY_FLOOR)
    )
    return -F.ln(F.when(F.col("fraud") == 1, p).otherwise(1 - p))


def gini_mass(fraud: Column, legit: Column) -> Column:
    """Return the Gini impurity, 2p(1-p), multiplied by the total row weight."""
    return F.when(
        (fraud > 0) & (legit > 0), 2.0 * fraud * legit / (fraud + legit)
    ).otherwise(0.0)


def entropy_mass(fraud: Column, legit: Column) -> Column:
    """Return the entropy in bits, multiplied by the total row weight."""
    total = fraud + legit
    weighted_entropy = -fraud * F.log2(fraud / total) - legit * F.log2(legit / total)
    return F.when((fraud > 0) & (legit > 0), weighted_entropy).otherwise(0.0)
