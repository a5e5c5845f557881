"""Exact split finding: numeric thresholds, categorical splits, a full tree and boosted stumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresift.learners.exact import fit_exact_stumps, fit_exact_tree
from faresift.operators import cuts
from faresift.plans.validation import encoded_labelled
from faresift.queries.shared import (
    LABELLED_CTE,
    VALID_SCORES_CTE,
    read_tickets,
    unpivot_categorical_sql,
    read_labelled_tickets,
    read_valid_scores,
    unpivot_numeric_sql,
)
from faresift.schema import TICKET_SPEC


def best_split_per_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Find the best split threshold for each numeric column by Gini impurity and by entropy."""
    return cuts.best_impurity_splits(
        read_labelled_tickets(spark, folder), TICKET_SPEC.numeric
    )


def _impurity_sql(fraud_count: str, row_count: str) -> str:
    p = f"(({fraud_count}) / ({row_count}))"
    return f"""CASE WHEN {p} IN (0, 1) THEN 0 WHEN criterion = 'gini' THEN 2 * {p} * (1 - {p})
               ELSE -{p} * log2({p}) - (1 - {p}) * log2(1 - {p}) END"""


IMPURITY_DECREASES_SQL = f"""
WITH {LABELLED_CTE},
sides AS (
    SELECT feature, (x + lead(x) OVER rising) / 2 AS threshold,
           sum(count(*)) OVER rising::BIGINT AS n_left,
           sum(sum(fraud)) OVER rising::BIGINT AS n_left_fraud,
           sum(count(*)) OVER own AS n, sum(sum(fraud)) OVER own AS f
    FROM {unpivot_numeric_sql("labelled")} GROUP BY feature, x
    WINDOW own AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY x NULLS LAST))
SELECT criterion, feature, threshold, n_left, n_left_fraud,
       {_impurity_sql("f", "n")} - n_left / n * {_impurity_sql("n_left_fraud", "n_left")}
       - (n - n_left) / n * {_impurity_sql("f - n_left_fraud", "n - n_left")} AS decrease
FROM (SELECT *, unnest(['gini', 'entropy']) AS criterion FROM sides WHERE threshold IS NOT NULL)
"""

BEST_SPLITS_SQL = f"""
SELECT * FROM (
    SELECT * FROM ({IMPURITY_DECREASES_SQL})
    QUALIFY decrease >= max(decrease) OVER (PARTITION BY criterion, feature) - 1e-12)
QUALIFY row_number() OVER (PARTITION BY criterion, feature ORDER BY threshold) = 1
"""


def category_split_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each column's categories by fraud rate, with the Gini decrease at each split point."""
    return cuts.rank_categories_by_fraud_rate(
        read_labelled_tickets(spark, folder), TICKET_SPEC.categorical
    )


CATEGORY_ORDER_SQL = f"""
WITH {LABELLED_CTE},
rates AS (
    SELECT feature, category, count(*) AS n_tickets, sum(fraud)::BIGINT AS n_fraud,
           n_fraud / n_tickets AS fraud_rate
    FROM {unpivot_categorical_sql("labelled")} GROUP BY feature, category),
sides AS (
    SELECT *, row_number() OVER rising::INT AS order_no,
           sum(n_tickets) OVER rising AS l, sum(n_fraud) OVER rising AS lf,
           sum(n_tickets) OVER own AS n, sum(n_fraud) OVER own AS f
    FROM rates
    WINDOW own AS (PARTITION BY feature),
           rising AS (PARTITION BY feature ORDER BY fraud_rate, category NULLS LAST))
SELECT feature, order_no, category, n_tickets, n_fraud, fraud_rate,
       2 * l * (n - l) * pow(lf / l - (f - lf) / nullif(n - l, 0), 2) / (n * n) AS decrease
FROM sides
"""


def residual_split_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Find the highest-gain split for the next boosting round, per scorer and numeric column."""
    numeric_features = read_tickets(spark, folder).select(
        "row_id", *TICKET_SPEC.numeric
    )
    scored_tickets = read_valid_scores(spark, folder).join(numeric_features, "row_id")
    return cuts.best_newton_splits(scored_tickets, TICKET_SPEC.numeric, ["scorer"])


RESIDUAL_GAINS_SQL = f"""
WITH {VALID_SCORES_CTE},
residuals AS (
    SELECT scorer, score - u.fraud AS g, score * (1 - score) AS h, t.*
    FROM usable u JOIN tickets t USING (row_id)),
sides AS (
    SELECT scorer, feature, (x + lead(x) OVER rising) / 2 AS threshold,
           sum(sum(g)) OVER rising AS gl, sum(sum(h)) OVER rising AS hl,
           sum(sum(g)) OVER own AS ga, sum(sum(h)) OVER own AS ha
    FROM {unpivot_numeric_sql("residuals")} GROUP BY scorer, feature, x
    WINDOW own AS (PARTITION BY scorer, feature),
           rising AS (PARTITION BY scorer, feature ORDER BY x NULLS LAST)),
gains AS (
    SELECT scorer, feature, threshold,
           (gl * gl / (hl + 1) + pow(ga - gl, 2) / (ha - hl + 1) - ga * ga / (ha + 1)) / 2 AS gain,
           -gl / (hl + 1) AS left_value, -(ga - gl) / (ha - hl + 1) AS right_value
    FROM sides WHERE threshold IS NOT NULL AND hl >= 1 AND ha - hl >= 1)
SELECT * EXCLUDE (best)
FROM (SELECT *, max(gain) OVER (PARTITION BY scorer, feature) AS best FROM gains)
WHERE best > 0 AND gain >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY scorer, feature ORDER BY threshold) = 1
"""


def exact_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a deterministic depth-5 Gini tree on all labelled tickets and return its rules."""
    return fit_exact_tree(
        encoded_labelled(read_tickets(spark, folder)), TICKET_SPEC.features
    )


def adaboost_round_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 50 AdaBoost stumps on all labelled tickets; return each one's rule, error and weight."""
    return fit_exact_stumps(
        encoded_labelled(read_tickets(spark, folder)), TICKET_SPEC.features
    )
