"""Evaluation queries over logged scores: confusion counts, curves, thresholds and ensemble votes.

All queries use the deduplicated, labelled rows of `score_log` whose score is a valid probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.operators import curves, metrics, votes
from faresift.plans import combining
from faresift.queries.shared import (
    METRIC_FORMULAS,
    RANK_SUM_AUC_EXPR,
    VALID_SCORES_CTE,
    binary_combinations_sql,
    read_tickets,
    confusion_counts_sql,
    each,
    read_valid_scores,
    mid_ranks_sql,
    new_output_path,
)

GROUP_KEYS = ["scorer", "subset_name"]

COUNTS_CTE = f"counts AS (SELECT scorer, subset_name, {confusion_counts_sql()} FROM usable GROUP BY ALL)"

POINTS_CTE = """points AS (
    SELECT scorer, subset_name, score AS threshold, sum(fraud) AS frauds, sum(1 - fraud) AS others,
           sum(sum(fraud)) OVER falling::BIGINT AS tp,
           sum(sum(1 - fraud)) OVER falling::BIGINT AS fp,
           sum(sum(fraud)) OVER own AS all_frauds, sum(sum(1 - fraud)) OVER own AS all_others
    FROM usable GROUP BY scorer, subset_name, score
    WINDOW own AS (PARTITION BY scorer, subset_name),
           falling AS (PARTITION BY scorer, subset_name ORDER BY score DESC))"""

VOTES_CTE = """voted AS (
    SELECT row_id, l.subset_name, l.fraud, (l.score > 0.5)::INT AS vote_leafwise,
           (n.score > 0.5)::INT AS vote_newton, (g.score > 0.5)::INT AS vote_gradient
    FROM usable l JOIN usable n USING (row_id) JOIN usable g USING (row_id)
    WHERE l.scorer = 'leafwise' AND n.scorer = 'newton' AND g.scorer = 'gradient')"""


def _load_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_counts(read_valid_scores(spark, folder), GROUP_KEYS)


def _load_operating_points(spark: SparkSession, folder: str) -> DataFrame:
    return curves.operating_points(read_valid_scores(spark, folder), GROUP_KEYS)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confusion matrix for each scorer and subset."""
    return metrics.unpivot_confusion_counts(
        _load_confusion_counts(spark, folder), GROUP_KEYS
    )


CONFUSION_MATRIX_SQL = f"""
WITH {VALID_SCORES_CTE}, {COUNTS_CTE}
SELECT scorer, subset_name, unnest([1, 0, 0, 1]) AS fraud, unnest([1, 1, 0, 0]) AS prediction,
       unnest([tp, fp, tn, fn]) AS n_tickets
FROM counts
"""


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return accuracy, F1, precision, recall and specificity as percentages, one row per metric."""
    return metrics.unpivot_metrics(_load_confusion_counts(spark, folder), GROUP_KEYS)


BINARY_METRICS_SQL = f"""
WITH {VALID_SCORES_CTE}, {COUNTS_CTE}
SELECT scorer, subset_name, unnest({list(METRIC_FORMULAS)}) AS metric_name,
       unnest([{", ".join(METRIC_FORMULAS.values())}]) AS metric_value
FROM counts
"""


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus accuracy and averages."""
    return metrics.class_report(_load_confusion_counts(spark, folder), GROUP_KEYS)


CLASS_REPORT_SQL = f"""
WITH {VALID_SCORES_CTE}, {COUNTS_CTE},
classes AS (
    SELECT scorer, subset_name, report_line,
           coalesce(hits / nullif(hits + alarms, 0), 0) AS precision_score,
           coalesce(hits / nullif(hits + misses, 0), 0) AS recall_score,
           coalesce(2 * hits / nullif(2 * hits + alarms + misses, 0), 0) AS f1_score,
           hits + misses AS support
    FROM (SELECT *, unnest(['0', '1']) AS report_line, unnest([tn, tp]) AS hits,
                 unnest([fn, fp]) AS alarms, unnest([fp, fn]) AS misses FROM counts))
SELECT * FROM classes
UNION ALL
SELECT scorer, subset_name, 'accuracy', NULL, NULL, (tp + tn) / (tp + fp + tn + fn),
       tp + fp + tn + fn
FROM counts
UNION ALL
SELECT scorer, subset_name, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
       sum(support)::BIGINT
FROM classes GROUP BY scorer, subset_name
UNION ALL
SELECT scorer, subset_name, 'weighted avg',
       {each("sum({name}_score * support) / sum(support)", ("precision", "recall", "f1"))},
       sum(support)::BIGINT
FROM classes GROUP BY scorer, subset_name
"""


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact ROC curve for each scorer and subset, dropping redundant points."""
    return curves.roc_points(_load_operating_points(spark, folder), GROUP_KEYS)


ROC_CURVE_SQL = f"""
WITH {VALID_SCORES_CTE}, {POINTS_CTE},
kept AS (
    SELECT scorer, subset_name, tp, fp, threshold, all_frauds, all_others FROM points
    WINDOW falling AS (PARTITION BY scorer, subset_name ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1
         OR [frauds, others] IS DISTINCT FROM lead([frauds, others]) OVER falling
    UNION ALL
    SELECT DISTINCT scorer, subset_name, 0, 0, NULL, all_frauds, all_others FROM points)
SELECT scorer, subset_name, tp, fp, threshold,
       tp / nullif(all_frauds, 0) AS tpr, fp / nullif(all_others, 0) AS fpr
FROM kept
"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC for each scorer and subset."""
    summary = curves.summarise_points(_load_operating_points(spark, folder), GROUP_KEYS)
    return summary.select(*GROUP_KEYS, "n_fraud", "n_legit", "auc")


ROC_AUC_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT scorer, subset_name, sum(fraud)::BIGINT AS n_fraud, sum(1 - fraud)::BIGINT AS n_legit,
       {RANK_SUM_AUC_EXPR} AS auc
FROM {mid_ranks_sql("usable", "scorer, subset_name")} GROUP BY scorer, subset_name
"""


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact precision-recall curve for each scorer and subset."""
    return curves.precision_recall_points(
        _load_operating_points(spark, folder), GROUP_KEYS
    )


PRECISION_RECALL_SQL = f"""
WITH {VALID_SCORES_CTE}, {POINTS_CTE}
SELECT scorer, subset_name, tp + fp AS n_flagged, threshold, tp, tp / (tp + fp) AS precision_score,
       coalesce(tp / nullif(all_frauds, 0), 1) AS recall_score
FROM points
UNION ALL
SELECT DISTINCT scorer, subset_name, 0, NULL, 0, 1, 0 FROM points
"""


def train_test_accuracy_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each scorer's accuracy and log loss across the train, validation and test sets."""
    return metrics.compare_subsets(read_valid_scores(spark, folder), ["scorer"])


SUBSET_COMPARISON_SQL = f"""
WITH {VALID_SCORES_CTE},
measured AS (
    SELECT *, 100 * ((score > 0.5)::INT = fraud)::INT AS hit,
           least(greatest(score, 1e-7), 1 - 1e-7) AS p, -ln(if(fraud = 1, p, 1 - p)) AS loss
    FROM usable)
SELECT scorer,
       {each("avg(hit) FILTER (subset_name = '{name}') AS {name}_accuracy", metrics.SUBSETS)},
       {each("avg(loss) FILTER (subset_name = '{name}') AS {name}_loss", metrics.SUBSETS)},
       train_accuracy - test_accuracy AS accuracy_gap
FROM measured GROUP BY scorer
"""


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ROC AUC to within 0.002 without ranking the scores."""
    return curves.approximate_auc(read_valid_scores(spark, folder), GROUP_KEYS)


def approx_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the threshold and true positive rate at each false positive rate from 1% to 99%."""
    return curves.approximate_roc_points(read_valid_scores(spark, folder), GROUP_KEYS)


def tune_decision_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Select each scorer's best F1 threshold on the validation set and evaluate on the test set."""
    scores = read_valid_scores(spark, folder)
    subset_col = F.col("subset_name")
    validation_scores = scores.filter(subset_col == "validation")
    test_scores = scores.filter(subset_col == "test")
    return curves.tune_thresholds(validation_scores, test_scores, ["scorer"])


TUNED_THRESHOLDS_SQL = f"""
WITH {VALID_SCORES_CTE}, {POINTS_CTE},
chosen AS (
    SELECT scorer, threshold, 200 * tp / (tp + fp + all_frauds) AS validation_f1
    FROM points WHERE subset_name = 'validation'
    QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY validation_f1 DESC, threshold DESC) = 1)
SELECT scorer, threshold, validation_f1, {confusion_counts_sql("score >= threshold")},
       {METRIC_FORMULAS["f1_score"]} AS test_f1
FROM chosen LEFT JOIN (SELECT * FROM usable WHERE subset_name = 'test') USING (scorer)
GROUP BY scorer, threshold, validation_f1
"""


def metrics_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's test metrics by origin station for error analysis."""
    origins = read_tickets(spark, folder).select("row_id", "origine")
    test_scores = read_valid_scores(spark, folder).filter(
        F.col("subset_name") == "test"
    )
    group_keys = ["scorer", "origine"]
    points = curves.operating_points(
        test_scores.join(origins, "row_id", "left"), group_keys
    )
    metric_cols = map(metrics.metric, ("precision_score", "recall_score"))
    return curves.summarise_points(points, group_keys).select(
        *group_keys, *metrics.CONFUSION_CELLS, *metric_cols, "auc"
    )


ORIGIN_METRICS_SQL = f"""
WITH {VALID_SCORES_CTE},
placed AS (
    SELECT u.*, origine FROM usable u LEFT JOIN tickets USING (row_id) WHERE subset_name = 'test')
SELECT scorer, origine, {confusion_counts_sql()}, {METRIC_FORMULAS["precision_score"]} AS precision_score,
       {METRIC_FORMULAS["recall_score"]} AS recall_score, {RANK_SUM_AUC_EXPR} AS auc
FROM {mid_ranks_sql("placed", "scorer, origine")} GROUP BY scorer, origine
"""


def stack_meta_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three base model predictions per ticket, in the order the meta-model expects."""
    votes_df = combining.collect_votes(spark, folder, new_output_path(spark))
    return votes_df.select(
        "row_id", "subset_name", "fraud", F.array(*votes.VOTE_COLUMNS).alias("votes")
    )


TICKET_VOTES_SQL = f"""
WITH {VALID_SCORES_CTE}, {VOTES_CTE}
SELECT row_id, subset_name, fraud, [vote_leafwise, vote_newton, vote_gradient] AS votes FROM voted
"""


def stack_vote_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticket count and fraud rate for each combination of base model votes."""
    return votes.count_vote_patterns(
        votes.filter_complete_votes(combining.read_logged_votes(spark, folder))
    )


VOTE_PATTERNS_SQL = f"""
WITH {VALID_SCORES_CTE}, {VOTES_CTE}
SELECT subset_name, vote_leafwise, vote_newton, vote_gradient, count(row_id) AS n_tickets,
       count(*) FILTER (fraud = 1) AS n_fraud, avg(fraud) AS fraud_rate
FROM (SELECT subset_name, {binary_combinations_sql(*votes.VOTE_COLUMNS)} FROM voted GROUP BY subset_name)
LEFT JOIN voted USING (subset_name, vote_leafwise, vote_newton, vote_gradient)
GROUP BY ALL
"""


def train_stack_meta_model(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the meta-model on the logged validation votes only and score the test set."""
    return combining.refit_combiner(spark, folder)


COMBINED_SCORES_SQL = f"""
WITH {VALID_SCORES_CTE}, {VOTES_CTE},
learned AS (SELECT * FROM voted WHERE subset_name = 'validation'),
shares AS (
    SELECT vote_leafwise, vote_newton, vote_gradient, avg(fraud) AS share FROM learned GROUP BY ALL)
SELECT row_id, fraud, vote_leafwise, vote_newton, vote_gradient,
       coalesce(share, overall) AS score, (score > 0.5)::INT AS prediction
FROM voted LEFT JOIN shares USING (vote_leafwise, vote_newton, vote_gradient)
JOIN (SELECT avg(fraud) AS overall FROM learned) ON overall IS NOT NULL
WHERE subset_name = 'test'
"""
