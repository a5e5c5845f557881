"""Batch scoring, evaluation and inspection of the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.operators import importance
from faresift.operators.metrics import CONFUSION_CELLS, METRICS
from faresift.plans import scoring
from faresift.queries.shared import (
    LABELLED_CTE,
    METRIC_FORMULAS,
    RANK_SUM_AUC_EXPR,
    binary_combinations_sql,
    confusion_counts_sql,
    each,
    mid_ranks_sql,
    new_output_path,
)
from faresift.schema import TICKET_SPEC
from faresift.sources.models import TREE_MODEL_KINDS
from faresift.sources.tables import read_table


def tree_traversal_sql(table: str, model_filter: str, key: str = "row_id") -> str:
    """Build recursive CTEs that score `table` with the tree models matching `model_filter`.

    `leaves` has one row per input row and tree, and `scored` one per input row and model. `age`
    is 1 for a model's latest version.
    """
    when_template = "WHEN '{name}' THEN {name}"
    return f"""
models AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version_no DESC) AS age
        FROM saved_models WHERE kind IN {TREE_MODEL_KINDS})
    WHERE {model_filter}),
walk AS (
    SELECT {key}, model_id, tree_no, node_no
    FROM {table}, (SELECT * FROM tree_nodes JOIN models USING (model_id) WHERE node_no = 0)
    UNION ALL
    SELECT {key}, model_id, tree_no,
           CASE WHEN text IS NULL AND (x IS NULL OR isnan(x))
                    THEN if(missing_left, left_no, right_no)
                WHEN x <= threshold OR list_contains(left_values, text) THEN left_no
                ELSE right_no END
    FROM (
        SELECT {key}, n.*,
               CASE feature {each(when_template, TICKET_SPEC.categorical, " ")} END AS text,
               CASE feature {each(when_template, TICKET_SPEC.numeric, " ")} END AS x
        FROM walk JOIN tree_nodes n USING (model_id, tree_no, node_no) JOIN {table} USING ({key})
        WHERE feature IS NOT NULL)),
leaves AS (
    SELECT {key}, fraud, m.*, tree_no, node_value
    FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no)
    JOIN models m USING (model_id) JOIN {table} USING ({key})
    WHERE feature IS NULL),
scored AS (
    SELECT {key}, fraud, model_name, version_no, age,
           if(kind = 'mean', avg(node_value),
              1 / (1 + exp(-base_margin - sum(node_value)))) AS score,
           (score > 0.5)::INT AS prediction
    FROM leaves GROUP BY {key}, fraud, model_name, version_no, age, kind, base_margin)"""


def _scores_sql(model_kind: str) -> str:
    return f"""
WITH RECURSIVE {tree_traversal_sql("tickets", f"age = 1 AND kind = '{model_kind}'")}
SELECT model_name, row_id, version_no, score, prediction FROM scored
"""


def score_saved_forests(spark: SparkSession, folder: str) -> DataFrame:
    """Score every ticket with the latest saved decision tree and forests."""
    return scoring.score_tickets(spark, folder, new_output_path(spark), "mean")


FOREST_SCORES_SQL = _scores_sql("mean")


def score_saved_boosters(spark: SparkSession, folder: str) -> DataFrame:
    """Score every ticket with the latest saved boosted models."""
    return scoring.score_tickets(spark, folder, new_output_path(spark), "logit")


BOOSTER_SCORES_SQL = _scores_sql("logit")


def score_saved_network(spark: SparkSession, folder: str) -> DataFrame:
    """Score every ticket with the latest saved embedding network."""
    return scoring.score_tickets(spark, folder, new_output_path(spark), "network")


def evaluate_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion counts, classification metrics and AUC for the latest tree models."""
    metrics_df = scoring.evaluate_models(spark, folder, new_output_path(spark))
    return metrics_df.select(*scoring.VERSION_KEYS, *CONFUSION_CELLS, *METRICS, "auc")


MODEL_EVALUATION_SQL = f"""
WITH RECURSIVE {LABELLED_CTE}, {tree_traversal_sql("labelled", "age = 1")},
rounded AS (SELECT * REPLACE (round(score, 12) AS score) FROM scored)
SELECT model_name, version_no, {confusion_counts_sql()},
       {", ".join(f"{formula} AS {name}" for name, formula in METRIC_FORMULAS.items())},
       {RANK_SUM_AUC_EXPR} AS auc
FROM {mid_ranks_sql("rounded", "model_name")} GROUP BY model_name, version_no
"""


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predictions between the two latest versions of each tree model."""
    return scoring.compare_versions(spark, folder)


VERSION_CHANGES_SQL = f"""
WITH RECURSIVE {LABELLED_CTE},
twice AS (SELECT model_name FROM saved_models GROUP BY model_name HAVING count(*) > 1),
{tree_traversal_sql("labelled", "age <= 2 AND model_name IN (SELECT * FROM twice)")},
outcomes AS (
    SELECT model_name, fraud, arg_max(prediction, age) AS old_prediction,
           arg_min(prediction, age) AS new_prediction, row_id
    FROM scored GROUP BY model_name, fraud, row_id)
SELECT model_name, fraud, old_prediction, new_prediction, old_version, new_version,
       count(row_id) AS n_tickets
FROM (SELECT model_name, min(version_no) AS old_version, max(version_no) AS new_version,
             {binary_combinations_sql("fraud", "old_prediction", "new_prediction")}
      FROM models GROUP BY model_name)
LEFT JOIN outcomes USING (model_name, fraud, old_prediction, new_prediction)
GROUP BY ALL
"""


def staged_boosting_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latest boosters' log loss and accuracy after each tree, to tune tree count."""
    return scoring.staged_losses(spark, folder)


STAGED_LOSS_SQL = f"""
WITH RECURSIVE {LABELLED_CTE}, {tree_traversal_sql("labelled", "age = 1 AND kind = 'logit'")},
staged AS (
    SELECT model_name, tree_no + 1 AS n_trees, fraud,
           base_margin + sum(node_value) OVER (PARTITION BY model_id, row_id ORDER BY tree_no) AS m
    FROM leaves)
SELECT model_name, n_trees, avg(-ln(if(fraud = 1, p, 1 - p))) AS log_loss,
       100 * avg(((m > 0)::INT = fraud)::INT) AS accuracy_score
FROM (SELECT *, least(greatest(1 / (1 + exp(-m)), 1e-7), 1 - 1e-7) AS p FROM staged)
GROUP BY model_name, n_trees
"""


def prune_saved_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved decision tree's size, risk and confusion counts per cost-complexity alpha."""
    return scoring.prune_tree(spark, folder, new_output_path(spark))


def impurity_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each saved tree model's features by their share of the total split gain."""
    models_df = read_table(spark, folder, "saved_models").filter(
        F.col("kind").isin(*TREE_MODEL_KINDS)
    )
    nodes_df = read_table(spark, folder, "tree_nodes")
    importances_df = importance.gain_importances(
        models_df, nodes_df, TICKET_SPEC.features
    )
    return importances_df.select(
        *scoring.VERSION_KEYS, "feature", "importance", "rank_no"
    )


GAIN_SHARES_SQL = f"""
WITH units AS (
    SELECT model_id, if(kind = 'mean', tree_no, 0) AS unit, feature, gain,
           sum(gain) OVER (PARTITION BY model_id, if(kind = 'mean', tree_no, 0)) AS unit_gain
    FROM tree_nodes JOIN saved_models USING (model_id) WHERE feature IS NOT NULL),
shares AS (
    SELECT model_id, feature, sum(gain / unit_gain / n_units) AS share
    FROM (SELECT *, count(DISTINCT unit) OVER (PARTITION BY model_id) AS n_units
          FROM units WHERE unit_gain > 0)
    GROUP BY model_id, feature)
SELECT model_name, version_no, feature, coalesce(share, 0) AS importance,
       row_number() OVER (PARTITION BY model_id
                          ORDER BY round(coalesce(share, 0), 9) DESC, feature)::INT AS rank_no
FROM (SELECT *, unnest({list(TICKET_SPEC.features)}) AS feature
      FROM saved_models WHERE kind IN {TREE_MODEL_KINDS})
LEFT JOIN shares USING (model_id, feature)
"""


def gain_weight_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each saved booster's features by mean gain and by split count."""
    boosters_df = read_table(spark, folder, "saved_models").filter(
        F.col("kind") == "logit"
    )
    split_stats_df = importance.split_statistics(
        read_table(spark, folder, "tree_nodes")
    )
    return (
        boosters_df.select("model_id", *scoring.VERSION_KEYS)
        .join(split_stats_df, "model_id")
        .drop("model_id")
    )


SPLIT_STATISTICS_SQL = """
SELECT model_name, version_no, feature, count(*) AS n_splits, avg(gain) AS mean_gain,
       row_number() OVER (PARTITION BY model_id ORDER BY avg(gain) DESC, feature)::INT AS gain_rank,
       row_number() OVER (PARTITION BY model_id ORDER BY count(*) DESC, feature)::INT AS weight_rank
FROM tree_nodes JOIN saved_models USING (model_id)
WHERE kind = 'logit' AND feature IS NOT NULL
GROUP BY model_id, model_name, version_no, feature
"""
