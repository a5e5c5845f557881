"""Table readers, output paths and SQL fragments shared across queries."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from faresift.functions.labels import is_labelled
from faresift.operators.metrics import filter_valid_scores
from faresift.schema import TICKET_SPEC
from faresift.sources.folders import Folder
from faresift.sources.tables import read_table


def read_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tickets")


def read_labelled_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_tickets(spark, folder).filter(is_labelled())


def read_valid_scores(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, folder, "score_log"))


def new_output_path(spark: SparkSession) -> str:
    return Folder.scratch(spark, "job").path


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format `template` with each name (`{name}`) and its index (`{slot}`), and join the results."""
    return separator.join(
        template.format(name=name, slot=index) for index, name in enumerate(names)
    )


def binary_combinations_sql(*names: str) -> str:
    """Build a select list that explodes each row into every 0/1 combination of the named columns."""
    columns = zip(*product((0, 1), repeat=len(names)))
    return ", ".join(
        f"unnest({list(bits)}) AS {name}" for name, bits in zip(names, columns)
    )


def percent_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(100 * ({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def confusion_counts_sql(predicted_positive: str = "score > 0.5") -> str:
    return f"""
        count(*) FILTER (fraud = 1 AND {predicted_positive}) AS tp,
        count(*) FILTER (fraud = 0 AND {predicted_positive}) AS fp,
        count(*) FILTER (fraud = 0 AND NOT {predicted_positive}) AS tn,
        count(*) FILTER (fraud = 1 AND NOT {predicted_positive}) AS fn"""


def mid_ranks_sql(table: str, partition_by: str) -> str:
    """Build a subquery that adds each score's mid-rank to `table`, for `RANK_SUM_AUC_EXPR`."""
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS mid_rank
        FROM {table})"""


def parse_decimal_sql(string_expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    cast_expr = f"try_cast({string_expr} AS DOUBLE)"
    return f"if(regexp_full_match({string_expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def unpivot_categorical_sql(table: str) -> str:
    """Unpivot the categorical columns of `table` into `slot_no`, `feature` and `category`."""
    select_template = (
        "SELECT *, {slot} AS slot_no, '{name}' AS feature, {name} AS category FROM "
        + table
    )
    return f"({each(select_template, TICKET_SPEC.categorical, ' UNION ALL ')})"


def unpivot_numeric_sql(table: str) -> str:
    """Unpivot the numeric columns of `table` into `feature` and `x`, converting NaN to null."""
    select_template = (
        "SELECT *, '{name}' AS feature, if(isnan({name}), NULL, {name}) AS x FROM "
        + table
    )
    return f"({each(select_template, TICKET_SPEC.numeric, ' UNION ALL ')})"


RANK_SUM_AUC_EXPR = """(sum(mid_rank * fraud) - sum(fraud) * (sum(fraud) + 1) / 2)
    / nullif(sum(fraud) * sum(1 - fraud), 0)"""

METRIC_FORMULAS = {
    "accuracy_score": percent_sql("tp + tn", "tp + fp + tn + fn"),
    "f1_score": percent_sql("2 * tp", "2 * tp + fp + fn"),
    "precision_score": percent_sql("tp", "tp + fp"),
    "recall_score": percent_sql("tp", "tp + fn"),
    "specificity_score": percent_sql("tn", "tn + fp"),
}

LABELLED_CTE = "labelled AS (SELECT * FROM tickets WHERE fraud IN (0, 1))"

VALID_SCORES_CTE = """usable AS (
    SELECT DISTINCT * FROM score_log
    WHERE fraud IN (0, 1) AND NOT isnan(score) AND score BETWEEN 0 AND 1)"""

DICTIONARY_CTE = f"""dictionary AS MATERIALIZED (
    SELECT slot_no, feature, category, count(*) AS n_tickets,
           (row_number() OVER (PARTITION BY feature ORDER BY category NULLS LAST) - 1)::INT AS code
    FROM {unpivot_categorical_sql("tickets")} GROUP BY slot_no, feature, category)"""

ENCODED_CTE = f"""coded AS (
    SELECT t.row_id, d.slot_no, d.code
    FROM {unpivot_categorical_sql("tickets")} t
    JOIN dictionary d ON d.feature = t.feature AND d.category IS NOT DISTINCT FROM t.category)"""

VALUE_STATISTICS_SQL = """count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
    stddev_pop(x) AS std_value, max(abs(x)) AS max_abs"""

LATEST_REVISIONS_CTE = """newest AS (
    SELECT * EXCLUDE (changed_at, sent_at) FROM ticket_feed
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revision DESC) = 1)"""
