"""Feature preprocessing queries: categorical encoding, numeric scaling and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.functions.labels import is_labelled
from faresift.operators import profiling
from faresift.operators.encoding import CategoryDictionary, embedding_sizes
from faresift.operators.scaling import Scaler
from faresift.plans import features
from faresift.plans.preparation import Encoders, prepare
from faresift.queries.shared import (
    ENCODED_CTE,
    DICTIONARY_CTE,
    LATEST_REVISIONS_CTE,
    VALUE_STATISTICS_SQL,
    read_tickets,
    unpivot_categorical_sql,
    each,
    new_output_path,
    unpivot_numeric_sql,
)
from faresift.schema import TICKET_SPEC

STANDARD_SCALE_EXPR = """(if(isnan({name}), NULL, {name})
     - (SELECT avg({name}) FROM tickets WHERE NOT isnan({name})))
    / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM tickets WHERE NOT isnan({name}))"""

CODE_COLUMNS_SQL = each(
    "max(code) FILTER (slot_no = {slot}) AS {name}", TICKET_SPEC.categorical
)


def category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the code and ticket count for each value of each categorical column."""
    return features.build_dictionary(spark, folder, new_output_path(spark))


CATEGORY_DICTIONARY_SQL = f"""
WITH {DICTIONARY_CTE} SELECT feature, code, category, n_tickets FROM dictionary
"""


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode the categorical columns, assigning codes in sorted order."""
    categorical_df = read_tickets(spark, folder).select(
        "row_id", *TICKET_SPEC.categorical
    )
    return CategoryDictionary.fit(categorical_df, TICKET_SPEC.categorical).encode(
        categorical_df
    )


TICKET_CODES_SQL = f"""
WITH {DICTIONARY_CTE}, {ENCODED_CTE} SELECT row_id, {CODE_COLUMNS_SQL} FROM coded GROUP BY row_id
"""


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each ticket's categorical values into a single sparse vector."""
    return features.one_hot_encode_tickets(spark, folder, new_output_path(spark))


ONE_HOT_SQL = f"""
WITH {DICTIONARY_CTE}, {ENCODED_CTE}
SELECT row_id, (SELECT count(*) FROM dictionary)::INT AS n_slots,
       list(hot ORDER BY hot) AS hot_slots
FROM (SELECT row_id, (dense_rank() OVER (ORDER BY slot_no, code) - 1)::INT AS hot FROM coded)
GROUP BY row_id
"""


def scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each numeric column's mean, population standard deviation and max absolute value."""
    return features.measure_numbers(spark, folder, new_output_path(spark))


SCALER_STATISTICS_SQL = f"""
SELECT feature, {VALUE_STATISTICS_SQL} FROM {unpivot_numeric_sql("tickets")} GROUP BY feature
"""


def _scale_tickets(spark: SparkSession, folder: str, method: str) -> DataFrame:
    numeric_df = read_tickets(spark, folder).select("row_id", *TICKET_SPEC.numeric)
    return Scaler.fit(numeric_df, TICKET_SPEC.numeric).scale(numeric_df, method)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise the numeric columns to zero mean and unit variance."""
    return _scale_tickets(spark, folder, "standard")


STANDARD_SCALE_SQL = f"""
SELECT row_id, {each(STANDARD_SCALE_EXPR + " AS {name}", TICKET_SPEC.numeric)} FROM tickets
"""


def maxabs_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the numeric columns to [-1, 1], preserving signs and zeros."""
    return _scale_tickets(spark, folder, "maxabs")


MAXABS_SCALE_EXPR = """if(isnan({name}), NULL, {name})
    / (SELECT coalesce(nullif(max(abs({name})), 0), 1) FROM tickets WHERE NOT isnan({name}))"""

MAXABS_SCALE_SQL = f"""
SELECT row_id, {each(MAXABS_SCALE_EXPR + " AS {name}", TICKET_SPEC.numeric)} FROM tickets
"""


def embedding_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cardinality and embedding size of each categorical column."""
    return embedding_sizes(read_tickets(spark, folder), TICKET_SPEC.categorical)


EMBEDDING_WIDTHS_SQL = f"""
WITH {DICTIONARY_CTE}
SELECT feature, slot_no, count(*) AS n_categories,
       greatest(1, least(50, n_categories // 2))::INT AS embedding_width,
       n_categories * embedding_width AS n_weights
FROM dictionary GROUP BY feature, slot_no
"""


def pack_network_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble network inputs per labelled ticket: arrays of category codes and scaled values."""
    tickets = read_tickets(spark, folder)
    encoders = Encoders.fit(tickets, TICKET_SPEC)
    return encoders.dictionary.encode(tickets.filter(is_labelled())).select(
        "row_id",
        F.array(*TICKET_SPEC.categorical).alias("codes"),
        encoders.scaler.point().alias("numbers"),
        "fraud",
    )


NETWORK_INPUTS_SQL = f"""
WITH {DICTIONARY_CTE}, {ENCODED_CTE}
SELECT row_id, codes,
       [{each("coalesce(" + STANDARD_SCALE_EXPR + ", 0)", TICKET_SPEC.numeric)}] AS numbers, fraud
FROM tickets
JOIN (SELECT row_id, list(code ORDER BY slot_no) AS codes FROM coded GROUP BY row_id) USING (row_id)
WHERE fraud IN (0, 1)
"""


def prepare_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Encode, scale, split and rebalance the labelled tickets into the dataset all learners use."""
    return prepare(spark, folder, new_output_path(spark)).data.rows


def prepare_new_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the encoders fitted on the training table to new tickets; unseen categories get -1."""
    return features.prepare_feed(spark, folder, new_output_path(spark))


PREPARED_FEED_SQL = f"""
WITH {DICTIONARY_CTE}, {LATEST_REVISIONS_CTE},
sizes AS (SELECT feature, count(category)::INT AS n_values FROM dictionary GROUP BY feature),
coded AS (
    SELECT t.row_id, t.slot_no, if(t.category IS NULL, n_values, coalesce(d.code, -1)) AS code
    FROM {unpivot_categorical_sql("newest")} t
    JOIN sizes USING (feature) LEFT JOIN dictionary d USING (feature, category)),
codes AS (
    SELECT row_id, {CODE_COLUMNS_SQL}, count(*) FILTER (code = -1)::INT AS n_unseen
    FROM coded GROUP BY row_id)
SELECT row_id, revision, {each("codes.{name}", TICKET_SPEC.categorical)},
       {each(STANDARD_SCALE_EXPR + " AS {name}", TICKET_SPEC.numeric)}, n_unseen
FROM newest JOIN codes USING (row_id)
"""


def approx_feature_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of each feature and of complete feature rows."""
    return profiling.approximate_cardinality(read_tickets(spark, folder), TICKET_SPEC)


def approx_quantile_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the edges of 255 equal-frequency bins for each numeric column."""
    return profiling.quantile_edges(read_tickets(spark, folder), TICKET_SPEC.numeric)
