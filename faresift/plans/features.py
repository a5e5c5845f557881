"""Jobs that fit, save and apply feature encoders for the tickets in an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresift.operators.encoding import (
    CategoryDictionary,
    count_unseen,
    build_dictionary_entries,
)
from faresift.operators.scaling import Scaler
from faresift.plans.preparation import Encoders
from faresift.schema import TICKET_SPEC, FeatureSpec
from faresift.sources.folders import Folder
from faresift.sources.tables import read_table, read_tickets
from faresift.sources.upserts import get_latest_per_key


def build_dictionary(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    spec: FeatureSpec = TICKET_SPEC,
) -> DataFrame:
    """Write and return the value-to-code dictionary of every categorical column."""
    entries_df = build_dictionary_entries(
        read_tickets(spark, input_path, spec).rows, spec.categorical
    )
    return (Folder(spark, output_path) / "dictionary").replace({"entries": entries_df})[
        "entries"
    ]


def measure_numbers(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    spec: FeatureSpec = TICKET_SPEC,
) -> DataFrame:
    """Write and return the numeric column statistics used by both scaling methods."""
    stats_df = Scaler.fit(
        read_tickets(spark, input_path, spec).rows, spec.numeric
    ).to_frame(spark)
    return (Folder(spark, output_path) / "scaler").replace({"statistics": stats_df})[
        "statistics"
    ]


def one_hot_encode_tickets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    spec: FeatureSpec = TICKET_SPEC,
) -> DataFrame:
    """Write the `slots` table and return a sparse one-hot vector for each ticket."""
    tickets_df = read_tickets(spark, input_path, spec).rows
    dictionary = CategoryDictionary.fit(tickets_df, spec.categorical)
    (Folder(spark, output_path) / "one_hot").replace({"slots": dictionary.slots()})
    return dictionary.one_hot(tickets_df)


def prepare_feed(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    spec: FeatureSpec = TICKET_SPEC,
) -> DataFrame:
    """Fit, save and reload the encoders, then apply them to each ticket's latest feed revision."""
    fitted_encoders = Encoders.fit(read_tickets(spark, input_path, spec).rows, spec)
    encoders_dir = Folder(spark, output_path) / "encoders"
    encoders = Encoders.load(
        encoders_dir.supersede(
            lambda target_dir: target_dir.fill(fitted_encoders.tables(spark))
        ),
        spec,
    )
    feed_df = read_table(spark, input_path, "ticket_feed").select(
        "row_id", "revision", *spec.features
    )
    encoded_df = encoders.apply(get_latest_per_key(feed_df, ["row_id"], "revision"))
    return encoded_df.withColumn("n_unseen", count_unseen(spec.categorical))
