"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are checkpointed as Parquet in the
cluster's shared directory and read back, so losing an executor recomputes at most part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresift.llm.decontamination import drop_contaminated
from faresift.llm.language import LanguageModel, filter_by_language_score
from faresift.llm.near_duplicates import drop_near_duplicates
from faresift.llm.packing import pack_pieces
from faresift.llm.pii import PiiTagger, redact
from faresift.llm.queries import SEQUENCE_TOKENS, tokenize_with_checksums, documents
from faresift.sources.folders import Folder
from faresift.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents where one of the labelled languages has a probability of at least 0.5.

    Null texts and texts with no letters are dropped. If no row has a `lang`, all rows are dropped.
    """
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (>= 80% 5-word shingle similarity).

    Duplicate rows are kept once. Texts with no words and rows with no id are not clustered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, keeping every document. Null texts become empty strings."""
    return redact(docs, PiiTagger.fit(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the pieces of all rows, including empty and duplicate ones, into 4096-token sequences.

    The pieces keep their `ids`, so `packing.assemble_sequences` can concatenate them.
    """
    return pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = documents(spark, sf_dir)
    checkpoint_dir = Folder.scratch(spark, "corpus")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        (checkpoint_dir / name).write(stage_df)
        docs = (checkpoint_dir / name).read(stage_df.schema)
    return docs
