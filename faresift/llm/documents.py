"""Document keys, and key-based filters that avoid shuffling text when the keys can be broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresift.llm.texts import unique_column_name
from faresift.runtime import materialise

KEY_FIELDS = ["doc_id", "text_hash"]
KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# Each key is 16 bytes, so this row limit also bounds the size of the broadcast.
BROADCAST_KEYS = 100_000


def document_key() -> Column:
    """Return a (doc_id, text hash) join key that works even when ids are null or duplicated."""
    doc_id = F.col("doc_id").cast("bigint")
    text_hash = F.xxhash64("text")
    return F.struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias("key")


def only(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose `key` is in `keys_df` (semi-join)."""
    return _join_on_document_key(docs, keys_df, "left_semi")


def without(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose `key` is not in `keys_df` (anti-join)."""
    return _join_on_document_key(docs, keys_df, "left_anti")


def materialize_for_join(
    narrow: DataFrame, broadcast_rows: int | None = None
) -> DataFrame:
    """Materialize a join's narrow side and broadcast it if it has at most `broadcast_rows` rows.

    A larger one gets its own shuffle for that join, which lets Spark split skewed partitions on the
    other side.
    """
    materialized_df = materialise(narrow)
    threshold = BROADCAST_KEYS if broadcast_rows is None else broadcast_rows
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= threshold
        else materialized_df
    )


def _join_on_document_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    key_col = unique_column_name(docs, "chosen")
    lookup_df = materialize_for_join(keys_df.select(F.col("key").alias(key_col)))
    return docs.join(lookup_df, document_key() == F.col(key_col), how)
