"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.runtime import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [None, "", " \t\n", "...", "one", "One\u00a0TWO"]
EDGE_CASE_TEXTS += ["\u00c9t\u00e9 \U0001f686 \u0130x", "a\0b"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key result chosen serial score spans shard position home tile rule best salt".split()


def random_words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def random_text(n_words: int, seed: int) -> str:
    return " ".join(random_words(n_words, seed))


def mutate_text(text: str, n_changes: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for idx in rng.sample(range(len(words)), n_changes):
        words[idx] = f"x{rng.random()}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    return create_small_dataframe(
        spark, zip(ids or range(len(texts)), texts), DOCUMENTS_SCHEMA
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def write_texts(
    data_dir: Path, table_name: str, id_col: str, texts: list, ids: list | None = None
) -> None:
    id_array = pa.array(ids or range(len(texts)), pa.int64())
    table = pa.table({id_col: id_array, "text": pa.array(texts, pa.string())})
    pq.write_table(table, data_dir / f"{table_name}.parquet")
