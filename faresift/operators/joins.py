"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresift.runtime import materialise

BROADCAST_ROWS = 100_000
SALTS_PER_CORE = 4


def lookup_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Left-join a narrow `table` with one row per key: broadcast if small, salted otherwise."""
    table = materialise(table)
    if table.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(join_keys), "left")
    return salted_lookup_join(rows, table, join_keys, salt_col)


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    salt_col: str,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Left-join `table`, which has one row per key and may be of any size, onto `rows`.

    Each row is salted with a hash of `salt_col`. The distinct (key, salt) pairs are looked up first
    and the rows are then joined on that pair, so hot keys are spread across many tasks without
    replicating rare keys. `keys_df` is an optional, cheaper source of the same keys and `salt_col`.
    """
    n_salts = SALTS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    salt = F.pmod(F.xxhash64(salt_col), F.lit(n_salts)).alias("_salt")
    source_df = rows if keys_df is None else keys_df
    salted_lookup_df = (
        source_df.select(*join_keys, salt).distinct().join(table, list(join_keys))
    )
    return (
        rows.select("*", salt)
        .join(salted_lookup_df, [*join_keys, "_salt"], "left")
        .drop("_salt")
    )
