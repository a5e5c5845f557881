"""Deterministic random numbers derived from a seed and a row's key, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_key(salt: str, seed: int, *key_cols: str | Column) -> Column:
    """Return a uniform 64-bit hash. Different salts give independent draws for the same seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def random_index(size: int, salt: str, seed: int, *key_cols: str | Column) -> Column:
    """Return a uniform random integer in [0, `size`)."""
    return F.pmod(random_key(salt, seed, *key_cols), F.lit(size))


def random_fraction(salt: str, seed: int, *key_cols: str | Column) -> Column:
    """Return a uniform random double in [0, 1)."""
    return F.shiftrightunsigned(random_key(salt, seed, *key_cols), 11) / float(1 << 53)
