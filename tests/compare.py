"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return conn


def is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    def sort_key(row) -> tuple[str, list[float]]:
        exact_values = [value for value in row if not isinstance(value, float | list)]
        return repr(exact_values), [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [pair for pair in zip(actual, expected) if not is_close(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        spark_types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype))
            for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, spark_types))
        assert_same_rows(actual_df.collect(), expected.fetchall())


def auc(scores: pd.DataFrame) -> float:
    """Compute the ROC AUC of `score` against `fraud`, using average ranks for ties."""
    positive_ranks = scores.score.rank()[scores.fraud == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scores) - len(positive_ranks)
    )
