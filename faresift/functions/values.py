"""Column expressions for null handling, safe division, numeric parsing and dates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
SECONDS_PER_DAY = 86_400


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null in a numeric column, so that aggregates ignore both."""
    return F.nanvl(col_name, F.lit(None))


def safe_divide(
    numerator: Column, denominator: Column, otherwise: float = 0.0
) -> Column:
    """Return `numerator / denominator`, or `otherwise` where the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(otherwise))


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in a single call, regardless of its length."""
    return F.expr(
        "array({})".format(", ".join(f"{float(value)!r}D" for value in values))
    )


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_int(text: Column) -> Column:
    """Parse `text` ('50', '50.0' or '5e1') as a 32-bit integer, or return null."""
    number = parse_double(text)
    return F.when(number == F.rint(number), number.try_cast("int"))


def utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(col_name) / SECONDS_PER_DAY).cast("int")
    )
