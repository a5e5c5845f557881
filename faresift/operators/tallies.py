"""Aggregate many columns by their distinct values in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_EXPR = "`{}`"
NUMERIC_EXPR = "nanvl(double(`{}`), NULL)"


def aggregate_by_feature_value(
    df: DataFrame,
    features: Sequence[str],
    expr_template: str,
    *agg_exprs: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `agg_exprs` grouped by the `by` columns, `feature` and `value`.

    Values are read with `expr_template`, either `TEXT_EXPR` or `NUMERIC_EXPR`. Missing values form
    one group. Partial aggregation reduces even the most frequent value to one row per task, and
    features are represented by integer indices until after the aggregation.
    """
    values = F.expr(f"array({', '.join(map(expr_template.format, features))})")
    aggregated_df = (
        df.select("*", F.posexplode(values).alias("_slot", "_value"))
        .groupBy(*by, "_slot", "_value")
        .agg(*agg_exprs)
    )
    named_df = aggregated_df.withColumn("_slot", F.get(F.lit(list(features)), "_slot"))
    return named_df.withColumnsRenamed({"_slot": "feature", "_value": "value"})
