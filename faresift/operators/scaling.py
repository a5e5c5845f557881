"""Standard and max-abs scaling of numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.functions.values import nan_to_null
from faresift.runtime import create_small_dataframe

SCALING_METHODS = ("standard", "maxabs")
STABLE_DIGITS = 12
STATISTICS_SCHEMA = (
    "feature string, n_values bigint, n_missing bigint, mean_value double, std_value double, "
    "max_abs double"
)


class FeatureStatistics(NamedTuple):
    n_values: int = 0
    n_missing: int = 0
    mean_value: float | None = None
    std_value: float | None = None
    max_abs: float | None = None


def statistics_aggregates(col_name: str) -> list[Column]:
    """Return aggregate expressions for the `FeatureStatistics` fields of a column without NaN.

    Merging partial moments introduces rounding error, which standardisation would amplify for a
    constant column. Constant columns are therefore detected by comparing their min and max.
    """
    x = f"`{col_name}`"
    is_constant = f"min({x}) = max({x})"
    return [
        F.expr(f"count({x}) AS n_values"),
        F.expr(f"count(*) - count({x}) AS n_missing"),
        F.expr(f"if({is_constant}, min({x}), avg({x})) AS mean_value"),
        F.expr(f"if({is_constant}, 0D, stddev_pop({x})) AS std_value"),
        F.expr(f"greatest(abs(min({x})), abs(max({x}))) AS max_abs"),
    ]


def unpivot_numeric_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and `feature`, converting NaN in `value` to null."""
    unpivoted_df = df.unpivot(list(keep), list(features), "feature", "value")
    return unpivoted_df.withColumn("value", nan_to_null("value"))


@dataclass(frozen=True)
class Scaler:
    """Scales numeric columns by applying fitted statistics as literals in a projection."""

    statistics: dict[str, FeatureStatistics]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        if not features:
            return cls({})
        by_feature = unpivot_numeric_features(df, features).groupBy("feature")
        return cls.from_frame(by_feature.agg(*statistics_aggregates("value")), features)

    @classmethod
    def from_frame(cls, stats_df: DataFrame, features: Sequence[str]) -> Scaler:
        stats_by_feature = {
            feature: FeatureStatistics(*values)
            for feature, *values in stats_df.collect()
        }
        return cls(
            {
                feature: stats_by_feature.get(feature, FeatureStatistics())
                for feature in features
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(feature, *values) for feature, values in self.statistics.items()]
        return create_small_dataframe(spark, rows, STATISTICS_SCHEMA)

    def steadied(self) -> Scaler:
        """Return a scaler with the mean and std rounded to about 1e-12 standard deviations.

        Their least significant bits depend on the order in which partial sums are merged, which
        would otherwise break ties between equidistant points non-deterministically.
        """

        def round_stats(stats: FeatureStatistics) -> FeatureStatistics:
            if not stats.std_value:
                return stats
            digits = STABLE_DIGITS - math.floor(math.log10(stats.std_value))
            mean = round(stats.mean_value, digits)
            std = round(stats.std_value, digits)
            return stats._replace(mean_value=mean, std_value=std)

        return Scaler(
            {feature: round_stats(stats) for feature, stats in self.statistics.items()}
        )

    def scaled(self, feature: str, method: str = "standard") -> Column:
        """Return the scaled column. Missing values become null; a zero scale is treated as 1."""
        stats = self.statistics[feature]
        if method == "standard":
            return (nan_to_null(feature) - F.lit(stats.mean_value)) / (
                stats.std_value or 1.0
            )
        if method == "maxabs":
            return nan_to_null(feature) / (stats.max_abs or 1.0)
        raise ValueError(
            f"the scaling method must be one of {SCALING_METHODS}, not {method!r}"
        )

    def unscaled_limit(
        self, feature: str, limit: float, method: str = "standard"
    ) -> float:
        """Return the largest raw value that scales to at most `limit`, accounting for rounding."""
        stats = self.statistics[feature]
        shift = stats.mean_value if method == "standard" else 0.0
        scale = (stats.std_value if method == "standard" else stats.max_abs) or 1.0
        estimate = limit * scale + shift
        tolerance = 1e-9 * (abs(estimate) + abs(shift) + scale)
        low = estimate - tolerance
        high = estimate + tolerance
        while low < (mid := low / 2 + high / 2) < high:
            low, high = (mid, high) if (mid - shift) / scale <= limit else (low, mid)
        return low

    def scale(self, df: DataFrame, method: str = "standard") -> DataFrame:
        return df.withColumns(
            {name: self.scaled(name, method) for name in self.statistics}
        )

    def point(self) -> Column:
        """Return the standardised features as an array, imputing missing values with the mean (0)."""
        return F.array(*(F.zeroifnull(self.scaled(name)) for name in self.statistics))
