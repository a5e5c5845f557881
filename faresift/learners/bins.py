"""Feature binning: map values to the integer bin IDs used to train and evaluate trees."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresift.operators.ordering import with_running_aggregates
from faresift.operators.tallies import NUMERIC_EXPR, aggregate_by_feature_value

MISSING_BIN = 0
# Initial bin count for an exact split search. It affects speed only, never the result.
SEARCH_BINS = 8192
# Up to this cardinality, one bin per value is cheaper than refining coarse bins in every round.
VALUE_BINS = (1 << 16) - 3


@dataclass(frozen=True)
class HistogramLayout:
    """Maps the bins of all features to the cells of one flat histogram.

    A feature with k regular bins takes k + 2 cells: bin 0 for missing values, bins 1 to k, and a
    final overflow bin for values that no regular bin covers.
    """

    sizes: tuple[int, ...]
    nominal: tuple[bool, ...]

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each feature, followed by the total cell count."""
        return np.cumsum([0, *self.sizes])

    def feature_of(self, cell: int) -> int:
        return int(self.offsets.searchsorted(cell, "right")) - 1


class BinnedColumns(NamedTuple):
    """Columnar rows: one `bins` array per feature, plus raw `values` where binning is lossy.

    `strays` holds the indices of rows with a value outside every bin, and a copy of those rows
    with the raw values of all ordered features.
    """

    bins: np.ndarray | list[np.ndarray]
    values: dict[int, np.ndarray]
    n_rows: int
    strays: tuple[np.ndarray, BinnedColumns] | None = None

    def take(self, indices: np.ndarray) -> BinnedColumns:
        values = {idx: column.take(indices) for idx, column in self.values.items()}
        return BinnedColumns(
            [column.take(indices) for column in self.bins], values, len(indices)
        )

    @classmethod
    def joined(cls, parts: Sequence[BinnedColumns]) -> BinnedColumns:
        """Concatenate the rows of all parts in order."""
        if len(parts) == 1:
            return parts[0]
        bins = [
            np.concatenate(chunks) for chunks in zip(*(part.bins for part in parts))
        ]
        values = {
            idx: np.concatenate([part.values[idx] for part in parts])
            for idx in parts[0].values
        }
        return cls(bins, values, sum(part.n_rows for part in parts))

    def distinct(self, features: Collection[int]) -> tuple[BinnedColumns, np.ndarray]:
        """Project to `features` and deduplicate. Return the unique rows and the inverse indices."""
        inverse = np.zeros(self.n_rows, np.intp)
        for idx in features:
            codes = (
                _factorize(self.values[idx]) if idx in self.values else self.bins[idx]
            )
            inverse = _factorize(inverse << 32 | codes)
        unique_rows = np.empty(inverse.max() + 1, np.intp)
        unique_rows[inverse] = np.arange(self.n_rows)
        bins = [
            column[unique_rows if idx in features else unique_rows[:0]]
            for idx, column in enumerate(self.bins)
        ]
        values = {
            idx: column[unique_rows]
            for idx, column in self.values.items()
            if idx in features
        }
        return BinnedColumns(bins, values, len(unique_rows)), narrowed(inverse)

    def compact(self) -> BinnedColumns:
        """Downcast each feature's bins to the smallest dtype, since every pass reads them."""
        return self._replace(bins=list(map(narrowed, self.bins)))


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, one per distinct value."""
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.intp)


def narrowed(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def midpoint_threshold(lower: float, upper: float) -> float:
    """Return the midpoint, or `lower` if the midpoint would not send `upper` to the right."""
    midpoint = lower / 2 + upper / 2
    return float(midpoint if lower <= midpoint < upper else lower)


@dataclass(frozen=True)
class NumericBins:
    """Bins for a numeric feature. Bin b covers `low[b - 1]` to `high[b - 1]`, inclusive."""

    name: str
    low: np.ndarray
    high: np.ndarray

    def __len__(self) -> int:
        return len(self.high)

    def places(self, column: pa.ChunkedArray) -> np.ndarray:
        return np.searchsorted(self.high, column.to_numpy())

    def cut_between(
        self, lower_bin: int, upper_bin: int, candidate: float | None = None
    ) -> tuple[float, int]:
        """Return a split threshold between two bins and the last bin to its left.

        The threshold is `candidate` if given, otherwise the midpoint. It is adjusted so that it
        never divides a bin, which keeps splitting by value and by bin ID equivalent.
        """
        threshold = (
            midpoint_threshold(self.high[lower_bin - 1], self.low[upper_bin - 1])
            if candidate is None
            else candidate
        )
        last_left_bin = int(np.searchsorted(self.low, threshold, "right"))
        return float(max(threshold, self.high[last_left_bin - 1])), last_left_bin


@dataclass(frozen=True)
class CategoryCodeBins:
    """One bin per category code, regardless of cardinality."""

    name: str
    n_codes: int

    def __len__(self) -> int:
        return self.n_codes

    def places(self, column: pa.ChunkedArray) -> np.ndarray:
        codes = column.fill_null(0).to_numpy()
        return np.where(codes < 0, self.n_codes, np.minimum(codes, self.n_codes))

    def bin_of(self, category: str) -> int:
        return int(category) + 1

    def category_of(self, bin_id: int) -> str:
        return str(bin_id - 1)


@dataclass(frozen=True)
class CategoryListBins:
    """One bin for each of the `categories` that a model references."""

    name: str
    categories: tuple[str, ...]

    def __len__(self) -> int:
        return len(self.categories)

    def places(self, column: pa.ChunkedArray) -> np.ndarray:
        known_categories = pa.array(self.categories, pa.string()).cast(column.type)
        return (
            pc.index_in(column, known_categories)
            .fill_null(len(known_categories))
            .to_numpy()
        )

    def bin_of(self, category: str) -> int:
        return self._numbers[category]

    def category_of(self, bin_id: int) -> str:
        return self.categories[bin_id - 1]

    @cached_property
    def _numbers(self) -> dict[str, int]:
        return {category: bin_id for bin_id, category in enumerate(self.categories, 1)}


FeatureBins = NumericBins | CategoryCodeBins | CategoryListBins


class BinningConfig(NamedTuple):
    """A learner's binning parameters and the `held_out` subsets that it scores."""

    max_bins: int
    max_values: int = 0
    nominal: tuple[str, ...] = ()
    is_exact: bool = True
    held_out: tuple[str, ...] = ()

    @classmethod
    def for_rounds(cls, max_bins: int) -> BinningConfig:
        """Build a config for repeated exact searches. `max_bins` is a hard cap below `SEARCH_BINS`."""
        return cls(max_bins, VALUE_BINS if max_bins >= SEARCH_BINS else 0)


@dataclass(frozen=True)
class Bins:
    features: tuple[FeatureBins, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        nominal: Collection[str] = (),
        max_bins: int = SEARCH_BINS,
        max_values: int = 0,
    ) -> Bins:
        """Fit bins for numeric columns and category codes.

        An ordered feature gets one bin per distinct value if its cardinality is at most `max_bins`
        or `max_values`, and `max_bins` exact quantile bins otherwise. A `nominal` feature needs
        only its highest code. Only the bin edges, which are bounded in number, reach the driver.
        """
        is_nominal = F.col("feature").isin(*nominal)
        value_counts_df = aggregate_by_feature_value(
            df, features, NUMERIC_EXPR, F.count("*").alias("n")
        ).dropna(subset="value")
        quantile_bin = F.expr(f"(2 * running_n - n) * {max_bins} div (2 * total_n)")
        is_low_cardinality = F.col("group_size") <= max(max_bins, max_values)
        bin_id = F.when(is_low_cardinality, F.col("position")).otherwise(quantile_bin)
        edges = (
            with_running_aggregates(value_counts_df, ["feature"], ["value"], sums=["n"])
            .groupBy("feature", F.when(~is_nominal, bin_id).alias("bin"))
            .agg(F.min("value").alias("low"), F.max("value").alias("high"))
            .toArrow()
            .sort_by("low")
        )

        def build_feature_bins(name: str) -> FeatureBins:
            feature_edges = edges.filter(pc.equal(edges["feature"], name))
            low = feature_edges["low"].to_numpy()
            high = feature_edges["high"].to_numpy()
            if name in nominal:
                return CategoryCodeBins(name, int(high.max(initial=-1)) + 1)
            return NumericBins(name, low, high)

        return cls(tuple(map(build_feature_bins, features)))

    @cached_property
    def slots(self) -> dict[str, int]:
        return {feature.name: idx for idx, feature in enumerate(self.features)}

    @cached_property
    def layout(self) -> HistogramLayout:
        sizes = tuple(len(feature) + 2 for feature in self.features)
        return HistogramLayout(
            sizes,
            tuple(not isinstance(feature, NumericBins) for feature in self.features),
        )

    @property
    def ordered(self) -> frozenset[int]:
        return frozenset(
            idx for idx, is_nominal in enumerate(self.layout.nominal) if not is_nominal
        )

    @cached_property
    def coarse(self) -> frozenset[int]:
        """The indices of features that have a bin spanning multiple distinct values."""
        features = self.features
        return frozenset(
            idx
            for idx in self.ordered
            if (features[idx].low < features[idx].high).any()
        )

    def assign(
        self, table: pa.Table, raw_features: Iterable[int] = ()
    ) -> BinnedColumns:
        """Bin `table`, also keeping the raw values for the feature indices in `raw_features`."""
        dtype = np.uint16 if max(self.layout.sizes, default=0) < 1 << 16 else np.uint32
        matrix = np.empty((len(self.features), len(table)), dtype)
        for bin_ids, feature in zip(matrix, self.features):
            column = table[feature.name]
            is_missing = column.is_null(nan_is_null=True).to_numpy()
            bin_ids[:] = np.where(is_missing, MISSING_BIN, feature.places(column) + 1)
        values = {
            idx: np.array(table[self.features[idx].name], float) for idx in raw_features
        }
        return BinnedColumns(matrix, values, len(table))

    def strays(self, table: pa.Table) -> tuple[np.ndarray, BinnedColumns]:
        """Find rows with a value between or beyond the bins, which a split by bin ID may misroute."""
        columns = self.assign(table, self.ordered)
        is_out_of_bin = np.zeros(len(table), bool)
        for idx, values in columns.values.items():
            feature = self.features[idx]
            bin_ids = columns.bins[idx]
            is_out_of_bin |= (bin_ids > len(feature)) | (
                values < np.pad(feature.low, 1).take(bin_ids)
            )
        row_indices = np.flatnonzero(is_out_of_bin)
        return row_indices, columns.take(row_indices)
