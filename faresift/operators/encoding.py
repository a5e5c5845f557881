"""Dictionary encoding of categorical strings as integer codes, assigned in sorted order."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresift.operators.joins import salted_lookup_join
from faresift.operators.ordering import with_running_aggregates
from faresift.operators.tallies import TEXT_EXPR, aggregate_by_feature_value
from faresift.runtime import materialise, create_small_dataframe

DICTIONARY_SCHEMA = "feature string, code int, category string, n_tickets bigint"
EMBEDDING_SIZES_SCHEMA = "feature string, slot_no int, n_categories bigint, embedding_width int, n_weights bigint"
UNSEEN_CODE = -1
MAX_EMBEDDING_WIDTH = 50

CONSTANT_BYTES = 24 << 10
MAX_BROADCAST_BYTES = 64 << 20
ENTRY_OVERHEAD_BYTES = 64


def category_counts(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count rows as `n_tickets` per `feature` and `category`, including null, in a single scan."""
    counts_df = aggregate_by_feature_value(
        rows, features, TEXT_EXPR, F.count("*").alias("n_tickets")
    )
    return counts_df.withColumnRenamed("value", "category")


def build_dictionary_entries(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each feature's categories in code point order, nulls last."""
    if not features:
        return create_small_dataframe(rows.sparkSession, [], DICTIONARY_SCHEMA)
    counts_df = category_counts(rows, features).withColumn(
        "is_null", F.isnull("category")
    )
    ranked_df = with_running_aggregates(counts_df, ["feature"], ["is_null", "category"])
    return ranked_df.selectExpr(
        "feature", "int(position - 1) AS code", "category", "n_tickets"
    )


class DictionarySize(NamedTuple):
    """The size of one feature's dictionary. Null is counted in `n_codes` but not in `n_values`."""

    n_values: int = 0
    n_codes: int = 0
    n_bytes: int = 0


@dataclass(frozen=True)
class CategoryDictionary:
    """Encodes categorical columns using `entries`, kept as a DataFrame to allow any cardinality."""

    entries: DataFrame
    features: tuple[str, ...]
    broadcast_bytes: int = MAX_BROADCAST_BYTES

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> CategoryDictionary:
        return cls(
            materialise(build_dictionary_entries(rows, features)), tuple(features)
        )

    @cached_property
    def sizes(self) -> dict[str, DictionarySize]:
        n_bytes = F.sum(F.zeroifnull(F.octet_length("category")) + ENTRY_OVERHEAD_BYTES)
        sizes_df = self.entries.groupBy("feature").agg(
            F.count("category"), F.count("*"), n_bytes
        )
        size_by_feature = {
            feature: DictionarySize(*size) for feature, *size in sizes_df.collect()
        }
        return {
            feature: size_by_feature.get(feature, DictionarySize())
            for feature in self.features
        }

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace the categorical columns with their codes, using `UNSEEN_CODE` for unseen values.

        Very small dictionaries are inlined as constants in the query plan. Larger ones are
        broadcast, smallest first, up to `broadcast_bytes`. The rest use a salted shuffle join.
        """
        encoded_df = rows
        code_exprs = {}
        remaining_bytes = self.broadcast_bytes
        for feature, size in sorted(
            self.sizes.items(), key=lambda item: item[1].n_bytes
        ):
            remaining_bytes -= size.n_bytes
            code_col = f"_code_{len(code_exprs)}"
            if remaining_bytes >= 0 and feature in self._constants:
                matched_code = self._constants[feature][F.col(feature)]
            else:
                lookup_df = self.entries.filter(F.col("feature") == feature).select(
                    "category", "code"
                )
                lookup_df = lookup_df.toDF(feature, code_col)
                matched_code = F.col(code_col)
                if remaining_bytes >= 0:
                    encoded_df = encoded_df.join(
                        F.broadcast(lookup_df), feature, "left"
                    )
                else:
                    encoded_df = salted_lookup_join(
                        encoded_df, lookup_df, [feature], "row_id", rows
                    )
            fallback_code = F.expr(
                f"if(`{feature}` IS NULL, {size.n_values}, {UNSEEN_CODE})"
            )
            code_exprs[feature] = F.coalesce(matched_code, fallback_code)
        return encoded_df.withColumns(code_exprs).select(*rows.columns)

    def slots(self) -> DataFrame:
        """Return each category's index in the one-hot vector spanning all features."""
        offsets = F.create_map(
            *(F.lit(x) for pair in self._first_slots().items() for x in pair)
        )
        index = offsets[F.col("feature")] + F.col("code")
        return self.entries.select(index.alias("slot_no"), "feature", "category")

    def one_hot(self, rows: DataFrame) -> DataFrame:
        """Return each row's sparse one-hot vector. Values not in the dictionary set no index."""
        index_exprs = [
            f"if(`{name}` BETWEEN 0 AND {self.sizes[name].n_codes - 1}, `{name}` + {offset}, -1)"
            for name, offset in self._first_slots().items()
        ]
        active_indices = F.array_remove(F.array(*map(F.expr, index_exprs)), -1)
        n_slots = F.lit(sum(size.n_codes for size in self.sizes.values()))
        return self.encode(rows).select(
            "row_id", n_slots.alias("n_slots"), active_indices.alias("hot_slots")
        )

    def _first_slots(self) -> dict[str, int]:
        counts = (size.n_codes for size in self.sizes.values())
        return dict(zip(self.features, accumulate(counts, initial=0)))

    @cached_property
    def _constants(self) -> dict[str, Column]:
        """Return the dictionaries small enough to inline as map columns.

        Map lookups are linear scans, so the most frequent categories come first.
        """
        mappings = {
            name: {}
            for name, size in self.sizes.items()
            if size.n_bytes <= CONSTANT_BYTES
        }
        entries_df = self.entries.filter(
            F.col("feature").isin(*mappings) & F.isnotnull("category")
        )
        for entry in sorted(entries_df.collect(), key=lambda entry: -entry.n_tickets):
            mappings[entry.feature][entry.category] = entry.code
        json_literals = {
            name: F.lit(json.dumps(codes)) for name, codes in mappings.items()
        }
        return {
            name: F.from_json(literal, "map<string,int>")
            for name, literal in json_literals.items()
        }


def count_unseen(features: Sequence[str]) -> Column:
    """Count the values in an encoded row that were not found in the dictionary."""
    return F.expr(
        " + ".join(["0", *(f"int(`{name}` = {UNSEEN_CODE})" for name in features)])
    )


def embedding_width(n_categories: int) -> int:
    return max(1, min(MAX_EMBEDDING_WIDTH, n_categories // 2))


def embedding_sizes(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's cardinality, embedding width and number of embedding weights."""
    cardinalities = dict(
        category_counts(rows, features).groupBy("feature").count().collect()
    )
    sizes = []
    for slot_no, feature in enumerate(features):
        n_categories = cardinalities.get(feature, 0)
        width = embedding_width(n_categories)
        sizes.append((feature, slot_no, n_categories, width, n_categories * width))
    return create_small_dataframe(rows.sparkSession, sizes, EMBEDDING_SIZES_SCHEMA)
