"""Stratified splits and folds with exact class sizes, computed without shuffling the table.

A seeded hash of `row_id` defines a random order within each class. Histogram scans over just the
label and hash find the hash value at each subset boundary. Rows are then assigned by comparing
their hash with these constants, so the result is independent of row order and file layout.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresift.functions.chance import random_key
from faresift.functions.labels import class_counts

DIGIT_BITS = 12


class ClassSizes(NamedTuple):
    """Row counts of the two classes, indexable by label."""

    legit: int
    fraud: int

    @classmethod
    def of(cls, rows: DataFrame) -> ClassSizes:
        counts = rows.agg(*class_counts()).collect()[0]
        return cls(counts.n_legit, counts.n_fraud)

    @classmethod
    def combined(cls, parts: Iterable[ClassSizes]) -> ClassSizes:
        return cls(*map(sum, zip(*parts)))

    @property
    def total(self) -> int:
        return self.legit + self.fraud

    def part(self, fraction: float, per_class: bool = False) -> ClassSizes:
        """Return the class sizes of a stratified sample with the given fraction of the rows.

        The total is rounded up and the proportional fraud count is rounded half up. With
        `per_class`, the fraction is applied to each class separately and rounded half up.
        """
        if per_class:
            return ClassSizes(
                *(math.floor(to_fraction(fraction) * n + Fraction(1, 2)) for n in self)
            )
        size = math.ceil(to_fraction(fraction) * self.total)
        n_fraud = (
            (2 * size * self.fraud + self.total) // (2 * self.total) if size else 0
        )
        return ClassSizes(size - n_fraud, n_fraud)

    def without(self, other: ClassSizes) -> ClassSizes:
        return ClassSizes(self.legit - other.legit, self.fraud - other.fraud)


def to_fraction(value: float) -> Fraction:
    """Convert a float via its decimal string, so that 0.3 of 10 rows is exactly 3."""
    return Fraction(str(value))


class _Bucket(NamedTuple):
    """A histogram bucket of `size` keys with the same label and `key >> shift == prefix`."""

    label: int
    prefix: int
    size: int
    shift: int

    @property
    def start(self) -> int:
        return self.prefix << self.shift

    def holds(self, child: _Bucket) -> bool:
        return child.label == self.label and child.start >> self.shift == self.prefix

    def condition(self) -> Column:
        return (F.col("fraud") == self.label) & (
            F.shiftright("key", self.shift) == self.prefix
        )


def _locate_rank(rank: int, buckets: Iterable[_Bucket]) -> tuple[_Bucket, int]:
    """Return the bucket containing `rank` and the offset within it, given ascending buckets."""
    for bucket in buckets:
        if rank < bucket.size:
            return bucket, rank
        rank -= bucket.size
    raise ValueError("the rows changed between two scans")


class RandomOrder:
    """A seeded random order of the labelled `rows` within each class. `row_id` must be unique."""

    def __init__(self, rows: DataFrame, salt: str, seed: int) -> None:
        self.key = random_key(salt, seed, "row_id")
        self._keys = rows.select("fraud", self.key.alias("key"))
        buckets = self._count(self._keys, 64 - DIGIT_BITS)
        self._coarse = [
            [bucket for bucket in buckets if bucket.label == label] for label in (0, 1)
        ]
        self.sizes = ClassSizes(
            *(sum(bucket.size for bucket in histogram) for histogram in self._coarse)
        )

    def stretch_no(self, range_sizes: Sequence[ClassSizes]) -> Column:
        """Return each row's zero-based index among consecutive ranges of the given sizes.

        The last range takes any remaining rows.
        """
        boundaries = [
            _locate_rank(end, self._coarse[label])
            for label in (0, 1)
            for end in accumulate(sizes[label] for sizes in range_sizes[:-1])
            if end < self.sizes[label]
        ]
        past_boundary_flags = (
            ((F.col("fraud") == bucket.label) & (self.key >= bucket.start)).cast("int")
            for bucket in self._narrow(boundaries)
        )
        return sum(past_boundary_flags, F.lit(0))

    def _narrow(self, boundaries: list[tuple[_Bucket, int]]) -> Iterator[_Bucket]:
        """Refine each (bucket, rank) pair to a bucket that starts exactly at that rank.

        Each scan resolves DIGIT_BITS more bits and returns at most 2^DIGIT_BITS counts per rank.
        Ten million rows need two scans in total, and a trillion rows need four.
        """
        while True:
            yield from (bucket for bucket, rank in boundaries if rank == 0)
            boundaries = [(bucket, rank) for bucket, rank in boundaries if rank > 0]
            if not boundaries:
                return
            buckets = [bucket for bucket, _ in boundaries]
            if buckets[0].shift == 0:
                raise ValueError("row_id is not unique")
            all_small = all(bucket.size <= 1 << DIGIT_BITS for bucket in buckets)
            keys_df = self._keys.filter(
                reduce(or_, (bucket.condition() for bucket in buckets))
            )
            children = self._count(
                keys_df, 0 if all_small else max(0, buckets[0].shift - DIGIT_BITS)
            )
            boundaries = [
                _locate_rank(rank, filter(bucket.holds, children))
                for bucket, rank in boundaries
            ]

    @staticmethod
    def _count(keys_df: DataFrame, shift: int) -> list[_Bucket]:
        counts_df = keys_df.groupBy("fraud", F.shiftright("key", shift)).count()
        return sorted(_Bucket(*row, shift) for row in counts_df.collect())


def subset_sizes(
    sizes: ClassSizes,
    test_share: float,
    validation_share: float = 0.0,
    per_class: bool = False,
) -> dict[str, ClassSizes]:
    """Return the class sizes of the test, validation and train subsets.

    `test_share` applies to all rows and `validation_share` to the non-test rows. The remaining
    rows are used for training.
    """
    subsets = {}
    for name, fraction in (("test", test_share), ("validation", validation_share)):
        if not 0 <= fraction < 1:
            raise ValueError(f"the {name} share must be at least 0 and below 1")
        if fraction:
            subsets[name] = sizes.part(fraction, per_class)
            sizes = sizes.without(subsets[name])
    return subsets | {"train": sizes}


def split(
    rows: DataFrame,
    test_share: float = 0.3,
    validation_share: float = 0.0,
    seed: int = 15,
    per_class: bool = False,
) -> tuple[DataFrame, Mapping[str, ClassSizes]]:
    """Add `subset_name` to labelled rows and return them with the class sizes of each subset."""
    order = RandomOrder(rows, "split", seed)
    subsets = subset_sizes(order.sizes, test_share, validation_share, per_class)
    subset_name = F.get(F.lit(list(subsets)), order.stretch_no(list(subsets.values())))
    return rows.withColumn("subset_name", subset_name), subsets


def assign_folds(
    rows: DataFrame, n_folds: int = 5, seed: int = 42
) -> tuple[DataFrame, list[ClassSizes]]:
    """Add `fold_no` to labelled rows and return them with the class sizes of each fold.

    Fold sizes differ by at most one, both per class and overall, because the remainder rows are
    assigned round-robin: first the non-fraud rows, then the fraud rows from the next fold on.
    """
    if n_folds < 2:
        raise ValueError("at least two folds are needed")
    order = RandomOrder(rows, "folds", seed)
    n_legit, extra_legit = divmod(order.sizes.legit, n_folds)
    n_fraud, extra_fraud = divmod(order.sizes.fraud, n_folds)
    fold_sizes = [
        ClassSizes(
            n_legit + (i < extra_legit),
            n_fraud + ((i - extra_legit) % n_folds < extra_fraud),
        )
        for i in range(n_folds)
    ]
    return rows.withColumn("fold_no", order.stretch_no(fold_sizes)), fold_sizes
