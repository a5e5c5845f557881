"""Distributed sampling with exact sample sizes.

Rows are hash-partitioned on `row_id` into shards of bounded size, so each shard is a random sample
of the table. Each shard draws its proportional quota of the sample from its own rows. Shard
assignment depends only on the rows, not on their order, the file layout or the cluster size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from faresift.functions.chance import random_index, random_key
from faresift.runtime import ship_package

HAND_ROWS = 1 << 17
MIN_PARTITION_ROWS = 1 << 12
MAX_PARTITION_ROWS = 1 << 22
MAX_SINGLE_SHARD_PARTITIONS = 1 << 13


class ShardOffset(NamedTuple):
    """A shard's offset in a population of `total` sampling units, `before` of which precede it."""

    before: int
    total: int

    def draw(
        self, units: np.ndarray, size: int, seed: Sequence[int], replace: bool = True
    ) -> np.ndarray:
        """Return each row's sample count when `size` units are drawn from the whole population.

        `units` holds the number of sampling units for each row of the shard.
        """
        shard_units = int(units.sum())
        if not shard_units:
            return np.zeros(len(units), np.int64)
        quota = (
            self.before + shard_units
        ) * size // self.total - self.before * size // self.total
        rng = np.random.default_rng([*seed, self.before])
        if max(shard_units, quota) > 16 * len(units):
            if replace:
                nonzero_indices = np.flatnonzero(units)
                counts = rng.multinomial(quota, units[nonzero_indices] / shard_units)
                return np.bincount(nonzero_indices, counts, len(units)).astype(np.int64)
            return rng.multivariate_hypergeometric(units, quota)
        row_indices = np.repeat(np.arange(len(units)), units)
        sampled_indices = rng.choice(row_indices, quota, replace=replace, shuffle=False)
        return np.bincount(sampled_indices, minlength=len(units))


def partition_count(n_rows: int) -> int:
    """Return the number of partitions to use for `n_rows` rows.

    Targets one shard per partition up to MAX_SINGLE_SHARD_PARTITIONS partitions. Beyond that,
    partitions grow up to MAX_PARTITION_ROWS rows.
    """
    min_partitions = min(8, max(2, n_rows // MIN_PARTITION_ROWS))
    # Fill partitions to 15/16 on average so random variation does not create a second shard.
    target_partitions = min(
        16 * n_rows // (15 * HAND_ROWS) + 1, MAX_SINGLE_SHARD_PARTITIONS
    )
    return max(min_partitions, target_partitions, -(-n_rows // MAX_PARTITION_ROWS))


def map_shards(
    rows: DataFrame,
    n_rows: int,
    unit_cols: Sequence[str],
    func: Callable[[pa.Table, list[ShardOffset]], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Split `rows`, with an approximate row count of `n_rows`, into shards and apply `func` to each.

    `unit_cols` names one integer column per population, holding each row's sampling units. `func`
    receives the shard and its offset in each population. One total per partition and column is
    collected to the driver to compute the offsets.
    """
    spark = rows.sparkSession
    ship_package(spark)
    n_partitions = partition_count(n_rows)
    assigned_df = rows.withColumn(
        "_part", random_index(n_partitions, "deal", 0, "row_id").cast("int")
    )
    partition_units = np.zeros((n_partitions + 1, len(unit_cols)), np.int64)
    for partition_id, *totals in assigned_df.groupBy("_part").sum(*unit_cols).collect():
        partition_units[partition_id + 1] = totals
    partition_offsets = partition_units.cumsum(axis=0)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        processed_units = np.zeros(len(unit_cols), np.int64)
        for shard in rebatch(batches, HAND_ROWS):
            units_before = (
                partition_offsets[shard["_part"][0].as_py()] + processed_units
            )
            offsets = list(
                map(ShardOffset, units_before.tolist(), partition_offsets[-1].tolist())
            )
            yield from func(shard.drop_columns("_part"), offsets).to_batches()
            processed_units += [shard[name].to_numpy().sum() for name in unit_cols]

    return (
        assigned_df.repartitionById(n_partitions, "_part")
        .sortWithinPartitions(random_key("hand", 0, "row_id"))
        .mapInArrow(process_partition, schema)
    )


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup `batches` into tables of exactly `size` rows; the last table may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, size)
            buffer = table.slice(size).to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
