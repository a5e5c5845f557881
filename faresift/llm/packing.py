"""Sequence packing with best-fit decreasing and a per-partition optimality certificate.

Pieces are hash-partitioned into partitions of bounded size, and each is packed by one task. Dual
feasible functions give a lower bound on the number of sequences a partition needs. A partition that
meets its bound is optimal and final. The others shuffle and repack their underfilled sequences,
keeping the previous packing unless the new one uses fewer sequences. Packing uses only the lengths.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresift.llm.texts import unique_column_name
from faresift.runtime import materialise, ship_package

PLACEMENT_COLUMNS = ("sequence_id", "offset", "partition", "lower_bound", "gap")
STAIRCASES = 12

_PLAN_COLUMNS = ("serial", "length", "fill", *PLACEMENT_COLUMNS)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    pieces_per_partition: int = 32_768,
    repack_rounds: int = 2,
) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` and a contiguous `offset` in that sequence.

    Also adds the optimality certificate: the `partition` that packed the row, the `lower_bound` on
    that partition's sequence count, and its `gap` to the bound (0 if proven optimal).

    Duplicate rows are placed separately, and pieces of equal length are processed in input order.
    A null length is treated as 0; a negative length or one above `capacity` raises an error.
    """
    spark = pieces.sparkSession
    row_id_col = unique_column_name(pieces, "serial")
    ship_package(spark)
    # Materialise the row IDs so that they stay stable across task retries.
    indexed_df = materialise(
        pieces.drop(*PLACEMENT_COLUMNS).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    pending_df = indexed_df.selectExpr(
        f"{row_id_col} AS serial",
        "coalesce(bigint(length), 0) AS length",
        f"{row_id_col} AS sequence_id",
        "0L AS offset",
    )
    needs_repack = (F.col("gap") > 0) & (F.col("fill") < capacity)
    final_dfs, partition_offset = [], 0
    for round_idx in range(repack_rounds + 1):
        n_pending = pending_df.count()
        if round_idx and not n_pending:
            break
        n_partitions = n_pending // pieces_per_partition + 1
        partition = partition_offset + F.pmod(
            F.hash("sequence_id"), F.lit(n_partitions)
        )
        plan_df = materialise(_repack(pending_df, partition, n_partitions, capacity))
        final_dfs.append(plan_df.filter(~needs_repack))
        pending_df = plan_df.filter(needs_repack)
        partition_offset = partition_offset + n_partitions
    placements_df = reduce(DataFrame.union, final_dfs, pending_df)
    placements_df = placements_df.select(
        F.col("serial").alias(row_id_col), *PLACEMENT_COLUMNS
    )
    return indexed_df.join(placements_df, row_id_col).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, `ids` and document boundaries (`pieces`)."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        ids.alias("ids"),
        F.transform(pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items longest first in the fullest bin that fits."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(residuals, length)
        if best_fit_idx == len(residuals):
            bin_id = n_bins
            residual = capacity
            n_bins = n_bins + 1
        else:
            residual = residuals[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_idx]
        bins[item], offsets[item] = bin_id, capacity - residual
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count using dual feasible functions (Fekete and Schepers, 2001).

    These functions rescale items so that any feasible bin stays feasible, so the rescaled total
    bounds the bin count. Items below a threshold map to 0 and their complements to a full bin. The
    result is evaluated both directly and after rounding down with each of several staircase functions.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    steps = np.arange(1, STAIRCASES + 1)[:, None]
    best_bound = min(len(lengths), 1)
    for threshold in [0, *(capacity - sizes[2 * sizes > capacity] + 1).tolist()]:
        rescaled = np.where(
            sizes > capacity - threshold, capacity, sizes * (sizes >= threshold)
        )
        quotient, remainder = np.divmod((steps + 1) * rescaled, capacity)
        rounded_totals = (
            np.where(remainder == 0, steps * rescaled, quotient * capacity) @ counts
        )
        staircase_bound = (-(-rounded_totals // (steps[:, 0] * capacity))).max()
        best_bound = max(
            best_bound, -(-(rescaled @ counts) // capacity), staircase_bound
        )
    return int(best_bound)


def _repack(
    plan_df: DataFrame, partition: Column, n_partitions: int, capacity: int
) -> DataFrame:
    """Repartition whole sequences and repack each partition if that reduces its sequence count."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by("serial")
        lengths = table["length"].to_numpy()
        partition_id = table["partition"][0].as_py()
        if lengths.min() < 0 or lengths.max() > capacity:
            raise ValueError(f"lengths must lie between 0 and {capacity}")
        old_sequence_ids, old_bins = np.unique(
            table["sequence_id"].to_numpy(), return_inverse=True
        )
        bins, offsets = best_fit_decreasing(lengths, capacity)
        if bins.max() + 1 >= len(old_sequence_ids):
            bins = old_bins
            offsets = table["offset"].to_numpy()
        fills = np.bincount(bins, lengths).astype(np.int64)
        bound = lower_bound(lengths, capacity)
        certificate = (
            np.full(len(table), value)
            for value in (partition_id, bound, len(fills) - bound)
        )
        placements = fills[bins], partition_id << 32 | bins, offsets
        return pa.table(
            [table["serial"], lengths, *placements, *certificate], names=_PLAN_COLUMNS
        )

    return (
        plan_df.select(
            "serial", "length", "sequence_id", "offset", partition.alias("partition")
        )
        .repartitionById(n_partitions, "partition")
        .groupBy("partition")
        .applyInArrow(
            pack_partition, ", ".join(f"{name} bigint" for name in _PLAN_COLUMNS)
        )
    )
