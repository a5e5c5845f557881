"""Training rows cached on the executors as blocks of arrays, for iterative learners.

This is the only module that uses RDDs. Boosting runs thousands of passes over the same rows, and a
pass over cached arrays avoids both query planning and row-to-Arrow conversion.
"""

from __future__ import annotations

import copy
import gc
import pickle
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial
from itertools import batched, chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, CPickleSerializer, StorageLevel
from pyspark.sql import DataFrame

from faresift.learners.bins import narrowed
from faresift.operators.dealing import (
    MAX_PARTITION_ROWS,
    ShardOffset,
    map_shards,
    partition_count,
)
from faresift.runtime import resolve_hadoop_path

# Partial aggregates up to this total size are collected to the driver instead of shuffled.
COLLECT_BYTES = 128 << 20
# Above this row count an extra stage adds little overhead, so the limit drops to TINY_BYTES.
MANY_ROWS = 1 << 22
TINY_BYTES = 1 << 20
# Maximum number of partial aggregates that one task merges per key.
FAN_IN = 64
CHECKPOINT_EVERY = 10
# Maximum number of row partitions that one task sorts and packs.
PACKED_PARTITIONS_PER_TASK = 2
# Freed arrays up to this size should be reused by the worker's memory allocator.
REUSED_BYTES = 30 << 20

STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class Block(NamedTuple):
    """A random shard of the rows. `copies` holds each row's count in each named training set.

    `margin` and `statistics` are the state that is updated in each boosting round.
    When several fits share passes, both hold one entry per fit.
    """

    inputs: Any
    label: np.ndarray
    copies: dict[str, np.ndarray]
    shares: dict[str, ShardOffset]
    margin: np.ndarray | dict[int, np.ndarray] | None = None
    statistics: Sequence[Sequence[np.ndarray]] | dict[int, list] = ()

    def draw(
        self, count_col: str, size: int | None, seed: Sequence[int], replace: bool
    ) -> np.ndarray:
        """Return per-row counts for a sample of `size` from a training set, or all of it if None."""
        copies = self.copies[count_col]
        return (
            copies
            if size is None
            else self.shares[count_col].draw(copies, size, seed, replace)
        )

    def random(self, count_col: str, *seed: int) -> np.random.Generator:
        """Return an RNG seeded per block, so that task retries are deterministic."""
        return np.random.default_rng([*seed, self.shares[count_col].before])


class Blocks:
    """Cached blocks, backed by reliable checkpoints. Use it as a context manager.

    The rows are stored once. Their per-round state is a second, smaller RDD that is zipped to them.
    """

    def __init__(self, blocks: RDD, n_rows: int) -> None:
        self.n_rows = n_rows
        self.context = blocks.context
        self.n_partitions = blocks.getNumPartitions()
        self._blocks = self._fixed = _cache_unbatched(blocks)
        self._fixed.checkpoint()
        self._states: list[RDD] = []
        self._checkpointed: list[RDD] = []
        self._updates = 0

    @classmethod
    def pack(
        cls,
        rows: DataFrame,
        n_rows: int,
        count_cols: Sequence[str],
        encode: Callable[[pa.Table], Any],
    ) -> Blocks:
        """Shuffle `rows` once into blocks. `count_cols` names the columns of per-row copy counts."""

        def pack_shard(shard: pa.Table, offsets: list[ShardOffset]) -> pa.Table:
            label = shard["fraud"].to_numpy().astype(np.int8)
            copies = {name: narrowed(shard[name].to_numpy()) for name in count_cols}
            block = Block(encode(shard), label, copies, dict(zip(count_cols, offsets)))
            return pa.table({"block": [pickle.dumps(block)]})

        packed_df = map_shards(rows, n_rows, count_cols, pack_shard, "block binary")
        # Block contents depend only on the data, while the task count scales with the core count.
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = partition_count(n_rows)
        n_tasks = max(n_cores, n_rows // MAX_PARTITION_ROWS + 1)
        coalesced_df = _coalesce_blocks(packed_df, n_partitions, n_tasks)
        return cls(coalesced_df.rdd.map(lambda row: pickle.loads(row.block)), n_rows)

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._states.append(self._fixed)
        self._checkpointed.append(self._fixed)
        self._release(kept=0)

    def load(self) -> None:
        """Materialise the blocks now instead of lazily in the first pass."""
        self._fixed.count()

    @contextmanager
    def branch(self) -> Iterator[Blocks]:
        """Yield a store that shares the cached rows but has its own state, released on exit."""
        store = copy.copy(self)
        store._blocks, store._states, store._checkpointed, store._updates = (
            self._fixed,
            [],
            [],
            0,
        )
        try:
            yield store
        finally:
            store._release(kept=0)

    def update(self, update_fn: Callable[[Block], dict[str, Any]]) -> None:
        """Set each block's state fields from `update_fn`, evaluated lazily in the next pass."""
        state_rdd = _cache_unbatched(self._blocks.map(update_fn))
        self._blocks = self._fixed.zip(state_rdd).map(
            lambda pair: pair[0]._replace(**pair[1])
        )
        self._states.append(state_rdd)
        self._updates += 1
        if self._updates % CHECKPOINT_EVERY == 0:
            state_rdd.checkpoint()
            self._checkpointed.append(state_rdd)

    def aggregate(
        self,
        summarise: Callable[[Any], Iterable[tuple[Hashable, Any]]],
        merge: Callable[[list], Any],
        max_bytes: float,
        finalise: Callable[[Hashable, Any], Any] = lambda _, value: value,
        batch_size: int | None = None,
    ) -> dict:
        """Summarise each block by key, then merge and finalise each key's results, in one pass.

        `max_bytes` is an upper bound on the total size of the partial aggregates. If they and the
        table are small, they are merged on the driver, which saves a stage. Otherwise they are
        shuffled by key, in several stages if there are many partitions, and only the output of
        `finalise` is collected.

        If `batch_size` is set, `summarise` receives tuples of up to that many blocks.
        """

        def summarise_partition(
            blocks: Iterator[Block],
        ) -> Iterable[tuple[Hashable, Any]]:
            _freeze_worker_gc()
            batches = batched(blocks, batch_size) if batch_size else blocks
            return _merge_partition(merge, chain.from_iterable(map(summarise, batches)))

        partials_rdd = self._blocks.mapPartitions(summarise_partition)
        collect_limit = TINY_BYTES if self.n_rows > MANY_ROWS else COLLECT_BYTES
        if max_bytes <= collect_limit and self.n_partitions <= FAN_IN:
            groups = defaultdict(list)
            for key, part in partials_rdd.collect():
                groups[key].append(part)
            results = {
                key: finalise(key, merge(group)) for key, group in groups.items()
            }
        else:
            merged_rdd = _tree_reduce_by_key(partials_rdd, merge)
            results = merged_rdd.map(
                lambda item: (item[0], finalise(*item))
            ).collectAsMap()
        self._release()
        return results

    def _release(self, kept: int = 1) -> None:
        """Unpersist this store's states and delete its checkpoints, except the latest `kept`."""
        while len(self._states) > kept:
            self._states.pop(0).unpersist()
        while len(self._checkpointed) > kept:
            if checkpoint_file := self._checkpointed.pop(0).getCheckpointFile():
                fs, path = resolve_hadoop_path(self.context, checkpoint_file)
                fs.delete(path, True)


@cache
def _freeze_worker_gc() -> None:
    """Exclude a worker's imported objects from the full garbage collection after every task.

    With NumPy, pandas and Arrow loaded, that collection takes longer than a short pass itself.

    Also allocate and free one large array. The C allocator then keeps smaller allocations for
    reuse instead of returning them to the OS and page-faulting them in again.
    """
    gc.freeze()
    np.empty(REUSED_BYTES, np.uint8)


def _coalesce_blocks(
    packed_df: DataFrame, n_partitions: int, n_tasks: int
) -> DataFrame:
    """Combine adjacent block partitions in an order that is deterministic on recomputation."""
    if n_partitions <= PACKED_PARTITIONS_PER_TASK * n_tasks:
        return packed_df.coalesce(n_tasks)
    task_expr = (
        f"int(((spark_partition_id() + 1L) * {n_tasks} - 1) div {n_partitions}) AS task"
    )
    indexed_df = packed_df.selectExpr(
        "block", task_expr, "monotonically_increasing_id() AS place"
    )
    return indexed_df.repartitionById(n_tasks, "task").sortWithinPartitions("place")


def _cache_unbatched(rdd: RDD) -> RDD:
    """Cache an RDD with items pickled individually, so Spark can zip it without reserialising."""
    return rdd._reserialize(CPickleSerializer()).persist(STORAGE_LEVEL)


def _merge_partition(
    merge: Callable[[list], Any], parts: Iterable[tuple[Hashable, Any]]
) -> Iterator[tuple[Hashable, Any]]:
    """Merge partial aggregates incrementally, holding one per key and only until it is emitted."""
    merged: dict = {}
    for key, part in parts:
        merged[key] = merge([merged[key], part]) if key in merged else part
    for key in list(merged):
        yield key, merged.pop(key)


def _tree_reduce_by_key(parts: RDD, merge: Callable[[list], Any]) -> RDD:
    """Tree-reduce partial aggregates by key to limit fan-in, since every partition has every key."""
    n_groups = parts.getNumPartitions()
    fan_in = FAN_IN
    n_cores = parts.context.defaultParallelism
    salted_rdd = parts.mapPartitionsWithIndex(
        lambda idx, items: (((k, idx), v) for k, v in items)
    )
    while n_groups > 1:
        n_groups = -(-n_groups // fan_in)
        salted_rdd = (
            salted_rdd.map(lambda item: ((item[0][0], item[0][1] // fan_in), item[1]))
            .partitionBy(max(n_groups, n_cores))
            .mapPartitions(partial(_merge_partition, merge))
        )
    return salted_rdd.map(lambda item: (item[0][0], item[1]))
