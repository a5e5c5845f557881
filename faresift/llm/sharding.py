"""Size-balanced sharding using a fixed set of virtual slots.

Each record always hashes to the same one of several thousand slots. A small versioned map assigns
each slot to a shard. Rebalancing or changing the shard count updates the map based on the bytes in
each slot, and only records in reassigned slots have to move.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresift.operators.ordering import with_running_aggregates
from faresift.runtime import materialise, create_small_dataframe
from faresift.sources.folders import Folder

N_SLOTS = 8192
MAX_SLOTS = 1 << 20
# Per-record overhead in a shard: a 64-bit length header.
HEADER_BYTES = 8

_MAP_SCHEMA = "virtual_slot int, shard int, bytes bigint, n_shards int"


@dataclass(frozen=True)
class SlotMap:
    """Each slot's assigned shard (`owners`) and last measured size in bytes (`loads`)."""

    n_shards: int
    owners: np.ndarray
    loads: np.ndarray
    version: int = 0

    @classmethod
    def load(cls, store: Folder, version: int | None = None) -> SlotMap | None:
        """Load a stored version (the latest by default), or return None if the store is empty."""
        version = version or max(store.numbers(), default=None)
        if version is None:
            return None
        table = (store / version).read(_MAP_SCHEMA).toArrow().sort_by("virtual_slot")
        owners = table["shard"].to_numpy()
        loads = table["bytes"].to_numpy()
        return cls(table["n_shards"][0].as_py(), owners, loads, version)

    def save(self, store: Folder) -> SlotMap:
        """Publish the map as the store's next version."""
        rows = zip(range(len(self.owners)), self.owners.tolist(), self.loads.tolist())
        map_df = create_small_dataframe(
            store.spark, [(*row, self.n_shards) for row in rows], _MAP_SCHEMA
        )
        version_dir = store.supersede(lambda target: map_df.write.parquet(target.path))
        return SlotMap(
            self.n_shards,
            self.owners,
            self.loads,
            int(version_dir.path.rsplit("/")[-1]),
        )

    @property
    def shard_bytes(self) -> np.ndarray:
        return _sum_by_key(self.owners, self.loads, self.n_shards)

    def rebalanced(
        self, loads: np.ndarray, n_shards: int, tolerance: float = 0.001
    ) -> SlotMap:
        """Return a map whose shards differ by at most `tolerance` of the mean, if slot sizes allow.

        Unassigned slots go to the smallest shard, largest slot first. Then slots move one at a time
        from the largest shard with a movable slot to the smallest shard, each chosen to bring one
        of the two closest to the mean.
        """
        owners = self.owners.copy()
        is_assigned = owners < n_shards
        shard_loads = _sum_by_key(owners[is_assigned], loads[is_assigned], n_shards)
        for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -loads[slot]):
            owners[slot] = shard_loads.argmin() if loads[slot] else slot % n_shards
            shard_loads[owners[slot]] += loads[slot]

        mean_load = shard_loads.mean()
        while True:
            target_shard = shard_loads.argmin()
            imbalance = shard_loads[owners] - shard_loads[target_shard]
            movable = np.flatnonzero(
                (loads > 0) & (loads < imbalance) & (imbalance > tolerance * mean_load)
            )
            if not len(movable):
                return SlotMap(n_shards, owners, loads, self.version)
            source_shard = owners[movable[imbalance[movable].argmax()]]
            movable = movable[owners[movable] == source_shard]
            ideal_transfer = min(
                abs(shard_loads[source_shard] - mean_load),
                mean_load - shard_loads[target_shard],
            )
            slot = movable[np.abs(loads[movable] - ideal_transfer).argmin()]
            owners[slot] = target_shard
            shard_loads[[source_shard, target_shard]] += -loads[slot], loads[slot]

    def shard_of(self, slot: Column) -> Column:
        """Look up the shard for `slot` in a constant array embedded in the query plan."""
        return F.from_json(F.lit(str(self.owners.tolist())), "array<int>")[slot]


def virtual_slot(n_slots: int) -> Column:
    """Hash a record to a slot. The text is included to avoid skew from duplicate or null IDs."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_slots)).cast("int")


def plan_shards(
    docs: DataFrame, store: Folder, n_shards: int, n_slots: int = N_SLOTS
) -> DataFrame:
    """Rebalance the map in `store` for `docs`, save it as a new version and return the manifest.

    The manifest has one row per record: `doc_id`, `size`, `text_crc32`, `virtual_slot`, `shard`, a
    contiguous zero-based `position` in the shard, and `map_version`. Text is read once and never
    shuffled. `n_slots` applies only to a new store; use a few hundred slots per shard.

    Null text is treated as empty. Duplicate rows are adjacent in the same shard. An empty table
    still produces a map. Other columns are ignored.
    """
    current_map = SlotMap.load(store) or SlotMap(
        0, np.full(n_slots, n_shards), np.zeros(n_slots, int)
    )
    n_slots = len(current_map.owners)
    if not 1 <= n_shards <= n_slots <= MAX_SLOTS:
        raise ValueError(
            f"shards must number from 1 to the slots, and slots up to {MAX_SLOTS}"
        )
    text = F.coalesce("text", F.lit("")).cast("binary")
    records_df = materialise(
        docs.select(
            "doc_id",
            (F.length(text).cast("bigint") + HEADER_BYTES).alias("size"),
            F.crc32(text).alias("text_crc32"),
            virtual_slot(n_slots).alias("virtual_slot"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    slot_sizes = (
        records_df.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).toArrow()
    )
    loads = _sum_by_key(
        slot_sizes["virtual_slot"].to_numpy(), slot_sizes["bytes"].to_numpy(), n_slots
    )
    slot_map = current_map.rebalanced(loads, n_shards).save(store)

    sharded_df = records_df.withColumn(
        "shard", slot_map.shard_of(F.col("virtual_slot"))
    )
    return (
        with_running_aggregates(
            sharded_df, ["shard"], ["virtual_slot", "doc_id", "text_crc32", "serial"]
        )
        .withColumns(
            {"position": F.col("position") - 1, "map_version": F.lit(slot_map.version)}
        )
        .drop("serial", "group_size")
    )


def write_shards(
    docs: DataFrame, slot_map: SlotMap, target: Folder, since: SlotMap | None = None
) -> None:
    """Write `docs` partitioned by shard. If `since` is given, write only rows whose shard changed."""
    slot = virtual_slot(len(slot_map.owners))
    sharded_df = docs.withColumns(
        {"virtual_slot": slot, "shard": slot_map.shard_of(slot)}
    )
    if since is not None:
        sharded_df = sharded_df.filter(
            F.col("shard") != since.shard_of(F.col("virtual_slot"))
        )
    target.write(sharded_df.hint("rebalance", "shard"), partition_by=["shard"])


def _sum_by_key(keys: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    totals = np.zeros(n_keys, np.int64)
    np.add.at(totals, keys, values)
    return totals
