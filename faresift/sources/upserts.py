"""A Parquet table with upsert semantics that keeps the highest-version row for each key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresift.runtime import create_small_dataframe
from faresift.sources.folders import Folder

COMPACT_EVERY = 16
COMPACTION_THRESHOLD_RATIO = 0.25
# Above this many pending changes, use a shuffle hash join with partitions sized by KEYS_PER_TASK.
MANY_CHANGES = 100_000
KEYS_PER_TASK = 1 << 18


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the highest-version row per key. Map-side aggregation limits skew from hot keys."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), version_col).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*rows.columns)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table made up of a base snapshot and subsequent change batches.

    An upsert writes only its own batch, so its cost does not grow with the table, and an
    interrupted write leaves the table unchanged. Keys must not be null.
    """

    folder: Folder
    schema: str
    keys: tuple[str, ...]
    version: str

    def seed(self, rows: DataFrame) -> None:
        """Initialise the table from rows with unique keys. No-op if it is already initialised."""
        if self._last_number() is None:
            (self.folder / "base" / 0).write(rows)

    def upsert(self, rows: DataFrame, number: int | None = None) -> bool:
        """Upsert a batch. Return False if an explicit batch `number` (1-based) is a replay."""
        while number is None:
            if self.upsert(rows, (self._last_number() or 0) + 1):
                return True
        latest_df = get_latest_per_key(rows, self.keys, self.version)
        is_new = (self.folder / "changes" / number).write(latest_df)
        if number % COMPACT_EVERY == 0:
            base, batches = self._parts()
            pending_bytes = sum(batch.size() for batch in batches)
            if (
                base is None
                or pending_bytes >= COMPACTION_THRESHOLD_RATIO * base.size()
            ):
                self.compact()
        return is_new

    def compact(self) -> None:
        """Merge the pending batches into a new base snapshot to speed up reads."""
        (self.folder / "base" / (self._last_number() or 0)).write(self.read())

    def read(self) -> DataFrame:
        """Return the current rows. Only keys with pending changes are deduplicated by version."""
        spark = self.folder.spark
        base, batches = self._parts()
        base_df = (
            base.read(self.schema)
            if base
            else create_small_dataframe(spark, [], self.schema)
        )
        if not batches:
            return base_df
        changes_df = spark.read.schema(self.schema).parquet(
            *(batch.path for batch in batches)
        )
        keys = list(self.keys)
        version = F.col(self.version)
        stats_df = changes_df.agg(F.count("*"), F.count(version), F.min(version))
        n_changes, n_versions, min_version = stats_df.first()
        # A base row older than every change cannot be the latest, so it need not be compared.
        recent_df = (
            base_df.filter(version >= min_version)
            if n_versions == n_changes
            else base_df
        )
        changed_keys_df = changes_df.select(*keys)
        candidates_df = changes_df.unionByName(
            recent_df.join(changed_keys_df, keys, "left_semi")
        )
        if n_changes > MANY_CHANGES:
            n_partitions = max(
                base_df.rdd.getNumPartitions(), n_changes // KEYS_PER_TASK + 1
            )
            base_df = base_df.repartition(n_partitions, *keys)
            changed_keys_df = changed_keys_df.repartition(n_partitions, *keys).hint(
                "shuffle_hash"
            )
        unchanged_df = base_df.join(changed_keys_df, keys, "left_anti")
        return get_latest_per_key(candidates_df, keys, self.version).unionByName(
            unchanged_df
        )

    def superseded(self) -> list[Folder]:
        """List snapshots and batches made obsolete by compaction, for an external retention job."""
        changes_dir = self.folder / "changes"
        pending = self._parts()[1]
        compacted = [
            batch for batch in changes_dir.superseded() if batch not in pending
        ]
        return (self.folder / "base").superseded() + compacted

    def _parts(self) -> tuple[Folder | None, list[Folder]]:
        base_dir = self.folder / "base"
        changes_dir = self.folder / "changes"
        base_no = max(base_dir.numbers(), default=None)
        pending = [
            changes_dir / n
            for n in changes_dir.numbers()
            if base_no is None or n > base_no
        ]
        return (None if base_no is None else base_dir / base_no), pending

    def _last_number(self) -> int | None:
        batch_numbers = (self.folder / "base").numbers() + (
            self.folder / "changes"
        ).numbers()
        return max(batch_numbers, default=None)
