"""Atomic writes to output folders.

Output is written to a hidden staging folder and renamed into place, so an existing folder is always
complete and a rerun can skip it. Published data is never overwritten or deleted: replacing a table
creates a new numbered version, and readers use the latest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faresift.runtime import (
    resolve_hadoop_path,
    run_in_parallel,
    get_shared_root,
    create_small_dataframe,
)


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        object.__setattr__(self, "path", str(self.path))

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> Folder:
        """Return a unique scratch path in the cluster's shared storage."""
        return cls(spark, f"{get_shared_root(spark)}/{name}-{uuid.uuid4().hex}")

    def __truediv__(self, name: object) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def address(self) -> str:
        """The normalised, fully qualified path."""
        fs, path = resolve_hadoop_path(self.spark, self.path)
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = resolve_hadoop_path(self.spark, self.path)
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        fs, path = resolve_hadoop_path(self.spark, self.path)
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """List the folder's published (non-hidden) entries, sorted by name."""
        fs, path = resolve_hadoop_path(self.spark, self.path)
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbers(self) -> list[int]:
        """List the folder's numeric entry names as integers, in ascending order."""
        return sorted(int(name) for name in self.names() if name.isdigit())

    def publish(self, write_fn: Callable[[Folder], object]) -> bool:
        """Atomically create the folder using `write_fn`. Return False if it already exists."""
        fs, target = resolve_hadoop_path(self.spark, self.path)
        if fs.exists(target):
            return False
        name = f"_staging-{uuid.uuid4().hex}"
        staging = (
            Folder(self.spark, fs.makeQualified(target).getParent().toString()) / name
        )
        _, staged_path = resolve_hadoop_path(self.spark, staging.path)
        try:
            write_fn(staging)
            if not fs.exists(target) and fs.rename(staged_path, target):
                # If a concurrent writer published first, the rename nests our folder inside theirs.
                _, staged_path = resolve_hadoop_path(self.spark, (self / name).path)
                return not fs.exists(staged_path)
            if not fs.exists(target):
                raise OSError(f"could not publish {self.path}")
            return False
        finally:
            fs.delete(staged_path, True)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def read_parts(self, table: str, schema: str) -> DataFrame:
        """Union `table` across all published entries; the result is empty if there are none."""
        if not self.names():
            return create_small_dataframe(self.spark, [], schema)
        return (self / "[!_.]*" / table).read(schema)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> bool:
        """Publish `df` as a Parquet table, unless the table already exists."""
        return self.publish(
            lambda dest: df.write.partitionBy(*partition_by).parquet(dest.path)
        )

    def keep(self, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first computing and writing it with `compute_fn` if it does not exist."""
        if self.exists():
            return self.read()
        df = compute_fn()
        self.write(df)
        return self.read(df.schema)

    def fill(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        """Write tables into a staged folder at once, partitioned where they have the columns."""

        def write_table(name: str) -> None:
            partition_cols = [
                column for column in partition_by if column in tables[name].columns
            ]
            tables[name].write.partitionBy(*partition_cols).parquet((self / name).path)

        run_in_parallel(self.spark, [partial(write_table, name) for name in tables])

    def latest(self) -> Folder | None:
        """Return the path of the latest version, or None if there are no versions."""
        versions = self.numbers()
        return self / versions[-1] if versions else None

    def superseded(self, kept: int = 1) -> list[Folder]:
        """List all but the latest `kept` versions, oldest first, for an external retention job."""
        return [self / version for version in self.numbers()[: -max(kept, 1)]]

    def supersede(self, write_fn: Callable[[Folder], object]) -> Folder:
        """Publish the output of `write_fn` as the next version and return its path."""
        while True:
            version_path = self / (max(self.numbers(), default=0) + 1)
            if version_path.publish(write_fn):
                return version_path

    def replace(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> dict[str, DataFrame]:
        """Atomically publish `tables` as a new version and read them back."""
        version_path = self.supersede(lambda dest: dest.fill(tables, partition_by))
        return {
            name: (version_path / name).read(df.schema).select(*df.columns)
            for name, df in tables.items()
        }
