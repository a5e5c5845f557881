"""Shared streaming utilities: the file source and sinks that are idempotent under batch replay.

No job sets a watermark, because late rows must not be dropped. State therefore grows with the
number of distinct keys; `runtime.session_builder` configures RocksDB to keep it off-heap.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faresift.settings import NONE, Settings, validated_field, int_at_least
from faresift.sources.folders import Folder
from faresift.sources.upserts import UpsertTable

# By default the file source skips a file that is over a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace(Settings):
    """Trigger settings. Without an `interval`, the query processes available files and stops."""

    interval: str | None = None
    files_per_batch: int | None = validated_field(None, int_at_least(1) | NONE)

    @property
    def options(self) -> dict[str, int | str]:
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return {"maxFileAge": UNLIMITED_FILE_AGE, **rate_limit}


@dataclass(frozen=True)
class StreamHandle:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, config: Pace
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    # The file source rejects a plain file path, but accepts a glob that matches only that path.
    pattern = re.sub(r"(\w)/*$", r"[\1]", str(path))
    return spark.readStream.schema(schema).options(**config.options).parquet(pattern)


def start(writer: DataStreamWriter, folder: Folder, config: Pace) -> StreamingQuery:
    """Start a query that checkpoints under `folder` so it can resume after a restart."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=(folder / "checkpoint").path
    )


def create_batch_table(
    folder: Folder, df: DataFrame, keys: Sequence[str]
) -> UpsertTable:
    """Create an upsert table with the schema of `df`, versioned by batch number."""
    schema = f"{df.schema.toNullable().toDDL()}, batch_no bigint"
    return UpsertTable(folder, schema, tuple(keys), "batch_no")


def upsert_batch(table: UpsertTable, batch_df: DataFrame, batch_id: int) -> None:
    batch_no = batch_id + 1
    if not table.upsert(
        batch_df.withColumn("batch_no", F.lit(batch_no).cast("bigint")), batch_no
    ):
        force_evaluation(batch_df)


def force_evaluation(df: DataFrame) -> None:
    """Evaluate `df` with a no-op write.

    A replayed batch is already stored, but it must still be computed to commit the stream's state.
    """
    df.write.format("noop").mode("append").save()


def start_upsert_stream(
    agg_df: DataFrame, keys: Sequence[str], folder: Folder, config: Pace
) -> StreamHandle:
    """Start a query that upserts the latest value of each group in a streaming aggregation."""
    table = create_batch_table(folder / "table", agg_df, keys)
    writer = agg_df.writeStream.outputMode("update")
    query = start(
        writer.foreachBatch(lambda df, batch_id: upsert_batch(table, df, batch_id)),
        folder,
        config,
    )
    return StreamHandle(query, lambda: table.read().drop("batch_no"))
