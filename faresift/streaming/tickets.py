"""Streaming ticket jobs: ingest exports, upsert the latest revisions and score incoming tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.functions.labels import predict_label
from faresift.operators.encoding import count_unseen
from faresift.plans.ingestion import ExportStore, open_ticket_table
from faresift.plans.scoring import score_versions
from faresift.plans.training import TrainingRun
from faresift.runtime import create_small_dataframe, ensure_parallelism
from faresift.schema import EXPORT_LINES_SCHEMA, TICKET_SPEC, FeatureSpec
from faresift.sources import exports
from faresift.sources.folders import Folder
from faresift.sources.models import TREE_MODEL_KINDS, SavedModelStore
from faresift.sources.runlog import ModelRegistry
from faresift.sources.tables import table_path
from faresift.streaming.core import (
    Pace,
    StreamHandle,
    read_parquet_stream,
    force_evaluation,
    start,
)

REGISTERED_SCORES_SCHEMA = (
    "row_id bigint, revision int, fraud int, n_unseen int, score double, prediction int, "
    "model_name string, version_no int"
)


def read_ticket_stream(
    spark: SparkSession, input_dir: str, pace: Pace, spec: FeatureSpec
) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(input_dir, "ticket_feed"), spec.feed_schema, pace
    )


def ingest_exports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: Pace = Pace(),
    spec: FeatureSpec = TICKET_SPEC,
) -> StreamHandle:
    """Incrementally ingest `export_lines.parquet`, or every `data.csv` if that table is absent.

    Each micro-batch becomes one `ExportStore` load. The result table is the per-file load summary.
    """
    stream_dir = Folder(spark, output_path) / "export_stream"
    store = ExportStore(stream_dir / "exports", spec)
    lines_path = table_path(input_path, "export_lines")
    if Folder(spark, lines_path).exists():
        lines_df = read_parquet_stream(spark, lines_path, EXPORT_LINES_SCHEMA, pace)
    else:
        reader = spark.readStream.options(**pace.options)
        lines_df = exports.scan_exports(Folder(spark, input_path), reader)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_line_numbers = "line_no" in batch_df.columns
        numbered_df = (
            ensure_parallelism(batch_df, "line_no")
            if has_line_numbers
            else exports.with_line_numbers(batch_df)
        )
        store.add(numbered_df, Folder(spark, input_path).address, batch_id + 1)

    return StreamHandle(
        start(lines_df.writeStream.foreachBatch(load_batch), stream_dir, pace),
        store.files,
    )


def upsert_tickets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: Pace = Pace(),
    spec: FeatureSpec = TICKET_SPEC,
) -> StreamHandle:
    """Upsert each ticket's highest revision. The table compares revisions, so the stream is stateless."""
    stream_dir = Folder(spark, output_path) / "ticket_stream"
    table = open_ticket_table(stream_dir / "table", spec)
    tickets_df = read_ticket_stream(spark, input_path, pace, spec).select(
        *spec.columns, "revision"
    )
    writer = tickets_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id + 1)
    )
    return StreamHandle(start(writer, stream_dir, pace), table.read)


def score_tickets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: Pace = Pace(),
    model_name: str = "newton_boosting",
    models_path: str | None = None,
    spec: FeatureSpec = TICKET_SPEC,
) -> StreamHandle:
    """Append one score per ticket revision, using the latest model version at stream start."""
    stream_dir = Folder(spark, output_path) / "score_stream"
    versions = SavedModelStore(spark, models_path or input_path, spec).newest(
        TREE_MODEL_KINDS, model_name
    )
    key_cols = ["row_id", "revision"]
    # Score before deduplicating so that only a few narrow columns are shuffled.
    scores_df = (
        score_versions(
            read_ticket_stream(spark, input_path, pace, spec), versions, key_cols
        )
        .select(*key_cols, "version_no", "score", predict_label().alias("prediction"))
        .dropDuplicates(key_cols)
    )
    table_dir = stream_dir / "table"
    writer = scores_df.writeStream.format("parquet").option("path", table_dir.path)
    return StreamHandle(
        start(writer, stream_dir, pace), lambda: table_dir.read(scores_df.schema)
    )


def score_with_registered(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: Pace = Pace(),
    model_name: str = "newton_boosting",
    version_no: int | None = None,
    spec: FeatureSpec = TICKET_SPEC,
) -> StreamHandle:
    """Append one score per ticket revision, using a model registered in `output_path`.

    If `version_no` is omitted, the stream pins the latest version on its first start and reuses
    it across restarts.
    """
    output_dir = Folder(spark, output_path)
    stream_dir = output_dir / f"{model_name}_stream"
    if version_no is None:
        latest_version_rows = [
            (ModelRegistry(output_dir / "registry").newest(model_name),)
        ]
        pinned_df = (stream_dir / "version").keep(
            lambda: create_small_dataframe(spark, latest_version_rows, "version_no int")
        )
        version_no = pinned_df.first().version_no
    run = TrainingRun.registered(spark, output_path, model_name, version_no, spec)
    model, encoders = run.model(), run.encoders()
    key_cols = ["row_id", "revision"]
    model_metadata = {"model_name": model_name, "version_no": version_no}

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        encoded_df = encoders.apply(batch_df.persist())
        encoded_df = encoded_df.withColumn("n_unseen", count_unseen(spec.categorical))
        scores_df = model.transform(encoded_df, [*key_cols, "fraud", "n_unseen"])
        scores_df = scores_df.withColumns(
            {name: F.lit(value) for name, value in model_metadata.items()}
        )
        if not (stream_dir / "table" / (batch_id + 1)).write(scores_df):
            force_evaluation(batch_df)
        batch_df.unpersist()

    tickets_df = read_ticket_stream(spark, input_path, pace, spec).select(
        *spec.columns, "revision"
    )
    query = start(
        tickets_df.dropDuplicates(key_cols).writeStream.foreachBatch(score_batch),
        stream_dir,
        pace,
    )
    return StreamHandle(
        query, lambda: (stream_dir / "table").read_parts("", REGISTERED_SCORES_SCHEMA)
    )
