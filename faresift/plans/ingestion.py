"""Ticket ingestion: load text exports and upsert the revision feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.operators.joins import lookup_join
from faresift.runtime import ensure_parallelism
from faresift.schema import TICKET_SPEC, FeatureSpec
from faresift.sources import exports
from faresift.sources.folders import Folder
from faresift.sources.tables import read_table, read_tickets, table_path
from faresift.sources.upserts import UpsertTable

FILE_COUNT_COLUMNS = (
    "n_lines",
    *(f"n_{name}" for name in exports.OUTCOMES),
    "n_fraud",
    "n_unlabelled",
)


@dataclass(frozen=True)
class ExportStore:
    """A store of numbered loads, each committing `tickets`, `rejected` and `files` atomically.

    A file is identified by its `source` folder and its name within that folder. `header` gives the
    column order if it differs from `spec`.
    """

    folder: Folder
    spec: FeatureSpec = TICKET_SPEC
    header: tuple[str, ...] | None = None

    def add(self, lines_df: DataFrame, source: str, load_no: int) -> None:
        """Parse raw lines and store them as load `load_no`, unless that load already exists."""
        lineage_cols = {"source": F.lit(source), "load_no": F.lit(load_no)}

        def write_tables(target_dir: Folder) -> None:
            parsed_df = exports.parse_lines(lines_df, self.spec, self.header).persist()
            tables = {
                "tickets": exports.accepted_rows(parsed_df),
                "rejected": exports.rejected_lines(parsed_df),
                "files": exports.count_outcomes_by_file(
                    parsed_df, exports.content_digest()
                ),
            }
            try:
                target_dir.fill(
                    {name: df.withColumns(lineage_cols) for name, df in tables.items()}
                )
            finally:
                parsed_df.unpersist()

        (self.folder / load_no).publish(write_tables)

    def add_new_files(self, lines_df: DataFrame, source: str) -> None:
        """Incrementally load new files from `source`. Raise if a loaded file has since changed."""
        load_numbers = self.folder.numbers()
        if load_numbers:
            loaded_digests_df = (
                self.folder.read_parts(
                    "files", "source string, file_name string, digest bigint"
                )
                .filter(F.col("source") == source)
                .groupBy("file_name")
                .agg(F.bit_xor("digest").alias("seen"))
            )
            current_digests_df = lines_df.groupBy("file_name").agg(
                exports.content_digest()
            )
            if (
                changed_file := current_digests_df.join(loaded_digests_df, "file_name")
                .filter("digest != seen")
                .first()
            ):
                raise ValueError(
                    f"{changed_file.file_name} in {source} has changed since it was loaded"
                )
            joined_df = lookup_join(
                lines_df, loaded_digests_df, ["file_name"], "line_no"
            )
            lines_df = joined_df.filter(F.isnull("seen")).drop("seen")
        if not load_numbers or not lines_df.isEmpty():
            self.add(lines_df, source, max(load_numbers, default=0) + 1)

    def tickets(self) -> DataFrame:
        return self.traced().drop("source", "load_no")

    def traced(self) -> DataFrame:
        """Return the tickets with their `source` and `load_no` lineage columns."""
        lineage_schema = "source string, load_no int, file_name string, line_no bigint"
        return self.folder.read_parts(
            "tickets", f"{lineage_schema}, {self.spec.schema}"
        )

    def rejected(self) -> DataFrame:
        schema = "file_name string, line_no bigint, line string, reason string"
        return self.folder.read_parts("rejected", schema)

    def files(self) -> DataFrame:
        """Return the line counts of each file, summed over all loads."""
        counts_schema = ", ".join(f"{name} bigint" for name in FILE_COUNT_COLUMNS)
        counts_df = self.folder.read_parts(
            "files", f"source string, file_name string, {counts_schema}"
        )
        totals = (F.sum(name).alias(name) for name in FILE_COUNT_COLUMNS)
        return counts_df.groupBy("source", "file_name").agg(*totals)


def export_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """Read raw lines from the folder's `export_lines.parquet`, or else every `data.csv` in it."""
    lines_path = Folder(spark, table_path(input_path, "export_lines"))
    if lines_path.exists():
        return ensure_parallelism(lines_path.read(), "line_no")
    return exports.read_export_lines(Folder(spark, input_path))


def ingest_exports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    spec: FeatureSpec = TICKET_SPEC,
) -> ExportStore:
    """Load the exports that are new since the last run into `output_path/exports`."""
    store = ExportStore(Folder(spark, output_path) / "exports", spec)
    store.add_new_files(
        export_lines(spark, input_path), Folder(spark, input_path).address
    )
    return store


def open_ticket_table(
    table_dir: Folder, spec: FeatureSpec = TICKET_SPEC
) -> UpsertTable:
    """Open the table that holds the latest revision of each ticket."""
    return UpsertTable(
        table_dir, f"{spec.schema}, revision int", ("row_id",), "revision"
    )


def merge_feed(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    spec: FeatureSpec = TICKET_SPEC,
) -> DataFrame:
    """Upsert `ticket_feed` into a stored copy of the tickets, which is seeded on the first run."""
    table = open_ticket_table(Folder(spark, output_path) / "current_tickets", spec)
    table.seed(
        read_tickets(spark, input_path, spec).rows.withColumn("revision", F.lit(0))
    )
    table.upsert(
        read_table(spark, input_path, "ticket_feed").select(*spec.columns, "revision")
    )
    return table.read()
