"""Readers for input tables and the ticket data used by training jobs."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.schema import TICKET_SPEC, FeatureSpec
from faresift.sources import exports
from faresift.sources.folders import Folder


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stable_id(*parts: object) -> int:
    """Hash `parts` to a non-negative 63-bit ID that is deterministic across processes."""
    return int.from_bytes(hashlib.sha256(repr(parts).encode()).digest()[:8]) >> 1


def fingerprint_files(location: Folder) -> int | None:
    """Hash file metadata to detect added, removed or rewritten files without reading them."""
    files_df = location.spark.read.format("binaryFile").load(
        location.path, recursiveFileLookup=True
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


@dataclass(frozen=True)
class TicketSource:
    """A ticket source backed by a Parquet table."""

    location: Folder
    spec: FeatureSpec

    @cached_property
    def rows(self) -> DataFrame:
        return self.spec.conform(self.location.read())

    def set_aside(self) -> dict[str, DataFrame]:
        """Return the rows excluded from training, keyed by output table name."""
        return {"unlabelled": self.rows.filter("fraud IS NULL OR fraud NOT IN (0, 1)")}

    def fingerprint(self) -> int:
        return stable_id(self.spec, fingerprint_files(self.location))


class CsvTicketSource(TicketSource):
    """A ticket source backed by a semicolon-separated file or folder of part files, parsed lazily.

    The header must list the columns of `spec`, in any order; `row_id` is optional.
    """

    # Rows with only an invalid label are still used to fit the encoders, like any unlabelled row.
    READABLE = "outcome IN ('accepted', 'bad_label')"

    @cached_property
    def rows(self) -> DataFrame:
        return self._parsed.filter(self.READABLE).select(*self.spec.columns)

    def set_aside(self) -> dict[str, DataFrame]:
        unreadable_df = self._parsed.filter(f"NOT {self.READABLE}")
        return super().set_aside() | {"rejected": exports.rejected_lines(unreadable_df)}

    @cached_property
    def _parsed(self) -> DataFrame:
        spark = self.location.spark
        path = self.location.path
        header = tuple(spark.read.csv(path, sep=";", header=True).columns)
        if {"row_id", *header} != set(self.spec.columns):
            raise ValueError(
                f"{path} has the columns {header}, not {self.spec.columns}"
            )
        # Parse the lines before numbering them so that they are materialised only once.
        lines_df = exports.scan_exports(self.location, spark.read, "*").withColumn(
            "line_no", F.lit(0)
        )
        parsed_df = exports.parse_lines(lines_df, self.spec, header).drop("line_no")
        pruned_df = parsed_df.withColumn(
            "line", F.expr(f"if({self.READABLE}, NULL, line)")
        )
        column_exprs = {
            "file_name": f"concat_ws('/', '{exports.EXPORT_FILE}', nullif(file_name, ''))",
            "outcome": "if(line_no = 1, 'skipped', outcome)",
            "row_id": (
                "row_id" if "row_id" in header else f"bigint({exports.LINE_ID_EXPR})"
            ),
        }
        return exports.with_line_numbers(pruned_df).withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        )


def read_tickets(
    spark: SparkSession, folder: str, spec: FeatureSpec = TICKET_SPEC
) -> TicketSource:
    """The tickets of an input folder: its `tickets.parquet`, or else its `data.csv`."""
    sources = (
        TicketSource(Folder(spark, table_path(folder, "tickets")), spec),
        CsvTicketSource(Folder(spark, folder) / exports.EXPORT_FILE, spec),
    )
    for source in sources:
        if source.location.exists():
            return source
    raise FileNotFoundError(
        f"{folder} holds neither tickets.parquet nor {exports.EXPORT_FILE}"
    )
