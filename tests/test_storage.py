"""Tests that table writes are atomic and idempotent across failures and reruns."""

import shutil
from itertools import permutations

import pandas as pd
import pyarrow.parquet as pq
import pytest

from faresift import runtime
from faresift.plans import bookkeeping, ingestion
from faresift.runtime import create_small_dataframe
from faresift.sources.exports import read_export_lines
from faresift.sources.folders import Folder
from faresift.sources.upserts import UpsertTable
from tests.compare import assert_same_rows
from tests.tables import make_export_line, read

ROW_SCHEMA = "k int, text string, v int"


def make_failing_df(spark):
    failing_expr = "if(id < 3, '', raise_error('stop')) AS text"
    return spark.range(4).selectExpr("int(id) AS k", failing_expr, "9 AS v")


@pytest.mark.parametrize("n_rows", [0, 1, 50])
def test_small_dataframe_preserves_rows_regardless_of_partitioning(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr(runtime, "TASK_PAYLOAD_BYTES", 200)
    rows = [(i, ["x"] * i if i % 3 else None) for i in range(n_rows)]
    assert (
        create_small_dataframe(spark, rows, "no int, texts array<string>").collect()
        == rows
    )


def test_directory_is_published_atomically_and_only_once(spark, tmp_path):
    table_dir = Folder(spark, tmp_path) / "table"
    with pytest.raises(Exception, match="stop"):
        table_dir.write(make_failing_df(spark))
    assert not table_dir.exists()
    assert table_dir.write(spark.range(2)) and not table_dir.write(spark.range(5))
    assert table_dir.read().count() == 2


def test_slower_concurrent_writer_leaves_no_files(spark, tmp_path):
    table_dir = Folder(spark, tmp_path) / "table"

    def write_with_conflict(staging_dir):
        staging_dir.fill({"slow": spark.range(1)})
        table_dir.publish(
            lambda other_staging_dir: other_staging_dir.fill({"fast": spark.range(1)})
        )

    assert not table_dir.publish(write_with_conflict)
    assert [path.name for path in tmp_path.glob("*/*")] == ["fast"]


def test_replace_adds_new_version_and_retains_old_versions(spark, tmp_path):
    root = Folder(spark, tmp_path)
    assert [root.replace({"t": spark.range(n)})["t"].count() for n in (1, 2)] == [1, 2]
    assert root.latest() == root / 2 and (root / 1 / "t").read().count() == 1
    assert (root.superseded(), root.superseded(kept=2)) == ([root / 1], [])


def test_upserts_are_order_independent_with_replays_and_compaction(spark, tmp_path):
    batches = [
        [(1, "old", 1), (2, "b", 1)],
        [(1, None, 3)] * 2,
        [(1, "mid", 2), (4, "d", 1)],
    ]
    expected = [(1, None, 3), (2, "b", 1), (3, "c", 0), (4, "d", 1)]
    for case_idx, order in enumerate(list(permutations(batches))[::2]):
        table = UpsertTable(Folder(spark, tmp_path) / case_idx, ROW_SCHEMA, ("k",), "v")
        table.seed(
            create_small_dataframe(spark, [(1, "seed", 0), (3, "c", 0)], ROW_SCHEMA)
        )
        for step, batch in enumerate([*order, order[0]]):
            table.upsert(create_small_dataframe(spark, batch, ROW_SCHEMA))
            if step == case_idx:
                table.compact()
        with pytest.raises(Exception, match="stop"):
            table.upsert(make_failing_df(spark))
        assert sorted(table.read().collect()) == expected
        superseded_dirs, active_files = table.superseded(), table.read().inputFiles()
        assert len(superseded_dirs) == case_idx + 2
        assert not any(
            f"{directory.path}/" in file
            for directory in superseded_dirs
            for file in active_files
        )


def test_reregistering_runs_preserves_version_numbers(spark, awkward, tmp_path):
    shutil.copy(awkward / "saved_models.parquet", tmp_path)
    runs = pq.read_table(awkward / "train_runs.parquet")
    pq.write_table(runs[:30], tmp_path / "train_runs.parquet")
    snapshots = [
        {
            row[:4]
            for row in bookkeeping.register_runs(spark, source, tmp_path).collect()
        }
        for source in (tmp_path, awkward, awkward)
    ]
    assert snapshots[0] < snapshots[1] == snapshots[2]
    versions, models = (
        {row[key] for row in snapshots[2]} for key in (slice(2), slice(2, 4))
    )
    assert len(versions) == len(models) == len(snapshots[2])


def test_merging_overlapping_metric_batches_matches_single_merge(
    spark, awkward, tmp_path
):
    metrics = pq.read_table(awkward / "run_metrics.parquet")
    for batch in (metrics[900:], metrics[:1000], metrics[500:1200]):
        pq.write_table(batch, tmp_path / "run_metrics.parquet")
        merged_df = bookkeeping.merge_metrics(spark, tmp_path, tmp_path / "parts")
    expected_df = bookkeeping.merge_metrics(spark, awkward, tmp_path / "whole")
    assert_same_rows(merged_df.collect(), expected_df.collect())


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configured):
    configured("spark.sql.files.maxPartitionBytes", "700")
    names = ["lot 1+é/data.csv", "deep/er/data.csv"]
    for name in names:
        (tmp_path / "a b" / name).parent.mkdir(parents=True)
        (tmp_path / "a b" / name).write_text("".join(f"{i}\n" for i in range(1, 1001)))
    lines = read_export_lines(Folder(spark, tmp_path / "a b")).collect()
    assert_same_rows(
        lines, [(name, i, str(i)) for name in names for i in range(1, 1001)]
    )


def test_export_directory_ingestion_matches_line_table_and_is_idempotent(
    spark, awkward, tmp_path
):
    def write_export(name, lines):
        (tmp_path / "in" / name).parent.mkdir(parents=True)
        (tmp_path / "in" / name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )

    for name, group in (
        read(awkward, "export_lines").sort_values("line_no").groupby("file_name")
    ):
        write_export(name, group.line)
    expected = ingestion.ingest_exports(spark, awkward, tmp_path / "table")
    for _ in range(2):
        store = ingestion.ingest_exports(spark, tmp_path / "in", tmp_path / "out")
        assert_same_rows(store.tickets().collect(), expected.tickets().collect())
        assert_same_rows(store.rejected().collect(), expected.rejected().collect())
    reasons = (
        pd.read_parquet(tmp_path / "out/exports/1/rejected")
        .reason.value_counts()
        .to_dict()
    )
    assert reasons == {"bad_number": 7, "bad_id": 6, "bad_label": 3, "bad_width": 2}
    write_export("c/data.csv", ["header", make_export_line()])
    store = ingestion.ingest_exports(spark, tmp_path / "in", tmp_path / "out")
    assert store.tickets().count() == expected.tickets().count() + 1


def test_same_named_exports_load_per_directory_and_modified_files_are_rejected(
    spark, tmp_path
):
    def write_export(name, n_lines):
        (tmp_path / name).mkdir(exist_ok=True)
        (tmp_path / name / "data.csv").write_text(
            "header\r\n" + f"{make_export_line()}\r\n" * n_lines
        )

    def ingest(name):
        return ingestion.ingest_exports(
            spark, f"{tmp_path}/{name}", tmp_path / "out"
        ).tickets()

    write_export("a", 2)
    write_export("b", 3)
    assert [ingest(name).count() for name in ("a", "b", "a/", "b")] == [2, 5, 5, 5]
    write_export("a", 4)
    with pytest.raises(ValueError, match="has changed"):
        ingest("a")
