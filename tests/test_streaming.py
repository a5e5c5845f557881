"""Streaming results match batch results across micro-batches, restarts, replays and late files."""

import os
import shutil
import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from faresift.learners.boosting import NewtonBoosting
from faresift.plans.training import train
from faresift.queries import streams
from faresift.schema import TICKET_SPEC
from faresift.sources import upserts
from faresift.sources.tables import read_table
from faresift.streaming import monitors, tickets
from faresift.streaming.core import Pace
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import make_export_line, read

FILE_ACCOUNTS = f"SELECT * EXCLUDE (n_rejected) FROM ({streams.FILE_COUNTS_SQL})"

JOBS = {
    tickets.ingest_exports: ("export_lines", FILE_ACCOUNTS),
    tickets.score_tickets: ("ticket_feed", streams.REVISION_SCORES_SQL),
    tickets.upsert_tickets: ("ticket_feed", streams.CURRENT_TICKETS_SQL),
    monitors.scaler_statistics: ("ticket_feed", streams.DAILY_STATISTICS_SQL),
    monitors.unseen_categories: ("ticket_feed", streams.UNSEEN_CATEGORIES_SQL),
    monitors.daily_confusion: ("score_log", streams.DAILY_CONFUSION_SQL),
    monitors.sweep_leaders: ("run_metrics", streams.SWEEP_LEADERS_SQL),
}


def delete_checkpoint_commit(output_dir, batch_id):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits = list(output_dir.glob(f"*/checkpoint/commits/*{batch_id}*"))
    assert commits
    for commit in commits:
        commit.unlink()


def run_with_restart(
    spark, job, tables_dir, table_name, output_dir, after_stop=lambda: None
):
    """Stream a table as three files, restarting before the last, which is backdated a month."""
    ignore = shutil.ignore_patterns(f"{table_name}.*")
    landing_dir = (
        shutil.copytree(tables_dir, output_dir.parent / "in", ignore=ignore)
        / f"{table_name}.parquet"
    )
    landing_dir.mkdir()
    table = pq.read_table(tables_dir / landing_dir.name)
    for file_index, row_indices in enumerate(np.array_split(np.arange(len(table)), 3)):
        pq.write_table(table.take(row_indices), landing_dir / f"{file_index}.parquet")
        if file_index == 1:
            job(spark, landing_dir.parent, output_dir, Pace(files_per_batch=1)).finish()
            delete_checkpoint_commit(output_dir, 1)
            after_stop()
    os.utime(landing_dir / "2.parquet", (time.time() - 30 * 86_400,) * 2)
    return job(spark, landing_dir.parent, output_dir).finish()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_processes_records_exactly_once(spark, awkward, tmp_path, monkeypatch, job):
    monkeypatch.setattr(upserts, "COMPACT_EVERY", 2)
    table_name, sql = JOBS[job]
    result_df = run_with_restart(spark, job, awkward, table_name, tmp_path / "out")
    if job is tickets.ingest_exports:
        result_df = result_df.select(
            "file_name", "n_accepted", "n_fraud", "n_unlabelled"
        )
    assert_matches_sql(result_df, sql, tmp_path / "in")


def test_registered_model_streaming_scores_match_batch_scores(spark, awkward, tmp_path):
    output_dir = tmp_path / "out"
    run = train(spark, awkward, output_dir, NewtonBoosting())

    def register_new_version() -> None:
        train(spark, awkward, output_dir, NewtonBoosting(n_estimators=1))

    job = tickets.score_with_registered
    scores_df = run_with_restart(
        spark, job, awkward, "ticket_feed", output_dir, register_new_version
    )
    feed_df = read_table(spark, awkward, "ticket_feed").distinct()
    batch_df = run.score(feed_df, ("row_id", "revision", "fraud"))
    assert_same_rows(scores_df[batch_df.columns].collect(), batch_df.collect())
    assert scores_df["model_name", "version_no"].distinct().collect() == [
        ("newton_boosting", 1)
    ]
    joined = scores_df.toPandas().merge(feed_df.toPandas(), on=["row_id", "revision"])
    known_categories = {
        name: [*read(awkward)[name], None] for name in TICKET_SPEC.categorical
    }
    assert (
        joined.n_unseen
        == (~joined[list(known_categories)].isin(known_categories)).sum(axis=1)
    ).all()
    assert joined.n_unseen.any() and joined.score.nunique() > 10
    query_df = streams.stream_score_with_trained_model(spark, awkward)
    assert_same_rows(query_df.collect(), scores_df[query_df.columns].collect())


def test_export_files_are_ingested_on_arrival(spark, tmp_path):
    source_dir = tmp_path / "in"
    source_dir.mkdir()
    stream = tickets.ingest_exports(
        spark, source_dir, tmp_path / "out", Pace(interval="1 second")
    )
    try:
        for name in ("first", "second"):
            (tmp_path / name).mkdir()
            # The line "broken" is deliberately corrupt.
            (tmp_path / name / "data.csv").write_text(
                f"header\n{make_export_line()}\nbroken\n"
            )
            (tmp_path / name).rename(source_dir / name)
            stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    file_counts_df = stream.read().select(
        "file_name", "n_skipped", "n_accepted", "n_bad_width"
    )
    assert sorted(file_counts_df.collect()) == [
        ("first/data.csv", 1, 1, 1),
        ("second/data.csv", 1, 1, 1),
    ]
