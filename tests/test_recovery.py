"""Tests that job results are independent of micro-batch boundaries, even if every batch crashes before commit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postharbor.plans.catalog import get_expected_sql
from postharbor.sources.tables import read_table
from postharbor.storage import table
from postharbor.streaming import upserts, windows
from postharbor.streaming.job import CrashSimulator
from postharbor.streaming.replay import ParquetReplay
from tests.support import collect_sorted_rows, create_df


def create_job(job_type, spark, job_dir, df, data_dir):
    if job_type is upserts.TopicRouter:
        return job_type(job_dir, read_table(spark, data_dir, "filter_rules"))
    return (
        job_type(spark, job_dir, df.schema)
        if issubclass(job_type, upserts.PostUpsertJob)
        else job_type(spark, job_dir)
    )


def test_crash_simulator_leaves_batch_written_but_uncommitted(
    spark, odd_capture, tmp_path
):
    posts_df = read_table(spark, odd_capture, "posts")
    job = upserts.PostUpsertJob(spark, str(tmp_path), posts_df.schema)
    ParquetReplay.in_order(posts_df, at_least=1).through(CrashSimulator(job))
    assert job.store.read().count() > 0
    assert (tmp_path / "checkpoint/offsets/0").exists()
    assert not (tmp_path / "checkpoint/commits/0").exists()


def test_window_counts_include_late_rows_without_streaming_state(spark, tmp_path):
    events = [
        (day, day * 86_400 + second) for day in range(4) for second in (0, 29, 30)
    ] + [(4, 1)]
    events_df = create_df(spark, "seq int, second int", events).withColumns(
        {
            "id": F.lit(1),
            "text": F.lit(""),
            "received_at": F.timestamp_seconds("second"),
        }
    )
    job = windows.IntervalCountJob(spark, str(tmp_path))
    replay = ParquetReplay(events_df, F.col("seq"), deliveries=5)
    query = job.start(replay.stream(), {"processingTime": "0 seconds"})
    replay.feed(query)
    assert [
        state for progress in query.recentProgress for state in progress.stateOperators
    ] == []
    assert [
        job.counts.written_by(table.BatchId(str(query.id), day)).count()
        for day in range(5)
    ] == [2, 2, 2, 2, 1]
    counts = dict(
        job.counts.read().select(F.unix_seconds("window_start"), "received").collect()
    )
    assert counts == {
        day * 86_400 + start: n for day in range(4) for start, n in [(0, 2), (30, 1)]
    } | {0: 3}


def test_topic_is_read_from_its_own_partitions(spark, odd_capture, tmp_path):
    router = upserts.TopicRouter(
        str(tmp_path), read_table(spark, odd_capture, "filter_rules")
    )
    ParquetReplay.in_order(read_table(spark, odd_capture, "posts")).through(router)
    all_rows = collect_sorted_rows(router.posts())
    for topic in ("Marks/2", ""):
        assert (
            collect_sorted_rows(router.posts(topic))
            == [row for row in all_rows if row[0] == topic]
            != []
        )
    assert list(tmp_path.glob("store/**/topic=marks"))
