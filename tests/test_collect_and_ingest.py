"""Integration tests for the collector and ingest jobs on real folders. All posts and malformed lines are synthetic."""

from __future__ import annotations

import logging
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from postharbor.operators.audit import audit_lines, trace_accounts
from postharbor.operators.counters import progress_report
from postharbor.sources.folders import Folder
from postharbor.sources.landing import LandingFolder, NumberedLanding
from postharbor.sources.tables import create_file_stream_reader
from postharbor.storage import table
from postharbor.storage.documents import DocumentStore
from postharbor.storage.ledger import Ledger
from postharbor.streaming.collector import FEED_SCHEMA, Collector, RollingCollector
from postharbor.streaming.health import HealthMonitor
from postharbor.streaming.ingest import CatchUpRunner, Ingest, JournaledIngestJob
from postharbor.streaming.job import AVAILABLE_NOW_TRIGGER, CrashSimulator
from postharbor.streaming.replay import LineReplay
from tests.support import land, post, collect_sorted_rows, get_stored_texts, create_df

NOON = datetime(2024, 3, 9, 12, tzinfo=UTC)
FILES = {
    "posts_2024-03-09-1200.log": [
        post(10, "first"),
        post(10, "second"),
        "",
        post(11, "clean"),
        '{"id":11,"text":"cu',
    ],
    "posts_2024-03-09-1201.log": [
        post(10, "third"),
        post(11, "now a song"),
        post(12, "on tour"),
    ],
    "posts_2024-03-09-1202.log": [post(12, "back home"), post(10, "third")],
}
EXPECTED_FINAL_TEXTS = {"10": "third", "11": "clean", "12": "back home"}


class FakeFeed:
    """Parquet-backed feed source that tests can append messages to."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self._spark = spark
        self._path = str(folder)
        self._seq = 0
        self.stream = (
            create_file_stream_reader(spark).schema(FEED_SCHEMA).parquet(self._path)
        )

    def send(self, payloads, session=1, minute=0):
        rows = [
            (self._seq + i, session, NOON + timedelta(minutes=minute), payload)
            for i, payload in enumerate(payloads)
        ]
        self._seq += len(rows)
        create_df(self._spark, FEED_SCHEMA, rows).coalesce(1).write.mode(
            "append"
        ).parquet(self._path)

    def read(self):
        return self._spark.read.parquet(self._path)


@pytest.fixture
def feed(spark, tmp_path):
    return FakeFeed(spark, tmp_path / "feed")


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def ingest(spark, tmp_path):
    return Ingest(
        DocumentStore(spark, str(tmp_path / "store")), str(tmp_path / "ingest")
    )


def test_pipeline_lands_on_topic_posts_and_excludes_keyword_matches(
    spark, tmp_path, feed, landing, ingest
):
    texts = [
        "tavrin quolby has a new song",
        "Tavrin Quolby on the RADIO",
        "tavrin quolby is in town",
        "saw #TavrinQuolby today",
        "nice weather",
        "I like this song",
    ]
    lines = [
        post(post_id, text, user={"screen_name": "ann"})
        for post_id, text in enumerate(texts, start=1)
    ]
    feed.send(
        [f"\t{line}\r\n" for line in lines]
        + [None, "\r\n", '{"limit":{"track":7}}', lines[2][:-3]]
    )
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    Collector(landing, str(tmp_path / "collector"), ledger=ledger).run_once(feed.stream)
    ingest.run_once(landing.stream())

    assert collect_sorted_rows(landing.read(), "file_name", "line") == [
        ("posts_2024-03-09-1200.log", line) for line in lines[:4]
    ]
    assert collect_sorted_rows(ingest.store.read(), "doc_id", "doc") == [
        ("3", lines[2]),
        ("4", lines[3]),
    ]
    assert collect_sorted_rows(
        progress_report(ledger.read(), ingest.store.read(), ledger.latest_session())
    ) == [(4, 2, 4)]

    feed.send([post(7, "tavrinquolby, not collected yet", user={"screen_name": "ann"})])
    traced_df = trace_accounts(
        feed.read(),
        create_df(spark, "screen_name string", [("ann",)]),
        landing.read(),
        ingest.store.read(),
    )
    assert [
        verdict for _, verdict in collect_sorted_rows(traced_df, "post_id", "verdict")
    ] == [
        *["excluded"] * 2,
        *["passed"] * 2,
        *["off_topic"] * 2,
        "lost",
    ]


def test_collector_restart_writes_no_duplicates_and_preserves_total(
    spark, tmp_path, feed, landing, ingest
):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    for session, texts in [
        (9, ["cats, first", "dogs"]),
        (10, ["CATS, edited"]),
        (11, []),
    ]:
        feed.send([post(1, text) for text in texts], session)
        Collector(landing, str(tmp_path / "collector"), ["Cats"], ledger).run_once(
            feed.stream
        )
    assert landing.read().count() == 2
    assert sorted(collect_sorted_rows(ledger.by_session())) == [(9, 1, 1), (10, 1, 2)]
    assert get_stored_texts(ingest.run_once(landing.stream()).store) == {
        "1": "CATS, edited"
    }


def test_collector_raises_on_checkpoint_mismatch(tmp_path, feed, landing):
    feed.send([post(1, "tavrinquolby")])
    Collector(landing, str(tmp_path / "collector")).run_once(feed.stream)
    with pytest.raises(ValueError, match="another checkpoint"):
        Collector(landing, str(tmp_path / "new")).run_once(feed.stream)


def crash_at_rename(monkeypatch, prefix):
    """Fail the next rename whose target starts with ``prefix``, simulating a crash just before the rename."""
    original_rename = Folder.rename
    failed_targets = []

    def failing_rename(folder, old_name, new_name):
        if new_name.startswith(prefix) and not failed_targets:
            failed_targets.append(new_name)
            raise RuntimeError("died on purpose")
        original_rename(folder, old_name, new_name)

    monkeypatch.setattr(Folder, "rename", failing_rename)


def test_readers_ignore_uncommitted_collector_files(
    tmp_path, feed, landing, ingest, monkeypatch
):
    collector = Collector(landing, str(tmp_path / "collector"))
    feed.send([post(1, "tavrinquolby")])
    collector.run_once(feed.stream)
    feed.send([post(2, "tavrinquolby")])
    crash_at_rename(monkeypatch, "batch=")
    with pytest.raises(StreamingQueryException, match="died on purpose"):
        collector.run_once(feed.stream)
    assert len(list(tmp_path.glob("landing/**/part-*"))) == 2
    assert landing.read().count() == landing.files().count() == 1
    assert get_stored_texts(ingest.run_once(landing.stream()).store) == {
        "1": "tavrinquolby"
    }
    assert collector.run_once(feed.stream).landing.read().count() == 2


def test_latest_edit_is_stored_across_part_files_and_crashes(
    spark, tmp_path, feed, landing, ingest
):
    ledger, sent_lines = Ledger(spark, str(tmp_path / "ledger")), []
    collector = Collector(landing, str(tmp_path / "collector"), ledger=ledger)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            for session, size in [(2, 5), (1, 40), (3, 20)]:
                sent_lines += [
                    post(i % 4, f"tavrinquolby {i}")
                    for i in range(len(sent_lines), len(sent_lines) + size)
                ]
                feed.send(sent_lines[-size:], session)
            CrashSimulator(collector).run_once(feed.stream)
            collector.run_once(feed.stream)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert landing.files().count() == 6
    assert sorted(
        collect_sorted_rows(landing.numbered_lines(), "line_no", "line")
    ) == list(enumerate(sent_lines, start=1))
    ingest.run_once(landing.stream())
    assert get_stored_texts(ingest.store) == {
        str(i % 4): f"tavrinquolby {i}" for i in range(126, 130)
    }
    assert collect_sorted_rows(ledger.progress(ingest.store.unique_count())) == [
        (130, 4, 40)
    ]


def test_minute_files_close_once_and_in_order_across_crashes(
    tmp_path, feed, landing, monkeypatch
):
    def read_closed_files():
        return {
            path.name[-8:-4]: path.read_text().splitlines()
            for path in (tmp_path / "landing").glob("*.log")
        }

    collector = RollingCollector(landing, str(tmp_path / "collector"))
    lines = [post(1, f"tavrinquolby {i}") for i in range(7)]
    for line in lines[:2]:
        feed.send([line], minute=0)
        CrashSimulator(collector).run_once(feed.stream)
        collector.run_once(feed.stream)
    assert read_closed_files() == {}

    for line, minute in zip(lines[2:6], (0, 2, 1, 3)):
        feed.send([line], minute=minute)
    crash_at_rename(monkeypatch, "posts_2024-03-09-1202")
    with pytest.raises(StreamingQueryException, match="died on purpose"):
        collector.run_once(feed.stream)
    assert read_closed_files() == {"1200": lines[:3]}
    collector.run_once(feed.stream).close()
    feed.send([lines[6]], minute=3)
    collector.run_once(feed.stream).close()
    assert read_closed_files() == {
        "1200": lines[:3],
        "1202": lines[3:5],
        "1203": [lines[5]],
        "1204": [lines[6]],
    }


def test_collector_and_ingest_process_month_old_files(tmp_path, feed, landing, ingest):
    collector = Collector(landing, str(tmp_path / "collector"))
    old_file_times = (time.time() - 31 * 86_400,) * 2
    feed.send([post(1, "tavrinquolby")])
    collector.run_once(feed.stream)
    ingest.run_once(landing.stream())

    processed_files = set(tmp_path.glob("feed/part-*"))
    feed.send([post(2, "tavrinquolby")])
    land(tmp_path / "landing", "copied.log", [post(3, "copied late")])
    for path in {
        *tmp_path.glob("feed/part-*"),
        tmp_path / "landing/copied.log",
    } - processed_files:
        os.utime(path, old_file_times)
    collector.run_once(feed.stream)
    assert set(get_stored_texts(ingest.run_once(landing.stream()).store)) == {
        "1",
        "2",
        "3",
    }


def test_default_trigger_interval_is_two_seconds(tmp_path, landing, ingest):
    query = ingest.start(landing.stream())
    try:
        for name, lines in FILES.items():
            land(tmp_path / "elsewhere", name, lines)
            (tmp_path / "elsewhere" / name).rename(tmp_path / "landing" / name)
            query.processAllAvailable()
        interval_ms = query._jsq.streamingQuery().trigger().intervalMs()
    finally:
        query.stop()
    assert (interval_ms, get_stored_texts(ingest.store)) == (2000, EXPECTED_FINAL_TEXTS)


def test_run_report_counts_distinct_ids_across_batches_and_shows_reprocessing(
    tmp_path, landing, ingest
):
    def run_journaled(job, run_number):
        return JournaledIngestJob(job, str(tmp_path / "journal"), run_number).run_once(
            landing.stream(max_files=1)
        )

    for name in list(FILES)[:2]:
        land(tmp_path / "landing", name, FILES[name])
    run_journaled(ingest, 1)
    land(tmp_path / "landing", list(FILES)[2], FILES[list(FILES)[2]])
    assert collect_sorted_rows(run_journaled(ingest, 2).written_in_run(), "doc_id") == [
        ("10",),
        ("12",),
    ]
    reprocessing_job = run_journaled(
        Ingest(ingest.store, str(tmp_path / "another checkpoint")), 3
    )
    assert collect_sorted_rows(reprocessing_job.written_in_run(), "doc_id") == [
        ("10",),
        ("11",),
        ("12",),
    ]
    assert collect_sorted_rows(
        reprocessing_job.run_report(), "run", "lines_read", "ids_written"
    ) == [(1, 8, 2), (2, 2, 2), (3, 10, 3)]


def test_sequenced_landing_preserves_feed_order_with_out_of_order_timestamps(
    spark, tmp_path, feed, ingest
):
    landing = NumberedLanding(spark, str(tmp_path / "landing"))
    feed.send([post(1, "tavrinquolby, first")], minute=5)
    feed.send([post(1, "tavrinquolby, edited")], minute=4)
    Collector(landing, str(tmp_path / "collector")).run_once(feed.stream)
    CatchUpRunner(ingest, landing, files_per_batch=1).run()
    assert get_stored_texts(ingest.store) == {"1": "tavrinquolby, edited"}


def test_reading_sequenced_landing_as_text_raises(
    spark, tmp_path, feed, landing, ingest
):
    sequenced_landing = NumberedLanding(spark, landing.folder.path)
    feed.send([post(1, "tavrinquolby")])
    Collector(sequenced_landing, str(tmp_path / "collector")).run_once(feed.stream)
    with pytest.raises(StreamingQueryException, match="numbered landing folder"):
        ingest.run_once(landing.stream())
    assert get_stored_texts(ingest.run_once(sequenced_landing.stream()).store) == {
        "1": "tavrinquolby"
    }


def test_reading_missing_landing_folder_raises(landing):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        landing.read()


def test_interrupted_catch_up_resumes_from_failed_batch(tmp_path, landing, ingest):
    for name, lines in FILES.items():
        land(tmp_path / "landing", name, lines)
    job = JournaledIngestJob(ingest, str(tmp_path / "journal"))
    with pytest.raises(StreamingQueryException, match="crash drill"):
        CatchUpRunner(CrashSimulator(job), landing, files_per_batch=1).run()
    assert get_stored_texts(ingest.store) == {"10": "second", "11": "clean"}
    CatchUpRunner(job, landing, files_per_batch=1).run()
    assert collect_sorted_rows(
        job.batch_report(), "batch", "lines_read", "store_size"
    ) == [(0, 5, 2), (1, 3, 2), (2, 2, 3)]


def test_collector_and_ingest_run_concurrently_until_stopped(
    spark, tmp_path, feed, landing, ingest
):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    queries = [
        Collector(landing, str(tmp_path / "collector"), ledger=ledger).start(
            feed.stream
        )
    ]
    queries.append(ingest.start(landing.stream()))
    try:
        feed.send([post(1, "tavrinquolby"), post(2, "tavrinquolby song")])
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(
        progress_report(ledger.read(), ingest.store.read(), F.lit(1))
    ) == [(2, 1, 2)]


@pytest.mark.parametrize("order", [1, -1])
def test_latest_non_excluded_version_is_stored_regardless_of_file_arrival_order(
    tmp_path, landing, ingest, order
):
    for name in list(FILES)[::order]:
        land(tmp_path / "landing", name, FILES[name])
        CrashSimulator(ingest).run_once(landing.stream())
        ingest.run_once(landing.stream())
    assert get_stored_texts(ingest.store) == EXPECTED_FINAL_TEXTS


def test_last_line_per_id_is_stored_when_file_spans_multiple_partitions(
    spark, tmp_path, landing, ingest
):
    lines = [post(i % 3, f"edit {i}") for i in range(300)]
    land(tmp_path / "landing", "big.log", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        ingest.run_once(landing.stream())
        numbered_lines = sorted(
            collect_sorted_rows(landing.numbered_lines(), "line_no", "line")
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert get_stored_texts(ingest.store) == {
        "0": "edit 297",
        "1": "edit 298",
        "2": "edit 299",
    }
    assert numbered_lines == list(enumerate(lines, start=1))


def test_task_retries_do_not_change_results(tmp_path, landing, ingest):
    failure_marker = tmp_path / "a task died"

    @F.udf("boolean")
    def fail_on_first_attempt(text):
        if text == "third" and TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("lost on purpose")
        return True

    for name, lines in FILES.items():
        land(tmp_path / "landing", name, lines)
    flaky_job = Ingest(
        ingest.store,
        ingest.checkpoint,
        extra_filter=lambda df: df.filter(fail_on_first_attempt("text")),
    )
    assert (
        get_stored_texts(flaky_job.run_once(landing.stream()).store)
        == EXPECTED_FINAL_TEXTS
    )
    assert failure_marker.exists()


def test_new_checkpoint_with_different_keywords_upserts_into_store(
    tmp_path, landing, ingest
):
    for name, lines in FILES.items():
        land(tmp_path / "landing", name, lines)
    ingest.run_once(landing.stream())
    Ingest(ingest.store, str(tmp_path / "again"), keywords=["third"]).run_once(
        landing.stream()
    )
    assert get_stored_texts(ingest.store) == EXPECTED_FINAL_TEXTS | {"11": "now a song"}


def test_audit_reports_missing_and_stale_documents(spark, tmp_path, landing, ingest):
    ingested_file = list(FILES)[0]
    pending_file = list(FILES)[2]
    land(tmp_path / "landing", ingested_file, FILES[ingested_file])
    ingest.run_once(landing.stream())
    lines = [
        (name, line_no, line)
        for name in (ingested_file, pending_file)
        for line_no, line in enumerate(FILES[name])
    ]
    audit_df = audit_lines(
        create_df(spark, "file_name string, line_no bigint, line string", lines),
        ingest.store.read(),
    )
    outcomes = [
        outcome
        for _, _, outcome in collect_sorted_rows(
            audit_df, "file_name", "line_no", "outcome"
        )
    ]
    assert outcomes == [
        "superseded",
        "superseded",
        "invalid",
        "stored",
        "invalid",
        "missing",
        "stale",
    ]


def test_catch_up_processes_files_incrementally_in_name_order(
    tmp_path, landing, ingest
):
    for age, (name, lines) in enumerate(FILES.items()):
        land(tmp_path / "landing", name, lines)
        os.utime(tmp_path / "landing" / name, (1e9 - age, 1e9 - age))
    job = JournaledIngestJob(ingest, str(tmp_path / "journal"))
    CatchUpRunner(job, landing, files_per_batch=2).run()
    land(tmp_path / "landing", "late [1].log", [post(13, "late")])
    for _ in range(2):
        CatchUpRunner(job, landing, files_per_batch=2).run()
    assert collect_sorted_rows(
        job.journal.read(), "batch", "last_file", "lines_read", "inserted", "replaced"
    ) == [
        (0, "posts_2024-03-09-1201.log", 8, 2, 0),
        (1, "posts_2024-03-09-1202.log", 2, 1, 1),
        (2, "late [1].log", 1, 1, 0),
    ]
    assert get_stored_texts(ingest.store) == EXPECTED_FINAL_TEXTS | {"13": "late"}


@pytest.mark.parametrize(("budget_ms", "overran"), [(0, True), (10**9, False)])
def test_health_monitor_records_batches_and_warns_on_overrun(
    spark, tmp_path, landing, ingest, caplog, budget_ms, overran
):
    one_hour_ago = datetime.now().timestamp() - 3600
    for i, (name, lines) in enumerate(FILES.items()):
        land(tmp_path / "landing", name, lines)
        os.utime(tmp_path / "landing" / name, (one_hour_ago, one_hour_ago + i))
    monitor = HealthMonitor(spark, str(tmp_path / "health"), budget_ms)
    with caplog.at_level(logging.WARNING):
        monitor.watch(
            ingest.start(
                monitor.observe(landing.stream(max_files=1)), AVAILABLE_NOW_TRIGGER
            )
        )
    batches_df = monitor.batches.read()
    assert collect_sorted_rows(batches_df, "batch", "lines", "overran") == [
        (0, 5, overran),
        (1, 3, overran),
        (2, 2, overran),
    ]
    assert all(
        3_500_000 < latency_ms < 3_900_000 and throughput > 0
        for latency_ms, throughput in collect_sorted_rows(
            batches_df, "file_to_store_ms", "lines_per_second"
        )
    )
    assert ("batch 2 took" in caplog.text) == overran


def test_hourly_replay_yields_one_batch_per_hour_beyond_1000_hours(spark):
    file_names = [
        f"posts_{NOON + timedelta(hours=hour):%Y-%m-%d-%H%M}.log"
        for hour in range(1001)
    ]
    lines_df = create_df(
        spark,
        "file_name string, line_no bigint, line string",
        [(name, 1, name) for name in file_names],
    )
    replay = LineReplay.by_hour(lines_df)
    assert len(list(replay)) == len(replay.landing().folder.names()) == 1001


def test_store_is_compacted_while_ingest_is_running(
    tmp_path, landing, ingest, monkeypatch
):
    monkeypatch.setattr(table, "BATCHES_PER_GROUP", 2)
    for name, lines in FILES.items():
        land(tmp_path / "landing", name, lines)
    query = ingest.start(landing.stream(max_files=1))
    with ThreadPoolExecutor(max_workers=1) as executor:
        compaction_future = executor.submit(ingest.attend, query, every_seconds=1)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        compaction_future.result()
    assert any("/_snapshots/" in file for file in ingest.store.read().inputFiles())
    assert (get_stored_texts(ingest.store), ingest.store.unique_count()) == (
        EXPECTED_FINAL_TEXTS,
        3,
    )
