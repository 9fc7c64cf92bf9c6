"""Boundary-value tests for the reports, with hand-computed expected results. All posts are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest

from postharbor.operators import counters
from postharbor.plans.catalog import get_named_queries
from postharbor.workspace import stage
from tests.captures import write_capture
from tests.support import get_capture_dir, get_physical_plan, post, collect_sorted_rows

NOON = datetime(2024, 3, 9, 12, tzinfo=UTC)
ONE_MICROSECOND = 0.000001


def at(seconds):
    return None if seconds is None else NOON + timedelta(seconds=seconds)


def posts(*specs):
    """Build post rows. Each spec is an arrival time in seconds after noon, or a ``(seconds, overrides)`` tuple."""
    specs = [spec if isinstance(spec, tuple) else (spec, {}) for spec in specs]
    return [
        {
            "seq": seq,
            "session_id": 1,
            "received_at": at(seconds),
            "id": seq,
            "text": "hi",
            "user_id": 1,
        }
        | overrides
        for seq, (seconds, overrides) in enumerate(specs)
    ]


def session(session_id, start_seconds, stop_seconds=None):
    return {
        "session_id": session_id,
        "started_at": at(start_seconds),
        "stopped_at": at(stop_seconds),
    }


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: get_named_queries()[name](
        spark, write_capture(tmp_path, **tables)
    )


def test_gaps_must_exceed_30_seconds_and_ties_are_ordered_by_seq(run):
    gaps_df = run(
        "arrival_gaps",
        posts=posts(
            0,
            30,
            30,
            60 + ONE_MICROSECOND,
            60 + ONE_MICROSECOND,
            (100, {"session_id": 2}),
        ),
    )
    expected = [(2, 3, 30_000, "stall"), (4, 5, 39_999, "restart")]
    assert (
        collect_sorted_rows(gaps_df, "last_seq", "next_seq", "gap_ms", "cause")
        == expected
    )


@pytest.mark.parametrize(
    ("last", "alerts"), [(9, []), (10, [(10, 45, "spike")]), (1, [])]
)
def test_no_alert_at_exactly_three_times_or_one_third_of_mean(run, last, alerts):
    arrivals = [60 * minute for minute in range(15)] * 3 + [900] * last
    assert (
        collect_sorted_rows(
            run("volume_alerts", posts=posts(*arrivals)),
            "received",
            "previous_15",
            "alert",
        )
        == alerts
    )


def test_alerts_on_silent_minute_and_volume_drop(run):
    arrivals = [60 * minute for minute in range(15)] * 4 + [960]
    alerts_df = run("volume_alerts", posts=posts(*arrivals))
    assert collect_sorted_rows(alerts_df, "received", "previous_15", "alert") == [
        (0, 60, "silent"),
        (1, 56, "drop"),
    ]


def test_exact_five_minute_gap_extends_burst_and_late_row_merges_bursts(run):
    second_user = {"user_id": 2}
    bursts_df = run(
        "stream_author_bursts",
        posts=posts(
            0,
            300,
            300,
            600 + ONE_MICROSECOND,
            (0, second_user),
            (600, second_user),
            (300, second_user),
        ),
    )
    assert collect_sorted_rows(bursts_df, "user_id", "deliveries") == [
        (1, 1),
        (1, 3),
        (2, 3),
    ]


def test_backlog_excludes_file_committed_exactly_at_rollover(run):
    file_times = {
        "a": (0, 60),
        "b": (60, 60 + ONE_MICROSECOND),
        "c": (60, None),
        "d": (120, 120),
    }
    files = [
        {"file_name": name, "closed_at": at(closed), "committed_at": at(committed)}
        for name, (closed, committed) in file_times.items()
    ]
    lines = [
        {"file_name": name, "line_no": line_no, "line": ""}
        for name, line_no in zip("abbbcx", (1, 1, 2, 2, 1, 1))
    ]
    assert collect_sorted_rows(
        run("ingest_backlog", landing_files=files, landed_lines=lines)
    ) == [
        ("a", 1, 60_000, 1, 1),
        ("b", 2, 0, 2, 3),
        ("c", 1, None, 2, 3),
        ("d", 0, 0, 1, 1),
    ]


def test_summary_handles_overlapping_and_killed_sessions(run):
    sessions = [session(1, 0, 10), session(2, 10 - ONE_MICROSECOND), session(3, 20)]
    deliveries = posts(
        (0, {"id": 7}),
        (1, {"id": 7}),
        (11, {"id": 7, "session_id": 2}),
        (12, {"session_id": 2}),
    )
    summary_df = run(
        "session_summary", posts=deliveries, collector_sessions=sessions
    ).drop("exit_reason")
    assert collect_sorted_rows(summary_df) == [
        (1, None, 2, 1, 1, 0),
        (2, -1, 2, 2, 1, 1),
        (3, None, 0, 0, 0, 0),
    ]


def test_post_on_tick_boundary_counts_in_next_tick_and_session_ticks_interleave(run):
    second_session = {"session_id": 2}
    deliveries = posts(
        5,
        (12 - ONE_MICROSECOND, {"id": 0}),
        (12, second_session),
        (35, {"text": "song"}),
        (36, {"session_id": 9}),
    )
    ticks_df = run(
        "progress_monitor",
        posts=deliveries,
        collector_sessions=[session(1, 5), session(2, 12)],
    )
    assert [(row[0], *row[2:]) for row in ticks_df.orderBy("tick_at").collect()] == [
        (1, 0, 0, 0),
        (2, 2, 1, 0),
        (1, 3, 2, 2),
        (2, 5, 3, 1),
        (1, 5, 3, 3),
    ]


def test_progress_monitor_scans_posts_twice(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        counters,
        "stage",
        lambda df, purpose: plans.append(get_physical_plan(df)) or stage(df, purpose),
    )
    plans.append(
        get_physical_plan(
            get_named_queries()["progress_monitor"](spark, get_capture_dir("sf0.001"))
        )
    )
    assert "".join(plans).count("posts.parquet") == 2


def test_keyword_hits_in_substrings_and_superseded_versions(run):
    texts = ["HUSBAND", "band band-aid", "band on tour", "radio"]
    edits = [(1, {"id": 3, "text": "quiet"}), (2, {"id": 0, "text": None})]
    deliveries = posts(*((0, {"text": text}) for text in texts), *edits)
    assert collect_sorted_rows(
        run("keyword_hit_report", posts=deliveries).filter("hits > 0")
    ) == [
        ("band", 3, 2, 2, 1),
        ("tour", 1, 0, 1, 1),
    ]


def test_funnel_counts_id_as_new_in_minute_of_first_accepted_delivery(run):
    payloads = [
        post(1, "tavrinquolby song"),
        None,
        post(2, "weather"),
        *[post(1, "tavrinquolby")] * 2,
    ]
    messages = [
        {"seq": seq, "session_id": 1, "received_at": at(seconds), "payload": payload}
        for seq, (seconds, payload) in enumerate(
            zip((0, 1, 60 - ONE_MICROSECOND, 60, 120), payloads)
        )
    ]
    funnel_df = (
        run("stage_funnel", feed_messages=messages).orderBy("minute").drop("minute")
    )
    assert list(map(tuple, funnel_df.collect())) == [
        (3, 2, 1, 0, 0),
        (1, 1, 1, 1, 1),
        (1, 1, 1, 1, 0),
    ]


def test_ingest_health_is_reported_per_batch_as_files_arrive(run):
    file_names = [
        "posts_2024-03-09-1159.log",
        "posts_2024-03-09-1200.log",
        "posts_2024-03-09-1259.log",
    ]
    lines = [
        {"file_name": name, "line_no": 1, "line": post(post_id, "hi")}
        for post_id, name in enumerate(file_names)
    ]
    first_batch, second_batch = (
        run("live_ingest_health", landed_lines=lines).orderBy("batch").collect()
    )
    assert (first_batch.lines, second_batch.lines) == (1, 2)
    assert 0 <= second_batch.file_to_store_ms - second_batch.duration_ms < 4000
    assert second_batch.overran == (second_batch.duration_ms > 2000)
