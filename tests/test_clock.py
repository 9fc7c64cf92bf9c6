"""Tests that the time functions use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from postharbor.functions import clock
from tests.support import collect_sorted_rows, create_df


def test_time_labels_use_utc_during_session_dst_gap(spark):
    times_df = create_df(
        spark, "at timestamp", [(datetime(2024, 3, 10, 2, 5, 59, 999_999, UTC),)]
    )
    labels_df = times_df.select(
        clock.format_minute("at").alias("minute"),
        clock.utc_day("at").alias("day"),
        clock.utc_hour("at").alias("hour"),
    )
    assert collect_sorted_rows(labels_df) == [("2024-03-10-0205", date(2024, 3, 10), 2)]


def test_pre_epoch_timestamps_are_rounded_down(spark):
    times_df = create_df(
        spark, "at timestamp", [(datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),)]
    )
    millis_since_epoch = clock.millis_between(F.timestamp_seconds(F.lit(0)), "at")
    assert collect_sorted_rows(
        times_df.select(
            clock.format_minute("at").alias("minute"), millis_since_epoch.alias("ms")
        )
    ) == [("1969-12-31-2359", -1)]


def test_parse_file_minute_returns_null_for_malformed_names(spark):
    file_names = [
        "posts_2024-03-10-0230.log",
        "posts_2024-02-30-0000.log",
        "posts_2024-03-10-2400.log",
        "posts_2024-03-10-0230.log\n",
        "x",
    ]
    parsed_df = create_df(
        spark, "name string", [(name,) for name in file_names]
    ).withColumn("at", F.unix_seconds(clock.parse_file_minute("name")))
    assert dict(collect_sorted_rows(parsed_df)) == dict.fromkeys(file_names) | {
        file_names[0]: datetime(2024, 3, 10, 2, 30, tzinfo=UTC).timestamp()
    }


def test_parse_feed_time_applies_utc_offset(spark):
    raw_times = [
        "Sun Mar 10 04:30:01 +0200 2024",
        "Sun Mar 10 04:30:01 2024",
        "unknown",
    ]
    parsed_df = create_df(
        spark, "text string", [(text,) for text in raw_times]
    ).withColumn("at", F.unix_seconds(clock.parse_feed_time("text")))
    assert dict(collect_sorted_rows(parsed_df)) == dict.fromkeys(raw_times) | {
        raw_times[0]: datetime(2024, 3, 10, 2, 30, 1, tzinfo=UTC).timestamp()
    }
