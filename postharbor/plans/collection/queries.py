"""Queries that parse the raw feed, write it to the landing folder and ingest it into the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postharbor.functions.clock import FILE_NAME_PATTERN
from postharbor.operators.counters import deduplicate_batches
from postharbor.operators.filters import filter_valid_posts, track
from postharbor.operators.parsing import (
    classify_lines,
    parse_feed,
    parse_posts,
    trim_payloads,
)
from postharbor.sources.landing import LandingFolder, PublishedLanding
from postharbor.sources.tables import read_table, stream_table
from postharbor.storage.documents import DocumentStore
from postharbor.storage.ledger import Ledger
from postharbor.streaming.collector import Collector, RollingCollector
from postharbor.streaming.ingest import Ingest
from postharbor.streaming.replay import ParquetReplay, replay_in_order
from postharbor.streaming.upserts import DeleteAwareIngestJob
from postharbor.workspace import new_scratch_path


def line_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing line endings and control characters from each feed message."""
    return trim_payloads(read_table(spark, data_dir, "feed_messages")).select(
        "seq", "line"
    )


def json_permissive_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed message's status, plus its fields if it is a post. Malformed JSON does not fail the query."""
    messages = trim_payloads(read_table(spark, data_dir, "feed_messages"))
    return classify_lines(messages).select(
        "seq", "status", "id", "text", "user_id", "lang"
    )


def status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's posts, dropping notices, keep-alives and malformed messages."""
    return filter_valid_posts(
        parse_feed(read_table(spark, data_dir, "feed_messages"))
    ).select("seq", "id", "text")


def raw_payload_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post in the feed with its raw JSON, preserving all fields and escape sequences."""
    return filter_valid_posts(
        parse_feed(read_table(spark, data_dir, "feed_messages"))
    ).select("seq", "id", "line")


def track_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries whose text mentions a tracked phrase."""
    return track(read_table(spark, data_dir, "posts")).select("seq", "id", "text")


def collect_feed_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on the feed and return each landed line with its arrival minute."""
    scratch_dir = new_scratch_path(spark, "collect")
    collector = Collector(
        PublishedLanding(spark, f"{scratch_dir}/landing"), f"{scratch_dir}/checkpoint"
    )
    collector.run_once(stream_table(spark, data_dir, "feed_messages"))
    return collector.landing.read().select(_minute_from_file_name(), "line")


def minute_landing_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and bytes the collector writes per minute, for sizing the landing folder."""
    return (
        collect_feed_to_landing(spark, data_dir)
        .groupBy("minute")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.octet_length("line") + 1).alias("bytes"),
        )
    )


def roll_minute_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the feed into one closed file per minute across a restart, and return each line with its position."""
    scratch_dir = new_scratch_path(spark, "roll")
    collector = RollingCollector(
        LandingFolder(spark, f"{scratch_dir}/landing"), f"{scratch_dir}/checkpoint"
    )
    collector.landing.folder.create()
    replay_in_order(collector, read_table(spark, data_dir, "feed_messages")).close()
    return collector.landing.numbered_lines().withColumnRenamed("line_no", "position")


def collect_across_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the collector mid-stream and report the per-session and all-time counts."""
    scratch_dir = new_scratch_path(spark, "collect")
    feed = read_table(spark, data_dir, "feed_messages")
    ledger = Ledger(spark, f"{scratch_dir}/ledger").open_with(
        deduplicate_batches(read_table(spark, data_dir, "counter_ledger"))
    )
    landing = PublishedLanding(spark, f"{scratch_dir}/landing")
    replay_in_order(
        Collector(landing, f"{scratch_dir}/checkpoint", ledger=ledger), feed
    )
    return ledger.by_session(feed)


def feed_to_store_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and ingest jobs, which share only the landing folder, and return the stored posts.

    The three summary counters are written to a ``report`` directory next to the store.
    """
    scratch_dir = new_scratch_path(spark, "end-to-end")
    landing = LandingFolder(spark, f"{scratch_dir}/landing")
    ledger = Ledger(spark, f"{scratch_dir}/ledger")
    store = DocumentStore(spark, f"{scratch_dir}/store")
    replay = ParquetReplay.in_order(
        read_table(spark, data_dir, "feed_messages"), at_least=1
    )
    replay.through(Collector(landing, f"{scratch_dir}/collector", ledger=ledger))
    Ingest(store, f"{scratch_dir}/ingest").run_once(landing.stream())
    ledger.progress(store.unique_count()).write.json(f"{scratch_dir}/report")
    return parse_posts(store.read(), column="doc").select(
        "doc_id", "text", _minute_from_file_name()
    )


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, applying its delete notices, and return the state of each id."""
    job = DeleteAwareIngestJob(spark, new_scratch_path(spark, "deletes"))
    return replay_in_order(job, read_table(spark, data_dir, "feed_messages")).states()


def _minute_from_file_name() -> Column:
    return F.regexp_extract("file_name", FILE_NAME_PATTERN, 1).alias("minute")
