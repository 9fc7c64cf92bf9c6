"""Queries for counters, traffic metrics and job health."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postharbor.models.forecast import backtest
from postharbor.operators import counters, sketches, traffic
from postharbor.operators.filters import filter_ingestible_posts, filter_valid_posts
from postharbor.sources.tables import read_table
from postharbor.storage.documents import DocumentStore
from postharbor.streaming.health import HealthMonitor
from postharbor.streaming.ingest import Ingest
from postharbor.streaming.replay import LineReplay, replay_in_order
from postharbor.streaming.windows import IntervalCountJob
from postharbor.workspace import new_scratch_path, stage


def interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts received in each 30-second window using a streaming query."""
    job = IntervalCountJob(spark, new_scratch_path(spark, "intervals"))
    return replay_in_order(job, read_table(spark, data_dir, "posts")).counts.read()


def total_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all posts ever received, including redeliveries and music posts."""
    return counters.total_received(_read_combined_counts(spark, data_dir))


def session_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts received in each collector session."""
    return counters.compute_session_totals(
        _read_combined_counts(spark, data_dir)
    ).select("session_id", "session_received")


def unique_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unique posts in the store."""
    return counters.unique_stored(read_table(spark, data_dir, "stored_docs"))


def progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current progress counters: total received, unique stored and received in this session."""
    session_id = counters.latest_session_id(
        read_table(spark, data_dir, "collector_sessions")
    )
    return counters.progress_report(
        _read_combined_counts(spark, data_dir),
        read_table(spark, data_dir, "stored_docs"),
        session_id,
    )


def progress_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three progress counters at the start of each session and every 30 seconds thereafter."""
    return counters.compute_progress_ticks(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "collector_sessions"),
    )


def ledger_session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-session and all-time counts from the ledger, deduplicating replayed batches."""
    return counters.compute_session_totals(
        counters.deduplicate_batches(read_table(spark, data_dir, "counter_ledger"))
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each collector session: downtime, posts received and how many of those were seen before."""
    return counters.summarise_sessions(
        read_table(spark, data_dir, "collector_sessions"),
        read_table(spark, data_dir, "posts"),
    )


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed messages per minute that pass each pipeline stage, up to insertion as a new document."""
    return counters.compute_funnel_by_minute(
        read_table(spark, data_dir, "feed_messages")
    )


def rate_limit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of the topic's posts the feed withheld in each session due to rate limiting."""
    return counters.count_withheld_by_session(
        read_table(spark, data_dir, "feed_messages")
    )


def arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 seconds between arrivals so that they can be backfilled."""
    return traffic.find_gaps(read_table(spark, data_dir, "posts"))


def delivery_lag_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-minute percentiles of the lag between a post's creation and its first arrival."""
    return traffic.compute_lag_by_minute(read_table(spark, data_dir, "posts"))


def volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which post volume spikes, drops or stops relative to the preceding 15 minutes."""
    return traffic.find_volume_alerts(read_table(spark, data_dir, "posts"))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast model, returning predicted and actual volume for each of the last 60 minutes."""
    return backtest(read_table(spark, data_dir, "posts"))


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's wait time before ingestion and the backlog size when it closed."""
    return traffic.compute_backlog_by_file(
        read_table(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "landed_lines"),
    )


def live_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest on its trigger while files arrive, and return each micro-batch's rate, duration, delay and alert."""
    base_path = new_scratch_path(spark, "health")
    replay = LineReplay.by_hour(read_table(spark, data_dir, "landed_lines"))
    monitor = HealthMonitor(spark, f"{base_path}/health")
    ingest_job = Ingest(
        DocumentStore(spark, f"{base_path}/store"), f"{base_path}/checkpoint"
    )
    query = ingest_job.start(monitor.observe(replay.stream()))
    with ThreadPoolExecutor(max_workers=1) as executor:
        monitor_future = executor.submit(monitor.watch, query)
        replay.feed(query)
        monitor_future.result()
    return monitor.batches.read().drop("query_id")


def approx_unique_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct post counts from one persisted sketch per hour."""
    hourly_sketches_df = sketches.build_hourly_id_sketches(
        filter_ingestible_posts(read_table(spark, data_dir, "posts"))
    )
    return sketches.estimate_distinct_ids(stage(hourly_sketches_df, "id-sketches"))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery lag quantiles for each session using bounded memory."""
    return sketches.estimate_lag_quantiles(read_table(spark, data_dir, "posts"))


def approx_heavy_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent authors (heavy hitters) in the feed using bounded memory."""
    return sketches.find_frequent_authors(read_table(spark, data_dir, "posts"))


def _read_combined_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ledger's counts with a count of one for each post not yet flushed to the ledger."""
    flushed_df = counters.deduplicate_batches(
        read_table(spark, data_dir, "counter_ledger")
    ).select("session_id", "n")
    return flushed_df.unionByName(
        filter_valid_posts(read_table(spark, data_dir, "posts")).select(
            "session_id", F.lit(1).alias("n")
        )
    )
