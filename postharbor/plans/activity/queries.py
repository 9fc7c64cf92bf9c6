"""Queries on post and author activity in the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postharbor.operators.threads import rank_authors, find_thread_roots
from postharbor.sources.tables import read_table, stream_table
from postharbor.streaming.first_seen import (
    EventTimeCountJob,
    FirstDeliveryJob,
    ReplyJoinJob,
)
from postharbor.streaming.replay import replay_in_order
from postharbor.streaming.upserts import AuthorUpsertJob
from postharbor.streaming.windows import AuthorBurstJob, TopHashtagsJob
from postharbor.workspace import new_scratch_path


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retained post exactly once, as an append-only consumer sees it across batches and restarts."""
    job = FirstDeliveryJob(spark, new_scratch_path(spark, "first-deliveries"))
    return replay_in_order(job, read_table(spark, data_dir, "posts")).output.read()


def stream_event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique posts per event-time minute, with a separate count for those arriving ten minutes late."""
    job = EventTimeCountJob(spark, new_scratch_path(spark, "event-time"))
    return replay_in_order(job, read_table(spark, data_dir, "posts")).counts.read()


def stream_reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reply to its parent post if the two arrived within ten minutes of each other."""
    job = ReplyJoinJob(spark, new_scratch_path(spark, "reply-pairs"))
    return replay_in_order(job, read_table(spark, data_dir, "posts")).pairs.read()


def stream_author_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each author's latest profile and running totals from the stream, and return the author table."""
    job = AuthorUpsertJob(spark, new_scratch_path(spark, "authors"))
    return replay_in_order(job, read_table(spark, data_dir, "posts")).authors()


def stream_author_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's bursts of activity, to identify accounts that flood the topic."""
    return (
        AuthorBurstJob(spark, new_scratch_path(spark, "bursts"))
        .run_once(stream_table(spark, data_dir, "posts"))
        .bursts()
    )


def stream_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags among retained posts for each ten-minute window."""
    return (
        TopHashtagsJob(spark, new_scratch_path(spark, "hashtags"))
        .run_once(stream_table(spark, data_dir, "posts"))
        .top()
    )


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's thread root, depth and thread size, for reply chains of any length."""
    return find_thread_roots(read_table(spark, data_dir, "posts"))


def author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's PageRank on the retweet graph."""
    return rank_authors(read_table(spark, data_dir, "posts"))
