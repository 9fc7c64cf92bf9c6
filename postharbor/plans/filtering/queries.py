"""Queries that apply the keyword filter and its variants and analyze its errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postharbor.models.music import train_and_score
from postharbor.models.themes import discover_topics
from postharbor.operators import keywords
from postharbor.operators.filters import exclude_keywords
from postharbor.operators.history import find_stale_by_exclusion
from postharbor.operators.threads import find_excluded_descendants
from postharbor.sources.tables import read_table, stream_table
from postharbor.streaming.replay import ParquetReplay
from postharbor.streaming.upserts import RuleBasedUpsertJob, TopicRouter
from postharbor.streaming.windows import SlidingExclusionRateJob
from postharbor.workspace import new_scratch_path

RULE_CHANGE_AT = "2024-03-10T00:00:00Z"
TOPICS_BEFORE_AND_AFTER = ("star", "star_strict")


def keyword_exclude_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries whose text contains no music keyword."""
    return exclude_keywords(read_table(spark, data_dir, "posts")).select(
        "seq", "id", "text"
    )


def ingest_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the upsert job at midnight with a stricter keyword list, and return the store's contents."""
    scratch_dir = new_scratch_path(spark, "rule-change")
    rules = read_table(spark, data_dir, "filter_rules")
    is_after_change = F.col("received_at") >= F.lit(RULE_CHANGE_AT).cast("timestamp")
    replay = ParquetReplay(
        read_table(spark, data_dir, "posts").select(
            *RuleBasedUpsertJob.reads, "received_at"
        ),
        is_after_change,
        2,
    )
    for run_index in replay:
        job = RuleBasedUpsertJob(
            scratch_dir, rules, TOPICS_BEFORE_AND_AFTER[run_index]
        ).run_once(replay.stream(bounded=True))
    return job.store.read()


def route_by_topic_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route a single stream to one store per topic in the rules table, and return the posts from all stores."""
    router = TopicRouter(
        new_scratch_path(spark, "topics"), read_table(spark, data_dir, "filter_rules")
    )
    return router.run_once(stream_table(spark, data_dir, "posts")).posts()


def stream_sliding_exclusion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the filter's exclusion rate over five-minute windows that slide every minute."""
    job = SlidingExclusionRateJob(spark, new_scratch_path(spark, "exclusion-rate"))
    return job.run_once(stream_table(spark, data_dir, "posts")).rates()


def keyword_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts each keyword matches and the posts that would pass the filter without it."""
    return keywords.count_keyword_hits(read_table(spark, data_dir, "posts"))


def keyword_collateral_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words, such as "husband" or "detour", that cause false positives in substring matching."""
    return keywords.find_substring_false_positives(read_table(spark, data_dir, "posts"))


def hidden_keyword_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored posts that passed the filter only because truncation cut off their keyword."""
    return keywords.find_truncated_keywords(read_table(spark, data_dir, "posts"))


def stale_after_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored posts that are stale because the filter excluded their latest version."""
    return find_stale_by_exclusion(read_table(spark, data_dir, "posts"))


def excluded_thread_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retained posts that reply to or retweet an excluded post, directly or transitively."""
    return find_excluded_descendants(read_table(spark, data_dir, "posts"))


def keyword_filter_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the filter's precision and recall per language against manual labels."""
    return keywords.evaluate_filter(
        read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "post_labels")
    )


def suggest_exclude_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 words most associated with excluded posts, omitting existing keywords."""
    return keywords.suggest_keywords(read_table(spark, data_dir, "posts"))


def filter_spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 retained and 25 excluded posts per language for manual review."""
    return keywords.spot_check_sample(read_table(spark, data_dir, "posts"))


def music_post_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a music classifier on manual labels, save it with its holdout metrics, and score every post."""
    posts = read_table(spark, data_dir, "posts")
    labels = read_table(spark, data_dir, "post_labels")
    return train_and_score(posts, labels, new_scratch_path(spark, "music-model"))


def stored_post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in the stored posts and report each topic's size and share of music-related posts."""
    return discover_topics(read_table(spark, data_dir, "stored_docs"))
