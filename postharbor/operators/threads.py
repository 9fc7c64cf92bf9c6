"""Reconstruct threads and rank author influence from the replies and retweets in collected posts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postharbor.operators.filters import is_excluded
from postharbor.operators.graph import follow_links, find_nearest_marked, page_rank
from postharbor.operators.keyed import get_latest_deliveries, get_latest_posts
from postharbor.operators.skew import HotKeys
from postharbor.terms import MUSIC_KEYWORDS
from postharbor.workspace import stage


def find_thread_roots(deliveries: DataFrame) -> DataFrame:
    """Return each post's thread root, depth and thread size. The root may not have been collected.

    All of these are null for posts whose reply chain leads into a cycle.
    """
    posts = stage(
        get_latest_deliveries(deliveries).select(
            "id", F.col("in_reply_to_id").alias("next")
        ),
        "replies",
    )
    replies = follow_links(posts.filter(F.col("next").isNotNull())).withColumnRenamed(
        "end", "root_id"
    )
    roots = posts.filter(F.col("next").isNull()).select(
        "id", F.col("id").alias("root_id"), F.lit(0).alias("steps")
    )
    thread_posts = replies.unionByName(roots).select(
        "id", "root_id", F.col("steps").cast("int").alias("depth")
    )
    thread_stats = thread_posts.groupBy("root_id").agg(
        F.bool_or(F.col("depth") == 0).alias("root_collected"),
        F.count("*").alias("thread_size"),
    )
    joined = HotKeys.of(replies, "root_id").join(
        thread_posts, thread_stats, "root_id", spread_by="id"
    )
    return joined.select("id", "root_id", "depth", "root_collected", "thread_size")


def find_excluded_descendants(
    deliveries: DataFrame, keywords: Iterable[str] = MUSIC_KEYWORDS
) -> DataFrame:
    """Find retained posts that reply to or retweet an excluded post, directly or transitively."""
    parent_ids = F.array_except(
        F.array_compact(F.array("in_reply_to_id", "retweet_of_id")), F.array("id")
    )
    posts = get_latest_posts(deliveries.withColumn("marked", is_excluded(keywords)))
    return find_nearest_marked(posts.select("id", "marked", parent_ids.alias("links")))


def rank_authors(deliveries: DataFrame) -> DataFrame:
    """Score authors by PageRank on the retweet graph, so retweets from high-scoring authors count more."""
    retweet_edges = (
        get_latest_deliveries(deliveries)
        .filter(F.col("user_id") != F.col("retweet_of_user_id"))
        .groupBy(
            F.col("user_id").alias("source"),
            F.col("retweet_of_user_id").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(retweet_edges).withColumnsRenamed(
        {"node": "user_id", "incoming": "retweets_received"}
    )
