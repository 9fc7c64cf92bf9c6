"""Change history of posts across deliveries, which an upsert alone does not preserve."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postharbor.operators.filters import (
    is_excluded,
    filter_ingestible_posts,
    filter_valid_posts,
)
from postharbor.operators.keyed import latest_by_key
from postharbor.operators.ordered import (
    slice_hot_keys,
    with_previous_value,
    with_running_sums,
)
from postharbor.operators.skew import HotKeys
from postharbor.terms import MUSIC_KEYWORDS

DELIVERY_COLUMNS = ("seq", "session_id", "received_at")


def find_repeated_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return posts delivered more than once.

    Each row has the delivery count, the distinct text and session counts, and the first and last receive times.
    """
    return (
        filter_valid_posts(deliveries)
        .groupBy("id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("text").alias("texts"),
            F.count_distinct("session_id").alias("sessions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("deliveries") > 1)
    )


def label_changes(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Label each delivery as insert, update or unchanged relative to the previous delivery of the same id.

    ``stored`` holds the latest earlier delivery for each id that has one. Delivery metadata
    (``DELIVERY_COLUMNS``) is excluded from the comparison.
    """
    content = F.struct(
        *[name for name in deliveries.columns if name not in DELIVERY_COLUMNS]
    )
    combined = deliveries.select(
        "id", "seq", content.alias("content"), F.lit(True).alias("is_new")
    ).unionByName(
        stored.select(
            "id", "seq", content.alias("content"), F.lit(False).alias("is_new")
        )
    )
    previous = F.col("previous")
    change_type = (
        F.when(previous.isNull(), "insert")
        .when(previous["content"] == F.col("content"), "unchanged")
        .otherwise("update")
    )
    return (
        with_previous_value(
            slice_hot_keys(combined, "id", "seq"),
            "id",
            "seq",
            F.struct("seq", "content"),
            "previous",
        )
        .filter("is_new")
        .select(
            "seq",
            "id",
            previous["seq"].alias("previous_seq"),
            change_type.alias("change"),
        )
    )


def build_text_versions(
    deliveries: DataFrame, keywords: Iterable[str] = MUSIC_KEYWORDS
) -> DataFrame:
    """Build an SCD Type 2 history of each post's text.

    Consecutive ingestible deliveries with the same text form one numbered version with a validity interval.
    """
    posts = filter_ingestible_posts(
        slice_hot_keys(
            deliveries.select("id", "seq", "received_at", "text"), "id", "seq"
        ),
        keywords,
    )
    with_previous_text = with_previous_value(
        posts, "id", "seq", F.col("text"), "previous_text"
    )
    is_new_version = ~F.col("text").eqNullSafe(F.col("previous_text"))
    versions = (
        with_running_sums(
            with_previous_text, "id", "seq", {"version": is_new_version.cast("int")}
        )
        .groupBy("id", F.col("version").cast("int").alias("version"))
        .agg(
            F.min("text").alias("text"),
            F.count("*").alias("deliveries"),
            F.min_by("received_at", "seq").alias("valid_from"),
        )
    )
    end_times = versions.select(
        "id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(
        end_times.filter(F.col("version") > 0), ["id", "version"], "left"
    )


def snapshot_as_of(deliveries: DataFrame, cutoff: Column) -> DataFrame:
    """Return the latest delivery per id among those received strictly before ``cutoff``."""
    return latest_by_key(deliveries.filter(F.col("received_at") < cutoff), "id", "seq")


def find_changes_since(snapshot: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Join each post in a snapshot to its latest delivery and flag whether the text changed."""
    latest = latest_by_key(deliveries, "id", "seq").select(
        "id", F.col("seq").alias("final_seq"), F.col("text").alias("final_text")
    )
    text_changed = F.col("text") != F.col("final_text")
    return snapshot.join(latest, "id").select(
        "id", "seq", "text", "final_seq", text_changed.alias("text_changed")
    )


def find_stale_by_exclusion(
    deliveries: DataFrame, keywords: Iterable[str] = MUSIC_KEYWORDS
) -> DataFrame:
    """Return stored posts that are stale because the keyword filter excluded their latest version.

    ``dropped_since`` counts the deliveries excluded after the stored one.
    """
    posts = filter_valid_posts(deliveries)
    stale_posts = (
        posts.withColumn("kept_seq", F.when(~is_excluded(keywords), F.col("seq")))
        .groupBy("id")
        .agg(
            F.max("kept_seq").alias("stored_seq"),
            F.max_by("text", "kept_seq").alias("stored_text"),
            F.max("seq").alias("newest_seq"),
            F.max_by("text", "seq").alias("newest_text"),
        )
        .filter(F.col("stored_seq") < F.col("newest_seq"))
    )
    hot_keys = HotKeys.of(deliveries.filter(F.col("id").isNotNull()), "id")
    return (
        hot_keys.join(
            posts.select("id", "seq"), stale_posts, "id", spread_by="seq", how="inner"
        )
        .filter(F.col("seq") > F.col("stored_seq"))
        .groupBy(*stale_posts.columns)
        .agg(F.count("*").alias("dropped_since"))
    )
