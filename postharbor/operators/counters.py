"""Monitoring metrics: total posts received, unique posts stored and posts received per session."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postharbor.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    micros_between,
    millis_between,
    epoch_period_index,
    period_start,
)
from postharbor.functions.text import is_digits_only
from postharbor.operators.combine import combine_aggregates, union_by_name
from postharbor.operators.filters import is_excluded, is_tracked, filter_valid_posts
from postharbor.operators.keyed import latest_by_key
from postharbor.operators.ordered import SLICE_COLUMN, with_running_sums
from postharbor.operators.parsing import parse_feed
from postharbor.terms import MUSIC_KEYWORDS, TRACK_PHRASES
from postharbor.workspace import stage

TICK_SECONDS = 30
TICKS_PER_ARRAY = 10_000


def deduplicate_batches(ledger: DataFrame) -> DataFrame:
    """Keep the latest ledger row per batch. A replayed batch is attributed to the session that replayed it."""
    return latest_by_key(ledger, "batch_id", ["flushed_at", "session_id", "n"])


def total_received(counts: DataFrame) -> DataFrame:
    """Return a single row with the sum of ``n``."""
    return counts.agg(F.zeroifnull(F.sum("n")).alias("total_received"))


def compute_session_totals(counts: DataFrame) -> DataFrame:
    """Return the sum of ``n`` per ``session_id`` and the running total across sessions."""
    # There is only one row per collector run, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("session_id")
    return (
        counts.groupBy("session_id")
        .agg(F.count("*").alias("batches"), F.sum("n").alias("session_received"))
        .withColumn("total_received", F.sum("session_received").over(cumulative_window))
    )


def unique_stored(documents: DataFrame) -> DataFrame:
    """Return a single row with the number of stored posts, ignoring keys that are not post ids."""
    return documents.agg(
        F.count_if(is_digits_only(F.col("doc_id"))).alias("unique_stored")
    )


def latest_session_id(sessions: DataFrame) -> Column:
    """Return the id of the most recently started session as a scalar subquery."""
    return sessions.agg(
        F.max_by("session_id", F.struct("started_at", "session_id"))
    ).scalar()


def build_received_report(counts: DataFrame, session: Column) -> DataFrame:
    """Return a single row with posts received overall and in ``session``. ``counts`` needs ``session_id`` and ``n``."""
    return counts.withColumn(
        "in_session", F.when(F.col("session_id") == session, F.col("n"))
    ).agg(
        F.zeroifnull(F.sum("n")).alias("total_received"),
        F.zeroifnull(F.sum("in_session")).alias("session_received"),
    )


def progress_report(
    counts: DataFrame, documents: DataFrame, session: Column
) -> DataFrame:
    """Return a single row with ``total_received``, ``unique_stored`` and ``session_received``."""
    return combine_aggregates(
        build_received_report(counts, session), unique_stored(documents)
    ).select("total_received", "unique_stored", "session_received")


def compute_progress_ticks(
    deliveries: DataFrame, sessions: DataFrame, keywords: Iterable[str] = MUSIC_KEYWORDS
) -> DataFrame:
    """Compute the three progress counters at the start of each session and every 30 seconds after.

    The first scan generates the ticks. The second pre-aggregates arrivals between consecutive ticks, so the
    running sums process only a few rows per tick regardless of post volume.
    """
    posts = filter_valid_posts(deliveries)
    ticks = stage(_generate_session_ticks(posts, sessions), "ticks")
    ingestible_id = F.when(~is_excluded(keywords), F.col("id")).alias("id")
    arrivals = _bucket_arrivals_by_tick(
        posts.select("session_id", "received_at", ingestible_id), ticks
    )
    arrivals = stage(
        arrivals.groupBy("session_id", "at", "id").agg(F.count("*").alias("arrived")),
        "arrivals",
    )
    first_stored = (
        arrivals.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("at").alias("at"))
    )
    timeline = union_by_name(
        ticks.withColumn("at", F.col("tick_at")),
        arrivals.groupBy("session_id", "at").agg(F.sum("arrived").alias("arrived")),
        first_stored.groupBy("at").agg(F.count("*").alias("stored")),
    ).withColumns(
        {
            SLICE_COLUMN: epoch_period_index("at", DAY),
            "after_tick": F.col("tick_at").isNull(),
        }
    )

    order_by = ["at", "after_tick"]
    arrival_count = F.zeroifnull("arrived")
    sums = {"total_received": arrival_count, "unique_stored": F.zeroifnull("stored")}
    return (
        with_running_sums(stage(timeline, "time-line"), (), order_by, sums)
        .withColumn(
            "session_received",
            F.sum(arrival_count).over(
                Window.partitionBy("session_id").orderBy(*order_by)
            ),
        )
        .filter(~F.col("after_tick"))
        .select(
            "session_id",
            "tick_at",
            "total_received",
            "unique_stored",
            "session_received",
        )
    )


def _generate_session_ticks(posts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Generate ticks for each session with posts, from its start through the first tick after its last post."""
    tick_micros = TICK_SECONDS * MICROS_PER_SECOND
    last_tick = F.greatest(
        floor_div(micros_between("started_at", "received_at"), tick_micros) + 1,
        F.lit(0),
    )
    tick_at = F.timestamp_micros(
        F.unix_micros("started_at") + F.col("tick") * tick_micros
    )
    return (
        posts.groupBy("session_id")
        .agg(F.max("received_at").alias("received_at"))
        .join(sessions.select("session_id", "started_at"), "session_id")
        .withColumn(
            "from", F.explode(F.sequence(F.lit(0), last_tick, F.lit(TICKS_PER_ARRAY)))
        )
        .withColumn(
            "tick",
            F.explode(
                F.sequence(
                    "from", F.least(F.col("from") + TICKS_PER_ARRAY - 1, last_tick)
                )
            ),
        )
        .select("session_id", tick_at.alias("tick_at"))
    )


def _bucket_arrivals_by_tick(arrivals: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add ``at``: the arrival time floored to the latest tick in its 30-second slot, or else to the slot start."""
    slot = period_start("tick_at", TICK_SECONDS).alias("slot")
    ticks_by_slot = ticks.groupBy(slot).agg(F.collect_set("tick_at").alias("ticks"))
    previous_tick = F.array_max(
        F.filter("ticks", lambda tick: tick <= F.col("received_at"))
    )
    bucketed = arrivals.withColumn("slot", period_start("received_at", TICK_SECONDS))
    return bucketed.join(stage(ticks_by_slot, "tick-slots"), "slot", "left").withColumn(
        "at", F.coalesce(previous_tick, "slot")
    )


def summarise_sessions(sessions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the preceding downtime and the received and first-seen post counts for each collector session."""
    session_counts = (
        filter_valid_posts(deliveries)
        .groupBy("id", "session_id")
        .agg(F.count("*").alias("deliveries"), F.min("seq").alias("seq"))
        .withColumn(
            "is_first", F.col("seq") == F.min("seq").over(Window.partitionBy("id"))
        )
        .groupBy("session_id")
        .agg(
            F.sum("deliveries").alias("received"),
            F.count("*").alias("distinct_ids"),
            F.count_if("is_first").alias("first_seen"),
        )
    )
    previous_stop = F.lag("stopped_at").over(Window.orderBy("started_at", "session_id"))
    return (
        sessions.select(
            "session_id",
            "exit_reason",
            millis_between(previous_stop, "started_at").alias("downtime_ms"),
        )
        .join(session_counts, "session_id", "left")
        .fillna(0, ["received", "distinct_ids", "first_seen"])
        .withColumn("seen_before", F.col("distinct_ids") - F.col("first_seen"))
    )


def count_withheld_by_session(messages: DataFrame) -> DataFrame:
    """Count the posts delivered per session and those reported as withheld by the feed's limit notices.

    Notice counts are cumulative within a session, so the maximum is used rather than the sum.
    """
    withheld_count = F.when(F.col("json.limit.track") >= 0, F.col("json.limit.track"))
    return (
        parse_feed(messages, "`limit`: struct<track: bigint>")
        .groupBy("session_id")
        .agg(
            F.count("id").alias("delivered"),
            F.count(withheld_count).alias("notices"),
            F.zeroifnull(F.max(withheld_count)).alias("withheld"),
        )
        .withColumn(
            "coverage",
            F.try_divide(
                "delivered", F.col("delivered").cast("double") + F.col("withheld")
            ),
        )
    )


def compute_funnel_by_minute(
    messages: DataFrame,
    phrases: Iterable[str] = TRACK_PHRASES,
    keywords: Iterable[str] = MUSIC_KEYWORDS,
) -> DataFrame:
    """Count the messages per minute that were valid posts, landed, passed the filter and were new to the store.

    The feed is parsed once. The first aggregation leaves at most one row per post per minute.
    """
    funnel_stages = ("messages", "posts", "landed", "kept")
    classified = (
        parse_feed(messages)
        .withColumn("landed", F.col("id").isNotNull() & is_tracked(phrases))
        .withColumn(
            "kept_id", F.when(F.col("landed") & ~is_excluded(keywords), F.col("id"))
        )
    )
    is_new = F.col("kept_id").isNotNull() & (
        F.col("seq") == F.min("seq").over(Window.partitionBy("kept_id"))
    )
    return (
        classified.groupBy(
            period_start("received_at", MINUTE).alias("minute"), "kept_id"
        )
        .agg(
            F.count("*").alias("messages"),
            F.count("id").alias("posts"),
            F.count_if("landed").alias("landed"),
            F.count("kept_id").alias("kept"),
            F.min("seq").alias("seq"),
        )
        .withColumn("is_new", is_new)
        .groupBy("minute")
        .agg(
            *[F.sum(name).alias(name) for name in funnel_stages],
            F.count_if("is_new").alias("new_ids"),
        )
    )
