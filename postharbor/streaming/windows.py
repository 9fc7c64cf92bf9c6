"""Streaming aggregations over arrival-time windows. Late rows are never dropped."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postharbor.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    epoch_period_index,
    period_start,
)
from postharbor.operators.filters import (
    is_excluded,
    filter_ingestible_posts,
    filter_valid_posts,
)
from postharbor.operators.keyed import top_n_by_key
from postharbor.storage.table import BatchId, BatchLogTable, aggregate_by_key
from postharbor.streaming.job import TableJob
from postharbor.terms import MUSIC_KEYWORDS
from postharbor.workspace import cached


class WindowCountJob(TableJob):
    """Adds each micro-batch's per-window counts to the ``counts`` table.

    No window state is held in memory between batches, so state stays bounded however long the job runs.
    A watermark would also bound state, but would drop rows that arrive after their window has closed.
    Here a late row simply increments its window's counts.
    """

    reads = ("seq", "id", "text", "received_at")

    def __init__(
        self, spark: SparkSession, base_path: str, window: Column, **metrics: Column
    ):
        super().__init__(f"{base_path}/checkpoint")
        schema = ", ".join(
            ["window_start timestamp", *(f"{name} bigint" for name in metrics)]
        )
        self.counts = BatchLogTable(
            spark,
            f"{base_path}/counts",
            schema,
            aggregate_by_key("window_start", dict.fromkeys(metrics, F.sum)),
        )
        self._window, self._counted = window, metrics

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        flagged_df = filter_valid_posts(stream_df).withColumns(self._counted)
        return flagged_df.select(
            self._window["start"].alias("window_start"), *self._counted
        )

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.counts.write(batch_df, batch_id)


class IntervalCountJob(WindowCountJob):
    """Counts the posts received in each tumbling window."""

    def __init__(
        self, spark: SparkSession, base_path: str, window_duration: str = "30 seconds"
    ):
        super().__init__(
            spark,
            base_path,
            F.window("received_at", window_duration),
            received=F.lit(True),
        )


class SlidingExclusionRateJob(WindowCountJob):
    """Tracks the fraction of posts dropped by the keyword filter over sliding windows."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        keywords: Iterable[str] = MUSIC_KEYWORDS,
        length: str = "5 minutes",
        slide_duration: str = "1 minute",
    ):
        window = F.window("received_at", length, slide_duration)
        super().__init__(
            spark,
            base_path,
            window,
            received=F.lit(True),
            excluded=is_excluded(keywords),
        )

    def rates(self) -> DataFrame:
        """Return the current counts with each window's ``excluded_share``."""
        return self.counts.read().withColumn(
            "excluded_share", F.col("excluded") / F.col("received")
        )


class AuthorBurstJob(TableJob):
    """Sessionizes each author's deliveries into bursts, split at gaps longer than ``gap_minutes``.

    Deliveries in the same ``gap_minutes``-long time slot always belong to the same burst, so the
    job stores one row per author and slot. This bounds storage by elapsed time even for a
    high-volume bot, and allows out-of-order rows to merge two bursts.
    """

    reads = ("seq", "id", "text", "received_at", "user_id")

    def __init__(self, spark: SparkSession, base_path: str, gap_minutes: int = 5):
        super().__init__(f"{base_path}/checkpoint")
        self._gap_seconds = gap_minutes * MINUTE
        self._totals = {"burst_start": F.min, "burst_end": F.max, "deliveries": F.sum}
        schema = "user_id bigint, slot bigint, burst_start timestamp, burst_end timestamp, deliveries bigint"
        self._slots = BatchLogTable(
            spark,
            f"{base_path}/slots",
            schema,
            aggregate_by_key(["user_id", "slot"], self._totals),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_posts(
            stream_df.filter(F.col("user_id").isNotNull())
        ).select(
            "user_id",
            epoch_period_index("received_at", self._gap_seconds).alias("slot"),
            F.col("received_at").alias("burst_start"),
            F.col("received_at").alias("burst_end"),
            F.lit(1).alias("deliveries"),
        )

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self._slots.write(batch_df, batch_id)

    def bursts(self) -> DataFrame:
        """Return all bursts so far, including those still open."""
        user_window = Window.partitionBy("user_id").orderBy("slot")
        gap_micros = micros_between(F.lag("burst_end").over(user_window), "burst_start")
        sessionized_df = (
            self._slots.read()
            .withColumn("opens", gap_micros > self._gap_seconds * MICROS_PER_SECOND)
            .withColumn("burst", F.count_if("opens").over(user_window))
        )
        return aggregate_by_key(["user_id", "burst"], self._totals)(
            sessionized_df
        ).drop("burst")


class TopHashtagsJob(TableJob):
    """Counts distinct ingestible posts per window and hashtag."""

    reads = ("seq", "id", "text", "received_at", "hashtags")
    USE = ["window_start", "id", "tag"]

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        keywords: Iterable[str] = MUSIC_KEYWORDS,
        minutes: int = 10,
    ):
        super().__init__(f"{base_path}/checkpoint")
        self._keywords = tuple(keywords)
        self._seconds = minutes * MINUTE
        self._uses = BatchLogTable(
            spark,
            f"{base_path}/uses",
            "window_start timestamp, id bigint, tag string",
            sorted_by=self.USE,
        )
        schema = "window_start timestamp, tag string, posts bigint"
        self._counts = BatchLogTable(
            spark,
            f"{base_path}/counts",
            schema,
            aggregate_by_key(["window_start", "tag"], {"posts": F.sum}),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_ingestible_posts(stream_df, self._keywords)
            .select(
                period_start("received_at", self._seconds).alias("window_start"),
                "id",
                F.explode("hashtags").alias("tag"),
            )
            .filter(F.col("tag") != "")
            .withColumn("tag", F.lower("tag"))
        )

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df.distinct()) as post_tags_df:
            self._uses.write(
                self._uses.lacking(post_tags_df, self.USE, before=batch_id), batch_id
            )
        self._counts.write(
            self._uses.written_by(batch_id).withColumn("posts", F.lit(1)), batch_id
        )

    def top(self, n: int = 10) -> DataFrame:
        """Return the top ``n`` tags per window with their ``rank``, breaking ties by tag in ascending order."""
        return top_n_by_key(
            self._counts.read(), "window_start", [F.desc("posts"), F.asc("tag")], n
        )
