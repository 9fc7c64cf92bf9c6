"""Jobs that deduplicate posts by id, processing the first delivery and ignoring redeliveries however late.

A watermark would evict old ids from state, so these jobs track seen ids in a table. Batches must arrive
in ``seq`` order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postharbor.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    millis_between,
    period_start,
)
from postharbor.operators.filters import filter_ingestible_posts, filter_valid_posts
from postharbor.operators.keyed import earliest_by_key
from postharbor.operators.skew import join_many_to_one
from postharbor.storage.table import (
    BatchId,
    BatchLogTable,
    keep_latest,
    aggregate_by_key,
)
from postharbor.streaming.job import TableJob
from postharbor.terms import MUSIC_KEYWORDS
from postharbor.workspace import cached


def append_first_deliveries(
    seen_table: BatchLogTable, deliveries: DataFrame, batch: BatchId
) -> DataFrame:
    """Append the first delivery of each id not yet in ``seen_table``, and return the appended rows."""
    with cached(earliest_by_key(deliveries, "id", "seq")) as first_deliveries:
        seen_table.write(
            seen_table.lacking(first_deliveries, "id", before=batch), batch
        )
    return seen_table.written_by(batch)


class FirstDeliveryJob(TableJob):
    """Appends each ingestible post to ``output`` exactly once. The output doubles as the deduplication state."""

    reads = ("seq", "id", "text", "received_at")

    def __init__(
        self, spark: SparkSession, folder: str, keywords: Iterable[str] = MUSIC_KEYWORDS
    ):
        super().__init__(f"{folder}/checkpoint")
        self._keywords = tuple(keywords)
        schema = "id bigint, seq bigint, received_at timestamp, text string"
        self.output = BatchLogTable(spark, f"{folder}/output", schema, sorted_by="id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_ingestible_posts(stream, self._keywords).select(
            *self.output.schema.names
        )

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        append_first_deliveries(self.output, rows, batch)


class EventTimeCountJob(TableJob):
    """Counts unique posts in one-minute event-time windows on ``created_at``.

    A window closes ``grace_minutes`` after its end. Posts that first arrive at or after that time are
    counted separately and stored in ``late_posts``. Lateness is computed from each post's own timestamps
    rather than a watermark, so it does not depend on micro-batch boundaries.
    """

    reads = ("seq", "id", "text", "received_at", "created_at")

    def __init__(self, spark: SparkSession, folder: str, grace_minutes: int = 10):
        super().__init__(f"{folder}/checkpoint")
        self._closes_after = (1 + grace_minutes) * MINUTE * MICROS_PER_SECOND
        schema = "id bigint, seq bigint, created_at timestamp, received_at timestamp, text string"
        self._seen = BatchLogTable(
            spark,
            f"{folder}/seen",
            f"{schema}, minute timestamp, late boolean",
            sorted_by="id",
        )
        self.late_posts = BatchLogTable(spark, f"{folder}/late_posts", schema)
        self.counts = BatchLogTable(
            spark,
            f"{folder}/counts",
            "minute timestamp, on_time bigint, late bigint",
            aggregate_by_key("minute", {"on_time": F.sum, "late": F.sum}),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        minute = period_start("created_at", MINUTE)
        is_late = micros_between(minute, "received_at") >= self._closes_after
        return (
            filter_valid_posts(stream.filter(F.col("created_at").isNotNull()))
            .withColumns(
                {
                    "minute": minute,
                    "late": is_late,
                    "text": F.when(is_late, F.col("text")),
                }
            )
            .select(*self._seen.schema.names)
        )

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        new_posts = append_first_deliveries(self._seen, rows, batch)
        self.late_posts.write(new_posts.filter("late"), batch)
        self.counts.write(new_posts.withColumn("on_time", ~F.col("late")), batch)


class ReplyJoinJob(TableJob):
    """Joins each reply to its parent post if they arrive within ``within_minutes`` of each other, in either order.

    A reply without a parent is written as unmatched on arrival and upserted once the parent arrives, so
    ``pairs`` is always complete.
    """

    reads = ("seq", "id", "text", "received_at", "user_id", "in_reply_to_id")
    PAIRS = "reply_id bigint, parent_id bigint, matched boolean, parent_user_id bigint, delay_ms bigint"

    def __init__(self, spark: SparkSession, folder: str, within_minutes: int = 10):
        super().__init__(f"{folder}/checkpoint")
        self._within = within_minutes * MINUTE * MICROS_PER_SECOND
        schema = "id bigint, seq bigint, received_at timestamp, user_id bigint, in_reply_to_id bigint"
        self._seen = BatchLogTable(spark, f"{folder}/seen", schema, sorted_by="id")
        self._replies = BatchLogTable(
            spark, f"{folder}/replies", schema, sorted_by=["in_reply_to_id", "id"]
        )
        self.pairs = BatchLogTable(
            spark, f"{folder}/pairs", self.PAIRS, keep_latest("reply_id", "matched")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_posts(stream).select(*self._seen.schema.names)

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        new_posts = append_first_deliveries(self._seen, rows, batch)
        new_replies = new_posts.filter(F.col("in_reply_to_id").isNotNull())
        self._replies.write(new_replies, batch)
        pending_replies = self._replies.find(
            new_posts.select(F.col("id").alias("in_reply_to_id")), batch, "id"
        )
        earlier_parents = self._seen.find(
            new_replies.select(F.col("in_reply_to_id").alias("id")), batch
        )
        with cached(new_replies.unionByName(pending_replies)) as replies:
            self.pairs.write(
                self._pair(replies, new_posts.unionByName(earlier_parents)), batch
            )

    def _pair(self, replies: DataFrame, posts: DataFrame) -> DataFrame:
        links = replies.select(
            F.col("id").alias("reply_id"),
            F.col("in_reply_to_id").alias("parent_id"),
            "received_at",
        )
        parents = posts.select(
            F.col("id").alias("parent_id"),
            "user_id",
            F.col("received_at").alias("parent_received"),
        )
        within_window = (
            F.abs(micros_between("parent_received", "received_at")) <= self._within
        )
        is_matched = F.coalesce(
            within_window & (F.col("reply_id") != F.col("parent_id")), F.lit(False)
        )
        return join_many_to_one(
            links, parents, "parent_id", spread_by="reply_id"
        ).withColumns(
            {
                "matched": is_matched,
                "parent_user_id": F.when(is_matched, F.col("user_id")),
                "delay_ms": F.when(
                    is_matched, millis_between("parent_received", "received_at")
                ),
            }
        )
