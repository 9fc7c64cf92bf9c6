"""Streaming upserts of parsed deliveries, keeping the record with the highest ``seq`` for each post."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postharbor.operators.filters import (
    is_excluded,
    is_tracked,
    filter_ingestible_posts,
    filter_valid_posts,
)
from postharbor.operators.history import label_changes
from postharbor.operators.matching import TermMatcher, get_rule_terms
from postharbor.operators.parsing import parse_feed
from postharbor.storage.table import (
    BatchId,
    BatchLogTable,
    keep_latest,
    aggregate_by_key,
)
from postharbor.streaming.job import TableJob
from postharbor.terms import MUSIC_KEYWORDS, TRACK_PHRASES
from postharbor.workspace import cached


class PostUpsertJob(TableJob):
    """Filters out deliveries with an excluded keyword and upserts the latest one per post, with all its columns."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        schema: StructType,
        keywords: Iterable[str] = MUSIC_KEYWORDS,
    ):
        super().__init__(f"{base_path}/checkpoint")
        self.store = BatchLogTable(
            spark,
            f"{base_path}/store",
            schema,
            keep_latest("id", "seq"),
            sorted_by="id",
        )
        self._passes = ~is_excluded(keywords)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_posts(stream_df).filter(self._passes)

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.store.write(batch_df, batch_id)


class CountingUpsertJob(PostUpsertJob):
    """Upserts posts and counts the received and kept records per collector session."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        schema: StructType,
        keywords: Iterable[str] = MUSIC_KEYWORDS,
    ):
        super().__init__(spark, base_path, schema, keywords)
        self.counters = BatchLogTable(
            spark,
            f"{base_path}/counters",
            "session_id bigint, received bigint, kept bigint",
            aggregate_by_key("session_id", {"received": F.sum, "kept": F.sum}),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_valid = F.col("id").isNotNull() & F.col("text").isNotNull()
        return stream_df.withColumns(
            {"received": is_valid, "kept": is_valid & self._passes}
        )

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.store.write(batch_df.filter("kept"), batch_id)
        self.counters.write(batch_df, batch_id)

    def session_report(self) -> DataFrame:
        """Return received, kept and stored counts per session. Stored posts count toward the session of their latest delivery."""
        stored_counts_df = (
            self.store.read().groupBy("session_id").agg(F.count("*").alias("stored"))
        )
        return (
            self.counters.read()
            .join(stored_counts_df, "session_id", "left")
            .fillna(0, "stored")
        )


class ChangeLogUpsertJob(PostUpsertJob):
    """Upserts posts and logs each delivery once as an insert, an update or a no-op.

    Batches must arrive in ``seq`` order.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        schema: StructType,
        keywords: Iterable[str] = MUSIC_KEYWORDS,
    ):
        super().__init__(spark, base_path, schema, keywords)
        self.log = BatchLogTable(
            spark,
            f"{base_path}/log",
            "seq bigint, id bigint, previous_seq bigint, change string",
        )

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df) as updates_df, cached(
            self.store.find(updates_df.select("id"), before=batch_id)
        ) as existing_df:
            self.log.write(label_changes(updates_df, existing_df), batch_id)
            self.store.write(updates_df, batch_id)


class RuleBasedUpsertJob(TableJob):
    """Upserts posts that match none of a topic's exclude terms in a rule table.

    To change the terms, restart on the same path with another topic. Existing posts are retained,
    and the ``rules`` column records which topic's filter each one passed.
    """

    reads = ("seq", "id", "text")

    def __init__(self, base_path: str, rules_df: DataFrame, topic: str):
        super().__init__(f"{base_path}/checkpoint")
        schema = "id bigint, seq bigint, text string, rules string"
        self.store = BatchLogTable(
            rules_df.sparkSession,
            f"{base_path}/store",
            schema,
            keep_latest("id", "seq"),
        )
        self._excluded_terms = TermMatcher(get_rule_terms(rules_df, topic, "exclude"))
        self._topic = topic

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_posts(stream_df).select(
            "id", "seq", "text", F.lit(self._topic).alias("rules")
        )

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.store.write(
            self._excluded_terms.without_matches(batch_df, F.lower("text"), "seq"),
            batch_id,
        )


class TopicRouter(TableJob):
    """Routes posts to all topics of a rule table in one pass over the stream, partitioning the output by topic.

    A post matches a topic if its text contains at least one of the topic's track terms and none
    of its exclude terms.
    """

    reads = ("seq", "id", "text")
    ACTIONS = ("track", "exclude")

    def __init__(self, base_path: str, rules_df: DataFrame):
        super().__init__(f"{base_path}/checkpoint")
        schema = "topic string, id bigint, seq bigint, text string"
        self._store = BatchLogTable(
            rules_df.sparkSession,
            f"{base_path}/store",
            schema,
            keep_latest(["topic", "id"], "seq"),
            "topic",
        )
        topic_sets = [
            F.collect_set(F.when(F.col("action") == action, F.col("topic"))).alias(
                action
            )
            for action in self.ACTIONS
        ]
        self._rules = TermMatcher(
            rules_df.groupBy(F.lower("term").alias("term")).agg(*topic_sets)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._rules.matches(
            filter_valid_posts(stream_df).select("id", "seq", "text"), F.lower("text")
        )

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        matched_topics = F.array_except(
            *[F.flatten(F.collect_list(action)) for action in self.ACTIONS]
        ).alias("topics")
        self._store.write(
            batch_df.groupBy(*self.reads)
            .agg(matched_topics)
            .withColumn("topic", F.explode("topics")),
            batch_id,
        )

    def posts(self, topic: str | None = None) -> DataFrame:
        """Return the stored posts of one topic, scanning only its partitions, or of all topics by default."""
        posts_df = self._store.read()
        # Spark stores an empty-string partition value as null.
        filtered_df = (
            posts_df
            if topic is None
            else posts_df.filter(F.col("topic").eqNullSafe(topic or None))
        )
        return filtered_df.fillna("", "topic")


class DeleteAwareIngestJob(TableJob):
    """Ingests the raw feed into a store and applies its delete notices.

    A notice is stored as a tombstone keyed by post id, so it also applies to a post that
    arrives later. Merging drops the content of a deleted post.
    """

    reads = ("seq", "payload")

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        phrases: Iterable[str] = TRACK_PHRASES,
        keywords: Iterable[str] = MUSIC_KEYWORDS,
    ):
        super().__init__(f"{base_path}/checkpoint")
        schema = "id bigint, seq bigint, withdrawn boolean, post struct<text: string, doc: string>"
        self._store = BatchLogTable(spark, f"{base_path}/store", schema, self._merge)
        self._passes = is_tracked(phrases) & ~is_excluded(keywords)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        messages_df = parse_feed(
            stream_df, "`delete`: struct<status: struct<id: bigint>>"
        )
        post = F.struct(
            F.when(self._passes, F.col("id")).alias("id"),
            "seq",
            F.lit(False).alias("withdrawn"),
            F.struct("text", F.col("line").alias("doc")).alias("post"),
        )
        tombstone = F.struct(
            F.col("json.delete.status.id").alias("id"),
            F.lit(None).alias("seq"),
            F.lit(True).alias("withdrawn"),
            F.lit(None).alias("post"),
        )
        return messages_df.select(F.inline(F.array(post, tombstone))).filter(
            F.col("id").isNotNull()
        )

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self._store.write(batch_df, batch_id)

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``doc`` for posts that have not been deleted."""
        return (
            self._store.read()
            .filter(~F.col("withdrawn"))
            .select(F.col("id").cast("string").alias("doc_id"), "post.doc")
        )

    def states(self) -> DataFrame:
        """Return the state of every known id (stored, deleted or notice_only), with the text of stored posts."""
        state = (
            F.when(~F.col("withdrawn"), "stored")
            .when(F.col("seq").isNotNull(), "deleted")
            .otherwise("notice_only")
        )
        return self._store.read().select("id", state.alias("state"), "post.text")

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        is_deleted = F.bool_or("withdrawn")
        return df.groupBy("id").agg(
            F.max("seq").alias("seq"),
            is_deleted.alias("withdrawn"),
            F.when(~is_deleted, F.max_by("post", "seq")).alias("post"),
        )


class AuthorUpsertJob(TableJob):
    """Maintains one row per author of ingestible posts, with the latest profile and running totals."""

    reads = ("seq", "id", "text", "received_at", "user_id", "author")
    AUTHORS = (
        "user_id bigint, profile struct<seq: bigint, screen_name: string, followers_count: bigint>,"
        " deliveries bigint, first_received timestamp, last_received timestamp, unique_posts bigint"
    )
    TOTALS = {
        "profile": F.max,
        "deliveries": F.sum,
        "first_received": F.min,
        "last_received": F.max,
    }

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        keywords: Iterable[str] = MUSIC_KEYWORDS,
    ):
        super().__init__(f"{base_path}/checkpoint")
        self._keywords = tuple(keywords)
        self._counted_posts = BatchLogTable(
            spark,
            f"{base_path}/counted_posts",
            "id bigint, user_id bigint",
            sorted_by="id",
        )
        self._authors = BatchLogTable(
            spark,
            f"{base_path}/authors",
            self.AUTHORS,
            aggregate_by_key("user_id", self.TOTALS | {"unique_posts": F.sum}),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_ingestible_posts(
            stream_df.filter(F.col("user_id").isNotNull()), self._keywords
        ).select(
            "id",
            "user_id",
            F.struct("seq", "author.screen_name", "author.followers_count").alias(
                "profile"
            ),
            F.lit(1).alias("deliveries"),
            F.col("received_at").alias("first_received"),
            F.col("received_at").alias("last_received"),
        )

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        key_columns = ["id", "user_id"]
        with cached(aggregate_by_key(key_columns, self.TOTALS)(batch_df)) as posts_df:
            self._counted_posts.write(
                self._counted_posts.lacking(posts_df, key_columns, before=batch_id),
                batch_id,
            )
            new_posts_df = self._counted_posts.written_by(batch_id).select(
                "user_id", F.lit(1).alias("unique_posts")
            )
            totals_df = posts_df.withColumn("unique_posts", F.lit(0)).unionByName(
                new_posts_df, allowMissingColumns=True
            )
            self._authors.write(totals_df, batch_id)

    def authors(self) -> DataFrame:
        """Return the current snapshot of the author table."""
        profile_columns = ("profile.screen_name", "profile.followers_count")
        return self._authors.read().select(
            "user_id",
            *profile_columns,
            "deliveries",
            "unique_posts",
            "first_received",
            "last_received",
        )
