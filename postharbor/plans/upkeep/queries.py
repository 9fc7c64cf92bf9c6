"""Queries for backfills, version history, archiving and other maintenance of data at rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postharbor.operators import history
from postharbor.operators.filters import filter_ingestible_posts
from postharbor.operators.matching import get_rule_terms
from postharbor.operators.parsing import parse_posts, with_json_struct
from postharbor.operators.sketches import key_filter, with_might_contain
from postharbor.sources.landing import with_versions
from postharbor.sources.tables import read_table
from postharbor.storage import upkeep
from postharbor.storage.archive import Archive, compact_lines
from postharbor.storage.documents import DocumentStore
from postharbor.streaming.ingest import Ingest
from postharbor.streaming.replay import LineReplay, replay_in_order
from postharbor.streaming.upserts import ChangeLogUpsertJob
from postharbor.workspace import new_scratch_path, stage

FIRST_FILE_OF_SECOND_DELIVERY = "posts_2024-03-10"
RESTORE_TIMESTAMP = "2024-03-10T00:00:00Z"
STRICT_TOPIC = "star_strict"


def backfill_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the files that ingest skipped and report which posts were inserted, replaced or unchanged."""
    missed_files = upkeep.find_missed_files(
        read_table(spark, data_dir, "landing_files")
    )
    return upkeep.backfill(
        _load_store(spark, data_dir),
        _read_versioned_lines(spark, data_dir),
        missed_files,
    )


def recover_embedded_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert posts that appear only inside retweets into the store, and return all embedded originals."""
    return upkeep.recover_originals(
        _load_store(spark, data_dir), _read_versioned_lines(spark, data_dir)
    )


def snapshot_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a populated store, compact all writes into an indexed snapshot, and return each document's segment."""
    store = _load_store(spark, data_dir)
    lines_df = read_table(spark, data_dir, "landed_lines")
    replay = LineReplay(
        lines_df, F.col("file_name") >= FIRST_FILE_OF_SECOND_DELIVERY, deliveries=2
    )
    replay.through(Ingest(store, new_scratch_path(spark, "checkpoint")))
    documents_df = with_json_struct(store.by_segment(), "doc", "text: string")
    unique_count = F.lit(store.unique_count()).cast("bigint").alias("unique_stored")
    return documents_df.select(
        "doc_id", "json.text", "segment", "first_key", "last_key", unique_count
    )


def refilter_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store using the strict keyword list, and report whether and why each document was removed."""
    base_path = new_scratch_path(spark, "refilter")
    new_store = DocumentStore(spark, f"{base_path}/store")
    exclude_terms = get_rule_terms(
        read_table(spark, data_dir, "filter_rules"), STRICT_TOPIC, "exclude"
    )
    removed_df = upkeep.refilter(
        read_table(spark, data_dir, "stored_docs"),
        exclude_terms,
        new_store,
        f"{base_path}/removed",
    )
    retained_df = new_store.read().select(
        "doc_id", F.lit(False).alias("removed"), F.array().alias("matched")
    )
    return removed_df.select(
        "doc_id", F.lit(True).alias("removed"), "matched"
    ).unionByName(retained_df)


def normalize_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the stored documents into post, author and hashtag tables, and return the authors table."""
    normalized_store = upkeep.NormalizedStore(
        spark, new_scratch_path(spark, "normalized")
    )
    normalized_store.write(read_table(spark, data_dir, "stored_docs"))
    return normalized_store.table("authors")


def approx_already_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed post id against a persisted Bloom filter of the store's keys."""
    bloom_filter_df = stage(
        key_filter(read_table(spark, data_dir, "stored_docs"), "doc_id"), "key-filter"
    )
    ids_df = (
        parse_posts(read_table(spark, data_dir, "landed_lines")).select("id").distinct()
    )
    return with_might_contain(
        ids_df, F.col("id").cast("string"), bloom_filter_df, "maybe_stored"
    )


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether upserting each ingestible delivery inserted a document, updated it or left it unchanged."""
    posts_df = read_table(spark, data_dir, "posts")
    job = ChangeLogUpsertJob(spark, new_scratch_path(spark, "changes"), posts_df.schema)
    return replay_in_order(job, posts_df).log.read()


def post_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table, with each stored version of a post's text and its validity period."""
    return stage(
        history.build_text_versions(read_table(spark, data_dir, "posts")), "history"
    )


def restore_store_as_of(
    spark: SparkSession, data_dir: str, as_of: str = RESTORE_TIMESTAMP
) -> DataFrame:
    """Write a point-in-time snapshot of the store and report which of its posts changed afterwards."""
    ingestible_df = filter_ingestible_posts(read_table(spark, data_dir, "posts"))
    snapshot_df = stage(
        history.snapshot_as_of(ingestible_df, F.lit(as_of).cast("timestamp")),
        "snapshot",
    )
    return history.find_changes_since(snapshot_df, ingestible_df)


def archive_landing_columnar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed posts as Parquet partitioned by day and hour, and read them back."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive.write(read_table(spark, data_dir, "landed_lines"))
    return archive.posts().select(
        "file_name",
        "line_no",
        "day",
        "hour",
        "id",
        "text",
        "user_id",
        "filter_level",
        "edits",
        "hashtags",
    )


def compact_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact one-minute files into ten-minute files and return every line with its position."""
    return compact_lines(
        read_table(spark, data_dir, "landed_lines"),
        new_scratch_path(spark, "compacted"),
    )


def _load_store(spark: SparkSession, data_dir: str) -> DocumentStore:
    return DocumentStore(spark, new_scratch_path(spark, "store")).load(
        read_table(spark, data_dir, "stored_docs")
    )


def _read_versioned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_versions(read_table(spark, data_dir, "landed_lines"))
