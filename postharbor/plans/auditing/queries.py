"""Audit queries that verify each post reached its expected destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postharbor.operators import audit
from postharbor.operators.history import find_repeated_deliveries
from postharbor.sources.landing import LandingFolder
from postharbor.sources.tables import read_table, stream_table
from postharbor.storage.documents import DocumentStore
from postharbor.streaming.collector import Collector
from postharbor.streaming.ingest import Ingest
from postharbor.workspace import new_scratch_path


def landing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed lines that contain a watched account's name, along with their post ids."""
    return audit.search_lines(
        read_table(spark, data_dir, "landed_lines"),
        read_table(spark, data_dir, "watched_accounts"),
    )


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored document for each requested post id, or report it as missing."""
    return audit.look_up_posts(
        read_table(spark, data_dir, "lookup_requests"),
        read_table(spark, data_dir, "stored_docs"),
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed lines with the store and report the outcome of each line."""
    return audit.audit_lines(
        read_table(spark, data_dir, "landed_lines"),
        read_table(spark, data_dir, "stored_docs"),
    )


def store_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored documents that are foreign, unparseable, stored under the wrong key, missing text or about music."""
    return audit.find_invalid_documents(read_table(spark, data_dir, "stored_docs"))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts delivered more than once, which explain the difference between total and unique counts."""
    return find_repeated_deliveries(read_table(spark, data_dir, "posts"))


def trace_watched_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and ingest jobs as an acceptance test, and trace each post from a watched account."""
    scratch_dir = new_scratch_path(spark, "trace")
    landing = LandingFolder(spark, f"{scratch_dir}/landing")
    store = DocumentStore(spark, f"{scratch_dir}/store")
    Collector(landing, f"{scratch_dir}/collector").run_once(
        stream_table(spark, data_dir, "feed_messages")
    )
    Ingest(store, f"{scratch_dir}/ingest").run_once(landing.stream())
    feed = read_table(spark, data_dir, "feed_messages")
    watched_accounts = read_table(spark, data_dir, "watched_accounts")
    return audit.trace_accounts(
        feed, watched_accounts, landing.read(), store.keys("doc_id")
    )
