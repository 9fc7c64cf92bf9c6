"""Audit checks that reconcile posts across the feed, the landing directory and the store."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postharbor.functions.text import is_digits_only
from postharbor.functions.variants import as_string
from postharbor.operators.filters import is_excluded, is_tracked, filter_valid_posts
from postharbor.operators.keyed import Columns, as_list, latest_by_key
from postharbor.operators.matching import TermMatcher
from postharbor.operators.parsing import (
    POST_FIELDS,
    parse_feed,
    parse_lines,
    with_json_struct,
)
from postharbor.operators.skew import join_many_to_one
from postharbor.sources.tables import LINE_KEY_COLUMNS, distinct_lines
from postharbor.terms import MUSIC_KEYWORDS, TRACK_PHRASES
from postharbor.workspace import stage


def search_lines(
    lines: DataFrame, accounts: DataFrame, line_key: Columns = LINE_KEY_COLUMNS
) -> DataFrame:
    """Return the landed lines that contain a ``screen_name`` as a literal substring, with their post ids.

    Only the matching lines are shuffled and parsed.
    """
    key_columns = as_list(line_key)
    matcher = TermMatcher(accounts.select(F.col("screen_name").alias("term")))
    matches = matcher.matches(
        lines.select(*key_columns, "line"), F.col("line")
    ).withColumnRenamed("term", "screen_name")
    parsed = with_json_struct(
        matches.dropDuplicates([*key_columns, "screen_name"]), "line", "id: bigint"
    )
    return parsed.select(
        "screen_name", *key_columns, F.col("json.id").alias("post_id"), "line"
    )


def look_up_posts(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each ``post_id`` request with a ``found`` flag and the stored document, if any.

    The store is first semi-joined to the requested ids, which avoids shuffling it when the
    request list is small.
    """
    keyed_requests = requests.select(
        "request_id", "post_id", F.col("post_id").cast("string").alias("doc_id")
    )
    requested_docs = documents.select("doc_id", "doc", "written_at").join(
        keyed_requests.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    joined = join_many_to_one(
        keyed_requests,
        requested_docs.withColumn("found", F.lit(True)),
        "doc_id",
        spread_by="request_id",
    )
    return joined.select(
        "request_id",
        "post_id",
        F.col("found").isNotNull().alias("found"),
        "doc",
        "written_at",
    )


def audit_lines(
    lines: DataFrame, documents: DataFrame, keywords: Iterable[str] = MUSIC_KEYWORDS
) -> DataFrame:
    """Classify each landed line as invalid, excluded, superseded, missing, stored or stale.

    Only the latest ingestible line of each post is compared with the store. Its outcome is joined
    back on the line key, which avoids join skew from viral posts.
    """
    drop_reason = F.when(F.col("id").isNull(), "invalid").when(
        is_excluded(keywords), "excluded"
    )
    classified = parse_lines(lines).select(
        *LINE_KEY_COLUMNS,
        F.col("id").alias("post_id"),
        "text",
        drop_reason.alias("dropped_as"),
    )
    classified = stage(classified, "audit")
    stored = with_json_struct(documents, "doc", "text: string").select(
        "doc_id", F.struct("json.text").alias("stored")
    )
    store_status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("stored.text") == F.col("text"), "stored")
        .otherwise("stale")
    )
    ingestible = classified.filter(F.col("dropped_as").isNull()).withColumn(
        "doc_id", F.col("post_id").cast("string")
    )
    latest_lines = (
        latest_by_key(ingestible, "doc_id", LINE_KEY_COLUMNS)
        .join(stored, "doc_id", "left")
        .select(*LINE_KEY_COLUMNS, store_status.alias("in_store"))
    )
    return (
        distinct_lines(classified.drop("text"))
        .join(latest_lines, LINE_KEY_COLUMNS, "left")
        .select(
            *LINE_KEY_COLUMNS,
            "post_id",
            F.coalesce("dropped_as", "in_store", F.lit("superseded")).alias("outcome"),
        )
    )


def find_invalid_documents(
    documents: DataFrame, keywords: Iterable[str] = MUSIC_KEYWORDS
) -> DataFrame:
    """Return the stored documents that fail validation, each with the first check it failed."""
    problem = (
        F.when(~is_digits_only(F.col("doc_id")), "foreign_key")
        .when(F.col("json").isNull(), "unreadable")
        .when(
            ~F.col("json.id").cast("string").eqNullSafe(F.col("doc_id")), "id_mismatch"
        )
        .when(F.col("json.text").isNull(), "no_text")
        .when(is_excluded(keywords, "json.text"), "has_keyword")
    )
    checked = with_json_struct(documents, "doc", *POST_FIELDS).select(
        "doc_id", "written_at", problem.alias("problem")
    )
    return checked.filter(F.col("problem").isNotNull())


def trace_accounts(
    messages: DataFrame,
    accounts: DataFrame,
    landed_lines: DataFrame,
    documents: DataFrame,
    phrases: Iterable[str] = TRACK_PHRASES,
    keywords: Iterable[str] = MUSIC_KEYWORDS,
) -> DataFrame:
    """Trace each post by the given accounts from the feed to the collector and ingest job outputs.

    The ``verdict`` is off_topic, excluded, passed or lost. A lost post is tracked but missing from
    the landed lines, which means that the collector failed or is lagging.
    """
    posts = (
        filter_valid_posts(parse_feed(messages, "user: struct<screen_name: variant>"))
        .withColumn("screen_name", as_string(F.col("json.user.screen_name")))
        .join(accounts.select("screen_name").distinct(), "screen_name", "left_semi")
        .select(
            "seq",
            F.col("id").alias("post_id"),
            "screen_name",
            F.col("id").cast("string").alias("doc_id"),
            F.xxhash64("line").alias("line_hash"),
            is_tracked(phrases).alias("tracked"),
            is_excluded(keywords).alias("excluded"),
        )
    )
    landed_hashes = landed_lines.select(
        F.xxhash64("line").alias("line_hash"), F.lit(True).alias("landed")
    ).distinct()
    traced = join_many_to_one(
        stage(posts, "trace"), landed_hashes, "line_hash", spread_by="seq"
    )
    traced = join_many_to_one(
        traced,
        documents.select("doc_id", F.lit(True).alias("stored")),
        "doc_id",
        spread_by="seq",
    )
    verdict = (
        F.when(~F.col("tracked"), "off_topic")
        .when(F.col("landed").isNull(), "lost")
        .when(F.col("excluded"), "excluded")
        .otherwise("passed")
    )
    return traced.select(
        "seq",
        "post_id",
        "screen_name",
        verdict.alias("verdict"),
        F.col("stored").isNotNull().alias("in_store"),
    )
