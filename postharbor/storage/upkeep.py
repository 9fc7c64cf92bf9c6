"""Batch maintenance jobs that backfill, refilter and normalize a document store."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postharbor.functions.clock import parse_feed_time
from postharbor.functions.variants import as_integer, as_string, entry_texts
from postharbor.operators.combine import union_by_name
from postharbor.operators.filters import exclude_keywords, filter_valid_posts
from postharbor.operators.keyed import latest_by_key
from postharbor.operators.matching import TermMatcher
from postharbor.operators.parsing import parse_lines, parse_posts, with_json_struct
from postharbor.storage.documents import DocumentStore, posts_to_documents
from postharbor.terms import MUSIC_KEYWORDS
from postharbor.workspace import cached, stage

FILES_PER_SCAN = 1000


def find_missed_files(listing: DataFrame) -> DataFrame:
    """Return the landing files that ingest missed: uncommitted files that sort before the last committed one."""
    last_committed = (
        listing.filter(F.col("committed_at").isNotNull())
        .agg(F.max("file_name"))
        .scalar()
    )
    is_missed = F.col("committed_at").isNull() & (F.col("file_name") < last_committed)
    return listing.filter(is_missed).select("file_name", "closed_at")


def backfill(
    store: DocumentStore,
    lines: DataFrame,
    files: DataFrame,
    keywords: Iterable[str] = MUSIC_KEYWORDS,
) -> DataFrame:
    """Ingest the lines of ``files`` without overwriting documents written since those files were closed.

    ``lines`` must have ``file_name``, ``line`` and ``version`` columns. Returns each candidate with its
    ``action``: inserted, replaced or skipped. Documents use their file's ``closed_at`` as their write
    time, which makes the backfill idempotent.
    """
    posts = exclude_keywords(
        parse_posts(_extract_file_lines(lines, files).join(files, "file_name")),
        keywords,
    )
    candidates = latest_by_key(
        posts_to_documents(posts, F.col("closed_at"), "text"), "doc_id", "version"
    )
    existing = store.read().select(
        "doc_id", F.struct("written_at", "version").alias("stored")
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored.written_at") < F.col("written_at"), "replaced")
        .otherwise("skipped")
    )
    classified = candidates.join(existing, "doc_id", "left").withColumns(
        {"action": action, "version": F.greatest("version", "stored.version")}
    )
    classified = stage(classified.drop("stored"), "backfill")
    store.write(classified.filter(F.col("action") != "skipped"))
    return classified.select("doc_id", "file_name", "text", "action")


def _extract_file_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Stage the lines of ``files``. Each scan filters on a bounded chunk of file names to prune all other files."""
    names = (
        row.file_name
        for row in files.select("file_name")
        .distinct()
        .orderBy("file_name")
        .toLocalIterator()
    )
    staged_chunks = [lines.limit(0)]
    while name_chunk := list(islice(names, FILES_PER_SCAN)):
        staged_chunks.append(
            stage(lines.filter(F.col("file_name").isin(name_chunk)), "missed-lines")
        )
    return union_by_name(*staged_chunks)


def recover_originals(
    store: DocumentStore, lines: DataFrame, keywords: Iterable[str] = MUSIC_KEYWORDS
) -> DataFrame:
    """Insert original posts that are embedded in retweets but missing from the store, without overwriting any.

    ``lines`` must have ``file_name``, ``line`` and ``version`` columns. Returns every embedded original
    whose latest copy passes the keyword filter, with its ``retweets`` count and an ``already_stored`` flag.
    Recovered documents have a null version, so a direct delivery of the post replaces them.
    """
    retweeted_status = F.col("json.retweeted_status")
    embedded_posts = parse_posts(lines, "retweeted_status: variant").select(
        as_integer(F.try_variant_get(retweeted_status, "$.id", "variant")).alias("id"),
        F.try_variant_get(retweeted_status, "$.text", "string").alias("text"),
        F.to_json(retweeted_status).alias("doc"),
        F.col("id").alias("retweet_id"),
        "file_name",
        "version",
    )
    originals = (
        filter_valid_posts(embedded_posts)
        .groupBy("id")
        .agg(
            F.max_by(F.struct("text", "doc", "file_name"), "version").alias("copy"),
            F.count_distinct("retweet_id").alias("retweets"),
        )
        .select("id", "copy.*", "retweets", F.col("id").cast("string").alias("doc_id"))
    )
    candidates = (
        exclude_keywords(originals, keywords)
        .join(
            store.keys("doc_id").withColumn("already_stored", F.lit(True)),
            "doc_id",
            "left",
        )
        .fillna(False, "already_stored")
    )
    candidates = stage(candidates, "originals")
    store.write(
        candidates.filter(~F.col("already_stored")).withColumns(
            {"written_at": F.current_timestamp(), "version": F.lit(None)}
        )
    )
    return candidates.select("id", "text", "retweets", "already_stored")


def refilter(
    documents: DataFrame, terms: DataFrame, new_store: DocumentStore, removed_path: str
) -> DataFrame:
    """Copy documents to a new store, excluding those whose lowercased text contains a ``term``.

    Excluded documents are written to a new table at ``removed_path`` with their ``matched`` terms, and
    are returned. Documents whose text cannot be parsed are retained.
    """
    matches = TermMatcher(terms).matches(
        with_json_struct(documents, "doc", "text: string"), F.lower("json.text")
    )
    matched_terms = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("term")).alias("matched")
    )
    with cached(documents.join(matched_terms, "doc_id", "left")) as annotated:
        annotated.filter(F.col("matched").isNotNull()).write.parquet(removed_path)
        new_store.load(annotated.filter(F.col("matched").isNull()))
    return documents.sparkSession.read.schema(annotated.schema).parquet(removed_path)


class NormalizedStore:
    """Typed tables derived from the store, in one folder: ``posts``, ``authors``, ``hashtags`` and ``unusable``."""

    FIELDS = (
        "lang: variant",
        "created_at: string",
        "in_reply_to_status_id: bigint",
        "retweeted_status: struct<id: bigint>",
        "entities: struct<hashtags: variant>",
        "user: struct<id: bigint, screen_name: variant, followers_count: bigint, verified: boolean>",
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        """Read one of the four tables by name."""
        return self._spark.read.parquet(f"{self._folder}/{name}")

    def write(self, documents: DataFrame) -> None:
        """Parse the documents once and write the tables, which must not exist yet."""
        parsed = stage(self._typed(documents), "normalize")
        posts = filter_valid_posts(parsed)
        hashtags = posts.select(
            "doc_id", "id", "user_id", F.explode("hashtags").alias("hashtag")
        )
        tables = {
            "posts": posts.drop("profile", "hashtags", "doc"),
            "hashtags": hashtags.drop("user_id"),
            "authors": self._authors(posts, hashtags),
            "unusable": parsed.filter(F.col("id").isNull()).select(
                "doc_id", "doc", "written_at"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{self._folder}/{name}")

    def _typed(self, documents: DataFrame) -> DataFrame:
        json, user = F.col("json"), F.col("json.user")
        tags = F.transform(
            entry_texts(json["entities"]["hashtags"]), lambda tag: F.lower(tag)
        )
        return parse_lines(documents, *self.FIELDS, column="doc").select(
            "doc_id",
            "id",
            user["id"].alias("user_id"),
            "text",
            as_string(json["lang"]).alias("lang"),
            parse_feed_time(json["created_at"]).alias("created_at"),
            json["in_reply_to_status_id"].alias("in_reply_to_id"),
            json["retweeted_status"]["id"].alias("retweet_of_id"),
            "written_at",
            user.withField("screen_name", as_string(user["screen_name"]))
            .dropFields("id")
            .alias("profile"),
            F.array_distinct(F.array_compact(tags)).alias("hashtags"),
            F.when(F.col("id").isNull(), F.col("doc")).alias("doc"),
        )

    @staticmethod
    def _authors(posts: DataFrame, hashtags: DataFrame) -> DataFrame:
        """Return each author's most recently written profile, with document and distinct hashtag counts."""
        has_author = F.col("user_id").isNotNull()
        tag_counts = (
            hashtags.filter(has_author)
            .groupBy("user_id")
            .agg(F.count_distinct("hashtag").alias("hashtags"))
        )
        return (
            posts.filter(has_author)
            .groupBy("user_id")
            .agg(
                F.max_by("profile", F.struct("written_at", "doc_id")).alias("profile"),
                F.count("*").alias("documents"),
            )
            .join(tag_counts, "user_id", "left")
            .select(
                "user_id",
                "profile.*",
                "documents",
                F.zeroifnull("hashtags").alias("hashtags"),
            )
        )
