"""Queries that run the corpus operators with production settings on the tables in a data directory.

Each query takes a Spark session and the directory containing ``documents``, ``pages``, ``labels``
and ``benchmark``. Where the result can be expressed in SQL, a DuckDB reference query of the same
name is stored next to this module, and the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postharbor.llm import toxicity
from postharbor.llm.corpus import assign_fold
from postharbor.llm.decontamination import find_contamination
from postharbor.llm.exact_dedup import find_exact_duplicates
from postharbor.llm.extraction import TextExtractor
from postharbor.llm.language_model import score_documents
from postharbor.llm.minhash import MinHash
from postharbor.llm.mixing import mix_sources
from postharbor.llm.near_dedup import find_near_duplicates
from postharbor.llm.quality import QualityModel
from postharbor.llm.secret_scan import BASE_RULES, SecretScanner
from postharbor.llm.substring_dedup import compute_repeat_removals
from postharbor.llm.warc import parse_page_id, read_archives, write_archives
from postharbor.sources.tables import read_table
from postharbor.workspace import new_scratch_path

LABEL_FOLDS, HELD_OUT_LABEL_FOLD = 5, 0
TEXT_FOLDS, HELD_OUT_TEXT_FOLD = 7, 2
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = [1.0, 2.0, 4.0]


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir, with_payloads=False).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy, duplicate group size and text digest."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.ToxicityModel.fit(docs, _read_training_labels(spark, data_dir))
    scored = docs.select("doc_id", model.assess().alias("found")).select(
        "doc_id", "found.*"
    )
    return scored.select(
        *_prediction_columns(toxicity.DEFAULT_THRESHOLD),
        F.to_json("sentences").alias("offending_sentences"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group: texts linked, directly or transitively, by 80% bigram overlap."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match the benchmark, and the benchmark items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source 1, 2 or 4 by the checksum of its name, regardless of size."""
    tier = F.zeroifnull(assign_fold(len(SOURCE_WEIGHTS), "source")).cast("int")
    return mix_sources(
        read_table(spark, data_dir, "documents"), F.get(F.lit(SOURCE_WEIGHTS), tier)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    model = QualityModel.fit(docs, _read_training_labels(spark, data_dir))
    return docs.select("doc_id", model.score().alias("score")).select(
        *_prediction_columns(QUALITY_THRESHOLD)
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", TextExtractor.fit().main_text().alias("text")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base rules and spans for all rules."""

    def format_spans(findings_col: str) -> Column:
        spans = F.transform(
            findings_col,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", SecretScanner().findings().alias("findings")
    )
    docs = docs.withColumn(
        "base", F.filter("findings", lambda finding: finding["kind"].isin(base_kinds))
    )
    digest = F.sha2(format_spans("base"), 256).alias("base_sha256")
    return docs.select(
        "doc_id",
        *map(count_findings, base_kinds),
        digest,
        format_spans("findings").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the context tree and unigram models, trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(TEXT_FOLDS) == HELD_OUT_TEXT_FOLD
    scores = score_documents(docs, ~held_out)
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "bits_per_byte",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of repeated 400-byte substrings; return per-document counts and a digest of the remainder."""
    removals = compute_repeat_removals(
        read_table(spark, data_dir, "documents"), keep_first=False
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return removals.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def get_expected_sql(query: Callable[[SparkSession, str], DataFrame]) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has none. The SQL reads views named after the tables."""
    sql_file = resources.files(__package__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(
        assign_fold(LABEL_FOLDS) != HELD_OUT_LABEL_FOLD
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    held_out = (assign_fold(LABEL_FOLDS) == HELD_OUT_LABEL_FOLD).alias("held_out")
    return [
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    ]
