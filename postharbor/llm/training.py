"""Build size-limited samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postharbor.llm.corpus import deduplicate_by_id, keep_ids
from postharbor.llm.texts import sanitize_text
from postharbor.workspace import stage


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return ``doc_id``, full ``text`` and ``label`` for up to ``max_rows`` documents and ``max_bytes`` of text.

    Documents are selected in order of their hashed id, so the sample does not depend on partitioning
    or row order. Null labels and labels for unknown ids are ignored. An id with conflicting labels
    is labelled 1, and an id with several texts uses the lexicographically greatest.
    """
    doc_labels = _aggregate_binary_labels(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi"), label_col
    )
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    sampled_labels = F.broadcast(doc_labels.orderBy(*sort_keys).limit(max_rows))
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    sample = stage(
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")),
        "labelled-sample",
    )

    sizes = sample.select("doc_id", F.octet_length("text").alias("bytes")).filter(
        F.col("bytes") <= max_bytes
    )
    cumulative_sizes = sizes.withColumn(
        "so_far", F.sum("bytes").over(Window.orderBy(*sort_keys))
    )
    return sample.join(
        F.broadcast(cumulative_sizes.filter(F.col("so_far") <= max_bytes)),
        "doc_id",
        "left_semi",
    )


def deduplicate_labels_by_text(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return one label per distinct lowercased text, keyed by the smallest labelled ``doc_id`` with that text.

    The label is chosen by majority vote, with ties resolved to 1. Duplicates are matched by a digest,
    which is computed only for labelled documents.
    """
    doc_labels = stage(_aggregate_binary_labels(labels, label_col), "verdicts")
    digest = F.unhex(F.sha2(F.lower(sanitize_text("text")), 256)).alias("digest")
    digests = deduplicate_by_id(
        keep_ids(docs.select("doc_id", "text"), doc_labels)
    ).select("doc_id", digest)
    by_digest = digests.join(doc_labels, "doc_id").groupBy("digest")
    return by_digest.agg(
        F.min("doc_id").alias("doc_id"),
        (F.avg("label") >= 0.5).cast("int").alias(label_col),
    ).drop("digest")


def _aggregate_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    non_null_labels = labels.filter(F.col(label_col).isNotNull())
    return non_null_labels.groupBy("doc_id").agg(
        F.max((F.col(label_col).cast("int") != 0).cast("int")).alias("label")
    )
