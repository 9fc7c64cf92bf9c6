"""Build a shuffled training mix from raw documents: toxicity filtering, deduplication and decontamination.

Each stage takes a session, the previous stage's output, and the directory that contains ``labels``
and ``benchmark``. All but the last return a subset of their input rows, unchanged and with all
columns. Every stage handles null, empty and very long texts as well as empty tables. The first stage
evaluates each row independently; later stages drop rows with a null id and count each id only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postharbor.llm.decontamination import drop_contaminated
from postharbor.llm.exact_dedup import drop_exact_duplicates
from postharbor.llm.mixing import mix_sources
from postharbor.llm.near_dedup import drop_near_duplicates
from postharbor.llm.toxicity import ToxicityModel, drop_toxic
from postharbor.sources.tables import read_table
from postharbor.workspace import stage


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop documents that score 0.5 or higher."""
    return drop_toxic(
        docs, ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by 80% overlap of five-word shingles and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their text covered by word 13-grams from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle the documents, weighting each source by the square root of its size."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs
