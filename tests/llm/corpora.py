"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "count",
    "row",
    "key",
    "score",
    "kept",
    "words",
    "spans",
    "value",
    "hash",
    "copy",
    "rows",
    "a.b",
)
LONG_TEXT = " ".join(f"w{i % 5003}x{i % 7}" for i in range(60_000))
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n", "web"),
    (4, LONG_TEXT, "books"),
    (5, "Größe ÉTÉ İ 🙂\x00 end", "web"),
    (6, "twice the same", "web"),
    (6, "twice the same", "web"),
    (7, "one id, a lesser text", "web"),
    (7, "one id, the greater text", "books"),
    (None, "no id", "web"),
    (None, None, None),
]
EDGE_CASE_TEXTS_BY_ID = {
    doc_id: text for doc_id, text, _ in EDGE_CASE_ROWS if doc_id is not None
}


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, with sequential ids starting at 0."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
    ).repartition(3)


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with the ``CONFLICTING_COLUMNS`` added."""
    return create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_prose(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocab_size)}" + "." * (i % 9 == 8) for i in range(num_words)
    )


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def tokenize_words(text: str | None) -> list[bytes]:
    """Lowercase the text and split it on ASCII whitespace."""
    return lower_ascii(text).encode().split()
