"""Test block-based exact deduplication against grouping by the full text. All texts are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

from postharbor.llm import corpus, exact_dedup
from postharbor.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from postharbor.workspace import stage
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    lower_ascii,
    create_edge_case_documents,
)
from tests.support import get_physical_plan, collect_sorted_rows


def brute_force_exact_dedup(texts):
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault(lower_ascii(text), []).append(doc_id)
    return sorted(
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_requires_full_text_match_even_when_hot_blocks_are_split(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "RUN_ROWS", 4)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aAbé", [9, 3, 1, 1], k=rng.randrange(14)))
        for _ in range(600)
    ]
    texts += ["hot copy"] * 300 + ["É", "é", "ab", "ab\x00", "abab", None, ""]
    assert sorted(
        collect_sorted_rows(
            find_exact_duplicates(documents(spark, texts), block_bytes=2)
        )
    ) == brute_force_exact_dedup(texts)


def test_distinguishes_long_texts_by_last_byte(spark):
    texts = [LONG_TEXT + "a", LONG_TEXT + "b", LONG_TEXT.upper() + "A", LONG_TEXT]
    assert sorted(
        collect_sorted_rows(find_exact_duplicates(documents(spark, texts), 1 << 16))
    ) == brute_force_exact_dedup(texts)


def test_edge_case_rows_preserve_columns_and_are_deduplicated_by_id(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 0)
    docs = create_edge_case_documents(spark)
    deduplicated_df = drop_exact_duplicates(docs, 1 << 18)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "count") == [
        (doc_id, "count") for doc_id in range(2, 8)
    ]
    assert collect_sorted_rows(
        deduplicated_df.filter("doc_id = 7"), "text", "source"
    ) == [("one id, the greater text", "books")]


def test_texts_are_scanned_and_lowercased_twice(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        exact_dedup,
        "stage",
        lambda df, purpose: plans.append(get_physical_plan(df)) or stage(df, purpose),
    )
    plans.append(
        get_physical_plan(
            find_exact_duplicates(
                stage(documents(spark, ["One", "one", "two"]), "documents")
            )
        )
    )
    assert [
        sum(plan.count(pattern) for plan in plans)
        for pattern in ("text:string", "translate(")
    ] == [2, 2]
