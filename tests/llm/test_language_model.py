"""Test the context tree and unigram models against pure-Python references. All texts are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from postharbor.llm import context_tree, language_model, token_sums
from postharbor.llm.language_model import score_documents
from postharbor.workspace import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS_BY_ID,
    documents,
    lower_ascii,
    create_edge_case_documents,
    generate_prose,
    tokenize_words,
)
from tests.support import get_physical_plan, collect_sorted_rows, create_df

TEXTS = [generate_prose(seed, 12, 30) for seed in range(20)] + [
    "abracadabra " * 40,
    "ABRA été",
    "",
    None,
    "Ωmega\x00",
    "zz",
]
BASELINE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def trains():
    return F.col("doc_id") % 3 != 0


def iter_bit_contexts(text, depth):
    """Yield (path, bit) for each bit of the text, with the path's context nodes ordered root first."""
    data = b"\xff" * depth + lower_ascii(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index, bit in enumerate(bits):
            yield [
                (bits[:bit_index], data[offset - length : offset])
                for length in range(depth + 1)
            ], bit


class ReferenceContextTree:
    """Textbook sequential context tree weighting (CTW), which updates one path per bit."""

    def __init__(self):
        self.counts = Counter()
        self.estimated = Counter()
        self.children = Counter()
        self.weighted = Counter()

    def step(self, path, bit, learn):
        delta = None
        for node in reversed(path):
            probability = (self.counts[node, bit] + 0.5) / (
                self.counts[node, "0"] + self.counts[node, "1"] + 1
            )
            estimated = weighted = self.estimated[node] + math.log(probability)
            children = self.children[node] + (delta or 0)
            if delta is not None:
                max_log = max(estimated, children)
                weighted = max_log + math.log(
                    (math.exp(estimated - max_log) + math.exp(children - max_log)) / 2
                )
            delta = weighted - self.weighted[node]
            if learn:
                self.counts[node, bit] += 1
                self.estimated[node], self.children[node], self.weighted[node] = (
                    estimated,
                    children,
                    weighted,
                )
        return delta


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(
    ("depth", "slots", "piece_rows"), [(2, 1 << 20, 1024), (4, 200, 3), (5, 200, 2)]
)
def test_context_tree_matches_sequential_reference(
    spark, monkeypatch, tiny_batches, depth, slots, piece_rows
):
    monkeypatch.setattr(token_sums, "BROADCAST_SLOTS", slots)
    monkeypatch.setattr(context_tree, "PIECE_ROWS", piece_rows)
    tree = ReferenceContextTree()
    for text in [text for doc_id, text in enumerate(TEXTS) if doc_id % 3]:
        for path, bit in iter_bit_contexts(text, depth):
            tree.step(path, bit, learn=True)
    expected = [
        sum(tree.step(*step, learn=False) for step in iter_bit_contexts(text, depth))
        / math.log(10)
        for text in TEXTS
    ]
    scores = sorted(
        collect_sorted_rows(
            score_documents(documents(spark, TEXTS), trains(), depth), "doc_id", "score"
        )
    )
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-8)


def reference_unigram_scores(texts_by_id, training_ids):
    tokens_by_id = {
        doc_id: [*tokenize_words(text), None] for doc_id, text in texts_by_id.items()
    }
    counts = Counter(token for doc_id in training_ids for token in tokens_by_id[doc_id])
    denominator = counts.total() + len(counts) + 1
    for doc_id, tokens in tokens_by_id.items():
        score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
        yield pytest.approx(
            (
                doc_id,
                len(tokens),
                sum(counts[token] > 0 for token in tokens),
                counts.total(),
                score,
            )
        )


def test_word_counts_are_exact_for_broadcast_and_joined_words(spark, monkeypatch):
    monkeypatch.setattr(token_sums, "BROADCAST_SLOTS", 50)
    expected = reference_unigram_scores(
        dict(enumerate(TEXTS)), [doc_id for doc_id in range(len(TEXTS)) if doc_id % 3]
    )
    assert sorted(
        collect_sorted_rows(
            score_documents(documents(spark, TEXTS), trains()), *BASELINE_COLUMNS
        )
    ) == list(expected)


def test_scores_edge_case_rows_with_empty_training_set(spark):
    scores = score_documents(
        create_edge_case_documents(spark), F.lit(None).cast("boolean")
    )
    assert collect_sorted_rows(scores, *BASELINE_COLUMNS) == list(
        reference_unigram_scores(EDGE_CASE_TEXTS_BY_ID, [])
    )
    expected = [
        (doc_id, len((text or "").encode()), pytest.approx(8))
        for doc_id, text in EDGE_CASE_TEXTS_BY_ID.items()
    ]
    assert collect_sorted_rows(scores, "doc_id", "n_bytes", "bits_per_byte") == expected


def test_both_models_share_two_text_scans(spark, monkeypatch):
    plans = []
    for module in (language_model, token_sums, context_tree):
        monkeypatch.setattr(
            module,
            "stage",
            lambda df, purpose: plans.append(get_physical_plan(df))
            or stage(df, purpose),
        )
    plans.append(
        get_physical_plan(
            score_documents(stage(documents(spark, TEXTS), "documents"), trains())
        )
    )
    assert sum(plan.count("text:string") for plan in plans) == 2


def test_skewed_context_is_processed_in_bounded_chunks(spark, monkeypatch):
    max_chunk_sizes = []
    original_by_pieces = context_tree._by_pieces

    def by_pieces_spy(df, *args):
        max_chunk_sizes.append(
            df.groupBy("piece")
            .agg(F.count("*").alias("rows"))
            .agg(F.max("rows"))
            .first()[0]
        )
        return original_by_pieces(df, *args)

    monkeypatch.setattr(context_tree, "_by_pieces", by_pieces_spy)
    tokens = [
        int.from_bytes(b"e " + bytes(suffix))
        for suffix in product(range(100), range(50), range(8))
    ]
    counts = create_df(
        spark, "token long, uses long, count long", [(token, 1, 1) for token in tokens]
    )
    bits = [
        code_length
        for code_length, in collect_sorted_rows(
            context_tree.code_lengths(stage(counts, "counts"), 4), "bits"
        )
    ]
    assert bits == pytest.approx([3] * len(tokens), abs=0.01)
    assert max(max_chunk_sizes) < 2 * context_tree.PIECE_ROWS
