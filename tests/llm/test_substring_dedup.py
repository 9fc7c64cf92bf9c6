"""Tests for substring deduplication against a brute-force sliding-window reference. All texts are synthetic."""

from __future__ import annotations

import random
import re
import subprocess
import sys
from collections import Counter
from itertools import product

import pytest
from pyspark import cloudpickle

from postharbor.llm import substring_dedup
from postharbor.llm.anchors import AnchorSelector, suspects
from postharbor.llm.substring_dedup import compute_repeat_removals, remove_repeats
from postharbor.workspace import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS_BY_ID,
    documents,
    create_edge_case_documents,
    generate_prose,
)
from tests.support import collect_sorted_rows, create_df


def reference_substring_dedup(texts_by_id, min_bytes=400, keep_first=True):
    """Return the byte length, removed spans and kept bytes of each document, keyed by id."""
    texts = {
        doc_id: (text or "").encode() for doc_id, text in sorted(texts_by_id.items())
    }

    def hash_windows(text):
        return (
            hash(text[start : start + min_bytes])
            for start in range(len(text) - min_bytes + 1)
        )

    counts = Counter(
        window_hash for text in texts.values() for window_hash in hash_windows(text)
    )
    seen = set()
    result = {}
    for doc_id, text in texts.items():
        removal_mask = bytearray(len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            if window_hash in seen if keep_first else counts[window_hash] > 1:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window_hash)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result[doc_id] = (
            len(text),
            [match.span() for match in re.finditer(b"\1+", removal_mask)],
            kept_bytes,
        )
    return result


def collect_dedup_results(removals_df):
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in removals_df.collect()
    }


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_duplicates_shared_passages_and_loops_at_default_min_bytes(
    spark, keep_first
):
    passage = generate_prose(0, 200)
    long_text = generate_prose(1, 20_000)
    delimiters = {399: "!", 400: "?", 401: "#", 700: "&"}
    texts = [
        delimiter.join(
            [generate_prose(size, 70), passage[:size], generate_prose(2 * size, 70)]
        )
        for size, delimiter in delimiters.items()
    ]
    texts += [
        passage,
        long_text,
        long_text[:50_000] + "edit" + long_text[50_000:],
        generate_prose(2, 300),
        generate_prose(2, 300),
        "short",
        "short",
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        "x" * 5000,
        "é🙂" * 900 + "end",
        "start" + "é🙂" * 70,
        generate_prose(3, 30) * 9,
    ]
    texts += [
        generate_prose(4, 150)[:300],
        generate_prose(4, 150)[300:600],
        generate_prose(4, 150),
    ]
    actual = collect_dedup_results(
        compute_repeat_removals(documents(spark, texts), keep_first=keep_first)
    )
    assert actual == reference_substring_dedup(
        dict(enumerate(texts)), keep_first=keep_first
    )
    assert [bool(actual[doc_id][1]) for doc_id in (0, 7, 8, 19)] == [
        False,
        not keep_first,
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("min_bytes", "keep_first"),
    [(1, True), (7, False), (16, True), (16, False), (40, True)],
)
def test_finds_matches_across_chunk_boundaries(
    spark, monkeypatch, min_bytes, keep_first
):
    monkeypatch.setattr(substring_dedup, "STRETCH_ROWS", 16)
    rng = random.Random(min_bytes)
    parts = [
        "".join(rng.choices("ab\0", k=rng.randint(1, min_bytes))) for _ in range(9)
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(150)]
    texts += [f"{left}{parts[0]}{right}" for left, right in product(parts, parts)] + [
        part * 30 for part in parts
    ]
    removals_df = compute_repeat_removals(
        documents(spark, texts), min_bytes, keep_first
    )
    assert collect_dedup_results(removals_df) == reference_substring_dedup(
        dict(enumerate(texts)), min_bytes, keep_first
    )


def test_passage_in_every_document_spans_many_chunks_and_converges_in_few_passes(
    spark, monkeypatch
):
    stage_calls = []
    monkeypatch.setattr(substring_dedup, "STRETCH_ROWS", 128)
    monkeypatch.setattr(
        substring_dedup,
        "stage",
        lambda df, purpose: stage_calls.append(purpose) or stage(df, purpose),
    )
    texts = [
        f"{generate_prose(seed, 20)} {generate_prose(0, 120)} {generate_prose(-seed, 25, 10**6)}"
        for seed in range(1, 900)
    ]
    assert collect_dedup_results(
        compute_repeat_removals(documents(spark, texts))
    ) == reference_substring_dedup(dict(enumerate(texts)))
    assert 2 <= len(stage_calls) <= 4


def test_long_loop_and_unique_text_produce_few_candidate_suffixes(spark):
    texts_df = create_df(
        spark,
        "doc_id bigint, bytes binary",
        [(1, b"ab" * 500_000), (2, generate_prose(0, 9000).encode())],
    )
    ((doc_id, anchors, loops),) = suspects(texts_df, AnchorSelector(400)).collect()
    assert (doc_id, len(loops)) == (1, 1) and len(anchors) < 6


def test_task_unpickles_without_library_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        substring_dedup._BackwardSweep(AnchorSelector(400), True, 16, True)
    )
    command = [
        sys.executable,
        "-E",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(command, input=pickled_task, cwd=tmp_path, check=True)


def test_removal_does_not_split_multibyte_characters(spark):
    texts = ["äthe same wordsé", "Ĥthe same wordsè", "the same words"]
    actual = collect_sorted_rows(
        remove_repeats(documents(spark, texts), min_bytes=8), "doc_id", "text"
    )
    assert actual == [(0, texts[0]), (1, "Ĥè"), (2, "")]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    expected = reference_substring_dedup(EDGE_CASE_TEXTS_BY_ID)
    assert collect_dedup_results(compute_repeat_removals(docs)) == expected
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    expected_texts = {
        doc_id: kept_bytes.decode() for doc_id, (_, _, kept_bytes) in expected.items()
    }
    assert dict(
        collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ) == expected_texts | {1: None}
    assert (
        compute_repeat_removals(docs.limit(0)).count()
        == remove_repeats(docs.limit(0)).count()
        == 0
    )
