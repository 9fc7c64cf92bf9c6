"""Test near-duplicate detection against a brute-force all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from postharbor.llm import near_dedup
from postharbor.llm.components import connected_components
from postharbor.llm.minhash import MinHash, ShingleSets, filter_candidate_pairs
from postharbor.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from postharbor.workspace import stage
from tests.llm.corpora import (
    documents,
    create_edge_case_documents,
    generate_prose,
    tokenize_words,
)
from tests.support import collect_sorted_rows, create_df


def shingles(text, width):
    words = tokenize_words(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def reference_connected_components(nodes, edges):
    component = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component[left] | component[right]
        component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}


def brute_force_near_dedup(texts, width):
    sets = [shingles(text, width) for text in texts]
    edges = [
        (left, right)
        for left, right in combinations(range(len(texts)), 2)
        if sets[left]
        and 100 * len(sets[left] & sets[right]) >= 80 * len(sets[left] | sets[right])
    ]
    component = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(sets[doc_id]), component[doc_id], component[doc_id] == doc_id)
        for doc_id in component
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block_texts", [4, 256])
def test_clusters_near_threshold_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_texts
):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block_texts)
    rng = random.Random(2)
    base = generate_prose(1, 100)
    chain = [generate_prose(2, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 5, rng))
    texts = (
        [apply_random_edits(base, rng.randint(2, 6), rng) for _ in range(150)]
        + chain
        + [base.upper() + " x y z w v"] * 40
    )
    texts += [
        f"{generate_prose(3, 70)} {generate_prose(seed, rng.randint(5, 30))}"
        for seed in range(10, 70)
    ]
    texts += [
        "a b c d e f",
        "a b c d e",
        "a b c d",
        "one",
        "ONE\n",
        "É",
        "é",
        None,
        "",
        " ",
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(documents(spark, texts), MinHash(shingle_words=2))
    assert sorted(collect_sorted_rows(result_df)) == brute_force_near_dedup(texts, 2)


def test_verification_input_scales_linearly_for_templated_pages_without_missing_duplicates(
    spark, monkeypatch
):
    def verify_spy(candidates_df, *args):
        candidates_df = stage(candidates_df, "counted")
        candidate_counts[-1] += candidates_df.count()
        return original_verify(candidates_df, *args)

    original_verify = near_dedup._verify
    candidate_counts = []
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    for num_pages in (300, 600):
        texts = [
            f"{generate_prose(0, 170, 10**9)} {generate_prose(seed, 30, 10**9)}"
            for seed in range(1, num_pages)
        ]
        texts += [
            f"{generate_prose(0, 170, 10**9)} {generate_prose(seed, 18, 10**9)}"
            for seed in (5000, 5001)
        ] + [f"{texts[7]} more"]
        candidate_counts.append(0)
        result_df = find_near_duplicates(
            documents(spark, texts), MinHash(shingle_words=2)
        )
        assert sorted(collect_sorted_rows(result_df)) == brute_force_near_dedup(
            texts, 2
        )
    assert candidate_counts[1] < 2.3 * candidate_counts[0]


def test_edge_case_rows_preserve_columns_and_blank_texts_are_not_duplicates(spark):
    docs = create_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in range(1, 8)
    ]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        create_df(spark, "left bigint, right bigint", edges)
    )
    assert dict(collect_sorted_rows(result_df)) == {
        node: component for node, component in expected.items() if node != component
    }


@given(
    st.lists(st.text("abAé \n\xa0", max_size=20), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_set_sizes_and_overlaps_are_exact(texts, width):
    sets = ShingleSets(pa.array(texts), width)
    expected = [shingles(text, width) for text in texts]
    assert sets.sizes.tolist() == list(map(len, expected))
    assert sets.overlaps(0, np.arange(len(texts))).tolist() == [
        len(expected[0] & other) for other in expected
    ]


def test_signature_is_independent_of_batch():
    single, batched = (
        MinHash().sketch(pa.array(texts))
        for texts in (
            [generate_prose(1, 50)],
            ["", generate_prose(2, 9), generate_prose(1, 50)],
        )
    )
    assert single[0] == batched[2]


def test_required_matches_is_minimum_where_posterior_reaches_miss_probability():
    similarity = (np.arange(200_000) + 0.5) / 200_000

    def posterior_above_threshold(matches, num_compared):
        density = similarity**matches * (1 - similarity) ** (num_compared - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    for num_compared, min_matches in MinHash(miss_probability=0.01).required_matches():
        assert (
            posterior_above_threshold(min_matches - 1, num_compared)
            < 0.01
            <= posterior_above_threshold(min_matches, num_compared)
        )


@pytest.mark.parametrize(("shared", "survivors"), [(160, 300), (80, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    minhash = MinHash(shingle_words=1)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + 180))
        for start in (0, 180 - shared)
        for pair in range(300)
    ]
    signatures = minhash.signatures(minhash.sketch(pa.array(texts)).field("signature"))
    assert math.isclose(
        (signatures[:300] == signatures[300:]).mean(),
        shared / (360 - shared),
        abs_tol=0.01,
    )
    retained_pairs = filter_candidate_pairs(
        signatures, np.arange(300), np.arange(300, 600), minhash.required_matches()
    )
    assert len(retained_pairs) == survivors
