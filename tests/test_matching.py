"""Tests comparing ``TermMatcher`` with a brute-force substring search. All texts are synthetic."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from postharbor.operators import matching
from postharbor.operators.matching import TermMatcher
from postharbor.streaming.job import append_to_parquet
from tests.support import collect_sorted_rows, create_df


def create_texts_df(spark, texts):
    return create_df(spark, "seq int, text string", list(enumerate(texts)))


def create_matcher(spark, terms):
    return TermMatcher(create_df(spark, "term string", [(term,) for term in terms]))


def assert_matches_brute_force(spark, texts, terms):
    matches_df = create_matcher(spark, terms).matches(
        create_texts_df(spark, texts), F.col("text")
    )
    unique_terms = set(filter(None, terms))
    expected = [
        (seq, term)
        for seq, text in enumerate(texts)
        if text
        for term in unique_terms
        if term in text
    ]
    assert collect_sorted_rows(matches_df, "seq", "term") == sorted(expected, key=repr)


@pytest.mark.parametrize("sieve_rows", [matching.SIEVE_ROWS, 1])
def test_terms_match_once_at_any_length_and_offset_even_with_saturated_prefilter(
    spark, monkeypatch, sieve_rows
):
    monkeypatch.setattr(matching, "SIEVE_ROWS", sieve_rows)
    rng = random.Random(sieve_rows)
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ("ab", "aAßΣİ%_.*\\[ \n\0🔥")
        for size in range(60)
    ]
    terms = [
        text[start:][: rng.randint(1, 40)]
        for text in texts
        for start in (0, rng.randrange(9), len(text) // 2)
    ]
    assert_matches_brute_force(
        spark, [*texts, None], [*terms, *terms[:9], "absent", texts[-1] + "a", None]
    )


def test_matches_100k_terms_with_common_prefix(spark):
    terms = [f"https://example.org/accounts/{i}" for i in range(100_000)]
    texts = [f"see {terms[i * 997]}, not {terms[0][:-1]}x" for i in range(100)]
    assert_matches_brute_force(spark, texts, terms)
    assert create_matcher(spark, terms)._beginnings.bits.count() == 8 * 5


def test_handles_long_text_with_dense_matches(spark):
    assert_matches_brute_force(
        spark, ["a" * 1_000_000 + "b"], ["a", "a" * 20, "aab", "ba"]
    )


def test_late_matches_do_not_rescan_long_text(spark):
    start_time = time.monotonic()
    assert_matches_brute_force(
        spark,
        ["x" * 1_000_000 + "a" * 500_000 + "x" * 1_000_000],
        ["a", "xa", "ax", "b"],
    )
    assert time.monotonic() - start_time < 60


def test_repeated_term_is_deduplicated_regardless_of_distance(spark, monkeypatch):
    monkeypatch.setattr(matching, "REACHES", (2, 8))
    texts = [f"éa{'x' * gap}éa{'y' * tail}" for gap in range(14) for tail in (0, 1, 12)]
    assert_matches_brute_force(spark, texts, ["é", "éa", "aéa", "xx", "y"])


def test_extra_columns_are_preserved_and_empty_term_table_matches_nothing(spark):
    rules_df = create_df(
        spark,
        "term string, topic string",
        [("cat", "pets"), ("cat", "memes"), ("", "all")],
    )
    texts_df = create_texts_df(spark, ["cat and cat", "Cat", "", None])
    matches_df = TermMatcher(rules_df).matches(texts_df, F.col("text"))
    assert set(matches_df.columns) == {"seq", "text", "term", "topic"}
    assert collect_sorted_rows(matches_df, "seq", "topic") == [
        (0, "memes"),
        (0, "pets"),
    ]
    assert collect_sorted_rows(
        TermMatcher(rules_df).without_matches(texts_df, F.lower("text"), "seq"), "seq"
    ) == [(2,), (3,)]
    assert (
        TermMatcher(rules_df.limit(0))
        .without_matches(texts_df, F.col("text"), "seq")
        .count()
        == 4
    )


def test_matcher_supports_streaming_input(spark, tmp_path):
    texts_df = create_texts_df(spark, ["a band on tour", "nothing"])
    texts_df.write.parquet(str(tmp_path / "in"))
    stream_df = spark.readStream.schema(texts_df.schema).parquet(str(tmp_path / "in"))
    matches_df = append_to_parquet(
        create_matcher(spark, ["band", "tour"]).matches(stream_df, F.col("text")),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(matches_df, "seq", "term") == [(0, "band"), (0, "tour")]
