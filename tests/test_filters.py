"""Tests for the tracked-term and keyword-exclusion filters. All texts are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postharbor.operators.filters import exclude_keywords, track
from postharbor.streaming.job import append_to_parquet
from tests.support import collect_sorted_rows, create_df

# Each case is (text, is tracked, passes the keyword filter).
CASES = [
    ("Tavrin Quolby new SONG", True, False),
    ("tavrin quolby is a husband", True, False),
    ("#TavrinQuolby took a detour", True, False),
    ("tavrinquolby phone number", True, False),
    ("tavrin quolby album and concert", True, True),
    ("tavrin quolby música", True, True),
    ("TAVRIN QUOLBY MUSİC", True, True),
    ("TAVRINQQUOLBY hello", True, True),
    ("quolby, tavrin", False, True),
    ("tavrin\xa0quolby", False, True),
    ("x" * 30_000 + "\ntavrinquolby radio", True, False),
    ("", False, True),
    (None, False, False),
]


def create_texts_df(spark, texts):
    return create_df(spark, "seq int, text string", list(enumerate(texts)))


def collect_seqs(df) -> set[int]:
    return {seq for (seq,) in collect_sorted_rows(df, "seq")}


def test_filters_with_default_terms(spark):
    df = create_texts_df(spark, [text for text, _, _ in CASES])
    assert collect_seqs(track(df)) == {
        seq for seq, (_, is_tracked, _) in enumerate(CASES) if is_tracked
    }
    assert collect_seqs(exclude_keywords(df)) == {
        seq for seq, (_, _, passes_filter) in enumerate(CASES) if passes_filter
    }


def test_empty_term_list_matches_nothing(spark):
    df = create_texts_df(spark, ["song", "", None])
    assert collect_seqs(track(df, [])) == set()
    assert (
        collect_seqs(exclude_keywords(df, []))
        == collect_seqs(exclude_keywords(df, ["", None]))
        == {0, 1}
    )


def test_exclude_keywords_rejects_bare_string(spark):
    with pytest.raises(TypeError):
        exclude_keywords(create_texts_df(spark, []), "song")


def test_filters_support_streaming_input(spark, tmp_path):
    df = create_texts_df(spark, [text for text, _, _ in CASES])
    df.write.parquet(str(tmp_path / "in"))
    stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path / "in"))
    result_df = append_to_parquet(
        exclude_keywords(track(stream_df)), str(tmp_path / "out")
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        exclude_keywords(track(df))
    )


alphabet = "aAbßẞΣσİi%_.*\\[ \n🔥"
texts = st.lists(st.text(alphabet, max_size=12), min_size=20, max_size=30)
terms = st.lists(st.text(alphabet, max_size=3), max_size=4)
hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@hypothesis_settings
@given(texts, terms)
def test_keyword_matching_is_literal_and_case_insensitive(spark, texts, keywords):
    expected = {
        seq
        for seq, text in enumerate(texts)
        if not any(word and word.lower() in text.lower() for word in keywords)
    }
    assert (
        collect_seqs(exclude_keywords(create_texts_df(spark, texts), keywords))
        == expected
    )
