"""Tests for periodic run detection against a brute-force reference. All texts are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from postharbor.llm.periodic import RunFinder, strongest_run
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_prose,
)
from tests.support import collect_sorted_rows


def reference_runs(words, min_words=24, min_repeats=3):
    """Return the start, length and smallest period of each run, sorted by start and then period."""
    vocabulary = {}
    token_ids = np.array(
        [vocabulary.setdefault(word, len(vocabulary)) for word in words]
    )
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = token_ids[period:] == token_ids[:-period]
        spans = np.flatnonzero(np.diff(matches, prepend=False, append=False)).reshape(
            -1, 2
        ) + [0, period]
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(min_words, min_repeats * period)
        ].tolist():
            period_by_span.setdefault((start, end - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words, runs):
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return b" ".join(
        word for index, word in enumerate(words) if index not in dropped
    ).decode()


def reference_remove_loops(text):
    runs = reference_runs(text.encode().split())
    tokens = re.findall(rb"\s*+\S+|\s+", text.encode())
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return b"".join(
        token for index, token in enumerate(tokens) if index not in dropped
    ).decode()


def generate_nested_repeats(rng, depth):
    """Generate a list of words with nested repeats that are often truncated or interrupted."""
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * rng.choice([1, 3, 4, 5, 13, 40]))[rng.randrange(len(unit)) :][
        :700
    ] + ["x"] * rng.randrange(2)


def assert_matches_reference_runs(rows, finder):
    for text, result in rows:
        words = (text or "").encode().split()
        runs = reference_runs(words, finder.min_words, finder.min_repeats)
        assert (list(map(tuple, result.runs)), result.collapsed) == (
            runs,
            reference_collapse(words, runs),
        )


@pytest.mark.parametrize(
    "finder", [RunFinder(), RunFinder(1), RunFinder(10, 4), RunFinder(46)]
)
def test_nested_and_overlapping_runs(spark, finder):
    rng = random.Random(finder.min_words)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 1500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [" ".join(generate_nested_repeats(rng, 4)) for _ in range(400)] + [
        " ".join(word) for word in fibonacci
    ]
    texts += [
        " ".join((("a" * length + "b") * 5)[offset:][: 3 * length + 3])
        for length in (20, 63)
        for offset in range(length)
    ]
    assert_matches_reference_runs(
        documents(spark, texts).select("text", finder.collapse()).collect(), finder
    )


def test_thresholds_are_exact_and_runs_do_not_span_documents(spark):
    ten_words = generate_prose(1, 10, 10**9).split()
    texts = [
        "a " * 23,
        "a " * 24,
        "a " * 23,
        " ".join(ten_words * 3),
        " ".join((ten_words * 3)[1:]),
        "a A " * 12,
        "a\xa0a\t" * 24,
    ]
    rows = (
        documents(spark, texts)
        .orderBy("doc_id")
        .coalesce(1)
        .select(RunFinder().runs())
        .collect()
    )
    expected = [[], [(0, 24, 1)], [], [(0, 30, 10)], [], [(0, 24, 2)], [(0, 24, 1)]]
    assert [list(map(tuple, runs)) for (runs,) in rows] == expected


def test_strongest_run_ranks_by_exact_ratio_then_position(spark):
    texts = [
        "a b " * 24 + "c " * 24,
        "a b c " * 3001 + "a d " + "e f " * 3001 + "e",
        "none",
    ]
    runs_df = documents(spark, texts).select("doc_id", RunFinder().runs().alias("runs"))
    strongest_df = runs_df.select(
        "doc_id", strongest_run("runs")["period"].alias("period")
    )
    assert collect_sorted_rows(strongest_df) == [(0, 2), (1, 2), (2, None)]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    finder = RunFinder()
    rows = docs.withColumn("found", finder.collapse()).select("text", "found").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_matches_reference_runs(rows, finder)
    assert docs.limit(0).select(finder.collapse()).collect() == []


def test_loop_removal_preserves_all_other_bytes(spark):
    rng = random.Random(5)
    separators = [" ", " ", "\n", "\r\n\t", "é  "]
    texts = [
        "".join(
            rng.choice(separators[:-1]) + word + "ß"
            for word in generate_nested_repeats(rng, 4)
        )
        for _ in range(200)
    ]
    texts = [text + rng.choice(["", *separators]) for text in texts] + [
        text for _, text, _ in EDGE_CASE_ROWS
    ]
    looping_text = "  Title\n\n" + "ha ha! " * 20 + "\n\tthe end\n"
    docs = documents(spark, [*texts, looping_text])
    cleaned_col = RunFinder().without_loops()
    actual = dict(docs.select("text", cleaned_col).collect())
    assert actual.pop(looping_text) == "  Title\n\nha ha! \n\tthe end\n"
    assert actual == {text: reference_remove_loops(text or "") for text in texts}
    assert (
        documents(spark, [None]).select(cleaned_col).first()[0] == ""
        and docs.limit(0).select(cleaned_col).collect() == []
    )


def test_collapses_million_word_run(spark):
    (result,) = (
        documents(spark, ["start " + "again and " * 500_000])
        .select(RunFinder().collapse())
        .first()
    )
    assert (list(map(tuple, result.runs)), result.collapsed) == (
        [(1, 1_000_000, 2)],
        "start again and",
    )
