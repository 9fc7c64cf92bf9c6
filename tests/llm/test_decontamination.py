"""Test benchmark n-gram matching against a brute-force search. All texts and benchmark items are synthetic."""

from __future__ import annotations

import random
import re

from postharbor.llm import decontamination
from postharbor.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_benchmark_spans,
)
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    lower_ascii,
    create_edge_case_documents,
    generate_prose,
)
from tests.support import get_physical_plan, collect_sorted_rows, create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(texts, items, window_words):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    windows = [
        (item_id, tokenize(text)[start : start + window_words])
        for item_id, text in items
        if tokenize(text)
        for start in range(max(len(tokenize(text)) - window_words + 1, 1))
    ]
    for doc_id, text in enumerate(map(tokenize, texts)):
        matches = [
            (item_id, start, len(w))
            for item_id, w in windows
            for start in range(len(text))
            if text[start : start + len(w)] == w
        ]
        hit_positions = {
            pos for _, start, length in matches for pos in range(start, start + length)
        }
        item_ids = sorted(
            {str(item_id) for item_id, _, _ in matches if item_id is not None}
        )
        yield doc_id, len(text), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(text)


def test_finds_windows_of_any_length_across_segments_with_saturated_hash_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", 5)
    monkeypatch.setattr(decontamination, "HASH_SLOTS", 1)
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(["a ", "B-", "c,\n", "é_", "É "], k=rng.randrange(60)))
        for _ in range(200)
    ]
    items = [
        (9, "a b c a b c"),
        (10, "A B C A"),
        (10, "c c é"),
        (None, "é é é É"),
        (11, "É É"),
    ]
    items += [(12, "..."), (13, None), (14, texts[0]), (14, texts[0])]
    result_df = find_contamination(
        documents(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, items),
        window_words=4,
    )
    assert sorted(collect_sorted_rows(result_df.drop("spans"))) == list(
        brute_force_contamination(texts, items, 4)
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = generate_prose(1, 13, 10**9)
    docs = documents(
        spark,
        [
            f"{item} {generate_prose(2, 247)}",
            f"{item} {generate_prose(2, 248)}",
            item.rpartition(" ")[0],
        ],
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, [(1, item)])),
        "doc_id",
    ) == [(1,), (2,)]


def test_removes_benchmark_spans_and_preserves_remaining_text(spark):
    docs = documents(
        spark,
        [
            "  «Q» What IS two, plus two? Four!\nwhat is two",
            "what is two",
            "Clean.",
            None,
        ],
    )
    cleaned_df = remove_benchmark_spans(
        docs,
        create_df(spark, BENCHMARK_SCHEMA, [(1, "what is two plus two")]),
        window_words=3,
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (0, "  «Q» Four!\n"),
        (1, ""),
        (2, "Clean."),
        (3, None),
    ]


def test_handles_edge_case_rows_and_empty_benchmark(spark):
    docs = create_edge_case_documents(spark)
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(1, LONG_TEXT[-400:]), (2, "same")])
    result_df = find_contamination(docs, benchmark)
    assert collect_sorted_rows(
        result_df.filter("n_hit > 0"), "doc_id", "n_words", "contaminated"
    ) == [(4, 60_000, False), (6, 3, True)]
    assert (
        drop_contaminated(docs, benchmark).columns
        == remove_benchmark_spans(docs, benchmark).columns
        == docs.columns
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark.limit(0)), "doc_id"
    ) == [(doc_id,) for doc_id in range(1, 8)]


def test_scans_corpus_once_and_broadcasts_only_the_two_hash_sets(
    spark, tmp_path, as_if_large
):
    documents(spark, [generate_prose(1, 20), generate_prose(2, 20)]).write.parquet(
        str(tmp_path / "corpus")
    )
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(1, generate_prose(1, 15))])
    result_df = find_contamination(
        spark.read.parquet(str(tmp_path / "corpus")), benchmark
    )
    plan = get_physical_plan(result_df)
    assert plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1
    assert re.findall(r"BroadcastExchange\nInput \[\d\]: \[(\w+)#", plan) == [
        "slot",
        "slot",
    ]
    assert collect_sorted_rows(result_df, "doc_id", "n_hit") == [(0, 15), (1, 0)]
