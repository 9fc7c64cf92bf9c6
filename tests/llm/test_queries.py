"""Tests for the corpus queries on a capture and on empty tables, and for the pipeline on synthetic cases."""

from __future__ import annotations

import base64
import hashlib
import html
import inspect
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from postharbor.llm import queries
from postharbor.llm.corpus import assign_fold
from postharbor.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel
from postharbor.sources.tables import read_table
from postharbor.workspace import stage
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    create_edge_case_documents,
    generate_prose,
)
from tests.llm.test_language_model import reference_unigram_scores
from tests.llm.test_secret_scan import reference_findings
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.support import (
    assert_same_result,
    get_capture_dir,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    create_df,
)

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    and not name.startswith("_")
}


def run_queries(spark, data_dir, queries_by_name):
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(
            zip(
                queries_by_name,
                pool.map(
                    lambda query: query(spark, data_dir).toArrow(),
                    queries_by_name.values(),
                ),
            )
        )


@pytest.fixture(scope="module")
def results(spark):
    return run_queries(spark, get_capture_dir("sf0.01"), QUERIES)


def column(table, name, key="doc_id"):
    """Return a column's values indexed by ``key``. ``table`` is an Arrow table or the name of a capture table."""
    columns = (
        pq.read_table(f"{get_capture_dir('sf0.01')}/{table}.parquet")
        if isinstance(table, str)
        else table
    ).to_pydict()
    return dict(zip(columns[key], columns[name], strict=True))


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if queries.get_expected_sql(query)]
)
def test_query_matches_reference_sql(results, name):
    assert_same_result(
        results[name],
        run_sql(queries.get_expected_sql(QUERIES[name]), get_capture_dir("sf0.01")),
    )


def test_warc_payload_digests_match_source_pages(results):
    pages = column("pages", "html", "page_id")
    digests = {
        page_id: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        for page_id, text in pages.items()
    }
    assert column(results["warc_round_trip"], "payload_digest", "page_id") == digests


def test_main_text_matches_article_content(results):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:h1|p)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = {
        page_id: extract_article(page)
        for page_id, page in column("pages", "html", "page_id").items()
    }
    assert column(results["page_main_texts"], "text", "page_id") == expected


def test_secret_digests_match_regex_reference(results):
    spans = {
        doc_id: ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in reference_findings(text)
        )
        for doc_id, text in column("documents", "text").items()
    }
    assert any(spans.values())
    expected = {
        doc_id: hashlib.sha256(serialized.encode()).hexdigest()
        for doc_id, serialized in spans.items()
    }
    assert column(results["secret_findings"], "base_sha256") == expected


def test_unigram_scores_and_held_out_bits_per_byte(results):
    texts = column("documents", "text")
    scores = results["language_model_scores"].sort_by("doc_id")
    rows = scores.select(
        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    ).to_pylist()
    train_ids = [doc_id for doc_id in texts if fold(doc_id, 7) != 2]
    assert [tuple(row.values()) for row in rows] == list(
        reference_unigram_scores(dict(sorted(texts.items())), train_ids)
    )
    held_out_bpb = sorted(
        scores.filter(scores["held_out"])["bits_per_byte"].to_pylist()
    )
    assert (
        len(held_out_bpb) == len(texts) - len(train_ids)
        and held_out_bpb[len(held_out_bpb) // 2] < 2.6
    )


def test_source_mix_matches_weighted_targets(results):
    chars_by_tier = Counter()
    for row in results["source_mix"].to_pylist():
        chars_by_tier[fold(row["source"], 3)] += len(row["text"])
    source_counts = Counter(
        fold(source, 3) for source in set(column("documents", "source").values())
    )
    targets = {
        tier: count * queries.SOURCE_WEIGHTS[tier]
        for tier, count in source_counts.items()
    }
    expected_shares = {
        tier: target / sum(targets.values()) for tier, target in targets.items()
    }
    assert {
        tier: size / chars_by_tier.total() for tier, size in chars_by_tier.items()
    } == pytest.approx(expected_shares, abs=0.06)


def test_repeated_passages_match_brute_force_reference(results):
    reference = reference_substring_dedup(column("documents", "text"), keep_first=False)
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in reference.items()
    ]
    assert [
        tuple(row.values())
        for row in results["repeated_passages"].sort_by("doc_id").to_pylist()
    ] == expected


@pytest.mark.parametrize(
    ("name", "label", "least"),
    [("toxicity_scores", "toxic", 0.94), ("quality_scores", "quality", 0.98)],
)
def test_held_out_accuracy(results, name, label, least):
    predicted = column(results[name], "predicted")
    held_out = column(results[name], "held_out")
    assert held_out == {doc_id: fold(doc_id, 5) == 0 for doc_id in held_out}
    is_correct = [
        predicted[doc_id] == true_label
        for doc_id, true_label in column("labels", label).items()
        if held_out[doc_id]
    ]
    assert sum(is_correct) / len(is_correct) >= least


def test_toxicity_recall_and_precision_with_five_fold_cross_validation(spark):
    docs, labels = (
        read_table(spark, get_capture_dir("sf0.1"), table)
        for table in ("documents", "labels")
    )

    def evaluate_fold(test_fold):
        model = ToxicityModel.fit(docs, labels.where(assign_fold(5) != test_fold))
        test_df = docs.join(labels.where(assign_fold(5) == test_fold), "doc_id")
        return Counter(
            collect_sorted_rows(
                test_df.withColumn(
                    "found", model.assess()["score"] >= DEFAULT_THRESHOLD
                ),
                "toxic",
                "found",
            )
        )

    with ThreadPoolExecutor(5) as pool:
        confusion_matrix = sum(pool.map(evaluate_fold, range(5)), Counter())
    tp = confusion_matrix[1, True]
    fn = confusion_matrix[1, False]
    fp = confusion_matrix[0, True]
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.95


@pytest.mark.parametrize(
    "name", ["exact_duplicate_groups", "benchmark_contamination", "source_mix"]
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(spark, name):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_physical_plan(QUERIES[name](spark, get_capture_dir("sf0.001"))),
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    for table in ("documents", "pages", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{get_capture_dir('sf0.001')}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    results = run_queries(
        spark, str(tmp_path), QUERIES | {"pipeline": corpus_pipeline.run}
    )
    assert {name: table.num_rows for name, table in results.items()} == dict.fromkeys(
        results, 0
    )


def test_each_pipeline_stage_removes_only_its_target_documents(spark, tmp_path):
    benchmark_text = generate_prose(0, 30, 10**9)
    texts = {
        doc_id: generate_prose(doc_id, 200) + " zlorp" * (doc_id % 10 == 0)
        for doc_id in range(100, 300)
    }
    texts |= {
        300: texts[101].upper(),
        301: texts[102] + " more",
        302: f"{generate_prose(1, 100)} {benchmark_text}",
    }
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(100, 250)]
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    create_df(
        spark, "item_id bigint, text string", [(1, benchmark_text)]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    synthetic_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "web") for doc_id, text in texts.items()],
    )
    docs = create_edge_case_documents(spark).unionByName(
        synthetic_df, allowMissingColumns=True
    )

    expected_ids = {*texts, *(row[0] for row in EDGE_CASE_ROWS)}
    columns = docs.columns
    removed_ids_by_stage = [set(range(100, 300, 10)), {None, 1, 101}, {301}, {302}]
    for (name, transform), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage
    ):
        docs, expected_ids = (
            stage(transform(spark, docs, str(tmp_path)), name),
            expected_ids - removed_ids,
        )
        assert (
            docs.columns,
            {doc_id for doc_id, in collect_sorted_rows(docs, "doc_id")},
        ) == (columns, expected_ids)
    sampled_ids = [
        doc_id
        for doc_id, in collect_sorted_rows(
            corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)), "doc_id"
        )
    ]
    assert set(sampled_ids) < expected_ids and len(sampled_ids) > len(set(sampled_ids))
