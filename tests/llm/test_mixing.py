"""Test Poisson resampling against a reference quantile function. All documents are synthetic."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postharbor.llm.mixing import mix_sources, compute_sampling_rates
from postharbor.operators import skew
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, create_edge_case_documents
from tests.support import collect_sorted_rows, create_df

SOURCES = ["web"] * 3000 + ["books"] * 800 + [None] * 199 + ["rare"]


@pytest.fixture
def docs(spark):
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "0123456789", source) for doc_id, source in enumerate(SOURCES)],
    )


def poisson_quantile(rate, doc_id, seed):
    uniform = (
        int(hashlib.md5(f"{seed}:{doc_id}".encode()).hexdigest()[:13], 16) / 16**13
    )
    count = -1
    cdf = 0.0
    while cdf <= uniform:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_poisson_quantiles_and_source_shares_match_weights(
    docs, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 500)
    weights = {"web": 1, "books": 4, None: 2, "rare": 3, "absent": 5}
    mixed_rows = mix_sources(docs, weights, epochs=2, seed=7).collect()
    rates = {
        source: 8000 * weights[source] / 10 / size
        for source, size in Counter(SOURCES).items()
    }
    counts = {
        doc_id: poisson_quantile(rates[source], doc_id, 7)
        for doc_id, source in enumerate(SOURCES)
    }
    assert sorted((row.doc_id, row.copy) for row in mixed_rows) == [
        (d, c + 1) for d in counts for c in range(counts[d])
    ]
    for source, row_count in Counter(row.source for row in mixed_rows).items():
        assert row_count / len(mixed_rows) == pytest.approx(
            weights[source] / 10, abs=0.02
        )
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert sum(row.source == "rare" for row in mixed_rows[:1000]) == pytest.approx(
        300, abs=60
    )


def test_mix_depends_on_seed_but_not_partitioning(docs):
    runs = [(1, 0), (5, 0), (1, 1)]
    baseline, repartitioned, reseeded = (
        mix_sources(docs.repartition(num_partitions), seed=seed).collect()
        for num_partitions, seed in runs
    )
    assert baseline == repartitioned != reseeded


def test_temperature_upsamples_small_sources(spark):
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "x" * 90, "large"), (2, "x" * 9, "small"), (3, None, "small")],
    )
    rates = collect_sorted_rows(compute_sampling_rates(docs), "size", "weight", "rate")
    assert rates == [pytest.approx((10, 0.25, 2.5)), pytest.approx((90, 0.75, 75 / 90))]


def test_handles_edge_case_rows_and_empty_or_negative_weights(spark):
    docs = create_edge_case_documents(spark)
    mixed_df = mix_sources(docs, {"web": 1, None: 1}, epochs=0.01)
    assert mixed_df.columns == [name for name in docs.columns if name != "copy"] + [
        "copy",
        "shuffle_key",
    ]
    assert collect_sorted_rows(mixed_df.filter("copy = 1"), "doc_id", "key") == [
        (doc_id, "key") for doc_id in (1, 2, 3, 5, 6)
    ]
    assert mix_sources(docs, {}).count() == 0
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"web": -1})


def test_shuffle_key_ties_are_broken_by_doc_id_and_copy(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0))
    order = [
        (row.doc_id, row.copy)
        for row in mix_sources(documents(spark, ["text"] * 30), epochs=3).collect()
    ]
    assert order == sorted(order) and len(order) > 60
