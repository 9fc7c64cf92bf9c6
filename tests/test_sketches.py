"""Tests that estimates stay within their error bounds on inputs large enough to saturate the sketches."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postharbor.operators import sketches
from postharbor.plans.monitoring.queries import (
    approx_heavy_authors,
    approx_lag_quantiles,
    approx_unique_posts,
)
from postharbor.plans.upkeep.queries import approx_already_stored
from postharbor.workspace import stage
from tests.support import collect_sorted_rows, run_sql

NUM_ROWS = 300_000


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    hour = (F.col("id") / 100_000).cast("int")
    posts_df = spark.range(NUM_ROWS).select(
        (F.col("id") - hour * 50_000).alias("id"),
        F.timestamp_seconds(hour * 3600).alias("received_at"),
    )

    def collect_estimates(df):
        sketches_df = sketches.build_hourly_id_sketches(df)
        assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 20_000
        return sorted(
            collect_sorted_rows(
                sketches.estimate_distinct_ids(sketches_df),
                "hour",
                "unique_in_hour",
                "unique_so_far",
            )
        )

    baseline = collect_estimates(posts_df.coalesce(1))
    assert [row[1] for row in baseline] == pytest.approx([100_000] * 3, rel=0.03)
    assert [row[2] for row in baseline] == pytest.approx(
        [100_000, 150_000, 200_000], rel=0.03
    )
    assert (
        collect_estimates(posts_df.union(posts_df.filter("id % 3 = 0")).repartition(7))
        == baseline
    )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark):
    lag = (F.pmod(F.xxhash64("id"), F.lit(2000)) ** 2).cast("bigint") - 500
    deliveries_df = spark.range(NUM_ROWS).select(
        F.lit(1).alias("session_id"),
        F.timestamp_millis(F.lit(0)).alias("created_at"),
        F.timestamp_millis(lag).alias("received_at"),
        lag.alias("lag"),
    )
    lags = np.sort(deliveries_df.select("lag").toArrow()["lag"].to_numpy())
    [(_, count, *estimates)] = collect_sorted_rows(
        sketches.estimate_lag_quantiles(deliveries_df)
    )
    assert count == NUM_ROWS
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
        assert (
            lags[math.floor((quantile - 0.005) * NUM_ROWS)]
            <= estimate
            <= lags[math.ceil((quantile + 0.005) * NUM_ROWS)]
        )


def test_finds_frequent_authors_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    user_id = (
        F.when(bucket < 333, -1)
        .when(bucket < 338, -2)
        .when(bucket < 340, -3)
        .otherwise(F.col("id"))
    )
    deliveries_df = spark.range(NUM_ROWS, numPartitions=5).select(
        "id", F.lit("").alias("text"), user_id.alias("user_id")
    )
    assert dict(
        collect_sorted_rows(sketches.find_frequent_authors(deliveries_df))
    ) == pytest.approx(
        {-1: 0.333 * NUM_ROWS, -2: 0.005 * NUM_ROWS}, abs=0.001 * NUM_ROWS
    )


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(NUM_ROWS).select(
        (F.col("id") * 4096 + 2**60).cast("string").alias("key"),
        (F.col("id") % 2 == 0).alias("stored"),
    )
    bloom_filter_df = stage(
        sketches.key_filter(keys_df.filter("stored"), "key"), "key-filter"
    )
    assert (
        bloom_filter_df.count() * 8 * len(sketches.BLOCK_WORD_COLUMNS)
        < 2 * NUM_ROWS / 2
    )
    membership_df = sketches.with_might_contain(
        keys_df, F.col("key"), bloom_filter_df, "maybe"
    )
    positive_rates = dict(
        collect_sorted_rows(
            membership_df.groupBy("stored").agg(
                F.avg(F.col("maybe").cast("int")).alias("share")
            )
        )
    )
    assert positive_rates[True] == 1
    assert positive_rates[False] < 0.01


def test_estimates_are_exact_on_small_edge_case_dataset(spark, odd_capture):
    def run_exact_query(sql: str) -> list[tuple]:
        return sorted(
            (tuple(row.values()) for row in run_sql(sql, odd_capture).to_pylist()),
            key=repr,
        )

    valid_posts_sql = "FROM posts WHERE id IS NOT NULL AND text IS NOT NULL"
    filtered_posts_sql = f"{valid_posts_sql} AND NOT regexp_matches(lower(text), 'music|band|tour|number|genre|radio|audio|song')"
    lag_sql = "floor((epoch_us(received_at) - epoch_us(created_at)) / 1000)::BIGINT"
    assert collect_sorted_rows(
        approx_heavy_authors(spark, odd_capture)
    ) == run_exact_query(
        f"SELECT user_id, count(*) {valid_posts_sql} AND user_id NOTNULL GROUP BY 1"
    )
    assert collect_sorted_rows(
        approx_unique_posts(spark, odd_capture), "deliveries", "unique_in_hour"
    ) == run_exact_query(
        f"SELECT count(*), count(DISTINCT id) {filtered_posts_sql} GROUP BY hour(received_at)"
    )
    assert collect_sorted_rows(
        approx_lag_quantiles(spark, odd_capture), "session_id", "deliveries", "p90_ms"
    ) == run_exact_query(
        f"SELECT session_id, count(*), quantile_disc({lag_sql}, 0.9) FROM posts WHERE created_at NOTNULL GROUP BY 1"
    )
    stored_ids = {
        doc_id for (doc_id,) in run_exact_query("SELECT doc_id FROM stored_docs")
    }
    membership_rows = collect_sorted_rows(approx_already_stored(spark, odd_capture))
    assert {
        might_contain
        for post_id, might_contain in membership_rows
        if str(post_id) in stored_ids
    } == {True}
    assert (
        sum(
            might_contain
            for post_id, might_contain in membership_rows
            if str(post_id) not in stored_ids
        )
        <= 2
    )
