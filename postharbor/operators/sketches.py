"""Approximate aggregations using sketches, for when exact counts are too expensive to maintain."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postharbor.functions.clock import HOUR, period_start
from postharbor.operators.filters import filter_valid_posts
from postharbor.operators.traffic import delivery_lag

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_REGISTER_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# The count error is at most 0.03% of the total row count.
TRACKED_AUTHORS = 10_000
NUM_PARTIAL_SKETCHES = 256
# 12 bits per key, with 8 bits set in one 256-bit block, give a false positive rate of about 0.6%.
BITS_PER_KEY = 12
BLOCK_WORD_COLUMNS = ("word0", "word1", "word2", "word3")


def build_hourly_id_sketches(posts: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of post ids for each arrival hour."""
    return posts.groupBy(period_start("received_at", HOUR).alias("hour")).agg(
        F.count("*").alias("deliveries"),
        F.hll_sketch_agg("id", HLL_REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct id counts using only the hourly sketches."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("hour"))
    return sketches.withColumn("so_far", cumulative_sketch).select(
        "hour",
        "deliveries",
        _estimate_cardinality("sketch").alias("unique_in_hour"),
        _estimate_cardinality("so_far").alias("unique_so_far"),
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    """Estimate cardinality. The self-union makes the result depend only on the registers, not on insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))


def estimate_lag_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of delivery lag for each session."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        delivery_lag(),
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        deliveries.filter(F.col("created_at").isNotNull())
        .groupBy("session_id")
        .agg(F.count("*").alias("deliveries"), quantiles.alias("quantiles"))
        .select(
            "session_id",
            "deliveries",
            *[
                F.col("quantiles")[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def find_frequent_authors(deliveries: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find authors with approximately ``min_share`` or more of all posts, using a frequent-items sketch.

    Per-task sketches are merged in two stages so that no single task has to merge them all.
    """
    max_items_tracked = F.lit(TRACKED_AUTHORS)
    partial_sketches = (
        filter_valid_posts(deliveries.filter(F.col("user_id").isNotNull()))
        .groupBy(F.spark_partition_id() % NUM_PARTIAL_SKETCHES)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("user_id"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    top_k = F.lit(min(2 * math.ceil(1 / min_share), TRACKED_AUTHORS))
    return (
        merged_sketch.select(
            "rows",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .filter(F.col("count") >= F.col("rows") * min_share)
        .select(F.col("item").alias("user_id"), F.col("count").alias("deliveries"))
    )


def key_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a blocked Bloom filter on a key column, with one row per block and under two bytes per key.

    All bits for a key fall in one block, so the filter is built with an aggregation and probed with a join.
    It never has to fit on one machine.
    """
    num_blocks = df.count() * BITS_PER_KEY // (64 * len(BLOCK_WORD_COLUMNS)) + 1
    return (
        df.groupBy(_block_index(F.col(key), num_blocks).alias("block"))
        .agg(
            *[
                F.bit_or(mask).alias(word)
                for word, mask in zip(BLOCK_WORD_COLUMNS, _bit_masks(F.col(key)))
            ]
        )
        .withColumn("blocks", F.lit(num_blocks))
    )


def with_might_contain(
    df: DataFrame, key: Column, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a column indicating whether each row's key might be in a Bloom filter built by :func:`key_filter`.

    Keys should be distinct. False positives are possible, but false negatives are not.
    """
    size_row = bloom_filter.select("blocks").first()
    if size_row is None:
        return df.withColumn(output_col, F.lit(False))
    bits_set = F.array(
        *[
            F.zeroifnull(word).bitwiseAND(mask) == mask
            for word, mask in zip(BLOCK_WORD_COLUMNS, _bit_masks(key))
        ]
    )
    return (
        df.withColumn("block", _block_index(key, size_row.blocks))
        .join(bloom_filter, "block", "left")
        .select(*df.columns, F.array_min(bits_set).alias(output_col))
    )


def _block_index(key: Column, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_masks(key: Column) -> list[Column]:
    """Return one mask per block word, setting two bits chosen by consecutive six-bit fields of a second hash."""
    key_hash = F.xxhash64(key, F.lit("bits"))

    def single_bit_mask(field_index: int) -> Column:
        bit_position = (
            F.shiftright(key_hash, 6 * field_index).bitwiseAND(63).cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

    return [
        single_bit_mask(2 * i).bitwiseOR(single_bit_mask(2 * i + 1))
        for i in range(len(BLOCK_WORD_COLUMNS))
    ]
