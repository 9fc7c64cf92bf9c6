"""Tests for keyed documents, sharded tables and the key-skew helpers."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from postharbor.operators import skew
from postharbor.operators.keyed import latest_by_key
from postharbor.operators.ordered import (
    SLICE_COLUMN,
    slice_hot_keys,
    with_previous_value,
    with_running_sums,
)
from postharbor.operators.skew import HotKeys, join_many_to_one
from postharbor.plans.ingestion.queries import keyed_documents, shard_by_post_id
from postharbor.storage.shards import ShardedTable
from tests.support import get_physical_plan, collect_sorted_rows, create_df


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            name: drop_nulls(field)
            for name, field in value.items()
            if field is not None
        }
    return value


def test_documents_round_trip_to_source_rows(spark, odd_capture):
    posts_by_seq = {
        row["seq"]: row
        for row in pq.read_table(f"{odd_capture}/posts.parquet").to_pylist()
        if row["id"] is not None
    }
    documents = collect_sorted_rows(keyed_documents(spark, odd_capture))
    assert len(documents) == len(posts_by_seq)
    for seq, doc_id, doc in documents:
        fields = json.loads(doc)
        timestamps = {
            name: datetime.fromisoformat(fields[name])
            for name in ("received_at", "created_at")
            if name in fields
        }
        assert (doc_id, fields | timestamps) == (
            str(posts_by_seq[seq]["id"]),
            drop_nulls(posts_by_seq[seq]),
        )
        assert "\n" not in doc


def test_latest_by_key_returns_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "id int, seq int, rank string",
        [(1, 1, "old"), (1, 2, None), (2, 1, "only")],
    )
    assert collect_sorted_rows(latest_by_key(df, "id", "seq")) == [
        (1, 2, None),
        (2, 1, "only"),
    ]


def test_sharding_preserves_rows_and_colocates_ids(spark, odd_capture):
    sharded_rows = collect_sorted_rows(shard_by_post_id(spark, odd_capture))
    posts_df = spark.read.parquet(f"{odd_capture}/posts.parquet")
    assert sharded_rows == collect_sorted_rows(
        posts_df.withColumn("shard", F.pmod(F.hash("id"), F.lit(32))),
        "seq",
        "id",
        "shard",
    )
    assert len({(post_id, shard) for _, post_id, shard in sharded_rows}) == len(
        {post_id for _, post_id, _ in sharded_rows}
    )


def test_ids_with_identical_low_bits_are_evenly_distributed(spark, tmp_path):
    ids_df = spark.range(10_000).select((F.col("id") * 4096 + 2**60).alias("id"))
    shard_sizes = dict(
        collect_sorted_rows(
            ShardedTable(spark, str(tmp_path))
            .append(ids_df, 32)
            .by_shard()
            .groupBy("shard")
            .count()
        )
    )
    assert set(shard_sizes) == set(range(32))
    assert max(shard_sizes.values()) < 1.5 * 10_000 / 32


def test_latest_by_key_and_join_on_sharded_tables_avoid_shuffle(
    spark, tmp_path, as_if_large
):
    path = str(tmp_path / "posts' 100%")
    schema = "id bigint, seq int"
    for rows in ([(1, 1), (2, 2), (None, 3)], [(1, 4), (3, 5)]):
        ShardedTable(spark, path).append(create_df(spark, schema, rows), 4)
    for catalog_table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {catalog_table.name}")
    names_table = ShardedTable(spark, str(tmp_path / "names"))
    names_table.append(
        create_df(spark, "id bigint, name string", [(1, "one"), (3, "three")]), 4
    )
    latest_df = latest_by_key(ShardedTable(spark, path).read(), "id", "seq").join(
        names_table.read(), "id", "left"
    )
    assert "Exchange" not in get_physical_plan(latest_df)
    assert collect_sorted_rows(latest_df) == [
        (1, 4, "one"),
        (2, 2, None),
        (3, 5, "three"),
        (None, 3, None),
    ]
    with pytest.raises(AnalysisException, match="bucketing"):
        ShardedTable(spark, path).append(create_df(spark, schema, [(1, 6)]), 5)


@pytest.fixture
def skewed(spark, as_if_large):
    """Return a DataFrame where key 1 has a third of the rows, contiguous in ``seq`` except for one extreme outlier."""
    rng = random.Random(3)
    rows = [
        (
            1 if 100 <= seq < 200 else rng.choice([None, *range(2, 90)]),
            seq,
            rng.randrange(9),
        )
        for seq in range(300)
    ]
    return create_df(spark, "key int, seq bigint, value int", [*rows, (1, 2**62, 4)])


def test_hot_key_is_split_into_small_slices(skewed):
    slice_sizes = Counter(
        collect_sorted_rows(
            slice_hot_keys(skewed, "key", "seq").filter("key = 1"), SLICE_COLUMN
        )
    )
    assert max(slice_sizes.values()) <= 10


def test_sliced_windows_match_standard_window_functions(skewed):
    df = skewed.filter("key is not null")
    window = Window.partitionBy("key").orderBy("seq")
    expected_df = df.withColumns(
        {"before": F.lag("value").over(window), "total": F.sum("value").over(window)}
    )
    sliced_df = with_previous_value(
        slice_hot_keys(df, "key", "seq"), "key", "seq", F.col("value"), "before"
    )
    assert collect_sorted_rows(
        with_running_sums(sliced_df, "key", "seq", {"total": F.col("value")}),
        *expected_df.columns,
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    names_df = create_df(
        spark, "key int, name string", [(key, f"key {key}") for key in range(1, 40)]
    )
    assert 1 in HotKeys.of(skewed, "key").values
    assert collect_sorted_rows(
        join_many_to_one(skewed, names_df, "key", "seq", how)
    ) == collect_sorted_rows(skewed.join(names_df, "key", how))


def test_split_size_grows_but_stays_bounded_with_too_many_hot_keys(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "FULL_PIECES", 20)
    df = spark.range(1, 4000).select("id", F.floor(F.log("id") * 8).alias("key"))
    hot_keys = HotKeys.of(df, "key")
    splits_by_key = dict(zip(hot_keys.values, hot_keys.pieces))
    assert 0 < len(splits_by_key) < 20
    assert (
        max(
            count / splits_by_key.get(key, 1)
            for key, count in df.groupBy("key").count().collect()
        )
        <= 4000 / 20
    )
