"""Tests for batch log table guarantees and scratch paths."""

from __future__ import annotations

from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from postharbor.session import defaults
from postharbor.storage import table
from postharbor.storage.ledger import Ledger
from postharbor.storage.table import (
    BatchId,
    BatchLogTable,
    keep_latest,
    aggregate_by_key,
)
from postharbor.workspace import CHECKPOINT_DIR_KEY, new_scratch_path
from tests.support import collect_sorted_rows, create_df

SCHEMA = "id int, n bigint"


@pytest.fixture
def sums(spark, tmp_path):
    return BatchLogTable(
        spark,
        str(tmp_path / "odd [name]"),
        SCHEMA,
        aggregate_by_key("id", {"n": F.sum}),
    )


def test_empty_table_has_declared_columns(sums):
    assert (sums.read().columns, collect_sorted_rows(sums.read())) == (["id", "n"], [])


def test_batch_writes_are_idempotent_per_writer(spark, sums):
    for writer in ("first", "first", "second"):
        sums.write(create_df(spark, SCHEMA, [(1, 5)]), BatchId(writer, 0))
    assert collect_sorted_rows(sums.read()) == [(1, 10)]


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, sums, tmp_path):
    sums.write(create_df(spark, SCHEMA, [(1, 5)]), BatchId("job", 0))
    next(tmp_path.rglob("_SUCCESS")).unlink()
    assert collect_sorted_rows(sums.read()) == []
    sums.write(create_df(spark, SCHEMA, [(1, 5), (2, 1)]), BatchId("job", 0))
    assert collect_sorted_rows(sums.read()) == [(1, 5), (2, 1)]


def test_read_is_isolated_from_later_writes(spark, sums):
    sums.write(create_df(spark, SCHEMA, [(1, 5)]))
    initial_df = sums.read()
    sums.write(create_df(spark, SCHEMA, [(1, 5)]))
    assert collect_sorted_rows(initial_df) == [(1, 5)]


def test_compaction_preserves_sums_and_is_not_triggered_by_writes(
    spark, sums, monkeypatch
):
    def count_data_dirs():
        return len({path.rpartition("/")[0] for path in sums.read().inputFiles()})

    monkeypatch.setattr(table, "BATCHES_PER_GROUP", 2)
    for batch_num in (0, 1, 2, 2, 3, 4):
        sums.write(
            create_df(spark, SCHEMA, [(1, 10**batch_num)]), BatchId("job", batch_num)
        )
    assert count_data_dirs() == 5
    for batch_num in (4, 4, 5, 6, 7):
        sums.write(
            create_df(spark, SCHEMA, [(1, 10**batch_num)]), BatchId("job", batch_num)
        )
        sums.compact()
    assert (collect_sorted_rows(sums.read()), count_data_dirs()) == (
        [(1, 11_111_111)],
        2,
    )


def test_compaction_skips_large_compacted_files_but_snapshot_rewrites_them(
    spark, sums, monkeypatch
):
    monkeypatch.setattr(table, "BATCHES_PER_GROUP", 1)
    sums.write(spark.range(50_000).withColumn("n", F.lit(1)))
    base_files = set(sums.snapshot().read().inputFiles())
    for _ in range(2):
        sums.write(create_df(spark, SCHEMA, [(1, 1)]))
        sums.compact()
    assert len(set(sums.read().inputFiles()) ^ base_files) == 1
    assert base_files.isdisjoint(sums.snapshot().read().inputFiles())
    assert collect_sorted_rows(sums.read().filter("n > 1")) == [(1, 3)]


def test_snapshot_retries_from_concurrently_committed_snapshot(
    spark, sums, tmp_path, monkeypatch
):
    def simulate_concurrent_snapshot(*_):
        monkeypatch.undo()
        concurrent_table = BatchLogTable(
            spark,
            str(tmp_path / "odd [name]"),
            SCHEMA,
            aggregate_by_key("id", {"n": F.sum}),
        )
        concurrent_table.snapshot().write(create_df(spark, SCHEMA, [(1, 2)]))
        return {}

    sums.write(create_df(spark, SCHEMA, [(1, 5)]))
    monkeypatch.setattr(sums, "_totals", simulate_concurrent_snapshot)
    assert collect_sorted_rows(sums.snapshot().read()) == [(1, 7)]
    assert all("/_snapshots/1/" in file for file in sums.read().inputFiles())


def test_lookups_exclude_current_batch(spark, tmp_path):
    latest_table = BatchLogTable(spark, str(tmp_path), SCHEMA, keep_latest("id", "n"))
    for batch_num, rows in enumerate(
        [[(1, 1), (2, 1), (3, 1)], [(1, 2)], [(1, 3), (4, 3)]]
    ):
        latest_table.write(create_df(spark, SCHEMA, rows), BatchId("job", batch_num))
    keys_df = create_df(spark, "id int", [(1,), (3,), (4,)])
    replayed_batch = BatchId("job", 2)
    assert collect_sorted_rows(latest_table.find(keys_df, before=replayed_batch)) == [
        (1, 2),
        (3, 1),
    ]
    assert collect_sorted_rows(
        latest_table.lacking(keys_df, "id", before=replayed_batch)
    ) == [(4,)]
    assert (
        collect_sorted_rows(latest_table.find(keys_df.limit(0), before=replayed_batch))
        == []
    )
    assert collect_sorted_rows(latest_table.keys("id")) == [(1,), (2,), (3,), (4,)]


def test_ledger_initializes_once_and_avoids_32_bit_overflow(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    initial_counts_df = create_df(spark, "n bigint", [(2**33,), (1,)])
    ledger.open_with(initial_counts_df).open_with(initial_counts_df).write(
        create_df(spark, "session_id int, n int", [(7, 2), (8, 3)])
    )
    assert collect_sorted_rows(ledger.by_session()) == [
        (7, 2, 2**33 + 3),
        (8, 3, 2**33 + 6),
    ]


def test_defaults_are_temporary_and_do_not_override_explicit_config(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(explicit_key)
    with defaults(spark, {explicit_key: "99", unset_key: "5"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
            original_value,
            "5",
        )
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


def test_default_stays_set_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(defaults(spark, {conf_key: "5"}))
        with defaults(spark, {conf_key: "5"}):
            outer_stack.close()
            assert spark.conf.get(conf_key) == "5"
    assert spark.conf.get(conf_key, None) is None


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "job")
