"""Tests that store operations scale with batch size rather than table history. All documents are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from postharbor.plans.catalog import get_expected_sql
from postharbor.plans.ingestion.queries import ingest_into_existing_store
from postharbor.plans.upkeep.queries import snapshot_store
from postharbor.storage import table
from postharbor.storage.documents import DocumentStore
from postharbor.storage.table import BatchId, BatchLogTable
from tests.support import (
    get_capture_dir,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    get_stored_texts,
    create_df,
)


def documents(spark, doc_ids, second=0):
    written_at = datetime(2024, 3, 9, 12, 0, second, tzinfo=UTC)
    rows = [
        (str(doc_id), json.dumps({"text": f"v{second}"}), written_at)
        for doc_id in doc_ids
    ]
    df = create_df(spark, "doc_id string, doc string, written_at timestamp", rows)
    return df.withColumns({"file_name": F.lit(None), "version": F.lit(None)})


@pytest.fixture
def store(spark, tmp_path):
    return DocumentStore(spark, str(tmp_path / "store [1]"))


def corrupt_segments_except(table_dir, key, keys_to_keep):
    """Corrupt every segment file containing none of `keys_to_keep` and return the number of intact files."""
    files = list(table_dir.rglob("segment=*/*.parquet"))
    files_to_corrupt = [
        file
        for file in files
        if not keys_to_keep.intersection(pq.read_table(file)[key].to_pylist())
    ]
    for file in files_to_corrupt:
        file.write_bytes(b"deliberately corrupted")
    return len(files) - len(files_to_corrupt)


def test_lookup_of_old_id_reads_only_its_segment(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table, "BATCHES_PER_GROUP", 4)
    ids_table = BatchLogTable(spark, str(tmp_path), "id bigint", sorted_by="id")
    for batch_num in range(13):
        ids_table.write(
            spark.range(1000 * batch_num, 1000 * batch_num + 1000, numPartitions=1),
            BatchId("job", batch_num),
        )
        ids_table.compact()
    files = [unquote(urlparse(uri).path) for uri in ids_table.read().inputFiles()]
    ids_per_file = sorted(pq.read_table(file)["id"].to_pylist() for file in files)
    assert [value for ids in ids_per_file for value in ids] == list(range(13_000))

    assert corrupt_segments_except(tmp_path, "id", {5}) >= 1
    matched_df = ids_table.find(
        create_df(spark, "id bigint", [(-1,), (5,), (12_999,), (13_000,), (None,)]),
        BatchId("job", 13),
    )
    assert collect_sorted_rows(matched_df) == [(12_999,), (5,)]


def test_skewed_key_spans_segments_and_lookup_returns_all_rows(spark, tmp_path):
    replies_table = BatchLogTable(
        spark, str(tmp_path), "parent bigint, id bigint", sorted_by=["parent", "id"]
    )
    replies_table.write(
        spark.range(900).withColumn(
            "parent", F.expr("if(id between 200 and 699, 400, id)")
        )
    )
    replies_table.snapshot()
    assert 4 <= corrupt_segments_except(tmp_path, "parent", {400}) < 8
    assert (
        replies_table.find(
            create_df(spark, "parent bigint", [(400,)]), spread_by="id"
        ).count()
        == 500
    )


def test_write_scans_ids_in_matching_segments_once_and_skips_scan_on_empty_store(
    spark, store, tmp_path
):
    def write_and_capture_plans(doc_ids):
        plans, original_first = [], DataFrame.first
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                DataFrame,
                "first",
                lambda df: plans.append(get_physical_plan(df)) or original_first(df),
            )
            metrics = store.write(documents(spark, doc_ids))
        return metrics["inserted"], metrics["replaced"], plans

    assert write_and_capture_plans([*range(100, 900), 100, "counter"]) == (801, 0, [])
    store.snapshot()
    assert corrupt_segments_except(tmp_path, "doc_id", {"150"}) == 1
    inserted, replaced, (lookup_plan,) = write_and_capture_plans([150, 150, 1500, 1])
    assert (inserted, replaced, store.unique_count()) == (2, 1, 802)
    assert "Python" not in lookup_plan and "doc:string" not in lookup_plan
    assert write_and_capture_plans([]) == (0, 0, [])


def test_snapshot_merges_batches_from_all_writers_and_allows_further_upserts(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "BATCHES_PER_GROUP", 2)
    store.load(documents(spark, [*range(100, 200), "counter"])).load(
        documents(spark, [199, 200], second=1)
    )
    for batch_num in range(3):
        store.write(
            documents(spark, [100, 300 + batch_num], second=2 + batch_num),
            BatchId("job", batch_num),
        )
    pre_snapshot_df = store.read()
    texts = get_stored_texts(store)
    assert store.unique_count() == store.snapshot().unique_count() == 104
    assert get_stored_texts(store) == texts and pre_snapshot_df.count() == 105
    assert all("/_snapshots/" in file for file in store.read().inputFiles())

    for batch_num in (2, 3, 3, 4):
        store.write(
            documents(spark, [100, 300 + batch_num], second=2 + batch_num),
            BatchId("job", batch_num),
        )
    assert dict(
        collect_sorted_rows(store.get([100, 304, 999]), "doc_id", "doc")
    ) == dict.fromkeys(["100", "304"], '{"text": "v6"}')
    assert (
        store.unique_count()
        == store.snapshot().unique_count()
        == store.read().count() - 1
        == 106
    )
    assert (
        corrupt_segments_except(
            next(tmp_path.glob("*/_snapshots/1")), "doc_id", {"150"}
        )
        == 1
    )
    assert (
        collect_sorted_rows(store.get([150]), "doc_id") == [("150",)]
        and collect_sorted_rows(store.get([])) == []
    )


def test_uncommitted_snapshot_is_ignored_and_replayed_batch_excludes_own_writes(
    spark, store, tmp_path
):
    store.load(documents(spark, [1])).write(
        documents(spark, [1, 2], second=1), BatchId("job", 0)
    )
    store.snapshot()
    keys_df = create_df(spark, "doc_id string", [("1",), ("2",)])
    assert collect_sorted_rows(
        store.lacking(keys_df, "doc_id", before=BatchId("job", 0))
    ) == [("2",)]
    assert (
        collect_sorted_rows(store.lacking(keys_df, "doc_id", before=BatchId("job", 1)))
        == []
    )
    next(tmp_path.glob("*/_snapshots/*/_SUCCESS")).unlink()
    assert not any("/_snapshots/" in file for file in store.read().inputFiles())
    assert store.snapshot().unique_count() == 2


def test_unique_count_does_not_read_data_files(spark, store, tmp_path):
    store.load(documents(spark, [1, 2])).snapshot().load(documents(spark, [2, 3]))
    for file in tmp_path.rglob("*.parquet"):
        file.write_bytes(b"deliberately corrupted")
    assert store.unique_count() == 3


def test_capture_snapshot_contains_every_document_in_disjoint_segments(spark):
    sql = get_expected_sql(ingest_into_existing_store)
    expected = {
        row["doc_id"]: row["text"]
        for row in run_sql(sql, get_capture_dir("sf0.01")).to_pylist()
    }
    rows = sorted(snapshot_store(spark, get_capture_dir("sf0.01")).collect())
    assert {row.doc_id: row.text for row in rows} == expected
    assert {row.unique_stored for row in rows} == {sum(map(str.isdigit, expected))}
    assert [row.segment for row in rows] == sorted(row.segment for row in rows)
    for segment in range(rows[-1].segment + 1):
        segment_rows = [row for row in rows if row.segment == segment]
        assert {(row.first_key, row.last_key) for row in segment_rows} == {
            (segment_rows[0].doc_id, segment_rows[-1].doc_id)
        }
        assert len(segment_rows) < len(rows) / 4
