"""Tests for the output and idempotency of the maintenance jobs. All posts are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from postharbor.sources.landing import with_versions
from postharbor.storage import upkeep
from postharbor.storage.archive import Archive, compact_lines, verify_counts
from postharbor.storage.documents import DocumentStore
from tests.support import post, collect_sorted_rows, get_stored_texts, create_df

NOON = datetime(2024, 3, 9, 12, tzinfo=UTC)
EARLY = NOON - timedelta(hours=1)
LATE = NOON + timedelta(hours=1)
FILE = "posts_2024-03-09-1159.log"
NEXT_HOUR = "posts_2024-03-09-1200.log"


def create_lines_df(spark, **lines_by_file):
    rows = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines)
    ]
    return create_df(spark, "file_name string, line_no bigint, line string", rows)


def documents_of(spark, *documents):
    return create_df(
        spark, "doc_id string, doc string, written_at timestamp", documents
    )


def test_backfill_preserves_newer_documents_and_is_idempotent(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path))
    store.load(
        documents_of(
            spark, ("2", post(2, "newer"), LATE), ("4", post(4, "other"), EARLY)
        )
    )
    later_file_columns = {"file_name": F.lit("z"), "line_no": F.lit(1)}
    store.load(
        with_versions(
            documents_of(spark, ("1", post(1, "older"), EARLY)).withColumns(
                later_file_columns
            )
        )
    )
    lines_df = with_versions(
        create_lines_df(
            spark,
            missed=[post(post_id, "missed") for post_id in (1, 2, 3)],
            done=[post(5, "done")],
        )
    )
    files_df = create_df(
        spark, "file_name string, closed_at timestamp", [("missed", NOON)]
    )

    assert collect_sorted_rows(
        upkeep.backfill(store, lines_df, files_df), "doc_id", "action"
    ) == [
        ("1", "replaced"),
        ("2", "skipped"),
        ("3", "inserted"),
    ]
    assert get_stored_texts(store) == {
        "1": "missed",
        "2": "newer",
        "3": "missed",
        "4": "other",
    }
    rows_after_first_run = collect_sorted_rows(store.read())
    assert set(
        collect_sorted_rows(upkeep.backfill(store, lines_df, files_df), "action")
    ) == {("skipped",)}
    assert collect_sorted_rows(store.read()) == rows_after_first_run


def test_recover_originals_is_insert_only(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path)).load(
        documents_of(spark, ("1", post(1, "stored"), EARLY))
    )
    embedded_originals = [(1, "copy"), (2, "unseen"), (3, "a song")]
    retweets = [
        post(
            10 + original_id,
            "RT",
            retweeted_status={"id": original_id, "text": text, "lang": "en"},
        )
        for original_id, text in embedded_originals
    ]
    upkeep.recover_originals(
        store, with_versions(create_lines_df(spark, file=retweets))
    )
    assert get_stored_texts(store) == {"1": "stored", "2": "unseen"}
    assert json.loads(
        dict(collect_sorted_rows(store.read(), "doc_id", "doc"))["2"]
    ) == {"id": 2, "text": "unseen", "lang": "en"}


def test_refilter_splits_documents_without_modifying_them_and_is_idempotent(
    spark, tmp_path
):
    documents_df = documents_of(
        spark,
        ("1", post(1, "ALBUM"), EARLY),
        ("2", post(2, "fine"), LATE),
        ("count", "album", NOON),
    )
    terms_df = create_df(spark, "term string", [("album",)])
    first_store = DocumentStore(spark, str(tmp_path / "first"))
    second_store = DocumentStore(spark, str(tmp_path / "second"))
    removed_df = upkeep.refilter(
        documents_df, terms_df, first_store, str(tmp_path / "removed")
    )
    assert collect_sorted_rows(removed_df, *documents_df.columns) + collect_sorted_rows(
        first_store.read(), *documents_df.columns
    ) == collect_sorted_rows(documents_df)
    assert (
        upkeep.refilter(
            first_store.read(), terms_df, second_store, str(tmp_path / "removed again")
        ).count()
        == 0
    )
    assert collect_sorted_rows(second_store.read()) == collect_sorted_rows(
        first_store.read()
    )


def test_normalized_store_writes_four_tables(spark, tmp_path):
    entities = {"hashtags": [{"text": "A"}, {"text": "a"}, {"text": None}]}
    documents = [
        ("1", post(1, "a", user={"id": 7}, entities=entities), NOON),
        ("2", post(2, "b"), NOON),
        ("count", "5", NOON),
    ]
    store = upkeep.NormalizedStore(spark, str(tmp_path))
    store.write(documents_of(spark, *documents))
    assert collect_sorted_rows(store.table("posts"), "id", "user_id", "text") == [
        (1, 7, "a"),
        (2, None, "b"),
    ]
    assert collect_sorted_rows(store.table("authors")) == [(7, None, None, None, 1, 1)]
    assert collect_sorted_rows(store.table("hashtags")) == [("1", 1, "a")]
    assert collect_sorted_rows(store.table("unusable"), "doc_id", "doc") == [
        ("count", "5")
    ]


def test_archive_preserves_all_fields_under_schema_drift(spark, tmp_path):
    old_schema_post = post(
        1,
        "a",
        filter_level="low",
        retweet_count=7,
        user={"id": 2**62, "tags": [1, None, "x"]},
    )
    new_schema_post = post(
        2, "b", edit_info={"edits": 1}, retweet_count="100+", never_seen_before=1.25
    )
    duplicate_key_post = '{"id":3,"text":"c","x":1,"x":2}'
    archive = Archive(spark, str(tmp_path))
    archive.write(create_lines_df(spark, **{FILE: [old_schema_post, "broken"]}))
    archive.write(
        create_lines_df(spark, **{NEXT_HOUR: [new_schema_post, duplicate_key_post]})
    )
    archived_rows = collect_sorted_rows(
        archive.posts().select(
            "id", F.coalesce(F.to_json("post"), "line").alias("json")
        )
    )
    assert [json.loads(text) for _, text in archived_rows] == [
        json.loads(line)
        for line in (old_schema_post, new_schema_post, duplicate_key_post)
    ]
    assert collect_sorted_rows(archive.other_lines(), "hour", "line") == [
        (11, "broken")
    ]


def test_rearchiving_an_hour_overwrites_only_that_partition(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(
        create_lines_df(
            spark,
            **{
                FILE: [post(1, "stays"), "stays broken"],
                NEXT_HOUR: [post(2, "goes"), "was broken"],
            },
        )
    )
    archive.write(create_lines_df(spark, **{NEXT_HOUR: [post(3, "comes")]}))
    assert collect_sorted_rows(archive.posts(), "hour", "text") == [
        (11, "stays"),
        (12, "comes"),
    ]
    assert collect_sorted_rows(archive.other_lines(), "line") == [("stays broken",)]


def test_uncommitted_archive_write_does_not_replace_existing_data(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    for text in ("finished", "interrupted"):
        archive.write(create_lines_df(spark, **{FILE: [post(1, text)]}))
    max((tmp_path / Archive.FINISHED).iterdir()).rmdir()
    assert collect_sorted_rows(archive.posts(), "text") == [("finished",)]


def test_compaction_writes_one_file_per_low_volume_period_and_fails_if_output_exists(
    spark, tmp_path
):
    lines_df = create_lines_df(
        spark,
        **{
            f"posts_2024-03-09-12{minute:02d}.log": ["a", "", "a"]
            for minute in range(20)
        },
    )
    assert len(compact_lines(lines_df, str(tmp_path / "out")).inputFiles()) == 2
    with pytest.raises(AnalysisException):
        compact_lines(lines_df, str(tmp_path / "out"))


def test_verify_counts_raises_on_missing_line(spark):
    expected_df = create_df(
        spark, "period string, count bigint", [("a", 1), ("a", 1), ("b", 1)]
    )
    with pytest.raises(ValueError, match="period a is off by 1"):
        verify_counts(expected_df, create_df(spark, "period string", [("a",), ("b",)]))
