"""Tests for manifest-based landing folders and file shipping. All posts and corruption are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from postharbor.sources import notes, shipping
from postharbor.sources.folders import Folder, find_first_missing
from postharbor.sources.landing import LandingFolder, PublishedLanding
from postharbor.sources.notes import ManifestStreamReader, ManifestLog, open_filesystem
from postharbor.sources.shipping import copy_and_verify, read_published_file_stats, ship
from postharbor.storage.documents import DocumentStore
from postharbor.streaming.collector import Collector
from postharbor.streaming.ingest import CatchUpRunner, Ingest, JournaledIngestJob
from postharbor.streaming.job import CrashSimulator
from tests.support import land, post, collect_sorted_rows, get_stored_texts
from tests.test_collect_and_ingest import FILES, EXPECTED_FINAL_TEXTS, FakeFeed


@pytest.fixture
def landing(spark, tmp_path):
    return PublishedLanding(spark, str(tmp_path / "landing [é] 100%"))


@pytest.fixture
def ingest(spark, tmp_path):
    return Ingest(
        DocumentStore(spark, str(tmp_path / "store")), str(tmp_path / "ingest")
    )


def crash_during_next_manifest_write(monkeypatch, tmp_path):
    """Make the next append fail and leave a truncated manifest, as can happen on storage without atomic writes."""
    original_append = ManifestLog.append

    def append_and_crash(self, files):
        monkeypatch.setattr(ManifestLog, "append", original_append)
        existing_manifests = set(tmp_path.rglob("notes/*/*"))
        original_append(self, files)
        (manifest,) = set(tmp_path.rglob("notes/*/*")) - existing_manifests
        manifest.write_bytes(manifest.read_bytes()[:-1])
        raise RuntimeError("died on purpose")

    monkeypatch.setattr(ManifestLog, "append", append_and_crash)


def test_batches_are_published_atomically_and_in_order(
    spark, tmp_path, landing, ingest, monkeypatch
):
    feed = FakeFeed(spark, tmp_path / "feed")
    collector = Collector(landing, str(tmp_path / "collector"))
    sent_posts = [post(i % 2, f"tavrinquolby {i}") for i in range(40)]
    feed.send(sent_posts[:10])
    CrashSimulator(collector).run_once(feed.stream)
    feed.send(sent_posts[10:])
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "rename", pytest.fail)
        crash_during_next_manifest_write(monkeypatch, tmp_path)
        with pytest.raises(StreamingQueryException, match="died on purpose"):
            collector.run_once(feed.stream)
    assert landing.read().count() == 10
    CrashSimulator(ingest).run_once(landing.stream())
    assert get_stored_texts(ingest.store) == {
        "0": "tavrinquolby 8",
        "1": "tavrinquolby 9",
    }

    collector.run_once(feed.stream)
    assert sorted(
        collect_sorted_rows(landing.numbered_lines(), "line_no", "line")
    ) == list(enumerate(sent_posts, start=1))
    ingest.run_once(landing.stream())
    assert collect_sorted_rows(ingest.store.read(), "doc", "file_name") == [
        (doc, "posts_2024-03-09-1200.log") for doc in sent_posts[-2:]
    ]
    with pytest.raises(ValueError, match="another checkpoint"):
        Collector(landing, str(tmp_path / "new")).run_once(feed.stream)


def test_files_are_shipped_unchanged_and_ingested_exactly_once_after_crash(
    tmp_path, landing, ingest, monkeypatch
):
    monkeypatch.setattr(shipping, "FILES_PER_NOTE", 2)
    source_dir, (late_file, *early_files) = tmp_path / "closed", FILES
    for name in early_files:
        land(source_dir, name, FILES[name])
    land(source_dir, "_still open", [post(1, "open")])
    crash_during_next_manifest_write(monkeypatch, tmp_path)
    with pytest.raises(RuntimeError, match="died on purpose"):
        ship(str(source_dir), landing)
    assert landing.files().count() == 0
    ship(str(source_dir), landing)
    JournaledIngestJob(ingest, str(tmp_path / "journal"), 1).run_once(landing.stream())

    land(source_dir, late_file, FILES[late_file])
    os.utime(source_dir / late_file, (time.time() - 31 * 86_400,) * 2)
    land(source_dir, "empty.gz", [])
    (source_dir / "odd +50%25 [é].log").write_bytes(
        b"\xff\r\n" + post(13, "no line end").encode()
    )
    for _ in range(2):
        ship(str(source_dir), landing)
    report_df = (
        JournaledIngestJob(ingest, str(tmp_path / "journal"), 2)
        .run_once(landing.stream())
        .run_report()
    )

    assert collect_sorted_rows(report_df, "run", "lines_read") == [(1, 5), (2, 7)]
    assert get_stored_texts(ingest.store) == EXPECTED_FINAL_TEXTS | {
        "13": "no line end"
    }
    assert collect_sorted_rows(ingest.store.get([13]), "file_name") == [
        ("odd +50%25 [é].log",)
    ]
    digests = [
        (file.name, hashlib.sha256(file.read_bytes()).hexdigest())
        for file in source_dir.glob("[!_]*")
    ]
    assert (
        collect_sorted_rows(read_published_file_stats(landing), "file_name", "sha256")
        == sorted(digests)
        and len(digests) == 5
    )


def test_copy_and_verify_raises_on_checksum_mismatch(tmp_path, monkeypatch):
    land(tmp_path, "a.log", ["whole"])
    fs = open_filesystem(tmp_path.as_uri())
    original_chunks = shipping._chunks
    corrupt_reads = iter([[b"whale\n"]])
    monkeypatch.setattr(
        shipping,
        "_chunks",
        lambda *args: next(corrupt_reads, None) or original_chunks(*args),
    )
    with pytest.raises(OSError, match="differs from its source"):
        copy_and_verify(fs, "a.log", fs, "first try")
    assert copy_and_verify(fs, "a.log", fs, "second try")["size"] == 6


def test_catch_up_ingests_published_backlog_in_batches(tmp_path, landing, ingest):
    for name, lines in FILES.items():
        land(tmp_path / "closed", name, lines)
    ship(str(tmp_path / "closed"), landing)
    CatchUpRunner(ingest, landing, files_per_batch=2).run()
    assert get_stored_texts(ingest.store) == EXPECTED_FINAL_TEXTS


def test_trigger_reads_only_new_manifests_regardless_of_history_size(
    tmp_path, monkeypatch
):
    manifest_log = ManifestLog(tmp_path.as_uri())
    opened_indices = []
    original_read = ManifestLog.read
    for _ in range(2500):
        manifest_log.append([{"path": "old", "size": 1}])
    reader = ManifestStreamReader(tmp_path.as_uri(), cores=2)
    monkeypatch.setattr(
        ManifestLog,
        "read",
        lambda self, index: opened_indices.append(index) or original_read(self, index),
    )
    start_offset = reader.latestOffset()
    assert start_offset == {"notes": 2500} and len(opened_indices) < 25

    manifest_log.append([{"path": "new", "size": 1}])
    opened_indices.clear()
    (partition,) = reader.partitions(start_offset, reader.latestOffset())
    assert [block.path for block in partition.value] == ["new"] and set(
        opened_indices
    ) <= {2500, 2501, 2502}
    with pytest.raises(ValueError, match="has read 2500 notes"):
        reader.partitions(start_offset, reader.initialOffset())


@pytest.mark.parametrize("cores", [1, 2, 7, 100])
def test_partitions_yield_every_line_once_and_in_order(tmp_path, monkeypatch, cores):
    monkeypatch.setattr(notes, "CHUNK_BYTES", 3)
    files = {
        "a": b"\n\none\r\n" + b"long" * 9 + b"\nx\n",
        "b": b"",
        "c": b"y\n\nno end",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    ManifestLog(tmp_path.as_uri()).append(
        [{"path": name, "size": len(content)} for name, content in files.items()]
    )
    reader = ManifestStreamReader(tmp_path.as_uri(), cores)
    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())
    lines = [
        line
        for partition in partitions
        for batch in reader.read(partition)
        for line in batch["line"].to_pylist()
    ]
    assert lines == b"".join(files.values()).split(b"\n") and len(partitions) == min(
        cores, 19
    )


def test_compressed_file_is_not_split_and_truncated_file_raises(tmp_path, monkeypatch):
    monkeypatch.setattr(notes, "CHUNK_BYTES", 3)
    size = (tmp_path / "a.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    (tmp_path / "b").write_bytes(b"x\n")
    ManifestLog(tmp_path.as_uri()).append(
        [{"path": "a.gz", "size": size}, {"path": "b", "size": 3}]
    )
    reader = ManifestStreamReader(tmp_path.as_uri(), cores=100)
    gzip_partition, truncated_partition = reader.partitions(
        reader.initialOffset(), reader.latestOffset()
    )
    assert [
        line
        for batch in reader.read(gzip_partition)
        for line in batch["line"].to_pylist()
    ] == [b"one", b"two"]
    with pytest.raises(OSError, match="shorter than when it was published"):
        list(reader.read(truncated_partition))


def test_find_first_missing_returns_sequence_end_from_any_start():
    assert all(
        find_first_missing(range(end).__contains__, start) == end
        for end in range(40)
        for start in range(end + 1)
    )


def test_landing_folder_rejects_mismatched_layout(spark, tmp_path, landing):
    land(tmp_path / "closed", "a.log", ["line"])
    ship(str(tmp_path / "closed"), landing)
    with pytest.raises(ValueError, match="is a published landing folder"):
        LandingFolder(spark, landing.folder.path).stream()
    with pytest.raises(ValueError, match="not published"):
        PublishedLanding(spark, str(tmp_path / "closed")).stream()
