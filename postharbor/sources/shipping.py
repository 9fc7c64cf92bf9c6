"""Ship a collector's closed files to a published landing folder, on storage whose renames need not be atomic."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from postharbor.sources.folders import Folder
from postharbor.sources.landing import PublishedLanding
from postharbor.sources.notes import (
    CHUNK_BYTES,
    MANIFEST_DIR,
    open_filesystem,
    list_visible_files,
)

FILES_PER_NOTE = 1000
FILE_STATS_SCHEMA = "size bigint, lines bigint, sha256 string"


def ship(source: str, destination: PublishedLanding) -> None:
    """Copy and publish the top-level files of ``source`` whose names are not yet in the destination.

    The source is not modified. Files starting with a dot or an underscore are assumed to be open and are skipped.
    Tasks copy the files byte for byte and verify each copy by reading it back. A manifest then publishes them
    and also records what was shipped. After an interruption, the next run copies the unpublished files again.
    """
    spark = destination.spark
    source_uri = Folder(destination.spark, source).uri
    closed_files = pa.array(
        [file["path"] for file in list_visible_files(open_filesystem(source_uri))],
        pa.string(),
    )
    pending_df = spark.createDataFrame(pa.table({"file_name": closed_files})).join(
        destination.record(), "file_name", "anti"
    )
    names = (row.file_name for row in pending_df.orderBy("file_name").toLocalIterator())
    while batch_names := list(islice(names, FILES_PER_NOTE)):
        indices_df = spark.range(
            len(batch_names),
            numPartitions=min(len(batch_names), spark.sparkContext.defaultParallelism),
        )
        copy_fn = partial(_copy_files, source_uri, destination.folder.uri, batch_names)
        destination.notes.append(
            indices_df.mapInArrow(copy_fn, f"path string, {FILE_STATS_SCHEMA}")
            .toArrow()
            .to_pylist()
        )


def read_published_file_stats(destination: PublishedLanding) -> DataFrame:
    """Return each published ``file_name``, its manifest (``note``) and current ``size``, ``lines`` and ``sha256``."""
    published_df = destination.record().repartition(
        destination.spark.sparkContext.defaultParallelism, "path"
    )
    stats_fn = partial(_compute_stats_batches, destination.folder.uri)
    return published_df.mapInArrow(
        stats_fn, f"file_name string, note bigint, {FILE_STATS_SCHEMA}"
    )


def copy_and_verify(
    source: FileSystem, name: str, destination: FileSystem, path: str
) -> dict:
    """Copy a file and return its size, line count and checksum. Raise if the copy differs from the source."""
    with destination.open_output_stream(path, compression=None) as stream:
        for chunk in _chunks(source, name):
            stream.write(chunk)
    if (stats := _compute_file_stats(destination, path)) != _compute_file_stats(
        source, name
    ):
        raise OSError(f"the copy of {name} differs from its source")
    return stats


def _copy_files(
    source_uri: str,
    destination_uri: str,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Copy files to a folder unique to this task attempt, so a failed attempt's output never enters a manifest."""
    source = open_filesystem(source_uri)
    destination = open_filesystem(destination_uri)
    destination.create_dir(attempt_dir := f"{MANIFEST_DIR}/files/{uuid.uuid4().hex}")
    for batch in batches:
        for name in (names[index] for index in batch["id"].to_pylist()):
            path = f"{attempt_dir}/{name}"
            yield pa.RecordBatch.from_pylist(
                [{"path": path} | copy_and_verify(source, name, destination, path)]
            )


def _compute_stats_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs = open_filesystem(uri)
    for batch in batches:
        for file in batch.select(["file_name", "note", "path"]).to_pylist():
            stats = _compute_file_stats(fs, file.pop("path"))
            yield pa.RecordBatch.from_pylist([file | stats])


def _compute_file_stats(folder: FileSystem, path: str) -> dict:
    size, line_count, digest = 0, 0, hashlib.sha256()
    for chunk in _chunks(folder, path):
        size = size + len(chunk)
        line_count = line_count + chunk.count(b"\n")
        digest.update(chunk)
    return {"size": size, "lines": line_count, "sha256": digest.hexdigest()}


def _chunks(folder: FileSystem, path: str) -> Iterator[bytes]:
    with folder.open_input_stream(path, compression=None) as file:
        yield from iter(partial(file.read, CHUNK_BYTES), b"")
