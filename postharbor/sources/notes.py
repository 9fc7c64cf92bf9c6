"""Manifests that publish files, and the streaming source that reads them.

A file becomes visible once a manifest lists it. No renames are needed: files are written to their final
path, and a manifest is a single JSON object, so a truncated one fails to parse and is treated as missing.
The stream offset is the number of manifests read. Each trigger probes for the next manifest instead of
listing directories, and neither the checkpoint nor the session tracks file paths.

Python data sources cannot access Hadoop file systems, so these folders are opened through pyarrow.
"""

from __future__ import annotations

import io
import json
import math
import re
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import count
from string import punctuation
from time import time_ns
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, SubTreeFileSystem
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from postharbor.sources.folders import find_first_missing

MANIFEST_DIR = "_published"
MANIFESTS_PER_GROUP = 1000
CHUNK_BYTES, BLOCK_BYTES = 4 << 20, 128 << 20
COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst")


def open_filesystem(uri: str) -> FileSystem:
    """Return a file system rooted at ``uri``, usable from any process without Spark."""
    file_system, path = FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe=punctuation)
    )
    return SubTreeFileSystem(path, file_system)


def list_visible_files(
    fs: FileSystem, name: str = "", recursive: bool = False
) -> list[dict]:
    """Return the ``path`` and ``size`` of each file Spark does not treat as hidden, including empty files."""
    entries = fs.get_file_info(FileSelector(name, recursive=recursive))
    return [
        {"path": info.path, "size": info.size}
        for info in entries
        if info.is_file and info.base_name[0] not in "_."
    ]


class ManifestLog:
    """A folder's manifests, numbered consecutively from 0. Concurrent writers are not supported."""

    def __init__(self, uri: str):
        self.folder = open_filesystem(uri)
        self._known = 0

    def __len__(self) -> int:
        self._known = find_first_missing(
            lambda number: self.read(number) is not None, self._known
        )
        return self._known

    def read(self, number: int) -> dict | None:
        """A note, with its ``files`` and when it was published, or None if there is no whole one yet."""
        for path in self._attempts(number):
            try:
                with self.folder.open_input_stream(path) as stream, suppress(
                    ValueError
                ):
                    return json.loads(stream.read())
            except FileNotFoundError:
                return None

    def append(self, files: list[dict]) -> None:
        """Publish fully written files in a new manifest. Each entry needs at least ``path`` and ``size``."""
        path = next(
            path
            for path in self._attempts(len(self))
            if not self.folder.get_file_info(path).is_file
        )
        self.folder.create_dir(path.rpartition("/")[0])
        with self.folder.open_output_stream(path) as stream:
            stream.write(
                json.dumps(
                    {"published_ms": time_ns() // 1_000_000, "files": files}
                ).encode()
            )

    @staticmethod
    def _attempts(number: int) -> Iterator[str]:
        return (
            f"{MANIFEST_DIR}/notes/{number // MANIFESTS_PER_GROUP}/{number}-{attempt}.json"
            for attempt in count()
        )


class ManifestDataSource(DataSource):
    """Streams the lines of published files. Options: the folder ``uri`` and the ``cores`` to split a batch across."""

    @classmethod
    def name(cls) -> str:
        return "published_lines"

    def schema(self) -> str:
        return "line binary, file_path string, file_block_start bigint, published_ms bigint"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return ManifestStreamReader(self.options["uri"], int(self.options["cores"]))


class ManifestStreamReader(DataSourceStreamReader):
    """Reads the files of new manifests in each micro-batch, splitting them across partitions."""

    def __init__(self, uri: str, cores: int):
        self._notes, self._cores = ManifestLog(uri), cores

    def initialOffset(self) -> dict:
        return {"notes": 0}

    def latestOffset(self) -> dict:
        return {"notes": len(self._notes)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if end["notes"] < start["notes"]:
            raise ValueError(
                f"the checkpoint has read {start['notes']} notes, but the folder has {end['notes']}"
            )
        manifests = [
            self._notes.read(number) for number in range(start["notes"], end["notes"])
        ]
        files = [
            (file["path"], file["size"], manifest["published_ms"])
            for manifest in manifests
            for file in manifest["files"]
        ]
        target_bytes = min(
            max(sum(size for _, size, _ in files) // self._cores + 1, CHUNK_BYTES),
            BLOCK_BYTES,
        )
        task_splits, remaining_bytes = [], 0
        for path, size, published_ms in files:
            offset = 0
            while offset < size:
                if remaining_bytes <= 0:
                    task_splits.append([])
                    remaining_bytes = target_bytes
                length = (
                    size
                    if path.endswith(COMPRESSED_EXTENSIONS)
                    else min(remaining_bytes, size - offset)
                )
                task_splits[-1].append(
                    _FileSplit(path, offset, offset + length, published_ms)
                )
                offset = offset + length
                remaining_bytes = remaining_bytes - length
        return [InputPartition(splits) for splits in task_splits]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for split in partition.value:
            metadata = {
                "file_path": quote(split.path, "/="),
                "file_block_start": split.start,
            }
            for lines in split.lines(self._notes.folder):
                metadata_columns = {
                    name: pa.repeat(value, len(lines))
                    for name, value in metadata.items()
                }
                published_column = {
                    "published_ms": pa.repeat(split.published_ms, len(lines))
                }
                yield pa.record_batch(
                    {"line": pa.array(lines, pa.binary())}
                    | metadata_columns
                    | published_column
                )


@dataclass(frozen=True)
class _FileSplit:
    """The lines of a file that start in the byte range ``[start, end)``. Compressed files are not split."""

    path: str
    start: int
    end: int
    published_ms: int

    def lines(self, fs: FileSystem) -> Iterator[list[bytes]]:
        is_compressed = self.path.endswith(COMPRESSED_EXTENSIONS)
        stream = (
            fs.open_input_stream(self.path)
            if is_compressed
            else fs.open_input_file(self.path)
        )
        with io.BufferedReader(stream) as file:
            remaining_bytes = math.inf if is_compressed else self.end - self.start
            if self.start:
                file.seek(self.start - 1)
                remaining_bytes -= len(file.readline()) - 1
            while remaining_bytes > 0 and (
                chunk := file.read(min(remaining_bytes, CHUNK_BYTES))
            ):
                complete_lines = (
                    chunk if chunk.endswith(b"\n") else chunk + file.readline()
                )
                remaining_bytes -= len(complete_lines)
                yield complete_lines.removesuffix(b"\n").split(b"\n")
        if remaining_bytes > 0 and not is_compressed:
            raise OSError(f"{self.path} is shorter than when it was published")
