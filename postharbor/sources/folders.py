"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find_first_missing(exists: Callable[[int], bool], start: int = 0) -> int:
    """Find the first missing index of a contiguous sequence by exponential search from ``start``, avoiding a listing."""
    stride = 1
    while exists(start + stride - 1):
        start, stride = start + stride, 2 * stride
    return start + bisect_left(
        range(start, start + stride - 1), True, key=lambda index: not exists(index)
    )


class Folder:
    """A directory on the Hadoop file system resolved from its path. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a folder needs a path")
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which tasks can resolve without the Spark configuration."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    @property
    def full_path(self) -> str:
        """The absolute path including its file system scheme, so readers cannot treat it as relative."""
        return self._files.makeQualified(self._at("")).toString()

    def create(self, name: str = "") -> None:
        """Create a directory if it does not exist."""
        self._files.mkdirs(self._at(name))

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names visible to Spark readers, or an empty list if the directory is missing."""
        if not self.has(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or directory, raising ``OSError`` if the destination exists or the rename fails."""
        if self.has(dst) or not self._files.rename(self._at(src), self._at(dst)):
            raise OSError(f"could not rename {src} to {dst} in {self.path}")

    def publish(self, name: str, text: str) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_name = posixpath.join(posixpath.dirname(name), f"_{uuid.uuid4().hex}")
        stream = self._files.create(self._at(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def set_date(self, name: str, modified_ms: int) -> None:
        """Set a file's modification time, if the file system supports it."""
        self._files.setTimes(self._at(name), modified_ms, -1)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
