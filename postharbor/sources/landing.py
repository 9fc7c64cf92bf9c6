"""The landing folder, which is the only interface between the collector and the ingest job."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from postharbor.functions.clock import build_minute_file_name, format_minute
from postharbor.operators.ordered import SLICE_COLUMN, with_running_sums
from postharbor.operators.parsing import parse_with_schema, with_json_struct
from postharbor.session import limit_listing_parallelism, increase_write_parallelism
from postharbor.sources.folders import Folder, escape_glob
from postharbor.sources.notes import (
    MANIFEST_DIR,
    ManifestLog,
    ManifestDataSource,
    list_visible_files,
)
from postharbor.sources.tables import create_file_stream_reader

VERSION_TYPE = "struct<file_name: string, batch: bigint, part: bigint, offset: bigint, row: bigint>"
# Spark's placeholder for a null or empty value in a partition directory name.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark readers skip directories whose names start with an underscore.
STAGING_DIR = "_unfinished"
# Spark allows re-registering a data source, but registration is not thread-safe.
_registration_lock = threading.Lock()


class LandingFolder:
    """A directory of JSON Lines files.

    A landing file is either a single file, such as ``posts_2024-03-09-2100.log``, or a directory of part
    files that tasks can write in parallel: ``batch=7/minute=2024-03-09-2100`` holds a contiguous range of
    that same file, and ``file_name=...`` holds a file with any name. Reads return ``file_name``, ``line``,
    ``landed_at`` and a ``version`` that orders lines by file name and then by position in the file.
    """

    FORMAT = "text"
    FILE_COLUMNS = {"line": "string"}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def land(self, posts_df: DataFrame, batch_id: int) -> None:
        """Write each post's raw ``line``, partitioned by arrival minute, unless the batch is already committed.

        Part files are contiguous ``seq`` ranges within a minute, so a low-volume minute produces one file
        and a high-volume minute is split across tasks. A single rename commits the batch atomically.
        """
        if not self.folder.has(batch_dir := f"batch={batch_id}"):
            self._write_parts(
                posts_df, staging_dir := f"{STAGING_DIR}/{uuid.uuid4().hex}"
            )
            self.folder.rename(staging_dir, batch_dir)

    def has_writer(self) -> bool:
        """Return whether a collector has started writing to this folder."""
        return self.folder.has(STAGING_DIR) or self.folder.has(MANIFEST_DIR)

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read all landed lines, or only those in a subset of the paths returned by :meth:`files`."""
        input_paths = [self.folder.path] if paths is None else paths
        return self._lines(
            self._load(self.spark.read, [escape_glob(path) for path in input_paths])
        )

    def numbered_lines(self) -> DataFrame:
        """Return ``file_name``, ``line_no`` and ``line``, the input schema for audits and archives."""
        return with_line_numbers(with_row_order(self.read())).select(
            "file_name", "line_no", "line"
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream the lines of new files as raw text, so that no schema is required and no fields are dropped.

        Each micro-batch reads at most ``max_files`` files; the default limit depends on the cluster size.
        The stream can start before the collector has created the folder.
        """
        self.folder.create()
        return self._lines(
            self._load(
                create_file_stream_reader(self.spark, max_files), self.folder.path
            )
        )

    def stream_json(self, schema: StructType | str) -> DataFrame:
        """Stream new files parsed with the given schema. A malformed line produces a row of nulls."""
        return parse_with_schema(self.stream(), schema)

    def files(self) -> DataFrame:
        """Return the ``path`` of each committed, non-empty part file and the ``file_name`` it belongs to."""
        self._check_layout()
        with limit_listing_parallelism(self.spark):
            listing_df = self.spark.read.load(
                escape_glob(self.folder.path), "binaryFile", recursiveFileLookup=True
            )
        uri = F.col("_metadata.file_path")
        return listing_df.select(
            _file_name_from_uri(uri).alias("file_name"), _unescape(uri).alias("path")
        )

    def _write_parts(self, posts_df: DataFrame, output_dir: str) -> None:
        sort_cols = ("minute", "seq")
        partitioned_df = posts_df.withColumn(
            "minute", format_minute("received_at")
        ).repartitionByRange(*sort_cols)
        writer = (
            partitioned_df.sortWithinPartitions(*sort_cols)
            .select(*self.FILE_COLUMNS, "minute")
            .write.partitionBy("minute")
        )
        with increase_write_parallelism(self.spark):
            writer.save(
                f"{self.folder.path}/{output_dir}", self.FORMAT, maxRecordsPerFile=0
            )

    def _check_layout(self) -> None:
        """Fail on a layout mismatch, since the reader would otherwise see no files and silently wait forever."""
        if self.folder.has(MANIFEST_DIR):
            raise ValueError(f"{self.folder.path} is a published landing folder")

    def _load(
        self, reader: DataFrameReader | DataStreamReader, path: str | list[str]
    ) -> DataFrame:
        self._check_layout()
        with limit_listing_parallelism(self.spark):
            return reader.load(
                path,
                self.FORMAT,
                _schema(self.FILE_COLUMNS),
                lineSep="\n",
                recursiveFileLookup=True,
            )

    def _lines(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "file_name", _file_name_from_uri(F.col("_metadata.file_path"))
        ).select(
            "file_name",
            self._line().alias("line"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            self._version().alias("version"),
        )

    def _line(self) -> Column:
        """Return the line column, failing on Parquet files, which would otherwise be permanently skipped as malformed."""
        layout_error = F.raise_error(
            f"{self.folder.path} is a numbered landing folder, not one of text files"
        )
        return F.when(
            F.col("_metadata.file_name").endswith(".parquet"), layout_error
        ).otherwise(F.col("line"))

    def _version(self) -> Column:
        return F.struct(
            F.col("file_name"),
            F.regexp_extract(
                "_metadata.file_path", r"/batch=(\d+)/minute=[^/]+/[^/]+$", 1
            ).try_cast("bigint"),
            F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast(
                "bigint"
            ),
            F.col("_metadata.file_block_start"),
            F.lit(None),
        ).cast(VERSION_TYPE)


class PublishedLanding(LandingFolder):
    """A landing folder whose text files become visible once a numbered manifest lists them; see ``notes``.

    Use this layout on object stores and for jobs that run for months. Batches commit atomically without
    renames, and the cost of a trigger depends only on the new files, not on the number or age of files in
    the folder. Only one writer is supported: a collector, or the job that ships another collector's files.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.notes = ManifestLog(self.folder.uri)

    def land(self, posts_df: DataFrame, batch_id: int) -> None:
        """Write a batch as part files, as the base class does, and commit them in the manifest numbered ``batch_id``."""
        if batch_id > len(self.notes):
            raise ValueError(
                f"{self.folder.path} lacks the batches before number {batch_id}"
            )
        if batch_id == len(self.notes):
            self._write_parts(
                posts_df,
                batch_dir := f"{MANIFEST_DIR}/files/{uuid.uuid4().hex}/batch={batch_id}",
            )
            self.notes.append(
                list_visible_files(self.notes.folder, batch_dir, recursive=True)
            )

    def record(self) -> DataFrame:
        """Return each published file's ``file_name``, manifest number (``note``) and relative ``path``."""
        manifest_paths = (
            [escape_glob(f"{self.folder.path}/{MANIFEST_DIR}/notes")]
            if len(self.notes)
            else []
        )
        manifests_df = self._load(self.spark.read, manifest_paths).select(
            "line", "_metadata.file_name"
        )
        manifest_id = (
            F.substring_index("file_name", "-", 1).cast("bigint").alias("note")
        )
        entries_df = with_json_struct(
            manifests_df, "line", "files: array<struct<path: string>>"
        ).select(manifest_id, F.inline("json.files"))
        encoded_path = F.replace("path", F.lit("%"), F.lit("%25"))
        return entries_df.select(
            _file_name_from_uri(encoded_path).alias("file_name"), "note", "path"
        )

    def files(self) -> DataFrame:
        """Return the ``path`` of each published part file and the ``file_name`` it belongs to."""
        return self.record().select(
            "file_name", F.concat(F.lit(f"{self.folder.path}/"), "path").alias("path")
        )

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        return super().read(
            [row.path for row in self.files().collect()] if paths is None else paths
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream the files listed in new manifests. A micro-batch reads all of them; use ``CatchUpRunner`` to split a backlog."""
        if max_files is not None:
            raise ValueError(
                "a stream of published files takes whole notes, not a number of files"
            )
        self._check_layout()
        with _registration_lock:
            self.spark.dataSource.register(ManifestDataSource)
        options = {
            "uri": self.folder.uri,
            "cores": self.spark.sparkContext.defaultParallelism,
        }
        file_metadata = F.struct(
            "file_path",
            F.substring_index("file_path", "/", -1).alias("file_name"),
            "file_block_start",
            F.timestamp_millis("published_ms").alias("file_modification_time"),
        )
        lines_df = self.spark.readStream.load(
            format=ManifestDataSource.name(), **options
        )
        return self._lines(
            lines_df.select(
                F.col("line").cast("string"), file_metadata.alias("_metadata")
            )
        )

    def _check_layout(self) -> None:
        if self.folder.names():
            raise ValueError(
                f"{self.folder.path} holds files that were not published; ship them to a new folder"
            )


class NumberedLanding(LandingFolder):
    """A landing folder of Parquet files that store the feed's ``seq`` with each raw line.

    The text layout orders deliveries of a post by arrival minute first. Use this layout when feed order
    must take precedence even if the clock moves backwards or the feed's files arrive out of order.
    """

    FORMAT = "parquet"
    FILE_COLUMNS = {"line": "string", "seq": "bigint"}

    def numbered_lines(self) -> DataFrame:
        """Return the lines with ``seq`` as ``line_no``."""
        return self.read().select(
            "file_name", F.col("version.row").alias("line_no"), "line"
        )

    def _line(self) -> Column:
        return F.col("line")

    def _version(self) -> Column:
        return _build_version(F.lit(None), F.col("seq"))


def with_versions(lines_df: DataFrame) -> DataFrame:
    """Add the ``version`` column that the store orders by, built from ``file_name`` and ``line_no``."""
    return lines_df.withColumn(
        "version", _build_version(F.col("file_name"), F.col("line_no"))
    )


def with_row_order(lines_df: DataFrame) -> DataFrame:
    """Populate ``version.row`` for a batch of text lines, which have no line numbers.

    Each task reads its file split sequentially, so ``monotonically_increasing_id`` captures line order
    without a shuffle. Streaming DataFrames do not support that function, so call this on each micro-batch.
    """
    row_id = F.coalesce(F.col("version.row"), F.monotonically_increasing_id())
    return lines_df.withColumn("version", F.col("version").withField("row", row_id))


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per file, counting each split separately. Requires ``version.row`` to be populated."""
    splits_df = lines_df.withColumn(SLICE_COLUMN, F.col("version").dropFields("row"))
    return with_running_sums(
        splits_df, "file_name", "version", {"line_no": F.lit(1)}
    ).drop(SLICE_COLUMN)


def _build_version(file_name: Column, row_number: Column) -> Column:
    return F.struct(file_name, F.lit(None), F.lit(None), F.lit(None), row_number).cast(
        VERSION_TYPE
    )


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {type_name}" for name, type_name in columns.items())


def _file_name_from_uri(uri: Column) -> Column:
    """Derive the landing file name from a part file's URI. Partition values are escaped twice, by Spark and by the URI."""
    escaped_name = _partition_value(uri, "file_name")
    return F.coalesce(
        build_minute_file_name(_partition_value(uri, "minute")),
        F.when(escaped_name == HIVE_DEFAULT_PARTITION, "").otherwise(
            _unescape(_unescape(escaped_name))
        ),
        _unescape(F.substring_index(uri, "/", -1)),
    )


def _partition_value(uri: Column, key: str) -> Column:
    """Return the partition value if the file's parent directory is named ``key=value``, otherwise null."""
    parent_dir = F.substring_index(F.substring_index(uri, "/", -2), "/", 1)
    return F.when(
        parent_dir.startswith(f"{key}="), F.substr(parent_dir, F.lit(len(key) + 2))
    )


def _unescape(encoded: Column) -> Column:
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
