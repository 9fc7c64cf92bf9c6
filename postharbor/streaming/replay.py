"""Replay a captured table as incoming files so that streaming jobs can run on historical data.

A replay writes the table once, partitioned into numbered deliveries, and then moves one delivery
at a time into the job's source directory. It never adds rows or alters their content.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postharbor.functions.arrays import count_matching_prefix
from postharbor.functions.constants import constant_array
from postharbor.session import increase_write_parallelism
from postharbor.sources.folders import Folder
from postharbor.sources.landing import LandingFolder, PublishedLanding
from postharbor.sources.notes import MANIFEST_DIR, list_visible_files
from postharbor.sources.tables import (
    LINE_KEY_COLUMNS,
    distinct_lines,
    create_file_stream_reader,
)
from postharbor.streaming.job import Job
from postharbor.workspace import new_scratch_path

AnyJob = TypeVar("AnyJob", bound=Job)

DELIVERY_ROWS_PER_CORE = 5_000_000


class ParquetReplay:
    """Replays rows as Parquet files. Each iteration step publishes the next delivery.

    ``delivery_index`` assigns each row a delivery number less than ``deliveries``.
    """

    def __init__(self, rows: DataFrame, delivery_index: Column, deliveries: int):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._deliveries = deliveries
        self._folder = Folder(self._spark, new_scratch_path(self._spark, "replay"))
        self._folder.create("arrived")
        self._write(
            rows.withColumn("delivery", delivery_index.cast("int")),
            f"{self._folder.path}/waiting",
        )

    @classmethod
    def in_order(
        cls, rows: DataFrame, at_least: int = 2, order_by: str = "seq"
    ) -> ParquetReplay:
        """Range-partition the rows by ``order_by``, adding deliveries as needed so that each fits in a batch."""
        rows_per_batch = (
            DELIVERY_ROWS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
        )
        deliveries = max(at_least, rows.count() // rows_per_batch + 1)
        bounds = []
        if deliveries > 1:
            quantiles = constant_array(
                [i / deliveries for i in range(1, deliveries)], "array<double>"
            )
            bounds = (
                rows.agg(
                    F.percentile_approx(order_by, quantiles, 100 * deliveries)
                ).first()[0]
                or []
            )
        delivery_index = count_matching_prefix(
            constant_array(bounds, "array<bigint>"),
            lambda bound: bound < F.col(order_by),
        )
        return cls(rows, delivery_index, deliveries)

    @staticmethod
    def name_of(delivery_index: int) -> str:
        """Return the file name under which a delivery is published."""
        return f"{delivery_index:06d}"

    def __iter__(self) -> Iterator[int]:
        for index in range(self._deliveries):
            if self._folder.has(f"waiting/delivery={index}"):
                self._on_arrival(f"waiting/delivery={index}")
                self._folder.rename(
                    f"waiting/delivery={index}",
                    f"arrived/file_name={self.name_of(index)}",
                )
            yield index

    def stream(self, bounded: bool = False) -> DataFrame:
        """Return a stream of the published rows. Micro-batches contain whole deliveries unless ``bounded`` limits their size."""
        reader = create_file_stream_reader(self._spark, bounded=bounded).schema(
            self._schema
        )
        return reader.option("recursiveFileLookup", "true").parquet(
            f"{self._folder.path}/arrived"
        )

    def through(self, job: AnyJob, bounded: bool = False) -> AnyJob:
        """Run a job after each delivery, restarting it from its checkpoint every time."""
        stream_df = self.stream(bounded)
        for _ in self:
            job.run_once(stream_df)
        return job

    def while_running(self, job: AnyJob) -> AnyJob:
        """Start a job with its regular trigger and publish the deliveries while it runs."""
        self.feed(job.start(self.stream()))
        return job

    def feed(self, query: StreamingQuery) -> None:
        """Publish the deliveries one at a time, waiting for a running query to process each, then stop the query."""
        try:
            for _ in self:
                query.processAllAvailable()
        finally:
            query.stop()

    def _on_arrival(self, delivery_dir: str) -> None:
        """Set the modification time of a delivery's files to now, since monitoring measures latency from it."""
        now_ms = time.time_ns() // 1_000_000
        for part_file in self._folder.names(delivery_dir):
            self._folder.set_date(f"{delivery_dir}/{part_file}", now_ms)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.partitionBy("delivery").parquet(path)


class LineReplay(ParquetReplay):
    """Replays landed lines as JSON Lines files in a landing folder.

    The lines keep their order but are repartitioned into evenly sized part files, which avoids
    task skew for busy minutes and small files for quiet ones. Delivery numbers must follow
    file name order.
    """

    @classmethod
    def at_once(cls, lines: DataFrame) -> LandingFolder:
        """Publish all lines in a single delivery and return the landing folder."""
        replay = cls(lines, F.lit(0), deliveries=1)
        next(iter(replay))
        return replay.landing()

    @classmethod
    def by_hour(cls, lines: DataFrame) -> LineReplay:
        """Create a replay with one delivery for each hour that has files."""
        hour = F.substring("file_name", 1, len("posts_yyyy-MM-dd-HH"))
        hours = sorted(lines.agg(F.collect_set(hour)).first()[0])
        delivery_index = count_matching_prefix(
            constant_array(hours, "array<string>"), lambda bound: bound < hour
        )
        return cls(lines, delivery_index, max(len(hours), 1))

    def landing(self) -> LandingFolder:
        """Return the landing folder that deliveries are published to."""
        return LandingFolder(self._spark, f"{self._folder.path}/arrived")

    def stream(self, bounded: bool = False) -> DataFrame:
        """Return a stream of the published lines. They are ordered by version, so micro-batches are always bounded, as in production."""
        return self.landing().stream()

    def _write(self, rows: DataFrame, path: str) -> None:
        _write_lines(rows, "delivery", path)


class LandingFileReplay:
    """Rebuilds the original text files from landed lines and moves them into ``path`` on request."""

    def __init__(self, lines: DataFrame):
        self._folder = Folder(
            lines.sparkSession, new_scratch_path(lines.sparkSession, "collector")
        )
        self.path = self._folder.path
        deduplicated_df = (
            lines.withColumn("file", F.hex("file_name"))
            .repartition("file")
            .dropDuplicates(["file", "line_no"])
        )
        writer = (
            deduplicated_df.sortWithinPartitions("file", "line_no")
            .select("file", "line")
            .write.partitionBy("file")
        )
        with increase_write_parallelism(lines.sparkSession):
            writer.option("maxRecordsPerFile", 0).text(f"{self.path}/_open")

    def close(self, files_df: DataFrame) -> None:
        """Publish the files listed in the ``file_name`` column. Files with no lines are created empty."""
        for (file_name,) in files_df.select("file_name").toLocalIterator():
            if part_files := self._folder.names(
                partition_dir := f"_open/file={file_name.encode().hex().upper()}"
            ):
                self._folder.rename(f"{partition_dir}/{part_files[0]}", file_name)
            else:
                self._folder.publish(file_name, "")


def replay_in_order(job: AnyJob, rows: DataFrame) -> AnyJob:
    """Replay rows through a job in ``seq`` order, restarting it between batches. Only the columns it reads are copied."""
    return ParquetReplay.in_order(rows.select(*job.reads)).through(job)


def restore_files(lines: DataFrame, path: str) -> LandingFolder:
    """Write landed lines to a new landing folder under their original file names."""
    _write_lines(lines, "file_name", path)
    return LandingFolder(lines.sparkSession, path)


def publish_lines(lines: DataFrame, path: str) -> PublishedLanding:
    """Write landed lines to a new landing folder as sorted, evenly sized part files and publish them in one manifest entry."""
    landing = PublishedLanding(lines.sparkSession, path)
    data_dir = f"{MANIFEST_DIR}/files"
    _write_lines(
        lines.withColumn("delivery", F.lit(0)),
        "delivery",
        f"{landing.folder.path}/{data_dir}",
    )
    landing.notes.append(
        list_visible_files(landing.notes.folder, data_dir, recursive=True)
    )
    return landing


def _write_lines(lines: DataFrame, partition_column: str, path: str) -> None:
    sort_columns = dict.fromkeys([partition_column, *LINE_KEY_COLUMNS])
    sorted_df = (
        distinct_lines(lines)
        .repartitionByRange(*LINE_KEY_COLUMNS)
        .sortWithinPartitions(*sort_columns)
    )
    with increase_write_parallelism(lines.sparkSession):
        sorted_df.select(
            partition_column, _sanitize_text_line(F.col("line"))
        ).write.partitionBy(partition_column).text(path)


def _sanitize_text_line(line: Column) -> Column:
    """Prevent a text reader from splitting a line at an embedded newline or stripping a leading byte order mark.

    JSON parsing is unaffected: it treats a carriage return like a line feed and ignores a leading space.
    """
    single_line = F.replace(line, F.lit("\n"), F.lit("\r"))
    return F.when(
        line.startswith("\N{BYTE ORDER MARK}"), F.concat(F.lit(" "), single_line)
    ).otherwise(single_line)
