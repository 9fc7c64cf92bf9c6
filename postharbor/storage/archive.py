"""Long-term storage layouts for landed lines and posts: a Parquet archive and compacted files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postharbor.functions.clock import (
    MINUTE,
    parse_file_minute,
    floor_div,
    format_minute,
    period_start,
    utc_day,
    utc_hour,
)
from postharbor.functions.variants import as_string, entry_texts
from postharbor.operators.parsing import parse_lines
from postharbor.sources.folders import Folder, escape_glob
from postharbor.sources.tables import LINE_KEY_COLUMNS, distinct_lines

COMPRESSION = "zstd"
LINE_NUMBERS_PER_BLOCK = 1 << 18
LINES_PER_COMPACTED_FILE = 500_000


class Archive:
    """Stores landed posts as compressed Parquet, partitioned by day and hour.

    Frequently queried fields have their own columns. The full post is stored in the ``post`` variant
    column, which Spark shreds per file, so the files remain readable as one table when fields are
    added, removed or change type. Lines that are not posts are stored raw under ``kind=other``.

    Each write adds a new version (``edition``) of the hours it covers, and readers use each hour's latest
    committed version. An hour is therefore replaced atomically, and a failed write does not affect readers.
    """

    SCHEMA = (
        "file_name string, line_no bigint, id bigint, text string, user_id bigint, filter_level string, edits bigint,"
        " hashtags array<string>, post variant, line string, day date, hour int, edition string, kind string"
    )
    FIELDS = (
        "user: struct<id: bigint>",
        "filter_level: variant",
        "edit_info: struct<edits: bigint>",
        "entities: struct<hashtags: variant>",
    )
    FINISHED = "_finished"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(self, lines: DataFrame) -> None:
        """Archive complete hours of numbered lines, replacing only the hours present in the input."""
        edition = f"{len(self._folder.names(self.FINISHED)):06d}-{uuid.uuid4().hex}"
        minute = parse_file_minute("file_name")
        is_post = F.col("id").isNotNull()
        lines_with_hour = distinct_lines(lines).withColumns(
            {"day": utc_day(minute), "hour": utc_hour(minute)}
        )
        archive_df = (
            parse_lines(lines_with_hour.hint("rebalance", "day", "hour"), *self.FIELDS)
            .withColumn("post", F.when(is_post, F.try_parse_json("line")))
            .select(
                *LINE_KEY_COLUMNS,
                "id",
                "text",
                F.col("json.user.id").alias("user_id"),
                as_string(F.col("json.filter_level")).alias("filter_level"),
                F.col("json.edit_info.edits").alias("edits"),
                entry_texts(F.col("json.entities.hashtags")).alias("hashtags"),
                "post",
                # Variants cannot hold duplicate keys, so posts that have them are also stored raw.
                F.when(F.col("post").isNull(), F.col("line")).alias("line"),
                "day",
                "hour",
                F.lit(edition).alias("edition"),
                F.when(is_post, "post").otherwise("other").alias("kind"),
            )
        )
        archive_df.write.parquet(
            self._folder.path, "append", ["day", "hour", "edition", "kind"], COMPRESSION
        )
        self._folder.create(f"{self.FINISHED}/edition={edition}")

    def posts(self) -> DataFrame:
        """Return all archived posts."""
        return self._read("post")

    def other_lines(self) -> DataFrame:
        """Return the archived lines that are not posts."""
        return self._read("other").select(*LINE_KEY_COLUMNS, "day", "hour", "line")

    def _read(self, kind: str) -> DataFrame:
        folder = self._folder
        committed = set(folder.names(self.FINISHED))
        hours = [
            f"{day}/{hour}" for day in folder.names() for hour in folder.names(day)
        ]
        editions = {hour: committed.intersection(folder.names(hour)) for hour in hours}
        paths = [
            escape_glob(f"{folder.path}/{hour}/{max(names)}")
            for hour, names in editions.items()
            if names
        ]
        reader = self._spark.read.schema(self.SCHEMA).options(
            **({"basePath": folder.path} if paths else {})
        )
        return (
            reader.parquet(*paths).filter(F.col("kind") == kind).drop("edition", "kind")
        )


def compact_lines(lines: DataFrame, path: str, minutes: int = 10) -> DataFrame:
    """Compact numbered lines into compressed files at a new path, partitioned by ``period``, and read them back.

    Each line is assigned its ``position`` within the period. Lines are first counted per block to get each
    block's offset, so a large period can be numbered and written by many tasks. The row counts of the
    output are validated against the source.
    """
    period = F.coalesce(
        format_minute(period_start(parse_file_minute("file_name"), minutes * MINUTE)),
        F.lit("other"),
    )
    block_key = ["file_name", "block"]
    lines = distinct_lines(lines).withColumn(
        "block", floor_div(F.col("line_no"), LINE_NUMBERS_PER_BLOCK)
    )
    block_counts = lines.groupBy(*block_key).count().withColumn("period", period)
    block_offsets = (
        block_counts.withColumn(
            "before",
            F.sum("count").over(Window.partitionBy("period").orderBy(*block_key))
            - F.col("count"),
        )
        .withColumn("part", floor_div(F.col("before"), LINES_PER_COMPACTED_FILE))
        .withColumn(
            "before_part", F.min("before").over(Window.partitionBy("period", "part"))
        )
    )
    row_in_part = F.row_number().over(
        Window.partitionBy("period", "part").orderBy(*LINE_KEY_COLUMNS)
    )
    numbered = lines.join(block_offsets, block_key).select(
        "period", (F.col("before_part") + row_in_part).alias("position"), "line"
    )
    numbered.write.partitionBy("period").parquet(path, compression=COMPRESSION)

    compacted = (
        lines.sparkSession.read.schema(numbered.schema)
        .parquet(path)
        .select(*numbered.columns)
    )
    verify_counts(block_counts.select("period", "count"), compacted)
    return compacted


def verify_counts(expected: DataFrame, compacted: DataFrame) -> None:
    """Raise if the row count of any ``period`` differs from the sum of its expected ``count`` values."""
    signed_counts = expected.unionByName(
        compacted.select("period", F.lit(-1).alias("count"))
    )
    mismatch = (
        signed_counts.groupBy("period")
        .agg(F.sum("count").alias("missing"))
        .filter(F.col("missing") != 0)
        .first()
    )
    if mismatch:
        raise ValueError(
            f"compacted period {mismatch.period} is off by {mismatch.missing} lines"
        )
