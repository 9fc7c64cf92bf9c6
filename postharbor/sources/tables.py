"""Read tables from a capture directory, which stores each one as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from postharbor.sources.folders import escape_glob

BATCH_BYTES_PER_CORE = 1 << 30
# By default, Spark silently skips files more than a week older than the newest file it has seen.
NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "100000d"}
LINE_KEY_COLUMNS = ["file_name", "line_no"]


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None, bounded: bool = True
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of its modification time.

    Batches are limited to ``max_files`` files if set. Otherwise, ``bounded`` applies a byte limit based on cluster size.
    """
    reader = spark.readStream.options(**NO_AGE_LIMIT_OPTIONS)
    if max_files is not None:
        return reader.option("maxFilesPerTrigger", max_files)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes) if bounded else reader


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from the capture directory."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in place, with no ordering guarantee."""
    table_glob = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    schema = read_table(spark, data_dir, name).schema
    return create_file_stream_reader(spark).schema(schema).parquet(table_glob)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate landed lines that were shipped more than once, by file name and line number."""
    return lines.dropDuplicates(LINE_KEY_COLUMNS)
