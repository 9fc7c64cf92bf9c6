"""A table sorted by key and range-partitioned into segments, with an index of each segment's key range."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from postharbor.functions.arrays import count_matching_prefix
from postharbor.functions.text import evaluate_once
from postharbor.sources.folders import escape_glob

SEGMENT_BYTES = 256 << 20
# At the upper limit, segments grow in size instead of number, so the index fits in each task's memory.
FEWEST_SEGMENTS, MOST_SEGMENTS = 8, 1 << 16


class IndexedSegments:
    """A write-once folder holding the ``rows`` and ``index`` tables. The first of ``sort_columns`` is the key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_columns: list[str],
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._order = sort_columns

    def write(self, rows: DataFrame, total_bytes: int) -> None:
        """Write sorted segments and their index. With additional sort columns, a hot key may span several segments."""
        num_segments = min(
            max(total_bytes // SEGMENT_BYTES + 1, FEWEST_SEGMENTS), MOST_SEGMENTS
        )
        key = self._order[0]
        segmented_df = rows.repartitionByRange(num_segments, *self._order).withColumn(
            "segment", F.spark_partition_id()
        )
        sorted_df = segmented_df.sortWithinPartitions("segment", *self._order)
        sorted_df.write.partitionBy("segment").parquet(f"{self._path}/rows")
        key_ranges = self.rows.groupBy("segment").agg(
            F.min(key).alias("first_key"), F.max(key).alias("last_key")
        )
        key_ranges.filter(F.col("first_key").isNotNull()).coalesce(1).write.parquet(
            f"{self._path}/index"
        )

    @cached_property
    def rows(self) -> DataFrame:
        """All rows, each with its ``segment``."""
        return self._read("rows", *self._schema)

    @cached_property
    def index(self) -> DataFrame:
        """Each ``segment`` with its ``first_key`` and ``last_key``."""
        key_type = self._schema[self._order[0]].dataType
        return self._read(
            "index",
            StructField("first_key", key_type),
            StructField("last_key", key_type),
        )

    def around(self, keys: DataFrame) -> DataFrame:
        """Return the rows of segments that may contain any of the keys. Spark prunes other partitions at runtime."""
        key = F.col(self._order[0])
        index_entry = F.struct("segment", "first_key", "last_key")

        def find_candidate_segments(index: Column) -> Column:
            start = count_matching_prefix(
                index, lambda segment: segment["last_key"] < key
            )
            end = count_matching_prefix(
                index, lambda segment: segment["first_key"] <= key
            )
            return F.slice(index, start + 1, end - start)["segment"]

        index = (
            self.index.coalesce(1)
            .agg(F.sort_array(F.collect_list(index_entry)))
            .scalar()
        )
        candidates = keys.select(key, index.alias("index")).select(
            F.explode(evaluate_once(F.col("index"), find_candidate_segments)).alias(
                "touched"
            )
        )
        return self.rows.filter(
            F.array_contains(
                candidates.agg(F.collect_set("touched")).scalar(), F.col("segment")
            )
        )

    def _read(self, table: str, *fields: StructField) -> DataFrame:
        schema = StructType([*fields, StructField("segment", IntegerType())])
        return self._spark.read.schema(schema).parquet(
            escape_glob(f"{self._path}/{table}")
        )
