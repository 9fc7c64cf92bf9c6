"""A table bucketed by key, so Spark can group or join on that key without a shuffle."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postharbor.sources.folders import Folder, escape_glob

LAYOUT_PATH = "_layout"


class ShardedTable:
    """A bucketed Parquet table. Its schema and bucket spec are stored with the data, so any session can open it by path.

    Writes spread even a skewed shard, such as that of a viral post, across many tasks. A shuffle-free read uses
    one task per shard, so deduplicate or aggregate hot keys before appending, for example with ``latest_by_key``.
    """

    def __init__(self, spark: SparkSession, path: str):
        if escape_glob(path) != path:
            raise ValueError(f"Spark's catalog would take {path} for a pattern")
        self._spark = spark
        self._folder = Folder(spark, path)

    def append(self, rows: DataFrame, num_shards: int, key: str = "id") -> ShardedTable:
        """Append rows. The first call sets the schema, the bucket key and the number of shards."""
        if num_shards < 1:
            raise ValueError("shards must be at least 1")
        if not self._folder.has(LAYOUT_PATH):
            self._folder.publish(
                LAYOUT_PATH,
                json.dumps([rows.schema.toNullable().toDDL(), key, num_shards]),
            )
        writer = (
            rows.hint("rebalance", num_shards, key)
            .write.bucketBy(num_shards, key)
            .sortBy(key)
        )
        writer.saveAsTable(self._in_catalog(), "parquet", "append")
        return self

    def read(self) -> DataFrame:
        """Return all rows, partitioned by the bucket key."""
        self._spark.catalog.refreshTable(table_name := self._in_catalog())
        return self._spark.table(table_name)

    def by_shard(self) -> DataFrame:
        """Return all rows with a ``shard`` column parsed from the file name. Large files are split across tasks."""
        df = self._spark.read.schema(self.read().schema).parquet(
            escape_glob(self._folder.path)
        )
        return df.withColumn(
            "shard",
            F.regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast("int"),
        )

    def _in_catalog(self) -> str:
        schema_ddl, key, num_shards = json.loads(self._folder.read(LAYOUT_PATH))
        table_name = (
            f"shards_{hashlib.sha256(self._folder.uri.encode()).hexdigest()[:32]}"
        )
        layout = f"USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {num_shards} BUCKETS LOCATION :path"
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) {layout}",
            {"path": self._folder.full_path},
        )
        return table_name
