"""Spark configuration helpers. The library works with any session and reverts the settings it changes."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
CLI_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # Unlike the default INT96 encoding, this one has min/max statistics that let scans skip old rows.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_conf_override_lock = threading.Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def start_session(app_name: str) -> SparkSession:
    """Get or create a session for the CLI. Settings passed to ``spark-submit`` take precedence."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    _set_conf_defaults(spark, CLI_DEFAULT_CONF)
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that the user has not configured. The last thread to exit unsets them."""
    with _conf_override_lock:
        acquired_keys = [
            key for key in settings if _conf_ref_counts[spark, key]
        ] + _set_conf_defaults(spark, settings)
        _conf_ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _conf_override_lock:
            for key in acquired_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core. Spark defaults to one per path, and landing folders have many paths."""
    num_tasks = str(spark.sparkContext.defaultParallelism)
    return defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def increase_write_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Spread small writes across cores, since even a few megabytes can produce hundreds of per-minute files."""
    return defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}
    )


def _set_conf_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
