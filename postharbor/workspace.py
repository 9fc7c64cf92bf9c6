"""Staging and caching of intermediate DataFrames so that they can be recovered after executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory configured by ``spark.checkpoint.dir``.

    Results are read lazily from these paths, so the library never deletes them. Set a
    retention policy on the shared directory.
    """
    return f"{_get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet and return a DataFrame that reads the written copy.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    staging_path = new_scratch_path(spark, prefix)
    rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(staging_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return _get_local_temp_folder()
    raise ValueError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="postharbor-")
