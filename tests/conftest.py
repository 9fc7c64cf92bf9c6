"""Shared test fixtures: a local Spark session and the test captures."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from postharbor.operators import counters, matching, skew, traffic
from postharbor.storage import archive, upkeep
from postharbor.streaming import collector
from postharbor.workspace import CHECKPOINT_DIR_KEY
from tests.captures import write_capture, write_edge_case_capture

# The tests run thousands of tiny jobs, for which full JIT compilation and checksum files are pure overhead.
FAST_TEST_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session that retries failed tasks, as a cluster would.

    The session time zone is not UTC and has a DST transition within the captures; no result may depend on it.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=FAST_TEST_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_capture(tmp_path_factory) -> str:
    return write_edge_case_capture(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_capture(tmp_path_factory) -> str:
    return write_capture(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="class")
def as_if_large(spark):
    """Force small inputs onto the large-input code paths: hot keys are split and automatic broadcast joins are disabled."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "HOT_KEY_ROWS", 5)
        patch.setattr(matching, "SIEVE_ROWS", 5)
        patch.setattr(upkeep, "FILES_PER_SCAN", 2)
        patch.setattr(collector, "SEQ_BITS_PER_SLICE", 4)
        patch.setattr(archive, "LINE_NUMBERS_PER_BLOCK", 64)
        patch.setattr(archive, "LINES_PER_COMPACTED_FILE", 25)
        patch.setattr(counters, "TICKS_PER_ARRAY", 7)
        patch.setattr(traffic, "LAGS_PER_SLICE", 60_000)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        yield
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="class")
def side_by_side(request):
    """Run a function concurrently for the ``name`` of each selected test in a class, since tiny jobs mostly wait."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield lambda func: {name: pool.submit(func, name) for name in names}
    pool.shutdown(cancel_futures=True)
