"""Monitor the throughput, batch duration and end-to-end latency of a running ingest job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postharbor.storage.table import BatchId, BatchLogTable, keep_latest
from postharbor.streaming.job import TRIGGER_SECONDS

logger = logging.getLogger(__name__)


class HealthMonitor:
    """Records Spark's progress report for every batch and warns when a batch exceeds the trigger interval."""

    METRICS = "arrivals"
    SCHEMA = (
        "query_id string, batch bigint, started_at timestamp, lines bigint, lines_per_second double,"
        " duration_ms bigint, file_to_store_ms bigint, overran boolean"
    )

    def __init__(
        self, spark: SparkSession, path: str, budget_ms: int = TRIGGER_SECONDS * 1000
    ):
        self.batches = BatchLogTable(
            spark, path, self.SCHEMA, keep_latest(["query_id", "batch"], "started_at")
        )
        self._budget_ms = budget_ms

    def observe(self, lines: DataFrame) -> DataFrame:
        """Attach an observed metric to a landing stream that reports each batch's earliest ``landed_at``."""
        return lines.observe(
            self.METRICS, F.unix_millis(F.min("landed_at")).alias("oldest_ms")
        )

    def watch(self, query: StreamingQuery, poll_seconds: int = 10) -> None:
        """Poll a query over an observed stream and record its batch metrics until it terminates."""
        metrics_batch, last_recorded_id, terminated = BatchId(), -1, False
        while not terminated:
            terminated = query.awaitTermination(poll_seconds)
            new_reports = [
                report
                for report in query.recentProgress
                if report.batchId > last_recorded_id and "addBatch" in report.durationMs
            ]
            if new_reports:
                self._record(new_reports, metrics_batch)
                self.batches.compact()
                metrics_batch, last_recorded_id = (
                    BatchId(metrics_batch.writer, metrics_batch.number + 1),
                    new_reports[-1].batchId,
                )

    def _record(self, reports: list, batch: BatchId) -> None:
        rows = []
        for report in reports:
            duration_ms = report.durationMs["triggerExecution"]
            if duration_ms > self._budget_ms:
                logger.warning(
                    "batch %d took %d ms, over its %d ms",
                    report.batchId,
                    duration_ms,
                    self._budget_ms,
                )
            arrival_metrics = report.observedMetrics.get(self.METRICS)
            oldest_ms = arrival_metrics["oldest_ms"] if arrival_metrics else None
            rows.append(
                (
                    str(report.id),
                    report.batchId,
                    report.timestamp,
                    report.numInputRows,
                    duration_ms,
                    oldest_ms,
                )
            )
        metrics_df = self.batches.spark.createDataFrame(
            rows,
            "query_id string, batch bigint, started_at string, lines bigint, duration_ms bigint, oldest_ms bigint",
        )
        finished_ms = F.unix_millis(F.col("started_at").cast("timestamp")) + F.col(
            "duration_ms"
        )
        derived_columns = {
            "lines_per_second": F.try_divide(F.col("lines") * 1000, "duration_ms"),
            "file_to_store_ms": finished_ms - F.col("oldest_ms"),
            "overran": F.col("duration_ms") > self._budget_ms,
        }
        self.batches.write(metrics_df.coalesce(1).withColumns(derived_columns), batch)
