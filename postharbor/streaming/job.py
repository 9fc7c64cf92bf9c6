"""Shared infrastructure for streaming jobs: triggers, batch ids and crash simulation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from concurrent.futures import Future
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postharbor.session import defaults, limit_listing_parallelism
from postharbor.storage.table import BatchId, BatchLogTable

Trigger = Mapping[str, str | bool]

TRIGGER_SECONDS = 2
CONTINUAL_TRIGGER: Trigger = {"processingTime": f"{TRIGGER_SECONDS} seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
# Without this, an availableNow run over a Python data source would stop after replaying a failed batch.
AVAILABLE_NOW_WRAPPER_CONF = {
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"
}
MAINTENANCE_INTERVAL_SECONDS = 30


class Job(ABC):
    """A streaming query with its own checkpoint. ``reads`` lists the input columns it requires."""

    reads: tuple[str, ...] = ("*",)

    def __init__(self, checkpoint: str):
        if not checkpoint:
            raise ValueError("a streaming job needs a checkpoint path")
        self.checkpoint = checkpoint

    @abstractmethod
    def start(
        self, stream: DataFrame, trigger: Trigger = CONTINUAL_TRIGGER
    ) -> StreamingQuery:
        """Start the query in the background, resuming from the checkpoint."""

    def run_once(self, stream: DataFrame) -> Self:
        """Process all available data, then stop."""
        with limit_listing_parallelism(stream.sparkSession), defaults(
            stream.sparkSession, AVAILABLE_NOW_WRAPPER_CONF
        ):
            self.attend(self.start(stream, AVAILABLE_NOW_TRIGGER))
        return self

    def attend(
        self, query: StreamingQuery, every_seconds: int = MAINTENANCE_INTERVAL_SECONDS
    ) -> None:
        """Await query termination, periodically compacting the job's tables without blocking micro-batches."""
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(every_seconds)
            for table in self.tables():
                table.compact()

    def tables(self) -> list[BatchLogTable]:
        """Return the tables of this job and of any jobs it wraps."""
        members = vars(self).values()
        nested_tables = [
            table
            for member in members
            if isinstance(member, Job)
            for table in member.tables()
        ]
        return [
            member for member in members if isinstance(member, BatchLogTable)
        ] + nested_tables


class TableJob(Job):
    """A job that writes each micro-batch to tables idempotently: tables skip batches they have already committed."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def write(self, rows: DataFrame, batch: BatchId) -> None:
        """Write one micro-batch of prepared rows."""

    def start(
        self, stream: DataFrame, trigger: Trigger = CONTINUAL_TRIGGER
    ) -> StreamingQuery:
        query_id: Future[str] = Future()
        query = (
            self.prepare(stream)
            .writeStream.foreachBatch(
                lambda df, batch_number: self.write(
                    df, BatchId(query_id.result(), batch_number)
                )
            )
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        query_id.set_result(str(query.id))
        return query


class CrashSimulator(TableJob):
    """Runs a job's next batch and injects a failure after the write but before the checkpoint commit.

    The job replays that batch on its next start, which tests its recovery.
    """

    MESSAGE = "crash drill: stopping between write and commit"

    def __init__(self, job: TableJob):
        super().__init__(job.checkpoint)
        self._job = job

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._job.prepare(stream)

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        self._job.write(rows, batch)
        raise RuntimeError(self.MESSAGE)

    def run_once(self, stream: DataFrame) -> Self:
        try:
            super().run_once(stream)
        except StreamingQueryException as exc:
            if self.MESSAGE not in str(exc):
                raise
        return self


def append_to_parquet(stream: DataFrame, folder: str) -> DataFrame:
    """Append all available stream data to a Parquet table in ``folder`` exactly once, and return the table."""
    table_path = f"{folder}/rows"
    writer = stream.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).trigger(**AVAILABLE_NOW_TRIGGER)
    writer.start(table_path, "parquet").awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(table_path)
