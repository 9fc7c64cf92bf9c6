"""Persistent counts of received posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postharbor.operators.counters import (
    build_received_report,
    compute_session_totals,
    total_received,
)
from postharbor.storage.table import BatchId, BatchLogTable, aggregate_by_key


class Ledger(BatchLogTable):
    """Counts posts received per collector session, exactly once across restarts."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            "session_id bigint, n bigint",
            aggregate_by_key("session_id", {"n": F.sum}),
        )

    def open_with(self, previous_counts: DataFrame) -> Ledger:
        """Seed the ledger with the sum of ``n`` from a previous counter. Only the first call has any effect."""
        initial_total = total_received(previous_counts).select(
            F.lit(None).alias("session_id"), F.col("total_received").alias("n")
        )
        self.write(initial_total, BatchId("opening"))
        return self

    def latest_session(self) -> Column:
        """Return the id of the latest session that received any posts, as a scalar subquery."""
        return self.read().agg(F.max("session_id")).scalar()

    def progress(self, unique_stored: int, session: Column | None = None) -> DataFrame:
        """Return one row with the total, unique and session counts. Defaults to the latest session."""
        received = build_received_report(
            self.read(), self.latest_session() if session is None else session
        )
        unique_stored_col = F.lit(unique_stored).cast("bigint").alias("unique_stored")
        return received.select("total_received", unique_stored_col, "session_received")

    def by_session(self, sessions: DataFrame | None = None) -> DataFrame:
        """Return each session's count and the running total at the end of that session.

        Every ``session_id`` in ``sessions`` is included, even if it received no posts.
        """
        counts = self.read()
        if sessions is not None:
            counts = counts.unionByName(
                sessions.select("session_id", F.lit(0).alias("n"))
            )
        return (
            compute_session_totals(counts)
            .filter(F.col("session_id").isNotNull())
            .drop("batches")
        )
