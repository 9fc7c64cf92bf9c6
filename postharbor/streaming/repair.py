"""Quarantine the lines that ingest rejects, and later recover the posts that can be repaired."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postharbor.operators.filters import is_excluded
from postharbor.operators.keyed import latest_by_key
from postharbor.operators.mending import repair_lines
from postharbor.operators.parsing import parse_lines
from postharbor.sources.landing import VERSION_TYPE, with_row_order
from postharbor.storage.documents import DocumentStore, posts_to_documents
from postharbor.storage.table import BatchId, BatchLogTable, keep_latest
from postharbor.streaming.ingest import Ingest
from postharbor.streaming.job import TableJob
from postharbor.terms import MUSIC_KEYWORDS
from postharbor.workspace import cached, stage


class Quarantine:
    """Stores rejected raw ``lines`` permanently, along with the ``outcomes`` of the latest repair run."""

    PLACE = f"file_name string, version {VERSION_TYPE}"
    OUTCOME = f"{PLACE}, repair string, id bigint, text string, outcome string, judged_at timestamp"

    def __init__(self, spark: SparkSession, path: str):
        self.lines = BatchLogTable(
            spark,
            f"{path}/lines",
            f"{self.PLACE}, line string",
            keep_latest("version", "line"),
        )
        self.outcomes = BatchLogTable(
            spark, f"{path}/outcomes", self.OUTCOME, keep_latest("version", "judged_at")
        )

    def repair(
        self, store: DocumentStore, keywords: Iterable[str] = MUSIC_KEYWORDS
    ) -> DataFrame:
        """Upsert each repaired post that is the latest version of its id, and return the outcome of every line.

        The outcome is unrepaired, excluded, superseded or stored. A repaired post keeps its line's version, so it
        never overwrites a post that landed later, even during concurrent ingest. Rerunning rewrites no documents.
        """
        repaired = stage(
            repair_lines(self.lines.read())
            .drop("line")
            .withColumnRenamed("mended", "line"),
            "mended",
        )
        drop_reason = F.when(F.col("repair").isNull(), "unrepaired").when(
            is_excluded(keywords), "excluded"
        )
        documents = posts_to_documents(
            repaired.filter(drop_reason.isNull()), F.current_timestamp()
        )
        stored_versions = store.find(documents.select("doc_id")).select(
            "doc_id", F.col("version").alias("stored")
        )
        latest = latest_by_key(documents, "doc_id", "version").join(
            stored_versions, "doc_id", "left"
        )
        accepted = stage(
            latest.filter(
                F.col("stored").isNull() | (F.col("version") >= F.col("stored"))
            ),
            "repaired",
        )
        store.write(accepted.filter(~F.col("version").eqNullSafe(F.col("stored"))))

        annotated = repaired.join(
            accepted.select("version", F.lit("stored").alias("won")), "version", "left"
        )
        outcome = F.coalesce(drop_reason, "won", F.lit("superseded"))
        self.outcomes.write(
            annotated.withColumns(
                {"outcome": outcome, "judged_at": F.current_timestamp()}
            )
        )
        return self.outcomes.read().drop("judged_at")


class QuarantiningIngestJob(TableJob):
    """An ingest job that also quarantines lines that are not valid posts, parsing each batch only once."""

    reads = ("file_name", "line", "version")

    def __init__(self, ingest_job: Ingest, quarantine: Quarantine):
        super().__init__(ingest_job.checkpoint)
        self.ingest = ingest_job
        self._rejected = quarantine.lines

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        with cached(parse_lines(with_row_order(rows)).drop("json")) as parsed:
            self.ingest.store.write(self.ingest.documents_of(parsed), batch)
            self._rejected.write(parsed.filter(F.col("id").isNull()), batch)
