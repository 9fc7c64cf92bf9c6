"""A document store that holds one complete JSON document per post id."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postharbor.functions.constants import constant_array
from postharbor.functions.text import is_digits_only
from postharbor.sources.landing import VERSION_TYPE
from postharbor.storage.table import BatchId, BatchLogTable, keep_latest


class DocumentStore(BatchLogTable):
    """A table of documents upserted by id. Documents are never deleted.

    For each id, the document with the highest ``version`` (the one that landed last) is kept, regardless of
    ingestion order. ``file_name`` records its source file. Each write's commit metadata counts the documents
    ``inserted`` and ``replaced``, which requires one scan of the stored ids unless the store is empty.
    """

    SCHEMA = f"doc_id string, doc string, written_at timestamp, file_name string, version {VERSION_TYPE}"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            self.SCHEMA,
            keep_latest("doc_id", ["version", "written_at"]),
            sorted_by="doc_id",
        )

    def get(self, post_ids: Iterable[int]) -> DataFrame:
        """Look up a small set of ids, reading only the segments that may contain them and the uncompacted batches."""
        doc_ids, (snapshot, batches) = [
            str(post_id) for post_id in post_ids
        ], self._state()
        keys = self.spark.range(1).select(
            F.explode(constant_array(doc_ids, "array<string>")).alias("doc_id")
        )
        return self._merge(
            self._rows(snapshot["folds"], batches, keys).filter(
                F.col("doc_id").isin(doc_ids)
            )
        )

    def unique_count(self) -> int:
        """Return the number of distinct posts using only commit metadata. Keys that are not post ids are excluded.

        An id inserted concurrently by two writers is counted twice until the next snapshot.
        """
        return self._counted(*self._state())

    def by_segment(self) -> DataFrame:
        """Take a snapshot and return its documents with their ``segment`` and its ``first_key`` and ``last_key``."""
        if not self.snapshot()._state()[0]["folds"]:
            self.load(self.read()).snapshot()
        segments = self._segments(self._state()[0]["folds"][0])
        return segments.rows.join(F.broadcast(segments.index), "segment")

    def load(self, documents: DataFrame) -> DocumentStore:
        """Import documents from another store. Requires the ``doc_id``, ``doc`` and ``written_at`` columns.

        Documents without a version are replaced by any landed post with the same id.
        """
        missing_columns = [
            name for name in ("file_name", "version") if name not in documents.columns
        ]
        self.write(
            documents.withColumns({name: F.lit(None) for name in missing_columns})
        )
        return self

    def _write_batch(self, rows: DataFrame, attempt: str) -> dict:
        # The metrics are observed after the merge's shuffle, so Spark does not double-count retried tasks.
        metrics = [F.count("*").alias("keys"), F.count_if(_is_post()).alias("posts")]
        observation = Observation()
        metadata = super()._write_batch(rows.observe(observation, *metrics), attempt)
        written, existing, (snapshot, batches) = (
            observation.get,
            {"keys": 0, "posts": 0},
            self._state(),
        )
        if written["keys"] and (batches or snapshot["folds"]):
            ids = self._scan([attempt]).select("doc_id")
            existing = (
                self._rows(snapshot["folds"], batches, ids)
                .select("doc_id")
                .intersect(ids)
                .agg(*metrics)
                .first()
            )
        insert_counts = {
            "inserted": written["keys"] - existing["keys"],
            "new_posts": written["posts"] - existing["posts"],
        }
        return metadata | insert_counts | {"replaced": existing["keys"]}

    def _totals(self, previous: dict, batches: list[BatchId], folds: list[str]) -> dict:
        is_fully_compacted = len(folds) == 1
        return {
            "posts": (
                self._rows(folds, []).filter(_is_post()).count()
                if is_fully_compacted
                else self._counted(previous, batches)
            )
        }

    def _counted(self, snapshot: dict, batches: list[BatchId]) -> int:
        return snapshot.get("posts", 0) + sum(
            self._note(batch.folder)["new_posts"] for batch in batches
        )


def _is_post() -> Column:
    return is_digits_only(F.col("doc_id"))


def posts_to_documents(
    posts: DataFrame, written_at: Column, *extra_columns: str
) -> DataFrame:
    """Convert parsed lines to documents keyed by post id. The raw line is stored, so every field is preserved."""
    doc_id = F.col("id").cast("string").alias("doc_id")
    return posts.select(
        doc_id,
        F.col("line").alias("doc"),
        written_at.alias("written_at"),
        "file_name",
        "version",
        *extra_columns,
    )
