"""Append-only Parquet tables with idempotent batch writes, for use as streaming sinks.

Data is never modified or deleted. Each batch is written to a new folder and is committed by its ``_SUCCESS``
file, so a failed write stays invisible and a replayed batch is detected. Tables are merge-on-read: the
``merge`` function combines the batches, such as the latest row per key for upserts or sums for counters.
Writes never touch earlier batches. A separate job compacts them into runs, listed in a snapshot's ``folds``.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import lru_cache, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postharbor.operators.combine import union_by_name
from postharbor.operators.keyed import Columns, as_list, latest_by_key
from postharbor.operators.skew import join_many_to_one
from postharbor.sources.folders import Folder, escape_glob, find_first_missing
from postharbor.storage.segments import IndexedSegments

MergeFunction = Callable[[DataFrame], DataFrame]

BATCHES_PER_GROUP = 64
STANDS_ALONE = "single-"
SNAPSHOTS = "_snapshots"
FINISHED = "_SUCCESS"


@dataclass(frozen=True)
class BatchId:
    """Identifies a write by stream id and batch number. Defaults to a unique id for a standalone write.

    A stream keeps its id across restarts and gets a new one with a new checkpoint, so several
    jobs can share a table and resetting a checkpoint never overwrites existing data.
    """

    writer: str = field(default_factory=lambda: f"{STANDS_ALONE}{uuid.uuid4().hex}")
    number: int = 0

    @property
    def folder(self) -> str:
        return f"{self.writer}/{self.number // BATCHES_PER_GROUP}/{self.number}"


class BatchLogTable:
    """An append-only log of batches, optionally combined on read by a ``merge`` function.

    ``merge`` must preserve the columns and give the same result when reapplied to already merged rows. With
    ``sorted_by``, compacted runs are stored as ``IndexedSegments``, which lookups on the first sort column can prune.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: MergeFunction | None = None,
        partition_by: Columns = (),
        sorted_by: Columns = (),
    ):
        self.spark = spark
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._folder = Folder(spark, path)
        self._merge = merge or (lambda rows: rows)
        self._partition_by = as_list(partition_by)
        self._sorted_by = as_list(sorted_by)
        self._note = lru_cache(16 * BATCHES_PER_GROUP)(
            lambda name: json.loads(self._folder.read(f"{name}/{FINISHED}"))
        )
        self._segments = lru_cache(
            lambda name: IndexedSegments(
                spark, self._path(name), self.schema, self._sorted_by
            )
        )

    def write(self, rows: DataFrame, batch: BatchId | None = None) -> dict:
        """Append the rows unless the batch is already committed, and return the batch's commit metadata."""
        batch = batch or BatchId()
        if self._is_finished(batch.folder):
            return self._note(batch.folder)
        typed_df = rows.select(
            *[F.col(column.name).cast(column.dataType) for column in self.schema]
        )
        metadata = self._write_batch(
            self._merge(typed_df), _new_attempt_path(batch.folder)
        )
        self._commit(batch.folder, metadata)
        return metadata

    def read(self) -> DataFrame:
        """Return the current contents of the table. Later writes do not affect the result."""
        snapshot, batches = self._state()
        rows = self._rows(snapshot["folds"], batches)
        return rows if len(snapshot["folds"]) + len(batches) <= 1 else self._merge(rows)

    def keys(self, key: Columns) -> DataFrame:
        """Return the distinct values of the key columns, without merging or reading other columns."""
        snapshot, batches = self._state()
        return self._rows(snapshot["folds"], batches).select(*as_list(key)).distinct()

    def written_by(self, batch: BatchId) -> DataFrame:
        """Return the rows written by a committed batch."""
        return self._rows([], [batch])

    def find(
        self,
        keys: DataFrame,
        before: BatchId | None = None,
        spread_by: str | None = None,
    ) -> DataFrame:
        """Return the merged rows that match ``keys`` on all its columns, optionally as of before a given batch.

        For a lookup on a single skewed column, set ``spread_by`` to a column that distinguishes rows sharing a key.
        """
        return self._merge(self._matching(keys, before, spread_by))

    def lacking(self, rows: DataFrame, key: Columns, before: BatchId) -> DataFrame:
        """Return the input rows whose key was not in the table before the given batch."""
        return rows.join(
            self._matching(rows.select(*as_list(key)), before), key, "left_anti"
        )

    def snapshot(self) -> Self:
        """Compact the data of all writers into a single run. The commit is atomic and does not block writers."""
        snapshot, batches = self._state()
        needs_compaction = batches or len(snapshot["folds"]) > 1
        return (
            self.snapshot()
            if needs_compaction and not self._fold(snapshot, batches, math.inf)
            else self
        )

    def compact(self) -> None:
        """Run size-tiered compaction once a full group of batches is pending, skipping much larger existing runs.

        Both the rewrites per row and the number of runs therefore grow only logarithmically with table size.
        """
        snapshot, batches = self._state()
        if len(batches) >= BATCHES_PER_GROUP:
            self._fold(snapshot, batches, times_larger=2)

    def _fold(
        self, snapshot: dict, batches: list[BatchId], times_larger: float
    ) -> bool:
        """Compact the batches with recent runs within the size ratio. Return False if another job committed first."""
        retained_runs = list(snapshot["folds"])
        total_bytes = sum(self._folder.size(batch.folder) for batch in batches)
        while (
            retained_runs
            and self._folder.size(retained_runs[-1]) / times_larger <= total_bytes
        ):
            total_bytes += self._folder.size(retained_runs.pop())
        rows = self._merge(self._rows(snapshot["folds"][len(retained_runs) :], batches))
        number = snapshot["number"] + 1
        attempt = _new_attempt_path(f"{SNAPSHOTS}/{number}")
        if self._sorted_by:
            self._segments(attempt).write(rows, total_bytes)
        else:
            self._write_batch(rows.hint("rebalance", *self._partition_by), attempt)
        last_compacted = snapshot["folded"] | {
            batch.writer: batch.number for batch in batches
        }
        metadata = {
            "number": number,
            "folds": [*retained_runs, attempt],
            "folded": last_compacted,
        }
        metadata |= self._totals(snapshot, batches, metadata["folds"])
        if can_commit := not self._is_finished(f"{SNAPSHOTS}/{number}"):
            self._commit(f"{SNAPSHOTS}/{number}", metadata)
        return can_commit

    def _write_batch(self, rows: DataFrame, attempt: str) -> dict:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.partitionBy(*self._partition_by).parquet(self._path(attempt))
        return {"attempt": attempt}

    def _totals(self, previous: dict, batches: list[BatchId], folds: list[str]) -> dict:
        """Return extra fields for a snapshot's commit metadata. Subclasses may override this."""
        return {}

    def _state(self, before: BatchId | None = None) -> tuple[dict, list[BatchId]]:
        """Return the latest snapshot's metadata and the batches committed since.

        The ``before`` batch and any snapshot containing it are excluded, so a replay never reads its own output.
        """
        num_snapshots = find_first_missing(
            lambda number: self._is_finished(f"{SNAPSHOTS}/{number}")
        )
        commits = (
            self._note(f"{SNAPSHOTS}/{number}")
            for number in reversed(range(num_snapshots))
        )
        eligible = (
            commit
            for commit in commits
            if not before or commit["folded"].get(before.writer, -1) < before.number
        )
        snapshot = next(eligible, {"number": -1, "folds": [], "folded": {}})
        batches = [
            batch
            for writer in self._folder.names()
            for batch in self._since(writer, snapshot["folded"])
        ]
        return snapshot, [
            batch
            for batch in batches
            if batch != before and self._is_finished(batch.folder)
        ]

    def _since(self, writer: str, folded: dict[str, int]) -> list[BatchId]:
        first_pending = folded.get(writer, -1) + 1
        if first_pending and writer.startswith(STANDS_ALONE):
            return []
        groups = [
            group
            for group in self._folder.names(writer)
            if int(group) >= first_pending // BATCHES_PER_GROUP
        ]
        numbers = sorted(
            int(name)
            for group in groups
            for name in self._folder.names(f"{writer}/{group}")
        )
        return [
            BatchId(writer, number) for number in numbers if number >= first_pending
        ]

    def _matching(
        self, keys: DataFrame, before: BatchId | None, spread_by: str | None = None
    ) -> DataFrame:
        snapshot, batches = self._state(before)
        rows = self._rows(snapshot["folds"], batches, keys)
        if spread_by:
            return join_many_to_one(
                rows, keys.distinct(), *keys.columns, spread_by, "left_semi"
            ).select(*rows.columns)
        return rows.join(keys.distinct(), keys.columns, "left_semi").select(
            *rows.columns
        )

    def _rows(
        self, folds: list[str], batches: list[BatchId], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the unmerged rows of the given runs and batches, pruning segments that cannot contain ``keys``."""
        attempts = [self._note(batch.folder)["attempt"] for batch in batches]
        if not self._sorted_by:
            return self._scan(folds + attempts)
        can_prune = keys is not None and self._sorted_by[0] in keys.columns
        run_dfs = [
            self._segments(run).around(keys) if can_prune else self._segments(run).rows
            for run in folds
        ]
        return union_by_name(self._scan(attempts), *run_dfs).drop("segment")

    def _scan(self, attempts: list[str]) -> DataFrame:
        if not attempts:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "ignoreInvalidPartitionPaths", "true"
        )
        return reader.parquet(
            *[escape_glob(self._path(attempt)) for attempt in attempts]
        ).select(*self.schema.names)

    def _commit(self, folder: str, metadata: dict) -> None:
        self._folder.publish(f"{folder}/{FINISHED}", json.dumps(metadata))

    def _is_finished(self, folder: str) -> bool:
        return self._folder.has(f"{folder}/{FINISHED}")

    def _path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"


def keep_latest(key: Columns, order_by: Columns) -> MergeFunction:
    """Return a merge function for upserts that keeps the row with the greatest ``order_by`` for each key."""
    return partial(latest_by_key, key=key, order_by=order_by)


def aggregate_by_key(
    key: Columns, aggregations: Mapping[str, Callable[[str], Column]]
) -> MergeFunction:
    """Return a merge function for counters that groups by key and applies each column's aggregate function."""
    return lambda rows: rows.groupBy(*as_list(key)).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
    )


def _new_attempt_path(folder: str) -> str:
    return f"{folder}/attempt-{uuid.uuid4().hex}"
