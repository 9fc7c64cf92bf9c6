"""Collector jobs that write the raw feed to the landing folder and count the posts received."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postharbor.functions.clock import MINUTE, epoch_period_index
from postharbor.functions.text import normalize_terms
from postharbor.operators.filters import track
from postharbor.operators.ordered import SLICE_COLUMN, with_running_max
from postharbor.operators.parsing import parse_feed
from postharbor.session import increase_write_parallelism
from postharbor.sources.folders import Folder, escape_glob
from postharbor.sources.landing import STAGING_DIR, LandingFolder
from postharbor.storage.ledger import Ledger
from postharbor.storage.table import BatchId
from postharbor.streaming.job import CONTINUAL_TRIGGER, TableJob, Trigger
from postharbor.terms import TRACK_PHRASES
from postharbor.workspace import cached

FEED_SCHEMA = "seq bigint, session_id bigint, received_at timestamp, payload string"
# Sequence numbers are unique, so a slice has at most 2**SEQ_BITS_PER_SLICE rows, which bounds task size.
SEQ_BITS_PER_SLICE = 18


class Collector(TableJob):
    """Lands the raw JSON of every post that mentions a tracked phrase, including redeliveries.

    The feed is any stream with the columns of ``FEED_SCHEMA``. Notices, keep-alives and malformed
    payloads are skipped. If a ``ledger`` is given, each batch's count is recorded after the batch has landed.
    """

    def __init__(
        self,
        landing: LandingFolder,
        checkpoint: str,
        phrases: Iterable[str] = TRACK_PHRASES,
        ledger: Ledger | None = None,
    ):
        super().__init__(checkpoint)
        self.landing = landing
        self._phrases = normalize_terms(phrases)
        self._ledger = ledger

    def start(
        self, stream: DataFrame, trigger: Trigger = CONTINUAL_TRIGGER
    ) -> StreamingQuery:
        # Landed batches and minutes are identified by name, so a new checkpoint's output would look already landed.
        if (
            not Folder(stream.sparkSession, self.checkpoint).has("offsets")
            and self.landing.has_writer()
        ):
            raise ValueError(
                f"{self.landing.folder.path} was written under another checkpoint than {self.checkpoint}"
            )
        return super().start(stream, trigger)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return track(parse_feed(stream), self._phrases).select(
            "seq", "session_id", "received_at", "line"
        )

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        with cached(rows) as posts:
            self._land(posts, batch.number)
            if self._ledger:
                self._ledger.write(
                    posts.select("session_id", F.lit(1).alias("n")), batch
                )

    def _land(self, posts: DataFrame, batch_number: int) -> None:
        self.landing.land(posts, batch_number)


@dataclass(frozen=True)
class _OpenMinute:
    """The minute being collected (minutes since the epoch) and the first batch that contains lines for it."""

    minute: int | None = None
    since: int = 0


class RollingCollector(Collector):
    """A collector that publishes one complete text file per minute, with lines sorted by ``seq``.

    Each post is assigned to the latest minute seen so far, so a clock moving backwards never reopens a
    closed minute. The open minute is buffered per batch under the checkpoint directory and published
    when a later minute begins or on ``close``. The feed must arrive in ``seq`` order. Each file is written
    by a single task; use ``Collector`` for higher throughput or for latency in the range of seconds.
    """

    WAITING = "minute bigint, seq bigint, line string"

    @property
    def _waiting(self) -> Folder:
        return Folder(self.landing.spark, f"{self.checkpoint}/waiting")

    def close(self) -> None:
        """Publish the open minute of a stopped collector. Further posts for it roll over to the next minute."""
        if (
            last_batch := max(map(int, self._waiting.names()), default=None)
        ) is not None:
            current = self._open_after(last_batch)
            self._publish(
                current,
                last_batch,
                before=None if current.minute is None else current.minute + 1,
            )

    def _land(self, posts: DataFrame, batch_number: int) -> None:
        previous = self._open_after(batch_number - 1) if batch_number else _OpenMinute()
        if not self._waiting.has(str(batch_number)):
            self._set_aside(posts, batch_number, previous)
        current = self._open_after(batch_number)
        if current.minute != previous.minute:
            self._publish(previous, batch_number, before=current.minute)

    def _set_aside(
        self, posts: DataFrame, batch_number: int, previous: _OpenMinute
    ) -> None:
        """Buffer a batch's lines with their assigned minutes, and record which minute is open after the batch."""
        self.landing.folder.create(STAGING_DIR)
        min_minute = previous.minute
        if min_minute is not None and self.landing.folder.has(
            _minute_file_name(min_minute)
        ):
            min_minute += 1
        minute = F.greatest(
            epoch_period_index("received_at", MINUTE), F.lit(min_minute)
        )
        sliced = posts.withColumn(SLICE_COLUMN, F.shiftright("seq", SEQ_BITS_PER_SLICE))
        temp_dir = f"{STAGING_DIR}-{uuid.uuid4().hex}"
        lines = with_running_max(sliced, "seq", minute, "minute").select(
            "minute", "seq", "line"
        )
        lines.write.parquet(f"{self._waiting.path}/{temp_dir}")
        max_minute = posts.agg(F.max(minute)).first()[0]
        current = (
            previous
            if max_minute in (None, previous.minute)
            else _OpenMinute(max_minute, batch_number)
        )
        self._waiting.publish(f"{temp_dir}/_open", json.dumps(asdict(current)))
        self._waiting.rename(temp_dir, str(batch_number))

    def _open_after(self, batch_number: int) -> _OpenMinute:
        return _OpenMinute(**json.loads(self._waiting.read(f"{batch_number}/_open")))

    def _publish(self, start: _OpenMinute, last_batch: int, before: int | None) -> None:
        """Publish the minutes from ``start`` up to ``before`` (exclusive), oldest first, skipping existing files."""
        spark = self.landing.spark
        folder = self.landing.folder
        paths = [
            escape_glob(f"{self._waiting.path}/{batch}")
            for batch in range(start.since, last_batch + 1)
        ]
        lines = (
            spark.read.schema(self.WAITING)
            .parquet(*paths)
            .filter(F.col("minute") < before)
        )
        if start.minute is not None:
            lines = lines.filter(F.col("minute") >= start.minute)
        temp_dir = f"{STAGING_DIR}/{uuid.uuid4().hex}"
        sorted_lines = (
            lines.repartition("minute")
            .sortWithinPartitions("minute", "seq")
            .select("minute", "line")
        )
        with increase_write_parallelism(spark):
            sorted_lines.write.partitionBy("minute").option(
                "maxRecordsPerFile", 0
            ).text(f"{folder.path}/{temp_dir}")
        for minute in sorted(
            int(name.removeprefix("minute=")) for name in folder.names(temp_dir)
        ):
            (part_file,) = folder.names(f"{temp_dir}/minute={minute}")
            if not folder.has(_minute_file_name(minute)):
                folder.rename(
                    f"{temp_dir}/minute={minute}/{part_file}", _minute_file_name(minute)
                )


def _minute_file_name(minute: int) -> str:
    return f"posts_{datetime.fromtimestamp(minute * MINUTE, UTC):%Y-%m-%d-%H%M}.log"
