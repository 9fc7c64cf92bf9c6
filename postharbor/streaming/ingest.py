"""Ingest jobs that read the landing folder, apply the keyword filter and upsert into the document store."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postharbor.functions.text import normalize_terms
from postharbor.operators.combine import union_by_name
from postharbor.operators.filters import exclude_keywords
from postharbor.operators.parsing import parse_lines
from postharbor.sources.folders import Folder, escape_glob
from postharbor.sources.landing import LandingFolder, with_row_order
from postharbor.sources.tables import create_file_stream_reader
from postharbor.storage.documents import DocumentStore, posts_to_documents
from postharbor.storage.table import BatchId, BatchLogTable
from postharbor.streaming.job import TableJob
from postharbor.terms import MUSIC_KEYWORDS
from postharbor.workspace import cached

PostFilter = Callable[[DataFrame], DataFrame]


class Ingest(TableJob):
    """Upserts the full JSON of every landed post that has no excluded keyword, keyed by post id.

    Run it on ``LandingFolder.stream()``. Lines that are not posts are skipped. Each batch costs one
    JSON parse, one shuffle, and one scan of the ids in the affected store segments to maintain the
    unique count. ``extra_filter`` can drop additional posts by ``id``, ``text`` or raw ``line``.
    """

    def __init__(
        self,
        store: DocumentStore,
        checkpoint: str,
        keywords: Iterable[str] = MUSIC_KEYWORDS,
        extra_filter: PostFilter | None = None,
    ):
        super().__init__(checkpoint)
        self.store = store
        self._keywords = normalize_terms(keywords)
        self._extra_filter = extra_filter or (lambda posts: posts)

    def documents(self, lines: DataFrame) -> DataFrame:
        """Parse and filter one batch of lines into documents, without deduplicating redeliveries."""
        return self.documents_of(parse_lines(with_row_order(lines)))

    def documents_of(self, parsed: DataFrame) -> DataFrame:
        """Like ``documents``, but for lines that are already parsed and have fully populated versions."""
        filtered_posts = exclude_keywords(parsed, self._keywords)
        return posts_to_documents(
            self._extra_filter(filtered_posts), F.current_timestamp()
        )

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        self.store.write(self.documents(rows), batch)


class JournaledIngestJob(TableJob):
    """An ingest job that also journals what each batch read and how it changed the store.

    Insert and replacement counts come from the store's commit. Each entry is tagged with ``run``, a
    1-based number that the caller assigns to each start of the job.
    """

    JOURNAL = (
        "run int, batch int, first_file string, last_file string,"
        " lines_read bigint, posts_kept bigint, inserted bigint, replaced bigint"
    )

    def __init__(self, ingest_job: Ingest, journal_path: str, run: int = 1):
        super().__init__(ingest_job.checkpoint)
        self.ingest = ingest_job
        self.journal = BatchLogTable(
            ingest_job.store.spark, f"{journal_path}/batches", self.JOURNAL
        )
        self._written = BatchLogTable(
            ingest_job.store.spark, f"{journal_path}/ids", "run int, doc_id string"
        )
        self._run = run

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        with cached(self.ingest.documents(rows)) as documents:
            commit_stats = self.ingest.store.write(documents, batch)
            self._written.write(
                self.ingest.store.written_by(batch).withColumn("run", F.lit(self._run)),
                batch,
            )
            self.journal.write(self._entry(rows, documents, batch, commit_stats), batch)

    def written_in_run(self) -> DataFrame:
        """Return the stored documents whose ids were written during this run."""
        return self.ingest.store.read().join(
            self._written.read().filter(F.col("run") == self._run), "doc_id", "semi"
        )

    def batch_report(self) -> DataFrame:
        """Return the journal with the ``store_size`` after each batch, assuming the store started empty."""
        return self.journal.read().withColumn(
            "store_size", F.sum("inserted").over(Window.orderBy("batch"))
        )

    def run_report(self) -> DataFrame:
        """Aggregate the batch report by run up to this one, including idle runs, and count distinct ids written."""
        runs = self.journal.spark.range(1, self._run + 1).select(
            F.col("id").cast("int").alias("run")
        )
        id_counts = (
            self._written.read()
            .groupBy("run")
            .agg(F.count_distinct("doc_id").alias("ids_written"))
        )
        count_columns = (
            "lines_read",
            "posts_kept",
            "inserted",
            "replaced",
            "ids_written",
        )
        return (
            union_by_name(self.journal.read(), id_counts, runs)
            .groupBy("run")
            .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in count_columns])
            .withColumn("store_size", F.sum("inserted").over(Window.orderBy("run")))
        )

    def _entry(
        self, lines: DataFrame, documents: DataFrame, batch: BatchId, commit_stats: dict
    ) -> DataFrame:
        return union_by_name(lines.select("file_name"), documents.select("doc_id")).agg(
            F.lit(self._run).alias("run"),
            F.lit(batch.number).alias("batch"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
            F.count("file_name").alias("lines_read"),
            F.count("doc_id").alias("posts_kept"),
            *[
                F.lit(commit_stats[name]).alias(name)
                for name in ("inserted", "replaced")
            ],
        )


class CatchUpRunner(TableJob):
    """Processes a backlog through an ingest job, with a bounded number of files per batch.

    A file stream orders files by modification time, which is wrong for files that were closed late
    or copied. Instead, the backlog is split by file name into manifests (work lists), and the stream
    reads one manifest per batch. The store is usable after each batch. The checkpoint tracks manifests,
    so it cannot be shared with a job that streams the landing folder; the store can be shared.
    """

    WORK_LIST = "path string"

    def __init__(self, job: TableJob, landing: LandingFolder, files_per_batch: int):
        if files_per_batch < 1:
            raise ValueError("files_per_batch must be at least 1")
        super().__init__(job.checkpoint)
        self._job = job
        self._landing = landing
        self._files_per_batch = files_per_batch
        self._work_lists = Folder(landing.spark, f"{job.checkpoint}/work_lists")

    def run(self) -> None:
        """Ingest any files left pending by earlier runs and all new files, then stop."""
        self._work_lists.create()
        self._list_new_files()
        reader = create_file_stream_reader(self._landing.spark, max_files=1).schema(
            self.WORK_LIST
        )
        self.run_once(reader.json(self._work_lists.path))

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        self._job.write(self._landing.read([row.path for row in rows.collect()]), batch)

    def _list_new_files(self) -> None:
        """Write manifests for new files, with increasing modification times so the stream reads them in order."""
        folder = self._work_lists
        files = self._landing.files()
        if existing_count := len(folder.names()):
            files = files.join(
                files.sparkSession.read.json(escape_glob(folder.path), self.WORK_LIST),
                "path",
                "anti",
            )
        # There is only one row per landed file, so an unpartitioned window is acceptable.
        file_index = F.row_number().over(Window.orderBy("file_name")) - 1
        manifest_id = F.floor(file_index / self._files_per_batch) + existing_count
        assignments = files.join(
            files.select("file_name").distinct().withColumn("list", manifest_id),
            "file_name",
        )
        temp_dir = f"_{uuid.uuid4().hex}"
        now_ms = time.time_ns() // 1_000_000
        writer = (
            assignments.select("list", "path")
            .repartition("list")
            .write.partitionBy("list")
        )
        writer.option("maxRecordsPerFile", 0).json(f"{folder.path}/{temp_dir}")
        for manifest_id in range(
            existing_count, existing_count + len(folder.names(temp_dir))
        ):
            (part_file,) = folder.names(
                partition_dir := f"{temp_dir}/list={manifest_id}"
            )
            folder.set_date(f"{partition_dir}/{part_file}", now_ms + manifest_id)
            folder.rename(f"{partition_dir}/{part_file}", f"{manifest_id:09d}.json")
