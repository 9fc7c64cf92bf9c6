"""Queries that ingest landing files into the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from postharbor.operators.filters import filter_valid_posts
from postharbor.operators.keyed import (
    get_latest_deliveries,
    latest_with_count,
    to_keyed_documents,
)
from postharbor.operators.parsing import with_json_struct
from postharbor.operators.schema import (
    detect_schema_drift,
    infer_field_types,
    infer_schema,
)
from postharbor.sources.landing import PublishedLanding, with_versions
from postharbor.sources.shipping import read_published_file_stats, ship
from postharbor.sources.tables import distinct_lines, read_table, stream_table
from postharbor.storage.documents import DocumentStore
from postharbor.storage.shards import ShardedTable
from postharbor.streaming.ingest import CatchUpRunner, Ingest, JournaledIngestJob
from postharbor.streaming.job import CrashSimulator, append_to_parquet
from postharbor.streaming.repair import Quarantine, QuarantiningIngestJob
from postharbor.streaming.replay import (
    LandingFileReplay,
    LineReplay,
    ParquetReplay,
    publish_lines,
    replay_in_order,
    restore_files,
)
from postharbor.streaming.upserts import CountingUpsertJob, PostUpsertJob
from postharbor.workspace import new_scratch_path

FIRST_FILE_AFTER_RESTART = "posts_2024-03-10"
MIDNIGHT_CUTOFF = "2024-03-10T00:00:00Z"
FILES_PER_BATCH = 60
NUM_SHARDS = 32


def ingest_into_existing_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a populated store and label each document as inserted, replaced or untouched."""
    existing_df = read_table(spark, data_dir, "stored_docs")
    ingest_job = _create_ingest_job(spark)
    ingest_job.store.load(existing_df)
    ingest_job.run_once(
        LineReplay.at_once(read_table(spark, data_dir, "landed_lines")).stream()
    )
    action = (
        F.when(F.col("version").isNull(), "untouched")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    updated_df = ingest_job.store.read().join(
        existing_df.select("doc_id", F.lit(True).alias("was_stored")), "doc_id", "left"
    )
    return with_json_struct(updated_df, "doc", "text: string").select(
        "doc_id", action.alias("action"), "json.text"
    )


def ingest_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest three times on one checkpoint, the last time with no new data, and return per-run metrics."""
    ingest_job = _create_ingest_job(spark)
    journal_path = new_scratch_path(spark, "journal")
    replay = _create_restart_replay(spark, data_dir, runs=3)
    for run_index in replay:
        job = JournaledIngestJob(ingest_job, journal_path, run=run_index + 1).run_once(
            replay.stream()
        )
    return job.run_report().select(
        "run", "lines_read", "posts_kept", "ids_written", "store_size"
    )


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents written after a restart, which come only from files that arrived during the downtime."""
    ingest_job = _create_ingest_job(spark)
    journal_path = new_scratch_path(spark, "journal")
    replay = _create_restart_replay(spark, data_dir, runs=2)
    for run_index in replay:
        job = JournaledIngestJob(ingest_job, journal_path, run=run_index + 1).run_once(
            replay.stream()
        )
    return job.written_in_run().select("doc_id", "doc")


def ingest_catch_up_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the landing file backlog in batches of 60, oldest first, and return per-batch metrics."""
    base_path = new_scratch_path(spark, "catch-up")
    landing = restore_files(
        read_table(spark, data_dir, "landed_lines"), f"{base_path}/landing"
    )
    job = JournaledIngestJob(_create_ingest_job(spark), f"{base_path}/journal")
    CatchUpRunner(job, landing, FILES_PER_BATCH).run()
    return job.batch_report().drop("run", "posts_kept")


def micro_batch_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest on its 2-second trigger while files arrive, and return metrics for each micro-batch."""
    job = JournaledIngestJob(
        _create_ingest_job(spark), new_scratch_path(spark, "journal")
    )
    _create_restart_replay(spark, data_dir, runs=2).while_running(job)
    return job.journal.read().select("batch", "lines_read", "posts_kept")


def ingest_crash_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash an upsert job between write and commit, restart it, and return its per-session counters."""
    posts_df = read_table(spark, data_dir, "posts")
    job = CountingUpsertJob(spark, new_scratch_path(spark, "crash"), posts_df.schema)
    replay = ParquetReplay.in_order(posts_df, at_least=3)
    for run_index in replay:
        (CrashSimulator(job) if run_index == 1 else job).run_once(replay.stream())
    return job.session_report()


def ship_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship closed files in two runs, ingest from the destination after each, and return per-file statistics."""
    source = LandingFileReplay(read_table(spark, data_dir, "landed_lines"))
    destination = PublishedLanding(spark, new_scratch_path(spark, "shipped"))
    ingest_job = _create_ingest_job(spark)
    manifest_counts = []
    for closed_files_df in _split_at_midnight(
        read_table(spark, data_dir, "landing_files"), "closed_at"
    ):
        source.close(closed_files_df)
        ship(source.path, destination)
        ingest_job.run_once(destination.stream())
        manifest_counts.append(len(destination.notes))
    stored_counts_df = (
        ingest_job.store.read().groupBy("file_name").agg(F.count("*").alias("stored"))
    )
    run_number = F.when(F.col("note") < manifest_counts[0], 1).otherwise(2).alias("run")
    shipped_df = (
        read_published_file_stats(destination)
        .join(stored_counts_df, "file_name", "left")
        .fillna(0, "stored")
    )
    return shipped_df.select(
        "file_name",
        run_number,
        "lines",
        F.col("size").alias("bytes"),
        "sha256",
        "stored",
    )


def repair_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with a quarantine, reprocess the repairable lines, and return the outcome for each rejected line."""
    ingest_job = _create_ingest_job(spark)
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    QuarantiningIngestJob(ingest_job, quarantine).run_once(
        with_versions(stream_table(spark, data_dir, "landed_lines"))
    )
    outcomes_df = quarantine.repair(ingest_job.store)
    return outcomes_df.select(
        "file_name",
        F.col("version.row").alias("line_no"),
        "repair",
        "id",
        "text",
        "outcome",
    )


def upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ingestible posts batch by batch and return the latest delivery of each."""
    posts_df = read_table(spark, data_dir, "posts")
    job = PostUpsertJob(spark, new_scratch_path(spark, "upsert"), posts_df.schema)
    return (
        replay_in_order(job, posts_df)
        .store.read()
        .select("id", "seq", "user_id", "text")
    )


def json_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the files listed in the manifests with an explicit schema and return the valid posts."""
    landing = publish_lines(
        read_table(spark, data_dir, "landed_lines"), new_scratch_path(spark, "landing")
    )
    posts_df = filter_valid_posts(
        landing.stream_json("id bigint, text string, lang string")
    )
    return append_to_parquet(posts_df, new_scratch_path(spark, "declared"))


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files with an inferred schema and count the non-null values of each field."""
    landing = LineReplay.at_once(read_table(spark, data_dir, "landed_lines"))
    schema = infer_schema(landing.read())
    # JSON field names can differ only by case, so reference the columns by position.
    alias_to_field = {f"field{i}": name for i, name in enumerate(schema.names)}
    non_null_fields = F.array(
        *[
            F.when(F.col(alias).isNotNull(), F.lit(name))
            for alias, name in alias_to_field.items()
        ]
    )
    parsed_df = landing.stream_json(schema).toDF(*alias_to_field)
    fields_df = parsed_df.select(
        F.array_compact(non_null_fields.cast("array<string>")).alias("fields")
    )
    output_df = append_to_parquet(fields_df, new_scratch_path(spark, "inferred"))
    return (
        output_df.select(F.explode("fields").alias("field"))
        .groupBy("field")
        .agg(F.count("*").alias("filled"))
    )


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the path and type of every field in the landed JSON, using all lines."""
    return infer_field_types(read_table(spark, data_dir, "landed_lines")).select(
        "path", "data_type"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top-level JSON fields by value type, showing which were added, removed or changed type."""
    return detect_schema_drift(read_table(spark, data_dir, "landed_lines"))


def keyed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each delivery that has an id to a JSON document keyed by that id."""
    return to_keyed_documents(read_table(spark, data_dir, "posts"), keep="seq")


def latest_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery of each post, matching upsert semantics, along with its delivery count."""
    deliveries_df = read_table(spark, data_dir, "posts").filter(F.col("id").isNotNull())
    projected_df = deliveries_df.select(
        "id", "seq", "received_at", "user_id", "text", "retweet_count"
    )
    return latest_with_count(projected_df, "id", "seq", count="deliveries")


def shard_by_post_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all deliveries to 32 shards by post id and return each delivery's shard."""
    sharded_table = ShardedTable(spark, new_scratch_path(spark, "shards")).append(
        read_table(spark, data_dir, "posts"), NUM_SHARDS
    )
    return sharded_table.by_shard().select("seq", "id", "shard")


def repartition_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries and distinct shards for each post id. The shard count is always one."""
    return (
        shard_by_post_id(spark, data_dir)
        .groupBy("id")
        .agg(
            F.count("*").alias("deliveries"), F.count_distinct("shard").alias("shards")
        )
    )


def latest_from_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's latest deliveries to shards by post id, then get the latest per post without a shuffle."""
    sharded_table = ShardedTable(spark, new_scratch_path(spark, "shards"))
    for deliveries_df in _split_at_midnight(
        read_table(spark, data_dir, "posts"), "received_at"
    ):
        sharded_table.append(get_latest_deliveries(deliveries_df), NUM_SHARDS)
    return get_latest_deliveries(sharded_table.read()).select(
        "id", "seq", "received_at", "user_id", "text"
    )


def _split_at_midnight(df: DataFrame, timestamp_col: str) -> list[DataFrame]:
    is_before_cutoff = F.col(timestamp_col) < F.lit(MIDNIGHT_CUTOFF).cast("timestamp")
    return [df.filter(is_before_cutoff), df.filter(~is_before_cutoff)]


def _create_ingest_job(spark: SparkSession) -> Ingest:
    base_path = new_scratch_path(spark, "ingest")
    return Ingest(DocumentStore(spark, f"{base_path}/store"), f"{base_path}/checkpoint")


def _create_restart_replay(spark: SparkSession, data_dir: str, runs: int) -> LineReplay:
    return LineReplay(
        read_table(spark, data_dir, "landed_lines"),
        F.col("file_name") >= FIRST_FILE_AFTER_RESTART,
        runs,
    )
