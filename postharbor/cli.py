"""The command line: one subcommand for each job that an operator runs."""

from __future__ import annotations

import argparse
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postharbor.models.music import MusicClassifier, read_quality, train_and_score
from postharbor.operators.audit import audit_lines, search_lines
from postharbor.operators.counters import TICK_SECONDS
from postharbor.plans.catalog import get_named_queries
from postharbor.session import defaults, start_session
from postharbor.sources import shipping
from postharbor.sources.landing import (
    LandingFolder,
    NumberedLanding,
    PublishedLanding,
    with_row_order,
)
from postharbor.sources.tables import create_file_stream_reader, read_table
from postharbor.storage import upkeep
from postharbor.storage.archive import Archive
from postharbor.storage.documents import DocumentStore
from postharbor.storage.ledger import Ledger
from postharbor.streaming.collector import FEED_SCHEMA, Collector, RollingCollector
from postharbor.streaming.health import HealthMonitor
from postharbor.streaming.ingest import CatchUpRunner, Ingest
from postharbor.streaming.job import (
    AVAILABLE_NOW_TRIGGER,
    AVAILABLE_NOW_WRAPPER_CONF,
    CONTINUAL_TRIGGER,
    Job,
    TableJob,
)
from postharbor.streaming.repair import Quarantine, QuarantiningIngestJob
from postharbor.streaming.validation import DeclaredIngest, LineParser
from postharbor.terms import MUSIC_KEYWORDS, TRACK_PHRASES

PATHS = {
    "feed": f"folder into which the feed's messages arrive ({FEED_SCHEMA})",
    "landing": "folder of landed files",
    "source": "folder into which a collector closes its files",
    "destination": "published landing folder",
    "quarantine": "folder of the lines that ingest rejected",
    "ledger": "folder of the received counter",
    "store": "folder of the document store",
    "checkpoint": "folder in which this job, and no other, keeps its progress",
    "tables": "folder of the job's tables and its checkpoint",
    "archive": "folder of the columnar archive",
    "model": "new folder for the classifier and its quality report",
    "data": "folder that holds each table as <name>.parquet",
}
LAYOUT_OPTIONS = {
    "--published": (
        PublishedLanding,
        "the landing folder is published by numbered notes, and never listed",
    ),
    "--numbered": (
        NumberedLanding,
        "the landing folder keeps the feed's order, as Parquet",
    ),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Check the arguments, and only then start Spark and the job."""
    options = build_parser().parse_args(arguments)
    options.run(start_session(f"postharbor {options.command}"), options)


def collect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the feed's posts on the tracked topic, and count them."""
    if options.minute_files and options.layout is not LandingFolder:
        raise SystemExit(
            "--minute-files writes plain files, which `ship` can publish; it takes no other layout"
        )
    feed = (
        create_file_stream_reader(spark)
        .schema(FEED_SCHEMA)
        .load(options.feed, options.feed_format)
    )
    kind = RollingCollector if options.minute_files else Collector
    ledger = Ledger(spark, options.ledger)
    collector = kind(
        _landing(spark, options), options.checkpoint, options.track, ledger
    )
    _run(collector, feed, options)
    if options.minute_files:
        collector.close()


def ship(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a collector's closed files to a published landing folder, verify them, and publish each once."""
    shipping.ship(options.source, PublishedLanding(spark, options.destination))


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert landed posts that are not about music into the store."""
    monitor = HealthMonitor(spark, options.health) if options.health else None
    _run(
        _build_ingest_job(spark, options),
        _landing(spark, options).stream(options.max_files),
        options,
        monitor,
    )


def repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Mend the quarantined lines, and store the posts among them that are not outdated."""
    outcomes = Quarantine(spark, options.quarantine).repair(
        DocumentStore(spark, options.store), options.exclude
    )
    _write_or_show(
        outcomes if options.output else outcomes.groupBy("outcome").count(), options
    )


def catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest a backlog in the order of its file names, in bounded batches, and stop."""
    CatchUpRunner(
        _build_ingest_job(spark, options),
        _landing(spark, options),
        options.files_per_batch,
    ).run()


def ingest_declared(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest into a typed table, and quarantine the lines that do not fit it."""
    _run(
        DeclaredIngest(spark, options.tables, options.exclude),
        _landing(spark, options).stream(),
        options,
    )


def parse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep every landed line beside its status and fields, so that bad lines can be looked at."""
    _run(LineParser(spark, options.tables), _landing(spark, options).stream(), options)


def snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fold all writes to the store into one indexed snapshot, so that reads and lookups open few files."""
    DocumentStore(spark, options.store).snapshot()


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the named files again without overwriting documents written since they landed."""
    landing = _landing(spark, options)
    parts = landing.files().filter(F.col("file_name").isin(options.files)).collect()
    if unknown := sorted(set(options.files) - {part.file_name for part in parts}):
        raise SystemExit(f"not in the landing folder: {', '.join(unknown)}")
    lines = with_row_order(landing.read([part.path for part in parts]))
    files = lines.groupBy("file_name").agg(F.max("landed_at").alias("closed_at"))
    _write_or_show(
        upkeep.backfill(
            DocumentStore(spark, options.store), lines, files, options.exclude
        ),
        options,
    )


def search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Find the landed lines that hold any of some names."""
    lines = _landing(spark, options).read()
    names = spark.range(1).select(F.explode(F.lit(options.names)).alias("screen_name"))
    _write_or_show(
        search_lines(with_row_order(lines), names, ["file_name", "version"]).drop(
            "version"
        ),
        options,
    )


def lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch stored documents by post id."""
    _write_or_show(
        DocumentStore(spark, options.store).get(options.ids).drop("version"), options
    )


def audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tell what became of every landed line."""
    lines = _landing(spark, options).numbered_lines()
    documents = DocumentStore(spark, options.store).read()
    outcomes = audit_lines(lines, documents, options.exclude)
    _write_or_show(
        outcomes if options.output else outcomes.groupBy("outcome").count(), options
    )


def archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the landed posts to the columnar archive, replacing the hours that they cover."""
    Archive(spark, options.archive).write(_landing(spark, options).numbered_lines())


def monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the total, unique and session counts every 30 seconds."""
    ledger = Ledger(spark, options.ledger)
    store = DocumentStore(spark, options.store)
    while True:
        session = None if options.session is None else F.lit(options.session)
        report = ledger.progress(store.unique_count(), session).first()
        print(
            "  ".join(f"{name}={count}" for name, count in report.asDict().items()),
            flush=True,
        )
        if options.once:
            return
        time.sleep(TICK_SECONDS)


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Learn a music filter from a capture's labels, and show its held-out quality beside the keywords'."""
    posts = read_table(spark, options.data, "posts")
    labels = read_table(spark, options.data, "post_labels")
    train_and_score(posts, labels, options.model)
    read_quality(spark, options.model).show()


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on the tables of a capture."""
    _write_or_show(get_named_queries()[options.name](spark, options.data), options)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(
        prog="postharbor",
        description="Collect, filter, store and monitor a feed of posts.",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run, *paths: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in paths:
            command.add_argument(
                f"--{name}", required=True, type=_path, metavar="PATH", help=PATHS[name]
            )
        if "landing" in paths:
            command.set_defaults(layout=LandingFolder)
            layouts = command.add_mutually_exclusive_group()
            for flag, (layout, meaning) in LAYOUT_OPTIONS.items():
                layouts.add_argument(
                    flag,
                    dest="layout",
                    action="store_const",
                    const=layout,
                    help=meaning,
                )
        return command

    collecting = add(collect, "feed", "landing", "ledger", "checkpoint")
    collecting.add_argument(
        "--feed-format", default="parquet", choices=["parquet", "json", "orc"]
    )
    collecting.add_argument(
        "--track",
        nargs="+",
        default=TRACK_PHRASES,
        metavar="PHRASE",
        help="the phrases to follow",
    )
    collecting.add_argument(
        "--minute-files",
        action="store_true",
        help="publish one closed file per minute instead of parts at once",
    )

    ingesting = add(ingest, "landing", "store", "checkpoint")
    ingesting.add_argument(
        "--max-files", type=int, help="files per micro-batch at most"
    )
    ingesting.add_argument(
        "--health",
        type=_path,
        metavar="PATH",
        help="record each batch's rate and delay in this table",
    )

    catching_up = add(catch_up, "landing", "store", "checkpoint")
    catching_up.add_argument("--files-per-batch", type=int, default=60)

    declaring = add(ingest_declared, "landing", "tables")

    parsing = add(parse, "landing", "tables")
    add(snapshot, "store")
    add(ship, "source", "destination")
    repairing = add(repair, "quarantine", "store")

    backfilling = add(backfill, "landing", "store")
    backfilling.add_argument("files", nargs="+", metavar="FILE_NAME")

    monitoring = add(monitor, "ledger", "store")
    monitoring.add_argument(
        "--session", type=int, help="by default the last session that received anything"
    )

    searching = add(search, "landing")
    searching.add_argument("names", nargs="+", metavar="NAME")

    looking_up = add(lookup, "store")
    looking_up.add_argument("ids", nargs="+", type=int, metavar="ID")

    auditing = add(audit, "landing", "store")
    add(archive, "landing", "archive")
    add(train, "data", "model")

    querying = add(query, "data")
    querying.add_argument("name", choices=sorted(get_named_queries()), metavar="NAME")

    for command in (ingesting, catching_up):
        command.add_argument(
            "--model",
            type=_path,
            metavar="PATH",
            help="also drop music by a filter from `train`",
        )
        command.add_argument(
            "--quarantine",
            type=_path,
            metavar="PATH",
            help="keep rejected lines there for `repair`",
        )
    for command in (
        ingesting,
        catching_up,
        declaring,
        backfilling,
        auditing,
        repairing,
    ):
        command.add_argument(
            "--exclude",
            nargs="*",
            default=MUSIC_KEYWORDS,
            help="replaces the music keywords",
        )
    for command in (collecting, ingesting, declaring, parsing, monitoring):
        command.add_argument(
            "--once", action="store_true", help="deal with what is there now, then stop"
        )
    for command in (backfilling, searching, looking_up, auditing, repairing, querying):
        command.add_argument(
            "--output",
            type=_path,
            metavar="PATH",
            help="write the whole result there, as Parquet",
        )
    return parser


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _path(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _run(
    job: Job,
    stream: DataFrame,
    options: argparse.Namespace,
    monitor: HealthMonitor | None = None,
) -> None:
    with defaults(stream.sparkSession, AVAILABLE_NOW_WRAPPER_CONF), ThreadPoolExecutor(
        max_workers=1
    ) as beside:
        query = job.start(
            monitor.observe(stream) if monitor else stream,
            AVAILABLE_NOW_TRIGGER if options.once else CONTINUAL_TRIGGER,
        )
        watching = beside.submit(monitor.watch, query) if monitor else None
        try:
            job.attend(query)
        finally:
            query.stop()
        if watching:
            watching.result()


def _landing(spark: SparkSession, options: argparse.Namespace) -> LandingFolder:
    return options.layout(spark, options.landing)


def _build_ingest_job(spark: SparkSession, options: argparse.Namespace) -> TableJob:
    learned_filter = (
        MusicClassifier.load(options.model).drop_music if options.model else None
    )
    job = Ingest(
        DocumentStore(spark, options.store),
        options.checkpoint,
        options.exclude,
        learned_filter,
    )
    return (
        QuarantiningIngestJob(job, Quarantine(spark, options.quarantine))
        if options.quarantine
        else job
    )
