"""Write pages to WARC archives and read them back, recovering intact records from corrupt files.

Tasks stream files through pyarrow, so an archive need not fit in memory. Archives can be stored on a
shared disk or on any filesystem that pyarrow supports, such as HDFS or S3.
"""

from __future__ import annotations

import logging
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postharbor.llm.corpus import deduplicate_by_id
from postharbor.llm.warc_format import (
    BLANK_LINE,
    GZIP_WBITS,
    Gap,
    Record,
    encode_record,
    recover_records,
    sha1_base32,
)
from postharbor.operators.skew import join_many_to_one
from postharbor.sources.folders import Folder, escape_glob
from postharbor.workspace import stage

ARCHIVE_BYTES = 1 << 30
COMPRESSION_LEVEL = 4
BATCH_BYTES = 1 << 23
GAP_RECORD_TYPE = "gap"
PAGE_URN_PREFIX = "urn:postharbor:page:"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
)
ENTRIES_SCHEMA = (
    "archive string, start long, end long, record_type string, record_id string, url string, date string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary, reason string"
)

_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]{1,18})", re.IGNORECASE)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page to a new folder, and return each ``archive`` with its ``records`` and ``bytes``.

    The payload is the UTF-8 encoded ``html``, with no size limit, or empty if null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written as a response record and
    the others as revisit records. A page without a ``url`` uses its record id as the target URI. Control
    characters and spaces in URLs are percent-encoded. Null and duplicate ids are handled by
    ``deduplicate_by_id``. Other columns are ignored, and an empty DataFrame produces an empty folder.

    Each file is written under a temporary name and renamed when complete. A retried task rewrites the same files.
    """
    output_dir = Folder(pages.sparkSession, folder)
    if output_dir.names():
        raise ValueError(f"{folder} is not empty")
    output_dir.create()
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    records = pages.join(
        _find_revisits(pages, min_revisit_bytes), "page_id", "left"
    ).sortWithinPartitions("page_id")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_partition,
        uri=output_dir.uri,
        date=date,
        compress=compress,
        archive_bytes=ARCHIVE_BYTES,
    )
    return stage(
        records.mapInArrow(write_fn, "archive string, records long, bytes long"),
        "archives",
    )


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read a folder of plain or compressed archives, returning one row per intact record or corrupt range (gap).

    ``start`` and ``end`` are byte offsets within the ``archive``. Gaps are logged by the task and have
    ``record_type`` "gap" and the ``reason`` their bytes were quarantined. The ``payload`` of an HTTP message
    is its body. Its digest and size are computed, except for revisit records, which use the declared values.
    Headers and records are read in full, with no size limit. An empty folder produces no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(escape_glob(folder))
    )
    read_fn = partial(
        _read_partition,
        schema=to_arrow_schema(StructType.fromDDL(ENTRIES_SCHEMA)),
        with_payloads=with_payloads,
    )
    return files.select(F.col("_metadata.file_path").alias("uri")).mapInArrow(
        read_fn, ENTRIES_SCHEMA
    )


def parse_page_id(record_id: str) -> Column:
    """Extract the page id from a record id written by ``write_archives``. Other record ids yield null."""
    return F.regexp_extract(record_id, f"^<{PAGE_URN_PREFIX}(-?[0-9]+)>$", 1).try_cast(
        "long"
    )


def _find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Map pages with duplicate payloads to their original. Uses SHA-256 because SHA-1 collisions can be crafted."""
    eligible_pages = pages.where(F.length("payload") >= min_revisit_bytes)
    digests = stage(
        eligible_pages.select("page_id", F.sha2("payload", 256).alias("digest")),
        "payload-digests",
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    )
    duplicates = join_many_to_one(
        digests,
        stage(groups.where("pages > 1"), "originals"),
        "digest",
        "page_id",
        "inner",
    )
    return stage(
        duplicates.where(F.col("page_id") != F.col("original")).select(
            "page_id", "original"
        ),
        "revisits",
    )


def _open(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=punctuation))


def _encode_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    urn = f"{PAGE_URN_PREFIX}{page['page_id']}"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), page["url"] or urn
        ),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if page["original"] is None:
        return encode_record(fields, http_headers + payload)
    fields |= {"WARC-Type": "revisit", "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE}
    return encode_record(
        fields | {"WARC-Refers-To": f"<{PAGE_URN_PREFIX}{page['original']}>"},
        http_headers,
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    date: str,
    compress: bool,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    fs, folder = _open(uri)
    records = (
        _encode_page_record(page, date)
        for batch in batches
        for page in batch.to_pylist()
    )
    if compress:
        records = (
            zlib.compress(record, COMPRESSION_LEVEL, GZIP_WBITS) for record in records
        )
    for file_idx, first_record in enumerate(records):
        filename = f"pages-{TaskContext.get().partitionId():05d}-{file_idx:05d}.warc{'.gz' if compress else ''}"
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        record_count = 0
        bytes_written = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as archive:
            for record in chain([first_record], records):
                record_count, bytes_written = (
                    record_count + 1,
                    bytes_written + archive.write(record),
                )
                if bytes_written >= archive_bytes:
                    break
        fs.move(temp_path, f"{folder}/{filename}")
        yield pa.record_batch(
            {"archive": [filename], "records": [record_count], "bytes": [bytes_written]}
        )


def _read_partition(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
        fs, path = _open(uri)
        with fs.open_input_file(path) as archive:
            entries = (
                _entry(uri, item, with_payloads)
                for item in recover_records(archive, archive.size())
            )
            yield from (
                pa.RecordBatch.from_pylist(rows, schema)
                for rows in _batch_entries(entries)
            )


def _entry(uri: str, item: Record | Gap, with_payloads: bool) -> dict:
    location = {"archive": uri, "start": item.start, "end": item.end}
    if isinstance(item, Gap):
        logger = logging.getLogger("postharbor.warc")
        logger.warning(
            "quarantined bytes %d to %d of %s: %s",
            item.start,
            item.end,
            uri,
            item.reason,
        )
        return location | {"record_type": GAP_RECORD_TYPE, "reason": item.reason}
    fields = item.fields
    http_headers = b""
    payload = item.block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = item.block.partition(BLANK_LINE)
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_headers)
        size = length_match and int(length_match[1])
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        size, digest = len(payload), sha1_base32(payload)
    return location | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload if with_payloads else None,
    }


def _batch_entries(
    entries: Iterable[dict], row_overhead_bytes: int = 1024
) -> Iterator[list[dict]]:
    rows, buffered_bytes = [], 0
    for entry in entries:
        rows.append(entry)
        buffered_bytes += row_overhead_bytes + len(entry.get("payload") or b"")
        if buffered_bytes >= BATCH_BYTES:
            yield rows
            rows, buffered_bytes = [], 0
    if rows:
        yield rows
