"""Round-trip tests for intact and corrupted WARC archives. All pages are synthetic, and all corruption is deliberate."""

from __future__ import annotations

import gzip
import io
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postharbor.llm import warc, warc_format
from postharbor.llm.warc import parse_page_id, read_archives, write_archives
from postharbor.llm.warc_format import (
    Gap,
    Record,
    encode_record,
    recover_records,
    sha1_base32,
)
from tests.llm.corpora import LONG_TEXT, generate_prose
from tests.support import collect_sorted_rows, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(number, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2024-03-09T21:00:00Z",
    }
    return encode_record(
        fields, generate_prose(number, 30).encode() if block is None else block
    )


def read(content):
    return list(recover_records(io.BytesIO(content), len(content)))


@pytest.mark.parametrize("compress", [True, False])
def test_round_trips_edge_case_pages(spark, tmp_path, monkeypatch, compress):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1000)
    nested_record = "é\r\n\r\n" + record(1).decode()
    rows = [
        (5, "http://a.test/x y\r\nz", "same"),
        (-2, None, "same"),
        (9, "u", "same"),
        (9, "u", "same"),
    ]
    rows += [
        (3, "u", None),
        (4, "u", ""),
        (6, "u", LONG_TEXT),
        (7, "u", nested_record),
        (None, "u", "no id"),
    ]
    pages_df = create_df(spark, PAGES_SCHEMA, rows).withColumn("original", F.lit(1))
    output_dir = str(tmp_path / "odd [name] é%")
    assert (
        sum(
            count
            for count, in collect_sorted_rows(
                write_archives(pages_df, output_dir, compress=compress), "records"
            )
        )
        == 7
    )

    records_df = read_archives(spark, output_dir).withColumns(
        {name: parse_page_id(name) for name in ("record_id", "refers_to")}
    )
    expected = [
        (-2, None, "same"),
        (3, None, ""),
        (4, 3, ""),
        (5, -2, "same"),
        (6, None, LONG_TEXT),
    ]
    expected += [(7, None, nested_record), (9, -2, "same")]
    assert collect_sorted_rows(
        records_df,
        "record_id",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ) == [
        (
            page_id,
            original_id,
            len(html.encode()),
            sha1_base32(html.encode()),
            b"" if original_id else html.encode(),
        )
        for page_id, original_id, html in expected
    ]
    assert collect_sorted_rows(
        records_df.filter("record_id = 5"), "url", "record_type"
    ) == [("http://a.test/x%20y%0D%0Az", "revisit")]
    with pytest.raises(ValueError, match="not empty"):
        write_archives(pages_df, output_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "éa"), (4, "u", "éa")],
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    assert collect_sorted_rows(read_archives(spark, str(tmp_path)), "record_type") == [
        ("response",)
    ] * 3 + [("revisit",)]


def test_reports_corruption_as_rows_and_reads_later_records(spark, tmp_path):
    members = [gzip.compress(record(number)) for number in range(3)]
    (tmp_path / "cut.warc.gz").write_bytes(members[0] + members[1][:-9] + members[2])
    (tmp_path / "empty.warc").write_bytes(b"")
    start = len(members[0])
    end = len(members[0]) + len(members[1]) - 9
    assert sorted(
        collect_sorted_rows(
            read_archives(spark, str(tmp_path)), "start", "end", "record_id", "reason"
        )
    ) == [
        (0, start, "<urn:test:0>", None),
        (start, end, None, "corrupt gzip member"),
        (end, end + len(members[2]), "<urn:test:2>", None),
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.booleans(),
    st.dictionaries(
        st.integers(0, 5), st.tuples(st.floats(0, 1), st.binary(max_size=9))
    ),
    st.booleans(),
)
def test_recovers_all_intact_records_and_accounts_for_every_byte(
    compress, corruptions, truncate
):
    parts = [
        gzip.compress(record(number), mtime=0) if compress else record(number)
        for number in range(6)
    ]
    for number, (fraction, garbage) in corruptions.items():
        offset = int(fraction * (len(parts[number]) - 5))
        parts[number] = (
            parts[number][:offset]
            + garbage
            + (b"" if truncate else parts[number][offset + 3 :])
        )
    items = read(b"".join(parts))
    recovered_blocks = [item.block for item in items if isinstance(item, Record)]
    written_blocks = [generate_prose(number, 30).encode() for number in range(6)]
    assert (
        {written_blocks[number] for number in range(6) if number not in corruptions}
        <= set(recovered_blocks)
        <= set(written_blocks)
    )
    assert [item.start for item in items] + [sum(map(len, parts))] == [0] + [
        item.end for item in items
    ]


@pytest.mark.parametrize(
    ("broken", "reason"),
    [
        (record(1, b"abcdef").replace(b"abcdef", b"abcxef"), "wrong block digest"),
        (
            record(1, b"abcdef").replace(b"Length: 6", b"Length: 9"),
            "wrong content length",
        ),
        (
            record(1, b"abcdef").replace(b"Length: 6", b"Length: 99999999999"),
            "truncated block",
        ),
        (record(1)[:40], "malformed header"),
        (record(1)[:25], "missing or repeated field"),
        (b"\x1f\x8b\x08 WARC/1.1 junk" * 3000, "corrupt gzip member"),
        (gzip.compress(b"not a record"), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_reason_for_each_validation_failure(broken, reason):
    first, gap, last = read(record(0) + broken + record(2))
    assert gap == Gap(first.end, first.end + len(broken), reason)
    assert last.fields["warc-record-id"] == "<urn:test:2>"


def test_reads_single_member_gzip_file():
    assert [
        item.block for item in read(gzip.compress(record(1, b"a") + record(2, b"b")))
    ] == [b"a", b"b"]


@pytest.mark.parametrize(
    ("buffer_bytes", "level"), [(1 << 22, 6), (20_000, 6), (20_000, 0)]
)
def test_truncated_single_member_gzip_file_yields_intact_records_once(
    monkeypatch, buffer_bytes, level
):
    monkeypatch.setattr(warc_format, "BUFFER_BYTES", buffer_bytes)
    truncated = gzip.compress(b"".join(map(record, range(1000))), level)[:-30]
    *records, gap = read(truncated)
    assert [item.block for item in records] == [
        generate_prose(number, 30).encode() for number in range(999)
    ]
    assert (type(gap), gap.start, gap.end) == (Gap, records[-1].end, len(truncated))


def test_streams_large_gzip_member_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(warc_format, "BUFFER_BYTES", 1 << 20)
    archive = gzip.compress(record(1, b"x" * 100_000) * 600, 1)
    tracemalloc.start()
    try:
        assert (
            sum(
                isinstance(item, Record)
                for item in recover_records(io.BytesIO(archive), len(archive))
            )
            == 600
        )
        assert tracemalloc.get_traced_memory()[1] < 12 << 20
    finally:
        tracemalloc.stop()


def test_reads_empty_directory_and_round_trips_multi_megabyte_url(spark, tmp_path):
    assert read_archives(spark, str(tmp_path)).count() == 0
    url = "data:text/html," + "a" * (5 << 20)
    write_archives(create_df(spark, PAGES_SCHEMA, [(1, url, "page")]), str(tmp_path))
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path)), "record_type", "url"
    ) == [("response", url)]
