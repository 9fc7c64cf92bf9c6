"""Encode WARC records (ISO 28500) and recover the valid records from a corrupt file."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
CHUNK_BYTES = 1 << 14
BUFFER_BYTES = 1 << 22
TRUNCATED_REASON = "truncated gzip member"
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_OR_MEMBER_START = re.compile(
    re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
# Match the header terminator or any sequence that is illegal in a header, so the scan stops early on corrupt data.
_HEADER_END = re.compile(rb"\r\n\r\n|\r[^\n]|[^\r]\n|\x00|\nWARC/")
_FIELD = re.compile(r"([!#-'*-.0-9A-Z^-z|~]+):[ \t]*([^\r\n]*)")
_LINE_CONTINUATION = re.compile(r"\r\n[ \t]+")
_MAX_MARKER_BYTES = len(b"WARC/1.1\r\n")


@dataclass(frozen=True)
class Record:
    """A valid record and its byte range in the file. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class Gap:
    """A byte range with no valid record, and the first validation error in that range."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC files, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with the given header fields, adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def recover_records(
    file: BinaryIO, size: int, compressed: bool = True
) -> Iterator[Record | Gap]:
    """Yield every valid record in a file and the gaps between them, in file order.

    After a validation error, scanning resumes at the next byte until a valid gzip member or record
    is found. Records and gaps together cover every byte. One record is held in memory at a time;
    records inside a gzip member report the member's byte range. Valid records are also recovered from
    a damaged member: all of them if it is truncated, otherwise only those with a block digest.
    """
    source = _BufferedSource(file, size)
    position = 0
    gap = None
    while position < size:
        try:
            items, end = _read_at(source, position, compressed)
        except _CorruptRecordError as error:
            gap = gap or (position, str(error))
            position = source.find(_RECORD_OR_MEMBER_START, position + 1, size)
            continue
        if gap:
            yield Gap(gap[0], position, gap[1])
        yield from items
        position, gap = end, None
    if gap:
        yield Gap(gap[0], size, gap[1])


class _BufferedSource:
    """A buffered random-access reader that avoids a storage request for every small read."""

    def __init__(self, file: BinaryIO, size: int):
        self.file, self.size = file, size
        self._start, self._buffer = 0, b""

    def read(self, start: int, length: int) -> bytes:
        end = min(start + length, self.size)
        if start < self._start or end > self._start + len(self._buffer):
            self.file.seek(start)
            self._start, self._buffer = start, self.file.read(
                min(max(length, BUFFER_BYTES), self.size - start)
            )
        return self._buffer[start - self._start : end - self._start]

    def find(self, pattern: re.Pattern, start: int, limit: int) -> int:
        """Return the offset of the next match, or ``limit`` if none starts before it."""
        for offset in range(start, limit, CHUNK_BYTES):
            if match := pattern.search(
                self.read(offset, CHUNK_BYTES + _MAX_MARKER_BYTES)
            ):
                return min(offset + match.start(), limit)
        return limit


class _GzipMember:
    """A file-like view of a gzip member's recoverable content, decompressed with a bounded buffer.

    An initial pass records the decompressed ``size``, the ``end`` offset in the archive and any error
    (``damage``). It also checkpoints the decompressor once per buffer so that later reads can resume there.
    """

    def __init__(self, archive: _BufferedSource, start: int):
        self._archive = archive
        self._marks = [(0, start, zlib.decompressobj(GZIP_WBITS))]
        self.size = 0
        self.end = start
        self.damage = None
        self._beginning = bytearray()
        self._offset = 0
        try:
            for data, self.end, decompressor in self._parts(*self._marks[0]):
                self.size += len(data)
                if self.size <= BUFFER_BYTES:
                    self._beginning += data
                elif (
                    self.size - self._marks[-1][0] >= BUFFER_BYTES
                    and not decompressor.eof
                ):
                    self._marks.append((self.size, self.end, decompressor.copy()))
        except _CorruptRecordError as error:
            self.damage = str(error)

    def seek(self, offset: int) -> None:
        self._offset = offset

    def read(self, length: int) -> bytes:
        if (end := self._offset + length) <= len(self._beginning):
            return bytes(self._beginning[self._offset : end])
        checkpoint = self._mark_before(self._offset)
        return b"".join(data for data, _, _ in self._parts(*checkpoint, until=end))[
            self._offset - checkpoint[0] :
        ]

    def archive_offset(self, offset: int) -> int:
        """Return the archive position reached after decompressing the content up to ``offset``."""
        return max(
            position
            for _, position, _ in self._parts(
                *self._mark_before(offset - 1), until=offset
            )
        )

    def vouches_for(self, item: Record | Gap) -> bool:
        """Return whether the item is a record that damage to this member cannot have silently corrupted."""
        return isinstance(item, Record) and (
            self.damage in (None, TRUNCATED_REASON)
            or _get_digest_algorithm(item.fields) in DIGEST_ALGORITHMS
        )

    def _mark_before(self, offset: int) -> tuple:
        return self._marks[bisect_right(self._marks, offset, key=itemgetter(0)) - 1]

    def _parts(
        self, offset: int, position: int, decompressor, until: float = math.inf
    ) -> Iterator[tuple]:
        decompressor = decompressor.copy()
        while not decompressor.eof and offset < until:
            chunk = self._archive.read(position, CHUNK_BYTES)
            try:
                data = decompressor.decompress(chunk, min(CHUNK_BYTES, until - offset))
            except zlib.error as error:
                raise _CorruptRecordError("corrupt gzip member") from error
            if not (chunk or data or decompressor.eof):
                raise _CorruptRecordError(TRUNCATED_REASON)
            offset += len(data)
            position += len(chunk) - len(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield data, position, decompressor


def _read_at(
    source: _BufferedSource, start: int, compressed: bool
) -> tuple[Iterable[Record | Gap], int]:
    if not (compressed and source.read(start, len(GZIP_MAGIC)) == GZIP_MAGIC):
        record = _read_record(source, start)
        return [record], record.end
    member = _GzipMember(source, start)
    cached_items = (
        list(recover_records(member, member.size, compressed=False))
        if member.size <= BUFFER_BYTES
        else None
    )

    def iter_items() -> Iterator[Record | Gap]:
        return (
            recover_records(member, member.size, compressed=False)
            if cached_items is None
            else iter(cached_items)
        )

    if not any(map(member.vouches_for, iter_items())):
        raise _CorruptRecordError(
            member.damage
            or next((gap.reason for gap in iter_items()), "empty gzip member")
        )
    valid_size, end = member.size, member.end
    if member.damage:
        valid_size = max(item.end for item in iter_items() if member.vouches_for(item))
        # No digest covers a record's trailing CRLFs, which may have been decompressed from the next member's first bytes.
        end = member.archive_offset(valid_size)
        end = source.find(
            _RECORD_OR_MEMBER_START, max(end - _MAX_MARKER_BYTES, start + 1), end
        )

    def with_archive_offsets(item: Record | Gap) -> Record | Gap:
        if member.vouches_for(item):
            return Record(start, end, item.fields, item.block)
        return Gap(start, end, member.damage or item.reason)

    return (
        with_archive_offsets(item) for item in iter_items() if item.end <= valid_size
    ), end


def _read_record(source: _BufferedSource, start: int) -> Record:
    if not _VERSION_LINE.match(source.read(start, _MAX_MARKER_BYTES)):
        raise _CorruptRecordError("no version line")
    if (header_end := source.find(_HEADER_END, start, source.size)) == source.size:
        raise _CorruptRecordError("unterminated header")
    if source.read(header_end, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("malformed header")
    fields = _parse_fields(source.read(start, header_end - start))
    block_start = header_end + len(BLANK_LINE)
    length = int(fields["content-length"])
    end = block_start + length + len(BLANK_LINE)
    if end > source.size:
        raise _CorruptRecordError("truncated block")
    if source.read(block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    block = source.read(block_start, length)
    if not _is_digest_valid(fields, block):
        raise _CorruptRecordError("wrong block digest")
    return Record(start, end, fields, block)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields. A malformed line or duplicate field reveals a truncated header that runs into the next."""
    matches = [
        _FIELD.fullmatch(line)
        for line in _LINE_CONTINUATION.sub(" ", header.decode(errors="replace")).split(
            "\r\n"
        )[1:]
    ]
    if not all(matches):
        raise _CorruptRecordError("malformed header")
    names = [match[1].lower() for match in matches]
    fields = dict(
        zip(names, (match[2].rstrip(" \t") for match in matches), strict=True)
    )
    if any(names.count(name) != 1 for name in REQUIRED_FIELDS):
        raise _CorruptRecordError("missing or repeated field")
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong content length")
    return fields


def _get_digest_algorithm(fields: dict[str, str]) -> str:
    return (
        fields.get("warc-block-digest", "").lower().partition(":")[0].replace("-", "")
    )


def _is_digest_valid(fields: dict[str, str], block: bytes) -> bool:
    """Verify the block digest. A missing digest or an unsupported algorithm is treated as valid."""
    if (algorithm := _get_digest_algorithm(fields)) not in DIGEST_ALGORITHMS:
        return True
    expected = fields["warc-block-digest"].lower().partition(":")[2]
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
