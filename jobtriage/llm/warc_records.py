"""Byte-level serialization of WARC records, and their recovery from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

from jobtriage.llm.byte_access import (
    CORRUPT,
    GZIP_WBITS,
    GZIP_MAGIC,
    BufferedRangeReader,
    GzipMember,
    ReadAt,
    LazyByteRange,
)

_BLANK_LINE = b"\r\n\r\n"
_HEADER_END = re.compile(_BLANK_LINE)
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_UNIT_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
# A truncated header runs into the next one. Detect this by a version line followed by a WARC-Type field.
_END_OR_VERSION = re.compile(_BLANK_LINE + b"|" + _VERSION_LINE.pattern)
_END_OR_TYPE = re.compile(
    _BLANK_LINE + rb"|\n(?:(?i:warc-type:)|" + _VERSION_LINE.pattern + b")"
)
_CONTENT_LENGTH = re.compile(
    rb"(?i)\ncontent-length[ \t]{0,9}:\s{0,40}([0-9]{1,18})[ \t]{0,40}\r"
)
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
# Maximum number of input bytes that the decompressor consumes ahead of its output.
_READ_AHEAD = 8


class Record(NamedTuple):
    """A WARC record with its byte range in the file, or that of its gzip member. Field names are lowercase.

    Within a member, `inner` is the record's range in the decompressed bytes, and `member_damage` names a
    check that the member failed even though the record itself is valid.
    """

    start: int
    end: int
    fields: dict[str, str]
    block: LazyByteRange
    inner: tuple[int, int] | None = None
    member_damage: str | None = None


class Gap(NamedTuple):
    """A byte range between valid records, with the check that failed at its start. See `Record` for `inner`."""

    start: int
    end: int
    reason: str
    inner: tuple[int, int] | None = None


class _ParsedUnit(NamedTuple):
    """An uncompressed record or a gzip member with at least one record, and any failure that stopped it at `end`."""

    found: Iterable[Record | Gap]
    end: int
    failure: str | None = None


class _CorruptRecordError(Exception):
    pass


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in WARC files."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record with its length and block digest, as its own gzip member if compressed.

    Fields whose value is None are omitted.
    """
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    if not compress:
        return record
    compressor = zlib.compressobj(wbits=GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the `name: value` lines after the first line of a WARC or HTTP header, keyed by lowercase name."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    parts = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in parts
        if colon
    }


def split_http(block: LazyByteRange) -> tuple[LazyByteRange, LazyByteRange]:
    """Split an HTTP message into its header, including the blank line, and its payload."""
    header_end = min(block.search(_HEADER_END)[0] + len(_BLANK_LINE), block.end)
    return LazyByteRange(block.read_at, block.start, header_end), LazyByteRange(
        block.read_at, header_end, block.end
    )


def content_length(header: LazyByteRange) -> int | None:
    """Return the Content-Length of a WARC or HTTP header, or None if not found."""
    _, match = header.search(_CONTENT_LENGTH)
    return match and int(match[1])


def recover_records(
    read_at: ReadAt, size: int, start: int = 0, stop: int | None = None
) -> Iterator[Record | Gap]:
    """Yield the valid records that begin in `[start, stop)` of a plain or gzip file, along with any gaps.

    After a failed check, each subsequent gzip header or version line is tried until one starts a valid
    record. The same search runs inside each member, as far as it can be decompressed. Members and blocks
    are streamed rather than loaded whole. A gap is reported with the preceding record, or by the file's
    first range, so adjacent ranges account for every byte exactly once.
    """
    return _scan(
        BufferedRangeReader(read_at, size),
        size,
        start,
        size if stop is None else stop,
        _read_unit,
    )


def _scan(
    read_at: ReadAt,
    size: int,
    start: int,
    stop: int,
    read_unit: Callable[[ReadAt, int, int], _ParsedUnit],
) -> Iterator[Record | Gap]:
    position, is_synced, gap = start, start == 0, None
    while position < (size if is_synced else stop):
        try:
            unit = read_unit(read_at, position, size)
        except _CorruptRecordError as error:
            if is_synced and gap is None:
                gap = Gap(position, size, str(error))
            position, _ = LazyByteRange(read_at, position + 1, size).search(_UNIT_START)
            continue
        if gap is not None:
            yield gap._replace(end=position)
        if position >= stop:
            return
        yield from unit.found
        position = unit.end
        is_synced = True
        gap = unit.failure and Gap(unit.end, size, unit.failure)
    if gap is not None:
        yield gap


def _read_unit(read_at: ReadAt, position: int, size: int) -> _ParsedUnit:
    is_gzip = read_at(len(GZIP_MAGIC), position) == GZIP_MAGIC
    return (
        _read_member(read_at, position)
        if is_gzip
        else _read_record(read_at, position, size)
    )


def _read_member(read_at: ReadAt, start: int) -> _ParsedUnit:
    member = GzipMember(read_at, start)
    size, end = member.size, member.end
    if member.failure:
        # The decompressor may have read into the next member, so end this one at its last valid record.
        all_items = _scan(member.read_at, size, 0, size, _read_record)
        last_range = max(
            (item[:2] for item in all_items if isinstance(item, Record)), default=None
        )
        # If the member holds just one record, a bad checksum means that record is corrupt.
        if last_range is None or (
            member.failure == CORRUPT and last_range == (0, size)
        ):
            raise _CorruptRecordError(member.failure)
        size, end = last_range[1], max(
            member.position_of(last_range[1]) - _READ_AHEAD, start + 1
        )

    def with_file_offsets(item: Record | Gap) -> Record | Gap:
        if isinstance(item, Gap):
            return Gap(start, end, item.reason, item[:2])
        return Record(start, end, item.fields, item.block, item[:2], member.failure)

    items = _scan(member.read_at, size, 0, size, _read_record)
    first_two = list(islice(items, 2))
    if not any(isinstance(item, Record) for item in first_two):
        raise _CorruptRecordError(
            first_two[0].reason if first_two else "no version line"
        )
    return _ParsedUnit(
        map(with_file_offsets, chain(first_two, items)), end, member.failure
    )


def _read_record(read_at: ReadAt, position: int, size: int) -> _ParsedUnit:
    if not _VERSION_LINE.match(read_at(len(b"WARC/1.1\r\n"), position)):
        raise _CorruptRecordError("no version line")
    header = LazyByteRange(read_at, position, _find_header_end(read_at, position, size))
    if (length := content_length(header)) is None:
        raise _CorruptRecordError("no type or length")
    block = LazyByteRange(read_at, header.end, header.end + length)
    if read_at(len(_BLANK_LINE), block.end) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    fields = parse_fields(header.read())
    if "warc-type" not in fields:
        raise _CorruptRecordError("no type or length")
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong block digest")
    end = block.end + len(_BLANK_LINE)
    return _ParsedUnit([Record(position, end, fields, block)], end)


def _find_header_end(read_at: ReadAt, position: int, size: int) -> int:
    for pattern in (_END_OR_VERSION, _END_OR_TYPE):
        position, match = LazyByteRange(read_at, position + 1, size).search(pattern)
        if match and match[0] == _BLANK_LINE:
            return position + len(_BLANK_LINE)
    raise _CorruptRecordError("truncated header")


def _digest_matches(labelled_digest: str, block: LazyByteRange) -> bool:
    """Check a block against a base32 or hex digest. A missing digest or unknown algorithm always passes."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in _DIGESTS:
        return True
    digest = block.digest(algorithm)
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
