"""Random access to files and gzip members of any size, in bounded memory."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
TRUNCATED = "truncated gzip member"
CORRUPT = "corrupt gzip member"

_READ_BYTES = 8 << 10
_PAGE_BYTES = 1 << 20
# Overlap between search windows. Pattern matches must not be longer than this.
_OVERLAP_BYTES = 128
# Per-member cache limits for decompressed pages and for decompressor checkpoints (about 40 KB each).
_MAX_PAGES, _MAX_MARKS = 4, 256

# A positional read taking `(size, offset)`. Returns fewer bytes only at EOF.
ReadAt = Callable[[int, int], bytes]


class BufferedRangeReader:
    """Read-ahead buffer that serves many small, mostly sequential reads from a few large ones."""

    def __init__(self, read_at: ReadAt, size: int) -> None:
        self._read_at, self._size = read_at, size
        self._start, self._data = 0, b""

    def __call__(self, n_bytes: int, offset: int) -> bytes:
        end = min(offset + n_bytes, self._size)
        if end <= offset:
            return b""
        if offset < self._start or end > self._start + len(self._data):
            self._start = offset
            self._data = self._read_at(
                min(max(n_bytes, _PAGE_BYTES), self._size - offset), offset
            )
        return self._data[offset - self._start : end - self._start]


@dataclass(slots=True)
class LazyByteRange:
    """The byte range from `start` to `end`, read on demand."""

    read_at: ReadAt = field(compare=False, repr=False)
    start: int
    end: int

    @property
    def size(self) -> int:
        return self.end - self.start

    def read(self) -> bytes:
        return self.read_at(self.size, self.start)

    def chunks(self, size: int = _PAGE_BYTES) -> Iterator[bytes]:
        return (
            self.read_at(min(size, self.end - offset), offset)
            for offset in range(self.start, self.end, size)
        )

    def digest(self, algorithm: str) -> bytes:
        hasher = hashlib.new(algorithm)
        for chunk in self.chunks():
            hasher.update(chunk)
        return hasher.digest()

    def search(self, pattern: re.Pattern) -> tuple[int, re.Match | None]:
        """Return `(offset, match)` for the first match of a short pattern, or `(end, None)` if there is none."""
        for offset in range(self.start, self.end, _READ_BYTES):
            match = pattern.search(
                self.read_at(
                    min(_READ_BYTES + _OVERLAP_BYTES, self.end - offset), offset
                )
            )
            if match and match.start() < _READ_BYTES:
                return offset + match.start(), match
        return self.end, None


class _InflateCheckpoint(NamedTuple):
    """Decompressor state at a file position, with the error that stopped it there, if any."""

    inflater: Any
    position: int
    failure: str | None = None


class GzipMember:
    """Random access to the decompressed content of one gzip member, up to any truncation or corruption.

    An initial pass finds the decompressed `size`, the member's `end` in the file and its `failure`, if any.
    Later reads decompress pages again from the nearest checkpoint, unless the member fits in the page cache.
    """

    def __init__(self, read_file: ReadAt, start: int) -> None:
        self._read_file = read_file
        self._careful_from = math.inf
        self._marks = {0: _InflateCheckpoint(zlib.decompressobj(GZIP_WBITS), start)}
        self._pages: dict[int, bytes] = {}
        last_page = next(
            page_index
            for page_index in itertools.count()
            if len(self._page(page_index)) < _PAGE_BYTES
        )
        self.size = last_page * _PAGE_BYTES + len(self._pages[last_page])
        _, self.end, self.failure = self._marks[last_page + 1]

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        chunks, end = [], min(offset + n_bytes, self.size)
        while offset < end:
            page_index, page_offset = divmod(offset, _PAGE_BYTES)
            chunks.append(
                self._page(page_index)[page_offset : page_offset + end - offset]
            )
            offset += len(chunks[-1])
        return b"".join(chunks)

    def position_of(self, offset: int) -> int:
        """Return the position reached in the compressed file after decompressing the content up to `offset`."""
        page_index, page_offset = divmod(offset, _PAGE_BYTES)
        return self._inflate(self._mark(page_index), page_offset)[1].position

    def _mark(self, page_index: int) -> _InflateCheckpoint:
        if page_index not in self._marks:
            for earlier_page in range(
                max(cached for cached in self._marks if cached < page_index), page_index
            ):
                self._load(earlier_page)
        return self._marks[page_index]

    def _page(self, page_index: int) -> bytes:
        if page_index not in self._pages:
            self._load(page_index)
        return self._pages[page_index]

    def _load(self, page_index: int) -> None:
        content, next_checkpoint = self._inflate(self._mark(page_index), _PAGE_BYTES)
        if len(self._pages) >= _MAX_PAGES:
            del self._pages[next(iter(self._pages))]
        # Evicting every other checkpoint keeps them dense near recent reads and sparse near older ones.
        if len(self._marks) >= _MAX_MARKS:
            self._marks = dict(list(self._marks.items())[::2])
        self._pages[page_index], self._marks[page_index + 1] = content, next_checkpoint

    def _inflate(
        self, checkpoint: _InflateCheckpoint, n_bytes: int
    ) -> tuple[bytes, _InflateCheckpoint]:
        inflater = checkpoint.inflater.copy()
        position = checkpoint.position
        failure = None
        content = bytearray()
        while len(content) < n_bytes and not inflater.eof and not failure:
            chunk = self._read_file(
                max(min(_READ_BYTES, self._careful_from - position), 1), position
            )
            try:
                decompressed = inflater.decompress(chunk, n_bytes - len(content))
            except zlib.error:
                # A failed call returns no partial output, so retry its input one byte at a time.
                if position < self._careful_from:
                    self._careful_from = position
                    return self._inflate(checkpoint, n_bytes)
                failure = CORRUPT
            else:
                content += decompressed
                position += len(chunk) - len(
                    inflater.unused_data if inflater.eof else inflater.unconsumed_tail
                )
                failure = None if chunk or decompressed or inflater.eof else TRUNCATED
        return bytes(content), _InflateCheckpoint(inflater, position, failure)
