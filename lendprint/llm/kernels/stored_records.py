"""Split the raw bytes of a possibly corrupt WARC file into records.

Every byte belongs to exactly one record, even if the file is corrupt, and any byte range can be scanned
independently.
"""

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

RECORD_END = b"\r\n\r\n"

_WARC_MAGIC = re.compile(rb"WARC/1\.[0-9]")
# Gzip header: magic number, compression method (always deflate), and flags with the reserved bits unset.
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")
_MAX_MAGIC_BYTES = 8
_TARGET_URI = re.compile(
    rb"WARC/1\.[0-9]\r\n(?:[^\r\n]++\r\n)*?(?i:WARC-Target-URI): *([^\r\n]+)\r"
)

_BLOCK_BYTES = 1 << 22
# Chunk size for searching and decompression. Deflate expands a chunk by at most about 1000x.
_STEP_BYTES = 1 << 14


class BufferedFile:
    """Random-access file reader that buffers the most recently read block."""

    def __init__(self, stream: pa.NativeFile):
        self._stream, self.size = stream, stream.size()
        self._block, self._block_start = b"", 0

    def read(self, start: int, end: int) -> bytes:
        end = min(end, self.size)
        if start < self._block_start or end > self._block_start + len(self._block):
            n_bytes = min(max(end - start, _BLOCK_BYTES), self.size - start)
            self._block, self._block_start = self._stream.read_at(n_bytes, start), start
        return self._block[start - self._block_start : end - self._block_start]

    def find(self, pattern: re.Pattern, start: int, end: int) -> int:
        """Return the offset of the first match starting in ``[start, end)``, or ``end`` if there is none."""
        for offset in range(start, end, _STEP_BYTES):
            if match := pattern.search(
                self.read(offset, offset + _STEP_BYTES + _MAX_MAGIC_BYTES)
            ):
                return min(offset + match.start(), end)
        return end

    def digest(self, start: int, end: int) -> bytes:
        hasher = hashlib.sha256()
        for offset in range(start, end, _BLOCK_BYTES):
            hasher.update(self.read(offset, min(offset + _BLOCK_BYTES, end)))
        return hasher.digest()


def scan_range(
    file: BufferedFile, filename: str, start: int, end: int
) -> Iterator[dict]:
    """Yield metadata for the records assigned to a byte range. An empty file yields one zero-length record."""
    is_archive = filename.endswith((".gz", ".warc"))
    iter_records = (
        _iter_gzip_members if filename.endswith(".gz") else _iter_uncompressed_records
    )
    for record_start, record_end, head in (
        iter_records(file, start, end) if file.size else [(0, 0, None)]
    ):
        uri_match = _TARGET_URI.match(head or b"")
        yield {
            "start": record_start,
            "length": record_end - record_start,
            "digest": file.digest(record_start, record_end),
            "readable": head is not None or not is_archive,
            "target_uri": uri_match and uri_match[1].decode(errors="replace"),
        }


def _iter_uncompressed_records(
    file: BufferedFile, start: int, end: int
) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield ``(start, end, head)`` for each record, splitting on the WARC magic bytes.

    ``head`` holds the record's first bytes. It is None if the file's first record lacks the magic bytes or its last
    record lacks the terminator.
    """
    position = start and file.find(_WARC_MAGIC, start, end)
    while position < end:
        stop = file.find(_WARC_MAGIC, position + 1, file.size)
        head = file.read(position, min(position + _STEP_BYTES, stop))
        is_complete = _WARC_MAGIC.match(head) and (
            stop < file.size or file.read(stop - 4, stop) == RECORD_END
        )
        yield position, stop, head if is_complete else None
        position = stop


def _iter_gzip_members(
    file: BufferedFile, start: int, end: int
) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield ``(start, end, head)`` per gzip member, from the range's first valid one up to the first valid one past it.

    A span that fails to decompress ends at the next candidate gzip header, so later members are still recovered.
    """
    position = start and file.find(_GZIP_MAGIC, start, end)
    while start and position < end and not _inflate(file, position):
        position = file.find(_GZIP_MAGIC, position + 1, end)
    if position >= end:
        return
    while position < file.size and not (
        (member := _inflate(file, position)) and position >= end
    ):
        stop, head = member or (file.find(_GZIP_MAGIC, position + 1, file.size), None)
        yield position, stop, head
        position = stop


def _inflate(file: BufferedFile, start: int) -> tuple[int, bytes] | None:
    """Return the end offset and first decompressed bytes of the gzip member at ``start``.

    Return None unless the member passes its checksum and length checks.
    """
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    head = b""
    for offset in range(start, file.size, _STEP_BYTES):
        chunk = file.read(offset, offset + _STEP_BYTES)
        try:
            head += decompressor.decompress(chunk)[: _STEP_BYTES - len(head)]
        except zlib.error:
            return None
        if decompressor.eof:
            return offset + len(chunk) - len(decompressor.unused_data), head
    return None
