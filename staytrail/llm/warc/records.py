"""Encode and parse WARC records in uncompressed or gzip-compressed files."""

import math
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"

_CHUNK_BYTES = 4096
_MAX_HEADER_BYTES = 2**20

# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes. Crawlers write it
# so that readers can skip a record without decompressing it.
_GZIP_HEADER = "<4s6xH2sHII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER)
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding its ``Content-Length``. Line breaks in headers are percent-encoded."""
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in headers.items()],
        f"Content-Length: {len(block)}",
    ]
    header = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def gzip_member(record: bytes, level: int) -> bytes:
    body = zlib.compress(record, level, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        struct.pack(
            _GZIP_HEADER,
            _GZIP_WITH_EXTRA,
            12,
            b"sl",
            8,
            _GZIP_HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


class RecordReader:
    """Iterates over WARC records, yielding each record's offset and its headers keyed by lowercase name.

    A content block is read only if ``block`` is called. Unread blocks are skipped by seeking if the file is
    uncompressed or the gzip member declares its length, and otherwise by decompressing them in chunks. In a compressed
    file, the offset points to the gzip member in which the record starts. Reading begins with the record at offset
    ``start`` and stops before the first record at or after ``end``.
    """

    def __init__(self, file: BinaryIO, start: int = 0, end: float = math.inf):
        self._file = file
        self._end = end
        file.seek(start)
        self._compressed = file.read(2) == _GZIP_WITH_EXTRA[:2]
        file.seek(start)
        self._buffer = bytearray()
        self._unread = 0
        self._inflater = None
        self._member_start = self._member_end = self._left_in_member = 0

    def __iter__(self) -> Iterator[tuple[int, dict[str, str]]]:
        while self._find_record():
            offset = (
                self._member_start
                if self._compressed
                else self._file.tell() - len(self._buffer)
            )
            if offset >= self._end:
                return
            headers = self._headers(offset)
            self._unread = int(headers["content-length"])
            yield offset, headers
            if self._unread:
                self._skip_block()

    def block(self) -> bytes:
        while len(self._buffer) < self._unread:
            self._require(self._unread - len(self._buffer))
        block = bytes(self._buffer[: self._unread])
        del self._buffer[: self._unread]
        self._unread = 0
        return block

    def _find_record(self) -> bool:
        while True:
            self._buffer = self._buffer.lstrip(b"\r\n")
            if self._buffer or not self._fill(_CHUNK_BYTES):
                return bool(self._buffer)

    def _headers(self, offset: int) -> dict[str, str]:
        while (end := self._buffer.find(BLANK_LINE)) < 0 and len(
            self._buffer
        ) < _MAX_HEADER_BYTES:
            self._require(_CHUNK_BYTES)
        unfolded = (
            self._buffer[: max(0, end)]
            .decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        version, *lines = unfolded.split("\r\n")
        headers: dict[str, str] = {}
        for line in lines:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        if (
            not version.startswith("WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"No record header at offset {offset}.")
        del self._buffer[: end + len(BLANK_LINE)]
        return headers

    def _skip_block(self) -> None:
        unbuffered_bytes = self._unread - len(self._buffer)
        if unbuffered_bytes > 0 and (
            not self._compressed
            or self._left_in_member == unbuffered_bytes + len(BLANK_LINE)
        ):
            # Read the last byte to detect a truncated file.
            self._file.seek(
                (
                    self._member_end
                    if self._compressed
                    else self._file.tell() + unbuffered_bytes
                )
                - 1
            )
            if not self._file.read(1):
                raise CorruptArchiveError("The file ends inside a record.")
            self._buffer, self._inflater = bytearray(), None
            return
        while len(self._buffer) < self._unread:
            self._unread -= len(self._buffer)
            self._buffer.clear()
            self._require(min(self._unread, 2**20))
        del self._buffer[: self._unread]

    def _require(self, max_bytes: int) -> None:
        if not self._fill(max_bytes):
            raise CorruptArchiveError("The file ends inside a record.")

    def _fill(self, max_bytes: int) -> bool:
        """Buffer up to ``max_bytes`` more bytes without crossing a gzip member boundary. Return False at EOF."""
        chunk = (
            self._inflate(max_bytes) if self._compressed else self._file.read(max_bytes)
        )
        self._buffer += chunk
        return bool(chunk)

    def _inflate(self, max_bytes: int) -> bytes:
        chunk = b""
        while not chunk:
            if self._inflater is None and not self._open_member():
                break
            compressed_chunk = self._inflater.unconsumed_tail or self._file.read(
                _CHUNK_BYTES
            )
            chunk = self._inflater.decompress(compressed_chunk, max_bytes)
            self._left_in_member -= len(chunk)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            elif not compressed_chunk and not chunk:
                raise CorruptArchiveError("The file ends inside a gzip member.")
        return chunk

    def _open_member(self) -> bool:
        self._member_start = self._file.tell()
        header = self._file.read(_GZIP_HEADER_BYTES)
        self._file.seek(self._member_start)
        magic, _, field, _, compressed_size, raw_size = struct.unpack(
            _GZIP_HEADER, header.ljust(_GZIP_HEADER_BYTES)
        )
        self._left_in_member = (
            raw_size if (magic, field) == (_GZIP_WITH_EXTRA, b"sl") else 0
        )
        self._member_end = self._member_start + compressed_size
        self._inflater = zlib.decompressobj(wbits=31) if header else None
        return bool(header)
