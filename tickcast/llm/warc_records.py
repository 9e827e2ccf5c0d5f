"""Serialize and parse WARC 1.1 records (ISO 28500), each stored as one gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

LINE_END = b"\r\n"
BLANK_LINE = LINE_END * 2

COMPRESSION_LEVEL = 4
READ_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 24

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one valid record."""


@dataclass
class Record:
    """A WARC record and the byte range of its gzip member.

    Header names are lowercased. ``error`` is set if the record is corrupt.
    """

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def digest(content: bytes, algorithm: str = "sha1") -> str:
    """Return the digest of ``content`` in the ``algorithm:base32`` format used by WARC headers."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is ``None``."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return LINE_END.join(line.encode() for line in lines) + BLANK_LINE


def build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record's header fields and content block as one gzip member."""
    header = serialize_header(
        "WARC/1.1",
        {**fields, "WARC-Block-Digest": digest(block), "Content-Length": len(block)},
    )
    return zlib.compress(header + block + BLANK_LINE, COMPRESSION_LEVEL, _GZIP_WBITS)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _verify_digest(content: bytes, expected: str | None, digest_type: str) -> None:
    if expected is None:
        return
    label, _, value = expected.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptRecordError(f"unknown {digest_type} digest algorithm")
    actual = hashlib.new(algorithm, content).digest()
    if value.upper().rstrip("=") not in (
        base64.b32encode(actual).decode().rstrip("="),
        actual.hex().upper(),
    ):
        raise CorruptRecordError(f"{digest_type} digest does not match")


class _GzipMemberReader:
    """Incrementally decompresses one gzip member with bounded read-ahead."""

    def __init__(self, stream: BinaryIO, pending: bytes) -> None:
        self._stream, self._pending = stream, pending
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._inflated = bytearray()

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        compressed = self._pending or self._stream.read(READ_BYTES)
        decompressed = self._inflater.decompress(compressed, 4 * READ_BYTES)
        if not (compressed or decompressed or self._inflater.eof):
            raise CorruptRecordError("the file ends inside a record")
        self._inflated += decompressed
        self._pending = self._inflater.unconsumed_tail
        return True

    def take(self, size: int) -> bytes:
        while len(self._inflated) < size:
            if not self._inflate():
                raise CorruptRecordError("the block is shorter than its Content-Length")
        data = bytes(self._inflated[:size])
        del self._inflated[:size]
        return data

    def header(self) -> bytes:
        while (end := self._inflated.find(BLANK_LINE)) < 0:
            if len(self._inflated) > MAX_HEADER_BYTES or not self._inflate():
                raise CorruptRecordError("the header has no end")
        return self.take(end + len(BLANK_LINE))

    def close(self) -> bytes:
        """Verify that the record ends at the gzip member boundary and return any compressed bytes read past it."""
        while len(self._inflated) <= len(BLANK_LINE) and self._inflate():
            pass
        if self._inflated != BLANK_LINE:
            raise CorruptRecordError("the record does not end at its Content-Length")
        return self._inflater.unused_data


def _read_headers_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    raw_header = reader.header()
    headers = _parse_header_fields(raw_header)
    length = headers.get("content-length", "")
    if not (
        raw_header.startswith(b"WARC/")
        and length.isascii()
        and length.isdigit()
        and len(length) < 20
    ):
        raise CorruptRecordError("not a WARC header with a Content-Length")
    return headers, reader.take(int(length))


def _validate_record(record: Record, block: bytes) -> Record:
    headers, payload = record.headers, block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
        record.http_headers = _parse_header_fields(http_header)
    try:
        _verify_digest(block, headers.get("warc-block-digest"), "block")
        # Skip revisit, truncated and segmented records: their payload digest covers content stored elsewhere.
        if (
            headers.get("warc-type") != "revisit"
            and not {"warc-truncated", "warc-segment-number"} & headers.keys()
        ):
            _verify_digest(payload, headers.get("warc-payload-digest"), "payload")
        record.payload = payload
    except CorruptRecordError as error:
        record.error = str(error)
    return record


def _seek_member(stream: BinaryIO, start: int) -> int:
    """Seek to the first gzip magic number at or after ``start``, or to EOF if there is none, and return the offset."""
    stream.seek(start)
    window = b""
    while chunk := stream.read(READ_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (index := window.find(_GZIP_MAGIC)) >= 0:
            return stream.seek(stream.tell() - len(window) + index)
    return stream.tell()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, keeping one in memory at a time.

    An unreadable byte range yields a single record with an error, and reading resumes at the next valid gzip member.
    """
    offset, pending, corrupt_record = 0, b"", None
    while pending := pending or stream.read(READ_BYTES):
        reader = _GzipMemberReader(stream, pending)
        try:
            headers, block = _read_headers_and_block(reader)
            pending = reader.close()
        except (CorruptRecordError, zlib.error) as error:
            corrupt_record = corrupt_record or Record(offset, 0, error=str(error))
            offset, pending = _seek_member(stream, offset + 1), b""
            corrupt_record.length = offset - corrupt_record.offset
            continue
        if corrupt_record:
            yield corrupt_record
        end = stream.tell() - len(pending)
        yield _validate_record(Record(offset, end - offset, headers), block)
        offset, corrupt_record = end, None
    if corrupt_record:
        yield corrupt_record
