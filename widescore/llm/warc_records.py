"""Serialize and parse WARC records (ISO 28500), and recover records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
ENTRY_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
MAX_START_MARKER_BYTES = 10
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
READ_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 22


class CorruptArchiveError(ValueError):
    """Raised when a byte range of an archive fails validation."""


@dataclass(frozen=True)
class Record:
    """A validated record. In a compressed archive, ``start`` and ``end`` are the offsets of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class CorruptRange:
    """A byte range with no valid record. ``reason`` is its first validation error."""

    start: int
    end: int
    reason: str


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting headers that are None and adding the block's digest and length."""
    digest = format_digest(hashlib.sha1(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def recover_records(
    archive: pa.NativeFile, max_record_bytes: int, in_member: bool = False
) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges of a plain or gzipped archive in order, covering every byte.

    After a validation error, reading resumes at the next gzip member or version line that passes all checks.
    """
    position, size, corrupt_range = 0, archive.size(), None
    while position < size:
        try:
            if (
                not in_member
                and _read(archive, position, len(GZIP_MAGIC)) == GZIP_MAGIC
            ):
                content, end = _inflate(archive, position, max_record_bytes)
                member_entries = recover_records(
                    pa.BufferReader(content), max_record_bytes, in_member=True
                )
                entries = [
                    replace(entry, start=position, end=end) for entry in member_entries
                ]
            else:
                entries = [_parse_record(archive, position, max_record_bytes)]
                end = entries[0].end
        except CorruptArchiveError as error:
            corrupt_range = corrupt_range or CorruptRange(position, size, str(error))
            position = _find_next_entry_start(archive, position + 1)
            continue
        if corrupt_range:
            yield replace(corrupt_range, end=position)
        yield from entries
        position, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range


def _inflate(
    archive: pa.NativeFile, position: int, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress one gzip member and return its content and end offset. zlib verifies the checksum and length."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    parts = []
    remaining_bytes = max_bytes
    while not decompressor.eof:
        if not (chunk := _read(archive, position, READ_BYTES)):
            raise CorruptArchiveError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk, remaining_bytes + 1))
        except zlib.error as error:
            raise CorruptArchiveError("corrupt gzip member") from error
        position = position + len(chunk)
        remaining_bytes = remaining_bytes - len(parts[-1])
        if remaining_bytes < 0:
            raise CorruptArchiveError("record too large")
    return b"".join(parts), position - len(decompressor.unused_data)


def _parse_record(archive: pa.NativeFile, start: int, max_bytes: int) -> Record:
    headers, block_start = _parse_headers(archive, start)
    if "warc-type" not in headers or not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ):
        raise CorruptArchiveError("missing type or length")
    if (length := int(headers["content-length"])) > max_bytes:
        raise CorruptArchiveError("record too large")
    if _read(archive, block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptArchiveError("wrong length")
    block = _read(archive, block_start, length)
    if not _digest_matches(block, headers.get("warc-block-digest", "")):
        raise CorruptArchiveError("wrong block digest")
    return Record(start, block_start + length + len(BLANK_LINE), headers, block)


def _parse_headers(archive: pa.NativeFile, start: int) -> tuple[dict[str, str], int]:
    """Return the headers, keyed by lowercase name, and the start offset of the block."""
    if not VERSION_LINE.match(buffer := _read(archive, start, READ_BYTES)):
        raise CorruptArchiveError("no version line")
    buffer = buffer if BLANK_LINE in buffer else _read(archive, start, MAX_HEADER_BYTES)
    # A second version line means that this header was truncated and runs into the next record.
    if (length := buffer.find(BLANK_LINE)) < 0 or VERSION_LINE.search(
        buffer, 1, length + 2
    ):
        raise CorruptArchiveError("unterminated header")
    lines = re.sub(r"\r\n[ \t]+", " ", buffer[:length].decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = [line.split(":", 1) for line in lines]
    if any(len(field) < 2 for field in fields):
        raise CorruptArchiveError("malformed header")
    return {
        name.lower(): value.strip() for name, value in fields
    }, start + length + len(BLANK_LINE)


def _digest_matches(block: bytes, digest_header: str) -> bool:
    """Check a block against a base32 or hex digest. A missing digest or an unknown algorithm counts as a match."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def _find_next_entry_start(archive: pa.NativeFile, position: int) -> int:
    while chunk := _read(archive, position, READ_BYTES + MAX_START_MARKER_BYTES):
        if match := ENTRY_START.search(chunk):
            return position + match.start()
        position += READ_BYTES
    return archive.size()


def _read(archive: pa.NativeFile, position: int, length: int) -> bytes:
    return archive.read_at(length, position) if position < archive.size() else b""
