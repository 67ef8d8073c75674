"""Serialize WARC records (ISO 28500) and parse them from possibly corrupt streams."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Maximum decompressed gzip member size. Larger members cannot fit in a row and are quarantined.
MAX_MEMBER_BYTES = 1 << 30

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_PATTERN.pattern
)
_FIELD_PATTERN = re.compile(
    rb"([!#-'*+.0-9A-Z^-z|~-]+):([^\r\n]*)\r\n|[ \t]([^\r\n]*)\r\n"
)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "content-length")
_MAX_LINE_BYTES = 1 << 24
_CHUNK_BYTES = 1 << 13


class Record(NamedTuple):
    """A validated record in bytes [start, stop) of a file. Field names are lowercase."""

    start: int
    stop: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range [start, stop) with no valid record, and its first validation error."""

    start: int
    stop: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize the non-null ``fields`` and ``block``, adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def recover_records(
    stream: BinaryIO, start: int = 0, stop: int | None = None, members: bool = True
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or gzipped archive, in file order.

    After a validation error, reading resumes at the next gzip member or version line that passes
    all checks. Every byte belongs to a record or a corrupt range. All items in a gzip member are
    reported with that member's byte range. Only records that begin in [``start``, ``stop``) are
    read, and each is read in full even if it extends past ``stop``.
    """
    size = stream.seek(0, io.SEEK_END)
    position = start
    stop = size if stop is None else stop
    corrupt_range = None
    while position < stop:
        try:
            stream.seek(position)
            is_gzip = members and stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
            items = (
                _read_gzip_member(stream, position)
                if is_gzip
                else [_read_record(stream, position, size)]
            )
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(position, stop, str(error))
            position = _find_next_start(
                stream,
                position + 1,
                stop,
                _RECORD_START_PATTERN if members else _VERSION_LINE_PATTERN,
            )
            continue
        if corrupt_range:
            yield corrupt_range._replace(stop=position)
        yield from items
        position, corrupt_range = items[-1].stop, None
    if corrupt_range:
        yield corrupt_range


def _find_next_start(
    stream: BinaryIO, position: int, stop: int, start: re.Pattern
) -> int:
    """Return the offset of the next ``start`` pattern match, or at least ``stop`` if none is found."""
    overlap = len(b"WARC/1.1\r\n") - 1
    while position < stop:
        stream.seek(position)
        chunk = stream.read(_CHUNK_BYTES + overlap)
        if match := start.search(chunk):
            return position + match.start()
        position += _CHUNK_BYTES
    return stop


def _read_gzip_member(stream: BinaryIO, start: int) -> list[Record | CorruptRange]:
    """Decompress one gzip member, verify its checksum and length, and parse its contents."""
    stream.seek(start)
    decompressor = zlib.decompressobj(wbits=31)
    content = io.BytesIO()
    while not decompressor.eof:
        if not (chunk := stream.read(_CHUNK_BYTES)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            content.write(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        if content.tell() > MAX_MEMBER_BYTES:
            raise _CorruptRecordError("oversized gzip member")
    stop = stream.tell() - len(decompressor.unused_data)
    items = [
        item._replace(start=start, stop=stop)
        for item in recover_records(content, members=False)
    ]
    if not any(isinstance(item, Record) for item in items):
        raise _CorruptRecordError(items[0].reason if items else "empty gzip member")
    return items


def _read_record(stream: BinaryIO, start: int, size: int) -> Record:
    stream.seek(start)
    fields = _read_header(stream)
    length = fields["content-length"]
    if not re.fullmatch(r"[0-9]{1,18}", length):
        raise _CorruptRecordError("malformed header")
    block_start = stream.tell()
    stop = block_start + int(length) + len(_BLANK_LINE)
    if stop > size:
        raise _CorruptRecordError("truncated record")
    stream.seek(stop - len(_BLANK_LINE))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    stream.seek(block_start)
    block = stream.read(int(length))
    _verify_digest(fields.get("warc-block-digest"), block, "block")
    http_head, payload = b"", block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    # Truncated, segmented and revisit records lack the full payload that their digest covers.
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if not is_partial and fields["warc-type"] != "revisit":
        _verify_digest(fields.get("warc-payload-digest"), payload, "payload")
    return Record(start, stop, fields, http_head, payload)


def _read_header(stream: BinaryIO) -> dict[str, str]:
    if not _VERSION_LINE_PATTERN.fullmatch(stream.readline(16)):
        raise _CorruptRecordError("no version line")
    fields, name = {}, None
    while (line := stream.readline(_MAX_LINE_BYTES)) != b"\r\n":
        match = _FIELD_PATTERN.fullmatch(line)
        if not match or not (match[1] or name):
            raise _CorruptRecordError("malformed header")
        if match[1]:
            name = match[1].decode().lower()
            if name in fields and name in _REQUIRED_FIELDS:
                raise _CorruptRecordError("header runs into another")
            fields[name] = match[2].strip().decode(errors="replace")
        else:
            fields[name] += " " + match[3].strip().decode(errors="replace")
    if not all(name in fields for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("mandatory field missing")
    return fields


def _verify_digest(expected_digest: str | None, data: bytes, digest_type: str) -> None:
    """Verify a base32 or hex digest. Missing digests and unknown algorithms are skipped."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if value.rstrip("=") not in encoded_digests:
            raise _CorruptRecordError(f"wrong {digest_type} digest")
