"""Parses and serializes individual WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_VERSIONS = (b"WARC/1.1\r\n", b"WARC/1.0\r\n")
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW_BITS = 31
_GZIP_READ_BYTES = 4096
_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(rb"([\w-]+):(.*)\r\n")

Fields = dict[str, str]


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


def is_compressed(path: str) -> bool:
    """Return whether the file extension indicates gzip-compressed records."""
    return path.endswith(".gz")


def magic_bytes(compressed: bool) -> bytes:
    """Return the magic bytes that start every record. They may also occur inside a payload."""
    return _GZIP_MAGIC if compressed else _PLAIN_MAGIC


def digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a record, omitting header fields whose value is ``None``."""
    header_fields = {**fields, "Content-Length": len(block)}
    header = "\r\n".join(
        f"{name}: {value}" for name, value in header_fields.items() if value is not None
    )
    record = _VERSIONS[0] + header.encode() + _BLANK_LINE + block + _BLANK_LINE
    return (
        zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WINDOW_BITS)
        if compressed
        else record
    )


def skip_record(stream: BinaryIO, compressed: bool) -> int:
    """Return the expected offset of the record that follows the one at the current stream position."""
    if compressed:
        for _ in _inflate(stream):
            pass
        return stream.tell()
    length = int(_read_fields(stream)["content-length"])
    return stream.tell() + length + len(_BLANK_LINE)


def read_record(stream: BinaryIO, compressed: bool) -> tuple[Fields, bytes]:
    """Read one record from the stream and return its header fields (keyed by lowercase name) and content block."""
    record = io.BytesIO(b"".join(_inflate(stream))) if compressed else stream
    fields = _read_fields(record)
    block = b"".join(_read_at_most(record, int(fields["content-length"])))
    if record.read(len(_BLANK_LINE)) != _BLANK_LINE or (compressed and record.read(1)):
        raise CorruptRecordError("the record does not end where its length says")
    return fields, block


def extract_payload(fields: Fields, block: bytes) -> bytes:
    """Return the content block with any HTTP header stripped."""
    return (
        block.partition(_BLANK_LINE)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )


def _read_fields(stream: BinaryIO) -> Fields:
    if stream.read(len(_VERSIONS[0])) not in _VERSIONS:
        raise CorruptRecordError("no record begins here")
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if match := _FIELD.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            raise CorruptRecordError("the header has a line that is no field")
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise CorruptRecordError("the header states no length")
    return fields


def _read_at_most(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Read up to ``length`` bytes in chunks, so that a corrupt length cannot trigger an oversized allocation."""
    while length and (chunk := stream.read(min(length, 1 << 24))):
        length -= len(chunk)
        yield chunk


def _inflate(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in chunks, leaving the stream positioned immediately after it."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW_BITS)
    while not decompressor.eof:
        if not (chunk := stream.read(_GZIP_READ_BYTES)):
            raise CorruptRecordError("the file ends inside a gzip member")
        try:
            yield decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError(str(error)) from error
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
