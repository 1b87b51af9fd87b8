"""Serialize and parse WARC 1.1 records and the HTTP messages they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_LENGTH = re.compile(r"[0-9]{1,18}")
_MAX_VERSION_LINE_BYTES = 64
_READ_CHUNK_BYTES = 1 << 24


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP message cannot be parsed."""


# Errors raised when reading a corrupt file. Storage failures are excluded so that they are retried.
CORRUPTION_ERRORS = (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error)


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of the content in uppercase base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    fields = fields | {"Content-Length": len(block)}
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header_lines}\r\n".encode(), block, b"\r\n\r\n"])


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline(_MAX_VERSION_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecordError("no record where one should begin")
        fields = _read_fields(stream)
        if not _LENGTH.fullmatch(fields.get("content-length", "")):
            raise MalformedRecordError("record without a length")
        yield fields, _read_block(stream, int(fields["content-length"]))


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def http_payload(message: bytes) -> bytes:
    """Return the HTTP body with any chunked framing removed. Content encodings are not decoded."""
    stream = io.BytesIO(message)
    stream.readline()
    transfer_encoding = _read_fields(stream).get("transfer-encoding", "")
    if transfer_encoding.rpartition(",")[2].strip().lower() != "chunked":
        return stream.read()
    chunks, offset = [], stream.tell()
    while header := _CHUNK_SIZE.match(message, offset):
        chunk_end = min(header.end() + int(header[1], 16), len(message) + 1)
        if chunk_end == header.end():
            return b"".join(chunks)
        if not (line_end := _LINE_END.match(message, chunk_end)):
            break
        chunks.append(message[header.end() : chunk_end])
        offset = line_end.end()
    raise MalformedRecordError("broken chunked framing")


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
            raise MalformedRecordError("record cut short")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] = " ".join([fields[name], line.strip(" \t")]).strip(" ")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields
