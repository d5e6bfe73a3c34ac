"""Serialize and parse WARC records (ISO 28500), uncompressed or as one gzip member per record."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO

_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b\x08", 31
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_END = b"\r\n\r\n"
_HEADER_FIELD = re.compile(rb"([!-9;-~]+):(.*)\r\n", re.DOTALL)

# Every record starts with one of these, but they can also appear inside a payload.
MAGIC_BYTES = (b"WARC/1.", _GZIP_MAGIC)


def format_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record with the given headers and content block."""
    fields = {**headers, "Content-Length": len(block)}
    header_text = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = b"".join(
        [_VERSION_LINES[-1], header_text.encode(), b"\r\n", block, _RECORD_END]
    )
    return zlib.compress(record, wbits=_GZIP_WINDOW) if compress else record


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return None
    headers, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            headers[name] += " " + line.strip().decode(errors="replace")
        elif field := _HEADER_FIELD.fullmatch(line):
            name = field[1].decode().lower()
            headers[name] = field[2].strip().decode(errors="replace")
        else:
            return None
    return (
        headers
        if re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
        else None
    )


def _inflate_member(stream: BinaryIO) -> bytes | None:
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    parts = []
    try:
        while not decompressor.eof and (chunk := stream.read(1 << 13)):
            parts.append(decompressor.decompress(chunk))
            if not parts[0].startswith(_VERSION_LINES):
                return None
    except zlib.error:
        return None
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(parts) if decompressor.eof else None


def read_record(
    stream: BinaryIO, offset: int, size: int, with_block: bool = True
) -> tuple[dict[str, str], bytes, int] | None:
    """Read the record at `offset` in a stream of `size` bytes.

    Returns the headers (with lowercase names), content block and end offset, or None if no
    complete, well-formed record starts there.
    """
    stream.seek(offset)
    is_gzip = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(offset)
    if is_gzip:
        member = _inflate_member(stream) or b""
        record = read_record(io.BytesIO(member), 0, len(member), with_block)
        return (
            (*record[:2], stream.tell())
            if record and record[2] == len(member)
            else None
        )

    headers = _read_headers(stream)
    if headers is None or stream.tell() + int(headers["content-length"]) > size:
        return None
    block_end = stream.tell() + int(headers["content-length"])
    block = stream.read(block_end - stream.tell()) if with_block else b""
    stream.seek(block_end)
    return (headers, block, stream.tell()) if stream.read(4) == _RECORD_END else None
