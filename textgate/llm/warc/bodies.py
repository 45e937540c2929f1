"""Decode HTTP transfer and content encodings, recovering as much of the body as possible.

Each step returns the decoded bytes and an error, which is None only if no data was lost.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping

CUT_OFF = "cut off"
BROKEN_CHUNKS = "broken chunks"
DAMAGED = "damaged content encoding"
UNREADABLE = "unreadable content encoding"
SIZE_LIMIT_ERROR = "over the size limit"

CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})[ \t]*(?:;[^\n]*)?\r?\n")
TRAILERS = re.compile(rb"(?:[\w-]++:[^\n]*+\n)*+\s*+")
GZIP_MAGIC = b"\x1f\x8b"
DEFLATE_ENCODINGS = ("gzip", "x-gzip", "deflate")
# Decompress in chunks of this size so that output before a corrupt chunk is preserved.
INFLATE_CHUNK_BYTES = 1024


def decode_transfer_encoding(
    raw_body: bytes, headers: Mapping[str, str]
) -> tuple[bytes, str | None]:
    """Extract the payload from a raw response body. `headers` must be lowercased."""
    if "chunked" in headers.get("transfer-encoding", ""):
        return _decode_chunked(raw_body)
    length_match = re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
    return raw_body, (
        CUT_OFF if length_match and len(raw_body) < int(length_match[0]) else None
    )


def _decode_chunked(raw_body: bytes) -> tuple[bytes, str | None]:
    """Decode a chunked body, passing through any bytes after a framing error.

    An unchunked body is returned as is, since some crawlers dechunk it but keep the header.
    """
    if not CHUNK_SIZE.match(raw_body):
        return raw_body, None
    chunks, position = [], 0
    while (size_match := CHUNK_SIZE.match(raw_body, position)) and (
        size := int(size_match[1], 16)
    ):
        position = size_match.end() + size
        chunks.append(raw_body[size_match.end() : position])
    if size_match and TRAILERS.fullmatch(raw_body, size_match.end()):
        return b"".join(chunks), None
    remainder = raw_body[position:]
    return b"".join([*chunks, remainder]), (
        BROKEN_CHUNKS if remainder.strip() else CUT_OFF
    )


def decode_content_encoding(
    payload: bytes, encodings: str, max_bytes: int | None
) -> tuple[bytes | None, str | None]:
    """Decode the listed content encodings, up to `max_bytes`. The body is None if unreadable."""
    body, error = payload, None
    for encoding in reversed(re.findall(r"[^\s,]+", encodings)):
        if encoding in DEFLATE_ENCODINGS and body:
            body, inflate_error = _inflate(body, max_bytes)
            error = error or inflate_error
        elif encoding != "identity" and body:
            return None, UNREADABLE
    if error == DAMAGED and not body:
        return None, UNREADABLE
    if max_bytes is not None and len(body) > max_bytes:
        return body[:max_bytes], SIZE_LIMIT_ERROR
    return body, error


def _inflate(compressed: bytes, max_bytes: int | None) -> tuple[bytes, str | None]:
    body = bytearray()
    try:
        for chunk in _iter_inflated_chunks(compressed):
            body += chunk
            if max_bytes is not None and len(body) > max_bytes:
                return body, SIZE_LIMIT_ERROR
    except EOFError:
        return body, CUT_OFF
    except zlib.error:
        return body, DAMAGED
    return body, None


def _iter_inflated_chunks(compressed: bytes) -> Iterator[bytes]:
    """Decompress every member of a gzip, zlib or raw deflate stream, skipping padding."""
    is_zlib = (
        compressed[0] % 16 == zlib.DEFLATED and int.from_bytes(compressed[:2]) % 31 == 0
    )
    wbits = (
        zlib.MAX_WBITS + 32
        if is_zlib or compressed.startswith(GZIP_MAGIC)
        else -zlib.MAX_WBITS
    )
    decompressor = zlib.decompressobj(wbits)
    for start in range(0, len(compressed), INFLATE_CHUNK_BYTES):
        pending = compressed[start : start + INFLATE_CHUNK_BYTES]
        while pending := (pending.lstrip(b"\0\r\n") if decompressor.eof else pending):
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(pending)
            pending = decompressor.unused_data
    if not decompressor.eof:
        raise EOFError
