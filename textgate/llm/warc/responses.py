"""Parse an archived HTTP response: read its headers, validate its digests and extract its text."""

from __future__ import annotations

import base64
import codecs
import hashlib
import html
import re
from contextlib import suppress

from textgate.llm.warc.bodies import decode_transfer_encoding, decode_content_encoding

HTML_TYPES = ("text/html", "application/xhtml+xml")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
# Inline elements. All other tags start a new line in the extracted text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Each alternative can also terminate at end of input, so unclosed markup matches in linear time.
MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|template|title)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*>|\Z)
      | /?([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
LINK = re.compile(
    r"""\s(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE
)
ENTITY = re.compile(r"&#?\w{1,32};?")
CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
HEAD_END = re.compile(rb"\n\r?\n|\Z")


def parse_fields(header_bytes: bytes) -> list[tuple[str, str]]:
    """Parse WARC or HTTP headers into (name, value) pairs, unfolding continuation lines."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header_bytes.decode(errors="replace"))
    split_lines = (line.partition(":") for line in unfolded.split("\n"))
    return [
        (name.strip(), value.strip()) for name, colon, value in split_lines if colon
    ]


def open_response(
    block: bytes,
    block_digest: str | None,
    payload_digest: str | None,
    max_body_bytes: int | None = None,
) -> dict:
    """Parse a response record and validate its declared digests.

    `text` is set only for HTML and plain text. `problem` explains why the text is missing or may
    be incomplete.
    """
    parsed = {"block_digest_valid": _matches_digest(block_digest, block)}
    status_match = STATUS_LINE.match(block)
    if not status_match:
        return parsed | {"problem": "not HTTP"}
    header_end = HEAD_END.search(block).end()
    headers = parse_fields(block[:header_end].partition(b"\n")[2])
    header_map = {name.lower(): value.lower() for name, value in reversed(headers)}
    raw_payload = block[header_end:]
    payload, transfer_error = decode_transfer_encoding(raw_payload, header_map)
    parsed |= {
        "status": int(status_match[1]),
        "http_headers": headers,
        "payload_length": len(payload),
        "payload_sha1": hashlib.sha1(payload).hexdigest(),
        # Crawlers differ on whether the digest is computed before or after dechunking.
        "payload_digest_valid": _matches_digest(payload_digest, payload, raw_payload),
    }
    content_type = header_map.get("content-type", HTML_TYPES[0])
    if not content_type.startswith((*HTML_TYPES, "text/plain")):
        return parsed | {"problem": "not text"}
    body, content_error = decode_content_encoding(
        payload, header_map.get("content-encoding", ""), max_body_bytes
    )
    parsed["problem"] = content_error or transfer_error
    if body is None:
        return parsed
    page = _decode(body, content_type)
    return parsed | (
        parse_html(page) if content_type.startswith(HTML_TYPES) else {"text": page}
    )


def parse_html(page: str) -> dict:
    """Extract the `title`, unresolved `links` and visible `text` (one line per block element)."""
    parts = MARKUP.split(page)
    title, links, lines = None, [], [[parts[0]]]
    for hidden_tag, content, tag, attributes, tail_text in zip(
        *(parts[i::5] for i in range(1, 6))
    ):
        if tag:
            if tag.lower() not in INLINE_TAGS and lines[-1]:
                lines.append([])
            if attributes and (link_match := LINK.search(attributes)):
                links.append(_unescape(link_match[link_match.lastindex]).strip())
        elif hidden_tag and title is None and hidden_tag.lower() == "title":
            title = _clean_text(content)
        if tail_text:
            lines[-1].append(tail_text)
    text = "\n".join(filter(None, (_clean_text("".join(line)) for line in lines)))
    return {"title": title, "links": links, "text": text}


def _clean_text(text: str) -> str:
    return " ".join(_unescape(text).split())


def _unescape(text: str) -> str:
    return (
        ENTITY.sub(lambda entity: html.unescape(entity[0]), text)
        if "&" in text
        else text
    )


def _matches_digest(declared_digest: str | None, *contents: bytes) -> bool | None:
    """Check whether any content matches a Base32 or hex digest; None if missing or unsupported."""
    algorithm, _, expected = (declared_digest or "").lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return None
    actual_digests = (hashlib.new(algorithm, content).digest() for content in contents)
    return any(
        expected.rstrip("=")
        in (base64.b32encode(digest).decode().lower().rstrip("="), digest.hex())
        for digest in actual_digests
    )


def _decode(body: bytes, content_type: str) -> str:
    """Decode using the BOM, header charset or in-page charset, falling back to UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", errors="replace")
    charset_match = CHARSET.search(content_type.encode()) or CHARSET.search(
        body, 0, 1024
    )
    if (
        charset_match
        and charset_match[1] != b"utf-8"
        and not body.startswith(codecs.BOM_UTF8)
    ):
        with suppress(LookupError, ValueError):
            body = body.decode(charset_match[1].decode(), errors="replace").encode(
                errors="replace"
            )
    return body.removeprefix(codecs.BOM_UTF8).decode(errors="replace")
