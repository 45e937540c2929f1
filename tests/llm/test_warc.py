"""Tests for WARC archives and derived records. All responses and corruption are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from html.parser import HTMLParser

import pytest
from pyspark.sql.functions import lit

from tests.compare import run_sql
from tests.llm.samples import get_executed_plan, random_text
from textgate.llm.warc.archives import read_warc, write_warc
from textgate.llm.warc.derivatives import derive_records
from textgate.llm.warc.records import HEADERS_TYPE
from textgate.llm.warc.responses import INLINE_TAGS, open_response, parse_html
from textgate.sources.tables import create_literal_table

HTML_PAGE = """<html><title>Caf&eacute; menu</title><style>p {}</style><script>x = "</p>"</script>
<!-- <p>hidden --><h1>Open   <b>now</b>!</h1><p title="a > b">1 < 2 &amp;&#x33;<br>
<a class=x href='/a?b=1&amp;c=2'>more</a> é""".encode()
EXPECTED_TEXT = "Open now!\n1 < 2 &3\nmore é"
LONG_BODY = random_text(1, 20_000).encode() + b" "
GZIPPED_BODY = gzip.compress(LONG_BODY)
PLAIN_TEXT_HEADER = "Content-Type: text/plain"
GZIP = "Content-Encoding: gzip"
CHUNKED = "Transfer-Encoding: chunked"


def sha1_digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_http_response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def record(record_number, block, kind="response", **digests):
    headers = [
        ("WARC-Type", kind),
        ("warc-record-id", f"<urn:test:{record_number}>"),
        ("WARC-Date", "2026-01-02T03:04:05Z"),
        ("WARC-Target-URI", f"https://example.org/{record_number}"),
    ]
    return (
        headers + [(f"WARC-{name}-Digest", value) for name, value in digests.items()],
        block,
    )


def make_records_df(spark, records):
    return create_literal_table(spark, records, f"headers {HEADERS_TYPE}, block binary")


def serialize_warc_record(headers, block):
    lines = [
        f"{name}: {value}" for name, value in [*headers, ("Content-Length", len(block))]
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_response_produces_linked_metadata_and_conversion_records(spark):
    block = make_http_response(
        HTML_PAGE,
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b,",
        " folded",
    )
    source = record(1, block, Block=sha1_digest(block), Payload=sha1_digest(HTML_PAGE))
    derived_df = derive_records(
        make_records_df(spark, [source]).withColumn("date", lit("clash"))
    )
    assert "Exchange" not in get_executed_plan(derived_df)
    metadata, conversion = derived_df.collect()

    for row, content_type in (
        (metadata, "application/json"),
        (conversion, "text/plain; charset=utf-8"),
    ):
        link_header = (
            {"WARC-Concurrent-To": conversion.record_id} if row is metadata else {}
        )
        assert dict(row.headers) == link_header | {
            "WARC-Type": row.record_type,
            "WARC-Record-ID": row.record_id,
            "WARC-Date": "2026-01-02T03:04:05Z",
            "WARC-Target-URI": "https://example.org/1",
            "WARC-Refers-To": "<urn:test:1>",
            "WARC-Block-Digest": sha1_digest(row.block),
            "Source-Block-Digest": sha1_digest(block),
            "Source-Payload-Digest": sha1_digest(HTML_PAGE),
            "Content-Type": content_type,
            "Content-Length": str(len(row.block)),
        }
    assert (
        len({uuid.UUID(row.record_id.strip("<>")) for row in (metadata, conversion)})
        == 2
    )
    assert conversion.block.decode() == EXPECTED_TEXT
    envelope = json.loads(metadata.block)
    assert [tuple(field.values()) for field in envelope["warc"]["headers"]] == source[0]
    header_values = [field["value"] for field in envelope["http"]["headers"]]
    assert header_values == ["text/html", "a", "b, folded"]
    assert (
        envelope["warc"]["block_digest_valid"]
        and envelope["http"]["payload_digest_valid"]
    )
    assert envelope["html"] == {"title": "Café menu", "links": ["/a?b=1&c=2"]}


def test_derive_records_handles_edge_cases(spark):
    long_page = make_http_response(b"<p>word " * 300_000)
    records = [
        (None, None),
        record(1, b"GET / HTTP/1.1\r\n\r\n", kind="request"),
        record(2, None),
        record(
            3,
            make_http_response(b"\x89PNG", "Content-Type: image/png"),
            Block=sha1_digest(b"other"),
        ),
        ([("WARC-Type", "response"), (None, None), None], make_http_response(b"")),
        *[record(4, long_page)] * 2,
    ]
    rows = derive_records(make_records_df(spark, records)).collect()
    envelopes = [json.loads(row.block) for row in rows if row.record_type == "metadata"]
    assert [envelope.get("problem") for envelope in envelopes] == [
        "not HTTP",
        "not text",
        *[None] * 3,
    ]
    assert envelopes[1]["warc"]["block_digest_valid"] is False
    word_counts = [
        (row.refers_to, len(row.block.split()))
        for row in rows
        if row[0] == "conversion"
    ]
    assert word_counts == [(None, 0), *[("<urn:test:4>", 300_000)] * 2]
    assert rows[-4:-2] == rows[-2:]
    assert not derive_records(make_records_df(spark, [])).collect()


@pytest.mark.parametrize(
    ("body", "headers"),
    [
        (gzip.compress(HTML_PAGE), ["Content-Encoding: gzip"]),
        (zlib.compress(HTML_PAGE)[2:-4], ["Content-Encoding: deflate"]),
        (
            b"9;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n"
            % (HTML_PAGE[:9], len(HTML_PAGE) - 9, HTML_PAGE[9:]),
            ["Transfer-Encoding: Chunked"],
        ),
        (
            HTML_PAGE,
            [
                "Transfer-Encoding: chunked",
                "Content-Type: text/html; charset=unheard-of",
            ],
        ),
        (
            HTML_PAGE.decode().encode("latin-1"),
            ["Content-Type: text/html; charset=ISO-8859-1"],
        ),
        (b'<meta charset="cp1252">' + HTML_PAGE.decode().encode("cp1252"), []),
        (HTML_PAGE.decode().encode("utf-16"), []),
        (EXPECTED_TEXT.encode(), ["Content-Type: text/plain"]),
    ],
    ids=[
        "gzip",
        "deflate",
        "chunked",
        "mislabelled",
        "latin",
        "meta",
        "utf-16",
        "plain",
    ],
)
def test_decodes_http_encodings_and_charsets(body, headers):
    assert (
        open_response(make_http_response(body, *headers), None, None)["text"]
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    ("body", "header", "expected"),
    [
        (GZIPPED_BODY * 3, GZIP, LONG_BODY * 3),
        (GZIPPED_BODY + b"\0\0\r\n", GZIP, LONG_BODY),
        (
            gzip.compress(zlib.compress(LONG_BODY)),
            "Content-Encoding: deflate, gzip",
            LONG_BODY,
        ),
        (b"3\r\none\r\n0\r\nExpires: never\r\n\r\n", CHUNKED, b"one"),
        (b"", GZIP, b""),
    ],
    ids=["members", "padding", "two layers", "trailer", "no body"],
)
def test_valid_body_is_fully_decoded(body, header, expected):
    response = open_response(
        make_http_response(body, PLAIN_TEXT_HEADER, header), None, None
    )
    assert (response["problem"], response["text"].encode()) == (None, expected)


@pytest.mark.parametrize(
    ("body", "header", "problem", "kept"),
    [
        (
            GZIPPED_BODY[: len(GZIPPED_BODY) // 2],
            GZIP,
            "cut off",
            LONG_BODY[: len(LONG_BODY) // 3],
        ),
        (GZIPPED_BODY + b"junk", GZIP, "damaged content encoding", LONG_BODY),
        (
            LONG_BODY[:99],
            f"Content-Length: {len(LONG_BODY)}",
            "cut off",
            LONG_BODY[:99],
        ),
        (b"3\r\none\r\n9\r\n two", CHUNKED, "cut off", b"one two"),
        (b"3\r\none\r\nzz\r\ntwo", CHUNKED, "broken chunks", b"one\r\nzz\r\ntwo"),
        (b"0\nis no last chunk", CHUNKED, "broken chunks", b"0\nis no last chunk"),
    ],
    ids=["half a member", "junk", "short", "half a chunk", "bad size", "false end"],
)
def test_corrupt_body_returns_partial_text_and_reports_problem(
    body, header, problem, kept
):
    response = open_response(
        make_http_response(body, PLAIN_TEXT_HEADER, header), None, None
    )
    assert response["problem"] == problem and response["text"].encode().startswith(kept)


def test_body_size_is_unlimited_by_default():
    gzip_member = gzip.compress(b"a" * (1 << 20))
    assert (
        len(
            open_response(
                make_http_response(gzip_member * 260, PLAIN_TEXT_HEADER, GZIP),
                None,
                None,
            )["text"]
        )
        == 260 << 20
    )


def test_partial_conversions_set_warc_truncated_header(spark):
    headers, block = record(3, make_http_response(b"the start", PLAIN_TEXT_HEADER))
    records = [
        record(
            0,
            make_http_response(
                gzip.compress(LONG_BODY[:5000]), PLAIN_TEXT_HEADER, GZIP
            ),
        ),
        record(1, make_http_response(GZIPPED_BODY, PLAIN_TEXT_HEADER, GZIP)),
        record(2, make_http_response(GZIPPED_BODY[:500], PLAIN_TEXT_HEADER, GZIP)),
        ([*headers, ("WARC-Truncated", "time")], block),
    ]
    rows = derive_records(
        make_records_df(spark, records), max_body_bytes=5000
    ).collect()
    problems = [json.loads(row.block).get("problem") for row in rows[::2]]
    assert problems == [None, "over the size limit", "cut off", None]
    truncation_reasons = [dict(row.headers).get("WARC-Truncated") for row in rows[1::2]]
    assert truncation_reasons == [None, "length", "unspecified", "time"]
    assert rows[1].block == rows[3].block == LONG_BODY[:5000]


class VisibleTextParser(HTMLParser):
    """Extract the visible text of a page using the standard library's HTML parser."""

    def __init__(self, page):
        super().__init__()
        self.blocks, self.hidden = [""], False
        self.feed(page)
        self.close()
        self.text = "\n".join(
            " ".join(block.split()) for block in self.blocks if block.split()
        )

    def handle_starttag(self, tag, attributes):
        if tag in ("script", "style", "template", "title"):
            self.hidden = attributes is not None
        elif tag not in INLINE_TAGS:
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.handle_starttag(tag, None)

    def handle_data(self, content):
        self.blocks[-1] += "" if self.hidden else content


def test_conversions_from_gzipped_archives_match_stdlib_parser(
    spark, tiny_data, tmp_path
):
    pages = [
        HTML_PAGE.decode(),
        *run_sql(tiny_data, "SELECT html FROM pages")["html"].to_pylist(),
    ]
    records = [
        record(i, make_http_response(gzip.compress(page.encode()), GZIP))
        for i, page in enumerate(pages)
    ]
    write_warc(make_records_df(spark, records), str(tmp_path / "crawl"), compress=True)
    rows = derive_records(read_warc(spark, str(tmp_path / "crawl"))).collect()
    actual = {
        row.refers_to: row.block.decode() for row in rows if row[0] == "conversion"
    }
    assert actual == {
        f"<urn:test:{i}>": VisibleTextParser(page).text for i, page in enumerate(pages)
    }


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", '<a b="', "<!", "<a b='c' = "]
)
def test_unclosed_markup_parses_in_linear_time(opening):
    assert parse_html("kept" + opening * 100_000)["text"] == "kept"


@pytest.mark.parametrize("compress", [False, True])
def test_written_archives_follow_warc_format_and_round_trip(spark, tmp_path, compress):
    blocks = [b"", bytes(range(256)), b"\r\n\r\nWARC/1.1\r\n", bytes(1 << 24)]
    records = [record(i, block) for i, block in enumerate(blocks)]
    write_warc(
        make_records_df(spark, records).coalesce(1), str(tmp_path / "out"), compress
    )
    (archive_path,) = (tmp_path / "out").glob("*.warc.gz" if compress else "*.warc")
    content = archive_path.read_bytes()
    if compress:
        assert zlib.decompressobj(31).decompress(content) == serialize_warc_record(
            *records[0]
        )
        content = gzip.decompress(content)
    assert content == b"".join(
        serialize_warc_record(*warc_record) for warc_record in records
    )
    rows = read_warc(spark, str(tmp_path / "out")).collect()
    assert [(row.headers[:-1], row.block) for row in rows] == records
    assert all(content.startswith(b"WARC/1.1\r\nWARC-Type", row.offset) for row in rows)


def test_write_prevents_header_injection(spark, tmp_path):
    malicious_headers = [
        ("Note", "a\r\nWARC-Type: response"),
        ("Content-Length", "99"),
        ("Empty", None),
    ]
    write_warc(
        make_records_df(spark, [(malicious_headers, None)]), str(tmp_path / "out")
    )
    (row,) = read_warc(spark, str(tmp_path / "out")).collect()
    assert row.headers == [("Note", "a  WARC-Type: response"), ("Content-Length", "0")]


def test_read_reports_corrupt_records_and_continues(spark, tmp_path):
    valid_record = serialize_warc_record(*record(1, b"content"))
    invalid_length_record = valid_record.replace(
        b"Content-Length: 7", b"Content-Length: x"
    )
    (tmp_path / "a.warc").write_bytes(
        b"junk\nmore\n"
        + valid_record
        + invalid_length_record
        + valid_record
        + valid_record[:-8]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:40]
    )
    rows = read_warc(spark, str(tmp_path)).orderBy("file", "offset").collect()
    assert [row.error or row.block for row in rows] == [
        "not the start of a record",
        b"content",
        "no valid Content-Length",
        b"content",
        "cut off",
        b"content",
        "broken gzip stream",
    ]


@pytest.mark.parametrize("compress", [False, True])
def test_large_partition_is_split_into_multiple_valid_archives(
    spark, tmp_path, compress
):
    records = [record(i, make_http_response(b"page %d" % i)) for i in range(25)]
    write_warc(
        make_records_df(spark, records).coalesce(1), str(tmp_path / "out"), compress, 10
    )
    records_df = read_warc(spark, str(tmp_path / "out"))
    assert sorted(
        count for _, count in records_df.groupBy("file").count().collect()
    ) == [5, 10, 10]
    assert sorted(row.block for row in records_df.collect()) == sorted(
        block for _, block in records
    )
