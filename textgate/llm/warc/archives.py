"""Read and write WARC files on any file system that Spark supports."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textgate.errors import require_columns
from textgate.llm.binary_files import write_binary_files
from textgate.llm.warc.records import HEADERS_TYPE
from textgate.llm.warc.responses import parse_fields

RECORD_SCHEMA = (
    f"file string, offset long, headers {HEADERS_TYPE}, block binary, error string"
)
VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
GZIP_MAGIC = b"\x1f\x8b"
# Target size of a task's output batches. Also caps the size of a line or a single read.
BATCH_BYTES = 4 << 20
RECORD_BYTES = 512
RECORDS_PER_FILE = 5_000


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a file, directory or glob of plain or gzipped WARC archives.

    A task loads each raw file into memory, so files must be under 2 GB, and decompresses it record
    by record. A malformed record produces a row with an `error` and a null block, and parsing
    resumes at the next record. After a corrupt gzip stream, the rest of that file is skipped.

    Returns:
        `file`, the record's `offset` in the decompressed file, `headers`, `block` and `error`.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _records(content.as_buffer()):
                    rows.append({"file": file_path} | record)
                    buffered_bytes += RECORD_BYTES + len(record.get("block", b""))
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(parse_files, RECORD_SCHEMA)


def _records(content: pa.Buffer) -> Iterator[dict]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    offset, is_resyncing = 0, False
    try:
        while line := stream.readline(BATCH_BYTES):
            if VERSION_LINE.fullmatch(line):
                record = _read_record(stream)
                is_resyncing = "error" in record
                yield {"offset": offset} | record
                offset = stream.tell()
                continue
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield {"offset": offset, "error": "not the start of a record"}
            offset += len(line)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"offset": offset, "error": "broken gzip stream"}


def _read_record(stream: BinaryIO) -> dict:
    header_lines = []
    while (line := stream.readline(BATCH_BYTES)).strip(b"\r\n"):
        header_lines.append(line)
    headers = parse_fields(b"".join(header_lines))
    content_length = next(
        (value for name, value in headers if name.lower() == "content-length"), ""
    )
    if not re.fullmatch("[0-9]{1,18}", content_length):
        return {"headers": headers, "error": "no valid Content-Length"}
    chunks, remaining_bytes = [], int(content_length)
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, BATCH_BYTES))):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if remaining_bytes:
        return {"headers": headers, "error": "cut off"}
    return {"headers": headers, "block": b"".join(chunks)}


def write_warc(
    records: DataFrame,
    folder: str,
    compress: bool = True,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write WARC archives to a new directory, by default with one gzip member per record.

    The reader loads whole archives into memory, so each partition rolls over to a new file after
    `records_per_file` records. `Content-Length` is computed from the block. A null block is written
    as empty, and null headers are omitted.
    """
    require_columns(records, "headers", "block")
    serialized = _serialize(col("headers"), coalesce("block", lit(b"")))
    if compress:
        content = arrow_udf(_gzip_members, "binary")(serialized)
        terminator = "\0"
        suffix = ".warc.gz"
    else:
        content = serialized
        terminator = "\r\n\r\n"
        suffix = ".warc"
    write_binary_files(
        records.select(content), folder, suffix, terminator, records_per_file
    )


def _serialize(headers: Column, block: Column) -> Column:
    """Serialize a record without its trailing CRLFs.

    Line breaks in headers are replaced with spaces to prevent header injection.
    """

    def format_header(field: Column) -> Column:
        line = concat(field["name"], lit(": "), field["value"])
        return when(
            lower(field["name"]) != "content-length",
            regexp_replace(line, "[\r\n]", " "),
        )

    length_header = concat(lit("Content-Length: "), octet_length(block).cast("string"))
    header_text = concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        transform(headers, format_header),
        length_header,
        lit("\r\n"),
    )
    return concat(header_text.cast("binary"), block)


def _gzip_members(unended: pa.Array) -> pa.Array:
    """Terminate each record and compress it as a gzip member, omitting the final zero byte.

    The text writer restores that byte as its line separator. It is the most significant byte of
    the uncompressed size; when it is nonzero, an empty member is appended to end on a zero.
    """
    members = (
        gzip.compress(record + b"\r\n\r\n", 6, mtime=0)
        for record in unended.to_pylist()
    )
    empty_member = gzip.compress(b"", mtime=0)
    return pa.array(
        [(member + empty_member * bool(member[-1]))[:-1] for member in members],
        pa.binary(),
    )
