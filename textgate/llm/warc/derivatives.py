"""Derive linked metadata and plain-text conversion records from archived responses."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    lower,
    octet_length,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from textgate.errors import require_columns
from textgate.llm.warc.bodies import SIZE_LIMIT_ERROR
from textgate.llm.warc.records import (
    HEADERS_TYPE,
    get_header,
    build_headers,
    record_id,
    sha1_digest,
)
from textgate.llm.warc.responses import open_response

PARSED_RESPONSE_SCHEMA = f"""
    status int, http_headers {HEADERS_TYPE}, payload_length long, payload_sha1 string,
    block_digest_valid boolean, payload_digest_valid boolean,
    title string, links array<string>, text string, problem string"""
# Response headers propagated to derived records, keyed by column name.
SOURCE_HEADERS = {
    "refers_to": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "block_digest": "WARC-Block-Digest",
    "payload_digest": "WARC-Payload-Digest",
    "truncated": "WARC-Truncated",
}
CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
RESPONSE_BATCH_SIZE = 256


def derive_records(
    records_df: DataFrame, max_body_bytes: int | None = None
) -> DataFrame:
    """Derive a metadata record per response, plus a conversion record for HTML or plain text.

    Both reference the response in `WARC-Refers-To`, copy its target URI, date and digests, and have
    their own block digest. The metadata record references the conversion in `WARC-Concurrent-To`.
    Its JSON block contains all source WARC and HTTP headers in order, the digest validation
    results, and the page's title and links. Record IDs are derived from the source, so the output
    is deterministic. No shuffle is required.

    Bodies are converted in full, regardless of size. For a truncated or corrupt body, the readable
    part is converted, the conversion sets `WARC-Truncated`, and the metadata reports the `problem`.
    A null, empty or unreadable response produces only a metadata record, with `problem` set.
    Headers missing from the source are omitted. Duplicate responses produce duplicate records,
    including IDs. Non-response records and other columns are dropped.

    Args:
        records_df: Records with `headers` and `block` columns, as returned by `read_warc`.
        max_body_bytes: Decompressed size limit to guard against compression bombs, disabled by
            default. Larger bodies are truncated, with `length` as the conversion's stated reason.

    Returns:
        `record_type`, `record_id`, `refers_to`, `target_uri`, `headers` and `block`.
    """
    require_columns(records_df, "headers", "block")
    responses_df = records_df.where(
        lower(get_header("headers", "WARC-Type")) == "response"
    ).select(
        "headers",
        coalesce("block", lit(b"")).alias("block"),
        *(
            get_header("headers", name).alias(column)
            for column, name in SOURCE_HEADERS.items()
        ),
    )
    parsed_df = responses_df.withColumns(
        {"opened": _parse_responses(max_body_bytes), "sha1": sha1("block")}
    )
    source_key = concat_ws(" ", "refers_to", "target_uri", "date", "sha1")
    blocks_df = parsed_df.withColumns(
        {"metadata": _build_metadata_json(), "conversion": col("opened.text")}
        | {
            f"{record_type}_id": record_id(concat(lit(record_type), source_key))
            for record_type in CONTENT_TYPES
        }
    ).withColumns(
        {f"{record_type}_sha1": sha1(record_type) for record_type in CONTENT_TYPES}
    )
    has_conversion = col("conversion").isNotNull()
    parse_error = col("opened.problem")
    truncation_reason = coalesce(
        when(parse_error == SIZE_LIMIT_ERROR, "length"),
        "truncated",
        when(parse_error.isNotNull(), "unspecified"),
    )
    metadata = _build_derived_record(
        "metadata", {"WARC-Concurrent-To": when(has_conversion, col("conversion_id"))}
    )
    conversion = _build_derived_record(
        "conversion", {"WARC-Truncated": truncation_reason}
    )
    derived_df = blocks_df.select(inline(array(metadata, conversion)))
    return derived_df.where(col("block").isNotNull())


def _parse_responses(max_body_bytes: int | None) -> Column:
    arrow_type = to_arrow_type(StructType.fromDDL(PARSED_RESPONSE_SCHEMA))
    parse_response = partial(open_response, max_body_bytes=max_body_bytes)

    @arrow_udf(PARSED_RESPONSE_SCHEMA)
    def parse_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            for offset in range(0, len(batch[0]), RESPONSE_BATCH_SIZE):
                values = (
                    column[offset : offset + RESPONSE_BATCH_SIZE].to_pylist()
                    for column in batch
                )
                yield pa.array(list(map(parse_response, *values)), arrow_type)

    return parse_batches.asNondeterministic()("block", "block_digest", "payload_digest")


def _build_metadata_json() -> Column:
    def build_struct(**fields: Column | str) -> Column:
        columns = (
            col(field) if isinstance(field, str) else field for field in fields.values()
        )
        return struct(*(column.alias(name) for name, column in zip(fields, columns)))

    warc = build_struct(
        headers="headers",
        block_length=octet_length("block"),
        block_digest=sha1_digest(col("sha1")),
        block_digest_valid="opened.block_digest_valid",
    )
    http = build_struct(
        status="opened.status",
        headers="opened.http_headers",
        payload_length="opened.payload_length",
        payload_digest=sha1_digest(col("opened.payload_sha1")),
        payload_digest_valid="opened.payload_digest_valid",
    )
    page = build_struct(title="opened.title", links="opened.links")
    return to_json(
        build_struct(warc=warc, http=http, html=page, problem="opened.problem")
    )


def _build_derived_record(record_type: str, extra_headers: dict[str, Column]) -> Column:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": col(f"{record_type}_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        **extra_headers,
        "WARC-Block-Digest": sha1_digest(col(f"{record_type}_sha1")),
        "Source-Block-Digest": col("block_digest"),
        "Source-Payload-Digest": col("payload_digest"),
        "Content-Type": CONTENT_TYPES[record_type],
        "Content-Length": octet_length(record_type),
    }
    return struct(
        lit(record_type).alias("record_type"),
        col(f"{record_type}_id").alias("record_id"),
        "refers_to",
        "target_uri",
        build_headers(headers).alias("headers"),
        col(record_type).cast("binary").alias("block"),
    )
