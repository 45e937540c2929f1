"""Column expressions for the headers, digests and identifiers of WARC records."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_uppercase, digits
from uuid import NAMESPACE_URL

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    conv,
    get,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha1,
    struct,
    substring,
    translate,
)

HEADERS_TYPE = "array<struct<name: string, value: string>>"
# Base32 alphabets used by Spark's `conv` and RFC 4648, respectively.
CONV_DIGITS = digits + ascii_uppercase[:22]
BASE32_DIGITS = ascii_uppercase + "234567"


def get_header(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching `name` (case-insensitive), or null."""
    matches = F.filter(headers, lambda field: lower(field["name"]) == name.lower())
    return get(matches, 0)["value"]


def build_headers(values: Mapping[str, Column | str]) -> Column:
    """Build a header array from columns and literals, omitting null values."""
    fields = (
        struct(lit(name).alias("name"), lit(value).cast("string").alias("value"))
        for name, value in values.items()
    )
    return F.filter(array(*fields), lambda field: field["value"].isNotNull())


def sha1_digest(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 to WARC digest format: `sha1:` followed by 32 Base32 characters."""
    chunks = (conv(substring(sha1_hex, 1 + 10 * i, 10), 16, 32) for i in range(4))
    converted = concat(*(lpad(chunk, 8, "0") for chunk in chunks))
    return concat(lit("sha1:"), translate(converted, CONV_DIGITS, BASE32_DIGITS))


def record_id(name: Column) -> Column:
    """Generate a deterministic, name-based record ID that is stable across task retries."""
    sha1_hex = sha1(concat(lit(NAMESPACE_URL.bytes), name.cast("binary")))
    return regexp_replace(
        sha1_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
