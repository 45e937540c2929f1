"""Verify stored data and model files against their version-control pointers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    lit,
    lower,
    max_by,
    md5,
    octet_length,
    struct,
    try_element_at,
    when,
)

from textgate.functions.logic import all_of, null_as_false, alias_columns
from textgate.functions.text import has_content

DATA_PREFIX = "data/"
# The licences under which data may be used, from the most to the least permissive.
ACCEPTED_LICENSES = ("CC BY 4.0", "CC BY-SA 4.0")


def is_data_file() -> Column:
    """Return whether `path` refers to a data file rather than a model file."""
    return col("path").startswith(DATA_PREFIX)


def current_pointers(pointers: DataFrame) -> DataFrame:
    """Return the latest version-control pointer for each path."""
    metadata = struct("md5", "size", "origin", "data_version", "licenses")
    latest = max_by(metadata, struct("recorded_at", "pointer_id"))
    return (
        pointers.groupBy("path").agg(latest.alias("latest")).select("path", "latest.*")
    )


def file_checksums(files: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return `path`, `size`, `md5` and `extra_cols`, dropping the content to avoid shuffling it."""
    size = octet_length("content").cast("long")
    return files.select(
        "path", *alias_columns(size=size, md5=md5("content")), *extra_cols
    )


def verify_checksums(files: DataFrame, pointers: DataFrame) -> DataFrame:
    """Compare each file with its current pointer. `status` is `ok` or the first failed check."""
    return compare_checksums(file_checksums(files), pointers)


def compare_checksums(checksums: DataFrame, pointers: DataFrame) -> DataFrame:
    """Compare `file_checksums` output with the current pointers, preserving extra columns."""
    expected = current_pointers(pointers).select(
        "path",
        *alias_columns(
            expected_size=col("size"), expected_md5=lower("md5"), tracked=lit(True)
        ),
    )
    status = (
        when(col("md5").isNull(), "missing")
        .when(col("tracked").isNull(), "untracked")
        .when(
            col("expected_md5").isNull() | col("expected_size").isNull(), "unrecorded"
        )
        .when(col("size") != col("expected_size"), "size_mismatch")
        .when(col("md5") != col("expected_md5"), "md5_mismatch")
        .otherwise("ok")
    )
    joined = checksums.join(expected, "path", "full")
    return joined.withColumn("status", status).drop("tracked")


def mark_verified(checksums: DataFrame, pointers: DataFrame) -> DataFrame:
    """Add `verified`: whether `path` and `md5` match any current or historical pointer."""
    recorded = pointers.select(
        "path", *alias_columns(md5=lower("md5"), verified=lit(True))
    ).distinct()
    joined = checksums.join(recorded, ["path", "md5"], "left")
    return joined.withColumn("verified", null_as_false("verified"))


def license_claims() -> Column:
    """Return the distinct non-blank entries of a pointer's `licenses`; never null."""
    return array_distinct(F.filter(coalesce("licenses", array()), has_content))


def check_provenance(pointers: DataFrame) -> DataFrame:
    """Check that each data file has a recorded origin, version, checksum and accepted licence.

    If catalogues declare different licences, the strictest applies. `license` is null if any
    declared licence is not in `ACCEPTED_LICENSES`.
    """
    declared = license_claims()
    accepted = lit(list(ACCEPTED_LICENSES))
    strictest = try_element_at(array_intersect(accepted, declared), lit(-1))
    effective_license = when(F.size(array_except(declared, accepted)) == 0, strictest)
    metadata_checks = {
        "has_origin": has_content("origin"),
        "has_version": has_content("data_version"),
        "has_checksum": has_content("md5"),
    }
    return current_pointers(pointers.filter(is_data_file())).select(
        "path",
        *alias_columns(
            **metadata_checks,
            license=effective_license,
            license_conflict=F.size(declared) > 1,
        ),
        all_of([*metadata_checks.values(), effective_license.isNotNull()]).alias(
            "passed"
        ),
    )
