"""Validate delivered files and their records before ingestion into the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, when, xxhash64

from textgate.corpus import COMPLAINTS, CorpusSpec
from textgate.functions.logic import alias_columns
from textgate.functions.text import digest
from textgate.operators.artifacts import (
    check_provenance,
    compare_checksums,
    file_checksums,
    is_data_file,
)
from textgate.operators.joins import join_groups
from textgate.sources.deliveries import CSV, JSONL, has_csv_columns
from textgate.sources.scratch import materialize

MALFORMED = "malformed"
INVALID = "invalid"
KNOWN = "known"
COPY = "copy"
ADDED = "added"
RECORD_KEY = ("path", "record_no")


def validate_files(
    files: DataFrame, pointers: DataFrame, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Validate each data file against its current pointer without shuffling file contents.

    Returns:
        path, md5, license and the rejection `reason` (null for valid files). The reason is the
        first failure from `verify_checksums`, otherwise no_origin, no_version, no_license,
        unknown_format or missing_columns.
    """
    is_csv, is_jsonl = (col("path").endswith(suffix) for suffix in (CSV, JSONL))
    is_complete = (~is_csv | has_csv_columns(spec.text, spec.label)).alias(
        "is_complete"
    )
    checksums = file_checksums(files.filter(is_data_file()), is_complete)
    checksum_results = compare_checksums(checksums, pointers.filter(is_data_file()))
    reason = (
        when(col("status") != "ok", col("status"))
        .when(~col("has_origin"), "no_origin")
        .when(~col("has_version"), "no_version")
        .when(col("license").isNull(), "no_license")
        .when(~is_csv & ~is_jsonl, "unknown_format")
        .when(~col("is_complete"), "missing_columns")
    )
    with_provenance = checksum_results.join(check_provenance(pointers), "path", "left")
    return with_provenance.select("path", "md5", "license", reason.alias("reason"))


def validate_records(
    records: DataFrame, corpus: DataFrame, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Assign an ingestion status to each record from `parse_numbered_records`.

    The first matching status applies: `malformed`, `invalid`, `known` (exact text match with a
    valid corpus row), `copy` (exact text match with an earlier valid record), otherwise `added`.
    Duplicate ids and conflicting labels do not affect the status. Texts are shuffled only as
    hashes, and skewed join keys are salted.

    Returns:
        path, record_no, the id, the label, text_hash (SHA-256) and status.
    """
    dedup_key = when(spec.is_valid(), digest(spec.text)).alias("key")
    text_hash = sha2(spec.text, 256).alias("text_hash")
    keyed = records.select(
        *RECORD_KEY, spec.record_id, spec.label, text_hash, "malformed", dedup_key
    )
    existing_keys = (
        corpus.select(dedup_key, lit(True).alias("is_known")).dropna().distinct()
    )
    text_stats = (
        keyed.dropna(subset="key")
        .groupBy("key")
        .agg(*alias_columns(first=F.min(struct(*RECORD_KEY)), holders=count("*")))
        .join(existing_keys, "key", "left")
    )
    status = (
        when(col("malformed"), MALFORMED)
        .when(col("key").isNull(), INVALID)
        .when(col("is_known"), KNOWN)
        .when(struct(*RECORD_KEY) != col("first"), COPY)
        .otherwise(ADDED)
    )
    salted = keyed.withColumn("salt", xxhash64(*RECORD_KEY))
    joined = join_groups(
        salted, materialize(text_stats, "texts"), "key", size="holders", salt="salt"
    )
    return joined.select(
        *keyed.drop("malformed", "key").columns, status.alias("status")
    )
