"""Data quality checks that a corpus and its files must pass before training."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    count_distinct,
    count_if,
    lit,
    md5,
    size,
    struct,
    substring,
    to_json,
)

from textgate.corpus import COMPLAINTS, CorpusSpec
from textgate.functions.logic import alias_columns
from textgate.functions.text import digest, has_content
from textgate.operators.artifacts import (
    DATA_PREFIX,
    current_pointers,
    is_data_file,
    license_claims,
    verify_checksums,
)
from textgate.sources.tables import create_literal_table

MIN_VALID_ROWS = 2000


class CheckResult(NamedTuple):
    """The observed value and pass/fail result of a data quality check."""

    check_name: str
    observed: int
    passed: bool


def corpus_checks(
    corpus: DataFrame,
    spec: CorpusSpec = COMPLAINTS,
    min_valid_rows: int = MIN_VALID_ROWS,
) -> list[CheckResult]:
    """Check required columns, nulls, labels and row count, and count duplicates, in one scan.

    A missing column fails its own check and is treated as all null in the others. Duplicate checks
    always pass because duplicates are handled before the split.
    """
    missing_cols = {spec.text, spec.label, spec.record_id}.difference(corpus.columns)
    num_missing_required = len({spec.text, spec.label}.intersection(missing_cols))
    text, label = col(spec.text), col(spec.label)
    violation_counts = {
        "null_texts": count_if(text.isNull()),
        "null_labels": count_if(label.isNull()),
        "unknown_labels": count_if(~label.isin(*spec.classes)),
        "absent_classes": sum(
            (count_if(label == name) == 0).cast("int") for name in spec.classes
        ),
    }
    duplicate_counts = {
        "duplicate_ids": count(spec.record_id) - count_distinct(spec.record_id),
        "duplicate_texts": count_if(text.isNotNull()) - count_distinct(digest(text)),
    }
    observed = (
        corpus.withColumns({name: lit(None).cast("string") for name in missing_cols})
        .agg(
            *alias_columns(
                **violation_counts,
                **duplicate_counts,
                valid_rows=count_if(spec.is_valid()),
            )
        )
        .first()
    )
    return [
        CheckResult("missing_columns", num_missing_required, num_missing_required == 0),
        *(
            CheckResult(name, observed[name], observed[name] == 0)
            for name in violation_counts
        ),
        CheckResult(
            "valid_rows", observed.valid_rows, observed.valid_rows >= min_valid_rows
        ),
        *(CheckResult(name, observed[name], True) for name in duplicate_counts),
    ]


def file_checks(files: DataFrame, pointers: DataFrame) -> list[CheckResult]:
    """Count tracked data files that fail checksum verification and those that lack provenance."""
    pointers = pointers.filter(is_data_file())
    checksum_results = verify_checksums(files.filter(is_data_file()), pointers)
    num_unverified = checksum_results.filter(
        ~col("status").isin("ok", "untracked")
    ).count()
    has_license = size(license_claims()) > 0
    has_provenance = has_content("origin") & has_content("data_version") & has_license
    num_undocumented = current_pointers(pointers).filter(~has_provenance).count()
    return [
        CheckResult("unverified_files", num_unverified, num_unverified == 0),
        CheckResult("undocumented_files", num_undocumented, num_undocumented == 0),
    ]


def gate_report(spark: SparkSession, checks: Sequence[CheckResult]) -> DataFrame:
    """Return the check results as a DataFrame, with a final `overall` row counting failures."""
    num_failed = sum(not check.passed for check in checks)
    rows = [*checks, CheckResult("overall", num_failed, num_failed == 0)]
    return create_literal_table(
        spark, rows, "check_name string, observed bigint, passed boolean"
    )


def dataset_fingerprint(corpus: DataFrame, spec: CorpusSpec = COMPLAINTS) -> str:
    """Return an MD5 of the positions, texts and labels, independent of file layout and row order."""
    return hashlib.md5(_content_checksum(corpus, spec)).hexdigest()


def fingerprint_file(corpus: DataFrame, spec: CorpusSpec = COMPLAINTS) -> DataFrame:
    """Return a (`path`, `content`) row that represents the current corpus as a stored data file.

    The corpus itself is too large for one file. The MD5 of `content` is its `dataset_fingerprint`.
    """
    row = (f"{DATA_PREFIX}corpus.fingerprint", _content_checksum(corpus, spec))
    return create_literal_table(
        corpus.sparkSession, [row], "path string, content binary"
    )


def _content_checksum(corpus: DataFrame, spec: CorpusSpec) -> bytes:
    row_hash = md5(to_json(struct(spec.position, spec.text, spec.label)))
    hash_halves = (conv(substring(row_hash, start, 16), 16, 10) for start in (1, 17))
    sums = (F.sum(half.cast("decimal(38, 0)")) for half in hash_halves)
    return corpus.agg(concat_ws(":", count("*"), *sums)).first()[0].encode()
