"""Corpus ingestion jobs: profile a CSV file and load checksum-verified deliveries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, when

from textgate.corpus import COMPLAINTS, TRANSLATION_COLUMNS, CorpusSpec
from textgate.functions.logic import alias_columns
from textgate.operators.artifacts import mark_verified
from textgate.operators.profile import describe_columns, working_view
from textgate.session import ensure_parallelism
from textgate.sources.corpus_csv import read_corpus_csv
from textgate.sources.deliveries import (
    CSV,
    JSONL,
    parse_csv_records,
    has_csv_columns,
    parse_jsonl_records,
)
from textgate.sources.reports import ReportStore
from textgate.sources.scratch import materialize, store
from textgate.sources.tables import PUBLISHED_COLUMNS


def load_and_profile(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    spec: CorpusSpec = COMPLAINTS,
    drop_columns: Sequence[str] = TRANSLATION_COLUMNS,
) -> DataFrame:
    """Load the corpus, drop unused columns and profile the remaining ones.

    Writes `working_view` and `profile`, and returns the profile.
    """
    view = working_view(
        read_corpus_csv(spark, csv_path, spec), [spec.position, *drop_columns]
    )
    reports = ReportStore.create(spark, output_dir)
    saved_view = reports.write("working_view", view)
    return reports.write("profile", describe_columns(saved_view, hidden=[spec.text]))


def load_csv_deliveries(
    stored_files: DataFrame,
    pointers: DataFrame,
    output_dir: str,
    spec: CorpusSpec = COMPLAINTS,
    columns: Mapping[str, str] = PUBLISHED_COLUMNS,
) -> DataFrame:
    """Parse the CSV files that match a recorded checksum and have the text and label columns.

    Writes `records` and `skipped_files`, and returns the records.
    """
    reports = ReportStore.create(stored_files.sparkSession, output_dir)
    has_required_columns = has_csv_columns(spec.text, spec.label)
    accepted_files = _filter_accepted_files(
        stored_files, pointers, CSV, reports, has_required_columns
    )
    return reports.write("records", parse_csv_records(accepted_files, columns))


def load_jsonl_deliveries(
    stored_files: DataFrame,
    pointers: DataFrame,
    output_dir: str,
    columns: Mapping[str, str] = PUBLISHED_COLUMNS,
) -> DataFrame:
    """Parse the JSON Lines files that match a recorded checksum.

    Writes `records`, `broken_lines` and `skipped_files`. Returns both valid and malformed lines.
    """
    reports = ReportStore.create(stored_files.sparkSession, output_dir)
    accepted_files = _filter_accepted_files(stored_files, pointers, JSONL, reports)
    lines = materialize(parse_jsonl_records(accepted_files, columns), "lines").frame
    reports.write_all(
        {
            "records": lines.filter(~col("malformed")).drop("malformed"),
            "broken_lines": lines.filter("malformed").select("path", "line_no"),
        }
    )
    return lines


def _filter_accepted_files(
    stored_files: DataFrame,
    pointers: DataFrame,
    suffix: str,
    reports: ReportStore,
    has_columns: Column | bool = True,
) -> DataFrame:
    """Return the files with the given suffix that pass validation, and write `skipped_files`.

    Files are validated by checksum and then read a second time, which avoids shuffling their
    content as long as few are skipped.
    """
    has_suffix = col("path").endswith(suffix)
    input_files = ensure_parallelism(stored_files.filter(has_suffix))
    file_metadata = input_files.select(
        "path", *alias_columns(md5=md5("content"), has_columns=lit(has_columns))
    )
    reason = when(~col("verified"), "unverified").when(
        ~col("has_columns"), "missing_columns"
    )
    validation_results = mark_verified(
        file_metadata, pointers.filter(has_suffix)
    ).select("path", reason.alias("reason"))
    skipped_files = store(
        validation_results.filter(col("reason").isNotNull()),
        reports.path("skipped_files"),
    )
    return input_files.join(skipped_files.for_join(), "path", "left_anti")
