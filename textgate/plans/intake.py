"""Validate delivered files and append their new records to the corpus."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from textgate.corpus import COMPLAINTS, CorpusSpec
from textgate.errors import require_columns
from textgate.operators.admission import (
    ADDED,
    RECORD_KEY,
    validate_files,
    validate_records,
)
from textgate.operators.artifacts import is_data_file
from textgate.operators.data_gate import dataset_fingerprint
from textgate.operators.ordering import row_index
from textgate.session import run_concurrently, ensure_parallelism
from textgate.sources.corpus_versions import ROWS_TABLE, CorpusVersionStore
from textgate.sources.deliveries import parse_numbered_records
from textgate.sources.reports import ReportStore
from textgate.sources.scratch import materialize, store
from textgate.sources.tables import PUBLISHED_COLUMNS


def initialize_versions(
    versions: CorpusVersionStore,
    corpus: DataFrame,
    spec: CorpusSpec = COMPLAINTS,
    columns: Mapping[str, str] = PUBLISHED_COLUMNS,
) -> None:
    """Publish the corpus as version 0 if no version exists, filling missing columns with nulls."""
    if versions.latest() is not None:
        return
    require_columns(corpus, spec.position, spec.text, spec.label)
    missing = {
        name: dtype for name, dtype in columns.items() if name not in corpus.columns
    }
    aligned = corpus.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing.items()}
    )
    draft = versions.draft()
    versions.publish(
        0, draft, _compute_corpus_stats(draft.write(ROWS_TABLE, aligned), spec)
    )


def ingest_deliveries(
    stored_files: DataFrame,
    pointers: DataFrame,
    versions: CorpusVersionStore,
    output_dir: str,
    spec: CorpusSpec = COMPLAINTS,
    columns: Mapping[str, str] = PUBLISHED_COLUMNS,
) -> DataFrame:
    """Ingest valid, new records from verified and documented CSV and JSON Lines files.

    New records are assigned positions after the current maximum, ordered by path and record number.
    They are published as the next version, with its checksum, class counts, licences and the
    `source_files` and `origins` tables. No version is created if nothing is added, so ingestion is
    idempotent and safe to retry after an interruption.

    Writes `refused_files`, `set_aside` and `statuses`, none of which contains raw text.

    Returns:
        The `statuses` table, with the output schema of `validate_records`.
    """
    spark = stored_files.sparkSession
    current_version = versions.latest() or 0
    corpus = versions.read(current_version)
    reports = ReportStore.create(spark, output_dir)
    data_files = ensure_parallelism(stored_files.filter(is_data_file()))
    file_results = materialize(
        validate_files(data_files, pointers, spec), "file-verdicts"
    ).frame
    rejected_files = store(
        file_results.select("path", "reason").dropna(), reports.path("refused_files")
    )
    accepted_files = data_files.join(rejected_files.for_join(), "path", "left_anti")
    records = materialize(
        parse_numbered_records(accepted_files, columns), "records"
    ).frame

    is_added = col("status") == ADDED
    record_results = validate_records(records, corpus, spec)
    statuses = store(record_results, reports.path("statuses"), added=count_if(is_added))
    reports.write(
        "set_aside", statuses.frame.filter(~is_added).select(*RECORD_KEY, "status")
    )
    if statuses.totals["added"]:
        new_records = records.join(
            statuses.frame.filter(is_added), list(RECORD_KEY), "left_semi"
        )
        _publish_version(
            versions, current_version + 1, corpus, new_records, file_results, spec
        )
    return statuses.frame


def _publish_version(
    versions: CorpusVersionStore,
    version: int,
    corpus: DataFrame,
    new_records: DataFrame,
    file_results: DataFrame,
    spec: CorpusSpec,
) -> None:
    draft = versions.draft()
    max_position = corpus.agg(F.max(spec.position)).first()[0]
    position = col(spec.position) + (0 if max_position is None else max_position + 1)
    indexed = row_index(new_records, RECORD_KEY, spec.position).withColumn(
        spec.position, position
    )
    counts_by_file = indexed.groupBy("path").agg(count("*").alias("added"))
    tables = draft.write_all(
        {
            ROWS_TABLE: indexed.to(corpus.schema),
            "origins": indexed.select(spec.position, *RECORD_KEY),
            "source_files": counts_by_file.join(file_results.drop("reason"), "path"),
        }
    )
    counts_by_license = dict(
        tables["source_files"].groupBy("license").sum("added").collect()
    )
    stats = _compute_corpus_stats(corpus.unionByName(tables[ROWS_TABLE]), spec)
    versions.publish(version, draft, stats | {"added_by_license": counts_by_license})


def _compute_corpus_stats(corpus: DataFrame, spec: CorpusSpec) -> dict[str, Any]:
    """Return the checksum, total row count and valid row count per class."""
    count_exprs = [
        count_if(spec.is_valid() & (col(spec.label) == name)) for name in spec.classes
    ]
    checksum, (row_count, *counts_by_class) = run_concurrently(
        corpus.sparkSession,
        lambda: dataset_fingerprint(corpus, spec),
        corpus.agg(count("*"), *count_exprs).first,
    )
    class_counts = dict(zip(spec.classes, counts_by_class))
    return {"dataset_md5": checksum, "records": row_count, "class_counts": class_counts}
