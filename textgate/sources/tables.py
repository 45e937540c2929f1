"""Schemas and readers for the warehouse tables.

Each table is a Parquet file or directory named `<name>.parquet` in the data directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textgate.sources import files

# The columns of a published corpus file, in their usual order.
PUBLISHED_COLUMNS = {
    "id": "bigint",
    "patient_text_en": "string",
    "patient_text_ckb": "string",
    "patient_text_fa": "string",
    "urgency": "string",
    "age_group": "string",
    "sex": "string",
    "channel": "string",
    "symptom_days": "int",
    "pain_score": "int",
    "temperature_c": "double",
    "prior_split": "string",
}

BENCH_TIMINGS_SCHEMA = """
    session_id bigint, run_id bigint, harness string, variant string, call_no int,
    row_pos bigint, machine string, workers int, latency_us bigint"""
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "pair_reviews": """
        review_id bigint, source_pos bigint, neighbor_pos bigint, verdict string,
        reviewed_at timestamp_ntz""",
    "stored_files": "path string, content binary, modified_at timestamp_ntz",
    "file_pointers": """
        pointer_id bigint, path string, md5 string, size bigint, origin string,
        data_version string, licenses array<string>, recorded_at timestamp_ntz""",
    "training_runs": """
        run_id bigint, started_at timestamp_ntz, status string, dataset_md5 string,
        vectorizer_path string, vectorizer_md5 string, classifier_path string,
        classifier_md5 string, params array<struct<name: string, content: string>>,
        tags array<struct<name: string, content: string>>""",
    "run_predictions": """
        run_id bigint, model string, runtime string, ccp_alpha double, held_out string,
        row_pos bigint, prediction string""",
    "bench_timings": BENCH_TIMINGS_SCHEMA,
    "candidate_timings": BENCH_TIMINGS_SCHEMA,
    "model_versions": """
        model_version bigint, run_id bigint, registered_at timestamp_ntz, dataset_md5 string,
        vectorizer_md5 string, classifier_md5 string, promoted_at array<timestamp_ntz>""",
    "instance_starts": """
        instance_id bigint, started_at timestamp_ntz, loaded_at timestamp_ntz,
        model_version bigint, run_id bigint, vectorizer_md5 string, classifier_md5 string,
        message string""",
    "score_requests": """
        request_id bigint, received_at timestamp_ntz, text string, is_canary boolean""",
    "request_log": """
        request_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, instance_id bigint,
        endpoint string, method string, status int, latency_ms double, model_version bigint,
        message string""",
    "metric_scrapes": """
        target_id bigint, scraped_at timestamp_ntz, metric string, endpoint string,
        method string, status int, le_ms int, reading bigint""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        _require_table_path(spark, data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `complaints` table, inferring its schema from the files.

    The delivered schema is itself audited, and a declared schema would mask a missing column
    by filling it with nulls.
    """
    return spark.read.parquet(_require_table_path(spark, data_dir, "complaints"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    path = _require_table_path(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if files.is_directory(spark, path):
        return reader.parquet(path)
    # The file source accepts only directories and globs, so match the single file with a glob.
    return reader.parquet(files.join(data_dir, f"{{{name}}}.parquet"))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or verdicts, without using a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = files.join(data_dir, f"{name}.parquet")
    files.require_input(spark, path)
    return path
