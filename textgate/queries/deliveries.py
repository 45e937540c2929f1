"""File store queries: checksums, provenance, header validation, ingestion and the data gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textgate.operators import artifacts
from textgate.operators.data_gate import corpus_checks, gate_report
from textgate.plans import ingest, intake, preparation
from textgate.queries.sql_parts import CLASSES, IS_VALID, has_content
from textgate.sources.corpus_versions import CorpusVersionStore
from textgate.sources.deliveries import check_headers
from textgate.sources.scratch import new_scratch_path
from textgate.sources.tables import (
    PUBLISHED_COLUMNS,
    read_corpus,
    read_table,
    read_tables,
)

LATEST_POINTERS = """(
    SELECT * FROM file_pointers
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY recorded_at DESC, pointer_id DESC) = 1)"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records from the verified CSV deliveries."""
    files, pointers = read_tables(spark, data_dir, "stored_files", "file_pointers")
    columns = _select_published_columns(
        "id", "patient_text_en", "urgency", "age_group", "temperature_c"
    )
    return ingest.load_csv_deliveries(
        files, pointers, new_scratch_path(spark, "csv"), columns=columns
    )


def jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the verified JSON Lines deliveries, flagging malformed lines."""
    files, pointers = read_tables(spark, data_dir, "stored_files", "file_pointers")
    columns = _select_published_columns("id", "patient_text_en", "urgency", "age_group")
    return ingest.load_jsonl_deliveries(
        files, pointers, new_scratch_path(spark, "jsonl"), columns
    )


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into the corpus and return the outcome for each accepted record."""
    files, pointers = read_tables(spark, data_dir, "stored_files", "file_pointers")
    version_store = CorpusVersionStore(spark, new_scratch_path(spark, "corpus"))
    intake.initialize_versions(version_store, read_corpus(spark, data_dir))
    return intake.ingest_deliveries(
        files, pointers, version_store, new_scratch_path(spark, "intake")
    )


def file_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV delivery's header against the published columns."""
    return check_headers(read_table(spark, data_dir, "stored_files"))


FILE_SCHEMA_CHECK_SQL = rf"""
    WITH lines AS (
        SELECT path, decode(unhex(
            regexp_extract(hex(content), '^(EFBBBF)?((..)*?)(0D)?(0A|$)', 2))) AS line
        FROM stored_files WHERE path LIKE '%.csv'),
    headers AS (
        SELECT path, {list(PUBLISHED_COLUMNS)} AS expected,
               [regexp_replace(x, '^"(.*)"$', '\1') FOR x IN split(line, ',') IF line <> '']
                   AS names
        FROM lines)
    SELECT path, len(names)::INT AS columns_found,
           len([x FOR x IN expected IF NOT list_contains(names, x)])::INT AS missing_columns,
           len([x FOR x IN names IF NOT list_contains(expected, x)])::INT AS unexpected_columns,
           list_contains(names, 'patient_text_en') AS has_text,
           list_contains(names, 'urgency') AS has_label, has_text AND has_label AS passed
    FROM headers"""


def verify_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each file's size and MD5 against its latest pointer."""
    files, pointers = read_tables(spark, data_dir, "stored_files", "file_pointers")
    return artifacts.verify_checksums(files, pointers)


VERIFY_CHECKSUMS_SQL = f"""
    SELECT coalesce(f.path, p.path) AS path, octet_length(content) AS size, md5(content) AS md5,
           p.size AS expected_size, lower(p.md5) AS expected_md5,
           CASE WHEN f.path IS NULL THEN 'missing'
                WHEN p.path IS NULL THEN 'untracked'
                WHEN p.md5 IS NULL OR p.size IS NULL THEN 'unrecorded'
                WHEN p.size <> octet_length(content) THEN 'size_mismatch'
                WHEN lower(p.md5) <> md5(content) THEN 'md5_mismatch' ELSE 'ok' END AS status
    FROM stored_files f FULL JOIN {LATEST_POINTERS} p ON f.path = p.path"""


def provenance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the recorded origin, version, checksum and licence of each data file."""
    return artifacts.check_provenance(read_table(spark, data_dir, "file_pointers"))


PROVENANCE_CHECK_SQL = f"""
    SELECT path, {has_content("origin")} AS has_origin,
           {has_content("data_version")} AS has_version,
           {has_content("md5")} AS has_checksum,
           CASE WHEN NOT list_has_all(['CC BY 4.0', 'CC BY-SA 4.0'], claims) THEN NULL
                WHEN list_contains(claims, 'CC BY-SA 4.0') THEN 'CC BY-SA 4.0'
                ELSE claims[1] END AS license,
           len(claims) > 1 AS license_conflict,
           has_origin AND has_version AND has_checksum AND license IS NOT NULL AS passed
    FROM (SELECT *, list_distinct([x FOR x IN coalesce(licenses, []) IF {has_content("x")}])
                        AS claims
          FROM {LATEST_POINTERS} WHERE path LIKE 'data/%')"""


def data_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data gate checks that depend only on the corpus."""
    return gate_report(spark, corpus_checks(read_corpus(spark, data_dir)))


def validate_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data gate checks and return the report, even if the gate fails."""
    files, pointers = read_tables(spark, data_dir, "stored_files", "file_pointers")
    output_path = new_scratch_path(spark, "data-gate")
    return preparation.validate_data(
        read_corpus(spark, data_dir), files, pointers, output_path
    ).report


CORPUS_STATS = f"""
    SELECT 0::BIGINT AS missing_columns, count(*) - count(patient_text_en) AS null_texts,
           count(*) - count(urgency) AS null_labels,
           count(*) FILTER (urgency NOT IN {CLASSES}) AS unknown_labels,
           3 - count(DISTINCT urgency) FILTER (urgency IN {CLASSES}) AS absent_classes,
           count(*) FILTER ({IS_VALID}) AS valid_rows,
           count(id) - count(DISTINCT id) AS duplicate_ids,
           count(patient_text_en) - count(DISTINCT patient_text_en) AS duplicate_texts
    FROM complaints"""
GATE_CHECKS = """
    checks AS (
        SELECT *, CASE WHEN check_name = 'valid_rows' THEN observed >= 2000
                       ELSE check_name LIKE 'duplicate%' OR observed = 0 END AS passed
        FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME check_name VALUE observed))
    SELECT * FROM checks
    UNION ALL SELECT 'overall', count(*) FILTER (NOT passed), bool_and(passed) FROM checks"""
DATA_GATE_SQL = f"WITH figures AS ({CORPUS_STATS}), {GATE_CHECKS}"
VALIDATE_DATA_SQL = f"""
    WITH figures AS (
        SELECT *,
            (SELECT count(*) FROM ({VERIFY_CHECKSUMS_SQL})
             WHERE path LIKE 'data/%' AND status NOT IN ('ok', 'untracked')) AS unverified_files,
            (SELECT count(*) FROM {LATEST_POINTERS} WHERE path LIKE 'data/%' AND NOT (
                {has_content("origin")} AND {has_content("data_version")}
                AND {has_content("array_to_string(licenses, '')")})) AS undocumented_files
        FROM ({CORPUS_STATS})), {GATE_CHECKS}"""


def _select_published_columns(*names: str) -> dict[str, str]:
    return {name: PUBLISHED_COLUMNS[name] for name in names}
