"""Queries for benchmarks, promotion gates and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textgate.model.registry import ModelRegistry
from textgate.operators import benchmarks, release
from textgate.plans import promotion
from textgate.queries.evaluation import PREDICTION_PARITY_SQL, QUALITY_GATE_SQL
from textgate.sources.scratch import new_scratch_path
from textgate.sources.tables import read_corpus, read_table, read_tables


def _artifact_exists_sql(part: str) -> str:
    return f"""EXISTS (
        FROM stored_files WHERE path = r.{part}_path AND md5(content) = lower(r.{part}_md5))"""


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and p95 latency for each benchmarked variant."""
    return benchmarks.latency_summary(read_table(spark, data_dir, "bench_timings"))


LATENCY_SUMMARY_SQL = """
    SELECT session_id, run_id, harness, variant, count(*) AS samples,
           quantile_cont(latency_us, 0.5) AS median_us, quantile_cont(latency_us, 0.95) AS p95_us
    FROM (SELECT DISTINCT * FROM bench_timings)
    WHERE call_no > 20 AND latency_us IS NOT NULL GROUP BY ALL"""


def latency_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each optimised variant meets the latency thresholds relative to its original."""
    return benchmarks.latency_gate(latency_summary(spark, data_dir))


LATENCY_GATE_SQL = f"""
    WITH summary AS ({LATENCY_SUMMARY_SQL})
    SELECT session_id, run_id, harness, v.variant, v.median_us, v.p95_us,
           o.median_us AS base_median_us, o.p95_us AS base_p95_us,
           coalesce(100 * v.median_us <= 95 * o.median_us
                    AND 100 * round(100 * v.p95_us) <= 105 * round(100 * o.p95_us), false) AS passed
    FROM summary v LEFT JOIN (FROM summary WHERE variant = 'original') o
        USING (session_id, run_id, harness)
    WHERE v.variant <> 'original'"""


def benchmark_protocol_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each benchmark followed the protocol."""
    return benchmarks.check_protocol(read_table(spark, data_dir, "bench_timings"))


BENCHMARK_PROTOCOL_CHECK_SQL = """
    WITH calls AS (SELECT DISTINCT * FROM bench_timings)
    SELECT session_id, run_id, harness, v.variant, count(*) FILTER (call_no <= 20) AS warmup_calls,
           count(v.latency_us) FILTER (call_no > 20) AS measured_calls,
           bool_and((v.workers = 1) IS TRUE) AS one_worker,
           bool_and((v.machine = o.machine) IS TRUE) AS same_machine,
           bool_and((v.row_pos = o.row_pos) IS TRUE) AS same_sample,
           one_worker AND same_machine AND same_sample AND warmup_calls = 20 AND measured_calls
               = CASE harness WHEN 'in_process' THEN 500 WHEN 'http' THEN 200 ELSE -1 END AS passed
    FROM calls v LEFT JOIN (FROM calls WHERE variant = 'original') o
        USING (session_id, run_id, harness, call_no)
    GROUP BY session_id, run_id, harness, v.variant"""


def promotion_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five promotion gates for each training run."""
    table_names = ("training_runs", "stored_files", "run_predictions", "bench_timings")
    tables = read_tables(spark, data_dir, *table_names)
    return release.promotion_gates(*tables, read_corpus(spark, data_dir))


PROMOTION_GATES_SQL = f"""
    SELECT * EXCLUDE (status), status = 'finished' AND data_ok AND quality_ok AND parity_ok
                               AND latency_ok AND integrity_ok AS passed
    FROM (
        SELECT run_id, status,
            EXISTS (FROM stored_files
                    WHERE path LIKE 'data/%' AND md5(content) = lower(dataset_md5)) AS data_ok,
            run_id IN (SELECT run_id FROM ({QUALITY_GATE_SQL})
                       GROUP BY run_id HAVING bool_and(passed)) AS quality_ok,
            run_id IN (SELECT run_id FROM ({PREDICTION_PARITY_SQL})
                       GROUP BY run_id HAVING bool_and(passed)) AS parity_ok,
            run_id IN (SELECT run_id FROM ({LATENCY_GATE_SQL})
                       JOIN (SELECT run_id, max(session_id) AS session_id FROM bench_timings
                             GROUP BY run_id) USING (run_id, session_id)
                       WHERE passed AND harness IN ('in_process', 'http')
                       GROUP BY run_id, variant HAVING count(*) = 2) AS latency_ok,
            {_artifact_exists_sql("vectorizer")} AND {_artifact_exists_sql("classifier")} AS integrity_ok
        FROM training_runs r)"""


def bundle_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each registered version's artifacts still match its training run."""
    table_names = ("model_versions", "training_runs", "stored_files")
    return release.bundle_integrity(*read_tables(spark, data_dir, *table_names))


BUNDLE_INTEGRITY_SQL = f"""
    SELECT *, run_found AND dataset_ok AND vectorizer_ok AND classifier_ok AS passed FROM (
        SELECT model_version, v.run_id, r.run_id IS NOT NULL AS run_found,
               (lower(v.dataset_md5) = lower(r.dataset_md5)) IS TRUE AS dataset_ok,
               (lower(v.vectorizer_md5) = lower(r.vectorizer_md5)) IS TRUE
                   AND {_artifact_exists_sql("vectorizer")} AS vectorizer_ok,
               (lower(v.classifier_md5) = lower(r.classifier_md5)) IS TRUE
                   AND {_artifact_exists_sql("classifier")} AS classifier_ok
        FROM model_versions v LEFT JOIN training_runs r ON r.run_id = v.run_id)"""


def register_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the runs that pass every gate into a copy of the registry and return its versions."""
    versions, runs = read_tables(spark, data_dir, "model_versions", "training_runs")
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    registry.import_versions(versions)
    merged = promotion.register_and_promote(
        registry, runs, promotion_gates(spark, data_dir)
    )
    is_new = (~col("imported")).alias("is_new")
    return merged.select(
        "model_version", "run_id", *promotion.CHECKSUM_TAGS, is_new, "is_champion"
    )


MERGED_REGISTRY_SQL = f"""
    WITH added AS (
        SELECT (SELECT coalesce(max(model_version), 0) FROM model_versions)
                   + row_number() OVER (ORDER BY started_at, run_id) AS model_version,
               run_id, dataset_md5, vectorizer_md5, classifier_md5, true AS is_new
        FROM training_runs JOIN ({PROMOTION_GATES_SQL}) USING (run_id)
        ANTI JOIN model_versions USING (run_id) WHERE passed)
    SELECT *, (model_version = coalesce(
        (SELECT max(model_version) FROM added),
        (SELECT model_version FROM model_versions WHERE list_max(promoted_at) IS NOT NULL
         ORDER BY list_max(promoted_at) DESC, model_version DESC LIMIT 1))) IS TRUE AS is_champion
    FROM (FROM added UNION ALL
          SELECT model_version, run_id, dataset_md5, vectorizer_md5, classifier_md5, false
          FROM model_versions)"""
