"""Tests for gates and reports on hand-computed cases, with passing and failing inputs per gate."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql.functions import desc, lit
from tests.compare import assert_matches_sql
from tests.samples import START_TIME, EdgeCaseWarehouse, make_corpus, table
from textgate import CorpusSpec, GateFailed, InputError
from textgate.operators import benchmarks, evaluation, labels, privacy
from textgate.operators.data_gate import dataset_fingerprint
from textgate.plans import preparation
from textgate.plans.tracking import publish_service_health
from textgate.plans.training import QualityGateResult
from textgate.queries.service import CANARY_SCAN_SQL
from textgate.sources.tables import create_literal_table, read_tables


@pytest.fixture
def documented_file(spark):
    md5 = hashlib.md5(b"x").hexdigest()
    pointer = (1, "data/a.csv", md5, 1, "catalogue", "v1", ["CC BY 4.0"], START_TIME)
    stored_files_df = table(spark, "stored_files", [("data/a.csv", b"x", START_TIME)])
    return stored_files_df, table(spark, "file_pointers", [pointer])


def test_data_gate_passes_valid_data_with_duplicates(spark, documented_file, tmp_path):
    corpus_df = make_corpus(spark, ["same"] * 2000)
    result = preparation.validate_data(corpus_df, *documented_file, tmp_path)
    result.raise_if_failed()
    assert all(row.passed for row in result.report.collect())


def test_data_gate_fails_on_missing_column_with_full_report(
    spark, documented_file, tmp_path
):
    corpus_df = make_corpus(spark, ["text"]).drop("urgency")
    result = preparation.validate_data(corpus_df, *documented_file, tmp_path)
    assert result.report.count() == 11
    assert result.failed == [
        "missing_columns",
        "null_labels",
        "absent_classes",
        "valid_rows",
    ]
    with pytest.raises(GateFailed, match="missing_columns"):
        result.raise_if_failed()


def test_dataset_fingerprint_depends_on_content_not_row_order(spark):
    corpus_df = make_corpus(spark, ["a", "b", None])
    assert dataset_fingerprint(corpus_df) == dataset_fingerprint(
        corpus_df.orderBy(desc("row_pos"))
    )
    assert dataset_fingerprint(corpus_df) != dataset_fingerprint(
        make_corpus(spark, ["a", "b", ""])
    )


@pytest.mark.parametrize(
    "names", [tuple("aab"), tuple("ab"), tuple("abcd"), ("a", "b", "")]
)
def test_class_mapping_must_be_one_to_one(spark, names):
    with pytest.raises(InputError, match="one to one"):
        labels.map_labels(
            make_corpus(spark, ["text"]), CorpusSpec(product_classes=names)
        )


def test_unmapped_labels_are_reported_by_position(spark, tmp_path):
    mapped_df = preparation.build_model_table(
        make_corpus(spark, ["a", "b"], ["low", "Low"]), tmp_path
    )
    assert mapped_df.collect() == [(0, "a", "low", "normal")]
    assert spark.read.parquet(str(tmp_path / "unmapped")).collect() == [(1, "Low")]


def test_quality_gate_requires_strict_improvement_over_baseline(spark):
    y_true = ["low", "low", "medium", "medium", "high", "high"]
    y_pred = ["low", "medium", "medium", "medium", "high", "low"]
    scored_df = create_literal_table(
        spark, zip(y_true, y_pred), "urgency string, prediction string"
    )
    result = QualityGateResult.measure(scored_df, "high")
    assert result == QualityGateResult(
        pytest.approx(0.655556, abs=1e-6), pytest.approx(1 / 6), True
    )
    assert not QualityGateResult.measure(
        scored_df.withColumn("prediction", lit("high")), "high"
    ).passed
    errors = evaluation.ordinal_errors(
        scored_df.withColumn("model", lit("m")), ["model"]
    ).collect()
    assert {row.rank_error: row.records for row in errors} == {-2: 1, 0: 4, 1: 1}


def test_latency_gate_thresholds_are_inclusive(spark):
    latencies = {
        "original": (100, 200),
        "edge": (95, 210),
        "slow": (96, 200),
        "spiky": (90, 211),
    }
    rows = [
        (1, 1, "http", variant, *percentiles)
        for variant, percentiles in latencies.items()
    ]
    rows.append((2, 1, "http", "alone", 1, 1))
    key_schema = "session_id int, run_id int, harness string, variant string"
    summary_df = create_literal_table(
        spark, rows, f"{key_schema}, median_us double, p95_us double"
    )
    results_df = benchmarks.latency_gate(summary_df).select("variant", "passed")
    assert dict(results_df.collect()) == {
        "edge": True,
        "slow": False,
        "spiky": False,
        "alone": False,
    }


@pytest.mark.usefixtures("no_broadcasts")
def test_indexed_canary_scan_matches_reference_sql(spark, tmp_path):
    data_dir = EdgeCaseWarehouse(seed=2).write(spark, tmp_path)
    table_names = (
        "score_requests",
        "request_log",
        "instance_starts",
        "metric_scrapes",
        "training_runs",
    )
    requests_df, *target_dfs = read_tables(spark, data_dir, *table_names)
    result_df = privacy.canary_scan(
        requests_df, privacy.service_scan_targets(*target_dfs), inline_bytes=0
    )
    assert_matches_sql(result_df, data_dir, CANARY_SCAN_SQL)


def test_republishing_service_health_overwrites_only_logged_hours(spark, tmp_path):
    def make_request_log(*hours):
        timestamps = [START_TIME.replace(hour=hour) for hour in hours]
        rows = [
            (i, t, t, 1, "/", "GET", 200, 1.0, 1, None)
            for i, t in enumerate(timestamps)
        ]
        return table(spark, "request_log", rows)

    publish_service_health(make_request_log(1, 2), tmp_path)
    health_rows = publish_service_health(make_request_log(2, 2, 3), tmp_path).collect()
    requests_by_hour = sorted(
        (row.window_start.hour, row.requests) for row in health_rows
    )
    assert requests_by_hour == [(1, 1), (2, 2), (3, 1)]
