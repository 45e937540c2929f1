"""Tests that approximate counts and quantiles stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.samples import EdgeCaseWarehouse
from textgate.functions.service import KNOWN_ENDPOINTS
from textgate.queries import corpus, service


@pytest.fixture(scope="module", params=["sample", "odd"])
def warehouse(request, spark, small_data, tmp_path_factory):
    if request.param == "sample":
        return small_data
    return EdgeCaseWarehouse(seed=3).write(spark, tmp_path_factory.mktemp("odd"))


def assert_count_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_quantile_close(estimate, values, quantile):
    values = np.asarray(values)
    if not len(values):
        assert estimate is None
        return
    assert estimate in values
    assert (values < estimate).mean() <= quantile + 0.01
    assert (values <= estimate).mean() >= quantile - 0.01


def test_approximate_corpus_profile(spark, warehouse):
    complaints = pd.read_parquet(f"{warehouse}/complaints.parquet")
    rows = corpus.corpus_profile_approx(spark, warehouse).collect()
    assert len(rows) == 5
    for row in rows:
        values = complaints[row.column_name].dropna()
        assert row.non_nulls == len(values)
        assert_count_close(row.distinct_values, len(set(values)))
        numeric_values = (
            values.str.len() if row.column_name == "patient_text_en" else values
        )
        for estimate, quantile in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            assert_quantile_close(estimate, numeric_values, quantile)


def test_approximate_latency_percentiles(spark, warehouse):
    log = pd.read_parquet(f"{warehouse}/request_log.parquet").drop_duplicates(
        "request_id"
    )
    predict_log = log[(log.endpoint == "/predict") & log.latency_ms.notna()]
    groups = predict_log.groupby(
        [predict_log.ts.dt.date, predict_log.model_version.fillna(-1)]
    ).latency_ms
    rows = service.latency_percentiles_approx(spark, warehouse).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        version = -1 if row.model_version is None else row.model_version
        latencies = groups.get_group((row.log_date, version))
        assert row.requests == len(latencies)
        assert_quantile_close(row.median_ms, latencies, 0.5)
        assert_quantile_close(row.p95_ms, latencies, 0.95)


def test_label_cardinality(spark, warehouse):
    log = pd.read_parquet(f"{warehouse}/request_log.parquet")
    log["bounded"] = log.endpoint.where(log.endpoint.isin(KNOWN_ENDPOINTS), "other")
    logs_by_date = log.groupby(log.ts.dt.date)
    rows = service.label_cardinality(spark, warehouse).collect()
    assert len(rows) == logs_by_date.ngroups
    for row in rows:
        daily_log = logs_by_date.get_group(row.log_date)
        label_cols = ["instance_id", "method", "status"]
        assert_count_close(row.raw_endpoints, daily_log.endpoint.nunique())
        assert_count_close(
            row.raw_series, len(daily_log.drop_duplicates([*label_cols, "endpoint"]))
        )
        assert_count_close(
            row.bounded_series, len(daily_log.drop_duplicates([*label_cols, "bounded"]))
        )
