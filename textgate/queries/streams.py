"""Streaming monitoring queries. Each processes all available data and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textgate.queries.service import REQUEST_TEXT_LEAKS_SQL
from textgate.queries.sql_parts import (
    BOUNDED_ENDPOINT,
    LATENCY_BOUNDS,
    DISTINCT_REQUESTS,
)
from textgate.sources.scratch import new_scratch_path
from textgate.sources.tables import stream_table
from textgate.streaming import alerts, traffic
from textgate.streaming.runner import StreamSettings


def service_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request volume, error rate, late event count and p95 latency bucket."""
    request_log = stream_table(spark, data_dir, "request_log")
    return traffic.start_service_health(
        request_log, _create_stream_settings(spark)
    ).finish()


SERVICE_HEALTH_STREAM_SQL = f"""
    SELECT * EXCLUDE (latencies), [
        bound FOR bound IN {LATENCY_BOUNDS}
        IF latencies[(95 * len(latencies) + 99) // 100] <= bound::DOUBLE][1] AS p95_bound
    FROM (SELECT date_trunc('hour', ts) AS window_start, count(*) AS requests,
                 count(*) FILTER (status >= 400) AS errors, errors / requests AS error_rate,
                 count(*) FILTER (logged_at > ts + INTERVAL 10 MINUTE) AS late_requests,
                 list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS latencies
          FROM {DISTINCT_REQUESTS} GROUP BY window_start)"""


def request_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counters per instance, endpoint, method and status."""
    request_log = stream_table(spark, data_dir, "request_log")
    return traffic.start_request_counts(
        request_log, _create_stream_settings(spark)
    ).finish()


REQUEST_COUNTS_STREAM_SQL = f"""
    SELECT instance_id, {BOUNDED_ENDPOINT} AS endpoint, method, status, count(*) AS requests,
           count(latency_ms) AS timed_requests, coalesce(sum(latency_ms), 0) AS latency_sum_ms,
           max(ts) AS last_ts
    FROM {DISTINCT_REQUESTS} GROUP BY ALL"""


def version_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instances that reported more than one model version."""
    request_log = stream_table(spark, data_dir, "request_log")
    return alerts.start_version_alerts(
        request_log, _create_stream_settings(spark)
    ).finish()


VERSION_CHANGE_STREAM_SQL = """
    SELECT instance_id, 1 + count(DISTINCT model_version) AS versions, first_version,
           first(model_version ORDER BY ts, request_id) AS next_version, min(ts) AS changed_at
    FROM (SELECT *, first(model_version) OVER (PARTITION BY instance_id ORDER BY ts, request_id)
                        AS first_version
          FROM request_log WHERE model_version IS NOT NULL)
    WHERE model_version <> first_version GROUP BY instance_id, first_version"""


def request_text_leaks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instances that leaked request text into their logs."""
    requests = stream_table(spark, data_dir, "score_requests")
    request_log = stream_table(spark, data_dir, "request_log")
    return alerts.start_leak_alerts(
        requests, request_log, _create_stream_settings(spark)
    ).finish()


REQUEST_TEXT_LEAKS_STREAM_SQL = f"""
    SELECT instance_id, count(*) AS leaks, count(*) FILTER (is_canary) AS canary_leaks,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM ({REQUEST_TEXT_LEAKS_SQL}) GROUP BY instance_id"""


def _create_stream_settings(spark: SparkSession) -> StreamSettings:
    return StreamSettings(new_scratch_path(spark, "stream"))
