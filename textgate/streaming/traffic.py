"""Streaming aggregations of the access log for dashboard panels and request counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from textgate.functions.logic import alias_columns, null_as_zero
from textgate.functions.service import (
    normalize_endpoint,
    truncate_to_hour,
    cumulative_buckets,
    is_error,
)
from textgate.sources.keyed_table import KeyedTable
from textgate.streaming.runner import (
    StreamJob,
    StreamSettings,
    deduplicate_requests,
    start_upsert_job,
)

LATE_ARRIVAL_THRESHOLD = "INTERVAL 10 MINUTES"
PANEL_SCHEMA = """
    window_start timestamp_ntz, requests bigint, errors bigint, error_rate double,
    late_requests bigint, p95_bound string"""
COUNTER_KEY_COLUMNS = ("instance_id", "endpoint", "method", "status")
COUNTER_SCHEMA = """
    instance_id bigint, endpoint string, method string, status int, requests bigint,
    timed_requests bigint, latency_sum_ms double, last_ts timestamp_ntz"""


def start_service_health(log: DataFrame, settings: StreamSettings) -> StreamJob:
    """Maintain `panels`: request volume, errors, late arrivals and p95 latency per clock hour.

    Late rows update the window for their event time. Each window's state is a fixed-size
    histogram, so p95 is reported as a bucket's upper bound.
    """
    table = KeyedTable(
        log.sparkSession, settings.path("panels"), PANEL_SCHEMA, ["window_start"]
    )
    events = log.select("request_id", "ts", "logged_at", "status", "latency_ms")
    is_late = col("logged_at") > col("ts") + expr(LATE_ARRIVAL_THRESHOLD)
    p95_buckets = F.filter(
        "buckets", lambda bucket: 100 * bucket.requests >= 95 * col("timed")
    )
    panels = (
        deduplicate_requests(events, "ts", settings)
        .groupBy(truncate_to_hour("ts").alias("window_start"))
        .agg(
            count("*").alias("requests"),
            count_if(is_error()).alias("errors"),
            count_if(is_late).alias("late_requests"),
            count("latency_ms").alias("timed"),
            cumulative_buckets("latency_ms").alias("buckets"),
        )
        .withColumn("error_rate", col("errors") / col("requests"))
        .withColumn("p95_bound", when(col("timed") > 0, p95_buckets[0]["upper_bound"]))
    )
    return start_upsert_job(panels, table, settings)


def start_request_counts(log: DataFrame, settings: StreamSettings) -> StreamJob:
    """Maintain `counters`: running totals per instance, normalized endpoint, method and status."""
    table = KeyedTable(
        log.sparkSession, settings.path("counters"), COUNTER_SCHEMA, COUNTER_KEY_COLUMNS
    )
    events = log.withColumn("endpoint", normalize_endpoint()).select(
        "request_id", *COUNTER_KEY_COLUMNS, "ts", "latency_ms"
    )
    aggregates = alias_columns(
        requests=count("*"),
        timed_requests=count("latency_ms"),
        latency_sum_ms=null_as_zero(F.sum("latency_ms")),
        last_ts=F.max("ts"),
    )
    counters = (
        deduplicate_requests(events, "ts", settings)
        .groupBy(*COUNTER_KEY_COLUMNS)
        .agg(*aggregates)
    )
    return start_upsert_job(counters, table, settings)
