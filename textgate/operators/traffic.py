"""Analyze service requests and access logs: input validation, volume, errors and latency.

A log line may be delivered more than once, so all request counts are deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, struct

from textgate.functions.estimates import approx_distinct, approx_quantiles
from textgate.functions.logic import alias_columns
from textgate.functions.service import (
    LATENCY_BOUNDS_MS,
    MAX_REQUEST_CHARACTERS,
    PREDICT_ENDPOINT,
    normalize_endpoint,
    truncate_to_hour,
    cumulative_buckets,
    is_error,
    rejection_reason,
)
from textgate.functions.text import char_count
from textgate.operators.ordering import exact_quantiles
from textgate.sources.scratch import materialize


def deduplicate_requests(
    df: DataFrame, *columns: str, **derived_columns: Column
) -> DataFrame:
    """Return one row per request, selecting only the given columns to reduce shuffle size."""
    return df.select(
        "request_id", *columns, *alias_columns(**derived_columns)
    ).distinct()


def validate_inputs(
    requests: DataFrame, max_characters: int = MAX_REQUEST_CHARACTERS
) -> DataFrame:
    """Validate each request's text and report any rejection reason, omitting the text itself."""
    reason = rejection_reason("text", max_characters)
    return deduplicate_requests(
        requests, characters=char_count("text"), valid=reason.isNull(), reason=reason
    )


def count_requests(access_log: DataFrame) -> DataFrame:
    """Count requests by normalized endpoint, method and status."""
    return (
        deduplicate_requests(
            access_log, "method", "status", endpoint=normalize_endpoint()
        )
        .groupBy("endpoint", "method", "status")
        .agg(count("*").alias("requests"))
    )


def latency_histogram(
    access_log: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS_MS
) -> DataFrame:
    """Count timed requests at or below each latency bound, by normalized endpoint and method."""
    timed_requests = access_log.filter(col("latency_ms").isNotNull())
    return (
        deduplicate_requests(
            timed_requests, "method", "latency_ms", endpoint=normalize_endpoint()
        )
        .groupBy("endpoint", "method")
        .agg(inline(cumulative_buckets("latency_ms", bounds)))
    )


def compute_service_health(access_log: DataFrame) -> DataFrame:
    """Compute request count, error count, error rate and exact p95 latency per clock hour."""
    counts_by_latency = (
        deduplicate_requests(
            access_log,
            "latency_ms",
            window_start=truncate_to_hour("ts"),
            failed=is_error(),
        )
        .groupBy("window_start", "latency_ms")
        .agg(*alias_columns(requests=count("*"), errors=count_if("failed")))
    )
    counts = materialize(counts_by_latency, "latencies").frame
    requests = F.sum("requests")
    errors = F.sum("errors")
    p95 = exact_quantiles(
        counts, ["window_start"], "latency_ms", {"p95_ms": 0.95}, weight="requests"
    )
    return (
        counts.groupBy("window_start")
        .agg(
            *alias_columns(
                requests=requests, errors=errors, error_rate=errors / requests
            )
        )
        .join(p95.drop("samples"), "window_start", "left")
    )


def estimate_latency_percentiles(access_log: DataFrame) -> DataFrame:
    """Estimate daily median and p95 prediction latency per served model version."""
    timed_requests = access_log.filter(
        (col("endpoint") == PREDICT_ENDPOINT) & col("latency_ms").isNotNull()
    )
    quantiles = approx_quantiles(col("latency_ms"), [0.5, 0.95])
    return (
        deduplicate_requests(
            timed_requests,
            "model_version",
            "latency_ms",
            log_date=col("ts").cast("date"),
        )
        .groupBy("log_date", "model_version")
        .agg(
            *alias_columns(
                requests=count("*"), median_ms=quantiles[0], p95_ms=quantiles[1]
            )
        )
    )


def estimate_label_cardinality(access_log: DataFrame) -> DataFrame:
    """Estimate the daily number of distinct metric series, with raw and normalized endpoints."""

    def count_series(endpoint: Column) -> Column:
        return approx_distinct(struct("instance_id", endpoint, "method", "status"))

    return access_log.groupBy(col("ts").cast("date").alias("log_date")).agg(
        approx_distinct(col("endpoint")).alias("raw_endpoints"),
        count_series(col("endpoint")).alias("raw_series"),
        count_series(normalize_endpoint()).alias("bounded_series"),
    )
