"""Column expressions for the classification service's requests and metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    day,
    hour,
    length,
    lit,
    make_timestamp_ntz,
    month,
    struct,
    when,
    year,
)

from textgate.functions.text import has_content

PREDICT_ENDPOINT = "/predict"
KNOWN_ENDPOINTS = (PREDICT_ENDPOINT, "/health", "/metrics")
LATENCY_BOUNDS_MS = (5, 10, 25, 50, 100, 250, 500, 1000, 2500)
INF_BUCKET_BOUND = "+Inf"
MIN_ERROR_STATUS = 400
MAX_REQUEST_CHARACTERS = 5000


def normalize_endpoint(endpoint_col: str = "endpoint") -> Column:
    """Map unknown endpoints to `other` so that free text never becomes a metric label."""
    return when(col(endpoint_col).isin(*KNOWN_ENDPOINTS), col(endpoint_col)).otherwise(
        "other"
    )


def is_error(status_col: str = "status") -> Column:
    """Check for a client or server error HTTP status; null if the client disconnected."""
    return col(status_col) >= MIN_ERROR_STATUS


def truncate_to_hour(ts_col: str) -> Column:
    """Truncate a TIMESTAMP_NTZ column to the hour.

    `date_trunc` would convert through the session time zone and shift hours in a DST gap.
    """
    parts = (year(ts_col), month(ts_col), day(ts_col), hour(ts_col))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def cumulative_buckets(
    latency_col: str, bounds: Sequence[float] = LATENCY_BOUNDS_MS
) -> Column:
    """Aggregate latencies into cumulative (upper_bound, requests) buckets, ending with `+Inf`."""
    counts = {
        str(bound): count_if(col(latency_col) <= bound) for bound in sorted(bounds)
    }
    counts[INF_BUCKET_BOUND] = F.count(latency_col)
    return array(
        *(
            struct(lit(bound).alias("upper_bound"), count.alias("requests"))
            for bound, count in counts.items()
        )
    )


def rejection_reason(
    text_col: str, max_characters: int = MAX_REQUEST_CHARACTERS
) -> Column:
    """Return `empty` or `too_long` if the text cannot be classified, otherwise null."""
    return when(~has_content(text_col), "empty").when(
        length(text_col) > max_characters, "too_long"
    )
