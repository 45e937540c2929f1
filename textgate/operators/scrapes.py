"""Dashboard metrics computed from scraped counters, which reset when their process restarts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lag,
    max_by,
    min_by,
    try_divide,
    when,
)

from textgate.functions.logic import alias_columns, null_as_zero
from textgate.functions.service import truncate_to_hour, is_error

SERIES_KEY = ("target_id", "endpoint", "method", "status", "le_ms")
PANEL_KEY = ("window_start", "endpoint", "method")


def compute_hourly_increases(scrapes: DataFrame, metric: str) -> DataFrame:
    """Compute the increase of each counter series per clock hour.

    The delta between consecutive readings is attributed to the hour of the later one. Deltas are
    computed within each hour, then between scraped hours, to avoid sorting an entire series.

    Returns:
        The series key, window_start and increase for each hour with at least one delta.
    """
    hour_window = Window.partitionBy(*SERIES_KEY, "window_start").orderBy("scraped_at")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("window_start")
    return (
        scrapes.filter((col("metric") == metric) & col("reading").isNotNull())
        .select(*SERIES_KEY, "scraped_at", "reading")
        .distinct()
        .withColumn("window_start", truncate_to_hour("scraped_at"))
        .withColumn("step", _step(lag("reading").over(hour_window), col("reading")))
        .groupBy(*SERIES_KEY, "window_start")
        .agg(
            F.sum("step").alias("inner_steps"),
            min_by("reading", "scraped_at").alias("opening"),
            max_by("reading", "scraped_at").alias("closing"),
        )
        .withColumn(
            "first_step", _step(lag("closing").over(series_window), col("opening"))
        )
        .filter(col("first_step").isNotNull() | col("inner_steps").isNotNull())
        .withColumn(
            "increase", null_as_zero("first_step") + null_as_zero("inner_steps")
        )
        .select(*SERIES_KEY, "window_start", "increase")
    )


def compute_request_rates(scrapes: DataFrame) -> DataFrame:
    """Compute requests, errors and error rate per hour, endpoint and method across all targets."""
    requests = F.sum("increase")
    errors = null_as_zero(F.sum(when(is_error(), col("increase"))))
    return (
        compute_hourly_increases(scrapes, "requests_total")
        .groupBy(*PANEL_KEY)
        .agg(
            *alias_columns(
                requests=requests,
                errors=errors,
                error_rate=try_divide(errors, requests),
            )
        )
    )


def compute_latency_percentile(scrapes: DataFrame, percentile: int = 95) -> DataFrame:
    """Estimate a latency percentile per hour, endpoint and method from histogram buckets.

    The value is interpolated within its bucket. If it falls in the unbounded bucket, the largest
    finite bound is returned.
    """
    upper = col("le_ms").cast("double")
    cum_count = col("within")
    requests = col("requests")
    panel_window = Window.partitionBy(*PANEL_KEY)
    by_bound = panel_window.orderBy(asc_nulls_last("le_ms"))
    lower = null_as_zero(lag(upper).over(by_bound))
    prev_count = null_as_zero(lag(cum_count).over(by_bound))
    bucket_fraction = try_divide(
        percentile / 100 * requests - prev_count, cum_count - prev_count
    )
    candidate_bound = when(100 * cum_count >= percentile * requests, upper)
    return (
        compute_hourly_increases(scrapes, "latency_bucket")
        .groupBy(*PANEL_KEY, "le_ms")
        .agg(F.sum("increase").alias("within"))
        .withColumn(
            "requests", F.max(when(upper.isNull(), cum_count)).over(panel_window)
        )
        .filter(requests > 0)
        .withColumn("estimate", lower + (upper - lower) * bucket_fraction)
        .groupBy(*PANEL_KEY, "requests")
        .agg(
            coalesce(min_by("estimate", candidate_bound), F.max(upper)).alias(
                f"p{percentile}_ms"
            )
        )
    )


def _step(previous: Column, current: Column) -> Column:
    """Return the delta between two readings, or the current reading after a counter reset."""
    return when(current >= previous, current - previous).when(
        current < previous, current
    )
