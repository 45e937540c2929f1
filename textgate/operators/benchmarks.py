"""Latency benchmarks of model variants: summary, acceptance gate and protocol check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, when

from textgate.functions.logic import (
    all_of,
    explode_rows,
    null_as_false,
    alias_columns,
    translate,
)
from textgate.operators.ordering import exact_quantiles

SESSION_KEY = ("session_id", "run_id")
HARNESS_KEY = (*SESSION_KEY, "harness")
SERIES_KEY = (*HARNESS_KEY, "variant")
ORIGINAL = "original"
UNTIMED = "untimed"
FASTER = "faster"
NO_GAIN = "no_gain"

# Benchmark protocol: warm-up calls, measured calls per harness, and acceptance thresholds.
WARMUP_CALLS = 20
IN_PROCESS, HTTP = "in_process", "http"
MEASURED_CALLS = {IN_PROCESS: 500, HTTP: 200}
MIN_MEDIAN_GAIN_PERCENT = 5
MAX_P95_LOSS_PERCENT = 5


def latency_summary(timings: DataFrame, warmup_calls: int = WARMUP_CALLS) -> DataFrame:
    """Compute the exact median and p95 latency per series, excluding warm-up and failed calls."""
    measured = timings.filter(col("call_no") > warmup_calls)
    calls = measured.select(*SERIES_KEY, "call_no", "latency_us").distinct()
    return exact_quantiles(
        calls, SERIES_KEY, "latency_us", {"median_us": 0.5, "p95_us": 0.95}
    )


def latency_gate(summary: DataFrame) -> DataFrame:
    """Accept a variant whose median is at least 5% better and whose p95 is at most 5% worse.

    Each variant in a `latency_summary` is compared with the original model for the same session,
    run and harness, and fails if that baseline is missing.
    """
    harness_window = Window.partitionBy(*HARNESS_KEY)
    baseline_cols = {
        f"base_{name}": _baseline_value(name, harness_window)
        for name in ("median_us", "p95_us")
    }
    passed = _within_percent_of_baseline(
        "median_us", 100 - MIN_MEDIAN_GAIN_PERCENT
    ) & _within_percent_of_baseline("p95_us", 100 + MAX_P95_LOSS_PERCENT)
    return (
        summary.withColumns(baseline_cols)
        .filter(col("variant") != ORIGINAL)
        .select(
            *SERIES_KEY,
            "median_us",
            "p95_us",
            *baseline_cols,
            null_as_false(passed).alias("passed"),
        )
    )


def check_protocol(timings: DataFrame) -> DataFrame:
    """Check each series for required call counts, one worker, and the baseline's machine and sample."""
    call_window = Window.partitionBy(*HARNESS_KEY, "call_no")
    conditions = {
        "one_worker": col("workers") == 1,
        "same_machine": col("machine") == _baseline_value("machine", call_window),
        "same_sample": col("row_pos") == _baseline_value("row_pos", call_window),
    }
    is_warmup = col("call_no") <= WARMUP_CALLS
    has_required_calls = (col("warmup_calls") == WARMUP_CALLS) & null_as_false(
        col("measured_calls") == translate(col("harness"), MEASURED_CALLS)
    )
    return (
        timings.distinct()
        .withColumns(conditions)
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(is_warmup).alias("warmup_calls"),
            count_if(~is_warmup & col("latency_us").isNotNull()).alias(
                "measured_calls"
            ),
            *alias_columns(
                **{name: bool_and(null_as_false(name)) for name in conditions}
            ),
        )
        .withColumn(
            "passed", has_required_calls & all_of(col(name) for name in conditions)
        )
    )


def evaluate_sessions(
    gate_results: DataFrame, protocol_results: DataFrame, variants: Sequence[str]
) -> DataFrame:
    """Combine `latency_gate` and `check_protocol` results per session and variant.

    A variant is `untimed` unless both it and the original were measured under every harness. It is
    `faster` if it passes the gate under all of them, and `no_gain` otherwise.

    Returns:
        session_id, run_id, variant, latency and protocol_ok (whether both the variant and the
        original followed the protocol under every harness).
    """

    def all_harnesses_satisfy(variant: str, condition: Column) -> Column:
        is_variant_series = (col("variant") == variant) & col("harness").isin(
            *MEASURED_CALLS
        )
        return count_if(is_variant_series & condition) == len(MEASURED_CALLS)

    def evaluate_variant(variant: str) -> dict[str, object]:
        is_timed = all_harnesses_satisfy(variant, col("base_median_us").isNotNull())
        latency = when(all_harnesses_satisfy(variant, col("passed")), FASTER).when(
            is_timed, NO_GAIN
        )
        protocol_ok = all_harnesses_satisfy(
            variant, col("kept")
        ) & all_harnesses_satisfy(ORIGINAL, col("kept"))
        return {
            "variant": variant,
            "latency": latency.otherwise(UNTIMED),
            "protocol_ok": protocol_ok,
        }

    series = protocol_results.select(*SERIES_KEY, col("passed").alias("kept")).join(
        gate_results, [*SERIES_KEY], "left"
    )
    return series.groupBy(*SESSION_KEY).agg(
        explode_rows(map(evaluate_variant, variants))
    )


def _baseline_value(column: str, window: WindowSpec) -> Column:
    return F.max(when(col("variant") == ORIGINAL, col(column))).over(window)


def _within_percent_of_baseline(column: str, max_percent: int) -> Column:
    """Check that `column` is at most `max_percent` of baseline, using decimals for an exact boundary."""
    value, baseline = (
        col(name).cast("decimal(30, 3)") for name in (column, f"base_{column}")
    )
    return value * 100 <= baseline * max_percent
