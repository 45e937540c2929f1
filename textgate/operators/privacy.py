"""Checks for submitted text leaking into logs and metadata. Results never include the text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_set,
    concat,
    contains,
    count,
    explode,
    lit,
    min_by,
    octet_length,
    sequence,
    substr,
    xxhash64,
)

from textgate.functions.logic import any_of, alias_columns
from textgate.functions.text import char_count, digest, has_content
from textgate.operators.joins import join_groups
from textgate.sources.scratch import MaterializedTable, materialize

# Up to this total size, canaries are inlined as literals and checked against every value.
INLINE_CANARY_BYTES = 8192
# Above that, each canary is indexed by one byte window, using the largest of these sizes that fits.
WINDOW_BYTES = (1, 4, 16)


class ScanTarget(NamedTuple):
    """A table and the fields to scan for leaked text.

    Attributes:
        table: The DataFrame to scan.
        key: The columns that uniquely identify a row.
        values: An array of the strings to search in each row.
    """

    table: DataFrame
    key: Sequence[str]
    values: Column


def service_scan_targets(
    log: DataFrame, starts: DataFrame, scrapes: DataFrame, runs: DataFrame
) -> dict[str, ScanTarget]:
    """Return a scan target for every free-text field written by the service and training runs."""
    scrape_key = [
        "target_id",
        "scraped_at",
        "metric",
        "endpoint",
        "method",
        "status",
        "le_ms",
    ]
    return {
        "request_log.endpoint": ScanTarget(log, ["request_id"], array("endpoint")),
        "request_log.message": ScanTarget(log, ["request_id"], array("message")),
        "instance_starts.message": ScanTarget(
            starts, ["instance_id"], array("message")
        ),
        "metric_scrapes.endpoint": ScanTarget(scrapes, scrape_key, array("endpoint")),
        "training_runs.params": ScanTarget(
            runs, ["run_id"], concat("params.name", "params.content")
        ),
        "training_runs.tags": ScanTarget(
            runs, ["run_id"], concat("tags.name", "tags.content")
        ),
    }


def canary_scan(
    requests: DataFrame,
    targets: Mapping[str, ScanTarget],
    inline_bytes: int = INLINE_CANARY_BYTES,
) -> DataFrame:
    """Count the rows that contain a full canary text in each target. Targets with no hits pass."""
    canary_requests = requests.filter(col("is_canary") & has_content("text"))
    canaries = materialize(
        canary_requests.select(col("text").alias("canary")).distinct(), "canaries"
    )
    target_values = {
        name: target.table.select(*target.key, explode(target.values).alias("value"))
        for name, target in targets.items()
    }
    if canaries.size <= inline_bytes:
        has_canary = any_of(
            col("value").contains(row.canary) for row in canaries.frame.collect()
        )
        hits = {name: df.filter(has_canary) for name, df in target_values.items()}
    else:
        all_values = reduce(
            DataFrame.union, (df.select("value") for df in target_values.values())
        )
        leaks = materialize(
            _filter_containing_canaries(all_values.distinct(), canaries),
            "leaking-values",
        )
        hits = {
            name: df.join(leaks.for_join(), "value")
            for name, df in target_values.items()
        }
    hit_counts = (
        hits[name]
        .select(*target.key)
        .distinct()
        .agg(*alias_columns(place=lit(name), hits=count("*")))
        for name, target in targets.items()
    )
    return reduce(DataFrame.union, hit_counts).withColumn("passed", col("hits") == 0)


def echoed_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Find requests whose full text appears in their own log message.

    Returns:
        request_id, ts, instance_id, status, is_canary, characters.
    """
    request_texts = requests.filter(has_content("text")).dropDuplicates(["request_id"])
    log_messages = log.filter(col("message").isNotNull()).dropDuplicates(["request_id"])
    return (
        log_messages.join(request_texts, "request_id")
        .filter(contains("message", "text"))
        .withColumn("characters", char_count("text"))
        .select("request_id", "ts", "instance_id", "status", "is_canary", "characters")
    )


def _filter_containing_canaries(
    values: DataFrame, canaries: MaterializedTable
) -> DataFrame:
    """Return values that contain a canary, using equi-joins to scale to any number of canaries.

    Each byte window of a value is looked up in the canary index, and only the resulting
    candidates are verified with a full substring match.
    """
    values = materialize(
        values.withColumn("value_key", digest("value")), "values"
    ).frame
    keyed_canaries = canaries.frame.withColumn("canary_key", digest("canary"))
    canary_index = _build_canary_index(keyed_canaries)
    values_with_size = values.withColumn(
        "size", explode(lit(sorted(canary_index.totals["sizes"])))
    )
    return (
        _explode_byte_windows(values_with_size, "value")
        .join(canary_index.for_join(), ["size", "window"])
        .select("value_key", "canary_key")
        .distinct()
        .join(keyed_canaries, "canary_key")
        .join(values, "value_key")
        .filter(contains("value", "canary"))
        .select("value")
        .distinct()
    )


def _build_canary_index(canaries: DataFrame) -> MaterializedTable:
    """Index each canary by its rarest byte window to avoid excess candidates from common prefixes."""
    window_size = array_max(
        F.filter(lit(list(WINDOW_BYTES)), lambda n: n <= octet_length("canary"))
    )
    windows = _explode_byte_windows(canaries.withColumn("size", window_size), "canary")
    window_counts = materialize(windows.groupBy("window").count(), "windows")
    rarest_windows = (
        join_groups(windows, window_counts, "window", size="count", salt="canary_key")
        .groupBy("canary_key", "size")
        .agg(min_by("window", "count").alias("window"))
    )
    return materialize(rarest_windows, "anchors", sizes=collect_set("size"))


def _explode_byte_windows(df: DataFrame, text_col: str) -> DataFrame:
    """Return `<text_col>_key`, `size` and a `window` hash for each sliding window of `size` bytes."""
    last_start = octet_length("bytes") - col("size") + 1
    window_hash = xxhash64(substr("bytes", "start", "size"))
    return (
        df.withColumn("bytes", col(text_col).cast("binary"))
        .filter(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select(f"{text_col}_key", "size", window_hash.alias("window"))
    )
