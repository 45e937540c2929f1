"""Streaming alerts for instances that change model version or leak request text into the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, row_number, struct

from textgate.functions.echoes import contains_fingerprint, stand_in
from textgate.functions.logic import alias_columns
from textgate.functions.text import has_content
from textgate.sources.keyed_table import KeyedTable
from textgate.streaming.runner import (
    StreamJob,
    StreamSettings,
    deduplicate_requests,
    start_foreach_batch_query,
    upsert_once,
)

VERSION_EVENT_KEY = ("instance_id", "model_version")
VERSION_EVENT_SCHEMA = (
    "instance_id bigint, model_version bigint, ts timestamp_ntz, request_id bigint"
)
VERSION_ALERT_SCHEMA = """
    instance_id bigint, versions bigint, first_version bigint, next_version bigint,
    changed_at timestamp_ntz"""
LEAK_ALERT_SCHEMA = """
    instance_id bigint, leaks bigint, canary_leaks bigint, first_ts timestamp_ntz,
    last_ts timestamp_ntz"""


def start_version_alerts(log: DataFrame, settings: StreamSettings) -> StreamJob:
    """Maintain `alerts`: one row per instance that has reported more than one model version.

    The state holds the earliest request per instance and version. A minimum is unaffected by
    duplicates and arrival order, so no deduplication is needed and late rows simply update it.
    """
    spark = log.sparkSession
    events = KeyedTable(
        spark, settings.path("sightings"), VERSION_EVENT_SCHEMA, VERSION_EVENT_KEY
    )
    alerts = KeyedTable(
        spark, settings.path("alerts"), VERSION_ALERT_SCHEMA, ["instance_id"]
    )
    first_seen = (
        log.filter(col("model_version").isNotNull())
        .groupBy(*VERSION_EVENT_KEY)
        .agg(F.min(struct("ts", "request_id")).alias("earliest"))
        .select(*VERSION_EVENT_KEY, "earliest.*")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_once(events, batch, batch_id)
        updated_ids = events.changes(batch_id).select("instance_id")
        history = events.read(before=batch_id + 1).join(
            updated_ids, "instance_id", "left_semi"
        )
        alerts.upsert(_build_version_alerts(history), batch_id)

    return StreamJob(
        start_foreach_batch_query(first_seen, write_batch, settings), alerts.read
    )


def start_leak_alerts(
    requests: DataFrame, log: DataFrame, settings: StreamSettings
) -> StreamJob:
    """Maintain `alerts`: one row per instance that has leaked a request's text into its log line.

    Either side of the join may arrive first and is buffered in checkpointed state: request text
    only as its length and hashes, but error messages in full. The checkpoint therefore needs the
    same access controls as the log. The alerts contain neither text nor messages.
    """
    increments, alerts = (
        KeyedTable(
            log.sparkSession, settings.path(name), LEAK_ALERT_SCHEMA, ["instance_id"]
        )
        for name in ("increments", "alerts")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_once(increments, _aggregate_leak_alerts(batch), batch_id)
        new_alerts = increments.changes(batch_id)
        existing_alerts = alerts.read(before=batch_id).join(
            new_alerts, "instance_id", "left_semi"
        )
        alerts.upsert(
            _aggregate_leak_alerts(existing_alerts.unionByName(new_alerts)), batch_id
        )

    leaks = _build_leak_alerts(requests, log, settings)
    return StreamJob(
        start_foreach_batch_query(leaks, write_batch, settings, mode="append"),
        alerts.read,
    )


def _build_leak_alerts(
    requests: DataFrame, log: DataFrame, settings: StreamSettings
) -> DataFrame:
    """Build one alert per leaked request. Only log lines with a message are kept in state."""
    fingerprints = requests.filter(has_content("text")).select(
        "request_id", "received_at", "is_canary", stand_in("text").alias("stand_in")
    )
    deduped_requests = deduplicate_requests(fingerprints, "received_at", settings)
    messages = log.select("request_id", "instance_id", "ts", "message").dropna(
        subset="message"
    )
    deduped_messages = deduplicate_requests(messages, "ts", settings)
    same_request = deduped_messages["request_id"] == deduped_requests["request_id"]
    is_leak = same_request & contains_fingerprint(col("message"), col("stand_in"))
    if settings.horizon is not None:
        max_delay = expr(f"INTERVAL {settings.horizon}")
        received_at = col("received_at_event")
        is_leak &= (col("ts_event") >= received_at - max_delay) & (
            col("ts_event") <= received_at + max_delay
        )
    return deduped_messages.join(deduped_requests, is_leak).select(
        "instance_id",
        *alias_columns(leaks=lit(1), canary_leaks=col("is_canary").cast("int")),
        *alias_columns(first_ts=col("ts"), last_ts=col("ts")),
    )


def _aggregate_leak_alerts(alerts: DataFrame) -> DataFrame:
    aggregates = alias_columns(
        leaks=F.sum("leaks"),
        canary_leaks=F.sum("canary_leaks"),
        first_ts=F.min("first_ts"),
        last_ts=F.max("last_ts"),
    )
    return alerts.groupBy("instance_id").agg(*aggregates)


def _build_version_alerts(events: DataFrame) -> DataFrame:
    """Build one alert per instance from its second model version, ordered by first-seen time."""
    instance_window = Window.partitionBy("instance_id")
    ordered_window = instance_window.orderBy("ts", "request_id")
    columns = alias_columns(
        versions=count("*").over(instance_window),
        first_version=lag("model_version").over(ordered_window),
        next_version=col("model_version"),
        changed_at=col("ts"),
        appearance=row_number().over(ordered_window),
    )
    return events.select("instance_id", *columns).filter(col("appearance") == 2)
