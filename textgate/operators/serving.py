"""Checks that the service ran the champion version from the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    least,
    sequence,
    struct,
    trunc,
    when,
)

from textgate.functions.logic import all_of, null_as_false, alias_columns, hashes_equal
from textgate.operators.joins import join_groups
from textgate.operators.release import MODEL_ARTIFACTS
from textgate.operators.traffic import deduplicate_requests
from textgate.sources.scratch import materialize


def get_champion_periods(versions: DataFrame) -> DataFrame:
    """Return `valid_from`, `valid_to` and `champion_version` for each period of the champion alias.

    If versions were promoted at the same time, the highest is champion. The last period has a null
    `valid_to`.
    """
    promotions = (
        versions.select("model_version", explode("promoted_at").alias("valid_from"))
        .filter(col("valid_from").isNotNull())
        .groupBy("valid_from")
        .agg(F.max("model_version").alias("champion_version"))
    )
    month = trunc("valid_from", "month")
    first_per_month = promotions.groupBy(month).agg(
        F.min("valid_from").alias("opening")
    )
    next_in_month = lead("valid_from").over(
        Window.partitionBy(month).orderBy("valid_from")
    )
    next_in_later_month = array_min(
        F.filter("openings", lambda ts: ts > col("valid_from"))
    )
    first_promotion_times = first_per_month.agg(collect_list("opening")).scalar()
    return promotions.withColumn("openings", first_promotion_times).select(
        "valid_from",
        coalesce(next_in_month, next_in_later_month).alias("valid_to"),
        "champion_version",
    )


def join_champion_as_of(
    events: DataFrame, ts_col: str, periods: DataFrame
) -> DataFrame:
    """Add `valid_from` and `champion_version` as of each event; null before the first promotion.

    The as-of join runs as an equi-join on month, against the few periods that overlap that month.
    """
    dated_events = events.withColumn("month", trunc(ts_col, "month"))
    monthly_counts = dated_events.groupBy("month").agg(count("*").alias("events"))
    start_month = trunc("valid_from", "month")
    end_month = greatest(start_month, least(trunc("valid_to", "month"), "last_month"))
    monthly_periods = (
        periods.withColumn("last_month", monthly_counts.select(F.max("month")).scalar())
        .withColumn(
            "month", explode(sequence(start_month, end_month, expr("INTERVAL 1 MONTH")))
        )
        .groupBy("month")
        .agg(collect_list(struct("valid_from", "champion_version")).alias("periods"))
        .join(monthly_counts, "month", "right")
    )
    active_period = array_max(
        F.filter("periods", lambda period: period.valid_from <= col(ts_col))
    )
    return (
        join_groups(
            dated_events,
            materialize(monthly_periods, "months"),
            "month",
            size="events",
            salt=ts_col,
        )
        .withColumn("current", active_period)
        .select(*events.columns, "current.*")
    )


def stale_version_traffic(log: DataFrame, versions: DataFrame) -> DataFrame:
    """Summarize the traffic served by non-champion versions during each champion period."""
    periods = materialize(get_champion_periods(versions), "periods").frame
    versioned_log = log.filter(col("model_version").isNotNull())
    is_stale = col("model_version") != col("champion_version")
    requests = deduplicate_requests(
        join_champion_as_of(versioned_log, "ts", periods),
        "valid_from",
        stale_instance=when(is_stale, col("instance_id")),
        stale_at=when(is_stale, col("ts")),
    )
    counts = {
        "requests": count("*"),
        "stale_requests": count("stale_at"),
        "stale_instances": count_distinct("stale_instance"),
    }
    traffic = requests.groupBy("valid_from").agg(
        *alias_columns(**counts, last_stale_at=F.max("stale_at"))
    )
    return periods.join(traffic, "valid_from", "left").fillna(0, list(counts))


def served_version_audit(
    log: DataFrame, starts: DataFrame, versions: DataFrame
) -> DataFrame:
    """Evaluate the service gate for each instance in the request log.

    An instance passes if it loaded the champion with the registered checksums, served no requests
    before loading, and never reported another version.
    """
    line_counts = log.groupBy("instance_id").agg(count("*").alias("lines"))
    instances = materialize(
        line_counts.join(
            _audit_instance_starts(starts, versions), "instance_id", "left"
        ),
        "instances",
    )
    requests = deduplicate_requests(log, "instance_id", "ts", "model_version")
    version = col("model_version")
    violation_counts = {
        "before_load": count_if(~null_as_false(col("ts") >= col("loaded_at"))),
        "wrong_version": count(version) - count_if(version == col("loaded_version")),
    }
    flags = {
        name: null_as_false(bool_and(name)) for name in ("loaded_champion", "bundle_ok")
    }
    passed = all_of(flags.values()) & (sum(violation_counts.values()) == 0)
    return (
        join_groups(requests, instances, "instance_id", size="lines", salt="request_id")
        .groupBy("instance_id")
        .agg(
            *alias_columns(requests=count("*"), loaded_version=F.max("loaded_version")),
            *alias_columns(**violation_counts, **flags, passed=passed),
        )
    )


def _audit_instance_starts(starts: DataFrame, versions: DataFrame) -> DataFrame:
    checksum_cols = [f"{name}_md5" for name in MODEL_ARTIFACTS]
    version_tags = versions.select(
        "model_version", struct("run_id", *checksum_cols).alias("tags")
    )
    bundle_ok = (col("run_id") == col("tags.run_id")) & all_of(
        hashes_equal(name, col("tags")[name]) for name in checksum_cols
    )
    return (
        join_champion_as_of(starts, "started_at", get_champion_periods(versions))
        .join(version_tags, "model_version", "left")
        .select(
            "instance_id",
            "loaded_at",
            col("model_version").alias("loaded_version"),
            (col("model_version") == col("champion_version")).alias("loaded_champion"),
            bundle_ok.alias("bundle_ok"),
        )
        .distinct()
    )
