"""Service monitoring queries: traffic, latency, served model versions and privacy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textgate.operators import privacy, scrapes, serving, traffic
from textgate.plans.tracking import publish_service_health
from textgate.queries.sql_parts import (
    BOUNDED_ENDPOINT,
    LATENCY_BOUNDS,
    DISTINCT_REQUESTS,
    has_content,
)
from textgate.sources.scratch import new_scratch_path
from textgate.sources.tables import read_table, read_tables

CHAMPION_PERIODS = """(
    SELECT moment AS valid_from, lead(moment) OVER (ORDER BY moment) AS valid_to,
           max(model_version) AS champion_version
    FROM (SELECT model_version, unnest(promoted_at) AS moment FROM model_versions)
    WHERE moment IS NOT NULL GROUP BY moment)"""
COUNTER_INCREASES = """(
    SELECT *, date_trunc('hour', scraped_at) AS window_start,
           if(reading < previous, reading, reading - previous) AS increase
    FROM (SELECT *, lag(reading) OVER (
              PARTITION BY metric, target_id, endpoint, method, status, le_ms ORDER BY scraped_at)
              AS previous
          FROM (SELECT DISTINCT * FROM metric_scrapes WHERE reading IS NOT NULL))
    WHERE previous IS NOT NULL)"""


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the text of each scoring request is valid for classification."""
    return traffic.validate_inputs(read_table(spark, data_dir, "score_requests"))


VALIDATE_INPUTS_SQL = f"""
    SELECT DISTINCT request_id, length(text) AS characters, reason IS NULL AS valid, reason
    FROM (SELECT *, CASE WHEN NOT {has_content("text")} THEN 'empty'
                         WHEN length(text) > 5000 THEN 'too_long' END AS reason
          FROM score_requests)"""


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request volume, error rate and p95 latency."""
    request_log = read_table(spark, data_dir, "request_log")
    return publish_service_health(request_log, new_scratch_path(spark, "panels"))


SERVICE_HEALTH_SQL = f"""
    SELECT date_trunc('hour', ts) AS window_start, count(*) AS requests,
           count(*) FILTER (status >= 400) AS errors, errors / requests AS error_rate,
           quantile_cont(latency_ms, 0.95) AS p95_ms
    FROM {DISTINCT_REQUESTS} GROUP BY window_start"""


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by endpoint, method and status."""
    return traffic.count_requests(read_table(spark, data_dir, "request_log"))


REQUEST_COUNTS_SQL = f"""
    SELECT {BOUNDED_ENDPOINT} AS endpoint, method, status, count(*) AS requests
    FROM {DISTINCT_REQUESTS} GROUP BY ALL"""


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative latency histogram by endpoint and method."""
    return traffic.latency_histogram(read_table(spark, data_dir, "request_log"))


LATENCY_HISTOGRAM_SQL = f"""
    SELECT {BOUNDED_ENDPOINT} AS endpoint, method, upper_bound,
           count(*) FILTER (latency_ms <= upper_bound::DOUBLE) AS requests
    FROM (SELECT *, unnest({LATENCY_BOUNDS}) AS upper_bound FROM {DISTINCT_REQUESTS})
    WHERE latency_ms IS NOT NULL GROUP BY ALL"""


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and p95 prediction latency per model version."""
    return traffic.estimate_latency_percentiles(
        read_table(spark, data_dir, "request_log")
    )


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily metric series cardinality for raw and bounded endpoint labels."""
    return traffic.estimate_label_cardinality(
        read_table(spark, data_dir, "request_log")
    )


def scraped_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request volume and error rate from scraped metrics."""
    return scrapes.compute_request_rates(read_table(spark, data_dir, "metric_scrapes"))


SCRAPED_REQUEST_RATES_SQL = f"""
    SELECT window_start, endpoint, method, sum(increase)::BIGINT AS requests,
           sum(if(status >= 400, increase, 0))::BIGINT AS errors,
           errors / nullif(requests, 0) AS error_rate
    FROM {COUNTER_INCREASES} WHERE metric = 'requests_total' GROUP BY 1, 2, 3"""


def scraped_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly p95 latency from scraped histogram buckets."""
    return scrapes.compute_latency_percentile(
        read_table(spark, data_dir, "metric_scrapes")
    )


SCRAPED_LATENCY_P95_SQL = f"""
    WITH buckets AS (
        SELECT window_start, endpoint, method, le_ms, sum(increase)::BIGINT AS total
        FROM {COUNTER_INCREASES} WHERE metric = 'latency_bucket' GROUP BY ALL),
    panels AS (
        SELECT window_start, endpoint, method, max(total) FILTER (le_ms IS NULL) AS requests,
               list(le_ms ORDER BY le_ms) FILTER (le_ms IS NOT NULL) AS bounds,
               list(total ORDER BY le_ms) FILTER (le_ms IS NOT NULL) AS totals
        FROM buckets GROUP BY ALL),
    located AS (
        SELECT *, list_position([100 * x >= 95 * requests FOR x IN totals], true) AS i,
               coalesce(bounds[i - 1], 0) AS low, coalesce(totals[i - 1], 0) AS below
        FROM panels WHERE requests > 0)
    SELECT window_start, endpoint, method, requests, coalesce(
        low + (bounds[i] - low) * (0.95 * requests - below) / (totals[i] - below),
        bounds[-1]) AS p95_ms
    FROM located"""


def served_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each instance loaded the champion model bundle and served only that version."""
    table_names = ("request_log", "instance_starts", "model_versions")
    return serving.served_version_audit(*read_tables(spark, data_dir, *table_names))


SERVED_VERSION_AUDIT_SQL = f"""
    SELECT instance_id, count(*) AS requests, s.model_version AS loaded_version,
           count(*) FILTER (loaded_at IS NULL OR ts < loaded_at) AS before_load,
           count(r.model_version) FILTER (r.model_version IS DISTINCT FROM s.model_version)
               AS wrong_version,
           bool_and(s.model_version = champion_version) IS TRUE AS loaded_champion,
           bool_and(s.run_id = v.run_id AND lower(s.vectorizer_md5) = lower(v.vectorizer_md5)
                    AND lower(s.classifier_md5) = lower(v.classifier_md5)) IS TRUE AS bundle_ok,
           loaded_champion AND bundle_ok AND before_load + wrong_version = 0 AS passed
    FROM {DISTINCT_REQUESTS} r LEFT JOIN (SELECT DISTINCT * FROM instance_starts) s USING (instance_id)
    LEFT JOIN model_versions v ON v.model_version = s.model_version
    LEFT JOIN {CHAMPION_PERIODS}
        ON started_at >= valid_from AND started_at < coalesce(valid_to, 'infinity')
    GROUP BY instance_id, s.model_version"""


def stale_version_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic served by non-champion versions during each champion period."""
    request_log, model_versions = read_tables(
        spark, data_dir, "request_log", "model_versions"
    )
    return serving.stale_version_traffic(request_log, model_versions)


STALE_VERSION_TRAFFIC_SQL = f"""
    SELECT valid_from, valid_to, champion_version, count(model_version) AS requests,
           count(*) FILTER (model_version <> champion_version) AS stale_requests,
           count(DISTINCT instance_id) FILTER (model_version <> champion_version)
               AS stale_instances,
           max(ts) FILTER (model_version <> champion_version) AS last_stale_at
    FROM {CHAMPION_PERIODS}
    LEFT JOIN {DISTINCT_REQUESTS} ON ts >= valid_from AND ts < coalesce(valid_to, 'infinity') GROUP BY ALL"""


def canary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan log and metadata fields for leaked canary text."""
    table_names = ("request_log", "instance_starts", "metric_scrapes", "training_runs")
    scan_targets = privacy.service_scan_targets(
        *read_tables(spark, data_dir, *table_names)
    )
    return privacy.canary_scan(
        read_table(spark, data_dir, "score_requests"), scan_targets
    )


CANARY_SCAN_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS place, count(*) AS hits, hits = 0 AS passed
    FROM (SELECT DISTINCT *, {values} AS searched FROM {table})
    WHERE EXISTS (FROM score_requests WHERE is_canary AND {has_content("text")}
                  AND list_bool_or([contains(x, text) FOR x IN searched]))"""
    for table, column, values in [
        ("request_log", "endpoint", "[endpoint]"),
        ("request_log", "message", "[message]"),
        ("instance_starts", "message", "[message]"),
        ("metric_scrapes", "endpoint", "[endpoint]"),
        ("training_runs", "params", "flatten([[x.name, x.content] FOR x IN params])"),
        ("training_runs", "tags", "flatten([[x.name, x.content] FOR x IN tags])"),
    ]
)


def request_text_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose text leaked into their own log message."""
    return privacy.echoed_requests(
        *read_tables(spark, data_dir, "score_requests", "request_log")
    )


REQUEST_TEXT_LEAKS_SQL = f"""
    SELECT DISTINCT request_id, ts, instance_id, status, is_canary, length(text) AS characters
    FROM score_requests JOIN request_log USING (request_id)
    WHERE {has_content("text")} AND contains(message, text)"""
