"""Streaming results are independent of arrival order, batching, duplicates and restarts."""

from __future__ import annotations

import random
import shutil
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql
from tests.samples import START_TIME, SYMPTOMS, EdgeCaseWarehouse, table
from textgate import BundleError
from textgate.functions.echoes import contains_fingerprint, stand_in
from textgate.model.registry import ModelRegistry
from textgate.queries import streams
from textgate.sources.tables import stream_table
from textgate.streaming.alerts import start_leak_alerts, start_version_alerts
from textgate.streaming.runner import StreamSettings
from textgate.streaming.scoring import start_scoring
from textgate.streaming.traffic import start_request_counts, start_service_health

LOG, REQUESTS = "request_log", "score_requests"
MONITORS = {
    "health": (start_service_health, [LOG], streams.SERVICE_HEALTH_STREAM_SQL),
    "counts": (start_request_counts, [LOG], streams.REQUEST_COUNTS_STREAM_SQL),
    "versions": (start_version_alerts, [LOG], streams.VERSION_CHANGE_STREAM_SQL),
    "leaks": (
        start_leak_alerts,
        [REQUESTS, LOG],
        streams.REQUEST_TEXT_LEAKS_STREAM_SQL,
    ),
}


def write_stream_batch(spark, data_dir, table_name, rows):
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        table(spark, table_name, rows).toArrow(), table_dir / f"{file_index}.parquet"
    )


@pytest.mark.parametrize("monitor", MONITORS)
def test_monitor_handles_out_of_order_rows_restart_and_batch_replay(
    spark, tmp_path, monitor
):
    start_monitor, table_names, expected_sql = MONITORS[monitor]
    warehouse = EdgeCaseWarehouse(seed=4)
    rows_by_table = {name: list(getattr(warehouse, name)()) for name in table_names}
    for rows in rows_by_table.values():
        warehouse.rng.shuffle(rows)

    def run_batches(batch_ids, output_dir):
        for name in table_names:
            for batch_id in batch_ids:
                write_stream_batch(
                    spark, tmp_path, name, rows_by_table[name][batch_id::3]
                )
        inputs = [
            stream_table(spark, tmp_path, name, files_per_batch=1)
            for name in table_names
        ]
        return start_monitor(*inputs, StreamSettings(str(output_dir))).finish()

    def ignore_last_commit(directory, _):
        return ["1", ".1.crc"] if directory.endswith("commits") else []

    run_batches([0, 1], tmp_path / "first")
    # Simulate a crash after a batch was written to the sink but before its checkpoint commit.
    shutil.copytree(tmp_path / "first", tmp_path / "resumed", ignore=ignore_last_commit)
    result = run_batches([2], tmp_path / "resumed")
    assert not result.isEmpty()
    assert_matches_sql(result, tmp_path, expected_sql)


def test_watermark_bounds_state_and_drops_only_late_rows(spark, tmp_path):
    def make_log_row(request_id, days):
        timestamp = START_TIME + timedelta(days=days)
        return (
            request_id,
            timestamp,
            timestamp,
            1,
            "/predict",
            "POST",
            200,
            1.0,
            1,
            None,
        )

    def run_batch(*rows):
        write_stream_batch(spark, tmp_path, LOG, rows)
        settings = StreamSettings(str(tmp_path / "out"), horizon="2 days")
        job = start_request_counts(stream_table(spark, tmp_path, LOG), settings)
        return job.finish().first().requests, job.query.lastProgress.stateOperators

    run_batch(make_log_row(1, 0), make_log_row(2, 0), make_log_row(3, 10))
    request_count, operators = run_batch(
        make_log_row(3, 10), make_log_row(4, 9), make_log_row(5, 1)
    )
    assert request_count == 4
    assert {operator.operatorName: operator.numRowsTotal for operator in operators}[
        "dedupe"
    ] == 2


def test_leak_alerts_match_rows_within_watermark(spark, tmp_path):
    write_stream_batch(
        spark, tmp_path, REQUESTS, [(1, START_TIME, SYMPTOMS[0], True)] * 2
    )
    write_stream_batch(
        spark,
        tmp_path,
        LOG,
        [(1, START_TIME, START_TIME, 5, "/", "POST", 500, 1.0, 1, SYMPTOMS[0])] * 2,
    )
    inputs = [stream_table(spark, tmp_path, name) for name in (REQUESTS, LOG)]
    alerts = start_leak_alerts(
        *inputs, StreamSettings(str(tmp_path / "out"), horizon="2 days")
    )
    assert alerts.finish().collect() == [(5, 1, 1, START_TIME, START_TIME)]


def detect_echoes(spark, pairs):
    df = spark.createDataFrame(pairs, "message string, text string")
    fingerprinted_df = df.withColumn("stand_in", stand_in("text")).repartition(1)
    rows = fingerprinted_df.select(
        "message", "text", contains_fingerprint(col("message"), col("stand_in"))
    ).collect()
    return {(message, text): is_match for message, text, is_match in rows}


def test_fingerprint_match_equals_substring_match(spark):
    rng = random.Random(1)

    def random_text(min_length, max_length):
        return "".join(rng.choices("aé🤒\0", k=rng.randint(min_length, max_length)))

    pairs = [(random_text(0, 12), random_text(1, 4)) for _ in range(500)]
    assert detect_echoes(spark, pairs) == {
        (message, text): text in message for message, text in pairs
    }


def test_fingerprint_search_runs_in_linear_time_on_long_text(spark):
    text = "ab" * 100_000 + "c"
    filler = "ab" * 100_000
    start_time = time.monotonic()
    matches = detect_echoes(spark, [(filler + text, text), (filler * 2, text)])
    assert matches == {(filler + text, text): True, (filler * 2, text): False}
    assert time.monotonic() - start_time < 30


def test_join_state_holds_no_raw_request_text(spark, tmp_path):
    write_stream_batch(spark, tmp_path, REQUESTS, [(1, START_TIME, SYMPTOMS[0], False)])
    write_stream_batch(
        spark,
        tmp_path,
        LOG,
        [(2, START_TIME, START_TIME, 5, "/", "POST", 500, 1.0, 1, "failed")],
    )
    inputs = [stream_table(spark, tmp_path, name) for name in (REQUESTS, LOG)]
    settings = StreamSettings(str(tmp_path / "out"))
    assert start_leak_alerts(*inputs, settings).finish().isEmpty()
    state_df = spark.read.format("statestore").load(
        settings.path("checkpoint"), joinSide="right"
    )
    (state_row,) = state_df.collect()
    assert state_row.value.request_id == 1 and SYMPTOMS[0] not in str(state_row)


def test_new_champion_is_served_only_after_restart(spark, small_bundle, tmp_path):
    registry = ModelRegistry(spark, tmp_path / "registry")

    def submit_requests(*request_ids):
        write_stream_batch(
            spark,
            tmp_path,
            REQUESTS,
            [(n, START_TIME, SYMPTOMS[n], False) for n in request_ids],
        )

    def start_job(interval=None):
        settings = StreamSettings(str(tmp_path / "out"), interval)
        return start_scoring(
            stream_table(spark, tmp_path, REQUESTS), registry, settings
        )

    submit_requests(0, 0)
    with pytest.raises(BundleError):
        start_job()
    registry.promote(
        registry.register_bundle(small_bundle, run_id=1, dataset_md5="0" * 32)
    )
    query = start_job(interval="100 milliseconds").query
    try:
        query.processAllAvailable()
        registry.promote(
            registry.register_bundle(small_bundle, run_id=2, dataset_md5="0" * 32)
        )
        submit_requests(0, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    submit_requests(0, 1, 2)
    predictions = [row[:3] for row in sorted(start_job().finish().collect())]
    assert predictions == [(0, "normal", 1), (1, "atencao", 1), (2, "urgente", 2)]
