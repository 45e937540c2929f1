"""End-to-end query tests on small synthetic tables with hand-computed expected results.

In the gate tests, one row passes and every other row fails exactly one condition.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.brute_force import CLASSES
from tests.samples import make_corpus, table
from textgate.queries.catalog import discover_queries

NOON = datetime(2026, 3, 2, 12)
FILES = {"data/a.csv": b"rows", "models/v.bin": b"terms", "models/c.bin": b"trees"}
STORED_FILE_ROWS = [(path, content, NOON) for path, content in FILES.items()]
DATA, TERMS, TREES = (hashlib.md5(content).hexdigest() for content in FILES.values())
WRONG_HASH = "0" * 32
YES, NO = True, False


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on given tables. Complaint labels cycle low, medium, high."""

    def run_query(query_name, complaints=(), **tables):
        dataframes = {name: table(spark, name, rows) for name, rows in tables.items()}
        for name, df in (
            dataframes | {"complaints": make_corpus(spark, complaints)}
        ).items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        rows = discover_queries()[query_name](spark, str(tmp_path)).collect()
        return sorted(
            tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in rows
        )

    return run_query


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def make_training_run(
    run_id, status="finished", data=DATA, terms=TERMS, trees=TREES, tags=None
):
    return (
        run_id,
        NOON,
        status,
        data,
        "models/v.bin",
        terms,
        "models/c.bin",
        trees,
        None,
        tags,
    )


def predicted(
    run_id, labels, runtime="native", model="forest", alpha=0.0, held_out="test"
):
    return [
        (run_id, model, runtime, alpha, held_out, i, label)
        for i, label in enumerate(labels)
    ]


def test_evaluate_promotion_gates(answer):
    runs = [
        make_training_run(1, data=DATA.upper()),
        make_training_run(2, data=TERMS),
        *(make_training_run(run_id) for run_id in (3, 4, 5, 6)),
        make_training_run(7, trees=WRONG_HASH),
        make_training_run(8, status="failed"),
    ]
    predictions = dict.fromkeys(product(range(1, 9), ("native", "exported")), CLASSES)
    predictions[3, "native"] = predictions[3, "exported"] = predictions[
        4, "exported"
    ] = ["high"] * 3
    latencies = {
        (1, run_id, harness, variant): 100 if variant == "original" else 90
        for run_id, harness, variant in product(
            range(1, 9), ("in_process", "http"), ("original", "exported")
        )
    }
    # In run 5 each variant passes under one harness only. Run 6 has a later, incomplete session.
    latencies |= {(1, 5, "http", "exported"): 100, (1, 5, "http", "pruned"): 90}
    latencies |= {(2, 6, "http", "original"): 100, (2, 6, "http", "exported"): 90}
    assert answer(
        "promotion_gates",
        complaints="abc",
        training_runs=runs,
        stored_files=STORED_FILE_ROWS,
        run_predictions=[
            row
            for (run_id, runtime), labels in predictions.items()
            for row in predicted(run_id, labels, runtime)
        ],
        bench_timings=[
            (*series_key, 21, 0, "m", 1, latency_us)
            for series_key, latency_us in latencies.items()
        ],
    ) == [
        (1, YES, YES, YES, YES, YES, YES),
        (2, NO, YES, YES, YES, YES, NO),
        (3, YES, NO, YES, YES, YES, NO),
        (4, YES, YES, NO, YES, YES, NO),
        (5, YES, YES, YES, NO, YES, NO),
        (6, YES, YES, YES, NO, YES, NO),
        (7, YES, YES, YES, YES, NO, NO),
        (8, YES, YES, YES, YES, YES, NO),
    ]


def test_check_bundle_integrity(answer):
    versions = [
        (1, 1, NOON, DATA, TERMS.upper(), TREES, None),
        (2, 9, NOON, DATA, TERMS, TREES, None),
        (3, 1, NOON, None, TERMS, TREES, None),
        (4, 1, NOON, DATA, WRONG_HASH, TREES, None),
        (5, 2, NOON, DATA, TERMS, WRONG_HASH, None),
    ]
    runs = [make_training_run(1), make_training_run(2, trees=WRONG_HASH)]
    assert answer(
        "bundle_integrity",
        model_versions=versions,
        training_runs=runs,
        stored_files=STORED_FILE_ROWS,
    ) == [
        (1, 1, YES, YES, YES, YES, YES),
        (2, 9, NO, NO, NO, NO, NO),
        (3, 1, YES, NO, YES, YES, NO),
        (4, 1, YES, YES, NO, YES, NO),
        (5, 2, YES, YES, YES, NO, NO),
    ]


VERSIONS = [
    (1, 1, NOON, DATA, TERMS, TREES, [minutes_after_noon(0), minutes_after_noon(200)]),
    (2, 2, NOON, DATA, TERMS, TREES, [minutes_after_noon(100), None]),
]


def make_request(
    request_id, minute, instance_id, version, message=None, endpoint="/predict"
):
    return (
        request_id,
        minutes_after_noon(minute),
        minutes_after_noon(minute),
        instance_id,
        endpoint,
        "POST",
        200,
        1.0,
        version,
        message,
    )


def test_audit_served_versions(answer):
    starts = [
        (
            instance_id,
            minutes_after_noon(0),
            minutes_after_noon(5),
            1,
            1,
            TERMS,
            TREES,
            None,
        )
        for instance_id in (1, 1, 2, 3)
    ]
    starts += [
        (4, minutes_after_noon(100), minutes_after_noon(100), 1, 1, TERMS, TREES, None)
    ]
    starts += [
        (5, minutes_after_noon(0), minutes_after_noon(5), 1, 1, TERMS, WRONG_HASH, None)
    ]
    log = [make_request(1, 5, 1, 1)] * 2 + [
        make_request(2, 150, 1, None),
        make_request(3, 4, 2, 1),
    ]
    log += [
        make_request(4, 9, 3, 2),
        make_request(5, 150, 4, 1),
        make_request(6, 9, 5, 1),
        make_request(7, 9, 6, 1),
    ]
    assert answer(
        "served_version_audit",
        request_log=log,
        instance_starts=starts,
        model_versions=VERSIONS,
    ) == [
        (1, 2, 1, 0, 0, YES, YES, YES),
        (2, 1, 1, 1, 0, YES, YES, NO),
        (3, 1, 1, 0, 1, YES, YES, NO),
        (4, 1, 1, 0, 0, NO, YES, NO),
        (5, 1, 1, 0, 0, YES, NO, NO),
        (6, 1, None, 1, 1, NO, NO, NO),
    ]


def test_summarize_stale_version_traffic(answer):
    log = [
        make_request(1, -1, 1, 2),
        make_request(2, 99, 1, 1),
        make_request(3, 100, 1, 1),
        make_request(3, 100, 1, 1),
    ]
    log += [
        make_request(4, 120, 1, 1),
        make_request(5, 130, 2, 2),
        make_request(6, 140, 3, None),
    ]
    assert answer(
        "stale_version_traffic", request_log=log, model_versions=VERSIONS
    ) == [
        (minutes_after_noon(0), minutes_after_noon(100), 1, 1, 0, 0, None),
        (
            minutes_after_noon(100),
            minutes_after_noon(200),
            2,
            3,
            2,
            1,
            minutes_after_noon(120),
        ),
        (minutes_after_noon(200), None, 1, 0, 0, 0, None),
    ]


def make_metric_series(
    values, metric="requests_total", endpoint="/predict", status=None, bound=None
):
    """Build the rows of one metric series, scraped every 15 minutes starting at noon."""
    series_key = (metric, endpoint, "POST", status, bound)
    return [
        (1, minutes_after_noon(15 * i), *series_key, value)
        for i, value in enumerate(values)
    ]


def test_scraped_request_rates(answer):
    # The counter rises by 5, misses a scrape, then resets and reaches 3. It is flat in hour two.
    scrapes = make_metric_series(
        [10, 15, None, 3, 3], status=200
    ) * 2 + make_metric_series([0, 2], status=400)
    assert answer("scraped_request_rates", metric_scrapes=scrapes) == [
        (minutes_after_noon(0), "/predict", "POST", 10, 2, 0.2),
        (minutes_after_noon(60), "/predict", "POST", 0, 0, None),
    ]


def test_scraped_latency_p95(answer):
    increases = {
        "/between": {10: 90, 50: 100, None: 100},
        "/beyond": {10: 1, 50: 2, None: 100},
        "/first": {10: 100, None: 100},
        "/idle": {10: 0, None: 0},
        "/unbounded": {None: 4},
    }
    scrapes = [
        row
        for endpoint, buckets in increases.items()
        for bound, count in buckets.items()
        for row in make_metric_series(
            [7, 7 + count], "latency_bucket", endpoint, bound=bound
        )
    ]
    assert answer("scraped_latency_p95", metric_scrapes=scrapes) == [
        (NOON, "/between", "POST", 100, 30.0),
        (NOON, "/beyond", "POST", 100, 50.0),
        (NOON, "/first", "POST", 100, 9.5),
        (NOON, "/unbounded", "POST", 4, None),
    ]


def test_benchmark_protocol_check(answer):
    def make_timings(
        variant, start_index=1, harness="http", last_call=(0, "m", 1, 100)
    ):
        calls = [
            (call_index, 0, "m", 1, 100) for call_index in range(start_index, 220)
        ] + [(220, *last_call)]
        return [(1, 1, harness, variant, *call) for call in calls]

    timings = [
        *make_timings("original") * 2,
        *make_timings("original", harness="other"),
        *make_timings("cold", start_index=2),
        *make_timings("failed", last_call=(0, "m", 1, None)),
        *make_timings("moved", last_call=(0, None, 1, 100)),
        *make_timings("parallel", last_call=(0, "m", 2, 100)),
        *make_timings("resampled", last_call=(1, "m", 1, 100)),
    ]
    assert [
        row[2:] for row in answer("benchmark_protocol_check", bench_timings=timings)
    ] == [
        ("http", "cold", 19, 200, YES, YES, YES, NO),
        ("http", "failed", 20, 199, YES, YES, YES, NO),
        ("http", "moved", 20, 200, YES, NO, YES, NO),
        ("http", "original", 20, 200, YES, YES, YES, YES),
        ("http", "parallel", 20, 200, NO, YES, YES, NO),
        ("http", "resampled", 20, 200, YES, YES, NO, NO),
        ("other", "original", 20, 200, YES, YES, YES, NO),
    ]


def test_prediction_parity(answer):
    exported_labels = {
        1: ["low", None],
        2: ["LOW", "low"],
        3: ["low"],
        4: ["low", None, "high"],
    }
    rows = [
        row
        for run_id in exported_labels
        for row in predicted(run_id, ["low", None]) * 2
    ]
    rows += [
        row
        for run_id, labels in exported_labels.items()
        for row in predicted(run_id, labels, "exported")
    ]
    assert answer("prediction_parity", run_predictions=rows) == [
        (1, "forest", 2, 0, 0, 0, YES),
        (2, "forest", 2, 2, 0, 0, NO),
        (3, "forest", 2, 0, 1, 0, NO),
        (4, "forest", 3, 0, 0, 1, NO),
    ]


def test_select_pruned_model(answer):
    candidates = {
        "forest": (0.0, CLASSES),
        "pruned_1": (0.1, ["low", "medium", "low"]),
        "pruned_2": (0.2, ["low", "medium", "medium"]),
        "pruned_3": (0.3, ["low"] * 3),
    }
    rows = [(1, "pruned_1", "native", 0.1, "test", 3, "low")]
    for model, (alpha, labels) in candidates.items():
        rows += predicted(1, labels, model=model, alpha=alpha, held_out="validation")
    assert answer("pruning_choice", complaints="abcd", run_predictions=rows) == [
        (1, "forest", 0.0, 3, 1.0, NO, NO),
        (1, "pruned_1", 0.1, 3, 0.5556, NO, YES),
        (1, "pruned_2", 0.2, 3, 0.5556, YES, NO),
        (1, "pruned_3", 0.3, 3, 0.1667, NO, NO),
    ]


def test_quality_gate(answer):
    # Runs 1 and 2 trained on one "low" record. Run 3 has no training rows, so all classes tie at 0.
    rows = predicted(1, ["low", "medium", "low"]) * 2 + predicted(2, ["low"] * 3)
    rows += predicted(3, ["low", None, "HIGH", "low", "low"])
    assert answer("quality_gate", complaints="abcd", run_predictions=rows) == [
        (1, "forest", 3, "low", 0.5556, 0.1667, YES),
        (2, "forest", 3, "low", 0.1667, 0.1667, NO),
        (3, "forest", 2, "high", 1.0, 0.0, YES),
    ]


def test_provenance_check(answer):
    open_license = "CC BY 4.0"
    share_alike = "CC BY-SA 4.0"
    pointers = [
        (1, "data/a", None, 1, None, None, None, minutes_after_noon(0)),
        (
            0,
            "data/a",
            DATA,
            1,
            "site",
            "v1",
            [open_license, " ", None],
            minutes_after_noon(1),
        ),
        (2, "data/b", DATA, 1, " ", "v1", [open_license], NOON),
        (3, "data/c", DATA, 1, "site", None, [open_license], NOON),
        (4, "data/d", "", 1, "site", "v1", [open_license], NOON),
        (5, "data/e", DATA, 1, "site", "v1", [open_license, "other"], NOON),
        (6, "data/f", DATA, 1, "site", "v1", [share_alike, open_license], NOON),
        (7, "models/g", None, 1, None, None, None, NOON),
    ]
    assert answer("provenance_check", file_pointers=pointers) == [
        ("data/a", YES, YES, YES, open_license, NO, YES),
        ("data/b", NO, YES, YES, open_license, NO, NO),
        ("data/c", YES, NO, YES, open_license, NO, NO),
        ("data/d", YES, YES, NO, open_license, NO, NO),
        ("data/e", YES, YES, YES, None, YES, NO),
        ("data/f", YES, YES, YES, share_alike, YES, YES),
    ]


def make_leave_one_out_texts(first_codepoint, words=6):
    """Build texts that each omit one of several one-letter words, so all terms have equal weight."""
    letters = [chr(first_codepoint + offset) for offset in range(words)]
    return [
        " ".join(letter for letter in letters if letter != omitted)
        for omitted in letters
    ]


def test_template_families(answer):
    # Pairwise similarity is 0.83 (5 of 6 words) for the 7 texts and 0.91 (10 of 11) for the 12.
    texts = (
        make_leave_one_out_texts(ord("a"), words=7) * 2
        + make_leave_one_out_texts(ord("h"), words=12)
        + ["z", None]
    )
    assert answer("template_families", complaints=texts) == [(0, 14, 7, 21 * 4, 3)]


def test_long_text_near_duplicates(answer):
    texts = [
        ("a b " * 5000, "en"),
        ("B  A", "de"),
        ("c d", None),
        ("d c", None),
        ("a c", "en"),
    ]
    documents = [(i, text, label, None, None) for i, (text, label) in enumerate(texts)]
    documents += [(8, None, "en", None, None), (9, None, "en", None, None)]
    assert answer("long_text_near_duplicates", documents=documents) == [
        (0, 1, 1.0, NO),
        (2, 3, 1.0, YES),
    ]


@pytest.mark.parametrize(
    ("written", "hits"), [("see a.b*!", 1), ("see A.B* or aXbb", 0)]
)
def test_canary_scan(answer, written, hits):
    run = (
        *make_training_run(1)[:-2],
        [(written, None)],
        [("note", written), ("again", written)],
    )
    actual = answer(
        "canary_scan",
        score_requests=[
            (1, NOON, "a.b*", YES),
            (2, NOON, "see", NO),
            (3, NOON, " ", YES),
        ],
        request_log=[make_request(1, 0, 1, 1, message=written, endpoint=written)] * 2,
        instance_starts=[(1, NOON, None, None, None, None, None, written)],
        metric_scrapes=make_metric_series([1], endpoint=written),
        training_runs=[run],
    )
    scanned_columns = [
        "instance_starts.message",
        "metric_scrapes.endpoint",
        "request_log.endpoint",
    ]
    scanned_columns += [
        "request_log.message",
        "training_runs.params",
        "training_runs.tags",
    ]
    assert actual == [(column, hits, hits == 0) for column in scanned_columns]
