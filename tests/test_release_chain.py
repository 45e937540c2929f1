"""End-to-end tests for training, optimization, promotion and scoring, with synthetic timings."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_no_text_leakage
from tests.samples import (
    SMALL_FOREST,
    START_TIME,
    SYMPTOMS,
    make_corpus,
    generate_words,
    table,
)
from tests.test_cli import run as command
from textgate import InputError
from textgate.model.bundle import load_bundle, restore_bundle
from textgate.model.registry import ModelRegistry
from textgate.model.run_log import RunLog, TrackingTables
from textgate.operators import benchmarks
from textgate.plans.export import track_run
from textgate.plans.optimization import optimize_and_benchmark
from textgate.plans.training import TrainingRun, train_and_evaluate

RUN_ID = 7


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    words = generate_words(rng, 60)
    return make_corpus(
        spark, [" ".join([text, *rng.sample(words, 6)]) for text in SYMPTOMS * 40]
    )


@pytest.fixture(scope="module")
def trained(corpus, tmp_path_factory):
    return train_and_evaluate(
        corpus, tmp_path_factory.mktemp("runs"), RUN_ID, settings=SMALL_FOREST
    )


def make_timings_df(spark, session=1, **latencies):
    rows = [
        (session, RUN_ID, harness, variant, call_index + 1, 0, "m", 1, latency)
        for harness, num_calls in (("in_process", 520), ("http", 220))
        for variant, latency in ({"original": 100} | latencies).items()
        for call_index in range(num_calls)
    ]
    return table(spark, "candidate_timings", rows)


def run_optimization(training_run, corpus, timings_df, work_dir):
    run_log = RunLog(corpus.sparkSession, work_dir / "log")
    return sorted(
        optimize_and_benchmark(
            training_run, corpus, timings_df, run_log, work_dir / "out"
        ).collect()
    )


def test_skips_pruning_when_export_is_faster_or_untimed(
    spark, trained, corpus, tmp_path
):
    timings_df = make_timings_df(spark, exported=95, pruned=50).union(
        make_timings_df(spark, 2, pruned=50)
    )
    faster, untimed = run_optimization(trained, corpus, timings_df, tmp_path)
    assert faster.nodes == load_bundle(spark, trained.bundle).nodes
    assert faster.model_f1 == trained.quality.model_f1
    assert (*faster[:3], *faster[6:]) == (
        1,
        RUN_ID,
        "exported",
        True,
        True,
        "faster",
        True,
        True,
    )
    assert (*untimed[:3], *untimed[8:]) == (
        2,
        RUN_ID,
        "exported",
        "untimed",
        False,
        False,
    )
    assert "pruned" not in (tmp_path / "out" / "variants.json").read_text()


def test_falls_back_to_pruned_model_when_export_has_no_gain(
    spark, trained, corpus, tmp_path
):
    timings_df = make_timings_df(spark, exported=96, pruned=50).union(
        make_timings_df(spark, 2, exported=90, pruned=50)
    )
    exported, pruned, next_session = run_optimization(
        trained, corpus, timings_df, tmp_path
    )
    assert exported[6:] == (True, True, "no_gain", True, False)
    assert pruned.passed and pruned.nodes < exported.nodes == next_session.nodes
    latencies_df = spark.read.parquet(str(tmp_path / "out" / "latencies")).filter(
        "harness = 'http'"
    )
    assert [row.median_us for row in sorted(latencies_df.collect())] == [
        96,
        100,
        50,
        90,
        100,
    ]
    assert_no_text_leakage(tmp_path / "out", corpus)


def test_session_evaluation_checks_both_harnesses_and_protocol(spark):
    drop_conditions = {
        1: "false",
        2: "variant = 'exported' AND harness = 'http'",
        3: "variant = 'original' AND harness = 'http' AND call_no > 20",
        4: "variant = 'original' AND call_no = 300",
        5: "variant = 'pruned' AND call_no = 3",
    }
    timings_df = make_timings_df(spark, exported=90, pruned=99)
    for session, condition in drop_conditions.items():
        timings_df = timings_df.union(
            make_timings_df(spark, session, exported=90, pruned=99).filter(
                f"NOT ({condition})"
            )
        )
    gate_df = benchmarks.latency_gate(benchmarks.latency_summary(timings_df))
    protocol_df = benchmarks.check_protocol(timings_df)
    results = sorted(
        benchmarks.evaluate_sessions(
            gate_df, protocol_df, ["exported", "pruned"]
        ).collect()
    )
    assert [
        exported[3:] + pruned[3:]
        for exported, pruned in zip(results[::2], results[1::2])
    ] == [
        ("faster", True, "no_gain", True),
        ("untimed", False, "no_gain", True),
        ("untimed", False, "untimed", False),
        ("faster", False, "no_gain", False),
        ("faster", True, "no_gain", False),
    ]


def test_rejects_missing_run_and_mismatched_corpus(spark, trained, corpus, tmp_path):
    with pytest.raises(InputError, match="no finished training run"):
        TrainingRun.open(spark, tmp_path, RUN_ID)
    with pytest.raises(InputError, match="not the one that run 7"):
        trained.dataset(corpus.filter(col("row_pos") > 0))


def test_reads_run_dataset_without_shuffle(trained, corpus, no_broadcasts, capsys):
    dataset_df = trained.dataset(corpus)
    dataset_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    split_by_pos = dict(trained.predictions.select("row_pos", "split").collect())
    records = corpus.select("row_pos", "urgency", "patient_text_en").collect()
    expected = [
        (*row, split_by_pos[row.row_pos])
        for row in records
        if row.row_pos in split_by_pos
    ]
    assert expected and sorted(dataset_df.collect()) == sorted(expected)


def test_track_run_is_idempotent(spark, trained, corpus, tmp_path):
    existing_tables = TrackingTables(
        table(spark, "training_runs", [(1, START_TIME, "failed", *[None] * 7)]),
        table(spark, "stored_files", [("models/1.bin", b"opaque", START_TIME)]),
        table(
            spark,
            "run_predictions",
            [(1, "forest", "native", 0.0, "test", 0, "medium")],
        ),
    )
    run_log = RunLog(spark, tmp_path / "log")
    timings_df = make_timings_df(spark, exported=90)
    first_rows, rerun_rows = (
        sorted(
            track_run(
                trained, corpus, run_log, existing_tables, timings_df, tmp_path / name
            ).collect()
        )
        for name in ("first", "again")
    )
    split_assignments = [
        (row.split, row.row_pos) for row in trained.predictions.collect()
    ]
    expected = [("native", *row) for row in split_assignments if row[0] != "train"]
    expected += [("exported", *row) for row in split_assignments if row[0] == "test"]
    assert first_rows == rerun_rows
    assert [(row.runtime, row.held_out, row.row_pos) for row in first_rows] == sorted(
        expected
    )
    assert {row[-3:] for row in first_rows} == {(True, True, True)}

    def read_output(name):
        return sorted(spark.read.parquet(str(tmp_path / "again" / name)).collect())

    assert read_output("promotion_gates") == [(1, *[False] * 6), (RUN_ID, *[True] * 6)]
    assert len(read_output("run_predictions")) == len(first_rows) + 1
    existing_file, *archives = read_output("stored_files")
    restored = restore_bundle(
        spark, [file.content for file in archives], tmp_path / "restored"
    )
    assert (
        existing_file.content == b"opaque"
        and load_bundle(spark, restored).settings == SMALL_FOREST
    )
    assert_no_text_leakage(tmp_path / "again", corpus)


def test_train_optimize_promote_and_score_end_to_end(spark, corpus, tmp_path):
    def write_input(name, df):
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")

    for name in (*TrackingTables._fields, "model_versions", "bench_timings"):
        write_input(name, table(spark, name, []))
    write_input("complaints", corpus)
    write_input(
        "score_requests",
        table(spark, "score_requests", [(1, START_TIME, SYMPTOMS[2], False)]),
    )
    data_args = ("--data", tmp_path)
    registry_args = ("--registry", tmp_path / "registry")
    run_args = (*data_args, "--out", tmp_path / "runs", "--run-id", RUN_ID)

    assert (
        command(
            spark, "train", *run_args, "--forest", '{"trees": 8, "feature_share": 0.5}'
        )
        == 0
    )
    assert command(spark, "optimize", *run_args) == 1
    write_input("candidate_timings", make_timings_df(spark, exported=100, pruned=80))
    assert command(spark, "optimize", *run_args) == 0
    assert (
        command(
            spark, "promote", *data_args, *registry_args, "--runs", tmp_path / "runs"
        )
        == 0
    )
    assert (
        command(
            spark, "score", *data_args, *registry_args, "--out", tmp_path / "scores"
        )
        == 0
    )

    results = spark.read.parquet(str(tmp_path / "scores" / "results")).collect()
    assert results == [(1, "urgente", 1, None)]
    assert (
        ModelRegistry(spark, registry_args[1]).load_champion().classifier.settings.trees
        < 8
    )
