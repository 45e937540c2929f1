"""Queries for training, experiments, the model lifecycle and scoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from textgate.model.registry import ModelRegistry
from textgate.model.run_log import RunLog, TrackingTables
from textgate.plans import (
    experiments,
    export,
    optimization,
    promotion,
    scoring,
    training,
)
from textgate.plans.lifecycle import LifecycleRun
from textgate.queries.corpus import export_corpus
from textgate.sources.scratch import new_scratch_path
from textgate.sources.tables import read_corpus, read_table, read_tables, stream_table
from textgate.streaming.runner import StreamSettings
from textgate.streaming.scoring import start_scoring

# Each query starts from an empty directory, so run IDs start at 1.
RUN_ID = 1


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the publisher's split and return its test predictions."""
    return training.train_on_given_split(
        read_corpus(spark, data_dir), new_scratch_path(spark, "model")
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leakage-free split with random forest and baseline test predictions."""
    corpus = read_corpus(spark, data_dir)
    return training.train_and_evaluate(
        corpus, new_scratch_path(spark, "runs"), RUN_ID
    ).predictions


def model_reload_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test record's prediction before and after saving and reloading the model."""
    return training.check_reload_parity(
        read_corpus(spark, data_dir), new_scratch_path(spark, "parity")
    )


def select_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the full forest and three pruned candidates, selecting one on the validation set."""
    corpus = read_corpus(spark, data_dir)
    return optimization.select_complexity(corpus, new_scratch_path(spark, "pruning"))


def optimize_and_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new model's quality, parity and latency gate results per benchmark session."""
    corpus = read_corpus(spark, data_dir)
    timings = read_table(spark, data_dir, "candidate_timings")
    run_id = timings.agg(coalesce(F.max("run_id"), lit(RUN_ID))).first()[0]
    run = training.train_and_evaluate(corpus, new_scratch_path(spark, "runs"), run_id)
    run_log = RunLog(spark, new_scratch_path(spark, "run-log"))
    output_path = run.folder.path("optimization")
    return optimization.optimize_and_benchmark(
        run, corpus, timings, run_log, output_path
    )


def track_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track a new training run and return its logged predictions with the per-run gate results."""
    corpus = read_corpus(spark, data_dir)
    timings = read_table(spark, data_dir, "bench_timings")
    run = _train_new_run(spark, data_dir)
    run_log = RunLog(spark, new_scratch_path(spark, "run-log"))
    history = TrackingTables.read(spark, data_dir)
    return export.track_run(
        run, corpus, run_log, history, timings, new_scratch_path(spark, "tracking")
    )


def label_term_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics with and without the label terms."""
    corpus = read_corpus(spark, data_dir)
    return experiments.ablate_label_terms(corpus, new_scratch_path(spark, "ablation"))


def leakage_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics for test records with and without a near-duplicate in the training set."""
    return experiments.measure_leakage(
        read_corpus(spark, data_dir), new_scratch_path(spark, "leakage")
    )


def model_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four lifecycle stages from CSV to champion model and return each outcome."""
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    csv_path = export_corpus(spark, data_dir)
    return LifecycleRun(
        spark, csv_path, new_scratch_path(spark, "runs"), registry, RUN_ID
    ).run()


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all pending requests in batch with the champion model."""
    requests = read_table(spark, data_dir, "score_requests")
    registry = _bootstrap_registry(spark, data_dir)
    return scoring.score_batch(requests, registry, new_scratch_path(spark, "scores"))


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests as a stream, producing the same predictions as `score_batch`."""
    requests = stream_table(spark, data_dir, "score_requests")
    settings = StreamSettings(new_scratch_path(spark, "score-stream"))
    return start_scoring(
        requests, _bootstrap_registry(spark, data_dir), settings
    ).finish()


def _train_new_run(spark: SparkSession, data_dir: str) -> training.TrainingRun:
    """Train a model using the next run ID after the highest in the warehouse."""
    tables = read_tables(
        spark, data_dir, "training_runs", "run_predictions", "bench_timings"
    )
    run_ids = reduce(DataFrame.union, (table.select("run_id") for table in tables))
    run_id = (run_ids.agg(F.max("run_id")).first()[0] or 0) + 1
    corpus = read_corpus(spark, data_dir)
    return training.train_and_evaluate(corpus, new_scratch_path(spark, "runs"), run_id)


def _bootstrap_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    corpus = read_corpus(spark, data_dir)
    promotion.bootstrap_champion(
        registry, corpus, new_scratch_path(spark, "bundle"), RUN_ID
    )
    return registry
