"""Run a job from the command line. Exits with 1 if a gate fails and 2 if an input is invalid."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from textgate.corpus import COMPLAINTS, TRANSLATION_COLUMNS, CorpusSpec
from textgate.errors import GateFailed, InputError, TextgateError
from textgate.model.classifier import ForestSettings
from textgate.model.registry import ModelRegistry
from textgate.model.run_log import RunLog, TrackingTables
from textgate.operators.clusters import assign_clusters
from textgate.operators.similarity import fit_text_space
from textgate.operators.splits import require_no_crossing, split_sizes
from textgate.plans import (
    audit,
    export,
    ingest,
    intake,
    optimization,
    preparation,
    promotion,
    scoring,
    splitting,
    substitute,
    tracking,
    training,
)
from textgate.plans.lifecycle import LifecycleRun
from textgate.queries.catalog import discover_queries
from textgate.session import build_session
from textgate.sources import files
from textgate.sources.corpus_versions import CorpusVersionStore
from textgate.sources.reports import ReportStore
from textgate.sources.scratch import clear_scratch
from textgate.sources.tables import read_corpus, read_table, read_tables, stream_table
from textgate.streaming import alerts, traffic
from textgate.streaming.runner import StreamSettings
from textgate.streaming.scoring import start_scoring

MONITORS = {
    "health": (traffic.start_service_health, ["request_log"]),
    "counts": (traffic.start_request_counts, ["request_log"]),
    "versions": (alerts.start_version_alerts, ["request_log"]),
    "leaks": (alerts.start_leak_alerts, ["score_requests", "request_log"]),
}


def run_profile(
    spark: SparkSession, csv: str, out: str, spec: CorpusSpec, drop: list[str]
) -> None:
    """Load a CSV corpus and profile its columns."""
    _show_report(ingest.load_and_profile(spark, csv, out, spec, drop))


def run_audit(
    spark: SparkSession, csv: str, out: str, spec: CorpusSpec, approximate: bool
) -> None:
    """Audit a CSV corpus and split it."""
    _show_report(audit.audit_dataset(spark, csv, out, spec, approximate))


def run_validate(spark: SparkSession, data: str, out: str, spec: CorpusSpec) -> None:
    """Run the data validation gate."""
    stored_files, file_pointers = read_tables(
        spark, data, "stored_files", "file_pointers"
    )
    result = preparation.validate_data(
        read_corpus(spark, data), stored_files, file_pointers, out, spec
    )
    _show_report(result.report)
    result.raise_if_failed()


def run_ingest(
    spark: SparkSession, data: str, out: str, versions: str, spec: CorpusSpec
) -> None:
    """Merge new records from valid deliveries into the next corpus version."""
    stored_files, file_pointers = read_tables(
        spark, data, "stored_files", "file_pointers"
    )
    version_store = CorpusVersionStore(spark, versions)
    intake.initialize_versions(version_store, read_corpus(spark, data), spec)
    _show_report(
        intake.ingest_deliveries(stored_files, file_pointers, version_store, out, spec)
        .groupBy("status")
        .count()
    )
    print(f"The newest version is {version_store.latest()}")


def run_split(
    spark: SparkSession, data: str, out: str, spec: CorpusSpec, approximate: bool
) -> None:
    """Create a stratified split that keeps each near-duplicate cluster together."""
    split_fn = (
        splitting.split_corpus_approximately if approximate else splitting.split_corpus
    )
    _show_report(split_sizes(split_fn(read_corpus(spark, data), out, spec), "split"))


def run_prepare(
    spark: SparkSession,
    data: str,
    out: str,
    id_column: str,
    text_column: str,
    label_column: str,
) -> None:
    """Clean, cluster and split the long texts in the `documents` table."""
    columns = {"doc_id": id_column, "text": text_column, "label": label_column}
    documents = read_table(spark, data, "documents")
    prepared = substitute.prepare_substitute_corpus(documents, out, **columns)
    _show_report(prepared.groupBy("status", "split").count().orderBy("status", "split"))


def run_resplit(
    spark: SparkSession, data: str, out: str, spec: CorpusSpec, approximate: bool
) -> None:
    """Remove duplicates confirmed by review and re-split the corpus."""
    corpus = read_corpus(spark, data)
    reviews = read_table(spark, data, "pair_reviews")
    manifest = splitting.resplit_after_review(
        corpus, reviews, out, spec, approximate=approximate
    )
    _show_report(split_sizes(manifest, "split"))


def run_check_split(
    spark: SparkSession, data: str, spec: CorpusSpec, approximate: bool
) -> None:
    """Fail if a near-duplicate cluster spans more than one of the corpus's existing splits."""
    text_space = fit_text_space(read_corpus(spark, data), spec)
    require_no_crossing(
        assign_clusters(text_space, approximate=approximate), "cluster_pos", spec.split
    )


def run_train(
    spark: SparkSession,
    data: str,
    out: str,
    run_id: int,
    spec: CorpusSpec,
    forest: ForestSettings,
    approximate: bool,
) -> None:
    """Train on a leakage-free split, log the run and apply the quality gate."""
    corpus = read_corpus(spark, data)
    training_run = training.train_and_evaluate(
        corpus, out, run_id, spec, forest, approximate
    )
    exported = export.export_run(training_run, training_run.dataset(corpus, spec), spec)
    export.log_run(_open_run_log(spark, out), training_run, exported)
    print(training_run.quality)
    if not training_run.quality.passed:
        raise GateFailed("The model does not beat the majority baseline")


def run_optimize(
    spark: SparkSession, data: str, out: str, run_id: int, spec: CorpusSpec
) -> None:
    """Evaluate a run's exported model on logged benchmark timings and prune it if it is no faster."""
    training_run = training.TrainingRun.open(spark, out, run_id)
    corpus = read_corpus(spark, data)
    timings = _load_timings(spark, data)
    report_dir = training_run.folder.path(files.generate_unique_name("optimization"))
    gate_results = optimization.optimize_and_benchmark(
        training_run,
        corpus,
        timings.filter(timings.run_id == run_id),
        _open_run_log(spark, out),
        report_dir,
        spec,
    )
    _show_report(gate_results)
    latest_result = gate_results.orderBy(desc("session_id"), desc("passed")).first()
    if latest_result is None:
        raise GateFailed("The export has not been timed yet")
    if not latest_result.passed:
        raise GateFailed(
            f"No variant passed every gate in session {latest_result.session_id}"
        )


def run_promote(
    spark: SparkSession, data: str, runs: str | None, registry: str, spec: CorpusSpec
) -> None:
    """Register the logged runs that pass every gate and update the champion alias."""
    tracking_tables = TrackingTables.read(spark, data)
    if runs is not None:
        files.require_input(spark, runs)
        tracking_tables = _open_run_log(spark, runs).added_to(tracking_tables)
    gate_results = export.evaluate_runs(
        tracking_tables, _load_timings(spark, data), read_corpus(spark, data), spec
    )
    model_registry = ModelRegistry(spark, registry)
    model_registry.import_versions(read_table(spark, data, "model_versions"))
    model_versions = promotion.register_and_promote(
        model_registry, tracking_tables.training_runs, gate_results
    )
    _show_report(
        model_versions.select("model_version", "run_id", "is_champion").orderBy(
            desc("model_version")
        )
    )


def _open_run_log(spark: SparkSession, runs: str) -> RunLog:
    return RunLog(spark, files.join(runs, "log"))


def _load_timings(spark: SparkSession, data: str) -> DataFrame:
    """Load the benchmark timings of earlier runs, plus the candidate's timings if present."""
    has_candidate = files.exists(spark, files.join(data, "candidate_timings.parquet"))
    table_names = (
        ["bench_timings", "candidate_timings"] if has_candidate else ["bench_timings"]
    )
    return reduce(DataFrame.union, read_tables(spark, data, *table_names))


def run_lifecycle(
    spark: SparkSession,
    csv: str,
    out: str,
    registry: str,
    run_id: int,
    spec: CorpusSpec,
    forest: ForestSettings,
    approximate: bool,
) -> None:
    """Validate, train, export and promote. Reuse a run id to resume an interrupted run."""
    model_registry = ModelRegistry(spark, registry)
    lifecycle = LifecycleRun(
        spark, csv, out, model_registry, run_id, spec, forest, approximate=approximate
    )
    stages = lifecycle.run()
    _show_report(stages)
    failed_stage = stages.filter(col("status") == "failed").first()
    if failed_stage:
        raise GateFailed(f"The run stopped at {failed_stage.stage}")


def run_score(spark: SparkSession, data: str, out: str, registry: str) -> None:
    """Classify pending requests with the champion model."""
    requests = read_table(spark, data, "score_requests")
    results = scoring.score_batch(requests, ModelRegistry(spark, registry), out)
    _show_report(results.groupBy("model_version", "classification", "reason").count())


def run_score_stream(
    spark: SparkSession, data: str, out: str, registry: str, interval: str, horizon: str
) -> None:
    """Classify requests as they arrive."""
    requests = stream_table(spark, data, "score_requests")
    settings = StreamSettings(out, interval, horizon)
    start_scoring(requests, ModelRegistry(spark, registry), settings).finish()


def run_health(spark: SparkSession, data: str, out: str) -> None:
    """Update the hourly dashboard panels from the access log."""
    panels = tracking.publish_service_health(
        read_table(spark, data, "request_log"), out
    )
    _show_report(panels.orderBy(desc("window_start")))


def run_monitor(
    spark: SparkSession, watch: str, data: str, out: str, interval: str, horizon: str
) -> None:
    """Keep panels, counters or alerts up to date from the streaming log."""
    start_monitor, table_names = MONITORS[watch]
    streams = (stream_table(spark, data, table_name) for table_name in table_names)
    _show_report(
        start_monitor(*streams, StreamSettings(out, interval, horizon)).finish()
    )


def run_query(spark: SparkSession, name: str, data: str, out: str) -> None:
    """Run a predefined query and write its result."""
    ReportStore.create(spark, out).write(name, discover_queries()[name](spark, data))


COMMANDS: dict[str, Callable[..., None]] = {
    "profile": run_profile,
    "audit": run_audit,
    "validate": run_validate,
    "ingest": run_ingest,
    "split": run_split,
    "prepare": run_prepare,
    "resplit": run_resplit,
    "check-split": run_check_split,
    "train": run_train,
    "optimize": run_optimize,
    "promote": run_promote,
    "lifecycle": run_lifecycle,
    "score": run_score,
    "score-stream": run_score_stream,
    "health": run_health,
    "monitor": run_monitor,
    "query": run_query,
}


def corpus_spec(text: str) -> CorpusSpec:
    """Parse a `CorpusSpec` from a JSON object of overrides to the defaults."""
    overrides = dict(json.loads(text)).items()
    return CorpusSpec(
        **{key: tuple(v) if isinstance(v, list) else v for key, v in overrides}
    )


def forest_settings(text: str) -> ForestSettings:
    """Parse `ForestSettings` from a JSON object of overrides to the defaults."""
    return ForestSettings(**json.loads(text))


# Each command accepts the options that match its handler's parameter names.
OPTIONS = {
    "csv": {"required": True, "help": "a CSV file or a folder of them"},
    "data": {"required": True, "help": "the folder of the Parquet tables"},
    "out": {"required": True, "help": "the output folder"},
    "registry": {"required": True, "help": "the folder of the model registry"},
    "versions": {"required": True, "help": "the folder of the corpus versions"},
    "run_id": {"required": True, "type": int, "help": "the number of the run"},
    "spec": {
        "type": corpus_spec,
        "default": COMPLAINTS,
        "help": 'column roles: {"text": "body"}',
    },
    "id_column": {"default": "doc_id", "help": "the column of unique integer ids"},
    "text_column": {"default": "text", "help": "the column of texts"},
    "label_column": {"default": "lang", "help": "the column to stratify by"},
    "forest": {
        "type": forest_settings,
        "default": "{}",
        "help": 'model settings: {"trees": 100}',
    },
    "runs": {
        "help": "the output folder of train and optimize, whose runs are judged too"
    },
    "drop": {
        "nargs": "*",
        "default": TRANSLATION_COLUMNS,
        "help": "the columns to leave out",
    },
    "approximate": {
        "action": "store_true",
        "help": "search by hashing, for a huge corpus",
    },
    "watch": {"required": True, "choices": MONITORS, "help": "the table to maintain"},
    "interval": {
        "help": 'time between batches, such as "1 minute"; default: catch up and stop'
    },
    "horizon": {"help": 'how late a row can be, such as "3 days"; default: no limit'},
    "name": {
        "required": True,
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session and return the exit code."""
    options = parse_args(argv)
    spark = build_session(f"textgate {options.command}")
    try:
        return run(spark, options)
    finally:
        with suppress(InputError):
            clear_scratch(spark)
        spark.stop()


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the command and its options."""
    parser = argparse.ArgumentParser(prog="textgate", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in list(inspect.signature(handler).parameters)[1:]:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser.parse_args(argv)


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command and map any `TextgateError` to an exit code."""
    kwargs = dict(vars(options))
    try:
        COMMANDS[kwargs.pop("command")](spark, **kwargs)
    except TextgateError as error:
        print(f"textgate: {error}", file=sys.stderr)
        return 1 if isinstance(error, GateFailed) else 2
    return 0


def _show_report(report: DataFrame) -> None:
    report.show(truncate=False)
