"""Jobs that reduce inference latency while preserving model quality."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, broadcast, col, count_if, max_by, struct

from textgate.corpus import COMPLAINTS, TEST, TRAIN, VALIDATION, CorpusSpec
from textgate.functions.logic import all_of
from textgate.model.bundle import load_bundle, save_bundle
from textgate.model.classifier import (
    ForestSettings,
    TextClassifier,
    TrainingSet,
    training_set,
)
from textgate.model.run_log import RunLog
from textgate.operators import benchmarks
from textgate.operators.benchmarks import FASTER, NO_GAIN, ORIGINAL, SESSION_KEY
from textgate.operators.evaluation import (
    EXPORTED,
    NATIVE,
    overall_metrics,
    prediction_parity,
)
from textgate.plans.export import (
    ModelExport,
    NamedModel,
    export_run,
    export_variant,
    log_run,
)
from textgate.plans.training import (
    QualityGateResult,
    TrainingRun,
    predict_split,
    get_split_rows,
)
from textgate.session import map_concurrently, run_concurrently
from textgate.sources.reports import ReportStore
from textgate.sources.scratch import MaterializedTable, materialize
from textgate.sources.tables import create_literal_table

PRUNED_VARIANT = "pruned"
# Fraction by which each pruning candidate reduces the fitted depth and the number of trees.
PRUNING_STRENGTHS = {1: 0.25, 2: 0.5, 3: 0.75}

CANDIDATE_SCHEMA = """
    candidate int, nodes bigint, validation_records bigint, validation_f1 double, chosen boolean,
    test_f1 double, baseline_f1 double"""
VARIANT_SCHEMA = """
    variant string, nodes bigint, model_f1 double, baseline_f1 double, quality_ok boolean,
    parity_ok boolean"""


@dataclass(frozen=True)
class PruningCandidate:
    """A random forest and its validation score. Candidate 0 is the unpruned model."""

    number: int
    classifier: TextClassifier
    validation_records: int
    validation_f1: float | None

    @classmethod
    def scored(
        cls,
        number: int,
        classifier: TextClassifier,
        corpus: DataFrame,
        spec: CorpusSpec,
    ) -> PruningCandidate:
        """Create a candidate by evaluating the classifier on the validation set."""
        predictions = predict_split(classifier, corpus, VALIDATION, spec)
        metrics = overall_metrics(predictions, [], spec).first()
        return cls(number, classifier, metrics.records, metrics.macro_f1)


def select_complexity(
    corpus: DataFrame,
    output_dir: str,
    spec: CorpusSpec = COMPLAINTS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Select a pruned forest on the validation set, then evaluate only that model on the test set.

    Writes the selected `bundle`; writes and returns `candidates`, including the unpruned forest.
    """
    spark = corpus.sparkSession
    reports = ReportStore.create(spark, output_dir)
    with training_set(get_split_rows(corpus, TRAIN, spec), spec, settings) as train_set:
        unpruned = PruningCandidate.scored(0, train_set.fit(settings), corpus, spec)
        pruned = _build_pruning_candidates(unpruned.classifier, train_set, corpus)
    best = _best(pruned)
    save_bundle(spark, best.classifier, reports.path("bundle"))
    test_predictions = predict_split(best.classifier, corpus, TEST, spec)
    quality = QualityGateResult.measure(
        test_predictions, train_set.majority_class, spec
    )
    rows = [
        (
            candidate.number,
            candidate.classifier.nodes,
            candidate.validation_records,
            candidate.validation_f1,
            candidate is best,
            quality.model_f1 if candidate is best else None,
            quality.baseline_f1,
        )
        for candidate in (unpruned, *pruned)
    ]
    return reports.write(
        "candidates", create_literal_table(spark, rows, CANDIDATE_SCHEMA)
    )


def optimize_and_benchmark(
    run: TrainingRun,
    corpus: DataFrame,
    timings: DataFrame,
    run_log: RunLog,
    output_dir: str,
    spec: CorpusSpec = COMPLAINTS,
) -> DataFrame:
    """Export a training run's model and evaluate the quality, parity and latency gates.

    `timings` contains this model's serving benchmark sessions, each evaluated independently. For
    sessions where the export shows no speedup, a pruned forest is evaluated against the same
    gates. It is selected once, on the validation set. Missing timings do not trigger pruning.
    Exports persist in the run directory, so run this job once to create them, benchmark them, then
    rerun it. The run is logged with the last variant evaluated in its latest session.

    Writes `variants.json` with settings and file hashes, `latencies` with the medians and p95s, and
    `verdicts`.

    Returns:
        The `verdicts` table, with one row per session and evaluated variant.
    """
    spark = corpus.sparkSession
    reports = ReportStore.create(spark, output_dir)
    dataset = run.dataset(corpus, spec)
    base_export, latency_results = run_concurrently(
        spark,
        lambda: export_run(run, dataset, spec),
        lambda: _evaluate_latency(timings, reports),
    )
    exports = [base_export]
    if latency_results.totals["pruned"]:
        pruned_export = export_variant(
            run,
            dataset,
            PRUNED_VARIANT,
            lambda: _build_pruned_model(run, dataset, spec),
            spec,
        )
        exports.append(pruned_export)
    log_run(
        run_log,
        run,
        *(
            exports
            if latency_results.totals["latest"] == PRUNED_VARIANT
            else [base_export]
        ),
    )
    metadata = {
        export.variant: {"settings": export.settings} | asdict(export.bundle)
        for export in exports
    }
    reports.write_record("variants", {"run_id": run.run_id} | metadata)

    variant_rows = map_concurrently(
        spark, lambda export: _build_variant_row(export, run, spec), exports
    )
    variants = create_literal_table(spark, variant_rows, VARIANT_SCHEMA)
    checks_ok = all_of(map(col, ("quality_ok", "parity_ok", "protocol_ok")))
    passed = (checks_ok & (col("latency") == FASTER)).alias("passed")
    results = latency_results.frame.join(broadcast(variants), "variant")
    return reports.write(
        "verdicts",
        results.select(
            *SESSION_KEY, *variants.columns, "latency", "protocol_ok", passed
        ),
    )


def _evaluate_latency(timings: DataFrame, reports: ReportStore) -> MaterializedTable:
    """Write `latencies` and return `evaluate_sessions` rows for each session's relevant variants."""
    summary = materialize(benchmarks.latency_summary(timings), "latencies").frame
    gate = benchmarks.latency_gate(summary)
    protocol = benchmarks.check_protocol(timings)
    is_export = col("variant") == EXPORTED
    session_window = Window.partitionBy(*SESSION_KEY)
    needs_pruning = bool_or(is_export & (col("latency") == NO_GAIN)).over(
        session_window
    )
    session_results = benchmarks.evaluate_sessions(
        gate, protocol, [EXPORTED, PRUNED_VARIANT]
    )
    latency_results = materialize(
        session_results.withColumn("tried", is_export | needs_pruning).filter("tried"),
        "sessions",
        pruned=count_if(~is_export),
        latest=max_by("variant", struct("session_id", ~is_export)),
    )
    joined = summary.join(latency_results.frame, [*SESSION_KEY, "variant"], "left")
    latency_report = joined.filter(col("tried") | (col("variant") == ORIGINAL))
    reports.write("latencies", latency_report.select(summary.columns))
    return latency_results


def _build_variant_row(
    export: ModelExport, run: TrainingRun, spec: CorpusSpec
) -> tuple:
    """Evaluate an export's quality and parity, and return a row matching `VARIANT_SCHEMA`."""
    test_predictions = export.predictions.filter(
        (col("runtime") == NATIVE) & (col("held_out") == TEST)
    )
    labels = run.predictions.select(spec.position, spec.label)
    quality = QualityGateResult.measure(
        test_predictions.join(labels, spec.position), run.baseline_class, spec
    )
    parity_ok = (
        prediction_parity(export.predictions, spec).filter(~col("passed")).isEmpty()
    )
    return export.variant, export.nodes, *asdict(quality).values(), parity_ok


def _build_pruned_model(
    run: TrainingRun, dataset: DataFrame, spec: CorpusSpec
) -> NamedModel:
    unpruned = load_bundle(dataset.sparkSession, run.bundle)
    with training_set(
        get_split_rows(dataset, TRAIN, spec), spec, unpruned.settings
    ) as train_set:
        best = _best(_build_pruning_candidates(unpruned, train_set, dataset))
    return NamedModel(
        f"{PRUNED_VARIANT}_{best.number}",
        PRUNING_STRENGTHS[best.number],
        best.classifier,
    )


def _build_pruning_candidates(
    unpruned: TextClassifier, train_set: TrainingSet, corpus: DataFrame
) -> list[PruningCandidate]:
    """Fit forests with fewer nodes by reducing the unpruned model's tree count and fitted depth."""
    fitted_depth = unpruned.depth

    def fit_candidate(number: int) -> PruningCandidate:
        scale = 1 - PRUNING_STRENGTHS[number]
        while True:
            num_trees = math.ceil(unpruned.settings.trees * scale)
            max_depth = math.ceil(fitted_depth * scale)
            forest = train_set.fit(
                replace(unpruned.settings, trees=num_trees, max_depth=max_depth)
            )
            if forest.nodes < unpruned.nodes or max(num_trees, max_depth) == 1:
                return PruningCandidate.scored(number, forest, corpus, train_set.spec)
            scale /= 2

    return map_concurrently(corpus.sparkSession, fit_candidate, PRUNING_STRENGTHS)


def _best(candidates: list[PruningCandidate]) -> PruningCandidate:
    """Select by highest validation F1, breaking ties by fewest nodes, then strongest pruning."""
    return max(
        candidates, key=lambda c: (c.validation_f1 or 0, -c.classifier.nodes, c.number)
    )
