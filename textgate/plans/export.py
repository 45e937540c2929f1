"""Export a training run's model and log the run for evaluation by the promotion gates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from textgate.corpus import COMPLAINTS, TEST, VALIDATION, CorpusSpec
from textgate.functions.logic import alias_columns
from textgate.model.bundle import Bundle, load_bundle, save_bundle
from textgate.model.classifier import TextClassifier
from textgate.model.run_log import RunLog, TrackingTables
from textgate.operators.data_gate import fingerprint_file
from textgate.operators.evaluation import EXPORTED, NATIVE, quality_gate
from textgate.operators.release import promotion_gates
from textgate.plans.training import TrainingRun
from textgate.sources import files
from textgate.sources.reports import ReportStore

FULL_MODEL_NAME = "forest"


class NamedModel(NamedTuple):
    """A classifier with the name and pruning strength used to log its predictions."""

    name: str
    pruning: float
    classifier: TextClassifier


@dataclass(frozen=True)
class ModelExport:
    """A model exported from a training run.

    Attributes:
        variant: The variant name used in benchmarks.
        nodes: The number of nodes in the forest.
        settings: The training hyperparameters.
        bundle: The model artifacts to benchmark and serve.
        predictions: The native model's predictions for the validation and test rows, and the
            reloaded bundle's for the test rows, with the schema of `run_predictions`.
    """

    variant: str
    nodes: int
    settings: dict
    bundle: Bundle
    predictions: DataFrame


def export_run(
    run: TrainingRun, dataset: DataFrame, spec: CorpusSpec = COMPLAINTS
) -> ModelExport:
    """Export a run's trained model. `dataset` is the output of `run.dataset`."""

    def load_trained_model() -> NamedModel:
        return NamedModel(
            FULL_MODEL_NAME, 0.0, load_bundle(dataset.sparkSession, run.bundle)
        )

    return export_variant(run, dataset, EXPORTED, load_trained_model, spec)


def export_variant(
    run: TrainingRun,
    dataset: DataFrame,
    variant: str,
    build_model: Callable[[], NamedModel],
    spec: CorpusSpec,
) -> ModelExport:
    """Export a model variant to the run's directory.

    An existing export is reused, so the served model is the same one that was benchmarked.
    """
    spark = dataset.sparkSession
    metadata = run.folder.read_record(variant)
    if metadata is None:
        export_store = ReportStore.create(
            spark, run.folder.path(files.generate_unique_name(variant))
        )
        model = build_model()
        bundle = save_bundle(spark, model.classifier, export_store.path("bundle"))
        split_predictions = _predict_splits(
            model.classifier, NATIVE, dataset, spec, VALIDATION, TEST
        ).union(
            _predict_splits(load_bundle(spark, bundle), EXPORTED, dataset, spec, TEST)
        )
        run_predictions = split_predictions.select(
            *alias_columns(run_id=lit(run.run_id).cast("long"), model=lit(model.name)),
            "runtime",
            lit(model.pruning).alias("ccp_alpha"),
            *split_predictions.drop("runtime").columns,
        )
        export_store.write("predictions", run_predictions)
        metadata = {
            "nodes": model.classifier.nodes,
            "settings": asdict(model.classifier.settings),
            "bundle": asdict(bundle),
            "predictions": export_store.path("predictions"),
        }
        run.folder.write_record(variant, metadata)
    bundle = Bundle(**metadata["bundle"])
    predictions = spark.read.parquet(metadata["predictions"])
    return ModelExport(
        variant, metadata["nodes"], metadata["settings"], bundle, predictions
    )


def log_run(run_log: RunLog, run: TrainingRun, *exports: ModelExport) -> None:
    """Log a run with the predictions of all its exports and the model artifacts of the last one."""
    predictions = reduce(DataFrame.union, (export.predictions for export in exports))
    last_export = exports[-1]
    run_log.log(
        run.run_id,
        run.started_at,
        run.dataset_md5,
        last_export.settings,
        last_export.bundle,
        predictions,
    )


def evaluate_runs(
    tracking: TrackingTables,
    timings: DataFrame,
    corpus: DataFrame,
    spec: CorpusSpec = COMPLAINTS,
) -> DataFrame:
    """Evaluate the promotion gates for all runs.

    For runs trained by this package, the dataset counts as available if the corpus is unchanged.
    """
    stored_files = tracking.stored_files.select("path", "content").union(
        fingerprint_file(corpus, spec)
    )
    runs = tracking.training_runs
    predictions = tracking.run_predictions
    return promotion_gates(runs, stored_files, predictions, timings, corpus, spec)


def track_run(
    run: TrainingRun,
    corpus: DataFrame,
    run_log: RunLog,
    history: TrackingTables,
    timings: DataFrame,
    output_dir: str,
    spec: CorpusSpec = COMPLAINTS,
) -> DataFrame:
    """Export and log a run, then evaluate it together with all previous runs.

    Writes the three tracking tables including this run, and the `promotion_gates` of every run.

    Returns:
        The run's saved predictions, each with its two macro-F1 values and three gate results.
    """
    reports = ReportStore.create(corpus.sparkSession, output_dir)
    log_run(run_log, run, export_run(run, run.dataset(corpus, spec), spec))
    tracking = TrackingTables(**reports.write_all(run_log.added_to(history)._asdict()))
    run_predictions = tracking.run_predictions.filter(col("run_id") == run.run_id)
    gate_reports = reports.write_all(
        {
            "promotion_gates": evaluate_runs(tracking, timings, corpus, spec),
            "quality_gate": quality_gate(run_predictions, corpus, spec),
        }
    )
    gate_results = (
        gate_reports["promotion_gates"]
        .filter(col("run_id") == run.run_id)
        .join(gate_reports["quality_gate"], "run_id", "left")
        .select(
            "run_id",
            "model_f1",
            "baseline_f1",
            "quality_ok",
            "parity_ok",
            "integrity_ok",
        )
    )
    return run_predictions.join(broadcast(gate_results), "run_id")


def _predict_splits(
    classifier: TextClassifier,
    runtime: str,
    dataset: DataFrame,
    spec: CorpusSpec,
    *splits: str,
) -> DataFrame:
    predictions = classifier.predict(
        dataset.filter(col(spec.split).isin(*splits)), spec.text
    )
    metadata_columns = alias_columns(runtime=lit(runtime), held_out=col(spec.split))
    return predictions.select(*metadata_columns, spec.position, "prediction")
