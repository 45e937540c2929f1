"""Jobs that train the classifier and evaluate it against the majority-class baseline."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from textgate.corpus import COMPLAINTS, TEST, TRAIN, CorpusSpec
from textgate.errors import InputError, require_columns
from textgate.functions.logic import alias_columns, translate
from textgate.functions.scores import ClassificationMetrics, constant_baseline_f1
from textgate.functions.text import digest
from textgate.model.bundle import Bundle, load_bundle, save_bundle
from textgate.model.classifier import ForestSettings, TextClassifier, train
from textgate.operators.clusters import assign_clusters
from textgate.operators.data_gate import dataset_fingerprint
from textgate.operators.duplicates import keep_first
from textgate.operators.evaluation import (
    is_better_score,
    class_metrics,
    confusion_matrix,
    ordinal_errors,
)
from textgate.operators.labels import invalid_records
from textgate.operators.similarity import fit_text_space
from textgate.plans.splitting import publish_split
from textgate.session import run_concurrently
from textgate.sources import files
from textgate.sources.reports import ReportStore
from textgate.sources.scratch import materialize, store


@dataclass(frozen=True)
class QualityGateResult:
    """Quality gate result. A model passes if its macro-F1 is strictly above the baseline's."""

    model_f1: float | None
    baseline_f1: float | None
    passed: bool

    @classmethod
    def measure(
        cls, predictions: DataFrame, baseline_class: str, spec: CorpusSpec = COMPLAINTS
    ) -> QualityGateResult:
        """Evaluate the quality gate on a DataFrame with label and `prediction` columns."""
        model_f1 = ClassificationMetrics(spec).macro_f1()
        baseline_f1 = constant_baseline_f1(baseline_class, spec)
        return cls(
            *predictions.agg(
                model_f1, baseline_f1, is_better_score(model_f1, baseline_f1)
            ).first()
        )


@dataclass(frozen=True)
class TrainingRun:
    """Metadata and artifacts from `train_and_evaluate`, used by downstream stages."""

    folder: ReportStore
    run_id: int
    started_at: datetime
    dataset_md5: str
    baseline_class: str
    quality: QualityGateResult
    bundle: Bundle

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str, run_id: int) -> TrainingRun:
        """Load a completed run from its output directory."""
        reports = ReportStore(
            spark, files.qualify_path(spark, get_run_dir(output_dir, run_id))
        )
        metadata = reports.read_record("run")
        if metadata is None:
            raise InputError(f"There is no finished training run in {reports.root}")
        return cls(
            reports,
            run_id,
            datetime.fromisoformat(metadata["started_at"]),
            metadata["dataset_md5"],
            metadata["baseline_class"],
            QualityGateResult(**metadata["quality_gate"]),
            Bundle(**metadata["bundle"]),
        )

    @property
    def predictions(self) -> DataFrame:
        """All retained records with their split; test rows have model and baseline predictions."""
        return self.folder.read("predictions")

    def dataset(self, corpus: DataFrame, spec: CorpusSpec = COMPLAINTS) -> DataFrame:
        """Return the run's records with their split. Raises `InputError` on a checksum mismatch.

        The result is materialized to avoid reshuffling the text for each model scored on it.
        """
        if dataset_fingerprint(corpus, spec) != self.dataset_md5:
            raise InputError(
                f"The corpus is not the one that run {self.run_id} was trained on"
            )
        splits = self.predictions.select(spec.position, col("split").alias(spec.split))
        records = corpus.select(spec.position, spec.label, spec.text).join(
            splits, spec.position
        )
        return materialize(records, "dataset").frame


def train_and_evaluate(
    corpus: DataFrame,
    output_dir: str,
    run_id: int,
    spec: CorpusSpec = COMPLAINTS,
    settings: ForestSettings = ForestSettings(),
    approximate: bool = False,
) -> TrainingRun:
    """Deduplicate, split without leakage, train, and evaluate the quality gate on the test set.

    Writes, under `run-<run_id>`: `manifest`, `split_counts`, `bundle`, `predictions`,
    `invalid_records`, `confusion_matrix`, `class_metrics`, `ordinal_errors` and `run.json`.
    `predictions` lists every retained record with its split; only test rows have predicted classes.
    `approximate` enables hash-based clustering for corpora too large for an exact search.
    """
    require_columns(corpus, spec.position, spec.record_id, spec.text, spec.label)
    spark = corpus.sparkSession
    started_at = datetime.now(UTC).replace(tzinfo=None)
    reports = ReportStore.create(spark, get_run_dir(output_dir, run_id))
    dataset, dataset_md5, invalid_count = run_concurrently(
        spark,
        lambda: _deduplicate_and_split(
            corpus, reports, spec, settings.seed, approximate
        ),
        lambda: dataset_fingerprint(corpus, spec),
        lambda: store(
            invalid_records(corpus, spec), reports.path("invalid_records")
        ).rows,
    )
    classifier, baseline_class = train(
        dataset.filter(col("split") == TRAIN), spec, settings
    )
    bundle, quality = run_concurrently(
        spark,
        lambda: save_bundle(spark, classifier, reports.path("bundle")),
        lambda: _evaluate(classifier, baseline_class, dataset, reports, spec),
    )
    metadata = {
        "run_id": run_id,
        "started_at": started_at.isoformat(),
        "dataset_md5": dataset_md5,
        "invalid_records": invalid_count,
        "settings": asdict(settings),
        "baseline_class": baseline_class,
        "quality_gate": asdict(quality),
        "bundle": asdict(bundle),
    }
    reports.write_record("run", metadata)
    return TrainingRun.open(spark, output_dir, run_id)


def get_run_dir(output_dir: str, run_id: int) -> str:
    """Return the output directory for a run."""
    return files.join(output_dir, f"run-{run_id}")


def get_split_rows(
    corpus: DataFrame, split: str, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Return the position, label and text of valid records in the given predefined split."""
    require_columns(corpus, spec.position, spec.text, spec.label, spec.split)
    return corpus.filter(spec.is_valid_in(split)).select(
        spec.position, spec.label, spec.text
    )


def predict_split(
    classifier: TextClassifier,
    corpus: DataFrame,
    split: str,
    spec: CorpusSpec = COMPLAINTS,
) -> DataFrame:
    """Return the position, label and `prediction` for each row from `get_split_rows`."""
    return classifier.predict(get_split_rows(corpus, split, spec), spec.text).drop(
        spec.text
    )


def train_on_given_split(
    corpus: DataFrame,
    output_dir: str,
    spec: CorpusSpec = COMPLAINTS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on the predefined split. Writes `bundle`; writes and returns test `predictions`."""
    reports = ReportStore.create(corpus.sparkSession, output_dir)
    classifier, _ = train(get_split_rows(corpus, TRAIN, spec), spec, settings)
    save_bundle(corpus.sparkSession, classifier, reports.path("bundle"))
    return reports.write("predictions", predict_split(classifier, corpus, TEST, spec))


def compare_with_export(
    predictions: DataFrame,
    exported_model: TextClassifier,
    spec: CorpusSpec = COMPLAINTS,
) -> DataFrame:
    """Add the exported model's `classification` and an `agrees` parity flag, and drop the text."""
    expected = translate(col("prediction"), spec.class_mapping)
    classified = exported_model.classify(
        predictions.withColumnRenamed(spec.text, "text")
    ).drop("text")
    return classified.select(
        "*", *alias_columns(agrees=expected.eqNullSafe(col("classification")))
    )


def check_reload_parity(
    corpus: DataFrame,
    output_dir: str,
    spec: CorpusSpec = COMPLAINTS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a model, save and reload its `bundle`, and compare both models on the test set.

    Writes and returns `parity`, with the output schema of `compare_with_export`.
    """
    spark = corpus.sparkSession
    reports = ReportStore.create(spark, output_dir)
    classifier, _ = train(get_split_rows(corpus, TRAIN, spec), spec, settings)
    reloaded_model = load_bundle(
        spark, save_bundle(spark, classifier, reports.path("bundle"))
    )
    predictions = classifier.predict(get_split_rows(corpus, TEST, spec), spec.text)
    return reports.write(
        "parity", compare_with_export(predictions, reloaded_model, spec)
    )


def _deduplicate_and_split(
    corpus: DataFrame,
    reports: ReportStore,
    spec: CorpusSpec,
    seed: int,
    approximate: bool,
) -> DataFrame:
    """Return the first valid record per distinct text, with its assigned `split`.

    Clustering uses all records, because an invalid record can still link two valid ones.
    """
    first_records = keep_first(corpus.filter(spec.is_valid()), digest(spec.text), spec)
    clustered = assign_clusters(fit_text_space(corpus, spec), approximate=approximate)
    deduplicated = clustered.join(first_records, spec.position)
    manifest = publish_split(deduplicated, reports, spec, seed, approximate)
    dataset = corpus.select(spec.position, spec.label, spec.text).join(
        manifest.select(spec.position, "split"), spec.position
    )
    return materialize(dataset, "dataset").frame


def _evaluate(
    classifier: TextClassifier,
    baseline_class: str,
    dataset: DataFrame,
    reports: ReportStore,
    spec: CorpusSpec,
) -> QualityGateResult:
    """Write the predictions and evaluation reports, and return the quality gate result."""
    is_test = col("split") == TEST
    predictions = (
        classifier.predict(dataset.filter(is_test), spec.text)
        .withColumn("baseline_prediction", lit(baseline_class))
        .unionByName(dataset.filter(~is_test), allowMissingColumns=True)
    )
    saved_predictions = reports.write("predictions", predictions.drop(spec.text))
    test_predictions = saved_predictions.filter(is_test)
    reports.write_all(
        {
            "confusion_matrix": confusion_matrix(test_predictions, ["split"], spec),
            "class_metrics": class_metrics(test_predictions, ["split"], spec),
            "ordinal_errors": ordinal_errors(test_predictions, ["split"], spec),
        }
    )
    return QualityGateResult.measure(test_predictions, baseline_class, spec)
