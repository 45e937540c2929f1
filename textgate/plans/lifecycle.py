"""End-to-end pipeline from a CSV file to a served model, in four gated stages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textgate.corpus import COMPLAINTS, TEST, CorpusSpec
from textgate.errors import require_columns
from textgate.model.bundle import Bundle, load_bundle, save_bundle, verify_bundle
from textgate.model.classifier import ForestSettings
from textgate.model.registry import ModelRegistry
from textgate.operators.data_gate import MIN_VALID_ROWS, corpus_checks, gate_report
from textgate.operators.labels import invalid_records
from textgate.plans import training
from textgate.plans.scoring import score_requests
from textgate.session import map_concurrently
from textgate.sources import files
from textgate.sources.corpus_csv import read_corpus_csv
from textgate.sources.reports import ReportStore
from textgate.sources.tables import create_literal_table

STAGE_SCHEMA = "stage_no int, stage string, status string, observed double"


@dataclass(frozen=True)
class StageResult:
    """A stage's persisted result: gate status, key metric and outputs for downstream stages."""

    passed: bool
    observed: float | None
    outputs: dict[str, Any] = field(default_factory=dict)


@dataclass
class LifecycleRun:
    """One run of the four-stage pipeline. Rerunning with the same `run_id` resumes it.

    Each stage attempt writes to a new directory and persists its result last. Stages with a
    persisted result are never rerun, and partial output from interrupted attempts is never read.
    """

    spark: SparkSession
    csv_path: str
    output_dir: str
    registry: ModelRegistry
    run_id: int
    spec: CorpusSpec = COMPLAINTS
    settings: ForestSettings = ForestSettings()
    min_valid_rows: int = MIN_VALID_ROWS
    approximate: bool = False
    _outputs: dict[str, Any] = field(default_factory=dict, init=False)

    def run(self) -> DataFrame:
        """Run the stages in order, skipping those after a failed gate. Return one row per stage."""
        stages = {
            "validate_data": self.validate_data,
            "train_and_evaluate": self.train_and_evaluate,
            "optimize_and_benchmark": self.export_and_compare,
            "register_and_promote": self.register_and_promote,
        }
        rows, failed = [], False
        for stage_no, (name, stage) in enumerate(stages.items(), start=1):
            if failed:
                rows.append((stage_no, name, "skipped", None))
                continue
            result = self._run_once(name, stage)
            self._outputs.update(result.outputs)
            failed = not result.passed
            rows.append(
                (stage_no, name, "failed" if failed else "passed", result.observed)
            )
        return create_literal_table(self.spark, rows, STAGE_SCHEMA)

    def validate_data(self, reports: ReportStore) -> StageResult:
        """Snapshot the corpus, quarantine invalid rows, and check row count and class coverage."""
        spec = self.spec
        raw_corpus = read_corpus_csv(self.spark, self.csv_path, spec)
        required_cols = (spec.position, spec.record_id, spec.text, spec.label)
        require_columns(raw_corpus, *required_cols)
        # The snapshot contains raw text, so it is stored separately from the run's reports.
        datasets_dir = files.qualify_path(
            self.spark, files.join(self.output_dir, "datasets")
        )
        snapshot_path = files.join(
            datasets_dir, files.generate_unique_name(f"run-{self.run_id}")
        )
        raw_corpus.select(*required_cols).write.parquet(snapshot_path)
        corpus = self.spark.read.parquet(snapshot_path)
        raw_checks, valid_checks = map_concurrently(
            self.spark,
            lambda df: corpus_checks(df, spec, self.min_valid_rows),
            [corpus, corpus.filter(spec.is_valid())],
        )
        # Observed values cover the raw input, but only valid rows determine pass or fail.
        checks = [
            raw._replace(passed=valid.passed)
            for raw, valid in zip(raw_checks, valid_checks)
        ]
        reports.write_all(
            {
                "gate_report": gate_report(self.spark, checks),
                "set_aside": invalid_records(corpus, spec),
            }
        )
        valid_count = next(
            check.observed for check in checks if check.check_name == "valid_rows"
        )
        return StageResult(
            all(check.passed for check in checks),
            valid_count,
            {"corpus": snapshot_path},
        )

    def train_and_evaluate(self, reports: ReportStore) -> StageResult:
        """Train on a leakage-free split and report the macro-F1 gain over the baseline."""
        corpus = self._read("corpus")
        run = training.train_and_evaluate(
            corpus,
            reports.root,
            self.run_id,
            self.spec,
            self.settings,
            self.approximate,
        )
        quality = run.quality
        f1_gain = (
            None if quality.model_f1 is None else quality.model_f1 - quality.baseline_f1
        )
        outputs = {
            "predictions": files.join(
                training.get_run_dir(reports.root, self.run_id), "predictions"
            ),
            "trained": asdict(run.bundle),
            "dataset_md5": run.dataset_md5,
        }
        return StageResult(quality.passed, f1_gain, outputs)

    def export_and_compare(self, reports: ReportStore) -> StageResult:
        """Export and reload the model, and report the number of mismatched test predictions."""
        classifier = load_bundle(self.spark, Bundle(**self._outputs["trained"]))
        bundle = save_bundle(self.spark, classifier, reports.path("bundle"))
        parity = training.compare_with_export(
            self._test_rows(), load_bundle(self.spark, bundle), self.spec
        )
        mismatch_count = reports.write("parity", parity).filter(~col("agrees")).count()
        return StageResult(
            mismatch_count == 0, mismatch_count, {"exported": asdict(bundle)}
        )

    def register_and_promote(self, reports: ReportStore) -> StageResult:
        """Verify, register and promote the export, score the test set and report the version."""
        bundle = Bundle(**self._outputs["exported"])
        if verify_bundle(self.spark, bundle.path) != bundle:
            return StageResult(False, None)
        version = self.registry.register_bundle(
            bundle, self.run_id, self._outputs["dataset_md5"]
        )
        self.registry.promote(version)
        requests = self._test_rows().select(self.spec.position, self.spec.text)
        responses = score_requests(
            requests.toDF("request_id", "text"), self.registry.load_champion()
        )
        reports.write("champion_scores", responses)
        return StageResult(True, version)

    def _run_once(
        self, name: str, stage: Callable[[ReportStore], StageResult]
    ) -> StageResult:
        run_reports = ReportStore(
            self.spark, training.get_run_dir(self.output_dir, self.run_id)
        )
        saved_result = run_reports.read_record(f"{name}/verdict")
        if saved_result is not None:
            return StageResult(**saved_result)
        attempt_dir = files.join(
            run_reports.path(name), files.generate_unique_name("attempt")
        )
        result = stage(ReportStore.create(self.spark, attempt_dir))
        run_reports.write_record(f"{name}/verdict", asdict(result))
        return result

    def _read(self, output_key: str) -> DataFrame:
        return self.spark.read.parquet(self._outputs[output_key])

    def _test_rows(self) -> DataFrame:
        texts = self._read("corpus").select(self.spec.position, self.spec.text)
        test_predictions = self._read("predictions").filter(col("split") == TEST)
        return test_predictions.select(self.spec.position, "prediction").join(
            texts, self.spec.position
        )
