"""Incrementally updated tables for evaluation results and dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textgate.corpus import COMPLAINTS, CorpusSpec
from textgate.functions.logic import explode_rows, null_as_zero
from textgate.operators.evaluation import (
    MODEL_KEY,
    confusion_matrix,
    overall_metrics,
    top_class_recall,
)
from textgate.operators.traffic import compute_service_health
from textgate.session import run_concurrently
from textgate.sources import files
from textgate.sources.keyed_table import KeyedTable

METRIC_SCHEMA = """
    run_id bigint, model string, metric string, metric_value double, dataset_md5 string"""
PANEL_SCHEMA = """
    window_start timestamp_ntz, requests bigint, errors bigint, error_rate double, p95_ms double"""


class ResultStore:
    """Metrics and confusion matrices by run id. Logging a run again replaces only that run."""

    def __init__(
        self, spark: SparkSession, path: str, spec: CorpusSpec = COMPLAINTS
    ) -> None:
        self.spark, self.spec = spark, spec
        confusion_schema = f"run_id long, model string, {spec.label} string, prediction string, records long"
        self.metrics = KeyedTable(
            spark, files.join(path, "metrics"), METRIC_SCHEMA, ["run_id"]
        )
        self.confusion = KeyedTable(
            spark, files.join(path, "confusion"), confusion_schema, ["run_id"]
        )

    def log(self, predictions: DataFrame, runs: DataFrame) -> None:
        """Upsert results for each run in `predictions`, tagged with its dataset hash from `runs`."""
        wide_metrics = overall_metrics(
            predictions, MODEL_KEY, self.spec, **top_class_recall(self.spec)
        )
        unpivot_expr = explode_rows(
            {"metric": name, "metric_value": null_as_zero(col(name).cast("double"))}
            for name in wide_metrics.columns
            if name not in MODEL_KEY
        )
        dataset_hashes = runs.select("run_id", "dataset_md5")
        metrics = wide_metrics.select(*MODEL_KEY, unpivot_expr).join(
            dataset_hashes, "run_id", "left"
        )
        run_concurrently(
            self.spark,
            lambda: self.metrics.upsert(metrics),
            lambda: self.confusion.upsert(
                confusion_matrix(predictions, MODEL_KEY, self.spec)
            ),
        )


def publish_service_health(request_log: DataFrame, table_path: str) -> DataFrame:
    """Upsert service health metrics for the hourly windows in the log and return the full table.

    Each of those windows is overwritten, so the log must be complete for every hour it covers.
    """
    panels = KeyedTable(
        request_log.sparkSession, str(table_path), PANEL_SCHEMA, ["window_start"]
    )
    panels.upsert(compute_service_health(request_log))
    return panels.read()
