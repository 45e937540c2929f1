"""Log this library's training runs using the schemas that the promotion gates expect."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get
from pyspark.sql.types import StructType

from textgate.model.bundle import Bundle, archive_parts
from textgate.operators.release import STATUS_FINISHED
from textgate.sources import files
from textgate.sources.deliveries import read_file_store
from textgate.sources.keyed_table import KeyedTable
from textgate.sources.reports import ReportStore
from textgate.sources.tables import SCHEMAS, create_literal_table, read_tables

BUNDLE_TAG = "bundle_path"


class TrackingTables(NamedTuple):
    """The three run tracking tables. Field names match the warehouse table names."""

    training_runs: DataFrame
    stored_files: DataFrame
    run_predictions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> TrackingTables:
        """Read the tracking tables from a data directory."""
        return cls(*read_tables(spark, data_dir, *cls._fields))


def bundle_path() -> Column:
    """Extract the bundle path from a `training_runs` row's tags, or null if the run has none."""
    return get(F.filter("tags", lambda tag: tag["name"] == BUNDLE_TAG), 0)["content"]


class RunLog:
    """A log of training runs with their model artifacts and predictions, upserted by run ID.

    Artifacts and predictions are staged in a new directory, then published atomically by writing
    the run's row.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, str(path)
        schema = f"{SCHEMAS['training_runs']}, folder string"
        self._runs = KeyedTable(spark, files.join(path, "runs"), schema, ["run_id"])

    def log(
        self,
        run_id: int,
        started_at: datetime,
        dataset_md5: str,
        parameters: Mapping[str, object],
        bundle: Bundle,
        predictions_df: DataFrame,
    ) -> None:
        """Log a finished run, saving its two model artifacts as archives for `restore_bundle`."""
        store = ReportStore.create(
            self.spark, files.join(self.path, files.generate_unique_name("run"))
        )
        paths = {}
        for artifact, archive in archive_parts(self.spark, bundle).items():
            paths[artifact] = (
                f"models/run-{run_id}-{bundle.classifier_md5}/{artifact}.zip"
            )
            files.write_bytes(
                self.spark, store.path(f"store/{paths[artifact]}"), archive
            )
        columns = StructType.fromDDL(SCHEMAS["run_predictions"]).names
        store.write_all(
            {
                "stored_files": read_file_store(self.spark, store.path("store")),
                "run_predictions": predictions_df.toDF(*columns),
            }
        )
        row = (
            *(run_id, started_at, STATUS_FINISHED, dataset_md5),
            *(paths["vectorizer"], bundle.vectorizer_md5),
            *(paths["classifier"], bundle.classifier_md5),
            [(name, str(value)) for name, value in parameters.items()],
            [(BUNDLE_TAG, bundle.path)],
            store.root,
        )
        self._runs.upsert(create_literal_table(self.spark, [row], self._runs.schema))

    def added_to(self, existing: TrackingTables) -> TrackingTables:
        """Return the existing tables merged with the logged runs, replacing matching run IDs."""
        runs_df = self._runs.read()
        run_dirs = dict(runs_df.select("run_id", "folder").collect())
        if not run_dirs:
            return existing

        def read_logged_table(name: str) -> DataFrame:
            paths = (files.join(run_dir, name) for run_dir in run_dirs.values())
            return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

        is_unlogged_run = ~col("run_id").isin(list(run_dirs))
        logged_files_df = read_logged_table("stored_files")
        # Small enough to broadcast: each logged run has only two paths.
        other_files_df = existing.stored_files.join(
            broadcast(logged_files_df.select("path")), "path", "anti"
        )
        return TrackingTables(
            existing.training_runs.filter(is_unlogged_run).unionByName(
                runs_df.drop("folder")
            ),
            other_files_df.union(logged_files_df),
            existing.run_predictions.filter(is_unlogged_run).union(
                read_logged_table("run_predictions")
            ),
        )
