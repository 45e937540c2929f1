"""Model registry backed by a table of versions, with a `champion` alias."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, lit, max_by, struct, when

from textgate.errors import BundleError
from textgate.functions.logic import null_as_false, null_as_zero
from textgate.model.bundle import Bundle, load_bundle, verify_bundle
from textgate.model.classifier import TextClassifier
from textgate.operators.ordering import row_index
from textgate.sources.keyed_table import KeyedTable
from textgate.sources.tables import SCHEMAS, create_literal_table

RUN_SCHEMA = """
    run_id bigint, started_at timestamp_ntz, dataset_md5 string, vectorizer_md5 string,
    classifier_md5 string, bundle_path string"""


class Champion(NamedTuple):
    """The model to serve and the version used to tag its predictions."""

    version: int
    classifier: TextClassifier


class ModelRegistry:
    """Model versions stored with the `model_versions` schema, plus `bundle_path` and `imported`.

    The champion is the version with the latest `promoted_at` entry. Promotion is therefore an
    atomic single-row write, so an interruption cannot leave two champions or none.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        schema = f"{SCHEMAS['model_versions']}, bundle_path string, imported boolean"
        self.table = KeyedTable(
            spark, str(path), schema, ["model_version"], snapshot_every=1
        )

    def versions(self) -> DataFrame:
        """Return all versions, with `is_champion` true for at most one."""
        versions_df = self.table.read()
        champion_version = versions_df.select(_champion_agg()["model_version"]).scalar()
        return versions_df.withColumn(
            "is_champion", null_as_false(col("model_version") == champion_version)
        )

    def import_versions(self, versions_df: DataFrame) -> None:
        """Seed the registry from an existing `model_versions` table. No-op once initialized."""
        imported_df = versions_df.withColumns(
            {"bundle_path": lit(None), "imported": lit(True)}
        )
        self.table.upsert(imported_df, version=0)

    def register(self, runs_df: DataFrame) -> None:
        """Assign sequential version numbers to unregistered runs, oldest first.

        Args:
            runs_df: Training runs with the columns in `RUN_SCHEMA`.
        """
        existing_df = self.table.read()
        unregistered_df = runs_df.join(
            existing_df.select("run_id"), "run_id", "left_anti"
        )
        indexed_df = row_index(unregistered_df, ["started_at", "run_id"])
        if indexed_df.isEmpty():
            return
        max_version = existing_df.select(null_as_zero(F.max("model_version"))).scalar()
        version_columns = {
            "model_version": max_version + col("row_index") + 1,
            "registered_at": lit(_utc_now().isoformat()).cast("timestamp_ntz"),
            "promoted_at": array(),
            "imported": lit(False),
        }
        self.table.upsert(indexed_df.withColumns(version_columns))

    def register_bundle(self, bundle: Bundle, run_id: int, dataset_md5: str) -> int:
        """Register a run's bundle if the run is not yet registered, and return its version."""
        run_version = F.max(when(col("run_id") == run_id, col("model_version")))
        version, max_version = (
            self.table.read().agg(run_version, F.max("model_version")).first()
        )
        if version is None:
            version = (max_version or 0) + 1
            checksums = (dataset_md5, bundle.vectorizer_md5, bundle.classifier_md5)
            self._store(
                (version, run_id, _utc_now(), *checksums, [], bundle.path, False)
            )
        return version

    def promote(self, version: int, *, again: bool = False) -> None:
        """Assign the `champion` alias to a registered version.

        A previously promoted version is promoted only if `again` is set, so rerunning a job
        never undoes a later promotion or a rollback.

        Raises:
            BundleError: The version is unknown, or is not servable while the current champion is.
        """
        candidate_agg = F.max(when(col("model_version") == version, struct("*")))
        candidate, champion = (
            self.table.read().agg(candidate_agg, _champion_agg()).first()
        )
        if candidate is None:
            raise BundleError(f"Version {version} is not registered")
        if any(candidate.promoted_at or []) and not again:
            return
        promoted_at = _utc_now()
        if champion is not None:
            if self._is_servable(champion) and not self._is_servable(candidate):
                raise BundleError(
                    f"Version {version} has no sound bundle, so version "
                    f"{champion.model_version} stays champion"
                )
            promoted_at = max(
                promoted_at,
                max(filter(None, champion.promoted_at)) + timedelta.resolution,
            )
        history = [*(candidate.promoted_at or []), promoted_at]
        self._store(tuple((candidate.asDict() | {"promoted_at": history}).values()))

    def load_champion(self) -> Champion:
        """Load the champion, verifying its registered checksums. There is no fallback."""
        (champion,) = self.table.read().agg(_champion_agg()).first()
        if champion is None:
            raise BundleError(
                f"No version in {self.table.path} holds the alias champion"
            )
        if champion.bundle_path is None:
            raise BundleError(
                f"The champion, version {champion.model_version}, has no bundle"
            )
        return Champion(
            champion.model_version,
            load_bundle(self.spark, _bundle_from_version(champion)),
        )

    def _is_servable(self, version_row: Row) -> bool:
        bundle = _bundle_from_version(version_row)
        try:
            return (
                bool(bundle.path) and verify_bundle(self.spark, bundle.path) == bundle
            )
        except BundleError:
            return False

    def _store(self, version_row: tuple) -> None:
        self.table.upsert(
            create_literal_table(self.spark, [version_row], self.table.schema)
        )


def _champion_agg() -> Column:
    """Build an aggregate that selects the most recently promoted row, or null if there is none."""
    last_promoted_at = array_max("promoted_at")
    sort_key = when(
        last_promoted_at.isNotNull(), struct(last_promoted_at, "model_version")
    )
    return max_by(struct("*"), sort_key)


def _bundle_from_version(version_row: Row) -> Bundle:
    return Bundle(
        version_row.bundle_path, version_row.vectorizer_md5, version_row.classifier_md5
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
