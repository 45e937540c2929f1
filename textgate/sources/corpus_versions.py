"""Append-only, versioned corpus storage."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from textgate.errors import InputError
from textgate.sources import files
from textgate.sources.reports import ReportStore

ROWS_TABLE = "rows"


@dataclass(frozen=True)
class CorpusVersionStore:
    """Corpus versions stored under one path, numbered from 0.

    Each version is written to its own directory and then published with a numbered commit marker.
    Readers never see partial writes, rows are never rewritten, and old versions stay readable.
    """

    spark: SparkSession
    path: str

    def latest(self) -> int | None:
        """Return the latest version number, or None if no version has been published."""
        marker_names = files.list_names(self.spark, files.join(self.path, "versions"))
        return max(
            (int(name.removesuffix(".json")) for name in marker_names), default=None
        )

    def record(self, version: int) -> dict[str, Any]:
        """Return the commit metadata of a published version."""
        files.require_input(self.spark, self._marker(version))
        return files.read_json(self.spark, self._marker(version))

    def folder(self, version: int) -> ReportStore:
        """Return the store for a version's tables, including its appended rows (`ROWS_TABLE`)."""
        return ReportStore(
            self.spark, files.join(self.path, self.record(version)["folder"])
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the full corpus as of a version, defaulting to the latest."""
        end_version = (self.latest() or 0) if version is None else version
        return self.spark.read.parquet(
            *(self.folder(n).path(ROWS_TABLE) for n in range(end_version + 1))
        )

    def draft(self) -> ReportStore:
        """Create a store in a new directory for an unpublished version's tables."""
        return ReportStore.create(
            self.spark, files.join(self.path, files.generate_unique_name("tables"))
        )

    def publish(
        self, version: int, draft: ReportStore, metadata: Mapping[str, Any]
    ) -> None:
        """Commit a draft as the given version. Raises `InputError` if it already exists."""
        commit_metadata = {**metadata, "folder": draft.root.rpartition("/")[2]}
        try:
            files.write_json(self.spark, self._marker(version), commit_metadata)
        except FileExistsError:
            raise InputError(
                f"Another job has published version {version}; run again"
            ) from None

    def _marker(self, version: int) -> str:
        return files.join(self.path, "versions", f"{version:010d}.json")
