"""Atomic, idempotent upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from textgate.sources import files
from textgate.sources.tables import create_literal_table


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which upserting a key replaces all earlier rows for that key.

    Each upsert writes only its own rows to a new directory, then commits them with a numbered
    marker file. Interrupted writes are therefore invisible, and readers keep the latest rows for
    each key. Every `snapshot_every`-th upsert writes a full snapshot to bound read amplification.
    Nothing is deleted automatically; directories older than the last snapshot may be expired.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 50

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table using the schema and keys from its latest commit."""
        placeholder = cls(spark, str(path), "", [])
        marker_path = placeholder._marker(max(placeholder.versions(), default=0))
        files.require_input(spark, marker_path)
        return cls(spark, str(path), **files.read_json(spark, marker_path)["table"])

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = files.list_names(self.spark, files.join(self.path, "versions"))
        return [int(name.removesuffix(".json")) for name in names]

    def has_version(self, version: int) -> bool:
        """Return whether the given version has been committed."""
        return files.exists(self.spark, self._marker(version))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before the given version."""
        end_version = self._next_version() if before is None else before
        if end_version == 0:
            return create_literal_table(self.spark, [], self.schema)
        df = self._rows_since_snapshot(end_version)
        is_snapshot = (end_version - 1) % self.snapshot_every == 0
        return (df if is_snapshot else self._latest(df)).drop("_version")

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in the given version."""
        return self._rows([version]).filter(col("_version") == version).drop("_version")

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Insert or replace the rows for each key in `changes`, leaving other keys unchanged.

        Streams pass their batch id as `version`, which makes replaying a batch a no-op.
        Versions must be consecutive from 0, and a single writer is assumed.
        """
        version = self._next_version() if version is None else version
        if self.has_version(version):
            return
        df = changes.to(StructType.fromDDL(self.schema))
        df = df.withColumn("_version", lit(version).cast("long"))
        if version > 0 and version % self.snapshot_every == 0:
            df = self._latest(df.unionByName(self._rows_since_snapshot(version)))
        folder = files.generate_unique_name(f"rows-{version:010d}")
        df.write.parquet(files.join(self.path, folder))
        metadata = {
            "schema": self.schema,
            "keys": self.keys,
            "snapshot_every": self.snapshot_every,
        }
        files.write_json(
            self.spark, self._marker(version), {"folder": folder, "table": metadata}
        )

    def _next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def _marker(self, version: int) -> str:
        return files.join(self.path, "versions", f"{version:010d}.json")

    def _rows_since_snapshot(self, end_version: int) -> DataFrame:
        snapshot_version = (
            (end_version - 1) // self.snapshot_every * self.snapshot_every
        )
        return self._rows(range(snapshot_version, end_version))

    def _rows(self, versions: Iterable[int]) -> DataFrame:
        markers = (
            files.read_json(self.spark, self._marker(version)) for version in versions
        )
        folders = [files.join(self.path, marker["folder"]) for marker in markers]
        return self.spark.read.schema(f"{self.schema}, _version bigint").parquet(
            *folders
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        return df.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")
