"""Read and write reports in a job's output directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from textgate.errors import InputError
from textgate.session import map_concurrently
from textgate.sources import files


@dataclass(frozen=True)
class ReportStore:
    """A write-once store of named Parquet tables and JSON records under one root path."""

    spark: SparkSession
    root: str

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> ReportStore:
        """Create a store in a new or empty directory, failing fast if output already exists.

        The path is made absolute because records and the registry reference files under it.
        """
        if files.list_names(spark, root):
            raise InputError(f"The output folder is not empty: {root}")
        return cls(spark, files.qualify_path(spark, root))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return files.join(self.root, name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back so that downstream steps do not recompute it."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        written = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written, strict=True))

    def read(self, name: str) -> DataFrame:
        """Read a previously written table."""
        return self.spark.read.parquet(self.path(name))

    def write_record(self, name: str, content: Mapping[str, Any]) -> None:
        """Write a small record to `<name>.json`."""
        files.write_json(self.spark, self.path(f"{name}.json"), content)

    def read_record(self, name: str) -> dict[str, Any] | None:
        """Read a JSON record, or return None if it does not exist."""
        path = self.path(f"{name}.json")
        return (
            files.read_json(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )
