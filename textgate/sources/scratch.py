"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it from executor loss, and collects
statistics so that the next step can be sized from measurements instead of estimates.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, count, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from textgate.errors import InputError
from textgate.functions.logic import quoted_col, null_as_zero
from textgate.session import get_broadcast_threshold
from textgate.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
FIELD_BYTES = 8
_OWN_FOLDER = files.generate_unique_name("textgate")


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table and the statistics collected while writing it.

    Attributes:
        frame: The DataFrame read back from storage.
        rows: The row count.
        size: The approximate in-memory size, in bytes.
        totals: Additional aggregates requested by the caller, with nulls replaced by 0.
    """

    frame: DataFrame
    rows: int
    size: int
    totals: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        return self.size <= get_broadcast_threshold(self.frame.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a join hint: broadcast if small, otherwise sort-merge."""
        return self.frame.hint("broadcast" if self.is_small else "merge")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this process's scratch directory, readable by every executor."""
    return files.join(
        _get_shared_dir(spark), _OWN_FOLDER, files.generate_unique_name(name)
    )


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames that read from it."""
    fs, hadoop_path = files.resolve_hadoop_path(
        spark, files.join(_get_shared_dir(spark), _OWN_FOLDER)
    )
    fs.delete(hadoop_path, True)


def materialize(frame: DataFrame, name: str, **totals: Column) -> MaterializedTable:
    """Write a table to scratch space, computing the named aggregates in the same pass."""
    return store(frame, new_scratch_path(frame.sparkSession, name), **totals)


def store(frame: DataFrame, path: str, **totals: Column) -> MaterializedTable:
    """Write a table, collect its statistics and read it back. The path must not exist yet."""
    row_bytes = sum(
        _bytes(quoted_col(column.name), column.dataType) for column in frame.schema
    )
    metric_exprs = {"_rows": count("*"), "_size": F.sum(lit(row_bytes)), **totals}
    observation = Observation()
    metric_cols = (expr.alias(key) for key, expr in metric_exprs.items())
    frame.observe(observation, *metric_cols).write.parquet(path)
    metrics = {key: value or 0 for key, value in observation.get.items()}
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return MaterializedTable(
        materialized_df, metrics.pop("_rows"), metrics.pop("_size"), metrics
    )


def _bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's in-memory size: a constant for fixed-width types, else an expression."""
    if isinstance(kind, (StringType, BinaryType)):
        return FIELD_BYTES + null_as_zero(octet_length(value)).cast("long")
    if isinstance(kind, StructType):
        return FIELD_BYTES + sum(
            _bytes(value[child.name], child.dataType) for child in kind
        )
    if isinstance(kind, ArrayType):
        zero = lit(0).cast("long")
        array_bytes = aggregate(
            value, zero, lambda acc, x: acc + _bytes(x, kind.elementType)
        )
        return FIELD_BYTES + null_as_zero(array_bytes)
    return FIELD_BYTES


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise InputError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="textgate-")
    # Intermediate tables contain text, so delete this implicitly created directory on exit.
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
