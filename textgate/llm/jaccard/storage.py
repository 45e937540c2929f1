"""Materialize the join's intermediate tables with partition counts suited to their size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

from textgate.session import get_core_count
from textgate.sources.scratch import MaterializedTable, materialize

TASK_BYTES = 8 << 20


def limit_partitions_by_source(source: MaterializedTable, df: DataFrame) -> DataFrame:
    """Coalesce `df` based on the measured size of `source`, assuming `df` is not much larger.

    The session's shuffle partition count is tuned for the full corpus. Most intermediate tables are
    far smaller and would otherwise produce thousands of nearly empty files wherever Spark does not
    coalesce partitions itself.
    """
    return df.coalesce(
        max(get_core_count(df.sparkSession), math.ceil(source.size / TASK_BYTES))
    )


def materialize_sized(
    source: MaterializedTable, df: DataFrame, name: str, **totals: Column
) -> MaterializedTable:
    """Materialize `df` after coalescing it with `limit_partitions_by_source`."""
    return materialize(limit_partitions_by_source(source, df), name, **totals)
