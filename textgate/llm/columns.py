"""Column helpers for handling null or malformed text and name collisions consistently across operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from textgate.errors import require_columns, require_string_column
from textgate.functions.logic import quoted_col
from textgate.llm.arrays import iter_text_chunks

Value = TypeVar("Value")

# Each Arrow batch is buffered off-heap several times between the JVM and Python. Spark's default
# batch size would use hundreds of megabytes per executor, even though tasks work in small chunks.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "8m"


def sanitized_text(df: DataFrame, text_col: str) -> Column:
    """Return a string column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    if dict(df.dtypes).get(text_col) != "void":
        require_string_column(df, text_col)
    return make_valid_utf8(coalesce(col(text_col), lit("")))


def select_id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only a bigint `id` and the sanitized `text`, to avoid column name collisions."""
    require_columns(df, id_col)
    return df.select(
        quoted_col(id_col).cast("long"), sanitized_text(df, text_col)
    ).toDF("id", "text")


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's `BATCH_SETTING` to `BATCH_SIZE`, unless it was set explicitly."""
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, BATCH_SIZE))


def map_texts(
    texts: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply an Arrow array function to non-null texts in bounded chunks, without a shuffle.

    The UDF is marked nondeterministic only to stop a filter on its output from evaluating it again.
    """

    @arrow_udf(return_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_chunks(batch))

    return map_chunks.asNondeterministic()(texts)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def deterministic_uniform(*cols: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) derived from a hash of the columns."""
    return shiftrightunsigned(xxhash64(*cols), 11) / 2**53


class WorkerSingleton(Generic[Value]):
    """An object that is lazily built once per Python worker and reused across tasks.

    The factory function is broadcast along with its closure. A worker releases the object when it
    moves on to a job that does not use it.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], Value]) -> None:
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Value:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]
