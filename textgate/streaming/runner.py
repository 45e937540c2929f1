"""Shared settings, query startup and deduplication for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from textgate.session import SHUFFLE_PARTITIONS_KEY, get_core_count, session_settings
from textgate.sources import files
from textgate.sources.keyed_table import KeyedTable

# State grows with request volume, so keep it on disk in RocksDB with changelog checkpointing.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Output, trigger and watermark settings for a streaming job.

    Attributes:
        output_dir: Directory for the job's tables and checkpoint. Reusing it resumes the job.
        interval: Trigger interval, such as "1 minute". None processes available data and stops.
        horizon: Watermark delay, such as "3 days". Rows arriving later are dropped, which bounds
            the state. None allows any lateness and therefore keeps every request id in state.
    """

    output_dir: str
    interval: str | None = None
    horizon: str | None = None

    def path(self, name: str) -> str:
        """Return the path of the named table or checkpoint."""
        return files.join(self.output_dir, name)


@dataclass(frozen=True)
class StreamJob:
    """A running query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def deduplicate_requests(
    stream: DataFrame, time_col: str, settings: StreamSettings
) -> DataFrame:
    """Deduplicate by `request_id`. If `horizon` is set, watermark on `<time_col>_event`."""
    if settings.horizon is None:
        return stream.dropDuplicates(["request_id"])
    event_time_col = f"{time_col}_event"
    return (
        stream.withColumn(event_time_col, col(time_col).cast("timestamp"))
        .withWatermark(event_time_col, settings.horizon)
        .dropDuplicates(["request_id", event_time_col])
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint.

    Every micro-batch opens and commits each partition's state store, so a new stream defaults
    to one shuffle partition per core unless the session sets a partition count.
    """
    partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) or str(
        get_core_count(spark)
    )
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    with session_settings(
        spark, STATE_STORE_CONFIG | {SHUFFLE_PARTITIONS_KEY: partitions}
    ):
        return writer.trigger(**trigger).start(
            checkpointLocation=settings.path("checkpoint")
        )


def start_foreach_batch_query(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    settings: StreamSettings,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and its id."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(write_batch)
    return start(stream.sparkSession, writer, settings)


def start_upsert_job(
    stream: DataFrame, table: KeyedTable, settings: StreamSettings
) -> StreamJob:
    """Keep a table in sync with a streaming aggregate by upserting each batch's changed rows."""
    return StreamJob(
        start_foreach_batch_query(stream, partial(upsert_once, table), settings),
        table.read,
    )


def upsert_once(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Upsert a batch idempotently. Replays go to the noop sink so Spark's state still advances."""
    if table.has_version(batch_id):
        batch.write.format("noop").mode("append").save()
    else:
        table.upsert(batch, batch_id)
