"""Classify a stream of submitted texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from textgate.model.registry import ModelRegistry
from textgate.plans.scoring import score_requests
from textgate.streaming.runner import (
    StreamJob,
    StreamSettings,
    deduplicate_requests,
    start,
)


def start_scoring(
    requests: DataFrame, registry: ModelRegistry, settings: StreamSettings
) -> StreamJob:
    """Score requests and append one row per request id to `results`, dropping duplicates.

    The champion model is loaded once, before the query starts. Reassigning the alias takes
    effect on the next restart, and only for requests that have no result yet.
    """
    spark = requests.sparkSession
    path = settings.path("results")
    champion = registry.load_champion()
    # Deduplicate after scoring to avoid shuffling the request text.
    scored = score_requests(requests, champion, carried=["received_at"])
    deduped = deduplicate_requests(scored, "received_at", settings)
    results = deduped.select(scored.drop("received_at").columns)
    query = start(
        spark, results.writeStream.format("parquet").option("path", path), settings
    )
    return StreamJob(query, lambda: spark.read.schema(results.schema).parquet(path))
