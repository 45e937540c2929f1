"""Classify submitted texts with the champion model. Outputs never include the input text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from textgate.errors import require_columns, require_string_column
from textgate.functions.service import MAX_REQUEST_CHARACTERS, rejection_reason
from textgate.model.registry import Champion, ModelRegistry
from textgate.session import ensure_parallelism
from textgate.sources.reports import ReportStore


def score_requests(
    requests: DataFrame,
    champion: Champion,
    max_characters: int = MAX_REQUEST_CHARACTERS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Classify or reject each row of a batch or streaming DataFrame with `request_id` and `text`.

    Returns:
        request_id, classification, model_version, reason and the passthrough columns in `carried`.
        Rejected requests have a reason, with null classification and model_version.
    """
    require_columns(requests, "request_id")
    require_string_column(requests, "text")
    is_accepted = col("reason").isNull()
    validated = requests.select(
        "request_id",
        "text",
        *carried,
        rejection_reason("text", max_characters).alias("reason"),
    ).withColumn("text", when(is_accepted, col("text")))
    return champion.classifier.classify(validated).select(
        "request_id",
        when(is_accepted, col("classification")).alias("classification"),
        when(is_accepted, champion.version).cast("long").alias("model_version"),
        "reason",
        *carried,
    )


def score_batch(
    requests: DataFrame,
    registry: ModelRegistry,
    output_dir: str,
    max_characters: int = MAX_REQUEST_CHARACTERS,
) -> DataFrame:
    """Load the champion once; write and return `results`, with one row per request id."""
    champion = registry.load_champion()
    reports = ReportStore.create(requests.sparkSession, output_dir)
    # Deduplicate after scoring to avoid shuffling the text column.
    results = score_requests(
        ensure_parallelism(requests), champion, max_characters
    ).distinct()
    return reports.write("results", results)
