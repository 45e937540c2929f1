"""Persistent queue of near-duplicate pairs for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from textgate.functions.logic import null_as_zero
from textgate.operators.reviews import (
    COPY,
    DISTINCT,
    PAIR_KEY,
    get_latest_verdicts,
    normalize_pair_order,
)
from textgate.sources import files
from textgate.sources.keyed_table import KeyedTable
from textgate.sources.tables import SCHEMAS

STATE_PENDING = "pending"
QUEUE_SCHEMA = """
    source_pos bigint, neighbor_pos bigint, similarity double, reviews bigint, state string"""


class ReviewQueue:
    """Candidate pairs with their similarity scores and review state. Stores no raw text.

    Reviews are stored in a separate table keyed by id, so the final state is the same whether they
    arrive out of order, in multiple batches, more than once or before their pair.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.pairs = KeyedTable(
            spark, files.join(path, "pairs"), QUEUE_SCHEMA, PAIR_KEY
        )
        self.reviews = KeyedTable(
            spark, files.join(path, "reviews"), SCHEMAS["pair_reviews"], ["review_id"]
        )

    def add_candidates(self, pairs: DataFrame) -> None:
        """Upsert candidate pairs. Each must have `source_pos < neighbor_pos` and a `similarity`."""
        self.pairs.upsert(self._with_state(pairs))

    def merge_reviews(self, reviews: DataFrame) -> None:
        """Upsert the reviews and update only the affected pairs."""
        reviews = normalize_pair_order(reviews)
        self.reviews.upsert(reviews.distinct())
        affected_pairs = self.pairs.read().join(
            reviews.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_semi"
        )
        self.pairs.upsert(self._with_state(affected_pairs))

    def read(self) -> DataFrame:
        """Return every pair with its `reviews` count and `state`: copy, distinct or pending."""
        return self.pairs.read()

    def _with_state(self, pairs: DataFrame) -> DataFrame:
        state = when(col("verdict").isin(COPY, DISTINCT), col("verdict")).otherwise(
            STATE_PENDING
        )
        return (
            pairs.select(*PAIR_KEY, "similarity")
            .join(get_latest_verdicts(self.reviews.read()), PAIR_KEY, "left")
            .withColumns({"reviews": null_as_zero("reviews"), "state": state})
        )
