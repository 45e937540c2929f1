"""Manual review verdicts on candidate duplicates, and the duplicate groups they confirm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
)

from textgate.corpus import COMPLAINTS, CorpusSpec
from textgate.functions.logic import null_as_false
from textgate.operators.graph import (
    symmetrize_edges,
    connected_components,
    join_endpoint_attributes,
)
from textgate.operators.joins import join_groups
from textgate.sources.scratch import MaterializedTable, materialize

COPY, DISTINCT = "copy", "distinct"
PAIR_KEY = ["source_pos", "neighbor_pos"]


def normalize_pair_order(reviews: DataFrame) -> DataFrame:
    """Reorder each reviewed pair so that `source_pos` is the smaller position."""
    return reviews.withColumns(
        {"source_pos": least(*PAIR_KEY), "neighbor_pos": greatest(*PAIR_KEY)}
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest `verdict` (even if null) and number of `reviews` per unordered pair."""
    latest_review = F.max(struct("reviewed_at", "review_id", "verdict"))
    return (
        normalize_pair_order(reviews)
        .groupBy(*PAIR_KEY)
        .agg(
            latest_review["verdict"].alias("verdict"),
            count_distinct("review_id").alias("reviews"),
        )
    )


def find_confirmed_duplicates(
    reviews: DataFrame, corpus: DataFrame, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Return the position and `keeper_pos` of records linked transitively by `copy` verdicts."""
    verdicts, nodes = _get_reviewed_pairs(reviews, corpus, spec)
    return _find_duplicate_components(verdicts, nodes).toDF(spec.position, "keeper_pos")


def build_reviewed_duplicate_groups(
    reviews: DataFrame, corpus: DataFrame, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Return the output of `find_confirmed_duplicates` with `group_size` and `contradicted` added.

    A group is contradicted if any pair of its records has a latest verdict of `distinct`.
    """
    verdicts, nodes = _get_reviewed_pairs(reviews, corpus, spec)
    members = materialize(
        _find_duplicate_components(verdicts, nodes).join(nodes.frame, "node"), "copies"
    )
    contradictions = (
        join_endpoint_attributes(verdicts.filter(col("verdict") == DISTINCT), members)
        .filter(col("left_component") == col("right_component"))
        .select(
            col("left_component").alias("component"), lit(True).alias("contradicted")
        )
        .distinct()
    )
    groups = (
        members.frame.groupBy("component")
        .agg(count("*").alias("group_size"))
        .join(contradictions, "component", "left")
    )
    return join_groups(
        members.frame,
        materialize(groups, "groups"),
        "component",
        size="group_size",
        salt="node",
    ).select(
        col("node").alias(spec.position),
        col("component").alias("keeper_pos"),
        "group_size",
        null_as_false("contradicted").alias("contradicted"),
    )


def _get_reviewed_pairs(
    reviews: DataFrame, corpus: DataFrame, spec: CorpusSpec
) -> tuple[DataFrame, MaterializedTable]:
    """Return the (left, right, verdict) pairs, and (node, degree) for endpoints in the corpus."""
    labeled_pairs = (
        get_latest_verdicts(reviews.filter(col("source_pos") != col("neighbor_pos")))
        .filter(col("verdict").isin(COPY, DISTINCT))
        .select(
            col("source_pos").alias("left"),
            col("neighbor_pos").alias("right"),
            "verdict",
        )
    )
    verdicts = materialize(labeled_pairs, "verdicts").frame
    nodes = (
        symmetrize_edges(verdicts)
        .groupBy("node")
        .agg(count("*").alias("degree"))
        .join(corpus.select(col(spec.position).alias("node")), "node")
    )
    return verdicts, materialize(nodes, "reviewed-records")


def _find_duplicate_components(
    verdicts: DataFrame, nodes: MaterializedTable
) -> DataFrame:
    return connected_components(
        join_endpoint_attributes(verdicts.filter(col("verdict") == COPY), nodes)
    )
