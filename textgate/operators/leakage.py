"""Detect data leakage: held-out records with a near-duplicate in the training set."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from textgate.functions.logic import explode_rows, alias_columns
from textgate.operators.joins import join_groups
from textgate.operators.similarity import NEAR_DUPLICATE_SIMILARITY, TextSpace
from textgate.operators.similarity.blocking import build_candidate_groups
from textgate.operators.similarity.search import find_similar_pairs
from textgate.sources.scratch import materialize


class LeakageResult(NamedTuple):
    """The result of `find_leaks`.

    Attributes:
        records: The target records, with a `leaked` flag and the `source_pos`, `source_label` and
            `similarity` of the most similar source. Those three are null if there is no match.
        roles: Per-text counts used by `similarity.recall.source_recall` to estimate missed leaks.
    """

    records: DataFrame
    roles: DataFrame


def find_leaks(
    space: TextSpace,
    sources: Column,
    targets: Column,
    approximate: bool = False,
    threshold: float = NEAR_DUPLICATE_SIMILARITY,
) -> LeakageResult:
    """Find the targets that directly match a source. Sources are not compared with each other.

    Args:
        space: The corpus.
        sources: Filter for the source records, such as the training rows. Blank texts are ignored.
        targets: Filter for the records to check. Must not overlap with `sources`.
        approximate: Search in near-linear time. May miss near-duplicates, but never exact ones.
        threshold: The minimum similarity for a match.
    """
    position = space.spec.position
    label = space.spec.label
    source = struct(*alias_columns(source_pos=col(position), source_label=col(label)))
    role_counts = alias_columns(sources=count_if(sources), targets=count_if(targets))
    text_stats = space.per_text(
        *role_counts, F.min(when(sources, source)).alias("source")
    )
    roles = materialize(text_stats, "roles").frame
    source_docs = roles.filter(col("sources") > 0)
    exact_matches = source_docs.filter(col("targets") > 0).select(
        "doc", lit(1.0), "source"
    )
    near_matches = _nearest_sources(space, roles.drop("source"), threshold, approximate)
    matches = (
        _with_source(near_matches, source_docs)
        .select("doc", "similarity", "source")
        .union(exact_matches)
    )

    records = space.per_record(matches.select("doc", "source.*", "similarity")).filter(
        targets
    )
    flags = near_matches.select("doc", lit(1).cast("long").alias("flagged"))
    return LeakageResult(
        records.withColumn("leaked", col("doc").isNotNull()).drop("doc", "copies"),
        roles.drop("source").join(flags, "doc", "left").fillna(0, "flagged"),
    )


def _nearest_sources(
    space: TextSpace, roles: DataFrame, threshold: float, approximate: bool
) -> DataFrame:
    """Return the best source match (`doc`, `neighbor`, `similarity`) for targets with no exact match."""
    is_unmatched_target = (col("targets") > 0) & (col("sources") == 0)
    groups = build_candidate_groups(space, threshold, approximate).with_facts(roles)
    pairs = find_similar_pairs(
        space, groups, threshold, ["sources", "targets"], settled=~is_unmatched_target
    )
    directed_pairs = explode_rows(
        {
            "doc": col(side),
            "neighbor": col(other_side),
            "partners": col(f"{other_side}_sources"),
        }
        | {name: col(f"{side}_{name}") for name in ("sources", "targets")}
        for side, other_side in (("left", "right"), ("right", "left"))
    )
    # Round so that floating-point noise cannot break ties between equally similar sources.
    best_match = F.max(struct(F.round("similarity", 9), "neighbor", "similarity"))
    nearest = (
        pairs.select(directed_pairs, "similarity")
        .filter(is_unmatched_target & (col("partners") > 0))
        .groupBy("doc")
        .agg(
            *alias_columns(
                neighbor=best_match["neighbor"], similarity=best_match["similarity"]
            )
        )
    )
    return materialize(nearest, "near-sources").frame


def _with_source(near: DataFrame, holders: DataFrame) -> DataFrame:
    match_counts = near.groupBy("neighbor").count()
    matched_sources = match_counts.join(
        holders.select(col("doc").alias("neighbor"), "source"), "neighbor"
    )
    sources_table = materialize(matched_sources, "sources")
    return join_groups(near, sources_table, "neighbor", size="count", salt="doc")
