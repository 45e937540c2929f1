"""Find similar pairs, connected components and nearest neighbours in groups of distinct texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from textgate.functions.logic import alias_columns
from textgate.kernels.comparisons import (
    TextTile,
    find_exact_links,
    nearest,
    pairs,
    compute_similarity_stats,
)
from textgate.operators.graph import connected_components
from textgate.operators.joins import join_groups
from textgate.operators.similarity.space import TextSpace
from textgate.operators.similarity.tiles import TileComparator, CandidateGroups, Tiling
from textgate.sources.scratch import MaterializedTable, materialize

GROUP_EDGE_SCHEMA = "group long, left long, right long"
NEIGHBOR_SCHEMA = "group long, doc long, neighbor long, similarity double"
MATCH_STATS_SCHEMA = (
    "doc long, root long, family_root long, similarity double, alike long, near long"
)
# Below this similarity, sketches prune too few pairs.
MIN_SKETCH_THRESHOLD = 0.7


def find_similar_pairs(
    space: TextSpace,
    groups: CandidateGroups,
    threshold: float,
    passthrough_cols: Sequence[str] = ("copies",),
    settled: Column | None = None,
) -> DataFrame:
    """Return the pairs of texts at or above the threshold, once per group they share.

    Args:
        space: The texts and their weights.
        groups: The candidate groups within which texts are compared.
        threshold: The minimum similarity of a pair.
        passthrough_cols: Member columns to return for both sides of a pair. Aggregating over them
            reduces the pairs map-side, whereas a join would shuffle every pair.
        settled: A pair may be skipped if both of its texts satisfy this predicate.

    Returns:
        left, right, similarity, and left_<name> and right_<name> for each passthrough column.
    """
    common_idf = space.common
    dtypes = dict(groups.members.dtypes)
    extra_fields = "".join(
        f", left_{name} {dtypes[name]}, right_{name} {dtypes[name]}"
        for name in passthrough_cols
    )
    return Tiling(groups, space.limits.text_block, settled).compare(
        lambda tile: pairs(tile, common_idf.value, threshold, passthrough_cols),
        f"left long, right long, similarity double{extra_fields}",
    )


def find_text_components(
    space: TextSpace, groups: CandidateGroups, threshold: float
) -> DataFrame:
    """Find the connected components of similar texts without materializing all of their pairs.

    Returns:
        node and component for each text that has a match.
    """
    common_idf = space.common
    return find_tiled_components(
        Tiling(groups, space.limits.text_block),
        lambda tile: find_exact_links(tile, common_idf.value, threshold),
    )


def compute_match_stats(
    space: TextSpace,
    groups: CandidateGroups,
    min_similarity: float,
    threshold: float,
    with_families: bool = False,
) -> DataFrame:
    """Compute components, best scores and pair counts in one pass, without shuffling the pairs.

    The groups must be disjoint.

    Returns:
        For each text with a match at or above `min_similarity`: doc, its component at the
        threshold, its best similarity, and its contribution to the counts of record pairs that are
        `near` or only `alike`. `with_families` adds `family`, its component at `min_similarity`.
    """
    common_idf = space.common
    tile_stats = Tiling(groups, space.limits.text_block).compare(
        lambda tile: compute_similarity_stats(
            tile, common_idf.value, min_similarity, threshold
        ),
        MATCH_STATS_SCHEMA,
    )
    partial_stats = materialize(tile_stats, "tallies").frame
    components = connected_components(
        partial_stats.select("doc", "root").toDF("left", "right")
    )
    totals = partial_stats.groupBy("doc").agg(
        *alias_columns(
            similarity=F.max("similarity"), alike=F.sum("alike"), near=F.sum("near")
        )
    )
    match_stats = totals.join(components.withColumnRenamed("node", "doc"), "doc")
    if not with_families:
        return match_stats
    families = connected_components(
        partial_stats.select("doc", "family_root").toDF("left", "right")
    )
    return match_stats.join(families.toDF("doc", "family"), "doc")


def find_tiled_components(tiling: Tiling, comparator: TileComparator) -> DataFrame:
    """Return the connected components of the edges that a comparator yields."""
    return connected_components(spanning_links(tiling, comparator))


def spanning_links(
    tiling: Tiling, comparator: TileComparator, flag_col: str | None = None
) -> DataFrame:
    """Return a subset of the comparator's edges that preserves their connected components.

    Members of an oversized group that match the same pilot text are already connected, so they are
    not compared with each other. A huge group of near-duplicates therefore takes linear time. If
    the comparator adds the boolean column `flag_col`, only flagged edges count as connecting.
    """
    pilot = tiling.pilot()
    schema = (
        f"{GROUP_EDGE_SCHEMA}, {flag_col} boolean" if flag_col else GROUP_EDGE_SCHEMA
    )
    if pilot is None:
        return tiling.compare(comparator, schema)
    pilot_edges = materialize(pilot.compare(comparator, schema), "pilot-links").frame
    connecting_edges = pilot_edges.filter(col(flag_col)) if flag_col else pilot_edges
    hubs = (
        connecting_edges.groupBy("group", "left")
        .count()
        .groupBy("group")
        .agg(max_by("left", "count").alias("hub"), F.sum("count").alias("links"))
    )
    connected_docs = (
        join_groups(
            connecting_edges,
            materialize(hubs, "hubs"),
            "group",
            size="links",
            salt="right",
        )
        .filter(col("left") == col("hub"))
        .select("group", col("right").alias("doc"))
    )
    remaining_edges = tiling.skipping(connected_docs).compare(comparator, schema)
    return pilot_edges.unionByName(remaining_edges)


def find_nearest_neighbors(
    space: TextSpace,
    groups: CandidateGroups,
    min_similarity: float = 0,
    early_stop_threshold: float | None = None,
    num_bins: int | None = None,
) -> DataFrame:
    """Find each text's nearest neighbour among the texts that share a group and an n-gram with it.

    A suboptimal neighbour may be returned if the best score is below `min_similarity`, or if both
    scores fall in the same one of `num_bins` equal-width bins. Texts in an oversized group whose
    similarity to a pilot text reaches `early_stop_threshold` are not compared with each other.

    Returns:
        doc, neighbor, similarity.
    """

    def search(tiling: Tiling) -> DataFrame:
        return _find_nearest_in_tiles(space, tiling, min_similarity, num_bins)

    tiling = Tiling(groups, space.limits.nearest_block)
    pilot = None if early_stop_threshold is None else tiling.pilot()
    if pilot is None:
        return select_best_neighbors(search(tiling))
    pilot_neighbors = materialize(search(pilot), "pilot-neighbors").frame
    remaining = tiling.skipping(
        pilot_neighbors.filter(col("similarity") >= early_stop_threshold)
    )
    return select_best_neighbors(pilot_neighbors, search(remaining))


def find_closer_neighbors(
    space: TextSpace,
    groups: CandidateGroups,
    queries: MaterializedTable,
    num_bins: int | None = None,
) -> DataFrame:
    """Return neighbours that beat the `known` score of each `doc` in `queries`, including the best.

    Non-query texts are not compared with each other.
    """
    flagged = groups.with_facts(queries.for_join().withColumn("asks", lit(True)))
    seeded = replace(flagged, members=flagged.members.fillna(1.0, "known"))
    tiling = Tiling(seeded, space.limits.nearest_block, settled=col("asks").isNull())
    return _find_nearest_in_tiles(space, tiling, 0, num_bins)


def select_best_neighbors(*neighbor_dfs: DataFrame) -> DataFrame:
    """Return the `neighbor` with the highest `similarity` for each `doc` across the inputs."""
    candidates = reduce(
        DataFrame.union,
        (df.select("doc", "neighbor", "similarity") for df in neighbor_dfs),
    )
    best = F.max(struct("similarity", "neighbor"))
    return candidates.groupBy("doc").agg(
        *alias_columns(neighbor=best["neighbor"], similarity=best["similarity"])
    )


def _find_nearest_in_tiles(
    space: TextSpace, tiling: Tiling, min_similarity: float, num_bins: int | None
) -> DataFrame:
    common_idf = space.common
    counter = space.effort.scored
    pools, cells = (
        (space.pools, space.cells)
        if min_similarity < MIN_SKETCH_THRESHOLD
        else (None, None)
    )

    def search_tile(table: pa.Table) -> Iterator[pa.Table]:
        tile = TextTile(table, common_idf.value)
        bounds = (
            tile.close_bounds(pools.value, cells)
            if pools
            else tile.rough_bounds(min_similarity)
        )
        return nearest(tile, bounds, min_similarity, num_bins, counter.add)

    return tiling.compare(search_tile, NEIGHBOR_SCHEMA)
