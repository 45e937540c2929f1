"""Exact Jaccard verification of candidate pairs.

Each text is shuffled to a tile once, regardless of how many candidates it has there. A single
matrix product over the shingles that occur at least twice then gives every intersection size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    min_by,
    posexplode,
    size,
    xxhash64,
)

from textgate.kernels.components import union_edges
from textgate.llm.arrays import (
    sizes_to_bounds,
    iter_text_chunks,
    is_run_start,
    segment_ids,
)
from textgate.llm.jaccard.minhash import JaccardSettings, hash_shingles
from textgate.llm.jaccard.storage import materialize_sized
from textgate.llm.jaccard.tiles import Tiling, build_tiles, most_central_payload
from textgate.operators.joins import join_groups
from textgate.sources.scratch import MaterializedTable

# Maximum number of cells of the text-by-shingle matrix held in memory at once.
MAX_MATRIX_CELLS = 1 << 22
# Number of members sampled by hash to compute a large group's center. Affects performance only.
CENTER_SAMPLE_SIZE = 9


def verification_groups(members: MaterializedTable) -> DataFrame:
    """Split candidate components into verification groups, choosing the lower shuffle volume.

    Most components are small or dense and form a single group. A sparse one, such as a long chain
    of edits, has far fewer candidates than pairs, so each matched prefix becomes a group instead.

    Returns:
        One row per text and `group`, with its `group_load` and the text's `earlier` groups. Two
        texts that share an earlier group are already compared in that group.
    """

    def with_group_load(df: DataFrame, is_sparse: Column) -> tuple[DataFrame, int]:
        totals = df.groupBy("group").agg(
            F.sum("load").alias("group_load"),
            count("*").alias("size"),
            is_sparse.alias("sprawls"),
        )
        totals_table = materialize_sized(
            members, totals, "loads", sprawling=count_if("sprawls")
        )
        joined_df = join_groups(
            df, totals_table, "group", size="size", salt="text"
        ).drop("size")
        return joined_df, totals_table.totals["sprawling"]

    prefix_cost = col("load") * (size("prefixes") + col("load") * col("centrality"))
    components, num_sparse = with_group_load(
        members.frame, F.sum("load") ** 2 > F.sum(prefix_cost)
    )
    groups = components.filter(~col("sprawls")).withColumn(
        "earlier", array().cast("array<long>")
    )
    if num_sparse:
        passthrough_columns = members.frame.drop("group").columns
        prefix_groups = (
            components.filter("sprawls")
            .select(*passthrough_columns, posexplode("prefixes").alias("turn", "group"))
            .withColumn("earlier", F.slice("prefixes", 1, col("turn")))
        )
        groups = groups.unionByName(
            with_group_load(prefix_groups.drop("turn"), lit(False))[0]
        )
    return groups.drop("prefixes", "sprawls")


def verified_links(
    members: DataFrame, settings: JaccardSettings, counted: bool
) -> DataFrame:
    """Verify candidates and return rows of `text`, `root` and `links`, possibly several per text.

    The (text, root) edges have the same connected components as the links. If `counted`, a text's
    `links` values sum to the number of linked documents with a different text.

    Members of a large group that are close to its center are linked without pairwise comparison.
    """
    tiling = _build_tiling(members, settings, counted)

    def summarize_links(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        text_ids = batch["text"].to_numpy()
        copies = batch["copies"].to_numpy()
        roots = np.arange(len(batch))
        link_counts = np.zeros(len(batch), np.int64)
        for left, right, _ in _find_tile_links(batch, bounds, settings):
            union_edges(roots, left, right)
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
        summary = pa.record_batch(
            {"text": text_ids, "root": text_ids[roots], "links": link_counts}
        )
        yield summary.filter(link_counts > 0)

    tile_links = tiling.compare(
        summarize_links, "block", "text long, root long, links long"
    )
    settled_link_count = col("settled_copies") - col("copies")
    return tile_links.union(tiling.settled.select("text", "leader", settled_link_count))


def verified_pairs(members: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each linked pair once, as `left` and `right` text ids and their `jaccard` similarity."""

    def emit_pairs(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        text_ids = batch["text"].to_numpy()
        for left, right, jaccard in _find_tile_links(batch, bounds, settings):
            yield pa.record_batch(
                {"left": text_ids[left], "right": text_ids[right], "jaccard": jaccard}
            )

    tiling = build_tiles(members, lit(0), lambda text, center: lit(False))
    return tiling.compare(emit_pairs, "block", "left long, right long, jaccard double")


def _build_tiling(
    members: DataFrame, settings: JaccardSettings, counted: bool
) -> Tiling:
    """Build tiles, marking members of large groups as settled if they are near the group's center.

    The center is a set of c shingles. At threshold t, a text that lacks d of them and adds a others
    has cost d + t*a. Two texts share at least c - d - d' of at most c + a + a' shingles, so they
    are linked if their costs sum to at most (1 - t)*c.

    If links are counted, each text gets half of that budget. The center is then the shingles found
    in a majority of sampled members, which recovers their common template or original even if no
    document matches it. Otherwise the center is the most central text, and a link to it is enough.
    """
    threshold = _threshold_as_fraction(settings.threshold)
    if counted:
        samples = [
            min_by("payload", xxhash64(lit(seed), "text"))
            for seed in range(CENTER_SAMPLE_SIZE)
        ]
        # Settled pairs are counted without comparison, which is only correct if no earlier group has them.
        budget, can_settle = (1 - threshold) / 2, size("earlier") == 0
    else:
        samples, budget, can_settle = [most_central_payload()], 1 - threshold, lit(True)

    @arrow_udf("binary")
    def compute_center(group_samples: pa.Array) -> pa.Array:
        return pa.array(
            [_majority_shingles(sample.values, settings) for sample in group_samples],
            pa.binary(),
        )

    @arrow_udf("boolean")
    def is_near_center(texts: pa.Array, centers: pa.Array) -> pa.Array:
        results = []
        for shingles, center in zip(_shingle_sets(texts, settings), centers):
            center_shingles = np.frombuffer(center.as_py(), np.uint64)
            overlap = len(np.intersect1d(shingles, center_shingles, assume_unique=True))
            cost = (
                len(center_shingles) - overlap + threshold * (len(shingles) - overlap)
            )
            results.append(cost <= budget * len(center_shingles))
        return pa.array(results, pa.bool_())

    return build_tiles(
        members,
        compute_center(array(samples)),
        lambda text, center: can_settle & is_near_center(text, center),
    )


def _majority_shingles(texts: pa.Array, settings: JaccardSettings) -> bytes:
    """Return the sorted hashes of the shingles that occur in more than half of the texts."""
    all_hashes = np.concatenate(list(_shingle_sets(texts, settings)))
    hashes, text_counts = np.unique(all_hashes, return_counts=True)
    return hashes[2 * text_counts > len(texts)].tobytes()


class _LinkBatch(NamedTuple):
    """Row indices of the linked pairs in a batch, with their Jaccard similarities."""

    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


def _find_tile_links(
    batch: pa.RecordBatch, bounds: np.ndarray, settings: JaccardSettings
) -> Iterator[_LinkBatch]:
    """Yield each tile's links: between its two blocks, or within the block if it has only one."""
    threshold = _threshold_as_fraction(settings.threshold)
    shingle_iter = _shingle_sets(batch["payload"], settings)
    block, low, high = (
        batch[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    for start, end in pairwise(bounds):
        sets = [next(shingle_iter) for _ in range(start, end)]
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        low_rows, high_rows = (
            np.flatnonzero(block[start:end] == side[start]) for side in (low, high)
        )
        intersection = _intersection_sizes(sets, low_rows, high_rows)
        union = sizes[low_rows, None] + sizes[high_rows] - intersection
        is_linked = intersection * threshold.denominator >= union * threshold.numerator
        earlier_groups = batch["earlier"][start:end]
        if len(earlier_groups.flatten()):
            is_linked &= (
                _intersection_sizes(
                    earlier_groups.to_numpy(zero_copy_only=False), low_rows, high_rows
                )
                == 0
            )
        pairs = np.nonzero(is_linked & (low_rows[:, None] < high_rows))
        yield _LinkBatch(
            start + low_rows[pairs[0]],
            start + high_rows[pairs[1]],
            intersection[pairs] / union[pairs],
        )


def _shingle_sets(texts: pa.Array, settings: JaccardSettings) -> Iterator[np.ndarray]:
    for chunk in iter_text_chunks(texts):
        hashes, bounds = hash_shingles(chunk, settings.shingle_words)
        for start, end in pairwise(bounds):
            sorted_hashes = np.sort(hashes[start:end])
            yield sorted_hashes[is_run_start(sorted_hashes)]


def _intersection_sizes(
    sets: Sequence[np.ndarray], low_rows: np.ndarray, high_rows: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set in `low_rows` with each other set in `high_rows`."""
    values = np.concatenate(sets)
    sizes = list(map(len, sets))
    order = np.argsort(values)
    is_first = is_run_start(values[order])
    is_repeated = ~(is_first & np.roll(is_first, -1))
    rows = segment_ids(sizes_to_bounds(sizes))[order[is_repeated]]
    columns = np.cumsum(is_first[is_repeated]) - 1
    num_columns = int(is_first[is_repeated].sum())
    chunk_width = max(1, min(num_columns, MAX_MATRIX_CELLS // len(sets)))
    intersections = np.zeros((len(low_rows), len(high_rows)), np.int64)
    for start in range(0, num_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((len(sets), chunk_width), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence[low_rows] @ incidence[high_rows].T).astype(np.int64)
    return intersections


def _threshold_as_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a fraction, so that 4/5 compares exactly equal to a 0.8 threshold."""
    return Fraction(threshold).limit_denominator(1_000_000)
