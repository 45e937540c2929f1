"""Pairwise similarity kernels, each run by one task on one tile of texts.

Each kernel reduces its output as far as possible: all except `pairs` and `triage_pairs` return at
most one row per text, regardless of how many texts are similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from textgate.kernels.components import union_edges
from textgate.kernels.pools import GramPools, pool_vectors
from textgate.kernels.products import BlockProducts, pair_dot_products
from textgate.kernels.signatures import (
    TOLERANCE,
    Projections,
    max_allowed_loss,
    decode_projections,
    decode_sketches,
    sketch,
    sketch_width,
)
from textgate.kernels.vectors import vectorize

# A tile either compares a block with itself, or a left block with a right block.
WITHIN, LEFT, RIGHT = 0, 1, 2
# A text's cluster membership in its bucket. Pairs within a bucket's only cluster are skipped.
OUTSIDER, AMONG_CROWDS, IN_ONLY_CROWD = 0, 1, 2
# Rows compared per strip: more for a single large group, fewer for a pack of small groups.
STRIP_ROWS, PACK_STRIP_ROWS = 768, 96
COMPARISON_DECIMALS = 9
# Above this fraction of candidates, scoring the whole strip is faster than scoring each pair.
DENSE_FRACTION_THRESHOLD = 0.06
# Above this many candidates per text, a small subset of pairs is tried first.
DENSE_DEGREE = 8

# Returns upper bounds on the cosine similarities between two row ranges of a tile.
UpperBoundFn = Callable[[slice, slice], np.ndarray]


class Tile:
    """One task's texts, sorted so that each is compared with a contiguous range of later rows."""

    def __init__(self, table: pa.Table, order: str = "doc") -> None:
        self.table = table.sort_by(
            [(name, "ascending") for name in ("group", "side", order)]
        )
        groups = self.column("group")
        sides = self.column("side")
        self.height = len(sides)
        self.within = sides[0] == WITHIN
        self.left_height = int((sides != RIGHT).sum())
        self.partner_ends = np.searchsorted(groups, groups, side="right")
        self.strip_rows = STRIP_ROWS if groups[0] == groups[-1] else PACK_STRIP_ROWS

    def column(self, name: str) -> np.ndarray:
        """Return a column as a NumPy array, in the tile's row order."""
        return self.table[name].to_numpy()

    def limit_sum(self, order: str, limit: float) -> None:
        """Keep only the pairs whose values in the sort column sum to at most `limit`."""
        values = self.column(order).clip(0, limit)
        offsets = self.partner_ends * (limit + 1)
        first = 0 if self.within else self.left_height
        within_limit = np.searchsorted(
            (offsets + values)[first:], offsets + (limit - values), "right"
        )
        self.partner_ends = first + within_limit

    def pair_count(self) -> int:
        """Return the number of pairs to compare."""
        starts = np.arange(1, self.height + 1) if self.within else self.left_height
        return int((self.partner_ends[: self.left_height] - starts).clip(0).sum())

    def strips(self) -> Iterator[tuple[slice, slice]]:
        """Yield (left, right) row ranges that together cover every pair to compare."""
        for start in range(0, self.left_height, self.strip_rows):
            left = slice(start, min(start + self.strip_rows, self.left_height))
            first = start + 1 if self.within else self.left_height
            if first < (stop := self.partner_ends[left].max()):
                yield left, slice(first, stop)

    def partners_only(
        self, scores: np.ndarray, left: slice, right: slice
    ) -> np.ndarray:
        """Zero out, in place, the scores of pairs in a strip that should not be compared."""
        ends = self.partner_ends[left, None]
        if self.within or ends.min() < right.stop:
            rows, cols = np.ogrid[left, right]
            scores *= (cols > rows) & (cols < ends)
        return scores

    def candidates(
        self, sketches: np.ndarray, threshold: float, roots: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each strip's pairs that may meet the threshold and are not connected in `roots`."""
        for left, right in self.strips():
            mask = sketches[left] @ sketches[right].T > max(threshold - TOLERANCE, 0)
            if roots is not None and np.count_nonzero(mask) > DENSE_DEGREE * sum(
                mask.shape
            ):
                # One pair per text connects most near-duplicates, so most other pairs are pruned.
                mask = self.partners_only(mask, left, right)
                yield _pair_indices(first_per_row_and_column(mask), left, right)
                mask &= roots[left, None] != roots[right]
            rows, cols = _pair_indices(mask, left, right)
            keep = (cols > rows) & (cols < self.partner_ends[rows])
            if roots is not None:
                keep &= roots[rows] != roots[cols]
            yield rows[keep], cols[keep]

    def spanning_links(self, roots: np.ndarray) -> pa.Table:
        """Return (group, left, right) edges from each component's root to its other members."""
        non_roots = np.flatnonzero(roots != np.arange(self.height))
        docs = self.column("doc")
        groups = self.column("group")
        return pa.table(
            {
                "group": groups[non_roots],
                "left": docs[roots[non_roots]],
                "right": docs[non_roots],
            }
        )


class TextTile(Tile):
    """A tile that includes the full texts, allowing exact similarity scoring."""

    def __init__(self, table: pa.Table, common_grams: pd.Series) -> None:
        super().__init__(table)
        self.vectors = vectorize(self.table, common_grams)

    def sketches(self, threshold: float) -> np.ndarray:
        """Compute sketches with a width based on the mean text length and the threshold."""
        mean_length = pc.mean(pc.utf8_length(self.table["text"])).as_py()
        return sketch(self.vectors, sketch_width(mean_length, threshold))

    def rough_bounds(self, threshold: float) -> UpperBoundFn:
        """Return sketch-based upper bounds, which are selective only at high similarity."""
        sketches = self.sketches(threshold)
        return lambda left, right: sketches[left] @ sketches[right].T

    def close_bounds(self, pools: GramPools, cells: np.ndarray) -> UpperBoundFn:
        """Return more expensive upper bounds that are tight at any similarity."""
        return BlockProducts.upper_bounds(
            pool_vectors(self.vectors, pools), cells
        ).between

    @cached_property
    def exact_products(self) -> BlockProducts:
        """Exact block products, built lazily and only if a strip is dense with candidates."""
        return BlockProducts.exact(self.vectors)

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity of the given pairs from one strip, in double precision."""
        if len(left) > self.height:
            rows = slice(left[0], left[-1] + 1)
            cols = slice(right.min(), right.max() + 1)
            if len(left) > DENSE_FRACTION_THRESHOLD * (rows.stop - rows.start) * (
                cols.stop - cols.start
            ):
                products = self.exact_products.between(rows, cols)
                return np.minimum(products[left - rows.start, right - cols.start], 1)
        return np.minimum(pair_dot_products(self.vectors, left, right), 1)


def screen_sketches(
    table: pa.Table, threshold: float, add_count: Callable[[int], None]
) -> Iterator[pa.Table]:
    """Yield edges connecting texts whose sketch-based upper bound meets the threshold."""
    tile = Tile(table)
    add_count(tile.pair_count())
    yield _candidate_links(tile, decode_sketches(tile.table["sketch"]), threshold)


def screen_projections(table: pa.Table, floor: float) -> Iterator[pa.Table]:
    """Yield edges connecting texts whose projections have a similarity of at least `floor`."""
    tile = Tile(table)
    yield _candidate_links(tile, decode_projections(tile.table["projection"]), floor)


def triage_pairs(
    table: pa.Table,
    floor: float,
    threshold: float,
    ceiling: float,
    add_count: Callable[[int], None],
) -> Iterator[pa.Table]:
    """Classify pairs from different components by the cosine similarity of their projections.

    Pairs at or above `ceiling` are marked `likely` and reduced to spanning edges. Other pairs at or
    above `floor` are emitted individually, with the longer text on the left. One edge is enough to
    join a cluster, so a text is paired only with the member with the highest estimate, and only if
    that estimate exceeds those of the hubs the text failed to match or meets the threshold.
    """
    tile = Tile(table, order="standing")
    tile.limit_sum("standing", OUTSIDER + IN_ONLY_CROWD)
    add_count(tile.pair_count())
    projections = Projections.decode(tile.table["projection"])
    roots = np.arange(tile.height)
    groups, docs, lengths = map(tile.column, ("group", "doc", "length"))
    components = tile.column("component")
    in_cluster = tile.column("standing") != OUTSIDER
    min_estimate = np.where(
        in_cluster, floor, tile.column("hub_estimate").clip(floor, threshold)
    )
    for rows, cols in tile.strips():
        cosines = projections.part(rows).cosines(projections.part(cols))
        cosines = tile.partners_only(cosines, rows, cols)
        cosines *= components[rows, None] != components[cols]
        cutoff = np.maximum(
            (cosines * in_cluster[cols]).max(axis=1), min_estimate[rows]
        )
        cosines *= ~in_cluster[cols] | (cosines >= cutoff[:, None])
        union_edges(roots, *_pair_indices(cosines >= ceiling, rows, cols))
        uncertain = (cosines >= floor) & (roots[rows, None] != roots[cols])
        indices = np.array(_pair_indices(uncertain, rows, cols))
        left, right = np.where(
            lengths[indices[0]] >= lengths[indices[1]], indices, indices[::-1]
        )
        if len(left):
            candidates = {
                "group": groups[left],
                "left": docs[left],
                "right": docs[right],
            }
            yield pa.table({**candidates, "likely": np.zeros(len(left), bool)})
    likely_edges = tile.spanning_links(roots)
    yield likely_edges.append_column("likely", pa.repeat(True, likely_edges.num_rows))


def _candidate_links(tile: Tile, sketches: np.ndarray, threshold: float) -> pa.Table:
    roots = np.arange(tile.height)
    for left, right in tile.candidates(sketches, threshold, roots):
        union_edges(roots, left, right)
    return tile.spanning_links(roots)


def find_exact_links(
    table: pa.Table, common_grams: pd.Series, threshold: float
) -> Iterator[pa.Table]:
    """Yield spanning edges for the connected components of all pairs that meet the threshold."""
    tile = TextTile(table, common_grams)
    roots = np.arange(tile.height)
    for left, right in tile.candidates(tile.sketches(threshold), threshold, roots):
        is_match = _meets_threshold(tile.cosines(left, right), threshold)
        union_edges(roots, left[is_match], right[is_match])
    yield tile.spanning_links(roots)


def pairs(
    table: pa.Table,
    common_grams: pd.Series,
    threshold: float,
    passthrough_cols: Sequence[str],
) -> Iterator[pa.Table]:
    """Yield all pairs meeting the threshold, with similarity and both texts' `passthrough_cols`."""
    tile = TextTile(table, common_grams)
    docs = tile.column("doc")
    for left, right in tile.candidates(tile.sketches(threshold), threshold):
        similarity = tile.cosines(left, right)
        is_match = _meets_threshold(similarity, threshold)
        sides = {"left": left[is_match], "right": right[is_match]}
        columns = {side: docs[rows] for side, rows in sides.items()} | {
            "similarity": similarity[is_match]
        }
        for name in passthrough_cols:
            columns |= {
                f"{side}_{name}": tile.table[name].take(rows)
                for side, rows in sides.items()
            }
        yield pa.table(columns)


def compute_similarity_stats(
    table: pa.Table, common_grams: pd.Series, floor: float, threshold: float
) -> Iterator[pa.Table]:
    """Yield the roots, best score and pair counts of each text with a match at or above `floor`.

    Components are those of `find_exact_links`: `root` at `threshold` and `family_root` at `floor`.
    Each record pair is counted on one side only, as `near` if it meets the threshold, else `alike`.
    """
    tile = TextTile(table, common_grams)
    docs = tile.column("doc")
    copies = tile.column("copies")
    roots = np.arange(tile.height)
    family_roots = np.arange(tile.height)
    best = np.zeros(tile.height)
    counts = {"alike": np.zeros_like(roots), "near": np.zeros_like(roots)}
    for left, right in tile.candidates(tile.sketches(floor), floor):
        similarity = tile.cosines(left, right)
        is_near = _meets_threshold(similarity, threshold)
        is_related = _meets_threshold(similarity, floor)
        record_pairs = copies[left] * copies[right]
        union_edges(roots, left[is_near], right[is_near])
        union_edges(family_roots, left[is_related], right[is_related])
        np.maximum.at(best, np.append(left, right), np.tile(similarity, 2))
        np.add.at(counts["near"], left, record_pairs * is_near)
        np.add.at(counts["alike"], left, record_pairs * (is_related & ~is_near))
    columns = {"doc": docs, "root": docs[roots], "family_root": docs[family_roots]}
    yield pa.table({**columns, "similarity": best, **counts}).filter(
        _meets_threshold(best, floor)
    )


def score_pairs(batch: pa.RecordBatch, common_grams: pd.Series) -> pa.RecordBatch:
    """Score each row's `own` text against its `other` text. Both must contain a known n-gram."""
    docs = batch["doc"].to_numpy()
    is_new_doc = np.append(True, docs[1:] != docs[:-1])
    texts = pa.concat_arrays([batch["other"], batch["own"].filter(is_new_doc)])
    vectors = vectorize(pa.Table.from_struct_array(texts), common_grams)
    other_rows = np.arange(len(docs))
    similarity = pair_dot_products(
        vectors, len(docs) + np.cumsum(is_new_doc) - 1, other_rows
    ).clip(max=1)
    return batch.select(["doc", "neighbor"]).append_column(
        "similarity", pa.array(similarity)
    )


def nearest(
    tile: TextTile,
    upper_bounds: UpperBoundFn,
    floor: float,
    bins: int | None,
    add_count: Callable[[int], None],
) -> Iterator[pa.Table]:
    """Yield each text's nearest neighbor, if any shares an n-gram; exact at or above `floor`.

    The candidate with the highest upper bound is scored first. Candidates whose bound does not
    exceed the best score so far are then pruned. A text's `known` score, if present, is its initial
    best, and the text is emitted only if the tile improves on it. With `bins`, a candidate is
    considered only if it could move the score into a higher one of that many equal-width bins.
    """
    known = (
        tile.column("known")
        if "known" in tile.table.column_names
        else np.zeros(tile.height)
    )
    best = known.copy()
    neighbors = np.zeros(tile.height, int)
    for rows, cols in tile.strips():
        bounds = tile.partners_only(upper_bounds(rows, cols), rows, cols)
        for row_floor, col_floor in ((bounds.max(1), bounds.max(0)), (floor, floor)):
            mask = bounds > _pruning_threshold(best[rows], row_floor, bins)[:, None]
            mask |= bounds > _pruning_threshold(best[cols], col_floor, bins)
            left, right = _pair_indices(mask, rows, cols)
            bounds[left - rows.start, right - cols.start] = 0
            similarity = tile.cosines(left, right)
            add_count(len(similarity))
            for src, dst in ((left, right), (right, left)):
                np.maximum.at(best, src, similarity)
                is_best = similarity == best[src]
                neighbors[src[is_best]] = dst[is_best]
    docs = tile.column("doc")
    columns = {"group": tile.column("group"), "doc": docs, "neighbor": docs[neighbors]}
    yield pa.table({**columns, "similarity": best}).filter(best > known)


def _pruning_threshold(
    best: np.ndarray, floor: np.ndarray | float, bins: int | None
) -> np.ndarray:
    if bins is not None:
        next_edge = (np.floor(best * bins) + 1) / bins
        best = np.where(next_edge < 1, next_edge, np.inf)
    return (np.maximum(best, floor) - TOLERANCE).clip(0).astype(np.float32)


def first_per_row_and_column(mask: np.ndarray) -> np.ndarray:
    """Keep only the first true cell in each row and in each column of a boolean mask."""
    height, width = mask.shape
    first = np.zeros_like(mask)
    first[np.arange(height), mask.argmax(axis=1)] = True
    first[mask.argmax(axis=0), np.arange(width)] = True
    return first & mask


def _pair_indices(
    mask: np.ndarray, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    rows, cols = np.divmod(np.flatnonzero(mask), mask.shape[1])
    return rows + left.start, cols + right.start


def _meets_threshold(similarity: np.ndarray, threshold: float) -> np.ndarray:
    return similarity.round(COMPARISON_DECIMALS) >= threshold
