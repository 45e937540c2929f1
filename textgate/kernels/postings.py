"""Partition-level inverted index that selects nearest-neighbour candidates for each text.

Each text is represented only by its profile. Uncommon pooled features (pools) are stored as
postings. Common pools would dominate the cost, so they are not indexed: a few hundred dense cells
give an upper bound on their contribution instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations_with_replacement, compress, pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from textgate.kernels.comparisons import Tile
from textgate.kernels.signatures import SKETCH_LEVELS, decode_sketches, encode_sketches
from textgate.kernels.vectors import SparseVectors, concat_ranges, mix64

CELLS = 320
# Maximum number of common pools assigned to cells greedily. The rest are assigned round-robin.
MAX_ASSIGNED_POOLS = 2048
# Pool hashes are truncated to their low 32 bits. A collision can only raise an upper bound.
POSTING_DTYPE = np.dtype([("pool", "<u4"), ("level", "u1")])
# A task compares two row segments at a time and processes their posting pairs in chunks.
SEGMENT_ROWS, POSTING_PAIRS = 1024, 1 << 20
# A candidate is packed into one integer: row within the segment, bound bits, and partner row.
BOUND_BITS, PARTNER_BITS = 31, 22
# A task hash-partitions candidates into PILES buffers and compacts each at MERGED_ROWS rows.
PILES, MERGED_ROWS = 16, 750_000


def assign_cells(sample: SparseVectors, num_common: int) -> np.ndarray:
    """Assign a cell to each of the last `num_common` columns of a pooled sample.

    In descending order of squared weight, each pool goes to the cell where it raises the mean bound
    least. Words of the same boilerplate phrase thus share a cell, which barely loosens the bound.
    """
    first_common = len(sample.grams) - num_common
    entries = np.flatnonzero(sample.columns >= first_common)
    entries = entries[np.argsort(sample.columns[entries], kind="stable")]
    pools = sample.columns[entries] - first_common
    sq_weights = sample.weights[entries] ** 2
    starts = np.searchsorted(pools, np.arange(num_common + 1))
    cells = np.arange(num_common) % CELLS
    norms = np.zeros((sample.height, CELLS), np.float32)
    norm_sums = np.zeros(CELLS)
    for pool in np.argsort(-np.bincount(pools, sq_weights, num_common))[
        :MAX_ASSIGNED_POOLS
    ]:
        pool_slice = slice(starts[pool], starts[pool + 1])
        rows = sample.rows[entries[pool_slice]]
        old_norms = norms[rows]
        new_norms = np.sqrt(
            old_norms**2 + sq_weights[pool_slice, None].astype(np.float32)
        )
        delta = (new_norms - old_norms).sum(axis=0)
        cells[pool] = cell = np.argmin(delta * (2 * norm_sums + delta))
        norms[rows, cell] = new_norms[:, cell]
        norm_sums[cell] += delta[cell]
    return cells


def build_profiles(vectors: SparseVectors, cells: np.ndarray) -> dict[str, pa.Array]:
    """Build the `cells`, `postings` and byte `size` of pooled vectors, rounding weights up."""
    first_common = len(vectors.grams) - len(cells)
    is_common = vectors.columns >= first_common
    flat_idx = (
        vectors.rows[is_common] * CELLS
        + cells[vectors.columns[is_common] - first_common]
    )
    sq_norms = np.bincount(
        flat_idx, vectors.weights[is_common] ** 2, vectors.height * CELLS
    )
    postings = np.zeros(np.count_nonzero(~is_common), POSTING_DTYPE)
    postings["pool"] = vectors.grams[vectors.columns[~is_common]].astype(np.uint32)
    postings["level"] = np.searchsorted(SKETCH_LEVELS, vectors.weights[~is_common])
    starts = np.searchsorted(vectors.rows[~is_common], np.arange(vectors.height + 1))
    return {
        "cells": encode_sketches(np.sqrt(sq_norms).reshape(-1, CELLS)),
        "postings": pa.array(
            [postings[a:b].tobytes() for a, b in pairwise(starts)], pa.binary()
        ),
        "size": pa.array(CELLS + np.diff(starts) * POSTING_DTYPE.itemsize),
    }


class IndexSegment:
    """Index over a contiguous range of a tile's rows: dense cells and postings sorted by pool."""

    def __init__(self, table: pa.Table, rows: slice) -> None:
        segment = table.slice(rows.start, rows.stop - rows.start)
        postings = np.frombuffer(
            b"".join(segment["postings"].to_pylist()), POSTING_DTYPE
        )
        counts = (
            pc.binary_length(segment["postings"]).to_numpy() // POSTING_DTYPE.itemsize
        )
        order = np.argsort(postings["pool"], kind="stable")
        self.rows = rows
        self._cells = decode_sketches(segment["cells"])
        self._holders = np.repeat(np.arange(len(segment)), counts)[order]
        self._weights = SKETCH_LEVELS[postings["level"][order]]
        pools, self._lengths = np.unique(postings["pool"], return_counts=True)
        self._pools, self._starts = (
            pd.Index(pools),
            np.cumsum(self._lengths) - self._lengths,
        )

    def bounds(self, other: IndexSegment) -> np.ndarray:
        """Return upper bounds on the pairwise cosine similarity with the rows of `other`."""
        bounds = self._cells @ other._cells.T
        matches = other._pools.get_indexer(self._pools)
        shared = np.flatnonzero(matches >= 0)
        left_idx = concat_ranges(self._starts[shared], self._lengths[shared])
        right_pools = np.repeat(matches[shared], self._lengths[shared])
        counts = other._lengths[right_pools]
        splits = np.flatnonzero(np.diff(np.cumsum(counts) // POSTING_PAIRS, prepend=-1))
        for chunk in (slice(*span) for span in pairwise([*splits, len(left_idx)])):
            right_idx = concat_ranges(other._starts[right_pools[chunk]], counts[chunk])
            row_offsets = np.repeat(
                self._holders[left_idx[chunk]] * bounds.shape[1], counts[chunk]
            )
            terms = (
                np.repeat(self._weights[left_idx[chunk]], counts[chunk])
                * other._weights[right_idx]
            )
            np.add.at(bounds.ravel(), row_offsets + other._holders[right_idx], terms)
        return bounds


class TopKCandidates:
    """Tracks each row's top-k candidates by bound, plus an upper bound on all other candidates."""

    def __init__(self, num_rows: int, length: int) -> None:
        self._length = length
        self._best = np.zeros((num_rows, length + 1), np.int64)

    def offer(
        self, bounds: np.ndarray, rows: slice, partners: slice, axis: int
    ) -> None:
        """Update the top-k lists from a matrix of bounds with the partners along `axis`."""
        thresholds = np.expand_dims(self._bounds(self._best[rows, 0]), axis)
        is_candidate = bounds > thresholds
        if np.count_nonzero(is_candidate) > 8 * self._length * thresholds.size:
            partitioned = np.partition(bounds, -self._length - 1, axis)
            cutoffs = partitioned.take([-self._length - 1], axis)
            # Store each cutoff as a bound with no partner, covering all candidates tied with it.
            row_idx = np.arange(thresholds.size)
            self._merge(rows, row_idx, cutoffs.ravel(), row_idx + rows.start)
            is_candidate &= bounds > cutoffs
            np.put_along_axis(
                is_candidate, bounds.argmax(axis, keepdims=True), True, axis
            )
        flat_idx = _sparse_flatnonzero(is_candidate)
        coords = np.divmod(flat_idx, bounds.shape[1])
        self._merge(
            rows,
            coords[1 - axis],
            bounds.ravel()[flat_idx],
            coords[axis] + partners.start,
        )

    def table(self, docs: np.ndarray) -> pa.Table:
        """Return (doc, neighbor, bound) rows. A null neighbor represents all omitted candidates."""
        rows, ranks = np.nonzero(self._best >> PARTNER_BITS)
        partners = self._best[rows, ranks] & (2**PARTNER_BITS - 1)
        neighbors = pa.array(docs[partners], mask=(ranks == 0) | (partners == rows))
        bounds = self._bounds(self._best[rows, ranks])
        return pa.table({"doc": docs[rows], "neighbor": neighbors, "bound": bounds})

    def _merge(
        self, rows: slice, row_idx: np.ndarray, bounds: np.ndarray, partners: np.ndarray
    ) -> None:
        shift = BOUND_BITS + PARTNER_BITS
        all_rows = np.arange(rows.stop - rows.start)
        packed = (
            row_idx << shift
            | bounds.view(np.int32).astype(np.int64) << PARTNER_BITS
            | partners
        )
        merged = np.sort(
            np.append(all_rows[:, None] << shift | self._best[rows], packed)
        )
        ends = np.cumsum(
            np.bincount(row_idx, minlength=len(all_rows)) + self._length + 1
        )
        self._best[rows] = merged[ends[:, None] + np.arange(-self._length - 1, 0)] & (
            2**shift - 1
        )

    @staticmethod
    def _bounds(candidates: np.ndarray) -> np.ndarray:
        return (candidates >> PARTNER_BITS).astype(np.int32).view(np.float32)


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute `flatnonzero` for a mostly false mask, skipping eight elements at a time."""
    packed = np.packbits(mask)
    nonzero_bytes = np.flatnonzero(packed > 0)
    set_bits = np.flatnonzero(np.unpackbits(packed[nonzero_bytes]).view(bool))
    return nonzero_bytes[set_bits >> 3] << 3 | set_bits & 7


def select_top_candidates(
    table: pa.Table, length: int, count: Callable[[int], None]
) -> Iterator[pa.Table]:
    """Yield each profile's top `length` candidates by bound in a tile; see `TopKCandidates.table`.

    No candidates are selected for the left block if its `asks` column is present and false.
    """
    tile = Tile(table)
    left_is_query = "asks" not in table.column_names or tile.table["asks"][0].as_py()

    def build_segments(start: int, stop: int) -> list[IndexSegment]:
        boundaries = [*range(start, stop, SEGMENT_ROWS), stop]
        return [IndexSegment(tile.table, slice(*rows)) for rows in pairwise(boundaries)]

    lefts = build_segments(0, tile.left_height)
    rights = build_segments(tile.left_height, tile.height)
    segment_pairs = (
        combinations_with_replacement(lefts, 2)
        if tile.within
        else product(lefts, rights)
    )
    top_k = TopKCandidates(tile.height, length)
    for left, right in segment_pairs:
        bounds = left.bounds(right)
        if left is right:
            np.fill_diagonal(bounds, 0)
        else:
            top_k.offer(bounds, right.rows, left.rows, axis=0)
        if left_is_query:
            top_k.offer(bounds, left.rows, right.rows, axis=1)
    count(tile.pair_count())
    yield top_k.table(tile.column("doc"))


def max_mergeable_texts(length: int) -> int:
    """Return how many texts `merge_top_candidates` can buffer, with headroom for task skew."""
    return 5 * PILES * MERGED_ROWS // (8 * (length + 1))


def merge_top_candidates(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge each text's per-tile candidate lists into one, as far as memory allows."""
    buffers = [[] for _ in range(PILES)]
    row_counts = [0] * PILES
    for batch in batches:
        buffer_ids = mix64(batch["doc"].to_numpy().view(np.uint64)) % PILES
        for buffer_id, buffer in enumerate(buffers):
            buffer.append(batch.filter(buffer_ids == buffer_id))
            row_counts[buffer_id] += len(buffer[-1])
            if row_counts[buffer_id] >= MERGED_ROWS:
                buffer[:] = _keep_top_candidates(pa.Table.from_batches(buffer), length)
                row_counts[buffer_id] = sum(map(len, buffer))
                if 4 * row_counts[buffer_id] > 3 * MERGED_ROWS:
                    yield from buffer
                    buffer[:], row_counts[buffer_id] = [], 0
    for buffer in compress(buffers, row_counts):
        yield from _keep_top_candidates(pa.Table.from_batches(buffer), length)


def _keep_top_candidates(candidates: pa.Table, length: int) -> list[pa.RecordBatch]:
    has_neighbor = pc.field("neighbor").is_valid()
    neighbors = candidates.filter(has_neighbor).combine_chunks()
    neighbors = neighbors.sort_by([("doc", "ascending"), ("bound", "descending")])
    docs = neighbors["doc"].to_numpy()
    is_top_k = np.arange(len(docs)) - np.searchsorted(docs, docs) < length
    omitted = pa.concat_tables(
        [neighbors.filter(~is_top_k), candidates.filter(~has_neighbor)]
    )
    omitted_max = omitted.group_by("doc", use_threads=False).aggregate(
        [("bound", "max")]
    )
    nulls = pa.nulls(len(omitted_max), pa.int64())
    cutoffs = pa.table(
        [omitted_max["doc"], nulls, omitted_max["bound_max"]], schema=candidates.schema
    )
    return pa.concat_tables([neighbors.filter(is_top_k), cutoffs]).to_batches()
