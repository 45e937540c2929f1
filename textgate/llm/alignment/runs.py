"""Build and merge sorted, compressed runs of (pair, document) records.

A pair is packed into one integer with the B id in the high bits and the A id in the low bits. Sorting
therefore groups pairs by B id, so each B id's highest count can be found without another sort. Each
column of a run is a separate zstandard frame, so counting can read the pairs and skip the documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import zstandard

from textgate.llm.arrays import run_bounds, segment_sums

ID_BITS, DOCUMENT_BITS = 22, 18
# Number of entries per run converted to Python objects at a time during a merge.
MERGE_BLOCK_SIZE = 4096

# `pairs` stores the sorted pairs, delta-encoded, and `links` the occurrence count of each pair.
COUNTS_SCHEMA = "pairs binary, links binary"
# Posting lists: `holders` is each pair's document count. For each of those documents, `documents`
# stores its delta-encoded index and `repeats` the number of times the pair occurs in it.
RECORDS_SCHEMA = "holders binary, documents binary, repeats binary"

Run = dict[str, bytes | int]


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers into a frame: the byte width, then byte planes, lowest first."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return zstandard.compress(bytes([width]) + planes.tobytes(), 1)


def expand(frame: bytes) -> np.ndarray:
    """Decompress a frame produced by `compress_ints`."""
    content = np.frombuffer(zstandard.decompress(frame), np.uint8)
    planes = content[1:].reshape(content[0], -1)
    return np.stack(planes, axis=1).view(f"<u{content[0]}").ravel().astype(np.int64)


def encode_link_records(
    a_ids: np.ndarray, b_ids: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Pack each link into one integer that sorts by B id, then A id, then document index."""
    return (b_ids.astype(np.int64) << ID_BITS | a_ids) << DOCUMENT_BITS | doc_indices


def partition_into_runs(links: np.ndarray, radix_bits: int) -> Iterator[Run]:
    """Partition `encode_link_records` output into one run per distinct `digit` (low bits of the B id)."""
    records, record_counts = np.unique(links, return_counts=True)
    digits = (records >> DOCUMENT_BITS + ID_BITS & 2**radix_bits - 1).astype(np.uint16)
    digit_order = np.argsort(digits, kind="stable")
    for start, end in pairwise(run_bounds(digits[digit_order])):
        indices = digit_order[start:end]
        run_records = records[indices]
        counts = record_counts[indices]
        pairs = run_records >> DOCUMENT_BITS
        doc_indices = run_records & 2**DOCUMENT_BITS - 1
        bounds = run_bounds(pairs)
        deltas = np.diff(doc_indices, prepend=0)
        deltas[bounds[:-1]] = doc_indices[bounds[:-1]]
        yield {
            "digit": int(digits[indices[0]]),
            **_encode_counts(pairs[bounds[:-1]], segment_sums(counts, bounds)),
            "holders": compress_ints(np.diff(bounds)),
            "documents": compress_ints(deltas),
            "repeats": compress_ints(counts),
        }


def merge(runs: Iterable[Run]) -> Run:
    """Combine the `COUNTS_SCHEMA` columns of several runs with a k-way heap merge, summing by pair."""
    merged = groupby(heapq.merge(*map(_iter_pair_counts, runs)), itemgetter(0))
    totals = ((pair, sum(map(itemgetter(1), entries))) for pair, entries in merged)
    return _encode_counts(*np.fromiter(totals, (np.int64, 2)).T)


class PairCounts:
    """A fully merged run: each pair's corpus-wide count and whether it is the highest for its B id."""

    def __init__(self, run: Run) -> None:
        self._pairs, self.counts = _decode_counts(run)
        self.b_ids, self.a_ids = np.divmod(self._pairs, 2**ID_BITS)
        bounds = run_bounds(self.b_ids)
        max_counts = np.maximum.reduceat(self.counts, bounds[:-1])
        self.is_best = self.counts == np.repeat(max_counts, np.diff(bounds))

    def contributions(self, run: Run) -> dict[str, bytes]:
        """Return a spilled run's compressed partial `n_best` and `count_sum`, by document index."""
        pair_indices = np.searchsorted(self._pairs, np.cumsum(expand(run["pairs"])))
        doc_counts, deltas, occurrences = map(
            expand, (run["holders"], run["documents"], run["repeats"])
        )
        prefix_sums = np.cumsum(deltas)
        starts = np.cumsum(doc_counts) - doc_counts
        doc_indices = prefix_sums - np.repeat(
            prefix_sums[starts] - deltas[starts], doc_counts
        )

        def sum_by_document(pair_values: np.ndarray) -> bytes:
            totals = np.zeros(doc_indices.max() + 1, np.int64)
            np.add.at(
                totals,
                doc_indices,
                np.repeat(pair_values[pair_indices], doc_counts) * occurrences,
            )
            return compress_ints(totals)

        return {
            "n_best": sum_by_document(self.is_best),
            "count_sum": sum_by_document(self.counts),
        }


def _encode_counts(pairs: np.ndarray, counts: np.ndarray) -> Run:
    return {
        "pairs": compress_ints(np.diff(pairs, prepend=0)),
        "links": compress_ints(counts),
    }


def _decode_counts(run: Run) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(expand(run["pairs"])), expand(run["links"])


def _iter_pair_counts(run: Run) -> Iterator[tuple[int, int]]:
    pairs, counts = _decode_counts(run)
    for start in range(0, len(pairs), MERGE_BLOCK_SIZE):
        block = slice(start, start + MERGE_BLOCK_SIZE)
        yield from zip(pairs[block].tolist(), counts[block].tolist())
