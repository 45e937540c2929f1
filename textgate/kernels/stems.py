"""Filter candidate pairs that share a blocking key, without replicating the sketch per key.

The number of keys per text grows with the corpus, but the keys are grouped under a fixed, small
number of coarser keys called stems. Each text is therefore shuffled once per stem, with a few bytes
per key, and the task that receives a stem buckets its texts by key locally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textgate.kernels.comparisons import (
    DENSE_DEGREE,
    LEFT,
    PACK_STRIP_ROWS,
    RIGHT,
    STRIP_ROWS,
    WITHIN,
    first_per_row_and_column,
)
from textgate.kernels.components import union_edges
from textgate.kernels.signatures import (
    SKETCH_LEVELS,
    TOLERANCE,
    Projections,
    max_allowed_loss,
    buckets_and_stems,
)
from textgate.kernels.vectors import SparseVectors

# Truncated key hashes may collide within a stem. That only adds extra candidate pairs.
PREFIX_KEY_DTYPE = np.dtype([("name", "<u2"), ("loss", "u1")])
BAND_KEY_DTYPE = np.dtype([("name", "<u4"), ("loss", "u1")])
# The quantized `loss` that corresponds to the maximum allowed by the threshold.
MAX_QUANTIZED_LOSS = 255
# Approximate rows per decoded chunk of whole stems, and maximum partners scored at once.
PART_ROWS, PARTNER_ROWS = 16_384, 2048


def pack_sketches(sketches: np.ndarray) -> pa.Array:
    """Encode each sketch as a bitmap of non-zero cells followed by their levels, rounded up."""
    is_nonzero = sketches > 0
    codes = np.zeros(sketches.shape, np.uint8)
    codes[is_nonzero] = np.searchsorted(SKETCH_LEVELS, sketches[is_nonzero])
    bitmap = np.packbits(is_nonzero, axis=1)
    byte_mask = np.hstack([np.ones(bitmap.shape, bool), is_nonzero])
    return _to_binary_array(
        np.hstack([bitmap, codes])[byte_mask], byte_mask.sum(axis=1)
    )


def unpack_sketches(packed: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Decode a column produced by `pack_sketches` into a matrix of `SKETCH_LEVELS` indices."""
    bitmap = _from_binary_array(pc.binary_slice(packed, 0, width // 8), np.uint8)
    levels = _from_binary_array(
        pc.binary_slice(packed, width // 8, 2 * width), np.uint8
    )
    codes = np.zeros(len(packed) * width, np.uint8)
    codes[np.unpackbits(bitmap).view(bool)] = levels
    return codes.reshape(-1, width)


def prefix_keys_by_stem(entries: pa.ListArray, threshold: float) -> pa.ListArray:
    """Group each text's `prefix_keys` by stem into (group, keys) structs, rounding losses down."""
    keys = np.zeros(len(entries.values), PREFIX_KEY_DTYPE)
    keys["name"] = entries.values.field("group").to_numpy().astype(np.uint16)
    loss_fractions = entries.values.field("loss").to_numpy() / max_allowed_loss(
        threshold
    )
    keys["loss"] = np.floor(loss_fractions.clip(0, 1) * MAX_QUANTIZED_LOSS)
    return _group_by_stem(
        entries.value_lengths(), entries.values.field("stem").to_numpy(), keys
    )


def band_keys_by_stem(vectors: SparseVectors, bands: np.ndarray) -> pa.ListArray:
    """Group each text's `band_buckets` into (group, keys). A band's stem is its first MinHash."""
    buckets, stems = buckets_and_stems(vectors, bands)
    keys = np.zeros(len(buckets.values), BAND_KEY_DTYPE)
    keys["name"] = buckets.values.to_numpy().astype(np.uint32)
    return _group_by_stem(buckets.value_lengths(), stems.values.to_numpy(), keys)


def _group_by_stem(
    counts: pa.Array, stems: np.ndarray, keys: np.ndarray
) -> pa.ListArray:
    rows = np.repeat(np.arange(len(counts)), counts.to_numpy())
    order = np.lexsort((stems, rows))
    starts = np.flatnonzero(
        np.diff(rows, prepend=-1) | np.diff(stems[order], prepend=0)
    )
    fields = [
        stems[order[starts]],
        _to_binary_array(keys[order], np.diff(starts, append=len(keys))),
    ]
    offsets = np.searchsorted(rows[starts], np.arange(len(counts) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["group", "keys"])
    )


def _to_binary_array(items: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = (np.append(0, np.cumsum(lengths)) * items.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(items.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _from_binary_array(
    column: pa.Array | pa.ChunkedArray, kind: np.dtype | type
) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), b"")
    return np.frombuffer(joined[0].as_buffer(), kind)


class CandidatePairs:
    """Pairs of table rows that share a key and whose combined loss is within the allowed maximum.

    Attributes:
        rows: Row indices, repeated once for each key under which the row has partners.
        partners: Row indices of the partners, ordered by bucket.
        firsts, ends: The half-open range of `partners` paired with each element of `rows`.
    """

    def __init__(self, table: pa.Table, key: np.dtype) -> None:
        keys = _from_binary_array(table["keys"], key)
        sides = table["side"].to_numpy()
        counts = pc.binary_length(table["keys"]).to_numpy() // key.itemsize
        rows = np.repeat(np.arange(len(table), dtype=np.int32), counts)
        stems = np.unique(table["group"].to_numpy(), return_inverse=True)[1]
        sort_keys = (stems[rows] << 32 | keys["name"]) << 8 | keys["loss"]
        rows = rows[np.argsort(sort_keys)]
        sort_keys.sort()
        is_probe = (sides != RIGHT)[rows]
        is_build = (sides != LEFT)[rows]
        # Inverting the loss bits gives the maximum loss allowed for a partner.
        ends = np.searchsorted(
            sort_keys[is_build], sort_keys[is_probe] ^ MAX_QUANTIZED_LOSS, "right"
        )
        if sides[0] == WITHIN:
            starts = np.arange(1, len(rows) + 1)
        else:
            starts = np.searchsorted(
                sort_keys[is_build], sort_keys[is_probe] & ~MAX_QUANTIZED_LOSS
            )
        has_match = starts < ends
        size = np.count_nonzero(is_build) + 1
        starts, ends = starts[has_match], ends[has_match]
        coverage = np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        matched = np.flatnonzero(coverage)
        self.rows = rows[is_probe][has_match]
        self.partners = rows[is_build][matched]
        self.firsts = np.searchsorted(matched, starts)
        self.ends = np.searchsorted(matched, ends)

    def rectangles(self, roots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of `rows` and `partners` indices covering all pairs unconnected in `roots`.

        When most rows of a strip are already in one component, they skip the partners in that
        component. A very large cluster of near-duplicates therefore takes linear time.
        """
        for row_idx in self._strips():
            end = self.ends[row_idx].max()
            for start in range(self.firsts[row_idx[0]], end, PARTNER_ROWS):
                partner_idx = np.arange(start, min(start + PARTNER_ROWS, end))
                row_roots = roots[self.rows[row_idx]]
                majority_root = np.sort(row_roots)[len(row_roots) // 2]
                is_linked = row_roots == majority_root
                if 2 * np.count_nonzero(is_linked) <= len(row_idx):
                    yield row_idx, partner_idx
                    continue
                if len(
                    unlinked_idx := partner_idx[
                        roots[self.partners[partner_idx]] != majority_root
                    ]
                ):
                    yield row_idx[is_linked], unlinked_idx
                if not is_linked.all():
                    yield row_idx[~is_linked], partner_idx

    def among(self, row_idx: np.ndarray, partner_idx: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the candidate pairs in a block."""
        return (partner_idx >= self.firsts[row_idx, None]) & (
            partner_idx < self.ends[row_idx, None]
        )

    def count_among(self, row_idx: np.ndarray, partner_idx: np.ndarray) -> int:
        """Count the candidate pairs in a block."""
        return int(
            np.diff(
                partner_idx.searchsorted([self.firsts[row_idx], self.ends[row_idx]]),
                axis=0,
            ).sum()
        )

    def _strips(self) -> Iterator[np.ndarray]:
        start = 0
        while start < len(self.rows):
            is_long = self.ends[start] - self.firsts[start] > PARTNER_ROWS
            stop = start + (STRIP_ROWS if is_long else PACK_STRIP_ROWS)
            stop = min(
                stop, self.firsts.searchsorted(self.ends[start] + PACK_STRIP_ROWS)
            )
            yield np.arange(start, stop)
            start = stop


def screen_stems(
    table: pa.Table,
    key: np.dtype,
    width: int,
    threshold: float,
    count: Callable[[int], None],
    leads: bool = False,
) -> Iterator[pa.Table]:
    """Yield links that connect the candidate pairs whose sketch upper bound reaches the threshold.

    Args:
        table: A tile with `doc`, `side`, the stem as `group`, its `keys` and a packed `sketch`.
            If it has a `projection` instead, the threshold applies to the projections' cosines.
        key: The structured dtype of a key.
        width: The number of cells per sketch.
        threshold: The minimum similarity of a pair.
        count: Callback that receives the number of pairs scored.
        leads: Whether to also emit each unlinked text with its partner of highest `bound`.
            Links have a null `bound`.
    """
    cutoff = max(threshold - TOLERANCE, 0)
    for chunk in _split_on_stem_boundaries(table):
        candidates = CandidatePairs(chunk, key)
        dot_products = _make_dot_product_fn(chunk, width)
        docs = chunk["doc"].to_numpy()
        roots = np.arange(len(chunk))
        num_scored = 0
        best_bound = np.zeros(len(chunk), np.float32)
        best_partner = np.zeros(len(chunk), int)
        for row_idx, partner_idx in candidates.rectangles(roots):
            left = candidates.rows[row_idx]
            right = candidates.partners[partner_idx]
            bounds = dot_products(left, right)
            num_scored += candidates.count_among(row_idx, partner_idx)
            if leads:
                bounds *= candidates.among(row_idx, partner_idx) & (
                    left[:, None] != right
                )
                for rows, partners, matrix in (
                    (left, right, bounds),
                    (right, left, bounds.T),
                ):
                    row_max = matrix.max(axis=1)
                    np.maximum.at(best_bound, rows, row_max)
                    is_best = (row_max == best_bound[rows]) & (row_max > 0)
                    best_partner[rows[is_best]] = partners[
                        matrix[is_best].argmax(axis=1)
                    ]
            if len(passing := np.flatnonzero(bounds.max(axis=1) > cutoff)):
                pair_mask = (bounds[passing] > cutoff) & candidates.among(
                    row_idx[passing], partner_idx
                )
                _link_candidates(roots, left[passing], right, pair_mask)
        count(num_scored)
        linked = np.flatnonzero(roots != np.arange(len(chunk)))
        links = pa.table({"left": docs[roots[linked]], "right": docs[linked]})
        if leads:
            links = links.append_column("bound", pa.nulls(len(links), pa.float32()))
            best_pairs = pa.table(
                {"left": docs, "right": docs[best_partner], "bound": best_bound}
            )
            yield best_pairs.filter((best_bound > 0) & (best_bound <= cutoff))
        yield links


def _make_dot_product_fn(
    table: pa.Table, width: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a dot product function for two lists of rows. Other rows stay at one byte per cell."""
    if "sketch" in table.column_names:
        codes, dequantize = unpack_sketches(table["sketch"], width), SKETCH_LEVELS.take
        return lambda left, right: dequantize(codes[left]) @ dequantize(codes[right]).T
    codes = _from_binary_array(table["projection"], np.int8).reshape(-1, width)
    norms = np.sqrt(np.einsum("ij,ij->i", codes, codes, dtype=np.float32)).clip(1)

    def get_projections(rows: np.ndarray) -> Projections:
        return Projections(codes[rows].astype(np.float32), norms[rows])

    return lambda left, right: get_projections(left).cosines(get_projections(right))


def _split_on_stem_boundaries(table: pa.Table) -> Iterator[pa.Table]:
    table = table.sort_by([("group", "ascending"), ("doc", "ascending")])
    starts = np.unique(table["group"].to_numpy(), return_index=True)[1]
    splits = starts[np.flatnonzero(np.diff(starts // PART_ROWS, prepend=-1))]
    return (
        table.slice(start, stop - start)
        for start, stop in pairwise([*splits, len(table)])
    )


def _link_candidates(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> None:
    def union_pairs(mask: np.ndarray) -> None:
        left_idx, right_idx = np.divmod(np.flatnonzero(mask), len(right))
        union_edges(roots, left[left_idx], right[right_idx])

    if np.count_nonzero(pair_mask) > DENSE_DEGREE * sum(pair_mask.shape):
        # Among near-duplicates, one edge per text connects nearly all, so most pairs are skipped.
        union_pairs(first_per_row_and_column(pair_mask))
        pair_mask &= roots[left, None] != roots[right]
    union_pairs(pair_mask)
