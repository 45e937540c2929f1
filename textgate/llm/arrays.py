"""Vectorized helpers for processing a chunk of texts as one contiguous byte buffer.

Variable-length items are concatenated, and `bounds[i]:bounds[i + 1]` is the range of item `i`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the chunk size, so that chunks of empty texts are bounded too.
ROW_BYTES = 64
# Spans up to this length use vectorized hashing, eight bytes per step; longer ones are hashed individually.
BATCHED_SPAN_BYTES = 64
# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, about `CHUNK_BYTES` each, to keep intermediate arrays small."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64)
    for start, end in pairwise(run_bounds(ends // CHUNK_BYTES)):
        yield texts[start:end].cast(pa.string())


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield `(rows, texts)` for each chunk that `iter_text_chunks` produces from the `text` column."""
    for batch in batches:
        start = 0
        for texts in iter_text_chunks(batch["text"]):
            yield batch.slice(start, len(texts)), texts
            start += len(texts)


def unpack_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings or binaries, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array with one element holding the raw bytes of each range of `values`."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to bounds (prefix sums starting at 0)."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that start a run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_start = np.logical_or.reduce([is_run_start(column) for column in columns])
    return np.append(np.flatnonzero(is_start), len(is_start))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def word_spans(content: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split on ASCII whitespace and return word starts, word ends and per-text bounds into them."""
    in_word = (content != ord(" ")) & ((content < ord("\t")) | (content > ord("\r")))
    is_boundary = np.append(is_run_start(in_word), True)
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    return (
        starts,
        np.flatnonzero(is_boundary[1:] & in_word) + 1,
        np.searchsorted(starts, bounds),
    )


def byte_windows(content: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian integer, zero-padded at the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the bytes of each non-empty span."""
    windows = byte_windows(content)
    sizes = ends - starts
    first_block = windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(sizes.astype(np.uint64) * GOLDEN_RATIO_64 ^ first_block)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, BATCHED_SPAN_BYTES, 8):
        if not len(pending):
            break
        remaining = sizes[pending] - offset
        block = (
            windows[starts[pending] + offset] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(content[starts[span] : ends[span]])
    return hashes


class HashTable:
    """A fixed-capacity map from 64-bit keys to non-negative integers, with vectorized linear probing."""

    def __init__(self, capacity: int, value_type: type = np.int32) -> None:
        self.capacity = capacity
        self.size = 0
        self._bits = max(2 * capacity - 1, 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._values = np.full(1 << self._bits, -1, value_type)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashTable:
        """Build a table from distinct keys, with a low load factor so most lookups take one probe."""
        table = cls(2 * len(keys))
        table._add(keys, values)
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if it is missing."""
        slots = self._home(keys)
        values = self._values[slots]
        pending = np.flatnonzero((self._keys[slots] != keys) & (values >= 0))
        slots = slots[pending]
        while len(pending):
            slots = self._after(slots)
            values[pending] = slot_values = self._values[slots]
            is_collision = (self._keys[slots] != keys[pending]) & (slot_values >= 0)
            pending = pending[is_collision]
            slots = slots[is_collision]
        return values

    def get_or_compute(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the value for each key, computing missing ones and caching them up to capacity.

        `compute` receives one index into `keys` for each distinct missing key.
        """
        values = self.get(keys)
        misses = np.flatnonzero(values < 0)
        new_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        computed = compute(misses[first_indices])
        values[misses] = computed[inverse]
        free_capacity = self.capacity - self.size
        self._add(new_keys[:free_capacity], computed[:free_capacity])
        return values

    def clear(self) -> None:
        """Remove all entries."""
        self._values.fill(-1)
        self.size = 0

    def _add(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.size += len(keys)
        slots = self._home(keys)
        while len(keys):
            is_free = self._values[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._after(slots[~inserted])

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_RATIO_64 >> (64 - self._bits)).view(np.int64)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
