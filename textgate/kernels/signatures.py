"""Compact signatures of text vectors, used to select candidate pairs for comparison."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from textgate.kernels.vectors import SparseVectors, mix64

# Margin that prevents single-precision rounding error from causing false negatives.
TOLERANCE = 1e-4
MIN_SKETCH_WIDTH, MAX_SKETCH_WIDTH = 256, 4096
CACHE_ROWS = 64
NUM_MINHASHES = 256
# Expected Poisson arrivals per MinHash slot, which leaves only about 1 slot in 150 empty.
ARRIVALS_PER_GRAM = 5
PROJECTION_WIDTH = 1024

# Quantization levels for the one-byte cells of an encoded sketch.
SKETCH_LEVELS = np.concatenate([[0], np.geomspace(2**-8, 1 + TOLERANCE, 255)]).astype(
    np.float32
)


def sketch_width(mean_length: float, threshold: float) -> int:
    """Return the cells per sketch: about one per n-gram of a text, more for lower thresholds."""
    target_width = mean_length * (1 + 5 * (1 - threshold))
    return int(
        np.clip(128 * np.ceil(target_width / 128), MIN_SKETCH_WIDTH, MAX_SKETCH_WIDTH)
    )


def sketch(vectors: SparseVectors, width: int) -> np.ndarray:
    """Hash the n-grams into `width` cells and return the L2 norm of the weights in each cell.

    By Cauchy-Schwarz, the dot product of two sketches is an upper bound on the cosine similarity
    of their texts.
    """
    cell_by_column = (vectors.grams % width).astype(np.int32)
    sketches = np.empty((vectors.height, width), np.float32)
    for start in range(0, vectors.height, CACHE_ROWS):
        chunk = sketches[start : start + CACHE_ROWS]
        entries = slice(vectors.starts[start], vectors.starts[start + len(chunk)])
        flat_idx = (vectors.rows[entries] - start) * width + cell_by_column[
            vectors.columns[entries]
        ]
        chunk.ravel()[:] = np.bincount(
            flat_idx, vectors.weights[entries] ** 2, chunk.size
        )
    return np.sqrt(sketches, out=sketches)


def encode_sketches(sketches: np.ndarray) -> pa.Array:
    """Quantize sketches to one byte per cell, rounding up to preserve the upper bound."""
    codes = np.searchsorted(SKETCH_LEVELS, sketches).astype(np.uint8)
    return pa.array([row.tobytes() for row in codes], pa.binary())


def decode_sketches(encoded: pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by `encode_sketches` into a matrix."""
    codes = np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
    return SKETCH_LEVELS[codes].reshape(len(encoded), -1)


def random_project(vectors: SparseVectors) -> pa.Array:
    """Project vectors to int8 by signed feature hashing, roughly preserving cosine similarity."""
    grams = vectors.grams[vectors.columns]
    width = PROJECTION_WIDTH
    flat_idx = vectors.rows * width + grams % width
    signed_weights = np.copysign(vectors.weights, grams)
    sums = np.bincount(flat_idx, signed_weights, vectors.height * width).reshape(
        -1, width
    )
    codes = np.rint(
        127 * sums / np.abs(sums).max(axis=1, keepdims=True).clip(TOLERANCE)
    )
    return pa.array([row.tobytes() for row in codes.astype(np.int8)], pa.binary())


def decode_projections(encoded: pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by `random_project` into a matrix with L2-normalized rows."""
    codes = np.frombuffer(b"".join(encoded.to_pylist()), np.int8).reshape(
        len(encoded), -1
    )
    return codes / np.linalg.norm(codes.astype(np.float32), axis=1, keepdims=True).clip(
        1
    )


class Projections(NamedTuple):
    """A decoded `random_project` column: integer-valued codes and the L2 norm of each row.

    The dot products are below 2**24, so they are exact in single precision. A cosine similarity
    therefore does not depend on which other texts are in the batch.
    """

    codes: np.ndarray
    norms: np.ndarray

    @classmethod
    def decode(cls, encoded: pa.Array | pa.ChunkedArray) -> Projections:
        """Decode a binary column of projections."""
        codes = np.frombuffer(b"".join(encoded.to_pylist()), np.int8).astype(np.float32)
        codes = codes.reshape(-1, PROJECTION_WIDTH)
        return cls(codes, np.sqrt(np.einsum("ij,ij->i", codes, codes)).clip(1))

    def part(self, rows: slice) -> Projections:
        """Return the projections for a slice of rows."""
        return Projections(self.codes[rows], self.norms[rows])

    def cosines(self, other: Projections) -> np.ndarray:
        """Return the matrix of cosine similarities between these rows and those of `other`."""
        return self.codes @ other.codes.T / np.outer(self.norms, other.norms)


def max_allowed_loss(threshold: float) -> float:
    """Return the maximum combined `loss` at which two texts can still reach the threshold."""
    return float(-np.log(threshold) + TOLERANCE)


def band_buckets(vectors: SparseVectors, bands: np.ndarray) -> pa.ListArray:
    """Return one LSH bucket per band. Similar texts very likely share one; others rarely do.

    Each row of `bands` lists the indices of the MinHash values that must all match.
    """
    return _hash_bands(vectors, _weighted_min_hashes(vectors), bands)


def buckets_and_digests(
    vectors: SparseVectors, bands: np.ndarray, stem_mask: int = 0
) -> tuple[pa.ListArray, pa.Array]:
    """Return the `band_buckets` and one byte of each MinHash, used to split buckets further.

    The bucket ID bits selected by `stem_mask` depend only on the band's first MinHash.
    """
    min_hashes = _weighted_min_hashes(vectors)
    digests = pa.array(
        [row.tobytes() for row in min_hashes.astype(np.uint8)], pa.binary()
    )
    buckets = _hash_bands(vectors, min_hashes, bands)
    bucket_ids = (
        _stem_buckets(vectors, min_hashes, bands) & stem_mask
        | buckets.values.to_numpy() & ~stem_mask
    )
    return pa.ListArray.from_arrays(buckets.offsets, bucket_ids), digests


def buckets_and_stems(
    vectors: SparseVectors, bands: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the `band_buckets` and the coarser buckets keyed by each band's first MinHash."""
    min_hashes = _weighted_min_hashes(vectors)
    buckets = _hash_bands(vectors, min_hashes, bands)
    return buckets, pa.ListArray.from_arrays(
        buckets.offsets, _stem_buckets(vectors, min_hashes, bands)
    )


def _stem_buckets(
    vectors: SparseVectors, min_hashes: np.ndarray, bands: np.ndarray
) -> np.ndarray:
    slots, slot_by_band = np.unique(bands[:, 0], return_inverse=True)
    coarse_buckets = _hash_bands(vectors, min_hashes, slots[:, None]).values.to_numpy()
    return coarse_buckets.reshape(-1, len(slots))[:, slot_by_band].ravel()


def _hash_bands(
    vectors: SparseVectors, min_hashes: np.ndarray, bands: np.ndarray
) -> pa.ListArray:
    is_nonempty = np.diff(vectors.starts) > 0
    signatures = min_hashes[is_nonempty]
    buckets = mix64(np.arange(len(bands), dtype=np.uint64))
    for slots in bands.T:
        buckets = mix64(buckets ^ signatures[:, slots])
    offsets = np.concatenate([[0], np.cumsum(is_nonempty)]) * len(bands)
    return pa.ListArray.from_arrays(offsets, buckets.ravel().view(np.int64))


def _weighted_min_hashes(vectors: SparseVectors) -> np.ndarray:
    """Sample one n-gram per text and slot, with probability equal to its squared weight.

    Each n-gram generates Poisson arrivals at random slots, at a rate proportional to its squared
    weight and seeded only by its hash. Each slot keeps its earliest arrival (Ertl, IEEE TKDE 2022).
    """
    shift = np.uint64(32)
    low_mask = np.uint64(0xFFFFFFFF)
    earliest = np.full(
        vectors.height * NUM_MINHASHES, np.iinfo(np.uint64).max, np.uint64
    )
    grams = vectors.grams[vectors.columns].view(np.uint64)
    mean_interval = vectors.weights**-2 / (NUM_MINHASHES * ARRIVALS_PER_GRAM)
    active = np.arange(len(grams))
    rng_state = grams
    times = np.zeros(len(grams))
    while len(active):
        rng_state = mix64(rng_state + np.uint64(1))
        times = (
            times - np.log(((rng_state >> shift) + 0.5) / 2**32) * mean_interval[active]
        )
        in_window = np.flatnonzero(times < 1)
        active = active[in_window]
        rng_state = rng_state[in_window]
        times = times[in_window]
        slots = (
            vectors.rows[active] * NUM_MINHASHES
            + (rng_state & low_mask).astype(int) % NUM_MINHASHES
        )
        arrivals = (times * 2**32).astype(np.uint64) << shift | grams[active] & low_mask
        np.minimum.at(earliest, slots, arrivals)
    return (earliest & low_mask).reshape(vectors.height, NUM_MINHASHES)
