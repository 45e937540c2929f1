"""Shingle hashing, MinHash signatures and their recall guarantees."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textgate.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    hash_spans,
    mix64,
    segment_ids,
    pack_binary,
    concat_ranges,
    make_struct_array,
    unpack_binary,
    word_spans,
)

# Size of each MinHash value: bytes in a signature, and bits in a sketch.
VALUE_BYTES = 2
SKETCH_BITS = 4
# Fraction of the false negative budget allocated to the sketch filter.
SCREEN_SHARE = 0.01


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity criteria and LSH forest search parameters.

    Attributes:
        shingle_words: Words per shingle. A shorter text, even an empty one, yields one shingle.
        threshold: Minimum Jaccard similarity for two texts to be linked.
        target_recall: Minimum probability of finding a pair exactly at the threshold. Recall is
            higher for more similar pairs and in sparse regions of the forest.
        trees: Number of tries in the forest.
        depth: Number of MinHash values per label, which is the maximum prefix length.
        shortest_prefix: Length to which prefixes are shortened when that adds few candidates.
        crowd: Maximum number of texts sharing a prefix before a longer prefix is preferred.
        block_texts: Approximate number of texts per block (one side of a tile).
        block_shingles: Approximate number of shingles per block, which applies to long texts.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 24
    depth: int = 8
    shortest_prefix: int = 4
    crowd: int = 200
    block_texts: int = 1_000
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or not 0 < self.target_recall < 1
            or self.shingle_words < 1
        ):
            raise ValueError(
                "Threshold and recall lie between 0 and 1, and a shingle has a word"
            )
        if self.recall(1) < self.target_recall:
            raise ValueError("The target recall needs more trees at this threshold")

    def recall(self, prefix_length: int) -> float:
        """Return the probability that a pair at the threshold shares a prefix and passes the sketch filter."""
        return (
            1 - (1 - self.threshold**prefix_length) ** self.trees - self._screen_miss()
        )

    def sufficient_prefix(self) -> int:
        """Return the longest prefix length that meets the target recall."""
        prefix_length = self.depth
        while self.recall(prefix_length) < self.target_recall:
            prefix_length -= 1
        return prefix_length

    def allowed_differences(self) -> int:
        """Return the maximum Hamming distance expected between the sketches of two linked texts."""
        num_hashes = self.trees * self.depth
        mismatch_prob = (1 - self.threshold) * (1 - 2**-SKETCH_BITS)
        if not mismatch_prob:
            return 0
        binomial_pmf = (
            math.exp(
                math.log(math.comb(num_hashes, count))
                + count * math.log(mismatch_prob)
                + (num_hashes - count) * math.log1p(-mismatch_prob)
            )
            for count in range(num_hashes + 1)
        )
        return sum(cdf < 1 - self._screen_miss() for cdf in accumulate(binomial_pmf))

    def _screen_miss(self) -> float:
        return SCREEN_SHARE * (1 - self.target_recall)


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lowercased word shingles, with duplicates, and per-text bounds."""
    content, byte_bounds = unpack_binary(pc.utf8_lower(texts))
    starts, ends, bounds = word_spans(content, byte_bounds)
    # Pad each text with zeros so that a short text still yields one full shingle.
    padded = np.zeros(len(starts) + shingle_words * len(texts), np.uint64)
    padded[np.arange(len(starts)) + shingle_words * segment_ids(bounds)] = hash_spans(
        content, starts, ends
    )
    rolling_hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for offset in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded[offset : offset + len(rolling_hashes)]
        )
    counts = np.maximum(np.diff(bounds) - shingle_words + 1, 1)
    text_starts = bounds[:-1] + shingle_words * np.arange(len(texts))
    return mix64(rolling_hashes[concat_ranges(text_starts, counts)]), sizes_to_bounds(
        counts
    )


def compute_signatures(texts: pa.Array, settings: JaccardSettings) -> pa.StructArray:
    """Compute each text's `signature` (the concatenated labels of all trees) and `shingles` count."""
    hashes, bounds = hash_shingles(texts, settings.shingle_words)
    hashes32 = hashes.astype(np.uint32)
    num_hashes = settings.trees * settings.depth
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minima = np.empty((num_hashes, len(texts)), np.uint32)
    permuted = np.empty_like(hashes32)
    for multiplier, row in zip(multipliers, minima):
        np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), bounds[:-1], out=row
        )
    truncated = mix64(minima.T.astype(np.uint64)).astype(f"<u{VALUE_BYTES}")
    signatures = pack_binary(truncated.ravel(), num_hashes * np.arange(len(texts) + 1))
    return make_struct_array(signature=signatures, shingles=np.diff(bounds))


def sketch(signatures: pa.Array) -> pa.Array:
    """Pack the low bits of each signature's values into consecutive bit planes."""
    values = unpack_binary(signatures)[0][::VALUE_BYTES].reshape(len(signatures), -1)
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 64)))
    planes = np.hstack(
        [np.packbits(values & 1 << bit, axis=1) for bit in range(SKETCH_BITS)]
    )
    return pack_binary(planes.ravel(), planes.shape[1] * np.arange(len(signatures) + 1))


def to_bit_planes(sketches: pa.Array) -> np.ndarray:
    """Reshape sketches into an array indexed by text, bit plane and 64-bit word."""
    return (
        unpack_binary(sketches)[0]
        .view(np.uint64)
        .reshape(len(sketches), SKETCH_BITS, -1)
    )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the values that differ in each pair of sketches, given as bit planes."""
    return np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(axis=1)
