"""Term extraction and fixed-point BM25 scoring.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are
lowercased. Terms are identified by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from textgate.llm.arrays import (
    HashTable,
    sizes_to_bounds,
    hash_spans,
    segment_ids,
    unpack_binary,
    word_spans,
)

# Maps non-alphanumeric ASCII characters to a space, and uppercase ASCII letters to lowercase.
CASE_FOLD_TABLE = b"".join(
    char.lower() if char.isalnum() or not char.isascii() else b" "
    for char in (bytes([byte]) for byte in range(256))
)


class TermVectors(NamedTuple):
    """Term frequencies in compressed sparse row (CSR) format, with one row per text."""

    bounds: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def stacked(cls, parts: Sequence[TermVectors]) -> TermVectors:
        """Concatenate the rows of `parts` in order."""
        bounds, terms, counts = zip(*parts)
        row_sizes = np.concatenate([np.diff(part_bounds) for part_bounds in bounds])
        return cls(
            sizes_to_bounds(row_sizes), np.concatenate(terms), np.concatenate(counts)
        )

    def rows(self, row_slice: slice) -> TermVectors:
        """Return a contiguous slice of rows."""
        bounds = self.bounds[row_slice.start : row_slice.stop + 1]
        entries = slice(bounds[0], bounds[-1])
        return TermVectors(
            bounds - bounds[0], self.terms[entries], self.counts[entries]
        )


class Lexicon:
    """Maps the distinct terms of a query set to 0-based term IDs."""

    def __init__(self, queries: pa.Array) -> None:
        unique_hashes = np.unique(_term_hashes(queries)[0])
        self.size = len(unique_hashes)
        self._numbers = HashTable.of(unique_hashes, np.arange(self.size))

    def count(self, texts: pa.Array) -> tuple[TermVectors, np.ndarray]:
        """Return each text's term vector over this lexicon, and its length counting all terms."""
        hashes, bounds = _term_hashes(texts)
        term_ids = self._numbers.get(hashes)
        packed_keys = (segment_ids(bounds) << 32 | term_ids)[term_ids >= 0]
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        row_bounds = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32)
        return TermVectors(
            row_bounds, packed_keys.astype(np.int32), counts.astype(np.int32)
        ), np.diff(bounds)


def _term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, bounds = unpack_binary(texts)
    normalized = np.frombuffer(content.tobytes().translate(CASE_FOLD_TABLE), np.uint8)
    starts, ends, term_bounds = word_spans(normalized, bounds)
    return hash_spans(normalized, starts, ends), term_bounds


class CorpusSize(NamedTuple):
    """The number of documents with at least one term, and the total number of term occurrences."""

    documents: int
    terms: int


@dataclass(frozen=True)
class BM25Scoring:
    """BM25 in integer arithmetic, so that scores do not depend on summation order.

    Attributes:
        saturation: The BM25 k1 parameter, in tenths.
        length_weight: The BM25 b parameter, in hundredths.
    """

    saturation: int = 8
    length_weight: int = 75

    def __post_init__(self) -> None:
        if self.saturation < 0 or not 0 <= self.length_weight <= 100:
            raise ValueError(
                "The saturation cannot be negative, and the length weight is 0 to 100"
            )

    def weights(self, doc_freqs: np.ndarray, corpus_size: CorpusSize) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), in thousandths."""
        ratios = (
            (2 * corpus_size.documents + 2) / (2 * doc_freq + 1)
            for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def dampings(self, doc_lengths: np.ndarray, corpus_size: CorpusSize) -> np.ndarray:
        """Return each document's length normalization factor (length norm), in hundredths."""
        scaled_lengths = (
            doc_lengths.astype(object)
            * (self.length_weight * corpus_size.documents)
            // corpus_size.terms
        )
        return 100 - self.length_weight + scaled_lengths.astype(np.int64)

    def shares(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the BM25 term frequency (TF) factor, in millionths, for positive frequencies.

        The factor never decreases as the frequency rises or the length norm falls. The upper bounds
        used for pruning rely on this monotonicity.
        """
        term_freqs = term_freqs.astype(np.int64)
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.saturation * length_norms)
        )
