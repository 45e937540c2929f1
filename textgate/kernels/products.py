"""Dot products of sparse rows, for explicit pairs or for all pairs between two row ranges."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from textgate.kernels.vectors import SparseVectors, concat_ranges

# At or above this document frequency, a dense matrix product is cheaper than a sparse merge join.
DENSE_GRAM_FRACTION = 0.05
MAX_DENSE_CELLS = 40_000_000
GATHERED_ENTRIES, LONG_ROW = 1 << 15, 1 << 11


def pair_dot_products(
    vectors: SparseVectors, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the dot product of each pair of non-empty rows. Equal `left` values must be adjacent.

    Each left row is scattered into a dense buffer once. Short right rows are gathered and reduced
    in batches, while long ones are read in place.
    """
    starts = vectors.starts
    columns = vectors.columns
    weights = vectors.weights
    products = np.empty(len(left))
    dense_row = np.zeros(len(vectors.grams))
    left_slice = slice(0, 0)
    right_starts = starts[right]
    lengths = starts[right + 1] - starts[right]
    offsets = np.cumsum(lengths) - lengths
    is_long = lengths >= LONG_ROW
    boundaries = np.diff(left, prepend=-1) | np.diff(
        offsets // GATHERED_ENTRIES, prepend=0
    )
    boundaries |= is_long | np.roll(is_long, 1)
    for start, stop in pairwise([*np.flatnonzero(boundaries).tolist(), len(left)]):
        if left_slice.stop != starts[left[start] + 1]:
            dense_row[columns[left_slice]] = 0
            left_slice = slice(starts[left[start]], starts[left[start] + 1])
            dense_row[columns[left_slice]] = weights[left_slice]
        if stop - start == 1:
            entries = slice(right_starts[start], right_starts[start] + lengths[start])
            products[start] = dense_row.take(columns[entries]).dot(weights[entries])
        else:
            entries = concat_ranges(right_starts[start:stop], lengths[start:stop])
            terms = dense_row.take(columns.take(entries)) * weights.take(entries)
            products[start:stop] = np.add.reduceat(
                terms, offsets[start:stop] - offsets[start]
            )
    return products


class BlockProducts:
    """Dot products between row ranges: dense for frequent n-grams, a merge join for the rest."""

    @classmethod
    def exact(cls, vectors: SparseVectors) -> BlockProducts:
        """Build an instance that computes exact cosine similarities in double precision."""
        frequent = _frequent(
            vectors, DENSE_GRAM_FRACTION, MAX_DENSE_CELLS // vectors.height
        )
        return cls(vectors, frequent, np.arange(len(frequent)), np.float64)

    @classmethod
    def upper_bounds(cls, vectors: SparseVectors, cells: np.ndarray) -> BlockProducts:
        """Build an instance that computes tight upper bounds at a fraction of the exact cost.

        The trailing columns are mapped to the given `cells`, each storing the L2 norm of its
        weights. This never lowers a dot product, and barely raises it when the columns co-occur.
        """
        frequent = np.arange(len(vectors.grams) - len(cells), len(vectors.grams))
        return cls(vectors, frequent, cells, np.float32)

    def __init__(
        self,
        vectors: SparseVectors,
        frequent: np.ndarray,
        columns: np.ndarray,
        precision: type,
    ) -> None:
        height = vectors.height
        width = columns.max(initial=-1) + 1
        is_dense, positions = _entries_in_columns(vectors, frequent)
        flat_idx = vectors.rows[is_dense] * width + columns[positions]
        sq_norms = np.bincount(flat_idx, vectors.weights[is_dense] ** 2, height * width)
        self.height = height
        self.matrix = np.sqrt(sq_norms.astype(precision, copy=False)).reshape(
            height, width
        )

        rows = vectors.rows[~is_dense]
        keys = vectors.columns[~is_dense] * height + rows
        order = np.argsort(keys)
        self.keys, self.rows = keys[order], rows[order]
        self.weights = vectors.weights[~is_dense][order].astype(precision)

    def between(self, left: slice, right: slice) -> np.ndarray:
        """Return the matrix of dot products between the `left` rows and the `right` rows."""
        products = self.matrix[left] @ self.matrix[right].T
        left_idx = np.flatnonzero((self.rows >= left.start) & (self.rows < left.stop))
        base_keys = self.keys[left_idx] - self.rows[left_idx]
        starts = np.searchsorted(self.keys, base_keys + right.start)
        counts = np.searchsorted(self.keys, base_keys + right.stop) - starts
        right_idx = concat_ranges(starts, counts)
        flat_idx = np.repeat(
            (self.rows[left_idx] - left.start) * products.shape[1] - right.start, counts
        )
        flat_idx += self.rows[right_idx]
        terms = np.repeat(self.weights[left_idx], counts)
        terms *= self.weights[right_idx]
        np.add.at(products.ravel(), flat_idx, terms)
        return products


def _frequent(vectors: SparseVectors, min_fraction: float, limit: int) -> np.ndarray:
    doc_freq = np.bincount(vectors.columns)
    frequent = np.flatnonzero(doc_freq >= max(2, min_fraction * vectors.height))
    return frequent[np.argsort(-doc_freq[frequent])][:limit]


def _entries_in_columns(
    vectors: SparseVectors, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the entries in the selected columns, and each one's index in `selected`."""
    position_by_column = np.full(len(vectors.grams), -1, np.int32)
    position_by_column[selected] = np.arange(len(selected))
    positions = position_by_column[vectors.columns]
    is_selected = positions >= 0
    return is_selected, positions[is_selected]
