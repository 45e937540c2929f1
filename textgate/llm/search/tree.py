"""Branch-and-bound search over an FP-tree of documents (after Han, Pei and Yin, SIGMOD 2000).

Each document is a path of the query terms it contains, in descending document frequency, so
documents with the same language, topic or template share long prefixes. The tree is stored as a
path-compressed binary trie: each node splits its documents on the first term that only some contain.

Each node stores its subtree's maximum frequency per term and minimum length norm. Scoring these
like a document gives an upper bound on every score in the subtree. A query descends only into
subtrees whose bound could still enter its top-k.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from textgate.llm.arrays import (
    sizes_to_bounds,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from textgate.llm.search.terms import BM25Scoring, TermVectors

# Subtrees with at most this many documents are scored directly, without further pruning.
MAX_LEAF_DOCUMENTS = 8
# `loss` is the negated score, so the best hit sorts first. A null ID sorts as the largest ID.
HIT_DTYPE = np.dtype([("loss", np.int64), ("doc_id", np.int64), ("no_id", bool)])
SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1


class DocumentBlock(NamedTuple):
    """A block of documents: query-term vectors, length norms and unscored `HIT_DTYPE` records."""

    vectors: TermVectors
    dampings: np.ndarray
    hits: np.ndarray

    def rows(self, row_slice: slice) -> DocumentBlock:
        """Return a contiguous slice of documents."""
        return DocumentBlock(
            self.vectors.rows(row_slice), self.dampings[row_slice], self.hits[row_slice]
        )


class QueryBatch:
    """A batch of queries that share a tree. Terms that cannot contribute to a score are dropped.

    Attributes:
        terms: The lexicon term ID of each tree column, by descending document frequency (`holders`).
        answerable: The indices of queries with at least one remaining term.
    """

    def __init__(
        self, vectors: TermVectors, holders: np.ndarray, weights: np.ndarray
    ) -> None:
        is_scorable = (holders[vectors.terms] > 0) & (weights[vectors.terms] > 0)
        unique_terms, inverse = np.unique(
            vectors.terms[is_scorable], return_inverse=True
        )
        doc_freq_order = np.argsort(-holders[unique_terms], kind="stable")
        self.terms = unique_terms[doc_freq_order]
        self._columns = np.argsort(doc_freq_order)[inverse]
        self._weights = (weights[vectors.terms] * vectors.counts)[is_scorable]
        self._sizes = segment_sums(is_scorable, vectors.bounds)
        self._starts = sizes_to_bounds(self._sizes)[:-1]
        self.count, self.answerable = len(self._sizes), np.flatnonzero(self._sizes)

    def scores(self, tf_factors: np.ndarray, query_indices: np.ndarray) -> np.ndarray:
        """Score each row of per-term TF factors against each of the selected queries."""
        sizes = self._sizes[query_indices]
        entries = concat_ranges(self._starts[query_indices], sizes)
        term_scores = (
            tf_factors.take(self._columns[entries], axis=1) * self._weights[entries]
        )
        return np.add.reduceat(term_scores, np.cumsum(sizes) - sizes, axis=1)


class TopKHits:
    """The running top-k hits for each query, best first. Empty slots have a `loss` of 0."""

    def __init__(self, num_queries: int, top: int) -> None:
        self.hits = np.zeros((num_queries, top), HIT_DTYPE)
        self.hits["doc_id"] = SMALLEST_ID

    def admit(
        self, query_indices: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that would outrank each selected query's k-th hit."""
        kth_loss = self.hits["loss"][query_indices, -1]
        kth_doc_id = self.hits["doc_id"][query_indices, -1]
        return (-scores < kth_loss) | (-scores == kth_loss) & (doc_ids < kth_doc_id)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, hits: np.ndarray
    ) -> None:
        """Merge candidate documents, one row of `scores` each, into the selected queries' top-k."""
        needs_update = self.admit(query_indices, scores, hits["doc_id"][:, None]).any(
            axis=0
        )
        if needs_update.any():
            candidates = np.tile(hits, (needs_update.sum(), 1))
            candidates["loss"] = -scores[:, needs_update].T
            merged = np.hstack([self.hits[query_indices[needs_update]], candidates])
            order = np.lexsort([merged[field] for field in reversed(HIT_DTYPE.names)])
            self.hits[query_indices[needs_update]] = np.take_along_axis(
                merged, order[:, : -len(hits)], 1
            )


class DocumentTree:
    """An FP-tree over a block of documents, restricted to the terms of a query batch.

    Documents are sorted by path, so each node covers a contiguous range of them.
    """

    def __init__(
        self, documents: DocumentBlock, queries: QueryBatch, scoring: BM25Scoring
    ) -> None:
        self._queries, self._scoring = queries, scoring
        counts = _count_matrix(documents.vectors, queries.terms)
        paths = np.packbits(counts > 0, axis=1)
        order = np.lexsort(
            [documents.hits["doc_id"], paths.view(f"S{paths.shape[1]}").ravel()]
        )
        self._counts = counts[order]
        self._dampings = documents.dampings[order]
        self._hits = documents.hits[order]
        self._spans, self._first_child = _build_tree_nodes(paths[order])
        self._top_counts = self._summarize(self._counts, np.maximum)
        self._least_dampings = self._summarize(self._dampings, np.minimum)
        self._least_ids = self._summarize(self._hits["doc_id"], np.minimum)

    def search(self, top_hits: TopKHits) -> int:
        """Update `top_hits` by depth-first search. Return the number of document-query pairs scored.

        All queries traverse the tree together, and each is pruned by its own upper bound.
        """
        query_indices, num_scored = self._queries.answerable, 0
        stack = [(0, query_indices, self._bounds(slice(0, 1), query_indices)[0])]
        while stack:
            node, query_indices, upper_bounds = stack.pop()
            query_indices = query_indices[
                top_hits.admit(query_indices, upper_bounds, self._least_ids[node])
            ]
            if not len(query_indices):
                continue
            if child := self._first_child[node]:
                child_bounds = self._bounds(slice(child, child + 2), query_indices)
                best_first = np.argsort(
                    -child_bounds.sum(axis=1, dtype=float), kind="stable"
                )
                stack += [
                    (child + side, query_indices, child_bounds[side])
                    for side in reversed(best_first)
                ]
            else:
                span = self._spans[node]
                scores = self._score(
                    self._counts[span], self._dampings[span], query_indices
                )
                top_hits.offer(query_indices, scores, self._hits[span])
                num_scored += scores.size
        return num_scored

    def _bounds(self, nodes: slice, query_indices: np.ndarray) -> np.ndarray:
        return self._score(
            self._top_counts[nodes], self._least_dampings[nodes], query_indices
        )

    def _score(
        self, counts: np.ndarray, length_norms: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        nonzero_cells = np.flatnonzero(counts > 0)
        tf_factors = np.zeros(counts.shape, np.int64)
        cell_norms = length_norms[nonzero_cells // counts.shape[1]]
        tf_factors.ravel()[nonzero_cells] = self._scoring.shares(
            counts.ravel()[nonzero_cells], cell_norms
        )
        return self._queries.scores(tf_factors, query_indices)

    def _summarize(self, values: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        """Aggregate per-document values over each node's subtree with `reducer`, bottom-up."""
        aggregates = np.empty((len(self._spans), *values.shape[1:]), values.dtype)
        for node, child in reversed(list(enumerate(self._first_child))):
            child_values = (
                aggregates[child : child + 2] if child else values[self._spans[node]]
            )
            aggregates[node] = reducer.reduce(child_values)
        return aggregates


def _count_matrix(vectors: TermVectors, terms: np.ndarray) -> np.ndarray:
    """Build a dense document-term count matrix over `terms`, using the smallest dtype that fits."""
    term_to_column = np.full(
        max(terms.max(), vectors.terms.max(initial=0)) + 1, -1, np.int32
    )
    term_to_column[terms] = np.arange(len(terms))
    columns = term_to_column[vectors.terms]
    shape = (len(vectors.bounds) - 1, len(terms))
    matrix = np.zeros(shape, np.min_scalar_type(vectors.counts.max(initial=0)))
    is_query_term = columns >= 0
    matrix[segment_ids(vectors.bounds)[is_query_term], columns[is_query_term]] = (
        vectors.counts[is_query_term]
    )
    return matrix


def _build_tree_nodes(paths: np.ndarray) -> tuple[list[slice], list[int]]:
    """Return each node's range in the sorted paths and the index of its first child (0 for a leaf).

    The second child immediately follows the first. Each path is a row of packed bits. An oversized
    node whose documents all share one path is split in half, with the smaller IDs first.
    """
    path_diffs = paths[1:] ^ paths[:-1]
    byte_index = (path_diffs > 0).argmax(axis=1)
    first_diff_byte = path_diffs[np.arange(len(path_diffs)), byte_index]
    no_split = 8 * paths.shape[1]
    bit_index = np.unpackbits(first_diff_byte[:, None], axis=1).argmax(axis=1)
    split_terms = np.where(first_diff_byte > 0, 8 * byte_index + bit_index, no_split)

    spans, first_child = [slice(0, len(paths))], []
    for span in spans:
        if span.stop - span.start <= MAX_LEAF_DOCUMENTS:
            first_child.append(0)
            continue
        split_index = (
            span.start + 1 + int(split_terms[span.start : span.stop - 1].argmin())
        )
        if split_terms[split_index - 1] == no_split:
            split_index = (span.start + span.stop) // 2
        first_child.append(len(spans))
        spans += [slice(span.start, split_index), slice(split_index, span.stop)]
    return spans, first_child
