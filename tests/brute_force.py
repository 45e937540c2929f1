"""Brute-force Python reference implementations of the library's computations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Row

CLASSES = ("low", "medium", "high")


def grams(text: str | None) -> Counter[str]:
    padded = [f" {word} " for word in (text or "").lower().split()]
    return Counter(
        w[i : i + n] for w in padded for n in (3, 4, 5) for i in range(len(w) - n + 1)
    )


class BruteForceSimilarities:
    """All-pairs TF-IDF cosine similarities between texts, keyed by row position."""

    def __init__(self, texts: Mapping[int, str | None]) -> None:
        self.positions = sorted(texts)
        counts = [grams(texts[position]) for position in self.positions]
        doc_freqs = Counter(gram for count in counts for gram in count)
        self.terms = [gram for gram, doc_freq in doc_freqs.items() if doc_freq >= 2]
        columns = {gram: column for column, gram in enumerate(self.terms)}
        self.weights = np.zeros((len(counts), len(columns)))
        for row, count in enumerate(counts):
            for gram in count.keys() & columns.keys():
                idf = math.log((1 + len(counts)) / (1 + doc_freqs[gram])) + 1
                self.weights[row, columns[gram]] = count[gram] * idf
        self.weights /= np.linalg.norm(self.weights, axis=1, keepdims=True).clip(1e-300)
        self.matrix = self.weights @ self.weights.T
        np.fill_diagonal(self.matrix, 0)

    def between(self, left: int, right: int) -> float:
        return self.matrix[self.positions.index(left), self.positions.index(right)]

    def nearest(self) -> dict[int, float]:
        return dict(zip(self.positions, self.matrix.max(axis=1, initial=0)))

    def pairs(self, threshold: float = 0.9) -> dict[tuple[int, int], float]:
        indices = np.argwhere(np.triu(self.matrix.round(9) >= threshold))
        return {
            (self.positions[i], self.positions[j]): self.matrix[i, j]
            for i, j in indices
        }

    def clusters(self, threshold: float = 0.9) -> dict[int, int]:
        return components(self.pairs(threshold), self.positions)


def components(
    edges: Iterable[tuple[int, int]], nodes: Iterable[int] = ()
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    neighbors = defaultdict(set, {node: set() for node in nodes})
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    component_ids: dict[int, int] = {}
    for start in sorted(neighbors):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack.extend(neighbors[node])
    return component_ids


def macro_f1(pairs: Sequence[tuple[str, str]]) -> float:
    """Compute the macro-averaged F1 score of (label, prediction) pairs."""
    totals = Counter(name for pair in pairs for name in pair)
    return sum(
        2 * pairs.count((name, name)) / count for name, count in totals.items()
    ) / len(totals)


def accuracy(pairs: Sequence[tuple[str, str]]) -> float:
    return sum(label == prediction for label, prediction in pairs) / len(pairs)


def assert_valid_split(manifest: Sequence[Row], clusters: Mapping[int, object]) -> None:
    """Assert that no cluster spans multiple splits and each class is split about 70/15/15."""
    cluster_splits = {(clusters[row.row_pos], row.split) for row in manifest}
    assert len(cluster_splits) == len({cluster for cluster, _ in cluster_splits})
    max_cluster_size = max(Counter(clusters.values()).values())
    for label in CLASSES:
        sizes = Counter(row.split for row in manifest if row.urgency == label)
        for split, fraction in (("train", 0.70), ("validation", 0.15), ("test", 0.15)):
            assert (
                abs(sizes[split] - fraction * sizes.total())
                <= 0.01 * sizes.total() + 2 * max_cluster_size
            )
