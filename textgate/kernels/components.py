"""Connected components of the edges within a single task, using vectorized union-find."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into `roots`, which maps each node to its component's smallest node."""
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def label_edges(edges: pa.Table) -> pa.Table:
    """Label each node of the (left, right) edges with the smallest node in its component."""
    endpoints = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_edges(roots, *np.split(node_indices, 2))
    return pa.table({"node": nodes, "component": nodes[roots]})
