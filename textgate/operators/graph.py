"""Connected components of an edge table of any size, shape or diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from textgate.kernels.components import label_edges
from textgate.operators.joins import join_groups
from textgate.sources.scratch import MaterializedTable, materialize

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each endpoint of the (left, right) edges with the minimum node id in its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): every node merges into the
    neighbour with the lowest hash. Each iteration removes a constant fraction of the nodes, even
    in a path graph, so the number of iterations is logarithmic. Once the edge count is at most
    `max_edges_per_task`, a single task labels the remaining graph.

    Returns:
        node, component.
    """
    remaining_edges = materialize(edges.select("left", "right"), "edges")
    contractions: list[MaterializedTable] = []
    while remaining_edges.rows > max_edges_per_task:
        contractions.append(
            materialize(
                _pick_contraction_targets(remaining_edges.frame, len(contractions)),
                "merges",
            )
        )
        remaining_edges = materialize(
            _contract_edges(remaining_edges.frame, contractions[-1]), "edges"
        )
    labels = remaining_edges.frame.groupBy(lit("remainder")).applyInArrow(
        label_edges, "node long, component long"
    )
    if not contractions:
        return labels
    for contraction in reversed(contractions):
        labels = _propagate_labels(contraction.frame, labels)
    return _relabel_by_min_node(materialize(labels, "labels").frame)


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each (left, right) edge into a (node, neighbor) row per direction, with `extra_cols`."""
    directed_edges = array(
        struct(col("left").alias("node"), col("right").alias("neighbor")),
        struct(col("right").alias("node"), col("left").alias("neighbor")),
    )
    return edges.select(inline(directed_edges), *extra_cols)


def join_endpoint_attributes(edges: DataFrame, nodes: MaterializedTable) -> DataFrame:
    """Inner join `nodes` to both edge endpoints, prefixing its columns with `left_` and `right_`.

    Args:
        edges: Has `left` and `right`.
        nodes: Has `node` and `degree`. High-degree nodes are salted to avoid skew.
    """
    for side, other_side in (("left", "right"), ("right", "left")):
        rename_map = {name: f"{side}_{name}" for name in nodes.frame.columns} | {
            "node": side
        }
        keyed = edges.withColumnRenamed(side, "node")
        joined = join_groups(
            keyed, nodes, "node", size="degree", salt=other_side, how="inner"
        )
        edges = joined.withColumnsRenamed(rename_map)
    return edges


def _pick_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    node_hash, neighbor_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("node", "neighbor")
    )
    candidate = when(node_hash <= neighbor_hash, col("node")).otherwise(col("neighbor"))
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            min_by(candidate, least(node_hash, neighbor_hash)).alias("target"),
            count("*").alias("degree"),
        )
    )


def _contract_edges(edges: DataFrame, contraction: MaterializedTable) -> DataFrame:
    """Map endpoints to their contraction targets, then drop self-loops and duplicate edges."""
    target_cols = ("left_target", "right_target")
    return (
        join_endpoint_attributes(edges, contraction)
        .select(
            least(*target_cols).alias("left"), greatest(*target_cols).alias("right")
        )
        .filter(col("left") != col("right"))
        .distinct()
    )


def _propagate_labels(contraction: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate the labels of a contracted graph back to the nodes that were merged into it."""
    targets = (
        contraction.groupBy("target")
        .agg(count("*").alias("merged"))
        .join(labels.withColumnRenamed("node", "target"), "target", "left")
    )
    labelled = join_groups(
        contraction,
        materialize(targets, "targets"),
        "target",
        size="merged",
        salt="node",
    )
    return labelled.select("node", coalesce("component", "target").alias("component"))


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("nodes")
    )
    joined = join_groups(
        labels,
        materialize(component_stats, "names"),
        "component",
        size="nodes",
        salt="node",
    )
    return joined.select("node", col("smallest").alias("component"))
