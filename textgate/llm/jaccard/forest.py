"""Candidate search in a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a trie of labels, where a label is a slice of a text's signature. Texts with similarity
s share a prefix of k values with probability s^k, so shorter prefixes find more candidates at a
higher cost. Each text's prefixes are shortened until the target recall is reached, and further as
long as few texts share them. A task holds the subtrie under such a prefix as sorted labels and
scans outward from each text, longest matches first, stopping once all texts are connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    substring,
    xxhash64,
)

from textgate.kernels.components import union_edges
from textgate.llm.arrays import segment_ids, segment_sums
from textgate.llm.jaccard.lookup import bloom_prefilter
from textgate.llm.jaccard.minhash import (
    VALUE_BYTES,
    JaccardSettings,
    to_bit_planes,
    hamming_distances,
    sketch,
)
from textgate.llm.jaccard.storage import limit_partitions_by_source, materialize_sized
from textgate.llm.jaccard.tiles import build_tiles, most_central_payload
from textgate.operators.graph import connected_components
from textgate.operators.joins import join_groups
from textgate.sources.scratch import MaterializedTable


def group_candidates(texts: MaterializedTable, settings: JaccardSettings) -> DataFrame:
    """Group texts into connected components of candidate pairs, so linked texts share a group.

    Two texts are a candidate pair if they share a matched prefix and their sketches are within the
    allowed Hamming distance.

    Args:
        texts: One row per distinct text, with `text`, `signature` and `copies`.
        settings: The LSH forest parameters.

    Returns:
        One row per text in a candidate pair: `text`, `group`, the sorted hashes of its matched
        `prefixes`, and its `centrality`, the sum of the text counts of those prefixes.
    """
    max_distance = settings.allowed_differences()

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            hamming_distances(to_bit_planes(left), to_bit_planes(right)) <= max_distance
        )

    matches, max_matched_texts = _matched_prefixes(texts, settings)
    sketches = bloom_prefilter(texts.frame, matches, "text", max_matched_texts).select(
        "text", "copies", arrow_udf(sketch, "binary")("signature").alias("payload")
    )
    load = lit(1 / settings.block_texts)
    centrality = F.sum("size").over(Window.partitionBy("text"))
    members = matches.join(sketches.hint("merge"), "text").withColumns(
        {"load": load, "group_load": load * col("size"), "centrality": centrality}
    )
    tiling = build_tiles(
        limit_partitions_by_source(texts, members.drop("size")),
        most_central_payload(),
        is_similar,
    )
    tile_edges = tiling.compare(
        lambda batch, bounds: _scan_subtries(batch, bounds, max_distance),
        "label",
        "left long, right long",
    )
    edges = tile_edges.union(tiling.settled.select("text", "leader")).distinct()
    prefix_stats = matches.groupBy("text").agg(
        sort_array(collect_list("group")).alias("prefixes"),
        F.sum("size").alias("centrality"),
    )
    components = connected_components(limit_partitions_by_source(texts, edges))
    return (
        limit_partitions_by_source(texts, components)
        .toDF("text", "group")
        .join(prefix_stats, "text")
    )


def _matched_prefixes(
    texts: MaterializedTable, settings: JaccardSettings
) -> tuple[DataFrame, int]:
    """Select a prefix for each text and tree, keeping only prefixes shared with another text.

    The selected prefix is the shortest one with at most `settings.crowd` texts or, failing that,
    the longest one that meets the target recall. Iterating from short to long means the many texts
    without a match are scanned only once.

    Returns:
        A DataFrame of `text`, `label`, `group` (a hash of tree and prefix) and `size` (the number
        of texts with that prefix), and an upper bound on the number of distinct texts in it.
    """
    label_bytes = VALUE_BYTES * settings.depth
    labels = (
        substring("signature", 1 + tree * label_bytes, label_bytes)
        for tree in range(settings.trees)
    )
    pending = texts.frame.select(
        "text", posexplode(array(*labels)).alias("tree", "label")
    )
    max_length = settings.sufficient_prefix()
    selected_dfs = []
    max_rows = 0
    for length in range(min(settings.shortest_prefix, max_length), max_length + 1):
        prefix = substring("label", 1, VALUE_BYTES * length)
        keyed_df = pending.withColumn("group", xxhash64("tree", prefix))
        sizes = (
            keyed_df.groupBy("group")
            .agg(F.count("*").alias("size"))
            .filter(col("size") > 1)
        )
        nodes = materialize_sized(texts, sizes, "prefixes", largest=F.max("size"))
        joined_df = join_groups(
            bloom_prefilter(keyed_df, nodes.frame, "group", nodes.rows),
            nodes,
            "group",
            size="size",
            salt="text",
            how="inner",
        )
        matches_table = materialize_sized(texts, joined_df, "matches")
        matches = matches_table.frame
        max_rows = max(max_rows, matches_table.rows)
        if length == max_length or nodes.totals["largest"] <= settings.crowd:
            selected_dfs.append(matches)
            break
        selected_dfs.append(matches.filter(col("size") <= settings.crowd))
        pending = matches.filter(col("size") > settings.crowd).select(
            "text", "tree", "label"
        )
    return reduce(DataFrame.unionByName, selected_dfs).drop("tree"), min(
        max_rows, texts.rows
    )


def _scan_subtries(
    batch: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for the candidate pairs in each sorted subtrie.

    In sorted order, the common prefix of a text and the text `offset` rows later can only shrink
    as the offset grows. Pairs already connected by longer matches are skipped.
    """
    planes = to_bit_planes(batch["payload"])
    subtrie_ids = segment_ids(bounds)
    rows = np.arange(len(batch))
    roots, active = rows.copy(), rows
    for offset in count(1):
        active = active[active + offset < bounds[subtrie_ids[active] + 1]]
        if not len(active):
            break
        unconnected = active[roots[active] != roots[active + offset]]
        similar = unconnected[
            hamming_distances(planes[unconnected], planes[unconnected + offset])
            <= max_distance
        ]
        if len(similar):
            union_edges(roots, similar, similar + offset)
            is_disconnected = segment_sums(roots == rows, bounds) > 1
            active = active[is_disconnected[subtrie_ids[active]]]
    text_ids = batch["text"].to_numpy()
    is_non_root = roots != rows
    yield pa.record_batch(
        {"left": text_ids[is_non_root], "right": text_ids[roots[is_non_root]]}
    )
