"""Blocking strategies that assign similar texts to the same candidate group."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from textgate.functions.logic import alias_columns
from textgate.kernels.comparisons import screen_sketches, screen_projections
from textgate.kernels.pools import sort_for_prefix_filter, pool_vectors, prefix_keys
from textgate.kernels.signatures import (
    NUM_MINHASHES,
    PROJECTION_WIDTH,
    band_buckets,
    encode_sketches,
    random_project,
    sketch,
    sketch_width,
)
from textgate.kernels.stems import (
    BAND_KEY_DTYPE,
    PREFIX_KEY_DTYPE,
    band_keys_by_stem,
    pack_sketches,
    prefix_keys_by_stem,
    screen_stems,
)
from textgate.kernels.vectors import SparseVectors
from textgate.operators.graph import connected_components
from textgate.operators.joins import join_groups
from textgate.operators.similarity.search import find_tiled_components, spanning_links
from textgate.operators.similarity.space import TextSpace
from textgate.operators.similarity.tiles import CandidateGroups, Tiling
from textgate.sources.scratch import MaterializedTable, materialize

BAND_PREFIXES_SCHEMA = "stems array<struct<group: long, keys: binary>>"
EDGE_SCHEMA = "left long, right long"
# Approximate fraction of the pairs sharing a key that remain after pruning on `loss`.
UNPRUNED_FRACTION = 0.3
# Prefix batches are large, so sorting more of them in one task would spill to disk.
PREFIX_BATCHES_PER_TASK = 3
TEXT_SAMPLE_SIZE = 1000
# Probability that LSH groups two texts whose similarity is exactly at the threshold.
TARGET_RECALL = 0.999
# MinHash collision probability is about cosine squared; this margin allows for uneven weights.
AGREEMENT_MARGIN = 0.96
MIN_BANDS = 64
BAND_SEED = 42
# Bands that share a prefix are correlated, so the band count is scaled up by this factor.
PREFIX_BAND_FACTOR = 1.25
# Fraction of the false-negative budget allotted to pairs that share no band prefix.
PREFIX_MISS_FRACTION = 0.125
# Above this mean text length, sketches are no longer selective.
MAX_SKETCH_TEXT_LENGTH = 1000
# Standard errors by which a projection may underestimate a cosine before the pair is pruned.
PROJECTION_Z_SCORE = 4
PROJECTION_RECALL = NormalDist().cdf(PROJECTION_Z_SCORE)


def build_single_group(space: TextSpace) -> CandidateGroups:
    """Put all texts in a single candidate group."""
    return CandidateGroups.single(space.texts.frame, space.texts.totals["size"])


def build_component_groups(space: TextSpace, components: DataFrame) -> CandidateGroups:
    """Build groups from a (node, component) table, excluding texts that are missing from it."""
    groups = components.select(
        col("node").alias("doc"), col("component").alias("group")
    )
    return replace(
        CandidateGroups.stored(space.texts.frame.join(groups, "doc")), is_disjoint=True
    )


def build_candidate_groups(
    space: TextSpace, threshold: float, approximate: bool
) -> CandidateGroups:
    """Build groups with `build_lsh_groups` if `approximate`, otherwise `build_exact_groups`."""
    return (
        build_lsh_groups(space, threshold)
        if approximate
        else build_exact_groups(space, threshold)
    )


def build_exact_groups(space: TextSpace, threshold: float) -> CandidateGroups:
    """Build disjoint groups guaranteed to keep every pair at or above the threshold together.

    Texts are screened by their sketches, which give an upper bound on the cosine. Texts with no
    candidate match, which are the majority, are not assigned to any group.
    """
    if not space.is_worth_screening:
        return build_single_group(space)
    num_frequent_pools = _plan_prefix_keys(space, threshold)
    if num_frequent_pools is None:
        edges = _screen_all(space, threshold)
    else:
        edges = _screen_by_prefix_keys(space, threshold, num_frequent_pools)
    return build_component_groups(space, connected_components(edges))


def build_lsh_groups(
    space: TextSpace,
    threshold: float,
    recall: float = TARGET_RECALL,
    projected: bool = False,
    with_neighbor_hints: bool = False,
) -> CandidateGroups:
    """Build LSH groups that very likely keep each pair at or above the threshold together.

    Groups may overlap. Long texts in one language are all fairly similar, so each collides with
    others in dozens of buckets. Set `projected` in that case: 1 KB random projections are compared
    instead of the texts, and a text is assigned to one group if it has a candidate match and to
    none otherwise. The bands compensate for the few pairs this loses, so `recall` holds end to end.

    In a large corpus, short texts also collide in most buckets. Their sketches are then compared in
    the same way, with no loss of recall. Set `with_neighbor_hints` if candidate neighbours below
    the threshold are also useful. Sketches and projections are then shuffled once for each of a few
    band prefixes rather than once per bucket.
    """
    if space.is_worth_screening and projected:
        return _screen_by_projections(space, threshold, recall)
    if space.is_worth_screening and space.mean_length <= MAX_SKETCH_TEXT_LENGTH:
        return _screen_by_bands(space, threshold, recall, with_neighbor_hints)
    bands = choose_bands(threshold, space.texts.rows, recall, projected)

    def compute_signatures(vectors: SparseVectors) -> dict[str, pa.Array]:
        columns = {"buckets": band_buckets(vectors, bands)}
        return (
            columns | {"projection": random_project(vectors)} if projected else columns
        )

    schema = "buckets array<long>" + ", projection binary" * projected
    signatures = materialize(space.describe(schema, compute_signatures), "bands").frame
    members = _get_bucket_members(space, signatures)
    if not projected:
        return CandidateGroups.stored(space.texts.frame.join(members, "doc"))
    member_table = materialize(members, "members")
    lower_bound = projection_lower_bound(threshold)
    projections = signatures.select("doc", "projection", lit(1).alias("size"))
    buckets = CandidateGroups(
        member_table.frame.join(projections.hint("merge"), "doc"), member_table.rows
    )
    tiling = Tiling(buckets, space.limits.sketch_block)
    components = find_tiled_components(
        tiling, lambda tile: screen_projections(tile, lower_bound)
    )
    return build_component_groups(space, components)


def projection_lower_bound(threshold: float) -> float:
    """Return the lower confidence bound on the projected cosine of a pair at the threshold.

    As with a sample correlation, the estimate's Fisher transform (atanh) has variance 1 / width.
    """
    margin = math.tanh(PROJECTION_Z_SCORE / math.sqrt(PROJECTION_WIDTH))
    return (threshold - margin) / (1 - threshold * margin)


def projection_upper_bound(threshold: float) -> float:
    """Return the upper confidence bound on the projected cosine of a pair at the threshold."""
    return -projection_lower_bound(-threshold)


def choose_bands(
    threshold: float,
    num_texts: int,
    recall: float = TARGET_RECALL,
    projected: bool = False,
) -> np.ndarray:
    """Return the most selective bands that meet the target recall, as rows of MinHash indices.

    A larger corpus gets more bands, which lets each be longer and keeps random collisions rare.
    """
    num_bands = _get_band_count(num_texts)
    min_recall = recall / PROJECTION_RECALL if projected else recall
    band_size = max(
        (
            size
            for size in range(1, 25)
            if compute_band_recall(threshold, num_bands, size) >= min_recall
        ),
        default=1,
    )
    rng = np.random.default_rng(BAND_SEED)
    return np.array(
        [rng.choice(NUM_MINHASHES, band_size, replace=False) for _ in range(num_bands)]
    )


def choose_prefix_bands(
    threshold: float, num_texts: int, recall: float = TARGET_RECALL
) -> np.ndarray:
    """Like `choose_bands`, but bands share a few prefixes (first MinHashes) at any corpus size."""
    base_count = _get_band_count(num_texts)
    prefix_recall = 1 - PREFIX_MISS_FRACTION * (1 - recall)
    num_prefixes = next(
        (
            n
            for n in range(1, base_count)
            if compute_band_recall(threshold, n, 1) >= prefix_recall
        ),
        base_count,
    )
    bands_per_prefix = math.ceil(PREFIX_BAND_FACTOR * base_count / num_prefixes)
    num_bands = num_prefixes * bands_per_prefix
    band_size = max(
        (
            size
            for size in range(1, 25)
            if compute_band_recall(threshold, num_bands, size, bands_per_prefix)
            >= recall
        ),
        default=1,
    )
    rng = np.random.default_rng(BAND_SEED)
    offsets = [
        rng.choice(NUM_MINHASHES - 1, band_size - 1, replace=False) + 1
        for _ in range(num_bands)
    ]
    prefixes = np.repeat(np.arange(num_prefixes), bands_per_prefix)[:, None]
    return np.hstack([prefixes, prefixes + np.array(offsets)]) % NUM_MINHASHES


def _get_band_count(num_texts: int) -> int:
    return math.ceil(MIN_BANDS * max(1, num_texts / 1e6) ** 0.15)


def compute_band_recall(
    similarity: float, num_bands: int, band_size: int, bands_per_prefix: int = 1
) -> float:
    """Return the probability that two texts with this similarity collide in at least one band.

    Each set of `bands_per_prefix` bands shares the same first MinHash.
    """
    match_prob = AGREEMENT_MARGIN * similarity**2
    miss_prob = 0.0
    for matches in range(NUM_MINHASHES + 1):
        likelihood = match_prob**matches * (1 - match_prob) ** (NUM_MINHASHES - matches)
        suffix_match_prob = math.comb(max(matches - 1, 0), band_size - 1) / math.comb(
            NUM_MINHASHES - 1, band_size - 1
        )
        set_miss_prob = 1 - matches / NUM_MINHASHES * (
            1 - (1 - suffix_match_prob) ** bands_per_prefix
        )
        miss_prob += (
            math.comb(NUM_MINHASHES, matches)
            * likelihood
            * set_miss_prob ** (num_bands // bands_per_prefix)
        )
    return 1 - miss_prob


def is_sampled(space: TextSpace, doc_col: str = "doc") -> Column:
    """Return a deterministic filter for about `TEXT_SAMPLE_SIZE` texts, for estimates only."""
    return pmod(F.hash(doc_col), max(1, space.texts.rows // TEXT_SAMPLE_SIZE)) == 0


def _get_bucket_members(space: TextSpace, signatures: DataFrame) -> DataFrame:
    """Return (group, doc) rows for the texts that share a bucket. Only IDs are shuffled.

    Buckets with the same minimum `doc` are merged, because a set of near-duplicates collides in
    most bands.
    """
    entries = signatures.select("doc", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("doc").alias("group"), count("*").alias("texts"))
        .filter(col("texts") > 1)
    )
    buckets = materialize(shared_buckets, "buckets", largest=F.max("texts"))
    joined = join_groups(
        entries, buckets, "bucket", size="texts", salt="doc", how="inner"
    )
    members = joined.select("group", "doc").distinct()
    if buckets.totals["largest"] <= space.limits.crowded_bucket:
        return members
    regular, merged = _merge_oversized_groups(
        space, materialize(members, "members").frame
    )
    oversized = merged.distinct()
    return _drop_subsumed_groups(regular, oversized).unionByName(oversized)


def _screen_all(space: TextSpace, threshold: float) -> DataFrame:
    """Return candidate edges from screening all sketches as a single group."""
    width = sketch_width(space.mean_length, threshold)
    counter = space.effort.bounded
    sketches = space.describe(
        "sketch binary",
        lambda vectors: {"sketch": encode_sketches(sketch(vectors, width))},
    )
    sketch_table = materialize(sketches, "sketches")
    single_group = CandidateGroups.single(
        sketch_table.frame.withColumn("size", lit(1)), sketch_table.rows
    )
    tiling = Tiling(single_group, space.limits.sketch_block)
    return spanning_links(
        tiling, lambda tile: screen_sketches(tile, threshold, counter.add)
    )


def _screen_by_prefix_keys(
    space: TextSpace, threshold: float, num_frequent_pools: int
) -> DataFrame:
    """Return candidate edges from screening texts that share one of their `prefix_keys`.

    Texts flagged `wide` have too many keys and are screened against all other texts instead.
    """
    pools = space.pools
    counter = space.effort.bounded
    limits = space.limits
    width = _get_pooled_sketch_width(space, threshold)
    max_keys = limits.text_keys

    def compute_signatures(vectors: SparseVectors) -> dict[str, pa.Array]:
        pooled = pool_vectors(vectors, pools.value)
        entries, is_wide = prefix_keys(
            sort_for_prefix_filter(pooled, pools.value),
            threshold,
            num_frequent_pools,
            max_keys,
        )
        prefixes = prefix_keys_by_stem(entries, threshold)
        return {
            "sketch": pack_sketches(sketch(pooled, width)),
            "stems": prefixes,
            "wide": is_wide,
        }

    def screen_tile(tile: pa.Table) -> Iterator[pa.Table]:
        return screen_stems(tile, PREFIX_KEY_DTYPE, width, threshold, counter.add)

    sketch_table = materialize(
        space.describe(
            f"sketch binary, {BAND_PREFIXES_SCHEMA}, wide boolean", compute_signatures
        ),
        "sketches",
        stems=F.sum(F.size("stems")),
        wide=count_if("wide"),
    )
    edges = _build_band_prefix_tiles(space, sketch_table, width).compare(
        screen_tile, EDGE_SCHEMA
    )
    if sketch_table.totals["wide"]:
        constant_cols = alias_columns(
            keys=lit(bytes(PREFIX_KEY_DTYPE.itemsize)), size=lit(width)
        )
        members = sketch_table.frame.select("doc", "sketch", "wide", *constant_cols)
        single_group = CandidateGroups.single(members, sketch_table.rows * width)
        fallback_tiling = Tiling(single_group, limits.stem_block, settled=~col("wide"))
        edges = edges.union(fallback_tiling.compare(screen_tile, EDGE_SCHEMA))
    return edges.distinct()


def _screen_by_bands(
    space: TextSpace, threshold: float, recall: float, with_neighbor_hints: bool
) -> CandidateGroups:
    """Build disjoint groups by screening texts that collide in a `choose_prefix_bands` band."""
    pools = space.pools
    counter = space.effort.bounded
    width = _get_pooled_sketch_width(space, threshold)
    bands = choose_prefix_bands(threshold, space.texts.rows, recall)

    def compute_signatures(vectors: SparseVectors) -> dict[str, pa.Array]:
        sketches = pack_sketches(sketch(pool_vectors(vectors, pools.value), width))
        return {"sketch": sketches, "stems": band_keys_by_stem(vectors, bands)}

    def screen_tile(tile: pa.Table) -> Iterator[pa.Table]:
        return screen_stems(
            tile, BAND_KEY_DTYPE, width, threshold, counter.add, with_neighbor_hints
        )

    signatures = space.describe(
        f"sketch binary, {BAND_PREFIXES_SCHEMA}", compute_signatures
    )
    sketch_table = materialize(signatures, "sketches", stems=F.sum(F.size("stems")))
    schema = EDGE_SCHEMA + ", bound float" * with_neighbor_hints
    screened = _build_band_prefix_tiles(space, sketch_table, width).compare(
        screen_tile, schema
    )
    if not with_neighbor_hints:
        return build_component_groups(space, connected_components(screened.distinct()))
    candidates = materialize(screened, "screened").frame
    is_edge = isnull("bound")
    groups = build_component_groups(
        space, connected_components(candidates.filter(is_edge).distinct())
    )
    best_neighbor = F.max(struct("bound", "right"))["right"]
    neighbor_hints = (
        candidates.filter(~is_edge)
        .groupBy("left")
        .agg(best_neighbor)
        .toDF("doc", "neighbor")
    )
    return replace(
        groups,
        leads=neighbor_hints.join(groups.members.select("doc"), "doc", "left_anti"),
    )


def _screen_by_projections(
    space: TextSpace, threshold: float, recall: float
) -> CandidateGroups:
    """Like `_screen_by_bands`, but compare random projections instead of sketches."""
    bands = choose_prefix_bands(threshold, space.texts.rows, recall / PROJECTION_RECALL)
    lower_bound = projection_lower_bound(threshold)
    counter = space.effort.bounded

    def compute_signatures(vectors: SparseVectors) -> dict[str, pa.Array]:
        return {
            "projection": random_project(vectors),
            "stems": band_keys_by_stem(vectors, bands),
        }

    def screen_tile(tile: pa.Table) -> Iterator[pa.Table]:
        return screen_stems(
            tile, BAND_KEY_DTYPE, PROJECTION_WIDTH, lower_bound, counter.add
        )

    signatures = space.describe(
        f"projection binary, {BAND_PREFIXES_SCHEMA}", compute_signatures
    )
    projection_table = materialize(
        signatures, "projections", stems=F.sum(F.size("stems"))
    )
    tiling = _build_band_prefix_tiles(
        space, projection_table, PROJECTION_WIDTH, "projection"
    )
    edges = tiling.compare(screen_tile, EDGE_SCHEMA).distinct()
    return build_component_groups(space, connected_components(edges))


def _get_pooled_sketch_width(space: TextSpace, threshold: float) -> int:
    """Return half the sketch width, which suffices as a text has far fewer pools than n-grams."""
    return sketch_width(space.mean_length, threshold) // 2


def _build_band_prefix_tiles(
    space: TextSpace, sketches: MaterializedTable, width: int, column: str = "sketch"
) -> Tiling:
    """Build a tiling that replicates each text's sketch (or other `column`) once per prefix."""
    members = sketches.frame.select(
        inline("stems"), "doc", column, lit(width).alias("size")
    )
    groups = CandidateGroups(
        members, sketches.totals["stems"] * width, largest=sketches.rows * width
    )
    block_size = space.limits.stem_block
    return Tiling(
        groups, block_size, packs_per_task=PREFIX_BATCHES_PER_TASK, in_bundles=True
    )


def _merge_oversized_groups(
    space: TextSpace, members: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split (group, doc) rows into regular groups and merged oversized groups.

    A large set of near-duplicates fills dozens of groups with mostly the same members and would be
    compared in each. An oversized group's leader is its member with the lowest hash. The group is
    relabelled with the lowest-hash leader of any oversized group containing that member. Merging
    groups never separates a pair.
    """

    def min_by_hash(column: str) -> Column:
        return min_by(column, xxhash64(column))

    group_stats = members.groupBy("group").agg(
        *alias_columns(texts=count("*"), leader=min_by_hash("doc"))
    )
    oversized = materialize(
        group_stats.filter(col("texts") > space.limits.crowded_bucket), "crowded"
    )
    if not oversized.rows:
        return members, None
    leader_labels = (
        join_groups(members, oversized, "group", size="texts", salt="doc", how="inner")
        .groupBy("doc")
        .agg(min_by_hash("leader"))
        .toDF("leader", "name")
    )
    group_labels = materialize(oversized.frame.join(leader_labels, "leader"), "crowded")
    labeled = join_groups(members, group_labels, "group", size="texts", salt="doc")
    merged = labeled.filter(col("name").isNotNull()).withColumn("group", col("name"))
    regular = labeled.filter(col("name").isNull())
    return regular.select(members.columns), merged.select(members.columns)


def _drop_subsumed_groups(regular: DataFrame, oversized: DataFrame) -> DataFrame:
    """Drop regular groups contained in one oversized group, which already covers their pairs."""
    oversized_by_doc = oversized.groupBy("doc").agg(F.min("group").alias("crowd"))
    group_window = Window.partitionBy("group")
    oversized_id = col("crowd")
    is_subsumed = bool_and(oversized_id.isNotNull()).over(group_window) & (
        F.min(oversized_id).over(group_window) == F.max(oversized_id).over(group_window)
    )
    flagged = regular.join(oversized_by_doc, "doc", "left").withColumn(
        "inside", is_subsumed
    )
    return flagged.filter(~col("inside")).select(regular.columns)


def _plan_prefix_keys(space: TextSpace, threshold: float) -> int | None:
    """Return how many of the most frequent pools need a two-pool key, or None to skip indexing.

    An index is worthwhile for short texts with rare words. Long texts have so many keys that most
    pairs would collide many times. Composite keys keep buckets small but increase the key count, so
    the bucket size limit is raised until they are worth the cost.
    """
    pairs_per_text = space.texts.rows / 2
    limits = space.limits
    if pairs_per_text < 20 * limits.index_entry_cost or not space.pooled_sample.height:
        return None
    sample = sort_for_prefix_filter(space.pooled_sample, space.pools.value)

    def estimate_cost_per_text(num_frequent_pools: int) -> float:
        entries, is_wide = prefix_keys(
            sample, threshold, num_frequent_pools, limits.text_keys
        )
        key_freqs = np.unique(entries.values.field("group"), return_counts=True)[
            1
        ] / len(is_wide)
        # Ignore buckets that hold a large fraction of the corpus: their texts are near-duplicates.
        collision_rate = np.sum(
            key_freqs * (key_freqs - 1 / len(is_wide)), where=key_freqs < 0.1
        )
        comparison_rate = collision_rate * UNPRUNED_FRACTION + 2 * is_wide.mean()
        return (
            key_freqs.sum() * limits.index_entry_cost + comparison_rate * pairs_per_text
        )

    bucket_limits = (
        limits.crowded_bucket << shift
        for shift in range(space.texts.rows.bit_length() + 1)
    )
    pool_counts = dict.fromkeys(map(space.pools.value.count_above, bucket_limits))
    costs = {
        pool_count: estimate_cost_per_text(pool_count) for pool_count in pool_counts
    }
    best_pool_count = min(costs, key=costs.get)
    return best_pool_count if costs[best_pool_count] <= pairs_per_text else None
