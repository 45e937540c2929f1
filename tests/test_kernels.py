"""Tests that the candidate filters in the similarity search produce no false negatives."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.samples import generate_edge_case_texts
from textgate.kernels import postings, products, signatures
from textgate.kernels.comparisons import LEFT, RIGHT, WITHIN
from textgate.kernels.components import label_edges
from textgate.kernels.pools import build_gram_pools, pool_vectors, prefix_keys
from textgate.kernels.products import BlockProducts, pair_dot_products
from textgate.kernels.vectors import distinct_grams, sort_by_rarity, vectorize
from textgate.operators.similarity.blocking import (
    PROJECTION_RECALL,
    TARGET_RECALL,
    compute_band_recall,
    choose_bands,
    projection_lower_bound,
)

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
corpus_strategy = st.lists(
    st.lists(st.text("abé🤒", min_size=1, max_size=5), min_size=1, max_size=6).map(
        " ".join
    ),
    min_size=1,
    max_size=12,
)
SAMPLE_TEXTS = [
    text
    for text in (
        " ".join((raw or "").lower().split()) for raw in generate_edge_case_texts()
    )
    if text
]


def fit_vocabulary(texts):
    batch = pa.table({"text": texts, "size": [len(text) for text in texts]})
    _, columns, grams = distinct_grams(batch)
    doc_freqs = np.bincount(columns)
    idf = np.log((1 + len(texts)) / (1 + doc_freqs)) + 1
    return batch, sort_by_rarity(grams[doc_freqs > 1], idf[doc_freqs > 1])


def vectors_and_cosines(texts):
    weights = brute_force.BruteForceSimilarities(dict(enumerate(texts))).weights
    return vectorize(*fit_vocabulary(texts)), weights @ weights.T


def pooled_vectors_and_cosines(texts, max_words=None):
    word_counts = Counter(
        word for text in texts for word in set(text.split())
    ).most_common(max_words)
    words = pa.array([*dict(word_counts)], pa.string())
    doc_freqs = np.array([n for _, n in word_counts])
    vectors, cosines = vectors_and_cosines(texts)
    return (
        pool_vectors(
            vectors, build_gram_pools(words, doc_freqs, fit_vocabulary(texts)[1])
        ),
        cosines,
    )


@pytest.fixture(scope="module")
def sample():
    return vectors_and_cosines(SAMPLE_TEXTS)


@deterministic_settings
@given(corpus_strategy)
def test_dot_products_match_cosine_similarity(texts):
    vectors, cosines = vectors_and_cosines(texts)
    all_rows, (left, right) = slice(0, len(texts)), cosines.nonzero()
    assert BlockProducts.exact(vectors).between(all_rows, all_rows) == pytest.approx(
        cosines
    )
    assert pair_dot_products(vectors, left, right) == pytest.approx(
        cosines[left, right]
    )


def test_dot_products_handle_mixed_row_lengths(sample, monkeypatch):
    vectors, cosines = sample
    monkeypatch.setattr(products, "LONG_ROW", np.median(np.diff(vectors.starts)))
    left, right = cosines.nonzero()
    assert pair_dot_products(vectors, left, right) == pytest.approx(
        cosines[left, right]
    )


@deterministic_settings
@given(corpus_strategy, st.sampled_from([1, 7, 256]))
def test_encoded_sketches_give_cosine_upper_bound(texts, width):
    vectors, cosines = vectors_and_cosines(texts)
    encoded = signatures.encode_sketches(signatures.sketch(vectors, width))
    sketches = signatures.decode_sketches(pa.chunked_array([encoded]))
    assert (sketches @ sketches.T > cosines - signatures.TOLERANCE).all()


@deterministic_settings
@given(
    corpus_strategy,
    st.sampled_from([0.3, 0.8, 0.9, 1.0]),
    st.integers(0, 30),
    st.integers(0, 20),
)
def test_similar_texts_share_prefix_key(texts, threshold, frequent_cutoff, max_words):
    vectors, cosines = pooled_vectors_and_cosines(texts, max_words)
    entries, _ = prefix_keys(vectors, threshold, frequent_cutoff, most=10**6)
    losses = [
        {entry["group"]: entry["loss"] for entry in row} for row in entries.to_pylist()
    ]
    for left, right in np.argwhere(cosines.round(9) >= threshold):
        shared_keys = losses[left].keys() & losses[right].keys()
        min_loss = min(losses[left][key] + losses[right][key] for key in shared_keys)
        assert min_loss <= signatures.max_allowed_loss(threshold)


def test_pooling_reduces_keys_and_pair_keys_reduce_false_positives(sample):
    pooled, cosines = pooled_vectors_and_cosines(SAMPLE_TEXTS)

    def get_key_sets(vectors, frequent_cutoff):
        entries, _ = prefix_keys(vectors, 0.9, frequent_cutoff, most=10**6)
        return [{entry["group"] for entry in row} for row in entries.to_pylist()]

    def count_false_positives(key_sets):
        return sum(
            bool(key_sets[left] & key_sets[right])
            for left, right in np.argwhere(cosines < 0.5)
        )

    gram_keys = get_key_sets(sample[0], 0)
    pool_keys = get_key_sets(pooled, 0)
    pair_keys = get_key_sets(pooled, 10**6)
    assert sum(map(len, pool_keys)) < sum(map(len, gram_keys)) / 4
    assert count_false_positives(pair_keys) < count_false_positives(pool_keys) / 2


def test_text_over_key_limit_is_flagged_wide_and_gets_no_keys():
    vectors, _ = pooled_vectors_and_cosines(SAMPLE_TEXTS)
    key_counts = (
        prefix_keys(vectors, 0.9, 100, most=10**6)[0].value_lengths().to_numpy()
    )
    entries, is_wide = prefix_keys(vectors, 0.9, 100, most=20)
    assert 0 < is_wide.sum() < len(is_wide) and (is_wide == (key_counts > 20)).all()
    assert (entries.value_lengths().to_numpy() == key_counts * ~is_wide).all()


@pytest.mark.parametrize("common", [0, 40, 150])
def test_shared_cells_give_cosine_upper_bound(monkeypatch, common):
    monkeypatch.setattr(postings, "CELLS", 30)
    vectors, cosines = pooled_vectors_and_cosines(SAMPLE_TEXTS)
    left = slice(10, 90)
    right = slice(40, vectors.height)
    bounds = BlockProducts.upper_bounds(vectors, postings.assign_cells(vectors, common))
    assert (
        bounds.between(left, right) > cosines[left, right] - signatures.TOLERANCE
    ).all()


@pytest.mark.parametrize("length", [1, 3, 200])
@pytest.mark.parametrize(
    "sides", [[WITHIN], [LEFT, RIGHT, RIGHT]], ids=["within", "across"]
)
def test_top_candidates_bound_selected_and_unselected_neighbors(
    monkeypatch, length, sides
):
    for name, value in {"CELLS": 30, "SEGMENT_ROWS": 50, "POSTING_PAIRS": 500}.items():
        monkeypatch.setattr(postings, name, value)
    vectors, cosines = pooled_vectors_and_cosines(SAMPLE_TEXTS)
    docs = np.arange(vectors.height)
    side = np.resize(sides, vectors.height)
    profiles = postings.build_profiles(vectors, postings.assign_cells(vectors, 60))
    tile = pa.table(profiles | {"doc": docs, "group": 0 * docs, "side": side})
    pair_counts = []
    (candidates,) = postings.select_top_candidates(tile, length, pair_counts.append)

    is_compared = (side[:, None] != side) | (side == WITHIN) & (docs[:, None] != docs)
    bounds = np.zeros_like(cosines)
    is_selected = np.zeros_like(is_compared)
    for doc, neighbor, bound in zip(*candidates.to_pydict().values()):
        if neighbor is not None:
            bounds[doc, neighbor], is_selected[doc, neighbor] = bound, True
        else:
            bounds[doc] = np.maximum(bounds[doc], bound)
    assert (bounds > cosines - signatures.TOLERANCE)[is_compared].all()
    assert (
        is_selected.sum(axis=1).max() <= length and not is_selected[~is_compared].any()
    )
    assert pair_counts == [is_compared.sum() // 2]


@pytest.mark.parametrize("merged_rows", [30, 200, 10**6])
def test_merge_keeps_best_candidate_and_bounds_dropped_candidates(
    monkeypatch, merged_rows
):
    monkeypatch.setattr(postings, "MERGED_ROWS", merged_rows)
    rows = np.arange(1000)
    bounds = np.random.default_rng(1).random(1000, np.float32)
    neighbors = pa.array(rows, mask=rows % 7 == 0)
    candidates = pa.table({"doc": rows % 10, "neighbor": neighbors, "bound": bounds})
    merged = pa.Table.from_batches(
        postings.merge_top_candidates(candidates.to_batches(50), 3)
    ).to_pylist()
    assert merged_rows < 200 or len(merged) == 10 * (3 + 1)
    for doc in range(10):
        top_neighbors = [row["neighbor"] for row in merged if row["doc"] == doc]
        residual_bound = max(
            row["bound"]
            for row in merged
            if (row["doc"], row["neighbor"]) == (doc, None)
        )
        assert (
            max((row for row in rows[doc::10] if row % 7), key=bounds.item)
            in top_neighbors
        )
        assert residual_bound == max(
            bounds[row] for row in rows[doc::10] if row not in top_neighbors
        )


def test_minhash_collision_rate_matches_banding_assumption(sample):
    vectors, cosines = sample
    single_hash_bands = np.arange(signatures.NUM_MINHASHES)[:, None]
    hashes = signatures.band_buckets(vectors, single_hash_bands).to_pylist()
    similar_pairs = np.argwhere((cosines > 0.8) & (cosines < 0.95))
    collision_ratios = [
        np.equal(hashes[a], hashes[b]).mean() / cosines[a, b] ** 2
        for a, b in similar_pairs
    ]
    assert np.mean(collision_ratios) == pytest.approx(1, abs=0.04)


def compute_projections(vectors):
    return signatures.decode_projections(
        pa.chunked_array([signatures.random_project(vectors)])
    )


@pytest.mark.parametrize("threshold", [0.8, 0.9, 1.0])
def test_projection_filter_keeps_similar_and_drops_dissimilar_pairs(sample, threshold):
    vectors, cosines = sample
    projections = compute_projections(vectors)
    is_candidate = (
        projections @ projections.T
        > projection_lower_bound(threshold) - signatures.TOLERANCE
    )
    assert is_candidate[cosines.round(9) >= threshold].all()
    assert not is_candidate[cosines < threshold - 0.15].any()


def test_out_of_vocabulary_text_projects_to_zero():
    vectors, _ = vectors_and_cosines(["a", "b"])
    assert not compute_projections(vectors).any()


def test_larger_corpus_gets_more_selective_bands_at_target_recall():
    small, large = (choose_bands(0.9, num_texts) for num_texts in (10**4, 10**11))
    assert large.shape[1] > small.shape[1]
    assert all(
        compute_band_recall(0.9, *bands.shape) >= TARGET_RECALL
        for bands in (small, large)
    )


def test_bands_compensate_for_projection_recall_loss():
    baseline_recall = compute_band_recall(0.9, *choose_bands(0.9, 10**4).shape)
    bands = choose_bands(0.9, 10**4, baseline_recall, projected=True)
    assert compute_band_recall(0.9, *bands.shape) * PROJECTION_RECALL >= baseline_recall


@deterministic_settings
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_connected_components_are_labelled_by_min_node_id(edges):
    labels = label_edges(
        pa.table(list(zip(*edges)), names=["left", "right"])
    ).to_pydict()
    assert dict(zip(labels["node"], labels["component"])) == brute_force.components(
        edges
    )
