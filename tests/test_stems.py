"""Tests that stem screening misses no pairs and its shuffle size does not grow with key count."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.samples import make_corpus, generate_words
from tests.test_kernels import SAMPLE_TEXTS, pooled_vectors_and_cosines
from tests.test_similarity import scores
from textgate.kernels import signatures, stems
from textgate.kernels.comparisons import LEFT, RIGHT, WITHIN
from textgate.kernels.pools import prefix_keys
from textgate.operators import clusters
from textgate.operators.similarity import SearchLimits, blocking, fit_text_space, tiles

SCREENING_LIMITS = SearchLimits(crowded_bucket=60, unscreened=0, index_entry_cost=0)
SKETCH_WIDTH = 256
parametrize_tile_sides = pytest.mark.parametrize(
    "sides", [[WITHIN], [LEFT, RIGHT, RIGHT]], ids=["within", "across"]
)


@pytest.fixture
def rows_per_text(spark, monkeypatch):
    """Return a function that measures a search's tile rows per text on unrelated random texts."""
    row_counts = []
    original_compare = tiles.Tiling.compare

    def compare_spy(tiling, *args):
        row_counts.append(tiling.members.count())
        return original_compare(tiling, *args)

    def measure(search, size):
        rng = random.Random(3)
        words = generate_words(rng, 200)
        texts = [" ".join(rng.sample(words, 20)) for _ in range(size)]
        row_counts.clear()
        search(fit_text_space(make_corpus(spark, texts), limits=SCREENING_LIMITS))
        return sum(row_counts) / size

    monkeypatch.setattr(tiles.Tiling, "compare", compare_spy)
    return measure


def run_screening(table, sides, threshold):
    row_sides = np.resize(sides, len(SAMPLE_TEXTS) + len(table))[
        table["doc"].to_numpy()
    ]
    comparison_counts = []
    tile = table.append_column("side", pa.array(row_sides))
    edge_tables = stems.screen_stems(
        tile, stems.PREFIX_KEY_DTYPE, SKETCH_WIDTH, threshold, comparison_counts.append
    )
    edges = pa.concat_tables(edge_tables).to_pydict()
    return brute_force.components(list(zip(edges["left"], edges["right"]))), sum(
        comparison_counts
    )


def test_packed_sketches_are_smaller_and_preserve_levels():
    sketches = signatures.sketch(
        pooled_vectors_and_cosines(SAMPLE_TEXTS)[0], SKETCH_WIDTH
    )
    packed = stems.pack_sketches(sketches)
    encoded = signatures.encode_sketches(sketches)
    levels = signatures.SKETCH_LEVELS[stems.unpack_sketches(packed, SKETCH_WIDTH)]
    assert (
        levels == signatures.decode_sketches(encoded)
    ).all() and packed.nbytes < encoded.nbytes / 2


@parametrize_tile_sides
@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
@pytest.mark.parametrize("crowded", [0, 100, 10**6])
def test_screening_connects_all_pairs_meeting_threshold(
    monkeypatch, sides, threshold, crowded
):
    size_overrides = {
        "PART_ROWS": 150,
        "PARTNER_ROWS": 16,
        "STRIP_ROWS": 12,
        "PACK_STRIP_ROWS": 7,
    }
    for name, value in size_overrides.items():
        monkeypatch.setattr(stems, name, value)
    vectors, cosines = pooled_vectors_and_cosines(SAMPLE_TEXTS)
    keys_by_stem = stems.prefix_keys_by_stem(
        prefix_keys(vectors, threshold, crowded, 10**6)[0], threshold
    )
    doc_ids = keys_by_stem.value_parent_indices()
    sketches = signatures.sketch(vectors, SKETCH_WIDTH)
    table = pa.Table.from_struct_array(keys_by_stem.flatten()).append_column(
        "doc", doc_ids
    )
    table = table.append_column("sketch", stems.pack_sketches(sketches).take(doc_ids))
    component_by_doc = run_screening(table, sides, threshold)[0]
    doc_sides = np.resize(sides, vectors.height)
    is_comparable = np.triu(
        (doc_sides[:, None] != doc_sides) | (doc_sides == WITHIN), 1
    )
    pairs = np.argwhere(is_comparable & (cosines.round(9) >= threshold))
    assert len(pairs) and all(
        component_by_doc[left] == component_by_doc[right] for left, right in pairs
    )


@parametrize_tile_sides
def test_connects_large_near_duplicate_set_in_linear_time(sides):
    def count_comparisons(size):
        sketches = stems.pack_sketches(
            np.full((size, SKETCH_WIDTH), SKETCH_WIDTH**-0.5, np.float32)
        )
        key_columns = {
            "group": [0] * size,
            "keys": [bytes(stems.PREFIX_KEY_DTYPE.itemsize)] * size,
        }
        table = pa.table({"doc": np.arange(size), "sketch": sketches} | key_columns)
        component_by_doc, num_comparisons = run_screening(table, sides, 0.9)
        assert component_by_doc == dict.fromkeys(range(size), 0)
        return num_comparisons

    assert count_comparisons(32_000) < 6 * count_comparisons(8000)


@pytest.mark.parametrize("threshold", [0.8, 0.9])
def test_exact_search_replication_factor_is_stable_as_corpus_grows(
    rows_per_text, threshold
):
    def search(space):
        return blocking.build_exact_groups(space, threshold)

    assert rows_per_text(search, 3000) < 1.2 * rows_per_text(search, 300)


@pytest.mark.parametrize("threshold", [0.8, 0.9])
def test_lsh_search_replication_factor_is_stable_as_corpus_grows(
    rows_per_text, threshold
):
    def search(space):
        return clusters.materialize_components(space, threshold, approximate=True)

    assert rows_per_text(search, 3000) < 1.2 * rows_per_text(search, 300)


@pytest.mark.parametrize("threshold", [0.8, 0.9])
def test_prefix_bands_preserve_recall_and_stems_across_corpus_sizes(threshold):
    small_bands, large_bands = (
        blocking.choose_prefix_bands(threshold, num_texts)
        for num_texts in (10**4, 10**11)
    )
    assert (
        set(small_bands[:, 0]) == set(large_bands[:, 0])
        and large_bands.shape[1] > small_bands.shape[1]
    )
    for bands in (small_bands, large_bands):
        bands_per_stem = len(bands) // len(set(bands[:, 0]))
        assert all(len(set(band)) == len(band) for band in bands)
        assert (
            blocking.compute_band_recall(threshold, *bands.shape, bands_per_stem)
            >= blocking.TARGET_RECALL
        )
    minhash_matches = (
        np.random.default_rng(1).random((20_000, signatures.NUM_MINHASHES))
        < threshold**2
    )
    assert (
        minhash_matches[:, small_bands].all(axis=2).any(axis=1).mean()
        >= blocking.TARGET_RECALL
    )
