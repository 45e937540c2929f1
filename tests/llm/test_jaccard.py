"""Test the Jaccard join against brute force, including the plans used only for large groups."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.brute_force import components
from tests.llm.samples import EDGE_CASE_ROWS, documents, get_executed_plan, random_text
from textgate.llm.arrays import unpack_binary
from textgate.llm.jaccard import lookup, minhash, tiles
from textgate.llm.jaccard.join import (
    drop_near_duplicates,
    cluster_documents,
    similar_pairs,
)
from textgate.llm.jaccard.lookup import bloom_prefilter
from textgate.llm.jaccard.minhash import JaccardSettings

SMALL_LIMITS = JaccardSettings(crowd=5, block_texts=12, block_shingles=4000)


def shingle_set(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_similar_pairs(texts):
    sets = list(map(shingle_set, texts))
    overlaps = (
        (i, j, len(sets[i] & sets[j])) for i, j in combinations(range(len(sets)), 2)
    )
    ratios = (
        (i, j, shared, len(sets[i]) + len(sets[j]) - shared)
        for i, j, shared in overlaps
    )
    return {
        (i, j): shared / union
        for i, j, shared, union in ratios
        if 5 * shared >= 4 * union
    }


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_templated_text(seed, n_fields):
    """Build a text with 80 shared template shingles plus one unique shingle per field."""
    return " ".join(
        [random_text(2, 84), *(f"field{seed}.{i}" for i in range(n_fields))]
    )


def make_corpus_rows():
    chain = random_text(10, 400).split()
    passage = random_text(11, 80)
    texts = [random_text(100 + seed, 5 + seed) for seed in range(40)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        apply_random_edits(random_text(12, 200), seed, seed % 6) for seed in range(90)
    ]
    texts += [f"{passage} {random_text(200 + seed, seed)}" for seed in range(40)]
    # Sharing 80 of 100 shingles is exactly at the threshold; sharing 79 is just below it.
    texts += [
        random_text(13, 104),
        random_text(13, 84),
        random_text(14, 104),
        random_text(14, 83),
        "A  b",
        "a B",
    ]
    texts += texts[:3] * 4
    random.Random(1).shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate(texts, start=20)]


ROWS = make_corpus_rows()
EXPECTED_PAIRS = brute_force_similar_pairs([text for _, text in ROWS])
EXPECTED_CLASSES = components(EXPECTED_PAIRS, range(len(ROWS)))


def min_doc_id(row_indices):
    return min(
        (ROWS[i][0] for i in row_indices if ROWS[i][0] is not None), default=None
    )


EXPECTED_CLASS_IDS = {
    root: min_doc_id(i for i in EXPECTED_CLASSES if EXPECTED_CLASSES[i] == root)
    for root in EXPECTED_CLASSES.values()
}


@pytest.fixture(params=["default", "tiled", "unfiltered"])
def settings(request, monkeypatch):
    if request.param == "tiled":
        request.getfixturevalue("no_broadcasts")
        return SMALL_LIMITS
    if request.param == "unfiltered":
        monkeypatch.setattr(lookup, "MAX_KEYS", 0)
    return JaccardSettings()


def test_clusters_and_link_counts_match_brute_force(spark, settings):
    link_counts = Counter(i for pair in EXPECTED_PAIRS for i in pair)
    sizes = Counter(EXPECTED_CLASSES.values())
    expected = Counter(
        (ROWS[i][0], EXPECTED_CLASS_IDS[root], sizes[root], link_counts[i])
        for i, root in EXPECTED_CLASSES.items()
    )
    df = documents(spark, ROWS, "digest", "class_id", "row")
    assert (
        Counter(map(tuple, cluster_documents(df, settings=settings).collect()))
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark, settings):
    df = documents(spark, ROWS, "digest", "row", "filter_word")
    deduplicated_df = drop_near_duplicates(df, settings=settings)
    assert deduplicated_df.columns == df.columns
    actual = Counter(
        (EXPECTED_CLASSES[ROWS.index(row[:2])], row.doc_id)
        for row in deduplicated_df.collect()
    )
    assert actual == Counter(EXPECTED_CLASS_IDS.items())


def test_similar_pairs_returns_each_pair_of_distinct_texts_once(spark):
    texts = [text or "" for _, text in ROWS]
    ids = {
        text: min_doc_id(i for i, other in enumerate(texts) if other == text)
        for text in texts
    }
    expected = {
        (*sorted((ids[texts[i]], ids[texts[j]])), jaccard)
        for (i, j), jaccard in EXPECTED_PAIRS.items()
        if texts[i] != texts[j]
    }
    assert 0.8 in EXPECTED_PAIRS.values()
    actual = similar_pairs(documents(spark, ROWS), settings=SMALL_LIMITS).collect()
    assert sorted(actual) == sorted(expected)


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of tile rows in each `Tiling.compare` call."""
    row_counts = []
    original_compare = tiles.Tiling.compare

    def compare_spy(tiling, *args):
        row_counts.append(tiling.tiles.count())
        return original_compare(tiling, *args)

    monkeypatch.setattr(tiles.Tiling, "compare", compare_spy)
    return row_counts


def test_large_near_duplicate_group_skips_pairwise_comparison(spark, tile_rows):
    original = random_text(1, 150)
    rows = enumerate(
        [*(apply_random_edits(original, seed, 1) for seed in range(2999)), original]
    )
    counts_df = (
        cluster_documents(documents(spark, rows)).groupBy("class_id", "n_links").count()
    )
    assert counts_df.collect() == [(0, 2999, 3000)]
    n_searched, n_verified = tile_rows
    assert n_searched < 3000 * JaccardSettings.trees and n_verified == 0


def test_large_groups_without_original_text_skip_pairwise_comparison(spark, tile_rows):
    # Most pairs of edited texts have similarity 0.87. Templated pairs share 80 of 100 shingles.
    edited_texts = [
        apply_random_edits(random_text(1, 150), seed, 1) for seed in range(1200)
    ]
    templated_texts = [make_templated_text(seed, 10) for seed in range(1100)]
    clustered_df = cluster_documents(
        documents(spark, enumerate(edited_texts + templated_texts))
    )
    counts = clustered_df.groupBy("class_id", "n_links").count().collect()
    assert sorted(counts) == [(0, 1199, 1200), (1200, 1099, 1100)]
    assert tile_rows[-1] == 0


def test_templated_texts_link_only_when_threshold_is_met(spark):
    texts = [make_templated_text(seed, 8 + seed % 6) for seed in range(90)]
    link_counts = Counter(i for pair in brute_force_similar_pairs(texts) for i in pair)
    clustered_df = cluster_documents(
        documents(spark, enumerate(texts)), settings=SMALL_LIMITS
    )
    assert dict(clustered_df.select("doc_id", "n_links").collect()) == {
        i: link_counts[i] for i in range(90)
    }
    assert 0 < len(link_counts) < 90


def test_long_near_duplicate_chain_is_compared_per_prefix(spark, tile_rows):
    # Texts of 100 shingles are linked if they start at most 11 words apart: two neighbors per side.
    words, count = random_text(1, 4104).split(), 1000
    rows = [(i, " ".join(words[4 * i : 4 * i + 104])) for i in range(count)]
    actual = cluster_documents(documents(spark, rows), settings=SMALL_LIMITS).collect()
    assert sorted(actual) == [
        (i, 0, count, min(i, 2) + min(count - 1 - i, 2)) for i in range(count)
    ]
    assert tile_rows[-1] < count * count / SMALL_LIMITS.block_texts / 2


@pytest.mark.parametrize("rows", [[], [(1, "alone")]], ids=["empty", "no candidates"])
def test_handles_input_without_candidate_pairs(spark, rows):
    df = documents(spark, rows)
    assert cluster_documents(df).collect() == [(1, 1, 1, 0)] * len(rows)
    assert drop_near_duplicates(df).count() == len(rows)


def test_recall_at_threshold_matches_estimate():
    settings, trials = JaccardSettings(), 3000
    signatures = [
        minhash.compute_signatures(
            pa.array([random_text(seed, n_words) for seed in range(trials)]), settings
        ).field(0)
        for n_words in (104, 84)
    ]
    labels = [
        unpack_binary(sig)[0].view("<u2").reshape(trials, settings.trees, -1)
        for sig in signatures
    ]
    longest_match = np.cumprod(labels[0] == labels[1], axis=2).sum(axis=2).max(axis=1)
    assert (longest_match >= 8).mean() == pytest.approx(settings.recall(8), abs=0.01)
    assert (longest_match >= settings.sufficient_prefix()).mean() > 0.999
    planes = [minhash.to_bit_planes(minhash.sketch(sig)) for sig in signatures]
    assert minhash.hamming_distances(*planes).max() <= settings.allowed_differences()


def test_prefix_length_decreases_to_meet_target_recall():
    lengths = [
        JaccardSettings(target_recall=r).sufficient_prefix()
        for r in (0.9, 0.999, 0.9999)
    ]
    assert lengths == [8, 6, 5]
    assert JaccardSettings(threshold=0.5).sufficient_prefix() == 1
    with pytest.raises(ValueError, match="more trees"):
        JaccardSettings(threshold=0.1)


def test_bloom_prefilter_has_no_false_negatives(spark):
    df = spark.range(20_000)
    keys_df = df.filter(col("id") % 10 == 0)
    matched_ids = {row.id for row in bloom_prefilter(df, keys_df, "id", 2000).collect()}
    assert matched_ids >= set(range(0, 20_000, 10)) and len(matched_ids) < 2100
    assert bloom_prefilter(df, keys_df, "id", 2000, "anti").count() == 20_000 - len(
        matched_ids
    )


def test_bloom_prefilter_skips_broadcast_above_max_keys(spark):
    df, n_keys = spark.range(100), lookup.MAX_KEYS + 1
    filtered_df = bloom_prefilter(df, df.limit(1), "id", n_keys)
    assert filtered_df.count() == 100 and "Broadcast" not in get_executed_plan(
        filtered_df
    )
    assert bloom_prefilter(df, df.limit(1), "id", n_keys, "anti").isEmpty()
