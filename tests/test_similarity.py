"""Compare similarity search with brute force, using low limits to force the large-corpus plans."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tests.brute_force import BruteForceSimilarities
from tests.samples import make_corpus, generate_words, generate_edge_case_texts
from textgate import InputError
from textgate.operators import clusters
from textgate.operators.leakage import find_leaks
from textgate.operators.similarity import SearchLimits, fit_text_space, tiles
from textgate.operators.similarity.blocking import (
    build_exact_groups,
    build_lsh_groups,
    build_single_group,
)
from textgate.operators.similarity.search import find_text_components
from textgate.plans.audit import find_approximate_pairs
from textgate.queries import similarity as queries
from textgate.sources.tables import read_corpus

TEXTS = generate_edge_case_texts()
GROUND_TRUTH = BruteForceSimilarities(dict(enumerate(TEXTS)))
SMALL_LIMITS = SearchLimits(
    common_grams=300,
    text_block=3000,
    nearest_block=4000,
    sketch_block=20,
    index_block=70_000,
    shortlist=2,
    crowded_bucket=25,
    unscreened=0,
    index_entry_cost=0,
)


@pytest.fixture(scope="module")
def space(spark):
    return fit_text_space(make_corpus(spark, TEXTS), limits=SMALL_LIMITS)


@pytest.fixture(scope="module")
def pooled_space(spark):
    limits = replace(
        SMALL_LIMITS, common_grams=10**5, nearest_block=20_000, text_keys=60
    )
    return fit_text_space(
        make_corpus(spark, TEXTS), limits=replace(limits, sketch_block=200)
    )


@pytest.fixture(scope="module")
def complaints(spark, small_data):
    texts = dict(
        read_corpus(spark, small_data).select("row_pos", "patient_text_en").collect()
    )
    return texts, BruteForceSimilarities(texts)


def scores(pairs_df):
    rows = pairs_df.collect()
    similarity_by_pair = {
        (row.source_pos, row.neighbor_pos): row.similarity for row in rows
    }
    assert len(similarity_by_pair) == len(rows)
    return similarity_by_pair


def test_fit_rejects_reserved_column_name(spark):
    with pytest.raises(InputError, match="similarity"):
        fit_text_space(make_corpus(spark, ["text"]).withColumn("similarity", lit(1)))


def test_weights_when_vocabulary_exceeds_broadcast_limit(space):
    assert (
        len(space.common.value) <= SMALL_LIMITS.common_grams < len(GROUND_TRUTH.terms)
    )
    expected = {
        (i, GROUND_TRUTH.terms[j]): GROUND_TRUTH.weights[i, j]
        for i, j in zip(*GROUND_TRUTH.weights.nonzero())
    }
    assert {row[:2]: row.weight for row in space.weights().collect()} == pytest.approx(
        expected
    )


def test_clustering_with_screening_and_no_index(space):
    unindexed_space = replace(
        space, limits=replace(SMALL_LIMITS, index_entry_cost=10**6)
    )
    clustered_df = clusters.assign_clusters(unindexed_space, 0.8).select(
        "row_pos", "cluster_pos"
    )
    assert dict(clustered_df.collect()) == GROUND_TRUTH.clusters(0.8)


def test_screened_pair_fraction_decreases_with_corpus_size(spark):
    rng = random.Random(3)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(400)
    ]
    limits = SearchLimits(crowded_bucket=60, unscreened=0, index_entry_cost=0)

    def measure_screened_fraction(size):
        texts = [" ".join(rng.sample(words, 20)) for _ in range(size)]
        space = fit_text_space(make_corpus(spark, texts), limits=limits)
        build_exact_groups(space, 0.9)
        return space.effort.bounded.value / math.comb(size, 2)

    assert measure_screened_fraction(4000) < measure_screened_fraction(400) / 4


def test_pivots_avoid_pairwise_comparison_of_near_duplicates(space, monkeypatch):
    settled_counts = []
    original_compare = tiles.Tiling.compare

    def compare_spy(tiling, *args):
        settled_counts.append(tiling.members.filter("settled").count())
        return original_compare(tiling, *args)

    monkeypatch.setattr(tiles.Tiling, "compare", compare_spy)
    single_group = replace(build_single_group(space), is_single=False)
    clustered_df = clusters.with_clusters(
        space, find_text_components(space, single_group, 0.9)
    )
    assert (
        dict(clustered_df.select("row_pos", "cluster_pos").collect())
        == GROUND_TRUTH.clusters()
    )
    assert settled_counts[-1] >= 45


@pytest.mark.parametrize("approximate", [False, True])
def test_template_families_across_many_tiles(space, approximate):
    family_by_pos = GROUND_TRUTH.clusters(0.8)
    cluster_by_pos = GROUND_TRUTH.clusters(0.9)
    band_pair_counts = Counter(
        family_by_pos[left]
        for left, _ in GROUND_TRUTH.pairs(0.8).keys() - GROUND_TRUTH.pairs(0.9).keys()
    )
    cluster_counts = Counter(
        family_by_pos[cluster_pos] for cluster_pos in set(cluster_by_pos.values())
    )
    family_sizes = Counter(family_by_pos.values())
    expected = [
        (family, family_sizes[family], n, band_pair_counts[family])
        for family, n in cluster_counts.items()
        if n > 1
    ]
    actual = clusters.template_families(space, approximate).drop("labels").collect()
    assert expected and sorted(actual) == sorted(expected)


def assert_close_neighbors(rows, ground_truth):
    best_scores = ground_truth.nearest()
    assert sorted(row.row_pos for row in rows) == ground_truth.positions
    for position, neighbor, similarity in rows:
        expected = 0 if neighbor is None else ground_truth.between(position, neighbor)
        assert similarity == pytest.approx(expected) and (neighbor is None) == (
            similarity == 0
        )
    miss_flags = [
        best_scores[row.row_pos] - row.similarity > 0.02
        for row in rows
        if best_scores[row.row_pos] >= 0.8
    ]
    assert sum(miss_flags) <= math.ceil(0.01 * len(miss_flags))


def test_approximate_neighbors_are_close_to_exact_on_complaints(
    spark, small_data, complaints
):
    rows = queries.nearest_similarity_approx(spark, small_data).collect()
    assert_close_neighbors(rows, complaints[1])


def test_approximate_pairs_have_no_false_positives_and_high_recall(
    spark, small_data, complaints, tmp_path
):
    texts, ground_truth = complaints
    expected = ground_truth.pairs()
    actual = scores(find_approximate_pairs(read_corpus(spark, small_data), tmp_path))
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    missed_pairs = expected.keys() - actual.keys()
    assert all(texts[left] != texts[right] for left, right in missed_pairs)
    assert len(missed_pairs) <= 0.01 * len(expected)
    recall = spark.read.parquet(str(tmp_path / "recall")).first()
    assert recall.sampled_pairs > 100 and 0.98 <= recall.found_share <= 1


def test_lsh_assigns_long_same_language_texts_to_at_most_one_group(spark):
    # Longer texts become more similar through their word frequencies alone.
    rng = random.Random(2)
    words = generate_words(rng, 300)
    texts = [
        " ".join(rng.choices(words, k=rng.randint(1, 70) ** 2)) for _ in range(120)
    ]
    texts += [f"{text} {words[0]}" for text in texts[:20]] + [None, "", "x"]
    limits = replace(SMALL_LIMITS, common_grams=10**5, text_block=400_000)
    space = fit_text_space(make_corpus(spark, texts), limits=limits)
    members = (
        build_lsh_groups(space, 0.9, projected=True)
        .members.select("doc", "group")
        .collect()
    )
    group_by_doc = dict(members)
    pairs = BruteForceSimilarities(dict(enumerate(texts))).pairs()
    assert len(members) == len(group_by_doc) < 0.8 * len(texts)
    assert len(pairs) > 100 and all(
        group_by_doc[left] == group_by_doc[right] for left, right in pairs
    )
