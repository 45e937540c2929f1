"""Tests for folds, splits, the review queue and the dataset audit that produces a split."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.brute_force import CLASSES
from tests.compare import assert_no_text_leakage, assert_matches_sql, run_sql
from tests.samples import START_TIME, table
from textgate.plans.audit import audit_dataset
from textgate.plans.review import ReviewQueue
from textgate.queries import corpus, similarity
from textgate.sources.tables import create_literal_table, read_corpus

GROUPED_SCHEMA = "row_pos long, urgency string, group_pos long"


def make_mixed_groups(num_groups):
    rng = random.Random(1)
    labels = (*CLASSES, "low", "low", None, "other")
    members = [
        (rng.choice(labels), g)
        for g in range(num_groups)
        for _ in range(rng.randint(1, 4))
    ]
    return [(position, *member) for position, member in enumerate(members)]


def assert_balanced_folds(rows, tolerance):
    assert len({(row.group_pos, row.fold) for row in rows}) == len(
        {row.group_pos for row in rows}
    )
    for label in CLASSES:
        fold_sizes = Counter(row.fold for row in rows if row.urgency == label)
        assert set(fold_sizes) <= set(range(20))
        assert all(
            abs(fold_sizes[fold] - fold_sizes.total() / 20) <= tolerance
            for fold in range(20)
        )


@pytest.fixture(scope="module")
def true_clusters(small_data):
    columns = run_sql(small_data, similarity.DUPLICATE_CLUSTERS_SQL).to_pydict()
    return dict(zip(columns["row_pos"], columns["duplicate_cluster"]))


def test_audit_reports_metrics_without_leaking_text(spark, tiny_data, tmp_path):
    csv_path = corpus.export_corpus(spark, tiny_data)
    summary = audit_dataset(spark, csv_path, tmp_path).first().asDict()
    split_sizes = [
        summary.pop(f"{split}_records") for split in ("train", "validation", "test")
    ]
    assert sum(split_sizes) == summary["records"] and min(split_sizes) > 0
    duplicate_summary = run_sql(
        tiny_data, similarity.DUPLICATE_SUMMARY_SQL
    ).to_pylist()[0]
    label_term_summary = run_sql(tiny_data, corpus.LABEL_TERM_SUMMARY_SQL).to_pylist()[
        0
    ]
    assert summary == duplicate_summary | label_term_summary
    histogram_df = spark.read.parquet(str(tmp_path / "similarity_histogram"))
    assert_matches_sql(histogram_df, tiny_data, similarity.SIMILARITY_HISTOGRAM_SQL)
    pairs_df = spark.read.parquet(str(tmp_path / "candidate_pairs"))
    assert_matches_sql(pairs_df, tiny_data, similarity.NEAR_DUPLICATE_PAIRS_SQL)
    assert pairs_df.count() == summary["near_pairs"]
    assert_no_text_leakage(tmp_path, read_corpus(spark, tiny_data))


def test_review_queue_handles_out_of_order_and_duplicate_reviews(spark, tmp_path):
    later_df = table(
        spark,
        "pair_reviews",
        [(2, 2, 1, "distinct", START_TIME), (3, 5, 6, "copy", START_TIME)],
    )
    earlier_df = table(spark, "pair_reviews", [(1, 1, 2, "copy", START_TIME)] * 2)
    queue = ReviewQueue(spark, tmp_path)
    pairs = [(1, 2, 0.95), (3, 4, 0.91)]
    schema = "source_pos long, neighbor_pos long, similarity double"
    queue.add_candidates(create_literal_table(spark, pairs, schema))
    for reviews_df in (later_df, earlier_df, earlier_df):
        queue.merge_reviews(reviews_df)
    states = sorted(queue.read().collect())
    assert states == [(1, 2, 0.95, 2, "distinct"), (3, 4, 0.91, 0, "pending")]
