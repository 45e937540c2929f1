"""Tests for the BM25 tree search against brute-force scoring of every query-document pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    random_text,
    deterministic_settings,
)
from textgate.llm.queries import BENCHMARK_RANKINGS_SQL, benchmark_rankings
from textgate.llm.search.ranking import SearchLimits, rank_documents
from textgate.llm.search.terms import CorpusSize, Lexicon, BM25Scoring
from textgate.llm.search.tree import (
    HIT_DTYPE,
    DocumentBlock,
    DocumentTree,
    TopKHits,
    QueryBatch,
)

short_text_strategy = st.lists(
    st.sampled_from("a B c d e f g h i j é É".split()), max_size=12
).map("-".join)


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_ranking(rows, items, top=10):
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)
    ]
    n_docs = len(doc_term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def bm25_score(query_terms, term_freqs):
        length_norm = 25 + 75 * term_freqs.total() * n_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 8 * length_norm))
            for term in query_terms
        )

    ranking = []
    for item_id, text in dict.fromkeys(items):
        hits = (
            (-bm25_score(terms(text), term_freqs), doc_id is None, doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )
        top_hits = enumerate(sorted(hit for hit in hits if hit[0])[:top], 1)
        ranking += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in top_hits
        ]
    return ranking


def search_single_tree(texts, query_texts, top):
    """Search a single tree and return the ranking and the fraction of query-document pairs scored."""
    lexicon = Lexicon(pa.array(query_texts))
    scoring = BM25Scoring()
    vectors, lengths = lexicon.count(pa.array(texts))
    corpus_size = CorpusSize(int(np.count_nonzero(lengths)), int(lengths.sum()))
    doc_freqs = np.bincount(vectors.terms, minlength=lexicon.size)
    queries = QueryBatch(
        lexicon.count(pa.array(query_texts))[0],
        doc_freqs,
        scoring.weights(doc_freqs, corpus_size),
    )
    if not len(queries.terms):
        return [], 0
    hits = np.zeros(len(texts), HIT_DTYPE)
    top_hits = TopKHits(len(query_texts), top)
    hits["doc_id"] = range(len(texts))
    block = DocumentBlock(vectors, scoring.dampings(lengths, corpus_size), hits)
    n_scored = DocumentTree(block, queries, scoring).search(top_hits)
    ranking = [
        (item_id, position + 1, hit["doc_id"], -hit["loss"])
        for (item_id, position), hit in np.ndenumerate(top_hits.hits)
        if hit["loss"]
    ]
    return ranking, n_scored / len(texts) / len(query_texts)


def assert_matches_reference_ranking(spark, rows, items, top=10, **options):
    items_df = documents(spark, items, "id", "score").withColumnRenamed(
        "doc_id", "item_id"
    )
    ranking_df = rank_documents(
        documents(spark, rows, "id", "rank"), items_df, top, **options
    )
    assert ranking_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert Counter(map(tuple, ranking_df.collect())) == Counter(
        reference_ranking(rows, items, top)
    )


@deterministic_settings
@given(
    st.lists(short_text_strategy, min_size=30),
    st.lists(short_text_strategy, min_size=1),
    st.integers(1, 4),
)
def test_pruning_never_drops_a_top_k_hit(texts, query_texts, top):
    ranking, _ = search_single_tree(texts, query_texts, top)
    assert ranking == reference_ranking(
        list(enumerate(texts)), list(enumerate(query_texts)), top
    )


def test_score_bounds_prune_off_topic_documents():
    rng = random.Random(1)
    topics = [WORDS[start : start + 40] for start in range(0, 800, 40)]
    texts = [
        " ".join(["the", *rng.choices(rng.choice(topics), k=50)]) for _ in range(2000)
    ]
    query_texts = [" ".join(["the", *rng.choices(topic, k=6)]) for topic in topics]
    ranking, scored_fraction = search_single_tree([*texts, "other"], query_texts, 10)
    assert ranking == reference_ranking(
        list(enumerate([*texts, "other"])), list(enumerate(query_texts))
    )
    assert scored_fraction < 0.15


def test_duplicate_documents_tie_break_by_id_and_are_mostly_pruned():
    ranking, scored_fraction = search_single_tree(
        ["other", "the same words"] * 2500, ["words"], 10
    )
    assert [doc_id for _, _, doc_id, _ in ranking] == list(range(1, 20, 2))
    assert scored_fraction < 0.01


def test_edge_case_documents_and_items_match_reference_ranking(spark):
    rows = [*EDGE_CASE_ROWS, (None, "a"), (2**63 - 1, "a"), (-(2**63), "a")]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "a"),
        (3, "other"),
        (None, "AGAIN again"),
        (9, "unknown"),
    ]
    assert_matches_reference_ranking(spark, rows, items)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
    ids=["no documents", "no items", "no terms"],
)
def test_empty_input_returns_no_rows(spark, rows, items):
    assert_matches_reference_ranking(spark, rows, items)


def test_ranking_is_unchanged_when_split_across_batches_and_trees(spark):
    rows = [(i, random_text(i % 150, 80)) for i in range(400)]
    items = [(i, random_text(i, 12)) for i in range(30)]
    small_limits = SearchLimits(
        wave_bytes=1500, tree_queries=4, tree_documents=50, tree_cells=1200
    )
    assert_matches_reference_ranking(spark, rows, items, top=5, sizes=small_limits)


def test_benchmark_rankings_match_reference_sql(spark, small_data):
    assert_matches_sql(
        benchmark_rankings(spark, small_data), small_data, BENCHMARK_RANKINGS_SQL
    )
