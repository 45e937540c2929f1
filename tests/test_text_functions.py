"""Tests for character n-grams, tokenization, whole-word matching and TF-IDF weights."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, sort_array, when

from tests.brute_force import grams
from tests.samples import EDGE_CASE_TEXTS, make_corpus
from textgate.functions.text import char_grams, contains_word, mask_words, model_terms
from textgate.operators import tfidf
from textgate.plans.preparation import compute_train_only_tfidf

TEXT_COLUMN = "patient_text_en"


def evaluate_expression(spark, texts, expression):
    rows = make_corpus(spark, texts).select("row_pos", expression).collect()
    return [value for _, value in sorted(rows)]


def test_char_grams_of_short_words(spark):
    actual = evaluate_expression(
        spark, ["a", "Hi", "a a", ""], sort_array(char_grams(TEXT_COLUMN))
    )
    assert actual == [[" a "], [" hi", " hi ", "hi "], [" a ", " a "], []]


def test_char_gram_counts_match_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "🤒🤕🤒 İSTANBUL ΟΔΟΣ", "ab" * 30_000]
    actual = tfidf.compute_term_frequencies(
        make_corpus(spark, texts), char_grams(TEXT_COLUMN)
    ).collect()
    expected = [
        (i, *item) for i, text in enumerate(texts) for item in grams(text).items()
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_model_terms_are_runs_of_two_or_more_word_characters(spark):
    actual = evaluate_expression(
        spark, ["I've a_b 39.2°C cafe\u0301s Été", None], model_terms(TEXT_COLUMN)
    )
    assert actual == [["ve", "a_b", "39", "cafe", "été"], []]


def test_contains_word_matches_only_whole_words(spark):
    matching = ["high", "HIGH-grade", "(hIgh)", "🤒high🤒", "thigh high"]
    non_matching = [
        "thigh",
        "high_x",
        "high2",
        "éhigh",
        "high\u0301",
        "𝐀high",
        "high𝐀",
        "hıgh",
    ]
    actual = evaluate_expression(
        spark, [*matching, *non_matching, None], contains_word(TEXT_COLUMN, "high")
    )
    assert actual == [True] * len(matching) + [False] * len(non_matching) + [None]


def test_contains_word_treats_regex_metacharacters_as_literals(spark):
    assert evaluate_expression(
        spark, ["a.[b^&", "ax[b^&"], contains_word(TEXT_COLUMN, "a.[b^&")
    ) == [True, False]


def test_mask_words_replaces_each_match_with_a_space(spark):
    actual = evaluate_expression(
        spark, ["low LOW,slow high-grade"], mask_words(TEXT_COLUMN, ["low", "high"])
    )
    assert actual == ["   ,slow  -grade"]


@pytest.mark.usefixtures("no_broadcasts")
def test_tfidf_is_fitted_on_training_rows_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tfidf, "COMMON_TERMS", 1)
    split = when(col("row_pos") < 3, "train").otherwise("test")
    corpus = make_corpus(spark, ["aa bb", "aa", None, "bb unseen"]).withColumn(
        "prior_split", split
    )
    weights = compute_train_only_tfidf(corpus, tmp_path).collect()
    assert {row[:2]: row.weight for row in weights} == pytest.approx(
        {(0, "aa"): 0.605349, (0, "bb"): 0.795961, (1, "aa"): 1, (3, "bb"): 1}, abs=1e-6
    )
    assert spark.read.parquet(str(tmp_path / "vocabulary")).count() == 2
