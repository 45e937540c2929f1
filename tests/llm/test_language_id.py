"""Test the string kernel against n-gram sets, and the classifier on synthetic sentences."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    WORDS,
    documents,
    random_text,
    deterministic_settings,
)
from textgate import InputError
from textgate.llm.language_id import (
    KernelSettings,
    Landmarks,
    LanguageModel,
    fit_language_model,
    with_language,
)
from textgate.sources.tables import create_literal_table

VOCABULARIES = {
    "de": "der die und nicht schön über zeitung möchte gestern wir haben ein buch".split(),
    "en": "the and with nothing would through yesterday we have a book thought".split(),
    "ru": "и не что вчера мы книга газета хорошо через думать быть один".split(),
}
SMALL_SETTINGS = KernelSettings(landmarks=12, training_rows=60)
texts_strategy = st.lists(st.text("aB é\0", max_size=12), min_size=1, max_size=40)


def make_labeled_sentences(seed, n_per_language):
    rng = random.Random(seed)
    return [
        (" ".join(rng.choices(words, k=8)), language)
        for language, words in VOCABULARIES.items()
        for _ in range(n_per_language)
    ]


def fit(spark, rows, settings=SMALL_SETTINGS):
    labeled_df = create_literal_table(spark, rows, "text string, lang string")
    return fit_language_model(labeled_df, settings=settings)


@pytest.fixture(scope="module")
def training_rows():
    invalid_rows = [(None, "de"), ("123", "xx"), ("no label", None)]
    return (
        make_labeled_sentences(1, 50) + invalid_rows + [("the same text", "en")] * 500
    )


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit(spark, training_rows)


def grams(text, max_n):
    padded = f" {text.lower()}".encode()
    starts, padded = range(len(padded)), padded + b" " * max_n
    return {
        padded[start : start + size] for start in starts for size in range(1, max_n + 1)
    }


@deterministic_settings
@given(texts_strategy, texts_strategy, st.integers(1, 6))
def test_kernel_and_primal_weights_match_ngram_overlap(texts, landmark_texts, max_n):
    text_grams, landmark_grams = (
        [grams(text, max_n) for text in group] for group in (texts, landmark_texts)
    )
    kernel = np.array(
        [
            [len(a & b) / math.sqrt(len(a) * len(b)) for b in landmark_grams]
            for a in text_grams
        ]
    )
    landmarks = Landmarks(pa.array(landmark_texts), max_n)
    assert landmarks.kernel(pa.array(texts)) == pytest.approx(kernel)
    coefficients = np.random.default_rng(0).normal(size=(len(landmark_texts), 2))
    weights = landmarks.gram_weights(coefficients)
    primal_model = LanguageModel(("a", "b"), max_n, landmarks.grams, weights)
    assert primal_model.outputs(pa.array(texts)) == pytest.approx(kernel @ coefficients)


def test_fit_equals_exact_kernel_ridge_when_all_texts_are_landmarks():
    texts = pa.array([text for text, _ in make_labeled_sentences(2, 4)])
    landmarks = Landmarks(texts, 4)
    targets = np.eye(3).repeat(4, axis=0)
    kernel = landmarks.kernel(texts)
    coefficients = landmarks.solve_ridge(
        kernel.T @ kernel, kernel.T @ targets, ridge=0.5
    )
    assert coefficients == pytest.approx(
        np.linalg.solve(kernel + 0.5 * np.eye(12), targets)
    )


def test_predicts_language_of_unseen_sentences(spark, model):
    test_rows = make_labeled_sentences(3, 30) + [("DER ZEITUNG " * 100_000, "de")]
    df = create_literal_table(spark, test_rows, "text string, lang string")
    rows = with_language(df.selectExpr("*", "text AS score"), model).collect()
    assert model.languages == ("de", "en", "ru")
    assert all(row.lang_pred == row.lang and 0.3 < row.score <= 1 for row in rows)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (20, "12 + 3 🙂"), (21, "猫と犬")]
    predictions = with_language(documents(spark, rows, "lang_pred"), model).collect()
    assert [row[:2] for row in predictions] == rows
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter and 0 <= row.score <= has_letter
    assert predictions[-1].score < 0.1


def test_fit_is_independent_of_row_order(spark, model, training_rows):
    assert fit(spark, training_rows[::-1]).weights == pytest.approx(model.weights)


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_model = fit(spark, [("same words", "b"), ("same words", "a")])
    assert (
        with_language(documents(spark, [(1, "same words")]), tied_model)
        .first()
        .lang_pred
        == "a"
    )


def test_handles_unlabeled_training_data_and_empty_input(spark, model):
    predictions_df = with_language(
        documents(spark, [(1, "words")]), fit(spark, [("text", None)])
    )
    assert predictions_df.select("lang_pred", "score").collect() == [("und", 0)]
    assert not with_language(documents(spark, []), model).collect()


def accuracy(spark, model, rows):
    predictions_df = with_language(
        create_literal_table(spark, rows, "text string, lang string"), model
    )
    return np.mean([row.lang_pred == row.lang for row in predictions_df.collect()])


def test_scores_match_reference_kernel_ridge_regression(spark):
    train_rows = make_labeled_sentences(4, 4)
    test_rows = make_labeled_sentences(5, 10)

    def compute_kernel(rows):
        text_grams, train_grams = (
            [grams(text, 4) for text, _ in group] for group in (rows, train_rows)
        )
        return np.array(
            [
                [len(a & b) / math.sqrt(len(a) * len(b)) for b in train_grams]
                for a in text_grams
            ]
        )

    targets = np.eye(3).repeat(4, axis=0)
    outputs = compute_kernel(test_rows) @ np.linalg.solve(
        compute_kernel(train_rows) + SMALL_SETTINGS.ridge * np.eye(12), targets
    )
    df = create_literal_table(spark, test_rows, "text string, lang string")
    rows = with_language(df, fit(spark, train_rows)).collect()
    assert [row.lang_pred for row in rows] == [
        list(VOCABULARIES)[i] for i in outputs.argmax(1)
    ]
    assert [row.score for row in rows] == pytest.approx(
        outputs.max(1).clip(0, 1), abs=1e-6
    )


def test_accuracy_is_robust_to_long_shared_header(spark):
    header = random_text(1, 400)
    train_rows, test_rows = (
        [
            (f"{header} {text} {text[::-1]}", language)
            for text, language in make_labeled_sentences(seed, 40)
        ]
        for seed in (6, 7)
    )
    assert len(header) > 2000
    assert accuracy(spark, fit(spark, train_rows, KernelSettings()), test_rows) > 0.97


def test_byte_budget_reduces_landmark_count_without_truncating_texts(spark):
    model = fit(spark, make_labeled_sentences(1, 20), KernelSettings(landmark_bytes=1))
    min_lengths = [
        min(
            len(text.encode())
            for text, label in make_labeled_sentences(1, 20)
            if label == language
        )
        for language in VOCABULARIES
    ]
    assert sum(min_lengths) < model.grams.size <= 4 * sum(min_lengths)


def test_landmark_count_scales_with_language_count(spark):
    def make_rows(seed):
        rng = random.Random(seed)
        return [(" ".join(rng.sample(WORDS[n::300], 7)), f"l{n}") for n in range(300)]

    model = fit(spark, make_rows(1) + make_rows(2), KernelSettings())
    assert len(model.languages) == 300 and accuracy(spark, model, make_rows(3)) > 0.97


def test_rejects_more_languages_than_training_rows(spark):
    with pytest.raises(InputError, match="more than 2 values"):
        fit(
            spark,
            make_labeled_sentences(1, 1),
            KernelSettings(landmarks=2, training_rows=2),
        )
