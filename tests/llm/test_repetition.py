"""Tests for suffix-array repetition metrics against brute-force word n-gram counts."""

from __future__ import annotations

import re
from collections import Counter
from itertools import count

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    random_text,
    deterministic_settings,
)
from textgate.llm.repetition import (
    RepetitionRules,
    measure_repeats,
    with_repetition_metrics,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_word_indices(words, n):
    """Return the indices of the words covered by n-grams that occur more than once."""
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    ngram_counts = Counter(ngrams)
    return {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(n)
    }


def expected_repetition_metrics(text, rules=RepetitionRules()):
    words = WORD_PATTERN.findall(text or "")
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_repeat_words": len(repeated_word_indices(words, rules.passage_words)),
        "covered_words": len(repeated_word_indices(words, rules.phrase_words)),
        "longest_repeat": next(
            n for n in count() if not repeated_word_indices(words, n + 1)
        ),
    }


def expected_surface_metrics(text):
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return {"n_symbols": n_symbols, "n_dup_lines": len(lines) - len(set(lines))}


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "b\n", "é\t", "a"]), max_size=70), min_size=1
    ),
    st.integers(1, 5),
)
def test_repetition_metrics_match_brute_force(fragment_lists, phrase_words):
    texts = [
        "".join(fragments * (1 + len(fragments) % 3)) for fragments in fragment_lists
    ]
    rules = RepetitionRules(phrase_words=phrase_words)
    for text, actual in zip(texts, measure_repeats(pa.array(texts), rules).to_pylist()):
        spans = actual.pop("repeat_spans")
        covered_indices = [
            span["start"] + i for span in spans for i in range(span["length"])
        ]
        assert covered_indices == sorted(
            repeated_word_indices(WORD_PATTERN.findall(text), phrase_words)
        )
        assert actual == expected_repetition_metrics(text, rules)


def test_edge_case_rows_are_preserved_and_match_expected_metrics(spark):
    rows = [*EDGE_CASE_ROWS, (20, "<a> $5\n \n<a> $5\n \n<a> $5\r\n")]
    metrics_df = with_repetition_metrics(documents(spark, rows, "kept", "N_WORDS"))
    assert "Exchange" not in get_executed_plan(metrics_df)
    actual = metrics_df.collect()
    assert [row[:2] for row in actual] == rows
    for row in actual:
        expected = expected_repetition_metrics(row.text) | expected_surface_metrics(
            row.text
        )
        assert {name: row[name] for name in expected} == expected


def test_each_rule_rejects_just_past_its_threshold(spark):
    def make_repeated_text(n_repeated, n_filler):
        return f"{random_text(1, n_repeated)} {random_text(2, n_filler)} {random_text(1, n_repeated)}"

    consecutive_repeats = " ".join(
        word for word in random_text(3, 10).split() for _ in range(7)
    )
    expected_by_text = {
        random_text(1, 19): (True, False),
        random_text(1, 20): (False, True),
        make_repeated_text(15, 70): (False, True),
        make_repeated_text(15, 69): (True, False),
        make_repeated_text(7, 14): (False, True),
        make_repeated_text(7, 13): (False, False),
        consecutive_repeats: (False, False),
        make_repeated_text(500, 3000): (False, True),
        make_repeated_text(501, 3000): (False, False),
        "la " * 300_000: (True, False),
    }
    result_df = with_repetition_metrics(
        documents(spark, enumerate(expected_by_text))
    ).select("base_failed", "kept")
    assert result_df.collect() == list(expected_by_text.values())


def test_null_type_column_is_treated_as_empty_text(spark):
    row = with_repetition_metrics(spark.sql("SELECT NULL AS text")).first()
    assert (row.n_words, row.kept) == (0, False)


def test_empty_input_returns_no_rows(spark):
    assert not with_repetition_metrics(documents(spark, [])).collect()
