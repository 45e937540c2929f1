"""Tests for Spark SQL winnowing against a pure Python reference implementation."""

from __future__ import annotations

import random
import re

import pytest
import regex
import xxhash
from pyspark.sql.functions import col

from tests.llm.samples import EDGE_CASE_ROWS, documents, get_executed_plan, random_text
from textgate.llm.winnowing import (
    CHARACTER_PATTERN,
    WinnowingSettings,
    fingerprint_similarity,
    build_fingerprint_index,
    winnow,
    with_fingerprints,
)

SPARK_HASH_SEED = 42


def gram_hash(tokens, gram_size):
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), SPARK_HASH_SEED) for token in tokens
    ]
    value = 0
    for token_hash in token_hashes + [0] * (gram_size - len(tokens)):
        value = (value << 1 | value >> 63) % 2**64 ^ token_hash
    return value - 2**64 * (value >> 63)


def expected_fingerprints(text, settings):
    lowercase_text = (text or "").lower()
    tokens = regex.findall(settings.token, lowercase_text, regex.V1) or re.findall(
        r"(?a)\S", lowercase_text
    )
    if not tokens:
        return []
    gram_starts = range(max(len(tokens) - settings.gram, 0) + 1)
    hashes = [
        gram_hash(tokens[start : start + settings.gram], settings.gram)
        for start in gram_starts
    ]
    window_starts = range(max(len(hashes) - settings.window, 0) + 1)
    windows = (
        reversed(gram_starts[start : start + settings.window])
        for start in window_starts
    )
    min_positions = {min(window, key=hashes.__getitem__) for window in windows}
    return [(position, hashes[position]) for position in sorted(min_positions)]


@pytest.mark.parametrize(
    "settings",
    [
        WinnowingSettings(),
        WinnowingSettings(1, 1),
        WinnowingSettings(9, 20, CHARACTER_PATTERN),
    ],
)
def test_fingerprints_are_rightmost_window_minima(spark, settings):
    rows = [(size, random_text(size, size)) for size in range(40)]
    rows += [
        row
        for row in EDGE_CASE_ROWS
        if settings == WinnowingSettings() or len(row[1] or "") < 10_000
    ]
    fingerprints_df = with_fingerprints(
        documents(spark, rows, "marks"), settings=settings
    )
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(fingerprints_df))
    actual = [row.marks for row in fingerprints_df.collect()]
    assert actual == [expected_fingerprints(text, settings) for _, text in rows]


def test_shared_passage_at_guarantee_threshold_is_always_detected(spark):
    length = WinnowingSettings().guarantee
    rows = [
        (
            i,
            f"{random_text(i, 10 + 7 * (i % 2))} {random_text(1000 + i // 2, length)} {random_text(2000 + i, 10)}",
        )
        for i in range(200)
    ]
    aligned_fingerprints = {doc_id: set() for doc_id, _ in rows}
    for doc_id, position, hash_value in build_fingerprint_index(
        documents(spark, rows, "hash")
    ).collect():
        aligned_fingerprints[doc_id].add((position - 10 - 7 * (doc_id % 2), hash_value))
    assert all(
        aligned_fingerprints[2 * trial] & aligned_fingerprints[2 * trial + 1]
        for trial in range(100)
    )


@pytest.mark.parametrize("first", ["一", "ぁ", "ก", "ក", "𠀀"])
def test_passage_without_spaces_is_detected_regardless_of_adjacent_text(spark, first):
    rng = random.Random(1)
    letters = [chr(ord(first) + offset) for offset in range(30)]
    passages = [
        "".join(rng.choices(letters, k=WinnowingSettings().guarantee))
        for _ in range(20)
    ]
    pairs = [
        (f"{prefix}{passage}{suffix}", f"other words {passage}")
        for passage in passages
        for prefix, suffix in (
            ("2020", ""),
            ("abc", "x"),
            ("é", "7"),
            (passages[0], passages[1]),
        )
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    scores = pairs_df.select(
        fingerprint_similarity(winnow(col("one")), winnow(col("other")))
    ).collect()
    assert all(score > 0 for (score,) in scores)


def test_similarity_ignores_formatting_and_decreases_with_edits(spark):
    text = random_text(1, 400)
    pairs = [
        (text, text.upper().replace(" ", ",\n")),
        (text, f"{random_text(1, 300)} {random_text(2, 100)}"),
        (text, random_text(2, 400)),
        (text, None),
        (" \n", None),
        ("?!", None),
        ("#$% &*+ <=>", "🙂🙃🤒🤕"),
        ("🙂🙃🤒🤕", "🙂 🙃 🤒 🤕"),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    scores = pairs_df.select(
        fingerprint_similarity(winnow(col("one")), winnow(col("other")))
    ).collect()
    assert [score for (score,) in scores] == [
        1,
        pytest.approx(0.6, abs=0.05),
        0,
        0,
        1,
        0,
        0,
        1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert not with_fingerprints(documents(spark, [])).collect()
