"""Tests for the predefined report queries on the sample documents."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_matches_sql, run_sql
from tests.llm.samples import reference_token_ids, load_reference_tokenizer
from tests.llm.test_repetition import (
    WORD_PATTERN,
    expected_surface_metrics,
    repeated_word_indices,
)
from textgate.llm import queries
from textgate.llm.columns import BATCH_SETTING, BATCH_SIZE
from textgate.llm.repetition import with_repetition_metrics
from textgate.session import session_settings


@pytest.fixture(scope="module")
def documents(small_data):
    return run_sql(small_data, "FROM documents ORDER BY doc_id").to_pydict()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.jaccard_links, queries.JACCARD_LINKS_SQL),
    ],
    ids=["url_verdicts", "jaccard_links"],
)
def test_query_matches_reference_sql(spark, small_data, query, statement):
    assert_matches_sql(query(spark, small_data), small_data, statement)


def test_token_counts_and_digests_match_reference_tokenizer(
    spark, small_data, documents
):
    encoded = reference_token_ids(
        load_reference_tokenizer(queries.BYTE_TOKENIZER), documents["text"]
    )
    expected = list(zip(documents["doc_id"], documents["text"], encoded))
    assert [
        row[:4] for row in sorted(queries.token_counts(spark, small_data).collect())
    ] == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in expected
    ]
    assert sorted(queries.bpe_round_trip(spark, small_data).collect()) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in expected
    ]


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, small_data, documents
):
    rows = sorted(queries.language_predictions(spark, small_data).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [
        row.lang_pred == lang
        for row, lang in zip(rows, documents["lang"])
        if row.held_out
    ]
    assert np.mean(is_correct) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tiny_data):
    documents_df = queries.read_documents(spark, tiny_data)
    relabelled_df = documents_df.withColumn(
        "lang", queries.is_held_out().cast("string")
    )
    assert queries.language_model(relabelled_df).languages == ("false",)


def test_quality_metrics_match_brute_force(spark, small_data, documents):
    rows = sorted(queries.repetition_quality(spark, small_data).collect())
    for row, text in zip(rows, documents["text"], strict=True):
        words = WORD_PATTERN.findall(text)
        n_repeat_words = len(repeated_word_indices(words, 8))
        base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
        surface_metrics = expected_surface_metrics(text).values()
        assert row[1:7] == (
            len(words),
            len("".join(words)),
            *surface_metrics,
            n_repeat_words,
            base_failed,
        )
    high_quality_ids = run_sql(
        small_data, "SELECT doc_id FROM labels WHERE quality = 1"
    )["doc_id"].to_pylist()
    assert all(
        row.kept != row.base_failed for row in rows if row.doc_id in high_quality_ids
    )


def test_pseudonym_key_is_generated_when_unset_and_then_reused(spark):
    with session_settings(spark, {queries.PSEUDONYM_KEY_CONF: ""}):
        spark.conf.unset(queries.PSEUDONYM_KEY_CONF)
        first_key = queries.get_or_create_pseudonym_key(spark)
        assert queries.get_or_create_pseudonym_key(spark) == first_key
        spark.conf.unset(queries.PSEUDONYM_KEY_CONF)
        assert queries.get_or_create_pseudonym_key(spark) != first_key


def test_only_report_queries_set_batch_size(spark, tiny_data):
    with session_settings(spark, {BATCH_SETTING: "1m"}):
        spark.conf.unset(BATCH_SETTING)
        with_repetition_metrics(spark.createDataFrame([("words",)], "text string"))
        assert spark.conf.get(BATCH_SETTING, None) is None
        queries.read_documents(spark, tiny_data)
        assert spark.conf.get(BATCH_SETTING) == BATCH_SIZE


def test_packed_piece_checksums_match_token_ids(spark, small_data, documents):
    encoded = reference_token_ids(
        load_reference_tokenizer(queries.WORD_TOKENIZER), documents["text"]
    )
    ids_by_doc = {
        doc_id: np.array([*ids, 2], "<u4")
        for doc_id, ids in zip(documents["doc_id"], encoded)
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for row in sorted(queries.packed_pieces(spark, small_data).collect()):
        assert (row.start, row.doc_tokens) == (
            doc_offsets[row.doc_id],
            len(ids_by_doc[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            ids_by_doc[row.doc_id][row.start : row.start + row.length]
        )
        doc_offsets[row.doc_id] += row.length
        sequence_lengths[row.sequence_id] += row.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        sum(
            length not in (512, 1024, 2048, 4096)
            for length in sequence_lengths.values()
        )
        <= 1
    )
