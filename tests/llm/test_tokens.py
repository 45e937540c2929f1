"""Tests for token encoding, decoding and counting against the tokenizers library."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    get_executed_plan,
    random_text,
    deterministic_settings,
)
from textgate import InputError
from textgate.llm.arrays import HashTable
from textgate.llm.bpe import Encoder, with_decoded_text, with_round_trip, with_token_ids
from textgate.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from textgate.llm.token_counts import (
    TokenCounter,
    build_frequent_pretoken_table,
    with_token_counts,
)
from textgate.llm.vocabulary import load_vocabulary
from textgate.sources.tables import create_literal_table

TEXT_FRAGMENTS = (
    "'s|'|'re|'ll|'T|d|a|B|the|é|İ|Σ|́| |  |\n|\t| |　|\x85|\x1c|1|٣|²|.|中|🙂|\0"
)
SPECIAL_TOKENS = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
edge_case_texts_strategy = st.lists(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS.split("|") + SPECIAL_TOKENS)
        | st.text(max_size=3)
    ).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def either(request):
    vocabulary = load_vocabulary(request.param)
    return Encoder(vocabulary, cached_pretokens=50), load_reference_tokenizer(
        request.param
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer(BYTE_TOKENIZER)


@deterministic_settings
@given(edge_case_texts_strategy)
def test_token_ids_match_reference_when_cache_overflows(either, texts):
    encoder, reference_tokenizer = either
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        reference_tokenizer, texts
    )


def test_merges_match_reference_around_short_word_threshold(either):
    encoder, reference_tokenizer = either
    long_words = random_text(4, 400).replace(" ", ""), "a" * 999, "!?" * 999
    texts = [word[:length] for word in long_words for length in (255, 256, 257, 999)]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        reference_tokenizer, texts
    )


def test_pretokenization_matches_reference_across_unicode(either):
    encoder, reference_tokenizer = either
    code_points = [
        *range(0x2100),
        *range(0x2100, 0xD800, 23),
        *range(0xE000, 0x110000, 97),
    ]
    texts = [f"a{chr(code_point)}1{chr(code_point)}." for code_point in code_points]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        reference_tokenizer, texts
    )


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    df = documents(spark, EDGE_CASE_ROWS, "Token_IDs", "decoded")
    rows = with_decoded_text(with_token_ids(df, vocabulary), vocabulary).collect()
    assert [row[:2] for row in rows] == EDGE_CASE_ROWS
    assert [row.token_ids for row in rows] == reference_token_ids(
        library, (row.text for row in rows)
    )
    assert all(row.decoded == (row.text or "") for row in rows)
    assert with_round_trip(df, vocabulary).collect() == rows


def test_decoding_invalid_sequences_matches_reference(spark, vocabulary, library):
    (emoji_ids,) = reference_token_ids(library, ["🙂"])
    sequences = [[], emoji_ids[:1], emoji_ids[::-1], [64, 99_999, 50_256]]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    input_rows = [(ids,) for ids in [*sequences, None, [None, -1, 64]]]
    decoded_df = with_decoded_text(
        create_literal_table(spark, input_rows, "token_ids array<int>"), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [*expected, "", "a"]


def test_invalid_utf8_bytes_become_replacement_characters(spark, vocabulary):
    corrupt_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert with_round_trip(corrupt_df, vocabulary).select("decoded").first() == ("a�b",)


@pytest.mark.parametrize("entries", [0, 5, 10_000])
def test_counts_are_exact_for_any_frequent_pretoken_table_size(
    spark, vocabulary, library, entries
):
    df = documents(spark, EDGE_CASE_ROWS, "n_tokens")
    frequent_pretokens = build_frequent_pretoken_table(df, vocabulary, entries=entries)
    counts_df = with_token_counts(df, vocabulary, frequent=frequent_pretokens)
    rows = counts_df.collect()
    expected = reference_token_ids(library, (text for _, text in EDGE_CASE_ROWS))
    assert [row.n_tokens for row in rows] == list(map(len, expected))
    hit_rate = sum(row.n_frequent for row in rows) / sum(
        row.n_pretokens for row in rows
    )
    assert frequent_pretokens.size <= entries and (hit_rate > 0, hit_rate == 1) == (
        entries > 0,
        entries > 5,
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def test_counts_are_exact_when_worker_cache_overflows(vocabulary, library):
    counter = TokenCounter(vocabulary, HashTable(0), cached_pretokens=20)
    for seed in range(4):
        texts = [random_text(seed, 15), random_text(seed + 1, 15)]
        counts = counter.count(pa.array(texts)).field("n_tokens").to_pylist()
        assert counts == list(map(len, reference_token_ids(library, texts)))


def test_empty_input_returns_no_rows(spark, vocabulary):
    empty_df = documents(spark, [])
    assert not with_token_counts(empty_df, vocabulary).collect()
    assert not with_decoded_text(
        with_token_ids(empty_df, vocabulary), vocabulary
    ).collect()


@deterministic_settings
@given(
    st.dictionaries(st.integers(0, 2**64 - 1), st.integers(0, 99)),
    st.sets(st.integers(0, 50)),
)
def test_hash_table_lookups_match_dict(entries, extra_keys):
    table = HashTable.of(
        np.array(list(entries), np.uint64), np.array(list(entries.values()), int)
    )
    keys = [*entries, *extra_keys]
    assert table.get(np.array(keys, np.uint64)).tolist() == [
        entries.get(key, -1) for key in keys
    ]


def test_unsupported_or_missing_tokenizer_is_rejected(library, tmp_path):
    tokenizer_config = json.loads(library.to_str()) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(InputError, match="not a supported"):
        load_vocabulary("other.json", tmp_path)
    with pytest.raises(InputError, match="not found"):
        load_vocabulary("absent.json", tmp_path)
