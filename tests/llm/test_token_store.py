"""Tests that a token store round-trips the reference token IDs and is readable without this package."""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.compare import run_sql
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    get_executed_plan,
    random_text,
)
from textgate import InputError
from textgate.llm.queries import WORD_TOKENIZER, stored_token_ids
from textgate.llm.token_store.reader import TokenStore
from textgate.llm.token_store.writer import StoreSettings, write_token_store
from textgate.llm.vocabulary import load_vocabulary

SMALL_SHARDS = StoreSettings(end_id=1, shard_bytes=4000)
SHORT_ROWS = [(7 * i % 1500, random_text(i % 50, 25) + f" {i}") for i in range(1500)]


def write(spark, rows, store_dir, settings=SMALL_SHARDS):
    df = documents(spark, rows, "id", "frame", "section").repartition(3)
    return write_token_store(
        df, str(store_dir), load_vocabulary(WORD_TOKENIZER), settings
    )


def expected_ids(rows, end_id=1):
    encoded = reference_token_ids(
        load_reference_tokenizer(WORD_TOKENIZER), [text for _, text in rows]
    )
    return [(doc_id, (*ids, end_id)) for (doc_id, _), ids in zip(rows, encoded)]


def assert_round_trip(store, rows, end_id=1):
    actual = store.read().orderBy("start").collect()
    actual_ids = [
        (row.doc_id, tuple(np.frombuffer(row.token_ids, "<u4").tolist()))
        for row in actual
    ]
    assert Counter(actual_ids) == Counter(expected_ids(rows, end_id))
    assert [row.n_tokens for row in actual] == [len(ids) for _, ids in actual_ids]
    assert [0, *accumulate(row.n_tokens for row in actual)][:-1] == [
        row.start for row in actual
    ]
    sort_keys = [(row.doc_id is None, row.doc_id) for row in actual]
    assert sort_keys == sorted(sort_keys)
    assert [row[:3] for row in store.index().orderBy("start").collect()] == [
        r[:3] for r in actual
    ]


@pytest.fixture(scope="module")
def short_store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    return write(spark, SHORT_ROWS, store_dir), store_dir


@pytest.mark.parametrize(
    "rows",
    [[], [(5, None)], [*EDGE_CASE_ROWS, (2**63 - 1, "last"), (-(2**63), "first")]],
    ids=["empty", "one", "odd"],
)
def test_rows_round_trip_in_doc_id_order(spark, tmp_path, rows):
    assert_round_trip(write(spark, rows, tmp_path), rows)


def test_token_ids_wider_than_16_bits_round_trip(spark, tmp_path):
    store = write(spark, SHORT_ROWS[:20], tmp_path, StoreSettings(end_id=2**32 - 1))
    assert_round_trip(store, SHORT_ROWS[:20], 2**32 - 1)


def test_skewed_doc_id_is_split_across_partitions(spark, tmp_path):
    rows = [(5 if doc_id % 10 else doc_id, text) for doc_id, text in SHORT_ROWS]
    store = write(spark, rows, tmp_path)
    assert_round_trip(store, rows)
    assert max(np.diff(store.section_starts)) < 0.4 * store.section_starts[-1]


def test_shard_files_match_documented_format(short_store):
    store, store_dir = short_store
    dictionary = (store_dir / "dictionary.zstd").read_bytes()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    shard_paths = sorted((store_dir / "shards").glob("*.ids"))
    actual = []
    for content in (path.read_bytes() for path in shard_paths):
        magic, digest, id_bytes, n_docs = struct.unpack_from("<8s64sII", content)
        assert (magic, id_bytes) == (b"TOKENS01", 2)
        assert digest.decode() == hashlib.sha256(dictionary).hexdigest()
        offset = 96 + 17 * n_docs
        for doc_id, _, n_tokens, length in struct.iter_unpack(
            "<q?II", content[96:offset]
        ):
            frame = content[offset : offset + length]
            offset = offset + length
            actual.append(
                (doc_id, struct.unpack(f"<{n_tokens}H", decompressor.decompress(frame)))
            )
    assert len(shard_paths) > len(store.section_starts) and actual == sorted(
        expected_ids(SHORT_ROWS)
    )
    assert "Exchange" not in get_executed_plan(store.read())


def test_dictionary_improves_compression_of_short_documents(short_store):
    frames_without_dictionary = (
        zstandard.compress(np.array(ids, "<u2")) for _, ids in expected_ids(SHORT_ROWS)
    )
    size_with_dictionary = short_store[0].index().groupBy().sum("length").first()[0]
    assert size_with_dictionary < 0.5 * sum(map(len, frames_without_dictionary))


def test_fetch_reads_single_document_by_offset(spark, short_store):
    store = TokenStore.open(spark, str(short_store[1]))
    for doc_id, ids in expected_ids(SHORT_ROWS[::500]):
        assert tuple(store.fetch(doc_id)) == ids
    assert store.fetch(-1) is None


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda content: content[:-5], "cut off"),
        (lambda content: content[:8] + b"0" * 64 + content[72:], "another dictionary"),
        (
            lambda content: content[:-2] + bytes([content[-2] ^ 1, content[-1]]),
            "checksum",
        ),
    ],
    ids=["cut", "foreign", "flipped"],
)
def test_corrupt_shard_raises_error(spark, tmp_path, damage, message):
    # The corruption is synthetic.
    store = write(spark, [(1, "some words")], tmp_path)
    shard_path = max(
        (tmp_path / "shards").glob("*.ids"), key=lambda path: path.stat().st_size
    )
    shard_path.with_name("damaged.ids").write_bytes(damage(shard_path.read_bytes()))
    with pytest.raises(PythonException, match=message):
        store.read().collect()


def test_write_rejects_non_empty_directory_and_open_requires_manifest(spark, tmp_path):
    (tmp_path / "dictionary.zstd").write_bytes(b"")
    with pytest.raises(InputError, match="not empty"):
        write(spark, [], tmp_path)
    with pytest.raises(InputError, match="manifest"):
        TokenStore.open(spark, str(tmp_path))


def test_stored_token_id_checksums_match_reference_tokenizer(spark, small_data):
    rows = run_sql(
        small_data, "SELECT doc_id, text FROM documents ORDER BY 1"
    ).to_pylist()
    encoded = expected_ids([tuple(row.values()) for row in rows])
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    assert sorted(stored_token_ids(spark, small_data).collect()) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
