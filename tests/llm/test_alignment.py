"""Test tokenizer alignment against a reference built on `tokenizers` and `sentencepiece`."""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import run_sql
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    load_reference_tokenizer,
    random_text,
    deterministic_settings,
)
from textgate.llm.alignment import runs
from textgate.llm.alignment.counting import SpillSettings, align_tokenizers
from textgate.llm.alignment.links import Aligner
from textgate.llm.alignment.sides import load_tokenizer_adapter
from textgate.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, tokenizer_alignment

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "a",
    "the",
    "'s",
    "7",
    "é",
    "中",
    "🙂",
    "\xa0",
    "\0",
    ".",
]
FRAGMENTS += ["<s>", "<unk>", "<0x41>", "<|endoftext|>", "�"]


@cache
def libraries():
    byte_tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    byte_tokenizer.encode_special_tokens = True
    model_path = str(Path(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER))
    return byte_tokenizer, sentencepiece.SentencePieceProcessor(model_file=model_path)


@cache
def aligner():
    return Aligner(
        load_tokenizer_adapter(BYTE_TOKENIZER)(),
        load_tokenizer_adapter(PIECE_TOKENIZER)(),
    )


def piece_to_bytes(piece):
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes.fromhex(piece[3:5])
    return piece.replace("▁", " ").encode()


def reference_alignment(text):
    """Return the A and B token counts, serialized groups and alignment links for one text."""
    byte_tokenizer, piece_tokenizer = libraries()
    b_ids = piece_tokenizer.encode(text or "")
    b_bytes = [
        piece_to_bytes(piece_tokenizer.id_to_piece(token_id)) for token_id in b_ids
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return 0, 0, [], []
    encoded = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    a_ids = encoded.ids
    # Byte-level tokens use one character per byte, so string length equals byte length.
    a_ends, b_ends = (
        list(accumulate(map(len, tokens))) for tokens in (encoded.tokens, b_bytes)
    )
    links = [
        (a_id, b_id)
        for a_id, (start, end) in zip(a_ids, pairwise([0, *a_ends]))
        for b_id in b_ids[bisect_right(b_ends, start) : bisect_left(b_ends, end) + 1]
    ]
    groups = [
        "|".join(
            ",".join(map(str, ids[bisect_right(ends, start) : bisect_right(ends, end)]))
            for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))
        )
        for start, end in pairwise([0, *sorted(set(a_ends) & set(b_ends))])
    ]
    return len(a_ids), len(b_ids), groups, links


def reference_results(rows):
    alignments = [reference_alignment(text) for _, text in rows]
    counts = Counter(link for *_, links in alignments for link in links)
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    best_links = {
        link for link, count in counts.items() if count == max_counts[link[1]]
    }
    per_document = [
        (doc_id, n_a, n_b, len(groups), len(links))
        + (
            sum(link in best_links for link in links),
            sum(map(counts.get, links)),
            ";".join(groups),
        )
        for (doc_id, _), (n_a, n_b, groups, links) in zip(rows, alignments)
    ]
    return per_document, [
        (*link, count, link in best_links) for link, count in counts.items()
    ]


def assert_matches_reference_counts(df, rows, settings=SpillSettings()):
    adapters = load_tokenizer_adapter(BYTE_TOKENIZER), load_tokenizer_adapter(
        PIECE_TOKENIZER
    )
    actual = align_tokenizers(df, *adapters, settings=settings)
    per_document, pairs = reference_results(rows)
    assert Counter(map(tuple, actual.documents.collect())) == Counter(per_document)
    assert sorted(actual.pairs.collect()) == sorted(pairs)


@deterministic_settings
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=6)
)
def test_links_and_groups_match_reference_tokenizers(texts):
    a_ids, b_ids, metrics = aligner().align(pa.array(texts))
    expected = [reference_alignment(text) for text in texts]
    assert list(zip(a_ids, b_ids)) == [link for *_, links in expected for link in links]
    assert metrics["groups"].to_pylist() == [
        ";".join(groups) for _, _, groups, _ in expected
    ]


@deterministic_settings
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_integer_compression_round_trips(values):
    assert (
        runs.expand(runs.compress_ints(np.array(values, np.int64))).tolist() == values
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None), (2, "")],
        [*EDGE_CASE_ROWS, (20, "a ▁ that B reads as a space"), (21, "end ")],
    ],
    ids=["empty", "no tokens", "odd"],
)
def test_edge_case_rows_match_reference(spark, rows):
    assert_matches_reference_counts(
        documents(spark, rows, "id", "groups", "spill"), rows
    )


def test_counts_match_reference_with_many_spills_and_merge_levels(spark):
    rows = [(doc_id, "the " * 50 + random_text(doc_id, 40)) for doc_id in range(300)]
    spill_settings = SpillSettings(buffered_links=1, radix_bits=2, fan_in=2)
    assert_matches_reference_counts(
        documents(spark, rows).repartition(11), rows, spill_settings
    )


def test_all_pairs_tied_for_a_b_id_are_marked_best():
    links = runs.encode_link_records(
        np.array([1, 2, 1, 2, 3, 3]), np.array([9] * 5 + [8]), np.arange(6)
    )
    (run,) = runs.partition_into_runs(links, radix_bits=0)
    counts = runs.PairCounts(runs.merge([run, run]))
    assert list(zip(counts.b_ids, counts.a_ids, counts.counts, counts.is_best)) == [
        (8, 3, 2, True),
        (9, 1, 4, True),
        (9, 2, 4, True),
        (9, 3, 2, False),
    ]


def test_report_matches_reference_with_hashed_groups(spark, tiny_data):
    table = run_sql(tiny_data, "SELECT doc_id, text FROM documents ORDER BY 1")
    per_document, _ = reference_results(
        [tuple(row.values()) for row in table.to_pylist()]
    )
    assert sorted(tokenizer_alignment(spark, tiny_data).collect()) == [
        (*metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *metrics, groups in per_document
    ]
