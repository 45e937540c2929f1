"""Test that sequence packing places every token exactly once, fills windows and balances steps."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    random_text,
    deterministic_settings,
)
from textgate.llm.packing import (
    SEQUENCE_NUMBER_BITS,
    PackingSettings,
    pack_documents,
    plan_windows,
)
from textgate.llm.queries import WORD_TOKENIZER
from textgate.llm.vocabulary import load_vocabulary

SMALL_SETTINGS = PackingSettings(
    end_id=2, context_sizes=(16, 64, 256), step_tokens=512, shard_tokens=50_000
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(WORD_TOKENIZER)


def packed_layout(lengths, settings=SMALL_SETTINGS):
    windows = plan_windows(lengths, settings)
    return [
        (window.context_size, [piece.length for piece in window.pieces])
        for window in windows
    ]


def reference_layout(lengths, context_sizes=SMALL_SETTINGS.context_sizes):
    """Apply the packing rules of `plan_windows` using a linear search over a list."""
    pending = sorted(lengths, reverse=True)
    windows = []
    for smaller_size, size in reversed(list(pairwise((0, *context_sizes)))):
        while pending and max(pending) > smaller_size:
            window = []
            for lower_bound in (smaller_size, 0):
                while candidates := [
                    n for n in pending if lower_bound < n <= size - sum(window)
                ]:
                    gap = size - sum(window)
                    paired = [
                        n for n in candidates if pending.count(gap - n) > (2 * n == gap)
                    ]
                    window.append(
                        max(candidates if gap in candidates or not paired else paired)
                    )
                    pending.remove(window[-1])
            if pending and (gap := size - sum(window)):
                pending[pending.index(min(pending))] -= gap
                window.append(gap)
            windows.append((size if sum(window) == size else context_sizes[-1], window))
    return windows


@deterministic_settings
@given(st.lists(st.integers(1, 256) | st.integers(1, 20), min_size=1))
def test_layout_matches_reference_packer(lengths):
    assert sorted(packed_layout(lengths)) == sorted(reference_layout(lengths))


def test_assigns_documents_to_tiers_and_fills_gaps_with_shorter_ones():
    assert packed_layout([200, 150, 106, 56, 50, 14, 9, 7]) == [
        (256, [200, 56]),
        (256, [150, 106]),
        (64, [50, 14]),
        (16, [9, 7]),
    ]


def test_splits_document_only_when_none_fits_gap():
    assert packed_layout([250, 22]) == [(256, [250, 6]), (16, [16])]
    assert packed_layout([3]) == [(256, [3])]


@deterministic_settings
@given(st.lists(st.integers(1, 256), min_size=1))
def test_packs_every_token_once_with_at_most_one_partial_window(lengths):
    windows = list(plan_windows(lengths, SMALL_SETTINGS))
    pieces = (piece for window in windows for piece in window.pieces)
    positions = sorted(
        (row, start + i) for row, start, length in pieces for i in range(length)
    )
    assert positions == [
        (row, i) for row, length in enumerate(lengths) for i in range(length)
    ]
    gaps = [size - sum(pieces) for size, pieces in packed_layout(lengths)]
    assert min(gaps) >= 0 and np.count_nonzero(gaps) <= 1


def test_each_step_has_one_tier_and_balanced_sequence_costs():
    rng = random.Random(1)
    lengths = [min(256, int(rng.lognormvariate(3.3, 1)) + 1) for _ in range(5000)]
    windows = list(plan_windows(lengths, SMALL_SETTINGS))
    costs = defaultdict(list)
    for window in windows:
        costs[window.step, window.context_size].append(
            sum(p.length**2 for p in window.pieces)
        )
    assert len(costs) == len({step for step, _ in costs})
    assert (
        sum(len(step_costs) * size != 512 for (_, size), step_costs in costs.items())
        <= 3
    )
    assert (
        np.mean([max(step_costs) / min(step_costs) for step_costs in costs.values()])
        < 1.05
    )
    assert sum(len(window.pieces) for window in windows) < 1.1 * len(lengths)


def test_edge_case_rows_round_trip_through_sequences(spark, vocabulary):
    df = documents(spark, EDGE_CASE_ROWS, "start", "length", "key", "shard")
    sequences = pack_documents(df, vocabulary, SMALL_SETTINGS).collect()
    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        bounds = [0, *accumulate(piece.length for piece in sequence.pieces)]
        assert [piece.offset for piece in sequence.pieces] + [
            sequence.n_tokens
        ] == bounds
        for piece, (start, end) in zip(sequence.pieces, pairwise(bounds)):
            indexed_tokens = enumerate(ids[start:end], piece.start)
            actual.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in indexed_tokens
            )
    encoded = reference_token_ids(
        load_reference_tokenizer(WORD_TOKENIZER), (text for _, text in EDGE_CASE_ROWS)
    )
    assert actual == Counter(
        (doc_id, len(ids) + 1, *token)
        for (doc_id, _), ids in zip(EDGE_CASE_ROWS, encoded)
        for token in enumerate([*ids, 2])
    )
    shards = {sequence.sequence_id >> SEQUENCE_NUMBER_BITS for sequence in sequences}
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert 1 < len(shards) >= sum(row.n_tokens < row.context_size for row in sequences)


def test_layout_is_independent_of_row_order_and_partitioning(spark, vocabulary):
    rows = [(doc_id, random_text(doc_id, doc_id % 90)) for doc_id in range(800)]
    dfs = documents(spark, rows), documents(spark, rows[::-1]).repartition(7)
    baseline, shuffled = (
        sorted(pack_documents(df, vocabulary, SMALL_SETTINGS).collect()) for df in dfs
    )
    assert baseline == shuffled


def test_heavily_duplicated_row_does_not_skew_shards(spark, vocabulary):
    packed_df = pack_documents(
        documents(spark, [(1, random_text(1, 20))] * 4000), vocabulary, SMALL_SETTINGS
    )
    shard_sizes = Counter()
    for sequence_id, n_tokens in packed_df.select("sequence_id", "n_tokens").collect():
        shard_sizes[sequence_id >> SEQUENCE_NUMBER_BITS] += n_tokens
    assert (
        len(shard_sizes) > 3
        and max(shard_sizes.values()) < 1.2 * SMALL_SETTINGS.shard_tokens
    )


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert not pack_documents(
        documents(spark, []), vocabulary, SMALL_SETTINGS
    ).collect()


def test_context_sizes_must_be_ascending():
    with pytest.raises(ValueError, match="rising"):
        PackingSettings(end_id=2, context_sizes=(64, 16))
