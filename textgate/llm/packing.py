"""Hierarchical packing of documents into training sequences of several lengths.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Documents are tokenized, split at the
maximum context size and hash-partitioned into shards of bounded size. Within a shard:

1. Each piece is assigned to the tier with the smallest context size that fits it.
2. Starting from the largest tier, each tier's pieces are packed into its windows, longest first.
3. Remaining space in a window is filled from smaller tiers. A piece is split only if none fits.
4. Each tier's sequences are grouped into steps by attention cost, to balance load across devices.

As a result, every sequence except the last one in a shard is exactly full.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from textgate.errors import require_columns
from textgate.llm.arrays import (
    sizes_to_bounds,
    segment_ids,
    pack_binary,
    concat_ranges,
    make_struct_array,
    unpack_binary,
)
from textgate.llm.bpe import Encoder
from textgate.llm.columns import WorkerSingleton, map_texts, sanitized_text
from textgate.llm.vocabulary import Vocabulary
from textgate.operators.joins import MAX_SALTED_KEYS
from textgate.session import get_task_count
from textgate.sources.scratch import MaterializedTable, materialize

SEQUENCE_SCHEMA = """
    sequence_id long, step_id long, context_size long, n_tokens long, attention_cost long,
    token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""
# Number of low bits of a sequence or step ID that hold its index within the shard.
SEQUENCE_NUMBER_BITS = 32
MAX_TASK_WAVES = 8


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing.

    Attributes:
        end_id: End-of-document token ID, appended to every document.
        context_sizes: Context window size of each tier, in ascending order.
        step_tokens: Tokens per training step. All sequences in a step come from the same tier.
        shard_tokens: Approximate number of tokens that a task packs at a time.
    """

    end_id: int
    context_sizes: tuple[int, ...] = (512, 1024, 2048, 4096)
    step_tokens: int = 32_768
    shard_tokens: int = 4_000_000

    def __post_init__(self) -> None:
        sizes = list(self.context_sizes)
        if not sizes or sizes[0] < 1 or sizes != sorted(set(sizes)):
            raise ValueError("The context sizes must be positive and rising")
        if min(self.step_tokens, self.shard_tokens) < sizes[-1] or self.end_id < 0:
            raise ValueError(
                "Steps and shards must hold the longest context, and ids be positive"
            )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    settings: PackingSettings,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Tokenize and pack documents, placing each token in exactly one piece of one sequence.

    A null or empty text yields only the end-of-document token. Rows with a null or duplicate
    document ID are packed like any other. The result is independent of row order and partitioning,
    unless duplicates of a single row would fill a large part of a shard.

    Returns:
        One row per sequence: `sequence_id`, `step_id`, the `context_size` to pad it to, `n_tokens`,
        `attention_cost` (the sum of its squared piece lengths), `token_ids` (little-endian unsigned
        32-bit) and `pieces`. Each piece has a `doc_id`, its `start` position in the document, its
        `length`, the document's token count `doc_tokens` and its `offset` in the sequence.
    """
    require_columns(documents, doc_id)
    encoder = WorkerSingleton(documents.sparkSession, lambda: Encoder(vocabulary))
    token_dtype = np.min_scalar_type(max(len(vocabulary.token_bytes), settings.end_id))
    pieces_col = map_texts(
        sanitized_text(documents, text),
        lambda chunk: _split_into_pieces(
            encoder.get().encode(chunk), settings, token_dtype
        ),
        "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>",
    )
    pieces_df = documents.select(
        col(doc_id).cast("long").alias("doc_id"), pieces_col.alias("cut")
    )
    keyed_df = pieces_df.select("doc_id", inline("cut")).withColumns(
        {
            "key": xxhash64("doc_id", "start", "ids"),
            "serial": monotonically_increasing_id(),
        }
    )
    materialized = materialize(keyed_df, "pieces", tokens=F.sum("length"))
    return (
        _assign_shards(materialized, settings.shard_tokens)
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, settings, token_dtype), SEQUENCE_SCHEMA
        )
    )


def _split_into_pieces(
    encoded: pa.ListArray, settings: PackingSettings, token_dtype: np.dtype
) -> pa.ListArray:
    """Append the end token and split each document into maximum-size pieces plus a remainder."""
    max_context = settings.context_sizes[-1]
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(
        encoded.values.to_numpy().astype(token_dtype), offsets[1:], settings.end_id
    )
    doc_lengths = np.diff(offsets) + 1
    piece_bounds = sizes_to_bounds(-(-doc_lengths // max_context))
    doc_idx = segment_ids(piece_bounds)
    start = (np.arange(len(doc_idx)) - piece_bounds[doc_idx]) * max_context
    length = np.minimum(doc_lengths[doc_idx] - start, max_context)
    pieces = make_struct_array(
        start=start,
        length=length,
        doc_tokens=doc_lengths[doc_idx],
        ids=pack_binary(token_ids, sizes_to_bounds(length)),
    )
    return pa.ListArray.from_arrays(piece_bounds, pieces)


def _assign_shards(pieces: MaterializedTable, shard_tokens: int) -> DataFrame:
    """Hash pieces into shards by key, then assign shards to tasks round-robin to balance load.

    Keys with enough duplicate rows to skew a shard are salted.
    """
    skewed_keys_df = (
        pieces.frame.groupBy("key")
        .agg((F.sum("length") - F.max("length")).alias("repeated"))
        .filter(col("repeated") > shard_tokens / 4)
        .orderBy(desc("repeated"), "key")
        .limit(MAX_SALTED_KEYS)
    )
    salt = when(col("repeated").isNotNull(), col("serial"))
    num_shards = max(1, math.ceil(pieces.totals["tokens"] / shard_tokens))
    num_partitions = min(
        num_shards, MAX_TASK_WAVES * get_task_count(pieces.frame.sparkSession)
    )
    return (
        pieces.frame.join(broadcast(skewed_keys_df), "key", "left")
        .withColumn("shard", pmod(xxhash64("key", salt), lit(num_shards)).cast("int"))
        .drop("repeated", "serial")
        .repartitionById(num_partitions, "shard")
    )


class Piece(NamedTuple):
    """A slice of `length` tokens from one row of a shard, starting at offset `skipped`."""

    row: int
    skipped: int
    length: int


class Window(NamedTuple):
    """The planned layout of one sequence."""

    step: int
    context_size: int
    pieces: list[Piece]


def plan_windows(lengths: list[int], settings: PackingSettings) -> Iterator[Window]:
    """Pack pieces of the given lengths into windows, yielded by tier and then by step."""
    sizes = settings.context_sizes
    pool = _PiecePool(lengths, sizes[-1])
    tiers: dict[int, list[list[Piece]]] = defaultdict(list)
    for size, lower_tier_size in reversed(list(zip(sizes, (0, *sizes)))):
        while pool.longest_within(size) > lower_tier_size:
            pieces = pool.take_whole(size, longer_than=lower_tier_size)
            pieces += pool.take_whole(size - _total_tokens(pieces), longer_than=0)
            pieces += pool.take_cut(size - _total_tokens(pieces))
            tiers[size if _total_tokens(pieces) == size else sizes[-1]].append(pieces)
    step = 0
    for size, sequences in tiers.items():
        sequences.sort(key=_attention_cost, reverse=True)
        sequences_per_step = settings.step_tokens // size
        for idx, pieces in enumerate(sequences):
            yield Window(step + idx // sequences_per_step, size, pieces)
        step += math.ceil(len(sequences) / sequences_per_step)


class _PiecePool:
    """Pieces not yet assigned to a window, bucketed by length."""

    def __init__(self, lengths: list[int], max_length: int) -> None:
        self._by_length: list[list[Piece]] = [[] for _ in range(max_length + 1)]
        self._present = bytearray(max_length + 1)
        for row, length in enumerate(lengths):
            self._put(Piece(row, 0, length))

    def longest_within(self, capacity: int) -> int:
        """Return the length of the longest piece that fits in `capacity`, or -1 if none does."""
        return self._present.rfind(True, 0, capacity + 1)

    def take_whole(self, capacity: int, longer_than: int) -> list[Piece]:
        """Greedily remove and return whole pieces longer than `longer_than`, longest first.

        Prefers a piece that can be paired with another to fill the remaining capacity exactly.
        """
        selected = []
        while (length := self.longest_within(capacity)) > longer_than:
            if (
                length < capacity
                and (paired_length := self._longer_of_exact_pair(capacity))
                > longer_than
            ):
                length = paired_length
            selected.append(self._take(length))
            capacity -= length
        return selected

    def take_cut(self, capacity: int) -> list[Piece]:
        """Split the shortest piece to fill a gap that no whole piece fits.

        Returns the prefix and leaves the remainder in the pool.
        """
        length = self._present.find(True)
        if not capacity or length < 0:
            return []
        row, offset, _ = self._take(length)
        self._put(Piece(row, offset + capacity, length - capacity))
        return [Piece(row, offset, capacity)]

    def _longer_of_exact_pair(self, capacity: int) -> int:
        present = np.frombuffer(self._present, bool, capacity + 1)
        length = (present & present[::-1]).tobytes().rfind(True)
        return (
            -1
            if 2 * length == capacity and len(self._by_length[length]) < 2
            else length
        )

    def _put(self, piece: Piece) -> None:
        self._by_length[piece.length].append(piece)
        self._present[piece.length] = True

    def _take(self, length: int) -> Piece:
        self._present[length] = len(self._by_length[length]) > 1
        return self._by_length[length].pop()


def _total_tokens(pieces: list[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def _attention_cost(pieces: list[Piece]) -> int:
    return sum(piece.length**2 for piece in pieces)


def _pack_shard(
    shard: pa.Table, settings: PackingSettings, token_dtype: np.dtype
) -> pa.Table:
    shard = shard.sort_by([("key", "ascending"), ("doc_tokens", "ascending")])
    steps, context_sizes, sequences = zip(
        *plan_windows(shard["length"].to_pylist(), settings)
    )
    rows, row_offsets, lengths = np.array(
        [piece for pieces in sequences for piece in pieces]
    ).T
    piece_bounds = sizes_to_bounds([len(pieces) for pieces in sequences])
    token_bounds = sizes_to_bounds(lengths)
    sequence_bounds = token_bounds[piece_bounds]

    content, row_bounds = unpack_binary(shard["ids"].combine_chunks())
    token_ids = content.view(token_dtype)[
        concat_ranges(row_bounds[rows] // token_dtype.itemsize + row_offsets, lengths)
    ]
    pieces = make_struct_array(
        doc_id=shard["doc_id"].combine_chunks().take(rows),
        start=shard["start"].to_numpy()[rows] + row_offsets,
        length=lengths,
        doc_tokens=shard["doc_tokens"].to_numpy()[rows],
        offset=token_bounds[:-1] - sequence_bounds[segment_ids(piece_bounds)],
    )
    base_id = shard["shard"][0].as_py() << SEQUENCE_NUMBER_BITS
    return pa.table(
        {
            "sequence_id": base_id + np.arange(len(sequences)),
            "step_id": base_id + np.array(steps),
            "context_size": context_sizes,
            "n_tokens": np.diff(sequence_bounds),
            "attention_cost": list(map(_attention_cost, sequences)),
            "token_ids": pack_binary(token_ids.astype("<u4"), sequence_bounds),
            "pieces": pa.ListArray.from_arrays(piece_bounds, pieces),
        }
    )
