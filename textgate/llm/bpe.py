"""BPE encoding and decoding using contiguous rank arrays.

A short word is stored as a row of symbols and a row of merge ranks, one per adjacent pair. Each step
finds the lowest rank, merges that pair and recomputes the neighboring ranks. Steps are vectorized:
all words with the same number of symbols are processed as one matrix.

Token ids match the `tokenizers` library with `add_special_tokens=False`. Special tokens that appear
in a text are encoded as their own ids. A null or empty text produces no ids.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from textgate.errors import require_columns
from textgate.llm.arrays import (
    HashTable,
    sizes_to_bounds,
    pack_binary,
    concat_ranges,
    make_struct_array,
    segment_sums,
    unpack_binary,
)
from textgate.llm.columns import (
    WorkerSingleton,
    map_texts,
    sanitized_text,
    with_struct_fields,
)
from textgate.llm.pretokens import PreTokens, PreTokenizer
from textgate.llm.vocabulary import Vocabulary, pair_key

# Scanning is quadratic in word length, so words longer than this keep their ranks in a heap.
SHORT_WORD_BYTES = 256
# A worker clears its cache when the number of cached pre-tokens or ids hits these limits.
MAX_CACHED_PRETOKENS = 1 << 21
MAX_CACHED_IDS = 1 << 24
NO_MERGE = np.iinfo(np.int32).max
NO_ID = -1


def with_token_ids(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add a `token_ids` column with the encoding of each full text. Does not shuffle."""
    encoder = WorkerSingleton(documents.sparkSession, lambda: Encoder(vocabulary))
    texts = sanitized_text(documents, text_col)
    ids = map_texts(texts, lambda chunk: encoder.get().encode(chunk), "array<int>")
    return documents.withColumn("token_ids", ids)


def with_decoded_text(
    sequences: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the text of each token id array, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD. End-of-word markers, if the vocabulary has them, decode to spaces.
    """
    require_columns(sequences, ids_col)
    decoder = WorkerSingleton(sequences.sparkSession, lambda: Decoder(vocabulary))

    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return decoder.get().decode(batch)

    return sequences.withColumn("decoded", decode(ids_col))


def with_round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add `token_ids` and their `decoded` text in one UDF call, to show where a tokenizer is lossy."""
    codec = WorkerSingleton(
        documents.sparkSession, lambda: (Encoder(vocabulary), Decoder(vocabulary))
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec.get()
        ids = encoder.encode(texts)
        return make_struct_array(token_ids=ids, decoded=decoder.decode(ids))

    schema = "token_ids array<int>, decoded string"
    return with_struct_fields(
        documents,
        map_texts(sanitized_text(documents, text_col), encode_and_decode, schema),
    )


class BpeMerger:
    """Applies a vocabulary's merges to pre-tokens: lowest rank first, leftmost on a tie."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._ranks = vocabulary.rank_table()

    def merge(
        self, pretokens: PreTokens, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the pre-tokens at `indices`, and the count for each."""
        starts = pretokens.starts[indices]
        ends = pretokens.ends[indices]
        sizes = ends - starts
        bounds = sizes_to_bounds(sizes)
        ids = self._vocabulary.inner_ids[
            pretokens.content[concat_ranges(starts, sizes)]
        ]
        ids[bounds[1:] - 1] = self._vocabulary.final_ids[pretokens.content[ends - 1]]
        is_short = sizes <= SHORT_WORD_BYTES
        self._merge_short(ids, bounds[:-1][is_short], sizes[is_short])
        for word_index in np.flatnonzero(~is_short):
            span = slice(bounds[word_index], bounds[word_index + 1])
            ids[span] = self._merge_long(ids[span].tolist())
        return ids[ids != NO_ID], segment_sums(ids != NO_ID, bounds)

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply merges in place. Each step removes a matrix column and adds words of the new width."""
        max_width = sizes.max(initial=0)
        active_starts = np.zeros(0, np.int64)
        symbols = ranks = np.zeros((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_starts = starts[sizes == width]
            positions = new_starts[:, None] + np.arange(width)
            byte_ids, ids[positions] = ids[positions], NO_ID
            new_ranks = self._rank(byte_ids, np.roll(byte_ids, -1, axis=1))
            active_starts = np.concatenate([active_starts, new_starts])
            symbols = np.vstack([symbols, byte_ids])
            ranks = np.vstack([ranks, new_ranks])
            ranks[:, -1] = NO_MERGE

            best_pair = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(ranks)), best_pair] != NO_MERGE
            ids[active_starts[~can_merge, None] + np.arange(width)] = symbols[
                ~can_merge
            ]
            active_starts = active_starts[can_merge]
            symbols, ranks = self._delete_boundary(
                symbols[can_merge], ranks[can_merge], best_pair[can_merge]
            )

    def _delete_boundary(
        self, symbols: np.ndarray, ranks: np.ndarray, boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(symbols))
        width = symbols.shape[1] - 1
        symbols[rows, boundary] = self._vocabulary.merged_ids[ranks[rows, boundary]]
        keep_mask = np.ones(symbols.shape, bool)
        keep_mask[rows, boundary + 1] = False
        symbols, ranks = (
            matrix[keep_mask].reshape(len(rows), width) for matrix in (symbols, ranks)
        )
        for neighbor in (boundary - 1, boundary):
            in_bounds = (neighbor >= 0) & (neighbor < width - 1)
            valid_rows = rows[in_bounds]
            left = neighbor[in_bounds]
            ranks[valid_rows, left] = self._rank(
                symbols[valid_rows, left], symbols[valid_rows, left + 1]
            )
        return symbols, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._ranks.get(
            pair_key(left.astype(np.uint64), right.astype(np.uint64)).ravel()
        )
        return np.where(ranks < 0, NO_MERGE, ranks).reshape(left.shape)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        size = len(symbols)
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 1))

        def get_pair_rank(left: int) -> int:
            if left < 0 or next_index[left] == size:
                return NO_MERGE
            pair = pair_key(symbols[left], symbols[next_index[left]])
            return self._vocabulary.merge_ranks.get(pair, NO_MERGE)

        heap = sorted((get_pair_rank(left), left) for left in range(size))
        while heap[0][0] != NO_MERGE:
            rank, left = heapq.heappop(heap)
            if rank == get_pair_rank(left):
                right = next_index[left]
                symbols[left], symbols[right] = (
                    int(self._vocabulary.merged_ids[rank]),
                    NO_ID,
                )
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for neighbor in (prev_index[left], left):
                    heapq.heappush(heap, (get_pair_rank(neighbor), neighbor))
        return symbols


class Encoder:
    """A worker-side BPE encoder that caches the token ids of each distinct pre-token."""

    def __init__(
        self, vocabulary: Vocabulary, cached_pretokens: int = MAX_CACHED_PRETOKENS
    ) -> None:
        self._splitter = PreTokenizer(vocabulary)
        self._merger = BpeMerger(vocabulary)
        self._spans = HashTable(cached_pretokens, np.int64)
        self._ids = np.empty(MAX_CACHED_IDS, np.int32)
        self._used = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._spans.size == self._spans.capacity or self._used > MAX_CACHED_IDS:
            self._spans.clear()
            self._used = 0
        pretokens = self._splitter.split(texts)
        spans = self._spans.get_or_compute(
            pretokens.keys, lambda misses: self._learn(pretokens, misses)
        )
        counts = spans & 0xFFFFFFFF
        ids = self._ids[concat_ranges(spans >> 32, counts)]
        bounds = sizes_to_bounds(counts)
        if len(pretokens.special_ids):
            ids = np.insert(
                ids, bounds[pretokens.special_places], pretokens.special_ids
            )
        return pa.ListArray.from_arrays(
            bounds[pretokens.bounds] + pretokens.special_bounds, ids
        )

    def _learn(self, pretokens: PreTokens, indices: np.ndarray) -> np.ndarray:
        """Encode and cache new pre-tokens. Return each span packed as `start << 32 | count`."""
        ids, counts = self._merger.merge(pretokens, indices)
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.pad(self._ids, (0, self._used - len(self._ids)))
        self._ids[start : self._used] = ids
        return (start + sizes_to_bounds(counts)[:-1]) << 32 | counts


class Decoder:
    """Decodes arrays of token ids back into text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._unknown = len(vocabulary.token_bytes)
        self._bytes = pa.array([*vocabulary.token_bytes, b""], pa.large_binary())

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Return the decoded text of each token id array."""
        ids = sequences.flatten().fill_null(NO_ID).to_numpy()
        lookup_ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        content, token_bounds = unpack_binary(self._bytes.take(lookup_ids))
        counts = pc.list_value_length(sequences).fill_null(0).to_numpy()
        texts = pack_binary(content, token_bounds[sizes_to_bounds(counts)]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
