"""Character n-gram TF-IDF vectors for a batch of normalized texts.

A vector takes about thirty times the space of its text. Tasks therefore receive texts and
rebuild the vectors, which is no slower than shuffling them would be.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

GRAM_SIZES = (3, 4, 5)
CACHE_CHARACTERS = 30_000
BATCH_CHARACTERS = 500_000
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batch = pa.Table | pa.RecordBatch


class SparseVectors(NamedTuple):
    """L2-normalized sparse rows. Each row's entries are sorted from rarest to most common n-gram.

    Attributes:
        starts: The offset of each row's first entry, followed by the total number of entries.
        rows, columns, weights: The row index, column index and weight of each entry.
        grams: The 64-bit hash of each column's n-gram.
    """

    starts: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    grams: np.ndarray

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.starts) - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixing function to unsigned 64-bit values."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's input into batches whose vectors fit comfortably in memory."""
    for batch in batches:
        yield from split_batch(batch, BATCH_CHARACTERS)


def split_batch(batch: Batch, target_chars: int) -> Iterator[Batch]:
    """Split a batch into chunks of whole texts with about `target_chars` characters each."""
    sizes = batch["size"].to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // target_chars
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, length in zip(starts, np.diff(starts, append=len(sizes))):
        yield batch.slice(start, length)


def distinct_grams(batch: Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows and columns of the distinct (text, n-gram) pairs, and each column's hash."""
    rows, hashes = _gram_hashes(batch["text"].to_pylist())
    columns, grams = pd.factorize(hashes)
    rows, columns, _ = _count_cells(rows, columns)
    return rows, columns, grams


def vectorize(batch: Batch, common_idf: pd.Series) -> SparseVectors:
    """Compute the L2-normalized TF-IDF vector of each text.

    Args:
        batch: Has `text` and `size` columns. If the vocabulary was too large to broadcast in full,
            `rare` lists the (gram, idf) entries that each text needs beyond the common ones.
        common_idf: IDF indexed by n-gram hash, rarest first.
    """
    rare_idf = _rare_idf(batch)
    idf = np.concatenate([rare_idf.to_numpy(), common_idf.to_numpy()])
    word_index = _WordIndex(batch, common_idf, rare_idf)
    parts = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    row_offset = 0
    for chunk in split_batch(batch, CACHE_CHARACTERS):
        rows, columns, counts = _count_cells(
            *word_index.grams_of(row_offset, row_offset + chunk.num_rows)
        )
        weights = counts * idf[columns]
        weights /= np.sqrt(np.bincount(rows, weights * weights))[rows]
        parts.append((rows + row_offset, columns, weights))
        row_offset += chunk.num_rows
    rows, columns, weights = (np.concatenate(arrays) for arrays in zip(*parts))
    starts = np.searchsorted(rows, np.arange(row_offset + 1))
    return SparseVectors(
        starts,
        rows,
        columns,
        weights,
        np.concatenate([rare_idf.index, common_idf.index]),
    )


class _WordIndex:
    """Dictionary-encoded words of a batch, so each distinct word's n-grams are looked up once."""

    def __init__(
        self, batch: Batch, common_idf: pd.Series, rare_idf: pd.Series
    ) -> None:
        word_lists = pc.split_pattern(pa.table(batch)["text"].combine_chunks(), " ")
        encoded = word_lists.flatten().dictionary_encode()
        self.text_starts = word_lists.offsets.to_numpy()
        self.words = encoded.indices.to_numpy()
        self.columns, self.lengths = word_columns(
            encoded.dictionary, common_idf, rare_idf
        )
        self.starts = np.cumsum(self.lengths) - self.lengths

    def grams_of(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row (relative to `start`) and column of each known n-gram in a text range."""
        offsets = self.text_starts[start : stop + 1]
        words = self.words[offsets[0] : offsets[-1]]
        rows = np.repeat(np.arange(stop - start), np.diff(offsets))
        lengths = self.lengths[words]
        return (
            np.repeat(rows, lengths),
            self.columns[concat_ranges(self.starts[words], lengths)],
        )


def word_columns(
    words: pa.Array, common_idf: pd.Series, rare_idf: pd.Series
) -> list[np.ndarray]:
    """Return the columns of in-vocabulary n-grams, grouped by word, and the count per word."""
    table = pa.table({"text": words, "size": pc.utf8_length(words)})
    parts = [
        _look_up_gram_columns(chunk, common_idf, rare_idf)
        for chunk in split_batch(table, CACHE_CHARACTERS)
    ]
    return [np.concatenate(arrays) for arrays in zip(np.zeros((2, 0), int), *parts)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `lengths`."""
    indices = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def resolve_gram_hashes(batch: Batch, hashes: np.ndarray) -> pa.Array:
    """Map hashes back to their n-gram strings. The hashes must come from this batch's texts."""
    joined_text = _join_with_padding(batch["text"].to_pylist())
    known_hashes, gram_strings = [], []
    for size, positions, gram_hashes in _scan_grams(joined_text):
        is_first = ~pd.Index(gram_hashes).duplicated()
        known_hashes.append(gram_hashes[is_first])
        gram_strings += [
            joined_text[pos : pos + size] for pos in positions[is_first].tolist()
        ]
    indices = pd.Index(np.concatenate(known_hashes)).get_indexer(hashes)
    return pa.array(gram_strings, pa.string()).take(indices)


def _join_with_padding(texts: list[str]) -> str:
    """Concatenate the texts so that every word has a single space on each side."""
    return f" {' '.join(texts)} "


def _scan_grams(text: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram size with the positions and hashes of the n-grams of that size."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    in_word = code_points != ord(" ")
    hashes = mix64(mix64(code_points)[:-1] ^ code_points[1:])
    no_inner_space = np.ones(len(hashes), bool)
    for size in GRAM_SIZES:
        hashes = mix64(hashes[:-1] ^ code_points[size - 1 :])
        no_inner_space = no_inner_space[:-1] & in_word[size - 2 : -1]
        positions = np.flatnonzero(no_inner_space)
        yield size, positions, hashes[positions].view(np.int64)


def _gram_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every n-gram."""
    row_by_position = np.repeat(
        np.arange(len(texts)), [len(text) + 1 for text in texts]
    )
    _, positions, hashes = zip(*_scan_grams(_join_with_padding(texts)))
    return row_by_position[np.concatenate(positions)], np.concatenate(hashes)


def _look_up_gram_columns(
    batch: Batch, common_idf: pd.Series, rare_idf: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns of in-vocabulary n-grams, grouped by text, and the count per text."""
    rows, hashes = _gram_hashes(batch["text"].to_pylist())
    columns = common_idf.index.get_indexer(hashes)
    is_missing = columns < 0
    columns += len(rare_idf)
    columns[is_missing] = rare_idf.index.get_indexer(hashes[is_missing])
    rows = rows[columns >= 0]
    columns = columns[columns >= 0]
    return columns[np.argsort(rows, kind="stable")], np.bincount(
        rows, minlength=batch.num_rows
    )


def _count_cells(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, column) pairs in sorted order, with their counts."""
    column_bits = int(columns.max(initial=0)).bit_length()
    keys = rows << column_bits | columns
    downcast_keys = keys.astype(np.uint32) if keys.max(initial=0) < 2**32 else keys
    keys, counts = np.unique(downcast_keys, return_counts=True)
    keys = keys.astype(np.int64)
    return keys >> column_bits, keys & (2**column_bits - 1), counts


def _rare_idf(batch: Batch) -> pd.Series:
    if "rare" not in batch.schema.names:
        return pd.Series([], index=np.empty(0, np.int64), dtype=float)
    entries = pc.list_flatten(batch["rare"])
    grams, first_idx = np.unique(
        pc.struct_field(entries, "gram").to_numpy(), return_index=True
    )
    return sort_by_rarity(grams, pc.struct_field(entries, "idf").to_numpy()[first_idx])


def sort_by_rarity(grams: np.ndarray, idf: np.ndarray) -> pd.Series:
    """Return IDF by n-gram hash, rarest first. Ties break by hash so all tasks use one order."""
    order = np.lexsort((grams, -idf))
    return pd.Series(idf[order], index=grams[order])
