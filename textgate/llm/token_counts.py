"""Exact token counts using a two-tier map-side lookup.

The token count of a text is the sum of the token counts of its pre-tokens. The first tier is a
broadcast hash table of token counts for frequent pre-tokens. The second is a per-worker cache.
A pre-token is encoded only if it misses both tiers, and pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textgate.llm.arrays import (
    HashTable,
    iter_text_chunks,
    make_struct_array,
    segment_sums,
)
from textgate.llm.bpe import MAX_CACHED_PRETOKENS, BpeMerger
from textgate.llm.columns import (
    WorkerSingleton,
    map_texts,
    sanitized_text,
    with_struct_fields,
)
from textgate.llm.pretokens import PreTokens, PreTokenizer
from textgate.llm.vocabulary import Vocabulary

TABLE_ENTRIES = 1 << 17
SAMPLE_ROWS = 5_000


def with_token_counts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    frequent: HashTable | None = None,
) -> DataFrame:
    """Add `n_tokens`, `n_pretokens` and `n_frequent` (pre-tokens found in the broadcast table).

    `n_tokens` matches the `tokenizers` library's count without added special tokens; a special
    token that appears in the text counts as one. All three counts are 0 for null or empty text.

    Args:
        documents: The input DataFrame.
        vocabulary: The tokenizer vocabulary.
        text_col: The name of the text column.
        frequent: The lookup table from `build_frequent_pretoken_table`, built with the same
            vocabulary. Built from `documents` by default. It affects speed, never `n_tokens`.
    """
    if frequent is None:
        frequent = build_frequent_pretoken_table(documents, vocabulary, text_col)
    counter = WorkerSingleton(
        documents.sparkSession, lambda: TokenCounter(vocabulary, frequent)
    )
    counts = map_texts(
        sanitized_text(documents, text_col),
        lambda chunk: counter.get().count(chunk),
        "n_tokens long, n_pretokens long, n_frequent long",
    )
    return with_struct_fields(documents, counts)


def build_frequent_pretoken_table(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    entries: int = TABLE_ENTRIES,
    sample_rows: int = SAMPLE_ROWS,
) -> HashTable:
    """Build a lookup table of token counts for the `entries` most frequent pre-tokens.

    Frequencies come from a sample of at most `sample_rows` documents. The table uses under 100
    bytes per entry regardless of the corpus, or 6 MB by default.
    """

    def select_top_pretokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pretokenizer = PreTokenizer(vocabulary)
        merger = BpeMerger(vocabulary)
        partial_counts = [
            _count_pretokens(pretokenizer.split(chunk), merger)
            for batch in batches
            for chunk in iter_text_chunks(batch["text"])
        ]
        if partial_counts:
            grouped = pa.concat_tables(partial_counts).group_by(["key", "tokens"])
            ranked = grouped.aggregate([("seen", "sum")]).sort_by(
                [("seen_sum", "descending"), ("key", "ascending")]
            )
            yield from ranked.select(["key", "tokens"])[:entries].to_batches()

    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sample_df = documents.sample(fraction, seed=0).select(
        sanitized_text(documents, text_col).alias("text")
    )
    top_df = (
        sample_df.limit(sample_rows)
        .coalesce(1)
        .mapInArrow(select_top_pretokens, "key long, tokens long")
    )
    table = top_df.toArrow()
    return HashTable.of(
        table["key"].to_numpy().view(np.uint64), table["tokens"].to_numpy()
    )


def _count_pretokens(pretokens: PreTokens, merger: BpeMerger) -> pa.Table:
    keys, first_indices, frequencies = np.unique(
        pretokens.keys, return_index=True, return_counts=True
    )
    _, token_counts = merger.merge(pretokens, first_indices)
    return pa.table(
        {"key": keys.view(np.int64), "tokens": token_counts, "seen": frequencies}
    )


class TokenCounter:
    """Per-worker token counter backed by the broadcast lookup table and a local cache."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        frequent: HashTable,
        cached_pretokens: int = MAX_CACHED_PRETOKENS,
    ) -> None:
        self._splitter = PreTokenizer(vocabulary)
        self._merger = BpeMerger(vocabulary)
        self._frequent = frequent
        self._cache = HashTable(cached_pretokens)

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Compute the `with_token_counts` columns for a chunk of texts."""
        if self._cache.size == self._cache.capacity:
            self._cache.clear()
        pretokens = self._splitter.split(texts)
        token_counts = self._frequent.get(pretokens.keys)
        rare_indices = np.flatnonzero(token_counts < 0)
        token_counts[rare_indices] = self._cache.get_or_compute(
            pretokens.keys[rare_indices],
            lambda misses: self._merger.merge(pretokens, rare_indices[misses])[1],
        )
        return make_struct_array(
            n_tokens=segment_sums(token_counts, pretokens.bounds)
            + np.diff(pretokens.special_bounds),
            n_pretokens=np.diff(pretokens.bounds),
            n_frequent=np.diff(
                pretokens.bounds - np.searchsorted(rare_indices, pretokens.bounds)
            ),
        )
