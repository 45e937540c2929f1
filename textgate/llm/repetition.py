"""Repetition quality filters based on a word-level suffix array.

Suffixes with a common prefix are adjacent in the suffix array, so each longest common prefix (LCP)
interval is a repeated passage. The deepest interval containing a suffix gives the longest repeat
starting at that word. The repeat is maximal unless it is a suffix of the one starting a word
earlier. The rules limit both the fraction of text covered by maximal repeats and their length.

Words are split on ASCII whitespace and compared by 64-bit hash, without normalization.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit, regexp_count, size, split

from textgate.llm.arrays import (
    hash_spans,
    mix64,
    is_run_start,
    segment_ids,
    make_struct_array,
    segment_sums,
    unpack_binary,
    word_spans,
)
from textgate.llm.columns import map_texts, sanitized_text, with_struct_fields

SYMBOL = r"[#*$%&|<>]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
METRICS_SCHEMA = """
    n_words long, word_chars long, n_repeat_words long, covered_words long, longest_repeat long,
    repeat_spans array<struct<start: long, length: long>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet. Every occurrence of a repeat counts, including the first.

    Attributes:
        min_words: Minimum word count.
        passage_words: Minimum length for a repeat to count as a repeated passage.
        max_passage_percent: Maximum percentage of words covered by repeated passages.
        phrase_words: Minimum length for a repeat to count at all. Catches short repeated phrases.
        max_covered_percent: Maximum percentage of words covered by all repeats.
        max_repeat_words: Maximum length of a single repeat.
    """

    min_words: int = 20
    passage_words: int = 8
    max_passage_percent: int = 30
    phrase_words: int = 4
    max_covered_percent: int = 50
    max_repeat_words: int = 500

    def __post_init__(self) -> None:
        if min(self.phrase_words, self.passage_words) < 1:
            raise ValueError("A repeat has at least one word")


def with_repetition_metrics(
    documents: DataFrame, text: str = "text", rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and quality flags, computed over each full text without a shuffle.

    Null or empty text scores 0 on every metric and fails the filter. Adds these columns:

    * `n_words`, `word_chars` (code points in words), `n_symbols` (characters in `#*$%&|<>`) and
      `n_dup_lines` (non-blank lines that duplicate an earlier line);
    * `n_repeat_words` and `covered_words`, the word counts in repeated passages and in all repeats;
    * `longest_repeat`, in words, and `repeat_spans`, the covered spans with 0-based word offsets;
    * `base_failed` (too few words, or too many in repeated passages) and `kept` (passes all rules).
    """
    texts = sanitized_text(documents, text)
    repeat_metrics = map_texts(
        texts, lambda chunk: measure_repeats(chunk, rules), METRICS_SCHEMA
    )
    surface_metrics = {
        "n_symbols": regexp_count(texts, lit(SYMBOL)).cast("long"),
        "n_dup_lines": _count_duplicate_lines(texts).cast("long"),
    }
    base_failed = (col("n_words") < rules.min_words) | _exceeds_word_percent(
        "n_repeat_words", rules.max_passage_percent
    )
    is_repetitive = _exceeds_word_percent(
        "covered_words", rules.max_covered_percent
    ) | (col("longest_repeat") > rules.max_repeat_words)
    metrics_df = with_struct_fields(
        documents.withColumns(surface_metrics), repeat_metrics
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    )


def _exceeds_word_percent(count_col: str, percent: int) -> Column:
    return 100 * col(count_col) > percent * col("n_words")


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return size(lines) - size(array_distinct(lines))


def measure_repeats(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    """Compute word counts and repetition metrics for a chunk of texts using one suffix array."""
    content, byte_bounds = unpack_binary(texts)
    word_starts, word_ends, bounds = word_spans(content, byte_bounds)
    # Salt each word hash with its text's index so that repeats never match across texts.
    word_hashes = hash_spans(content, word_starts, word_ends) ^ mix64(
        segment_ids(bounds).view(np.uint64)
    )
    repeat_starts, repeat_lengths = _maximal_repeats(word_hashes, bounds)

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat,
        segment_ids(np.searchsorted(repeat_starts, bounds)),
        repeat_lengths,
    )
    _, passage_sizes, passage_bounds = _merge_repeat_spans(
        repeat_starts, repeat_lengths, rules.passage_words, bounds
    )
    span_starts, span_sizes, span_bounds = _merge_repeat_spans(
        repeat_starts, repeat_lengths, rules.phrase_words, bounds
    )
    spans = make_struct_array(
        start=span_starts - bounds[segment_ids(span_bounds)], length=span_sizes
    )
    continuation_bytes = np.flatnonzero(content & 0xC0 == 0x80)
    return make_struct_array(
        n_words=np.diff(bounds),
        word_chars=segment_sums(word_ends - word_starts, bounds)
        - np.diff(continuation_bytes.searchsorted(byte_bounds)),
        n_repeat_words=segment_sums(passage_sizes, passage_bounds),
        covered_words=segment_sums(span_sizes, span_bounds),
        longest_repeat=longest_repeat,
        repeat_spans=pa.ListArray.from_arrays(span_bounds, spans),
    )


def _maximal_repeats(
    word_hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each repeat occurrence not contained in another."""
    suffix_array, ranks = _suffix_array(word_hashes, bounds)
    lcp = np.pad(_lcp_array(suffix_array, ranks), 1)
    max_lcp = np.empty(len(suffix_array), np.int64)
    max_lcp[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    max_lcp = np.delete(max_lcp, bounds[1:] + np.arange(len(bounds) - 1))
    starts = np.flatnonzero((max_lcp > 0) & (max_lcp >= np.roll(max_lcp, 1)))
    return starts, max_lcp[starts]


def _suffix_array(
    word_hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling, after appending a unique sentinel to each text.

    Each pass sorts only the suffixes that are still tied. Returns the suffix array and one rank
    array per level, where suffixes have equal ranks if they share their first `2**level` words.
    """
    symbols = np.insert(word_hashes, bounds[1:], np.arange(len(bounds) - 1))
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    tied = np.arange(len(suffix_array))
    rank = np.empty(len(suffix_array), np.int32)
    ranks = []
    while True:
        is_group_start = is_run_start(keys)
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        if not len(tied):
            return suffix_array, ranks
        suffixes = suffix_array[tied]
        keys = rank[suffixes].astype(np.int64) << 32 | rank[suffixes + 2 ** len(ranks)]
        ranks.append(rank.copy())
        key_order = np.argsort(keys)
        suffix_array[tied], keys = suffixes[key_order], keys[key_order]


def _lcp_array(suffix_array: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Compute the LCP length in words of each adjacent suffix pair, using binary lifting."""
    lcp = np.zeros(len(suffix_array) - 1, np.int64)
    matching_pairs = [np.arange(len(lcp))]
    for rank in ranks:
        pairs = matching_pairs[-1]
        matching_pairs.append(
            pairs[rank[suffix_array[pairs]] == rank[suffix_array[pairs + 1]]].astype(
                np.int32
            )
        )
    for level in reversed(range(len(ranks))):
        rank = ranks[level]
        pairs = matching_pairs[level + 1]
        offsets = lcp[pairs]
        lcp[
            pairs[
                rank[suffix_array[pairs] + offsets]
                == rank[suffix_array[pairs + 1] + offsets]
            ]
        ] += (2**level)
    return lcp


def _merge_repeat_spans(
    repeat_starts: np.ndarray, lengths: np.ndarray, min_length: int, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent repeats of at least `min_length` words.

    Returns the starts and lengths of the merged spans, and each text's bounds in those arrays.
    """
    starts = repeat_starts[lengths >= min_length]
    ends = (repeat_starts + lengths)[lengths >= min_length]
    is_span_start = is_run_start(np.searchsorted(bounds, starts, "right")) | (
        starts > np.roll(ends, 1)
    )
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    return starts, ends - starts, np.searchsorted(starts, bounds)
