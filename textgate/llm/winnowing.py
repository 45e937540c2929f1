"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003) in pure Spark SQL.

A rolling hash is computed over token k-grams. The minimum hash in each sliding window is selected
with its position, taking the rightmost on a tie. Two texts that share a passage of `guarantee`
tokens always share a selected hash within it. Shared passages shorter than k are not detected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bitwise_not,
    coalesce,
    concat,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from textgate.errors import require_columns
from textgate.llm.columns import sanitized_text

# Unicode ranges of scripts written without spaces between words.
UNSPACED_SCRIPT_RANGES = (
    "\u0e00-\u109f"  # Thai, Lao, Tibetan, Myanmar
    "\u1780-\u17ff\u1950-\u1aaf\u1b00-\u1b7f\ua980-\ua9ff"  # Khmer, Tai, Balinese, Javanese
    "\u2e80-\ua4cf\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af"  # Chinese, Japanese, Yi
)
# Character- and word-level token patterns. Both ignore case, whitespace and punctuation.
CHARACTER_PATTERN = r"[\p{L}\p{N}]"
# Each character of an unspaced script is a token, regardless of context. a-z is a fast path.
WORD_PATTERN = r"[a-z[\p{L}\p{M}\p{N}&&[^%s]]]+|[%s&&[\p{L}\p{M}\p{N}]]" % (
    UNSPACED_SCRIPT_RANGES,
    UNSPACED_SCRIPT_RANGES,
)
# Fallback for text with no regular tokens: any character except ASCII whitespace.
SYMBOL_PATTERN = r"[^ \t-\r]"
# SQL has no prefix scan over arrays, so runs of 2 ** RUN_BITS k-grams are hashed in lockstep.
RUN_BITS = 3
# Low bits of each hash that store its position while computing window minima.
POSITION_MASK = 2**32 - 1


@dataclass(frozen=True)
class WinnowingSettings:
    """Winnowing parameters: k-gram size in tokens, window size in hashes, and token regex."""

    gram: int = 4
    window: int = 5
    token: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 1 <= self.gram < 64 or self.window < 1:
            raise ValueError(
                "A gram has 1 to 63 tokens, and a window at least one hash"
            )

    @property
    def guarantee(self) -> int:
        """The minimum length, in tokens, at which a shared passage is always detected."""
        return self.gram + self.window - 1


def with_fingerprints(
    df: DataFrame,
    text_col: str = "text",
    settings: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Add a `marks` column with each full text's fingerprint, without a shuffle. See `winnow`."""
    return df.withColumn("marks", winnow(sanitized_text(df, text_col), settings))


def build_fingerprint_index(
    df: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    settings: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Return an (ID, `position`, `hash`) row per selected hash. Join on `hash` to find passages."""
    require_columns(df, id_col)
    return df.select(id_col, inline(winnow(sanitized_text(df, text_col), settings)))


def winnow(text: Column, settings: WinnowingSettings = WinnowingSettings()) -> Column:
    """Return a text's fingerprint: each selected k-gram's start `position` and `hash`, in order.

    Positions are token offsets. Text with no regular tokens is tokenized by symbol. Text shorter
    than a k-gram is treated as one k-gram, and a hash sequence shorter than a window as one window,
    so only null or blank text has an empty fingerprint.
    """

    def tokenize(pattern: str) -> Column:
        return regexp_extract_all(lower(coalesce(text, lit(""))), lit(pattern), 0)

    def fall_back_to_symbols(tokens: Column) -> Column:
        return when(size(tokens) > 0, tokens).otherwise(tokenize(SYMBOL_PATTERN))

    token_hashes = transform(
        _let(tokenize(settings.token), fall_back_to_symbols),
        lambda token: xxhash64(token),
    )
    gram_hashes = _let(
        token_hashes, lambda hashes: _rolling_hashes(hashes, settings.gram)
    )
    return _let(gram_hashes, lambda hashes: _window_minima(hashes, settings.window))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""

    def jaccard(hash_sets: Column) -> Column:
        intersection_size = size(array_intersect(hash_sets[0], hash_sets[1]))
        total_size = size(hash_sets[0]) + size(hash_sets[1])
        return _let(
            intersection_size,
            lambda n: coalesce(try_divide(n, total_size - n), lit(1.0)),
        )

    return _let(
        array(array_distinct(left["hash"]), array_distinct(right["hash"])), jaccard
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, avoiding per-element evaluation in lambdas."""
    return transform(array(value), func)[0]


def _rolling_hashes(token_hashes: Column, gram_size: int) -> Column:
    """Compute each k-gram's cyclic polynomial hash: rotate, drop the oldest token, add the next."""
    last_start = greatest(size(token_hashes) - gram_size, lit(0))
    run_length = 2**RUN_BITS

    def hash_gram(start: Column) -> Column:
        parts = (
            coalesce(get(token_hashes, start + offset), lit(0))
            for offset in range(gram_size)
        )
        rotated = (
            _rotate(part, gram_size - 1 - offset) for offset, part in enumerate(parts)
        )
        return reduce(lambda acc, part: acc.bitwiseXOR(part), rotated)

    def compute_hashes_by_step(deltas: Column) -> Column:
        def append_step(acc: Column, step: Column) -> Column:
            def update_hash(previous_hash: Column, run_index: Column) -> Column:
                delta = get(deltas, shiftleft(run_index, RUN_BITS).bitwiseOR(step))
                return _rotate(previous_hash, 1).bitwiseXOR(delta)

            return concat(acc, array(transform(acc[step], update_hash)))

        initial_hashes = transform(
            sequence(lit(0), last_start, lit(run_length)), hash_gram
        )
        return aggregate(
            lit(list(range(run_length - 1))), array(initial_hashes), append_step
        )

    def flatten_by_position(hashes_by_step: Column) -> Column:
        return transform(
            sequence(lit(0), last_start),
            lambda i: hashes_by_step[i.bitwiseAND(run_length - 1)][
                shiftright(i, RUN_BITS)
            ],
        )

    deltas = _merge_with_shifted(
        token_hashes,
        gram_size,
        lambda old, new: _rotate(old, gram_size).bitwiseXOR(new),
    )
    return when(
        size(token_hashes) > 0,
        _let(_let(deltas, compute_hashes_by_step), flatten_by_position),
    ).otherwise(token_hashes)


def _rotate(value: Column, num_bits: int) -> Column:
    if not num_bits:
        return value
    return shiftleft(value, num_bits).bitwiseOR(
        shiftrightunsigned(value, 64 - num_bits)
    )


def _window_minima(hashes: Column, window_size: int) -> Column:
    """Select each window's minimum. Inverted positions in the low bits favor the rightmost tie."""
    minima = transform(
        hashes, lambda value, i: value.bitwiseOR(POSITION_MASK).bitwiseXOR(i)
    )
    span = 1
    while span < window_size:
        stride = min(span, window_size - span)
        minima = _let(
            minima,
            lambda values: _merge_with_shifted(
                values, stride, lambda a, b: least(a, b)
            ),
        )
        span += stride

    def decode_minimum(minimum: Column) -> Column:
        position = bitwise_not(minimum).bitwiseAND(POSITION_MASK).cast("int")
        return struct(position.alias("position"), hashes[position].alias("hash"))

    num_windows = greatest(size(hashes) - (window_size - 1), lit(1))
    return transform(array_distinct(F.slice(minima, 1, num_windows)), decode_minimum)


def _merge_with_shifted(
    values: Column, offset: int, merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge each element with the one `offset` positions ahead, or with null past the end."""
    return zip_with(values, F.slice(values, offset + 1, size(values)), merge)
