"""Bloom filter that removes non-matching rows before a join's shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Maximum number of 64-bit words in the filter: about 64 MB when broadcast.
BLOOM_FILTER_WORDS = 1 << 20
BITS_PER_KEY = 3
# At this many keys the false positive rate is about 50%.
MAX_KEYS = 32 * BLOOM_FILTER_WORDS


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str, keys: int, how: str = "semi"
) -> DataFrame:
    """Return the rows whose key may be in `lookup_df` or, with `anti`, is definitely not.

    The lookup keys are broadcast as a blocked Bloom filter, so `df` is not shuffled. `keys` is a
    measured upper bound on their count. Above `MAX_KEYS`, nothing is broadcast and every row is
    treated as a possible match.
    """
    if keys > MAX_KEYS:
        return df.filter(lit(how == "semi"))
    word, mask = _bloom_word_and_mask(col(key))
    bloom_filter = lookup_df.groupBy(word.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (word == col("filter_word")) & (
        mask.bitwiseAND(col("filter_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, how)


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    mask = lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit = shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))
    return key_hash.bitwiseAND(BLOOM_FILTER_WORDS - 1), mask
