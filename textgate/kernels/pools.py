"""Group co-occurring n-grams into pools and derive prefix-filter index keys from them.

A single word contributes dozens of n-grams. An inverted index on n-grams would list a text under
each of them and pair it that many times with every other text containing the word. Instead, each
n-gram is assigned to the pool of the most frequent word containing it, and a text keeps only the L2
norm of its weights within each pool. By Cauchy-Schwarz, the dot product of two pooled vectors is an
upper bound on their cosine similarity for any pool assignment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from textgate.kernels.signatures import max_allowed_loss
from textgate.kernels.vectors import SparseVectors, concat_ranges, mix64, word_columns


class GramPools(NamedTuple):
    """Pools of the broadcast n-grams, rarest first. Any other n-gram forms a singleton pool.

    Attributes:
        of_gram: Pool index of each n-gram.
        names: Hash of each pool's most frequent n-gram.
        holders: Approximate document frequency of each pool.
        ranks: Each pool's position in the order used to generate keys.
    """

    of_gram: np.ndarray
    names: np.ndarray
    holders: np.ndarray
    ranks: np.ndarray

    def count_above(self, doc_freq: float) -> int:
        """Count the pools whose document frequency exceeds `doc_freq`."""
        return int(np.count_nonzero(self.holders > doc_freq))


def build_gram_pools(
    words: pa.Array, doc_freqs: np.ndarray, common_grams: pd.Series
) -> GramPools:
    """Group `common_grams` into pools by word, given each word's document frequency."""
    columns, lengths = word_columns(words, common_grams, common_grams.iloc[:0])
    word_ids = np.repeat(np.arange(len(words)), lengths)
    freq_ranks = np.argsort(np.argsort(doc_freqs))
    pool_keys = -1 - np.arange(len(common_grams))
    np.maximum.at(pool_keys, columns, freq_ranks[word_ids])
    unique_keys, gram_to_pool = np.unique(pool_keys, return_inverse=True)

    word, pool = np.divmod(np.unique(word_ids << 32 | gram_to_pool[columns]), 2**32)
    pool_freqs = np.bincount(pool, doc_freqs[word], len(unique_keys))
    top_grams = np.zeros_like(unique_keys)
    np.maximum.at(top_grams, gram_to_pool, np.arange(len(common_grams)))
    order = np.lexsort((top_grams, pool_freqs))
    hashes = common_grams.index.to_numpy()[top_grams[order]]
    masses = doc_freqs[word_ids] * common_grams.to_numpy()[columns] ** 2
    mean_mass = np.bincount(
        gram_to_pool[columns], masses, len(unique_keys)
    ) / pool_freqs.clip(1)
    # Frequent pools add comparisons. Mass is squared as it cuts both comparisons and shuffled rows.
    costs = (pool_freqs / mean_mass.clip(1) ** 2)[order]
    ranks = np.argsort(np.argsort(costs, kind="stable")).astype(np.int32)
    return GramPools(
        np.argsort(order).astype(np.int32)[gram_to_pool],
        hashes,
        pool_freqs[order],
        ranks,
    )


def pool_vectors(vectors: SparseVectors, pools: GramPools) -> SparseVectors:
    """Aggregate the vectors to one column per pool, preserving their unit norm."""
    num_unpooled = len(vectors.grams) - len(pools.of_gram)
    column_map = np.concatenate([np.arange(num_unpooled), num_unpooled + pools.of_gram])
    cells, inverse = np.unique(
        vectors.rows << 32 | column_map[vectors.columns], return_inverse=True
    )
    rows = cells >> 32
    weights = np.sqrt(np.bincount(inverse, vectors.weights**2))
    starts = np.searchsorted(rows, np.arange(vectors.height + 1))
    hashes = np.concatenate([vectors.grams[:num_unpooled], pools.names])
    return SparseVectors(starts, rows, cells & (2**32 - 1), weights, hashes)


def sort_for_prefix_filter(vectors: SparseVectors, pools: GramPools) -> SparseVectors:
    """Sort each pooled row so that rare, high-weight pools come first.

    `prefix_keys` is exact under any order shared by all texts. This order uses up a text's mass
    budget sooner than sorting by frequency alone, giving shorter prefixes and fewer `stem` values.
    """
    num_unpooled = len(vectors.grams) - len(pools.names)
    ranks = np.concatenate([np.arange(num_unpooled), num_unpooled + pools.ranks])
    order = np.argsort(vectors.rows << 32 | ranks[vectors.columns])
    return vectors._replace(
        columns=vectors.columns[order], weights=vectors.weights[order]
    )


def prefix_keys(
    vectors: SparseVectors, threshold: float, num_frequent: int, most: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Generate (group, loss, stem) keys such that any two texts meeting the threshold share one.

    A pair's key is its first shared column or, if that is among the `num_frequent` most frequent,
    its first two combined. Each text emits every key it could share with another text. Columns
    skipped before the key are not shared, so the cosine is at most the product of the two remaining
    norms (Bayardo, Ma and Srikant, WWW 2007; Wang et al., SIGMOD 2016). `loss` is the negative log
    of the remaining norm, and `stem` is the hash of the key's first column.

    Returns:
        Each text's keys, and a mask of wide texts, which would exceed `most` keys and so get none.
    """
    masses, rows = vectors.weights**2, vectors.rows
    cum_mass = np.concatenate([[0], np.cumsum(masses)])
    base_mass = cum_mass[vectors.starts[:-1]][rows]
    budget = 1 - np.exp(-2 * max_allowed_loss(threshold))
    skipped_mass = cum_mass[:-1] - base_mass
    prefix = np.flatnonzero(skipped_mass <= budget)
    row_ends = vectors.starts[rows[prefix] + 1]
    budget_ends = np.searchsorted(
        cum_mass, (base_mass + masses)[prefix] + budget, "right"
    )
    is_frequent = vectors.columns[prefix] >= len(vectors.grams) - num_frequent
    # If all other columns fit within the budget, a match need not share a second column.
    is_single = ~is_frequent | (budget_ends > row_ends)
    pair_counts = (np.minimum(budget_ends, row_ends) - prefix - 1) * is_frequent
    is_wide = np.bincount(rows[prefix], is_single + pair_counts, vectors.height) > most

    pair_counts[is_wide[rows[prefix]]] = 0
    singles = prefix[is_single & ~is_wide[rows[prefix]]]
    first = np.repeat(prefix, pair_counts)
    second = concat_ranges(prefix + 1, pair_counts)
    hashes = vectors.grams[vectors.columns].view(np.uint64)
    keys = np.concatenate(
        [hashes[singles], mix64(mix64(hashes[first]) ^ hashes[second])]
    )
    unshared_mass = np.concatenate(
        [skipped_mass[singles], skipped_mass[second] - masses[first]]
    )
    leading = np.concatenate([singles, first])
    key_rows = rows[leading]
    stems = hashes[leading].view(np.int64)
    order = np.argsort(key_rows, kind="stable")
    fields = [
        keys[order].view(np.int64),
        -np.log1p(-unshared_mass[order]) / 2,
        stems[order],
    ]
    offsets = np.searchsorted(key_rows[order], np.arange(vectors.height + 1))
    entries = pa.StructArray.from_arrays(fields, ["group", "loss", "stem"])
    return pa.ListArray.from_arrays(offsets, entries), is_wide
