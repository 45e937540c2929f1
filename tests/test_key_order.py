"""Tests that taking prefix keys from high-weight pools first needs fewer stems and misses no pairs."""

from __future__ import annotations

import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tests.samples import make_corpus
from tests.test_kernels import SAMPLE_TEXTS, fit_vocabulary, vectors_and_cosines
from tests.test_stems import SCREENING_LIMITS
from textgate.kernels import pools
from textgate.operators.similarity import blocking, fit_text_space, tiles


def test_rare_low_weight_words_do_not_add_stems(spark, monkeypatch):
    member_counts = []
    original_compare = tiles.Tiling.compare

    def count_and_compare(tiling, *args):
        member_counts.append(tiling.members.count())
        return original_compare(tiling, *args)

    monkeypatch.setattr(tiles.Tiling, "compare", count_and_compare)
    # Each synthetic text has four long words and eight slightly rarer single-character words.
    rng = random.Random(5)
    long_words = ["".join(rng.choices(ascii_lowercase, k=16)) for _ in range(60)]
    short_words = [chr(0x4E00 + n) for n in range(300)]
    texts = [
        " ".join(rng.sample(long_words, 4) + rng.sample(short_words, 8))
        for _ in range(400)
    ]
    blocking.build_exact_groups(
        fit_text_space(make_corpus(spark, texts), limits=SCREENING_LIMITS), 0.9
    )
    assert len(texts) <= sum(member_counts) < 2 * len(texts)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
@pytest.mark.parametrize("crowded", [0, 100, 10**6])
@pytest.mark.parametrize("most_words", [20, None])
def test_pairs_at_or_above_threshold_share_prefix_key(threshold, crowded, most_words):
    word_counts = Counter(
        word for text in SAMPLE_TEXTS for word in sorted(set(text.split()))
    )
    words, doc_freqs = zip(*word_counts.most_common(most_words))
    gram_pools = pools.build_gram_pools(
        pa.array(words), np.array(doc_freqs), fit_vocabulary(SAMPLE_TEXTS)[1]
    )
    vectors, cosines = vectors_and_cosines(SAMPLE_TEXTS)
    sorted_vectors = pools.sort_for_prefix_filter(
        pools.pool_vectors(vectors, gram_pools), gram_pools
    )
    entries, _ = pools.prefix_keys(sorted_vectors, threshold, crowded, 10**6)
    key_sets = [set(row.values.field("group").to_pylist()) for row in entries]
    pairs = np.argwhere(np.triu(cosines.round(9) >= threshold, 1))
    assert len(pairs) and all(key_sets[left] & key_sets[right] for left, right in pairs)
