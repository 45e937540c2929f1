"""Tests that template family detection shuffles texts once and sketches only in bundles."""

from __future__ import annotations

import re
from collections import Counter

from tests.samples import make_corpus
from tests.test_similarity import TEXTS, GROUND_TRUTH
from tests.test_stems import SCREENING_LIMITS
from textgate.operators import clusters
from textgate.operators.similarity import fit_text_space, tiles


def test_shuffles_texts_once_and_sketches_only_in_bundles(spark, monkeypatch, capsys):
    original_compare = tiles.Tiling.compare

    def compare_and_explain(tiling, *args):
        result_df = original_compare(tiling, *args)
        result_df.explain("formatted")
        return result_df

    monkeypatch.setattr(tiles.Tiling, "compare", compare_and_explain)
    space = fit_text_space(make_corpus(spark, TEXTS), limits=SCREENING_LIMITS)
    actual = clusters.template_families(space).drop("labels").collect()

    family_by_doc = GROUND_TRUTH.clusters(0.8)
    cluster_by_doc = GROUND_TRUTH.clusters(0.9)
    band_pair_counts = Counter(
        family_by_doc[doc]
        for doc, _ in GROUND_TRUTH.pairs(0.8).keys() - GROUND_TRUTH.pairs(0.9).keys()
    )
    cluster_counts = Counter(map(family_by_doc.get, set(cluster_by_doc.values())))
    sizes = Counter(family_by_doc.values())
    expected = [
        (family, sizes[family], n, band_pair_counts[family])
        for family, n in cluster_counts.items()
        if n > 1
    ]
    assert expected and sorted(actual) == sorted(expected)

    exchange_inputs = re.findall(r"\) Exchange\s+Input .*", capsys.readouterr().out)
    assert sum("text#" in columns for columns in exchange_inputs) == 1
    assert not any(
        "sketch#" in columns and "wide#" not in columns for columns in exchange_inputs
    )
