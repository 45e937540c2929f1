"""Tests that source and target counts per text are computed without a corpus self-join."""

from __future__ import annotations

from pyspark.sql.functions import col

from tests.samples import make_corpus
from textgate.operators import leakage
from textgate.operators.similarity import fit_text_space


def test_counts_sources_and_targets_without_join(spark, monkeypatch, capsys):
    original_materialize = leakage.materialize

    def explain_and_materialize(df, name):
        if name == "roles":
            df.explain()
        return original_materialize(df, name)

    monkeypatch.setattr(leakage, "materialize", explain_and_materialize)
    texts = [None, "ab cd", "CD  ab", "\xa0", "ab cd", "", " ", "ef gh"]
    is_source = col("row_pos") % 2 == 0
    leaks = leakage.find_leaks(
        fit_text_space(make_corpus(spark, texts)), is_source, ~is_source
    )
    role_counts = leaks.roles.select("doc", "sources", "targets").collect()
    assert sorted(role_counts) == [(1, 2, 1), (7, 0, 1)]
    source_by_target = dict(leaks.records.select("row_pos", "source_pos").collect())
    assert source_by_target == {1: 2, 3: None, 5: None, 7: None}
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Join" not in plan
