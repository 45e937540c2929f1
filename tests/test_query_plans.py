"""Tests for the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re

import pytest

from textgate.queries.catalog import discover_queries


@pytest.fixture
def plan_of(spark, tiny_data, capsys):
    def explain(name):
        discover_queries()[name](spark, tiny_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "confusion_matrix",
        "label_distribution",
        "latency_histogram",
        "majority_baseline",
        "quality_gate",
        "row_index",
        "scraped_latency_p95",
        "stale_version_traffic",
        "term_target_counts",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"windowspecdefinition\((specified|[^,]* (ASC|DESC) )", plan)


def test_evaluation_prunes_text_columns_and_pushes_down_filters(plan_of):
    plan = plan_of("macro_f1")
    assert "patient_text" not in plan
    assert "EqualTo(runtime,native)" in plan and "EqualTo(held_out,test)" in plan


def test_ngrams_are_extracted_once_and_counted_without_shuffle(plan_of):
    plan = plan_of("char_ngrams")
    assert plan.count("regexp_extract_all") == 3
    assert "hashpartitioning" not in plan and "Aggregate" not in plan


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("duplicate_keys", "patient_text_en"),
        ("validate_inputs", "text"),
        ("verify_checksums", "content"),
    ],
)
def test_large_columns_are_not_shuffled(plan_of, name, column):
    exchange_inputs = re.findall(r"\) Exchange\s+Input .*", plan_of(name))
    assert exchange_inputs and not any(
        f"{column}#" in columns for columns in exchange_inputs
    )
