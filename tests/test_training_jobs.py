"""Tests that run the training jobs on the sample corpus and evaluate them on held-out rows."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.brute_force import accuracy, assert_valid_split, macro_f1
from tests.compare import assert_no_text_leakage, assert_matches_sql, run_sql
from tests.samples import SYMPTOMS, make_corpus
from textgate.model.registry import ModelRegistry
from textgate.plans.lifecycle import LifecycleRun
from textgate.plans.optimization import select_complexity
from textgate.queries import models
from textgate.queries.corpus import MAJORITY_BASELINE_SQL, export_corpus
from textgate.queries.similarity import DUPLICATE_CLUSTERS_SQL
from textgate.queries.sql_parts import HAS_LABEL_TERM, IS_VALID, WITH_SIMILARITY
from textgate.sources.tables import read_corpus


@pytest.fixture(scope="module")
def baseline(small_data):
    rows = run_sql(small_data, MAJORITY_BASELINE_SQL).to_pylist()
    return [(row["urgency"], row["prediction"]) for row in rows]


def test_reloaded_model_matches_original_and_beats_baseline(
    spark, small_data, baseline
):
    rows = models.model_reload_parity(spark, small_data).collect()
    scored = [(row.urgency, row.prediction) for row in rows]
    assert len(rows) == len(baseline) and all(row.agrees for row in rows)
    class_pairs = {(row.prediction, row.classification) for row in rows}
    assert class_pairs == {
        ("low", "normal"),
        ("medium", "atencao"),
        ("high", "urgente"),
    }
    assert macro_f1(scored) > 0.7 > macro_f1(baseline)
    assert accuracy(scored) > 0.7 > accuracy(baseline)


def test_pruned_model_is_selected_by_validation_f1(spark, small_data, baseline):
    unpruned, *pruned = sorted(models.select_complexity(spark, small_data).collect())
    best = max(pruned, key=lambda row: row.validation_f1)
    assert [row for row in (unpruned, *pruned) if row.chosen or row.test_f1] == [best]
    assert unpruned.nodes > pruned[0].nodes > pruned[1].nodes > pruned[2].nodes
    assert best.test_f1 > best.baseline_f1 == pytest.approx(macro_f1(baseline))


def test_ablation_changes_only_texts_containing_label_terms(
    spark, small_data, baseline
):
    masked, original = sorted(models.label_term_ablation(spark, small_data).collect())
    label_term_sql = (
        f"SELECT prior_split FROM complaints WHERE {IS_VALID} AND {HAS_LABEL_TERM}"
    )
    changed_counts = Counter(
        run_sql(small_data, label_term_sql)["prior_split"].to_pylist()
    )
    assert original[:4] == ("original", len(baseline), 0, 0)
    assert masked[:4] == (
        "masked",
        len(baseline),
        changed_counts["train"],
        changed_counts["test"],
    )
    for row in (masked, original):
        assert row.macro_f1 > row.baseline_f1 == pytest.approx(macro_f1(baseline))


def test_leaked_test_rows_are_near_duplicates_of_training_rows(spark, small_data):
    expected_sql = f"""{WITH_SIMILARITY},
        training AS (SELECT row_pos FROM complaints WHERE prior_split = 'train' AND {IS_VALID})
        SELECT row_pos IN (
            SELECT unnest([source_pos, neighbor_pos]) FROM scores WHERE compared >= 0.9
            AND (source_pos IN (FROM training) OR neighbor_pos IN (FROM training))) AS leaked,
            count(*) AS records
        FROM complaints WHERE prior_split = 'test' AND {IS_VALID} GROUP BY 1"""
    result = models.leakage_inflation(spark, small_data)
    assert_matches_sql(result.select("leaked", "records"), small_data, expected_sql)
    assert all(row.macro_f1 > row.baseline_f1 for row in result.collect())


def test_shallow_trees_are_still_pruned(spark, tmp_path):
    split = lit(["train"] * 5 + ["validation", "test"])[
        (col("row_pos") % 7).cast("int")
    ]
    separable_df = make_corpus(spark, SYMPTOMS * 800).withColumn("prior_split", split)
    unpruned, *pruned = sorted(select_complexity(separable_df, tmp_path).collect())
    (selected,) = (row for row in pruned if row.chosen)
    assert all(row.nodes < unpruned.nodes for row in pruned)
    assert selected.test_f1 > selected.baseline_f1


def test_failed_gate_skips_remaining_lifecycle_stages(spark, tiny_data, tmp_path):
    registry = ModelRegistry(spark, tmp_path / "registry")
    csv_path = export_corpus(spark, tiny_data)
    stages = LifecycleRun(spark, csv_path, tmp_path, registry, 1).run().collect()
    assert [stage.status for stage in stages] == [
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ]
    assert registry.versions().isEmpty()


def test_lifecycle_resumes_after_interruption(spark, small_data, tmp_path, monkeypatch):
    registry = ModelRegistry(spark, tmp_path / "registry")
    csv_path = export_corpus(spark, small_data)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(registry, "promote", interrupt)
        LifecycleRun(spark, csv_path, tmp_path, registry, 7).run()
    for completed_stage in (
        "validate_data",
        "train_and_evaluate",
        "export_and_compare",
    ):
        monkeypatch.setattr(LifecycleRun, completed_stage, interrupt)
    stages = LifecycleRun(spark, csv_path, tmp_path, registry, 7).run().collect()

    (record_path,) = tmp_path.rglob("run.json")
    record = json.loads(record_path.read_text())
    f1_gain = assert_valid_training_run(spark, small_data, record_path.parent)
    valid_row_count = run_sql(small_data, f"FROM complaints WHERE {IS_VALID}").num_rows
    assert [stage.status for stage in stages] == ["passed"] * 4
    assert [stage.observed for stage in stages] == pytest.approx(
        [valid_row_count, f1_gain, 0, 1]
    )
    (version,) = registry.versions().collect()
    assert version.is_champion and version.run_id == record["run_id"] == 7
    assert (
        version.dataset_md5 == record["dataset_md5"]
        and record["quality_gate"]["passed"]
    )
    assert_no_text_leakage(tmp_path / "run-7", read_corpus(spark, small_data))


def assert_valid_training_run(spark, data_dir, run_dir):
    """Check a training run's predictions and return its macro F1 gain over the baseline."""
    predictions = spark.read.parquet(str(run_dir / "predictions"))
    deduplicated_sql = f"""
        SELECT min(row_pos) AS row_pos FROM complaints WHERE {IS_VALID} GROUP BY patient_text_en"""
    assert_matches_sql(predictions.select("row_pos"), data_dir, deduplicated_sql)
    rows = predictions.collect()
    clusters = run_sql(data_dir, DUPLICATE_CLUSTERS_SQL).to_pydict()
    assert_valid_split(
        rows, dict(zip(clusters["row_pos"], clusters["duplicate_cluster"]))
    )
    assert all((row.split == "test") == (row.prediction is not None) for row in rows)
    ((majority_class, _),) = Counter(
        row.urgency for row in rows if row.split == "train"
    ).most_common(1)
    assert all(
        row.baseline_prediction == (row.prediction and majority_class) for row in rows
    )
    scored = [(row.urgency, row.prediction) for row in rows if row.prediction]
    assert macro_f1(scored) > 0.65
    return macro_f1(scored) - macro_f1([(label, majority_class) for label, _ in scored])
