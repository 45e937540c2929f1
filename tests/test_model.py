"""Tests for training, model bundles, the registry and scoring on a small corpus."""

from __future__ import annotations

import hashlib
import shutil
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import desc, lit

from tests.samples import SMALL_FOREST, START_TIME, SYMPTOMS, make_corpus, table
from textgate import BundleError, InputError
from textgate.model.bundle import Bundle, archive_parts, load_bundle, restore_bundle
from textgate.model.classifier import train
from textgate.model.registry import ModelRegistry
from textgate.plans.promotion import register_and_promote
from textgate.plans.scoring import score_batch
from textgate.sources.tables import create_literal_table


def test_training_is_independent_of_row_order(spark, small_bundle):
    reordered_df = (
        make_corpus(spark, SYMPTOMS * 20).orderBy(desc("row_pos")).repartition(3)
    )
    classifier, majority_class = train(reordered_df, settings=SMALL_FOREST)
    stored = load_bundle(spark, small_bundle)
    assert majority_class == "high"
    assert (
        classifier.vectorizer == stored.vectorizer
        and classifier.settings == stored.settings
    )
    trees, stored_trees = (
        c.forest.toDebugString.splitlines()[1:] for c in (classifier, stored)
    )
    assert trees == stored_trees


def test_predicts_majority_class_for_texts_without_terms(spark):
    classifier, _ = train(
        make_corpus(spark, ["?"] * 9, ["medium"]), settings=SMALL_FOREST
    )
    predictions_df = classifier.predict(
        make_corpus(spark, ["new words", None]), "patient_text_en"
    )
    assert [row.prediction for row in predictions_df.collect()] == ["medium", "medium"]


def test_hashed_features_cover_terms_without_dedicated_feature(spark):
    def train_and_predict(hashed_features):
        settings = replace(SMALL_FOREST, own_terms=1, hashed_features=hashed_features)
        classifier, _ = train(make_corpus(spark, SYMPTOMS * 20), settings=settings)
        predictions_df = classifier.predict(
            make_corpus(spark, SYMPTOMS), "patient_text_en"
        )
        return [row.prediction for row in predictions_df.collect()]

    assert train_and_predict(hashed_features=32) == ["low", "medium", "high"]
    assert len(set(train_and_predict(hashed_features=0))) == 2


def test_training_requires_valid_rows(spark):
    with pytest.raises(InputError, match="no valid rows"):
        train(make_corpus(spark, ["text"], ["unknown"]))


def copy_bundle(bundle, target_dir, *exclude_patterns):
    source_dir = bundle.path.removeprefix("file:")
    return shutil.copytree(
        source_dir,
        target_dir / "a copy",
        ignore=shutil.ignore_patterns(*exclude_patterns),
    )


def test_loads_bundle_from_copied_path(spark, small_bundle, tmp_path):
    copied_bundle = replace(
        small_bundle, path=str(copy_bundle(small_bundle, tmp_path, "*.crc"))
    )
    assert load_bundle(spark, copied_bundle).settings == SMALL_FOREST


def test_rejects_bundle_on_filesystem_read_error(spark, small_bundle, tmp_path):
    bundle_dir = copy_bundle(small_bundle, tmp_path)
    (bundle_dir / "vectorizer" / "terms.json").write_text("{}")
    with pytest.raises(BundleError):
        load_bundle(spark, bundle_dir)


@pytest.mark.parametrize(
    "damage", ["altered", "incomplete", "extra", "unfinished", "swapped"]
)
def test_rejects_corrupted_bundle(spark, small_bundle, tmp_path, damage):
    exclude_patterns = {
        "incomplete": ["treesMetadata"],
        "unfinished": ["manifest.json"],
    }.get(damage, [])
    bundle_dir = copy_bundle(small_bundle, tmp_path, "*.crc", *exclude_patterns)
    if damage == "altered":
        (bundle_dir / "vectorizer" / "terms.json").write_text(
            '{"terms": ["other"], "idf": [1.0]}'
        )
    if damage == "extra":
        (bundle_dir / "classifier" / "notes.txt").write_text("added later")
    classifier_md5 = "0" * 32 if damage == "swapped" else small_bundle.classifier_md5
    with pytest.raises(BundleError):
        load_bundle(
            spark, Bundle(str(bundle_dir), small_bundle.vectorizer_md5, classifier_md5)
        )


def test_bundle_round_trips_through_archives(spark, small_bundle, tmp_path):
    archives = archive_parts(spark, small_bundle)
    assert (
        hashlib.md5(archives["classifier"]).hexdigest() == small_bundle.classifier_md5
    )
    restored = restore_bundle(spark, archives.values(), tmp_path / "restored")
    assert replace(restored, path=small_bundle.path) == small_bundle
    assert load_bundle(spark, restored).nodes == load_bundle(spark, small_bundle).nodes
    with pytest.raises(BundleError, match="not an archive"):
        restore_bundle(spark, [b"opaque"], tmp_path / "other")


@pytest.mark.parametrize(
    "tags", [None, [("bundle_path", "/gone")]], ids=["none", "lost"]
)
def test_keeps_champion_when_run_has_no_bundle(spark, small_bundle, tmp_path, tags):
    registry = ModelRegistry(spark, tmp_path)
    registry.promote(
        registry.register_bundle(small_bundle, run_id=1, dataset_md5="0" * 32)
    )
    runs_df = table(
        spark, "training_runs", [(2, START_TIME, "finished", *[None] * 6, tags)]
    )
    gates_df = create_literal_table(spark, [(2, True)], "run_id long, passed boolean")
    with pytest.raises(BundleError, match="version 1 stays champion"):
        register_and_promote(registry, runs_df, gates_df)
    assert registry.versions().count() == 2 and registry.load_champion().version == 1


def test_scoring_deduplicates_and_validates_requests(spark, small_bundle, tmp_path):
    registry = ModelRegistry(spark, tmp_path / "registry")
    max_length_text = SYMPTOMS[2].upper().ljust(5000)
    too_long_text = SYMPTOMS[2].ljust(5001)
    texts = [*SYMPTOMS, max_length_text, too_long_text, "\u00a0" * 6000, None]
    rows = [
        (request_id, START_TIME, text, False) for request_id, text in enumerate(texts)
    ]
    requests_df = table(spark, "score_requests", rows * 2)

    version = registry.register_bundle(small_bundle, run_id=5, dataset_md5="0" * 32)
    with pytest.raises(BundleError, match="champion"):
        score_batch(requests_df, registry, tmp_path / "out")
    registry.promote(version)
    with pytest.raises(InputError, match="must hold strings"):
        score_batch(requests_df.withColumn("text", lit(1)), registry, tmp_path / "out")

    assert sorted(score_batch(requests_df, registry, tmp_path / "out").collect()) == [
        (0, "normal", 1, None),
        (1, "atencao", 1, None),
        (2, "urgente", 1, None),
        (3, "urgente", 1, None),
        (4, None, None, "too_long"),
        (5, None, None, "empty"),
        (6, None, None, "empty"),
    ]


def test_promotion_resumes_after_interruption_and_respects_rollback(
    spark, tmp_path, monkeypatch
):
    registry = ModelRegistry(spark, tmp_path)
    future_dated_version = (4, 1, START_TIME, None, None, None, [datetime(2999, 1, 1)])
    registry.import_versions(table(spark, "model_versions", [future_dated_version]))
    finished_runs = [
        (run_id, START_TIME.replace(hour=9 - run_id), "finished", *[None] * 7)
        for run_id in range(1, 5)
    ]
    runs_df = table(spark, "training_runs", finished_runs)
    gate_results = [(run_id, run_id < 4) for run_id in range(1, 5)]
    gates_df = create_literal_table(spark, gate_results, "run_id long, passed boolean")

    def get_registry_state():
        versions_df = registry.versions().select(
            "model_version", "run_id", "is_champion"
        )
        return sorted(versions_df.collect())

    def raise_interrupt(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(registry, "promote", raise_interrupt)
        register_and_promote(registry, runs_df, gates_df)
    assert get_registry_state() == [(4, 1, True), (5, 3, False), (6, 2, False)]

    register_and_promote(registry, runs_df, gates_df)
    assert get_registry_state() == [(4, 1, False), (5, 3, False), (6, 2, True)]

    registry.promote(4, again=True)
    table_versions = registry.table.versions()
    register_and_promote(registry, runs_df, gates_df)
    assert get_registry_state() == [(4, 1, True), (5, 3, False), (6, 2, False)]
    assert registry.table.versions() == table_versions
    with pytest.raises(BundleError, match="not registered"):
        registry.promote(9)
