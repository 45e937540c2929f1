"""Experiments that measure how much of a model's score comes from shortcuts and data leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from textgate.corpus import COMPLAINTS, TEST, TRAIN, CorpusSpec
from textgate.functions.logic import alias_columns, translate
from textgate.functions.scores import constant_baseline_f1
from textgate.functions.text import mask_words
from textgate.model.classifier import ForestSettings, train
from textgate.operators.evaluation import overall_metrics
from textgate.operators.leakage import find_leaks
from textgate.operators.similarity import fit_text_space
from textgate.plans.training import get_split_rows
from textgate.session import map_concurrently, run_concurrently
from textgate.sources.reports import ReportStore


def ablate_label_terms(
    corpus: DataFrame,
    output_dir: str,
    spec: CorpusSpec = COMPLAINTS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and evaluate once on the original texts and once with the label terms masked.

    Writes the test `predictions` of both variants and returns one row of metrics per variant.
    """
    reports = ReportStore.create(corpus.sparkSession, output_dir)
    variants = {
        "original": col(spec.text),
        "masked": mask_words(spec.text, spec.classes),
    }

    def run_variant(variant: str) -> tuple[DataFrame, int, str]:
        columns = {
            spec.text: variants[variant],
            "changed": variants[variant] != col(spec.text),
        }
        train_df, test_df = (
            get_split_rows(corpus, s, spec).withColumns(columns) for s in (TRAIN, TEST)
        )
        classifier, baseline = train(train_df, spec, settings)
        predictions = classifier.predict(test_df, spec.text).withColumn(
            "variant", lit(variant)
        )
        return predictions.drop(spec.text), train_df.filter("changed").count(), baseline

    predictions, changed_counts, baselines = zip(
        *map_concurrently(corpus.sparkSession, run_variant, variants)
    )
    metrics = overall_metrics(
        reports.write("predictions", predictions[0].union(predictions[1])),
        ["variant"],
        spec,
        changed_test=count_if("changed"),
        baseline_f1=constant_baseline_f1(baselines[0], spec),
    )
    changed_train = translate(col("variant"), dict(zip(variants, changed_counts))).cast(
        "long"
    )
    counts = alias_columns(test_records=col("records"), changed_train=changed_train)
    return metrics.select("variant", *counts, "changed_test", "macro_f1", "baseline_f1")


def measure_leakage(
    corpus: DataFrame,
    output_dir: str,
    spec: CorpusSpec = COMPLAINTS,
    settings: ForestSettings = ForestSettings(),
    approximate: bool = False,
) -> DataFrame:
    """Evaluate test records with and without a near duplicate in the training set separately.

    Writes the test `predictions` with their `leaked` flag and returns one row of metrics per value.
    `approximate` finds near duplicates with LSH, for a corpus too large for the exact search.
    """
    reports = ReportStore.create(corpus.sparkSession, output_dir)
    is_train = spec.is_valid_in(TRAIN)
    is_test = spec.is_valid_in(TEST)
    (classifier, baseline), leaks = run_concurrently(
        corpus.sparkSession,
        lambda: train(get_split_rows(corpus, TRAIN, spec), spec, settings),
        lambda: find_leaks(
            fit_text_space(corpus, spec), is_train, is_test, approximate
        ),
    )
    predictions = classifier.predict(leaks.records, spec.text).select(
        spec.position, spec.label, "prediction", "leaked"
    )
    saved_predictions = reports.write("predictions", predictions)
    return overall_metrics(
        saved_predictions,
        ["leaked"],
        spec,
        baseline_f1=constant_baseline_f1(baseline, spec),
    )
