"""Evaluation reports over predictions, for one model or for every logged model at once.

Most functions take a `scored` DataFrame with the label and `prediction` columns, and the grouping
`keys` that identify a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from textgate.corpus import COMPLAINTS, TEST, VALIDATION, CorpusSpec
from textgate.functions.logic import (
    explode_rows,
    null_as_false,
    alias_columns,
    null_as_zero,
    translate,
)
from textgate.functions.scores import ClassificationMetrics, constant_baseline_f1
from textgate.operators.shortcuts import MIN_SUBGROUP_RECORDS

MODEL_KEY = ("run_id", "model")
NATIVE, EXPORTED = "native", "exported"
# Round scores to this many decimals before comparing, so floating-point noise cannot break ties.
SCORE_DECIMALS = 9


def logged_predictions(
    predictions: DataFrame,
    corpus: DataFrame,
    spec: CorpusSpec = COMPLAINTS,
    held_out: str = TEST,
    facts: Sequence[Column | str] = (),
) -> DataFrame:
    """Return distinct native predictions for a held-out split, joined to their true labels.

    `facts` lists extra corpus columns to include. Rows whose label or prediction is not a known
    class cannot be scored and are excluded.
    """
    is_scorable = (
        (col("runtime") == NATIVE)
        & (col("held_out") == held_out)
        & col("prediction").isin(*spec.classes)
    )
    ground_truth = corpus.filter(spec.has_class()).select(
        spec.position, spec.label, *facts
    )
    return (
        predictions.filter(is_scorable)
        .select(*MODEL_KEY, spec.position, "prediction", "ccp_alpha")
        .distinct()
        .join(ground_truth, spec.position)
    )


def confusion_matrix(
    scored: DataFrame, keys: Sequence[str] = MODEL_KEY, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Count records by true and predicted class, including zero counts."""
    metrics = ClassificationMetrics(spec)
    cells = explode_rows(
        {
            spec.label: label,
            "prediction": prediction,
            "records": metrics.cell(label, prediction),
        }
        for label in spec.classes
        for prediction in spec.classes
    )
    return scored.groupBy(*keys).agg(cells)


def class_metrics(
    scored: DataFrame, keys: Sequence[str] = MODEL_KEY, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Compute per-class support, precision, recall and F1, using 0 when a denominator is zero."""
    metrics = ClassificationMetrics(spec)
    class_rows = explode_rows(
        {
            spec.label: name,
            "support": metrics.support(name),
            "predicted": metrics.predicted(name),
            "precision": null_as_zero(metrics.precision(name)),
            "recall": null_as_zero(metrics.recall(name)),
            "f1": null_as_zero(metrics.f1(name)),
        }
        for name in spec.classes
    )
    return scored.groupBy(*keys).agg(class_rows)


def overall_metrics(
    scored: DataFrame,
    keys: Sequence[str] = MODEL_KEY,
    spec: CorpusSpec = COMPLAINTS,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute `records`, `macro_f1`, `accuracy` and any extra aggregates per group."""
    metrics = ClassificationMetrics(spec)
    return scored.groupBy(*keys).agg(
        *alias_columns(
            records=count("*"),
            macro_f1=metrics.macro_f1(),
            accuracy=metrics.accuracy(),
            **extra_aggs,
        )
    )


def top_class_recall(spec: CorpusSpec = COMPLAINTS) -> dict[str, Column]:
    """Return the most urgent class's recall, keyed by column name; null if the class has no rows."""
    return {
        f"{spec.top_class}_recall": ClassificationMetrics(spec).recall(spec.top_class)
    }


def subgroup_metrics(
    scored: DataFrame,
    keys: Sequence[str] = MODEL_KEY,
    spec: CorpusSpec = COMPLAINTS,
    min_records: int = MIN_SUBGROUP_RECORDS,
) -> DataFrame:
    """Compute `overall_metrics` and top-class recall for subgroups with at least `min_records`."""
    metrics = overall_metrics(
        scored, [*keys, spec.subgroup], spec, **top_class_recall(spec)
    )
    return metrics.filter(col("records") >= min_records)


def ordinal_errors(
    scored: DataFrame, keys: Sequence[str] = MODEL_KEY, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Count records by `rank_error`. A negative error means urgency was underestimated."""
    ranks = {name: rank for rank, name in enumerate(spec.classes)}
    error = translate(col("prediction"), ranks) - translate(col(spec.label), ranks)
    return (
        scored.groupBy(*keys, error.alias("rank_error"))
        .agg(count("*").alias("records"))
        .withColumn(
            "share", col("records") / F.sum("records").over(Window.partitionBy(*keys))
        )
    )


def is_better_score(score: Column | str, other: Column | str) -> Column:
    """Return whether `score` exceeds `other`, ignoring floating-point noise; never null."""
    return null_as_false(
        F.round(score, SCORE_DECIMALS) > F.round(other, SCORE_DECIMALS)
    )


def quality_gate(
    predictions: DataFrame, corpus: DataFrame, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Pass a logged model only if its test macro-F1 exceeds its run's majority-class baseline.

    The constant baseline for every class is scored in the same pass as the model, so the majority
    class is joined to one row per model rather than to every prediction.
    """
    baseline_entries = [
        item
        for name in spec.classes
        for item in (lit(name), constant_baseline_f1(name, spec))
    ]
    model_metrics = overall_metrics(
        logged_predictions(predictions, corpus, spec),
        spec=spec,
        constant=create_map(*baseline_entries),
    )
    baseline_f1 = col("constant")[col("baseline_class")]
    return model_metrics.join(
        _training_majority_classes(predictions, corpus, spec), "run_id"
    ).select(
        *MODEL_KEY,
        "records",
        "baseline_class",
        col("macro_f1").alias("model_f1"),
        baseline_f1.alias("baseline_f1"),
        is_better_score("macro_f1", baseline_f1).alias("passed"),
    )


def prediction_parity(
    predictions: DataFrame, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Check that each model's exported and native predictions match on every test record."""
    is_native, is_exported = (
        col("runtime") == runtime for runtime in (NATIVE, EXPORTED)
    )
    predictions_match = F.max(when(is_native, col("prediction"))).eqNullSafe(
        F.max(when(is_exported, col("prediction")))
    )
    violation_counts = {
        "mismatches": count_if(col("native") & col("exported") & ~col("same")),
        "missing_exported": count_if(~col("exported")),
        "missing_native": count_if(~col("native")),
    }
    return (
        predictions.filter((col("held_out") == TEST) & (is_native | is_exported))
        .groupBy(*MODEL_KEY, spec.position)
        .agg(
            *alias_columns(
                native=bool_or(is_native),
                exported=bool_or(is_exported),
                same=predictions_match,
            )
        )
        .groupBy(*MODEL_KEY)
        .agg(
            *alias_columns(
                records=count("*"),
                **violation_counts,
                passed=sum(violation_counts.values()) == 0,
            )
        )
    )


def pruning_choice(
    predictions: DataFrame, corpus: DataFrame, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Select each run's pruned model using only validation rows, and flag which models were tested.

    The highest macro-F1 is selected. Ties are broken by highest `ccp_alpha`, then by model name.
    """
    scored = logged_predictions(predictions, corpus, spec, VALIDATION)
    candidates = overall_metrics(scored, MODEL_KEY, spec, ccp_alpha=F.max("ccp_alpha"))
    is_pruned = null_as_false(col("ccp_alpha") > 0)
    rank_window = Window.partitionBy("run_id").orderBy(
        is_pruned.desc(),
        F.round("macro_f1", SCORE_DECIMALS).desc(),
        desc("ccp_alpha"),
        "model",
    )
    tested_models = (
        predictions.filter(col("held_out") == TEST).select(*MODEL_KEY).distinct()
    )
    return candidates.join(
        tested_models.withColumn("tested", lit(True)), list(MODEL_KEY), "left"
    ).select(
        *MODEL_KEY,
        "ccp_alpha",
        "records",
        "macro_f1",
        (is_pruned & (row_number().over(rank_window) == 1)).alias("chosen"),
        null_as_false("tested").alias("tested"),
    )


def _training_majority_classes(
    predictions: DataFrame, corpus: DataFrame, spec: CorpusSpec
) -> DataFrame:
    """Return each run's majority class among the records it did not hold out.

    Held-out class counts are subtracted from the corpus totals to avoid a cross join between runs
    and the corpus.
    """
    class_counts = array(*(count_if(col(spec.label) == name) for name in spec.classes))
    counts_by_run = (
        predictions.select("run_id", spec.position)
        .distinct()
        .join(corpus.select(spec.position, spec.label), spec.position)
        .groupBy("run_id")
        .agg(class_counts.alias("held_out"))
        .withColumn("total", corpus.select(class_counts).scalar())
    )
    sort_keys = (
        struct(
            *alias_columns(order=col("held_out")[i] - col("total")[i], name=lit(name))
        )
        for i, name in enumerate(spec.classes)
    )
    return counts_by_run.select(
        "run_id", array_min(array(*sort_keys))["name"].alias("baseline_class")
    )
