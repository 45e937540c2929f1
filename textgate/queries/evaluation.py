"""Evaluation queries for logged models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from textgate.operators import evaluation
from textgate.operators.shortcuts import label_term_group
from textgate.plans.tracking import ResultStore
from textgate.queries.sql_parts import (
    CLASSES,
    UNNEST_CLASSES,
    HAS_LABEL_TERM,
    HAS_OWN_LABEL_TERM,
)
from textgate.sources.scratch import new_scratch_path
from textgate.sources.tables import read_corpus, read_table


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "run_predictions"), read_corpus(spark, data_dir)


def _read_labeled_predictions(
    spark: SparkSession, data_dir: str, *facts: Column | str
) -> DataFrame:
    return evaluation.logged_predictions(*_read_inputs(spark, data_dir), facts=facts)


def _labeled_predictions_sql(held_out: str = "test") -> str:
    return f"""(
        SELECT *, CASE WHEN {HAS_OWN_LABEL_TERM} THEN 'own' WHEN {HAS_LABEL_TERM} THEN 'other'
                       ELSE 'none' END AS term_group
        FROM (SELECT DISTINCT * FROM run_predictions) JOIN complaints USING (row_pos)
        WHERE runtime = 'native' AND held_out = '{held_out}'
          AND urgency IN {CLASSES} AND prediction IN {CLASSES})"""


def _macro_f1_sql(pred_col: str = "prediction") -> str:
    f1_exprs = (
        f"""2 * count(*) FILTER (urgency = {label} AND {pred_col} = {label})
            / nullif(count(*) FILTER (urgency = {label}) + count(*) FILTER ({pred_col} = {label}), 0)"""
        for label in ("'low'", "'medium'", "'high'")
    )
    return f"list_avg([{', '.join(f1_exprs)}])"


LABELED_PREDICTIONS = _labeled_predictions_sql()
METRICS = f"""
    count(*) AS records, {_macro_f1_sql()} AS macro_f1,
    avg((urgency = prediction)::INT) AS accuracy"""
HIGH_RECALL = "avg((prediction = 'high')::INT) FILTER (urgency = 'high') AS high_recall"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by true and predicted class for each logged model."""
    return evaluation.confusion_matrix(_read_labeled_predictions(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
    SELECT run_id, model, urgency, prediction, count(row_pos) AS records
    FROM (SELECT *, {UNNEST_CLASSES} AS prediction
          FROM (SELECT DISTINCT run_id, model, {UNNEST_CLASSES} AS urgency FROM {LABELED_PREDICTIONS}))
    LEFT JOIN {LABELED_PREDICTIONS} USING (run_id, model, urgency, prediction) GROUP BY ALL"""


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each logged model."""
    return evaluation.class_metrics(_read_labeled_predictions(spark, data_dir))


CLASS_METRICS_SQL = f"""
    SELECT run_id, model, class AS urgency, support, predicted,
           coalesce(hits / nullif(predicted, 0), 0) AS precision,
           coalesce(hits / nullif(support, 0), 0) AS recall,
           coalesce(2 * hits / nullif(support + predicted, 0), 0) AS f1
    FROM (SELECT run_id, model, class, count(*) FILTER (urgency = class) AS support,
                 count(*) FILTER (prediction = class) AS predicted,
                 count(*) FILTER (urgency = class AND prediction = class) AS hits
          FROM (SELECT *, {UNNEST_CLASSES} AS class FROM {LABELED_PREDICTIONS}) GROUP BY ALL)"""


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro-F1 and accuracy for each logged model."""
    return evaluation.overall_metrics(_read_labeled_predictions(spark, data_dir))


MACRO_F1_SQL = (
    f"SELECT run_id, model, {METRICS} FROM {LABELED_PREDICTIONS} GROUP BY run_id, model"
)


def ordinal_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by signed urgency rank error for each logged model."""
    return evaluation.ordinal_errors(_read_labeled_predictions(spark, data_dir))


ORDINAL_ERRORS_SQL = f"""
    SELECT run_id, model,
           list_position(['low', 'medium', 'high'], prediction)
               - list_position(['low', 'medium', 'high'], urgency) AS rank_error,
           count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY run_id, model) AS share
    FROM {LABELED_PREDICTIONS} GROUP BY run_id, model, rank_error"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each logged model beats its majority-class baseline on macro-F1."""
    return evaluation.quality_gate(*_read_inputs(spark, data_dir))


QUALITY_GATE_SQL = f"""
    WITH training AS (
        SELECT run_id, class, (
            SELECT count(*) FROM complaints WHERE urgency = class AND row_pos NOT IN (
                SELECT row_pos FROM run_predictions p WHERE p.run_id = r.run_id)) AS size
        FROM (SELECT DISTINCT run_id, {UNNEST_CLASSES} AS class FROM run_predictions) r),
    baselines AS (
        SELECT run_id, first(class ORDER BY size DESC, class) AS baseline_class
        FROM training GROUP BY run_id)
    SELECT run_id, model, count(*) AS records, baseline_class, {_macro_f1_sql()} AS model_f1,
           {_macro_f1_sql("baseline_class")} AS baseline_f1,
           round(model_f1, 9) > round(baseline_f1, 9) AS passed
    FROM {LABELED_PREDICTIONS} JOIN baselines USING (run_id) GROUP BY run_id, model, baseline_class"""


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's metrics per age group with at least 20 test records."""
    return evaluation.subgroup_metrics(
        _read_labeled_predictions(spark, data_dir, "age_group")
    )


SUBGROUP_METRICS_SQL = f"""
    SELECT run_id, model, age_group, {METRICS}, {HIGH_RECALL}
    FROM {LABELED_PREDICTIONS} GROUP BY run_id, model, age_group HAVING count(*) >= 20"""


def label_term_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's metrics by label term in the text (own, other or none)."""
    predictions = _read_labeled_predictions(
        spark, data_dir, label_term_group().alias("term_group")
    )
    return evaluation.overall_metrics(
        predictions, [*evaluation.MODEL_KEY, "term_group"]
    )


LABEL_TERM_METRICS_SQL = f"""
    SELECT run_id, model, term_group, {METRICS} FROM {LABELED_PREDICTIONS} GROUP BY run_id, model, term_group"""


def prediction_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model's exported and native predictions match on every test record."""
    return evaluation.prediction_parity(read_table(spark, data_dir, "run_predictions"))


PREDICTION_PARITY_SQL = """
    WITH tested AS (SELECT DISTINCT * FROM run_predictions WHERE held_out = 'test')
    SELECT run_id, model, count(*) AS records,
           count(*) FILTER (n.runtime <> e.runtime AND n.prediction IS DISTINCT FROM e.prediction)
               AS mismatches,
           count(*) - count(e.runtime) AS missing_exported,
           count(*) - count(n.runtime) AS missing_native,
           mismatches + missing_exported + missing_native = 0 AS passed
    FROM (FROM tested WHERE runtime = 'native') n
    FULL JOIN (FROM tested WHERE runtime = 'exported') e USING (run_id, model, row_pos)
    GROUP BY run_id, model"""


def pruning_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best pruned candidate by validation macro-F1."""
    return evaluation.pruning_choice(*_read_inputs(spark, data_dir))


PRUNING_CHOICE_SQL = f"""
    SELECT run_id, model, alpha AS ccp_alpha, records, macro_f1,
           coalesce(alpha > 0, false) AND 1 = row_number() OVER (
               PARTITION BY run_id, alpha > 0 ORDER BY round(macro_f1, 9) DESC, alpha DESC, model)
               AS chosen,
           EXISTS (FROM run_predictions p
                   WHERE p.run_id = v.run_id AND p.model = v.model AND held_out = 'test') AS tested
    FROM (SELECT run_id, model, max(ccp_alpha) AS alpha, {METRICS}
          FROM {_labeled_predictions_sql("validation")} GROUP BY run_id, model) v"""


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every run, log the latest run again, and return the stored metrics."""
    predictions = _read_labeled_predictions(spark, data_dir)
    runs = read_table(spark, data_dir, "training_runs")
    result_store = ResultStore(spark, new_scratch_path(spark, "results"))
    result_store.log(predictions, runs)
    latest_run_id = result_store.metrics.read().agg(F.max("run_id")).first()[0]
    result_store.log(predictions.filter(col("run_id") == latest_run_id), runs)
    return result_store.metrics.read()


STORED_METRICS_SQL = f"""
    SELECT run_id, model, unnest(['records', 'accuracy', 'macro_f1', 'high_recall']) AS metric,
           unnest([records, accuracy, macro_f1, coalesce(high_recall, 0)]) AS metric_value,
           dataset_md5
    FROM (SELECT run_id, model, {METRICS}, {HIGH_RECALL} FROM {LABELED_PREDICTIONS} GROUP BY run_id, model)
    LEFT JOIN training_runs USING (run_id)"""
