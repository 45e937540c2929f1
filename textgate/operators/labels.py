"""Map published labels to product classes and compute the majority-class baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct, when

from textgate.corpus import COMPLAINTS, TEST, TRAIN, CorpusSpec
from textgate.functions.logic import translate


def map_labels(corpus: DataFrame, spec: CorpusSpec = COMPLAINTS) -> DataFrame:
    """Build the model input table: position, `text`, label and `classification`.

    Labels are never imputed or corrected. See `unmapped_labels` for the excluded records.
    """
    return corpus.filter(spec.has_class()).select(
        spec.position,
        col(spec.text).alias("text"),
        spec.label,
        translate(col(spec.label), spec.class_mapping).alias("classification"),
    )


def unmapped_labels(corpus: DataFrame, spec: CorpusSpec = COMPLAINTS) -> DataFrame:
    """Return the position and label of records whose label does not exactly match a class."""
    return corpus.filter(~spec.has_class()).select(spec.position, spec.label)


def invalid_records(corpus: DataFrame, spec: CorpusSpec = COMPLAINTS) -> DataFrame:
    """Return the position and rejection `reason` of records that are invalid for training."""
    reason = when(spec.has_class(), "blank_text").otherwise("unknown_label")
    return corpus.filter(~spec.is_valid()).select(spec.position, reason.alias("reason"))


def majority_class(
    train_records: DataFrame, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Return the most frequent class as a 1x1 DataFrame (null if none), breaking ties alphabetically."""
    class_counts = train_records.filter(spec.has_class()).groupBy(spec.label).count()
    return class_counts.select(min_by(spec.label, struct(-col("count"), spec.label)))


def majority_baseline(corpus: DataFrame, spec: CorpusSpec = COMPLAINTS) -> DataFrame:
    """Predict the training set's majority class for every valid test record."""
    prediction = majority_class(corpus.filter(spec.is_valid_in(TRAIN)), spec).scalar()
    return corpus.filter(spec.is_valid_in(TEST)).select(
        spec.position, spec.label, prediction.alias("prediction")
    )
