"""Random forest text classifier using word-level TF-IDF features."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from textgate.corpus import COMPLAINTS, CorpusSpec
from textgate.errors import InputError, require_string_column
from textgate.functions.logic import translate
from textgate.functions.text import model_terms
from textgate.model.vectorizer import FEATURES, TERMS, WordVectorizer
from textgate.session import ensure_parallelism
from textgate.sources.scratch import materialize

MAX_PARTITION_ROWS = 500_000


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for the vectorizer and random forest.

    Attributes:
        own_terms: Vocabulary size. The most discriminative terms each get a dedicated feature.
        hashed_features: Number of hash buckets for out-of-vocabulary terms. 0 drops those terms.
        trees: Number of trees.
        max_depth: Maximum tree depth, at most 30. Pruning lowers it.
        min_leaf_share: Minimum fraction of training rows per leaf.
        feature_share: Fraction of features considered at each split.
        seed: Random seed for reproducible training.
    """

    own_terms: int = 256
    hashed_features: int = 128
    trees: int = 50
    max_depth: int = 12
    min_leaf_share: float = 0.002
    feature_share: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class TextClassifier:
    """A fitted vectorizer and random forest, with the labels for the forest's class indices."""

    vectorizer: WordVectorizer
    forest: RandomForestClassificationModel
    classes: tuple[str, ...]
    class_mapping: Mapping[str, str]
    settings: ForestSettings

    @property
    def nodes(self) -> int:
        """The total number of nodes across all trees."""
        return self.forest.totalNumNodes

    @property
    def depth(self) -> int:
        """The depth of the deepest tree."""
        return max(tree.depth for tree in self.forest.trees)

    def predict(
        self, rows: DataFrame, text_col: Column | str, output_col: str = "prediction"
    ) -> DataFrame:
        """Add a column with the predicted label. Supports batch and streaming DataFrames."""
        predictions_df = self.forest.transform(
            self.vectorizer.transform(rows, text_col)
        )
        prediction_col = self.forest.getPredictionCol()
        label = lit(list(self.classes))[col(prediction_col).cast("int")]
        return predictions_df.withColumn(output_col, label).drop(
            FEATURES, prediction_col
        )

    def classify(self, rows: DataFrame) -> DataFrame:
        """Predict the product `classification` from the string column `text`, for serving."""
        require_string_column(rows, "text")
        return self.predict(rows, "text", "classification").withColumn(
            "classification", translate(col("classification"), self.class_mapping)
        )


@dataclass(frozen=True)
class TrainingSet:
    """Vectorized training data that can be reused to fit multiple forests."""

    features: DataFrame
    vectorizer: WordVectorizer
    class_sizes: Mapping[str, int]
    spec: CorpusSpec

    @property
    def majority_class(self) -> str:
        """The baseline prediction: the most frequent class, with ties broken alphabetically."""
        return min(self.class_sizes, key=lambda name: (-self.class_sizes[name], name))

    def fit(self, settings: ForestSettings) -> TextClassifier:
        """Train a random forest with the given settings."""
        classes = self.spec.classes
        class_mapping = self.spec.class_mapping
        forest = RandomForestClassifier(
            featuresCol=FEATURES,
            labelCol="_class",
            predictionCol="_predicted_class",
            rawPredictionCol="",
            probabilityCol="",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            minWeightFractionPerNode=settings.min_leaf_share,
            featureSubsetStrategy=str(settings.feature_share),
            seed=settings.seed,
        ).fit(self.features)
        return TextClassifier(self.vectorizer, forest, classes, class_mapping, settings)


@contextmanager
def training_set(
    rows: DataFrame,
    spec: CorpusSpec = COMPLAINTS,
    settings: ForestSettings = ForestSettings(),
) -> Iterator[TrainingSet]:
    """Fit the vectorizer on labelled rows and cache their features until the context exits.

    MLlib draws bootstrap samples per partition, so rows are partitioned and sorted by position,
    with a partition count that depends only on the row count. The same input therefore produces
    the same forest on any cluster, even after task retries.
    """
    terms_df = ensure_parallelism(rows.filter(spec.has_class())).select(
        spec.position, spec.label, model_terms(spec.text).alias(TERMS)
    )
    count_exprs = {
        f"class {name}": count_if(col(spec.label) == name) for name in spec.classes
    }
    materialized = materialize(terms_df, "training-terms", **count_exprs)
    if not materialized.rows:
        raise InputError("There are no valid rows to train on")
    class_sizes = {
        name: size
        for name in spec.classes
        if (size := materialized.totals[f"class {name}"])
    }
    vectorizer = WordVectorizer.fit(
        materialized.frame,
        spec.label,
        class_sizes,
        settings.own_terms,
        settings.hashed_features,
    )
    num_partitions = math.ceil(
        max(math.sqrt(materialized.rows) / 16, materialized.rows / MAX_PARTITION_ROWS)
    )
    partitioned_df = materialized.frame.repartition(num_partitions, spec.position)
    label_to_index = {name: float(index) for index, name in enumerate(spec.classes)}
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(label_to_index)}}
    features_df = vectorizer.weigh(
        partitioned_df.sortWithinPartitions(spec.position)
    ).select(
        FEATURES,
        translate(col(spec.label), label_to_index).alias(
            "_class", metadata=label_metadata
        ),
    )
    features_df.persist()
    try:
        yield TrainingSet(features_df, vectorizer, class_sizes, spec)
    finally:
        features_df.unpersist()


def train(
    rows: DataFrame,
    spec: CorpusSpec = COMPLAINTS,
    settings: ForestSettings = ForestSettings(),
) -> tuple[TextClassifier, str]:
    """Train on labelled rows and return the classifier and the baseline majority class."""
    with training_set(rows, spec, settings) as dataset:
        return dataset.fit(settings), dataset.majority_class
