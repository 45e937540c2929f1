"""Word TF-IDF features for the classifier."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from textgate.functions.text import model_terms
from textgate.operators.tfidf import smoothed_idf

TERMS, FEATURES = "_terms", "_features"
# Terms never contain this character, so hashed feature names cannot collide with them.
HASHED_TERM_PREFIX = "#"


@dataclass(frozen=True)
class WordVectorizer:
    """A fixed-size TF-IDF vectorizer that covers every term and transforms without a shuffle.

    A tree considers only a few features per split. With one feature per word, most would be rare
    names and a split would seldom sample a useful one. The most discriminative terms therefore get
    dedicated features, and the rest use feature hashing.

    Attributes:
        terms: Vocabulary of terms with a dedicated feature.
        hashed_features: Number of hash buckets for out-of-vocabulary terms. 0 drops those terms.
        idf: IDF weight per feature, vocabulary terms first; 0 if absent from the training data.
    """

    terms: list[str]
    hashed_features: int
    idf: list[float]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        label_col: str,
        class_sizes: Mapping[str, int],
        vocab_size: int,
        hashed_features: int,
    ) -> WordVectorizer:
        """Fit on the `TERMS` and label columns, selecting `vocab_size` terms by chi-squared."""
        terms = _select_discriminative_terms(
            training_df, label_col, class_sizes, vocab_size
        )
        unweighted = cls(terms, hashed_features, [])
        doc_features_df = training_df.select(
            explode(array_distinct(unweighted._feature_names)).alias("name")
        )
        idf_expr = smoothed_idf(count("*"), sum(class_sizes.values()))
        idf = dict(doc_features_df.groupBy("name").agg(idf_expr).collect())
        return replace(
            unweighted, idf=[idf.get(name, 0.0) for name in unweighted.features]
        )

    @property
    def features(self) -> list[str]:
        """The feature names, or a placeholder if there are none, as MLlib requires at least one."""
        bucket_names = [
            f"{HASHED_TERM_PREFIX}{bucket}" for bucket in range(self.hashed_features)
        ]
        return [*self.terms, *bucket_names] or [""]

    def transform(self, df: DataFrame, text_col: Column | str) -> DataFrame:
        """Add the text's L2-normalized TF-IDF vector as the `FEATURES` column."""
        return self.weigh(df.withColumn(TERMS, model_terms(text_col)))

    def weigh(self, df: DataFrame) -> DataFrame:
        """Replace the `TERMS` column with normalized TF-IDF vectors in `FEATURES`."""
        mapped_df = df.withColumn(TERMS, self._feature_names)
        return self._stages.transform(mapped_df).drop(TERMS, "_counts", "_weights")

    @cached_property
    def _feature_names(self) -> Column:
        def to_feature_name(term: Column) -> Column:
            bucket = (
                pmod(xxhash64(term), self.hashed_features)
                if self.hashed_features
                else ""
            )
            bucket_name = concat(lit(HASHED_TERM_PREFIX), lit(bucket).cast("string"))
            return when(term.isin(self.terms), term).otherwise(bucket_name)

        return F.transform(TERMS, to_feature_name)

    @cached_property
    def _stages(self) -> PipelineModel:
        return PipelineModel(
            [
                CountVectorizerModel.from_vocabulary(self.features, TERMS, "_counts"),
                ElementwiseProduct(
                    scalingVec=self.idf, inputCol="_counts", outputCol="_weights"
                ),
                Normalizer(inputCol="_weights", outputCol=FEATURES),
            ]
        )


def _select_discriminative_terms(
    training_df: DataFrame,
    label_col: str,
    class_sizes: Mapping[str, int],
    vocab_size: int,
) -> list[str]:
    """Return the top terms by chi-squared association between term presence and class."""

    def chi_squared_component(class_name: str) -> Column:
        expected = count("*") * (class_sizes[class_name] / sum(class_sizes.values()))
        return (count_if(col(label_col) == class_name) - expected) ** 2 / expected

    ranked_df = (
        training_df.select(label_col, explode(array_distinct(TERMS)).alias("term"))
        .groupBy("term")
        .agg(
            sum(chi_squared_component(name) for name in sorted(class_sizes)).alias(
                "chi_squared"
            )
        )
        .orderBy(desc("chi_squared"), "term")
    )
    return [row.term for row in ranked_df.limit(vocab_size).collect()]
