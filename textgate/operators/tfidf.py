"""Term frequencies, vocabularies and TF-IDF weights as long-format tables.

The functions take `terms`, an array expression such as `char_grams` or `model_terms`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    length,
    lit,
    log,
    posexplode_outer,
    sort_array,
    sqrt,
    transform,
    when,
)

from textgate.corpus import COMPLAINTS, CorpusSpec
from textgate.session import ensure_parallelism
from textgate.sources.scratch import MaterializedTable

# The audit drops character n-grams with a document frequency below this.
MIN_GRAM_DOC_FREQ = 2
# Maximum term count and term length (in characters) for the broadcast part of a large vocabulary.
COMMON_TERMS, COMMON_TERM_LENGTH = 50_000, 64


def smoothed_idf(holders: Column, records: Column | int) -> Column:
    """Compute IDF from the document frequency `holders`, as if one extra record had every term."""
    return log((1 + records) / (1 + holders)) + 1


def compute_term_frequencies(
    corpus: DataFrame, terms: Column, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Count the occurrences of each term in each record.

    Terms are counted within each row by run-length encoding the sorted array. A groupBy would
    send hundreds of rows per record through a hash table and a shuffle.

    Returns:
        position, term, tf.
    """
    run_ends = transform(
        "terms",
        lambda term, index: when(~term.eqNullSafe(get("terms", index + 1)), index),
    )
    previous_end = coalesce(get("ends", col("run") - 1), lit(-1))
    return (
        ensure_parallelism(corpus)
        .select(spec.position, sort_array(terms).alias("terms"))
        .withColumn("ends", array_compact(run_ends))
        # A plain posexplode makes Spark add a size filter that would evaluate the terms twice.
        .select("*", posexplode_outer("ends").alias("run", "end"))
        .filter(col("end").isNotNull())
        .select(
            spec.position,
            get("terms", "end").alias("term"),
            (col("end") - previous_end).cast("long").alias("tf"),
        )
    )


def fit_vocabulary(
    corpus: DataFrame, terms: Column, min_doc_freq: int = 1
) -> DataFrame:
    """Return terms found in at least `min_doc_freq` records. Records without terms count for IDF.

    Returns:
        term, df, idf.
    """
    return (
        ensure_parallelism(corpus)
        .select(explode(array_distinct(terms)).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("df"))
        .filter(col("df") >= min_doc_freq)
        .withColumn("idf", smoothed_idf(col("df"), corpus.select(count("*")).scalar()))
    )


def compute_normalized_tfidf(
    counts: DataFrame, vocabulary: MaterializedTable, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Compute L2-normalized TF-IDF weights per record, dropping out-of-vocabulary terms first.

    Returns:
        position, term, weight.
    """
    tfidf = col("tf") * col("idf")
    weight = tfidf / sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(spec.position)))
    return _join_idf(counts, vocabulary).select(
        spec.position, "term", weight.alias("weight")
    )


def _join_idf(counts: DataFrame, vocabulary: MaterializedTable) -> DataFrame:
    """Join the vocabulary on term, broadcasting the most frequent terms to avoid shuffle skew."""
    if vocabulary.is_small:
        return counts.join(vocabulary.for_join(), "term")
    common_terms = broadcast(
        vocabulary.frame.filter(length("term") <= COMMON_TERM_LENGTH)
        .orderBy(desc("df"), "term")
        .limit(COMMON_TERMS)
    )
    remaining_counts = counts.join(common_terms, "term", "left_anti").join(
        vocabulary.for_join(), "term"
    )
    return counts.join(common_terms, "term").unionByName(remaining_counts)
