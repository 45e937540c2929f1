"""Turn raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return exactly the `documents` columns. Empty input gives empty output. Rows with null
or duplicate ids are treated as separate documents, and only the third stage deduplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, when

from textgate.llm.columns import use_small_batches
from textgate.llm.jaccard.join import drop_near_duplicates
from textgate.llm.language_id import LETTER, with_language
from textgate.llm.pseudonyms import with_pseudonyms
from textgate.llm.queries import (
    language_model,
    packing_manifest,
    get_or_create_pseudonym_key,
    read_documents,
)
from textgate.llm.repetition import with_repetition_metrics
from textgate.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Text in an unknown script, or random letters, scores near 0; a few real words score about 0.3.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in `lang`.

    A document's own `lang` may be null. If no row is labeled, every text with a letter is kept.
    """
    use_small_batches(spark)
    model = language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(LETTER)).select(*DOCUMENT_COLUMNS)
    scored_df = with_language(docs, model)
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has too few words, or is too repetitive."""
    use_small_batches(spark)
    return with_repetition_metrics(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate, keeping the row with the smallest id per cluster of exact or near duplicates.

    Null ids sort last. Ties between equal ids are broken by a row hash.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in `text` and adjust `n_chars` to match, preserving all rows and nulls."""
    use_small_batches(spark)
    pseudonymized_df = with_pseudonyms(docs, get_or_create_pseudonym_key(spark))
    text = when(col("text").isNotNull(), col("pseudonymized"))
    n_chars = aggregate(
        "findings",
        col("n_chars").cast("long"),
        lambda acc, finding: acc + finding["new_length"] - finding["length"],
    )
    return pseudonymized_df.withColumns({"text": text, "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences and return one row per piece.

    Every row is packed, including duplicates. A null or empty text yields only the EOS token.
    """
    use_small_batches(spark)
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", drop_repetitive),
    ("jaccard_join", keep_one_per_class),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name).frame
    return docs
