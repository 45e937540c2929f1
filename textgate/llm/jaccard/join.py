"""Cluster, list or drop near-duplicate documents based on their word shingles.

Texts are lowercased and split into words on ASCII whitespace. Two documents are *linked* if the
Jaccard similarity of their shingle sets meets the threshold, and a *class* is a connected component
of links. There are no false positives, and `JaccardSettings.target_recall` bounds the probability
of a false negative.

Identical texts are always linked, so null, empty and blank texts form one class. Rows are keyed by
text, so null and duplicate ids are safe. Null ids sort last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from textgate.errors import require_columns
from textgate.llm.columns import map_texts, sanitized_text
from textgate.llm.jaccard.forest import group_candidates
from textgate.llm.jaccard.lookup import bloom_prefilter
from textgate.llm.jaccard.minhash import JaccardSettings, compute_signatures
from textgate.llm.jaccard.storage import limit_partitions_by_source, materialize_sized
from textgate.llm.jaccard.verify import (
    verification_groups,
    verified_links,
    verified_pairs,
)
from textgate.operators.graph import (
    symmetrize_edges,
    connected_components,
    join_endpoint_attributes,
)
from textgate.operators.joins import join_groups
from textgate.sources.scratch import MaterializedTable, materialize


def cluster_documents(
    documents: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    settings: JaccardSettings = JaccardSettings(),
) -> DataFrame:
    """Assign each document to a class, returning one row per document regardless of class size.

    Returns:
        `doc_id`, `class_id` (the smallest id in the class), `class_size`, and `n_links`, the number
        of other documents linked to this one.
    """
    keyed_df = _with_digest(documents, text, doc_id)
    classes = _find_duplicate_classes(keyed_df, settings, counted=True)
    doc_digests = keyed_df.select("doc_id", "digest")
    return join_groups(
        doc_digests, classes, "digest", size="copies", salt="doc_id"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    settings: JaccardSettings = JaccardSettings(),
) -> DataFrame:
    """Keep the row with the smallest id in each class, with all its columns. Break ties by hash.

    Most documents without duplicates bypass the shuffle.
    """
    keyed_df = _with_digest(documents, text, doc_id)
    classes = _find_duplicate_classes(keyed_df, settings, counted=False)
    singletons = bloom_prefilter(
        keyed_df, classes.frame, "digest", classes.rows, "anti"
    )
    dropped_digests = classes.frame.filter(~col("leads")).select("digest")
    sort_key = struct(_nulls_last("doc_id"), xxhash64(col("row").cast("string")))
    representatives = (
        bloom_prefilter(keyed_df, classes.frame, "digest", classes.rows)
        .groupBy("digest")
        .agg(min_by("row", sort_key).alias("row"))
        .join(dropped_digests.hint("merge"), "digest", "anti")
    )
    return singletons.select("row.*").union(representatives.select("row.*"))


def similar_pairs(
    documents: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    settings: JaccardSettings = JaccardSettings(),
) -> DataFrame:
    """Return every linked pair of distinct texts, identifying each text by its smallest document id.

    Unlike `cluster_documents`, the output is quadratic in the size of a near-duplicate group.

    Returns:
        `left_id`, `right_id` (greater than or equal to `left_id`) and `jaccard`.
    """
    keyed_df = _with_digest(documents, text, doc_id)
    texts = _distinct_texts(keyed_df, settings)
    candidates = _find_candidates(keyed_df, texts, settings)
    pairs = materialize(verified_pairs(candidates, settings), "pairs").frame
    degrees = symmetrize_edges(pairs).groupBy("node").agg(count("*").alias("degree"))
    endpoints = degrees.join(
        texts.frame.select(col("text").alias("node"), "first_id"), "node"
    )
    id_columns = ("left_first_id", "right_first_id")
    return join_endpoint_attributes(pairs, materialize(endpoints, "ends")).select(
        least(*map(_nulls_last, id_columns))["id"].alias("left_id"),
        greatest(*map(_nulls_last, id_columns))["id"].alias("right_id"),
        "jaccard",
    )


def _with_digest(documents: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Select `doc_id`, `content`, its 128-bit `digest`, and the input `row` nested to avoid name clashes."""
    require_columns(documents, doc_id)
    content = sanitized_text(documents, text)
    digest = struct(
        xxhash64(content).alias("low"), xxhash64(lit(1), content).alias("high")
    )
    columns = {
        "doc_id": col(doc_id),
        "content": content,
        "digest": digest,
        "row": struct("*"),
    }
    return documents.select(*(column.alias(name) for name, column in columns.items()))


def _distinct_texts(
    keyed_df: DataFrame, settings: JaccardSettings
) -> MaterializedTable:
    """Deduplicate by `digest`, adding `first_id`, `copies`, `signature`, `shingles` and a `text` id."""
    signature_col = map_texts(
        col("content"),
        lambda chunk: compute_signatures(chunk, settings),
        "signature binary, shingles long",
    )
    texts = (
        keyed_df.select("digest", "doc_id", signature_col.alias("signed"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("signed.signature").alias("signature"),
            first("signed.shingles").alias("shingles"),
        )
        .withColumn("text", monotonically_increasing_id())
    )
    return materialize(texts, "signatures")


def _find_candidates(
    keyed_df: DataFrame, texts: MaterializedTable, settings: JaccardSettings
) -> DataFrame:
    """Return the texts that belong to a candidate pair, with their content and verification groups."""
    load = greatest(
        col("shingles") / settings.block_shingles, lit(1 / settings.block_texts)
    )
    metadata = texts.frame.select("text", "digest", "copies", load.alias("load"))
    members = materialize_sized(
        texts, group_candidates(texts, settings).join(metadata, "text"), "candidates"
    )
    prefiltered_df = bloom_prefilter(keyed_df, members.frame, "digest", members.rows)
    contents = prefiltered_df.groupBy("digest").agg(first("content").alias("payload"))
    return contents.join(verification_groups(members).hint("merge"), "digest").drop(
        "digest"
    )


def _find_duplicate_classes(
    keyed_df: DataFrame, settings: JaccardSettings, counted: bool
) -> MaterializedTable:
    """Return one row per distinct text in a class with more than one document.

    Returns:
        `digest`, `copies`, `class_id`, `class_size`, `leads` (whether the text is the class
        representative) and, if `counted`, the `n_links` of each document with that text.
    """
    texts = _distinct_texts(keyed_df, settings)
    links = verified_links(
        _find_candidates(keyed_df, texts, settings), settings, counted
    )
    materialized_links = materialize(links, "links").frame
    edges = materialized_links.select("text", "root").toDF("left", "right")
    components = limit_partitions_by_source(texts, connected_components(edges))
    link_counts = materialized_links.groupBy("text").agg(F.sum("links").alias("links"))
    members = (
        texts.frame.select("text", "digest", "copies", "first_id")
        .join(
            link_counts.join(components.toDF("text", "component"), "text"),
            "text",
            "left",
        )
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .withColumn("component", coalesce("component", "text"))
        .filter(col("n_links") > 0)
    )
    materialized_members = materialize_sized(texts, members, "linked").frame
    summaries = materialized_members.groupBy("component").agg(
        F.min("first_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        min_by("text", struct(_nulls_last("first_id"), "digest")).alias("leader"),
    )
    summaries_table = materialize_sized(texts, summaries, "summaries")
    joined_df = join_groups(
        materialized_members,
        summaries_table,
        "component",
        size="class_size",
        salt="text",
    )
    is_representative = (col("text") == col("leader")).alias("leads")
    output_columns = [
        "digest",
        "copies",
        "class_id",
        "class_size",
        is_representative,
    ] + ["n_links"] * counted
    return materialize_sized(texts, joined_df.select(*output_columns), "classes")


def _nulls_last(name: str) -> Column:
    return struct(col(name).isNull().alias("is_null"), col(name).alias("id"))
