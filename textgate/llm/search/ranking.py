"""Rank a corpus against a set of queries in two scans, without shuffling documents.

The first scan computes the corpus size and the document frequency of each query term. In the
second, each task builds trees over its partition and keeps the top-k hits per query. Only those
hits are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    floor,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from textgate.llm.arrays import iter_row_chunks
from textgate.llm.columns import WorkerSingleton, select_id_and_text
from textgate.llm.search.terms import CorpusSize, Lexicon, BM25Scoring, TermVectors
from textgate.llm.search.tree import (
    HIT_DTYPE,
    LARGEST_ID,
    DocumentBlock,
    DocumentTree,
    TopKHits,
    QueryBatch,
)
from textgate.sources.scratch import materialize

HIT_SCHEMA = "query long, item_id long, doc_id long, score long"
# Hits from this many tasks are reduced to a partial top-k before the global merge.
TASKS_PER_MERGE_GROUP = 1024


@dataclass(frozen=True)
class SearchLimits:
    """Limits on broadcast size and per-task memory. They never affect the results.

    Attributes:
        wave_bytes: Approximate size of the query text broadcast at once. Larger query sets are
            split into buckets, each requiring its own corpus scans.
        tree_queries: Number of queries that share a tree.
        tree_documents: Maximum number of documents per tree.
        tree_cells: Maximum size of a tree's document-term matrix, in cells.
    """

    wave_bytes: int = 8 << 20
    tree_queries: int = 256
    tree_documents: int = 8192
    tree_cells: int = 16 << 20

    def __post_init__(self) -> None:
        if (
            min(
                self.wave_bytes, self.tree_queries, self.tree_documents, self.tree_cells
            )
            < 1
        ):
            raise ValueError("Every size must be positive")


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    top: int = 10,
    scoring: BM25Scoring = BM25Scoring(),
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    item_text: str = "text",
    item_id: str = "item_id",
    sizes: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the exact `top` highest-scoring documents per item, or fewer if fewer score above 0.

    Every occurrence of a term in an item counts. Ties are broken by ascending ID, nulls last.
    Null or empty text has no terms: such documents are ignored, and such items produce no rows.
    `documents` is not deduplicated, so a duplicate row may occupy several ranks. Duplicate items
    are ranked once, while items with the same ID but different text are ranked separately. Other
    columns are dropped. The result is empty if either input is empty.

    Returns:
        A DataFrame with `item_id`, `rank` (1-based), `doc_id` and `score`.
    """
    if top < 1:
        raise ValueError("At least one document must be asked for")
    corpus = select_id_and_text(documents, doc_id, text)
    distinct_items = materialize(
        select_id_and_text(items, item_id, item_text).distinct(), "items"
    )
    num_buckets = max(1, math.ceil(distinct_items.size / sizes.wave_bytes))

    def rank_bucket(bucket: int) -> DataFrame:
        bucket_items = distinct_items.frame.filter(
            pmod(xxhash64("id", "text"), num_buckets) == bucket
        ).toArrow()
        ranked_df = _merge_top_k(
            _search_partitions(corpus, bucket_items, top, scoring, sizes), top
        )
        return materialize(ranked_df, "ranks").frame if num_buckets > 1 else ranked_df

    return reduce(DataFrame.union, map(rank_bucket, range(num_buckets)))


def _compute_corpus_stats(
    corpus: DataFrame, lexicon: Lexicon
) -> tuple[CorpusSize, np.ndarray]:
    """Return the corpus size and each term's document frequency, pre-aggregated per partition."""
    shared_lexicon = WorkerSingleton(corpus.sparkSession, lambda: lexicon)
    num_counters = lexicon.size + 2

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(num_counters, np.int64)
        for _, texts in iter_row_chunks(batches):
            vectors, lengths = shared_lexicon.get().count(texts)
            counters += np.bincount(vectors.terms, minlength=num_counters)
            counters[-2:] += np.count_nonzero(lengths), lengths.sum()
        nonzero_ids = np.flatnonzero(counters)
        yield pa.record_batch({"counter": nonzero_ids, "count": counters[nonzero_ids]})

    partial_counts_df = corpus.select("text").mapInArrow(
        count_partition, "counter long, count long"
    )
    counter_ids, counts = (
        partial_counts_df.groupBy("counter").sum("count").toArrow().columns
    )
    totals = np.zeros(num_counters, np.int64)
    totals[counter_ids.to_numpy()] = counts.to_numpy()
    return CorpusSize(*totals[-2:].tolist()), totals[:-2]


def _search_partitions(
    corpus: DataFrame,
    items: pa.Table,
    top: int,
    scoring: BM25Scoring,
    sizes: SearchLimits,
) -> DataFrame:
    """Return each partition's top-k hits per item, with schema `HIT_SCHEMA`.

    The `query` column is the item's row index in `items`.
    """
    item_ids, item_texts = (items[name].combine_chunks() for name in ("id", "text"))
    lexicon = Lexicon(item_texts)
    corpus_size, doc_freqs = _compute_corpus_stats(corpus, lexicon)
    vectors = lexicon.count(item_texts)[0]
    weights = scoring.weights(doc_freqs, corpus_size)
    query_batches = {
        offset: QueryBatch(
            vectors.rows(slice(offset, offset + sizes.tree_queries)), doc_freqs, weights
        )
        for offset in range(0, len(items), sizes.tree_queries)
    }
    query_batches = {
        offset: queries
        for offset, queries in query_batches.items()
        if len(queries.terms)
    }
    if not query_batches:
        return corpus.sparkSession.createDataFrame([], HIT_SCHEMA)
    shared_state = WorkerSingleton(
        corpus.sparkSession, lambda: (lexicon, query_batches, item_ids)
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_lexicon, worker_queries, worker_item_ids = shared_state.get()
        top_hits_by_offset = {
            offset: TopKHits(queries.count, top)
            for offset, queries in worker_queries.items()
        }
        for block in _iter_document_blocks(
            batches, worker_lexicon, scoring, corpus_size, sizes
        ):
            for offset, queries in worker_queries.items():
                docs_per_tree = np.clip(
                    sizes.tree_cells // len(queries.terms), 1, sizes.tree_documents
                )
                for start in range(0, len(block.hits), docs_per_tree):
                    tree = DocumentTree(
                        block.rows(slice(start, start + docs_per_tree)),
                        queries,
                        scoring,
                    )
                    tree.search(top_hits_by_offset[offset])
        for offset, top_hits in top_hits_by_offset.items():
            yield _hits_to_record_batch(top_hits, offset, worker_item_ids)

    return corpus.mapInArrow(search_partition, HIT_SCHEMA)


def _iter_document_blocks(
    batches: Iterable[pa.RecordBatch],
    lexicon: Lexicon,
    scoring: BM25Scoring,
    corpus_size: CorpusSize,
    sizes: SearchLimits,
) -> Iterator[DocumentBlock]:
    """Yield a partition's documents as term vectors, in blocks with bounded rows and entries."""

    def concat_blocks(blocks: list[DocumentBlock]) -> DocumentBlock:
        vectors, length_norms, hits = zip(*blocks)
        return DocumentBlock(
            TermVectors.stacked(vectors), np.hstack(length_norms), np.hstack(hits)
        )

    buffer, num_rows, num_entries = [], 0, 0
    for rows, texts in iter_row_chunks(batches):
        vectors, lengths = lexicon.count(texts)
        hits = np.zeros(len(rows), HIT_DTYPE)
        hits["doc_id"], hits["no_id"] = (
            rows["id"].fill_null(LARGEST_ID),
            rows["id"].is_null(),
        )
        buffer.append(
            DocumentBlock(vectors, scoring.dampings(lengths, corpus_size), hits)
        )
        num_rows = num_rows + len(rows)
        num_entries = num_entries + len(vectors.terms)
        if num_rows >= sizes.tree_documents or 8 * num_entries >= sizes.tree_cells:
            yield concat_blocks(buffer)
            buffer, num_rows, num_entries = [], 0, 0
    if buffer:
        yield concat_blocks(buffer)


def _hits_to_record_batch(
    top_hits: TopKHits, query_offset: int, item_ids: pa.Array
) -> pa.RecordBatch:
    is_filled = top_hits.hits["loss"] < 0
    query_indices = query_offset + np.nonzero(is_filled)[0]
    hits = top_hits.hits[is_filled]
    doc_ids = pa.array(hits["doc_id"].copy(), mask=hits["no_id"].copy())
    columns = [query_indices, item_ids.take(query_indices), doc_ids, -hits["loss"]]
    return pa.record_batch(columns, ["query", "item_id", "doc_id", "score"])


def _merge_top_k(hits_df: DataFrame, top: int) -> DataFrame:
    """Merge the top-k hits in two stages, so no single task sorts every hit for a query."""
    ranked_df = hits_df.withColumn(
        "heat", floor(spark_partition_id() / TASKS_PER_MERGE_GROUP)
    )
    for partition_cols in (["query", "heat"], ["query"]):
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        ranked_df = ranked_df.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= top
        )
    return ranked_df.select("item_id", "rank", "doc_id", "score")
