"""Deduplicate the texts of a corpus and fit the vocabulary used to vectorize them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from threading import RLock
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    pmod,
    split,
    struct,
    when,
)

from textgate.corpus import COMPLAINTS, CorpusSpec
from textgate.errors import InputError, require_columns
from textgate.functions.text import canonical_text, char_count, digest, has_content
from textgate.kernels.pools import build_gram_pools, pool_vectors
from textgate.kernels.postings import assign_cells
from textgate.kernels.vectors import (
    SparseVectors,
    distinct_grams,
    sort_by_rarity,
    rebatch,
    resolve_gram_hashes,
    vectorize,
)
from textgate.operators.joins import SHARD_ROWS, join_groups
from textgate.operators.tfidf import MIN_GRAM_DOC_FREQ, smoothed_idf
from textgate.session import ensure_parallelism
from textgate.sources.scratch import MaterializedTable, materialize

# Fixed cost per text on top of its character count; caps the row count in blocks of tiny texts.
TEXT_OVERHEAD = 64
# Approximate size, in characters, of the sample used to plan a search. Does not affect results.
SAMPLE_CHARACTERS = 500_000
# Longer words do not get a pool, which bounds the data collected to the driver.
MAX_POOLED_WORD_LENGTH = 40
# Pools in more than this fraction of the texts are bounded by a cell instead of a posting list.
COMMON_POOL_FRACTION = 0.025
# Columns that searches add to the corpus.
RESERVED_COLUMNS = {
    "doc",
    "copies",
    "component",
    "neighbor",
    "similarity",
    "degree",
    "first_pos",
}


@dataclass(frozen=True)
class SearchLimits:
    """Size limits for tasks and broadcasts. They affect the plan but never an exact result.

    Attributes:
        common_grams: Maximum number of vocabulary entries to broadcast, at 16 bytes each.
        pooled_words: Maximum number of words used to pool those n-grams.
        text_block: Characters per block when searching above a threshold.
        nearest_block: Characters per block when searching for nearest neighbours.
        sketch_block: Sketches per block when screening.
        stem_block: Sketch cells per block when screening the texts that share a prefix.
        index_block: Bytes of profiles per partition of the nearest-neighbour index.
        shortlist: Number of candidates kept per text from each partition.
        crowded_bucket: A key shared by more texts than this may be combined with a second key.
            Larger MinHash buckets are merged with those that have mostly the same members.
        split_bucket: A bucket with more unconnected long texts is split on additional MinHashes.
        text_keys: Maximum keys per text. A text with more is screened against all others instead.
        unscreened: Character count up to which screening would cost more than it saves.
        index_entry_cost: Cost of sorting one key into its bucket, in sketch comparisons.
    """

    common_grams: int = 2_000_000
    pooled_words: int = 300_000
    text_block: int = 4_000_000
    nearest_block: int = 3_000_000
    sketch_block: int = 8192
    stem_block: int = 64_000_000
    index_block: int = 10_000_000
    shortlist: int = 8
    crowded_bucket: int = 2000
    split_bucket: int = 128
    text_keys: int = 1024
    unscreened: int = 8_000_000
    index_entry_cost: int = 500


class SearchMetrics(NamedTuple):
    """Accumulators that track the work done by searches. Re-executed tasks are counted again.

    Attributes:
        bounded: Number of pairs whose cosine was bounded by an index, without reading their texts.
        scored: Number of pairs whose cosine was computed by a nearest-neighbour search.
    """

    bounded: Accumulator
    scored: Accumulator


class _LockedCachedProperty(cached_property):
    """A cached property guarded by the space's lock, so concurrent searches compute it once."""

    def __get__(self, space: TextSpace | None, owner: type | None = None) -> Any:
        if space is None:
            return self
        with space.fitting:
            return super().__get__(space, owner)


@dataclass(frozen=True)
class TextSpace:
    """A corpus prepared for similarity search. Build it with `fit_text_space`.

    Attributes:
        corpus: The input records.
        spec: The column roles of the corpus.
        texts: One row per distinct non-blank canonical `text`, with `doc` (the position of its
            first occurrence), `copies` and `size`. If the vocabulary is too large to broadcast
            in full, `rare` holds the text's entries that are missing from `common`.
        common: IDF of the most frequent n-grams, keyed by hash.
        limits: Size limits for tasks and broadcasts.
        effort: Counts of the comparisons made so far.
        fitting: Lock held while fitting a lazy property that only some searches need.
    """

    corpus: DataFrame
    spec: CorpusSpec
    texts: MaterializedTable
    common: Broadcast
    limits: SearchLimits
    effort: SearchMetrics
    fitting: RLock = field(default_factory=RLock, repr=False)

    @property
    def mean_length(self) -> float:
        """The mean number of characters in a text."""
        return self.texts.totals["size"] / max(1, self.texts.rows) - TEXT_OVERHEAD

    @property
    def is_worth_screening(self) -> bool:
        """Whether the corpus is too large for a brute-force, all-pairs comparison."""
        return self.texts.totals["size"] > self.limits.unscreened

    @_LockedCachedProperty
    def pools(self) -> Broadcast:
        """The `GramPools` of the common n-grams, built lazily from the most frequent words."""
        word = explode(array_distinct(split("text", " "))).alias("word")
        doc_freqs = (
            ensure_parallelism(self.texts.frame)
            .select(word)
            .groupBy("word")
            .agg(F.count("*").alias("df"))
        )
        words = materialize(
            doc_freqs.filter(F.length("word") <= MAX_POOLED_WORD_LENGTH), "words"
        )
        cutoff = _find_broadcast_cutoff(words, self.limits.pooled_words)
        top_words = words.frame.filter(col("df") >= cutoff).toArrow().sort_by("word")
        pools = build_gram_pools(
            top_words["word"].combine_chunks(),
            top_words["df"].to_numpy(),
            self.common.value,
        )
        return self.corpus.sparkSession.sparkContext.broadcast(pools)

    @_LockedCachedProperty
    def pooled_sample(self) -> SparseVectors:
        """The pooled vectors of a deterministic sample of the texts."""
        sample_modulus = max(1, self.texts.totals["size"] // SAMPLE_CHARACTERS)
        in_sample = (pmod(F.hash("doc"), sample_modulus) == 0) & (
            col("size") <= SAMPLE_CHARACTERS
        )
        sample = self.texts.frame.filter(in_sample).toArrow()
        return pool_vectors(vectorize(sample, self.common.value), self.pools.value)

    @_LockedCachedProperty
    def cells(self) -> np.ndarray:
        """The cell assigned to each common pool in place of a posting list."""
        num_common_pools = self.pools.value.count_above(
            COMMON_POOL_FRACTION * self.texts.rows
        )
        return assign_cells(self.pooled_sample, num_common_pools)

    def describe(
        self,
        schema: str,
        compute_features: Callable[[SparseVectors], dict[str, pa.Array]],
        texts: DataFrame | None = None,
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return `doc`, `passthrough_cols` and the `schema` columns from `compute_features`."""
        common_idf = self.common
        retained_cols = ["doc", *passthrough_cols]

        def featurize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches):
                features = compute_features(vectorize(batch, common_idf.value))
                yield pa.record_batch(
                    {name: batch[name] for name in retained_cols} | features
                )

        input_df = self.texts.frame if texts is None else texts
        fields = "".join(
            f"{name} {input_df.schema[name].dataType.simpleString()}, "
            for name in retained_cols
        )
        return ensure_parallelism(input_df).mapInArrow(
            featurize_batches, fields + schema
        )

    def weights(self) -> DataFrame:
        """Return the TF-IDF vectors used for search, as rows of position, `term` and `weight`."""
        common_idf = self.common
        position_col = self.spec.position

        def explode_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches):
                vectors = vectorize(batch, common_idf.value)
                terms = resolve_gram_hashes(batch, vectors.grams[vectors.columns])
                positions = batch[position_col].take(vectors.rows).cast(pa.int64())
                yield pa.record_batch(
                    {position_col: positions, "term": terms, "weight": vectors.weights}
                )

        canonical = coalesce(canonical_text(self.spec.text), lit("")).alias("text")
        records = (
            ensure_parallelism(self.corpus)
            .select(position_col, canonical)
            .withColumn("size", _estimate_text_size("text"))
        )
        if "rare" in self.texts.frame.columns:
            rare_grams = self.texts.frame.select(
                digest("text").alias("_key"), "copies", "rare"
            )
            keyed = records.withColumn("_key", when(col("text") != "", digest("text")))
            rare_gram_table = materialize(rare_grams, "rare-grams")
            records = join_groups(
                keyed, rare_gram_table, "_key", size="copies", salt=position_col
            )
        return records.mapInArrow(
            explode_weights, f"`{position_col}` long, term string, weight double"
        )

    def per_record(self, doc_attributes: DataFrame, how: str = "left") -> DataFrame:
        """Join `doc`, `copies` and the columns of `doc_attributes` (one row per doc) to the corpus.

        A record whose text is blank or missing from `doc_attributes` gets nulls, or is dropped if
        `how` is `inner`.
        """
        position_col = self.spec.position
        text_col = self.spec.text
        is_matched = col("_listed")
        # Keep heavily duplicated texts even when unmatched, so that their join keys are salted.
        lookup = (
            self.texts.frame.select("doc", "copies", digest("text").alias("_key"))
            .join(doc_attributes.withColumn("_listed", lit(True)), "doc", "left")
            .filter(is_matched | (col("copies") > SHARD_ROWS))
            .withColumn("_records", col("copies"))
            .withColumns(
                {name: when(is_matched, col(name)) for name in ("doc", "copies")}
            )
        )
        # The join key is never null, which also stops Spark recomputing it for a null filter.
        blank_key = concat_ws("", position_col).cast("binary")
        join_key = coalesce(
            when(has_content(text_col), digest(canonical_text(text_col))), blank_key
        )
        records = ensure_parallelism(self.corpus).withColumn("_key", join_key)
        joined = join_groups(
            records,
            materialize(lookup, "text-facts"),
            "_key",
            size="_records",
            salt=position_col,
        )
        result = joined.filter(is_matched) if how == "inner" else joined
        return result.drop("_key", "_listed", "_records")

    def per_text(self, *aggregates: Column) -> DataFrame:
        """Group records by non-blank canonical text and return `doc` with the given aggregates."""
        text_col = self.spec.text
        doc_id = F.min(self.spec.position).cast("long").alias("doc")
        return (
            ensure_parallelism(self.corpus)
            .filter(has_content(text_col))
            .groupBy(digest(canonical_text(text_col)).alias("_key"))
            .agg(doc_id, *aggregates)
            .drop("_key")
        )

    def only(self, docs: DataFrame) -> TextSpace:
        """Return a space with the same weights, filtered to the texts whose `doc` is in `docs`."""
        filtered = self.texts.frame.join(docs, "doc", "left_semi")
        return replace(self, texts=materialize(filtered, "texts", size=F.sum("size")))

    def repeated_texts(self) -> DataFrame:
        """Return `doc` and `copies` for duplicated texts, whose records have a similarity of 1."""
        return self.texts.frame.filter(col("copies") > 1).select("doc", "copies")


def fit_text_space(
    corpus: DataFrame,
    spec: CorpusSpec = COMPLAINTS,
    limits: SearchLimits = SearchLimits(),
) -> TextSpace:
    """Deduplicate texts and fit character n-gram IDF on the whole corpus.

    Texts are deduplicated before n-grams are extracted, so a text that makes up a third of the
    corpus costs no more than any other. Duplicates still count towards document frequencies, and
    blank texts towards the record count. N-grams are identified by a 64-bit hash.
    """
    require_columns(corpus, spec.position, spec.text)
    if conflicts := RESERVED_COLUMNS.intersection(corpus.columns):
        raise InputError(
            f"Rename these columns before searching: {', '.join(sorted(conflicts))}"
        )
    texts = _deduplicate_texts(corpus, spec)
    vocabulary = materialize(_fit_vocabulary(texts), "vocabulary")
    cutoff = _find_broadcast_cutoff(vocabulary, limits.common_grams)
    top_grams = (
        vocabulary.frame.filter(col("df") >= cutoff).select("gram", "idf").toArrow()
    )
    sc = corpus.sparkSession.sparkContext
    common_idf = sc.broadcast(
        sort_by_rarity(top_grams["gram"].to_numpy(), top_grams["idf"].to_numpy())
    )
    if cutoff > MIN_GRAM_DOC_FREQ:
        texts = _join_rare_grams(
            texts, vocabulary.frame.filter(col("df") < cutoff), common_idf
        )
    metrics = SearchMetrics(bounded=sc.accumulator(0), scored=sc.accumulator(0))
    return TextSpace(corpus, spec, texts, common_idf, limits, metrics)


def _deduplicate_texts(corpus: DataFrame, spec: CorpusSpec) -> MaterializedTable:
    texts = (
        ensure_parallelism(corpus.select(spec.position, spec.text))
        .groupBy(canonical_text(spec.text).alias("text"))
        .agg(
            F.min(spec.position).cast("long").alias("doc"), F.count("*").alias("copies")
        )
        .withColumn("size", _estimate_text_size("text"))
    )
    text_table = materialize(
        texts, "texts", records=F.sum("copies"), size=F.sum("size")
    )
    return replace(
        text_table, frame=text_table.frame.filter(col("size") > TEXT_OVERHEAD)
    )


def _estimate_text_size(text_col: str) -> Column:
    return char_count(text_col) + TEXT_OVERHEAD


def _fit_vocabulary(texts: MaterializedTable) -> DataFrame:
    def compute_doc_freqs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            rows, columns, grams = distinct_grams(batch)
            doc_freqs = np.bincount(columns, batch["copies"].to_numpy()[rows])
            yield pa.record_batch({"gram": grams, "df": doc_freqs.astype(np.int64)})

    return (
        ensure_parallelism(texts.frame)
        .mapInArrow(compute_doc_freqs, "gram long, df long")
        .groupBy("gram")
        .agg(F.sum("df").alias("df"))
        .filter(col("df") >= MIN_GRAM_DOC_FREQ)
        .withColumn("idf", smoothed_idf(col("df"), texts.totals["records"]))
    )


def _find_broadcast_cutoff(vocabulary: MaterializedTable, max_entries: int) -> int:
    """Return the lowest power-of-two document frequency cutoff that keeps at most `max_entries`."""
    if vocabulary.rows <= max_entries:
        return 1
    counts_by_bit_length = dict(
        vocabulary.frame.groupBy(F.length(F.bin("df"))).count().collect()
    )
    return next(
        2**bits
        for bits in range(1, 64)
        if sum(count for length, count in counts_by_bit_length.items() if length > bits)
        <= max_entries
    )


def _join_rare_grams(
    texts: MaterializedTable, rare_vocabulary: DataFrame, common_idf: Broadcast
) -> MaterializedTable:
    """Join each text to its non-broadcast vocabulary entries, which are too rare to be hot keys."""

    def extract_rare_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            rows, columns, grams = distinct_grams(batch)
            is_rare = (common_idf.value.index.get_indexer(grams) < 0)[columns]
            docs = batch["doc"].to_numpy()
            yield pa.record_batch(
                {"doc": docs[rows[is_rare]], "gram": grams[columns[is_rare]]}
            )

    rare_entries = (
        texts.frame.mapInArrow(extract_rare_grams, "doc long, gram long")
        .join(rare_vocabulary.hint("merge"), "gram")
        .groupBy("doc")
        .agg(collect_list(struct("gram", "idf")).alias("rare"))
    )
    enriched = materialize(
        texts.frame.join(rare_entries.hint("merge"), "doc", "left"), "texts"
    )
    return replace(enriched, totals=texts.totals)
