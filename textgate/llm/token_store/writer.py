"""Tokenize documents and write them to a token store, sorted by document id."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    percentile_approx,
)

from textgate.llm.arrays import iter_row_chunks
from textgate.llm.binary_files import write_binary_files
from textgate.llm.bpe import Encoder
from textgate.llm.columns import (
    WorkerSingleton,
    deterministic_uniform,
    select_id_and_text,
    map_texts,
)
from textgate.llm.token_store import reader, shards
from textgate.llm.token_store.reader import TokenStore
from textgate.llm.token_store.shards import (
    Codec,
    build_shards,
    serialize,
    train_dictionary,
)
from textgate.llm.vocabulary import Vocabulary
from textgate.session import get_task_count
from textgate.sources import files
from textgate.sources.reports import ReportStore

FRAME_SCHEMA = "section int, id long, tie double, n_tokens long, frame binary"
MAX_DOC_ID = 2**63 - 1
# Section boundaries are accurate to within 1 / BOUNDARY_ACCURACY of a section's row count.
BOUNDARY_ACCURACY = 50

Serializer = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class StoreSettings:
    """Write options for a token store. Only `end_id` affects the token ids that are read back.

    Attributes:
        end_id: The end-of-document token id appended to every document.
        shard_bytes: The target size of a shard file.
        level: The zstandard compression level.
        dictionary_bytes: The maximum size of the compression dictionary.
        sampled_documents: The maximum number of documents used to train the dictionary.
        short_text_bytes: The maximum size of a training text. Longer texts gain little from a
            dictionary.
    """

    end_id: int
    shard_bytes: int = 32 << 20
    level: int = 3
    dictionary_bytes: int = 110 << 10
    sampled_documents: int = 4_000
    short_text_bytes: int = 8 << 10

    def __post_init__(self) -> None:
        if not 0 <= self.end_id < 2**32 or self.shard_bytes < 1:
            raise ValueError(
                "The end id must fit 32 unsigned bits, and a shard hold some bytes"
            )


def write_token_store(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    settings: StoreSettings,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> TokenStore:
    """Tokenize each text without truncation and write the token ids to a new directory.

    The only data shuffled is the compressed frames, once. A null or empty text is stored as just
    `end_id`. Rows are not deduplicated. Null document ids sort last, and ties on id are broken by
    a hash of the text. Other columns are dropped. An empty DataFrame produces an empty store.
    """
    spark = documents.sparkSession
    texts_df = select_id_and_text(documents, id_col, text_col)
    output = ReportStore.create(spark, folder)
    id_bytes = 2 if max(len(vocabulary.token_bytes) - 1, settings.end_id) < 2**16 else 4
    encoder = WorkerSingleton(spark, lambda: Encoder(vocabulary))

    def encode_and_serialize(texts: pa.Array) -> pa.Array:
        return serialize(encoder.get().encode(texts), settings.end_id, id_bytes)

    row_count, boundaries = _compute_section_boundaries(texts_df, get_task_count(spark))
    codec = Codec(
        _train_compression_dictionary(
            texts_df, row_count, encode_and_serialize, settings
        ),
        id_bytes,
    )
    files.write_bytes(spark, output.path(reader.DICTIONARY), codec.dictionary)
    frames_df = _compress(
        texts_df, encode_and_serialize, codec, boundaries, settings.level
    )
    shards_df = _build_shard_rows(
        frames_df, len(boundaries) + 1, codec, settings.shard_bytes
    )
    write_binary_files(
        shards_df,
        output.path(reader.SHARDS),
        shards.SHARD_SUFFIX,
        shards.SHARD_TERMINATOR,
        1,
    )

    index_df = reader.map_shards(
        spark,
        output.root,
        codec,
        lambda shard, file_name: [shard.index(file_name)],
        reader.INDEX_SCHEMA,
    )
    tokens_by_section = dict(
        output.write(reader.INDEX, index_df)
        .groupBy("section")
        .sum("n_tokens")
        .collect()
    )
    section_sizes = (
        tokens_by_section.get(section, 0) for section in range(len(boundaries) + 1)
    )
    manifest = {
        "dictionary_sha256": codec.sha256,
        "id_bytes": id_bytes,
        "end_id": settings.end_id,
        "documents": row_count,
        "section_starts": list(accumulate(section_sizes, initial=0)),
    }
    files.write_json(spark, output.path(reader.MANIFEST), manifest)
    return TokenStore.open(spark, output.root)


def _compute_section_boundaries(
    texts_df: DataFrame, num_sections: int
) -> tuple[int, np.ndarray]:
    """Return the row count and the id boundaries that split the rows into balanced sections.

    Only the id column is read. `repartitionByRange` would tokenize every text a second time to
    sample its boundaries.
    """
    percentiles = ", ".join(
        f"{(section + 1) / num_sections}D" for section in range(num_sections)
    )
    quantiles = percentile_approx(
        coalesce("id", lit(MAX_DOC_ID)),
        expr(f"array({percentiles})"),
        BOUNDARY_ACCURACY * num_sections,
    )
    row_count, boundaries = texts_df.agg(count("*"), quantiles).first()
    return row_count, np.array((boundaries or [])[:-1], np.int64)


def _train_compression_dictionary(
    texts_df: DataFrame, row_count: int, serializer: Serializer, settings: StoreSettings
) -> bytes:
    is_short = octet_length("text") <= settings.short_text_bytes
    is_sampled = deterministic_uniform("text") < settings.sampled_documents / max(
        row_count, 1
    )
    candidates_df = texts_df.filter(is_short & is_sampled).select("text").distinct()
    sample_df = candidates_df.orderBy(deterministic_uniform("text")).limit(
        settings.sampled_documents
    )
    serialized = sample_df.select(
        map_texts(col("text"), serializer, "binary")
    ).toArrow()
    return train_dictionary(
        serialized[0].to_pylist(), settings.dictionary_bytes, settings.level
    )


def _compress(
    texts_df: DataFrame,
    serializer: Serializer,
    codec: Codec,
    boundaries: np.ndarray,
    level: int,
) -> DataFrame:
    """Compress each document into a frame and assign it to a section.

    Rows with a skewed id that spans several sections are spread across them by text hash.
    """

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_row_chunks(batches):
            doc_ids, serialized = rows["id"].fill_null(
                MAX_DOC_ID
            ).to_numpy(), serializer(texts)
            min_section, max_section = (
                np.searchsorted(boundaries, doc_ids, side) for side in ("left", "right")
            )
            salt = ((max_section - min_section + 1) * rows["tie"].to_numpy()).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "section": np.minimum(min_section + salt, max_section).astype(
                        np.int32
                    ),
                    "id": rows["id"],
                    "tie": rows["tie"],
                    "n_tokens": pc.binary_length(serialized).to_numpy()
                    // np.int64(codec.id_bytes),
                    "frame": codec.compress(serialized, level),
                }
            )

    return texts_df.withColumn("tie", deterministic_uniform("text")).mapInArrow(
        compress_partition, FRAME_SCHEMA
    )


def _build_shard_rows(
    frames_df: DataFrame, num_sections: int, codec: Codec, target_bytes: int
) -> DataFrame:
    """Return one row per shard file. Each section is one task that streams its sorted frames."""

    def build_partition_shards(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for content in build_shards(batches, codec, target_bytes):
            yield pa.record_batch({"content": pa.array([content], pa.binary())})

    partitioned_df = frames_df.repartitionById(num_sections, "section")
    sorted_df = partitioned_df.sortWithinPartitions(asc_nulls_last("id"), "tie")
    return sorted_df.mapInArrow(build_partition_shards, "content binary")
