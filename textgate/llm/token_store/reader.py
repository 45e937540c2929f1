"""Read a token store, either as a distributed full scan or as a single-document lookup."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, substring_index

from textgate.errors import InputError
from textgate.llm.token_store.shards import Codec, Shard
from textgate.sources import files

DICTIONARY = "dictionary.zstd"
SHARDS = "shards"
INDEX = "index"
MANIFEST = "manifest.json"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
INDEX_SCHEMA = """
    doc_id long, section long, start long, n_tokens long, file string, offset long, length long"""


@dataclass(frozen=True)
class TokenStore:
    """A handle to a committed token store.

    `section_starts` holds the global token offset of each section, then the total token count.
    """

    spark: SparkSession
    folder: str
    codec: Codec
    section_starts: list[int]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        """Open a store. Raises `InputError` if it is incomplete or its dictionary was modified."""
        files.require_input(spark, files.join(folder, MANIFEST))
        manifest = files.read_json(spark, files.join(folder, MANIFEST))
        codec = Codec(
            files.read_bytes(spark, files.join(folder, DICTIONARY)),
            manifest["id_bytes"],
        )
        if codec.sha256 != manifest["dictionary_sha256"]:
            raise InputError(
                f"The dictionary in {folder} is not the one that its shards need"
            )
        return cls(spark, str(folder), codec, manifest["section_starts"])

    def read(self) -> DataFrame:
        """Read all documents directly from the shards, without a shuffle. Fails on corrupt data.

        Returns:
            `doc_id`, `start` (the document's global token offset), `n_tokens`, and `token_ids` as
            little-endian unsigned 32-bit integers.
        """
        section_starts = self.section_starts

        def read_documents(shard: Shard, _: str) -> Iterator[pa.RecordBatch]:
            return shard.documents(section_starts[shard.section])

        return map_shards(
            self.spark, self.folder, self.codec, read_documents, DOCUMENT_SCHEMA
        )

    def index(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens`, and each frame's `file`, `offset` and `length`."""
        index_df = self.spark.read.schema(INDEX_SCHEMA).parquet(
            files.join(self.folder, INDEX)
        )
        section_starts = from_json(lit(json.dumps(self.section_starts)), "array<long>")
        return index_df.withColumn(
            "start", section_starts[col("section")] + col("start")
        ).drop("section")

    def fetch(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids of the first document with this id, or None. Reads only its frame."""
        entry = self.index().filter(col("doc_id") == doc_id).orderBy("start").first()
        if entry is None:
            return None
        fs, shard_path = files.resolve_hadoop_path(
            self.spark, files.join(self.folder, SHARDS, entry.file)
        )
        stream = fs.open(shard_path)
        try:
            stream.seek(entry.offset)
            return self.codec.decompress([stream.readNBytes(entry.length)])
        finally:
            stream.close()


def map_shards(
    spark: SparkSession,
    folder: str,
    codec: Codec,
    map_fn: Callable[[Shard, str], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Build a DataFrame by applying `map_fn` to each shard and its file name, one at a time."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["name"].to_pylist(), batch["content"]):
                yield from map_fn(Shard(content.as_buffer(), codec), file_name)

    files_df = spark.read.format("binaryFile").load(files.join(folder, SHARDS))
    shards_df = files_df.select(
        substring_index("path", "/", -1).alias("name"), "content"
    )
    return shards_df.mapInArrow(process_partition, schema)
