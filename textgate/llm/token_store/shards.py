"""Binary format of shard files and their compressed frames.

A shard consists of a header (`HEADER_DTYPE`), one index entry per document (`INDEX_ENTRY_DTYPE`),
the document frames, and `SHARD_TERMINATOR`. A frame decompresses to unsigned token ids of
`id_bytes` bytes each. All integers are little-endian.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from textgate.llm.arrays import (
    CHUNK_BYTES,
    sizes_to_bounds,
    pack_binary,
    run_bounds,
    unpack_binary,
)

MAGIC = b"TOKENS01"
SHARD_TERMINATOR = "\n"
SHARD_SUFFIX = ".ids"
# Documents are range-partitioned by id into sections, one per write task. `start` is a token
# offset within the section.
HEADER_DTYPE = np.dtype(
    [
        ("magic", "S8"),
        ("dictionary_sha256", "S64"),
        ("id_bytes", "<u4"),
        ("documents", "<u4"),
        ("section", "<i8"),
        ("start", "<i8"),
    ]
)
INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4"), ("length", "<u4")]
)
# Dictionary training parameters: the segment size (k) and the match size (d) used to score segments.
SEGMENT_BYTES, MATCH_BYTES = 128, 6


def serialize(encoded: pa.ListArray, end_id: int, id_bytes: int) -> pa.Array:
    """Append `end_id` to each list of token ids and serialize it to bytes."""
    bounds = encoded.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(
        encoded.values.to_numpy().astype(f"<u{id_bytes}"), bounds[1:], end_id
    )
    return pack_binary(token_ids, bounds + np.arange(len(bounds)))


def train_dictionary(samples: Sequence[bytes], max_bytes: int, level: int) -> bytes:
    """Train a zstandard dictionary of at most `max_bytes` bytes.

    Falls back to the concatenated samples if there are too few to train on.
    """
    sorted_samples = sorted(samples)
    try:
        dictionary = zstandard.train_dictionary(
            max_bytes, sorted_samples, SEGMENT_BYTES, MATCH_BYTES, level=level
        )
    except zstandard.ZstdError:
        return b"".join(sorted_samples)[:max_bytes]
    return dictionary.as_bytes()


@dataclass(frozen=True)
class Codec:
    """Compresses and decompresses serialized token ids with a shared dictionary."""

    dictionary: bytes
    id_bytes: int

    @property
    def sha256(self) -> str:
        """The hash that identifies the dictionary in shard headers and the manifest."""
        return hashlib.sha256(self.dictionary).hexdigest()

    def compress(self, serialized: pa.Array, level: int) -> pa.Array:
        """Compress each document into its own checksummed frame."""
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        return pa.array(map(compressor.compress, serialized.to_pylist()), pa.binary())

    def decompress(self, frames: Iterable[bytes]) -> np.ndarray:
        """Decompress frames into one concatenated array of unsigned 32-bit token ids."""
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        content = b"".join(map(decompressor.decompress, frames))
        return np.frombuffer(content, f"<u{self.id_bytes}").astype("<u4")


def build_shards(
    batches: Iterable[pa.RecordBatch], codec: Codec, target_bytes: int
) -> Iterator[bytes]:
    """Yield shards of about `target_bytes` bytes from the sorted rows of one section.

    The input needs `section`, `id`, `n_tokens` and `frame` columns. The output does not include
    `SHARD_TERMINATOR`.
    """
    token_offset = 0
    for rows in _rebatch_by_size(batches, target_bytes):
        frames, bounds = unpack_binary(rows["frame"].combine_chunks())
        entries = np.zeros(len(rows), INDEX_ENTRY_DTYPE)
        entries["doc_id"], entries["no_id"] = (
            rows["id"].fill_null(0),
            rows["id"].is_null(),
        )
        entries["n_tokens"], entries["length"] = rows["n_tokens"], np.diff(bounds)
        header = (
            MAGIC,
            codec.sha256,
            codec.id_bytes,
            len(rows),
            rows["section"][0].as_py(),
            token_offset,
        )
        yield b"".join(
            [np.array(header, HEADER_DTYPE).tobytes(), entries.tobytes(), frames]
        )
        token_offset += pc.sum(rows["n_tokens"]).as_py()


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    buffered, current_shard, total_bytes = [], 0, 0
    for batch in batches:
        bounds = total_bytes + sizes_to_bounds(
            pc.binary_length(batch["frame"]).to_numpy() + INDEX_ENTRY_DTYPE.itemsize
        )
        shard_ids = bounds[:-1] // target_bytes
        total_bytes = bounds[-1]
        for start, end in pairwise(run_bounds(shard_ids)):
            if shard_ids[start] != current_shard:
                yield pa.Table.from_batches(buffered)
                buffered, current_shard = [], shard_ids[start]
            buffered.append(batch[start:end])
    if buffered:
        yield pa.Table.from_batches(buffered)


class Shard:
    """A parsed shard file.

    Raises:
        OSError: The content is not a shard, was written with a different dictionary, or does not
            match its declared size.
    """

    def __init__(self, content: pa.Buffer, codec: Codec) -> None:
        self._content = memoryview(content)
        self._codec = codec
        if (
            len(content) < HEADER_DTYPE.itemsize
            or content[: len(MAGIC)].to_pybytes() != MAGIC
        ):
            raise OSError("The file is not a shard of token ids")
        (header,) = np.frombuffer(content, HEADER_DTYPE, 1)
        if header["dictionary_sha256"].decode() != codec.sha256:
            raise OSError("The shard was written with another dictionary")
        entries = np.frombuffer(
            content, INDEX_ENTRY_DTYPE, header["documents"], HEADER_DTYPE.itemsize
        )
        self._offsets = (
            HEADER_DTYPE.itemsize + entries.nbytes + sizes_to_bounds(entries["length"])
        )
        if self._offsets[-1] + len(SHARD_TERMINATOR) != len(content):
            raise OSError("The shard is cut off or has bytes added")
        self.section = int(header["section"])
        self._doc_ids = pa.array(entries["doc_id"].copy(), mask=entries["no_id"].copy())
        self._starts = header["start"] + sizes_to_bounds(entries["n_tokens"])

    def index(self, file_name: str) -> pa.RecordBatch:
        """Return each document's token range in the section and byte range in this file."""
        return pa.record_batch(
            {
                "doc_id": self._doc_ids,
                "section": pa.repeat(self.section, len(self._doc_ids)),
                "start": self._starts[:-1],
                "n_tokens": np.diff(self._starts),
                "file": pa.repeat(file_name, len(self._doc_ids)),
                "offset": self._offsets[:-1],
                "length": np.diff(self._offsets),
            }
        )

    def documents(self, section_start: int) -> Iterator[pa.RecordBatch]:
        """Yield the documents and their token ids, decompressed in batches of bounded size."""
        for start, end in pairwise(run_bounds(self._starts[:-1] // CHUNK_BYTES)):
            token_offsets, byte_offsets = (
                self._starts[start : end + 1],
                self._offsets[start : end + 1],
            )
            token_ids = self._codec.decompress(
                self._content[a:b] for a, b in pairwise(byte_offsets)
            )
            if len(token_ids) != token_offsets[-1] - token_offsets[0]:
                raise OSError(
                    "The shard's frames do not hold the ids that its entries declare"
                )
            yield pa.record_batch(
                {
                    "doc_id": self._doc_ids[start:end],
                    "start": section_start + token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                    "token_ids": pack_binary(
                        token_ids, token_offsets - token_offsets[0]
                    ),
                }
            )
