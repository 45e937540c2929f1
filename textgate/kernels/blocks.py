"""Serialize rows into compressed binary values: blocks shared by tiles, and shuffle bundles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from textgate.kernels.comparisons import LEFT, RIGHT, WITHIN

# Approximate number of bytes a task buffers before bundling the rows.
BUNDLED_BYTES = 32_000_000


def pack_block(members: pa.Table) -> pa.Table:
    """Pack a block into one row of `group`, `block`, `settled` and the compressed `content`."""
    content = _compress(members.drop_columns(["task", "block", "settled"]))
    header = members.select(["group", "block", "settled"]).slice(0, 1)
    return header.append_column("content", pa.array([content]))


def unpack_tile(
    left: pa.BinaryScalar, right: pa.BinaryScalar, one_way: bool = False
) -> pa.Table:
    """Unpack two blocks and add a `side` column. If `right` is null, the tile is a self-join.

    With `one_way`, also add an `asks` column, which is false only for the left of two blocks.
    """
    sides = {LEFT: left, RIGHT: right} if right.is_valid else {WITHIN: left}
    tables = []
    for side, content in sides.items():
        members = pa.ipc.open_stream(content.as_buffer()).read_all()
        if one_way:
            members = members.append_column(
                "asks", pa.repeat(side != LEFT, len(members))
            )
        tables.append(members.append_column("side", pa.repeat(side, len(members))))
    return pa.concat_tables(tables)


def bundle(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Group buffered rows by `keys` and compress each group's other columns into `content`."""
    for table in _coalesce_batches(batches):
        indexed = table.select(keys).append_column(
            "row", pa.array(np.arange(len(table)))
        )
        groups = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
        payload = table.drop_columns(keys).combine_chunks()
        contents = pa.array(
            [_compress(payload.take(rows.values)) for rows in groups["row_list"]]
        )
        yield from groups.select(keys).append_column("content", contents).to_batches()


def unbundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize bundles into their original rows, without the key columns."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for content in batch["content"]:
            yield from pa.ipc.open_stream(content.as_buffer(), options=options)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BUNDLED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compress(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
