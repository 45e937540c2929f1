"""Partition groups of any size into tiles small enough for one task to compare.

A group that fits in one block is a single tile. In a larger group, each member is first compared
with the group's center. Members that are close enough are *settled*: they are known to match each
other. Members are then hash-partitioned into blocks, and each pair of blocks forms a tile unless
both are settled. The settled part of a large near-duplicate group therefore takes linear time, and
no pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from textgate.llm.arrays import run_bounds
from textgate.llm.jaccard.storage import materialize_sized
from textgate.operators.joins import join_groups
from textgate.session import get_task_count
from textgate.sources.scratch import MaterializedTable, materialize

TILE_COLUMNS = ("group", "low_block", "high_block")
# Member rows include full texts, so skewed groups are joined in smaller shards than narrow rows need.
MEMBERS_PER_SHARD = 2_000

SimilarityFn = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Tiling:
    """Groups partitioned into tiles.

    Attributes:
        tiles: One row per member and tile, with the `TILE_COLUMNS` and the member's own `block`.
        settled: The `text` and `copies` of each settled member. `leader` is the most central
            settled member of its group, and `settled_copies` is the group's total of settled copies.
    """

    tiles: DataFrame
    settled: DataFrame

    def compare(
        self,
        func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
        sort_column: str,
        schema: str,
    ) -> DataFrame:
        """Apply `func` to batches of complete tiles and their bounds, sorting each tile by `sort_column`."""

        def map_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, bounds in _iter_complete_tiles(batches):
                yield from func(batch, bounds)

        # Set the partition count explicitly because row counts do not reflect a tile's cost.
        partitioned_df = self.tiles.repartition(
            get_task_count(self.tiles.sparkSession), *TILE_COLUMNS
        )
        return partitioned_df.sortWithinPartitions(
            *TILE_COLUMNS, sort_column
        ).mapInArrow(map_tiles, schema)


def most_central_payload() -> Column:
    """Return an aggregate expression that selects the payload of a group's most central member."""
    return F.max(struct("centrality", "payload"))["payload"]


def build_tiles(
    members: DataFrame, center_agg: Column, is_near_center: SimilarityFn
) -> Tiling:
    """Partition groups into tiles.

    Args:
        members: Rows of `group`, `text`, `payload`, `copies`, `centrality` (the highest becomes the
            leader), `load` (the fraction of a block the member fills) and `group_load`, the group's
            total load.
        center_agg: Aggregate expression that computes a large group's center.
        is_near_center: Predicate for whether a payload is close enough to the center to be settled.
    """
    members_table = materialize(members, "members", heaviest=F.max("group_load"))
    passthrough_columns = members.drop("centrality", "load", "group_load").columns
    single_block = {name: lit(0).cast("long") for name in ("block", *TILE_COLUMNS[1:])}
    small_df = (
        members_table.frame.filter(col("group_load") <= 1)
        .select(*passthrough_columns)
        .withColumns(single_block)
    )
    if members_table.totals["heaviest"] <= 1:
        empty_df = members_table.frame.limit(0).select(
            "text", "copies", "text", "copies"
        )
        return Tiling(
            small_df, empty_df.toDF("text", "copies", "leader", "settled_copies")
        )

    large_df = _with_block_counts(
        _mark_settled(members_table, center_agg, is_near_center)
    )
    settled_df = large_df.filter("settled").select(
        "text", "copies", "leader", "settled_copies"
    )
    return Tiling(
        small_df.unionByName(_assign_tiles(large_df).select(*small_df.columns)),
        settled_df,
    )


def _mark_settled(
    members: MaterializedTable, center_agg: Column, is_near_center: SimilarityFn
) -> MaterializedTable:
    large_df = members.frame.filter(col("group_load") > 1)
    centers = large_df.groupBy("group").agg(
        center_agg.alias("centre"), count("*").alias("size")
    )
    flagged_df = _join_group_columns(
        large_df, materialize_sized(members, centers, "centres")
    ).select(
        *large_df.columns,
        is_near_center(col("payload"), col("centre")).alias("settled"),
    )
    return materialize(flagged_df, "settled")


def _with_block_counts(members: MaterializedTable) -> DataFrame:
    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load")).otherwise(0)))

    counts = members.frame.groupBy("group").agg(
        count_blocks(~col("settled")).alias("open_blocks"),
        count_blocks(col("settled")).alias("settled_blocks"),
        F.sum(when(col("settled"), col("copies"))).alias("settled_copies"),
        F.max(when(col("settled"), struct("centrality", "text")))["text"].alias(
            "leader"
        ),
        count("*").alias("size"),
    )
    return _join_group_columns(
        members.frame, materialize_sized(members, counts, "blocks")
    )


def _join_group_columns(members: DataFrame, groups: MaterializedTable) -> DataFrame:
    return join_groups(
        members,
        groups,
        "group",
        size="size",
        salt="text",
        how="inner",
        shard_rows=MEMBERS_PER_SHARD,
    )


def _assign_tiles(large_df: DataFrame) -> DataFrame:
    """Hash each member to a block and emit one row for each tile that includes the block.

    Open (unsettled) blocks are numbered first and pair with every block. Settled blocks pair only
    with open ones.
    """
    is_settled = col("settled")
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    text_hash = xxhash64("text")
    block = when(is_settled, open_blocks + pmod(text_hash, settled_blocks)).otherwise(
        pmod(text_hash, open_blocks)
    )
    num_partners = when(is_settled, open_blocks).otherwise(open_blocks + settled_blocks)
    return (
        large_df.filter(open_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
    )


def _iter_complete_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete tiles, buffering the last tile since the next batch may continue it."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        bounds = run_bounds(*(combined[name].to_numpy() for name in TILE_COLUMNS))[:-1]
        buffered = [combined[bounds[-1] :]]
        if len(bounds) > 1:
            yield combined[: bounds[-1]], bounds
    for last_tile in buffered:
        yield last_tile, np.array([0, len(last_tile)])
