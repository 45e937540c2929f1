"""Partition groups of texts into bounded-size tasks for pairwise comparison.

Small groups are batched together. A large group is hash-partitioned into blocks, and each pair of
blocks becomes one tile, so no task ever holds more than two of its blocks. Members marked `settled`
do not need to be compared with each other, so tiles of two settled blocks are never generated.

Replicating a member to each of its tiles in a shuffle takes quadratic disk space. When there are
many blocks, each is materialized once instead, and every task reads the blocks for its own tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode_outer,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from textgate.functions.logic import null_as_false, null_as_zero
from textgate.kernels.blocks import pack_block, unbundle, unpack_tile
from textgate.kernels.comparisons import LEFT, RIGHT, WITHIN
from textgate.operators.joins import join_groups
from textgate.operators.similarity.bundles import pack_rows
from textgate.session import get_core_count, get_task_count
from textgate.sources.scratch import materialize

TileComparator = Callable[[pa.Table], Iterator[pa.Table]]

# Groups larger than this many full blocks are first compared against a few pivot texts.
OVERSIZED_GROUP_BLOCKS = 2
NUM_PIVOTS = 32
BATCHES_PER_TASK = 8
MAX_TASK_WAVES = 256
# Materialize full blocks if a shuffle would replicate them to more tiles than this on average.
MAX_SHUFFLE_REPLICATION = 5
# Approximate number of tasks per core when joining stripes (coalesced partitions) of blocks.
STRIPE_WAVES = 3
BLOCK_SCHEMA = "group long, block long, settled boolean, content binary"


@dataclass(frozen=True)
class CandidateGroups:
    """Texts to compare within groups.

    Attributes:
        members: `group`, `doc`, `size` and any columns the comparator reads.
        size: The sum of `size`.
        is_single: Whether all members are known to form one group.
        largest: An upper bound on the size of any one group.
        leads: Optionally, the estimated nearest `neighbor` of each `doc` that was filtered out.
        is_disjoint: Whether each text is known to be in one group, so that no pair is found twice.
    """

    members: DataFrame
    size: int
    is_single: bool = False
    largest: float = math.inf
    leads: DataFrame | None = None
    is_disjoint: bool = False

    @classmethod
    def single(cls, members: DataFrame, size: int) -> CandidateGroups:
        """Create a single group containing all members."""
        return cls(
            members.withColumn("group", lit(0).cast("long")), size, is_single=True
        )

    @classmethod
    def stored(cls, members: DataFrame) -> CandidateGroups:
        """Materialize the members to scratch space and compute their total size."""
        materialized = materialize(members, "groups", size=F.sum("size"))
        return cls(materialized.frame, materialized.totals["size"])

    def with_facts(self, doc_attributes: DataFrame) -> CandidateGroups:
        """Left-join the members with a table that has at most one row per `doc`."""
        return replace(self, members=self.members.join(doc_attributes, "doc", "left"))


class BlockLayout(NamedTuple):
    """The partitioning of groups that are larger than one block.

    Attributes:
        members: All members. Those in a large group carry its unsettled and settled block counts,
            `open_blocks` and `settled_blocks`.
        number: The total number of blocks in the large groups.
        tiles: The total number of tiles in the large groups.
        crowded_size: The total size of the oversized groups.
    """

    members: DataFrame
    number: int
    tiles: int
    crowded_size: int = 0


class Tiling:
    """The tiles that cover every pair of members of a group, except pairs of settled members.

    Set `in_bundles` to pack rows before the shuffle, which saves disk space for many short members.
    """

    def __init__(
        self,
        groups: CandidateGroups,
        max_block_size: int,
        settled: Column | None = None,
        packs_per_task: int = BATCHES_PER_TASK,
        in_bundles: bool = False,
    ) -> None:
        self.groups = groups
        self.max_block = max_block_size
        self.packs_per_task = packs_per_task
        self.spark = groups.members.sparkSession
        self.in_bundles = in_bundles
        self.members = groups.members.withColumn("settled", null_as_false(lit(settled)))
        # b blocks cost as much as b * b / 2 full tiles; a small input should still use every core.
        target_num_blocks = math.ceil(math.sqrt(2 * get_core_count(self.spark)))
        target_block_size = math.ceil(groups.size / target_num_blocks)
        self.block = min(max_block_size, max(max_block_size // 8, target_block_size, 1))
        if min(groups.size, groups.largest) <= self.block:
            self.blocks = None
        elif groups.is_single:
            self.blocks = self._cut_single_group(any_settled=settled is not None)
        else:
            self.blocks = self._cut_large_groups()

    def compare(
        self, comparator: TileComparator, schema: str, max_merge_size: int | None = None
    ) -> DataFrame:
        """Run a comparator on every tile and return the rows that it yields.

        Emitting rows for each member of each tile takes quadratic disk space unless each task
        merges its own output. Set `max_merge_size` to the total `size` of the members whose rows
        one task can merge. The number of tasks that process a member's tiles then depends only on
        the cluster size. For a very large group, this means generating each tile twice, once per
        side, and yielding rows only for the members flagged with `asks`.
        """
        layout = self.blocks
        has_full_blocks = self.block == self.max_block
        if not (
            layout
            and has_full_blocks
            and 2 * layout.tiles > MAX_SHUFFLE_REPLICATION * layout.number
        ):
            return self._compare_shuffled(self.members, layout, comparator, schema)
        results = self._compare_stored(comparator, schema, max_merge_size)
        if self.groups.is_single:
            return results
        small_group_members = layout.members.filter(isnull("open_blocks"))
        return results.union(
            self._compare_shuffled(small_group_members, None, comparator, schema)
        )

    def pilot(self) -> Tiling | None:
        """Return a tiling that compares each oversized group with a few pivots sampled from it.

        This takes linear time and settles most members of a group of near duplicates. Returns None
        if no group is oversized.
        """
        if not self.blocks or not self.blocks.crowded_size:
            return None
        oversized = self.blocks.members.filter(self._is_crowded())
        is_non_pivot = (
            pmod(xxhash64("doc", "group"), ceil(col("texts") / NUM_PIVOTS)) != 0
        )
        members = oversized.select(
            *self.groups.members.columns, is_non_pivot.alias("follows")
        )
        return Tiling(
            CandidateGroups(members, self.blocks.crowded_size),
            self.max_block,
            col("follows"),
        )

    def skipping(self, settled: DataFrame) -> Tiling:
        """Return a tiling of the same groups that skips pairs of the given (group, doc) members."""
        flags = (
            settled.select("group", "doc").distinct().withColumn("marked", lit(True))
        )
        materialized_flags = materialize(flags, "settled").for_join()
        members = self.groups.members.join(materialized_flags, ["group", "doc"], "left")
        return Tiling(
            replace(self.groups, members=members), self.max_block, col("marked")
        )

    def _compare_stored(
        self, comparator: TileComparator, schema: str, max_merge_size: int | None
    ) -> DataFrame:
        """Compare large groups, building tiles with a shuffle-free join of materialized blocks."""
        num_stripes = math.ceil(math.sqrt(STRIPE_WAVES * get_core_count(self.spark)))
        is_directed = (
            max_merge_size is not None
            and 2 * self.groups.size > num_stripes * max_merge_size
        )

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for left, right in zip(*batch.columns):
                    for result in comparator(unpack_tile(left, right, is_directed)):
                        yield from result.to_batches()

        num_tasks = min(self.blocks.number, MAX_TASK_WAVES * get_task_count(self.spark))
        packed_blocks = (
            self.blocks.members.filter(col("open_blocks") > 0)
            .select(
                *self.groups.members.columns, "settled", _assign_block().alias("block")
            )
            .withColumn(
                "task",
                pmod(pmod("group", num_tasks) + col("block"), num_tasks).cast("int"),
            )
            .repartitionById(num_tasks, "task")
            .groupBy("task", "group", "block")
            .applyInArrow(pack_block, BLOCK_SCHEMA)
        )
        left_blocks = materialize(packed_blocks, "blocks").frame
        right_blocks = left_blocks.toDF(
            *(f"other_{name}" for name in left_blocks.columns)
        )
        block = col("block")
        other_block = col("other_block")
        join_condition = col("group") == col("other_group")
        if is_directed:
            join_condition &= ~(col("settled") & col("other_settled"))
        else:
            join_condition &= ~col("settled") & (block <= other_block)
        if max_merge_size is not None:
            left_blocks = left_blocks.coalesce(num_stripes)
            right_blocks = right_blocks.coalesce(
                max(num_stripes, math.ceil(2 * self.groups.size / max_merge_size))
            )
        return (
            left_blocks.join(right_blocks.hint("shuffle_replicate_nl"), join_condition)
            .select(
                "content",
                when(block != other_block, col("other_content")).alias("other_content"),
            )
            .mapInArrow(compare_tiles, schema)
        )

    def _compare_shuffled(
        self,
        members: DataFrame,
        layout: BlockLayout | None,
        comparator: TileComparator,
        schema: str,
    ) -> DataFrame:
        read_batches = unbundle if self.in_bundles else list

        def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for result in comparator(pa.Table.from_batches(read_batches(batches))):
                yield from result.to_batches()

        num_cores = get_core_count(self.spark)
        num_batches = max(num_cores, math.ceil(self.groups.size / self.block))
        num_tiles = layout.tiles if layout else 0
        num_waves = math.ceil(num_batches / self.packs_per_task / num_cores)
        num_tasks = min(
            max(num_tiles, num_waves * num_cores),
            MAX_TASK_WAVES * get_task_count(self.spark),
        )
        task_id = pmod(
            pmod(null_as_zero("owner"), num_tasks) + col("tile"), num_tasks
        ).cast("int")
        tile_rows = self._lay_out(members, layout, num_batches).withColumn(
            "task", task_id
        )
        tile_keys = ("task", "owner", "tile")
        shuffle_input = (
            pack_rows(tile_rows, *tile_keys) if self.in_bundles else tile_rows
        )
        return (
            shuffle_input.repartitionById(num_tasks, "task")
            .groupBy(*tile_keys)
            .applyInArrow(compare_tile, schema)
        )

    def _cut_single_group(self, any_settled: bool) -> BlockLayout:
        open_size = self.groups.size
        if any_settled:
            open_size = (
                self.members.filter(~col("settled"))
                .agg(null_as_zero(F.sum("size")))
                .first()[0]
            )
        open_blocks = math.ceil(open_size / self.block)
        settled_blocks = math.ceil((self.groups.size - open_size) / self.block)
        members = self.members.withColumns(
            {
                "open_blocks": lit(open_blocks).cast("long"),
                "settled_blocks": lit(settled_blocks).cast("long"),
            }
        )
        num_tiles = math.comb(open_blocks + 1, 2) + open_blocks * settled_blocks
        return BlockLayout(members, open_blocks + settled_blocks, num_tiles)

    def _cut_large_groups(self) -> BlockLayout | None:
        open_size = F.sum(when(~col("settled"), col("size")).otherwise(0))
        group_sizes = self.members.groupBy("group").agg(
            count("*").alias("texts"),
            F.sum("size").alias("group_size"),
            ceil(open_size / self.block).alias("open_blocks"),
            ceil((F.sum("size") - open_size) / self.block).alias("settled_blocks"),
        )
        open_blocks = col("open_blocks")
        large_groups = materialize(
            group_sizes.filter(col("group_size") > self.block),
            "large-groups",
            number=F.sum(open_blocks + col("settled_blocks")),
            tiles=F.sum(
                _count_block_pairs(open_blocks + 1)
                + open_blocks * col("settled_blocks")
            ),
            crowded_size=F.sum(when(self._is_crowded(), col("group_size"))),
        )
        if not large_groups.rows:
            return None
        members = join_groups(
            self.members, large_groups, "group", size="texts", salt="doc"
        )
        return BlockLayout(members, **large_groups.totals)

    def _is_crowded(self) -> Column:
        return col("group_size") > OVERSIZED_GROUP_BLOCKS * self.max_block

    def _lay_out(
        self, members: DataFrame, layout: BlockLayout | None, num_batches: int
    ) -> DataFrame:
        """Return one row per member and tile. `owner` is the tile's group, or null if batched."""
        member_columns = self.groups.members.columns
        small_group_tile = struct(
            lit(None).cast("long").alias("owner"),
            pmod(xxhash64("group"), num_batches).alias("tile"),
            lit(WITHIN).alias("side"),
        )
        if not layout:
            return members.select(*member_columns, inline(array(small_group_tile)))

        # Open blocks are paired with every block; settled blocks only with open blocks.
        settled = col("settled")
        open_blocks = col("open_blocks")
        block = _assign_block()
        num_paired_blocks = open_blocks + when(settled, 0).otherwise(
            col("settled_blocks")
        )
        other_block = col("other_block")
        large_group_tile = struct(
            col("group").alias("owner"),
            _compute_tile_index(
                least(block, other_block), greatest(block, other_block), open_blocks
            ).alias("tile"),
            when(block < other_block, LEFT)
            .when(block > other_block, RIGHT)
            .otherwise(WITHIN)
            .alias("side"),
        )
        return (
            layout.members.filter(~open_blocks.eqNullSafe(0))
            .withColumn(
                "other_block", explode_outer(sequence(lit(0), num_paired_blocks - 1))
            )
            .select(
                *member_columns,
                inline(
                    array(
                        when(other_block.isNull(), small_group_tile).otherwise(
                            large_group_tile
                        )
                    )
                ),
            )
        )


def _assign_block() -> Column:
    """Return the block index for a member of a large group. Open blocks are numbered first."""
    settled = col("settled")
    open_blocks = col("open_blocks")
    num_buckets = when(settled, col("settled_blocks")).otherwise(open_blocks)
    return when(settled, open_blocks).otherwise(0) + pmod(xxhash64("doc"), num_buckets)


def _count_block_pairs(num_blocks: Column) -> Column:
    return shiftright(num_blocks * (num_blocks - 1), 1)


def _compute_tile_index(low: Column, high: Column, open_blocks: Column) -> Column:
    """Index a group's tiles contiguously so each gets its own task, more expensive tiles first."""
    open_tiles = _count_block_pairs(open_blocks + 1)
    return (
        when(high >= open_blocks, open_tiles + (high - open_blocks) * open_blocks)
        .when(low == high, _count_block_pairs(open_blocks))
        .otherwise(_count_block_pairs(high))
    ) + low
