"""Join helpers for skewed and nullable keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from textgate.functions.logic import all_of
from textgate.sources.scratch import MaterializedTable

SHARD_ROWS = 200_000
MAX_SALTED_KEYS = 10_000


def join_groups(
    members: DataFrame,
    groups: MaterializedTable,
    join_key: str,
    *,
    size: str,
    salt: str,
    how: str = "left",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Join group-level columns to each member row, salting hot keys to avoid skew.

    A small group table is broadcast. Otherwise the largest groups are split into shards and the
    group row is replicated per shard. A group outside the `MAX_SALTED_KEYS` largest holds less
    than 1 / `MAX_SALTED_KEYS` of the member rows, so it is joined without salting.

    Args:
        members: The rows to enrich.
        groups: One row per key. Keys with few members may be omitted.
        join_key: The column to join on.
        size: The column of `groups` that holds the member count.
        salt: The column of `members` to hash for the salt. It should vary within a group.
        how: `left` or `inner`.
        shard_rows: The target number of member rows per shard.
    """
    if groups.is_small:
        return members.join(groups.for_join(), join_key, how)
    hot_keys = broadcast(
        groups.frame.filter(col(size) > shard_rows)
        .orderBy(desc(size), join_key)
        .limit(MAX_SALTED_KEYS)
        .select(join_key, ceil(col(size) / shard_rows).alias("_shards"))
    )
    num_shards = coalesce("_shards", lit(1))
    # Null keys never match, so spread them across partitions to avoid skew.
    shard_id = when(col(join_key).isNull(), xxhash64(salt)).otherwise(
        pmod(xxhash64(salt), num_shards)
    )
    salted = (
        members.join(hot_keys, join_key, "left")
        .withColumn("_shard", shard_id)
        .drop("_shards")
    )
    replicated_groups = (
        groups.frame.join(hot_keys, join_key, "left")
        .withColumn("_shard", explode(sequence(lit(0), num_shards - 1)))
        .drop("_shards")
    )
    return salted.join(replicated_groups.hint("merge"), [join_key, "_shard"], how).drop(
        "_shard"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match each other."""
    rename_map = {key: f"_right_{key}" for key in join_keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in rename_map.items()
    )
    return left.join(right.withColumnsRenamed(rename_map), join_condition, how).drop(
        *rename_map.values()
    )
