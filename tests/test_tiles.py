"""Tiling compares each pair exactly once and avoids a shuffle for very large groups."""

from __future__ import annotations

from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, floor, lit, when

from textgate.kernels.comparisons import LEFT, RIGHT, WITHIN
from textgate.operators.similarity.tiles import CandidateGroups, Tiling


def list_compared_pairs(tiling):
    def list_pairs(tile):
        rows = tile.to_pylist()
        within, left, right = (
            [r for r in rows if r["side"] == s] for s in (WITHIN, LEFT, RIGHT)
        )
        row_pairs = [*combinations(within, 2), *product(left, right)]
        doc_pairs = [
            sorted([a["doc"], b["doc"]])
            for a, b in row_pairs
            if a["group"] == b["group"]
        ]
        yield pa.table({"docs": pa.array(doc_pairs, pa.list_(pa.int64()))})

    return tiling.compare(list_pairs, "docs array<long>")


def members(spark, count):
    return spark.range(count).select(col("id").alias("doc"), lit(1).alias("size"))


def test_group_with_many_blocks_is_tiled_without_shuffle(spark, capsys):
    pairs_df = list_compared_pairs(
        Tiling(CandidateGroups.single(members(spark, 120), 120), 10)
    )
    pairs_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(tuple(row.docs) for row in pairs_df.collect()) == [
        *combinations(range(120), 2)
    ]


def test_tiling_handles_mixed_group_sizes_and_skips_settled_pairs(spark):
    doc = col("doc")
    group = when(doc < 200, doc % 2 - 1).otherwise(floor(doc / 4))
    groups = CandidateGroups(members(spark, 240).withColumn("group", group), 240)
    rows = list_compared_pairs(Tiling(groups, 10, settled=doc < 60)).collect()
    large_group_pairs = [
        (a, b) for a, b in combinations(range(200), 2) if a % 2 == b % 2 and b >= 60
    ]
    small_group_pairs = [
        (a, b) for a, b in combinations(range(200, 240), 2) if a // 4 == b // 4
    ]
    assert (
        sorted(tuple(row.docs) for row in rows) == large_group_pairs + small_group_pairs
    )
