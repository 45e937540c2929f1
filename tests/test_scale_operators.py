"""Tests for the operators that distribute large or skewed groups across tasks."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.brute_force import components
from textgate.operators import ordering
from textgate.operators.graph import connected_components
from textgate.operators.joins import join_groups
from textgate.operators.ordering import exact_quantiles, row_index
from textgate.session import session_settings
from textgate.sources.scratch import materialize
from textgate.sources.tables import create_literal_table

MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.mark.parametrize("task_edges", [10**6, 60], ids=["one task", "contraction"])
def test_connected_components_on_path_star_and_random_graphs(spark, task_edges):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(-500, 500)]
    edges += [(5000, leaf) for leaf in range(4000, 4400)]
    edges += [(7000, 7000), (7002, 7001), (7001, 7002)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    components_df = connected_components(
        create_literal_table(spark, edges, "left long, right long"), task_edges
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        components(edges).items()
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark):
    join_key = when(col("id") % 5 < 2, -1).when(col("id") % 5 == 2, col("id"))
    members_df = spark.range(5000).withColumn("key", join_key)
    groups = materialize(members_df.groupBy("key").count(), "groups")
    with session_settings(spark, MANY_PARTITIONS):
        joined_df = join_groups(
            members_df, groups, "key", size="count", salt="id", shard_rows=50
        )
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    expected = [
        (row_id, [2000, 2000, 1, None, None][row_id % 5]) for row_id in range(5000)
    ]
    assert sorted((row.id, row["count"]) for row in rows) == expected
    assert np.bincount([row.task for row in rows]).max() < 1250


def test_row_index_is_dense_across_partitions(spark):
    keys = random.Random(1).sample(range(-(10**6), 10**6), 500) + [2**62]
    with session_settings(spark, MANY_PARTITIONS):
        indexed_rows = row_index(
            create_literal_table(spark, zip(keys), "key long"), ["key"]
        ).collect()
    assert dict(indexed_rows) == {key: index for index, key in enumerate(sorted(keys))}


@pytest.mark.parametrize("sorted_values", [10**6, 1], ids=["one pass", "narrowed"])
def test_exact_quantiles_match_numpy_across_distributions(
    spark, monkeypatch, sorted_values
):
    monkeypatch.setattr(ordering, "SORTED_VALUES", sorted_values)
    rng = np.random.default_rng(1)
    groups = {
        None: rng.lognormal(3, 2, 500),
        "signed": rng.normal(0, 1e-4, 101),
        "tied": rng.integers(0, 3, 40),
        "narrow": 1e9 + rng.random(60),
        "single": [7],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [("single", None), ("empty", None)]
    df = create_literal_table(spark, rows, "name string, v double")
    quantiles = {"least": 0, "median": 0.5, "p95": 0.95, "most": 1}
    actual = {
        row.name: row[1:]
        for row in exact_quantiles(df, ["name"], "v", quantiles).collect()
    }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        expected = (len(values), *np.quantile(values, list(quantiles.values())))
        assert actual[name] == pytest.approx(expected, rel=1e-14)


def test_uninterpolated_quantiles_use_upper_value_on_tie(spark):
    quantiles = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    df = spark.range(1, 5).withColumn("name", lit("all"))
    quartiles_df = exact_quantiles(df, ["name"], "id", quantiles, interpolate=False)
    assert quartiles_df.select(*quantiles).first() == (2, 3, 3)
