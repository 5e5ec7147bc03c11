"""Tests comparing skew-resistant joins and connected components with naive reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from funnelrank.operators.components import connected_components
from funnelrank.operators.joins import aggregate_as_of, join_lookup, null_safe_join
from tests.comparing import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def facts(many_slices):
    """Return a skewed fact table where half the rows share one join key and some keys are null."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 != 0, F.col("id"))
    return many_slices.range(4000).select(key.alias("key"), "id")


@pytest.fixture(scope="module")
def lookup(many_slices):
    return many_slices.range(0, 4000, 3).select(
        F.col("id").cast("int").alias("key"), F.hex("id").alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 2**20], ids=["salted", "broadcast"])
def test_lookup_join_matches_plain_join(facts, lookup, how, limit):
    joined_df = join_lookup(facts, lookup, ["key"], how, broadcast_limit=limit)
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (limit > 0)
    assert_same_rows(joined_df.collect(), facts.join(lookup, "key", how).collect())


def test_salting_distributes_hot_key_across_partitions(facts, lookup):
    joined_df = join_lookup(facts, lookup, ["key"], broadcast_limit=0)
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 4000 / 4


def test_null_keys_match_only_in_the_same_column(spark):
    left_df = spark.createDataFrame(
        [("x", None, 1), (None, None, 2)], "a string, b string, left long"
    )
    right_df = spark.createDataFrame(
        [(None, "x", 3), (None, None, 4)], "a string, b string, right long"
    )
    joined_df = null_safe_join(left_df, right_df, ["a", "b"], "full")
    assert_same_rows(
        joined_df.collect(),
        [("x", None, 1, None), (None, "x", None, 3), (None, None, 2, 4)],
    )


@pytest.mark.parametrize("block_width", [1, 7, 1000])
def test_as_of_aggregates_match_full_scan(spark, block_width):
    rng = random.Random(5)
    fact_rows = [
        (rng.choice("aaab"), rng.randrange(-30, 30), rng.randrange(100))
        for _ in range(80)
    ]
    probe_rows = [(rng.choice("aabc"), rng.randrange(-35, 35)) for _ in range(120)]
    actual_df = aggregate_as_of(
        spark.createDataFrame([*probe_rows, ("a", None)], "key string, at long"),
        spark.createDataFrame(
            [(*fact, fact[2]) for fact in fact_rows],
            "key string, at long, total long, peak long",
        ),
        "key",
        "at",
        {"total": F.sum, "peak": F.max},
        block_width,
    )
    expected = [("a", None, None, None)]
    for key, as_of in probe_rows:
        values = [
            value
            for fact_key, fact_time, value in fact_rows
            if fact_key == key and fact_time <= as_of
        ]
        expected.append(
            (key, as_of, sum(values) if values else None, max(values, default=None))
        )
    assert_same_rows(actual_df.collect(), expected)


def find_connected_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.mark.parametrize("edges_per_task", [150, 100_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(9)
    edges = [(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(400)]
    edges += [(f"spoke{n}", "the hub") for n in range(300)]
    edges += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(200)]
    edges += [("😀", "￮"), ("😀", "￮"), ("loop", "loop")]
    actual_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_task
    )
    assert_same_rows(
        actual_df.collect(), list(find_connected_components(edges).items())
    )
