"""Test distributed ranking against simple sort-based reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelrank.operators.ranking import (
    area_under_curve,
    assign_deciles,
    exact_quantile,
    number_rows,
    with_percentile_ranks,
)
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def rows(many_slices):
    """Return a DataFrame skewed toward one group and one score, including null group keys and IDs."""
    rng = random.Random(3)
    groups = ["big"] * 12 + ["small", "other", None]
    records = [
        (
            rng.choice(groups),
            f"{n:04d}",
            rng.choice([0.0, 0.0, 0.0, rng.randrange(40) / 4]),
            rng.random() < 0.2,
        )
        for n in range(1500)
    ]
    records += [
        ("big", None, 0.0, True),
        ("big", "😀", 0.0, False),
        ("big", "￮", 0.0, False),
        ("lone", "x", 1.0, True),
    ]
    return many_slices.createDataFrame(
        records, "shop string, fullvisitorid string, score double, bought boolean"
    )


@pytest.fixture(scope="module")
def ranked(rows):
    return assign_deciles(rows, "score", ["shop"])


def test_skewed_scores_are_balanced_across_partitions(rows):
    numbered_df, metrics = number_rows(
        rows, ["shop", "score", "fullvisitorid"], count=F.count("*")
    )
    partition_sizes = Counter(
        row[0] for row in numbered_df.select(F.spark_partition_id()).collect()
    )
    assert metrics["count"] == sum(partition_sizes.values()) == rows.count()
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes.values()) < metrics["count"] / 5
    )


@pytest.mark.parametrize("by", [[], ["shop"]])
def test_positions_deciles_and_bounds_match_window_functions(rows, by):
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy("score", "fullvisitorid")
    expected_df = rows.select(
        "fullvisitorid",
        F.row_number().over(ordered_window) - 1,
        F.ntile(10).over(ordered_window),
        F.count("*").over(group_window),
        F.min("score").over(group_window),
        F.max("score").over(group_window),
    )
    result_df = assign_deciles(rows, "score", by)
    columns = (
        "fullvisitorid",
        "position",
        "score_decile",
        "group_size",
        "lowest",
        "highest",
    )
    assert_same_rows(result_df.select(*columns).collect(), expected_df.collect())


def test_percentile_ranks_match_percent_rank(rows, ranked):
    expected_df = rows.select(
        "fullvisitorid",
        F.percent_rank().over(Window.partitionBy("shop").orderBy("score")),
    )
    result_df = with_percentile_ranks(ranked, "score", ["shop"]).select(
        "fullvisitorid", "percentile_rank"
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_quantiles_match_numpy(rows, ranked):
    levels = [0.0, 0.5, 0.83, 0.95, 1.0]
    all_rows = rows.collect()
    for shop, *quantiles in (
        ranked.groupBy("shop")
        .agg(*[exact_quantile("score", q) for q in levels])
        .collect()
    ):
        assert quantiles == pytest.approx(
            np.quantile([row.score for row in all_rows if row.shop == shop], levels)
        )


def test_auc_matches_pairwise_comparison(rows, ranked):
    all_rows = rows.collect()
    for shop, auc in area_under_curve(ranked, "score", "bought", ["shop"]).collect():
        positives, negatives = (
            [r.score for r in all_rows if (r.shop, r.bought) == (shop, b)]
            for b in (True, False)
        )
        pair_outcomes = [(a > b) + (a == b) / 2 for a in positives for b in negatives]
        assert auc == (pytest.approx(np.mean(pair_outcomes)) if pair_outcomes else None)
