"""Tests comparing column expressions with exact results computed in Python."""

import math
import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelrank.config import TIERS
from funnelrank.functions.numbers import rounded_ratio, two_decimals
from funnelrank.functions.text import (
    normalized_email,
    normalized_keyword,
    normalized_phone,
)
from funnelrank.functions.tiers import (
    decile_to_tier,
    tier_rank,
    tier_size,
    ntile_at_position,
)
from funnelrank.functions.times import (
    epoch_seconds,
    hour_start,
    build_period_filters,
    upload_time,
    utc_literal,
)


def evaluate(spark, column_func, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_func(F.col("value"))).collect()]


def test_two_decimals_rounds_exact_binary_value(spark):
    rng = random.Random(1)
    ties = [n / 1000 for n in range(5, 20_000, 10)]
    values = [0.0, 5e-324, 0.125, 0.995, 99.995, 1e15 + 0.125, 2.0**62, *ties]
    values += [math.nextafter(tie, direction) for tie in ties for direction in (0, 100)]
    values += [
        round(rng.uniform(0, 100), 2) * rng.choice([0.35, 1.15, 2.5])
        for _ in range(5000)
    ]
    expected = [
        str(Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)) for value in values
    ]
    assert evaluate(spark, two_decimals, "double", values) == expected


def test_two_decimals_normalizes_negative_zero(spark):
    assert evaluate(spark, two_decimals, "double", [-0.0, None]) == ["0.00", None]


def test_rounded_ratio_rounds_halves_away_from_zero(spark):
    pairs = [
        (1, 8),
        (-1, 8),
        (1, -8),
        (1005, 1000),
        (1, 3),
        (-1, 1000),
        (2**62, 2**61),
        (1, 0),
        (None, 1),
    ]
    actual = evaluate(
        spark,
        lambda pair: rounded_ratio(pair["a"], pair["b"], 2),
        "struct<a:long,b:long>",
        pairs,
    )
    assert actual == [0.13, -0.13, -0.13, 1.01, 0.33, 0.0, 2.0, None, None]


def test_upload_time_is_utc_during_session_timezone_dst_gap(spark):
    assert evaluate(
        spark,
        upload_time,
        "double",
        [1.9, 1489285800.0, 253402300799.0, 253402300800.0],
    ) == [
        "1970-01-01 00:00:01+00:00",
        "2017-03-12 02:30:00+00:00",
        "9999-12-31 23:59:59+00:00",
        None,
    ]


def test_timestamps_round_down_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 700_000),
        datetime(2017, 3, 12, 2, 30, 0, 999_999),
    ]
    assert evaluate(spark, epoch_seconds, "timestamp_ntz", timestamps) == [
        -1,
        1489285800,
    ]
    expected_hours = [datetime(1969, 12, 31, 23), datetime(2017, 3, 12, 2)]
    assert evaluate(spark, hour_start, "timestamp_ntz", timestamps) == expected_hours


def test_utc_literal_converts_timezone_aware_datetime(spark):
    local_time = datetime(2017, 5, 1, 6, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(utc_literal(local_time)).first()[0] == datetime(
        2017, 5, 1, 4
    )


def test_each_timestamp_matches_exactly_one_period_filter(spark):
    boundaries = [datetime(2017, 5, 1), datetime(2017, 4, 1)]
    timestamps = [datetime(2017, 3, 31), datetime(2017, 4, 1), datetime(2017, 5, 1)]
    actual = evaluate(
        spark,
        lambda _: F.array(*build_period_filters("value", boundaries)),
        "timestamp_ntz",
        timestamps,
    )
    assert actual == [[True, False, False], [False, True, False], [False, False, True]]


def test_ntile_at_position_matches_spark_ntile_for_small_groups(spark):
    df = spark.range(1, 60).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1)).alias("position")
    )
    window_spec = Window.partitionBy("id").orderBy("position")
    matches = [
        ntile_at_position(F.col("position"), F.col("id"), n)
        == F.ntile(n).over(window_spec)
        for n in (1, 4, 10)
    ]
    assert all(all(row) for row in df.select(*matches).collect())


def test_tier_size_assigns_remainder_to_lowest_deciles(spark):
    sizes = evaluate(
        spark,
        lambda n: F.array(*[tier_size(n, tier) for tier in TIERS]),
        "long",
        [0, 8, 9, 28_224],
    )
    assert sizes == [[0, 0, 0, 0], [0, 2, 3, 3], [1, 2, 3, 3], [5644, 5644, 8467, 8469]]


def test_tier_labels_and_ranks(spark):
    ranks = evaluate(
        spark,
        lambda decile: tier_rank(decile_to_tier(decile)),
        "long",
        [*range(1, 11), None],
    )
    assert ranks == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4, None]
    assert (
        evaluate(spark, tier_rank, "string", ["tier_2_warm", "TIER_2_WARM ", ""])
        == [None] * 3
    )


def test_text_normalization_is_unicode_aware_and_trims_only_spaces(spark):
    # The email addresses and phone numbers are synthetic.
    assert evaluate(spark, normalized_keyword, "string", [" ΟΔΟΣ ", "\tA", "  "]) == [
        "οδος",
        "\ta",
        None,
    ]
    assert evaluate(
        spark, normalized_email, "string", [" Åsa@Shop.Example ", "n/a"]
    ) == ["åsa@shop.example", None]
    assert evaluate(
        spark, normalized_phone, "string", ["(555) 01-23", "555012", "٠١٢٣٤٥٦"]
    ) == ["+5550123", None, None]
