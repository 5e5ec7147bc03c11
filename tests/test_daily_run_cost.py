"""Tests that daily runs minimize shuffles and scans while matching single-run scores on edge cases."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from funnelrank.catalog import JOBS
from funnelrank.config import DEFAULT_SCHEDULE, DateRange, RunSchedule
from funnelrank.operators import rolling
from funnelrank.operators.features import count_activity
from funnelrank.operators.scoring import score_sessions
from funnelrank.operators.sessions import explode_products
from funnelrank.sources.tables import scan_sessions
from tests.builders import DAY, make_dataframe, hit, session
from tests.comparing import assert_same_rows, get_physical_plan


def test_daily_rows_explode_into_deltas_after_last_shuffle(spark, awkward_data):
    plan = get_physical_plan(
        rolling.build_lead_spans(scan_sessions(spark, awkward_data), DEFAULT_SCHEDULE)
    )
    shuffle_node_ids = re.findall(r"^\((\d+)\) Exchange", plan, re.MULTILINE)
    explode_node_ids = re.findall(
        r"^\((\d+)\) Generate.*\n.*\nArguments: explode\(", plan, re.MULTILINE
    )
    assert min(map(int, explode_node_ids)) > max(map(int, shuffle_node_ids))


def test_share_monitor_prunes_visit_time_column(spark, awkward_data, monkeypatch):
    plans = []
    original_materialize = rolling.materialize_and_measure

    def materialize_spy(df, **aggregates):
        plans.append(get_physical_plan(df))
        return original_materialize(df, **aggregates)

    monkeypatch.setattr(rolling, "materialize_and_measure", materialize_spy)
    JOBS["tier_share_alerts"](spark, awkward_data)
    assert plans and "visitstarttime" not in "".join(plans)


@pytest.mark.parametrize("by", [[], ["account_id"]])
def test_rolling_scores_match_single_runs_for_repeated_visits_and_products_near_window_boundary(
    spark, by
):
    schedule = RunSchedule(
        DateRange(DAY + timedelta(2), DAY + timedelta(12)), window_days=3, lag_days=1
    )
    hits = [
        hit("2", "boots", "boots", None),
        hit("3", "socks"),
        hit(None, "hat"),
        hit("5"),
    ]
    rows = [
        session(
            visitor,
            visit_id,
            hits[: 4 - i],
            DAY + timedelta(gap * i),
            account=1 + i // 2,
            timeonsite=70,
        )
        for gap in range(5)
        for visitor, visit_id in (
            (f"same-{gap}", 1),
            (f"no-visit-{gap}", None),
            (None, gap),
            ("", gap),
        )
        for i in range(3)
    ]
    rows += [
        session("same-2", 1, [hit("6")], DAY + timedelta(1)),
        session("same-3", 2, bounces=1),
    ]
    rows += [
        session("bare") | {"hits": None, "totals": None, "visitstarttime": None}
    ] * 2
    sessions_df = make_dataframe(spark, "web_sessions", rows)
    exploded_df = sessions_df.withColumn(
        "as_of", F.explode(F.lit(schedule.runs.days()))
    )
    in_window_df = exploded_df.filter(F.datediff("as_of", "session_date").between(1, 3))
    expected_df = score_sessions(
        in_window_df, by=[*by, "as_of"], keep=["last_visit_unixts"]
    )
    actual_df = rolling.score_history(sessions_df, schedule, by=by)
    assert_same_rows(
        actual_df.collect(),
        expected_df.select(*by, *rolling.SCORE_HISTORY_SCHEMA.names).collect(),
    )


def test_count_activity_scans_sessions_once(spark):
    shopping_hits = [
        hit("2", "boots", "boots", None),
        hit("3"),
        hit("5", "hat"),
        hit("2") | {"product": None},
    ]
    other_hits = [hit("6", "hat"), hit(None, "hat"), {"product": [None]}, None]
    rows = [session("a", hits=shopping_hits + other_hits)] * 2 + [
        session(None, None),
        session("b") | {"hits": None},
    ]
    source_df = make_dataframe(spark, "web_sessions", rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        rows_read.add(1)
        return row

    instrumented_df = spark.createDataFrame(
        source_df.rdd.map(count_read), source_df.schema
    )
    assert (
        count_activity(instrumented_df)
        == len(rows) + explode_products(source_df).count()
        == 12
    )
    assert rows_read.value == len(rows)
    assert count_activity(source_df, products=False) == len(rows)
    assert count_activity(source_df.limit(0)) == 0


def test_repartition_for_write_balances_skewed_runs_without_sampling(
    spark, monkeypatch
):
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(rolling, "STORED_ROWS_PER_TASK", 1000)
    # Skewed input: one run date has most of the rows, alternate dates have none, and some visitor IDs are null.
    row_id = F.col("id").cast("int")
    as_of = F.date_add(F.lit(DAY), 2 * F.least(row_id % 10, F.lit(3)))
    visitor = F.when(row_id >= 20, row_id.cast("string"))
    skewed_df = spark.range(1000 * num_partitions).select(
        as_of.alias("as_of"), visitor.alias("fullvisitorid")
    )
    repartitioned_df = rolling.repartition_for_write(skewed_df)
    assert "rangepartitioning" not in get_physical_plan(repartitioned_df)
    partition_sizes = [
        size
        for _, size in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert len(partition_sizes) == num_partitions and max(partition_sizes) < 1200
    assert_same_rows(repartitioned_df.collect(), skewed_df.collect())
    assert rolling.repartition_for_write(skewed_df.limit(0)).isEmpty()
