"""Tests that daily-run jobs scale partition count, rather than partition size, with activity volume."""

import re
from datetime import timedelta

import pytest

from funnelrank.catalog import JOBS
from funnelrank.config import DateRange, RunSchedule
from funnelrank.operators import monitors, ranking, rolling, validation
from tests.builders import DAY, write_stream_files, hit, session, write_tables
from tests.comparing import get_physical_plan

SINGLE_RUN_SCHEDULE = RunSchedule(DateRange(DAY + timedelta(2), DAY + timedelta(2)))


@pytest.fixture
def leads(spark):
    return 10 * spark.sparkContext.defaultParallelism


@pytest.fixture
def run_in_small_tasks(spark, leads, tmp_path, monkeypatch):
    """Run a job on leads with one visit and two products each, asserting one shuffle partition per five leads."""
    partition_counts = []
    original_features = rolling.features_from_counters

    def features_spy(spans_df):
        partition_counts.extend(
            re.findall(
                r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM",
                get_physical_plan(spans_df),
            )
        )
        return original_features(spans_df)

    def run_job(job: str, passes: int = 1, **settings):
        sessions = [session(f"v{i}", hits=[hit("2", "x", "y")]) for i in range(leads)]
        write_tables(tmp_path / "data", ad_accounts=[], upload_log=[])
        data = write_stream_files(tmp_path / "data", web_sessions=sessions)
        rows = JOBS[job](
            spark, data, schedule=SINGLE_RUN_SCHEDULE, **settings
        ).collect()
        assert partition_counts == [str(leads // 5)] * 4 * passes
        return rows

    monkeypatch.setattr(rolling, "ACTIVITY_PER_TASK", 15)
    monkeypatch.setattr(rolling, "features_from_counters", features_spy)
    return run_job


def test_daily_overview_scales_partitions(run_in_small_tasks, leads):
    (row,) = run_in_small_tasks("daily_overview")
    assert row.tier_1 == row.new_tier_1 == leads // 5


def test_backfill_scales_partitions_and_output_files(
    run_in_small_tasks, leads, spark, out, monkeypatch
):
    monkeypatch.setattr(rolling, "STORED_ROWS_PER_TASK", 5)
    assert len(run_in_small_tasks("rolling_scores", output=out.root)) == leads
    assert len(spark.read.parquet(out.path("score_history")).inputFiles()) == leads // 5


def test_share_monitor_scales_partitions(run_in_small_tasks, leads):
    (row,) = run_in_small_tasks("tier_share_alerts")
    assert (row.scored_visitors, row.ranked_share_pct, row.frozen_share_pct) == (
        leads,
        20,
        100,
    )


def test_volume_monitor_scales_partitions(run_in_small_tasks, leads):
    (row,) = run_in_small_tasks("audience_volume_alerts")
    assert row.tier_1_count == leads // 5


def test_daily_score_refresh_scales_partitions(run_in_small_tasks, leads, out):
    assert (
        sum(
            row.visitors
            for row in run_in_small_tasks("daily_score_refresh", output=out.root)
        )
        == leads
    )


def test_alert_history_scales_partitions(run_in_small_tasks):
    share_alert, backtest_alert = sorted(run_in_small_tasks("alert_history", passes=2))
    assert (share_alert.monitor, share_alert.opened_on) == (
        "tier_share_alerts",
        SINGLE_RUN_SCHEDULE.runs.start,
    )
    # The input has no purchases, so the backtest finds no lift.
    assert (backtest_alert.monitor, backtest_alert.resolved_on) == (
        "weekly_holdout_backtest",
        None,
    )


@pytest.fixture
def record_plans(monkeypatch):
    """Patch a module function to record the physical plan of each DataFrame passed to it."""

    def install_spy(module, name: str) -> list[str]:
        plans, original_func = [], getattr(module, name)

        def spy(df, **kwargs):
            plans.append(get_physical_plan(df))
            return original_func(df, **kwargs)

        monkeypatch.setattr(module, name, spy)
        return plans

    return install_spy


@pytest.mark.parametrize("job", ["audience_volume_alerts", "daily_score_refresh"])
def test_visit_and_product_aggregations_reuse_explicit_partitioning(
    run_in_small_tasks, record_plans, out, job
):
    plans = record_plans(rolling, "features_from_counters")
    run_in_small_tasks(
        job, **({"output": out.root} if job == "daily_score_refresh" else {})
    )
    (plan,) = plans
    assert "ENSURE_REQUIREMENTS" not in plan


def test_share_monitor_scales_ranking_partitions_with_lead_count(
    run_in_small_tasks, record_plans, leads, monkeypatch
):
    monkeypatch.setattr(rolling, "SPANS_PER_TASK", 2)
    plans = record_plans(ranking, "materialize_and_measure")
    (row,) = run_in_small_tasks("tier_share_alerts")
    (plan,) = plans
    assert re.findall(r"rangepartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan) == [
        str(leads // 2)
    ]
    assert (row.scored_visitors, row.ranked_share_pct) == (leads, 20)


def test_alert_history_scales_partitions_for_monthly_and_weekly_checks(
    run_in_small_tasks, spark, leads, monkeypatch
):
    monitor_partition_counts = []
    decile_partition_counts = []

    def record_partition_counts(module, name: str, partition_counts: list[int]) -> None:
        original_func = getattr(module, name)

        def spy(*args):
            df = original_func(*args)
            partition_counts.append(df.rdd.getNumPartitions())
            return df

        monkeypatch.setattr(module, name, spy)

    record_partition_counts(monitors, "materialize", monitor_partition_counts)
    record_partition_counts(validation, "assign_deciles", decile_partition_counts)
    monkeypatch.setattr("funnelrank.session.SHUFFLED_ROWS_PER_TASK", 5)
    conf_keys = [
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.enabled",
    ]
    original_conf = [spark.conf.get(key) for key in conf_keys]
    alerts = run_in_small_tasks(
        "alert_history", passes=2, cuts=SINGLE_RUN_SCHEDULE.runs
    )
    assert sorted(row.monitor for row in alerts) == [
        "tier_share_alerts",
        "weekly_holdout_backtest",
    ]
    assert (monitor_partition_counts, decile_partition_counts) == (
        [3 * leads // 5],
        [leads // 5],
    )
    assert [spark.conf.get(key) for key in conf_keys] == original_conf
