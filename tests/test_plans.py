"""Test the query plan properties that determine whether jobs scale to large datasets."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelrank.catalog import JOBS
from funnelrank.config import DEFAULT_SCHEDULE, DEFAULT_WINDOW, EXPORT_MODEL, FULL_MODEL
from funnelrank.operators import joins
from funnelrank.operators.features import visitor_engagement, build_visitor_features
from funnelrank.operators.rolling import score_history
from funnelrank.operators.scoring import build_model_features, score_sessions
from funnelrank.plans.scoring.snapshot import scored_account_visitors
from funnelrank.session import materialize
from funnelrank.sources.tables import scan_sessions
from tests.comparing import get_physical_plan


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", get_physical_plan(df)))
        )
    )


def test_feature_scans_prune_unused_nested_columns(spark, sample_data):
    sessions_df = scan_sessions(spark, sample_data, DEFAULT_WINDOW)
    scanned_columns = get_scanned_columns(build_visitor_features(sessions_df))
    assert {"action_type", "productsku"} <= scanned_columns
    assert not scanned_columns & {
        "pagepath",
        "hitnumber",
        "time",
        "trafficsource",
        "device",
        "transactionrevenue",
    }
    assert "productsku" not in get_scanned_columns(
        build_model_features(sessions_df, EXPORT_MODEL)
    )
    assert "hits" not in get_scanned_columns(visitor_engagement(sessions_df))


def test_date_range_prunes_row_groups_and_partitions(spark, awkward_data, tmp_path):
    single_file_plan = get_physical_plan(
        build_visitor_features(scan_sessions(spark, awkward_data, DEFAULT_WINDOW))
    )
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(session_date,2017-04-01\)",
                single_file_plan,
            )
        )
        == 2
    )
    scan_sessions(spark, awkward_data).write.partitionBy("session_date").parquet(
        str(tmp_path / "web_sessions.parquet")
    )
    partitioned_plan = get_physical_plan(
        build_visitor_features(scan_sessions(spark, str(tmp_path), DEFAULT_WINDOW))
    )
    assert (
        len(
            re.findall(
                r"PartitionFilters: .*session_date#\d+ >= 2017-04-01", partitioned_plan
            )
        )
        == 2
    )


@pytest.fixture
def plans_of(many_slices, awkward_data, monkeypatch):
    """Return a function that captures a job's final and pre-checkpoint physical plans, with broadcasts disabled."""
    plans = []
    dataframe_cls = type(many_slices.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def recording_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def capture_plans(job) -> str:
        plans.append(get_physical_plan(job(many_slices, awkward_data)))
        return "\n".join(plans)

    monkeypatch.setattr(dataframe_cls, "checkpoint", recording_checkpoint)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    return capture_plans


def has_single_partition_or_cross_join(plans: str) -> bool:
    windows = re.findall(r"^\(\d+\) Window\n.*\nArguments: (.*)", plans, re.MULTILINE)
    unpartitioned = any(
        re.search(r"windowspecdefinition\((specified|[^,]* (ASC|DESC) )", window)
        for window in windows
    )
    return unpartitioned or bool(
        re.search("BroadcastNestedLoopJoin|CartesianProduct", plans)
    )


def test_detects_unpartitioned_window_before_checkpoint(plans_of):
    def rank_with_global_window(spark, data_dir):
        ranked_df = scan_sessions(spark, data_dir).select(
            F.ntile(10).over(Window.orderBy("visitid"))
        )
        return materialize(ranked_df)

    assert has_single_partition_or_cross_join(plans_of(rank_with_global_window))


@pytest.mark.parametrize(
    "job",
    ["top_scored_leads", "holdout_validation", "account_scores", "tier_share_alerts"],
)
def test_ranking_avoids_single_partition_stages(plans_of, job):
    plans = plans_of(JOBS[job])
    assert "rangepartitioning" in plans and not has_single_partition_or_cross_join(
        plans
    )


def test_ranked_rows_are_neither_sorted_nor_shuffled_again(spark, awkward_data):
    sessions_df = scan_sessions(spark, awkward_data)
    for ranked_df in (
        score_sessions(sessions_df),
        score_history(sessions_df, DEFAULT_SCHEDULE),
    ):
        assert not re.search(
            r"\b(Window|Sort|Exchange|BroadcastNestedLoopJoin|CartesianProduct)\b",
            get_physical_plan(ranked_df),
        )


def test_account_settings_use_broadcast_join_without_checkpoint(spark, sample_data):
    plan = get_physical_plan(
        scored_account_visitors(
            spark, sample_data, scan_sessions(spark, sample_data), FULL_MODEL
        )
    )
    assert "BroadcastHashJoin LeftOuter" in plan and not re.search(
        "SortMergeJoin|ExistingRDD", plan
    )


@pytest.mark.parametrize("job", ["cross_device_scores", "weekly_holdout_backtest"])
def test_hit_arrays_are_not_shuffled(plans_of, job):
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", plans_of(JOBS[job]), re.MULTILINE
    )
    assert shuffle_inputs and not re.search(
        r"hits#|_extract_|product#|_actions#", " ".join(shuffle_inputs)
    )


def test_production_feed_pushes_down_upload_log_lookback_filter(plans_of):
    assert "GreaterThanOrEqual(conversion_time,2017-04-17T04:00)" in plans_of(
        JOBS["production_conversion_feed"]
    )


def test_backtest_explodes_rows_only_for_cutoffs_near_session_date(plans_of):
    generators = re.findall(
        r"Arguments: explode\((.*)cut_date", plans_of(JOBS["weekly_holdout_backtest"])
    )
    assert generators and all("session_date" in generator for generator in generators)


@pytest.mark.parametrize(
    "job",
    [
        "session_facts",
        "funnel_product_rows",
        "conversion_eligibility",
        "suppress_native_converters",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, awkward_data, job):
    assert not re.search(
        r"\bExchange\b|EvalPython", get_physical_plan(JOBS[job](spark, awkward_data))
    )
