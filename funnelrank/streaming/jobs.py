"""Entry points for the file-source streaming jobs. Rerun a job with the same ``output`` to resume it."""

from pyspark.sql import DataFrame, SparkSession

from funnelrank.config import (
    DEFAULT_SCHEDULE,
    FULL_MODEL,
    LOOKBACK_DAYS,
    ExportSettings,
    RunSchedule,
    ScoreModel,
    StreamTriggerSettings,
)
from funnelrank.operators.audiences import summarize_runs
from funnelrank.sources.incremental import KEY_BUCKETS
from funnelrank.sources.outputs import OutputFolder
from funnelrank.streaming.events import (
    SESSION_TIMEOUT_MINUTES,
    update_click_matches,
    update_hourly_funnel,
    update_sessions,
)
from funnelrank.streaming.feed import update_conversion_feed
from funnelrank.streaming.runner import read_stream
from funnelrank.streaming.scores import update_score_history, update_visitor_scores


def daily_score_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    schedule: RunSchedule = DEFAULT_SCHEDULE,
    model: ScoreModel = FULL_MODEL,
    pace: StreamTriggerSettings = StreamTriggerSettings(),
) -> DataFrame:
    """Rescore the daily runs affected by newly arrived sessions, and summarize every stored run by tier."""
    sessions = read_stream(spark, data_dir, "web_sessions", pace.max_files)
    return summarize_runs(
        update_score_history(
            sessions, OutputFolder(spark, output), schedule, model, pace.every
        )
    )


def stream_visitor_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    model: ScoreModel = FULL_MODEL,
    state_buckets: int = KEY_BUCKETS,
    pace: StreamTriggerSettings = StreamTriggerSettings(),
) -> DataFrame:
    """Keep each visitor's raw score and buyer flag up to date as sessions arrive."""
    sessions = read_stream(spark, data_dir, "web_sessions", pace.max_files)
    return update_visitor_scores(
        sessions, OutputFolder(spark, output), model, pace.every, state_buckets
    )


def stream_hourly_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    pace: StreamTriggerSettings = StreamTriggerSettings(),
) -> DataFrame:
    """Aggregate funnel action counts and revenue per account and hour as events arrive."""
    events = read_stream(spark, data_dir, "tag_events", pace.max_files)
    return update_hourly_funnel(events, OutputFolder(spark, output), pace.every)


def stream_sessionize_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    timeout_minutes: int = SESSION_TIMEOUT_MINUTES,
    pace: StreamTriggerSettings = StreamTriggerSettings(),
) -> DataFrame:
    """Sessionize incoming events by inactivity timeout, without waiting for the daily export."""
    events = read_stream(spark, data_dir, "tag_events", pace.max_files)
    return update_sessions(
        events, OutputFolder(spark, output), timeout_minutes, pace.every
    )


def stream_click_conversions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    lookback_days: int = LOOKBACK_DAYS,
    pace: StreamTriggerSettings = StreamTriggerSettings(),
) -> DataFrame:
    """Match incoming conversions to their originating ad clicks to identify buyers early."""
    events = read_stream(spark, data_dir, "tag_events", pace.max_files)
    native_conversions = read_stream(
        spark, data_dir, "native_conversions", pace.max_files
    )
    return update_click_matches(
        events,
        native_conversions,
        OutputFolder(spark, output),
        lookback_days,
        pace.every,
    )


def stream_conversion_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    settings: ExportSettings = ExportSettings(),
    pace: StreamTriggerSettings = StreamTriggerSettings(),
) -> DataFrame:
    """Export incoming scored leads to upload files, writing each conversion exactly once."""
    leads = read_stream(spark, data_dir, "scored_leads", pace.max_files)
    return update_conversion_feed(
        leads, OutputFolder(spark, output), settings, pace.every
    )
