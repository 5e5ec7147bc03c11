"""Reports on the scored audience and the business value of uploading it."""

from pyspark.sql import DataFrame, SparkSession

from funnelrank.config import (
    DEFAULT_SCHEDULE,
    DEFAULT_WINDOW,
    FULL_MODEL,
    DateRange,
    RunSchedule,
    ScoreModel,
    UpliftScenario,
)
from funnelrank.functions.score import raw_score
from funnelrank.functions.times import month_start, date_in_range
from funnelrank.operators.audiences import (
    PYRAMID_MEASURES,
    profile_tiers,
    build_intent_pyramid,
    build_run_overview,
)
from funnelrank.operators.business_case import (
    compute_signal_amplification,
    check_launch_readiness,
    median_order_values,
    project_uplift,
)
from funnelrank.operators.drift import MONTH, count_level_transitions
from funnelrank.operators.rolling import score_history
from funnelrank.operators.scoring import (
    assign_intent_levels,
    build_model_features,
    score_sessions,
)
from funnelrank.plans.scoring.snapshot import scored_account_visitors
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.tables import read_table, scan_sessions


def tier_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Summarize each tier's size, share and propensity score range."""
    return profile_tiers(score_sessions(scan_sessions(spark, data_dir, window), model))


def intent_pyramid(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Segment visitors into six intent levels: converted, the four tiers, and unscored."""
    visitors = build_model_features(scan_sessions(spark, data_dir, window), model)
    return build_intent_pyramid(
        assign_intent_levels(visitors, model, keep=PYRAMID_MEASURES)
    )


def tier_transitions(
    spark: SparkSession, data_dir: str, *, model: ScoreModel = FULL_MODEL
) -> DataFrame:
    """Count month-over-month transitions between intent levels, to show where top-tier visitors come from."""
    visitors = build_model_features(
        scan_sessions(spark, data_dir).select("*", month_start()), model, [MONTH]
    )
    return count_level_transitions(assign_intent_levels(visitors, model, [MONTH]))


def daily_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: RunSchedule = DEFAULT_SCHEDULE,
    model: ScoreModel = FULL_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Write the dashboard overview: tier sizes, conversion volume and signal multiplier for each daily run."""
    sessions = scan_sessions(spark, data_dir)
    overview = build_run_overview(
        score_history(sessions, schedule, model), sessions, schedule
    )
    return OutputFolder(spark, output).save("daily_overview", overview)


def signal_amplification(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Compute the factor by which uploading the top tier increases the bidder's training events."""
    visitors = build_model_features(scan_sessions(spark, data_dir, window), model)
    return compute_signal_amplification(
        visitors.withColumn("exact_score", raw_score(model)), model
    )


def uplift_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    scenario: UpliftScenario = UpliftScenario(),
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Project each account's incremental conversions, revenue, cost per acquisition and spend per capture rate."""
    sessions = scan_sessions(spark, data_dir, window)
    scored = scored_account_visitors(spark, data_dir, sessions, model)
    return project_uplift(
        sessions, scored, read_table(spark, data_dir, "ad_accounts"), scenario, model
    )


def account_readiness(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Check whether each account would benefit from launching, and report its median order value over all dates."""
    sessions = scan_sessions(spark, data_dir)
    scored = scored_account_visitors(
        spark, data_dir, sessions.filter(date_in_range(window)), model
    )
    return check_launch_readiness(scored, median_order_values(sessions), model)
