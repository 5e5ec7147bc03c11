"""Ranking sanity checks and holdout validation against subsequent purchases."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import (
    DEFAULT_SPLIT,
    DEFAULT_WINDOW,
    MODELS,
    SLIM_MODEL,
    DateRange,
    HoldoutSplit,
    ScoreModel,
    require,
)
from funnelrank.operators.validation import (
    MIN_LIFT,
    backtest,
    compare_models,
    holdout_deciles,
    build_holdout_population,
    evaluate_lift_gate,
    tier_counts,
    get_most_engaged_non_buyers,
    unfiltered_scores,
)
from funnelrank.sources.tables import scan_sessions

DEFAULT_CUTS = DateRange(date(2017, 3, 20), date(2017, 5, 22))


def top_engaged_non_buyers(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    limit: int = 10,
) -> DataFrame:
    """Return the most engaged non-buyers for a manual spot check."""
    return get_most_engaged_non_buyers(scan_sessions(spark, data_dir, window), limit)


def tier_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = SLIM_MODEL,
) -> DataFrame:
    """Return the distribution of non-buyers across the four tiers."""
    visitors = unfiltered_scores(scan_sessions(spark, data_dir, window), model)
    return tier_counts(visitors.filter(~F.col("has_bought"))).orderBy("activation_tier")


def holdout_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    split: HoldoutSplit = DEFAULT_SPLIT,
    model: ScoreModel = SLIM_MODEL,
) -> DataFrame:
    """Return each score decile's conversion rate in an out-of-time holdout window, highest decile first."""
    return holdout_deciles(scan_sessions(spark, data_dir), split, model).orderBy(
        F.desc("decile")
    )


def holdout_lift_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    split: HoldoutSplit = DEFAULT_SPLIT,
    model: ScoreModel = SLIM_MODEL,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Check each account's top-decile lift against ``min_lift`` to decide whether to pause its uploads."""
    deciles = holdout_deciles(
        scan_sessions(spark, data_dir), split, model, ["account_id"]
    )
    return evaluate_lift_gate(deciles, ["account_id"], min_lift)


def weekly_holdout_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: DateRange = DEFAULT_CUTS,
    scoring_days: int = 20,
    holdout_days: int = 10,
    model: ScoreModel = SLIM_MODEL,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Repeat the holdout test at weekly cut-off dates in ``cuts`` to check that lift is stable over time."""
    require(
        scoring_days >= 1 and holdout_days >= 1,
        "both windows must be at least one day long",
    )
    scan_range = DateRange(
        cuts.start - timedelta(scoring_days), cuts.end + timedelta(holdout_days - 1)
    )
    sessions = scan_sessions(spark, data_dir, scan_range)
    return backtest(
        sessions, cuts.days(step=7), scoring_days, holdout_days, model, min_lift
    )


def model_holdout_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    split: HoldoutSplit = DEFAULT_SPLIT,
    models: Mapping[str, ScoreModel] = MODELS,
) -> DataFrame:
    """Compare the full, export and slim models on the same holdout population, by top-tier buyers and AUC."""
    return compare_models(
        build_holdout_population(scan_sessions(spark, data_dir), split), models
    )
