"""Audits of the scoring model's weights and caps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import (
    DEFAULT_WINDOW,
    EXPORT_MODEL,
    FULL_MODEL,
    DateRange,
    ScoreModel,
)
from funnelrank.functions.times import date_in_range
from funnelrank.operators.diagnostics import (
    compute_cap_effects,
    compute_signal_contributions,
    feature_quantiles,
    compute_tier_agreement,
)
from funnelrank.operators.drift import calibration
from funnelrank.operators.features import build_visitor_features
from funnelrank.operators.scoring import score_sessions
from funnelrank.operators.segments import build_seasonal_model, with_vertical
from funnelrank.sources.schemas import VISITOR_ID_COLUMN
from funnelrank.sources.tables import read_table, scan_sessions


def score_contributions(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Break each lead's score down into per-signal contributions so that it can be verified manually."""
    return compute_signal_contributions(
        build_visitor_features(scan_sessions(spark, data_dir, window)), model
    )


def cap_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Measure each cap's impact: how many leads exceed it, and how scores and deciles shift without it."""
    return compute_cap_effects(
        build_visitor_features(scan_sessions(spark, data_dir, window)), model
    )


def approx_cap_quantiles(
    spark: SparkSession, data_dir: str, *, window: DateRange | None = None
) -> DataFrame:
    """Estimate each feature's upper quantiles among non-buyers per vertical, for use in tuning caps."""
    identified_sessions = scan_sessions(spark, data_dir, window).filter(
        F.col(VISITOR_ID_COLUMN).isNotNull()
    )
    non_buyers = build_visitor_features(identified_sessions, ["account_id"]).filter(
        F.col("completed_purchases") == 0
    )
    return feature_quantiles(
        with_vertical(non_buyers, read_table(spark, data_dir, "ad_accounts")),
        "vertical",
    )


def seasonal_weight_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    season: str = "peak",
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Cross-tabulate tiers under the default and seasonal weights, and count subsequent buyers per tier pair."""
    seasonal_model = build_seasonal_model(
        read_table(spark, data_dir, "score_settings"), season, model
    )
    sessions = scan_sessions(spark, data_dir)
    holdout = sessions.filter(F.col("session_date") > window.end)
    crosstab = compute_tier_agreement(
        build_visitor_features(sessions.filter(date_in_range(window))),
        holdout,
        model,
        seasonal_model,
    )
    return crosstab.withColumnsRenamed(
        {"current_tier": "default_tier", "candidate_tier": f"{season}_tier"}
    )


def export_score_agreement(
    spark: SparkSession, data_dir: str, *, window: DateRange = DEFAULT_WINDOW
) -> DataFrame:
    """Cross-tabulate score table tiers against export score tiers, and count subsequent buyers per tier pair.

    The upload audience differs from the table's top tier because the export score ignores products and identifies
    buyers by their transactions. This report quantifies the difference.
    """
    sessions = scan_sessions(spark, data_dir)
    holdout = sessions.filter(F.col("session_date") > window.end)
    crosstab = compute_tier_agreement(
        build_visitor_features(sessions.filter(date_in_range(window))),
        holdout,
        FULL_MODEL,
        EXPORT_MODEL,
    )
    return crosstab.withColumnsRenamed(
        {"current_tier": "table_tier", "candidate_tier": "export_tier"}
    )


def account_score_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Report each account's raw score bounds and tier cut-offs under the same model, to compare their traffic."""
    ranked = score_sessions(
        scan_sessions(spark, data_dir, window), model, ["account_id"]
    )
    return calibration(ranked, ["account_id"])
