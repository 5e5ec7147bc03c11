"""Drift monitoring jobs for the scored audience."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import DEFAULT_SCHEDULE, FULL_MODEL, RunSchedule, ScoreModel
from funnelrank.functions.times import month_start
from funnelrank.operators.drift import MONTH, compute_feature_psi
from funnelrank.operators.features import count_activity
from funnelrank.operators.monitors import (
    MAX_SHRINKAGE_PCT,
    VOLUME_TOLERANCE_PCT,
    check_browser_tier_shrinkage,
    check_top_tier_share,
    check_top_tier_volume,
)
from funnelrank.operators.rolling import build_lead_spans, run_sizes, score_history
from funnelrank.operators.scoring import build_model_features
from funnelrank.session import shuffles_sized_for
from funnelrank.sources.tables import read_table, scan_sessions


def tier_share_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: RunSchedule = DEFAULT_SCHEDULE,
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Flag daily runs where the top tier's share of an account's leads is outside the expected range."""
    history = score_history(
        scan_sessions(spark, data_dir),
        schedule,
        model,
        ["account_id"],
        last_visit=False,
    )
    return check_top_tier_share(history, read_table(spark, data_dir, "ad_accounts"))


def audience_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: RunSchedule = DEFAULT_SCHEDULE,
    model: ScoreModel = FULL_MODEL,
    trailing_days: int = 7,
    tolerance_pct: float = VOLUME_TOLERANCE_PCT,
) -> DataFrame:
    """Flag daily runs whose top-tier size deviates from its trailing median, often a sign of a missing shard."""
    sizes = run_sizes(build_lead_spans(scan_sessions(spark, data_dir), schedule, model))
    return check_top_tier_volume(sizes, schedule.runs, trailing_days, tolerance_pct)


def tier_shrinkage_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ScoreModel = FULL_MODEL,
    max_pct: float = MAX_SHRINKAGE_PCT,
) -> DataFrame:
    """Flag months where an account's browser tier shrank, a sign that bidding is reducing upper-funnel traffic."""
    sessions = scan_sessions(spark, data_dir).select("*", month_start())
    with shuffles_sized_for(
        spark, count_activity(sessions, products=model.uses_products)
    ):
        return check_browser_tier_shrinkage(
            build_model_features(sessions, model, ["account_id", MONTH]), model, max_pct
        )


def feature_drift(
    spark: SparkSession, data_dir: str, *, model: ScoreModel = FULL_MODEL
) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of each scoring feature among non-buyers."""
    visitors = build_model_features(
        scan_sessions(spark, data_dir).select("*", month_start()), model, [MONTH]
    )
    return compute_feature_psi(
        visitors.filter(F.col(model.purchase_measure) == 0), model
    )
