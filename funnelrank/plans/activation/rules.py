"""Eligibility, suppression and routing of scored leads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from funnelrank.config import (
    DEFAULT_ROUTES,
    DEFAULT_WINDOW,
    FULL_MODEL,
    LOOKBACK_DAYS,
    DateRange,
    Route,
    ScoreModel,
)
from funnelrank.operators.activation import (
    FRESH_HOURS,
    route_leads,
    with_eligibility,
    exclude_recent_converters,
)
from funnelrank.operators.scoring import score_sessions
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.schemas import VISITOR_ID_COLUMN
from funnelrank.sources.tables import read_table, scan_sessions, scan_top_tier


def conversion_eligibility(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    fresh_hours: int = FRESH_HOURS,
) -> DataFrame:
    """Check that each top-tier lead's last visit is within the lookback and freshness windows and not in the future.

    ``lookback_days`` is the default for accounts with no configured lookback window.
    """
    accounts = read_table(spark, data_dir, "ad_accounts")
    checked = with_eligibility(
        scan_top_tier(spark, data_dir), accounts, lookback_days, fresh_hours
    )
    eligibility_columns = ("lookback_days", "age_seconds", "time_status", "eligible")
    return checked.select(
        "batch_id", VISITOR_ID_COLUMN, "last_visit_unixts", *eligibility_columns
    )


def suppress_native_converters(
    spark: SparkSession, data_dir: str, *, window_days: int = 30
) -> DataFrame:
    """Exclude top-tier leads whose purchase the ad platform has already tracked, to avoid double counting."""
    columns = (
        "batch_id",
        "run_at",
        VISITOR_ID_COLUMN,
        "propensity_score",
        "last_visit_unixts",
    )
    leads = scan_top_tier(spark, data_dir).select(*columns)
    return exclude_recent_converters(
        leads, read_table(spark, data_dir, "native_conversions"), window_days
    )


def route_audiences(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    routes: Mapping[str, Route] = DEFAULT_ROUTES,
    model: ScoreModel = FULL_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Write one audience list per activation channel, including each lead's conversion name and bid limits."""
    routed = route_leads(
        score_sessions(scan_sessions(spark, data_dir, window), model), routes
    )
    return OutputFolder(spark, output).save("audiences", routed, ["destination"])
