"""The rules that decide whether and where a scored lead is activated."""

from collections.abc import Mapping
from dataclasses import astuple
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.config import LOOKBACK_DAYS, TIERS, ExportSettings, Route, require
from funnelrank.functions.numbers import floor_div
from funnelrank.functions.text import is_present
from funnelrank.functions.times import (
    MICROS_PER_DAY,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_micros,
    epoch_seconds,
    is_valid_upload_time,
    utc_literal,
)
from funnelrank.operators.conversions import validate_leads
from funnelrank.operators.identity import with_latest_click
from funnelrank.operators.joins import join_lookup
from funnelrank.operators.ledger import filter_undelivered_leads
from funnelrank.session import materialize
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

FRESH_HOURS = 24
SEND = "send"


def visit_age(run_at: Column) -> Column:
    """Return the seconds between a lead's last visit and the run, or null if the visit time is invalid."""
    last_visit = F.col("last_visit_unixts")
    return F.when(is_valid_upload_time(last_visit), epoch_seconds(run_at) - last_visit)


def time_status(
    age_seconds: Column, lookback_days: Column | int, fresh_hours: int = FRESH_HOURS
) -> Column:
    """Classify a visit by age as ``invalid``, ``future``, ``expired``, ``stale`` or ``fresh``."""
    return (
        F.when(age_seconds.isNull(), "invalid")
        .when(age_seconds < 0, "future")
        .when(age_seconds / SECONDS_PER_DAY > lookback_days, "expired")
        .when(age_seconds > fresh_hours * SECONDS_PER_HOUR, "stale")
        .otherwise("fresh")
    )


def with_eligibility(
    leads: DataFrame,
    accounts: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    fresh_hours: int = FRESH_HOURS,
) -> DataFrame:
    """Flag whether each lead's last visit is within its account's lookback window as of ``run_at``.

    Stale leads are marked in ``time_status`` but remain eligible.
    """
    return (
        leads.join(accounts.select("account_id", "lookback_days"), "account_id", "left")
        .fillna(lookback_days, ["lookback_days"])
        .withColumn("age_seconds", visit_age(F.col("run_at")))
        .withColumn(
            "time_status",
            time_status(F.col("age_seconds"), F.col("lookback_days"), fresh_hours),
        )
        .withColumn("eligible", F.col("time_status").isin("fresh", "stale"))
    )


def exclude_recent_converters(
    leads: DataFrame, native_conversions: DataFrame, window_days: int
) -> DataFrame:
    """Drop leads with a native conversion in the ``window_days`` up to their ``run_at``.

    Timestamps are bucketed into periods of the window's length, so each window spans two adjacent periods. Only
    the last purchase of the earlier period and the first purchase of the later one need checking, so each lead
    joins to at most one row regardless of how many purchases the visitor has.
    """
    require(window_days >= 1, "window_days must be at least 1")
    window_micros = window_days * MICROS_PER_DAY
    conversion_ts = epoch_micros(F.col("conversion_time"))
    run_ts = epoch_micros(F.col("run_at"))
    offset = F.col("ahead")
    periods = (
        native_conversions.filter(F.col(VISITOR_ID_COLUMN).isNotNull())
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            VISITOR_ID_COLUMN,
            (floor_div(conversion_ts, window_micros) + offset).alias("period"),
        )
        .agg(
            F.min(F.when(offset == 0, conversion_ts)).alias("first_in_period"),
            F.max(F.when(offset == 1, conversion_ts)).alias("last_before_period"),
        )
    )
    has_converted = (F.col("first_in_period") <= run_ts) | (
        F.col("last_before_period") >= run_ts - window_micros
    )
    joined = join_lookup(
        leads.withColumn("period", floor_div(run_ts, window_micros)),
        periods,
        [VISITOR_ID_COLUMN, "period"],
    )
    return joined.filter(~has_converted.eqNullSafe(True)).select(leads.columns)


def route_leads(leads: DataFrame, routes: Mapping[str, Route]) -> DataFrame:
    """Assign each lead its tier's route, dropping leads with no visitor id or no configured route."""
    require(
        bool(routes) and set(routes) <= set(TIERS),
        "routes must be given for one or more known tiers",
    )
    route_schema = "struct<destination:string,conversion_name:string,min_bid_pct:long,max_bid_pct:long>"
    route_exprs = [
        F.when(
            F.col("activation_tier") == tier,
            F.struct(*map(F.lit, astuple(route))).cast(route_schema),
        )
        for tier, route in routes.items()
    ]
    routable = leads.filter(
        is_present(F.col(VISITOR_ID_COLUMN)) & F.col("activation_tier").isin(*routes)
    )
    routed = routable.withColumn("route", F.coalesce(*route_exprs))
    return routed.select(
        VISITOR_ID_COLUMN, "activation_tier", "propensity_score", "route.*"
    )


def decide_outcomes(
    audience: DataFrame,
    clicks: DataFrame,
    native_conversions: DataFrame,
    uploads: DataFrame,
    run_at: datetime,
    settings: ExportSettings,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Add each audience member's real ``click_id`` and an ``outcome``: ``send`` or a suppression reason.

    The reasons, in order of precedence: ``invalid``, ``converted`` (the visitor is in ``native_conversions``),
    ``future``, ``expired``, ``no_click``, and ``duplicate`` (already delivered, or sent for a visitor with a
    smaller id).
    """
    converters = native_conversions.select(
        VISITOR_ID_COLUMN, F.lit(True).alias("converted")
    ).distinct()
    is_valid = F.col("reject_reason").isNull()
    visit_status = time_status(visit_age(utc_literal(run_at)), lookback_days)
    suppression_reason = (
        F.when(~is_valid, "invalid")
        .when(F.col("converted"), "converted")
        .when(visit_status.isin("future", "expired"), visit_status)
        .when(F.col("click_id").isNull(), "no_click")
    )
    validated = materialize(
        with_latest_click(validate_leads(audience), clicks)
        .join(converters, VISITOR_ID_COLUMN, "left")
        .withColumns(
            {
                "click_id": F.when(is_valid, F.col("click_id")),
                "held_back": suppression_reason,
            }
        )
        .drop("converted")
    )
    candidate_groups = validated.filter(F.col("held_back").isNull()).groupBy(
        "click_id", "last_visit_unixts"
    )
    # Visits before the lookback window are suppressed as expired, so deduplication can ignore older uploads.
    lookback_start = run_at.replace(microsecond=0) - timedelta(lookback_days)
    recent_uploads = uploads.filter(
        F.col("conversion_time").between(
            utc_literal(lookback_start), utc_literal(run_at)
        )
    )
    to_send = filter_undelivered_leads(
        candidate_groups.agg(F.min(VISITOR_ID_COLUMN).alias(VISITOR_ID_COLUMN)),
        recent_uploads,
        settings.conversion_name,
    )
    outcomes = validated.join(
        to_send.select(VISITOR_ID_COLUMN, F.lit(SEND).alias("outcome")),
        VISITOR_ID_COLUMN,
        "left",
    )
    return outcomes.withColumn(
        "outcome", F.coalesce("held_back", "outcome", F.lit("duplicate"))
    ).drop("held_back")


def with_latest_account(audience: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the ``account_id`` of each visitor's latest session, under which their conversion is logged."""
    latest_account = F.max(F.struct("visitstarttime", "account_id"))[
        "account_id"
    ].alias("account_id")
    return audience.join(
        sessions.groupBy(VISITOR_ID_COLUMN).agg(latest_account),
        VISITOR_ID_COLUMN,
        "left",
    )
