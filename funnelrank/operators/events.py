"""Deduplication, ad click extraction, hourly counts and inactivity-based sessionization for the flat event export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelrank.functions.funnel import (
    EVENT_COUNTERS,
    PURCHASE,
    event_click_id,
    event_counters,
    is_event,
)
from funnelrank.functions.numbers import floor_div, sum_columns, total
from funnelrank.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    epoch_seconds,
    hour_start,
)
from funnelrank.sources.schemas import EVENTS_SCHEMA

# Events have no id, so deduplicate on every column except the arrival time.
EVENT_DEDUP_KEY = tuple(name for name in EVENTS_SCHEMA.names if name != "received_at")

BROWSER_KEY = ("account_id", "user_pseudo_id")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest ``received_at``."""
    return events.groupBy(*EVENT_DEDUP_KEY).agg(
        F.min("received_at").alias("received_at")
    )


def ad_clicks(events: DataFrame) -> DataFrame:
    """Return the ``gclid``, visitor id and ``clicked_at`` of every event with an ad click id."""
    clicked_at = F.col("event_timestamp").alias("clicked_at")
    return events.select(
        event_click_id().alias("gclid"), "user_pseudo_id", clicked_at
    ).dropna(subset=["gclid"])


def aggregate_event_buckets(
    events: DataFrame, timeout_seconds: int, by: Sequence[str] = BROWSER_KEY
) -> DataFrame:
    """Pre-aggregate each browser's events into timeout-sized time buckets, which cannot span a session boundary."""
    bucket_id = floor_div(
        epoch_seconds(F.col("event_timestamp")), timeout_seconds
    ).alias("slot")
    buckets = events.groupBy(*by, bucket_id).agg(
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        *event_counters(),
    )
    return buckets.drop("slot")


def merge_sessions(
    intervals: DataFrame, timeout_seconds: int, by: Sequence[str] = BROWSER_KEY
) -> DataFrame:
    """Merge event buckets or existing sessions that overlap or are at most ``timeout_seconds`` apart.

    A browser has at most one row per bucket, so window partition size is bounded by time range, not event volume.
    """
    window = Window.partitionBy(*by).orderBy("first_event_at")
    active_until = F.max("last_event_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = epoch_micros(F.col("first_event_at")) - epoch_micros(active_until)
    flagged = intervals.withColumn(
        "is_break", gap_micros > timeout_seconds * MICROS_PER_SECOND
    )
    numbered = flagged.withColumn("session", F.count_if("is_break").over(window))
    sessions = numbered.groupBy(*by, "session").agg(
        F.min("first_event_at").alias("first_event_at"),
        F.max("last_event_at").alias("last_event_at"),
        *sum_columns(*EVENT_COUNTERS),
    )
    return sessions.drop("session")


def hourly_funnel(events: DataFrame) -> DataFrame:
    """Aggregate event counts, funnel step counts and purchase revenue per account and hour."""
    revenue = total(F.when(is_event(PURCHASE), F.col("revenue_micros"))).alias(
        "revenue_micros"
    )
    grouped = events.groupBy(
        "account_id", hour_start(F.col("event_timestamp")).alias("hour_start")
    )
    return grouped.agg(*event_counters(), revenue)
