"""Streaming queries over the flat event export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelrank.config import LOOKBACK_DAYS, require
from funnelrank.functions.funnel import EVENT_COUNTERS
from funnelrank.functions.numbers import sum_columns
from funnelrank.functions.times import epoch_day
from funnelrank.operators.attribution import match_clicks
from funnelrank.operators.events import (
    BROWSER_KEY,
    EVENT_DEDUP_KEY,
    aggregate_event_buckets,
    ad_clicks,
    hourly_funnel,
    merge_sessions,
)
from funnelrank.session import run_concurrently
from funnelrank.sources.incremental import BatchLog, KeyedTable
from funnelrank.sources.outputs import OutputFolder
from funnelrank.streaming.runner import DeduplicationStore, run_batches

SESSION_TIMEOUT_MINUTES = 30

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def update_hourly_funnel(
    events: DataFrame, output: OutputFolder, trigger_interval: str | None = None
) -> DataFrame:
    """Update and return the table of funnel counts and revenue per account and hour.

    Events are deduplicated and counted by event time, no matter how late they arrive.
    """
    # JSON distinguishes nulls, empty arrays and field boundaries, which Spark's column hashes do not.
    fingerprint = F.unhex(
        F.sha2(
            F.to_json(F.struct(*EVENT_DEDUP_KEY), _MICROSECOND_TIMESTAMP_OPTIONS), 256
        )
    ).alias("fingerprint")
    projected_df = events.select(
        fingerprint, "account_id", "event_timestamp", "event_name", "revenue_micros"
    )
    seen_events = DeduplicationStore(
        output,
        "seen_events",
        projected_df.schema,
        ["fingerprint"],
        epoch_day(F.col("event_timestamp")),
    )
    schema = hourly_funnel(projected_df).schema
    day = epoch_day(F.col("hour_start"))
    table = KeyedTable(
        output.child("hourly_funnel"), schema, ["account_id", "hour_start"], day
    )

    def sum_metrics(hourly_df: DataFrame) -> DataFrame:
        return hourly_df.groupBy(table.key).agg(
            *sum_columns(*EVENT_COUNTERS, "revenue_micros")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events, days = seen_events.admit(batch_df.distinct(), batch_id)
        if days:
            table.merge(hourly_funnel(new_events), sum_metrics, batch_id)

    run_batches(projected_df, process_batch, output, trigger_interval)
    return table.read()


def update_sessions(
    events: DataFrame,
    output: OutputFolder,
    timeout_minutes: int = SESSION_TIMEOUT_MINUTES,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Sessionize events on inactivity gaps longer than the timeout, then update and return the session table.

    A late event may extend an existing session or bridge two, so each batch merges its events with the existing
    sessions for the same browser and day, and replaces them. A session that spans midnight is stored as one segment
    per day and merged on read, so a batch only processes the days it affects, however long a session lasts.
    """
    require(timeout_minutes >= 1, "timeout_minutes must be at least 1")
    output.pin_settings(timeout_minutes)
    timeout_seconds = timeout_minutes * 60
    dedup_key = [*BROWSER_KEY, "event_timestamp", "event_name"]
    identified_events = events.filter(F.col("user_pseudo_id").isNotNull())
    projected_df = identified_events.select(
        *dedup_key, epoch_day(F.col("event_timestamp")).alias("day")
    )
    seen_events = DeduplicationStore(
        output, "seen_events", projected_df.schema, dedup_key, F.col("day")
    )
    browser_day_key = [*BROWSER_KEY, "day"]
    schema = aggregate_event_buckets(
        projected_df, timeout_seconds, browser_day_key
    ).schema
    table = KeyedTable(
        output.child("sessions"),
        schema,
        [*browser_day_key, "first_event_at"],
        F.col("day"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events, days = seen_events.admit(batch_df.distinct(), batch_id)
        if days:
            existing_df = table.read(
                days, matching=new_events.select(browser_day_key).distinct()
            )
            segments = existing_df.unionByName(
                aggregate_event_buckets(new_events, timeout_seconds, browser_day_key)
            )
            table.apply(
                merge_sessions(segments, timeout_seconds, browser_day_key),
                deletes=existing_df,
                batch=batch_id,
            )

    run_batches(projected_df, process_batch, output, trigger_interval)
    return merge_sessions(table.read(), timeout_seconds)


def update_click_matches(
    events: DataFrame,
    native_conversions: DataFrame,
    output: OutputFolder,
    lookback_days: int = LOOKBACK_DAYS,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Join the ad click and native conversion streams within the lookback window, and return all matches so far.

    Either side may arrive first. A match is written by the first batch in which both of its rows are available.
    """
    output.pin_settings(lookback_days)
    clicks = ad_clicks(events)
    orders = native_conversions.select(
        "conversion_id", "gclid", "conversion_time", "value_micros"
    ).dropna(subset=["gclid"])
    seen_clicks = DeduplicationStore(
        output,
        "seen_clicks",
        clicks.schema,
        clicks.columns,
        epoch_day(F.col("clicked_at")),
    )
    seen_orders = DeduplicationStore(
        output,
        "seen_orders",
        orders.schema,
        ["conversion_id"],
        epoch_day(F.col("conversion_time")),
    )
    matches = BatchLog(output.child("matches"), match_clicks(clicks, orders).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_click = F.col("conversion_id").isNull()
        day_offsets = range(lookback_days + 1)
        (new_clicks, click_days), (new_orders, order_days) = run_concurrently(
            output.spark,
            lambda: seen_clicks.admit(
                batch_df.filter(is_click).select(clicks.columns).distinct(), batch_id
            ),
            lambda: seen_orders.admit(
                batch_df.filter(~is_click).select(orders.columns).distinct(), batch_id
            ),
        )
        old_orders = seen_orders.earlier(
            batch_id, {day + offset for day in click_days for offset in day_offsets}
        )
        old_clicks = seen_clicks.earlier(
            batch_id, {day - offset for day in order_days for offset in day_offsets}
        )
        new_click_matches = match_clicks(
            new_clicks, new_orders.union(old_orders), lookback_days
        )
        matches.append(
            new_click_matches.union(
                match_clicks(old_clicks, new_orders, lookback_days)
            ),
            batch_id,
        )

    run_batches(
        clicks.unionByName(orders, allowMissingColumns=True),
        process_batch,
        output,
        trigger_interval,
    )
    return matches.read()
