"""Traffic, conversion and revenue KPIs computed from the session export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelrank.functions.funnel import CART, CHECKOUT, PURCHASE, STEPS, VIEW, has_hit
from funnelrank.functions.numbers import MICROS_PER_UNIT, percent, rounded_ratio
from funnelrank.functions.text import is_present
from funnelrank.functions.times import month_start
from funnelrank.operators.sessions import (
    explode_products,
    flatten_sessions,
    is_first_session_part,
)
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

CHANNEL_DIMENSIONS = ("medium", "source", "device_category")

# 2**14 registers give a standard error of 0.8%, in sketches of at most 16 KB.
SKETCH_PRECISION = 14


def _session_totals() -> list[Column]:
    """Return integer aggregates only. Division is deferred so that results do not depend on partitioning."""
    return [
        F.count("*").alias("total_sessions"),
        F.count_distinct(VISITOR_ID_COLUMN).alias("total_users"),
        F.sum("transactions").alias("total_conversions"),
        F.sum("revenue_micros").alias("micros"),
        F.sum("time_on_site_sec").alias("seconds"),
    ]


def _kpi_ratios() -> dict[str, tuple[Column, Column, int]]:
    """Return the numerator, denominator and reported decimal places of each derived KPI."""
    sessions = F.col("total_sessions")
    conversions = F.col("total_conversions")
    revenue_micros = F.col("micros")
    return {
        "conversion_rate_pct": (conversions * 100, sessions, 4),
        "average_order_value_usd": (revenue_micros, conversions * MICROS_PER_UNIT, 2),
        "average_session_duration_sec": (F.col("seconds"), sessions, 1),
        "total_revenue_usd": (revenue_micros, F.lit(MICROS_PER_UNIT), 2),
    }


def session_kpis(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the seven baseline KPIs, rounded for reporting. Conversions count orders, not buyers."""
    totals = flatten_sessions(sessions).groupBy(*by).agg(*_session_totals())
    ratios = {name: rounded_ratio(*ratio) for name, ratio in _kpi_ratios().items()}
    return totals.withColumns(ratios).drop("micros", "seconds")


def channel_rollup(sessions: DataFrame) -> DataFrame:
    """Roll up unrounded KPIs by medium, source and device; ``depth`` counts the grouping columns (0 is the grand total)."""
    depth = (
        (len(CHANNEL_DIMENSIONS) - F.bit_count(F.grouping_id()))
        .cast("long")
        .alias("depth")
    )
    totals = (
        flatten_sessions(sessions)
        .rollup(*CHANNEL_DIMENSIONS)
        .agg(depth, *_session_totals())
    )
    ratios = [
        F.try_divide(numerator, denominator).alias(name)
        for name, (numerator, denominator, _) in _kpi_ratios().items()
    ]
    return totals.select(
        "depth",
        *CHANNEL_DIMENSIONS,
        "total_sessions",
        "total_users",
        "total_conversions",
        *ratios,
    )


def monthly_traffic(sessions: DataFrame) -> DataFrame:
    """Compute pageviews per session and conversions per calendar day for each account and month."""
    sessions_by_month = flatten_sessions(sessions).groupBy("account_id", month_start())
    totals = sessions_by_month.agg(
        F.count("*").alias("sessions"),
        F.sum("pageviews").alias("pageviews"),
        F.sum("transactions").alias("conversions"),
    )
    return totals.select(
        "*",
        (F.col("pageviews") / F.col("sessions")).alias("pageviews_per_session"),
        (F.col("conversions") / F.dayofmonth(F.last_day("month_start"))).alias(
            "conversions_per_day"
        ),
    )


def rolling_reach(sessions: DataFrame, window_days: int) -> DataFrame:
    """Estimate distinct visitors and cart visitors per account over the trailing ``window_days`` days.

    Each day is aggregated into HyperLogLog sketches, and the window merges sketches instead of visitor ids.
    """
    # Hash ids first because the sketch would skip an empty string.
    visitor_hash = F.when(
        F.col(VISITOR_ID_COLUMN).isNotNull(), F.xxhash64(VISITOR_ID_COLUMN)
    )
    sketch_inputs = {
        "visitors": visitor_hash,
        "cart_visitors": F.when(has_hit(CART), visitor_hash),
    }
    sketches = [
        F.hll_sketch_agg(name, SKETCH_PRECISION).alias(name) for name in sketch_inputs
    ]
    sessions_by_day = sessions.withColumns(sketch_inputs).groupBy(
        "account_id", "session_date"
    )
    trailing_window = (
        Window.partitionBy("account_id")
        .orderBy(F.unix_date("session_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return sessions_by_day.agg(
        F.count_if(is_first_session_part(sessions)).alias("session_rows"), *sketches
    ).select(
        "account_id",
        "session_date",
        F.sum("session_rows").over(trailing_window).alias("session_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name).over(trailing_window)).alias(
                name
            )
            for name in sketch_inputs
        ],
    )


def product_funnel(sessions: DataFrame) -> DataFrame:
    """Count distinct visitors at each funnel step, and cart abandoners, per account and product."""
    steps_by_column = {
        "viewers": VIEW,
        "carters": CART,
        "checkout_starters": CHECKOUT,
        "buyers": PURCHASE,
    }
    visitor_steps = (
        explode_products(
            sessions.filter(is_present(F.col(VISITOR_ID_COLUMN))),
            ["account_id", VISITOR_ID_COLUMN],
            STEPS,
        )
        .filter(is_present(F.col("productsku")))
        .groupBy("account_id", "productsku", VISITOR_ID_COLUMN)
        .agg(
            *[
                F.bool_or(F.col("action_type") == step.action).alias(name)
                for name, step in steps_by_column.items()
            ]
        )
    )
    funnel = visitor_steps.groupBy("account_id", "productsku").agg(
        *[F.count_if(name).alias(name) for name in steps_by_column],
        F.count_if(F.col("carters") & ~F.col("buyers")).alias("abandoners"),
    )
    return funnel.withColumn(
        "abandonment_pct", percent(F.col("abandoners"), F.col("carters"))
    )
