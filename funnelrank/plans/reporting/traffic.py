"""Traffic, channel and product reports that do not depend on scoring."""

from pyspark.sql import DataFrame, SparkSession

from funnelrank.config import DEFAULT_WINDOW, DateRange, require
from funnelrank.operators.attribution import attribute_first_and_last_touch
from funnelrank.operators.kpis import (
    channel_rollup,
    monthly_traffic,
    product_funnel,
    rolling_reach,
    session_kpis,
)
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.tables import scan_sessions

BASELINE_REPORT = "baseline_kpis"


def baseline_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    output: str | None = None
) -> DataFrame:
    """Write a JSON snapshot of the seven baseline KPIs used to measure uplift."""
    kpis = session_kpis(scan_sessions(spark, data_dir, window))
    return OutputFolder(spark, output).save_report(BASELINE_REPORT, kpis)


def channel_kpis(
    spark: SparkSession, data_dir: str, *, window: DateRange | None = None
) -> DataFrame:
    """Break the baseline KPIs down by medium, source and device, with subtotals."""
    return channel_rollup(scan_sessions(spark, data_dir, window))


def traffic_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pageviews per session and conversions per calendar day for each account and month."""
    return monthly_traffic(scan_sessions(spark, data_dir))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, *, window_days: int = 30
) -> DataFrame:
    """Estimate distinct visitors and cart users over a trailing window, per account and day."""
    require(window_days >= 1, "window_days must be at least 1")
    return rolling_reach(scan_sessions(spark, data_dir), window_days)


def first_last_touch_credit(
    spark: SparkSession, data_dir: str, *, window: DateRange | None = None
) -> DataFrame:
    """Report how often a buyer's first-touch medium differs from the last-touch medium credited with the purchase."""
    return attribute_first_and_last_touch(scan_sessions(spark, data_dir, window))


def product_cart_abandonment(
    spark: SparkSession, data_dir: str, *, window: DateRange | None = None
) -> DataFrame:
    """Report funnel drop-off per product: visitors at each step, and those who abandoned it in the cart."""
    return product_funnel(scan_sessions(spark, data_dir, window))
