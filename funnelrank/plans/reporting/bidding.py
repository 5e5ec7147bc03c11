"""Paid search reports: keywords, conversion lag, the bid experiment and upload incrementality."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import FULL_MODEL, LOOKBACK_DAYS, ScoreModel, require
from funnelrank.functions.numbers import MICROS_PER_UNIT
from funnelrank.functions.times import month_start
from funnelrank.operators.attribution import compute_conversion_lag
from funnelrank.operators.events import ad_clicks
from funnelrank.operators.experiments import compare_arms, estimate_modifier_lift
from funnelrank.operators.keywords import (
    MIN_CONVERSIONS,
    compute_keyword_convergence,
    cost_per_click_change,
    compute_signal_coverage,
)
from funnelrank.operators.ledger import is_delivery, is_live_run
from funnelrank.operators.rollout import (
    account_effects,
    attribute_uplift,
    estimate_daily_effects,
    weekly_payback,
)
from funnelrank.operators.scoring import score_sessions
from funnelrank.session import run_concurrently
from funnelrank.sources import files
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.tables import read_table, scan_sessions


def keyword_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = MIN_CONVERSIONS,
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Find paid keywords that meet the monthly conversion threshold, with and without the uploaded top tier."""
    sessions = scan_sessions(spark, data_dir)
    monthly_leads = score_sessions(
        sessions.select("*", month_start()), model, ["month_start"]
    )
    return compute_signal_coverage(sessions, monthly_leads, threshold)


def keyword_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when in each month a keyword reaches enough conversions for stable bids, and its spend until then."""
    return compute_keyword_convergence(read_table(spark, data_dir, "keyword_costs"))


def keyword_cpc_change(
    spark: SparkSession, data_dir: str, *, launch: date = date(2017, 5, 1)
) -> DataFrame:
    """Compare cost per click before and after a launch, for head keywords and those with few conversions."""
    return cost_per_click_change(read_table(spark, data_dir, "keyword_costs"), launch)


def click_to_conversion_lag(
    spark: SparkSession, data_dir: str, *, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Measure each account's time from ad click to purchase, to check that the lookback window is long enough."""
    clicks = ad_clicks(read_table(spark, data_dir, "tag_events"))
    return compute_conversion_lag(
        read_table(spark, data_dir, "native_conversions"), clicks, lookback_days
    )


def bid_experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's campaigns with and without bid modifiers."""
    return compare_arms(read_table(spark, data_dir, "keyword_costs"))


def incremental_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's incremental conversions and revenue from uploads, with a confidence interval.

    An account's launch date is that of its first delivered upload; accounts not yet launched are its control group.
    If ``data_dir`` contains the rollout tables, their accounts are included as a separate market.
    """
    costs = read_table(spark, data_dir, "keyword_costs")
    market_estimators = [partial(_shop_effects, spark, data_dir, costs)]
    if files.exists(spark, f"{data_dir}/rollout_uploads.parquet"):
        market_estimators.append(partial(_rollout_effects, spark, data_dir))
    effects = reduce(
        DataFrame.union,
        map(account_effects, run_concurrently(spark, *market_estimators)),
    )
    return attribute_uplift(effects, estimate_modifier_lift(costs))


def payback_tracker(
    spark: SparkSession,
    data_dir: str,
    *,
    setup_cost_usd: float = 3000.0,
    monthly_cost_usd: float = 765.0,
    output: str | None = None,
) -> DataFrame:
    """Report by week whether each rollout account's incremental revenue has covered the cost of its uploads.

    An account's weekly values sum to its total in ``incremental_revenue_attribution``. Partial weeks are charged in
    full. ``payback_week`` is the first week with a non-negative balance, even if the balance later turns negative.
    """
    require(setup_cost_usd >= 0 and monthly_cost_usd >= 0, "costs must not be negative")
    payback = weekly_payback(
        _rollout_effects(spark, data_dir), setup_cost_usd, monthly_cost_usd
    )
    return OutputFolder(spark, output).save("payback_tracker", payback)


def _get_launch_dates(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("account_id").agg(
        F.min(F.to_date("sent_at")).alias("launch_date")
    )


def _shop_effects(spark: SparkSession, data_dir: str, costs: DataFrame) -> DataFrame:
    """Estimate daily effects per shop, using its average native order value because ``costs`` has no revenue."""
    orders = read_table(spark, data_dir, "native_conversions").select(
        "conversion_id", "account_id", "value_micros"
    )
    aov = (
        orders.distinct()
        .groupBy("account_id")
        .agg((F.avg("value_micros") / MICROS_PER_UNIT).alias("order_usd"))
    )
    daily = costs.groupBy("account_id", "report_date").agg(
        F.sum("conversions").alias("conversions")
    )
    revenue = daily.join(aov, "account_id", "left").withColumn(
        "revenue_usd", F.expr("conversions * order_usd")
    )
    return estimate_daily_effects(
        revenue,
        _get_launch_dates(
            read_table(spark, data_dir, "upload_log").filter(is_delivery())
        ),
    )


def _rollout_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads, reports = (
        read_table(spark, data_dir, name)
        for name in ("rollout_uploads", "rollout_keyword_costs")
    )
    revenue = reports.withColumn(
        "revenue_usd", F.col("revenue_micros") / MICROS_PER_UNIT
    )
    return estimate_daily_effects(
        revenue,
        _get_launch_dates(uploads.filter(is_live_run() & (F.col("uploaded_rows") > 0))),
    )
