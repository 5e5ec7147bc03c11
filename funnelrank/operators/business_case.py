"""Pre-launch estimates of the impact of uploading top-tier leads.

The ``scored`` argument holds visitor features with an ``exact_score``, including buyers and low-scoring visitors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.config import FULL_MODEL, TIER_1, TIER_2, ScoreModel, UpliftScenario
from funnelrank.functions.numbers import MICROS_PER_UNIT, int_div, percent, total
from funnelrank.functions.tiers import tier_size
from funnelrank.operators.ranking import (
    exact_quantile,
    with_unique_row_id,
    with_positions,
)
from funnelrank.operators.scoring import is_lead
from funnelrank.operators.sessions import with_totals

MONTHS_PER_YEAR = 12

# An account benefits if its conversion rate is at most this threshold and its top-tier visitor share is in this range.
LOW_CONVERSION_RATE_PCT = 4
USEFUL_TIER_SHARE_PCT = (5, 15)


def _tier_visitor_count(tier: str, model: ScoreModel) -> Column:
    return tier_size(F.count_if(is_lead(model)), tier)


def compute_signal_amplification(
    scored: DataFrame, model: ScoreModel = FULL_MODEL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the factor by which uploading tier 1, or tiers 1 and 2, increases the bidder's training events."""
    counts = scored.groupBy(*by).agg(
        total("total_transactions").alias("conversions"),
        _tier_visitor_count(TIER_1, model).alias("tier_1_events"),
        _tier_visitor_count(TIER_2, model).alias("tier_2_events"),
    )
    training_events = F.col("conversions") + F.col("tier_1_events")
    return counts.select(
        "*",
        training_events.alias("training_events"),
        F.try_divide(training_events, "conversions").alias("multiplier"),
        F.try_divide(training_events + F.col("tier_2_events"), "conversions").alias(
            "multiplier_with_tier_2"
        ),
    )


def project_uplift(
    sessions: DataFrame,
    scored: DataFrame,
    accounts: DataFrame,
    scenario: UpliftScenario,
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Project monthly incremental conversions and revenue, plus CPA and spend, per account and capture rate."""
    order_count = F.sum("transactions")
    avg_order_value = F.try_divide(
        F.sum("revenue_micros") / MICROS_PER_UNIT, order_count
    )
    audience_sizes = scored.groupBy("account_id").agg(
        _tier_visitor_count(TIER_1, model).alias("tier_1_visitors")
    )
    account_scenarios = (
        with_totals(sessions)
        .groupBy("account_id")
        .agg(order_count.alias("conversions"), avg_order_value.alias("order_value_usd"))
        .join(audience_sizes, "account_id")
        .join(accounts.select("account_id", "target_roas"), "account_id", "left")
        .withColumn(
            "capture_permille",
            F.explode(F.lit(list(scenario.capture_permille)).cast("array<long>")),
        )
    )
    extra_conversions = int_div(
        F.col("tier_1_visitors") * F.col("capture_permille"), 1000
    )
    extra_revenue = extra_conversions * F.col("order_value_usd")
    cost_per_acquisition = F.try_divide("order_value_usd", "target_roas") * (
        1 - scenario.cpa_cut
    )
    return account_scenarios.select(
        "account_id",
        "capture_permille",
        "conversions",
        "order_value_usd",
        "tier_1_visitors",
        extra_conversions.alias("extra_conversions"),
        extra_revenue.alias("extra_revenue_usd"),
        (extra_revenue * scenario.sek_per_usd).alias("extra_revenue_sek"),
        (extra_revenue * scenario.sek_per_usd * MONTHS_PER_YEAR).alias(
            "annual_revenue_sek"
        ),
        cost_per_acquisition.alias("projected_cpa_usd"),
        (cost_per_acquisition * (F.col("conversions") + extra_conversions)).alias(
            "projected_spend_usd"
        ),
    )


def median_order_values(sessions: DataFrame) -> DataFrame:
    """Compute each account's exact ``median_order_usd`` over its sessions with transactions."""
    order_value = F.col("revenue_micros") / MICROS_PER_UNIT / F.col("transactions")
    orders = with_totals(sessions.filter(F.col("totals.transactions") > 0))
    order_values = with_unique_row_id(
        orders.select("account_id", order_value.alias("order_usd"))
    )
    ranked = with_positions(order_values, "order_usd", ["copy"], ["account_id"])
    return ranked.groupBy("account_id").agg(
        exact_quantile("order_usd", 0.5).alias("median_order_usd")
    )


def check_launch_readiness(
    scored: DataFrame, order_values: DataFrame, model: ScoreModel = FULL_MODEL
) -> DataFrame:
    """Check whether each account has a low conversion rate and a top-tier share within ``USEFUL_TIER_SHARE_PCT``."""
    account_metrics = scored.groupBy("account_id").agg(
        F.count("*").alias("visitors"),
        percent(F.sum("total_transactions"), F.sum("session_rows")).alias(
            "conversion_rate_pct"
        ),
        percent(_tier_visitor_count(TIER_1, model), F.count("*")).alias(
            "tier_1_share_pct"
        ),
    )
    min_share_pct, max_share_pct = USEFUL_TIER_SHARE_PCT
    verdict = (
        F.when(F.col("conversion_rate_pct") > LOW_CONVERSION_RATE_PCT, "not_starved")
        .when(F.col("tier_1_share_pct") < min_share_pct, "tier_too_narrow")
        .when(F.col("tier_1_share_pct") > max_share_pct, "tier_too_wide")
        .otherwise("ready")
    )
    return account_metrics.join(order_values, "account_id", "left").withColumn(
        "verdict", verdict
    )
