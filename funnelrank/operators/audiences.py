"""Audience summaries by activation tier, intent level and run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelrank.config import INTENT_LEVELS, TIER_1, TIERS, RunSchedule
from funnelrank.functions.numbers import percent, sum_columns
from funnelrank.functions.times import date_in_range
from funnelrank.operators.frames import create_date_df, labels
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

PYRAMID_MEASURES = ("add_to_cart_events", "checkout_initiations", "total_transactions")


def _mean_propensity() -> Column:
    """Average the rounded propensity scores, summing integer hundredths so the result is independent of row order."""
    hundredths = F.rint(F.col("propensity_score") * 100).cast("long")
    return (F.try_divide(F.sum(hundredths), F.count(hundredths)) / 100).alias(
        "mean_propensity"
    )


def profile_tiers(ranked_leads: DataFrame) -> DataFrame:
    """Compute the size, share and propensity statistics of each tier of ranked leads."""
    return ranked_leads.groupBy("activation_tier").agg(
        F.count("*").alias("user_count"),
        percent(F.count("*"), F.max("group_size")).alias("share_pct"),
        F.min("propensity_score").alias("min_propensity"),
        _mean_propensity(),
        F.max("propensity_score").alias("max_propensity"),
    )


def summarize_runs(history: DataFrame) -> DataFrame:
    """Compute the visitor count, score statistics and smallest visitor id per run and tier of a score history."""
    return history.groupBy("as_of", "activation_tier").agg(
        F.count("*").alias("visitors"),
        F.min("raw_score").alias("lowest_raw"),
        F.max("raw_score").alias("highest_raw"),
        _mean_propensity(),
        F.min(VISITOR_ID_COLUMN).alias("first_visitor"),
    )


def build_intent_pyramid(visitors: DataFrame) -> DataFrame:
    """Compute the visitor count, share and ``PYRAMID_MEASURES`` totals for each of the six intent levels."""
    counts = visitors.groupBy("intent_level").agg(
        F.count("*").alias("visitors"), *sum_columns(*PYRAMID_MEASURES)
    )
    all_levels = labels(visitors.sparkSession, "intent_level", INTENT_LEVELS).join(
        counts, "intent_level", "left"
    )
    share = percent(F.col("visitors"), visitors.agg(F.count("*")).scalar())
    return all_levels.fillna(0).select(
        "intent_level", "visitors", share.alias("share_pct"), *PYRAMID_MEASURES
    )


def build_run_overview(
    history: DataFrame, sessions: DataFrame, schedule: RunSchedule
) -> DataFrame:
    """Report tier sizes, new top-tier visitors, conversions and the signal multiplier for every scheduled run."""
    tier = F.col("activation_tier")
    tier_sizes = history.groupBy("as_of").agg(
        *[
            F.count_if(tier == label).alias(f"tier_{number}")
            for number, label in enumerate(TIERS, start=1)
        ]
    )
    prev_top_tier_run = F.lag("as_of").over(
        Window.partitionBy(VISITOR_ID_COLUMN).orderBy("as_of")
    )
    top_tier = history.filter(tier == TIER_1).withColumn(
        "is_new", ~F.datediff("as_of", prev_top_tier_run).eqNullSafe(1)
    )
    new_top_tier_counts = top_tier.groupBy("as_of").agg(
        F.count_if("is_new").alias("new_tier_1")
    )
    overview = (
        create_date_df(history.sparkSession, "as_of", schedule.runs)
        .join(tier_sizes, "as_of", "left")
        .join(new_top_tier_counts, "as_of", "left")
        .join(_run_conversions(sessions, schedule), "as_of", "left")
        .fillna(0)
    )
    conversions = F.col("window_conversions")
    return overview.withColumn(
        "multiplier", F.try_divide(conversions + F.col("tier_1"), conversions)
    )


def _run_conversions(sessions: DataFrame, schedule: RunSchedule) -> DataFrame:
    sessions_by_date = sessions.filter(date_in_range(schedule.session_dates)).groupBy(
        "session_date"
    )
    daily_orders = sessions_by_date.agg(F.sum("totals.transactions").alias("orders"))
    exploded_orders = daily_orders.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(schedule.window_days - 1)))
    )
    return exploded_orders.groupBy(
        F.date_add("session_date", F.col("age") + schedule.lag_days).alias("as_of")
    ).agg(
        F.sum("orders").alias("window_conversions"),
        F.sum(F.when(F.col("age") == 0, F.col("orders"))).alias("day_conversions"),
    )
