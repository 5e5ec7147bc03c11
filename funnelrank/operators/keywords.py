"""Measure whether paid keywords get enough conversions for automated bidding, and the effect on their cost."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelrank.config import TIER_1
from funnelrank.functions.numbers import MICROS_PER_UNIT, sum_columns, total
from funnelrank.functions.text import is_present, normalized_keyword
from funnelrank.functions.times import month_start
from funnelrank.operators.sessions import is_first_session_part
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

# Monthly conversions per keyword at which automated bidding starts to converge (MIN) and converges reliably (AMPLE).
MIN_CONVERSIONS = 30
AMPLE_CONVERSIONS = 50


def compute_signal_coverage(
    sessions: DataFrame, monthly_leads: DataFrame, threshold: int = MIN_CONVERSIONS
) -> DataFrame:
    """Flag whether each paid keyword reaches ``threshold`` conversions per month, with and without tier 1 events.

    Each tier 1 visitor is attributed to the keyword of their latest paid visit in the month.
    """
    keyword = F.col("trafficsource.keyword")
    is_paid = F.col("trafficsource.medium") == "cpc"
    paid_sessions = sessions.filter(
        is_first_session_part(sessions) & is_paid & is_present(F.trim(keyword))
    ).select(
        month_start(),
        normalized_keyword(keyword).alias("keyword"),
        VISITOR_ID_COLUMN,
        "visitstarttime",
        "totals.transactions",
    )
    native_totals = paid_sessions.groupBy("month_start", "keyword").agg(
        F.count("*").alias("sessions"), total("transactions").alias("conversions")
    )
    start_time = F.col("visitstarttime")
    latest_first = F.struct(start_time.isNull(), F.bitwise_not(start_time), "keyword")
    latest_keywords = paid_sessions.groupBy("month_start", VISITOR_ID_COLUMN).agg(
        F.min(latest_first)["keyword"].alias("keyword")
    )
    tier_1_leads = monthly_leads.filter(F.col("activation_tier") == TIER_1)
    leads_by_keyword = latest_keywords.join(
        tier_1_leads, ["month_start", VISITOR_ID_COLUMN], "left_semi"
    ).groupBy("month_start", "keyword")
    tier_1_counts = leads_by_keyword.agg(F.count("*").alias("tier_1_events"))
    return (
        native_totals.join(tier_1_counts, ["month_start", "keyword"], "left")
        .fillna(0, ["tier_1_events"])
        .withColumn("native_ready", F.col("conversions") >= threshold)
        .withColumn(
            "enriched_ready", F.col("conversions") + F.col("tier_1_events") >= threshold
        )
    )


def _normalize_keyword_costs(costs: DataFrame) -> DataFrame:
    keyword_costs = costs.filter(is_present(F.trim("keyword"))).fillna(
        0, ["ad_clicks", "cost_micros", "conversions"]
    )
    return keyword_costs.withColumn(
        "keyword", normalized_keyword(F.col("keyword"))
    ).select("*", month_start("report_date"))


def compute_keyword_convergence(costs: DataFrame) -> DataFrame:
    """Return the dates each keyword reaches the two monthly conversion thresholds, and its cost before the first."""
    group_keys = ["account_id", "month_start", "keyword"]
    totals = sum_columns("conversions", "cost_micros")
    month_to_date_window = Window.partitionBy(group_keys).orderBy("report_date")
    daily_totals = (
        _normalize_keyword_costs(costs)
        .groupBy(*group_keys, "report_date")
        .agg(*totals)
        .withColumn("running", F.sum("conversions").over(month_to_date_window))
        # Use the running maximum so a threshold still counts as reached if the platform later retracts conversions.
        .withColumn("peak", F.max("running").over(month_to_date_window))
    )
    threshold_dates = [
        F.min(F.when(F.col("peak") >= threshold, F.col("report_date"))).alias(
            f"reached_{threshold}_on"
        )
        for threshold in (MIN_CONVERSIONS, AMPLE_CONVERSIONS)
    ]
    cost_before_threshold = total(
        F.when(F.col("peak") < MIN_CONVERSIONS, F.col("cost_micros"))
    )
    return daily_totals.groupBy(group_keys).agg(
        *totals, *threshold_dates, cost_before_threshold.alias("blind_cost_micros")
    )


def cost_per_click_change(costs: DataFrame, launch_date: date) -> DataFrame:
    """Compare cost per click before and after ``launch_date``, banding keywords by peak pre-launch monthly conversions."""
    periods = {
        "before": F.col("report_date") < launch_date,
        "after": F.col("report_date") >= launch_date,
    }
    measures = {
        f"{measure}_{period}": total(F.when(in_period, F.col(measure)))
        for period, in_period in periods.items()
        for measure in ("ad_clicks", "cost_micros", "conversions")
    }
    costs_by_month = _normalize_keyword_costs(costs).groupBy(
        "account_id", "keyword", "month_start"
    )
    keyword_totals = (
        costs_by_month.agg(*[value.alias(name) for name, value in measures.items()])
        .groupBy("account_id", "keyword")
        .agg(F.max("conversions_before").alias("best_month"), *sum_columns(*measures))
        .filter((F.col("ad_clicks_before") > 0) & (F.col("ad_clicks_after") > 0))
    )

    def cost_per_click(period: str) -> Column:
        return (
            F.sum(f"cost_micros_{period}")
            / MICROS_PER_UNIT
            / F.sum(f"ad_clicks_{period}")
        )

    band = F.when(F.col("best_month") >= MIN_CONVERSIONS, "head").otherwise(
        "mid_funnel"
    )
    cpc_by_band = keyword_totals.groupBy("account_id", band.alias("band")).agg(
        F.count("*").alias("keywords"),
        *[cost_per_click(period).alias(f"cpc_{period}") for period in periods],
    )
    return cpc_by_band.withColumn("cpc_ratio", F.try_divide("cpc_after", "cpc_before"))
