"""Alert rules for audience drift and upload failures. Each returns a DataFrame; the caller sends the alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelrank.config import FULL_MODEL, TIER_1, TIER_3, DateRange, ScoreModel
from funnelrank.functions.numbers import percent, sum_columns
from funnelrank.functions.score import raw_score
from funnelrank.functions.tiers import tier_size
from funnelrank.functions.times import MICROS_PER_HOUR, epoch_micros, date_in_range
from funnelrank.operators.frames import create_date_df
from funnelrank.operators.joins import join_lookup
from funnelrank.operators.ledger import (
    CONVERSION_KEY,
    FAILED,
    UPLOADED,
    is_delivery,
    is_live_run,
)
from funnelrank.operators.ranking import exact_quantile, with_positions
from funnelrank.operators.scoring import is_lead
from funnelrank.session import materialize

# Default alert thresholds (in percent) and the target latency from visit to upload (in hours).
TIER_1_SHARE_LIMITS = (15.0, 25.0)
VOLUME_TOLERANCE_PCT = 30
MAX_SHRINKAGE_PCT = 15
MAX_FAILED_ROWS_PCT = 5
TARGET_LATENCY_HOURS = 24


def check_top_tier_share(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flag runs where the top tier's share of an account's leads is outside the allowed range.

    Ranking keeps that share near 20% by construction, so it is also measured against a fixed cutoff: the lowest
    score in the account's first top tier. That second share does change when behaviour drifts.
    """
    in_top_tier = F.col("activation_tier") == TIER_1
    top_tiers = (
        history.filter(in_top_tier)
        .groupBy("account_id", "as_of")
        .agg(F.min("raw_score").alias("lowest"))
    )
    cutoffs = top_tiers.groupBy("account_id").agg(
        F.min_by("lowest", "as_of").alias("cut_off")
    )
    with_cutoffs = join_lookup(history, cutoffs, ["account_id"])
    run_stats = with_cutoffs.groupBy("account_id", "as_of").agg(
        F.count("*").alias("scored_visitors"),
        percent(F.count_if(in_top_tier), F.count("*")).alias("ranked_share_pct"),
        F.max("cut_off").alias("cut_off"),
        percent(
            F.sum((F.col("raw_score") >= F.col("cut_off")).cast("long")), F.count("*")
        ).alias("frozen_share_pct"),
    )

    def get_threshold(column: str, default: float) -> Column:
        return F.nanvl(F.coalesce(column, F.lit(default)), F.lit(default))

    min_share, max_share = map(
        get_threshold,
        ("tier_1_min_share_pct", "tier_1_max_share_pct"),
        TIER_1_SHARE_LIMITS,
    )
    share_cols = ("ranked_share_pct", "frozen_share_pct")
    alert = (F.least(*share_cols) < min_share) | (F.greatest(*share_cols) > max_share)
    return run_stats.join(accounts, "account_id", "left").select(
        *run_stats.columns, alert.alias("alert")
    )


def check_top_tier_volume(
    run_sizes: DataFrame,
    runs: DateRange,
    trailing_days: int = 7,
    tolerance_pct: float = VOLUME_TOLERANCE_PCT,
) -> DataFrame:
    """Flag runs whose top-tier count deviates from the trailing median by more than ``tolerance_pct``."""
    daily_sizes = create_date_df(run_sizes.sparkSession, "as_of", runs).join(
        run_sizes, "as_of", "left"
    )
    top_tier_count = tier_size(F.zeroifnull("scored_visitors"), TIER_1)
    days_ahead = F.col("days_ahead")
    volume_stats = (
        daily_sizes.withColumn(
            "days_ahead", F.explode(F.sequence(F.lit(0), F.lit(trailing_days)))
        )
        .groupBy(F.date_add("as_of", days_ahead).alias("as_of"))
        .agg(
            F.max(F.when(days_ahead == 0, top_tier_count)).alias("tier_1_count"),
            F.median(F.when(days_ahead > 0, top_tier_count)).alias("trailing_median"),
        )
        .filter(date_in_range(runs, "as_of"))
    )
    median = F.col("trailing_median")
    exceeds_tolerance = (
        F.abs(F.col("tier_1_count") - median) * 100 > median * tolerance_pct
    )
    return volume_stats.withColumn("alert", median.isNotNull() & exceeds_tolerance)


def check_browser_tier_shrinkage(
    monthly_features: DataFrame,
    model: ScoreModel = FULL_MODEL,
    max_pct: float = MAX_SHRINKAGE_PCT,
) -> DataFrame:
    """Flag months where an account's browser tier, the source of future top leads, shrank by more than ``max_pct``."""
    scored = monthly_features.withColumn("exact_score", raw_score(model))
    tier_count = tier_size(F.count_if(is_lead(model)), TIER_3)
    sizes = materialize(
        scored.groupBy("account_id", "month_start").agg(
            tier_count.alias("tier_3_count")
        )
    )
    spine = (
        sizes.select("account_id")
        .distinct()
        .withColumn("months", sizes.agg(F.collect_set("month_start")).scalar())
    )

    month_window = Window.partitionBy("account_id").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    decrease = F.col("previous_count") - F.col("tier_3_count")
    return (
        spine.select("account_id", F.explode("months").alias("month_start"))
        .join(sizes, ["account_id", "month_start"], "left")
        .fillna(0, ["tier_3_count"])
        .withColumn(
            "previous_count",
            F.when(is_consecutive_month, F.lag("tier_3_count").over(month_window)),
        )
        .withColumn("shrink_pct", percent(decrease, F.col("previous_count")))
        .withColumn(
            "alert",
            F.col("shrink_pct").isNotNull()
            & (decrease * 100 > F.col("previous_count") * max_pct),
        )
    )


def check_upload_failures(
    uploads: DataFrame, max_pct: float = MAX_FAILED_ROWS_PCT, by: Sequence[str] = ()
) -> DataFrame:
    """Flag live uploads whose row failure rate exceeds ``max_pct``."""
    status = F.col("status")
    live_uploads = uploads.filter(is_live_run())
    counts = live_uploads.groupBy(*by, "upload_id").agg(
        F.count("*").alias("sent_rows"),
        F.count_if(status == UPLOADED).alias("uploaded"),
        F.count_if(status == FAILED).alias("failed"),
        F.count_if(status.isNull() | ~status.isin(UPLOADED, FAILED)).alias(
            "unanswered"
        ),
        F.max("attempts").alias("max_attempts"),
    )
    failed, sent = F.col("failed"), F.col("sent_rows")
    return counts.withColumns(
        {"failure_pct": percent(failed, sent), "alert": failed * 100 > sent * max_pct}
    )


def compute_upload_latency(uploads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's last successful upload time and its latency from conversion to first delivery, in hours."""
    conversions = uploads.filter(is_delivery()).groupBy("account_id", *CONVERSION_KEY)
    delivered = conversions.agg(
        F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at")
    )
    latency_hours = (
        epoch_micros(F.col("first_sent_at")) - epoch_micros(F.col("conversion_time"))
    ) / MICROS_PER_HOUR
    latencies = delivered.select(
        "account_id",
        "last_sent_at",
        latency_hours.alias("hours"),
        F.xxhash64(*CONVERSION_KEY).alias("conversion"),
    )
    ranked = with_positions(latencies, "hours", ["conversion"], ["account_id"])
    latency_stats = ranked.groupBy("account_id").agg(
        F.count("*").alias("delivered"),
        F.count_if(F.col("hours") <= TARGET_LATENCY_HOURS).alias("within_24h"),
        F.max("last_sent_at").alias("last_success_at"),
        exact_quantile("hours", 0.5).alias("median_latency_hours"),
        exact_quantile("hours", 0.95).alias("p95_latency_hours"),
    )
    all_accounts = (
        accounts.select("account_id").union(uploads.select("account_id")).distinct()
    )
    return all_accounts.join(latency_stats, "account_id", "left").fillna(
        0, ["delivered", "within_24h"]
    )


def summarize_account_health(
    coverage: DataFrame, holdout_gates: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Summarize export gaps, the holdout gate result and upload outcomes, with one row per account in ``coverage``."""
    gaps = coverage.groupBy("account_id").agg(
        F.count_if("missing").alias("missing_days"), *sum_columns("late_rows")
    )
    upload_checks = check_upload_failures(uploads, by=["account_id"]).groupBy(
        "account_id"
    )
    alerts = upload_checks.agg(
        F.count("*").alias("live_uploads"), F.count_if("alert").alias("failing_uploads")
    )
    last_success = (
        uploads.filter(is_delivery())
        .groupBy("account_id")
        .agg(F.max("sent_at").alias("last_success_at"))
    )
    return (
        gaps.join(
            holdout_gates.select("account_id", "lift", "pause"), "account_id", "left"
        )
        .join(alerts, "account_id", "left")
        .join(last_success, "account_id", "left")
        .fillna(0, ["live_uploads", "failing_uploads"])
    )


def check_daily_uploads(
    uploads: DataFrame, max_pct: float = MAX_FAILED_ROWS_PCT
) -> DataFrame:
    """For each account and day with live uploads, flag whether any upload's row failure rate exceeds ``max_pct``."""
    upload_days = (
        uploads.filter(is_live_run())
        .select("account_id", F.to_date("sent_at").alias("day"), "upload_id")
        .distinct()
    )
    with_alerts = upload_days.join(
        check_upload_failures(uploads, max_pct).select("upload_id", "alert"),
        "upload_id",
    )
    return with_alerts.groupBy("account_id", "day").agg(
        F.bool_or("alert").alias("alert")
    )


def group_alerts_into_incidents(checks: DataFrame) -> DataFrame:
    """Group consecutive alerts into incidents. ``checks`` has ``monitor``, ``account_id``, ``day`` and ``alert``.

    Only a check without an alert resolves an incident; a day with no check does not. The size of each window
    partition is bounded by the number of calendar days.
    """
    series_key = ["monitor", "account_id"]
    alert = F.col("alert").eqNullSafe(True)
    day = F.col("day")
    preceding_window = (
        Window.partitionBy(series_key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        checks.withColumn("quiet_before", F.count_if(~alert).over(preceding_window))
        .groupBy(*series_key, "quiet_before")
        .agg(
            F.min(F.when(alert, day)).alias("opened_on"),
            F.max(F.when(alert, day)).alias("last_alert_on"),
            F.count_if(alert).alias("alerting_checks"),
            F.max(F.when(~alert, day)).alias("resolved_on"),
        )
        .filter(F.col("alerting_checks") > 0)
        .drop("quiet_before")
    )
