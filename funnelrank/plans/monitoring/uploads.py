"""Monitoring jobs for uploads to the ad platform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import (
    DEFAULT_SPLIT,
    DEFAULT_WINDOW,
    LOOKBACK_DAYS,
    DateRange,
    HoldoutSplit,
)
from funnelrank.functions.times import date_in_range
from funnelrank.operators.attribution import find_double_counted_conversions
from funnelrank.operators.ledger import delivered_conversions
from funnelrank.operators.monitors import (
    MAX_FAILED_ROWS_PCT,
    summarize_account_health,
    check_upload_failures,
    compute_upload_latency,
)
from funnelrank.operators.quality import check_shard_coverage
from funnelrank.operators.validation import holdout_deciles, evaluate_lift_gate
from funnelrank.sources.tables import read_table, scan_sessions


def delivery_failure_alerts(
    spark: SparkSession, data_dir: str, *, max_pct: float = MAX_FAILED_ROWS_PCT
) -> DataFrame:
    """Flag uploads whose row failure rate exceeds ``max_pct``."""
    return check_upload_failures(read_table(spark, data_dir, "upload_log"), max_pct)


def upload_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's last successful upload and its compliance with the 24-hour latency target."""
    return compute_upload_latency(
        read_table(spark, data_dir, "upload_log"),
        read_table(spark, data_dir, "ad_accounts"),
    )


def attribution_leakage(
    spark: SparkSession, data_dir: str, *, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Find uploaded leads that were double-counted because they later converted natively within the lookback window."""
    delivered = delivered_conversions(read_table(spark, data_dir, "upload_log"))
    return find_double_counted_conversions(
        delivered, read_table(spark, data_dir, "native_conversions"), lookback_days
    )


def account_health(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    split: HoldoutSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Build an on-call summary of each account over the window: missing shards, holdout lift and upload failures."""
    sessions = scan_sessions(spark, data_dir)
    uploads = read_table(spark, data_dir, "upload_log").filter(
        date_in_range(window, F.to_date("sent_at"))
    )
    coverage = check_shard_coverage(
        sessions, read_table(spark, data_dir, "ad_accounts"), window
    )
    lift_checks = evaluate_lift_gate(
        holdout_deciles(sessions, split, by=["account_id"]), ["account_id"]
    )
    return summarize_account_health(coverage, lift_checks, uploads)
