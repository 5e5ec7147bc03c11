"""Data quality monitoring jobs for the session export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelrank.config import DateRange, require
from funnelrank.operators.quality import (
    count_defects,
    find_high_volume_visitors,
    check_shard_coverage,
)
from funnelrank.sources.tables import read_table, scan_sessions


def partition_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DateRange(date(2017, 3, 1), date(2017, 5, 31))
) -> DataFrame:
    """Find the days for which an account's session export is missing or arrived late."""
    return check_shard_coverage(
        scan_sessions(spark, data_dir),
        read_table(spark, data_dir, "ad_accounts"),
        window,
    )


def session_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing IDs, duplicate visits, missing hits and conflicting purchase signals per account and day."""
    return count_defects(scan_sessions(spark, data_dir))


def hyperactive_visitors(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange | None = None,
    share: float = 0.01
) -> DataFrame:
    """Find bots and power users that generate at least ``share`` of an account's hits. Counts are exact."""
    require(0 < share <= 1, "share must be above 0 and at most 1")
    return find_high_volume_visitors(scan_sessions(spark, data_dir, window), share)
