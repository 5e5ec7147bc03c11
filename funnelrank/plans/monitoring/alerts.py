"""Incident history aggregated from all monitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import DEFAULT_SCHEDULE, DateRange, RunSchedule
from funnelrank.operators.monitors import (
    check_daily_uploads,
    group_alerts_into_incidents,
)
from funnelrank.plans.monitoring.audience import (
    audience_volume_alerts,
    tier_share_alerts,
    tier_shrinkage_alerts,
)
from funnelrank.plans.validation.holdout import DEFAULT_CUTS, weekly_holdout_backtest
from funnelrank.session import run_concurrently
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.tables import read_table


def alert_history(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: RunSchedule = DEFAULT_SCHEDULE,
    cuts: DateRange = DEFAULT_CUTS,
    output: str | None = None,
) -> DataFrame:
    """Evaluate the five date-based monitors and write each incident's start date, duration and resolution date.

    The history is rebuilt from all checks and overwrites the previous one, so reruns do not duplicate incidents.
    """
    tier_shares, backtests = run_concurrently(
        spark,
        lambda: tier_share_alerts(spark, data_dir, schedule=schedule),
        lambda: weekly_holdout_backtest(spark, data_dir, cuts=cuts),
    )
    checks = (
        _to_check_rows("tier_share_alerts", tier_shares, "as_of")
        .union(
            _to_check_rows(
                "tier_shrinkage_alerts",
                tier_shrinkage_alerts(spark, data_dir),
                "month_start",
            )
        )
        .union(
            _to_check_rows(
                "audience_volume_alerts",
                audience_volume_alerts(spark, data_dir, schedule=schedule),
                "as_of",
            )
        )
        .union(
            _to_check_rows(
                "weekly_holdout_backtest", backtests, "cut_date", alert="pause"
            )
        )
        .union(
            _to_check_rows(
                "delivery_failure_alerts",
                check_daily_uploads(read_table(spark, data_dir, "upload_log")),
            )
        )
    )
    return OutputFolder(spark, output).save(
        "alert_history", group_alerts_into_incidents(checks)
    )


def _to_check_rows(
    monitor_name: str, results: DataFrame, day: str = "day", alert: str = "alert"
) -> DataFrame:
    account_id = (
        F.col("account_id")
        if "account_id" in results.columns
        else F.lit(None).cast("long")
    )
    return results.select(F.lit(monitor_name), account_id, day, alert).toDF(
        "monitor", "account_id", "day", "alert"
    )
