"""Analysis of the holdout experiment that disables bid modifiers for a subset of campaigns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.functions.numbers import MICROS_PER_UNIT, total
from funnelrank.operators.joins import join_lookup

ARMS = ("on", "off")


def _value_for_arm(arm: str, column: str) -> Column:
    return F.when(F.col("experiment_arm") == arm, F.col(column))


def compare_arms(costs: DataFrame) -> DataFrame:
    """Compute each account's conversions and CPA by arm, plus incremental conversions and their standard error."""
    grouped = costs.filter(F.col("experiment_arm").isin(*ARMS)).groupBy(
        "account_id", "campaign_id", "experiment_arm"
    )
    campaigns = grouped.agg(
        total("conversions").alias("conversions"), total("cost_micros").alias("cost")
    )

    def summarize_arm(arm: str) -> list[Column]:
        conversions = _value_for_arm(arm, "conversions")
        return [
            F.count(conversions).alias(f"campaigns_{arm}"),
            total(conversions).alias(f"conversions_{arm}"),
            F.try_divide(
                F.sum(_value_for_arm(arm, "cost")) / MICROS_PER_UNIT, F.sum(conversions)
            ).alias(f"cpa_{arm}"),
            F.try_divide(F.var_samp(conversions), F.count(conversions)).alias(
                f"variance_of_mean_{arm}"
            ),
        ]

    accounts = campaigns.groupBy("account_id").agg(
        *summarize_arm("on"), *summarize_arm("off")
    )
    num_treated = F.col("campaigns_on")
    expected = F.try_divide(
        F.col("conversions_off") * F.nullifzero(num_treated), "campaigns_off"
    )
    return accounts.select(
        "account_id",
        *[
            f"{metric}_{arm}"
            for metric in ("campaigns", "conversions", "cpa")
            for arm in ARMS
        ],
        (F.col("conversions_on") - expected).alias("incremental_conversions"),
        (
            num_treated
            * F.sqrt(F.col("variance_of_mean_on") + F.col("variance_of_mean_off"))
        ).alias("standard_error"),
    )


def estimate_modifier_lift(costs: DataFrame) -> DataFrame:
    """Estimate ``modifier_lift_pct`` for each account in the experiment using difference-in-differences.

    Campaign sizes vary widely, so each arm is compared with its own pre-test conversions, and lift is based on the
    ratio of the two arms' growth. Campaigns that appear in both arms are excluded, as are accounts where either arm
    has no conversions in either period.
    """
    in_test = F.col("experiment_arm").isin(*ARMS)
    day = F.col("report_date")
    conversions = F.col("conversions").cast("double")
    test_periods = (
        costs.filter(in_test)
        .groupBy("account_id")
        .agg(F.min(day).alias("start"), F.max(day).alias("end"))
    )
    campaigns = (
        join_lookup(costs, test_periods, ["account_id"], "inner")
        .groupBy("account_id", "campaign_id")
        .agg(
            F.collect_set(F.when(in_test, F.col("experiment_arm"))).alias("arms"),
            total(F.when(day < F.col("start"), conversions)).alias("before"),
            total(F.when(day.between(F.col("start"), F.col("end")), conversions)).alias(
                "during"
            ),
        )
        .filter(F.size("arms") == 1)
    )
    log_growth = (F.ln(F.sum("during")) - F.ln(F.sum("before"))).alias("growth")
    arms = campaigns.groupBy(
        "account_id", F.col("arms")[0].alias("experiment_arm")
    ).agg(log_growth)
    lift = 100 * F.expm1(
        F.max(_value_for_arm("on", "growth")) - F.max(_value_for_arm("off", "growth"))
    )
    return arms.groupBy("account_id").agg(lift.alias("modifier_lift_pct")).dropna()
