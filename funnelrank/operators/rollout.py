"""Estimate the causal effect of uploads from a staggered rollout across accounts.

A simple pre/post comparison would attribute every promotion and market trend to the uploads. Instead, accounts that
have not launched yet act as controls and provide a daily market index. A launched account's counterfactual assumes it
kept its pre-launch share of that market, and the effect is the observed value minus the counterfactual (an imputation
difference-in-differences estimator). Accounts are compared only through the index, never pairwise, and every window
partition is bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelrank.functions.numbers import floor_div, sum_columns, total
from funnelrank.operators.joins import join_lookup
from funnelrank.session import materialize

MEASURES = ("conversions", "revenue_usd")

# Minimum days of pre-launch reporting needed to measure an account. Also, an account is included in the index only
# if it started reporting within this many days of the earliest account.
MIN_BASELINE_DAYS = 7

Z_SCORE_95 = 1.96
WEEKS_PER_MONTH = 4.33


def estimate_daily_effects(reports: DataFrame, launches: DataFrame) -> DataFrame:
    """Return the observed ``MEASURES`` and their counterfactual values without uploads, per account and day.

    ``reports`` has ``account_id``, ``report_date`` and the measures, with nulls treated as 0. ``launches`` has the
    ``launch_date`` of the accounts that have one. A day is ``measured`` if it is on or after the launch and has a
    counterfactual, which requires a baseline and control accounts that have not launched yet.
    """
    day = F.col("report_date")
    launch_date = F.col("launch_date")
    daily_totals = materialize(
        reports.groupBy("account_id", "report_date").agg(*sum_columns(*MEASURES))
    )
    date_ranges = daily_totals.groupBy("account_id").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )
    panel = (
        date_ranges.join(launches, "account_id", "left")
        .withColumn("report_date", F.explode(F.sequence("first_day", "last_day")))
        .join(daily_totals, ["account_id", "report_date"], "left")
        .withColumns({name: F.zeroifnull(name).cast("double") for name in MEASURES})
        .withColumn("waiting", launch_date.isNull() | (day < launch_date))
    )
    cumulative_window = Window.partitionBy("account_id").orderBy("report_date")
    panel = materialize(
        panel.withColumns(
            {f"{name}_so_far": F.sum(name).over(cumulative_window) for name in MEASURES}
        )
    )
    in_initial_cohort = (
        F.datediff("first_day", daily_totals.agg(F.min(day)).scalar())
        < MIN_BASELINE_DAYS
    )
    with_index = join_lookup(
        panel,
        _market_index(panel.filter(F.col("waiting") & in_initial_cohort)),
        ["report_date"],
    )

    def sum_baseline(value: Column) -> Column:
        is_baseline_day = F.col("waiting") & F.col("control_conversions").isNotNull()
        return F.sum(F.when(is_baseline_day, value)).over(
            Window.partitionBy("account_id")
        )

    def estimate_counterfactual(name: str) -> Column:
        index = F.col(f"{name}_index")
        has_min_baseline = sum_baseline(F.lit(1)) >= MIN_BASELINE_DAYS
        return F.when(
            has_min_baseline,
            index * F.try_divide(sum_baseline(F.col(name)), sum_baseline(index)),
        )

    effects = with_index.select(
        "account_id",
        "report_date",
        "launch_date",
        "waiting",
        *MEASURES,
        *[estimate_counterfactual(name).alias(f"expected_{name}") for name in MEASURES],
        "control_conversions",
        sum_baseline(F.col("conversions")).alias("baseline_conversions"),
    )
    return materialize(
        effects.withColumn(
            "measured", ~F.col("waiting") & (F.zeroifnull("expected_conversions") > 0)
        )
    )


def _market_index(controls: DataFrame) -> DataFrame:
    """Compute the daily market index using the chain-ladder method.

    Each day, the cumulative market total grows by the same factor as the cumulative total of that day's control
    accounts. This keeps the index from jumping when large accounts launch and leave the control group.
    """
    daily_totals = controls.groupBy("report_date").agg(
        *sum_columns(*MEASURES, *[f"{name}_so_far" for name in MEASURES])
    )
    market_totals, rows = dict.fromkeys(MEASURES, 0.0), []
    for row in sorted(daily_totals.collect()):
        prior_totals = {name: row[f"{name}_so_far"] - row[name] for name in MEASURES}
        increments = {
            name: row[name]
            * (
                market_totals[name] / prior_totals[name]
                if prior_totals[name] > 0
                else 1
            )
            for name in MEASURES
        }
        market_totals = {
            name: market_totals[name] + increments[name] for name in MEASURES
        }
        rows.append((row["report_date"], row["conversions"], *increments.values()))
    index_ddl = ", ".join(f"{name}_index double" for name in MEASURES)
    return controls.sparkSession.createDataFrame(
        rows, f"report_date date, control_conversions double, {index_ddl}"
    )


def account_effects(effects: DataFrame) -> DataFrame:
    """Compute each account's totals over all, post-launch and measured days, and the ``variance`` of its log lift.

    The variance assumes Poisson counts and is scaled up by any overdispersion observed on pre-launch days.
    """
    expected = F.col("expected_conversions")
    pearson_dispersion = F.avg(
        F.try_divide((F.col("conversions") - expected) ** 2, expected)
    )
    dispersion = F.greatest(
        effects.filter(F.col("waiting") & (expected > 0))
        .agg(pearson_dispersion)
        .scalar(),
        F.lit(1.0),
    )

    def sum_where(condition: Column, names: Sequence[str], prefix: str) -> list[Column]:
        return [
            total(F.when(condition, F.col(name))).alias(f"{prefix}{name}")
            for name in names
        ]

    account_totals = effects.groupBy(
        "account_id", "launch_date", "baseline_conversions"
    ).agg(
        F.count_if("measured").alias("measured_days"),
        F.sum("conversions").cast("long").alias("conversions"),
        *sum_where(~F.col("waiting"), MEASURES, "launched_"),
        *sum_where(F.col("measured"), MEASURES, "measured_"),
        *sum_where(
            F.col("measured"),
            ["control_conversions", *[f"expected_{name}" for name in MEASURES]],
            "",
        ),
    )
    counts = (
        F.greatest(f"{prefix}_conversions", F.lit(1.0))
        for prefix in ("measured", "baseline", "control")
    )
    return account_totals.withColumn(
        "variance", dispersion * sum(1 / count for count in counts)
    )


def attribute_uplift(accounts: DataFrame, modifier_lifts: DataFrame) -> DataFrame:
    """Estimate incremental conversions and revenue from ``account_effects`` output, with 95% intervals.

    ``evidence`` gives the basis of each estimate: ``own_launch`` uses the account's measured days, ``other_launches``
    applies the pooled lift to all its post-launch days, and ``no_uploads`` means zero effect. If no launch could be
    measured, the estimates are null and the evidence is ``none``, or ``modifier_proxy`` if ``modifier_lift_pct`` is
    available. That value is the effect of bid modifiers and is never attributed to the uploads.
    """
    accounts = materialize(accounts)
    is_measured = F.col("measured_days") > 0
    log_lift = F.ln(F.try_divide("measured_conversions", "expected_conversions"))
    pooled = _pool_log_lifts(
        accounts.filter(is_measured)
        .select(log_lift.alias("log_lift"), "variance")
        .dropna()
    )
    pooled_log_lift, pooled_variance = (F.lit(value).cast("double") for value in pooled)
    margin = Z_SCORE_95 * F.sqrt(
        F.when(is_measured, F.col("variance")).otherwise(pooled_variance)
    )
    not_launched = F.col("launch_date").isNull()

    def estimate_uplift(name: str, log_offset: Column) -> Column:
        observed = F.when(is_measured, F.col(f"measured_{name}")).otherwise(
            F.col(f"launched_{name}")
        )
        counterfactual = F.when(is_measured, F.col(f"expected_{name}")).otherwise(
            observed * F.exp(-pooled_log_lift)
        )
        return F.when(not_launched, 0.0).otherwise(
            observed - counterfactual - F.abs(counterfactual) * F.expm1(-log_offset)
        )

    evidence = (
        F.when(not_launched, "no_uploads")
        .when(is_measured, "own_launch")
        .when(pooled_log_lift.isNotNull(), "other_launches")
        .when(F.col("modifier_lift_pct").isNotNull(), "modifier_proxy")
    )
    lift = F.when(
        is_measured, F.col("measured_conversions") / F.col("expected_conversions")
    ).when(~not_launched, F.exp(pooled_log_lift))
    offsets = {"": F.lit(0.0), "_low": -margin, "_high": margin}
    return accounts.join(modifier_lifts, "account_id", "left").select(
        "account_id",
        evidence.otherwise("none").alias("evidence"),
        "launch_date",
        "measured_days",
        "conversions",
        (100 * (lift - 1)).alias("lift_pct"),
        (F.col("conversions") - estimate_uplift("conversions", offsets[""])).alias(
            "conversions_without_uploads"
        ),
        *[
            estimate_uplift(name, offset).alias(f"incremental_{name}{suffix}")
            for name in MEASURES
            for suffix, offset in offsets.items()
        ],
        "modifier_lift_pct",
    )


def _pool_log_lifts(estimates: DataFrame) -> tuple[float | None, float | None]:
    """Return the predictive mean and variance of an account's log lift, using DerSimonian-Laird (1986) pooling."""
    log_lift = F.col("log_lift")
    weight = 1 / F.col("variance")
    cochran_q = F.sum(weight * log_lift**2) - F.sum(weight * log_lift) ** 2 / F.sum(
        weight
    )
    raw_tau_squared = F.try_divide(
        cochran_q - (F.count("*") - 1), F.sum(weight) - F.sum(weight**2) / F.sum(weight)
    )
    tau_squared = estimates.agg(
        F.greatest(F.when(F.count("*") > 1, raw_tau_squared), F.lit(0.0))
    ).first()[0]
    weight = 1 / (F.col("variance") + tau_squared)
    return tuple(
        estimates.agg(
            F.sum(weight * log_lift) / F.sum(weight), 1 / F.sum(weight) + tau_squared
        ).first()
    )


def weekly_payback(
    effects: DataFrame, setup_cost_usd: float, monthly_cost_usd: float
) -> DataFrame:
    """Compare incremental revenue with cost per account and week, from launch to the last measured week."""
    week = (floor_div(F.datediff("report_date", "launch_date"), 7) + 1).alias(
        "week_number"
    )
    uplift = total(F.col("revenue_usd") - F.col("expected_revenue_usd")).alias(
        "incremental_revenue_usd"
    )
    weekly_totals = (
        effects.filter("measured")
        .groupBy("account_id", week)
        .agg(F.count("*").alias("measured_days"), uplift)
    )
    last_weeks = weekly_totals.groupBy("account_id").agg(
        F.max("week_number").alias("last_week")
    )
    account_window = Window.partitionBy("account_id")
    cumulative_cost = (
        setup_cost_usd + F.col("week_number") * monthly_cost_usd / WEEKS_PER_MONTH
    )
    cumulative_net = (
        F.sum("incremental_revenue_usd").over(account_window.orderBy("week_number"))
        - cumulative_cost
    )
    return (
        last_weeks.select(
            "account_id",
            F.explode(F.sequence(F.lit(1), "last_week")).alias("week_number"),
        )
        .join(weekly_totals, ["account_id", "week_number"], "left")
        .fillna(0, ["measured_days", "incremental_revenue_usd"])
        .withColumns(
            {
                "cumulative_cost_usd": cumulative_cost,
                "cumulative_net_usd": cumulative_net,
            }
        )
        .withColumn(
            "payback_week",
            F.min(F.when(F.col("cumulative_net_usd") >= 0, F.col("week_number"))).over(
                account_window
            ),
        )
    )
