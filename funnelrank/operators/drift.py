"""Month-over-month drift in features, scores and tiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelrank.config import (
    FULL_MODEL,
    INTENT_LEVELS,
    SIGNALS,
    TIER_4,
    TIERS,
    ScoreModel,
)
from funnelrank.functions.numbers import percent
from funnelrank.functions.score import capped_value, propensity
from funnelrank.operators.joins import join_lookup
from funnelrank.session import materialize
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

MONTH = "month_start"
ABSENT = "ABSENT"

_TIER_CUTOFF_COLUMNS = {
    tier: f"tier_{number}_cut_off" for number, tier in enumerate(TIERS, start=1)
}


def calibration(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the score bounds and tier cutoffs (minimum score per tier) for each group of ranked leads."""
    score = F.col("exact_score")
    return ranked.groupBy(*by).agg(
        F.min(score).alias("lowest"),
        F.max(score).alias("highest"),
        *[
            F.min(F.when(F.col("activation_tier") == tier, score)).alias(name)
            for tier, name in _TIER_CUTOFF_COLUMNS.items()
        ],
    )


def apply_previous_calibration(
    ranked: DataFrame, monthly_calibration: DataFrame
) -> DataFrame:
    """Score and tier leads with the previous month's calibration, keeping the scale fixed as traffic changes."""
    previous_calibration = monthly_calibration.withColumn(MONTH, F.add_months(MONTH, 1))
    score = F.col("exact_score")
    scaled = propensity(score, F.col("lowest"), F.col("highest"))
    tier_cases = [
        F.when(score >= F.col(name), tier)
        for tier, name in _TIER_CUTOFF_COLUMNS.items()
    ]
    return join_lookup(
        ranked.drop("lowest", "highest"), previous_calibration, [MONTH], "inner"
    ).select(
        MONTH,
        VISITOR_ID_COLUMN,
        "raw_score",
        F.col("activation_tier").alias("ranked_tier"),
        F.when(scaled < 0, 0.0)
        .when(scaled > 100, 100.0)
        .otherwise(scaled)
        .alias("frozen_score"),
        F.coalesce(*tier_cases, F.lit(TIER_4)).alias("frozen_tier"),
    )


def count_level_transitions(levels: DataFrame) -> DataFrame:
    """Count identified visitors per intent level transition between consecutive months that both have data."""
    # Encode levels as integers, since aggregating strings would force a sort-based aggregation.
    level_names = F.lit([ABSENT, *INTENT_LEVELS])
    level_index = F.array_position(level_names, F.col("intent_level")) - 1
    month_offsets = {"from_level": 1, "to_level": 0}
    months_ahead = F.col("months_ahead")
    transitions = (
        levels.filter(F.col(VISITOR_ID_COLUMN).isNotNull())
        .withColumn("months_ahead", F.explode(F.lit(list(month_offsets.values()))))
        .groupBy(VISITOR_ID_COLUMN, F.add_months(MONTH, months_ahead).alias(MONTH))
        .agg(
            *[
                F.max(F.when(months_ahead == offset, level_index)).alias(name)
                for name, offset in month_offsets.items()
            ]
        )
    )
    months = levels.agg(F.collect_set(MONTH)).scalar()
    counts = (
        transitions.filter(
            F.array_contains(months, F.col(MONTH))
            & F.array_contains(months, F.add_months(MONTH, -1))
        )
        .groupBy(
            MONTH,
            *[level_names[F.zeroifnull(name)].alias(name) for name in month_offsets],
        )
        .agg(F.count("*").alias("visitors"))
    )
    from_level_total = F.sum("visitors").over(Window.partitionBy(MONTH, "from_level"))
    return counts.withColumn("share_pct", percent(F.col("visitors"), from_level_total))


def compute_feature_psi(
    monthly_features: DataFrame, model: ScoreModel = FULL_MODEL
) -> DataFrame:
    """Compute the population stability index (PSI) of each capped feature against the previous month.

    Uses one bin per integer from 0 to the cap, with add-one (Laplace) smoothing to avoid empty bins.
    """
    bins = [
        F.struct(
            F.lit(
                "minutes" if name == "time_on_site_min" else SIGNALS[name].feature
            ).alias("feature"),
            F.lit(int(cap) + 1).alias("bins"),
            F.greatest(F.floor(capped_value(name, model.caps)), F.lit(0)).alias("bin"),
        )
        for name, cap in model.caps.items()
    ]
    counts = (
        monthly_features.select(MONTH, F.inline(F.array(*bins)))
        .groupBy(MONTH, "feature", "bins", "bin")
        .count()
    )
    histograms = counts.groupBy(MONTH, "feature", "bins").agg(
        F.sum("count").alias("visitors"),
        (F.sum(F.col("bin") * F.col("count")) / F.sum("count")).alias("mean_value"),
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.col("bins") - 1),
        lambda index: (F.zeroifnull(F.col("counts")[index]) + 1)
        / (F.col("visitors") + F.col("bins")),
    )
    current = materialize(
        histograms.select(MONTH, "feature", "mean_value", shares.alias("shares"))
    )
    previous = current.select(
        F.add_months(MONTH, 1).alias(MONTH),
        "feature",
        F.col("mean_value").alias("previous_mean"),
        F.col("shares").alias("previous_shares"),
    )
    psi_terms = F.zip_with(
        "shares", "previous_shares", lambda p, q: (p - q) * F.ln(p / q)
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    joined = current.join(previous, [MONTH, "feature"])
    return joined.select(
        MONTH, "feature", "mean_value", "previous_mean", psi.alias("stability_index")
    )
