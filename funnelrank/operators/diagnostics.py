"""Score diagnostics: signal contributions and sensitivity to caps and weights."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.config import FULL_MODEL, SIGNALS, TIER_1, UNSCORED, ScoreModel
from funnelrank.functions.score import propensity, signal_points, signal_value
from funnelrank.functions.tiers import decile_to_tier
from funnelrank.operators.frames import labels
from funnelrank.operators.ranking import assign_deciles
from funnelrank.operators.scoring import is_lead, rank_leads, select_leads
from funnelrank.operators.segments import CAPPABLE_SIGNALS, score_variants
from funnelrank.operators.validation import attach_outcomes
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

ALL_CAPS = "all"


def _ranked_with_signals(features: DataFrame, model: ScoreModel) -> DataFrame:
    return rank_leads(
        select_leads(features, model),
        keep=[signal.feature for signal in SIGNALS.values()],
    )


def _over_cap(model: ScoreModel) -> dict[str, Column]:
    return {name: signal_value(name) > cap for name, cap in model.caps.items()}


def compute_signal_contributions(
    features: DataFrame, model: ScoreModel = FULL_MODEL
) -> DataFrame:
    """Compute each lead's points per signal, top contributing signal and number of signals exceeding their cap."""
    points = signal_points(model.weights, model.caps)
    cappable_points = {
        SIGNALS[name].label: value
        for name, value in points.items()
        if name in CAPPABLE_SIGNALS
    }
    max_points = F.array_max(F.array(*cappable_points.values()))
    capped_count = sum(
        (exceeds_cap.cast("long") for exceeds_cap in _over_cap(model).values()),
        F.lit(0).cast("long"),
    )
    return _ranked_with_signals(features, model).select(
        VISITOR_ID_COLUMN,
        "activation_tier",
        # Adding 0.0 normalizes -0.0 to 0.0 for visitors with no bounces.
        *[
            (value + 0.0).alias(f"{SIGNALS[name].label}_points")
            for name, value in points.items()
        ],
        F.coalesce(
            *[
                F.when(value == max_points, label)
                for label, value in cappable_points.items()
            ]
        ).alias("top_signal"),
        capped_count.alias("capped_signals"),
    )


def compute_cap_effects(
    features: DataFrame, model: ScoreModel = FULL_MODEL
) -> DataFrame:
    """Count leads over each cap and measure how the same leads rank with each cap, or all caps, removed."""
    uncapped = {name: model.without_caps(name) for name in model.caps} | {
        ALL_CAPS: model.without_caps(*model.caps)
    }
    over_cap_flags = [
        flag & F.col("variant").isin(name, ALL_CAPS)
        for name, flag in _over_cap(model).items()
    ]
    rescored = score_variants(
        _ranked_with_signals(features, model).drop("exact_score"), uncapped
    ).select(
        "variant",
        VISITOR_ID_COLUMN,
        "exact_score",
        F.col("score_decile").alias("capped_decile"),
        reduce(operator.or_, over_cap_flags, F.lit(False)).alias("over_cap"),
    )
    reranked = assign_deciles(rescored, "exact_score", ["variant"])
    scaled = propensity(F.col("exact_score"), F.col("lowest"), F.col("highest"))
    effects = reranked.groupBy("variant").agg(
        F.count_if("over_cap").alias("visitors_over_cap"),
        F.count_if(F.col("score_decile") != F.col("capped_decile")).alias(
            "decile_changes"
        ),
        F.max("exact_score").alias("highest_raw"),
        F.avg(F.when(decile_to_tier(F.col("score_decile")) == TIER_1, scaled)).alias(
            "tier_1_mean_propensity"
        ),
    )
    all_variants = labels(features.sparkSession, "variant", list(uncapped)).join(
        effects, "variant", "left"
    )
    return all_variants.fillna(
        0, ["visitors_over_cap", "decile_changes"]
    ).withColumnRenamed("variant", "lifted_cap")


def compute_tier_agreement(
    features: DataFrame,
    outcome_sessions: DataFrame,
    current: ScoreModel,
    candidate: ScoreModel,
) -> DataFrame:
    """Count visitors and subsequent buyers for each (``current_tier``, ``candidate_tier``) pair."""
    models = {"current": current, "candidate": candidate}
    is_variant_lead = F.when(F.col("variant") == "current", is_lead(current)).otherwise(
        is_lead(candidate)
    )
    ranked = rank_leads(
        score_variants(features, models).filter(is_variant_lead), ["variant"]
    )
    deciles = ranked.groupBy(VISITOR_ID_COLUMN).agg(
        *[
            F.max(F.when(F.col("variant") == name, F.col("score_decile"))).alias(name)
            for name in models
        ]
    )
    tiers = [
        F.coalesce(decile_to_tier(F.col(name)), F.lit(UNSCORED)).alias(f"{name}_tier")
        for name in models
    ]
    tier_pairs = attach_outcomes(deciles, outcome_sessions).groupBy(*tiers)
    return tier_pairs.agg(
        F.count("*").alias("visitors"), F.count_if("bought").alias("later_buyers")
    )


def feature_quantiles(
    features: DataFrame, by: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of each cappable feature's positive values, per group."""
    unpivoted = features.unpivot(
        by, [SIGNALS[name].feature for name in CAPPABLE_SIGNALS], "feature", "value"
    )
    positive = unpivoted.filter(F.col("value") > 0)
    stats = positive.groupBy(by, "feature").agg(
        F.count("*").alias("value_count"),
        F.max("value").alias("highest"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("quantiles"),
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(("p50", "p90", "p99"))
    ]
    return stats.select("*", *quantile_cols).drop("quantiles")
