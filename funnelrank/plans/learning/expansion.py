"""Lookalike audience expansion from a seed tier."""

from pyspark.sql import DataFrame, SparkSession

from funnelrank.config import (
    DEFAULT_WINDOW,
    FULL_MODEL,
    INTENT_LEVELS,
    TIER_3,
    TIERS,
    DateRange,
    ScoreModel,
    require,
)
from funnelrank.operators.features import build_visitor_features
from funnelrank.operators.lookalikes import BEHAVIOUR_FEATURES, expand_audience
from funnelrank.operators.scoring import assign_intent_levels
from funnelrank.sources.tables import scan_sessions


def similar_audience_expansion(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    seed_tier: str = TIER_3,
    growth: float = 0.5,
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Expand the seed tier by the fraction ``growth``, using the most similar non-buyers from lower intent levels.

    By default, this expands the browser tier (the upper-funnel audience) with visitors who would otherwise never be
    activated. Each row includes the visitor's product, channel and behaviour similarity.
    """
    require(seed_tier in TIERS, f"unknown seed tier {seed_tier!r}")
    require(growth > 0, "growth must be above 0")
    sessions = scan_sessions(spark, data_dir, window)
    intent_levels = assign_intent_levels(
        build_visitor_features(sessions), model, keep=BEHAVIOUR_FEATURES
    )
    return expand_audience(
        sessions,
        intent_levels,
        seed_tier,
        INTENT_LEVELS[INTENT_LEVELS.index(seed_tier) + 1 :],
        growth,
    )
