"""Compute raw scores, 0-100 propensity scores, deciles and tiers from visitor features.

The order of steps is fixed: exclude buyers, exclude scores of 0 or less, compute score bounds, rank, then round.
``exact_score`` always refers to the unrounded raw score, which is used to rank visitors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.config import (
    CONVERTED,
    EXPORT_MODEL,
    FULL_MODEL,
    TIER_1,
    TIER_DECILES,
    UNSCORED,
    ScoreModel,
)
from funnelrank.functions.numbers import round_hundredths
from funnelrank.functions.score import propensity, raw_score
from funnelrank.functions.tiers import DECILES, decile_to_tier
from funnelrank.functions.times import from_epoch_seconds
from funnelrank.operators.features import build_visitor_features
from funnelrank.operators.ranking import assign_deciles
from funnelrank.session import materialize
from funnelrank.sources.schemas import LEAD_COLUMNS, VISITOR_ID_COLUMN


def build_model_features(
    sessions: DataFrame, model: ScoreModel, by: Sequence[str] = ()
) -> DataFrame:
    """Build visitor features, skipping product breadth if ``model`` does not use it."""
    return build_visitor_features(sessions, by, products=model.uses_products)


def is_lead(model: ScoreModel) -> Column:
    """Return a predicate for non-buyers with a positive ``exact_score``. Buyers have already converted."""
    return (F.col(model.purchase_measure) == 0) & (F.col("exact_score") > 0)


def select_leads(features: DataFrame, model: ScoreModel = FULL_MODEL) -> DataFrame:
    """Add ``exact_score`` and filter to non-buyers who score above 0."""
    return features.withColumn("exact_score", raw_score(model)).filter(is_lead(model))


def published_scores() -> dict[str, Column]:
    """Return expressions for the rounded scores and tier. Requires the score bound and decile columns."""
    score = F.col("exact_score")
    return {
        "raw_score": round_hundredths(score),
        "propensity_score": round_hundredths(
            propensity(score, F.col("lowest"), F.col("highest"))
        ),
        "activation_tier": decile_to_tier(F.col("score_decile")),
    }


def rank_leads(
    leads: DataFrame, by: Sequence[str] = (), keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Rank leads within ``by`` and add published scores. Extra columns not in ``keep`` are pruned before the sort."""
    projected = leads.select(*by, VISITOR_ID_COLUMN, "exact_score", *keep)
    return assign_deciles(projected, "exact_score", by).withColumns(published_scores())


def score_sessions(
    sessions: DataFrame,
    model: ScoreModel = FULL_MODEL,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score and rank leads from sessions; ``keep`` lists the feature columns to retain."""
    return rank_leads(
        select_leads(build_model_features(sessions, model, by), model), by, keep
    )


def build_score_table(features: DataFrame, model: ScoreModel = FULL_MODEL) -> DataFrame:
    """Return one row per lead in the schema expected by the exporter and all other consumers."""
    feature_columns = (
        "session_count",
        "total_pageviews",
        round_hundredths(F.col("total_time_on_site_sec") / 60).alias(
            "total_minutes_on_site"
        ),
        "unique_products_viewed",
        "product_detail_views",
        "add_to_cart_events",
        "checkout_initiations",
        "last_visit_unixts",
    )
    return rank_leads(select_leads(features, model), keep=feature_columns).select(
        *LEAD_COLUMNS
    )


def sort_by_propensity(scored: DataFrame) -> DataFrame:
    """Sort leads by descending propensity score, breaking ties by visitor ID."""
    return scored.orderBy(F.desc("propensity_score"), VISITOR_ID_COLUMN)


def select_audience(
    features: DataFrame, model: ScoreModel = EXPORT_MODEL, lowest_tier: str = TIER_1
) -> DataFrame:
    """Return leads in ``lowest_tier`` or better, with their last visit in epoch seconds and as a timestamp."""
    ranked = rank_leads(select_leads(features, model), keep=["last_visit_unixts"])
    return ranked.filter(F.col("score_decile") >= TIER_DECILES[lowest_tier][0]).select(
        VISITOR_ID_COLUMN,
        "propensity_score",
        from_epoch_seconds(F.col("last_visit_unixts")).alias("last_visit_timestamp"),
        "activation_tier",
        "last_visit_unixts",
    )


def assign_intent_levels(
    features: DataFrame,
    model: ScoreModel = FULL_MODEL,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assign each visitor an ``intent_level``: converted, one of the tiers, or unscored.

    Non-leads are ranked as a separate group to avoid having to join them back afterwards.
    """
    flagged = features.withColumn("exact_score", raw_score(model)).withColumn(
        "is_lead", is_lead(model)
    )
    converted = (F.col(model.purchase_measure) > 0).alias("converted")
    ranked = rank_leads(flagged, [*by, "is_lead"], [converted, *keep])
    level = F.when(F.col("converted"), CONVERTED).when(
        F.col("is_lead"), F.col("activation_tier")
    )
    return ranked.select(
        *by, VISITOR_ID_COLUMN, level.otherwise(UNSCORED).alias("intent_level"), *keep
    )


def approximate_tiers(leads: DataFrame, relative_error: float = 0.0001) -> DataFrame:
    """Assign tiers using approximate quantiles. This avoids a sort, and equal scores always share a tier."""
    scores = materialize(
        leads.select(VISITOR_ID_COLUMN, F.col("exact_score").alias("raw_score"))
    )
    cutoffs = scores.approxQuantile(
        "raw_score", [n / DECILES for n in range(1, DECILES)], relative_error
    )
    decile = sum(
        ((F.col("raw_score") > cutoff).cast("long") for cutoff in cutoffs),
        F.lit(1).cast("long"),
    )
    return scores.withColumn("approx_decile", decile).withColumn(
        "approx_tier", decile_to_tier(F.col("approx_decile"))
    )
