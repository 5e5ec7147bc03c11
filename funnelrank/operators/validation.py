"""Validate that a score ranks future buyers above other visitors."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.config import (
    SIGNALS,
    SLIM_MODEL,
    TIER_1,
    TIERS,
    DateRange,
    HoldoutSplit,
    ScoreModel,
)
from funnelrank.functions.constants import typed_literal
from funnelrank.functions.numbers import percent, rounded_ratio, total
from funnelrank.functions.score import raw_score
from funnelrank.functions.tiers import DECILES, decile_to_tier, tier_size
from funnelrank.functions.times import date_in_range
from funnelrank.operators.features import (
    count_activity,
    visitor_engagement,
    build_visitor_features,
    visitor_funnel,
)
from funnelrank.operators.frames import labels
from funnelrank.operators.ranking import area_under_curve, assign_deciles
from funnelrank.operators.scoring import build_model_features
from funnelrank.operators.segments import score_variants
from funnelrank.operators.sessions import (
    FUNNEL_FEATURES,
    select_scoring_columns,
    with_funnel_counts,
)
from funnelrank.session import shuffles_sized_for
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

# Uploads pause when the top decile's conversion rate is below this multiple of the bottom decile's rate.
MIN_LIFT = 3


def get_most_engaged_non_buyers(sessions: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` non-buyers by pageviews, then by session count."""
    non_buyers = visitor_engagement(sessions).filter(F.col("purchases") == 0)
    top = non_buyers.orderBy(
        F.desc("total_pageviews"), F.desc("session_count"), VISITOR_ID_COLUMN
    ).limit(limit)
    minutes = rounded_ratio(F.col("total_time_on_site_sec"), 60, places=1)
    return top.select(
        VISITOR_ID_COLUMN,
        "session_count",
        "total_pageviews",
        minutes.alias("minutes_on_site"),
        "purchases",
    )


def unfiltered_scores(
    sessions: DataFrame, model: ScoreModel, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``exact_score`` and ``has_bought`` for each visitor, including buyers and zero scores.

    A model that uses only funnel steps is scored directly from hits, so it excludes visitors with no hits.
    """
    if all(SIGNALS[name].feature in FUNNEL_FEATURES for name in model.weights):
        visitors = visitor_funnel(sessions, by)
    else:
        visitors = build_model_features(sessions, model, by).withColumn(
            "has_bought", F.col(model.purchase_measure) != 0
        )
    return visitors.select(
        *by, VISITOR_ID_COLUMN, raw_score(model).alias("exact_score"), "has_bought"
    )


def tier_counts(population: DataFrame) -> DataFrame:
    """Return the size and share of each non-empty tier, derived from the visitor count without ranking."""
    size = F.col("size")
    tiers = [
        F.struct(
            F.lit(t).alias("activation_tier"), tier_size(size, t).alias("user_count")
        )
        for t in TIERS
    ]
    counts = population.agg(F.count("*").alias("size")).select(
        size, F.inline(F.array(*tiers))
    )
    share = rounded_ratio(F.col("user_count") * 100, size, places=2)
    return counts.filter(F.col("user_count") > 0).select(
        "activation_tier", "user_count", share.alias("share_pct")
    )


def buyers(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return visitors with a non-null ID and a positive transaction total, with that total as ``purchases``."""
    orders = sessions.filter(
        F.col(VISITOR_ID_COLUMN).isNotNull() & (F.col("totals.transactions") != 0)
    )
    totals = orders.groupBy(*by, VISITOR_ID_COLUMN).agg(
        F.sum("totals.transactions").alias("purchases")
    )
    return totals.filter(F.col("purchases") > 0)


def attach_outcomes(
    visitors: DataFrame, holdout_sessions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``bought`` flag for purchases in ``holdout_sessions``. Visitors seen only in the holdout are excluded."""
    joined = visitors.join(
        buyers(holdout_sessions, by), [*by, VISITOR_ID_COLUMN], "left"
    )
    return joined.withColumn("bought", F.col("purchases").isNotNull()).drop("purchases")


def decile_conversion(
    scoring: DataFrame,
    holdout: DataFrame,
    model: ScoreModel = SLIM_MODEL,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank visitors in the ``scoring`` sessions and compute each decile's conversion rate in ``holdout``."""
    outcomes = attach_outcomes(
        unfiltered_scores(scoring, model, by).drop("has_bought"), holdout, by
    )
    deciles = assign_deciles(outcomes, "exact_score", by).groupBy(
        *by, F.col("score_decile").alias("decile")
    )
    counts = deciles.agg(
        F.count("*").alias("scored_users"), F.count_if("bought").alias("converters")
    )
    rate = rounded_ratio(F.col("converters") * 100, F.col("scored_users"), places=3)
    return counts.withColumn("holdout_conversion_rate_pct", rate)


def holdout_deciles(
    sessions: DataFrame,
    split: HoldoutSplit,
    model: ScoreModel = SLIM_MODEL,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run ``decile_conversion`` on the scoring and holdout windows of ``split``."""
    return decile_conversion(
        sessions.filter(date_in_range(split.scoring)),
        sessions.filter(date_in_range(split.holdout)),
        model,
        by,
    )


def _top_bottom_decile_totals() -> list[Column]:
    return [
        total(F.when(F.col("decile") == decile, F.col(column))).alias(
            f"{prefix}_{measure}"
        )
        for prefix, decile in (("top", DECILES), ("bottom", 1))
        for measure, column in (("users", "scored_users"), ("converters", "converters"))
    ]


def _lift_gate_columns(min_lift: float) -> dict[str, Column]:
    """Build ``lift`` and ``pause``. Counts are cross-multiplied, which is exact and handles a bottom rate of 0."""
    top = F.col("top_converters").cast("decimal(14,0)") * F.col("bottom_users").cast(
        "decimal(14,0)"
    )
    bottom = F.col("bottom_converters").cast("decimal(14,0)") * F.col("top_users").cast(
        "decimal(14,0)"
    )
    return {
        "lift": F.try_divide(top.cast("double"), bottom.cast("double")),
        "pause": (F.col("top_converters") == 0)
        | (top < bottom * F.lit(min_lift).cast("decimal(8,4)")),
    }


def evaluate_lift_gate(
    deciles: DataFrame, by: Sequence[str] = (), min_lift: float = MIN_LIFT
) -> DataFrame:
    """Flag uploads to pause if the top decile has no converters or its lift over the bottom is below ``min_lift``."""
    return (
        deciles.groupBy(*by)
        .agg(*_top_bottom_decile_totals())
        .withColumns(_lift_gate_columns(min_lift))
    )


def backtest(
    sessions: DataFrame,
    cuts: Sequence[date],
    scoring_days: int,
    holdout_days: int,
    model: ScoreModel = SLIM_MODEL,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Run the holdout test for all cutoff dates in one pass, including the correlation of decile and conversion."""
    # Count each row's hits once, then explode it only for the cutoffs whose scoring or holdout window covers its date.
    date_range = DateRange(
        min(cuts) - timedelta(scoring_days), max(cuts) + timedelta(holdout_days - 1)
    )
    cuts_by_day = [
        [str(cut) for cut in cuts if -scoring_days <= (day - cut).days < holdout_days]
        for day in date_range.days()
    ]
    session_cuts = F.get(
        typed_literal(cuts_by_day, "array<array<date>>"),
        F.datediff("session_date", F.lit(date_range.start)),
    )
    funnel_counts = with_funnel_counts(
        select_scoring_columns(sessions, products=model.uses_products)
    )
    sessions_by_cut = funnel_counts.withColumn("cut_date", F.explode(session_cuts))
    offset = F.datediff("session_date", "cut_date")
    scoring = sessions_by_cut.filter(offset.between(-scoring_days, -1))
    holdout = sessions_by_cut.filter(offset.between(0, holdout_days - 1))
    with shuffles_sized_for(
        sessions.sparkSession,
        count_activity(sessions_by_cut, products=model.uses_products),
    ):
        deciles = decile_conversion(scoring, holdout, model, ["cut_date"])

    decile = F.col("decile").cast("double")
    users = F.sum("scored_users")
    converters = F.sum("converters")
    mean_decile = F.sum(decile * F.col("scored_users")) / users
    rate = converters / users
    decile_variance = (
        F.sum(decile * decile * F.col("scored_users")) / users
        - mean_decile * mean_decile
    )
    covariance = F.sum(decile * F.col("converters")) / users - mean_decile * rate
    metrics_by_cut = deciles.groupBy("cut_date").agg(
        users.alias("scored_users"),
        converters.alias("converters"),
        F.try_divide(covariance, F.sqrt(decile_variance * rate * (1 - rate))).alias(
            "decile_correlation"
        ),
        *_top_bottom_decile_totals(),
    )
    return metrics_by_cut.select(
        "cut_date",
        "scored_users",
        "converters",
        percent(F.col("top_converters"), F.col("top_users")).alias("top_rate_pct"),
        percent(F.col("bottom_converters"), F.col("bottom_users")).alias(
            "bottom_rate_pct"
        ),
        "decile_correlation",
        _lift_gate_columns(min_lift)["pause"].alias("pause"),
    )


def build_holdout_population(
    sessions: DataFrame, split: HoldoutSplit, by: Sequence[str] = ()
) -> DataFrame:
    """Build features for identified non-buyers in the scoring window, with a ``bought`` label from the holdout."""
    features = build_visitor_features(
        sessions.filter(
            date_in_range(split.scoring) & F.col(VISITOR_ID_COLUMN).isNotNull()
        ),
        by,
    )
    prospects = features.filter(
        (F.col("completed_purchases") == 0) & (F.col("total_transactions") == 0)
    )
    return attach_outcomes(prospects, sessions.filter(date_in_range(split.holdout)), by)


def evaluate_ranking(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return visitor, buyer and top-tier buyer counts and the ``auc`` of ``exact_score`` for each group."""
    ranked = assign_deciles(
        scores.select(*by, VISITOR_ID_COLUMN, "exact_score", "bought"),
        "exact_score",
        by,
    )
    counts = ranked.groupBy(*by).agg(
        F.count("*").alias("visitors"),
        F.count_if("bought").alias("buyers"),
        F.count_if(
            F.col("bought") & (decile_to_tier(F.col("score_decile")) == TIER_1)
        ).alias("tier_1_buyers"),
    )
    return counts.join(area_under_curve(ranked, "exact_score", "bought", by), list(by))


def compare_models(
    population: DataFrame, models: Mapping[str, ScoreModel]
) -> DataFrame:
    """Return the ``evaluate_ranking`` metrics for each named model on the same holdout population."""
    metrics = evaluate_ranking(score_variants(population, models), ["variant"])
    all_models = labels(population.sparkSession, "variant", list(models)).join(
        metrics, "variant", "left"
    )
    return all_models.fillna(
        0, ["visitors", "buyers", "tier_1_buyers"]
    ).withColumnRenamed("variant", "model")
