"""Scoring with weights and caps that differ by account, vertical, season or model variant."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.config import FULL_MODEL, SIGNALS, ScoreModel
from funnelrank.functions.numbers import is_finite
from funnelrank.functions.score import raw_score, weighted_score
from funnelrank.functions.text import or_not_set

# The bounce rate is already a proportion, so the registry cannot cap it.
CAPPABLE_SIGNALS = tuple(name for name in SIGNALS if name != "bounce_penalty")
_OVERRIDABLE_SIGNALS = {"weight": tuple(SIGNALS), "cap": CAPPABLE_SIGNALS}


def _highest_precedence_overrides(precedence: Column) -> list[Column]:
    """Build ``weight_<signal>`` and ``cap_<signal>`` aggregates that select the highest-precedence finite value."""
    agg_exprs = []
    for kind, names in _OVERRIDABLE_SIGNALS.items():
        value = F.col(kind).cast("double")
        rank = F.when(is_finite(value), precedence)
        agg_exprs += [
            F.max_by(value, F.when(F.col("feature") == name, rank)).alias(
                f"{kind}_{name}"
            )
            for name in names
        ]
    return agg_exprs


def resolve_account_overrides(accounts: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one row per account with overrides, preferring account over vertical settings, then the latest."""
    direct = settings.filter(F.col("applies_to") == "account")
    verticals = accounts.select("account_id", F.col("vertical").alias("target_name"))
    inherited = (
        settings.filter(F.col("applies_to") == "vertical")
        .drop("account_id")
        .join(verticals, "target_name")
    )
    precedence = F.struct(F.col("applies_to") == "account", "setting_id")
    return (
        direct.unionByName(inherited)
        .groupBy("account_id")
        .agg(*_highest_precedence_overrides(precedence))
    )


def build_seasonal_model(
    settings: DataFrame, season: str, base: ScoreModel = FULL_MODEL
) -> ScoreModel:
    """Return a copy of ``base`` with the registry's latest overrides for ``season`` applied."""
    seasonal = settings.filter(
        (F.col("applies_to") == "season") & (F.col("target_name") == season)
    )
    row = seasonal.agg(*_highest_precedence_overrides(F.col("setting_id"))).first()

    def get_overrides(kind: str) -> dict[str, float]:
        return {
            name: value
            for name in _OVERRIDABLE_SIGNALS[kind]
            if (value := row[f"{kind}_{name}"]) is not None
        }

    return replace(
        base,
        weights={**base.weights, **get_overrides("weight")},
        caps={**base.caps, **get_overrides("cap")},
    )


def score_by_segment(
    features: DataFrame,
    overrides: DataFrame,
    by: Sequence[str] = ("account_id",),
    base: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Add ``exact_score`` using each segment's ``overrides``, falling back to ``base`` for null values."""
    weights = {
        name: F.coalesce(f"weight_{name}", F.lit(weight))
        for name, weight in base.weights.items()
    }
    caps = {
        name: F.coalesce(f"cap_{name}", F.lit(base.caps.get(name)))
        for name in CAPPABLE_SIGNALS
    }
    scored = features.join(overrides, list(by), "left").withColumn(
        "exact_score", weighted_score(weights, caps)
    )
    return scored.select(*features.columns, "exact_score")


def score_variants(features: DataFrame, models: Mapping[str, ScoreModel]) -> DataFrame:
    """Return one row per visitor and model, with the model name as ``variant`` and its ``exact_score``."""
    scores = [
        F.struct(F.lit(name).alias("variant"), raw_score(model).alias("exact_score"))
        for name, model in models.items()
    ]
    return features.select("*", F.inline(F.array(*scores)))


def with_vertical(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the ``vertical`` of each row's account, with a placeholder where it is unknown."""
    joined = df.join(accounts.select("account_id", "vertical"), "account_id", "left")
    return joined.withColumn("vertical", or_not_set(F.col("vertical")))
