"""Build lookalike audiences from a seed audience without pairwise visitor comparisons.

Each visitor is represented as a set of traits: viewed products, acquisition channels and bucketed behaviour
features. A trait's *lift* measures how much more common it is among seeds than among candidates, as in naive
Bayes, and a candidate's similarity score is aggregated from the lifts of their traits.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.config import SIGNALS
from funnelrank.functions.score import signal_value
from funnelrank.functions.text import is_present
from funnelrank.operators.joins import join_lookup
from funnelrank.operators.ranking import with_positions
from funnelrank.operators.sessions import explode_products, flatten_sessions
from funnelrank.session import materialize
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

TRAIT_FAMILIES = ("product", "channel", "behaviour")
CHANNEL_COLUMNS = ("account_id", "source", "medium", "device_category")
BEHAVIOUR_FEATURES = tuple(signal.feature for signal in SIGNALS.values())

# Smoothing pseudo-count per trait, split in the overall seed/candidate ratio. Prevents extreme lifts for rare traits.
PRIOR_VISITORS = 20


def _explode_traits(
    df: DataFrame, family: str, values: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-null value. Traits are encoded as 64-bit hashes to reduce shuffle size."""
    hashes = [
        F.when(value.isNotNull(), F.xxhash64(F.lit(name), value))
        for name, value in values.items()
    ]
    family_index = F.lit(TRAIT_FAMILIES.index(family)).alias("family")
    traits = df.select(
        VISITOR_ID_COLUMN,
        *keep,
        family_index,
        F.explode(F.array(*hashes)).alias("trait"),
    )
    return traits.filter(F.col("trait").isNotNull())


def extract_member_traits(sessions: DataFrame, members: DataFrame) -> DataFrame:
    """Return each member's distinct traits and ``is_seed`` flag. Behaviour features are bucketed by powers of two."""
    products = explode_products(sessions, [VISITOR_ID_COLUMN]).filter(
        is_present(F.col("productsku"))
    )
    product_traits = _explode_traits(
        products, "product", {"product": F.col("productsku")}
    )
    channel_traits = _explode_traits(
        flatten_sessions(sessions),
        "channel",
        {name: F.col(name) for name in CHANNEL_COLUMNS},
    )
    session_traits = product_traits.union(channel_traits).distinct()
    buckets = {name: F.ceil(F.log2(signal_value(name) + 1)) for name in SIGNALS}
    labelled_traits = join_lookup(
        session_traits,
        members.select(VISITOR_ID_COLUMN, "is_seed"),
        [VISITOR_ID_COLUMN],
        "inner",
    )
    return labelled_traits.unionByName(
        _explode_traits(members, "behaviour", buckets, keep=["is_seed"])
    )


def compute_seed_similarity(
    traits: DataFrame, seed_count: int, candidate_count: int
) -> DataFrame:
    """Compute each candidate's mean trait lift per family, and the sum of those means as ``similarity``."""
    traits = materialize(traits)
    prior = PRIOR_VISITORS / max(seed_count + candidate_count, 1)
    seed_rate = F.count_if("is_seed") / max(seed_count, 1) + prior
    candidate_rate = F.count_if(~F.col("is_seed")) / max(candidate_count, 1) + prior
    # Store lifts as fixed-point integers (scaled by 1e6) so that sums and rankings do not depend on row order.
    lifts = traits.groupBy("trait").agg(
        (F.ln(seed_rate / candidate_rate) * 1e6).cast("long").alias("lift")
    )
    affinities = {
        f"{family}_affinity": F.zeroifnull(
            F.avg(F.when(F.col("family") == family_index, F.col("lift")))
        )
        / 1e6
        for family_index, family in enumerate(TRAIT_FAMILIES)
    }
    candidate_lifts = join_lookup(
        traits.filter(~F.col("is_seed")), lifts, ["trait"], "inner"
    )
    candidate_affinities = candidate_lifts.groupBy(VISITOR_ID_COLUMN).agg(
        *[value.alias(name) for name, value in affinities.items()]
    )
    return candidate_affinities.select(
        VISITOR_ID_COLUMN, sum(map(F.col, affinities)).alias("similarity"), *affinities
    )


def expand_audience(
    sessions: DataFrame,
    intent_levels: DataFrame,
    seed_level: str,
    candidate_levels: Sequence[str],
    growth: float,
) -> DataFrame:
    """Return the candidates most similar to the seeds, ranked from 1 and limited to ``growth`` times the seed count.

    ``intent_levels`` holds every visitor's ``intent_level`` and ``BEHAVIOUR_FEATURES``.
    """
    level = F.col("intent_level")
    addressable = intent_levels.filter(
        is_present(F.col(VISITOR_ID_COLUMN)) & level.isin(seed_level, *candidate_levels)
    )
    members = addressable.withColumn("is_seed", level == seed_level)
    seed_count, candidate_count = members.agg(
        F.count_if("is_seed"), F.count_if(~F.col("is_seed"))
    ).first()
    similarities = compute_seed_similarity(
        extract_member_traits(sessions, members), seed_count, candidate_count
    )
    ranked = with_positions(
        similarities.withColumn("distance", -F.col("similarity")),
        "distance",
        [VISITOR_ID_COLUMN],
    )
    lookalikes = ranked.filter(F.col("position") < seed_count * growth).join(
        members, VISITOR_ID_COLUMN
    )
    rank = (F.col("position") + 1).alias("similarity_rank")
    return lookalikes.select(
        *similarities.columns,
        rank,
        "intent_level",
        F.lit(seed_level).alias("seed_tier"),
    )
