"""Synchronize stored scores with new scoring runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelrank.config import TIER_1
from funnelrank.functions.text import is_present
from funnelrank.functions.tiers import is_known_tier, tier_rank
from funnelrank.operators.joins import null_safe_join
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

SAME, DELETE = "same", "delete"


def diff_scores(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two runs and assign each visitor a ``change_type``: insert, delete, retier, rescore or same."""

    def select_prefixed(df: DataFrame, prefix: str) -> DataFrame:
        score = F.col("propensity_score")
        tier = F.col("activation_tier")
        return df.select(
            VISITOR_ID_COLUMN,
            score.alias(f"{prefix}_score"),
            tier.alias(f"{prefix}_tier"),
        )

    change = (
        F.when(F.col("old_tier").isNull(), "insert")
        .when(F.col("new_tier").isNull(), DELETE)
        .when(F.col("old_tier") != F.col("new_tier"), "retier")
        .when(~F.col("old_score").eqNullSafe(F.col("new_score")), "rescore")
        .otherwise(SAME)
    )
    joined = null_safe_join(
        select_prefixed(old, "old"),
        select_prefixed(new, "new"),
        [VISITOR_ID_COLUMN],
        "full",
    )
    return joined.select(
        VISITOR_ID_COLUMN,
        change.alias("change_type"),
        "old_score",
        "old_tier",
        "new_score",
        "new_tier",
    )


def newest_scores(entries: DataFrame) -> DataFrame:
    """Deduplicate score entries to the latest per visitor, ordered by run time, batch, score, then tier.

    The aggregation uses only max and min, so out-of-order and duplicate entries do not affect the result.
    """
    rank = tier_rank(F.col("activation_tier")).alias("rank")
    aggregated = entries.groupBy(VISITOR_ID_COLUMN).agg(
        F.max(
            F.struct(
                "scored_at", "batch_id", "propensity_score", rank, "activation_tier"
            )
        ).alias("newest"),
        F.min("first_tier_1_at").alias("first_tier_1_at"),
    )
    return aggregated.select(VISITOR_ID_COLUMN, "newest.*", "first_tier_1_at").drop(
        "rank"
    )


def build_score_entries(leads: DataFrame) -> DataFrame:
    """Return each visitor's latest valid score and the time they first reached the top tier."""
    tier = F.col("activation_tier")
    is_valid = (
        is_known_tier(tier)
        & is_present(F.col(VISITOR_ID_COLUMN))
        & F.col("propensity_score").between(0, 100)
    )
    timestamps = {
        "scored_at": F.col("run_at"),
        "first_tier_1_at": F.when(tier == TIER_1, F.col("run_at")),
    }
    return newest_scores(leads.filter(is_valid).withColumns(timestamps))
