"""Column expressions that derive deciles and activation tiers from row positions and row counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelrank.config import TIER_DECILES, TIERS
from funnelrank.functions.constants import typed_literal
from funnelrank.functions.numbers import int_div

DECILES = 10


def ntile_at_position(
    position: Column, row_count: Column, num_buckets: int = DECILES
) -> Column:
    """Return the ``ntile`` bucket for a zero-based ``position``. Bucket sizes differ by at most one, larger first."""
    base_size = int_div(row_count, num_buckets)
    remainder = row_count % num_buckets
    large_bucket_index = int_div(position, base_size + 1)
    small_bucket_index = int_div(position - remainder, F.nullifzero(base_size))
    return F.greatest(large_bucket_index, small_bucket_index) + 1


def rows_up_to_decile(row_count: Column, decile: int) -> Column:
    """Return the cumulative number of rows in deciles 1 through ``decile``, given ``row_count`` ranked rows."""
    return int_div(row_count, DECILES) * decile + F.least(
        row_count % DECILES, F.lit(decile)
    )


def tier_size(row_count: Column, tier: str) -> Column:
    """Return a tier's size given ``row_count`` ranked visitors. Lets reports that only need counts skip ranking."""
    min_decile, max_decile = TIER_DECILES[tier]
    return rows_up_to_decile(row_count, max_decile) - rows_up_to_decile(
        row_count, min_decile - 1
    )


def decile_to_tier(decile: Column) -> Column:
    """Map a score decile to its tier label."""
    tiers = [
        tier
        for tier, (first, last) in reversed(TIER_DECILES.items())
        for _ in range(first, last + 1)
    ]
    return F.get(typed_literal(tiers, "array<string>"), (decile - 1).cast("int"))


def tier_rank(tier: Column) -> Column:
    """Map a tier label to its rank, from 4 (highest) to 1 (lowest). Returns null for unknown labels."""
    return F.nullifzero(
        F.array_position(typed_literal(TIERS[::-1], "array<string>"), tier)
    )


def is_known_tier(tier: Column) -> Column:
    """Check whether a string exactly matches a tier label."""
    return tier.isNotNull() & tier.isin(*TIERS)
