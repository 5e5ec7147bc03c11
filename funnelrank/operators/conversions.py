"""Filtering and validating scored leads, and formatting them as offline conversions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.config import TIER_1, ExportSettings
from funnelrank.functions.numbers import is_finite, two_decimals
from funnelrank.functions.text import is_present, synthetic_click_id
from funnelrank.functions.tiers import is_known_tier, tier_rank
from funnelrank.functions.times import epoch_seconds, is_valid_upload_time, upload_time
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

# Lead processing statuses. Every lead gets exactly one, so their counts sum to the input count.
TRANSFORMED = "transformed"
SKIPPED = "skipped"
INVALID = "failed"
UNKNOWN_TIER = "unknown_tier"


def reject_reason() -> Column:
    """Return the first reason a lead cannot be uploaded, or null if it is valid."""
    score = F.col("propensity_score")
    return (
        F.when(~is_known_tier(F.col("activation_tier")), UNKNOWN_TIER)
        .when(~is_present(F.col(VISITOR_ID_COLUMN)), "missing_id")
        .when(score.isNull() | F.isnan(score), "invalid_score")
        .when(~score.between(0, 100), "score_out_of_range")
        .when(~is_valid_upload_time(F.col("last_visit_unixts")), "invalid_time")
    )


def validate_leads(leads: DataFrame) -> DataFrame:
    """Add ``reject_reason``. The last visit may be given as ``last_visit_unixts`` or ``last_visit_timestamp``."""
    if "last_visit_unixts" not in leads.columns:
        leads = leads.withColumn(
            "last_visit_unixts", epoch_seconds(F.col("last_visit_timestamp"))
        )
    return leads.withColumn("reject_reason", reject_reason())


def require_known_tiers(leads: DataFrame) -> DataFrame:
    """Fail at query execution time if a lead has an unknown tier, which suggests the scorer has changed."""
    tier = F.col("activation_tier")
    error = F.raise_error(F.format_string("unknown activation tier: %s", tier))
    return leads.withColumn(
        "activation_tier", F.when(is_known_tier(tier), tier).otherwise(error)
    )


def classify_leads(leads: DataFrame, minimum_tier: Column | str = TIER_1) -> DataFrame:
    """Add ``status`` and ``reject_reason``. A lead below the minimum tier is skipped even if it is malformed."""
    is_below_min_tier = tier_rank(F.col("activation_tier")) < tier_rank(
        F.lit(minimum_tier)
    )
    status = (
        F.when(is_below_min_tier, SKIPPED)
        .when(F.col("reject_reason").isNotNull(), INVALID)
        .otherwise(TRANSFORMED)
    )
    return validate_leads(leads).withColumn("status", status)


def accepted(classified_leads: DataFrame) -> DataFrame:
    """Return the classified leads accepted for export as conversions."""
    return classified_leads.filter(F.col("status") == TRANSFORMED).drop(
        "status", "reject_reason"
    )


def dead_letters(classified_leads: DataFrame) -> DataFrame:
    """Return the classified leads that failed validation, with their original columns and ``reject_reason``."""
    return classified_leads.filter(F.col("status") == INVALID).drop("status")


def status_counts() -> list[Column]:
    """Return aggregates that count classified leads: ``input``, ``transformed``, ``skipped`` and ``failed``."""
    counts = [
        F.count_if(F.col("status") == status).alias(status)
        for status in (TRANSFORMED, SKIPPED, INVALID)
    ]
    return [F.count("*").alias("input"), *counts]


def build_conversion_columns(
    conversion_name: Column | str,
    currency: Column | str,
    multiplier: Column | float,
    click_id: Column | None = None,
) -> list[Column]:
    """Build the five conversion columns for a valid lead, using a synthetic click id if ``click_id`` is omitted."""
    return [
        (
            synthetic_click_id(F.col(VISITOR_ID_COLUMN))
            if click_id is None
            else click_id
        ).alias("click_id"),
        F.lit(conversion_name).alias("conversion_name"),
        upload_time(F.col("last_visit_unixts")).alias("conversion_time"),
        two_decimals(F.col("propensity_score") * multiplier).alias("conversion_value"),
        F.lit(currency).alias("conversion_currency"),
    ]


def to_conversions(
    leads: DataFrame,
    settings: ExportSettings,
    keep: Sequence[Column | str] = (),
    click_id: Column | None = None,
) -> DataFrame:
    """Format valid leads as conversions, followed by the columns in ``keep``."""
    conversion_columns = build_conversion_columns(
        settings.conversion_name, settings.currency, settings.multiplier, click_id
    )
    return leads.select(*conversion_columns, *keep)


def resolve_account_export_settings(
    accounts: DataFrame, defaults: ExportSettings
) -> DataFrame:
    """Fill each account's missing export settings from ``defaults`` and add a ``refusal`` reason if invalid."""
    resolved = accounts.select(
        "account_id",
        F.coalesce("minimum_tier", F.lit(defaults.minimum_tier)).alias("minimum_tier"),
        F.coalesce("conversion_action", F.lit(defaults.conversion_name)).alias(
            "conversion_action"
        ),
        F.coalesce("conversion_currency", F.lit(defaults.currency)).alias(
            "conversion_currency"
        ),
        F.coalesce("value_multiplier", F.lit(defaults.multiplier)).alias(
            "value_multiplier"
        ),
    )
    is_unknown_tier = ~is_known_tier(F.col("minimum_tier"))
    is_invalid_multiplier = (F.col("value_multiplier") < 0) | ~is_finite(
        F.col("value_multiplier")
    )
    validation_error = F.when(is_unknown_tier, "unknown_minimum_tier").when(
        is_invalid_multiplier, "invalid_multiplier"
    )
    return resolved.withColumn("refusal", validation_error)
