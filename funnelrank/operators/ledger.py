"""Track delivered and pending conversions using the upload log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.config import ExportSettings
from funnelrank.functions.text import synthetic_click_id
from funnelrank.functions.times import epoch_seconds, from_epoch_seconds, upload_time
from funnelrank.operators.conversions import to_conversions
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

# The ad platform deduplicates conversions on these columns.
CONVERSION_KEY = ("click_id", "conversion_name", "conversion_time")

DRY_RUN, UPLOAD = "dry-run", "upload"
UPLOADED, FAILED = "uploaded", "failed"

# Maps the ledger's first-delivery columns to their source columns in the upload log.
_DELIVERY_COLUMN_MAP = {
    "delivered_at": "sent_at",
    "delivered_upload_id": "upload_id",
    "delivered_value": "conversion_value",
}


def is_live_run() -> Column:
    """Return whether a log row was actually sent. Dry runs report success without sending."""
    return F.col("run_mode") == UPLOAD


def is_delivery() -> Column:
    """Return whether a log row was sent and accepted."""
    return is_live_run() & F.col("status").eqNullSafe(UPLOADED)


def delivered_conversions(uploads: DataFrame) -> DataFrame:
    """Return the distinct keys of delivered conversions."""
    return uploads.filter(is_delivery()).select(*CONVERSION_KEY).distinct()


def build_ledger_entries(uploads: DataFrame) -> DataFrame:
    """Build one ledger row per conversion attempted in ``uploads``, excluding dry runs."""
    attempts = uploads.filter(is_live_run()).select(
        *CONVERSION_KEY,
        F.col("sent_at").alias("first_sent_at"),
        F.col("sent_at").alias("last_sent_at"),
        is_delivery().alias("delivered"),
        *[F.col(source).alias(name) for name, source in _DELIVERY_COLUMN_MAP.items()],
    )
    return combine_ledger_entries(attempts)


def combine_ledger_entries(entries: DataFrame) -> DataFrame:
    """Merge ledger rows by conversion key. Only min and max are used, so row order and duplicates have no effect."""
    merged = entries.groupBy(*CONVERSION_KEY).agg(
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.max("delivered").alias("delivered"),
        F.min(F.when(F.col("delivered"), F.struct(*_DELIVERY_COLUMN_MAP))).alias(
            "first_delivery"
        ),
    )
    return merged.select("*", "first_delivery.*").drop("first_delivery")


def undelivered_conversions(uploads: DataFrame) -> DataFrame:
    """Return the latest attempt and failed upload count for each conversion that was sent but never accepted."""
    join_keys = ["click_id", "conversion_name", "second"]
    attempts = uploads.filter(is_live_run()).withColumn(
        "second", epoch_seconds(F.col("conversion_time"))
    )
    latest_attempt = F.max(
        F.struct("sent_at", "upload_id", "conversion_value", "conversion_currency")
    )
    failures_by_key = attempts.filter(~is_delivery()).groupBy(join_keys)
    failures = failures_by_key.agg(
        latest_attempt.alias("latest"),
        F.count_distinct("upload_id").alias("failed_uploads"),
    )
    return failures.join(
        attempts.filter(is_delivery()).select(join_keys).distinct(),
        join_keys,
        "left_anti",
    ).select(
        "click_id",
        "conversion_name",
        upload_time(F.col("second")).alias("conversion_time"),
        "latest.conversion_value",
        "latest.conversion_currency",
        "failed_uploads",
    )


def filter_undelivered_leads(
    leads: DataFrame, uploads: DataFrame, conversion_name: str
) -> DataFrame:
    """Return leads whose ``click_id`` and last visit time have not been delivered under ``conversion_name``."""
    join_keys = ["click_id", "conversion_time"]
    delivered = (
        uploads.filter(is_delivery() & (F.col("conversion_name") == conversion_name))
        .select(join_keys)
        .distinct()
    )
    leads_with_time = leads.withColumn(
        "conversion_time", from_epoch_seconds(F.col("last_visit_unixts"))
    )
    return leads_with_time.join(delivered, join_keys, "left_anti").select(leads.columns)


def new_conversions(
    valid_leads: DataFrame, uploads: DataFrame, settings: ExportSettings
) -> DataFrame:
    """Return deduplicated undelivered conversions, preferring the earliest run and batch, then the highest score."""
    preferred_lead = F.min(
        F.struct("run_at", "batch_id", -F.col("propensity_score"), "propensity_score")
    )
    leads_by_conversion = valid_leads.groupBy(
        synthetic_click_id(F.col(VISITOR_ID_COLUMN)).alias("click_id"),
        "last_visit_unixts",
    )
    deduplicated = leads_by_conversion.agg(
        *[preferred_lead[name].alias(name) for name in ("batch_id", "propensity_score")]
    )
    pending = filter_undelivered_leads(deduplicated, uploads, settings.conversion_name)
    return to_conversions(
        pending, settings, keep=["batch_id"], click_id=F.col("click_id")
    )
