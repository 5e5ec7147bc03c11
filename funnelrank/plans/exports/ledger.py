"""Jobs that use the upload log to track deliveries, deduplicate conversions and replay failed uploads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import ExportSettings
from funnelrank.functions.times import epoch_day, build_period_filters
from funnelrank.operators.conversions import accepted, classify_leads
from funnelrank.operators.ledger import (
    CONVERSION_KEY,
    combine_ledger_entries,
    build_ledger_entries,
    new_conversions,
    undelivered_conversions,
)
from funnelrank.plans.exports.feeds import CONVERSIONS
from funnelrank.session import materialize
from funnelrank.sources.incremental import KeyedTable
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.tables import read_table
from funnelrank.sources.upload_csv import write_upload_csv


def delivery_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = None,
    load_cuts: tuple[datetime, ...] = (datetime(2017, 5, 1),),
    output: str | None = None,
) -> DataFrame:
    """Upsert the upload log into a stored ledger with one row per conversion, and return the ledger.

    The full log, or the rows sent from ``since`` onward, is merged in batches split at ``load_cuts``. Merges are
    atomic, idempotent and order-independent, so an interrupted run can be safely restarted. The ledger is
    partitioned by conversion date, and each batch reads and writes only the partitions it affects.
    """
    uploads = read_table(spark, data_dir, "upload_log")
    batches = [
        build_ledger_entries(uploads.filter(period))
        for period in build_period_filters("sent_at", load_cuts, since)
    ]
    partition_day = epoch_day(F.col("conversion_time"))
    ledger = KeyedTable(
        OutputFolder(spark, output).child("ledger"),
        batches[0].schema,
        CONVERSION_KEY,
        partition_day,
    )
    for batch in batches:
        ledger.merge(batch, combine_ledger_entries)
    return ledger.read()


def dedupe_conversions(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = ExportSettings()
) -> DataFrame:
    """Deduplicate scored leads to one conversion per click, name and time, excluding those already delivered."""
    candidates = accepted(
        classify_leads(
            read_table(spark, data_dir, "scored_leads"), settings.minimum_tier
        )
    )
    return new_conversions(
        candidates, read_table(spark, data_dir, "upload_log"), settings
    )


def failed_upload_replay(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the upload file for conversions that were attempted but never delivered."""
    undelivered = materialize(
        undelivered_conversions(read_table(spark, data_dir, "upload_log"))
    )
    write_upload_csv(undelivered, OutputFolder(spark, output), CONVERSIONS)
    return undelivered
