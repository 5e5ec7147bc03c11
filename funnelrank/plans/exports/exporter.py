"""Conversion export jobs: lead validation, dry runs and uploads."""

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import (
    EXPORT_MODEL,
    DateRange,
    DeliveryPolicy,
    ExportSettings,
    require,
)
from funnelrank.functions.tiers import is_known_tier
from funnelrank.operators.activation import with_latest_account
from funnelrank.operators.conversions import (
    UNKNOWN_TIER,
    accepted,
    classify_leads,
    dead_letters,
    to_conversions,
    validate_leads,
)
from funnelrank.operators.delivery import (
    LOG_FIELDS,
    RECEIPT_SCHEMA,
    Sender,
    reconcile_batches,
    deliver_pending,
    receipts_as_upload_log,
    refused_attempts,
    summarize_upload_runs,
    count_batch_statuses,
)
from funnelrank.operators.joins import join_lookup
from funnelrank.operators.ledger import DRY_RUN, UPLOAD
from funnelrank.plans.exports.feeds import (
    DEAD_LETTERS,
    daily_conversion_export,
    export_classified,
    select_window_audience,
)
from funnelrank.session import run_concurrently, materialize
from funnelrank.sources.incremental import BatchLog
from funnelrank.sources.lead_files import scan_lead_files, store_typed_leads
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.schemas import (
    DOUBLE,
    LEAD_SCHEMA,
    SCORED_LEADS_SCHEMA,
    TIMESTAMP,
    VISITOR_ID_COLUMN,
    struct,
)
from funnelrank.sources.tables import read_catalog_table, read_table, scan_sessions

UPLOAD_LOG_TABLE = "upload_log.parquet"

# Exports accept any JSON number as the visit timestamp; fractional seconds are truncated during formatting.
EXPORTABLE_LEAD_SCHEMA = struct(
    **{field.name: field.dataType for field in LEAD_SCHEMA}
    | {"last_visit_unixts": DOUBLE}
)


def export_conversions(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = DRY_RUN,
    sender: Sender | None = None,
    window: DateRange | None = None,
    table: str | None = None,
    settings: ExportSettings = ExportSettings(),
    policy: DeliveryPolicy = DeliveryPolicy(),
    output: str | None = None,
) -> DataFrame:
    """Export conversions. Nothing is sent unless ``mode`` is ``upload`` and a ``sender`` is provided.

    If ``window`` is set, leads are scored from its sessions as a single batch, with its end date as the batch ID.
    Otherwise, a dry run reads the lead files and an upload reads the catalog ``table``, or ``scored_leads`` if unset.
    """
    require(mode in (DRY_RUN, UPLOAD), f"mode must be {DRY_RUN!r} or {UPLOAD!r}")
    require(
        table is None or (mode == UPLOAD and window is None),
        "a table is read only by an upload without a window",
    )
    if mode == DRY_RUN:
        if window:
            return daily_conversion_export(
                spark, data_dir, window=window, settings=settings, output=output
            )
        return conversion_csv_dry_run(spark, data_dir, settings=settings, output=output)

    require(
        sender is not None and output is not None,
        "an upload needs a sender, and an output for its receipts",
    )
    if window:
        audience = select_window_audience(
            spark, data_dir, window, EXPORT_MODEL, settings
        )
        batch_columns = {
            "batch_id": F.lit(f"{window.end:%Y%m%d}").cast("long"),
            "run_at": F.lit(None).cast(TIMESTAMP),
        }
        leads = materialize(
            with_latest_account(
                audience, scan_sessions(spark, data_dir, window)
            ).withColumns(batch_columns)
        )
    elif table:
        leads = read_catalog_table(spark, table, SCORED_LEADS_SCHEMA)
    else:
        leads = read_table(spark, data_dir, "scored_leads")
    return upload_batches(leads, sender, OutputFolder(spark, output), settings, policy)


def conversion_csv_dry_run(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ExportSettings = ExportSettings(),
    output: str | None = None,
) -> DataFrame:
    """Convert JSON files of scored visitors to the upload CSV without sending it.

    Each file is a batch. Files that are unreadable or contain an unknown tier are skipped and listed in
    ``aborted_files``. Use JSON Lines files (``*.jsonl``) for large inputs, since they can be split across tasks.
    """
    out = OutputFolder(spark, output)
    raw_records = scan_lead_files(spark, data_dir, lines=True)
    leads = store_typed_leads(raw_records, EXPORTABLE_LEAD_SCHEMA)
    abort_reason = F.coalesce(
        "problem", F.when(~is_known_tier(F.col("activation_tier")), UNKNOWN_TIER)
    )
    invalid_files = (
        leads.filter(abort_reason.isNotNull())
        .groupBy("file_name")
        .agg(F.min(abort_reason).alias("reason"))
    )
    aborted_files = out.save_report("aborted_files", invalid_files).select("file_name")
    valid_file_leads = leads.drop("problem").join(
        aborted_files, "file_name", "left_anti"
    )
    return export_classified(
        classify_leads(valid_file_leads, settings.minimum_tier), settings, out
    )


def upload_batches(
    leads: DataFrame,
    sender: Sender,
    out: OutputFolder,
    settings: ExportSettings = ExportSettings(),
    policy: DeliveryPolicy = DeliveryPolicy(),
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Upload each batch's valid leads through ``sender`` and reconcile the batches against the receipts.

    A batch is aborted if it contains an unknown tier and fails if the platform keeps rejecting it; other batches
    continue in both cases. A rerun with the same ``out`` sends only conversions without a success receipt, even if
    their batches have changed.
    """
    out.pin_settings(settings)
    classified = classify_leads(leads, settings.minimum_tier)
    batch_counts = materialize(count_batch_statuses(classified))
    active_leads = join_lookup(
        classified,
        batch_counts.filter("aborted").select("batch_id"),
        ["batch_id"],
        "left_anti",
    )
    conversions = to_conversions(
        accepted(active_leads), settings, keep=["batch_id", *LOG_FIELDS.names]
    )
    run_concurrently(
        out.spark,
        lambda: deliver_pending(
            conversions, get_receipt_log(out), sender, policy, sleep
        ),
        lambda: out.save(DEAD_LETTERS, dead_letters(active_leads)),
    )
    return reconcile_batches(batch_counts, conversions, get_receipt_log(out).read())


def get_receipt_log(out: OutputFolder) -> BatchLog:
    """Return the log of upload receipts stored under ``out``."""
    return BatchLog(out.child("receipts"), RECEIPT_SCHEMA)


def write_upload_log(
    receipts: DataFrame, out: OutputFolder, sent_at: Column | None = None
) -> DataFrame:
    """Write receipts as an upload log, along with the ``upload_runs`` and ``refused_attempts`` reports."""
    upload_log, *_ = run_concurrently(
        out.spark,
        lambda: out.save(UPLOAD_LOG_TABLE, receipts_as_upload_log(receipts, sent_at)),
        lambda: out.save_report("upload_runs", summarize_upload_runs(receipts)),
        lambda: out.save_report("refused_attempts", refused_attempts(receipts)),
    )
    return upload_log


def log_upload_receipts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build an upload log from receipts for the ledger, replay and monitoring jobs.

    ``data_dir`` is the uploads' output folder and the default destination for the log. The log is fully rebuilt
    from all receipts, so reruns do not add duplicates.
    """
    upload_folder = OutputFolder(spark, data_dir)
    return write_upload_log(
        get_receipt_log(upload_folder).read(),
        OutputFolder(spark, output) if output else upload_folder,
    )


def lead_batch_accounting(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = ExportSettings()
) -> DataFrame:
    """Count the leads an export would transform, skip and fail per batch, and flag batches it would abort."""
    return count_batch_statuses(
        classify_leads(
            read_table(spark, data_dir, "scored_leads"), settings.minimum_tier
        )
    )


def lead_dead_letters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate scored leads across all tiers and write each invalid row in full with its first rejection reason."""
    rejected = validate_leads(read_table(spark, data_dir, "scored_leads")).filter(
        F.col("reject_reason").isNotNull()
    )
    dead_letters = OutputFolder(spark, output).save(DEAD_LETTERS, rejected)
    validated_columns = (
        VISITOR_ID_COLUMN,
        "propensity_score",
        "activation_tier",
        "last_visit_unixts",
    )
    return dead_letters.select("batch_id", *validated_columns, "reject_reason")
