"""Daily production pipeline: score the event export, check the holdout gate, upload conversions and log results."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelrank.config import (
    EXPORT_MODEL,
    LOOKBACK_DAYS,
    DailyRunTiming,
    DeliveryPolicy,
    ExportSettings,
    ScoreModel,
    require,
)
from funnelrank.functions.times import timestamp_in_range, utc_literal
from funnelrank.operators.activation import SEND, decide_outcomes, with_latest_account
from funnelrank.operators.conversions import to_conversions
from funnelrank.operators.delivery import (
    BATCH_CONVERSION_KEY,
    LOG_FIELDS,
    Sender,
    deliver_pending,
    delivery_outcomes,
    receipts_as_upload_log,
    refused_attempts,
    summarize_upload_runs,
)
from funnelrank.operators.event_sessions import aggregate_session_counts, event_products
from funnelrank.operators.events import ad_clicks
from funnelrank.operators.features import aggregate_visitor_features, aggregate_visits
from funnelrank.operators.ledger import DRY_RUN, FAILED, UPLOAD, UPLOADED
from funnelrank.operators.scoring import select_audience
from funnelrank.operators.validation import (
    MIN_LIFT,
    holdout_deciles,
    evaluate_lift_gate,
)
from funnelrank.plans.exports.exporter import UPLOAD_LOG_TABLE, get_receipt_log
from funnelrank.plans.exports.feeds import COUNTS
from funnelrank.session import run_concurrently, materialize
from funnelrank.sources.outputs import DatePartitionedTable, OutputFolder
from funnelrank.sources.schemas import (
    BOOLEAN,
    DATE,
    UPLOAD_LOG_SCHEMA,
    VISITOR_ID_COLUMN,
    struct,
)
from funnelrank.sources.tables import read_table

logger = logging.getLogger(__name__)

GATE = "gate"
DECISIONS = "decisions"
AUDIENCE = "audience"
PAUSED = "paused"

_RUN_LOG_SCHEMA = StructType([*UPLOAD_LOG_SCHEMA, *struct(run_date=DATE)])


def daily_production_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = date(2017, 5, 1),
    mode: str = DRY_RUN,
    sender: Sender | None = None,
    timing: DailyRunTiming = DailyRunTiming(),
    model: ScoreModel = EXPORT_MODEL,
    settings: ExportSettings = ExportSettings(),
    policy: DeliveryPolicy = DeliveryPolicy(),
    min_lift: float = MIN_LIFT,
    lookback_days: int = LOOKBACK_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Score the events in the run date's window, check the holdout gate, upload the feed and log the uploads.

    The window, holdout split and run time are all derived from ``run_date``. Returns every audience member with an
    ``outcome``: a suppression reason, ``paused`` if the gate failed, ``uploaded``, ``failed`` if the platform kept
    rejecting the upload, or ``send`` in a dry run (the default mode, which sends nothing).

    All runs share one ``output``. Each run writes its gate result, decisions, receipts and reports to its own
    folder, and adds to the upload log that later runs read. A restarted upload reuses its saved decisions and sends
    only conversions without a success receipt.
    """
    require(mode in (DRY_RUN, UPLOAD), f"mode must be {DRY_RUN!r} or {UPLOAD!r}")
    require(
        mode == DRY_RUN or None not in (sender, output),
        "an upload needs a sender, and an output for its receipts",
    )
    require(
        lookback_days >= 0 and min_lift >= 0,
        "lookback_days and min_lift must not be negative",
    )
    events, native_conversions, uploads = (
        read_table(spark, data_dir, name)
        for name in ("tag_events", "native_conversions", "upload_log")
    )
    window = timing.window(run_date)
    run_at = timing.run_at(run_date)
    out = OutputFolder(spark, output)
    run_folder = out.child(f"{mode}/{run_date}")
    upload_log = DatePartitionedTable(
        out.child(UPLOAD_LOG_TABLE), _RUN_LOG_SCHEMA, "run_date"
    )
    if mode == UPLOAD:
        run_folder.pin_settings(timing, model, settings, min_lift, lookback_days)

    def build_decisions(sessions: DataFrame) -> DataFrame:
        products = (
            event_products(events.filter(timestamp_in_range(window, "event_timestamp")))
            if model.uses_products
            else None
        )
        audience = select_audience(
            aggregate_visitor_features(aggregate_visits(sessions), products),
            model,
            settings.minimum_tier,
        )
        # Only runs within the lookback period before or after this run can have uploaded the same visits.
        lookback_uploads = upload_log.read_days(
            {
                day
                for day in upload_log.days()
                if abs((day - run_date).days) <= lookback_days + 1
            }
        )
        upload_history = uploads.union(lookback_uploads.drop("run_date"))
        purchases = native_conversions.filter(
            timestamp_in_range(window, "conversion_time")
        )
        decisions = decide_outcomes(
            audience,
            ad_clicks(events),
            purchases,
            upload_history,
            run_at,
            settings,
            lookback_days,
        )
        return with_latest_account(decisions, sessions)

    if mode == DRY_RUN or not run_folder.holds(DECISIONS):
        sessions = materialize(
            aggregate_session_counts(
                events.filter(timestamp_in_range(window, "event_timestamp"))
            )
        )
        decisions, deciles = run_concurrently(
            spark,
            lambda: build_decisions(sessions),
            lambda: holdout_deciles(sessions, timing.split(run_date)),
        )
        run_folder.save_report(GATE, evaluate_lift_gate(deciles, min_lift=min_lift))
        run_folder.save(DECISIONS, decisions)

    gate_passed = not run_folder.load_report(GATE, struct(pause=BOOLEAN)).first()[
        "pause"
    ]
    batch_columns = {
        "batch_id": F.lit(f"{run_date:%Y%m%d}").cast("long"),
        "run_at": utc_literal(run_at),
    }
    passthrough_columns = [VISITOR_ID_COLUMN, "outcome", "batch_id", *LOG_FIELDS.names]
    conversions = to_conversions(
        run_folder.load(DECISIONS).withColumns(batch_columns),
        settings,
        passthrough_columns,
        click_id=F.col("click_id"),
    )
    if not gate_passed:
        logger.warning("the holdout lift is below %s; nothing is sent", min_lift)
    elif mode == UPLOAD:
        eligible = conversions.filter(F.col("outcome") == SEND).drop(
            VISITOR_ID_COLUMN, "outcome"
        )
        try:
            deliver_pending(eligible, get_receipt_log(run_folder), sender, policy)
        finally:
            log_entries = receipts_as_upload_log(
                get_receipt_log(run_folder).read()
            ).select(*UPLOAD_LOG_SCHEMA.names)
            upload_log.replace(
                log_entries.withColumn("run_date", F.lit(run_date)), [run_date]
            )
    return _write_run_reports(run_folder, run_date, gate_passed, conversions)


def _write_run_reports(
    run_folder: OutputFolder, run_date: date, gate_passed: bool, conversions: DataFrame
) -> DataFrame:
    """Write the run's reports and its audience, with outcomes updated from the receipts."""
    receipts = get_receipt_log(run_folder).read()
    should_send = F.col("outcome") == SEND
    eligible = conversions.filter(should_send)
    delivery_results = eligible.join(
        delivery_outcomes(eligible, receipts), BATCH_CONVERSION_KEY
    )
    delivery_status = F.when(F.col("uploaded") > 0, UPLOADED).when(
        F.col("latest").isNotNull(), FAILED
    )
    reconciled = delivery_results.withColumn(
        "outcome", delivery_status.otherwise(SEND if gate_passed else PAUSED)
    ).select(conversions.columns)
    is_uploaded = F.col("outcome") == UPLOADED
    all_outcomes = reconciled.union(conversions.filter(~should_send)).select(
        F.lit(run_date).alias("run_date"),
        VISITOR_ID_COLUMN,
        F.lit(gate_passed).alias("gate_passed"),
        "outcome",
        "click_id",
        *[
            F.when(is_uploaded, F.col(name)).alias(name)
            for name in ("conversion_time", "conversion_value")
        ],
    )
    audience, *_ = run_concurrently(
        run_folder.spark,
        lambda: run_folder.save(AUDIENCE, all_outcomes),
        lambda: run_folder.save_report(
            "upload", summarize_upload_runs(receipts, by=())
        ),
        lambda: run_folder.save_report("refused_attempts", refused_attempts(receipts)),
    )
    run_folder.save_report(COUNTS, audience.groupBy("outcome").count())
    return audience
