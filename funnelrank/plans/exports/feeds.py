"""Jobs that build conversion feeds from raw sessions."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import (
    DEFAULT_WINDOW,
    EXPORT_MODEL,
    FULL_MODEL,
    LOOKBACK_DAYS,
    DateRange,
    ExportSettings,
    ScoreModel,
)
from funnelrank.functions.times import timestamp_in_range
from funnelrank.operators.activation import SEND, decide_outcomes
from funnelrank.operators.conversions import (
    TRANSFORMED,
    accepted,
    resolve_account_export_settings,
    classify_leads,
    build_conversion_columns,
    dead_letters,
    require_known_tiers,
    status_counts,
    to_conversions,
)
from funnelrank.operators.events import ad_clicks
from funnelrank.operators.joins import join_lookup
from funnelrank.operators.scoring import build_model_features, select_audience
from funnelrank.plans.scoring.snapshot import account_scores
from funnelrank.session import run_concurrently, materialize
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.schemas import LONG, VISITOR_ID_COLUMN, struct
from funnelrank.sources.tables import read_table, scan_sessions
from funnelrank.sources.upload_csv import (
    read_upload_csv,
    write_header_only,
    write_upload_csv,
)

logger = logging.getLogger(__name__)

CONVERSIONS = "conversions"
DEAD_LETTERS = "dead_letters"
COUNTS = "counts"


def write_feed(
    classified: DataFrame,
    columns: Sequence[Column],
    out: OutputFolder,
    by: Sequence[str] = (),
) -> DataFrame:
    """Write classified leads as upload files and dead letters, and return the saved status counts grouped by ``by``.

    The counts are written last, so they serve as the feed's completion marker.
    """
    run_concurrently(
        out.spark,
        lambda: write_upload_csv(
            accepted(classified).select(*columns, *by), out, CONVERSIONS, by
        ),
        lambda: out.save(DEAD_LETTERS, dead_letters(classified)),
    )
    return out.save_report(COUNTS, classified.groupBy(*by).agg(*status_counts()))


def export_leads(
    leads: DataFrame, settings: ExportSettings, out: OutputFolder
) -> DataFrame:
    """Write the feed for one batch of scored leads and return the conversions read back from the files."""
    classified = materialize(
        classify_leads(require_known_tiers(leads), settings.minimum_tier)
    )
    return export_classified(classified, settings, out)


def export_classified(
    classified: DataFrame, settings: ExportSettings, out: OutputFolder
) -> DataFrame:
    """Export already classified leads as in ``export_leads``. The input should be cheap to read multiple times."""
    columns = build_conversion_columns(
        settings.conversion_name, settings.currency, settings.multiplier
    )
    counts = write_feed(classified, columns, out)
    if logger.isEnabledFor(logging.INFO):
        logger.info("exported %s", counts.first().asDict())
    return read_upload_csv(out, CONVERSIONS)


def select_window_audience(
    spark: SparkSession,
    data_dir: str,
    window: DateRange,
    model: ScoreModel,
    settings: ExportSettings,
) -> DataFrame:
    """Return the leads in ``window`` at or above ``settings.minimum_tier``."""
    features = build_model_features(scan_sessions(spark, data_dir, window), model)
    return select_audience(features, model, settings.minimum_tier)


def daily_conversion_export(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    settings: ExportSettings = ExportSettings(),
    model: ScoreModel = EXPORT_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Run the daily export: select the high-intent audience from raw sessions and write validated conversions.

    Files, dead letters and counts are written to a folder named after the window's end date. Reruns overwrite it.
    """
    out = OutputFolder(spark, output).child(str(window.end))
    return export_leads(
        select_window_audience(spark, data_dir, window, model, settings), settings, out
    )


def account_conversion_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    defaults: ExportSettings = ExportSettings(),
    model: ScoreModel = FULL_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Score and export all accounts in one run, each with its own weights and export settings.

    Writes a partition of upload files for each account, plus a row of counts if it has leads. Accounts with invalid
    settings are skipped and listed in ``refused_accounts`` without blocking the others.
    """
    out = OutputFolder(spark, output)
    accounts = read_table(spark, data_dir, "ad_accounts")
    active_accounts = (
        scan_sessions(spark, data_dir, window).select("account_id").distinct()
    )
    settings = materialize(
        resolve_account_export_settings(
            accounts.join(active_accounts, "account_id", "full"), defaults
        )
    )
    out.save_report("refused_accounts", settings.filter(F.col("refusal").isNotNull()))

    valid_settings = settings.filter(F.col("refusal").isNull()).drop("refusal")
    leads = join_lookup(
        account_scores(spark, data_dir, window=window, model=model),
        valid_settings,
        ["account_id"],
        "inner",
    )
    columns = build_conversion_columns(
        F.col("conversion_action"),
        F.col("conversion_currency"),
        F.col("value_multiplier"),
    )
    counts = write_feed(
        materialize(classify_leads(leads, F.col("minimum_tier"))),
        columns,
        out,
        ["account_id"],
    )
    for account in valid_settings.join(
        counts.filter(F.col(TRANSFORMED) > 0), "account_id", "left_anti"
    ).toLocalIterator():
        write_header_only(out, f"{CONVERSIONS}/account_id={account['account_id']}")
    return read_upload_csv(out, CONVERSIONS, by=struct(account_id=LONG))


def production_conversion_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = datetime(2017, 5, 1, 4),
    window: DateRange = DEFAULT_WINDOW,
    settings: ExportSettings = ExportSettings(),
    model: ScoreModel = EXPORT_MODEL,
    lookback_days: int = LOOKBACK_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Write the production feed with real click IDs, suppressing buyers, stale visits and delivered conversions.

    Returns the outcome for every audience member. Also writes the suppressed rows and the counts per outcome.
    """
    events, native_conversions, uploads = (
        read_table(spark, data_dir, name)
        for name in ("tag_events", "native_conversions", "upload_log")
    )
    audience = select_window_audience(spark, data_dir, window, model, settings)
    purchases = native_conversions.filter(timestamp_in_range(window, "conversion_time"))
    decisions = materialize(
        decide_outcomes(
            audience,
            ad_clicks(events),
            purchases,
            uploads,
            run_at,
            settings,
            lookback_days,
        )
    )

    out = OutputFolder(spark, output)
    should_send = F.col("outcome") == SEND
    conversions = to_conversions(
        decisions,
        settings,
        keep=[VISITOR_ID_COLUMN, "outcome"],
        click_id=F.col("click_id"),
    )
    run_concurrently(
        spark,
        lambda: write_upload_csv(conversions.filter(should_send), out, CONVERSIONS),
        lambda: out.save("held_back", decisions.filter(~should_send)),
        lambda: out.save_report(COUNTS, decisions.groupBy("outcome").count()),
    )
    sent_columns = [
        F.when(should_send, F.col(name)).alias(name)
        for name in ("conversion_time", "conversion_value")
    ]
    return conversions.select(VISITOR_ID_COLUMN, "outcome", "click_id", *sent_columns)
