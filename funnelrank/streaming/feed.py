"""A stream from scored leads to upload files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelrank.config import ExportSettings
from funnelrank.functions.numbers import floor_div
from funnelrank.functions.times import SECONDS_PER_DAY
from funnelrank.operators.conversions import (
    accepted,
    classify_leads,
    dead_letters,
    to_conversions,
)
from funnelrank.session import run_concurrently
from funnelrank.sources.incremental import BatchLog, list_completed_batches
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.schemas import DOUBLE, LONG, STRING, VISITOR_ID_COLUMN, struct
from funnelrank.sources.upload_csv import read_upload_csv, write_upload_csv
from funnelrank.streaming.runner import DeduplicationStore, run_batches

_EMITTED_SCHEMA = struct(
    fullvisitorid=STRING, last_visit_unixts=LONG, propensity_score=DOUBLE
)


def update_conversion_feed(
    leads: DataFrame,
    out: OutputFolder,
    settings: ExportSettings = ExportSettings(),
    every: str | None = None,
) -> DataFrame:
    """Write each batch's new conversions as a folder of upload files, and return everything written so far.

    A conversion is written once, by the first batch that holds it and at its highest score there. Leads are checked
    one by one, so an unknown tier is a dead letter like any other invalid row and does not stop the stream.
    """
    out.pin_settings(settings)
    classified = classify_leads(leads, settings.minimum_tier)
    visit_day = floor_div(F.col("last_visit_unixts"), SECONDS_PER_DAY)
    emitted = DeduplicationStore(
        out,
        "emitted",
        _EMITTED_SCHEMA,
        [VISITOR_ID_COLUMN, "last_visit_unixts"],
        visit_day,
    )
    rejected = BatchLog(out.child("dead_letters"), dead_letters(classified).schema)
    feed = out.child("conversions")

    def emit(rows: DataFrame, batch: int) -> None:
        candidates = accepted(rows).groupBy(VISITOR_ID_COLUMN, "last_visit_unixts")
        new, days = emitted.admit(
            candidates.agg(F.max("propensity_score").alias("propensity_score")), batch
        )
        if days and not feed.holds(f"batch-{batch}"):
            write_upload_csv(to_conversions(new, settings), feed, f"batch-{batch}")

    def handle(rows: DataFrame, batch: int) -> None:
        run_concurrently(
            out.spark,
            lambda: emit(rows, batch),
            lambda: rejected.append(dead_letters(rows), batch),
        )

    run_batches(classified, handle, out, every)
    return read_upload_csv(
        feed, *(f"batch-{batch}" for batch in list_completed_batches(feed))
    )
