"""Upload conversions to an ad platform from the executors, with retries and delivery receipts.

Spark may run a task twice, so delivery is at-least-once. This is safe because the platforms deduplicate on
click id, conversion name and time.
"""

import math
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from funnelrank.config import DeliveryPolicy
from funnelrank.functions.numbers import int_div, total
from funnelrank.functions.times import epoch_micros
from funnelrank.operators.conversions import (
    INVALID,
    SKIPPED,
    TRANSFORMED,
    UNKNOWN_TIER,
    status_counts,
)
from funnelrank.operators.ledger import FAILED, UPLOAD, UPLOADED
from funnelrank.operators.ranking import with_unique_row_id, with_positions
from funnelrank.session import materialize_and_measure
from funnelrank.sources.incremental import BatchLog
from funnelrank.sources.schemas import (
    LONG,
    STRING,
    TIMESTAMP,
    UPLOAD_LOG_SCHEMA,
    struct,
)
from funnelrank.sources.upload_csv import CONVERSION_COLUMNS

# Pickle this module by value so executors can run the retry loop without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUEST_KEY = ["batch_id", "request"]

# Identifies a conversion within a batch. Duplicate rows are preserved and sent once per occurrence.
BATCH_CONVERSION_KEY = ["batch_id", *CONVERSION_COLUMNS]

# Additional conversion metadata for the upload log. These fields are not passed to the sender.
LOG_FIELDS = struct(account_id=LONG, run_at=TIMESTAMP)

RECEIPT_SCHEMA = struct(
    run_number=LONG,
    batch_id=LONG,
    request=LONG,
    conversions=ArrayType(
        StructType([*struct(**dict.fromkeys(CONVERSION_COLUMNS, STRING)), *LOG_FIELDS])
    ),
    status=STRING,
    attempts=LONG,
    refusals=ArrayType(struct(attempt=LONG, error=STRING, wait_ms=LONG)),
    backoff_ms=LONG,
    started_at=TIMESTAMP,
    sent_at=TIMESTAMP,
)

# Lower bound for this library's upload ids, high enough to avoid collisions with other exporters' sequential ids.
FIRST_UPLOAD_ID = 2**62

_COPIES_PER_ROW = 4096


@dataclass(frozen=True)
class UploadRequest:
    """One attempt to upload chunk ``number`` of a batch. Each of ``rows`` is a dict of the five conversion fields."""

    batch_id: int
    number: int
    rows: list[dict[str, str]]
    attempt: int = 1


# A sender returns normally if the platform accepts the request and raises otherwise.
Sender = Callable[[UploadRequest], None]


def undelivered(conversions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return conversions without a successful receipt. For duplicate rows, exclude one per delivered copy."""
    successes = receipts.where(F.col("status") == UPLOADED).select(
        "batch_id", F.inline("conversions")
    )
    delivered = successes.groupBy(BATCH_CONVERSION_KEY).agg(
        F.count("*").alias("delivered")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(BATCH_CONVERSION_KEY).orderBy(LOG_FIELDS.names)
    )
    pending_count = F.col("owed")
    chunk_start = F.col("first")
    return (
        conversions.groupBy(*BATCH_CONVERSION_KEY, *LOG_FIELDS.names)
        .count()
        .join(delivered, BATCH_CONVERSION_KEY, "left")
        .withColumn("owed", F.least("count", running_count - F.zeroifnull("delivered")))
        .where(pending_count > 0)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), pending_count, F.lit(_COPIES_PER_ROW))),
        )
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    chunk_start,
                    F.least(chunk_start + _COPIES_PER_ROW - 1, pending_count),
                )
            ),
        )
        .select(conversions.columns)
    )


def build_upload_requests(conversions: DataFrame, policy: DeliveryPolicy) -> DataFrame:
    """Split each batch into requests of at most ``policy.request_rows`` rows."""
    sort_col, *tiebreakers = CONVERSION_COLUMNS
    numbered = with_positions(
        with_unique_row_id(conversions), sort_col, [*tiebreakers, "copy"], ["batch_id"]
    )
    requests = numbered.groupBy(
        "batch_id", int_div(F.col("position"), policy.request_rows).alias("request")
    )
    rows = F.collect_list(F.struct(*CONVERSION_COLUMNS, *LOG_FIELDS.names))
    return requests.agg(F.sort_array(rows).alias("conversions"))


def deliver_pending(
    conversions: DataFrame,
    receipts: BatchLog,
    sender: Sender,
    policy: DeliveryPolicy,
    sleep: Callable[[float], None] = time.sleep,
) -> None:
    """Send conversions without a successful receipt in a new run and append the resulting receipts.

    ``conversions`` must contain ``batch_id``, the five conversion columns and ``LOG_FIELDS``. Requests are sent in
    waves, with receipts persisted after each one to limit how much is resent after an interruption.
    """
    run_number = 1
    if receipts.next_batch():
        conversions = undelivered(conversions, receipts.read())
        run_number += receipts.read().agg(F.zeroifnull(F.max("run_number"))).first()[0]
    requests = build_upload_requests(conversions, policy).withColumn(
        "run_number", F.lit(run_number)
    )
    pending, metrics = materialize_and_measure(requests, requests=F.count("*"))
    num_waves = math.ceil(metrics["requests"] / policy.requests_per_wave)
    for wave in range(num_waves):
        wave_requests = pending.where(
            F.pmod(F.xxhash64(*REQUEST_KEY), num_waves) == wave
        )
        receipts.append(
            send_requests(wave_requests, sender, policy, sleep), receipts.next_batch()
        )


def send_requests(
    requests: DataFrame,
    sender: Sender,
    policy: DeliveryPolicy,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Return one receipt per request. Every evaluation sends the requests, so write the result once and read it back."""
    backoffs_ms = [
        policy.base_backoff_ms * 2**retry for retry in range(policy.max_retries)
    ]
    receipt_schema = to_arrow_schema(RECEIPT_SCHEMA)

    def send(row: dict) -> dict:
        payload = [
            {name: conversion[name] for name in CONVERSION_COLUMNS}
            for conversion in row["conversions"]
        ]
        return row | _send_with_retries(
            UploadRequest(row["batch_id"], row["request"], payload),
            sender,
            backoffs_ms,
            sleep,
        )

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [send(row) for row in batch.to_pylist()], receipt_schema
            )

    num_partitions = (
        policy.senders or requests.sparkSession.sparkContext.defaultParallelism
    )
    return requests.repartition(num_partitions, *REQUEST_KEY).mapInArrow(
        send_partition, RECEIPT_SCHEMA
    )


def _send_with_retries(
    request: UploadRequest,
    sender: Sender,
    backoffs_ms: list[int],
    sleep: Callable[[float], None],
) -> dict:
    started_at, failures = _utc_now(), []
    for attempt, wait_ms in enumerate([*backoffs_ms, 0], start=1):
        error = _try_send(sender, replace(request, attempt=attempt))
        if error is None:
            break
        failures.append({"attempt": attempt, "error": error, "wait_ms": wait_ms})
        if wait_ms:
            sleep(wait_ms / 1000)
    return {
        "status": UPLOADED if error is None else FAILED,
        "attempts": attempt,
        "refusals": failures,
        "backoff_ms": sum(failure["wait_ms"] for failure in failures),
        "started_at": started_at,
        "sent_at": _utc_now(),
    }


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _try_send(sender: Sender, request: UploadRequest) -> str | None:
    try:
        sender(request)
    except Exception as error:
        return str(error) or type(error).__name__
    return None


def count_batch_statuses(classified: DataFrame) -> DataFrame:
    """Count rows by status for each batch.

    An unknown tier marks the batch as ``aborted`` and zeroes its transformed, skipped and invalid counts.
    """
    aborted = F.bool_or(F.col("reject_reason").eqNullSafe(UNKNOWN_TIER))
    batches = classified.groupBy("batch_id").agg(
        *status_counts(), aborted.alias("aborted")
    )
    count_cols = (TRANSFORMED, SKIPPED, INVALID)
    return batches.withColumns(
        {
            name: F.when(F.col("aborted"), 0).otherwise(F.col(name))
            for name in count_cols
        }
    )


def delivery_outcomes(conversions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each distinct conversion with its row ``count``, ``uploaded`` count and ``latest`` run's retry stats."""
    grouped_receipts = receipts.select("*", F.inline("conversions")).groupBy(
        BATCH_CONVERSION_KEY
    )
    delivery_stats = grouped_receipts.agg(
        F.count_if(F.col("status") == UPLOADED).alias("uploaded"),
        F.max(F.struct("run_number", "attempts", "backoff_ms")).alias("latest"),
    )
    outcomes = (
        conversions.groupBy(BATCH_CONVERSION_KEY)
        .count()
        .join(delivery_stats, BATCH_CONVERSION_KEY, "left")
    )
    return outcomes.withColumn("uploaded", F.least("count", F.zeroifnull("uploaded")))


def reconcile_batches(
    batch_counts: DataFrame, conversions: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Reconcile each batch's current rows against the receipts, ignoring receipts for rows no longer in the batch."""
    outcomes_by_batch = delivery_outcomes(conversions, receipts).groupBy("batch_id")
    totals = outcomes_by_batch.agg(
        F.sum("uploaded").alias("uploaded"),
        F.sum(F.col("count") - F.col("uploaded")).alias("undelivered"),
        F.max("latest.attempts").alias("attempts"),
        F.max("latest.backoff_ms").alias("backoff_ms"),
    )
    aborted = F.col("aborted")
    status = (
        F.when(aborted, "aborted")
        .when(F.col("undelivered") > 0, FAILED)
        .when(F.col("uploaded") > 0, UPLOADED)
    )
    return batch_counts.join(totals, "batch_id", "left").select(
        "batch_id",
        status.otherwise("empty").alias("status"),
        F.col("input").alias("input_rows"),
        SKIPPED,
        F.col(INVALID).alias("invalid"),
        *[
            F.zeroifnull(name).alias(name)
            for name in ("uploaded", "undelivered", "attempts", "backoff_ms")
        ],
    )


def summarize_upload_runs(
    receipts: DataFrame, by: Sequence[str] = ("run_number",)
) -> DataFrame:
    """Summarize uploaded and failed conversions, failed attempts and duration per run."""
    row_counts = {
        status: F.when(F.col("status") == status, F.size("conversions"))
        for status in (UPLOADED, FAILED)
    }
    duration_micros = epoch_micros(F.max("sent_at")) - epoch_micros(F.min("started_at"))
    return receipts.groupBy(*by).agg(
        *[total(count).alias(status) for status, count in row_counts.items()],
        total(F.size("refusals")).alias("refused_attempts"),
        F.zeroifnull(int_div(duration_micros, 1000)).alias("duration_ms"),
    )


def refused_attempts(receipts: DataFrame) -> DataFrame:
    """Return one row per failed attempt, with its ``error`` and subsequent backoff delay."""
    return receipts.select("run_number", *REQUEST_KEY, F.inline("refusals"))


def receipts_as_upload_log(
    receipts: DataFrame, sent_at: Column | None = None
) -> DataFrame:
    """Convert receipts to upload log rows, keeping ``batch_id`` and ``run_number``, which identify an upload.

    The error comes from the last failed attempt, even if a retry succeeded. ``sent_at`` overrides the receipt
    timestamp so that a backfill can log uploads as of their ``run_at``.
    """
    log_cols = {
        "upload_id": FIRST_UPLOAD_ID
        + F.pmod(F.xxhash64("batch_id", "run_number"), F.lit(FIRST_UPLOAD_ID)),
        "sent_at": F.col("sent_at") if sent_at is None else sent_at,
        "run_mode": F.lit(UPLOAD),
        "conversion_time": F.col("conversion_time").cast(TIMESTAMP),
        "error_text": F.try_element_at("refusals.error", F.lit(-1)),
    }
    log_rows = receipts.select("*", F.inline("conversions")).withColumns(log_cols)
    return log_rows.select(*UPLOAD_LOG_SCHEMA.names, "batch_id", "run_number")
