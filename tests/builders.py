"""Builders for test input rows and tables. All IDs, addresses and values are synthetic."""

import calendar
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from funnelrank.config import TIER_1, ExportSettings
from funnelrank.sources.schemas import TABLE_SCHEMAS

DAY = date(2017, 4, 10)
NOON = datetime(2017, 4, 10, 12)


def to_epoch_seconds(timestamp: date) -> int:
    return calendar.timegm(timestamp.timetuple())


def hit(action: str | None, *skus: str | None) -> dict:
    return {
        "ecommerceaction": {"action_type": action},
        "product": [{"productsku": sku} for sku in skus],
    }


def session(
    visitor_id: str | None,
    visit_id: int | None = 1,
    hits: Sequence[dict] = (),
    day: date = DAY,
    account: int = 1,
    **totals,
) -> dict:
    return {
        "fullvisitorid": visitor_id,
        "visitid": visit_id,
        "visitstarttime": to_epoch_seconds(day),
        "session_date": day,
        "account_id": account,
        "totals": totals,
        "hits": list(hits),
        "exported_at": datetime(day.year, day.month, day.day, 8) + timedelta(1),
    }


def event(
    visitor_id: str | None,
    name: str = "page_view",
    at: datetime = NOON,
    account: int = 1,
    **params,
) -> dict:
    typed_params = {
        key: {"int_value" if isinstance(value, int) else "string_value": value}
        for key, value in params.items()
    }
    return {
        "user_pseudo_id": visitor_id,
        "account_id": account,
        "event_timestamp": at,
        "event_name": name,
        "event_params": [
            {"key": key, "value": value} for key, value in typed_params.items()
        ],
        "received_at": at + timedelta(seconds=5),
    }


def lead(
    visitor_id: str | None = "0042",
    score: float | None = 61.3,
    tier: str = TIER_1,
    **overrides,
) -> dict:
    return {
        "batch_id": 1,
        "account_id": 1,
        "run_at": NOON + timedelta(hours=16),
        "fullvisitorid": visitor_id,
        "propensity_score": score,
        "activation_tier": tier,
        "last_visit_unixts": to_epoch_seconds(NOON),
    } | overrides


def make_purchase(purchase_id: int, at: datetime = NOON, **overrides) -> dict:
    return {
        "conversion_id": purchase_id,
        "account_id": 1,
        "conversion_name": "Purchase",
        "conversion_time": at,
    } | overrides


def upload(click_id: str, at: datetime = NOON, **overrides) -> dict:
    return {
        "upload_id": 1,
        "account_id": 1,
        "sent_at": at + timedelta(hours=16),
        "run_mode": "upload",
        "click_id": click_id,
        "conversion_name": ExportSettings().conversion_name,
        "conversion_time": at,
        "conversion_value": "10.00",
        "conversion_currency": "USD",
        "status": "uploaded",
        "attempts": 1,
    } | overrides


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted fields are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write input tables to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def write_stream_files(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Add one Parquet file to each table's streaming source directory and return ``data_dir``."""
    for table_name, rows in tables.items():
        source_dir = data_dir / f"{table_name}.parquet"
        source_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
    return str(data_dir)
