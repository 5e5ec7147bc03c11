"""Readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelrank.config import TIER_1, DateRange
from funnelrank.functions.times import timestamp_in_range, date_in_range
from funnelrank.sources.schemas import (
    BUILT_SESSIONS_SCHEMA,
    HITS_BEFORE_COLUMN,
    SESSIONS_SCHEMA,
    TABLE_SCHEMAS,
    validate_schema,
)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet data with the given schema, failing fast on missing or incompatible columns."""
    df = spark.read.parquet(path)
    if schema == SESSIONS_SCHEMA and HITS_BEFORE_COLUMN in df.columns:
        schema = BUILT_SESSIONS_SCHEMA
    validate_schema(df.schema, schema, path)
    return df if df.schema == schema else spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``<data_dir>/<name>.parquet``, a file or a partitioned folder."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def read_catalog_table(
    spark: SparkSession, table: str, schema: StructType
) -> DataFrame:
    """Read the columns in ``schema`` from a table or view in the session's catalog."""
    df = spark.table(table)
    validate_schema(df.schema, schema, table)
    return df.to(schema)


def scan_sessions(
    spark: SparkSession, data_dir: str, days: DateRange | None = None
) -> DataFrame:
    """Read the session export, optionally filtered to ``days``."""
    sessions = read_table(spark, data_dir, "web_sessions")
    return sessions if days is None else sessions.filter(date_in_range(days))


def scan_events(
    spark: SparkSession, data_dir: str, days: DateRange | None = None
) -> DataFrame:
    """Read the event export, optionally filtered to ``days`` by event time rather than arrival time."""
    events = read_table(spark, data_dir, "tag_events")
    return (
        events
        if days is None
        else events.filter(timestamp_in_range(days, "event_timestamp"))
    )


def scan_top_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scored leads in the top activation tier."""
    return read_table(spark, data_dir, "scored_leads").filter(
        F.col("activation_tier") == TIER_1
    )
