"""Read daily shard files and load them into date-partitioned tables."""

import re
from contextlib import suppress
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelrank.config import DateRange
from funnelrank.session import run_concurrently, create_empty_df
from funnelrank.sources import files
from funnelrank.sources.outputs import DatePartitionedTable
from funnelrank.sources.schemas import SESSIONS_SCHEMA, validate_schema

SHARD_NAME_PATTERN = re.compile(r"(?![._]).*?(\d{8})(\.parquet)?")


def find_shards(
    spark: SparkSession, input_dir: str, days: DateRange
) -> dict[str, date]:
    """Return a path-to-date mapping of the shards in ``input_dir`` whose ``YYYYMMDD`` suffix falls within ``days``."""
    shards = {}
    for match in filter(
        None, map(SHARD_NAME_PATTERN.fullmatch, files.list_names(spark, input_dir))
    ):
        with suppress(ValueError):
            shards[f"{input_dir}/{match[0]}"] = datetime.strptime(
                match[1], "%Y%m%d"
            ).date()
    return {path: day for path, day in shards.items() if day in days}


def read_shards(
    spark: SparkSession,
    input_dir: str,
    days: DateRange,
    schema: StructType,
    date_column: str,
    date_expr: Column,
) -> tuple[DataFrame, set[date]]:
    """Return the rows of the shards in ``days``, with ``date_expr`` as ``date_column``, and the set of shard dates.

    Shards outside ``days`` are never opened; the rest have their schemas validated eagerly. A row whose date is not
    among the shard dates fails the query that reads it, because it would overwrite an unrelated partition.
    """
    shards = find_shards(spark, input_dir, days)
    run_concurrently(
        spark,
        *[partial(_validate_shard_schema, spark, path, schema) for path in shards],
    )
    shard_dates = set(shards.values())
    date_error = F.raise_error(
        F.format_string(
            "a shard holds a row of the undelivered day %s", date_expr.cast("string")
        )
    )
    df = (
        spark.read.schema(schema).parquet(*shards)
        if shards
        else create_empty_df(spark, schema)
    )
    return (
        df.withColumn(
            date_column,
            F.when(date_expr.isin(sorted(shard_dates)), date_expr).otherwise(
                date_error
            ),
        ),
        shard_dates,
    )


def load_shards(input_dir: str, table: DatePartitionedTable, days: DateRange) -> None:
    """Load the session shards in ``days`` into ``table``, overwriting the partitions for their dates."""
    sessions, shard_dates = read_shards(
        table.spark,
        input_dir,
        days,
        SESSIONS_SCHEMA,
        "session_date",
        F.col("session_date"),
    )
    if shard_dates:
        table.replace(sessions, shard_dates)


def _validate_shard_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    validate_schema(spark.read.parquet(path).schema, schema, path)
