"""Small spine DataFrames that ensure a report has a row for every expected key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import DateRange
from funnelrank.functions.times import explode_date_range


def labels(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per label."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def create_date_df(
    spark: SparkSession, column: str, date_range: DateRange
) -> DataFrame:
    """Create a date spine with one row per day in ``date_range``."""
    return spark.range(1, numPartitions=1).select(
        explode_date_range(date_range).alias(column)
    )
