"""Output folders and tables for job results."""

import copy
import hashlib
import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelrank.config import DateRange, require
from funnelrank.functions.times import date_in_range
from funnelrank.session import new_temp_path, create_empty_df
from funnelrank.sources import files

logger = logging.getLogger(__name__)

OUTPUT_MARKER = "_FUNNELRANK_OUTPUT"


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that does a full overwrite and writes a ``_SUCCESS`` marker, regardless of cluster defaults."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.mode("overwrite").options(**options)


class OutputFolder:
    """The output folder of one or more jobs, with each result in a subfolder with a fixed name.

    A rerun overwrites those subfolders. To avoid overwriting unrelated data, ``root`` must be new, empty,
    or marked as an output folder by an earlier job. If ``root`` is omitted, a new folder under
    ``spark.checkpoint.dir`` is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_temp_path(spark, "output")
        entries = files.list_names(spark, self.root)
        if OUTPUT_MARKER not in entries:
            require(
                not entries,
                f"{self.root} holds files that no job of this library wrote; use a new folder",
            )
            files.write_text(spark, self.path(OUTPUT_MARKER), "")

    def path(self, name: str) -> str:
        """Return the path of the result ``name``."""
        return f"{self.root}/{name}"

    def child(self, name: str) -> "OutputFolder":
        """Return a subfolder, e.g. for one day's results or one table's batches."""
        subfolder = copy.copy(self)
        subfolder.root = self.path(name)
        return subfolder

    def holds(self, name: str) -> bool:
        """Return whether the result ``name`` is complete. Spark writes ``_SUCCESS`` only after the last data file."""
        return files.exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back."""
        return self._store(name, df, "parquet", partition_by)

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a human-readable report as JSON Lines and read it back."""
        return self._store(name, df, "json", ())

    def load(self, name: str) -> DataFrame:
        """Read a previously saved Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def load_report(self, name: str, schema: StructType) -> DataFrame:
        """Read the columns in ``schema`` from a previously saved report."""
        return self.spark.read.json(self.path(name), schema)

    def pin_settings(self, *settings: object) -> None:
        """Record the settings of a resumable job, and fail if it is resumed with different ones."""
        serialized = "\n".join(map(repr, settings))
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        folder = self.path("settings")
        saved_digests = files.list_names(self.spark, folder)
        require(
            saved_digests in ([], [digest]),
            f"{self.root} holds a run with other settings; use a new folder",
        )
        if not saved_digests:
            files.write_text(self.spark, f"{folder}/{digest}", serialized)

    def _store(
        self, name: str, df: DataFrame, file_format: str, partition_by: Sequence[str]
    ) -> DataFrame:
        path = self.path(name)
        writer = create_overwrite_writer(df).option("ignoreNullFields", "false")
        writer.save(path, format=file_format, partitionBy=list(partition_by) or None)
        logger.info("wrote %s", path)
        saved_df = self.spark.read.load(path, format=file_format, schema=df.schema)
        return saved_df.select(df.columns) if partition_by else saved_df


class DatePartitionedTable:
    """A Parquet table in ``folder`` that is partitioned by ``date_column`` and overwritten per partition."""

    def __init__(self, folder: OutputFolder, schema: StructType, date_column: str):
        self.spark = folder.spark
        self._path = folder.root
        self._schema = schema
        self._column = date_column

    def days(self) -> set[date]:
        """Return the dates of the existing partitions."""
        folders = (
            name.partition("=") for name in files.list_names(self.spark, self._path)
        )
        return {
            date.fromisoformat(day)
            for column, _, day in folders
            if column == self._column
        }

    def read(self, days: DateRange) -> DataFrame:
        """Read the rows in a date range, with columns in schema order."""
        if not files.exists(self.spark, self._path):
            return create_empty_df(self.spark, self._schema)
        df = self.spark.read.schema(self._schema).parquet(self._path)
        return df.filter(date_in_range(days, self._column)).select(self._schema.names)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the partitions for the given dates without listing files in other partitions."""
        folders = [
            f"{self._path}/{self._column}={day}"
            for day in sorted(self.days().intersection(days))
        ]
        if not folders:
            return create_empty_df(self.spark, self._schema)
        df = (
            self.spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*folders)
        )
        return df.select(self._schema.names)

    def replace(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df``, leaving other partitions unchanged.

        Dynamic overwrite only affects partitions that receive rows, so those that receive none are cleared explicitly.
        """
        existing_days = self.days().intersection(days)
        observation = Observation()
        writer = create_overwrite_writer(
            df.observe(observation, F.collect_set(self._column).alias("days"))
        )
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            self._column
        ).parquet(self._path)
        for day in existing_days.difference(observation.get["days"]):
            create_overwrite_writer(df.drop(self._column).limit(0)).parquet(
                f"{self._path}/{self._column}={day}"
            )
        logger.info("replaced %d days of %s", len(days), self._path)
