"""Streaming file sources, micro-batch execution, and deduplication across batches."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelrank.operators.joins import null_safe_join
from funnelrank.session import create_empty_df
from funnelrank.sources import files
from funnelrank.sources.incremental import PartitionedLog
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.schemas import (
    BUILT_SESSIONS_SCHEMA,
    SESSIONS_SCHEMA,
    TABLE_SCHEMAS,
    validate_schema,
)


def read_stream(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``<data_dir>/<name>.parquet/`` using the declared schema."""
    source_dir = f"{data_dir}/{name}.parquet"
    if files.list_names(spark, source_dir):
        validate_schema(
            spark.read.parquet(source_dir, recursiveFileLookup=True).schema,
            TABLE_SCHEMAS[name],
            source_dir,
        )
    read_options = {"maxFilesPerTrigger": max_files} if max_files else {}
    schema = (
        BUILT_SESSIONS_SCHEMA
        if TABLE_SCHEMAS[name] == SESSIONS_SCHEMA
        else TABLE_SCHEMAS[name]
    )
    return (
        spark.readStream.schema(schema)
        .options(**read_options)
        .parquet(source_dir, recursiveFileLookup=True)
    )


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out: OutputFolder,
    trigger_interval: str | None = None,
) -> None:
    """Call ``process_batch`` with each new micro-batch and its ID, resuming from the checkpoint in ``out``."""

    def process_in_caller_session(batch_df: DataFrame, batch_id: int) -> None:
        # Each micro-batch is bound to the stream's private SparkSession. The union rebinds it to the caller's
        # session, so it uses that session's adaptive query execution and codegen cache.
        process_batch(
            create_empty_df(out.spark, batch_df.schema).union(batch_df), batch_id
        )

    writer = stream_df.writeStream.foreachBatch(process_in_caller_session).option(
        "checkpointLocation", out.path("checkpoint")
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


class DeduplicationStore:
    """Persistent state for deduplicating a stream by ``key``, with no limit on how late duplicates can arrive.

    Rows are partitioned by event ``day`` (days since the epoch). Duplicates share the same day, so each batch is
    compared only with the partitions it touches. A very late row adds one partition to the scan, not a date range.
    """

    def __init__(
        self,
        out: OutputFolder,
        name: str,
        schema: StructType,
        key: Sequence[str],
        day: Column,
    ):
        self._log = PartitionedLog(out.child(name), schema, day)
        self._key = key

    def earlier(self, batch_id: int, days: Collection[int]) -> DataFrame:
        """Return the rows stored for ``days`` by batches before ``batch_id``."""
        return self._log.read(days, before=batch_id)

    def admit(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, set[int]]:
        """Store rows with unseen keys and return them with the batch's days. ``batch_df`` must have unique keys."""
        batch_df, days = self._log.locate(batch_df)
        if not days:
            return batch_df.limit(0), days
        new_df = null_safe_join(
            batch_df, self.earlier(batch_id, days), self._key, "left_anti"
        )
        return self._log.append(new_df, batch_id), days
