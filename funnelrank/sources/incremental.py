"""Incremental Parquet tables written in numbered batches, for merge and streaming jobs.

Each batch is written to its own folder and becomes visible only once it is committed. A job that fails midway
therefore leaves the table unchanged, and replaying a batch with the same ID is idempotent. Committed folders are
immutable. Each table supports one writer at a time.
"""

import json
import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelrank.session import materialize_and_measure, create_empty_df
from funnelrank.sources import files
from funnelrank.sources.outputs import OutputFolder, create_overwrite_writer
from funnelrank.sources.schemas import BOOLEAN, LONG, struct

Transform = Callable[[DataFrame], DataFrame]

MAX_PIECES_PER_PARTITION = 16
KEY_BUCKETS = 16


def key_bucket(*key: str, buckets: int = KEY_BUCKETS) -> Column:
    """Return the hash bucket of the key columns, for tables with no date to partition by."""
    return F.pmod(F.xxhash64(*key), F.lit(buckets))


def list_completed_batches(folder: OutputFolder, prefix: str = "batch") -> list[int]:
    """Return the sorted batch IDs of the committed ``<prefix>-<id>`` subfolders."""
    matches = (
        re.fullmatch(rf"{prefix}-(\d+)", name)
        for name in files.list_names(folder.spark, folder.root)
    )
    batch_ids = sorted(int(match[1]) for match in matches if match)
    # Batches are written sequentially, so only the latest can be incomplete.
    return (
        batch_ids
        if not batch_ids or folder.holds(f"{prefix}-{batch_ids[-1]}")
        else batch_ids[:-1]
    )


def _read_parquet_folders(
    folder: OutputFolder, schema: StructType, names: Sequence[str]
) -> DataFrame:
    if not names:
        return create_empty_df(folder.spark, schema)
    return folder.spark.read.schema(schema).parquet(
        *map(folder.path, names), recursiveFileLookup=True
    )


class BatchLog:
    """An append-only result table in ``folder``. Appends never read earlier batches."""

    def __init__(self, folder: OutputFolder, schema: StructType):
        self._folder, self._schema = folder, schema

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(list_completed_batches(self._folder), default=-1) + 1

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return _read_parquet_folders(
            self._folder,
            self._schema,
            [f"batch-{batch}" for batch in list_completed_batches(self._folder)],
        )

    def append(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` as a batch, unless that batch is already committed."""
        if not self._folder.holds(f"batch-{batch}"):
            self._folder.save(f"batch-{batch}", df.select(self._schema.names))


class PartitionedLog:
    """An append-only table in ``folder``, partitioned so that a batch reads only the partitions it affects.

    ``partition`` is an integer partition expression. Each batch adds a segment to its partitions, first compacting
    any that already has ``max_pieces`` segments by applying ``fold`` to its rows. A small manifest per batch lists
    the segments of every partition. This keeps the number of files a batch opens from growing with the history.
    """

    def __init__(
        self,
        folder: OutputFolder,
        schema: StructType,
        partition: Column,
        *,
        sort_by: Sequence[str] = (),
        fold: Transform = lambda df: df,
        max_pieces: int | None = None,
    ):
        self._folder = folder
        self._schema = schema
        self._partition = partition
        self._sort_by = sort_by
        self._fold = fold
        self._max_pieces = max_pieces or MAX_PIECES_PER_PARTITION
        self._batches = list_completed_batches(folder, "manifest")

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return self._batches[-1] + 1 if self._batches else 0

    def partitions(self) -> set[int]:
        """Return the IDs of the non-empty partitions."""
        return set(self._pieces())

    def locate(self, df: DataFrame) -> tuple[DataFrame, set[int]]:
        """Materialize ``df`` and return it with the IDs of the partitions its rows belong to."""
        materialized_df, metrics = materialize_and_measure(
            df, partitions=F.collect_set(self._partition)
        )
        return materialized_df, set(metrics["partitions"])

    def read(
        self, partitions: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) from the latest snapshot, or the one ``before`` a given batch."""
        segments = self._pieces(before)
        partition_ids = segments if partitions is None else segments.keys() & partitions
        names = [
            f"{segment}/part={part_id}"
            for part_id in sorted(partition_ids)
            for segment in segments[part_id]
        ]
        return _read_parquet_folders(self._folder, self._schema, names)

    def append(self, df: DataFrame, batch: int) -> DataFrame:
        """Write ``df`` as a batch, unless that batch is already committed, and read the batch back."""
        if batch >= self.next_batch():
            segments, affected = self._pieces(), self._write(df, f"batch-{batch}")
            if to_compact := {
                part_id
                for part_id in affected
                if len(segments.get(part_id, ())) >= self._max_pieces
            }:
                self._write(self._fold(self.read(to_compact)), f"compacted-{batch}")
                segments |= {part_id: [f"compacted-{batch}"] for part_id in to_compact}
            segments |= {
                part_id: [*segments.get(part_id, ()), f"batch-{batch}"]
                for part_id in affected
            }
            for name, text in (("pieces.json", json.dumps(segments)), ("_SUCCESS", "")):
                files.write_text(
                    self._folder.spark,
                    self._folder.path(f"manifest-{batch}/{name}"),
                    text,
                )
            self._batches.append(batch)
        return _read_parquet_folders(self._folder, self._schema, [f"batch-{batch}"])

    def _pieces(self, before: int | None = None) -> dict[int, list[str]]:
        latest = next(
            (
                batch
                for batch in reversed(self._batches)
                if before is None or batch < before
            ),
            None,
        )
        if latest is None:
            return {}
        manifest = json.loads(
            files.read_text(
                self._folder.spark, self._folder.path(f"manifest-{latest}/pieces.json")
            )
        )
        return {int(part_id): segments for part_id, segments in manifest.items()}

    def _write(self, df: DataFrame, name: str) -> list[int]:
        partitioned_df = df.select(
            *self._schema.names, self._partition.alias("part")
        ).hint("rebalance", "part")
        path = self._folder.path(name)
        create_overwrite_writer(
            partitioned_df.sortWithinPartitions("part", *self._sort_by)
        ).partitionBy("part").parquet(path)
        folders = (
            entry.partition("=") for entry in files.list_names(self._folder.spark, path)
        )
        return [int(part_id) for column, _, part_id in folders if column == "part"]


class KeyedTable:
    """A table in ``folder`` with one row per key, stored as a partitioned changelog.

    A merge reads only the partitions containing its keys and writes only the changed rows. ``partition`` must depend
    only on the key, and defaults to its hash bucket.
    """

    def __init__(
        self,
        folder: OutputFolder,
        schema: StructType,
        key: Sequence[str],
        partition: Column | None = None,
        max_pieces: int | None = None,
    ):
        self.key, self._columns = list(key), schema.names
        log_schema = StructType([*schema, *struct(_batch=LONG, _live=BOOLEAN)])
        partition = key_bucket(*key) if partition is None else partition
        self._log = PartitionedLog(
            folder,
            log_schema,
            partition,
            sort_by=key,
            fold=self._newest,
            max_pieces=max_pieces,
        )

    def next_batch(self) -> int:
        """Return the next batch ID, or 0 if the table has never been written."""
        return self._log.next_batch()

    def read(
        self,
        partitions: Collection[int] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions`` and to the key column values in ``matching``."""
        changelog = self._log.read(partitions)
        if matching is not None:
            changelog = changelog.join(matching, matching.columns, "left_semi")
        return self._newest(changelog).filter("_live").select(self._columns)

    def apply(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        batch: int | None = None,
    ) -> DataFrame:
        """Apply ``deletes`` and then ``upserts`` in one atomic commit, and return the upserted rows."""
        batch = self.next_batch() if batch is None else batch

        def to_changes(df: DataFrame, is_live: bool) -> DataFrame:
            return df.select(
                *self._columns,
                F.lit(batch).cast(LONG).alias("_batch"),
                F.lit(is_live).alias("_live"),
            )

        changes = (
            to_changes(upserts, True)
            if deletes is None
            else to_changes(upserts, True).union(to_changes(deletes, False))
        )
        return self._log.append(changes, batch).filter("_live").select(self._columns)

    def merge(
        self, df: DataFrame, combine: Transform, batch: int | None = None
    ) -> DataFrame:
        """Merge ``df`` (one row per non-null key) with existing rows using ``combine``; upsert and return the result."""
        df, partitions = self._log.locate(df)
        existing_df = self.read(partitions, matching=df.select(self.key))
        return self.apply(
            combine(df.unionByName(existing_df, allowMissingColumns=True)), batch=batch
        )

    def _newest(self, changelog: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(self.key).orderBy(
            F.desc("_batch"), F.desc("_live")
        )
        return (
            changelog.withColumn("_version", F.row_number().over(latest_first))
            .filter("_version = 1")
            .drop("_version")
        )
