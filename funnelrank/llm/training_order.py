"""Sharded storage of token sequences, pre-shuffled into training order.

A keyed permutation assigns each sequence a global position (``slot``) without a sort or lookup table. Each shard stores
a range of slots as fixed-size records, so a trainer reads sequentially and can resume at any slot with a single seek.
"""

import json
import math
import os
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import require
from funnelrank.functions.numbers import floor_div, int_div
from funnelrank.llm.arrays import binary_array, xxhash64
from funnelrank.llm.frames import expand_struct, scratch_table, settle
from funnelrank.llm.packing import PackingSettings, pack_documents
from funnelrank.llm.shuffle import compute_bucket_offsets
from funnelrank.operators.joins import join_lookup
from funnelrank.sources import files
from funnelrank.sources.outputs import OutputFolder

MANIFEST_FILE = "manifest.json"
INDEX_DIR = "index"
FEISTEL_ROUNDS = 8
RECORDS_PER_READ = 1024


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)``, seeded by ``key``.

    A Feistel network permutes the integers below the next perfect square, treating each as a pair of digits. The rare
    out-of-range result is permuted again until it is in range (cycle walking; Black and Rogaway 2002).
    """

    size: int
    key: int

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def slot(self, index: Column) -> Column:
        """Return the permuted position of ``index``. Cycle walking is bounded by the number of out-of-range values."""

        def apply_round(value: Column, round_id: Column) -> Column:
            left = int_div(value, self._side)
            right = value % self._side
            round_hash = F.pmod(
                F.xxhash64(F.lit(self.key).cast("long"), round_id.cast("long"), right),
                F.lit(self._side),
            )
            return right * self._side + (left + round_hash) % self._side

        def permute(value: Column) -> Column:
            return F.aggregate(
                F.sequence(F.lit(0), F.lit(FEISTEL_ROUNDS - 1)), value, apply_round
            )

        def cycle_walk(start: Column) -> Column:
            steps = F.array_repeat(
                F.lit(0),
                F.when(start < self.size, 0).otherwise(self._side**2 - self.size),
            )
            return F.aggregate(
                steps,
                start,
                lambda acc, _: F.when(acc < self.size, acc).otherwise(permute(acc)),
            )

        return F.transform(F.array(permute(index.cast("long"))), cycle_walk)[0]

    def backward(self, slots: np.ndarray) -> np.ndarray:
        """Invert the permutation, returning the original index of each slot. Does not require Spark."""
        indices = slots.astype(np.int64)
        pending = np.arange(len(slots))
        while len(pending):
            left, right = np.divmod(indices[pending], self._side)
            for round_id in reversed(range(FEISTEL_ROUNDS)):
                round_hash = (
                    xxhash64(
                        np.full(len(left), self.key), np.full(len(left), round_id), left
                    )
                    % self._side
                )
                left, right = (right - round_hash) % self._side, left
            indices[pending] = left * self._side + right
            pending = pending[indices[pending] >= self.size]
        return indices


@dataclass(frozen=True)
class ShardFormat:
    """Shard layout: ``records_per_shard`` records of ``window`` unsigned little-endian ids, ``id_bytes`` bytes each."""

    window: int = 1024
    id_bytes: int = 2
    pad_id: int = 0
    records_per_shard: int = 16_384

    @property
    def stride(self) -> int:
        """The record size in bytes."""
        return self.window * self.id_bytes


@dataclass(frozen=True)
class TrainingOrder:
    """A folder of shards holding ``count`` sequences shuffled with seed ``key``. Readable without Spark."""

    folder: str
    count: int
    key: int
    format: ShardFormat

    @classmethod
    def open(cls, folder: str) -> "TrainingOrder":
        """Open a fully written folder. An incomplete one has no manifest and raises an error."""
        file_system, root = _resolve_filesystem(folder)
        with file_system.open_input_stream(f"{root}/{MANIFEST_FILE}") as stream:
            manifest = json.loads(stream.read())
        return cls(
            folder,
            manifest["count"],
            manifest["key"],
            ShardFormat(**manifest["format"]),
        )

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return math.ceil(self.count / self.format.records_per_shard)

    def read(
        self, start: int = 0, stop: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield slots in ``[start, stop)`` as ``(first_slot, ids)`` batches, with one row of token ids per slot."""
        file_system, root = _resolve_filesystem(self.folder)
        layout = self.format
        slot = start
        stop = self.count if stop is None else min(stop, self.count)
        while slot < stop:
            shard, record_offset = divmod(slot, layout.records_per_shard)
            shard_stop = min(stop, slot - record_offset + layout.records_per_shard)
            with file_system.open_input_file(f"{root}/{shard_name(shard)}") as stream:
                stream.seek(record_offset * layout.stride)
                while num_records := min(RECORDS_PER_READ, shard_stop - slot):
                    ids = np.frombuffer(
                        stream.read(num_records * layout.stride), f"<u{layout.id_bytes}"
                    )
                    yield slot, ids.reshape(num_records, layout.window)
                    slot += num_records


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def write_corpus(
    documents: DataFrame,
    folder: str | None = None,
    *,
    key: int = 0,
    layout: ShardFormat = ShardFormat(),
    tokenizer_file: str | None = None,
) -> TrainingOrder:
    """Tokenize the documents, pack them into fixed-length sequences and write those in training order.

    The index records the document ``pieces`` in each slot. Edge cases are handled as in ``pack_documents``.
    """
    settings = PackingSettings(
        windows=(layout.window,),
        tokens_per_rank=layout.window,
        id_bytes=layout.id_bytes,
    )
    with scratch_table(pack_documents(documents, settings, tokenizer_file)) as packed:
        joined = join_lookup(
            packed,
            compute_bucket_offsets(packed, "pool"),
            ["pool"],
            spread_by=["place"],
        )
        seq_num = (F.col("start") + F.col("place")).alias("sequence_number")
        return write_training_order(
            joined.select(seq_num, "n_tokens", "pieces", "ids"),
            folder,
            key=key,
            layout=layout,
        )


def write_training_order(
    sequences: DataFrame,
    folder: str | None = None,
    *,
    key: int = 0,
    layout: ShardFormat = ShardFormat(),
    waves: int = 4,
) -> TrainingOrder:
    """Write materialized sequences as shards, with a Parquet index of their ``slot`` and other columns.

    ``sequence_number`` must be consecutive from 0, and ``ids`` holds at most one window of token ids as bytes. Shorter
    sequences are padded, and a null becomes all padding. Empty input produces a manifest and no shards.

    Shards are written in up to ``waves`` batches, so shuffle files hold only one batch's tokens at a time. Each shard
    is renamed into place once complete, and an interrupted run resumes with the missing shards. Executors access the
    folder through PyArrow; it defaults to a new folder under ``spark.checkpoint.dir``.
    """
    require(
        min(layout.window, layout.records_per_shard, waves) >= 1,
        "window, shard size and waves must be positive",
    )
    spark, (count, fingerprint) = sequences.sparkSession, _validate_and_fingerprint(
        sequences, layout
    )
    out = OutputFolder(spark, folder)
    out.pin_settings(count, fingerprint, key, layout)
    order = TrainingOrder(out.root, count, key, layout)
    permutation = FeistelPermutation(count, key)
    with_slots = expand_struct(
        sequences, F.struct(permutation.slot(F.col("sequence_number")).alias("slot"))
    )
    # The explode stops the optimizer from inlining the permutation expression into every predicate on the slot.
    records = with_slots.select(F.explode(F.array("slot")).alias("slot"), "ids")
    records = records.select(
        floor_div(F.col("slot"), layout.records_per_shard).alias("shard"),
        "slot",
        _padded_record(layout),
    )
    existing_files = set(files.list_names(spark, out.root))
    batch_size = max(math.ceil(order.shards / waves), 1)
    for first_shard in range(0, order.shards, batch_size):
        shard_ids = range(first_shard, min(first_shard + batch_size, order.shards))
        if not existing_files.issuperset(map(shard_name, shard_ids)):
            _write_shard_batch(records, shard_ids, out.root)
    if not out.holds(INDEX_DIR):
        out.save(INDEX_DIR, with_slots.drop("ids"))
    files.write_text(
        spark,
        out.path(MANIFEST_FILE),
        json.dumps({"count": count, "key": key, "format": asdict(layout)}),
    )
    return order


def read_records(spark: SparkSession, order: TrainingOrder) -> DataFrame:
    """Read the ``slot`` and padded ``ids`` of every record from the shard files."""

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_size = order.format.records_per_shard
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            for slot, ids in order.read(shard * shard_size, (shard + 1) * shard_size):
                records = binary_array(
                    np.arange(len(ids) + 1) * order.format.window, ids.ravel()
                )
                yield pa.record_batch(
                    {"slot": slot + np.arange(len(ids)), "ids": records}
                )

    return spark.range(order.shards).mapInArrow(read_shards, "slot long, ids binary")


def read_index(spark: SparkSession, order: TrainingOrder) -> DataFrame:
    """Read the Parquet index that describes the sequence in each ``slot``."""
    return spark.read.parquet(f"{order.folder}/{INDEX_DIR}")


def _validate_and_fingerprint(
    sequences: DataFrame, layout: ShardFormat
) -> tuple[int, int]:
    """Validate the sequence numbers and lengths, and return the row count and a content fingerprint."""
    seq_num = F.col("sequence_number").cast("long")
    num_bytes = F.octet_length("ids")
    count, checksum, num_invalid, fingerprint = sequences.agg(
        F.count("*"),
        F.bit_xor(F.xxhash64(seq_num)),
        F.count_if((num_bytes > layout.stride) | (num_bytes % layout.id_bytes != 0)),
        F.bit_xor(F.xxhash64(seq_num, "ids")),
    ).first()
    (expected_checksum,) = (
        sequences.sparkSession.range(count).agg(F.bit_xor(F.xxhash64("id"))).first()
    )
    require(
        checksum == expected_checksum,
        "sequence_number must count the rows from 0, without gaps, repeats or nulls",
    )
    require(
        not num_invalid,
        f"{num_invalid} sequences are not up to {layout.window} ids of {layout.id_bytes} bytes",
    )
    return count, fingerprint


def _padded_record(layout: ShardFormat) -> Column:
    padding = F.lit(layout.pad_id.to_bytes(layout.id_bytes, "little"))
    return F.rpad(F.coalesce("ids", F.lit(b"")), layout.stride, padding).alias("record")


def _write_shard_batch(records: DataFrame, shard_ids: range, folder: str) -> None:
    """Repartition by shard so that each task streams one shard to a file in slot order."""

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(folder)
        rows = chain.from_iterable(
            zip(batch["shard"].to_pylist(), batch["record"].to_pylist())
            for batch in batches
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            # Each task attempt writes its own temp file, so a failed or speculative attempt cannot corrupt a shard.
            temp_path = f"{root}/.{shard_name(shard)}.{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as stream:
                stream.writelines(record for _, record in shard_rows)
            file_system.move(temp_path, f"{root}/{shard_name(shard)}")
            yield pa.record_batch({"shard": [shard]})

    shard = F.col("shard")
    partitioned = records.filter(
        shard.between(shard_ids[0], shard_ids[-1])
    ).repartitionById(len(shard_ids), (shard - shard_ids[0]).cast("int"))
    settle(
        partitioned.sortWithinPartitions("slot").mapInArrow(write_shards, "shard long")
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    uri = urlparse(folder)
    if uri.scheme in ("", "file"):
        return LocalFileSystem(), os.path.abspath(uri.path)
    return FileSystem.from_uri(folder)
