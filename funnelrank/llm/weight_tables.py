"""Text scoring against a weight table that grows with the corpus.

The most frequent entries, up to a fixed limit, are broadcast as sorted arrays and serve nearly all lookups. Misses
are joined to the remaining entries. This uses every entry, bounds the broadcast size and keeps hot keys out of the
join, where they would cause skew.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.llm.arrays import gather, list_array, sizes_to_offsets, segment_sum
from funnelrank.llm.blocks import BLOCK_BYTES, TextBlock, map_texts
from funnelrank.llm.frames import settle, broadcast_model

# 40 MB at 20 bytes per entry.
MAX_BROADCAST_ENTRIES = 2**21


class SortedHashArrays(NamedTuple):
    """A lookup table from 64-bit hashes to weights, sorted by ``keys``.

    The hash space is split into as many equal-width buckets as there are keys. Hashes are uniform, so each bucket
    holds about one key. ``starts`` stores each bucket's offset, from which a lookup takes one or two probes.
    """

    keys: np.ndarray
    weights: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray) -> "SortedHashArrays":
        """Build a table from distinct keys, which need not be sorted."""
        starts = sizes_to_offsets(
            np.bincount(_range_partition_ids(keys, len(keys)))
        ).astype(np.int32)
        order = np.argsort(keys)
        return cls(keys[order], weights[order], starts)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's weight (0 if missing) and a mask of the keys that were found."""
        if not len(self.keys):
            return np.zeros(keys.shape, self.weights.dtype), np.zeros(keys.shape, bool)
        search_keys = np.minimum(keys.ravel(), self.keys[-1])
        positions = gather(
            self.starts, _range_partition_ids(search_keys, len(self.keys))
        ).astype(np.int64)
        pending = np.flatnonzero(gather(self.keys, positions) < search_keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[
                gather(self.keys, positions[pending]) < search_keys[pending]
            ]
        positions = positions.reshape(keys.shape)
        found = gather(self.keys, positions) == keys
        return gather(self.weights, positions) * found, found


def _range_partition_ids(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign each key to one of ``num_partitions`` equal-width ranges of the signed 64-bit integers."""
    return ((keys >> 32) + 2**31) * num_partitions >> 32


class Lookups(NamedTuple):
    """The lookup keys of a block. Each token indexes a row of ``keys``; text ``i`` starts at token ``offsets[i]``."""

    keys: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray


def sum_weights(
    documents: DataFrame,
    table: DataFrame,
    build_lookups: Callable[..., Lookups],
    *inputs: Column,
    carry: Sequence[Column | str],
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``carry`` columns, ``n_tokens``, matched key count ``n_found`` and ``total`` weight.

    ``table`` must be materialized and have a unique ``key``, a ``weight`` and a frequency column ``seen``.
    ``build_lookups(block, *inputs)`` returns the keys to look up for each text.
    """
    frequent, rare = split_by_frequency(table, max_broadcast_entries)
    weights_broadcast = broadcast_model(
        documents.sparkSession, _collect_weights(frequent)
    )
    has_rare = rare is not None
    pa.default_memory_pool().release_unused()

    def look_up_weights(block: TextBlock, *input_arrays: pa.Array) -> tuple:
        keys, tokens, offsets = build_lookups(block, *input_arrays)
        weights, found = weights_broadcast.value.find(keys)
        needs_join = ~found & has_rare
        miss_indices = np.flatnonzero(gather(needs_join.any(axis=1), tokens))
        row, column = np.nonzero(needs_join[tokens[miss_indices]])
        missed_keys = list_array(
            np.searchsorted(miss_indices[row], offsets),
            keys[tokens[miss_indices[row]], column],
        )
        sums = (
            segment_sum(gather(values.sum(axis=1), tokens), offsets)
            for values in (found, weights)
        )
        return np.diff(offsets), *sums, missed_keys

    schema = "n_tokens long, n_found long, total double, missed array<long>"
    result = map_texts(
        look_up_weights, schema, "text", *inputs, block_bytes=block_bytes
    )
    scored = documents.select(
        F.struct(*carry).alias("carried"), result.alias("answer")
    ).select("carried", "answer.*")
    scored = settle(scored.withColumn("serial", F.monotonically_increasing_id()))
    if has_rare:
        matches = scored.select("serial", F.explode("missed").alias("key")).join(
            rare, "key"
        )
        rare_sums = matches.groupBy("serial").agg(
            F.count("*").alias("more_found"), F.sum("weight").alias("more_weight")
        )
        increments = {
            "n_found": F.zeroifnull("more_found"),
            "total": F.zeroifnull("more_weight"),
        }
        scored = scored.drop("missed").join(rare_sums, "serial", "left")
        scored = settle(
            scored.withColumns(
                {name: F.col(name) + value for name, value in increments.items()}
            )
        )
    return scored.select("carried.*", "n_tokens", "n_found", "total")


def split_by_frequency(
    table: DataFrame, max_frequent: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``table`` into up to ``max_frequent`` entries with the highest ``seen`` and the rest (None if empty)."""
    bucket = F.floor(8 * F.log2("seen"))
    sizes = sorted(table.groupBy(bucket).count().collect(), reverse=True)
    over_limit = (
        row[0]
        for row, size in zip(sizes, accumulate(row[1] for row in sizes))
        if size > max_frequent
    )
    cutoff = next(over_limit, -1)
    return table.filter(bucket > cutoff), (
        table.filter(bucket <= cutoff) if cutoff >= 0 else None
    )


def _collect_weights(entries: DataFrame) -> SortedHashArrays:
    return SortedHashArrays.of(
        *(
            column.to_numpy()
            for column in entries.select("key", "weight").toArrow().columns
        )
    )
