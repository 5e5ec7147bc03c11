"""Connected components of a similarity relation within candidate groups, without enumerating all pairs.

Each group is hash-partitioned into tiles of bounded size. Within each tile, a task compares only members that are not
yet connected, and returns a spanning forest. A group with several tiles is partitioned twice with different salts,
which connects its tiles. After that, only members outside the group's largest component still need to be compared
with the whole group. The cost of a huge group of near duplicates is therefore linear in its size, and no link is lost.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.llm.arrays import concat_ranges, is_run_start
from funnelrank.llm.blocks import rebatch_by_group
from funnelrank.llm.frames import settle, materialize_with_metrics
from funnelrank.operators.components import connected_components
from funnelrank.operators.joins import join_lookup

TILE_BYTES = 8 * 2**20

# Minimum size counted per member, which bounds a tile's member count as well as its bytes.
MIN_MEMBER_BYTES = 8 * 2**10

_BATCH_BYTES = 2**20

# Takes a batch of tiles and returns a vectorized similarity predicate over pairs of row indices.
Comparer = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def find_components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparer: Comparer,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Map each ``node`` that matches another in one of its groups to its component's smallest node, ``root``.

    ``members`` has ``group``, ``node`` and the ``size`` in bytes of the node's row in ``payloads``, which has
    ``node`` and the columns that ``comparer`` reads.
    """
    total_size = F.sum(F.greatest("size", F.lit(MIN_MEMBER_BYTES)))
    groups = members.groupBy("group").agg(
        F.count("*").alias("count"), F.ceil(total_size / tile_bytes).alias("tiles")
    )
    candidate_groups = settle(groups.filter("count > 1").drop("count"))
    members, metrics = materialize_with_metrics(
        join_lookup(members, candidate_groups, ["group"], "inner", spread_by=["node"]),
        split=F.count_if(F.col("tiles") > 1),
    )
    salted = members.withColumns(
        {"deal": _explode_range(F.least("tiles", F.lit(2))), "root": F.col("node")}
    )
    tiles = _assign_to_tile(
        salted, F.col("deal"), _hash_bucket("tiles", "deal"), probe=True
    )
    roots = connected_components(_link_within_tiles(tiles, payloads, comparer))
    if not metrics["split"]:
        return roots

    labelled = (
        members.filter("tiles > 1")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    components = labelled.groupBy("group", "root").agg(total_size.alias("weight"))
    group_stats = components.groupBy("group").agg(
        F.max(F.struct("weight", "root"))["root"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_bytes).alias("stray_tiles"),
    )
    unresolved = join_lookup(
        labelled,
        group_stats.filter("stray_tiles > 0"),
        ["group"],
        "inner",
        spread_by=["node"],
    )
    probes = unresolved.filter("root != largest").withColumn(
        "column", _explode_range(F.col("tiles"))
    )
    targets = unresolved.withColumn("row", _explode_range(F.col("stray_tiles")))
    second_pass_tiles = _assign_to_tile(
        probes, _hash_bucket("stray_tiles"), F.col("column"), probe=True
    ).union(_assign_to_tile(targets, F.col("row"), _hash_bucket("tiles"), probe=False))
    return connected_components(
        roots.union(_link_within_tiles(second_pass_tiles, payloads, comparer))
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def _hash_bucket(bucket_count_col: str, *salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("group", "node", *salt_cols), F.col(bucket_count_col))


def _assign_to_tile(
    members: DataFrame, row: Column, column: Column, *, probe: bool
) -> DataFrame:
    """Assign members to their group's tile at ``row`` and ``column``. A probe is compared with the whole tile."""
    tile = F.xxhash64("group", row, column).alias("tile")
    return members.select(tile, F.lit(probe).alias("probe"), "node", "root", "size")


def _link_within_tiles(
    assignments: DataFrame, payloads: DataFrame, comparer: Comparer
) -> DataFrame:
    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_forest(batch, comparer)
            for batch in rebatch_by_group(batches, "tile", "size", _BATCH_BYTES)
        )

    tiles = (
        assignments.join(payloads, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("probe"))
    )
    return settle(tiles.mapInArrow(link_tiles, "node long, root long").distinct())


def _spanning_forest(batch: pa.RecordBatch, comparer: Comparer) -> pa.RecordBatch:
    """Return spanning forest edges between roots. Each step compares every tile's next probe with its later members."""
    is_similar = comparer(batch)
    tile = batch["tile"].to_numpy()
    root = batch["root"].to_numpy()
    is_probe = batch["probe"].to_numpy(zero_copy_only=False)
    by_root = np.lexsort((root, tile))
    is_component_start = is_run_start(tile[by_root], root[by_root])
    label = np.empty(len(batch), np.int64)
    label[by_root] = by_root[is_component_start][np.cumsum(is_component_start) - 1]

    probes = np.flatnonzero(is_run_start(tile))
    tile_sizes = np.diff(probes, append=len(batch))
    n_following = np.repeat(probes + tile_sizes, tile_sizes) - np.arange(len(batch)) - 1
    while len(probes := probes[is_probe[probes]]):
        left = np.repeat(probes, n_following[probes])
        right = concat_ranges(probes + 1, n_following[probes])
        disconnected = label[left] != label[right]
        left = left[disconnected]
        right = right[disconnected]
        if (matched := is_similar(left, right)).any():
            label_map = np.arange(len(batch))
            label_map[label[right[matched]]] = label[left[matched]]
            label = label_map[label]
        # A tile is finished once all members after its probe are in the probe's component.
        probes = left[is_run_start(left)] + 1
    merged = root != root[label]
    return pa.record_batch(
        {
            "node": np.maximum(root, root[label])[merged],
            "root": np.minimum(root, root[label])[merged],
        }
    )
