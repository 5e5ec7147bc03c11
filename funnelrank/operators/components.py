"""Connected components of a graph given as a DataFrame of edges."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelrank.operators.joins import join_lookup
from funnelrank.session import materialize, materialize_and_measure

# Pickle this module by value so executors can run the labelling function without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` in the two-column ``edges`` with its ``root``, the smallest node in its component.

    Each iteration splits the edges into partitions of bounded size and finds the components within each one. A
    node that appears in several partitions links their local roots, and those links form the contracted graph for
    the next iteration. Edges are partitioned by the endpoint with the smaller hash, salted per iteration, so
    adjacent edges tend to be co-located and chains shrink geometrically. Range partitioning avoids skew by
    splitting the edges of a high-degree node across as many partitions as needed.
    """
    root_mappings: list[DataFrame] = []
    while True:
        edges, metrics = materialize_and_measure(
            edges.toDF("node", "root"), count=F.count("*")
        )
        num_partitions = math.ceil(metrics["count"] / edges_per_task)
        if num_partitions <= 1:
            break
        min_endpoint_hash = F.least(
            *[
                F.xxhash64(endpoint, F.lit(len(root_mappings)))
                for endpoint in edges.columns
            ]
        )
        partitioned_edges = edges.repartitionByRange(
            num_partitions, min_endpoint_hash, *edges.columns
        )
        local_roots = partitioned_edges.mapInArrow(
            _label_partition_components, edges.schema
        )
        # A node has at most one row per edge partition here, which bounds the window size.
        with_min_root = materialize(
            local_roots.withColumn(
                "least", F.min("root").over(Window.partitionBy("node"))
            )
        )
        root_mappings.append(
            with_min_root.select("node", F.col("least").alias("root")).distinct()
        )
        edges = (
            with_min_root.filter(F.col("root") != F.col("least"))
            .select("root", "least")
            .distinct()
        )

    roots = edges.repartition(1).mapInArrow(_label_partition_components, edges.schema)
    for mapping in reversed(root_mappings):
        resolved = join_lookup(mapping, roots.toDF("root", "final_root"), ["root"])
        roots = resolved.select("node", F.coalesce("final_root", "root").alias("root"))
    return materialize(roots)


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node in its partition-local component, using hooking and path halving."""
    if not (input_batches := list(batches)):
        return
    edges = pa.Table.from_batches(input_batches)
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    left, right = (
        pc.index_in(endpoint, nodes).to_numpy() for endpoint in edges.columns
    )
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch([nodes, nodes.take(root)], names=["node", "root"])
