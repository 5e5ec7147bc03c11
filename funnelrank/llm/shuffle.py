"""Two-pass uniform shuffle for corpora that do not fit in memory.

The first pass uses a seeded hash to assign records to buckets that fit in memory. The second pass applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation (Rao 1961,
Sandelius 1962).
"""

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelrank.config import require
from funnelrank.functions.constants import typed_literal
from funnelrank.functions.numbers import floor_div, total
from funnelrank.llm.arrays import is_run_start, xxhash64
from funnelrank.llm.frames import (
    DOCUMENT_KEY,
    expand_struct,
    row_key,
    settle,
    materialize_with_metrics,
)
from funnelrank.operators.joins import join_lookup
from funnelrank.session import new_temp_path

BUCKET_BYTES = 32 * 2**20

# Per-record memory overhead, so that empty texts also count toward the bucket size.
RECORD_OVERHEAD_BYTES = 64

BUCKETS_PER_SUM = 4096


class BucketedDocuments(NamedTuple):
    """Documents assigned to buckets. ``rows`` contains ``bucket``, a random hash ``draw`` and a ``document`` struct."""

    rows: DataFrame
    buckets: int
    count: int


def shuffle_into_shards(
    documents: DataFrame,
    path: str | None = None,
    *,
    shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle the documents, write them to Parquet partitioned by ``shard``, and return the written table.

    Adds ``shard`` and ``slot``, the zero-based position within the shard. Shard row counts differ by at most one.
    The order depends on the rows, ``seed`` and ``bucket_bytes``, and is independent of input partitioning unless
    there are duplicate rows. All rows are kept, including those with nulls. ``path`` must not exist, and defaults to
    a new directory under ``spark.checkpoint.dir``.
    """
    require(shards >= 1, "shards must be positive")
    spark = documents.sparkSession
    bucketed = assign_random_buckets(documents, bucket_bytes, seed)

    @F.arrow_udf("long")
    def permute_indices(
        bucket_ids: pa.Array, bucket_sizes: pa.Array, row_indices: pa.Array
    ) -> pa.Array:
        run_starts = np.flatnonzero(is_run_start(bucket_ids.to_numpy()))
        runs = zip(
            run_starts.tolist(), np.split(row_indices.to_numpy(), run_starts[1:])
        )
        permuted = [
            np.take(
                fisher_yates(
                    bucket_sizes[start].as_py(), seed, bucket_ids[start].as_py()
                ),
                run,
            )
            for start, run in runs
        ]
        return pa.array(np.concatenate(permuted))

    # Input order is nondeterministic, so sort first to make task retries reproducible. Only row indices pass through
    # Python; the records themselves are reordered by the final sort, in Spark-managed memory.
    row_index = F.row_number().over(Window.partitionBy("bucket").orderBy("draw")) - 1
    indexed = bucketed.rows.join(
        compute_bucket_offsets(bucketed.rows, "bucket"), "bucket"
    ).withColumn("place", row_index)
    shuffled = indexed.withColumn(
        "position", F.col("start") + permute_indices("bucket", "count", "place")
    )
    sharded = expand_struct(
        shuffled, _shard_and_slot(bucketed.count, shards), keep="document.*"
    )
    path = path or new_temp_path(spark, "shards")
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return spark.read.schema(sharded.schema).parquet(path)


def assign_random_buckets(
    documents: DataFrame, bucket_bytes: int, seed: int = 0
) -> BucketedDocuments:
    """Assign documents uniformly at random to buckets of about ``bucket_bytes`` each."""
    require(bucket_bytes >= 1, "bucket_bytes must be positive")
    keyed = documents.select(
        F.struct("*").alias("document"), *row_key(), F.lit(0).cast("long").alias("copy")
    )
    row_bytes = F.octet_length(F.col("document").cast("string")) + RECORD_OVERHEAD_BYTES
    key_stats, metrics = materialize_with_metrics(
        keyed.groupBy(*DOCUMENT_KEY).agg(
            F.count("*").alias("copies"), F.sum(row_bytes).alias("size")
        ),
        size=total("size"),
        count=total("copies"),
        keys=F.count("*"),
    )
    if metrics["count"] > metrics["keys"]:
        # Salt duplicate rows so they do not all hash to one bucket. Checkpoint because the salt is nondeterministic.
        with_counts = join_lookup(
            keyed, key_stats.filter("copies > 1"), DOCUMENT_KEY, spread_by=DOCUMENT_KEY
        )
        salt = F.when(
            F.col("copies").isNotNull(), F.monotonically_increasing_id()
        ).otherwise(0)
        keyed = settle(with_counts.withColumn("copy", salt))

    num_buckets = max(math.ceil(metrics["size"] / bucket_bytes), 1)
    row_hash = F.xxhash64(F.lit(seed), *DOCUMENT_KEY, "copy")
    bucketed = keyed.select(
        F.pmod(row_hash, F.lit(num_buckets)).alias("bucket"),
        row_hash.alias("draw"),
        "document",
    )
    return BucketedDocuments(bucketed, num_buckets, metrics["count"])


def compute_bucket_offsets(df: DataFrame, bucket_column: str) -> DataFrame:
    """Return the row ``count`` and global ``start`` offset for each zero-based bucket ID in ``bucket_column``."""
    bucket_counts = settle(
        df.groupBy(bucket_column)
        .count()
        .withColumn("stretch", floor_div(F.col(bucket_column), BUCKETS_PER_SUM))
    )
    group_totals = dict(bucket_counts.groupBy("stretch").sum("count").collect())
    group_offsets = accumulate(
        (group_totals.get(group, 0) for group in range(max(group_totals, default=0))),
        initial=0,
    )
    offset_in_group = F.sum("count").over(
        Window.partitionBy("stretch").orderBy(bucket_column)
    ) - F.col("count")
    start = (
        F.get(
            typed_literal(list(group_offsets), "array<long>"),
            F.col("stretch").cast("int"),
        )
        + offset_in_group
    )
    return bucket_counts.select(bucket_column, "count", start.alias("start"))


def fisher_yates(count: int, seed: int, bucket_id: int) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``, using hashes for reproducibility across machines."""
    indices = np.arange(count)
    swap_indices = xxhash64(
        np.full(count, seed), np.full(count, bucket_id), indices
    ) % (indices + 1)
    permutation = indices.tolist()
    for i, j in zip(reversed(range(count)), reversed(swap_indices.tolist())):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _shard_and_slot(count: int, shards: int) -> Column:
    """Split ``count`` positions into contiguous shards, giving the first shards one extra row if needed."""
    base_size, remainder = divmod(count, shards)
    position = F.col("position")
    shard = F.greatest(
        floor_div(position, base_size + 1),
        floor_div(position - remainder, max(base_size, 1)),
    )
    slot = position - shard * base_size - F.least(shard, F.lit(remainder))
    return F.struct(slot.alias("slot"), shard.cast("int").alias("shard"))
