"""Helpers for skewed, null-safe and as-of joins."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from funnelrank.functions.numbers import floor_div, total
from funnelrank.session import materialize, materialize_and_measure

BROADCAST_LIMIT_BYTES = 32 * 2**20

# Any key outside the top 100 has under 1% of the rows, which adaptive query execution (AQE) handles without salting.
MAX_SALTED_KEYS = 100
SALT_BUCKETS_PER_TASK = 8


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = (),
    broadcast_limit: int | None = None,
) -> DataFrame:
    """Join ``facts``, whose join keys may be heavily skewed, to a ``lookup`` that has few rows per key.

    The lookup is materialized and its size estimated. Up to ``broadcast_limit`` bytes it is broadcast, which avoids
    shuffling the facts. Otherwise both sides are shuffled, with hot keys in the facts salted by a hash of
    ``spread_by`` (all columns by default); exact duplicates get the same salt and are left to AQE's skew join
    handling. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup, metrics = materialize_and_measure(
        lookup, size=total(_estimate_row_bytes(lookup.schema))
    )
    if metrics["size"] <= (
        BROADCAST_LIMIT_BYTES if broadcast_limit is None else broadcast_limit
    ):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, spread_by or facts.columns)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in a hash table: 8 bytes per column, plus variable-length data and entry overhead."""
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    string_columns = [
        F.col(field.name).cast("string")
        for field in schema
        if isinstance(field.dataType, variable_length_types)
    ]
    return sum(
        (F.zeroifnull(F.octet_length(column)) for column in string_columns),
        F.lit(8 * len(schema) + 32),
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run the salted shuffle join behind ``join_lookup``. Use directly if the lookup is known to grow with the facts."""
    num_salts = _salts_per_key(facts, on)
    salted = facts.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _salts_per_key(facts: DataFrame, on: Sequence[str]) -> Column:
    """Return each key's salt bucket count, sized so a bucket fills a fraction of a task; 1 for all but hot keys."""
    total_buckets = SALT_BUCKETS_PER_TASK * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = F.xxhash64(
        *[F.col(name).cast(facts.schema[name].dataType) for name in on]
    )
    sketch = F.call_function("approx_top_k", key_hash, F.lit(MAX_SALTED_KEYS))
    top_keys, row_count = facts.agg(sketch, F.count("*")).first()
    salt_counts = {
        value: math.ceil(total_buckets * count / row_count) for value, count in top_keys
    }
    return F.coalesce(
        *[
            F.when(key_hash == value, count)
            for value, count in salt_counts.items()
            if count > 1
        ],
        F.lit(1),
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null keys treated as equal. Join keys appear once and come first, as in ``DataFrame.join``."""

    def pack_join_keys(df: DataFrame) -> DataFrame:
        # The struct provides null-safe equality. The leading hash gives the join a much faster numeric sort key.
        return df.select(
            F.xxhash64(*on).alias("_hash"), F.struct(*on).alias("_key"), "*"
        ).drop(*on)

    return (
        pack_join_keys(left)
        .join(pack_join_keys(right), ["_hash", "_key"], how)
        .select("_key.*", "*")
        .drop("_hash", "_key")
    )


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    time: str,
    aggregates: Mapping[str, Callable[[str], Column]],
    block_width: int,
) -> DataFrame:
    """For each probe row, aggregate the facts with the same ``key`` and a ``time`` at or before its own.

    ``aggregates`` maps columns of ``facts`` to ``F.sum``, ``F.min`` or ``F.max``; the maximum of a struct that
    starts with the time makes this an as-of join. ``time`` is an integer column of both inputs.

    To avoid a range join, both inputs are unioned into one timeline and a running aggregate is evaluated at each
    probe row. The timeline is partitioned into blocks of ``block_width``, each seeded with one row that aggregates
    the preceding blocks, so a hot key is distributed over as many tasks as it has blocks.
    """
    block = floor_div(F.col(time), block_width).alias("_block")
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregates.items()]
    aggregated_facts = (
        facts.groupBy(key, time).agg(*agg_exprs).withColumn("_probe", F.lit(False))
    )
    timeline = materialize(
        aggregated_facts.unionByName(
            probes.withColumn("_probe", F.lit(True)), allowMissingColumns=True
        ).select("*", block)
    )

    preceding_blocks_window = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        timeline.groupBy(key, "_block")
        .agg(*agg_exprs, F.max("_probe").alias("_probed"))
        .withColumns(
            {
                name: agg_func(name).over(preceding_blocks_window)
                for name, agg_func in aggregates.items()
            }
        )
        .filter("_probed")
        .drop("_probed")
    )
    running_window = (
        Window.partitionBy(key, "_block")
        .orderBy(F.asc_nulls_first(time), "_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in aggregates.items()
            }
        )
        .filter("_probe")
        .select(*probes.columns, *aggregates)
    )
