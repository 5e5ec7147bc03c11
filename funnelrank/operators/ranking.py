"""Exact row positions, deciles, percentile ranks and quantiles without sorting a group in a single task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.functions.constants import typed_literal
from funnelrank.functions.tiers import DECILES, ntile_at_position
from funnelrank.operators.joins import join_lookup
from funnelrank.session import materialize, materialize_and_measure
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

# Exceeds any shuffle partition count, so a histogram of partition IDs never merges bins and stays exact.
_PARTITION_BINS = 2**24

# ``monotonically_increasing_id`` stores the row number within each partition in its lower 33 bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    sort_cols: Sequence[str],
    num_partitions: int | None = None,
    **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Add a zero-based ``position`` in ascending ``sort_cols`` order and compute ``aggregates`` in the same pass.

    An unpartitioned window would move all rows to one task. Instead, one range shuffle creates balanced partitions,
    rows are numbered within each partition, and the partition sizes (one value per task) give the offsets. The
    partitions are checkpointed because range boundaries are sampled and would change if the plan were recomputed.
    Spark chooses the partition count unless ``num_partitions`` is given.
    """
    row_id = F.col("_serial")
    partition_id = F.shiftright(row_id, _ROW_BITS).cast("int")
    local_position = row_id % 2**_ROW_BITS
    partitioned = (
        df.repartitionByRange(*sort_cols)
        if num_partitions is None
        else df.repartitionByRange(num_partitions, *sort_cols)
    )
    ordered = partitioned.sortWithinPartitions(*sort_cols)
    checkpointed, metrics = materialize_and_measure(
        ordered.withColumn("_serial", F.monotonically_increasing_id()),
        slice_sizes=F.histogram_numeric(partition_id, F.lit(_PARTITION_BINS)),
        **aggregates,
    )
    sizes = {int(index): int(size) for index, size in metrics.pop("slice_sizes") or []}
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    position = (
        F.get(typed_literal(list(offsets), "array<long>"), partition_id)
        + local_position
    )
    return checkpointed.select(*df.columns, position.alias("position")), metrics


def with_positions(
    df: DataFrame,
    value: str,
    tiebreakers: Sequence[str],
    by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of each ``by`` group from 0, ascending by ``value`` and ``tiebreakers``, nulls first.

    Adds ``position``, ``group_size``, and the ``lowest`` and ``highest`` value of the group. The group, value and
    tiebreakers form a composite sort key, so large groups or many tied values do not cause partition skew.
    """
    sort_cols = [*by, value, *tiebreakers]
    aggregates = {
        "group_size": F.count("*"),
        "lowest": F.min(value),
        "highest": F.max(value),
    }
    if not by:
        numbered, metrics = number_rows(df, sort_cols, num_partitions, **aggregates)
        dtypes = dict.fromkeys(aggregates, df.schema[value].dataType) | {
            "group_size": "long"
        }
        return numbered.withColumns(
            {name: F.lit(metrics[name]).cast(dtype) for name, dtype in dtypes.items()}
        )

    numbered, _ = number_rows(df, sort_cols, num_partitions)
    # Wrap the group columns in a struct to make the join key null-safe.
    keyed = numbered.withColumn("_group", F.struct(*by))
    group_stats = keyed.groupBy("_group").agg(
        F.min("position").alias("_start"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    joined = join_lookup(
        keyed, group_stats, ["_group"], "inner", spread_by=["position"]
    )
    return joined.select(
        *df.columns,
        (F.col("position") - F.col("_start")).alias("position"),
        *aggregates,
    )


def with_unique_row_id(df: DataFrame) -> DataFrame:
    """Add a unique row ID as ``copy``. Used as a tiebreaker, it lets duplicate rows be split across partitions."""
    return materialize(df.withColumn("copy", F.monotonically_increasing_id()))


def assign_deciles(
    df: DataFrame,
    score: str,
    by: Sequence[str] = (),
    tiebreaker: str = VISITOR_ID_COLUMN,
    num_tiles: int = DECILES,
) -> DataFrame:
    """Add ``score_decile`` and the columns of ``with_positions``. The highest scores get the highest decile."""
    ranked = with_positions(df, score, [tiebreaker], by)
    return ranked.withColumn(
        "score_decile",
        ntile_at_position(F.col("position"), F.col("group_size"), num_tiles),
    )


def with_percentile_ranks(
    ranked: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``percentile_rank`` to ``with_positions`` output: the fraction of other rows that have a lower value."""
    keyed = ranked.withColumn("_tie", F.struct(*by, value))
    tie_groups = keyed.groupBy("_tie").agg(F.min("position").alias("_below"))
    percentile_rank = F.col("_below") / F.greatest(F.col("group_size") - 1, F.lit(1))
    joined = join_lookup(keyed, tie_groups, ["_tie"], "inner", spread_by=["position"])
    return joined.withColumn("percentile_rank", percentile_rank).drop("_tie", "_below")


def exact_quantile(value: str, quantile: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile of ``value`` over ``with_positions`` output.

    Uses only the two rows adjacent to the quantile, whereas Spark's ``percentile`` would collect every value of the
    group in one task.
    """
    target_position = quantile * (F.col("group_size") - 1)
    is_lower_row = (F.col("position") == F.floor(target_position)) & F.col(
        value
    ).isNotNull()
    lower = F.max(F.when(is_lower_row, F.col(value)))
    upper = F.max(F.when(F.col("position") == F.ceil(target_position), F.col(value)))
    return lower + (upper - lower) * F.max(
        F.when(is_lower_row, target_position - F.floor(target_position))
    )


def area_under_curve(
    ranked: DataFrame, score: str, outcome: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC ``auc`` for each group of ``with_positions`` output.

    AUC is the probability that a positive scores higher than a negative, with ties counted as half. Using the
    rank-sum form of the Mann-Whitney statistic avoids pairwise comparisons.
    """
    tie_groups = ranked.groupBy(*by, score).agg(
        ((F.min("position") + F.max("position")) / 2).alias("middle"),
        F.count_if(outcome).cast("double").alias("positives"),
        F.count_if(~F.col(outcome)).cast("double").alias("negatives"),
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    u_statistic = (
        F.sum(F.col("middle") * F.col("positives")) - positives * (positives - 1) / 2
    )
    return tie_groups.groupBy(*by).agg(
        F.try_divide(u_statistic, positives * negatives).alias("auc")
    )
