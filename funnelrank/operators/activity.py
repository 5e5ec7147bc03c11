"""Incremental aggregation of visitor features for sliding windows and streaming.

Final features are not additive: visits and products are distinct counts, and a visit's hits are multiplied by its
row count. However, a change to one visit or product produces a delta to the visitor's ``COUNTERS`` that depends
only on that visit or product, and those deltas are additive.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.functions.numbers import sum_columns
from funnelrank.operators.features import (
    VISIT_TOTALS,
    is_identified_visit,
    merge_visits,
    repartition_by_visitor_item,
    viewed_products,
    aggregate_visits,
)
from funnelrank.operators.joins import null_safe_join
from funnelrank.operators.sessions import FUNNEL_FEATURES
from funnelrank.sources.schemas import LONG, STRING, VISITOR_ID_COLUMN, struct

VISIT_MEASURES = (*VISIT_TOTALS, *FUNNEL_FEATURES)
COUNTERS = (*VISIT_MEASURES, "session_count", "unique_products_viewed")

# Per-visit state needed to compute the counter deltas of the next update.
VISIT_STATE = ("session_rows", *FUNNEL_FEATURES)

# Each activity row is either a visit with its measures or a viewed product.
ACTIVITY_SCHEMA = struct(
    fullvisitorid=STRING,
    productsku=STRING,
    visitid=LONG,
    visitstarttime=LONG,
    **dict.fromkeys(VISIT_MEASURES, LONG),
)
ACTIVITY_KEY = (VISITOR_ID_COLUMN, "visitid", "productsku")


def aggregate_partial_activity(
    sessions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sessions into partial ``ACTIVITY_SCHEMA`` rows that can be stored and merged later."""
    return aggregate_visits(sessions, by).unionByName(
        viewed_products(sessions, by), allowMissingColumns=True
    )


def merge_activity(
    activity: DataFrame, by: Sequence[str] = (), num_partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Merge ``aggregate_partial_activity`` results into visit totals and distinct viewed products."""
    is_product = F.col("productsku").isNotNull()
    products = repartition_by_visitor_item(
        activity.filter(is_product).select(*by, VISITOR_ID_COLUMN, "productsku"),
        "productsku",
        num_partitions,
    )
    return (
        merge_visits(activity.filter(~is_product), by, tasks=num_partitions),
        products.distinct(),
    )


def fold_activity(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compact ``aggregate_partial_activity`` results into one DataFrame with one row per visit or product."""
    visits, products = merge_activity(activity, by)
    return visits.unionByName(products, allowMissingColumns=True)


def visit_counter_deltas(
    deltas: Mapping[str, Column], new_state: Mapping[str, Column], suffix: str = ""
) -> list[Column]:
    """Return the visitor's counter deltas when a visit's measures change by ``deltas`` to reach ``new_state``.

    A visit contributes ``rows * hits`` to a funnel feature, so that feature's delta is the new contribution minus
    the old one. Each output column is named after its counter, followed by ``suffix``.
    """
    rows_after = new_state["session_rows"]
    is_identified = is_identified_visit()
    rows_before = rows_after - deltas["session_rows"]
    funnel_deltas = {
        name: rows_after * new_state[name]
        - rows_before * (new_state[name] - deltas[name])
        for name in FUNNEL_FEATURES
    }
    session_count_delta = (rows_after > 0).cast("long") - (rows_before > 0).cast("long")
    return [
        *[deltas[name].alias(f"{name}{suffix}") for name in VISIT_TOTALS],
        *[
            F.when(is_identified, delta).otherwise(0).alias(f"{name}{suffix}")
            for name, delta in funnel_deltas.items()
        ],
        F.when(F.col("visitid").isNotNull(), session_count_delta)
        .otherwise(0)
        .alias(f"session_count{suffix}"),
    ]


def compute_counter_increments(
    new_activity: DataFrame, prior_activity: DataFrame
) -> DataFrame:
    """Compute the visitor counter increments for each row of ``new_activity``, given all ``prior_activity``."""
    matched_activity = null_safe_join(
        prior_activity, new_activity, ACTIVITY_KEY, "left_semi"
    )
    prior_state = matched_activity.groupBy(*ACTIVITY_KEY).agg(
        F.struct(*sum_columns(*VISIT_STATE)).alias("known")
    )
    deltas = {name: F.zeroifnull(name) for name in VISIT_MEASURES}
    new_state = {
        name: deltas[name] + F.zeroifnull(f"known.{name}") for name in VISIT_STATE
    }
    is_new_product = F.col("productsku").isNotNull() & F.col("known").isNull()
    return null_safe_join(new_activity, prior_state, ACTIVITY_KEY, "left").select(
        VISITOR_ID_COLUMN,
        *visit_counter_deltas(deltas, new_state),
        is_new_product.cast("long").alias("unique_products_viewed"),
        F.col("visitstarttime").alias("last_visit_unixts"),
    )


def features_from_counters(counters: DataFrame) -> DataFrame:
    """Add the features derived from a visitor's counters: the ``total_*`` aliases and ``bounce_rate``."""
    totals = {
        f"total_{name}": F.col(name)
        for name in ("pageviews", "time_on_site_sec", "transactions")
    }
    return counters.withColumns(
        {**totals, "bounce_rate": F.try_divide("bounced", "session_rows")}
    )
