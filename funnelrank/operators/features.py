"""Per-visitor funnel and engagement features.

Aggregation runs in two stages to mitigate skew: first per visit and per viewed product, then per visitor. The first
shuffle distributes a hot key, such as a crawler, across its visits and products. The second shuffles only one
partial aggregate per task for that key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.functions.funnel import SHOPPING_STEPS
from funnelrank.functions.numbers import sum_columns, total
from funnelrank.operators.sessions import (
    FUNNEL_FEATURES,
    explode_products,
    flatten_sessions,
    is_first_session_part,
    with_funnel_counts,
    with_totals,
)
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

VISIT_TOTALS = (
    "session_rows",
    "pageviews",
    "time_on_site_sec",
    "transactions",
    "bounced",
)

FEATURE_COLUMNS = (
    "session_count",
    "total_pageviews",
    "total_time_on_site_sec",
    "total_transactions",
    *FUNNEL_FEATURES,
    "unique_products_viewed",
    "bounce_rate",
    "last_visit_unixts",
)


def build_visitor_features(
    sessions: DataFrame, by: Sequence[str] = (), *, products: bool = True
) -> DataFrame:
    """Build one row per visitor with ``FEATURE_COLUMNS`` and ``session_rows``. Null ids are grouped as one visitor.

    Pass ``products=False`` to skip scanning the product arrays when the score does not use ``unique_products_viewed``.
    """
    return aggregate_visitor_features(
        aggregate_visits(sessions, by),
        viewed_products(sessions, by) if products else None,
        by,
    )


def count_activity(sessions: DataFrame, *, products: bool = True) -> int:
    """Count input session rows plus product views, an upper bound on the row count of every downstream step."""
    if not products:
        return sessions.count()
    fields = F.col("hits.ecommerceaction.action_type").alias("action_type"), F.col(
        "hits.product"
    ).alias("product")
    hits = sessions.select(
        F.posexplode_outer(F.arrays_zip(*fields)).alias("index", "hit")
    )
    is_shopping = F.col("hit.action_type").isin(
        [step.action for step in SHOPPING_STEPS]
    )
    # Compute both counts in one scan: count each session row at its first hit, or at the null index if it has no hits.
    row_count = F.count_if(F.zeroifnull("index") == 0)
    view_count = total(F.when(is_shopping, F.array_size("hit.product")))
    return hits.agg(row_count + view_count).first()[0]


def repartition_by_visitor_item(
    df: DataFrame, item_col: str, tasks: int | None
) -> DataFrame:
    """Repartition by visitor and ``item_col`` (visit id or product) into ``tasks`` partitions; no-op if ``None``.

    Downstream aggregations and windows whose keys include both columns reuse this partitioning without a shuffle.
    """
    return df if tasks is None else df.repartition(tasks, VISITOR_ID_COLUMN, item_col)


def aggregate_visits(
    sessions: DataFrame, by: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Sum session totals and funnel counts into one row per visitor and visit id."""
    enriched = with_funnel_counts(with_totals(sessions))
    return merge_visits(
        enriched.withColumn(
            "session_rows", is_first_session_part(sessions).cast("int")
        ),
        by,
        tasks=tasks,
    )


def merge_visits(
    visits: DataFrame,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Merge partial aggregates for the same visit, such as those from separate input batches."""
    partitioned = repartition_by_visitor_item(visits, "visitid", tasks)
    return partitioned.groupBy(*by, VISITOR_ID_COLUMN, "visitid").agg(
        *sum_columns(*VISIT_TOTALS, *FUNNEL_FEATURES),
        F.max("visitstarttime").alias("visitstarttime"),
        *also,
    )


def viewed_products(
    sessions: DataFrame, by: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Return the distinct products each identified visitor viewed, added to cart or took to checkout."""
    products = explode_products(sessions, [*by, VISITOR_ID_COLUMN]).select(
        *by, VISITOR_ID_COLUMN, "productsku"
    )
    identified = products.filter(
        F.col(VISITOR_ID_COLUMN).isNotNull() & F.col("productsku").isNotNull()
    )
    return repartition_by_visitor_item(identified, "productsku", tasks).distinct()


def is_identified_visit() -> Column:
    """Check that the visitor id and visit id are both non-null. Funnel hits are only counted for these visits."""
    return F.col(VISITOR_ID_COLUMN).isNotNull() & F.col("visitid").isNotNull()


def aggregate_visitor_features(
    visits: DataFrame, products: DataFrame | None, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of ``aggregate_visits`` and ``viewed_products`` into visitor features.

    A visit's funnel counts are weighted by its number of session rows, so a visit with two rows, such as one
    that spans midnight, counts each hit twice.
    """
    weight = F.when(is_identified_visit(), F.col("session_rows")).otherwise(0)
    activity = visits.withColumns(
        {name: F.col(name) * weight for name in FUNNEL_FEATURES}
    )
    product_aggs = []
    if products is not None:
        activity = activity.unionByName(products, allowMissingColumns=True)
        product_aggs = [F.count("productsku").alias("unique_products_viewed")]
    return activity.groupBy(*by, VISITOR_ID_COLUMN).agg(
        F.count("visitid").alias("session_count"),
        F.sum("pageviews").alias("total_pageviews"),
        F.sum("time_on_site_sec").alias("total_time_on_site_sec"),
        F.sum("transactions").alias("total_transactions"),
        *sum_columns(*FUNNEL_FEATURES),
        *product_aggs,
        (F.sum("bounced") / F.sum("session_rows")).alias("bounce_rate"),
        F.max("visitstarttime").alias("last_visit_unixts"),
        F.sum("session_rows").alias("session_rows"),
    )


def visitor_engagement(sessions: DataFrame) -> DataFrame:
    """Aggregate visits, pageviews, time on site and purchases per visitor from session totals, without reading hits."""
    enriched = with_totals(sessions)
    return enriched.groupBy(VISITOR_ID_COLUMN).agg(
        F.count_distinct("visitid").alias("session_count"),
        F.sum("pageviews").alias("total_pageviews"),
        F.sum("time_on_site_sec").alias("total_time_on_site_sec"),
        F.sum("transactions").alias("purchases"),
    )


def visitor_funnel(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate funnel hits per visitor, counting each hit once and excluding rows with no hits.

    ``has_bought`` is true if the sum of session transactions, weighted by hit count, is nonzero.
    """
    sessions_with_hits = with_funnel_counts(with_totals(sessions)).filter(
        F.col("hit_count") > 0
    )
    return sessions_with_hits.groupBy(*by, VISITOR_ID_COLUMN).agg(
        *sum_columns(*FUNNEL_FEATURES),
        (F.sum(F.col("transactions") * F.col("hit_count")) != 0).alias("has_bought"),
    )


def build_habit_features(sessions: DataFrame) -> DataFrame:
    """Compute recency, active days, device consistency and source loyalty for each identified visitor."""
    max_date = sessions.agg(F.max("session_date")).scalar()
    identified = flatten_sessions(sessions).filter(F.col(VISITOR_ID_COLUMN).isNotNull())
    dims = ("session_date", "device_category", "source")
    counts = identified.groupingSets(
        [[VISITOR_ID_COLUMN, dim] for dim in dims], VISITOR_ID_COLUMN, *dims
    ).count()

    def non_null_count(dim: str) -> Column:
        return F.when(F.col(dim).isNotNull(), F.col("count"))

    def most_frequent(dim: str) -> Column:
        return F.min(F.when(F.col(dim).isNotNull(), F.struct(-F.col("count"), dim)))[
            dim
        ]

    def top_share(dim: str) -> Column:
        return F.max(non_null_count(dim)) / F.sum(non_null_count(dim))

    visitors = counts.groupBy(VISITOR_ID_COLUMN).agg(
        F.sum(non_null_count("session_date")).alias("session_rows"),
        F.count("session_date").alias("active_days"),
        F.max("session_date").alias("last_seen"),
        most_frequent("device_category").alias("main_device"),
        top_share("device_category").alias("device_consistency"),
        most_frequent("source").alias("main_source"),
        top_share("source").alias("source_loyalty"),
    )
    return visitors.select(
        VISITOR_ID_COLUMN,
        "session_rows",
        "active_days",
        F.datediff(max_date, "last_seen").cast("long").alias("recency_days"),
        "main_device",
        "device_consistency",
        "main_source",
        "source_loyalty",
    )
