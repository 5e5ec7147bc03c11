"""Row-level transformations of the nested session export. Only multipart sessions require a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.functions.funnel import (
    SHOPPING_STEPS,
    STEPS,
    FunnelStep,
    hit_actions,
    occurrences,
)
from funnelrank.functions.numbers import MICROS_PER_UNIT, sum_columns
from funnelrank.sources.schemas import HITS_BEFORE_COLUMN, VISITOR_ID_COLUMN

SESSION_KEY = (VISITOR_ID_COLUMN, "visitid", "session_date")
VISIT_KEY = ("account_id", VISITOR_ID_COLUMN, "visitid")
FUNNEL_FEATURES = tuple(step.feature for step in STEPS)
HIT_COUNTS = ("hit_count", *FUNNEL_FEATURES)


def hit_offset(sessions: DataFrame) -> Column:
    """Return the number of hits in earlier parts of a row's session, or 0 for a single-part session."""
    return (
        F.zeroifnull(HITS_BEFORE_COLUMN)
        if HITS_BEFORE_COLUMN in sessions.columns
        else F.lit(0).cast("long")
    )


def is_first_session_part(sessions: DataFrame) -> Column:
    """Return a predicate matching the first or only part of a session. Later parts do not count as sessions."""
    return hit_offset(sessions) == 0


def merge_session_parts(df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Merge each multipart session into one row, summing ``sum_cols`` and taking other values from the first part."""
    if HITS_BEFORE_COLUMN not in df.columns:
        return df
    other_cols = [
        name for name in df.columns if name not in (*VISIT_KEY, *sum_cols, "hits")
    ]
    first_values = [
        F.min_by(name, HITS_BEFORE_COLUMN).alias(name) for name in other_cols
    ]
    merged = (
        df.filter(F.col(HITS_BEFORE_COLUMN).isNotNull())
        .groupBy(*VISIT_KEY)
        .agg(*sum_columns(*sum_cols), *first_values)
    )
    return (
        df.filter(F.col(HITS_BEFORE_COLUMN).isNull()).drop("hits").unionByName(merged)
    )


def select_scoring_columns(sessions: DataFrame, *, products: bool = True) -> DataFrame:
    """Select only the session fields needed to build features, optionally including the product lists.

    Spark prunes nested fields automatically, but not across an explode of whole rows or into a streaming micro-batch.
    """
    hit_fields = ["ecommerceaction", "product"] if products else ["ecommerceaction"]
    hits = F.arrays_zip(*[F.col(f"hits.{field}").alias(field) for field in hit_fields])
    offset = hit_offset(sessions).alias(HITS_BEFORE_COLUMN)
    return sessions.select(
        *SESSION_KEY, "visitstarttime", "totals", hits.alias("hits"), offset
    )


def with_totals(sessions: DataFrame) -> DataFrame:
    """Add the session totals as top-level columns, replacing nulls with 0."""
    return sessions.selectExpr(
        "*",
        "coalesce(totals.pageviews, 0) AS pageviews",
        "coalesce(totals.timeonsite, 0) AS time_on_site_sec",
        "coalesce(totals.transactions, 0) AS transactions",
        "coalesce(totals.bounces, 0) AS bounced",
        "coalesce(totals.transactionrevenue, 0) AS revenue_micros",
    )


def flatten_sessions(sessions: DataFrame) -> DataFrame:
    """Keep each session's first part, add totals, ``device_category``, ``source`` and ``medium``, and drop hits."""
    channel_exprs = (
        "device.devicecategory AS device_category",
        "trafficsource.source",
        "trafficsource.medium",
    )
    return (
        with_totals(sessions.filter(is_first_session_part(sessions)))
        .selectExpr("*", *channel_exprs)
        .drop("hits")
    )


def with_funnel_counts(sessions: DataFrame) -> DataFrame:
    """Add ``hit_count`` and hit counts per funnel step to each row, unless those columns already exist."""
    if set(HIT_COUNTS) <= set(sessions.columns):
        return sessions
    actions = F.col("_actions")
    counts = {step.feature: occurrences(actions, step.action) for step in STEPS}
    with_actions = sessions.withColumn("_actions", hit_actions())
    return with_actions.withColumns(
        {"hit_count": F.size(actions).cast("long"), **counts}
    ).drop("_actions")


def session_facts(sessions: DataFrame) -> DataFrame:
    """Return flattened session rows with totals and funnel counts, merging multipart sessions."""
    return flatten_sessions(
        merge_session_parts(with_funnel_counts(sessions), HIT_COUNTS)
    ).select(
        *SESSION_KEY,
        "account_id",
        "device_category",
        "source",
        "medium",
        "pageviews",
        "time_on_site_sec",
        "transactions",
        "bounced",
        (F.col("revenue_micros") / MICROS_PER_UNIT).alias("revenue_usd"),
        *FUNNEL_FEATURES,
    )


def explode_hits(sessions: DataFrame, keep: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Return one row per hit, with its 1-based ``hit_position``, ``action_type`` and ``product`` list."""
    # Zipping the two fields, instead of exploding whole hits, lets Spark prune the other hit fields from the scan.
    hits = F.arrays_zip(
        F.col("hits.ecommerceaction.action_type").alias("action_type"),
        F.col("hits.product").alias("product"),
    )
    exploded = sessions.select(
        *keep,
        hit_offset(sessions).alias("before"),
        F.posexplode(hits).alias("index", "hit"),
    )
    return exploded.select(
        *keep, (F.col("before") + F.col("index") + 1).alias("hit_position"), "hit.*"
    )


def explode_products(
    sessions: DataFrame,
    keep: Sequence[str] = SESSION_KEY,
    steps: Sequence[FunnelStep] = SHOPPING_STEPS,
) -> DataFrame:
    """Return one row per product for each hit that matches one of the funnel ``steps``."""
    hits = explode_hits(sessions, keep).filter(
        F.col("action_type").isin([step.action for step in steps])
    )
    return hits.select("*", F.posexplode("product").alias("index", "item")).select(
        *keep,
        "hit_position",
        "action_type",
        (F.col("index") + 1).cast("long").alias("product_position"),
        "item.productsku",
    )
