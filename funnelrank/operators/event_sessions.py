"""Build sessions and visitor features from the flat event export, using each event's session id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.functions.funnel import (
    CART,
    CHECKOUT,
    PURCHASE,
    SHOPPING_STEPS,
    STEPS,
    event_action,
    event_param,
    hit_actions,
    is_event,
    product_count,
)
from funnelrank.functions.numbers import int_div, total
from funnelrank.functions.times import MICROS_PER_SECOND, epoch_micros, epoch_seconds
from funnelrank.operators.events import deduplicate_events
from funnelrank.operators.features import aggregate_visitor_features, aggregate_visits
from funnelrank.operators.joins import join_lookup
from funnelrank.operators.ranking import with_unique_row_id, with_positions
from funnelrank.operators.sessions import (
    HIT_COUNTS,
    VISIT_KEY,
    hit_offset,
    is_first_session_part,
    with_funnel_counts,
)
from funnelrank.session import materialize_and_measure
from funnelrank.sources.schemas import (
    BUILT_SESSIONS_SCHEMA,
    HITS_BEFORE_COLUMN,
    VISITOR_ID_COLUMN,
)

MAX_HITS_PER_ROW = 20_000

# Maps each session traffic source field to the event parameter it is read from.
_TRAFFIC_PARAMS = {
    "source": "source",
    "medium": "medium",
    "keyword": "term",
    "gclid": "gclid",
}


def _visit_id() -> Column:
    return event_param("session_id", "int_value")


def unattributable_events(events: DataFrame) -> DataFrame:
    """Return events that cannot be assigned to a session, with a ``reason`` column."""
    reason = F.when(F.col("user_pseudo_id").isNull(), "missing_visitor").when(
        _visit_id().isNull(), "missing_session"
    )
    return events.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _filter_attributable_events(events: DataFrame) -> DataFrame:
    keyed = events.withColumns(
        {VISITOR_ID_COLUMN: F.col("user_pseudo_id"), "visitid": _visit_id()}
    )
    return keyed.filter(
        F.col(VISITOR_ID_COLUMN).isNotNull() & F.col("visitid").isNotNull()
    )


def _session_totals() -> list[Column]:
    start_ts = F.min("event_timestamp")
    end_ts = F.max("event_timestamp")
    return [
        epoch_seconds(start_ts).alias("visitstarttime"),
        F.to_date(start_ts).alias("session_date"),
        F.count_if(F.col("event_name") == "page_view").alias("pageviews"),
        int_div(epoch_micros(end_ts) - epoch_micros(start_ts), MICROS_PER_SECOND).alias(
            "time_on_site_sec"
        ),
        F.count_if(is_event(PURCHASE)).alias("transactions"),
        (F.count_if(F.col("event_name") != "session_start") <= 1)
        .cast("long")
        .alias("bounced"),
        total(F.when(is_event(PURCHASE), F.col("revenue_micros"))).alias(
            "revenue_micros"
        ),
    ]


def nest_sessions(events: DataFrame, max_hits: int = MAX_HITS_PER_ROW) -> DataFrame:
    """Group events by session id into rows matching the session export schema, with one hit per event.

    Sessions with more than ``max_hits`` hits (bot traffic) are split across rows to avoid collecting them in one
    task. Continuation rows carry a ``hits_before`` offset, and all readers count the rows as a single session.
    """
    session_sizes = _filter_attributable_events(events).groupBy(*VISIT_KEY).count()
    oversized, metrics = materialize_and_measure(
        session_sizes.filter(F.col("count") > max_hits), sessions=F.count("*")
    )
    hits = _events_to_hits(events)
    unsplit_aggs = [
        *_session_fields(),
        _collect_sorted_hits(),
        F.lit(None).cast("long").alias(HITS_BEFORE_COLUMN),
    ]
    if not metrics["sessions"]:
        return _to_session_rows(hits.groupBy(*VISIT_KEY).agg(*unsplit_aggs))

    flagged = with_unique_row_id(join_lookup(hits, oversized, VISIT_KEY))
    numbered = with_positions(
        flagged.filter(F.col("count").isNotNull()), "hit", ["copy"], VISIT_KEY
    )
    part_offset = (F.col("position") - F.col("position") % max_hits).alias(
        HITS_BEFORE_COLUMN
    )
    parts = numbered.groupBy(*VISIT_KEY, part_offset).agg(_collect_sorted_hits())
    split_sessions = join_lookup(
        parts, numbered.groupBy(*VISIT_KEY).agg(*_session_fields()), VISIT_KEY, "inner"
    )
    return _to_session_rows(
        flagged.filter(F.col("count").isNull())
        .groupBy(*VISIT_KEY)
        .agg(*unsplit_aggs)
        .unionByName(split_sessions)
    )


def _events_to_hits(events: DataFrame) -> DataFrame:
    """Deduplicate attributable events and add traffic source columns and a ``hit`` struct sortable by time and action."""
    hit = F.struct(
        epoch_micros(F.col("event_timestamp")).alias("micros"),
        event_action().alias("action"),
        event_param("page_location", "string_value").alias("page"),
        F.col("event_items").cast("array<struct<productsku:string>>").alias("product"),
    )
    traffic_cols = {
        field: event_param(key, "string_value")
        for field, key in _TRAFFIC_PARAMS.items()
    }
    enriched = _filter_attributable_events(deduplicate_events(events)).withColumns(
        {"hit": hit, **traffic_cols}
    )
    return enriched.drop("event_params", "event_items")


def _collect_sorted_hits() -> Column:
    return F.sort_array(F.collect_list("hit")).alias("timeline")


def _session_fields() -> list[Column]:
    def first_non_null(name: str) -> Column:
        return F.min(
            F.when(F.col(name).isNotNull(), F.struct("event_timestamp", name))
        )[name]

    return [
        *_session_totals(),
        F.min("hit.micros").alias("start_micros"),
        F.struct(first_non_null("device_category").alias("devicecategory")).alias(
            "device"
        ),
        F.struct(
            *[first_non_null(field).alias(field) for field in _TRAFFIC_PARAMS]
        ).alias("trafficsource"),
        F.max("received_at").alias("exported_at"),
    ]


def _to_session_rows(sessions: DataFrame) -> DataFrame:
    def build_hit(event: Column, index: Column) -> Column:
        return F.struct(
            (hit_offset(sessions) + index + 1).cast("long").alias("hitnumber"),
            int_div(event["micros"] - F.col("start_micros"), 1000).alias("time"),
            F.struct(event["page"].alias("pagepath")).alias("page"),
            F.struct(event["action"].alias("action_type")).alias("ecommerceaction"),
            event["product"].alias("product"),
        )

    nested_cols = {
        "totals": F.when(is_first_session_part(sessions), _totals_struct()),
        "hits": F.transform("timeline", build_hit),
    }
    return sessions.withColumns(nested_cols).select(BUILT_SESSIONS_SCHEMA.names)


def _totals_struct() -> Column:
    return F.struct(
        "pageviews",
        F.col("time_on_site_sec").alias("timeonsite"),
        "transactions",
        F.col("bounced").alias("bounces"),
        F.col("revenue_micros").alias("transactionrevenue"),
    )


def summarize_sessions(sessions: DataFrame) -> DataFrame:
    """Flatten ``nest_sessions`` output to one row per session with its totals, ordered actions and product count."""
    path = F.array_join(hit_actions(), "")
    is_continuation = ~is_first_session_part(sessions)
    parts = F.sort_array(
        F.collect_list(F.struct(F.get("hits.hitnumber", 0), path.alias("path")))
    )
    grouped = sessions.filter(is_continuation).groupBy(*VISIT_KEY)
    continuations = grouped.agg(
        F.array_join(parts["path"], "").alias("path"),
        F.sum(product_count()).alias("products"),
    )
    return join_lookup(
        sessions.filter(~is_continuation), continuations, VISIT_KEY, spread_by=VISIT_KEY
    ).select(
        *VISIT_KEY,
        "visitstarttime",
        "session_date",
        *[
            f"totals.{name}"
            for name in (
                "pageviews",
                "timeonsite",
                "transactions",
                "transactionrevenue",
                "bounces",
            )
        ],
        F.concat_ws("", path, "path").alias("action_path"),
        (product_count() + F.zeroifnull("products")).alias("product_count"),
    )


def session_days(events: DataFrame) -> DataFrame:
    """Collect each session's distinct event dates into ``days``."""
    return (
        _filter_attributable_events(events)
        .groupBy(*VISIT_KEY)
        .agg(F.collect_set(F.to_date("event_timestamp")).alias("days"))
    )


def filter_events_by_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the events that belong to the given sessions, which must be distinct."""
    keys = sessions.select(*VISIT_KEY)
    matched = join_lookup(
        _filter_attributable_events(events),
        keys,
        VISIT_KEY,
        "left_semi",
        spread_by=["event_timestamp"],
    )
    return matched.select(events.columns)


def aggregate_session_counts(events: DataFrame) -> DataFrame:
    """Aggregate events into the same sessions as ``nest_sessions``, counting hits instead of collecting them."""
    counts = [
        F.count("*").alias("hit_count"),
        *[F.count_if(is_event(step)).alias(step.feature) for step in STEPS],
    ]
    sessions = (
        _filter_attributable_events(deduplicate_events(events))
        .groupBy(*VISIT_KEY)
        .agg(*_session_totals(), *counts)
    )
    return sessions.select(
        *VISIT_KEY,
        "visitstarttime",
        "session_date",
        _totals_struct().alias("totals"),
        *HIT_COUNTS,
    )


def event_products(events: DataFrame) -> DataFrame:
    """Return the distinct products each visitor viewed, added to cart or took to checkout in their sessions."""
    shopping = _filter_attributable_events(
        events.filter(F.col("event_name").isin([step.event for step in SHOPPING_STEPS]))
    )
    return (
        shopping.select(
            VISITOR_ID_COLUMN, F.explode("event_items.item_id").alias("productsku")
        )
        .dropna()
        .distinct()
    )


def event_features(events: DataFrame) -> DataFrame:
    """Compute the visitor features for ``nest_sessions(events)`` directly, without building hit arrays."""
    return aggregate_visitor_features(
        aggregate_visits(aggregate_session_counts(events)), event_products(events)
    )


def compute_session_control_totals(sessions: DataFrame) -> DataFrame:
    """Compute control totals for built sessions per account and day."""
    grouped = with_funnel_counts(sessions).groupBy("account_id", "session_date")
    return grouped.agg(
        F.count_if(is_first_session_part(sessions)).alias("sessions"),
        F.count_distinct(VISITOR_ID_COLUMN).alias("visitors"),
        F.sum("hit_count").alias("hit_count"),
        *[F.sum(step.feature).alias(step.counter) for step in (CART, CHECKOUT)],
        F.sum(product_count()).alias("product_count"),
        *[
            total(f"totals.{name}").alias(name)
            for name in ("timeonsite", "bounces", "transactionrevenue")
        ],
    )
