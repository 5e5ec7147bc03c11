"""Purchase funnel steps and column expressions for the session and event exports."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class FunnelStep(NamedTuple):
    """Hit action code, event name and count column names for a funnel step."""

    action: str
    event: str
    feature: str
    counter: str


VIEW = FunnelStep("2", "view_item", "product_detail_views", "detail_views")
CART = FunnelStep("3", "add_to_cart", "add_to_cart_events", "carts")
CHECKOUT = FunnelStep("5", "begin_checkout", "checkout_initiations", "checkouts")
PURCHASE = FunnelStep("6", "purchase", "completed_purchases", "purchases")

SHOPPING_STEPS = (VIEW, CART, CHECKOUT)
STEPS = (*SHOPPING_STEPS, PURCHASE)
OTHER_ACTION = "0"

EVENT_COUNTERS = ("event_count", *(step.counter for step in STEPS))


def hit_actions() -> Column:
    """Return a session's hit action codes. Selecting only the leaf field enables nested schema pruning."""
    return F.coalesce(F.col("hits.ecommerceaction.action_type"), F.array())


def has_hit(step: FunnelStep) -> Column:
    """Check whether any hit in a session matches the funnel step. Never returns null."""
    return F.array_position(hit_actions(), step.action) > 0


def hit_count() -> Column:
    """Count the hits in a session."""
    return F.size(hit_actions()).cast("long")


def product_count() -> Column:
    """Count the products across all hits in a session."""
    return F.zeroifnull(F.array_size(F.flatten(F.array_compact("hits.product")))).cast(
        "long"
    )


def occurrences(values: Column, value: str) -> Column:
    """Count occurrences of ``value`` in an array. Unlike a higher-order function, this supports codegen."""
    return (F.size(values) - F.size(F.array_remove(values, value))).cast("long")


def is_event(step: FunnelStep) -> Column:
    """Check whether a tag event matches the funnel step."""
    return F.col("event_name") == step.event


def event_action() -> Column:
    """Map a tag event to its hit action code."""
    return F.coalesce(
        *[F.when(is_event(step), step.action) for step in STEPS], F.lit(OTHER_ACTION)
    )


def event_counters() -> list[Column]:
    """Build the ``EVENT_COUNTERS`` aggregates: the total event count and one count per funnel step."""
    return [
        F.count("*").alias("event_count"),
        *[F.count_if(is_event(step)).alias(step.counter) for step in STEPS],
    ]


def event_param(key: str, value_field: str) -> Column:
    """Extract the ``string_value`` or ``int_value`` of the first event parameter named ``key``."""
    position = F.array_position("event_params.key", key).cast("int")
    return F.get(f"event_params.value.{value_field}", position - 1)


def event_click_id() -> Column:
    """Return a tag event's ad click id, or null if it is missing or empty."""
    return F.nullif(event_param("gclid", "string_value"), F.lit(""))
