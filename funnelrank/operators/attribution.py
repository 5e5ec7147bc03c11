"""Attribution of purchases to clicks, channels and uploaded conversions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelrank.config import LOOKBACK_DAYS
from funnelrank.functions.numbers import floor_div
from funnelrank.functions.text import is_present, or_not_set, synthetic_click_id
from funnelrank.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros
from funnelrank.operators.joins import aggregate_as_of, join_lookup
from funnelrank.operators.ledger import CONVERSION_KEY
from funnelrank.operators.ranking import exact_quantile, with_positions
from funnelrank.operators.sessions import SESSION_KEY, flatten_sessions
from funnelrank.sources.schemas import VISITOR_ID_COLUMN


def find_double_counted_conversions(
    delivered: DataFrame,
    native_conversions: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find delivered conversions followed by a native purchase from the same click or visitor within the lookback.

    An id can have many uploads and many purchases, so this avoids a many-to-many join. The total for a range is
    the total from its start onward minus the total after its end, both computed as running totals in reverse
    time order.
    """
    click_ids = F.array_distinct(
        F.array_compact(F.array("gclid", synthetic_click_id(F.col(VISITOR_ID_COLUMN))))
    )
    reversed_time = -epoch_micros(F.col("conversion_time"))
    orders = native_conversions.select(
        "conversion_id", VISITOR_ID_COLUMN, "gclid", "conversion_time", "value_micros"
    ).distinct()
    purchases = orders.select(
        F.explode(click_ids).alias("click_id"),
        reversed_time.alias("reversed_time"),
        F.lit(1).alias("purchases"),
        F.zeroifnull("value_micros").alias("micros"),
        F.col("conversion_time").alias("first_at"),
    )
    is_range_start = F.col("sign") > 0
    exclusive_end = reversed_time - lookback_days * MICROS_PER_DAY - 1
    converted_ids = native_conversions.select(
        F.explode(click_ids).alias("click_id")
    ).distinct()
    range_bounds = (
        join_lookup(delivered, converted_ids, ["click_id"], "left_semi")
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .withColumn(
            "reversed_time",
            F.when(is_range_start, reversed_time).otherwise(exclusive_end),
        )
    )
    aggregations = {"purchases": F.sum, "micros": F.sum, "first_at": F.min}
    running_totals = aggregate_as_of(
        range_bounds,
        purchases,
        "click_id",
        "reversed_time",
        aggregations,
        MICROS_PER_HOUR,
    )
    range_totals = running_totals.groupBy(*CONVERSION_KEY).agg(
        F.sum(F.col("sign") * F.col("purchases")).alias("native_matches"),
        F.min(F.when(is_range_start, F.col("first_at"))).alias("first_native_at"),
        F.sum(F.col("sign") * F.col("micros")).alias("native_value_micros"),
    )
    return range_totals.filter(F.col("native_matches") > 0)


def compute_conversion_lag(
    native_conversions: DataFrame, clicks: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Summarize, per account, the lag in days between a click id's first occurrence and each of its purchases."""
    first_clicks = clicks.groupBy("gclid").agg(F.min("clicked_at").alias("clicked_at"))
    purchases = native_conversions.select(
        "conversion_id", "account_id", "gclid", "conversion_time"
    ).distinct()
    lag_days = (
        epoch_micros(F.col("conversion_time")) - epoch_micros(F.col("clicked_at"))
    ) / MICROS_PER_DAY
    lags = join_lookup(purchases, first_clicks, ["gclid"]).select(
        "account_id",
        "conversion_id",
        F.when(lag_days >= 0, lag_days).alias("lag"),
        (lag_days >= 0).alias("is_matched"),
    )
    ranked = with_positions(
        lags, "lag", ["conversion_id"], ["account_id", "is_matched"]
    )
    return ranked.groupBy("account_id").agg(
        F.count("*").alias("conversions"),
        F.count("lag").alias("matched"),
        F.count_if(F.col("lag") <= lookback_days).alias(f"within_{lookback_days}_days"),
        exact_quantile("lag", 0.5).alias("median_lag_days"),
        exact_quantile("lag", 0.95).alias("p95_lag_days"),
    )


def match_clicks(
    clicks: DataFrame, conversions: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Join each conversion to every click event with the same click id in the preceding lookback window.

    Adding the day to the join key spreads a hot click id across partitions and prunes clicks from days outside
    the window. Adaptive query execution splits any partition that is still skewed.
    """
    click_ts = epoch_micros(F.col("clicked_at"))
    conversion_ts = epoch_micros(F.col("conversion_time"))
    conversion_day = floor_div(conversion_ts, MICROS_PER_DAY)
    exploded_conversions = conversions.withColumn(
        "click_day",
        F.explode(F.sequence(conversion_day - lookback_days, conversion_day)),
    )
    return (
        clicks.withColumn("click_day", floor_div(click_ts, MICROS_PER_DAY))
        .join(exploded_conversions, ["gclid", "click_day"])
        .filter((conversion_ts - click_ts).between(0, lookback_days * MICROS_PER_DAY))
        .select(
            "conversion_id",
            "user_pseudo_id",
            "clicked_at",
            "gclid",
            "conversion_time",
            "value_micros",
        )
    )


def attribute_first_and_last_touch(sessions: DataFrame) -> DataFrame:
    """Aggregate buyers, orders and revenue by first-touch medium and converting (last-touch) medium."""
    identified_sessions = flatten_sessions(sessions).filter(
        is_present(F.col(VISITOR_ID_COLUMN))
    )
    touchpoints = identified_sessions.withColumn("medium", or_not_set(F.col("medium")))
    start_time = F.col("visitstarttime")
    sort_key = F.struct("session_date", start_time.isNull(), start_time, "medium")
    purchases = touchpoints.filter(F.col("totals.transactions") > 0)
    buyer_touchpoints = join_lookup(
        touchpoints,
        purchases.select(VISITOR_ID_COLUMN).distinct(),
        [VISITOR_ID_COLUMN],
        "left_semi",
        spread_by=SESSION_KEY,
    )
    first_touch = buyer_touchpoints.groupBy(VISITOR_ID_COLUMN).agg(
        F.min(sort_key)["medium"].alias("first_medium")
    )
    purchase_totals = purchases.groupBy(
        VISITOR_ID_COLUMN, F.col("medium").alias("converting_medium")
    ).agg(
        F.sum("transactions").alias("orders"), F.sum("revenue_micros").alias("micros")
    )
    by_medium_pair = purchase_totals.join(first_touch, VISITOR_ID_COLUMN).groupBy(
        "first_medium", "converting_medium"
    )
    return by_medium_pair.agg(
        F.count("*").alias("buyers"),
        F.sum("orders").alias("conversions"),
        F.sum("micros").alias("revenue_micros"),
    )
