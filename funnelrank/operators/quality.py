"""Data quality checks for the session export: missing and late shards, invalid rows, and high-volume visitors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelrank.config import DateRange
from funnelrank.functions.funnel import PURCHASE, hit_count, product_count
from funnelrank.functions.numbers import total
from funnelrank.functions.text import is_present
from funnelrank.functions.times import explode_date_range, date_in_range
from funnelrank.operators.joins import join_lookup
from funnelrank.operators.sessions import (
    HIT_COUNTS,
    merge_session_parts,
    is_first_session_part,
    with_funnel_counts,
)
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

SHARD_KEY = ["account_id", "session_date"]


def is_late() -> Column:
    """Return whether a session row was exported after its deadline, the day after the session."""
    return F.datediff(F.to_date("exported_at"), "session_date") > 1


def daily_volume(sessions: DataFrame) -> DataFrame:
    """Compute daily control totals for reconciling a load with its source."""
    return sessions.groupBy("session_date").agg(
        F.count_if(is_first_session_part(sessions)).alias("session_rows"),
        F.count_distinct(VISITOR_ID_COLUMN).alias("visitors"),
        F.sum(hit_count()).alias("hit_count"),
        F.sum(product_count()).alias("product_count"),
        total("totals.transactionrevenue").alias("revenue_micros"),
        F.count_if(is_first_session_part(sessions) & is_late()).alias("late_rows"),
    )


def check_shard_coverage(
    sessions: DataFrame, accounts: DataFrame, date_range: DateRange
) -> DataFrame:
    """Flag missing shards and count late-arriving rows for every account and day."""
    exported = sessions.filter(
        date_in_range(date_range) & is_first_session_part(sessions)
    )
    shard_stats = exported.groupBy(SHARD_KEY).agg(
        F.count("*").alias("session_rows"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.count_if(is_late()).alias("late_rows"),
    )
    all_accounts = (
        accounts.select("account_id").union(sessions.select("account_id")).distinct()
    )
    expected_shards = all_accounts.withColumn(
        "session_date", explode_date_range(date_range)
    )
    return expected_shards.join(shard_stats, SHARD_KEY, "left").select(
        *SHARD_KEY,
        F.zeroifnull("session_rows").alias("session_rows"),
        F.col("session_rows").isNull().alias("missing"),
        "first_exported_at",
        "last_exported_at",
        F.zeroifnull("late_rows").alias("late_rows"),
    )


def count_defects(sessions: DataFrame) -> DataFrame:
    """Count the rows with each type of defect that distorts scores, per account and day."""
    sessions = merge_session_parts(with_funnel_counts(sessions), HIT_COUNTS)
    has_purchase_hit = F.col(PURCHASE.feature) > 0
    has_transactions = F.zeroifnull("totals.transactions") > 0
    id_defects = {
        "missing_visitor": ~is_present(F.col(VISITOR_ID_COLUMN)),
        "missing_visit": F.col("visitid").isNull(),
        "bad_start": F.zeroifnull("visitstarttime") <= 0,
    }
    hit_defects = {
        "without_hits": F.col("hit_count") == 0,
        "hit_only_purchase": has_purchase_hit & ~has_transactions,
        "total_only_purchase": has_transactions & ~has_purchase_hit,
    }
    defect_counts = [
        F.count_if(condition).alias(name)
        for name, condition in (id_defects | hit_defects).items()
    ]
    shard_stats = sessions.groupBy(SHARD_KEY).agg(
        F.count("*").alias("session_rows"), *defect_counts
    )

    visits = (
        sessions.dropna(subset=[VISITOR_ID_COLUMN, "visitid"])
        .groupBy(VISITOR_ID_COLUMN, "visitid", *SHARD_KEY)
        .count()
    )
    key_counts = visits.withColumn(
        "rows_anywhere",
        F.sum("count").over(Window.partitionBy(VISITOR_ID_COLUMN, "visitid")),
    )
    duplicates = (
        key_counts.filter(F.col("rows_anywhere") > 1)
        .groupBy(SHARD_KEY)
        .agg(F.sum("count").alias("shared_visit"))
    )
    audit = shard_stats.join(duplicates, SHARD_KEY, "left").fillna(0, ["shared_visit"])
    return audit.select(
        *SHARD_KEY, "session_rows", *id_defects, "shared_visit", *hit_defects
    )


def find_high_volume_visitors(sessions: DataFrame, share: float) -> DataFrame:
    """Find visitors with at least ``share`` of an account's hits. Even a crawler shuffles only one row per task."""
    hits = sessions.select(
        "account_id", VISITOR_ID_COLUMN, hit_count().alias("hits")
    ).filter(F.col("hits") > 0)
    visitor_hits = hits.groupBy("account_id", VISITOR_ID_COLUMN).agg(
        F.sum("hits").alias("estimated_hits")
    )
    account_hits = hits.groupBy("account_id").agg(F.sum("hits").alias("account_hits"))
    return (
        join_lookup(
            visitor_hits.filter(F.col(VISITOR_ID_COLUMN).isNotNull()),
            account_hits,
            ["account_id"],
            "inner",
        )
        .filter(F.col("estimated_hits") / F.col("account_hits") >= share)
        .select("account_id", VISITOR_ID_COLUMN, "account_hits", "estimated_hits")
    )
