"""Jobs that load, flatten and nest the raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelrank.config import DEFAULT_WINDOW, DateRange
from funnelrank.operators import sessions as session_views
from funnelrank.operators.event_sessions import (
    compute_session_control_totals,
    filter_events_by_sessions,
    nest_sessions,
    session_days,
    summarize_sessions,
    unattributable_events,
)
from funnelrank.operators.features import merge_visits, aggregate_visits
from funnelrank.operators.joins import join_lookup
from funnelrank.operators.quality import daily_volume
from funnelrank.operators.sessions import VISIT_KEY
from funnelrank.session import run_concurrently, materialize, materialize_and_measure
from funnelrank.sources.incremental import KeyedTable
from funnelrank.sources.lead_files import (
    explode_leads,
    parse_lead_files,
    scan_lead_files,
    unreadable_files,
)
from funnelrank.sources.outputs import DatePartitionedTable, OutputFolder
from funnelrank.sources.schemas import (
    BUILT_SESSIONS_SCHEMA,
    EVENTS_SCHEMA,
    HITS_BEFORE_COLUMN,
    SESSIONS_SCHEMA,
)
from funnelrank.sources.shards import load_shards, read_shards
from funnelrank.sources.tables import scan_events, scan_sessions

# Session tables are written under their input table name, so one job's output can be the next job's data_dir.
SESSION_TABLE = "web_sessions.parquet"


def load_session_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    output: str | None = None
) -> DataFrame:
    """Load the daily shards in a date range into the session table and return daily control totals.

    ``data_dir`` contains one shard per day, named with a ``YYYYMMDD`` suffix. Each shard overwrites only its own
    date partition, so late or redelivered shards can be handled by rerunning the load.
    """
    table = DatePartitionedTable(
        OutputFolder(spark, output).child(SESSION_TABLE),
        SESSIONS_SCHEMA,
        "session_date",
    )
    load_shards(data_dir, table, window)
    return daily_volume(table.read(window))


def load_event_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    output: str | None = None
) -> DataFrame:
    """Incrementally update the session table from the event shards in a date range and return its control totals.

    ``data_dir`` contains one shard per UTC date, named with a ``YYYYMMDD`` suffix; a redelivered shard replaces the
    previous one. An index tracks each session's event dates, so a load rebuilds only affected sessions, reads only
    their dates, and overwrites only their old and new partitions. The event shards are written last, so an
    interrupted load can be safely rerun.
    """
    new_events, shard_dates = read_shards(
        spark,
        data_dir,
        window,
        EVENTS_SCHEMA,
        "event_date",
        F.to_date("event_timestamp"),
    )
    out = OutputFolder(spark, output)
    key = list(VISIT_KEY)

    def get_partitioned_table(
        name: str, schema: StructType, partition_column: str
    ) -> DatePartitionedTable:
        return DatePartitionedTable(out.child(name), schema, partition_column)

    def merge_event_dates(entries: DataFrame) -> DataFrame:
        return entries.groupBy(key).agg(
            F.array_distinct(F.flatten(F.collect_list("days"))).alias("days")
        )

    sessions = get_partitioned_table(
        SESSION_TABLE, BUILT_SESSIONS_SCHEMA, "session_date"
    )
    events = get_partitioned_table(
        "tag_events.parquet", new_events.schema, "event_date"
    )
    affected_sessions = materialize(
        session_days(new_events.union(events.read_days(shard_dates)))
    )
    index = KeyedTable(out.child("session_days"), affected_sessions.schema, key)
    event_dates = {
        day
        for (day,) in index.merge(affected_sessions, merge_event_dates)
        .select(F.explode("days"))
        .distinct()
        .collect()
    }

    rebuilt_sessions = nest_sessions(
        filter_events_by_sessions(
            new_events.union(events.read_days(event_dates - shard_dates)),
            affected_sessions,
        )
    )
    rebuilt_sessions, metrics = materialize_and_measure(
        rebuilt_sessions, days=F.collect_set("session_date")
    )
    stale_sessions = join_lookup(
        sessions.read_days(event_dates),
        affected_sessions.select(key),
        key,
        "left_semi",
        spread_by=[HITS_BEFORE_COLUMN],
    )
    changed_dates = {
        *metrics["days"],
        *(day for (day,) in stale_sessions.select("session_date").distinct().collect()),
    }
    unchanged_sessions = join_lookup(
        sessions.read_days(changed_dates),
        affected_sessions.select(key),
        key,
        "left_anti",
        spread_by=[HITS_BEFORE_COLUMN],
    )
    quarantined_events = unattributable_events(new_events)
    run_concurrently(
        spark,
        lambda: sessions.replace(
            materialize(unchanged_sessions)
            .unionByName(rebuilt_sessions)
            .hint("rebalance", "session_date"),
            changed_dates,
        ),
        lambda: get_partitioned_table(
            "set_aside", quarantined_events.schema, "event_date"
        ).replace(quarantined_events, shard_dates),
    )
    events.replace(new_events, shard_dates)
    return compute_session_control_totals(sessions.read_days(sessions.days()))


def session_facts(
    spark: SparkSession, data_dir: str, *, window: DateRange | None = None
) -> DataFrame:
    """Flatten nested sessions into a fact table with funnel counts."""
    return session_views.session_facts(scan_sessions(spark, data_dir, window))


def session_hit_rows(
    spark: SparkSession, data_dir: str, *, window: DateRange | None = None
) -> DataFrame:
    """Return one row per hit with its action code and position in the session, to trace scores back to clicks."""
    return session_views.explode_hits(scan_sessions(spark, data_dir, window)).drop(
        "product"
    )


def visit_funnels(
    spark: SparkSession, data_dir: str, *, window: DateRange | None = None
) -> DataFrame:
    """Aggregate session rows by visit.

    ``repeated_rows`` counts the rows after the first on each date, which distinguishes a visit exported more than
    once from one that spans midnight.
    """
    daily_visits = aggregate_visits(
        scan_sessions(spark, data_dir, window), ["session_date"]
    )
    return merge_visits(
        daily_visits, also=[F.sum(F.col("session_rows") - 1).alias("repeated_rows")]
    )


def funnel_product_rows(
    spark: SparkSession, data_dir: str, *, window: DateRange | None = None
) -> DataFrame:
    """Return one row per product view, add-to-cart or checkout, with its position in the session."""
    return session_views.explode_products(scan_sessions(spark, data_dir, window))


def events_to_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange | None = None,
    output: str | None = None
) -> DataFrame:
    """Build a nested session table from the flat event export and return a summary of each session.

    Sessions are partitioned by date, and events missing a visitor or session ID are written to ``set_aside``. This
    is a full rebuild from all events, or those in ``window``; use ``load_event_shards`` for incremental updates.
    """
    events = scan_events(spark, data_dir, window)
    out = OutputFolder(spark, output)
    sessions, _ = run_concurrently(
        spark,
        lambda: out.save(
            SESSION_TABLE,
            nest_sessions(events).hint("rebalance", "session_date"),
            ["session_date"],
        ),
        lambda: out.save("set_aside", unattributable_events(events)),
    )
    return summarize_sessions(sessions)


def scored_file_read(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Read JSON files of scored visitors into typed rows, listing unreadable files in ``quarantine`` with a reason."""
    parsed = parse_lead_files(scan_lead_files(spark, data_dir))
    OutputFolder(spark, output).save_report("quarantine", unreadable_files(parsed))
    return explode_leads(parsed)
