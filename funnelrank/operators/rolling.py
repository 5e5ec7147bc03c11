"""Daily scoring runs over a trailing window, all computed in one pass.

Scoring each run separately would shuffle every session once per window that contains it, 30 times by default.
However, a visitor's features change only when one of their active days enters or leaves the window. This module
therefore works on *spans*, the ranges of runs between two such changes, and explodes them into one row per run only
after ranking.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from funnelrank.config import FULL_MODEL, RunSchedule, ScoreModel
from funnelrank.functions.constants import typed_literal
from funnelrank.functions.numbers import int_div, sum_columns
from funnelrank.functions.tiers import DECILES, ntile_at_position
from funnelrank.functions.times import date_in_range
from funnelrank.operators.activity import (
    COUNTERS,
    VISIT_MEASURES,
    VISIT_STATE,
    features_from_counters,
    visit_counter_deltas,
)
from funnelrank.operators.features import (
    count_activity,
    repartition_by_visitor_item,
    viewed_products,
    aggregate_visits,
)
from funnelrank.operators.joins import join_lookup
from funnelrank.operators.ranking import with_positions
from funnelrank.operators.scoring import published_scores, select_leads
from funnelrank.session import materialize_and_measure, task_count
from funnelrank.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    STRING,
    VISITOR_ID_COLUMN,
    struct,
)

SCORE_HISTORY_SCHEMA = struct(
    as_of=DATE,
    fullvisitorid=STRING,
    raw_score=DOUBLE,
    propensity_score=DOUBLE,
    score_decile=LONG,
    activation_tier=STRING,
    last_visit_unixts=LONG,
)

# Target visits and product views per task. Aggregating and sorting this many takes about 100 MB.
ACTIVITY_PER_TASK = 400_000

# Target spans per ranking task. Sorting a partition takes about 100 bytes per span.
SPANS_PER_TASK = 400_000

# Target history rows per write task. Each task sorts its rows by run date before writing.
STORED_ROWS_PER_TASK = 1_000_000

_COUNTER_DELTA_COLUMNS = tuple(
    f"{name}_{direction}" for direction in ("gained", "lost") for name in COUNTERS
)


def score_history(
    sessions: DataFrame,
    schedule: RunSchedule,
    model: ScoreModel = FULL_MODEL,
    by: Sequence[str] = (),
    *,
    last_visit: bool = True,
) -> DataFrame:
    """Return one row per run date and lead, with buyers, score bounds and deciles determined per run window.

    Pass ``last_visit=False`` if ``last_visit_unixts`` is not needed, to keep it out of every shuffle.
    """
    return rank_runs(
        build_lead_spans(sessions, schedule, model, by), by, last_visit=last_visit
    )


def repartition_for_write(history: DataFrame) -> DataFrame:
    """Repartition a score history into balanced partitions of bounded size, each covering few run dates.

    Each lead's position is its run's cumulative row offset plus a hash bucket within the run, and the positions are
    split into equal ranges. A range shuffle would recompute the whole history just to sample it.
    """
    run = F.unix_date("as_of")
    run_counts = dict(history.groupBy(run).count().collect())
    first_run = min(run_counts, default=0)
    last_run = max(run_counts, default=0)
    total_rows = sum(run_counts.values())
    sizes = [run_counts.get(day, 0) for day in range(first_run, last_run + 1)]
    run_offset = F.get(
        typed_literal(list(accumulate(sizes, initial=0)), "array<long>"),
        run - first_run,
    )
    run_size = F.get(typed_literal(sizes, "array<long>"), run - first_run)
    position = run_offset + F.pmod(F.xxhash64(VISITOR_ID_COLUMN), run_size)
    tasks = task_count(history.sparkSession, total_rows, STORED_ROWS_PER_TASK)
    return history.repartitionById(
        tasks, int_div(position * tasks, max(total_rows, 1)).cast("int")
    )


def activity_task_count(spark: SparkSession, activity_rows: int) -> int:
    """Return the number of tasks to use for ``activity_rows`` visits and product views."""
    return task_count(spark, activity_rows, ACTIVITY_PER_TASK)


def build_lead_spans(
    sessions: DataFrame,
    schedule: RunSchedule,
    model: ScoreModel = FULL_MODEL,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the spans of runs in which a visitor is a lead with a constant ``exact_score``."""
    sessions_in_range = sessions.filter(date_in_range(schedule.session_dates))
    daily_key = [*by, "session_date"]
    product_sessions = (
        sessions_in_range if model.uses_products else sessions_in_range.limit(0)
    )
    activity_rows = count_activity(sessions_in_range, products=model.uses_products)
    tasks = activity_task_count(sessions.sparkSession, activity_rows)
    visits = aggregate_visits(sessions_in_range, daily_key, tasks)
    products = viewed_products(product_sessions, daily_key, tasks)
    return select_leads(
        build_feature_spans(visits, products, schedule, by, activity_rows), model
    )


def build_feature_spans(
    visits: DataFrame,
    products: DataFrame,
    schedule: RunSchedule,
    by: Sequence[str] = (),
    activity_rows: int | None = None,
) -> DataFrame:
    """Build visitor features valid from ``first_run`` to ``last_run``, both in days since the Unix epoch.

    ``visits`` and ``products`` are the visit totals and viewed products per ``session_date``. Their row counts set
    the task count, because Spark would size it by shuffle bytes, which are very low for mostly-zero counters. Pass
    any upper bound on their combined row count as ``activity_rows`` to skip counting them. Inputs already aggregated
    with the ``activity_task_count`` for that bound keep their partitioning.
    """
    if activity_rows is None:
        activity_rows = visits.count() + products.count()
    tasks = activity_task_count(visits.sparkSession, activity_rows)
    first_run = F.unix_date(F.lit(schedule.runs.start))
    last_run = F.unix_date(F.lit(schedule.runs.end))
    # Pre-aggregate deltas per day before partitioning by visitor, to spread a crawler's rows over many tasks.
    # Each day is shuffled as one row and is exploded into entry and exit deltas only after the last shuffle.
    daily_deltas = (
        _visit_deltas(visits, schedule, by, tasks)
        .unionByName(
            _product_deltas(products, schedule, by, tasks), allowMissingColumns=True
        )
        .repartition(tasks, *by, VISITOR_ID_COLUMN, "session_date")
        .groupBy(*by, VISITOR_ID_COLUMN, "session_date")
        .agg(
            *sum_columns(*_COUNTER_DELTA_COLUMNS),
            F.max("visitstarttime").alias("visitstarttime"),
        )
        .repartition(tasks, *by, VISITOR_ID_COLUMN)
    )
    run_deltas = _window_entry_exit_deltas(daily_deltas, schedule, by)
    visitor_window = Window.partitionBy(*by, VISITOR_ID_COLUMN).orderBy("run")
    cumulative_window = visitor_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    trailing_window = visitor_window.rangeBetween(
        1 - schedule.window_days, Window.currentRow
    )
    spans = run_deltas.select(
        *by,
        VISITOR_ID_COLUMN,
        F.greatest("run", first_run).alias("first_run"),
        F.coalesce(F.lead("run").over(visitor_window) - 1, last_run).alias("last_run"),
        *[F.sum(name).over(cumulative_window).alias(name) for name in COUNTERS],
        F.max("visitstarttime").over(trailing_window).alias("last_visit_unixts"),
    )
    return features_from_counters(
        spans.filter(
            (F.col("session_rows") > 0) & (F.col("first_run") <= F.col("last_run"))
        )
    )


def _window_entry_exit_deltas(
    days: DataFrame, schedule: RunSchedule, by: Sequence[str]
) -> DataFrame:
    """Explode each day into increments at the ``run`` where it enters the window and decrements where it exits."""
    is_entry = F.col("enters")
    entry_run = F.unix_date("session_date") + schedule.lag_days
    run = (
        F.when(is_entry, entry_run)
        .otherwise(entry_run + schedule.window_days)
        .alias("run")
    )
    deltas = [
        F.when(is_entry, F.col(f"{name}_gained"))
        .otherwise(-F.col(f"{name}_lost"))
        .alias(name)
        for name in COUNTERS
    ]
    visit_start = F.when(is_entry, F.col("visitstarttime")).alias("visitstarttime")
    return (
        days.withColumn("enters", F.explode(F.lit([True, False])))
        .select(*by, VISITOR_ID_COLUMN, run, *deltas, visit_start)
        .filter(F.col("run") <= F.unix_date(F.lit(schedule.runs.end)))
    )


def _item_date_window(item_col: str, by: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by visitor and item (visit or product), ordered by session date."""
    # A leading hash lets the sort distinguish items by a single number instead of comparing their IDs.
    return Window.partitionBy(
        F.xxhash64(*by, VISITOR_ID_COLUMN, item_col), *by, VISITOR_ID_COLUMN, item_col
    ).orderBy(F.unix_date("session_date"))


def _visit_deltas(
    visits: DataFrame, schedule: RunSchedule, by: Sequence[str], tasks: int
) -> DataFrame:
    """Compute the counter deltas for each day of a visit as it enters and exits the window.

    Entry deltas account for the visit's earlier days in the window, and exit deltas for the later days that remain.
    """
    window = _item_date_window("visitid", by)
    max_offset = schedule.window_days - 1
    frames = {
        "entering": window.rangeBetween(-max_offset, 0),
        "leaving": window.rangeBetween(0, max_offset),
    }
    window_totals = repartition_by_visitor_item(visits, "visitid", tasks).withColumns(
        {
            f"{name}_on_{direction}": F.sum(name).over(frame)
            for direction, frame in frames.items()
            for name in VISIT_STATE
        }
    )
    measures = {name: F.col(name) for name in VISIT_MEASURES}
    increments = visit_counter_deltas(
        measures,
        {name: F.col(f"{name}_on_entering") for name in VISIT_STATE},
        suffix="_gained",
    )
    decrements = visit_counter_deltas(
        measures,
        {name: F.col(f"{name}_on_leaving") for name in VISIT_STATE},
        suffix="_lost",
    )
    return window_totals.select(
        *by,
        VISITOR_ID_COLUMN,
        "session_date",
        "visitstarttime",
        *increments,
        *decrements,
    )


def _product_deltas(
    products: DataFrame, schedule: RunSchedule, by: Sequence[str], tasks: int
) -> DataFrame:
    """Compute distinct product count deltas for when a product's first view enters the window or its last exits."""
    window = _item_date_window("productsku", by)
    day = F.col("session_date")

    def is_outside_window(other_day: Column) -> Column:
        return F.coalesce(
            F.abs(F.datediff(day, other_day)) >= schedule.window_days, F.lit(True)
        )

    boundary_flags = {
        "first": is_outside_window(F.lag(day).over(window)),
        "last": is_outside_window(F.lead(day).over(window)),
    }
    increment = F.col("first").cast("long").alias("unique_products_viewed_gained")
    decrement = F.col("last").cast("long").alias("unique_products_viewed_lost")
    product_views = repartition_by_visitor_item(
        products, "productsku", tasks
    ).withColumns(boundary_flags)
    return product_views.filter(F.col("first") | F.col("last")).select(
        *by, VISITOR_ID_COLUMN, day, increment, decrement
    )


def _explode_runs(spans: DataFrame) -> DataFrame:
    return spans.withColumn("run", F.explode(F.sequence("first_run", "last_run")))


def _count_leads_per_run(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``leads`` per group and non-empty ``run`` as a running sum of +1 at each span's start and -1 after its end."""
    boundaries = spans.select(
        *by, F.stack(F.lit(2), "first_run", F.lit(1), F.col("last_run") + 1, F.lit(-1))
    )
    deltas = (
        boundaries.toDF(*by, "first_run", "change")
        .groupBy(*by, "first_run")
        .agg(*sum_columns("change"))
    )
    window = Window.partitionBy(*by).orderBy("first_run")
    interval_cols = {
        "last_run": F.lead("first_run").over(window) - 1,
        "leads": F.sum("change").over(window),
    }
    return _explode_runs(
        deltas.withColumns(interval_cols).filter(F.col("leads") > 0)
    ).select(*by, "run", "leads")


def run_sizes(spans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``scored_visitors`` per run date, omitting empty runs."""
    span_counts = spans.groupBy(*by, "first_run", "last_run").count()
    sizes = (
        _explode_runs(span_counts)
        .groupBy(*by, "run")
        .agg(F.sum("count").alias("scored_visitors"))
    )
    return sizes.select(
        *by, F.date_from_unix_date("run").alias("as_of"), "scored_visitors"
    )


def rank_runs(
    spans: DataFrame, by: Sequence[str] = (), *, last_visit: bool = True
) -> DataFrame:
    """Convert lead spans into the score history, including each lead's last visit time if ``last_visit`` is set.

    The spans are sorted once and every run shares that order. Each row's decile can therefore be derived from the
    ten positions where its run's deciles start, with no per-run sort.
    """
    unused_cols = [] if last_visit else ["last_visit_unixts"]
    projected = spans.select(
        *by,
        VISITOR_ID_COLUMN,
        "first_run",
        "last_run",
        "exact_score",
        "last_visit_unixts",
    ).drop(*unused_cols)
    # Materialize first: the sort samples its input, which would recompute the upstream window functions.
    checkpointed, metrics = materialize_and_measure(projected, spans=F.count("*"))
    tasks = task_count(spans.sparkSession, metrics["spans"], SPANS_PER_TASK)
    ranked = with_positions(
        checkpointed, "exact_score", [VISITOR_ID_COLUMN], by, tasks
    ).drop("lowest", "highest")
    exploded = _explode_runs(ranked)
    run_key = [*by, "run"]
    decile = F.coalesce(
        *[
            F.when(F.col("position") >= F.get("starts", d - 1), d)
            for d in range(DECILES, 0, -1)
        ]
    )
    return (
        join_lookup(
            exploded,
            _decile_starts(ranked, by),
            run_key,
            "inner",
            spread_by=["position"],
        )
        .withColumn("score_decile", decile.cast("long"))
        .withColumns({"as_of": F.date_from_unix_date("run"), **published_scores()})
        .select(
            *by,
            *[name for name in SCORE_HISTORY_SCHEMA.names if name not in unused_cols],
        )
    )


def _decile_starts(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each run's score bounds and ``starts``, the start position of each decile.

    Counting a run's leads per block of positions identifies the few blocks where a decile starts or the run ends, and
    only their rows are numbered. The block size is the square root of the span count, which bounds the partitions of
    both windows to that size.
    """
    run_key = [*by, "run"]
    spans = spans.withColumn(
        "block", int_div(F.col("position"), F.ceil(F.sqrt("group_size")))
    )
    run_window = Window.partitionBy(run_key)
    leads = F.col("leads")
    offset = F.col("below")
    run_position = F.col("place_in_run")
    blocks = _count_leads_per_run(spans, [*by, "block"]).withColumns(
        {
            "below": F.sum(leads).over(run_window.orderBy("block")) - leads,
            "run_size": F.sum(leads).over(run_window),
        }
    )

    def contains_decile_start(first: Column, last: Column) -> Column:
        return (first == 0) | (
            ntile_at_position(first - 1, F.col("run_size"))
            < ntile_at_position(last, F.col("run_size"))
        )

    boundary_blocks = blocks.filter(
        contains_decile_start(offset, offset + leads - 1)
        | (offset + leads == F.col("run_size"))
    )
    block_window = Window.partitionBy(*run_key, "block").orderBy("position")
    starts = F.sort_array(
        F.collect_list(
            F.when(contains_decile_start(run_position, run_position), F.col("position"))
        )
    )
    return (
        join_lookup(
            spans, boundary_blocks, [*by, "block"], "inner", spread_by=["position"]
        )
        .filter(F.col("run").between(F.col("first_run"), F.col("last_run")))
        .withColumn("place_in_run", offset + F.row_number().over(block_window) - 1)
        .groupBy(run_key)
        .agg(
            F.min("exact_score").alias("lowest"),
            F.max("exact_score").alias("highest"),
            starts.alias("starts"),
        )
    )
