"""Streaming jobs that update scores as session files arrive. Both store each batch as partial activity aggregates."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelrank.config import FULL_MODEL, DateRange, RunSchedule, ScoreModel, require
from funnelrank.functions.numbers import sum_columns
from funnelrank.functions.score import raw_score
from funnelrank.operators.activity import (
    ACTIVITY_SCHEMA,
    COUNTERS,
    ACTIVITY_KEY,
    compute_counter_increments,
    features_from_counters,
    fold_activity,
    merge_activity,
    aggregate_partial_activity,
)
from funnelrank.operators.rolling import (
    SCORE_HISTORY_SCHEMA,
    activity_task_count,
    build_feature_spans,
    rank_runs,
    repartition_for_write,
)
from funnelrank.operators.scoring import select_leads
from funnelrank.operators.sessions import select_scoring_columns
from funnelrank.session import run_concurrently
from funnelrank.sources.incremental import (
    KEY_BUCKETS,
    KeyedTable,
    PartitionedLog,
    key_bucket,
)
from funnelrank.sources.outputs import DatePartitionedTable, OutputFolder
from funnelrank.sources.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    VISITOR_ID_COLUMN,
    struct,
)
from funnelrank.streaming.runner import run_batches

_EPOCH = date(1970, 1, 1)
_DAILY_ACTIVITY_SCHEMA = StructType([*struct(session_date=DATE), *ACTIVITY_SCHEMA])
_VISITOR_SCORES_SCHEMA = struct(
    fullvisitorid=STRING,
    raw_score=DOUBLE,
    converted=BOOLEAN,
    last_visit_unixts=LONG,
    **dict.fromkeys(COUNTERS, LONG)
)


def update_visitor_scores(
    sessions_df: DataFrame,
    out: OutputFolder,
    model: ScoreModel = FULL_MODEL,
    trigger_interval: str | None = None,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Upsert each identified visitor's lifetime raw score and conversion flag into a table, and return that table.

    Each batch looks up only its own visits and products and applies the increments to the visitors' counters, so a
    crawler's long history is never re-aggregated. State is hash-partitioned into ``buckets``, and a batch reads only
    the buckets it touches. Compaction reduces the state to one row per visit, product and visitor.
    """
    require(buckets >= 1, "buckets must be at least 1")
    out.pin_settings(model, buckets)
    identified_df = select_scoring_columns(sessions_df).filter(
        F.col(VISITOR_ID_COLUMN).isNotNull()
    )
    activity_bucket = key_bucket(*ACTIVITY_KEY, buckets=buckets)
    visitor_bucket = key_bucket(VISITOR_ID_COLUMN, buckets=buckets)
    activity_log = PartitionedLog(
        out.child("activity"),
        ACTIVITY_SCHEMA,
        activity_bucket,
        sort_by=ACTIVITY_KEY,
        fold=fold_activity,
    )
    scores_table = KeyedTable(
        out.child("visitor_scores"),
        _VISITOR_SCORES_SCHEMA,
        [VISITOR_ID_COLUMN],
        visitor_bucket,
    )

    def aggregate_by_visitor(counters_df: DataFrame) -> DataFrame:
        return counters_df.groupBy(VISITOR_ID_COLUMN).agg(
            *sum_columns(*COUNTERS),
            F.max("last_visit_unixts").alias("last_visit_unixts")
        )

    def rescore_visitors(counters_df: DataFrame) -> DataFrame:
        score_columns = {
            "raw_score": raw_score(model),
            "converted": F.col(model.purchase_measure) > 0,
        }
        return features_from_counters(aggregate_by_visitor(counters_df)).withColumns(
            score_columns
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df, affected_buckets = activity_log.locate(
            aggregate_partial_activity(batch_df)
        )
        increments_df = aggregate_by_visitor(
            compute_counter_increments(
                new_df, activity_log.read(affected_buckets, before=batch_id)
            )
        )
        run_concurrently(
            out.spark,
            lambda: activity_log.append(new_df, batch_id),
            lambda: scores_table.merge(increments_df, rescore_visitors, batch_id),
        )

    run_batches(identified_df, process_batch, out, trigger_interval)
    return scores_table.read().select(
        VISITOR_ID_COLUMN, "session_rows", "raw_score", "converted", "last_visit_unixts"
    )


def update_score_history(
    sessions_df: DataFrame,
    out: OutputFolder,
    schedule: RunSchedule,
    model: ScoreModel = FULL_MODEL,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Update and return the history of daily scoring runs, stored in a table partitioned by run date.

    A single new row can change a run's score bounds and every visitor's decile, so each batch fully recomputes the
    runs whose windows it overlaps. Runs added to the schedule after their data arrived are backfilled first. All
    other runs are left unchanged.
    """
    out.pin_settings(schedule.window_days, schedule.lag_days, model)
    date_key = ["session_date"]
    history_table = DatePartitionedTable(
        out.child("score_history"), SCORE_HISTORY_SCHEMA, "as_of"
    )
    session_day = F.unix_date("session_date")
    fold_by_date = partial(fold_activity, by=date_key)
    activity_log = PartitionedLog(
        out.child("activity"), _DAILY_ACTIVITY_SCHEMA, session_day, fold=fold_by_date
    )

    def rescore_runs(run_dates: list[date], affected_days: set[int]) -> None:
        for run_range in _group_consecutive_days(
            [
                run
                for run in run_dates
                if not affected_days.isdisjoint(_to_epoch_days(schedule.window(run)))
            ]
        ):
            rescore_schedule = replace(schedule, runs=run_range)
            activity_df = activity_log.read(
                _to_epoch_days(rescore_schedule.session_dates)
            )
            row_count = activity_df.count()
            visits_df, products_df = merge_activity(
                activity_df, date_key, activity_task_count(out.spark, row_count)
            )
            spans_df = build_feature_spans(
                visits_df, products_df, rescore_schedule, activity_rows=row_count
            )
            rescored_df = rank_runs(select_leads(spans_df, model))
            history_table.replace(repartition_for_write(rescored_df), run_range.days())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df, affected_days = activity_log.locate(
            aggregate_partial_activity(batch_df, date_key)
        )
        activity_log.append(new_df, batch_id)
        rescore_runs(schedule.runs.days(), affected_days)

    rescore_runs(
        sorted(set(schedule.runs.days()) - history_table.days()),
        activity_log.partitions(),
    )
    run_batches(
        select_scoring_columns(sessions_df), process_batch, out, trigger_interval
    )
    return history_table.read(schedule.runs)


def _to_epoch_days(date_range: DateRange) -> range:
    return range((date_range.start - _EPOCH).days, (date_range.end - _EPOCH).days + 1)


def _group_consecutive_days(days: list[date]) -> Iterator[DateRange]:
    """Group sorted dates into contiguous ranges."""
    for _, group in groupby(
        enumerate(days), lambda indexed_day: indexed_day[1].toordinal() - indexed_day[0]
    ):
        consecutive_days = [day for _, day in group]
        yield DateRange(consecutive_days[0], consecutive_days[-1])
