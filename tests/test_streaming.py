"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from funnelrank.config import FULL_MODEL, DateRange, RunSchedule, StreamTriggerSettings
from funnelrank.functions.score import raw_score
from funnelrank.operators.events import deduplicate_events, hourly_funnel
from funnelrank.operators.features import build_visitor_features
from funnelrank.sources import incremental
from funnelrank.sources.schemas import SchemaError
from funnelrank.streaming import jobs
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    NOON,
    write_stream_files,
    to_epoch_seconds,
    event,
    make_dataframe,
    hit,
    lead,
    make_purchase,
    session,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def feed(spark, tmp_path, out):
    """Return a helper that runs a job on new rows, first deleting its last checkpoint commit to simulate a crash."""

    def run_job(job, settings=None, **tables):
        commits = sorted(Path(out.path("checkpoint/commits")).glob("[0-9]*"))
        if commits:
            commits[-1].unlink()
            commits[-1].with_name(f".{commits[-1].name}.crc").unlink(missing_ok=True)
        return job(
            spark,
            write_stream_files(tmp_path / "inbox", **tables),
            output=out.root,
            **(settings or {}),
        ).collect()

    return run_job


def shuffle_and_split(rows, num_batches=3):
    rows = random.Random(2).sample(rows, len(rows))
    return [rows[offset::num_batches] for offset in range(num_batches)]


def minutes_after_noon(minutes, **timedelta_kwargs):
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def test_hourly_funnel_deduplicates_events_across_batches(spark, feed):
    events = generate_edge_case_tables()["tag_events"]
    for batch in shuffle_and_split(events):
        actual = feed(jobs.stream_hourly_funnel, tag_events=batch)
    assert_same_rows(
        actual,
        hourly_funnel(
            deduplicate_events(make_dataframe(spark, "tag_events", events))
        ).collect(),
    )


def test_events_differing_only_in_nulls_or_microseconds_are_not_duplicates(feed):
    variants = [
        {"event_items": items}
        for items in (None, [], [None], [{"item_id": None}], [{"item_id": ""}])
    ]
    events = [event("a") | variant for variant in variants] + [
        event("a", at=minutes_after_noon(0, microseconds=1))
    ]
    assert [
        row.event_count
        for row in feed(jobs.stream_hourly_funnel, tag_events=events * 2)
    ] == [6]


def test_streaming_visitor_scores_match_batch_scores(spark, feed):
    sessions = generate_edge_case_tables()["web_sessions"]
    for batch in shuffle_and_split(sessions):
        actual = feed(jobs.stream_visitor_scores, web_sessions=batch)
    features_df = build_visitor_features(
        make_dataframe(spark, "web_sessions", sessions)
    ).dropna(subset="fullvisitorid")
    expected = features_df.select(
        "fullvisitorid",
        "session_rows",
        raw_score(FULL_MODEL),
        F.col("completed_purchases") > 0,
        "last_visit_unixts",
    )
    assert_same_rows(actual, expected.collect())


def test_late_events_extend_and_merge_sessions(feed):
    def sessionize(*events):
        rows = feed(jobs.stream_sessionize_events, tag_events=events)
        return sorted(
            (row.user_pseudo_id, row.first_event_at, row.last_event_at, row.event_count)
            for row in rows
        )

    past_timeout = minutes_after_noon(60, microseconds=1)
    session_b = ("b", NOON, NOON, 1)
    assert sessionize(
        event("a"),
        event("a", at=minutes_after_noon(30)),
        event("a", at=past_timeout),
        event("b"),
        event(None),
    ) == [
        ("a", NOON, minutes_after_noon(30), 2),
        ("a", past_timeout, past_timeout, 1),
        session_b,
    ]
    assert sessionize(
        event("a", at=minutes_after_noon(45)), event("a", session_id=9)
    ) == [("a", NOON, past_timeout, 4), session_b]
    assert sessionize(event("a", at=minutes_after_noon(-30))) == [
        ("a", minutes_after_noon(-30), past_timeout, 5),
        session_b,
    ]
    assert sessionize(event("a", at=minutes_after_noon(90))) == [
        ("a", minutes_after_noon(-30), minutes_after_noon(90), 6),
        session_b,
    ]


def test_clicks_and_conversions_join_once_regardless_of_arrival_order(feed):
    def run_join(events, purchases):
        rows = feed(
            jobs.stream_click_conversions,
            tag_events=events,
            native_conversions=purchases,
        )
        return sorted(
            (row.conversion_id, row.user_pseudo_id or "nobody") for row in rows
        )

    window_end = NOON + timedelta(14)
    pending_purchases = [
        make_purchase(1, window_end, gclid="y"),
        make_purchase(2, window_end + timedelta(microseconds=1), gclid="y"),
    ]
    assert (
        run_join([event("a", gclid="x"), event(None, gclid="x")], pending_purchases)
        == []
    )
    assert run_join([event("b", gclid="y")], []) == [(1, "b")]
    all_matches = [(1, "b"), (3, "a"), (3, "nobody")]
    assert run_join([], [make_purchase(3, window_end, gclid="x")]) == all_matches
    purchase_before_click = make_purchase(
        4, NOON - timedelta(microseconds=1), gclid="x"
    )
    assert (
        run_join(
            [event(None, "scroll", gclid="x")],
            [*pending_purchases, purchase_before_click],
        )
        == all_matches
    )


def test_conversions_are_written_once_and_never_updated(spark, feed, out):
    def export_leads(*leads):
        rows = feed(jobs.stream_conversion_feed, scored_leads=leads)
        return sorted((row.click_id, row.conversion_value) for row in rows)

    assert export_leads(lead(tier="TIER_X"), lead("")) == []
    assert export_leads(lead("a", 10.0), lead("a", 20.0)) == [("LEAD_SCORE_a", "20.00")]
    assert export_leads(lead("a", 99.0), lead("b", 5.0)) == [
        ("LEAD_SCORE_a", "20.00"),
        ("LEAD_SCORE_b", "5.00"),
    ]
    dead_letters_df = spark.read.parquet(
        out.path("dead_letters"), recursiveFileLookup=True
    )
    assert sorted(row.reject_reason for row in dead_letters_df.collect()) == [
        "missing_id",
        "unknown_tier",
    ]


def test_late_purchase_rescores_only_affected_runs(feed, out):
    settings = {
        "schedule": RunSchedule(
            DateRange(date(2017, 4, 1), date(2017, 4, 9)), window_days=3, lag_days=1
        )
    }

    def refresh_and_get_run_days(*sessions):
        return sorted(
            row.as_of.day
            for row in feed(jobs.daily_score_refresh, settings, web_sessions=sessions)
        )

    def list_april_2_files():
        return set(Path(out.path("score_history/as_of=2017-04-02")).iterdir())

    assert refresh_and_get_run_days(session("a", 1, day=date(2017, 4, 1))) == [2, 3, 4]
    assert refresh_and_get_run_days(session("a", 2, day=date(2017, 4, 5))) == [
        2,
        3,
        4,
        6,
        7,
        8,
    ]
    original_files = list_april_2_files()
    assert refresh_and_get_run_days(session("a", 3, [hit("6")], date(2017, 4, 3))) == [
        2,
        3,
        7,
        8,
    ]
    assert list_april_2_files() == original_files


def test_newly_scheduled_run_scores_previously_ingested_rows(spark, tmp_path, out):
    data_dir = write_stream_files(
        tmp_path / "inbox", web_sessions=[session("a", day=date(2017, 4, 1))]
    )

    def refresh_and_get_run_days(last_run_day: int):
        schedule = RunSchedule(DateRange(date(2017, 4, 1), date(2017, 4, last_run_day)))
        rows = jobs.daily_score_refresh(
            spark, data_dir, output=out.root, schedule=schedule
        ).collect()
        return [row.as_of.day for row in rows]

    assert refresh_and_get_run_days(last_run_day=2) == []
    assert refresh_and_get_run_days(last_run_day=3) == [3]


def test_running_stream_processes_one_file_per_micro_batch(spark, tmp_path, out):
    data_dir = write_stream_files(tmp_path / "inbox", tag_events=[event("a")])
    write_stream_files(tmp_path / "inbox", tag_events=[event("a"), event("b")])
    trigger_settings = StreamTriggerSettings(every="100 milliseconds", max_files=1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_hourly_funnel,
            spark,
            data_dir,
            output=out.root,
            pace=trigger_settings,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert [row.event_count for row in future.result().collect()] == [2]
    assert out.holds("hourly_funnel/manifest-1")


def test_stream_validates_schema_before_starting(spark, tmp_path, out):
    spark.range(1).write.parquet(str(tmp_path / "tag_events.parquet"))
    with pytest.raises(SchemaError, match="event_name is missing"):
        jobs.stream_hourly_funnel(spark, str(tmp_path), output=out.root)


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_hourly_funnel,
        jobs.stream_sessionize_events,
        jobs.stream_click_conversions,
        jobs.stream_conversion_feed,
        jobs.stream_visitor_scores,
        jobs.daily_score_refresh,
    ],
)
def test_files_read_per_batch_are_bounded_with_long_history_and_late_data(
    spark, tmp_path, monkeypatch, job
):
    file_counts = []
    original_read = incremental.PartitionedLog.read

    def read_and_count_files(log, partitions=None, before=None):
        df = original_read(log, partitions, before)
        if partitions is not None:
            file_counts.append(len(df.inputFiles()))
        return df

    def run_job(name: str, batches: list[list]):
        for timestamps in batches:
            data_dir = write_stream_files(
                tmp_path / name,
                tag_events=[event("a", at=ts, gclid="x") for ts in timestamps],
                native_conversions=[
                    make_purchase(to_epoch_seconds(ts), ts, gclid="x")
                    for ts in timestamps
                ],
                scored_leads=[
                    lead("a", last_visit_unixts=to_epoch_seconds(ts))
                    for ts in timestamps
                ],
                web_sessions=[
                    session("a", 1, [hit("3", "boots")], ts.date()) for ts in timestamps
                ],
            )
        schedule_settings = {
            "schedule": RunSchedule(DateRange(date(2017, 4, 12), date(2017, 4, 12)))
        }
        settings = schedule_settings if job is jobs.daily_score_refresh else {}
        return job(
            spark,
            data_dir,
            output=f"{data_dir}-output",
            pace=StreamTriggerSettings(max_files=1),
            **settings,
        ).count()

    monkeypatch.setattr(incremental, "MAX_PIECES_PER_PARTITION", 2)
    monkeypatch.setattr(incremental.PartitionedLog, "read", read_and_count_files)
    day_offsets = [range(0, 200, 20), [200], [200], [200], [200], [200, 0]]
    batches = [
        [minutes_after_noon(index, days=day) for day in offsets]
        for index, offsets in enumerate(day_offsets)
    ]
    row_count = run_job("in-steps", batches)
    # Each batch after the first touches at most two partitions, each with at most two files.
    assert 0 < max(file_counts) <= 2 * 2
    assert row_count == run_job("at-once", [sum(batches, [])]) > 0
