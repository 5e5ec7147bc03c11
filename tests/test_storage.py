"""Tests for schema validation, shard loading and table upserts."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from funnelrank.catalog import JOBS
from funnelrank.config import DateRange, RunSchedule, SettingsError
from funnelrank.operators.event_sessions import (
    event_features,
    nest_sessions,
    summarize_sessions,
)
from funnelrank.operators.features import build_visitor_features
from funnelrank.plain_sql import load_statement
from funnelrank.plans.activation.identities import crm_score_sync
from funnelrank.plans.exports.ledger import delivery_ledger_merge
from funnelrank.plans.ingest.jobs import (
    events_to_sessions,
    load_event_shards,
    load_session_shards,
)
from funnelrank.plans.scoring.history import (
    get_current_scores_table,
    current_scores_upsert,
    rolling_scores,
)
from funnelrank.plans.scoring.snapshot import lead_score_table
from funnelrank.sources.incremental import KeyedTable
from funnelrank.sources.schemas import (
    LONG,
    SCORED_LEADS_SCHEMA,
    STRING,
    SchemaError,
    struct,
)
from funnelrank.sources.tables import read_catalog_table, read_table, scan_sessions
from tests.builders import (
    NOON,
    make_arrow_table,
    to_epoch_seconds,
    event,
    make_dataframe,
    hit,
    lead,
    session,
    upload,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows

FIRST, SECOND = date(2017, 4, 1), date(2017, 4, 2)


def test_scan_fails_fast_and_reports_missing_and_mistyped_columns(spark, tmp_path):
    sessions_df = make_dataframe(spark, "web_sessions", [session("1")])
    invalid_columns = {
        "totals": F.col("totals").dropFields("bounces"),
        "fullvisitorid": F.lit(1),
    }
    sessions_df.withColumns(invalid_columns).write.parquet(
        str(tmp_path / "web_sessions.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="fullvisitorid is int, not string; column totals.bounces is missing",
    ):
        scan_sessions(spark, str(tmp_path))


def test_accepts_different_column_case_narrower_integers_and_extra_columns(
    spark, tmp_path
):
    leads_df = make_dataframe(spark, "scored_leads", [lead()])
    exported_df = leads_df.withColumnRenamed("fullvisitorid", "fullVisitorId")
    exported_df = exported_df.withColumns(
        {"batch_id": F.lit(1), "note": F.lit("extra")}
    )
    exported_df.write.parquet(str(tmp_path / "scored_leads.parquet"))
    exported_df.createOrReplaceTempView("exported_leads")
    assert (
        read_table(spark, str(tmp_path), "scored_leads").collect() == leads_df.collect()
    )
    assert (
        read_catalog_table(spark, "exported_leads", SCORED_LEADS_SCHEMA).collect()
        == leads_df.collect()
    )


def test_rejects_output_folder_with_unmanaged_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        tag_events=[event("a", session_id=1)],
        web_sessions=[session("precious")],
    )
    with pytest.raises(SettingsError, match="no job of this library wrote"):
        events_to_sessions(spark, data_dir, output=data_dir)
    assert scan_sessions(spark, data_dir).first().fullvisitorid == "precious"


def shards(input_dir: Path, rows_by_day: dict[date, list[dict]]) -> str:
    input_dir.mkdir()
    for day, rows in rows_by_day.items():
        pq.write_table(
            make_arrow_table("web_sessions", rows),
            input_dir / f"sessions_{day:%Y%m%d}.parquet",
        )
    return str(input_dir)


def test_shard_overwrites_only_its_date_partition(spark, tmp_path, out):
    first_day_rows = [session("007", None, [hit(None), hit("2", None)], FIRST)] * 2 + [
        session(None, day=FIRST) | {"hits": None}
    ]
    input_dir = shards(
        tmp_path / "first",
        {FIRST: first_day_rows, SECOND: [session("early", day=SECOND)]},
    )
    # This deliberately corrupt shard is outside the date range and must never be opened.
    Path(input_dir, "sessions_20170501.parquet").write_text("not parquet")
    load_session_shards(spark, input_dir, output=out.root)

    reloaded_rows = [
        session("early", day=SECOND),
        session("late", day=SECOND) | {"exported_at": datetime(2017, 4, 4)},
    ]
    totals_df = load_session_shards(
        spark, shards(tmp_path / "second", {SECOND: reloaded_rows}), output=out.root
    )
    assert sorted(totals_df.collect()) == [
        (FIRST, 3, 1, 4, 2, 0, 0),
        (SECOND, 2, 2, 0, 0, 0, 1),
    ]
    expected = make_dataframe(spark, "web_sessions", first_day_rows + reloaded_rows)
    assert_same_rows(
        scan_sessions(spark, out.root).select(expected.columns).collect(),
        expected.collect(),
    )

    remaining_totals_df = load_session_shards(
        spark, shards(tmp_path / "third", {SECOND: []}), output=out.root
    )
    assert [row.session_date for row in remaining_totals_df.collect()] == [FIRST]


def test_invalid_shard_aborts_load(spark, tmp_path, out):
    input_dir = shards(tmp_path / "incomplete", {FIRST: [session("a", day=FIRST)]})
    pq.write_table(
        make_arrow_table("web_sessions", []).drop_columns("hits"),
        f"{input_dir}/sessions_20170402.parquet",
    )
    with pytest.raises(SchemaError, match="20170402.parquet: column hits is missing"):
        load_session_shards(spark, input_dir, output=out.root)
    with pytest.raises(SparkRuntimeException, match="undelivered day 2017-04-02"):
        load_session_shards(
            spark,
            shards(tmp_path / "stray", {FIRST: [session("a", day=SECOND)]}),
            output=out.root,
        )
    assert not list(Path(out.root).rglob("*.snappy.parquet"))


def test_sessions_built_from_events_match_event_features(spark, awkward_data, out):
    events = read_table(spark, awkward_data, "tag_events")
    events_to_sessions(spark, awkward_data, output=out.root)
    assert_same_rows(
        build_visitor_features(scan_sessions(spark, out.root)).collect(),
        event_features(events).collect(),
    )
    reasons = dict(
        spark.read.parquet(out.path("set_aside")).groupBy("reason").count().collect()
    )
    assert (
        reasons["missing_visitor"] == events.filter("user_pseudo_id IS NULL").count()
        and reasons["missing_session"]
    )


def test_nested_session_has_numbered_hits_and_first_known_traffic_source(spark):
    cart = event(
        "a",
        "add_to_cart",
        NOON + timedelta(milliseconds=1500),
        session_id=5,
        medium="email",
        term="boots",
    )
    events = [
        cart | {"event_items": [{"item_id": "x"}]},
        event("a", session_id=5, medium="cpc", page_location="/home"),
    ]
    (session_row,) = nest_sessions(
        make_dataframe(spark, "tag_events", events)
    ).collect()
    assert session_row.trafficsource == (
        None,
        "cpc",
        "boots",
        None,
    ) and session_row.totals == (1, 1, 0, 0, 0)
    assert session_row.hits == [
        (1, 0, ("/home",), ("0",), None),
        (2, 1500, (None,), ("3",), [("x",)]),
    ]


def test_oversized_session_is_split_but_summarized_as_one(many_slices, awkward_data):
    sessions_df = nest_sessions(
        read_table(many_slices, awkward_data, "tag_events"), max_hits=4
    )
    assert sessions_df.agg(
        F.max(F.size("hits")), F.bool_or(F.col("totals").isNull())
    ).first() == (4, True)
    assert_matches_sql(
        summarize_sessions(sessions_df),
        load_statement("events_to_sessions"),
        awkward_data,
    )


@pytest.fixture(scope="module")
def whole_and_in_parts(spark, awkward_data, tmp_path_factory):
    events_df = read_table(spark, awkward_data, "tag_events")
    data_dirs = []
    for max_hits in (10**6, 4):
        data_dirs.append(write_tables(tmp_path_factory.mktemp("built"), ad_accounts=[]))
        nest_sessions(events_df, max_hits).write.parquet(
            f"{data_dirs[-1]}/web_sessions.parquet"
        )
    return data_dirs


def test_split_sessions_match_event_features(spark, awkward_data, whole_and_in_parts):
    unsplit_df, split_df = (
        scan_sessions(spark, data_dir) for data_dir in whole_and_in_parts
    )
    assert split_df.count() > unsplit_df.count()
    expected = event_features(read_table(spark, awkward_data, "tag_events"))
    assert_same_rows(build_visitor_features(split_df).collect(), expected.collect())


@pytest.mark.parametrize(
    "job",
    """baseline_kpis channel_kpis traffic_kpis session_facts session_hit_rows funnel_product_rows visit_funnels
    session_quality_audit partition_coverage extended_visitor_features approx_rolling_reach keyword_coverage
    holdout_validation rolling_scores stream_visitor_scores""".split(),
)
def test_splitting_sessions_does_not_change_job_results(spark, whole_and_in_parts, job):
    def run_job(data_dir: str):
        settings = {"output": f"{data_dir}/output"} if job.startswith("stream") else {}
        return JOBS[job](spark, data_dir, **settings).collect()

    assert_same_rows(*map(run_job, whole_and_in_parts))


def test_event_loads_move_session_without_rewriting_other_partitions(
    spark, tmp_path, out
):
    def april_ts(day: int, hour: int) -> datetime:
        return datetime(2017, 4, day, hour)

    def load_events(name: str, events_by_day: dict[int, list[dict]]):
        (tmp_path / name).mkdir()
        for day, events in events_by_day.items():
            pq.write_table(
                make_arrow_table("tag_events", events),
                tmp_path / name / f"events_201704{day:02}.parquet",
            )
        # This deliberately corrupt shard is outside the date range and must never be opened.
        (tmp_path / name / "events_20170501.parquet").write_text("not parquet")
        totals = load_event_shards(
            spark, str(tmp_path / name), output=out.root
        ).collect()
        return sorted(
            (row.session_date.day, row.sessions, row.hit_count) for row in totals
        )

    def list_april_9_files():
        return set(
            Path(out.path("web_sessions.parquet/session_date=2017-04-09")).iterdir()
        )

    april_2_events = [
        event("a", at=april_ts(2, 1), session_id=1),
        event("b", at=april_ts(2, 5), session_id=1),
        event(None, at=april_ts(2, 6)),
    ]
    assert load_events(
        "first", {2: april_2_events, 9: [event("c", at=april_ts(9, 0), session_id=1)]}
    ) == [(2, 2, 2), (9, 1, 1)]
    original_files = list_april_9_files()
    for name in ("late", "late again"):
        assert load_events(
            name, {1: [event("a", at=april_ts(1, 23), session_id=1)]}
        ) == [(1, 1, 2), (2, 1, 1), (9, 1, 1)]
    assert load_events("withdrawn", {1: []}) == [(2, 2, 2), (9, 1, 1)]
    assert (
        list_april_9_files() == original_files
        and spark.read.parquet(out.path("set_aside")).count() == 1
    )


def test_keyed_table_handles_replays_interrupted_writes_and_compaction(spark, out):
    schema = struct(key=STRING, value=LONG)
    table = KeyedTable(out, schema, ["key"], partition=F.lit(0), max_pieces=2)

    def make_df(*pairs):
        return spark.createDataFrame(pairs, schema)

    table.apply(make_df(("a", 1), ("b", 1), (None, 1)))
    table.apply(make_df(("a", 2), (None, 2)), deletes=make_df(("a", 1), ("b", 1)))
    table.apply(make_df(("a", 99)), batch=1)
    # Simulate a write that was interrupted before it was committed.
    for relative_path in ("batch-2/part=0/part-0.parquet", "manifest-2/pieces.json"):
        Path(out.path(relative_path)).parent.mkdir(parents=True)
        Path(out.path(relative_path)).write_text("half")
    table = KeyedTable(out, schema, ["key"], partition=F.lit(0), max_pieces=2)
    assert dict(table.read().collect()) == {"a": 2, None: 2}

    for _ in range(4):
        table.merge(
            make_df(("a", 10), ("c", 1)),
            lambda df: df.groupBy("key").agg(F.sum("value").alias("value")),
        )
    assert dict(table.read().collect()) == {"a": 42, "c": 4, None: 2}
    assert {Path(file).parents[1].name for file in table.read().inputFiles()} == {
        "compacted-5",
        "batch-5",
    }


@pytest.mark.parametrize("job", [delivery_ledger_merge, crm_score_sync])
def test_handles_out_of_order_and_repeated_loads(spark, awkward_data, out, job):
    job(spark, awkward_data, since=datetime(2017, 5, 1, 4), output=out.root)
    rerun_df = job(
        spark,
        awkward_data,
        load_cuts=(datetime(2017, 4, 1), datetime(2017, 4, 18)),
        output=out.root,
    )
    assert_matches_sql(rerun_df, load_statement(job.__name__), awkward_data)


def test_ledger_load_reads_only_affected_conversion_date_partitions(
    spark, tmp_path, out
):
    early = upload("a", NOON - timedelta(30))
    late = upload("b", NOON, status="failed")
    delivery_ledger_merge(
        spark,
        write_tables(tmp_path / "first", upload_log=[early, late]),
        output=out.root,
    )
    (unaffected_file,) = Path(out.root).glob(
        f"ledger/*/part={to_epoch_seconds(early['conversion_time']) // 86_400}/*.parquet"
    )
    # Corrupt the file so that any read of this date partition fails.
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_text("not parquet")
    retry_dir = write_tables(
        tmp_path / "second", upload_log=[upload("b", NOON, upload_id=2)]
    )
    delivery_ledger_merge(spark, retry_dir, output=out.root)
    unaffected_file.write_bytes(original_bytes)
    ledger_df = delivery_ledger_merge(spark, retry_dir, output=out.root)
    assert dict(ledger_df.select("click_id", "delivered_upload_id").collect()) == {
        "a": 1,
        "b": 2,
    }


@pytest.mark.parametrize("since", [None, datetime(2017, 6, 1)])
def test_crm_sync_handles_reassigned_added_and_deleted_contacts(
    spark, tmp_path, out, since
):
    def sync(name: str, visitor_by_record: dict[int, str | None], **settings):
        contacts = [
            {"record_id": record, "fullvisitorid": visitor}
            for record, visitor in visitor_by_record.items()
        ]
        data_dir = write_tables(
            tmp_path / name,
            scored_leads=[lead("a", 10.0), lead("b", 90.0)],
            crm_contacts=contacts,
        )
        return sorted(
            row[:3]
            for row in crm_score_sync(
                spark, data_dir, output=out.root, **settings
            ).collect()
        )

    assert sync("before", {1: "a", 2: "a", 3: "b", 4: "b"}) == [
        (1, "a", 10),
        (2, "a", 10),
        (3, "b", 90),
        (4, "b", 90),
    ]
    assert sync("after", {1: "b", 3: "b", 4: None, 5: "a"}, since=since) == [
        (1, "b", 90),
        (3, "b", 90),
        (5, "a", 10),
    ]


def test_current_scores_upsert_matches_scoring_run_and_is_idempotent(
    spark, awkward_data, out
):
    expected = (
        lead_score_table(spark, awkward_data)
        .select("fullvisitorid", "propensity_score", "activation_tier")
        .collect()
    )

    def upsert_and_verify():
        changes_df = current_scores_upsert(spark, awkward_data, output=out.root)
        assert_same_rows(get_current_scores_table(out).read().collect(), expected)
        return {row.change_type for row in changes_df.collect()}

    assert {"insert", "delete", "retier"} <= upsert_and_verify()
    assert upsert_and_verify() == {"same"}


def test_backfill_preserves_other_run_dates(spark, awkward_data, out):
    for day in (FIRST, SECOND):
        rolling_scores(
            spark,
            awkward_data,
            schedule=RunSchedule(DateRange(day, day)),
            output=out.root,
        )
    run_dates_df = (
        spark.read.parquet(out.path("score_history")).select("as_of").distinct()
    )
    assert sorted(row.as_of for row in run_dates_df.collect()) == [FIRST, SECOND]
