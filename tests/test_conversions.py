"""Tests for reading and validating scored leads and exporting them as conversion upload files."""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from funnelrank.config import TIER_1, TIER_2, TIER_3, TIER_4, ExportSettings
from funnelrank.operators.activation import decide_outcomes
from funnelrank.operators.conversions import (
    accepted,
    classify_leads,
    status_counts,
    to_conversions,
    validate_leads,
)
from funnelrank.operators.events import ad_clicks
from funnelrank.plans.exports.exporter import conversion_csv_dry_run
from funnelrank.plans.exports.feeds import (
    account_conversion_feeds,
    daily_conversion_export,
    export_leads,
)
from funnelrank.plans.ingest.jobs import scored_file_read
from funnelrank.sources.lead_files import read_lead_lines
from tests.builders import (
    NOON,
    to_epoch_seconds,
    event,
    make_dataframe,
    lead,
    make_purchase,
    upload,
    write_tables,
)
from tests.comparing import read_report

HEADER = "Google Click ID,Conversion Name,Conversion Time,Conversion Value,Conversion Currency\n"


def read_csv_texts(directory: str) -> list[str]:
    return [
        path.read_bytes().decode() for path in sorted(Path(directory).glob("*.csv"))
    ]


def counts(spark, rows, minimum_tier=TIER_1):
    return tuple(
        classify_leads(make_dataframe(spark, "scored_leads", rows), minimum_tier)
        .agg(*status_counts())
        .first()
    )


def test_valid_lead_maps_to_five_conversion_fields(spark):
    settings = ExportSettings(currency="EUR", multiplier=0.5)
    conversion = to_conversions(
        make_dataframe(spark, "scored_leads", [lead("0042", 61.3)]), settings
    ).first()
    assert conversion == (
        "LEAD_SCORE_0042",
        "Predictive Lead Score - Tier 1",
        "2017-04-10 12:00:00+00:00",
        "30.65",
        "EUR",
    )


def test_accepts_last_visit_as_timestamp(spark):
    schema = "fullvisitorid string, propensity_score double, last_visit_timestamp timestamp_ntz, activation_tier string"
    audience_df = spark.createDataFrame([("7", 1.0, NOON, TIER_1)], schema)
    conversion = to_conversions(
        accepted(classify_leads(audience_df)), ExportSettings()
    ).first()
    assert conversion.conversion_time == "2017-04-10 12:00:00+00:00"


def test_status_counts_respect_minimum_tier_and_sum_to_input(spark):
    rows = [
        lead(),
        lead(""),
        lead(tier=TIER_2),
        lead(tier=TIER_4),
        lead(None, math.nan, TIER_3),
    ]
    assert counts(spark, rows) == (5, 1, 3, 1)
    assert counts(spark, rows, TIER_2) == (5, 2, 2, 1)
    assert counts(spark, rows, TIER_4) == (5, 3, 0, 2)
    assert counts(spark, []) == (0, 0, 0, 0)


def test_invalid_leads_get_first_matching_reject_reason(spark):
    cases = [
        (lead("", math.nan, "tier_1"), "unknown_tier"),
        (lead("", math.nan), "missing_id"),
        (lead(score=math.nan, last_visit_unixts=0), "invalid_score"),
        (lead(score=None), "invalid_score"),
        (lead(score=100.5), "score_out_of_range"),
        (lead(score=-math.inf), "score_out_of_range"),
        *[
            (lead(last_visit_unixts=unix_ts), "invalid_time")
            for unix_ts in (None, 0, -7, 253402300800)
        ],
        (lead(" ", 0.0), None),
        (lead(score=100.0, last_visit_unixts=1), None),
    ]
    validated_df = validate_leads(
        make_dataframe(spark, "scored_leads", [row for row, _ in cases])
    )
    assert [row.reject_reason for row in validated_df.collect()] == [
        reason for _, reason in cases
    ]


def test_csv_quotes_only_fields_with_commas_quotes_or_line_breaks(spark, out):
    expected_fields = {
        " padded ": "LEAD_SCORE_ padded ",
        "back\\slash": "LEAD_SCORE_back\\slash",
        "a,b": '"LEAD_SCORE_a,b"',
        'a"b': '"LEAD_SCORE_a""b"',
        "a\nb": '"LEAD_SCORE_a\nb"',
        "a\rb": '"LEAD_SCORE_a\rb"',
    }
    leads_df = make_dataframe(
        spark, "scored_leads", [lead(visitor) for visitor in expected_fields]
    ).coalesce(1)
    exported_df = export_leads(leads_df, ExportSettings(conversion_name="#1"), out)
    lines = [
        f"{field},#1,2017-04-10 12:00:00+00:00,61.30,USD\n"
        for field in expected_fields.values()
    ]
    assert read_csv_texts(out.path("conversions")) == [HEADER + "".join(lines)]
    assert [row.click_id for row in exported_df.collect()] == [
        f"LEAD_SCORE_{visitor}" for visitor in expected_fields
    ]


def test_empty_feed_writes_header_only(spark, out):
    export_leads(
        make_dataframe(spark, "scored_leads", [lead(tier=TIER_2), lead(score=None)]),
        ExportSettings(),
        out,
    )
    assert read_csv_texts(out.path("conversions")) == [HEADER]
    assert read_report(out.path("counts")) == [
        {"input": 2, "transformed": 0, "skipped": 1, "failed": 1}
    ]
    assert (
        spark.read.parquet(out.path("dead_letters")).first().reject_reason
        == "invalid_score"
    )


def test_unknown_tier_aborts_single_batch_before_any_write(spark, out):
    with pytest.raises(SparkRuntimeException, match="unknown activation tier: TIER_9"):
        export_leads(
            make_dataframe(spark, "scored_leads", [lead(), lead(tier="TIER_9")]),
            ExportSettings(),
            out,
        )
    assert not list(Path(out.root).rglob("part-*"))


def test_rerun_overwrites_daily_export(spark, awkward_data, out):
    first_run_rows = daily_conversion_export(
        spark, awkward_data, output=out.root
    ).collect()
    rerun_df = daily_conversion_export(
        spark, awkward_data, settings=ExportSettings(currency="SEK"), output=out.root
    )
    assert sorted(rerun_df.collect()) == sorted(
        (*row[:4], "SEK") for row in first_run_rows
    )
    (report,) = read_report(out.path("2017-04-30/counts"))
    assert (
        report["transformed"]
        == len(first_run_rows)
        == report["input"] - report["failed"]
    )


def test_writes_partition_per_valid_account_and_reports_rejected_accounts(
    spark, awkward_data, out
):
    feed_df = account_conversion_feeds(spark, awkward_data, output=out.root)
    reject_reasons = {
        row["account_id"]: row["refusal"]
        for row in read_report(out.path("refused_accounts"))
    }
    assert reject_reasons == {
        3: "unknown_minimum_tier",
        4: "invalid_multiplier",
        5: "invalid_multiplier",
    }
    partition_dirs = sorted(
        path.name for path in Path(out.path("conversions")).glob("account_id=*")
    )
    assert partition_dirs == [f"account_id={account_id}" for account_id in (1, 2, 6, 9)]
    assert read_csv_texts(out.path("conversions/account_id=6")) == [HEADER]
    reported_counts = {
        row["account_id"]: row["transformed"] for row in read_report(out.path("counts"))
    }
    assert reported_counts == dict(feed_df.groupBy("account_id").count().collect())


def test_production_feed_suppresses_leads_with_first_matching_reason(spark):
    run_at = NOON + timedelta(14)
    last_visits = {
        "late": run_at + timedelta(seconds=1),
        "old": NOON - timedelta(seconds=1),
    }
    expected = {
        "": ("invalid", None),
        "buyer": ("converted", "c0"),
        "late": ("future", None),
        "old": ("expired", None),
        "organic": ("no_click", None),
        "sent": ("duplicate", "c1"),
        "twin_a": ("send", "c2"),
        "twin_b": ("duplicate", "c2"),
    }
    click_ids = {"": "c9", "buyer": "c0", "sent": "c1", "twin_a": "c2", "twin_b": "c2"}
    events = [event(visitor, gclid=click_id) for visitor, click_id in click_ids.items()]
    events += [
        event("organic", at=NOON + timedelta(seconds=1), gclid="c3"),
        event("twin_a", gclid="b"),
    ]
    audience = [
        lead(
            visitor, last_visit_unixts=to_epoch_seconds(last_visits.get(visitor, NOON))
        )
        for visitor in expected
    ]
    outcomes_df = decide_outcomes(
        make_dataframe(spark, "scored_leads", audience),
        ad_clicks(make_dataframe(spark, "tag_events", events)),
        make_dataframe(
            spark, "native_conversions", [make_purchase(1, fullvisitorid="buyer")]
        ),
        make_dataframe(
            spark,
            "upload_log",
            [upload("c1"), upload("c2", run_mode="dry-run"), upload("c2", status=None)],
        ),
        run_at,
        ExportSettings(),
    )
    assert {
        row.fullvisitorid: (row.outcome, row.click_id) for row in outcomes_df.collect()
    } == expected


LEAD_RECORD = {
    "fullVisitorId": "007",
    "propensity_score": 1.005,
    "activation_tier": TIER_1,
    "last_visit_unixts": 60.9,
}

# Synthetic lead files, most of them intentionally invalid.
FILES = {
    "good.json": json.dumps(
        [
            LEAD_RECORD,
            LEAD_RECORD | {"fullVisitorId": 7},
            LEAD_RECORD | {"activation_tier": TIER_3},
        ]
    ),
    "tier.json": json.dumps([LEAD_RECORD, LEAD_RECORD | {"activation_tier": "TIER_0"}]),
    "blank.json": " \n",
    "cut.json": json.dumps([LEAD_RECORD])[:-1],
    "trailing.json": json.dumps([LEAD_RECORD]) + "]",
    "nan.json": json.dumps([LEAD_RECORD | {"raw_score": math.nan}]),
    "object.json": json.dumps(LEAD_RECORD),
}
UNREADABLE_FILE_REASONS = {
    "blank.json": "blank",
    "cut.json": "malformed_json",
    "trailing.json": "malformed_json",
    "nan.json": "malformed_json",
    "object.json": "not_an_array",
}


def test_dry_run_reads_directory_and_reports_aborted_files(spark, tmp_path, out):
    (tmp_path / "lead_files").mkdir()
    for name, content in FILES.items():
        (tmp_path / "lead_files" / name).write_text(content)
    (row,) = conversion_csv_dry_run(spark, str(tmp_path), output=out.root).collect()
    assert (row.click_id, row.conversion_time, row.conversion_value) == (
        "LEAD_SCORE_007",
        "1970-01-01 00:01:00+00:00",
        "1.00",
    )
    aborted = {
        record["file_name"]: record["reason"]
        for record in read_report(out.path("aborted_files"))
    }
    assert aborted == UNREADABLE_FILE_REASONS | {"tier.json": "unknown_tier"}
    assert read_report(out.path("counts")) == [
        {"input": 3, "transformed": 1, "skipped": 1, "failed": 1}
    ]


def test_unreadable_files_are_quarantined(spark, tmp_path, out):
    files = [
        {"file_name": name, "content": content}
        for name, content in (FILES | {"lost.json": None}).items()
    ]
    leads_df = scored_file_read(
        spark, write_tables(tmp_path, lead_files=files), output=out.root
    )
    assert {row.file_name for row in leads_df.collect()} == {"good.json", "tier.json"}
    quarantined = {
        record["file_name"]: record["reason"]
        for record in read_report(out.path("quarantine"))
    }
    assert quarantined == UNREADABLE_FILE_REASONS | {"lost.json": "missing"}


def test_jsonl_enforces_same_types_as_json_arrays(spark, tmp_path):
    records = [
        LEAD_RECORD,
        {
            "fullVisitorId": 7,
            "propensity_score": "3",
            "last_visit_unixts": to_epoch_seconds(date(2017, 1, 1)),
        },
    ]
    (tmp_path / "leads.jsonl").write_text("\n\n".join(map(json.dumps, records)))
    leads_df = read_lead_lines(spark, str(tmp_path / "leads.jsonl"))
    actual = leads_df.select(
        "fullvisitorid", "propensity_score", "last_visit_unixts"
    ).collect()
    assert actual == [
        ("007", 1.005, None),
        (None, None, to_epoch_seconds(datetime(2017, 1, 1))),
    ]


def test_zero_byte_file_is_reported_as_blank(spark, tmp_path, out):
    (tmp_path / "lead_files").mkdir()
    for name, content in {
        "no bytes+100%.json": "",
        "one lead+100%.json": json.dumps([LEAD_RECORD]),
    }.items():
        (tmp_path / "lead_files" / name).write_text(content)
    assert (
        scored_file_read(spark, str(tmp_path), output=out.root).first().file_name
        == "one lead+100%.json"
    )
    assert conversion_csv_dry_run(spark, str(tmp_path), output=out.root).count() == 1
    for report in ("quarantine", "aborted_files"):
        assert read_report(out.path(report)) == [
            {"file_name": "no bytes+100%.json", "reason": "blank"}
        ]


def test_exporter_reads_jsonl_and_aborts_file_on_malformed_line(spark, tmp_path, out):
    (tmp_path / "lead_files").mkdir()
    line = json.dumps(LEAD_RECORD)
    for name, content in {
        "good.jsonl": f"{line}\n\n{line}\n",
        "cut off.jsonl": f"{line}\n{line[:-5]}",
    }.items():
        (tmp_path / "lead_files" / name).write_text(content)
    assert conversion_csv_dry_run(spark, str(tmp_path), output=out.root).count() == 2
    assert read_report(out.path("aborted_files")) == [
        {"file_name": "cut off.jsonl", "reason": "malformed_json"}
    ]
