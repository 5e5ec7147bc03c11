"""Tests for uploads, using a fake receiver that logs calls to a file because it runs in worker processes."""

import json
from pathlib import Path

import pytest

from funnelrank.config import (
    DEFAULT_WINDOW,
    TIER_2,
    DeliveryPolicy,
    ExportSettings,
    SettingsError,
)
from funnelrank.plans.exports.exporter import (
    export_conversions,
    lead_batch_accounting,
    log_upload_receipts,
    upload_batches,
)
from funnelrank.plans.exports.ledger import failed_upload_replay
from funnelrank.plans.monitoring.uploads import delivery_failure_alerts
from tests.builders import make_dataframe, lead, write_tables
from tests.comparing import read_report


def make_recorder(path: Path):
    def record(entry):
        with path.open("a") as log_file:
            log_file.write(json.dumps(entry) + "\n")

    return record


def read_recorded_calls(path: Path) -> list:
    return [json.loads(line) for line in path.read_text().splitlines()]


def make_flaky_receiver(path: Path, failure_counts: dict[int, int]):
    """Return a sender that fails each request's first ``failure_counts[batch_id]`` attempts and logs successes."""
    record = make_recorder(path)

    def send(request):
        if request.attempt <= failure_counts.get(request.batch_id, 0):
            raise TimeoutError("no answer")
        record([request.batch_id, [row["click_id"] for row in request.rows]])

    return send


def test_upload_summary_accounts_for_all_rows_in_each_batch(spark, tmp_path, out):
    rows = [
        *[lead("a"), lead("a"), lead(""), lead(None, tier=TIER_2)],
        lead("b", batch_id=2),
        lead("c", batch_id=3),
        *[lead("d", batch_id=4), lead("", batch_id=4), lead(batch_id=4, tier="TIER_X")],
        lead(batch_id=5, tier=TIER_2),
    ]
    sender = make_flaky_receiver(tmp_path / "sent", {2: 2, 3: 4})
    summary_df = upload_batches(
        make_dataframe(spark, "scored_leads", rows),
        sender,
        out,
        sleep=make_recorder(tmp_path / "waits"),
    )
    assert sorted(summary_df.collect()) == [
        (1, "uploaded", 4, 1, 1, 2, 0, 1, 0),
        (2, "uploaded", 1, 0, 0, 1, 0, 3, 1500),
        (3, "failed", 1, 0, 0, 0, 1, 4, 3500),
        (4, "aborted", 3, 0, 0, 0, 0, 0, 0),
        (5, "empty", 1, 1, 0, 0, 0, 0, 0),
    ]
    assert sorted(read_recorded_calls(tmp_path / "sent")) == [
        [1, ["LEAD_SCORE_a"] * 2],
        [2, ["LEAD_SCORE_b"]],
    ]
    assert sorted(read_recorded_calls(tmp_path / "waits")) == [0.5, 0.5, 1.0, 1.0, 2.0]
    dead_letters_df = spark.read.parquet(out.path("dead_letters")).select(
        "batch_id", "reject_reason"
    )
    assert dead_letters_df.collect() == [(1, "missing_id")]


def test_large_batch_respects_request_size_limit_with_duplicate_rows(
    many_slices, tmp_path, out
):
    rows = [lead("same")] * 40 + [lead(str(i)) for i in range(55)]
    leads_df = make_dataframe(many_slices, "scored_leads", rows)
    policy = DeliveryPolicy(request_rows=10, requests_per_wave=4)
    summary_df = upload_batches(
        leads_df, make_flaky_receiver(tmp_path / "sent", {}), out, policy=policy
    )
    requests = [click_ids for _, click_ids in read_recorded_calls(tmp_path / "sent")]
    assert sorted(map(len, requests)) == [5] + [10] * 9
    assert sorted(sum(requests, [])) == sorted(
        f"LEAD_SCORE_{row['fullvisitorid']}" for row in rows
    )
    assert summary_df.first().uploaded == 95
    assert len(list(Path(out.path("receipts")).iterdir())) == 3


def test_restart_retries_only_failed_batches_and_logs_both_runs(spark, tmp_path, out):
    data = write_tables(tmp_path, scored_leads=[lead("a"), lead("b", batch_id=2)])

    def run_upload(log_name: str, failure_counts: dict[int, int], **kwargs):
        kwargs |= {
            "sender": make_flaky_receiver(tmp_path / log_name, failure_counts),
            "policy": DeliveryPolicy(base_backoff_ms=0),
        }
        summary_df = export_conversions(
            spark, data, mode="upload", output=out.root, **kwargs
        )
        log_upload_receipts(spark, out.root)
        pending_click_ids = [
            row.click_id for row in failed_upload_replay(spark, out.root).collect()
        ]
        return (
            dict(summary_df.select("batch_id", "status").collect()),
            pending_click_ids,
        )

    assert run_upload("first", {2: 4}) == (
        {1: "uploaded", 2: "failed"},
        ["LEAD_SCORE_b"],
    )
    assert run_upload("second", {}) == ({1: "uploaded", 2: "uploaded"}, [])
    assert read_recorded_calls(tmp_path / "second") == [[2, ["LEAD_SCORE_b"]]]
    with pytest.raises(SettingsError, match="other settings"):
        run_upload("third", {}, settings=ExportSettings(multiplier=2))


def test_modified_batch_uploads_only_new_rows_and_counts_reconcile(
    spark, tmp_path, out
):
    def run_upload(visitors: str):
        make_dataframe(
            spark, "scored_leads", [lead(visitor) for visitor in visitors]
        ).createOrReplaceTempView("handed_over")
        (tmp_path / visitors).touch()
        kwargs = {
            "sender": make_flaky_receiver(tmp_path / visitors, {}),
            "policy": DeliveryPolicy(request_rows=2),
        }
        row = export_conversions(
            spark, "", mode="upload", table="handed_over", output=out.root, **kwargs
        ).first()
        sent_visitors = sorted(
            click_id[-1]
            for _, click_ids in read_recorded_calls(tmp_path / visitors)
            for click_id in click_ids
        )
        return "".join(sent_visitors), row.input_rows, row.uploaded, row.undelivered

    assert run_upload("bcde") == ("bcde", 4, 4, 0)
    assert run_upload("abcde") == ("a", 5, 5, 0)
    assert run_upload("d") == ("", 1, 1, 0)
    assert run_upload("ddd") == ("dd", 3, 3, 0)


def test_logs_one_upload_per_batch_and_run_and_all_failed_attempts(
    spark, tmp_path, out
):
    leads_df = make_dataframe(
        spark,
        "scored_leads",
        [lead("a", account_id=7), lead("b", batch_id=2, account_id=8)],
    )
    for failure_counts in ({1: 1, 2: 4}, {}):
        upload_batches(
            leads_df,
            make_flaky_receiver(tmp_path / "sent", failure_counts),
            out,
            sleep=lambda seconds: None,
        )
        log_upload_receipts(spark, out.root)
    log_df = log_upload_receipts(spark, out.root)
    assert sorted(
        log_df.select(
            "batch_id", "run_number", "account_id", "status", "attempts", "error_text"
        ).collect()
    ) == [
        (1, 1, 7, "uploaded", 2, "no answer"),
        (2, 1, 8, "failed", 4, "no answer"),
        (2, 2, 8, "uploaded", 1, None),
    ]
    assert sorted(
        row.failure_pct for row in delivery_failure_alerts(spark, out.root).collect()
    ) == [0, 0, 100]
    failed_attempts = read_report(out.path("refused_attempts"))
    backoffs = sorted(
        (row["batch_id"], row["attempt"], row["wait_ms"]) for row in failed_attempts
    )
    assert backoffs == [(1, 1, 500), (2, 1, 500), (2, 2, 1000), (2, 3, 2000), (2, 4, 0)]
    runs = sorted(tuple(row.values()) for row in read_report(out.path("upload_runs")))
    assert [run[:4] for run in runs] == [(1, 1, 1, 5), (2, 1, 0, 0)] and all(
        run[4] >= 0 for run in runs
    )


def test_aborted_batch_reports_zero_transformed_rows(spark, tmp_path):
    data = write_tables(
        tmp_path,
        scored_leads=[lead("a"), lead(""), lead(tier="TIER_X"), lead("b", batch_id=2)],
    )
    assert sorted(lead_batch_accounting(spark, data).collect()) == [
        (1, 3, 0, 0, 0, True),
        (2, 1, 1, 0, 0, False),
    ]


def test_upload_from_sessions_matches_dry_run(spark, awkward_data, tmp_path, out):
    dry_run_rows = export_conversions(
        spark, awkward_data, window=DEFAULT_WINDOW
    ).collect()
    sender = make_flaky_receiver(tmp_path / "sent", {})
    export_conversions(
        spark,
        awkward_data,
        window=DEFAULT_WINDOW,
        mode="upload",
        sender=sender,
        output=out.root,
    )
    assert read_recorded_calls(tmp_path / "sent") == [
        [20170430, sorted(row.click_id for row in dry_run_rows)]
    ]
    assert log_upload_receipts(spark, out.root).filter(
        "account_id IS NOT NULL"
    ).count() == len(dry_run_rows)


def test_sending_requires_upload_mode_and_sender(spark, awkward_data, tmp_path):
    assert (
        export_conversions(
            spark, awkward_data, sender=make_flaky_receiver(tmp_path / "sent", {})
        ).count()
        > 0
    )
    assert not (tmp_path / "sent").exists()
    with pytest.raises(SettingsError, match="needs a sender"):
        export_conversions(spark, awkward_data, mode="upload")
