"""Test the daily production run end to end, from events to a fake receiver."""

from datetime import date, datetime, timedelta, timezone

import pytest

from funnelrank.config import DailyRunTiming, DateRange, DeliveryPolicy, SettingsError
from funnelrank.plans.exports.ledger import delivery_ledger_merge
from funnelrank.plans.exports.production import daily_production_run
from tests.builders import event, write_tables
from tests.comparing import read_report
from tests.test_delivery import make_flaky_receiver, read_recorded_calls

RUN_DATE = date(2017, 5, 1)
VISIT = datetime(2017, 4, 19, 12)


@pytest.fixture
def run(spark, tmp_path, out):
    """Provide a daily job runner over ten leads (two in the top tier) that returns outcomes and sent click IDs."""

    def make_cart_events(
        visitor: str, count: int, start: datetime = VISIT
    ) -> list[dict]:
        timestamps = [start + timedelta(seconds=second) for second in range(count)]
        return [
            event(visitor, "add_to_cart", ts, 7, session_id=1, gclid=f"click-{visitor}")
            for ts in timestamps
        ]

    events = [
        row for count in range(1, 10) for row in make_cart_events(f"v{count}", count)
    ] + make_cart_events("buyer", 10)
    events += [
        event("buyer", "purchase", VISIT + timedelta(5), session_id=2),
        *make_cart_events("late", 2, VISIT + timedelta(5)),
    ]
    events += [event("v1", at=VISIT + timedelta(minutes=1), account=7, session_id=1)]
    events += make_cart_events(
        "too early", 10, datetime(2017, 3, 30, 23, 59)
    ) + make_cart_events("too recent", 10, datetime(2017, 5, 1))
    data_dir = write_tables(
        tmp_path / "data", tag_events=events, native_conversions=[], upload_log=[]
    )

    def run_daily_job(
        failures: int = 0, run_date: date = RUN_DATE, mode: str = "upload", **settings
    ):
        log_path = tmp_path / f"sent-{len(list(tmp_path.iterdir()))}"
        log_path.touch()
        sender = make_flaky_receiver(log_path, {int(f"{run_date:%Y%m%d}"): failures})
        policy = DeliveryPolicy(base_backoff_ms=0)
        audience_df = daily_production_run(
            spark,
            data_dir,
            run_date=run_date,
            mode=mode,
            sender=sender,
            policy=policy,
            output=out.root,
            **settings,
        )
        outcomes = dict(audience_df.select("fullvisitorid", "outcome").collect())
        return outcomes, [
            click for _, clicks in read_recorded_calls(log_path) for click in clicks
        ]

    return run_daily_job


def for_both_versions(outcome: str) -> dict[str, str]:
    return {"v8": outcome, "v9": outcome}


def test_run_date_determines_window_holdout_and_run_time():
    timing = DailyRunTiming()
    assert timing.window(RUN_DATE) == DateRange(date(2017, 3, 31), date(2017, 4, 29))
    assert timing.split(RUN_DATE).scoring == DateRange(
        date(2017, 3, 31), date(2017, 4, 19)
    )
    assert timing.split(RUN_DATE).holdout == DateRange(
        date(2017, 4, 20), date(2017, 4, 29)
    )
    assert [
        timing.run_at(day).astimezone(timezone.utc).hour
        for day in (date(2017, 3, 1), RUN_DATE)
    ] == [5, 4]
    with pytest.raises(SettingsError, match="unknown time zone"):
        DailyRunTiming(time_zone="Nowhere/Town").run_at(RUN_DATE)


def test_conversions_are_sent_once_across_dry_run_failure_rerun_and_next_day(
    spark, run, out
):
    assert run(mode="dry-run") == (for_both_versions("send"), [])
    assert run(failures=4) == (for_both_versions("failed"), [])
    assert run(failures=1) == (for_both_versions("uploaded"), ["click-v8", "click-v9"])
    assert run() == (for_both_versions("uploaded"), [])
    assert run(run_date=RUN_DATE + timedelta(1)) == (for_both_versions("duplicate"), [])

    (report,) = read_report(out.path(f"upload/{RUN_DATE}/upload"))
    assert (report["uploaded"], report["refused_attempts"]) == (2, 5) and report[
        "duration_ms"
    ] > 0
    assert read_report(out.path(f"upload/{RUN_DATE}/counts")) == [
        {"outcome": "uploaded", "count": 2}
    ]
    assert {row.account_id for row in out.load("upload_log.parquet").collect()} == {7}
    assert [
        row.delivered for row in delivery_ledger_merge(spark, out.root).collect()
    ] == [True, True]


def test_failed_lift_gate_pauses_upload_without_blocking_later_delivery(run):
    assert run(timing=DailyRunTiming(holdout_days=2)) == (
        for_both_versions("paused"),
        [],
    )
    assert run(run_date=RUN_DATE + timedelta(1)) == (
        for_both_versions("uploaded"),
        ["click-v8", "click-v9"],
    )
