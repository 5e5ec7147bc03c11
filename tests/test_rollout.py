"""Test upload lift attribution and payback on synthetic data with known effects."""

from datetime import date, datetime, time, timedelta

import numpy as np
import pytest

from funnelrank.plans.reporting.bidding import (
    incremental_revenue_attribution,
    payback_tracker,
)
from tests.builders import make_purchase, upload, write_tables

START = date(2017, 3, 1)


def morning_timestamp(day: int) -> datetime:
    return datetime.combine(START + timedelta(day), time(4))


def make_keyword_cost_row(
    account: int, day: int, conversions: int, campaign: int = 1, **overrides
) -> dict:
    key = {
        "account_id": account,
        "campaign_id": campaign,
        "report_date": START + timedelta(day),
    }
    return key | {"conversions": conversions} | overrides


def run_attribution(spark, path, **tables) -> dict:
    data_dir = write_tables(
        path,
        **{"upload_log": [], "keyword_costs": [], "native_conversions": []} | tables,
    )
    return {
        row.account_id: row
        for row in incremental_revenue_attribution(spark, data_dir).collect()
    }


def test_recovers_known_upload_lift_in_growing_market(spark, tmp_path):
    rng = np.random.default_rng(6)
    launch_days = {1: 20, 2: 35, 3: 0}
    lifts = {1: 1.3, 2: 1.0, 3: 1.3}

    def compute_baseline(account: int, day: int) -> float:
        return 400 / account * (1 + day / 40) * (0.7 if day % 7 < 2 else 1)

    costs = [
        make_keyword_cost_row(
            account, day, int(rng.poisson(compute_baseline(account, day) * lift))
        )
        for account in range(1, 7)
        for day in range(60)
        for lift in [lifts[account] if day >= launch_days.get(account, 60) else 1]
    ]
    uploads = [
        upload("c", account_id=account, sent_at=morning_timestamp(day))
        for account, day in launch_days.items()
    ]
    uploads += [
        upload("c", account_id=1, sent_at=morning_timestamp(5), status="failed")
    ]
    uploads += [
        upload("c", account_id=4, sent_at=morning_timestamp(5), run_mode="dry-run")
    ]
    purchases = [
        make_purchase(account, account_id=account, value_micros=40_000_000)
        for account in range(1, 7)
    ]
    results = run_attribution(
        spark,
        tmp_path,
        upload_log=uploads,
        keyword_costs=costs,
        native_conversions=purchases,
    )

    true_effect = sum(0.3 * compute_baseline(1, day) for day in range(20, 60))
    assert [results[n].evidence for n in (1, 2, 3, 4)] == [
        "own_launch",
        "own_launch",
        "other_launches",
        "no_uploads",
    ]
    assert results[1].measured_days == 40 and results[1].lift_pct == pytest.approx(
        30, abs=4
    )
    assert (
        0
        < results[1].incremental_conversions_low
        < true_effect
        < results[1].incremental_conversions_high
    )
    assert results[1].incremental_revenue_usd == pytest.approx(
        40 * results[1].incremental_conversions
    )
    assert (
        results[2].incremental_conversions_low
        < 0
        < results[2].incremental_conversions_high
    )
    assert (
        results[4].incremental_conversions == 0
        and results[4].conversions_without_uploads == results[4].conversions
    )


def test_bid_modifier_lift_is_not_attributed_to_uploads(spark, tmp_path):
    costs = [
        make_keyword_cost_row(1, day, 100, campaign)
        for day in range(20)
        for campaign in (1, 2)
    ]
    costs += [
        make_keyword_cost_row(1, 20, 125, 1, experiment_arm="on"),
        make_keyword_cost_row(1, 20, 100, 2, experiment_arm="off"),
    ]
    (row,) = run_attribution(
        spark,
        tmp_path,
        upload_log=[upload("c", sent_at=morning_timestamp(0))],
        keyword_costs=costs,
    ).values()
    assert row.evidence == "modifier_proxy" and row.modifier_lift_pct == pytest.approx(
        25
    )
    assert (
        row.lift_pct
        is row.incremental_conversions
        is row.conversions_without_uploads
        is None
    )


def test_weekly_payback_matches_expected_values_and_sums_to_attribution(
    spark, tmp_path
):
    """Account 1 gains $100 a day in its first week, has no data in the second, and loses revenue in the third."""
    daily_conversions = {
        1: [10] * 7 + [20] * 7 + [None] * 7 + [0] * 2,
        2: [5] * 14 + [None] * 7 + [5] * 2,
    }
    costs = [
        make_keyword_cost_row(account, day, count, revenue_micros=count * 10_000_000)
        for account, counts in daily_conversions.items()
        for day, count in enumerate(counts)
        if count is not None
    ]
    base_upload = {"upload_id": 1, "account_id": 1, "run_mode": "upload"}
    uploads = [
        base_upload | {"sent_at": morning_timestamp(day), "uploaded_rows": count}
        for day, count in ((2, 0), (3, None), (7, 9))
    ]
    attribution = run_attribution(
        spark, tmp_path, rollout_uploads=uploads, rollout_keyword_costs=costs
    )
    weeks = payback_tracker(
        spark, str(tmp_path), setup_cost_usd=500, monthly_cost_usd=433
    ).collect()
    expected = [
        (1, 1, 7, 700, 600, 100, 1),
        (1, 2, 0, 0, 700, 0, 1),
        (1, 3, 2, -200, 800, -300, 1),
    ]
    assert np.allclose(sorted(weeks), expected) and attribution[
        1
    ].incremental_revenue_usd == pytest.approx(500)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_estimates_are_within_bounds_and_unique_per_account(request, spark, data):
    rows = incremental_revenue_attribution(
        spark, request.getfixturevalue(data)
    ).collect()
    assert len({row.account_id for row in rows}) == len(rows) > 0
    for row in rows:
        if row.evidence not in ("none", "modifier_proxy"):
            assert (
                row.incremental_conversions_low
                <= row.incremental_conversions
                <= row.incremental_conversions_high
            )
