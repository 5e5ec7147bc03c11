"""Test each monitor with hand-computed values within, at and beyond its alert threshold."""

from datetime import date, timedelta

from funnelrank.config import TIER_1, TIER_3, DateRange
from funnelrank.functions.times import month_start
from funnelrank.operators.features import build_visitor_features
from funnelrank.operators.monitors import (
    check_browser_tier_shrinkage,
    group_alerts_into_incidents,
    check_top_tier_share,
    check_top_tier_volume,
    check_upload_failures,
)
from funnelrank.operators.quality import check_shard_coverage
from funnelrank.operators.validation import evaluate_lift_gate
from tests.builders import DAY, NOON, make_dataframe, session, upload


def day(offset: int) -> date:
    return DAY + timedelta(offset)


def test_top_tier_share_alerts_outside_15_to_25_percent_by_rank_or_initial_cutoff(
    spark,
):
    def make_run_rows(
        account: int, offset: int, top_tier_count: int, above_cutoff: int
    ) -> list[tuple]:
        tiers = [TIER_1] * top_tier_count + [TIER_3] * (100 - top_tier_count)
        return [
            (account, day(offset), 50.0 if n < above_cutoff else 49.9, tier)
            for n, tier in enumerate(tiers)
        ]

    runs = [(20, 20), (15, 15), (25, 25), (14, 20), (26, 20), (20, 14), (20, 26)]
    rows = [
        row
        for offset, shares in enumerate(runs)
        for row in make_run_rows(1, offset, *shares)
    ] + make_run_rows(2, 7, 20, 20)
    history_df = spark.createDataFrame(
        rows, "account_id long, as_of date, raw_score double, activation_tier string"
    )
    accounts_df = make_dataframe(
        spark, "ad_accounts", [{"account_id": 2, "tier_1_max_share_pct": 19.0}]
    )
    alerts = [
        row.alert
        for row in check_top_tier_share(history_df, accounts_df)
        .orderBy("as_of")
        .collect()
    ]
    assert alerts == [False, False, False, True, True, True, True, True]


def test_top_tier_volume_alerts_beyond_30_percent_from_trailing_median(spark):
    counts = [100, 100, 100, 130, 70, 131, 69]
    sizes_df = spark.createDataFrame(
        [(day(n), 5 * count) for n, count in enumerate(counts)], "as_of date, size long"
    )
    # Remainder rows fill the lower deciles first, so an odd count in the top two deciles needs a remainder of nine.
    sizes_df = sizes_df.selectExpr(
        "as_of", "size + if(size % 10 = 5, 4, 0) AS scored_visitors"
    )
    results = (
        check_top_tier_volume(sizes_df, DateRange(day(0), day(7)))
        .orderBy("as_of")
        .collect()
    )
    assert [row.tier_1_count for row in results] == [*counts, 0]
    assert [row.trailing_median for row in results] == [None] + [100] * 7
    assert [row.alert for row in results] == [False] * 5 + [True] * 3


def test_uploads_pause_when_lift_is_below_three_or_top_decile_has_no_converters(spark):
    converters = {
        "quiet": (10, 1),
        "limit": (6, 2),
        "firing": (5, 2),
        "no bottom": (1, 0),
        "no top": (0, 0),
    }
    rows = [
        (case, decile, 100, count)
        for case, counts in converters.items()
        for decile, count in zip((10, 1), counts)
    ]
    deciles_df = spark.createDataFrame(
        rows, "case string, decile long, scored_users long, converters long"
    )
    assert {
        row.case: (row.lift, row.pause)
        for row in evaluate_lift_gate(deciles_df, ["case"]).collect()
    } == {
        "quiet": (10, False),
        "limit": (3, False),
        "firing": (2.5, True),
        "no bottom": (None, False),
        "no top": (None, True),
    }


def test_upload_failure_rate_alerts_above_5_percent(spark):
    uploads = {
        1: ["uploaded"] * 19 + [None],
        2: ["uploaded"] * 19 + ["failed"],
        3: ["uploaded"] * 18 + ["failed"],
    }
    rows = [
        upload("c", upload_id=upload_id, status=status)
        for upload_id, statuses in uploads.items()
        for status in statuses
    ]
    rows.append(upload("c", upload_id=4, status="failed", run_mode="dry-run"))
    result_df = check_upload_failures(make_dataframe(spark, "upload_log", rows)).select(
        "upload_id", "failed", "unanswered", "alert"
    )
    assert sorted(result_df.collect()) == [
        (1, 0, 1, False),
        (2, 1, 0, False),
        (3, 1, 0, True),
    ]


def test_browser_tier_alerts_when_monthly_shrinkage_exceeds_15_percent(spark):
    lead_counts = {1: (200, 200), 2: (200, 170), 3: (200, 165), 4: (200, 0)}
    rows = [
        session(f"v{n}", day=date(2017, month, 5), account=account)
        for account, counts in lead_counts.items()
        for month, count in zip((3, 4), counts)
        for n in range(count)
    ]
    sessions_df = make_dataframe(spark, "web_sessions", rows).select("*", month_start())
    result_df = check_browser_tier_shrinkage(
        build_visitor_features(sessions_df, ["account_id", "month_start"])
    )
    april_df = result_df.filter("month(month_start) = 4").select(
        "account_id", "previous_count", "tier_3_count", "alert"
    )
    assert sorted(april_df.collect()) == [
        (1, 60, 60, False),
        (2, 60, 51, False),
        (3, 60, 50, True),
        (4, 60, 0, True),
    ]


def test_shard_is_late_after_next_day_and_missing_when_empty(spark):
    midnight = NOON + timedelta(hours=36)
    export_times = {
        0: NOON + timedelta(1),
        1: midnight + timedelta(1, microseconds=-1),
        2: midnight + timedelta(2),
    }
    rows = [
        session("a", day=day(offset)) | {"exported_at": ts}
        for offset, ts in export_times.items()
    ]
    accounts_df = make_dataframe(spark, "ad_accounts", [])
    result_df = check_shard_coverage(
        make_dataframe(spark, "web_sessions", rows),
        accounts_df,
        DateRange(day(0), day(3)),
    )
    flags = [
        (row.late_rows, row.missing)
        for row in result_df.orderBy("session_date").collect()
    ]
    assert flags == [(0, False), (0, False), (1, False), (0, True)]


def test_incident_closes_only_on_passing_check(spark):
    alerts = {0: False, 1: True, 5: True, 6: False, 7: False, 8: True}
    rows = [
        ("volume", None, day(offset), alert) for offset, alert in alerts.items()
    ] + [("volume", 1, day(2), False)]
    checks_df = spark.createDataFrame(
        rows, "monitor string, account_id long, day date, alert boolean"
    )
    assert group_alerts_into_incidents(checks_df).orderBy("opened_on").collect() == [
        ("volume", None, day(1), day(5), 2, day(6)),
        ("volume", None, day(8), day(8), 1, None),
    ]
