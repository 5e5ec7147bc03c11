"""Tests for scoring against hand-calculated values, and for daily runs against per-window scoring."""

import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from funnelrank.config import (
    EXPORT_MODEL,
    FULL_MODEL,
    TIER_2,
    DateRange,
    DeliveryPolicy,
    ExportSettings,
    HoldoutSplit,
    Route,
    RunSchedule,
    ScoreModel,
    SettingsError,
    UpliftScenario,
)
from funnelrank.operators.features import build_visitor_features
from funnelrank.operators.rolling import SCORE_HISTORY_SCHEMA, score_history
from funnelrank.operators.scoring import score_sessions, build_score_table, select_leads
from funnelrank.plans.activation.rules import route_audiences
from funnelrank.plans.scoring.snapshot import (
    export_audience,
    lead_score_table,
    top_scored_leads,
)
from funnelrank.plans.validation.holdout import holdout_validation, tier_distribution
from funnelrank.sources.tables import scan_sessions
from tests.builders import make_dataframe, hit, session, write_tables
from tests.comparing import assert_same_rows

ABOVE_CAP_HITS = (
    [hit("2", f"sku{n}") for n in range(21)] + [hit("3")] * 11 + [hit("5")] * 6
)
SESSIONS = [
    *[
        session("maxed", visit_id, ABOVE_CAP_HITS, timeonsite=600)
        for visit_id in range(9)
    ],
    session("bounced", bounces=1),
    session(
        "shopper", 1, [hit("2", "x"), hit("2", "y"), hit("3", "x")], timeonsite=120
    ),
    *[session("repeated", 1, [hit("3", "x")], timeonsite=60)] * 2,
    session("idle"),
    session("bought_by_hit", 1, [hit("6")]),
    session("bought_by_total", 1, [hit("0")], transactions=1),
]


@pytest.fixture(scope="module")
def features(spark):
    return build_visitor_features(make_dataframe(spark, "web_sessions", SESSIONS))


def test_full_model_computes_scores_propensities_and_deciles(features):
    scores_df = build_score_table(features).select(
        "fullvisitorid", "raw_score", "propensity_score", "score_decile"
    )
    assert sorted(scores_df.collect(), key=lambda row: row.score_decile) == [
        ("bought_by_total", 4.0, 0.0, 1),
        ("idle", 4.0, 0.0, 2),
        ("shopper", 24.0, 6.6, 3),
        ("repeated", 40.0, 11.88, 4),
        ("maxed", 307.0, 100.0, 5),
    ]


def test_export_model_ignores_products_and_identifies_buyers_from_totals(features):
    scores = dict(
        select_leads(features, EXPORT_MODEL)
        .select("fullvisitorid", "exact_score")
        .collect()
    )
    assert scores == {
        "maxed": 277,
        "shopper": 20,
        "repeated": 38,
        "idle": 4,
        "bought_by_hit": 4,
    }


def test_duplicate_visit_ids_multiply_hit_counts(features):
    visitor_row = features.filter(F.col("fullvisitorid") == "repeated").first()
    assert (
        visitor_row.session_rows,
        visitor_row.session_count,
        visitor_row.add_to_cart_events,
    ) == (2, 1, 4)


def test_hits_with_null_ids_count_at_most_toward_products_viewed(spark):
    rows = [session("known", None, [hit("3", "x")]), session(None, 1, [hit("3", "x")])]
    features_df = build_visitor_features(make_dataframe(spark, "web_sessions", rows))
    counts_df = features_df.select(
        "fullvisitorid", "session_count", "add_to_cart_events", "unique_products_viewed"
    )
    assert_same_rows(counts_df.collect(), [("known", 0, 0, 1), (None, 1, 0, 0)])


def test_propensity_is_null_when_all_scores_are_equal(spark):
    scores_df = score_sessions(
        make_dataframe(spark, "web_sessions", [session("a"), session("b")])
    )
    assert [row.propensity_score for row in scores_df.collect()] == [None, None]


def test_rerun_with_different_weights_overwrites_table(spark, tmp_path, out):
    data_dir = write_tables(tmp_path, web_sessions=SESSIONS)
    assert lead_score_table(spark, data_dir, output=out.root).count() == 5
    lead_score_table(
        spark,
        data_dir,
        model=ScoreModel({"add_to_cart": 1}, {"add_to_cart": 3}),
        output=out.root,
    )
    stored_df = spark.read.parquet(out.path("lead_scores")).select(
        "fullvisitorid", "raw_score"
    )
    assert dict(stored_df.collect()) == {"maxed": 3, "repeated": 3, "shopper": 1}


def test_reports_follow_documented_sort_order(spark, awkward_data):
    for report_df in (
        top_scored_leads(spark, awkward_data, limit=25),
        export_audience(spark, awkward_data),
    ):
        scores = [row.propensity_score for row in report_df.collect()]
        assert 1 < len(scores) <= 25 and scores == sorted(scores, reverse=True)
    deciles = [
        row.decile
        for row in holdout_validation(spark, awkward_data, model=FULL_MODEL).collect()
    ]
    assert deciles == list(range(10, 0, -1))
    tiers = [
        row.activation_tier
        for row in tier_distribution(spark, awkward_data, model=EXPORT_MODEL).collect()
    ]
    assert len(tiers) == 4 and tiers == sorted(tiers)


def test_routing_policy_determines_audiences(spark, awkward_data, out):
    routed = route_audiences(
        spark,
        awkward_data,
        routes={TIER_2: Route("007", max_bid_pct=3)},
        output=out.root,
    )
    assert routed.select(
        "activation_tier", "destination", "max_bid_pct"
    ).distinct().collect() == [(TIER_2, "007", 3)]
    assert (
        spark.read.parquet(out.path("audiences/destination=007")).count()
        == routed.count()
    )


@pytest.mark.parametrize(
    ("window_days", "lag_days", "model", "by"),
    [
        (1, 0, FULL_MODEL, []),
        (7, 1, EXPORT_MODEL, ["account_id"]),
        (19, 3, FULL_MODEL.without_caps("add_to_cart"), []),
    ],
)
def test_daily_runs_match_per_window_scoring(
    many_slices, awkward_data, window_days, lag_days, model, by
):
    schedule = RunSchedule(
        DateRange(date(2017, 3, 30), date(2017, 5, 4)), window_days, lag_days
    )
    sessions_df = scan_sessions(many_slices, awkward_data)
    age_days = F.datediff("as_of", "session_date") - lag_days
    exploded_df = sessions_df.withColumn(
        "as_of", F.explode(F.lit(schedule.runs.days()))
    )
    in_window_df = exploded_df.filter(age_days.between(0, window_days - 1))
    expected = score_sessions(
        in_window_df, model, [*by, "as_of"], keep=["last_visit_unixts"]
    )
    actual = score_history(sessions_df, schedule, model, by)
    assert_same_rows(
        actual.collect(), expected.select(*by, *SCORE_HISTORY_SCHEMA.names).collect()
    )


APRIL = DateRange(date(2017, 4, 1), date(2017, 4, 30))


@pytest.mark.parametrize(
    "build",
    [
        lambda: DateRange(APRIL.end, APRIL.start),
        lambda: HoldoutSplit(APRIL, DateRange(APRIL.end, date(2017, 5, 9))),
        lambda: RunSchedule(APRIL, window_days=0),
        lambda: ScoreModel({"scroll_depth": 1}),
        lambda: ScoreModel({"add_to_cart": math.nan}),
        lambda: replace(FULL_MODEL, purchase_measure="revenue"),
        lambda: ExportSettings(minimum_tier="TIER_ONE"),
        lambda: ExportSettings(multiplier=math.nan),
        lambda: ExportSettings(multiplier=-1),
        lambda: DeliveryPolicy(request_rows=0),
        lambda: Route("upload", min_bid_pct=10, max_bid_pct=5),
        lambda: UpliftScenario(cpa_cut=20),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(SettingsError):
        build()
