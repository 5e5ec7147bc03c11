"""Tests comparing sketch-based estimates with exact results."""

import numpy as np
import pytest

from funnelrank.config import SIGNALS, TIER_DECILES
from funnelrank.operators.quality import find_high_volume_visitors
from funnelrank.plain_sql import load_statement
from funnelrank.plans.monitoring.inputs import hyperactive_visitors
from funnelrank.plans.reporting.traffic import approx_rolling_reach
from funnelrank.plans.scoring.snapshot import approx_score_tiers
from funnelrank.plans.validation.audit import approx_cap_quantiles
from funnelrank.sources.tables import scan_sessions
from tests.builders import write_stream_files, hit, session
from tests.comparing import run_query


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approximate_deciles_are_monotonic_and_within_rank_tolerance(spark, data):
    exact_scores = dict(
        run_query(
            data,
            f"""WITH segmented AS ({load_statement("window_sessions")})
            SELECT fullvisitorid, exact_score FROM ({load_statement("segment_scores")})""",
        )
    )
    rows = approx_score_tiers(spark, data).collect()
    assert {row.fullvisitorid: row.raw_score for row in rows} == exact_scores and len(
        rows
    ) == len(exact_scores)

    scores = np.sort(list(exact_scores.values()))
    assignments = sorted(
        {(row.raw_score, row.approx_decile, row.approx_tier) for row in rows}
    )
    assert [score for score, _, _ in assignments] == sorted(set(scores))
    assert [decile for _, decile, _ in assignments] == sorted(
        decile for _, decile, _ in assignments
    )
    for score, decile, tier in assignments:
        min_rank, max_rank = (
            np.searchsorted(scores, score, side) / len(scores)
            for side in ("left", "right")
        )
        tolerance = 0.002 + 2 / len(scores)
        assert (
            decile - 1
        ) / 10 - tolerance <= max_rank and min_rank <= decile / 10 + tolerance
        assert TIER_DECILES[tier][0] <= decile <= TIER_DECILES[tier][1]


def test_rolling_reach_is_within_five_percent(spark, data):
    exact_rows = run_query(
        data,
        f"""SELECT account_id, day, count(*), count(DISTINCT fullvisitorid),
            count(DISTINCT fullvisitorid) FILTER (add_to_cart_events > 0)
        FROM (SELECT DISTINCT account_id, session_date AS day FROM web_sessions)
        JOIN ({load_statement("session_facts")}) USING (account_id)
        WHERE session_date BETWEEN day - 29 AND day
        GROUP BY ALL""",
    )
    for actual, expected in zip(
        sorted(approx_rolling_reach(spark, data).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        for estimate, count in zip(actual[3:], expected[3:]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_cap_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    features = ", ".join(
        signal.feature for signal in SIGNALS.values() if signal.feature != "bounce_rate"
    )
    exact_rows = run_query(
        data,
        f"""WITH segmented AS (SELECT *, account_id AS segment FROM web_sessions WHERE fullvisitorid IS NOT NULL),
        visitors AS (
            SELECT coalesce(vertical, '(not set)') AS vertical, {features}
            FROM ({load_statement("segment_features")}) LEFT JOIN ad_accounts ON segment = account_id
            WHERE completed_purchases = 0
        )
        SELECT vertical, name, list(value ORDER BY value) FROM (UNPIVOT visitors ON {features})
        WHERE value > 0
        GROUP BY ALL""",
    )
    approx_rows = sorted(approx_cap_quantiles(spark, data).collect())
    for row, (vertical, feature, values) in zip(
        approx_rows, sorted(exact_rows), strict=True
    ):
        assert row[:4] == (vertical, feature, len(values), values[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            num_below = values.index(estimate)
            assert num_below <= (quantile + 0.001) * len(values) + 1
            assert (
                num_below + values.count(estimate)
                >= (quantile - 0.001) * len(values) - 1
            )


def test_detects_all_high_volume_visitors_with_counts_within_tolerance(spark, data):
    exact_rows = run_query(
        data,
        """SELECT account_id, fullvisitorid, sum(len(hits)), sum(sum(len(hits))) OVER (PARTITION BY account_id)
        FROM web_sessions WHERE len(hits) > 0 GROUP BY account_id, fullvisitorid""",
    )
    detected = {row[:2]: row for row in hyperactive_visitors(spark, data).collect()}
    for account, visitor, hits, total_hits in exact_rows:
        if row := detected.pop((account, visitor), None):
            assert visitor is not None and hits >= 0.008 * total_hits
            assert (
                row.account_hits == total_hits
                and abs(row.estimated_hits - hits) <= 0.002 * total_hits
            )
        else:
            assert visitor is None or hits < 0.01 * total_hits
    assert not detected


def test_high_volume_visitor_is_fully_counted_when_infrequent_in_one_file(
    spark, tmp_path
):
    low_volume_sessions = [session(f"visitor{i}", hits=[hit("0")]) for i in range(98)]
    write_stream_files(
        tmp_path,
        web_sessions=[*low_volume_sessions, session("bot", hits=[hit("0")] * 2)],
    )
    sessions_df = scan_sessions(
        spark,
        write_stream_files(
            tmp_path, web_sessions=[session("bot", hits=[hit("0")] * 23)]
        ),
    )
    assert find_high_volume_visitors(sessions_df, share=0.2).collect() == [
        (1, "bot", 123, 25)
    ]
