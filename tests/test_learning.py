"""Test trained models against brute-force references, holdout labels and synthetic effects."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from funnelrank.config import DEFAULT_SPLIT, FULL_MODEL, TIER_3, TIER_4, UNSCORED
from funnelrank.operators.features import build_visitor_features
from funnelrank.operators.logistic import (
    COEFFICIENT_COLUMNS,
    tune_penalty,
    fit_logistic,
)
from funnelrank.operators.lookalikes import expand_audience
from funnelrank.operators.validation import build_holdout_population
from funnelrank.plain_sql import load_statement
from funnelrank.plans.learning.expansion import similar_audience_expansion
from funnelrank.plans.learning.propensity import (
    boosted_tree_propensity,
    logistic_propensity,
)
from funnelrank.plans.learning.weights import vertical_weight_fit, weight_retuning
from funnelrank.plans.reporting.bidding import (
    incremental_revenue_attribution,
    payback_tracker,
)
from funnelrank.sources.tables import scan_sessions
from tests.awkward import generate_edge_case_tables
from tests.builders import make_dataframe, hit, session, write_tables
from tests.comparing import assert_same_rows, run_query, read_report

APRIL, MAY = date(2017, 4, 1), date(2017, 5, 1)
DEFAULT_WEIGHTS = list(FULL_MODEL.weights.values())


def load_holdout_population(data_dir, month):
    """Return the visitor IDs, capped features and labels of a month's holdout population, ordered by ID."""
    rows = run_query(
        data_dir,
        f"""SELECT fullvisitorid, [least(signals[i], caps[i]) FOR i IN range(1, 8)], bought
        FROM ({load_statement("holdout_populations")}) WHERE segment = DATE '{month}' ORDER BY fullvisitorid""",
    )
    features = np.array([row[1] for row in rows]).reshape(-1, 7)
    return (
        [row[0] for row in rows],
        features,
        np.array([row[2] for row in rows], dtype=bool),
    )


def compute_weighted_scores(features, weights):
    return sum(features[:, index] * weight for index, weight in enumerate(weights))


def compute_auc(scores, labels):
    return np.mean(np.sign(scores[labels][:, None] - scores[~labels])) / 2 + 0.5


def filter_by_month(rows, month):
    return sorted(
        (row for row in rows if row.month_start == month),
        key=lambda row: row.fullvisitorid,
    )


@pytest.mark.parametrize("data", ["sample_data", "large_data"])
def test_logistic_probabilities_match_saved_weights_and_baseline_auc(
    request, spark, data, out
):
    data = request.getfixturevalue(data)
    rows = logistic_propensity(spark, data, output=out.root).collect()
    (model,) = read_report(out.path("logistic_model"))
    *weights, intercept = (model[name] for name in COEFFICIENT_COLUMNS)
    for month in (APRIL, MAY):
        ids, features, labels = load_holdout_population(data, month)
        scored = filter_by_month(rows, month)
        probabilities = np.array([row.probability for row in scored])
        assert [(row.fullvisitorid, row.bought) for row in scored] == list(
            zip(ids, labels)
        )
        assert np.allclose(
            probabilities,
            1 / (1 + np.exp(-intercept - compute_weighted_scores(features, weights))),
        )
        if month == APRIL:
            assert probabilities.mean() == pytest.approx(labels.mean(), rel=1e-4)
        if month == APRIL or min(labels.sum(), model["buyers"]) >= 50:
            assert (
                compute_auc(probabilities, labels)
                >= compute_auc(
                    compute_weighted_scores(features, DEFAULT_WEIGHTS), labels
                )
                - 0.05
            )


def test_boosted_tree_holdout_auc_is_comparable_to_baseline(spark, large_data, out):
    rows = boosted_tree_propensity(spark, large_data, output=out.root).collect()
    reported = {
        (entry["month_start"], entry["score"]): entry["auc"]
        for entry in read_report(out.path("holdout_quality"))
    }
    for month in (APRIL, MAY):
        ids, features, labels = load_holdout_population(large_data, month)
        scored = filter_by_month(rows, month)
        scores = np.array([row.model_score for row in scored])
        assert [
            row.fullvisitorid for row in scored
        ] == ids and 0 <= scores.min() < scores.max() <= 1
        deciles = np.array([row.score_decile for row in scored])[
            np.argsort(scores, kind="stable")
        ]
        assert [set(bucket) for bucket in np.array_split(deciles, 10)] == [
            {decile} for decile in range(1, 11)
        ]
        baseline_auc = compute_auc(
            compute_weighted_scores(features, DEFAULT_WEIGHTS), labels
        )
        assert reported[str(month), "raw_score"] == pytest.approx(baseline_auc)
        assert reported[str(month), "model_score"] == pytest.approx(
            compute_auc(scores, labels)
        )
        assert compute_auc(scores, labels) >= baseline_auc - 0.05


@pytest.mark.parametrize("job", [logistic_propensity, boosted_tree_propensity])
def test_model_learns_signal_missed_by_baseline_without_test_month_leakage(
    spark, tmp_path, job
):
    rng = random.Random(8)
    edge_cases = generate_edge_case_tables()["web_sessions"]

    def generate_sessions(first_day):
        """Yield a month of sessions in which purchases depend on time on site, not cart activity."""
        for n in range(300):
            seconds = rng.randrange(1200)
            yield session(
                f"v{n}", 1, [hit("3")] * rng.randrange(6), first_day, timeonsite=seconds
            )
            if seconds > 900:
                yield session(f"v{n}", 2, day=first_day + timedelta(24), transactions=1)

    april = list(generate_sessions(APRIL))
    may = list(generate_sessions(MAY))
    rows = job(
        spark, write_tables(tmp_path / "both", web_sessions=edge_cases + april + may)
    ).collect()
    holdout_rows = [
        row for row in filter_by_month(rows, MAY) if row.fullvisitorid.startswith("v")
    ]
    assert (
        compute_auc(
            np.array([row[2] for row in holdout_rows]),
            np.array([row.bought for row in holdout_rows]),
        )
        > 0.9
    )

    rows_without_may = job(
        spark, write_tables(tmp_path / "april", web_sessions=edge_cases + april)
    ).collect()
    assert_same_rows(
        filter_by_month(rows_without_may, APRIL), filter_by_month(rows, APRIL)
    )


@pytest.mark.parametrize("job", [logistic_propensity, boosted_tree_propensity])
def test_predictions_are_constant_without_positive_training_labels(
    spark, tmp_path, job
):
    sessions = [session("a"), session("b", 1, [hit("3")], MAY), session("c", day=MAY)]
    sessions.append(session("b", 2, day=date(2017, 5, 25), transactions=1))
    rows = job(spark, write_tables(tmp_path, web_sessions=sessions)).collect()
    assert len({row[2] for row in rows}) == 1
    assert {row.fullvisitorid: row.bought for row in rows} == {
        "a": False,
        "b": True,
        "c": False,
    }


def test_per_vertical_fit_minimizes_loss(spark, tmp_path):
    sessions = generate_edge_case_tables()["web_sessions"] + [
        session("only", account=8)
    ]
    # Account 7 has only these visitors, perfectly separable by cart count: only regularization keeps its weights finite.
    for account in (1, 2, 7):
        sessions += [
            session(f"v{n}", 1, [hit("3")] * (n % 2), account=account)
            for n in range(10)
        ]
        sessions += [
            session(f"v{n}", 2, [], date(2017, 4, 22), account, transactions=1)
            for n in range(1, 10, 2)
        ]
    verticals = {
        "garden": [1, 4],
        "tidy": [7],
        "no buyers": [8],
        "(not set)": [2, 3, 5, 9],
    }
    accounts = [
        {"account_id": n, "vertical": name}
        for name in ("garden", "tidy", "no buyers")
        for n in verticals[name]
    ]
    fits = vertical_weight_fit(
        spark, write_tables(tmp_path, web_sessions=sessions, ad_accounts=accounts)
    ).collect()

    assert {fit.vertical for fit in fits} == set(verticals)
    for fit in fits:
        populations = []
        for account in verticals[fit.vertical]:
            account_sessions = [row for row in sessions if row["account_id"] == account]
            populations.append(
                load_holdout_population(
                    write_tables(
                        tmp_path / str(account), web_sessions=account_sessions
                    ),
                    APRIL,
                )
            )
        features, labels = (
            np.concatenate([population[index] for population in populations])
            for index in (1, 2)
        )
        assert (fit.examples, fit.buyers) == (len(labels), labels.sum())
        *weights, intercept = (fit[name] for name in COEFFICIENT_COLUMNS)
        if fit.vertical == "no buyers":
            assert set(weights) == {intercept} == {None}
            continue
        errors = (
            1 / (1 + np.exp(-intercept - compute_weighted_scores(features, weights)))
            - labels
        )
        gradient = [
            *(errors @ features / len(labels) + 0.0002 * np.array(weights)),
            errors.mean(),
        ]
        assert np.abs(gradient).max() < 1e-6


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_retuned_weights_are_locally_optimal(request, spark, data, out):
    data = request.getfixturevalue(data)
    _, features, labels = load_holdout_population(data, APRIL)

    def count_top_tier_buyers(weights):
        deciles = np.array_split(
            labels[
                np.argsort(compute_weighted_scores(features, weights), kind="stable")
            ],
            10,
        )
        return deciles[8].sum() + deciles[9].sum()

    rows = weight_retuning(spark, data, output=out.root).collect()
    tuned = [row.tuned_weight for row in rows]
    assert [(row.feature, row.default_weight) for row in rows] == list(
        FULL_MODEL.weights.items()
    )
    assert {(row.default_caught, row.tuned_caught) for row in rows} == {
        (count_top_tier_buyers(DEFAULT_WEIGHTS), count_top_tier_buyers(tuned))
    }
    assert (
        count_top_tier_buyers(tuned) >= count_top_tier_buyers(DEFAULT_WEIGHTS)
        and len(read_report(out.path("weight_proposal"))) == 7
    )
    for index, allowed in enumerate([range(31)] * 6 + [range(-30, 1)]):
        assert tuned[index] in allowed
        for weight in {tuned[index] - 1, tuned[index] + 1} & set(allowed):
            assert count_top_tier_buyers(
                [*tuned[:index], weight, *tuned[index + 1 :]]
            ) <= count_top_tier_buyers(tuned)


def test_expansion_recovers_held_out_seeds(spark):
    rng = random.Random(4)

    def make_session(visitor, category, preferred_medium):
        skus = [
            f"{rng.choice([category] * 4 + ['gift'])}{rng.randrange(15)}"
            for _ in range(2)
        ]
        source = {
            "medium": rng.choice([preferred_medium] * 2 + ["cpc", "email", "organic"])
        }
        return session(
            visitor, hits=[hit("2", *skus)], timeonsite=rng.randrange(300)
        ) | {"trafficsource": source}

    sessions = [make_session(f"seed{n}", "tent", "email") for n in range(150)]
    sessions += [make_session(f"hidden{n}", "tent", "email") for n in range(50)]
    sessions += [
        make_session(f"other{n}", rng.choice(["lamp", "shoe"]), "cpc")
        for n in range(450)
    ]
    sessions = make_dataframe(spark, "web_sessions", sessions)
    level_expr = f"CASE WHEN fullvisitorid LIKE 'seed%' THEN '{TIER_3}' ELSE '{TIER_4}' END AS intent_level"
    levels_df = build_visitor_features(sessions).selectExpr("*", level_expr)
    lookalikes = expand_audience(
        sessions, levels_df, TIER_3, [TIER_4], growth=1 / 3
    ).collect()
    assert (
        len(lookalikes) == 50
        and sum(row.fullvisitorid.startswith("hidden") for row in lookalikes) >= 45
    )


def test_expansion_adds_only_addressable_non_buyers_below_seed_tier(
    spark, awkward_data
):
    levels = dict(
        run_query(
            awkward_data,
            f"""WITH segmented AS ({load_statement("window_sessions")})
            SELECT fullvisitorid, intent_level FROM ({load_statement("segment_levels")}) WHERE fullvisitorid <> ''""",
        )
    )
    rows = sorted(
        similar_audience_expansion(spark, awkward_data).collect(),
        key=lambda row: row.similarity_rank,
    )
    assert len(rows) == (list(levels.values()).count(TIER_3) + 1) // 2
    assert all(
        levels[row.fullvisitorid] == row.intent_level in (TIER_4, UNSCORED)
        for row in rows
    )
    assert [row.similarity for row in rows] == sorted(
        (row.similarity for row in rows), reverse=True
    )


def test_batched_group_fit_matches_single_pass(spark, sample_data):
    population_df = build_holdout_population(
        scan_sessions(spark, sample_data), DEFAULT_SPLIT
    )
    training_df = population_df.selectExpr(
        "*", "string(pmod(hash(fullvisitorid), 4)) AS team"
    )
    single_pass, batched = (
        fit_logistic(training_df, "team", groups_per_pass=size).collect()
        for size in (4, 2)
    )
    assert len(single_pass) == 4
    assert_same_rows(batched, single_pass)


def test_cross_validation_selects_weak_penalty_for_signal_and_strong_for_noise(spark):
    rng = random.Random(1)
    rows = [
        session(f"v{n}", 1, [hit(rng.choice("235")) for _ in range(rng.randrange(9))])
        for n in range(120)
    ]
    features_df = build_visitor_features(make_dataframe(spark, "web_sessions", rows))
    for label_expr, penalty in (
        ("add_to_cart_events > 1", 0.0001),
        ("pmod(hash(fullvisitorid, 1), 8) = 0", 1.0),
    ):
        assert (
            tune_penalty(
                features_df.selectExpr("*", f"{label_expr} AS bought"), (0.0001, 1.0)
            )
            == penalty
        )


@pytest.mark.parametrize(
    "job",
    [
        logistic_propensity,
        boosted_tree_propensity,
        vertical_weight_fit,
        similar_audience_expansion,
        incremental_revenue_attribution,
        payback_tracker,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []
