"""Scoring jobs for a single date window of sessions."""

from pyspark.sql import DataFrame, SparkSession

from funnelrank.config import (
    DEFAULT_WINDOW,
    EXPORT_MODEL,
    FULL_MODEL,
    DateRange,
    ScoreModel,
)
from funnelrank.operators import features
from funnelrank.operators.event_sessions import event_features, unattributable_events
from funnelrank.operators.identity import find_linked_visitors, build_person_features
from funnelrank.operators.ranking import with_percentile_ranks
from funnelrank.operators.scoring import (
    approximate_tiers,
    sort_by_propensity,
    is_lead,
    build_model_features,
    rank_leads,
    score_sessions,
    build_score_table,
    select_audience,
    select_leads,
)
from funnelrank.operators.segments import resolve_account_overrides, score_by_segment
from funnelrank.session import run_concurrently
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.schemas import VISITOR_ID_COLUMN
from funnelrank.sources.tables import read_table, scan_events, scan_sessions

SCORE_TABLE = "lead_scores"
SCORE_COLUMNS = ("raw_score", "propensity_score", "score_decile", "activation_tier")


def visitor_features(
    spark: SparkSession, data_dir: str, *, window: DateRange = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate sessions into funnel and engagement features per visitor."""
    visitors = features.build_visitor_features(scan_sessions(spark, data_dir, window))
    return visitors.select(VISITOR_ID_COLUMN, *features.FEATURE_COLUMNS)


def extended_visitor_features(
    spark: SparkSession, data_dir: str, *, window: DateRange | None = None
) -> DataFrame:
    """Derive additional model features: recency, device consistency and traffic source loyalty."""
    return features.build_habit_features(scan_sessions(spark, data_dir, window))


def lead_score_table(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = FULL_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Score, rank and tier all non-buyers, and write the table that all downstream consumers read."""
    scores = build_score_table(visitor_features(spark, data_dir, window=window), model)
    return OutputFolder(spark, output).save(SCORE_TABLE, scores)


def top_scored_leads(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = FULL_MODEL,
    limit: int = 1000,
) -> DataFrame:
    """Return the top ``limit`` leads by descending propensity. Tiers are computed over all leads."""
    scores = build_score_table(visitor_features(spark, data_dir, window=window), model)
    return sort_by_propensity(scores.drop("last_visit_unixts")).limit(limit)


def export_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = EXPORT_MODEL,
) -> DataFrame:
    """Select the high-intent upload audience (top two export score deciles), sorted by descending propensity."""
    audience = select_audience(
        build_model_features(scan_sessions(spark, data_dir, window), model), model
    )
    return sort_by_propensity(audience.drop("last_visit_unixts"))


def score_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = FULL_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Compute each lead's exact percentile rank, which, unlike the 0-100 score, is comparable across runs.

    The output is partitioned by window end date, so partitions from earlier windows are preserved.
    """
    ranked = with_percentile_ranks(
        score_sessions(scan_sessions(spark, data_dir, window), model), "exact_score"
    )
    ranks = ranked.select(VISITOR_ID_COLUMN, "raw_score", "percentile_rank")
    return OutputFolder(spark, output).save(
        f"percentile_ranks/window_end={window.end}", ranks
    )


def approx_score_tiers(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Tier leads by approximate cut-offs. This is cheaper than exact deciles, and tied scores get the same tier."""
    return approximate_tiers(
        select_leads(
            build_model_features(scan_sessions(spark, data_dir, window), model), model
        )
    )


def scored_account_visitors(
    spark: SparkSession, data_dir: str, sessions: DataFrame, model: ScoreModel
) -> DataFrame:
    """Score all visitors of each account using that account's weights and caps from ``score_settings``."""
    accounts, settings = (
        read_table(spark, data_dir, name) for name in ("ad_accounts", "score_settings")
    )
    visitors = features.build_visitor_features(sessions, ["account_id"])
    return score_by_segment(
        visitors, resolve_account_overrides(accounts, settings), base=model
    )


def account_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Score and rank leads within each account, using account-level or vertical-level weights and caps."""
    scored = scored_account_visitors(
        spark, data_dir, scan_sessions(spark, data_dir, window), model
    )
    ranked = rank_leads(
        scored.filter(is_lead(model)), ["account_id"], keep=["last_visit_unixts"]
    )
    return ranked.select(
        "account_id", VISITOR_ID_COLUMN, *SCORE_COLUMNS, "last_visit_unixts"
    )


def cross_device_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = FULL_MODEL,
) -> DataFrame:
    """Score each person on signals aggregated across devices. A purchase on any device excludes the person."""
    clusters = find_linked_visitors(read_table(spark, data_dir, "crm_contacts"))
    persons = build_person_features(scan_sessions(spark, data_dir, window), clusters)
    extra_cols = ["visitor_ids", "session_count", "unique_products_viewed"]
    ranked = rank_leads(select_leads(persons, model), keep=extra_cols)
    return ranked.withColumnRenamed(VISITOR_ID_COLUMN, "person_id").select(
        "person_id", *extra_cols, *SCORE_COLUMNS
    )


def event_export_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange | None = None,
    model: ScoreModel = FULL_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Build the score table from the flat event export; quarantine events with no visitor or session in ``set_aside``."""
    events = scan_events(spark, data_dir, window)
    out = OutputFolder(spark, output)
    scores, _ = run_concurrently(
        spark,
        lambda: out.save(SCORE_TABLE, build_score_table(event_features(events), model)),
        lambda: out.save("set_aside", unattributable_events(events)),
    )
    return scores
