"""Propensity models trained on one holdout split and evaluated on a later, out-of-time test split."""

import logging
from datetime import date

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import DEFAULT_SPLIT, FULL_MODEL, HoldoutSplit, require
from funnelrank.functions.score import raw_score
from funnelrank.functions.tiers import decile_to_tier
from funnelrank.operators.boosting import (
    CANDIDATE_TREE_SETTINGS,
    TreeSettings,
    tune_tree_settings,
    fit_trees,
    with_tree_score,
)
from funnelrank.operators.logistic import (
    PENALTIES,
    tune_penalty,
    fit_logistic,
    probability,
)
from funnelrank.operators.ranking import assign_deciles
from funnelrank.operators.validation import build_holdout_population, evaluate_ranking
from funnelrank.session import run_concurrently, materialize
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.schemas import VISITOR_ID_COLUMN
from funnelrank.sources.tables import scan_sessions

logger = logging.getLogger(__name__)

DEFAULT_TEST_SPLIT = HoldoutSplit.at(date(2017, 5, 21))


def _build_train_test_populations(
    sessions: DataFrame, train: HoldoutSplit, test: HoldoutSplit
) -> tuple[DataFrame, DataFrame]:
    """Return the training set and its union with the test set, with each split's start date as ``month_start``."""
    require(
        train.holdout.end < test.scoring.start,
        "the test split must start after the training split ends",
    )

    def build_population(split: HoldoutSplit) -> DataFrame:
        return materialize(
            build_holdout_population(sessions, split).withColumn(
                "month_start", F.lit(split.scoring.start)
            )
        )

    train_df, test_df = run_concurrently(
        sessions.sparkSession,
        lambda: build_population(train),
        lambda: build_population(test),
    )
    return train_df, train_df.union(test_df)


def logistic_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    train: HoldoutSplit = DEFAULT_SPLIT,
    test: HoldoutSplit = DEFAULT_TEST_SPLIT,
    penalties: tuple[float, ...] = PENALTIES,
    output: str | None = None,
) -> DataFrame:
    """Predict purchase probabilities with a logistic regression on the scoring signals.

    The penalty is selected from ``penalties`` by cross-validation on the training split. The model's weights are
    saved as a human-readable JSON line, and the training and test sets are both scored from that saved copy.
    """
    train_df, combined_df = _build_train_test_populations(
        scan_sessions(spark, data_dir), train, test
    )
    keyed_train_df = train_df.withColumn(
        "trained_on", F.col("month_start").cast("string")
    )
    penalty = tune_penalty(train_df, penalties)
    fitted_model = fit_logistic(
        keyed_train_df, "trained_on", penalty=penalty
    ).withColumn("penalty", F.lit(penalty))
    saved_model = (
        OutputFolder(spark, output).save_report("logistic_model", fitted_model).first()
    )
    logger.info("learned weights: %s", saved_model)
    purchase_probability = (
        F.lit(0.0) if saved_model is None else probability(saved_model)
    )
    return combined_df.select(
        "month_start",
        VISITOR_ID_COLUMN,
        purchase_probability.alias("probability"),
        "bought",
    )


def boosted_tree_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    train: HoldoutSplit = DEFAULT_SPLIT,
    test: HoldoutSplit = DEFAULT_TEST_SPLIT,
    candidates: tuple[TreeSettings, ...] = CANDIDATE_TREE_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Rank and tier visitors with gradient-boosted trees.

    Hyperparameters are selected from ``candidates`` on a validation subset of the training split. The saved model
    scores the training and test sets, and ``holdout_quality`` compares it with the heuristic score.
    """
    train_df, combined_df = _build_train_test_populations(
        scan_sessions(spark, data_dir), train, test
    )
    out = OutputFolder(spark, output)
    gbt_model = fit_trees(train_df, tune_tree_settings(train_df, candidates))
    if gbt_model is not None:
        gbt_model.write().overwrite().save(out.path("tree_model"))
        gbt_model = GBTClassificationModel.load(out.path("tree_model"))

    id_columns = ["month_start", VISITOR_ID_COLUMN, "bought"]
    scored = with_tree_score(combined_df, gbt_model).select(
        *id_columns, "model_score", raw_score(FULL_MODEL).alias("raw_score")
    )
    scored = materialize(scored)
    unpivoted_scores = scored.unpivot(
        id_columns, ["model_score", "raw_score"], "score", "exact_score"
    )
    ranked, _ = run_concurrently(
        spark,
        lambda: assign_deciles(scored, "model_score", ["month_start"]),
        lambda: out.save_report(
            "holdout_quality",
            evaluate_ranking(unpivoted_scores, ["month_start", "score"]),
        ),
    )
    tier = decile_to_tier(F.col("score_decile")).alias("activation_tier")
    return ranked.select(
        "month_start", VISITOR_ID_COLUMN, "model_score", "score_decile", tier, "bought"
    )
