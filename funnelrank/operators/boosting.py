"""Gradient-boosted trees as a learned alternative to the heuristic score."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.config import FULL_MODEL, SIGNALS, require
from funnelrank.functions.numbers import total
from funnelrank.functions.score import capped_value, raw_score
from funnelrank.operators.ranking import area_under_curve, with_positions
from funnelrank.session import run_concurrently, materialize
from funnelrank.sources.schemas import VISITOR_ID_COLUMN


@dataclass(frozen=True)
class TreeSettings:
    """GBT hyperparameters. ``min_leaf_share`` is the minimum fraction of the total sample weight per leaf."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.1
    min_leaf_share: float = 0.0
    seed: int = 17

    def __post_init__(self) -> None:
        require(
            self.trees >= 1 and self.depth >= 1, "trees and depth must be at least 1"
        )


# Depths 1 (stumps) to 3 (eight leaves). Each leaf needs at least 25% of the weight it would get in an even split.
CANDIDATE_TREE_SETTINGS = tuple(
    TreeSettings(depth=depth, min_leaf_share=0.25 / 2**depth) for depth in (1, 2, 3)
)


def _feature_vector() -> Column:
    """Build the feature array: the heuristic score, as a baseline for the model, followed by the capped signals."""
    return F.array(
        raw_score(FULL_MODEL),
        *[capped_value(name, FULL_MODEL.caps) for name in SIGNALS]
    )


def fit_trees(
    examples: DataFrame, settings: TreeSettings
) -> GBTClassificationModel | None:
    """Train a GBT classifier on visitor features labelled by ``bought``, or return None if either class is absent.

    Duplicate examples are collapsed into one weighted row, and both classes get the same total weight.
    """
    label = F.col("bought").cast("double").alias("label")
    example_counts = examples.groupBy(_feature_vector().alias("inputs"), label).count()
    # The classifier samples rows to find split points, so sort them to make training deterministic.
    training_data = materialize(example_counts.sortWithinPartitions("inputs", "label"))
    num_visitors, num_buyers = training_data.agg(
        total("count"), total(F.col("count") * F.col("label"))
    ).first()
    if num_buyers in (0, num_visitors):
        return None
    weight = F.col("count") * F.when(
        F.col("label") > 0, (num_visitors - num_buyers) / num_buyers
    ).otherwise(1.0)
    classifier = GBTClassifier(
        weightCol="weight",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        minWeightFractionPerNode=settings.min_leaf_share,
        seed=settings.seed,
    )
    return classifier.fit(
        training_data.select(
            array_to_vector("inputs").alias("features"), "label", weight.alias("weight")
        )
    )


def tune_tree_settings(
    examples: DataFrame, candidates: Sequence[TreeSettings] = CANDIDATE_TREE_SETTINGS
) -> TreeSettings:
    """Return the candidate with the highest AUC on a one-third holdout of ``examples``. Ties go to the first."""
    require(bool(candidates), "give at least one candidate")
    if len(candidates) == 1:
        return candidates[0]
    is_holdout = F.pmod(F.xxhash64(VISITOR_ID_COLUMN), F.lit(3)) == 0

    def fit_and_score(index: int) -> DataFrame:
        scored = with_tree_score(
            examples.filter(is_holdout),
            fit_trees(examples.filter(~is_holdout), candidates[index]),
        )
        return scored.select(
            F.lit(index).alias("candidate"), VISITOR_ID_COLUMN, "model_score", "bought"
        )

    scores = run_concurrently(
        examples.sparkSession,
        *[partial(fit_and_score, index) for index in range(len(candidates))]
    )
    ranked = with_positions(
        reduce(DataFrame.union, scores),
        "model_score",
        [VISITOR_ID_COLUMN],
        ["candidate"],
    )
    auc_by_candidate = dict(
        area_under_curve(ranked, "model_score", "bought", ["candidate"]).collect()
    )
    return candidates[
        max(range(len(candidates)), key=lambda index: auc_by_candidate.get(index) or 0)
    ]


def with_tree_score(
    features: DataFrame, model: GBTClassificationModel | None
) -> DataFrame:
    """Add a ``model_score`` from 0 to 1 for ranking. Class balancing means it is not a calibrated probability."""
    if model is None:
        return features.withColumn("model_score", F.lit(0.5))
    predictions = model.transform(
        features.withColumn("features", array_to_vector(_feature_vector()))
    )
    return predictions.select(
        *features.columns, vector_to_array("probability")[1].alias("model_score")
    )
