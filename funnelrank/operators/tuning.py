"""Tune the manually chosen weights over integer values to capture more future buyers in the top tier."""

import operator
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelrank.config import FULL_MODEL, SIGNALS, TIER_1, ScoreModel, require
from funnelrank.functions.constants import typed_literal
from funnelrank.functions.score import capped_value
from funnelrank.functions.tiers import tier_size
from funnelrank.operators.logistic import aggregate_signal_profiles
from funnelrank.operators.ranking import with_positions
from funnelrank.session import materialize
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

Weights = tuple[int, ...]

# Allowed values for each weight, in SIGNALS order.
ALLOWED_WEIGHTS = tuple(
    range(-30, 1) if name == "bounce_penalty" else range(31) for name in SIGNALS
)
STEP_SIZES = (1, 3, 8)
BINS_PER_POINT = 4


class TuningResult(NamedTuple):
    """The weights before and after tuning, in ``SIGNALS`` order, and the top-tier buyer count for each set."""

    default_weights: Weights
    tuned_weights: Weights
    default_caught: int
    tuned_caught: int


def retune_weights(
    population: DataFrame, model: ScoreModel = FULL_MODEL
) -> TuningResult:
    """Hill-climb from the model's weights, one at a time, until no single step increases the top-tier buyer count."""
    model_weights = [model.weights.get(name, 0) for name in SIGNALS]
    require(
        all(map(operator.contains, ALLOWED_WEIGHTS, model_weights)),
        "tuning must start from whole weights within range",
    )
    initial = current = tuple(map(int, model_weights))
    evaluator = _TopTierEvaluator(population, model)
    while True:
        candidates = [current, *_neighbours(current)]
        evaluator.estimate(candidates)
        best = max(candidates, key=evaluator.at_least)
        if evaluator.at_least(best) <= evaluator.at_most(current):
            viable = [
                weights
                for weights in candidates
                if evaluator.at_most(weights) > evaluator.at_least(current)
            ]
            evaluator.settle([initial, *viable])
            best = max(candidates, key=evaluator.at_least)
        if best == current:
            return TuningResult(
                initial,
                current,
                evaluator.at_least(initial),
                evaluator.at_least(current),
            )
        current = best


def _neighbours(weights: Weights) -> Iterator[Weights]:
    for step in STEP_SIZES:
        for index, allowed in enumerate(ALLOWED_WEIGHTS):
            for new_weight in (weights[index] + step, weights[index] - step):
                if new_weight in allowed:
                    yield (*weights[:index], new_weight, *weights[index + 1 :])


class _BoundaryBin(NamedTuple):
    """The score bin containing the top-tier cutoff. ``seats`` is the number of its visitors that fall in the tier."""

    bin: int
    buyers_above: int
    seats: int
    visitors: int
    buyers: int


class _TopTierEvaluator:
    """Count top-tier buyers for each set of weights, computing exact counts only when needed.

    A single pass builds score histograms for many candidates, so the only uncertainty is in the bin containing the
    tier cutoff. When that could affect a comparison, only the visitors in that bin are ranked exactly.
    """

    def __init__(self, population: DataFrame, model: ScoreModel):
        population = materialize(population)
        signals = [capped_value(name, model.caps).alias(name) for name in SIGNALS]
        self._visitors = population.select(VISITOR_ID_COLUMN, "bought", *signals)
        self._profiles = aggregate_signal_profiles(population, model)
        self._edges: dict[Weights, _BoundaryBin] = {}
        self._bounds: dict[Weights, tuple[int, int]] = {}

    def at_least(self, weights: Weights) -> int:
        return self._bounds[weights][0]

    def at_most(self, weights: Weights) -> int:
        return self._bounds[weights][1]

    def estimate(self, candidates: Iterable[Weights]) -> None:
        """Compute lower and upper bounds on the top-tier buyer count for each candidate not yet evaluated."""
        pending = [weights for weights in candidates if weights not in self._bounds]
        self._bounds.update(dict.fromkeys(pending, (0, 0)))
        bins = _score_candidates(self._profiles, pending).groupBy("candidate", "bin")
        histogram = bins.agg(
            F.sum("examples").alias("visitors"), F.sum("buyers").alias("buyers")
        )
        candidate_window = Window.partitionBy("candidate")

        def sum_higher_bins(name: str) -> Column:
            return F.sum(name).over(candidate_window.orderBy(F.desc("bin"))) - F.col(
                name
            )

        remaining_slots = tier_size(
            F.sum("visitors").over(candidate_window), TIER_1
        ) - sum_higher_bins("visitors")
        bin_stats = histogram.withColumns(
            {"buyers_above": sum_higher_bins("buyers"), "seats": remaining_slots}
        )
        for row in bin_stats.filter(
            F.col("seats").between(1, F.col("visitors"))
        ).collect():
            weights, boundary = pending[row["candidate"]], _BoundaryBin(
                *(row[name] for name in _BoundaryBin._fields)
            )
            lower = max(0, boundary.seats - (boundary.visitors - boundary.buyers))
            upper = min(boundary.seats, boundary.buyers)
            self._edges[weights] = boundary
            self._bounds[weights] = (
                boundary.buyers_above + lower,
                boundary.buyers_above + upper,
            )

    def settle(self, candidates: Iterable[Weights]) -> None:
        """Compute exact top-tier buyer counts for the given candidates."""
        inexact = [
            weights
            for weights in dict.fromkeys(candidates)
            if self.at_least(weights) < self.at_most(weights)
        ]
        if not inexact:
            return
        boundaries = [self._edges[weights] for weights in inexact]
        boundary_bin = F.lit([boundary.bin for boundary in boundaries])[
            F.col("candidate")
        ]
        remaining_slots = F.lit([boundary.seats for boundary in boundaries])[
            F.col("candidate")
        ]
        boundary_visitors = (
            _score_candidates(self._visitors, inexact)
            .filter(F.col("bin") == boundary_bin)
            .drop(*SIGNALS)
        )
        ranked = with_positions(
            boundary_visitors, "score", [VISITOR_ID_COLUMN], ["candidate"]
        )
        in_top_tier = F.col("position") >= F.col("group_size") - remaining_slots
        for candidate, buyer_count in (
            ranked.groupBy("candidate")
            .agg(F.count_if(in_top_tier & F.col("bought")))
            .collect()
        ):
            top_tier_buyers = boundaries[candidate].buyers_above + buyer_count
            self._bounds[inexact[candidate]] = (top_tier_buyers, top_tier_buyers)


def _score_candidates(signals: DataFrame, candidates: list[Weights]) -> DataFrame:
    """Return one row per input row and candidate, with the candidate index, score and score bin."""
    weight_matrix = typed_literal(candidates, "array<array<double>>")
    exploded = signals.select(
        "*", F.posexplode(weight_matrix).alias("candidate", "weights")
    )
    score = reduce(
        operator.add,
        [F.col(name) * F.col("weights")[index] for index, name in enumerate(SIGNALS)],
    )
    return exploded.withColumns(
        {"score": score, "bin": F.floor(score * BINS_PER_POINT)}
    ).drop("weights")
