"""Ridge logistic regression on the scoring signals, fitted for many groups at once."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from funnelrank.config import FULL_MODEL, SIGNALS, ScoreModel, require
from funnelrank.functions.constants import typed_literal
from funnelrank.functions.numbers import total
from funnelrank.functions.score import capped_value
from funnelrank.session import materialize
from funnelrank.sources.schemas import VISITOR_ID_COLUMN

WEIGHT_COLUMNS = tuple(f"{signal.label}_weight" for signal in SIGNALS.values())
COEFFICIENT_COLUMNS = (*WEIGHT_COLUMNS, "intercept")

DEFAULT_PENALTY = 0.0001
PENALTIES = (0.00001, 0.0001, 0.001, 0.01, 0.1, 1.0)
GROUPS_PER_PASS = 2_000
MAX_PASSES = 200
TOLERANCE = 1e-9


def aggregate_signal_profiles(
    examples: DataFrame, model: ScoreModel = FULL_MODEL, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``examples`` and ``buyers`` for each distinct combination of capped signals.

    Capping leaves few distinct combinations, so the iterative fits scan this much smaller table instead of
    the full set of examples.
    """
    signals = [capped_value(name, model.caps).alias(name) for name in SIGNALS]
    counts = [F.count("*").alias("examples"), F.count_if("bought").alias("buyers")]
    return materialize(examples.groupBy(*by, *signals).agg(*counts))


def _lookup_group_vector(
    vectors: Mapping[str, np.ndarray], group_column: str
) -> Column:
    """Look up the vector for each row's group, returning null if the group has none."""
    vector_map = typed_literal(
        {name: vector.tolist() for name, vector in vectors.items()},
        "map<string,array<double>>",
    )
    return vector_map[F.col(group_column)]


def probability(coefficients: Row, model: ScoreModel = FULL_MODEL) -> Column:
    """Predict purchase probability from one ``fit_logistic`` row, using the base rate if its group was not fitted."""
    if coefficients["intercept"] is None:
        return F.lit(coefficients["buyers"] / coefficients["examples"])
    terms = [
        capped_value(name, model.caps) * coefficients[weight]
        for name, weight in zip(SIGNALS, WEIGHT_COLUMNS)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(coefficients["intercept"]))))


def fit_logistic(
    examples: DataFrame,
    group_column: str,
    model: ScoreModel = FULL_MODEL,
    penalty: float = DEFAULT_PENALTY,
    groups_per_pass: int = GROUPS_PER_PASS,
) -> DataFrame:
    """Fit a model per string value of ``group_column``, minimizing mean log loss plus ``penalty`` times the squared weights.

    Returns ``examples``, ``buyers`` and ``COEFFICIENT_COLUMNS``; the coefficients are null for single-class groups.
    Each Newton step for a batch of about ``groups_per_pass`` groups is one Spark aggregation, so even large groups
    are distributed across tasks; only each group's gradient and Hessian are collected to the driver.
    """
    require(penalty > 0, "penalty must be above 0")
    profiles = aggregate_signal_profiles(examples, model, [group_column]).withColumn(
        "penalty", F.lit(penalty)
    )
    num_batches = math.ceil(
        profiles.agg(F.count_distinct(group_column)).first()[0] / groups_per_pass
    )
    if num_batches <= 1:
        return _fit_groups(profiles, group_column)
    batches = (
        profiles.filter(F.pmod(F.xxhash64(group_column), num_batches) == batch_index)
        for batch_index in range(num_batches)
    )
    return reduce(
        DataFrame.union,
        [materialize(_fit_groups(batch, group_column)) for batch in batches],
    )


def tune_penalty(
    examples: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    num_folds: int = 5,
    model: ScoreModel = FULL_MODEL,
) -> float:
    """Return the penalty with the lowest cross-validated log loss, breaking ties by the largest penalty.

    Each (penalty, fold) pair is treated as a group, so all are fitted at once.
    """
    require(min(penalties, default=0) > 0, "give one or more penalties above 0")
    profiles = aggregate_signal_profiles(
        examples.withColumn("fold", F.pmod(F.xxhash64(VISITOR_ID_COLUMN), num_folds)),
        model,
        ["fold"],
    )
    grid = [
        {"name": f"{p}/{fold}", "penalty": p, "held_out": fold}
        for p in penalties
        for fold in range(num_folds)
    ]
    trials = profiles.select(
        "*",
        F.inline(
            typed_literal(
                grid, "array<struct<name string, penalty double, held_out long>>"
            )
        ),
    )
    fits = _fit_groups(trials.filter("fold != held_out"), "name").drop(
        "examples", "buyers"
    )
    log_odds = sum(
        (F.col(name) * F.col(weight) for name, weight in zip(SIGNALS, WEIGHT_COLUMNS)),
        F.col("intercept"),
    )
    losses = (
        trials.filter("fold = held_out")
        .join(fits, "name")
        .groupBy("penalty")
        .agg(total(_log_loss(log_odds)))
    )
    return min(
        losses.collect(), key=lambda row: (row[1], -row[0]), default=[max(penalties)]
    )[0]


def _log_loss(log_odds: Column) -> Column:
    softplus = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    return F.col("examples") * softplus - F.col("buyers") * log_odds


def _fit_groups(profiles: DataFrame, group_column: str) -> DataFrame:
    totals = profiles.groupBy(group_column).agg(
        F.sum("examples").alias("examples"), F.sum("buyers").alias("buyers")
    )
    solvers = {
        row[group_column]: _NewtonSearch.from_base_rate(row["buyers"] / row["examples"])
        for row in totals.collect()
        if 0 < row["buyers"] < row["examples"]
    }
    derivatives = _DerivativeAggregator()
    for _ in range(MAX_PASSES):
        trial_coefficients = {
            name: solver.trial
            for name, solver in solvers.items()
            if not solver.finished
        }
        if not trial_coefficients:
            break
        for name, loss_and_derivatives in derivatives.at(
            trial_coefficients, profiles, group_column
        ).items():
            solvers[name].advance(*loss_and_derivatives)
    else:
        raise ArithmeticError(
            f"the logistic fit did not converge in {MAX_PASSES} passes"
        )

    coefficients = _lookup_group_vector(
        {name: solver.trial for name, solver in solvers.items()}, group_column
    )
    return totals.select(
        "*",
        *[
            coefficients[index].alias(name)
            for index, name in enumerate(COEFFICIENT_COLUMNS)
        ],
    )


@dataclass
class _NewtonSearch:
    """State for Newton's method with step halving, updated from the loss and derivatives evaluated at ``trial``."""

    accepted: np.ndarray
    trial: np.ndarray
    loss: float = np.inf
    finished: bool = False

    @classmethod
    def from_base_rate(cls, rate: float) -> "_NewtonSearch":
        initial_coefficients = np.append(
            np.zeros(len(SIGNALS)), np.log(rate / (1 - rate))
        )
        return cls(initial_coefficients, initial_coefficients)

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        if loss > self.loss:
            self.trial = (self.accepted + self.trial) / 2
            return
        step = np.linalg.solve(hessian, gradient)
        self.accepted, self.trial, self.loss = self.trial, self.trial - step, loss
        self.finished = gradient @ step < TOLERANCE


class _DerivativeAggregator:
    """Computes each group's penalized loss, gradient and Hessian in a single Spark aggregation."""

    def __init__(self) -> None:
        features = [*map(F.col, SIGNALS), F.lit(1.0)]
        examples = F.col("examples")
        buyers = F.col("buyers")
        log_odds = F.col("log_odds")
        residual = F.col("residual")
        curvature = F.col("curvature")
        predicted_prob = 1 / (1 + F.exp(-log_odds))
        self._ridge = np.diag([2.0] * len(SIGNALS) + [0.0])
        self._upper = np.triu_indices(len(features))
        self._log_odds = sum(
            feature * F.col("trial")[index] for index, feature in enumerate(features)
        )
        self._terms = {
            "residual": examples * predicted_prob - buyers,
            "curvature": examples * predicted_prob * (1 - predicted_prob),
        }
        self._sums = [
            F.sum(examples).alias("examples"),
            F.max("penalty").alias("penalty"),
            F.sum(_log_loss(log_odds)).alias("loss"),
            F.array(*[F.sum(residual * feature) for feature in features]).alias(
                "gradient"
            ),
            F.array(
                *[
                    F.sum(curvature * features[i] * features[j])
                    for i, j in zip(*self._upper)
                ]
            ).alias("upper"),
        ]

    def at(
        self,
        trial_coefficients: Mapping[str, np.ndarray],
        profiles: DataFrame,
        group_column: str,
    ) -> dict[str, tuple]:
        active_profiles = profiles.withColumn(
            "trial", _lookup_group_vector(trial_coefficients, group_column)
        ).filter(F.col("trial").isNotNull())
        terms = active_profiles.withColumn("log_odds", self._log_odds).withColumns(
            self._terms
        )
        sums = terms.groupBy(group_column).agg(*self._sums).collect()
        return {
            row[group_column]: self._penalized(
                row, trial_coefficients[row[group_column]]
            )
            for row in sums
        }

    def _penalized(
        self, sums: Row, coefficients: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        hessian = np.zeros_like(self._ridge)
        hessian[self._upper] = hessian.T[self._upper] = sums["upper"]
        ridge_hessian = sums["penalty"] * self._ridge
        count = sums["examples"]
        ridge_gradient = ridge_hessian @ coefficients
        loss = sums["loss"] / count + coefficients @ ridge_gradient / 2
        return (
            loss,
            np.array(sums["gradient"]) / count + ridge_gradient,
            hessian / count + ridge_hessian,
        )
