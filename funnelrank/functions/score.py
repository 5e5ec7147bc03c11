"""Column expressions for computing scores from visitor features."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelrank.config import SIGNALS, ScoreModel

Parameters = Mapping[str, float | Column]


def signal_value(name: str) -> Column:
    """Return the uncapped signal in its own unit. Nulls become 0, as ``least`` would otherwise return the cap."""
    signal = SIGNALS[name]
    value = F.zeroifnull(signal.feature).cast("double")
    return value if signal.unit == 1 else value / signal.unit


def capped_value(name: str, caps: Parameters) -> Column:
    """Return the signal value, clipped to its cap if one is configured."""
    return (
        F.least(signal_value(name), F.lit(caps[name]))
        if name in caps
        else signal_value(name)
    )


def signal_points(weights: Parameters, caps: Parameters) -> dict[str, Column]:
    """Return each weighted signal's score contribution. Weights and caps may be columns that vary by row."""
    return {
        name: capped_value(name, caps) * weights[name]
        for name in SIGNALS
        if name in weights
    }


def weighted_score(weights: Parameters, caps: Parameters) -> Column:
    """Sum the signal contributions in a fixed order so that identical features produce identical scores."""
    return reduce(operator.add, signal_points(weights, caps).values())


def raw_score(model: ScoreModel) -> Column:
    """Compute a visitor's unrounded score using ``model``."""
    return weighted_score(model.weights, model.caps)


def propensity(score: Column, min_score: Column, max_score: Column) -> Column:
    """Min-max scale a score to 0-100. Returns null if the bounds are equal."""
    return F.try_divide(100 * (score - min_score), max_score - min_score)
