"""Temperature scaling, following Guo et al., "On calibration of modern neural networks" (2017)."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, exp, explode, get, greatest, lit, log

from reviewflow.functions.confidence import (
    is_valid_probability_vector,
    rating_probabilities,
)
from reviewflow.functions.numbers import RATINGS, is_rating
from reviewflow.sources.scratch import materialize

MIN_TEMPERATURE = 0.1
MAX_TEMPERATURE = 10.0
MIN_PROBABILITY = 1e-6

_TOLERANCE = 1e-9
_MAX_STEPS = 60


class TemperatureFit(NamedTuple):
    """Optimal temperature and mean log loss before and after scaling; None if no rows are valid."""

    n_rows: int
    temperature: float | None
    loss_before: float | None
    loss_after: float | None


class _LossPoint(NamedTuple):
    """Mean loss and its first two derivatives at one inverse temperature (``sharpness``)."""

    sharpness: float
    n_rows: int
    loss: float
    slope: float
    curvature: float


def fit_temperature(df: DataFrame, label_column: str) -> TemperatureFit:
    """Find the temperature that minimizes the log loss of ``probability`` against ``label_column``.

    The loss is convex in the inverse temperature, so a few Newton steps suffice. Each step is one
    aggregation over five materialized values per row.
    """
    evaluate = _make_loss_evaluator(materialize(_log_margins(df, label_column)))
    points = evaluate([1 / MAX_TEMPERATURE, 1.0, 1 / MIN_TEMPERATURE])
    if not points:
        return TemperatureFit(0, None, None, None)

    lower_bound, start, upper_bound = points
    if lower_bound.curvature == 0:
        best = start
    elif lower_bound.slope >= 0:
        best = lower_bound
    elif upper_bound.slope <= 0:
        best = upper_bound
    else:
        best = _minimize_newton(lambda inverse_temp: evaluate([inverse_temp])[0], start)
    return TemperatureFit(
        start.n_rows, 1 / best.sharpness, start.loss, min(best.loss, start.loss)
    )


def _log_margins(df: DataFrame, label_column: str) -> DataFrame:
    """Return each rating's log probability minus that of the true rating, for each valid row."""
    probability = col("probability")

    def clipped_log(prob: Column) -> Column:
        return log(greatest(prob, lit(MIN_PROBABILITY)))

    true_log_prob = clipped_log(get(probability, col(label_column) - 1))
    margins = [
        (clipped_log(prob) - true_log_prob).alias(f"margin_{rating}")
        for rating, prob in zip(RATINGS, rating_probabilities(probability))
    ]
    return df.where(
        is_rating(col(label_column)) & is_valid_probability_vector(probability)
    ).select(*margins)


def _make_loss_evaluator(
    margins_df: DataFrame,
) -> Callable[[Sequence[float]], list[_LossPoint]]:
    """Build a function that computes loss points in one pass, sorted by inverse temperature."""
    margins = [col(name) for name in margins_df.columns]
    odds = [exp(margin * col("sharpness")) for margin in margins]
    normalizer = sum(odds)
    mean = sum(o * margin for o, margin in zip(odds, margins)) / normalizer
    second_moment = (
        sum(o * margin * margin for o, margin in zip(odds, margins)) / normalizer
    )
    aggs = [
        count("*"),
        avg(log(normalizer)),
        avg(mean),
        avg(second_moment - mean * mean),
    ]

    def evaluate(inverse_temps: Sequence[float]) -> list[_LossPoint]:
        trials_df = margins_df.withColumn(
            "sharpness", explode(lit(list(inverse_temps)))
        )
        return sorted(
            _LossPoint(*row)
            for row in trials_df.groupBy("sharpness").agg(*aggs).collect()
        )

    return evaluate


def _minimize_newton(
    evaluate: Callable[[float], _LossPoint], point: _LossPoint
) -> _LossPoint:
    """Run Newton's method, falling back to log-scale bisection when a step leaves the bracket."""
    low = 1 / MAX_TEMPERATURE
    high = 1 / MIN_TEMPERATURE
    for _ in range(_MAX_STEPS):
        low, high = (
            (low, point.sharpness) if point.slope > 0 else (point.sharpness, high)
        )
        step = point.slope / point.curvature if point.curvature > 0 else math.inf
        if min(abs(step), high - low) <= _TOLERANCE:
            break
        candidate = point.sharpness - step
        point = evaluate(candidate if low < candidate < high else math.sqrt(low * high))
    return point
