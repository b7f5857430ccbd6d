"""Derive ratings, confidence scores and routing decisions from class probabilities."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    get,
    isnan,
    rint,
    size,
    when,
)

from reviewflow.functions.numbers import RATINGS

CONFIDENCE_THRESHOLD = 0.80


def rating_probabilities(probabilities: Column) -> list[Column]:
    """Return one probability column for each rating from 1 to 5."""
    return [get(probabilities, position) for position in range(len(RATINGS))]


def is_valid_probability_vector(probabilities: Column) -> Column:
    """Check that the array holds exactly five values in [0, 1]. They need not sum to 1."""
    in_range = [prob.between(0.0, 1.0) for prob in rating_probabilities(probabilities)]
    return reduce(and_, in_range, size(probabilities) == len(RATINGS)).eqNullSafe(True)


def argmax_position(values: Column) -> Column:
    """Return the 1-based position of the array's maximum, breaking ties by lowest position."""
    return array_position(values, array_max(values)).cast("int")


def is_confident(confidence: Column, threshold: float = CONFIDENCE_THRESHOLD) -> Column:
    """Check whether the confidence meets the threshold. Never null, so every row is routed."""
    return ((confidence >= threshold) & ~isnan(confidence)).eqNullSafe(True)


def route(confidence: Column, threshold: float = CONFIDENCE_THRESHOLD) -> Column:
    """Return ``'high'`` to accept the prediction or ``'low'`` to send it to the second stage."""
    return when(is_confident(confidence, threshold), "high").otherwise("low")


def confidence_bin(confidence: Column, n_bins: int) -> Column:
    """Return the largest k with ``confidence >= k / n_bins``.

    Compares directly against the nearest bin edge, because floating-point error can put
    ``floor(confidence * n_bins)`` in the wrong bin.
    """
    nearest = rint(confidence * n_bins).cast("int")
    return when(confidence >= nearest / n_bins, nearest).otherwise(nearest - 1)
