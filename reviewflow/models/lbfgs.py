"""Coroutine-based L-BFGS. The caller evaluates the objective, so fits can share a data pass.

Implements algorithms 3.5, 3.6 and 7.4 of Nocedal and Wright, "Numerical Optimization". The
constants match MLlib's, because a fit that stops early must give the same result as
``SoftmaxClassifier``.
"""

from collections import deque
from collections.abc import Generator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.linalg import norm

type Search[Result] = Generator[np.ndarray, tuple[float, np.ndarray], Result]

_TOLERANCE = 1e-6
_STEP_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_STEPS = 10
_SUFFICIENT_DECREASE = 1e-4
_CURVATURE = 0.9


class _LineSearchPoint(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimize(point: np.ndarray, max_iterations: int) -> Search[np.ndarray]:
    """Yield points to evaluate, receive their loss and gradient, and return the final iterate."""
    loss, gradient = yield point
    min_improvement = _TOLERANCE * abs(loss)
    history = deque(maxlen=_STEP_HISTORY_SIZE)
    losses = deque([np.inf], _LOSS_HISTORY_SIZE)
    for iteration in range(max_iterations):
        if max(losses) - loss <= min_improvement or norm(gradient) <= max(
            _TOLERANCE * loss, 1e-8
        ):
            break
        direction = _descent_direction(gradient, history)
        initial_step = 1.0 if iteration else 1 / norm(direction)
        accepted = yield from _line_search(
            point, loss, gradient, direction, initial_step
        )
        if not accepted and history:
            history.clear()
            direction = -gradient
            accepted = yield from _line_search(
                point, loss, gradient, direction, initial_step
            )
        if not accepted:
            break
        point_delta = accepted.step * direction
        history.append((point_delta, accepted.gradient - gradient))
        point = point + point_delta
        loss = accepted.loss
        gradient = accepted.gradient
        losses.append(loss)
    return point


def _descent_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over recent point and gradient deltas."""
    direction, alphas = -gradient, []
    for point_delta, grad_delta in reversed(history):
        alphas.append(point_delta @ direction / (point_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        point_delta, grad_delta = history[-1]
        direction *= point_delta @ grad_delta / (grad_delta @ grad_delta)
    for point_delta, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (point_delta @ grad_delta)
        ) * point_delta
    return direction


def _line_search(
    point: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    direction: np.ndarray,
    step: float,
) -> Search[_LineSearchPoint | None]:
    """Find a step along ``direction`` that meets the strong Wolfe conditions, or return None."""
    start = low = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)

    def evaluate(step: float) -> Search[_LineSearchPoint]:
        loss, gradient = yield point + step * direction
        return _LineSearchPoint(step, loss, gradient @ direction, gradient)

    def violates_armijo(candidate: _LineSearchPoint) -> bool:
        return (
            candidate.loss
            > start.loss + _SUFFICIENT_DECREASE * candidate.step * start.slope
        )

    def satisfies_curvature(candidate: _LineSearchPoint) -> bool:
        return abs(candidate.slope) <= _CURVATURE * abs(start.slope)

    def zoom(
        low: _LineSearchPoint, high: _LineSearchPoint
    ) -> Search[_LineSearchPoint | None]:
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            candidate = yield from evaluate(
                _cubic_interpolate(*sorted((low, high), key=lambda bound: bound.step))
            )
            if violates_armijo(candidate) or candidate.loss >= low.loss:
                high = candidate
            elif satisfies_curvature(candidate):
                return candidate
            else:
                low, high = candidate, (
                    low if candidate.slope * (high.step - low.step) >= 0 else high
                )
        return None

    if not start.slope <= 0:
        return None
    for attempt in range(_MAX_LINE_SEARCH_STEPS):
        candidate = yield from evaluate(step)
        if not np.isfinite(candidate.loss):
            step /= 2
        elif violates_armijo(candidate) or (attempt and candidate.loss >= low.loss):
            return (yield from zoom(low, candidate))
        elif satisfies_curvature(candidate):
            return candidate
        elif candidate.slope >= 0:
            return (yield from zoom(candidate, low))
        else:
            low, step = candidate, 1.5 * step
    return None


def _cubic_interpolate(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the minimizer of the cubic interpolant, clipped to the middle 80% of the interval."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
    step = right.step - width * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return np.clip(step, left.step + 0.1 * width, left.step + 0.9 * width)
