"""L-BFGS that can be paused, so that some of its iterations can run in a task.

It is sent to executors by value, so it imports nothing from the package.
"""

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_CORRECTIONS = 10
_LOSS_HISTORY = 20
_LINE_SEARCH_TRIES = 20


class OptimizerState(NamedTuple):
    """Where a descent stands, and what it remembers of its last iterations."""

    point: np.ndarray
    loss: float
    gradient: np.ndarray
    tolerance: float
    least_fall: float
    losses: tuple
    corrections: tuple = ()
    finished: bool = False


def init_optimizer(
    objective: Objective, point: np.ndarray, tolerance: float
) -> OptimizerState:
    """A descent that has made no iteration yet."""
    loss, gradient = objective(point)
    return OptimizerState(point, loss, gradient, tolerance, tolerance * loss, (loss,))


def run_optimizer(
    objective: Objective, state: OptimizerState, iterations: int
) -> OptimizerState:
    """Go on, until the gradient vanishes, the loss has stopped falling or not even a step downhill lowers it."""
    point, loss, gradient, tolerance, least_fall, *_ = state
    corrections = deque(state.corrections, _CORRECTIONS)
    losses = deque(state.losses, _LOSS_HISTORY)
    finished = True
    for _ in range(iterations):
        if np.linalg.norm(gradient) <= max(tolerance * loss, 1e-8):
            break
        found = _line_search(
            objective, point, loss, gradient, _search_direction(gradient, corrections)
        )
        if found is None:
            if not corrections:
                break
            corrections.clear()
            continue
        corrections.append((found[0] - point, found[2] - gradient))
        point, loss, gradient = found
        losses.append(loss)
        if len(losses) == _LOSS_HISTORY and losses[0] - loss <= least_fall:
            break
    else:
        finished = False
    return OptimizerState(
        point,
        loss,
        gradient,
        tolerance,
        least_fall,
        tuple(losses),
        tuple(corrections),
        finished,
    )


def advance_by_estimate(
    estimate: Objective, state: OptimizerState, iterations: int
) -> OptimizerState:
    """Go on with an estimate of the objective, shifted and tilted to have its loss and gradient at the start."""
    start_loss, start_gradient = estimate(state.point)
    shift = state.loss - start_loss
    tilt = state.gradient - start_gradient

    def corrected(point: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = estimate(point)
        return loss + shift + tilt @ (point - state.point), gradient + tilt

    return run_optimizer(corrected, state, iterations)


def _search_direction(gradient: np.ndarray, corrections: deque) -> np.ndarray:
    if not corrections:
        return -gradient / np.linalg.norm(gradient)
    direction, shares = -gradient, []
    for step, change in reversed(corrections):
        shares.append(step @ direction / (step @ change))
        direction -= shares[-1] * change
    step, change = corrections[-1]
    direction *= step @ change / (change @ change)
    for (step, change), share in zip(corrections, reversed(shares)):
        direction += (share - change @ direction / (step @ change)) * step
    return direction


def _line_search(
    objective: Objective,
    start: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    direction: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """A point along ``direction`` that meets the strong Wolfe conditions, with its loss and gradient."""
    slope = gradient @ direction
    length = 1.0
    too_short = 0.0
    too_long = math.inf
    for _ in range(_LINE_SEARCH_TRIES):
        point = start + length * direction
        new_loss, new_gradient = objective(point)
        if (
            not new_loss <= loss + 1e-4 * length * slope
            or new_gradient @ direction > -0.9 * slope
        ):
            too_long = length
        elif new_gradient @ direction < 0.9 * slope:
            too_short = length
        else:
            return point, new_loss, new_gradient
        length = min(3 * length, too_short + (too_long - too_short) / 3)
    return None
