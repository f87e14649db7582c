"""Newton's method for logistic models whose loss, gradient and Hessian are aggregated by Spark."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# A fit has converged when the predicted decrease in mean loss from a full step is below this.
_TOLERANCE = 1e-11
# An extreme outlier's curvature can make the predicted decrease tiny long before convergence, so check the gradient too.
_GRADIENT_TOLERANCE = 1e-6
# Line search multipliers of the Newton step, tried in one scan. The largest speeds convergence with extreme outliers.
_STEP_SIZES = np.array([1 / 16, 1 / 3, 1, 3])
_LOSS_RESOLUTION = 1e-14


class ConvergenceError(ArithmeticError):
    """Raised when a fit fails to converge."""


class LossEvaluation(NamedTuple):
    """Mean loss, gradient and Hessian at the given coefficients (intercept first)."""

    coefficients: np.ndarray
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


LossEvaluator = Callable[[Mapping[int, np.ndarray]], dict[int, LossEvaluation]]


def minimise(
    evaluate: Callable[[Sequence[np.ndarray]], list[LossEvaluation]],
    initial_coefficients: np.ndarray,
    max_iterations: int,
) -> list[LossEvaluation]:
    """Minimise one model's loss and return its evaluation history. Features should have roughly unit scale.

    Each call to `evaluate` tries several step sizes. Raises `ConvergenceError` rather than return a suboptimal fit.
    """
    history, damping = evaluate([initial_coefficients]), 1.0
    for _ in range(max_iterations):
        fit = history[-1]
        step = _newton_step(fit)
        if (
            -fit.gradient @ step <= _TOLERANCE / 1000
            and _max_abs_gradient(fit) <= _GRADIENT_TOLERANCE
        ):
            return history
        candidates = evaluate(
            [fit.coefficients + damping * step_size * step for step_size in _STEP_SIZES]
        )
        min_loss = np.nanmin([fit.loss, *(candidate.loss for candidate in candidates)])
        if best := [
            candidate
            for candidate in candidates
            if candidate.loss <= min_loss + _LOSS_RESOLUTION
        ]:
            history.append(
                min(best, key=_max_abs_gradient)._replace(loss=float(min_loss))
            )
        damping = 1.0 if best else damping / 256
    raise ConvergenceError(
        f"the loss was still falling after {max_iterations} iterations"
    )


def minimise_batch(
    evaluate: LossEvaluator,
    initial_fits: Mapping[int, LossEvaluation],
    max_iterations: int,
) -> dict[int, list[LossEvaluation]]:
    """Minimise the losses of several models and return their evaluation histories, keyed by model ID.

    Each call to `evaluate` covers all unconverged models. A step that increases the loss is retried at quarter size,
    and each step's predicted decrease is capped at twice the previous one's. The initial fits must already be beyond
    the region where extreme outliers stall progress. Raises `ConvergenceError` if a model exceeds `max_iterations`.
    """
    histories = {model_id: [fit] for model_id, fit in initial_fits.items()}
    steps = {model_id: _newton_step(fit) for model_id, fit in initial_fits.items()}
    for _ in range(max_iterations):
        steps = {
            model_id: step
            for model_id, step in steps.items()
            if -histories[model_id][-1].gradient @ step > _TOLERANCE
        }
        if not steps:
            return histories
        candidates = evaluate(
            {
                model_id: histories[model_id][-1].coefficients + step
                for model_id, step in steps.items()
            }
        )
        for model_id, candidate in candidates.items():
            if candidate.loss <= histories[model_id][-1].loss:
                max_decrease, step = -2 * histories[model_id][-1].gradient @ steps[
                    model_id
                ], _newton_step(candidate)
                histories[model_id].append(candidate)
                steps[model_id] = (
                    step * max_decrease / max(max_decrease, -candidate.gradient @ step)
                )
            else:
                steps[model_id] = steps[model_id] / 4
    raise ConvergenceError(
        f"the loss of models {sorted(steps)} was still falling after {max_iterations} iterations"
    )


def _max_abs_gradient(fit: LossEvaluation) -> float:
    return np.abs(fit.gradient).max()


def _newton_step(fit: LossEvaluation) -> np.ndarray:
    """Compute the Newton step, scaling the Hessian to a unit diagonal so that feature units don't matter."""
    if not np.isfinite(fit.hessian).all():
        raise ConvergenceError(
            "a feature has values whose squares are too large for a double"
        )
    scale = np.sqrt(np.where(np.diag(fit.hessian) > 0, np.diag(fit.hessian), 1.0))
    return (
        -np.linalg.pinv(fit.hessian / np.outer(scale, scale))
        @ (fit.gradient / scale)
        / scale
    )
