"""Limited-memory BFGS (L-BFGS) optimizer for small models fitted on a bounded sample."""

import warnings
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 10
# Weights are log odds. Where the loss is nearly linear, an unbounded step would make exp overflow.
_MAX_STEP_LENGTH = 5.0


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    tolerance: float = 1e-5,
    max_steps: int = 2000,
) -> np.ndarray:
    """Return the weights that minimize a convex ``objective``, which must return its loss and gradient.

    Stops when the relative improvement in loss is at most ``tolerance``, or with a warning after ``max_steps``.
    """
    weights = np.zeros(n_weights)
    loss, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        if not np.isfinite(step).all():
            raise FloatingPointError("the gradient of the fit is not finite")
        step /= max(1.0, np.abs(step).max() / _MAX_STEP_LENGTH)
        new_loss, new_gradient = objective(weights + step)
        while not -np.inf < new_loss <= loss + 1e-4 * (gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(weights + step)
        weights = weights + step
        if loss - new_loss <= tolerance * abs(loss):
            return weights
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        loss, gradient = new_loss, new_gradient
    warnings.warn(
        f"the fit was still improving after {max_steps} steps",
        RuntimeWarning,
        stacklevel=2,
    )
    return weights


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
