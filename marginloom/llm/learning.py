"""Numerical helpers shared by the classifiers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adagrad:
    """In-place Adagrad optimiser: each parameter's step size decays as its squared gradients accumulate."""

    def __init__(
        self, parameters: np.ndarray, rate: float, initial_accumulator: float = 0.01
    ) -> None:
        self._parameters, self._rate = parameters, rate
        self._squares = np.full(parameters.shape, initial_accumulator)

    def step(
        self, gradient: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> None:
        """Update the parameters at ``indices`` along the last axis."""
        self._squares[..., indices] += gradient * gradient
        self._parameters[..., indices] -= (
            self._rate * gradient / np.sqrt(self._squares[..., indices])
        )


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    lower: np.ndarray,
    max_iter: int = 300,
) -> np.ndarray:
    """Minimise ``objective``, which returns its value and gradient, subject to lower bounds using projected L-BFGS."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iter):
        is_free = (x > lower) | (gradient < 0)
        direction = _lbfgs_direction(
            gradient * is_free,
            [
                (delta_x * is_free, delta_grad * is_free)
                for delta_x, delta_grad in history
            ],
        )
        for step_size in 0.5 ** np.arange(40):
            trial_x = np.maximum(x - step_size * direction, lower)
            trial_value, trial_gradient = objective(trial_x)
            if trial_value < value + 1e-4 * min(gradient @ (trial_x - x), 0):
                break
        else:
            break
        history.append((trial_x - x, trial_gradient - gradient))
        x = trial_x
        value = trial_value
        gradient = trial_gradient
    return x


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from ``history``, using the two-loop recursion."""
    history = [
        (delta_x, delta_grad)
        for delta_x, delta_grad in history
        if delta_x @ delta_grad > 1e-12
    ]
    if not history:
        return gradient / max(np.abs(gradient).max(), 1)
    direction, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for delta_x, delta_grad in history:
        direction += (
            alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad)
        ) * delta_x
    return direction
