"""Numerical helpers for the linear models, which are fitted on samples of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimize_lbfgs(
    loss_fn: LossFunction, x0: np.ndarray, max_iter: int = 150, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimize a smooth convex `loss_fn`, which returns its value and gradient, using L-BFGS (Nocedal, 1980)."""
    x, (loss, gradient), history = x0, loss_fn(x0), deque(maxlen=10)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and np.abs(step).max() > 1e-12:
            step = step / 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if improvement <= tolerance * max(loss, 1.0):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps and gradient differences."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
