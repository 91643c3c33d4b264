"""Gradient descent for small models fitted on bounded samples."""

from collections.abc import Callable

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def minimize_with_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    init_weights: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimize with Adam (Kingma and Ba, 2015), using linear learning rate decay to converge."""
    weights = init_weights.copy()
    m = np.zeros_like(init_weights)
    v = np.zeros_like(init_weights)
    for step in range(1, steps + 1):
        grad = grad_fn(weights)
        m += 0.1 * (grad - m)
        v += 0.01 * (grad**2 - v)
        direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        weights -= rate * (1 - (step - 1) / steps) * direction
    return weights
