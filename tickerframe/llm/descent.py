"""Gradient descent for small convex models that are fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    least: float = -np.inf,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), using linear learning rate decay and ``least`` as a lower bound."""
    params = initial_params.astype(np.float64)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = np.maximum(params - rate * (1 - (step - 1) / steps) * update, least)
    return params
