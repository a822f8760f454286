"""Shared utilities for the small text models: softmax and the Adam optimizer."""

from collections.abc import Callable

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
    steps: int,
    rate: float,
) -> np.ndarray:
    """Optimize zero-initialized weights with Adam (Kingma and Ba, 2015) and linear learning rate decay."""
    weights, first_moment, second_moment = np.zeros((3, *shape))
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - rate * (1 - (step - 1) / steps) * direction
    return weights
