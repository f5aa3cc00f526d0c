"""Activation functions and an optimiser shared by the small models in this package."""

import numpy as np

_MOMENTUM, _MEMORY = 0.9, 0.99


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities in place."""
    logits -= logits.max(axis, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis, keepdims=True)
    return logits


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a single parameter array in place."""

    def __init__(self, values: np.ndarray):
        self._values = values
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)
        self._steps = 0

    def step(
        self,
        gradient: np.ndarray,
        learning_rate: float,
        rows: np.ndarray | slice = slice(None),
        l1: float = 0,
    ) -> None:
        """Apply a gradient step to ``rows``, then ``l1`` soft-thresholding, which sets small weights to exactly 0."""
        self._steps += 1
        self._mean[rows] = first_moment = (
            _MOMENTUM * self._mean[rows] + (1 - _MOMENTUM) * gradient
        )
        self._square[rows] = second_moment = (
            _MEMORY * self._square[rows] + (1 - _MEMORY) * gradient * gradient
        )
        step_size = learning_rate / (
            np.sqrt(second_moment / (1 - _MEMORY**self._steps)) + 1e-8
        )
        updated = self._values[rows] - step_size * first_moment / (
            1 - _MOMENTUM**self._steps
        )
        self._values[rows] = (
            np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0)
            if l1
            else updated
        )
