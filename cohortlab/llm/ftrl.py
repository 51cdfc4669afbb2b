"""Sparse linear models trained by follow-the-regularised-leader with an elastic-net penalty."""

from __future__ import annotations

import numpy as np


class SparseLinear:
    """Weights of a linear model with one column for each class.

    Every weight has its own learning rate, which falls with the gradients it has seen, and stays at
    exactly zero until their sum exceeds l1.
    """

    def __init__(self, features: int, classes: int, rate: float = 0.5, l1: float = 1.0, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.pull = np.zeros((features, classes))
        self.squares = np.zeros((features, classes))
        self.bias = np.zeros(classes)
        self.bias_squares = np.ones(classes)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def scores(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights(at) + self.bias

    def learn(self, at: np.ndarray, values: np.ndarray, slope: np.ndarray, with_bias: bool = True) -> None:
        """One step against the loss's slope with respect to each class's score."""
        gradient = values[:, None] * slope
        before = self.squares[at]
        after = before + gradient ** 2
        self.pull[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * self.weights(at)
        self.squares[at] = after
        if with_bias:
            self.bias_squares += slope ** 2
            self.bias -= self.rate * slope / np.sqrt(self.bias_squares)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)
