"""Sparse multinomial logistic regression, trained by following the regularised leader."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Example = tuple[np.ndarray, np.ndarray, int]


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def train(examples: Sequence[Example], classes: int, features: int, epochs: int = 3, rate: float = 0.3,
          l1: float = 0.01, l2: float = 0.01, seed: int = 0) -> np.ndarray:
    """Weights (features x classes) for examples of (distinct feature ids, values, class).

    Each feature has its own learning rate, which falls with the gradients it
    has seen. The elastic net (``l1``, ``l2``) is part of the closed form of
    every step, so weights without support are exactly zero.
    """
    z, n = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(ids) -> np.ndarray:
        held = np.sign(z[ids]) * l1 - z[ids]
        return np.where(np.abs(z[ids]) <= l1, 0.0, held / ((1 + np.sqrt(n[ids])) / rate + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            ids, values, label = examples[i]
            own = weights(ids)
            error = softmax(values @ own)
            error[label] -= 1
            slope = values[:, None] * error
            n_new = n[ids] + slope * slope
            z[ids] += slope - (np.sqrt(n_new) - np.sqrt(n[ids])) / rate * own
            n[ids] = n_new
    return weights(slice(None))


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``scores`` under which held-back ``labels`` are most likely.

    One further error is assumed, so a few faultless labels do not make the scores certain.
    """
    if not len(labels):
        return 1.0
    doubt, options = 1 / (len(labels) + 1), np.geomspace(0.05, 20, 121)
    losses = []
    for t in options:
        chance = np.log(softmax(scores / t) + 1e-300)
        own = chance[np.arange(len(labels)), labels]
        losses.append(-((1 - doubt) * own + doubt * chance.mean(axis=1)).mean())
    return float(options[int(np.argmin(losses))])
