"""A linear-chain conditional random field with two states, in NumPy.

State 1 marks the items sought (bad lines, toxic words). A chain's score is the
sum of ``weights . features`` over its items in state 1, plus ``coupling`` for
every two neighbours that are both in state 1; with two states this covers every
linear-chain model up to its edge terms. All messages are odds of state 1
against state 0, so the forward and backward passes are one number per item, and
many chains advance together, longest first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LIMIT = 30.0


@dataclass(frozen=True)
class ChainModel:
    weights: np.ndarray
    coupling: float


def _sweep(emission: np.ndarray, bounds: np.ndarray, coupling: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward odds (with the item's own emission) and backward odds (without it)."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    first, last = bounds[:-1][order], bounds[1:][order] - 1
    pull = np.exp(coupling)
    ahead, back = emission.copy(), np.ones_like(emission)
    # active[t]: chains with more than t items
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(1, longest + 1), "right")
    for t in range(1, longest):
        at = first[: active[t]] + t
        before = ahead[at - 1]
        ahead[at] = np.clip(emission[at] * (1 + pull * before) / (1 + before), 1e-13, 1e13)
        at = last[: active[t]] - t
        after = emission[at + 1] * back[at + 1]
        back[at] = (1 + pull * after) / (1 + after)
    return ahead, back


def marginals(features: np.ndarray, bounds: np.ndarray, model: ChainModel) -> np.ndarray:
    """Probability of state 1 for each item; chain i has the items ``bounds[i]:bounds[i + 1]``."""
    emission = np.exp(np.clip(features @ model.weights, -_LIMIT, _LIMIT))
    ahead, back = _sweep(emission, bounds, model.coupling)
    odds = ahead * back
    return odds / (1 + odds)


def fit(
    features: np.ndarray,
    states: np.ndarray,
    bounds: np.ndarray,
    steps: int = 200,
    rate: float = 0.1,
    ridge: float = 1e-4,
) -> ChainModel:
    """Maximum-likelihood weights by gradient ascent with adaptive steps (Adam).

    The gradient is the observed minus the expected features, the latter from the
    forward-backward marginals. An empty sample gives the model that knows nothing.
    """
    n = len(features)
    theta = np.zeros(features.shape[1] + 1)
    if n == 0:
        return ChainModel(theta[:-1], 0.0)
    states = states.astype(np.float64)
    joined = np.ones(n, bool)
    joined[bounds[:-1][np.diff(bounds) > 0]] = False
    right = np.flatnonzero(joined)  # items with a left neighbour in their chain
    seen = np.append(features.T @ states, (states[right] * states[right - 1]).sum())
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        emission = np.exp(np.clip(features @ theta[:-1], -_LIMIT, _LIMIT))
        ahead, back = _sweep(emission, bounds, theta[-1])
        odds = ahead * back
        a, b, pull = ahead[right - 1], emission[right] * back[right], np.exp(theta[-1])
        pairs = a * b * pull / (1 + a + b + a * b * pull)
        slope = (seen - np.append(features.T @ (odds / (1 + odds)), pairs.sum())) / n - ridge * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        theta[-1] = np.clip(theta[-1], -10, 10)
    return ChainModel(theta[:-1].copy(), float(theta[-1]))


def fit_logistic(features: np.ndarray, labels: np.ndarray, steps: int = 60, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; turns chain summaries into a probability."""
    w = np.zeros(features.shape[1])
    for _ in range(steps if len(features) else 0):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -_LIMIT, _LIMIT)))
        slope = features.T @ (labels - p) - ridge * w
        bend = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(w))
        change = np.linalg.solve(bend, slope)
        w += np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-7:
            break
    return w
