"""Maximum likelihood of models with a few positive parameters, over rows of any number.

Each step evaluates the likelihood at many parameter vectors in one Spark job:
tasks add up the weighted log-likelihood of their rows for every vector, so what
reaches the driver is one number per vector. Differences of these sums give the
gradient and the curvature for a Newton step in the logarithms of the parameters;
a second job tries that step at several lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.session import ensure_python_package

#: (one value per parameter, columns by name) -> log-likelihood of each row.
LogLikelihood = Callable[[np.ndarray, dict[str, np.ndarray]], np.ndarray]

_REACH = 0.01
_LENGTHS = 2.0 ** np.arange(2, -12, -1)


def _stirling(w: np.ndarray) -> np.ndarray:
    """What Stirling's formula lacks of the logarithm of the gamma function, for w of 8 or more."""
    u = 1 / (w * w)
    return (1 / 12 - (1 / 360 - (1 / 1260 - (1 / 1680 - u / 1188) * u) * u) * u) / w


def log_gamma(z: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive values, from z + 8 on led back to z."""
    w = np.asarray(z, float) + 8
    steps = sum(np.log(w - k) for k in range(1, 9))
    return (w - 0.5) * np.log(w) - w + 0.5 * np.log(2 * np.pi) + _stirling(w) - steps


def log_gamma_growth(z: np.ndarray, more: np.ndarray) -> np.ndarray:
    """``log_gamma(z + more) - log_gamma(z)``, exact also where z is so large that both are nearly equal."""
    w = np.asarray(z, float) + 8
    steps = sum(np.log1p(more / (w - k)) for k in range(1, 9))
    grown = (w - 0.5) * np.log1p(more / w) + more * np.log(w + more) - more
    return grown + _stirling(w + more) - _stirling(w) - steps


def mean_log_likelihood(rows: DataFrame, columns: list[str], model: LogLikelihood, points: np.ndarray) -> np.ndarray:
    """Mean log-likelihood of all rows (each counting ``n`` times) at every row of ``points``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weight = np.zeros(len(points)), 0.0
        for batch in batches:
            values = {c: batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in (*columns, "n")}
            weight += values["n"].sum()
            total += [model(point, values) @ values["n"] for point in points]
        yield pa.record_batch({"point": pa.array(np.arange(len(points) + 1)), "value": pa.array(np.append(total, weight))})

    sums = rows.select(*columns, "n").mapInArrow(add_up, "point long, value double")
    found = dict(sums.groupBy("point").agg(F.sum("value")).collect())
    return np.array([found[i] for i in range(len(points))]) / found[len(points)]


def _derivatives(evaluate: Callable[[np.ndarray], np.ndarray], at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Value, gradient and matrix of second derivatives from one call over a stencil around ``at``."""
    d, h = len(at), _REACH
    axes = np.eye(d) * h
    pairs = [(i, j) for i in range(d) for j in range(i)]
    along = [k * axes[i] for i in range(d) for k in (-2, -1, 1, 2)]
    across = [s * axes[i] + t * axes[j] for i, j in pairs for s, t in ((1, 1), (-1, -1), (1, -1), (-1, 1))]
    values = evaluate(at + np.array([np.zeros(d), *along, *across]))
    middle, lines, corners = values[0], values[1 : 1 + 4 * d].reshape(d, 4), values[1 + 4 * d :].reshape(-1, 4)
    gradient = lines @ np.array([1, -8, 8, -1]) / (12 * h)
    bend = np.diag((lines @ np.array([-1, 16, 16, -1]) - 30 * middle) / (12 * h * h))
    for (i, j), corner in zip(pairs, corners):
        bend[i, j] = bend[j, i] = corner @ np.array([1, 1, -1, -1]) / (4 * h * h)
    return middle, gradient, bend


def maximise(
    rows: DataFrame,
    columns: list[str],
    model: LogLikelihood,
    start: list[float],
    tolerance: float = 1e-10,
    max_steps: int = 100,
) -> np.ndarray:
    """The positive parameters of greatest likelihood, from ``start`` on.

    ``rows`` have ``n``, how often a row counts; keep them in a checkpointed table,
    as every step reads them. The last step is one that promised a gain in mean
    log-likelihood below ``tolerance``; if none ever does, that is an error.
    """
    ensure_python_package(rows.sparkSession)

    def evaluate(logs: np.ndarray) -> np.ndarray:
        values = mean_log_likelihood(rows, columns, model, np.exp(logs))
        return np.where(np.isfinite(values), values, -np.inf)

    at = np.log(np.array(start, float))
    for _ in range(max_steps):
        value, gradient, bend = _derivatives(evaluate, at)
        curves, axes = np.linalg.eigh(bend)
        step = axes @ ((axes.T @ gradient) / np.maximum(np.abs(curves), 1e-9))
        promised = gradient @ step
        step /= max(1.0, np.abs(step).max() / 2)
        tried = evaluate(at + _LENGTHS[:, None] * step)
        if tried.max() > value:
            at = at + _LENGTHS[tried.argmax()] * step
        if promised < tolerance:
            return np.exp(at)
    raise ArithmeticError(f"the likelihood still grows after {max_steps} steps")
