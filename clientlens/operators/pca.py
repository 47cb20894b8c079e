"""Principal component analysis of customer vectors.

The covariance matrix (d x d, d = number of features) comes from one
distributed moments pass; its eigen-decomposition is tiny and runs on the
driver. Projection is a linear expression per component, evaluated in
generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.operators.moments import moments
from clientlens.operators.vectors import vector_size


@dataclass
class PCAModel:
    mean: np.ndarray
    components: np.ndarray  # (n_components, d), unit rows
    explained_variance: np.ndarray  # eigenvalues of the kept components
    explained_ratio: np.ndarray

    def projection(self, vec: Column, i: int) -> Column:
        expr = None
        for j, (m, c) in enumerate(zip(self.mean, self.components[i])):
            term = (vec[j] - F.lit(float(m))) * F.lit(float(c))
            expr = term if expr is None else expr + term
        return expr


def fit_pca(df: DataFrame, vec: str, n_components: int, dims: int | None = None) -> PCAModel:
    """Centred PCA; each component is signed so its largest-magnitude entry is positive."""
    dims = dims or vector_size(df, vec)
    (_, (n, mean, cov)), = moments(df, vec, dims).items()
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    comps = vectors.T[:n_components].copy()
    for i in range(comps.shape[0]):
        j = int(np.argmax(np.abs(comps[i])))
        if comps[i, j] < 0:
            comps[i] = -comps[i]
    total = float(values.sum())
    kept = values[:n_components]
    ratio = kept / total if total > 0 else np.zeros_like(kept)
    return PCAModel(mean=mean, components=comps, explained_variance=kept, explained_ratio=ratio)


def project(df: DataFrame, vec: str, model: PCAModel, out: str = "pcs", keep: list[str] | None = None) -> DataFrame:
    """Add ``out`` = array of the projections on each component."""
    cols = [F.col(c) for c in (keep if keep is not None else df.columns)]
    k = model.components.shape[0]
    return df.select(*cols, F.array(*[model.projection(F.col(vec), i) for i in range(k)]).alias(out))


def projected_centres(projected: DataFrame, pcs: str, label: str, n_components: int) -> DataFrame:
    """Mean projection per label (the cluster centres in component space)."""
    return projected.where(F.col(label).isNotNull()).groupBy(label).agg(
        *[F.avg(F.col(pcs)[i]).alias(f"pc{i + 1}") for i in range(n_components)]
    )
