"""Expressions over fixed-length array<double> feature vectors.

Distances are spelled out element by element, so they compile into
whole-stage generated code instead of interpreted higher-order functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vector_size(df: DataFrame, col: str) -> int:
    row = df.select(F.size(col).alias("n")).where(F.col("n") > 0).first()
    return int(row["n"]) if row else 0


def squared_distance_to(vec: Column, centre: Sequence[float]) -> Column:
    expr = None
    for j, c in enumerate(centre):
        diff = vec[j] - F.lit(float(c))
        term = diff * diff
        expr = term if expr is None else expr + term
    return expr if expr is not None else F.lit(0.0)






def arrow_matrix(table, column: str, dims: int):
    """The list<double> column of an Arrow table as an (n, dims) NumPy array, without copies per row."""
    import numpy as np

    col = table.column(column)
    if hasattr(col, "combine_chunks"):
        col = col.combine_chunks()
    if len(col) == 0:
        return np.zeros((0, dims))
    return np.asarray(col.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, dims)


def arrow_values(table, column: str):
    """A scalar Arrow column as a NumPy array (strings become objects)."""
    col = table.column(column)
    if hasattr(col, "combine_chunks"):
        col = col.combine_chunks()
    return col.to_numpy(zero_copy_only=False)
