"""First and second moments of vector columns, per label or overall, in one pass.

Each task accumulates, per label, the count, the sum of x and the sum of
x x^T of its rows with NumPy and emits one small row per label; a grouped
aggregate adds the partial rows. The output is bounded by the number of
labels, whatever the number of rows, so means and covariances of any
customer base reach the driver as a d x d matrix per label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.operators.vectors import arrow_matrix, arrow_values
from clientlens.session import ensure_python_package


def moments(df: DataFrame, vec: str, dims: int, label: str | None = None) -> dict:
    """{label: (n, mean[d], population covariance[d, d])}; label None for the whole table."""
    ensure_python_package(df.sparkSession)
    width = 1 + dims + dims * dims
    lab = F.col(label).cast("string") if label is not None else F.lit(None).cast("string")
    src = df.select(lab.alias("_lab"), F.col(vec).cast("array<double>").alias("_v"))
    if label is not None:
        src = src.where(F.col("_lab").isNotNull())

    def partial(batches):
        acc: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            X = arrow_matrix(batch, "_v", dims)
            labs = arrow_values(batch, "_lab")
            for key in dict.fromkeys(labs.tolist()):
                Xk = X[labs == key] if label is not None else X
                stats = np.concatenate([[Xk.shape[0]], Xk.sum(0), (Xk.T @ Xk).reshape(-1)])
                acc[key] = acc[key] + stats if key in acc else stats
        if acc:
            keys = list(acc)
            yield pa.RecordBatch.from_pydict(
                {
                    "_lab": pa.array(np.repeat(np.array(keys, dtype=object), width).tolist(), pa.string()),
                    "_i": pa.array(np.tile(np.arange(width, dtype=np.int32), len(keys))),
                    "_x": pa.array(np.concatenate([acc[k] for k in keys]), pa.float64()),
                }
            )

    rows = (
        src.mapInArrow(partial, "_lab string, _i int, _x double")
        .groupBy("_lab", "_i")
        .agg(F.sum("_x").alias("_x"))
        .collect()
    )
    sums: dict = {}
    for r in rows:
        sums.setdefault(r["_lab"], np.zeros(width))[r["_i"]] = r["_x"]
    out = {}
    for key, s in sums.items():
        n = s[0]
        if not n:
            continue
        mean = s[1 : 1 + dims] / n
        cov = s[1 + dims :].reshape(dims, dims) / n - np.outer(mean, mean)
        if label is not None and key is not None:
            key = _restore_type(df, label, key)
        out[key] = (int(n), mean, (cov + cov.T) / 2.0)
    return out


def _restore_type(df: DataFrame, label: str, key: str):
    from pyspark.sql import types as T

    dtype = df.schema[label].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return int(key)
    return key
