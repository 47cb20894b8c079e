"""Exact nearest neighbours by cosine, as a block matrix join.

Queries are taken in slices of a fixed size. A slice is sent to all tasks; there
it meets every block of candidates in a product of int8-quantised vectors. How far
such a product can be from the true cosine is known from the rounding errors, so
only pairs that may still be among the nearest are recomputed in double precision
from the original vectors. Each task keeps the best of every query, and their
short lists are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.session import ensure_python_package, stable

_TILE = 2048


def _usable(vector: Column) -> Column:
    """Without null, infinite or not-a-number components, and with a length above zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of an array column as doubles, and their lengths. All rows have the same number of components."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = np.asarray(column.flatten()).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    # scaled first, so that squares of extreme components neither overflow nor vanish
    top = np.abs(rows).max(1, initial=0)
    return rows, np.sqrt(((rows / top[:, None]) ** 2).sum(1)) * top


def _quantised(rows: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of the unit vectors, the unit of each row's codes, and the length of each rounding error."""
    units = rows / norms[:, None]
    step = np.abs(units).max(1) / 127
    codes = np.rint(units / step[:, None]).astype(np.int8)
    return codes, step, np.sqrt(((units - codes * step[:, None]) ** 2).sum(1)) + 1e-12


class _Slice:
    """The queries of one slice with their quantised form and the nearest found so far."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, norms: np.ndarray, k: int):
        self.ids, self.rows, self.norms, self.k = ids, rows, norms, k
        self.codes, self.step, self.error = _quantised(rows, norms)
        self.best = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), -1, np.int64)

    def meet(self, ids: np.ndarray, rows: np.ndarray, norms: np.ndarray) -> None:
        codes, step, error = _quantised(rows, norms)
        # products of int8 codes are whole numbers below 2**24 for up to 1,000 components, exact in float32
        kind = np.float32 if rows.shape[1] <= 1000 else np.float64
        near = (self.codes.astype(kind) @ codes.astype(kind).T) * self.step[:, None] * step
        near += 1.01 * (self.error[:, None] + error) + 1e-6
        q, c = np.nonzero((near >= self.best[:, -1:]) & (self.ids[:, None] != ids))
        if not len(q):
            return
        score = np.empty(len(q))
        for i in range(0, len(q), 1 << 16):
            part = slice(i, i + (1 << 16))
            product = ((self.rows[q[part]]) * rows[c[part]]).sum(1)
            score[part] = product / (self.norms[q[part]] * norms[c[part]])
        every = np.unique(q)
        held = self.found[every].ravel()
        q = np.concatenate([q, np.repeat(every, self.k)[held >= 0]])
        score = np.concatenate([score, self.best[every].ravel()[held >= 0]])
        which = np.concatenate([ids[c], held[held >= 0]])
        order = np.lexsort([which, -score, q])
        q, score, which = q[order], score[order], which[order]
        again = np.zeros(len(q), bool)
        again[1:] = (q[1:] == q[:-1]) & (which[1:] == which[:-1])
        q, score, which = q[~again], score[~again], which[~again]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        top = rank < self.k
        self.best[every], self.found[every] = -np.inf, -1
        self.best[q[top], rank[top]], self.found[q[top], rank[top]] = score[top], which[top]


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    slice_rows: int = 16_384,
) -> DataFrame:
    """The ``k`` candidates of largest cosine for each query: (query_id, rank, <key>, score).

    Nearest first, equal scores by smaller key; all candidates where there are
    fewer than ``k``. A row is never its own neighbour. Rows without key, and
    vectors that are null, zero or hold null or non-finite components, take no
    part; rows repeated under one key count once. Vectors of another length than
    the query's are no candidates. Every slice of at most about ``slice_rows``
    queries reads the candidates once; they are never shuffled. A slice is taken back
    from the tasks before the next one is sent.
    """
    spark = queries.sparkSession
    ensure_python_package(spark)

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("v"))
        return rows.where(F.col("id").isNotNull() & _usable(F.col("v")))

    asked = stable(usable(queries).dropDuplicates(["id"]))
    sizes = asked.groupBy(F.size("v").alias("width")).count().collect()
    rows = usable(candidates)
    found = None
    for width, count in sorted((r["width"], r["count"]) for r in sizes):
        n = -(-count // slice_rows)
        for i in range(n):
            mine = asked.where((F.size("v") == width) & (F.pmod(F.xxhash64("id"), F.lit(n)) == i))
            table = mine.toArrow()
            if not table.num_rows:
                continue
            block = (np.asarray(table.column("id")), *_matrix(table.column("v")))
            sent = spark.sparkContext.broadcast(block)
            part = stable(_search(rows.where(F.size("v") == width), sent, k))
            sent.destroy()
            found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], f"query_id bigint, rank int, `{key}` bigint, score double")
    best = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def _search(candidates: DataFrame, block, k: int) -> DataFrame:
    """Each task's nearest candidates of every query in the broadcast slice."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = _Slice(*block.value, k)
        for batch in batches:
            for start in range(0, batch.num_rows, _TILE):
                tile = batch.slice(start, _TILE)
                queries.meet(np.asarray(tile.column(0)), *_matrix(tile.column(1)))
        q, r = np.nonzero(queries.found >= 0)
        yield pa.record_batch({"query_id": queries.ids[q], "id": queries.found[q, r], "score": queries.best[q, r]})

    return candidates.mapInArrow(search, "query_id bigint, id bigint, score double")
