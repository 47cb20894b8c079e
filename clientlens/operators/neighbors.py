"""Comparing customers with each other, one slice of them after another.

Every customer stays where it is stored. A slice of bounded size goes to all
tasks, which compare their customers with it and remember what they have found so
far; then the next slice follows. So nothing is shuffled or copied per pair, and
what a task holds doesn't grow with the table.

The slices follow a Z-order curve over the leading principal axes. They are cut
into tiles of neighbouring customers, whose bounding boxes (over all axes) tell how
near the tile can be to each single customer; a customer only meets those tiles
that can still change its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientlens.operators.pca import fit_pca
from clientlens.operators.ranking import global_rank
from clientlens.operators.vectors import arrow_matrix, vector_size
from clientlens.session import ensure_python_package, stable

#: Customers in a tile, and in a slice that all tasks hold at once.
TILE_ROWS = 1024
SLICE_ROWS = 200_000

# Bits per axis of the Z-order key, and how many principal axes it interleaves.
ZORDER_BITS = 10
ZORDER_AXES = 6
# Boxes bound exact distances; computed ones may be smaller by rounding.
_SLACK = 1e-6


def pairwise_distances(q: np.ndarray, t: np.ndarray) -> np.ndarray:
    d2 = (q * q).sum(1)[:, None] + (t * t).sum(1)[None, :] - 2.0 * q @ t.T
    np.maximum(d2, 0.0, out=d2)
    small = d2 < 1e-6
    if small.any():
        qi, ti = np.nonzero(small)
        d2[qi, ti] = ((q[qi] - t[ti]) ** 2).sum(1)
    return np.sqrt(d2)


def zorder_key(coords: np.ndarray, low: np.ndarray, high: np.ndarray, bits: int = ZORDER_BITS) -> np.ndarray:
    """Morton (Z-order) keys interleaving the quantised coordinates of every row."""
    span = np.where(high > low, high - low, 1.0)
    cells = np.clip((coords - low) / span * (1 << bits), 0, (1 << bits) - 1).astype(np.int64)
    key = np.zeros(len(coords), dtype=np.int64)
    for b in range(bits):
        for i in range(coords.shape[1]):
            key |= (cells[:, i] >> b & 1) << (b * coords.shape[1] + i)
    return key


def spatial_order(df: DataFrame, vec: str, id_col: str = "customer_id") -> DataFrame:
    """(place, pid, vec): customers numbered from 0 along the curve, so that near numbers are near each other."""
    ensure_python_package(df.sparkSession)
    dims = vector_size(df, vec)
    points = df.select(F.col(id_col).cast("string").alias("pid"), F.col(vec).cast("array<double>").alias("vec"))
    if not dims:
        return stable(points.select(F.lit(0).cast("bigint").alias("place"), "pid", "vec"))
    model = fit_pca(df, vec, min(ZORDER_AXES, dims), dims)

    def project(batch: pa.RecordBatch) -> np.ndarray:
        return (arrow_matrix(batch, "vec", dims) - model.mean) @ model.components.T

    def extent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                coords = project(batch)
                axis = pa.array(range(coords.shape[1]), pa.int32())
                yield pa.record_batch({"axis": axis, "low": pa.array(coords.min(0)), "high": pa.array(coords.max(0))})

    extents = points.mapInArrow(extent, "axis int, low double, high double").groupBy("axis")
    bounds = sorted(extents.agg(F.min("low"), F.max("high")).collect())
    low, high = (np.array([row[side] for row in bounds]) for side in (1, 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = pa.array(zorder_key(project(batch), low, high))
            yield pa.RecordBatch.from_arrays([*batch.columns, key], ["pid", "vec", "_z"])

    keyed = points.mapInArrow(place, "pid string, vec array<double>, _z bigint")
    ranked = global_rank(keyed, ["_z", "pid"], rank_col="_r", size_col="_n")
    return stable(ranked.select((F.col("_r") - 1).alias("place"), "pid", "vec"))


@dataclass(frozen=True)
class Tile:
    """Customers near each other: their vectors, their bounding box and further columns."""

    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    values: dict[str, np.ndarray]


def _tiles(table: pa.Table, dims: int, rows: int) -> list[Tile]:
    table = table.sort_by("place")
    vectors = arrow_matrix(table, "vec", dims)
    values = {c: table[c].to_numpy() for c in table.column_names if c != "vec"}
    found = []
    for at in range(0, len(vectors), rows):
        own = vectors[at : at + rows]
        found.append(Tile(own, own.min(0), own.max(0), {c: v[at : at + rows] for c, v in values.items()}))
    return found


def gaps(X: np.ndarray, tiles: list[Tile]) -> np.ndarray:
    """How near each tile can be at least to each row of ``X``."""
    low, high = (np.array([getattr(tile, side) for tile in tiles]) for side in ("low", "high"))
    squares = np.zeros((len(X), len(tiles)))
    for axis in range(X.shape[1]):
        x = X[:, axis, None]
        squares += np.maximum(0.0, np.maximum(low[:, axis] - x, x - high[:, axis])) ** 2
    return np.sqrt(squares) - _SLACK


def within_reach(X: np.ndarray, tiles: list[Tile], reach: float) -> list[Tile]:
    """The tiles whose bounding box is no further than ``reach`` from that of ``X``."""
    if not tiles or not len(X):
        return []
    low, high = (np.array([getattr(tile, side) for tile in tiles]) for side in ("low", "high"))
    apart = np.maximum(0.0, np.maximum(low - X.max(0), X.min(0) - high))
    return [tiles[t] for t in np.flatnonzero(np.sqrt((apart**2).sum(1)) - _SLACK <= reach)]


def nearest_first(X: np.ndarray, tiles: list[Tile]) -> Iterator[tuple[Tile, np.ndarray]]:
    """Every tile with its ``gaps`` to the rows of ``X``, beginning with the one that is nearest on average."""
    if tiles:
        near = gaps(X, tiles)
        for t in np.argsort(near.mean(0), kind="stable"):
            yield tiles[t], near[:, t]


def slices(others: DataFrame, tile_rows: int, slice_rows: int) -> Iterator[Broadcast]:
    """The tiles of one slice of ``others`` after another, sent to all tasks; each is taken back before the next."""
    spark = others.sparkSession
    ensure_python_package(spark)
    dims = vector_size(others, "vec")
    numbers = others.select(F.floor(F.col("place") / slice_rows).alias("n")).distinct().collect()
    for number in sorted(r["n"] for r in numbers):
        part = others.where(F.col("place").between(number * slice_rows, (number + 1) * slice_rows - 1))
        sent = spark.sparkContext.broadcast(_tiles(part.toArrow(), dims, tile_rows))
        yield sent
        sent.destroy()


#: (vectors, what was found so far, tiles) -> what is found now.
Visit = Callable[[np.ndarray, np.ndarray, list[Tile]], np.ndarray]


def visit_slices(
    rows: DataFrame,
    others: DataFrame,
    start: float,
    width: int,
    visit: Visit,
    tile_rows: int = TILE_ROWS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """``rows`` with ``found``, an array of ``width`` numbers that ``visit`` updates with every slice of ``others``.

    Both tables come from ``spatial_order``; further columns of ``others`` are
    values of the tiles. ``found`` begins with ``start`` everywhere.
    """
    dims, columns = vector_size(rows, "vec"), rows.columns
    rows = rows.withColumn("found", F.array_repeat(F.lit(float(start)), width))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("found", T.ArrayType(T.DoubleType()))])
    for sent in slices(others, tile_rows, slice_rows):

        def compare(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, tile_rows):
                    batch = whole.slice(at, tile_rows)
                    X, found = arrow_matrix(batch, "vec", dims), arrow_matrix(batch, "found", width).copy()
                    now = visit(X, found, sent.value)
                    ends = pa.array(np.arange(0, now.size + 1, width), pa.int32())
                    lists = pa.ListArray.from_arrays(ends, pa.array(now.reshape(-1)))
                    yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], lists], [*columns, "found"])

        rows = stable(rows.mapInArrow(compare, schema))
    return rows


def kth_neighbour_distance(
    df: DataFrame,
    vec: str,
    k: int = 10,
    id_col: str = "customer_id",
    tile_rows: int = TILE_ROWS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """(id, knn_distance): distance to the k-th nearest point counting the point itself.

    NULL for every point when there are fewer than k points.
    """
    points = spatial_order(df, vec, id_col)

    def nearest(X: np.ndarray, found: np.ndarray, tiles: list[Tile]) -> np.ndarray:
        near = gaps(X, tiles)
        for t in np.argsort(near.mean(0)):
            open_ = near[:, t] <= found[:, -1]
            if open_.any():
                both = np.hstack([found[open_], pairwise_distances(X[open_], tiles[t].vectors)])
                found[open_] = np.sort(np.partition(both, k - 1, axis=1)[:, :k], axis=1)
        return found

    found = visit_slices(points, points, np.inf, k, nearest, tile_rows, slice_rows)
    last = F.col("found")[k - 1]
    return found.select(F.col("pid").alias(id_col), F.when(last < float("inf"), last).alias("knn_distance"))
