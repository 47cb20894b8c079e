"""DBSCAN density clustering (Ester et al., 1996) as Spark jobs.

1. Every customer counts its neighbours within eps, itself included; those with
   enough are cores. Most cores find enough neighbours among the customers stored
   next to them; only the others meet further tiles.
2. Cores within eps of each other are linked, first among those stored next to each
   other, then between the groups so found. A task remembers which groups it has
   joined and compares no two cores of joined groups again.
3. The joined groups are the clusters, numbered 0, 1, ... in ascending order of
   their smallest core id.
4. Each other customer within eps of a core takes the lowest-numbered cluster
   among those cores; the rest are noise (-1).

Steps 1, 2 and 4 compare customers slice by slice, as ``neighbors`` describes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientlens.operators.common import broadcast_if_small
from clientlens.operators.neighbors import (
    SLICE_ROWS,
    TILE_ROWS,
    Tile,
    nearest_first,
    pairwise_distances,
    slices,
    spatial_order,
    visit_slices,
    within_reach,
)
from clientlens.operators.ranking import global_rank
from clientlens.operators.vectors import arrow_matrix, vector_size
from clientlens.session import ensure_python_package, stable, written


#: Rows that meet a tile first; they often join its groups, which spares the rest.
FIRST_ROWS = 32


def within(q: np.ndarray, t: np.ndarray, eps: float) -> np.ndarray:
    """Which rows of ``q`` and ``t`` are at most ``eps`` apart."""
    if eps < 0.01:  # rounding would matter
        return pairwise_distances(q, t) <= eps
    return q @ t.T >= ((q * q).sum(1)[:, None] - eps * eps) / 2 + (t * t).sum(1) / 2


def local_groups(near: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links, the first row of its group."""
    group = np.full(len(near), -1)
    for row in range(len(near)):
        reached = np.arange(len(near)) == row if group[row] < 0 else np.zeros(len(near), bool)
        while reached.any():
            group[reached] = row
            reached = near[reached].any(0) & (group < 0)
    return group


class JoinedGroups:
    """Groups that one task has found to belong together, each known by its least number."""

    def __init__(self) -> None:
        self._above: dict[int, int] = {}

    def least(self, group: int) -> int:
        path = []
        while (above := self._above.get(group, group)) != group:
            path.append(group)
            group = above
        self._above.update(dict.fromkeys(path, group))
        return group

    def least_of(self, groups: np.ndarray) -> np.ndarray:
        different, at = np.unique(groups, return_inverse=True)
        return np.array([self.least(g) for g in different.tolist()], dtype=np.int64)[at]

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.least(a), self.least(b)))
        if low != high:
            self._above[high] = low

    def links(self) -> pa.RecordBatch:
        """(node, hub) of every group that was joined with another, the hub being the least of them."""
        pairs = {(group, self.least(group)) for group in list(self._above)}
        pairs |= {(hub, hub) for _, hub in pairs}
        nodes, hubs = zip(*sorted(pairs)) if pairs else ((), ())
        return pa.record_batch({"node": pa.array(nodes, pa.int64()), "hub": pa.array(hubs, pa.int64())})


def join_near(
    joined: JoinedGroups, X: np.ndarray, groups: np.ndarray, others: np.ndarray, other_groups: np.ndarray, eps: float
) -> None:
    """Join the groups of all rows of ``X`` and ``others`` within ``eps``; pairs in joined groups aren't compared."""
    for rows in (slice(0, FIRST_ROWS), slice(FIRST_ROWS, None)):
        if not len(groups[rows]):
            continue
        a, b = joined.least_of(groups[rows]), joined.least_of(other_groups)
        values, counts = np.unique(b, return_counts=True)
        main = values[counts.argmax()]
        # every pair of different groups lies in one of these two blocks
        for left, right in ((np.flatnonzero(a != main), np.arange(len(b))), (np.flatnonzero(a == main), np.flatnonzero(b != main))):
            if len(left) and len(right):
                i, j = np.nonzero(within(X[rows][left], others[right], eps))
                for pair in np.unique(np.stack([a[left][i], b[right][j]]), axis=1).T.tolist():
                    joined.join(*pair)


def joined_groups(links: DataFrame) -> DataFrame:
    """(node, group) of all linked nodes, the group being its least node.

    Nodes and hubs tell each other their least known group in turn, until nothing
    changes. A hub with many nodes is combined in every task before the shuffle;
    hubs are few, and their table is broadcast after a check of its size.
    """
    links = written(links.distinct())
    hubs = written(links.groupBy("hub").agg(F.min("node").alias("group")))
    while True:
        nodes = written(links.join(broadcast_if_small(hubs), "hub").groupBy("node").agg(F.min("group").alias("group")))
        told = links.join(nodes, "node").groupBy("hub").agg(F.min("group").alias("group"))
        # what a hub takes for its group may itself be known to belong to a smaller one
        further = nodes.select(F.col("node").alias("group"), F.col("group").alias("smaller"))
        told = written(told.join(further, "group", "left").select("hub", F.least("group", "smaller").alias("group")))
        if told.exceptAll(hubs).isEmpty():
            return nodes
        hubs = told


def _stored_near(
    rows: DataFrame, column: str, eps: float, tile_rows: int, find: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    """``rows`` with a bigint ``column`` that ``find`` tells from the links and places of rows stored next to each other."""
    ensure_python_package(rows.sparkSession)
    dims, schema = vector_size(rows, "vec"), T.StructType([*rows.schema.fields, T.StructField(column, T.LongType())])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, tile_rows):
                batch = whole.slice(at, tile_rows)
                X = arrow_matrix(batch, "vec", dims)
                found = find(within(X, X, eps), batch.column("place").to_numpy())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], schema.names)

    return stable(rows.mapInArrow(look, schema))


def _core_groups(cores: DataFrame, eps: float, tile_rows: int, slice_rows: int) -> DataFrame:
    """``cores`` with ``group``, the least place among all cores that are linked with them."""
    cores = _stored_near(cores, "part", eps, tile_rows, lambda near, place: place[local_groups(near)])
    dims, found = vector_size(cores, "vec"), []
    for sent in slices(cores, tile_rows, slice_rows):

        def link(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            joined = JoinedGroups()
            for whole in batches:
                for at in range(0, whole.num_rows, tile_rows):
                    batch = whole.slice(at, tile_rows)
                    X, part = arrow_matrix(batch, "vec", dims), batch.column("part").to_numpy()
                    # of two cores the one with the lower place sees the other
                    first = pc.min(batch.column("place")).as_py()
                    tiles = within_reach(X, [tile for tile in sent.value if tile.values["place"][-1] >= first], eps)
                    for tile, near in nearest_first(X, tiles):
                        open_ = np.flatnonzero(near <= eps)
                        open_ = open_[np.argsort(near[open_], kind="stable")]
                        join_near(joined, X[open_], part[open_], tile.vectors, tile.values["part"], eps)
            yield joined.links()

        found.append(stable(cores.select("place", "vec", "part").mapInArrow(link, "node bigint, hub bigint")))
    groups = joined_groups(reduce(DataFrame.unionByName, found))
    joined = cores.join(broadcast_if_small(groups), cores["part"] == groups["node"], "left")
    return joined.select("place", "pid", "vec", F.coalesce("group", "part").alias("group"))


def dbscan(
    df: DataFrame,
    vec: str,
    eps: float,
    min_points: int,
    id_col: str = "customer_id",
    tile_rows: int = TILE_ROWS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """(id, dbscan_cluster, is_core) for every row of ``df``."""

    def count(X: np.ndarray, found: np.ndarray, tiles: list[Tile]) -> np.ndarray:
        for tile, near in nearest_first(X, within_reach(X, tiles, eps)):
            open_ = (near <= eps) & (found[:, 0] < min_points)
            if open_.any():
                found[open_, 0] += within(X[open_], tile.vectors, eps).sum(1)
        return found

    def lowest(X: np.ndarray, found: np.ndarray, tiles: list[Tile]) -> np.ndarray:
        for tile, near in nearest_first(X, within_reach(X, tiles, eps)):
            open_ = (near <= eps) & (found[:, 0] > tile.values["cluster"].min())
            if open_.any():
                cluster = np.where(within(X[open_], tile.vectors, eps), tile.values["cluster"], np.inf).min(1)
                found[open_, 0] = np.minimum(found[open_, 0], cluster)
        return found

    points = spatial_order(df, vec, id_col)
    beside = _stored_near(points, "beside", eps, tile_rows, lambda near, _: near.sum(1))
    crowded = F.col("beside") >= min_points
    counted = visit_slices(beside.where(~crowded).drop("beside"), points, 0, 1, count, tile_rows, slice_rows)
    core = F.col("found")[0] >= min_points
    cores = beside.where(crowded).drop("beside").unionByName(counted.where(core).drop("found"))
    others = counted.where(~core).drop("found")
    if cores.isEmpty():
        clustered = cores.select("pid", F.lit(0).alias("cluster"))
    else:
        grouped = stable(_core_groups(cores, eps, tile_rows, slice_rows))
        first = grouped.groupBy("group").agg(F.min("pid").alias("first"))
        numbers = global_rank(first, ["first"], rank_col="_r", size_col="_n").select("group", (F.col("_r") - 1).alias("cluster"))
        cores = stable(grouped.join(broadcast_if_small(numbers), "group").select("place", "pid", "vec", "cluster"))
        clustered = cores.select("pid", "cluster")
        others = visit_slices(others, cores, np.inf, 1, lowest, tile_rows, slice_rows)
    border = F.lit(-1) if "found" not in others.columns else F.when(F.col("found")[0] < np.inf, F.col("found")[0]).otherwise(-1)

    def labelled(rows: DataFrame, cluster: Column, is_core: bool) -> DataFrame:
        return rows.select(
            F.col("pid").alias(id_col), cluster.cast("int").alias("dbscan_cluster"), F.lit(is_core).alias("is_core")
        )

    return labelled(clustered, F.col("cluster"), True).unionByName(labelled(others, border, False))
