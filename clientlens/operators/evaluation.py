"""Cluster-quality and agreement scores for labellings of customer vectors.

Scores that decompose into per-cluster sums (inertia, Calinski-Harabasz,
Davies-Bouldin) take two passes: one aggregate for the cluster means, one for
the distances to them. Agreement scores (adjusted Rand, NMI) only need the
contingency table of the two labellings. The silhouette needs every pairwise
distance: the exact version compares slices of points in turn, the sampled one
scores a seeded sample against all points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.operators.common import broadcast_if_small
from clientlens.operators.neighbors import SLICE_ROWS, TILE_ROWS, Tile, pairwise_distances, visit_slices
from clientlens.operators.ranking import global_rank
from clientlens.operators.statistics import sample_rows
from clientlens.operators.vectors import arrow_matrix, arrow_values, vector_size
from clientlens.session import ensure_python_package, stable


def _one_row(spark, name: str, value) -> DataFrame:
    return spark.createDataFrame([(None if value is None else float(value),)], f"{name} double")


def contingency(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))


def agreement_values(table: DataFrame, a: str, b: str, count: str = "n") -> tuple[float, float]:
    """(adjusted Rand, NMI) from a contingency table (a, b, count).

    The table has at most (#labels of a) x (#labels of b) rows, a bound set by
    the labellings rather than by the data, so it is collected once.
    """
    cells = [(r[a], r[b], float(r[count])) for r in table.select(a, b, count).collect()]
    n = sum(c for _, _, c in cells)
    rows: dict = {}
    cols: dict = {}
    for x, y, c in cells:
        rows[x] = rows.get(x, 0.0) + c
        cols[y] = cols.get(y, 0.0) + c

    def c2(x):
        return x * (x - 1.0) / 2.0

    i = sum(c2(c) for _, _, c in cells)
    sa = sum(c2(v) for v in rows.values())
    sb = sum(c2(v) for v in cols.values())
    total = c2(n)
    expected = sa * sb / total if total > 0 else 0.0
    denom = (sa + sb) / 2.0 - expected
    ari = 1.0 if denom == 0 else (i - expected) / denom
    if len(rows) <= 1 and len(cols) <= 1:
        return ari, 1.0
    ha = -sum((v / n) * math.log(v / n) for v in rows.values() if v > 0)
    hb = -sum((v / n) * math.log(v / n) for v in cols.values() if v > 0)
    mi = sum((c / n) * math.log(c * n / (rows[x] * cols[y])) for x, y, c in cells if c > 0)
    norm = (ha + hb) / 2.0
    nmi = 0.0 if norm <= 0 else min(max(mi, 0.0) / norm, 1.0)
    return ari, nmi


def adjusted_rand(table: DataFrame, a: str, b: str, count: str = "n") -> DataFrame:
    """ARI from a contingency table (a, b, count); 1.0 when the denominator is 0."""
    return _one_row(table.sparkSession, "adjusted_rand", agreement_values(table, a, b, count)[0])


def normalized_mutual_info(table: DataFrame, a: str, b: str, count: str = "n") -> DataFrame:
    """NMI with the arithmetic mean of the two entropies as normaliser."""
    return _one_row(table.sparkSession, "normalized_mutual_info", agreement_values(table, a, b, count)[1])


def _labels(df: DataFrame, label: str) -> DataFrame:
    return df.where(F.col(label).isNotNull())


def cluster_stats_many(df: DataFrame, vec: str, labels: Sequence[str], dims: int | None = None) -> dict:
    """Per labelling and label: size, mean, sums of squared and plain distances to the mean.

    Two passes for any number of labellings: one grouped aggregate of the
    means over the unpivoted (labelling, label) pairs, one of the distances.
    """
    dims = dims or vector_size(df, vec)
    entries = F.array(*[F.struct(F.lit(l).alias("_ln"), F.col(l).cast("string").alias("_lv")) for l in labels])
    long = df.select(F.col(vec).alias("_vec"), F.explode(entries).alias("_e")).select("_vec", "_e._ln", "_e._lv").where(
        F.col("_lv").isNotNull()
    )
    rows = (
        long.groupBy("_ln", "_lv")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.avg(F.col("_vec")[j]).alias(f"_m{j}") for j in range(dims)])
        .collect()
    )
    cents = {(r["_ln"], r["_lv"]): (r["_n"], [r[f"_m{j}"] for j in range(dims)]) for r in rows}
    out: dict = {l: {} for l in labels}
    if not cents:
        return out
    spark = df.sparkSession
    ensure_python_package(spark)
    # centres: one d-vector per (labelling, label), a table bounded by the label counts
    bc = spark.sparkContext.broadcast({key: np.array(mean, dtype=float) for key, (_, mean) in cents.items()})
    names = list(labels)
    src = df.select(F.col(vec).cast("array<double>").alias("_vec"), *[F.col(l).cast("string").alias(f"_l{i}") for i, l in enumerate(names)])

    def distances(batches):
        centres = bc.value
        acc: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            X = arrow_matrix(batch, "_vec", dims)
            for i, name in enumerate(names):
                labs = arrow_values(batch, f"_l{i}")
                for lab in dict.fromkeys(labs.tolist()):
                    if lab is None:
                        continue
                    diff = X[labs == lab] - centres[(name, lab)]
                    sq = (diff * diff).sum(1)
                    prev = acc.get((name, lab), (0.0, 0.0))
                    acc[(name, lab)] = (prev[0] + float(sq.sum()), prev[1] + float(np.sqrt(sq).sum()))
        if acc:
            keys = list(acc)
            yield pa.RecordBatch.from_pydict(
                {
                    "_ln": pa.array([k[0] for k in keys], pa.string()),
                    "_lv": pa.array([k[1] for k in keys], pa.string()),
                    "ss": pa.array([acc[k][0] for k in keys], pa.float64()),
                    "sd": pa.array([acc[k][1] for k in keys], pa.float64()),
                }
            )

    sums = (
        src.mapInArrow(distances, "_ln string, _lv string, ss double, sd double")
        .groupBy("_ln", "_lv")
        .agg(F.sum("ss").alias("ss"), F.sum("sd").alias("sd"))
        .collect()
    )
    bc.unpersist()
    for r in sums:
        n, mean = cents[(r["_ln"], r["_lv"])]
        out[r["_ln"]][r["_lv"]] = {"n": n, "mean": np.array(mean, dtype=float), "ss": r["ss"], "sd": r["sd"]}
    return out


def cluster_stats(df: DataFrame, vec: str, label: str, dims: int | None = None) -> dict:
    """Per label: size, mean, sum of squared and of plain distances to the mean."""
    return cluster_stats_many(df, vec, [label], dims)[label]


def inertia_value(stats: dict) -> float:
    return float(sum(s["ss"] for s in stats.values()))


def calinski_harabasz_value(stats: dict):
    k = len(stats)
    n = sum(s["n"] for s in stats.values())
    if k < 2 or k >= n:
        return None
    mu = sum(s["n"] * s["mean"] for s in stats.values()) / n
    between = float(sum(s["n"] * float(np.sum((s["mean"] - mu) ** 2)) for s in stats.values()))
    within = float(sum(s["ss"] for s in stats.values()))
    return 1.0 if within == 0 else (between / (k - 1)) / (within / (n - k))


def davies_bouldin_value(stats: dict):
    labels = sorted(stats)
    k = len(labels)
    if k < 2:
        return None
    s = np.array([stats[c]["sd"] / stats[c]["n"] for c in labels])
    means = np.array([stats[c]["mean"] for c in labels])
    dist = np.sqrt(((means[:, None, :] - means[None, :, :]) ** 2).sum(axis=2))
    if np.allclose(s, 0) or np.allclose(dist[~np.eye(k, dtype=bool)], 0):
        return 0.0
    ratios = np.zeros((k, k))
    for i in range(k):
        for j in range(k):
            if i != j and dist[i, j] > 0:
                ratios[i, j] = (s[i] + s[j]) / dist[i, j]
    return float(ratios.max(axis=1).mean())


def inertia(df: DataFrame, vec: str, label: str) -> DataFrame:
    """Within-cluster sum of squared distances to the cluster means, and the cluster count."""
    stats = cluster_stats(df, vec, label)
    return df.sparkSession.createDataFrame([(inertia_value(stats), len(stats))], "inertia double, clusters bigint")


def calinski_harabasz(df: DataFrame, vec: str, label: str) -> DataFrame:
    return _one_row(df.sparkSession, "calinski_harabasz", calinski_harabasz_value(cluster_stats(df, vec, label)))


def davies_bouldin(df: DataFrame, vec: str, label: str) -> DataFrame:
    return _one_row(df.sparkSession, "davies_bouldin", davies_bouldin_value(cluster_stats(df, vec, label)))


# Silhouette ---------------------------------------------------------------------

#: Rows whose distances are added up at once: few enough for the processor's cache.
SUM_ROWS = 128


def _silhouette_from_sums(sums: DataFrame, sizes: DataFrame, labelling: str) -> DataFrame:
    """Per point silhouette from (labelling, point, own, other, dsum) partial sums."""
    j = sums.join(broadcast_if_small(sizes), ["labelling", "other"])
    per = j.groupBy("labelling", "point", "own").agg(
        F.sum(F.when(F.col("other") == F.col("own"), F.col("dsum"))).alias("own_sum"),
        F.max(F.when(F.col("other") == F.col("own"), F.col("size"))).alias("own_size"),
        F.min(F.when(F.col("other") != F.col("own"), F.col("dsum") / F.col("size"))).alias("b"),
    )
    a = F.col("own_sum") / (F.col("own_size") - F.lit(1))
    b = F.col("b")
    s = F.when((F.col("own_size") <= 1) | b.isNull(), F.lit(0.0)).otherwise(
        F.when(F.greatest(a, b) == 0, F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    )
    return per.select("labelling", "point", s.alias("s"))


def distance_sums(X: np.ndarray, others: np.ndarray, member: np.ndarray) -> np.ndarray:
    """For every row of ``X``, the sums of its distances to the ``others`` that each column of ``member`` marks."""
    left = np.hstack([-2.0 * X, (X * X).sum(1)[:, None], np.ones((len(X), 1))])
    right = np.vstack([others.T, np.ones(len(others)), (others * others).sum(1)])
    sums = np.empty((len(X), member.shape[1]))
    for at in range(0, len(X), SUM_ROWS):
        rows = slice(at, at + SUM_ROWS)
        squares = left[rows] @ right
        if squares.min() < 1e-6:  # rounding would matter
            i, j = np.nonzero(squares < 1e-6)
            squares[i, j] = ((X[rows][i] - others[j]) ** 2).sum(1)
        sums[rows] = np.sqrt(squares, out=squares) @ member
    return sums


def silhouette_samples(
    df: DataFrame,
    vec: str,
    labels: Sequence[str],
    id_col: str = "customer_id",
    tile_rows: int = TILE_ROWS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Exact per-point silhouettes for several labellings: (labelling, point, s).

    The silhouette is a mean over all pairs, so its cost is quadratic by
    definition. Every task adds up the distances from its points to those of each
    label, one slice of points after another; no point is copied per pair. Points
    with the same labels are stored together, so a tile has few sums to form
    however many labellings there are.
    """
    named = df.select(
        F.col(id_col).cast("string").alias("pid"),
        F.col(vec).cast("array<double>").alias("vec"),
        *[F.col(name).cast("string").alias(f"_l{i}") for i, name in enumerate(labels)],
    )
    sizes = [dict(named.where(f"_l{i} IS NOT NULL").groupBy(f"_l{i}").count().collect()) for i in range(len(labels))]
    starts = np.cumsum([0, *map(len, sizes)]).tolist()
    # labels become numbers, those of one labelling after those of the last
    codes = [
        F.coalesce(F.array_position(F.array(*map(F.lit, size)), F.col(f"_l{i}")) + (start - 1), F.lit(-1)).alias(f"code{i}")
        for i, (size, start) in enumerate(zip(sizes, starts))
    ]
    placed = global_rank(named.select("pid", "vec", *codes), [*[f"code{i}" for i in range(len(labels))], "pid"], rank_col="_r", size_col="_n")
    points = stable(placed.withColumn("place", F.col("_r") - 1).drop("_r", "_n"))

    def add_up(X: np.ndarray, found: np.ndarray, tiles: list[Tile]) -> np.ndarray:
        for tile in tiles:
            code = np.stack([tile.values[f"code{i}"] for i in range(len(sizes))], axis=1)
            # the tile's stretches of equal labels, and the labels of each
            new = np.append(True, (code[1:] != code[:-1]).any(1))
            stretch = np.eye(new.sum())[np.cumsum(new) - 1]
            labelled = np.zeros((stretch.shape[1], starts[-1]))
            at, labelling = np.nonzero(code[new] >= 0)
            labelled[at, code[new][at, labelling]] = 1
            found += distance_sums(X, tile.vectors, stretch) @ labelled
        return found

    summed = visit_slices(points, points, 0, starts[-1], add_up, tile_rows, slice_rows)
    scores = []
    for i, (name, size, start) in enumerate(zip(labels, sizes, starts)):
        counts = F.array(*[F.lit(float(n)) for n in size.values()])
        own = F.col(f"code{i}") - start
        means = F.zip_with(F.slice("found", start + 1, len(size)), counts, lambda total, n: total / n)
        near = F.array_min(F.filter(means, lambda _, at: at != own))
        alone = F.get(counts, own.cast("int")) - 1
        inside = F.get("found", F.col(f"code{i}").cast("int")) / F.when(alone > 0, alone)
        widest = F.greatest(inside, near)
        score = F.when(inside.isNull() | near.isNull() | (widest == 0), 0.0).otherwise((near - inside) / widest)
        scores.append(F.when(F.col(f"code{i}") >= 0, F.struct(F.lit(name).alias("labelling"), score.alias("s"))))
    long = summed.select(F.col("pid").alias("point"), F.explode(F.array_compact(F.array(*scores))).alias("_e"))
    return long.select("_e.labelling", "point", "_e.s")


def silhouette_scores(df: DataFrame, vec: str, labels: Sequence[str], id_col: str = "customer_id") -> dict:
    """Exact mean silhouette per labelling; None where fewer than 2 or more than n-1 labels."""
    labels = list(labels)
    valid = {}
    n = df.count()
    for l in labels:
        k = df.where(F.col(l).isNotNull()).select(l).distinct().count()
        valid[l] = 2 <= k <= n - 1
    use = [l for l in labels if valid[l]]
    out = {l: None for l in labels}
    if use:
        per = silhouette_samples(df, vec, use, id_col)
        for r in per.groupBy("labelling").agg(F.avg("s").alias("s")).collect():
            out[r["labelling"]] = r["s"]
    return out


def silhouette(df: DataFrame, vec: str, label: str, id_col: str = "customer_id") -> DataFrame:
    return _one_row(df.sparkSession, "silhouette", silhouette_scores(df, vec, [label], id_col)[label])


def silhouette_sampled(
    df: DataFrame, vec: str, label: str, sample_size: int = 10_000, seed: int = 42, id_col: str = "customer_id"
) -> DataFrame:
    """Mean silhouette of a seeded uniform sample of points, each scored against all points.

    The sample (at most ``sample_size`` vectors) is the only data shipped to
    every task; each task emits per (sample point, label) distance sums for its
    own points, which Spark sums with partial aggregation.
    """
    spark = df.sparkSession
    pts = df.select(F.col(id_col).cast("string").alias("point"), F.col(vec).alias("vec"), F.col(label).cast("string").alias("lab"))
    pts = pts.where(F.col("lab").isNotNull())
    sample = sample_rows(pts, "point", sample_size, seed).collect()
    m = len(sample)
    if m == 0:
        return spark.createDataFrame([(None, 0)], "silhouette_estimate double, sample_size bigint")
    k = pts.select("lab").distinct().count()
    n = pts.count()
    if not (2 <= k <= n - 1):
        return spark.createDataFrame([(None, m)], "silhouette_estimate double, sample_size bigint")
    sample_ids = np.array([r["point"] for r in sample], dtype=object)
    sample_vec = np.array([r["vec"] for r in sample], dtype=float)
    sample_lab = np.array([r["lab"] for r in sample], dtype=object)
    bc = spark.sparkContext.broadcast((sample_ids, sample_vec, sample_lab))
    ensure_python_package(spark)

    def partial(batches):
        ids, sv, sl = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            tv = np.stack(pdf["vec"].to_numpy()).astype(float)
            tl = pdf["lab"].to_numpy()
            dist = pairwise_distances(sv, tv)
            frames = []
            for other in pd.unique(tl):
                mask = tl == other
                frames.append(pd.DataFrame({"point": ids, "own": sl, "other": other, "dsum": dist[:, mask].sum(axis=1)}))
            yield pd.concat(frames, ignore_index=True)

    sums = (
        pts.mapInPandas(partial, "point string, own string, other string, dsum double")
        .groupBy("point", "own", "other")
        .agg(F.sum("dsum").alias("dsum"))
        .withColumn("labelling", F.lit(label))
    )
    sizes = pts.groupBy(F.col("lab").alias("other")).agg(F.count(F.lit(1)).alias("size")).withColumn("labelling", F.lit(label))
    per = _silhouette_from_sums(sums, sizes, "labelling")
    value = per.agg(F.avg("s")).first()[0]
    return spark.createDataFrame([(value, m)], "silhouette_estimate double, sample_size bigint")
