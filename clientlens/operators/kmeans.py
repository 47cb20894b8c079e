"""K-Means with k-means++ seeding and many restarts, all fitted in the same passes.

MLlib's KMeans fits one start per job sequence. Here every (k, start) pair is
a *configuration*, and one Spark job per iteration serves all of them: each
task assigns its points to the nearest centre of every configuration and
emits per-cluster sums, counts and squared errors; a small grouped aggregate
adds those partial statistics, and the driver (holding only k x d centres
per configuration) moves the centres. A sweep over k = 2..11 with 15 starts
therefore costs about as many jobs as a single fit.

Random draws are hashes of (start, k, step, point id), so results
do not depend on partitioning or task retries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.operators.vectors import squared_distance_to, vector_size
from clientlens.session import ensure_python_package, stable


@dataclass
class KMeansResult:
    k: int
    start: int
    centres: np.ndarray
    inertia: float
    iterations: int
    sizes: list = field(default_factory=list)


def _mix64(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = x ^ (x >> np.uint64(30))
        x = x * np.uint64(0xBF58476D1CE4E5B9)
        x = x ^ (x >> np.uint64(27))
        x = x * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def hashed_uniform(ids: np.ndarray, *salt: int) -> np.ndarray:
    """Uniform (0, 1) doubles from 64-bit ids and integer salts, independent of partitioning."""
    with np.errstate(over="ignore"):
        s = np.uint64(0x9E3779B97F4A7C15)
        for v in salt:
            s = _mix64(np.array([s ^ np.uint64(v & 0xFFFFFFFFFFFFFFFF)], dtype=np.uint64))[0]
        x = _mix64(ids.astype(np.uint64) ^ s)
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def prepare_points(df: DataFrame, vec: str, id_col: str = "customer_id") -> DataFrame:
    """(_pid, _v) rows, checkpointed once so the iterations rescan a fixed table."""
    pts = df.select(F.xxhash64(F.col(id_col)).alias("_pid"), F.col(vec).cast("array<double>").alias("_v"))
    return stable(pts)


def arrays_of(batch: pa.RecordBatch, dims: int) -> tuple[np.ndarray, np.ndarray]:
    pid = batch.column("_pid").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    flat = batch.column("_v").flatten().to_numpy(zero_copy_only=False)
    return pid, np.asarray(flat, dtype=np.float64).reshape(-1, dims)


def squared_distances(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    d2 = (X * X).sum(1)[:, None] + (C * C).sum(1)[None, :] - 2.0 * X @ C.T
    np.maximum(d2, 0.0, out=d2)
    return d2


def _vector_schema(dims: int) -> str:
    return ", ".join(f"s{j} double" for j in range(dims))


def kmeanspp_seeds(points: DataFrame, dims: int, configs: list[tuple[int, int, int]]) -> dict[int, np.ndarray]:
    """k-means++ seeds for every (config id, k, start) at once: one pass per seeding step.

    Step 0 takes the point with the smallest hashed uniform; each later step
    takes the point minimising -ln(u) / D(x)^2, which selects points with
    probability proportional to D(x)^2 (an exponential race).
    """
    spark = points.sparkSession
    ensure_python_package(spark)
    centres: dict[int, list[np.ndarray]] = {cid: [] for cid, _, _ in configs}
    max_k = max(k for _, k, _ in configs)
    schema = "cid int, key double, " + _vector_schema(dims)
    for step in range(max_k):
        active = [(cid, k, start, np.array(centres[cid]) if centres[cid] else None) for cid, k, start in configs if k > step]
        if not active:
            break
        bc = spark.sparkContext.broadcast(active)

        def draw(batches, bc=bc, step=step):
            best: dict[int, tuple[float, np.ndarray]] = {}
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                pid, X = arrays_of(batch, dims)
                for cid, k, start, C in bc.value:
                    u = hashed_uniform(pid, start, k, step)
                    if C is None:
                        key = u
                    else:
                        d2 = squared_distances(X, C).min(axis=1)
                        with np.errstate(divide="ignore"):
                            key = np.where(d2 > 0, -np.log(u) / d2, np.inf)
                    i = int(np.argmin(key))
                    if cid not in best or key[i] < best[cid][0]:
                        best[cid] = (float(key[i]), X[i].copy())
            if best:
                cols = {"cid": pa.array(list(best), pa.int32()), "key": pa.array([v[0] for v in best.values()], pa.float64())}
                for j in range(dims):
                    cols[f"s{j}"] = pa.array([float(v[1][j]) for v in best.values()], pa.float64())
                yield pa.RecordBatch.from_pydict(cols)

        rows = (
            points.mapInArrow(draw, schema)
            .groupBy("cid")
            .agg(*[F.min_by(f"s{j}", "key").alias(f"s{j}") for j in range(dims)])
            .collect()
        )
        for r in rows:
            centres[r["cid"]].append(np.array([r[f"s{j}"] for j in range(dims)], dtype=float))
        bc.unpersist()
    return {cid: np.array(c) for cid, c in centres.items()}


def lloyd(
    points: DataFrame,
    dims: int,
    initial: dict[int, np.ndarray],
    max_iter: int = 5_000,
    tol: float = 1e-9,
) -> dict[int, tuple[np.ndarray, float, int, np.ndarray]]:
    """Run Lloyd iterations for every configuration until its centres stop moving.

    That is a fixed point, where every point's label is that of its nearest
    mean. A configuration that hasn't reached one after ``max_iter`` iterations
    is an error. Returns {config: (centres, inertia, iterations, sizes)}; the
    inertia is measured against the returned centres.
    """
    spark = points.sparkSession
    ensure_python_package(spark)
    state = {cid: C.copy() for cid, C in initial.items()}
    done: dict[int, tuple] = {}
    it = 0
    while len(done) < len(state):
        it += 1
        active = [(cid, state[cid]) for cid in state if cid not in done]
        bc = spark.sparkContext.broadcast(active)

        def step(batches, bc=bc):
            acc = {}
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                _, X = arrays_of(batch, dims)
                for cid, C in bc.value:
                    k = C.shape[0]
                    d2 = squared_distances(X, C)
                    lab = np.argmin(d2, axis=1)
                    md = d2[np.arange(X.shape[0]), lab]
                    onehot = np.zeros((X.shape[0], k))
                    onehot[np.arange(X.shape[0]), lab] = 1.0
                    a = acc.setdefault(cid, [np.zeros(k), np.zeros((k, dims)), np.zeros(k), -1.0, None])
                    a[0] += onehot.sum(0)
                    a[1] += onehot.T @ X
                    a[2] += np.bincount(lab, weights=md, minlength=k)
                    i = int(np.argmax(md))
                    if md[i] > a[3]:
                        a[3], a[4] = float(md[i]), X[i].copy()
            cids, clusters, idx, vals, fars = [], [], [], [], []
            for cid, (cnt, sums, sse, far_d, far_v) in acc.items():
                k = len(cnt)
                block = np.concatenate([cnt[:, None], sse[:, None], sums], axis=1)  # k x (d + 2)
                cids.append(np.full(block.size, cid, dtype=np.int32))
                clusters.append(np.repeat(np.arange(k, dtype=np.int32), dims + 2))
                idx.append(np.tile(np.arange(dims + 2, dtype=np.int32), k))
                vals.append(block.reshape(-1))
                fars.append(np.full(block.size, np.nan))
                if far_v is not None:
                    cids.append(np.full(dims, cid, dtype=np.int32))
                    clusters.append(np.full(dims, -1, dtype=np.int32))
                    idx.append(np.arange(2, dims + 2, dtype=np.int32))
                    vals.append(np.asarray(far_v, dtype=float))
                    fars.append(np.full(dims, far_d))
            if cids:
                far_all = np.concatenate(fars)
                yield pa.RecordBatch.from_pydict(
                    {
                        "cid": pa.array(np.concatenate(cids)),
                        "cluster": pa.array(np.concatenate(clusters)),
                        "i": pa.array(np.concatenate(idx)),
                        "x": pa.array(np.concatenate(vals), pa.float64()),
                        "far": pa.array(far_all, pa.float64(), mask=np.isnan(far_all)),
                    }
                )

        stats = (
            points.mapInArrow(step, "cid int, cluster int, i int, x double, far double")
            .groupBy("cid", "cluster", "i")
            .agg(F.sum("x").alias("x"), F.max_by("x", "far").alias("fx"))
            .collect()
        )
        bc.unpersist()
        by_cid: dict[int, dict] = {}
        for r in stats:
            entry = by_cid.setdefault(r["cid"], {}).setdefault(r["cluster"], np.zeros(dims + 2))
            entry[r["i"]] = r["fx"] if r["cluster"] == -1 else r["x"]
        for cid, C in active:
            clusters = by_cid.get(cid, {})
            k = C.shape[0]
            new = C.copy()
            sizes = np.zeros(k)
            inertia = 0.0
            far = clusters.get(-1)
            far_used = False
            for j in range(k):
                v = clusters.get(j)
                n = v[0] if v is not None else 0.0
                sizes[j] = n
                if v is not None:
                    inertia += v[1]
                if n > 0:
                    new[j] = v[2:] / n
                elif far is not None and not far_used:
                    new[j] = far[2:].copy()
                    far_used = True
            shift = float(np.max(np.abs(new - C))) if k else 0.0
            if shift <= tol * (1.0 + float(np.max(np.abs(C)))):
                done[cid] = (C, inertia, it, sizes)
            elif it >= max_iter:
                raise ArithmeticError(f"the centres of k = {k} still move after {max_iter} iterations")
            state[cid] = new
    return done


def order_centres(C: np.ndarray) -> np.ndarray:
    """Centres in ascending lexicographic order, which fixes the cluster numbering."""
    order = sorted(range(C.shape[0]), key=lambda j: tuple(C[j]))
    return C[order]


def fit_many(
    df: DataFrame,
    vec: str,
    ks: list[int],
    starts: range,
    seed: int = 42,
    id_col: str = "customer_id",
    points: DataFrame | None = None,
) -> list[KMeansResult]:
    """Fit the numbered k-means++ ``starts`` for every k in ``ks``, all configurations together.

    Every start runs to its fixed point before any is compared, so none of them
    can end better than the best. Start i of k is the same whatever else is
    fitted, so starts may be added later.
    """
    dims = vector_size(df, vec)
    pts = points if points is not None else prepare_points(df, vec, id_col)
    configs = [(i, k, seed * 1_000_003 + s) for i, (k, s) in enumerate((k, s) for k in ks for s in starts)]
    fitted = lloyd(pts, dims, kmeanspp_seeds(pts, dims, configs))
    out = []
    for cid, k, start in configs:
        centres, inertia, iterations, sizes = fitted[cid]
        out.append(KMeansResult(k, start, order_centres(centres), inertia, iterations, list(sizes)))
    return out


def best_per_k(results: list[KMeansResult]) -> dict[int, KMeansResult]:
    """Lowest inertia per k; ties to the earlier result."""
    best: dict[int, KMeansResult] = {}
    for r in results:
        if r.k not in best or r.inertia < best[r.k].inertia - 1e-12:
            best[r.k] = r
    return best


def fit_kmeans(df: DataFrame, vec: str, k: int, n_init: int = 25, seed: int = 42, id_col: str = "customer_id") -> KMeansResult:
    """Best of ``n_init`` k-means++ starts by within-cluster sum of squares."""
    return best_per_k(fit_many(df, vec, [k], range(n_init), seed, id_col=id_col))[k]


# Above this many centre coordinates the nearest-centre search runs in an Arrow pass.
EXPRESSION_CENTRE_LIMIT = 1_000


def assign(df: DataFrame, vec: str, centres, label: str = "cluster", distance: str | None = None) -> DataFrame:
    """Nearest centre per row (ties to the lower index).

    Few centres are compared in generated-code expressions; many centres (as
    for micro-clusters) in a vectorised Arrow pass, since one expression per
    centre would exceed the generated-code size limit.
    """
    centres = [list(map(float, c)) for c in centres]
    if len(centres) * max(1, len(centres[0]) if centres else 1) > EXPRESSION_CENTRE_LIMIT:
        return _assign_arrow(df, vec, np.array(centres), label, distance)
    dists = F.array(*[squared_distance_to(F.col(vec), c) for c in centres])
    out = df.withColumn("_d2", dists).withColumn("_best", F.array_min("_d2"))
    out = out.withColumn(label, (F.array_position("_d2", F.col("_best")) - F.lit(1)).cast("int"))
    if distance:
        out = out.withColumn(distance, F.sqrt("_best"))
    return out.drop("_d2", "_best")


def _assign_arrow(df: DataFrame, vec: str, C: np.ndarray, label: str, distance: str | None) -> DataFrame:
    spark = df.sparkSession
    ensure_python_package(spark)
    dims = C.shape[1]
    bc = spark.sparkContext.broadcast(C)
    names = df.columns
    from pyspark.sql import types as T

    schema = T.StructType(list(df.schema.fields) + [T.StructField(label, T.IntegerType())])
    if distance:
        schema = schema.add(distance, T.DoubleType())

    def fn(batches):
        centres = bc.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            X = np.asarray(batch.column(vec).flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, dims)
            d2 = squared_distances(X, centres)
            lab = np.argmin(d2, axis=1)
            cols = {n: batch.column(n) for n in names}
            cols[label] = pa.array(lab.astype(np.int32), pa.int32())
            if distance:
                cols[distance] = pa.array(np.sqrt(d2[np.arange(len(lab)), lab]), pa.float64())
            yield pa.RecordBatch.from_pydict(cols)

    return df.mapInArrow(fn, schema)


def assign_many(df: DataFrame, vec: str, centres_by_label: dict[str, np.ndarray], id_col: str = "customer_id") -> DataFrame:
    """(id, vec, one nearest-centre label column per entry) in a single Arrow pass.

    Used when many centre sets are scored at once (a sweep), where one huge
    CASE expression per set would exceed the generated-code size limit.
    """
    spark = df.sparkSession
    ensure_python_package(spark)
    names = list(centres_by_label)
    dims = vector_size(df, vec)
    bc = spark.sparkContext.broadcast([np.asarray(centres_by_label[n], dtype=float) for n in names])
    src = df.select(F.col(id_col).alias("_id"), F.col(vec).cast("array<double>").alias("_v"))

    def fn(batches):
        sets = bc.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            X = np.asarray(batch.column("_v").flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, dims)
            cols = {"_id": batch.column("_id"), "_v": batch.column("_v")}
            for name, C in zip(names, sets):
                cols[name] = pa.array(np.argmin(squared_distances(X, C), axis=1).astype(np.int32), pa.int32())
            yield pa.RecordBatch.from_pydict(cols)

    schema = "_id string, _v array<double>, " + ", ".join(f"`{n}` int" for n in names)
    return src.mapInArrow(fn, schema).withColumnRenamed("_id", id_col).withColumnRenamed("_v", vec)


def centres_frame(spark, centres: np.ndarray, label: str = "cluster") -> DataFrame:
    """The fitted centres as a small table (label, centre array)."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, f"{label} int, centre array<double>")


def knee(x: list[float], y: list[float], curve: str, direction: str, sensitivity: float = 1.0):
    """Kneedle knee point (Satopaa et al., 2011) of a sampled curve; None when there is none.

    Both axes are scaled to [0, 1] and y is flipped so that every curve shape
    becomes a concave, increasing one; the difference curve y - x then peaks
    at the knee. Scanning from the first local maximum, the knee is the last
    maximum seen when the difference drops below that maximum minus
    ``sensitivity`` times the mean x step (a local minimum resets the
    threshold to 0).
    """
    xs = np.asarray(x, dtype=float)
    ys = np.asarray(y, dtype=float)
    n = len(xs)
    if n < 3 or np.ptp(xs) == 0 or np.ptp(ys) == 0:
        return None
    xn = (xs - xs.min()) / np.ptp(xs)
    yn = (ys - ys.min()) / np.ptp(ys)
    flipped = False
    if direction == "decreasing":
        if curve == "concave":
            yn = np.flip(yn)
            flipped = True
        else:
            yn = yn.max() - yn
    elif curve == "convex":
        yn = np.flip(yn.max() - yn)
        flipped = True
    diff = yn - xn

    def neighbours(i):
        return diff[max(i - 1, 0)], diff[min(i + 1, n - 1)]

    maxima = {i for i in range(n) if all(diff[i] >= v for v in neighbours(i))}
    minima = {i for i in range(n) if all(diff[i] <= v for v in neighbours(i))}
    if not maxima:
        return None
    step = abs(float(np.mean(np.diff(xn))))
    threshold, at = None, None
    for i in range(min(maxima), n - 1):
        if i in maxima:
            threshold, at = diff[i] - sensitivity * step, i
        if i in minima:
            threshold = 0.0
        if threshold is not None and diff[i + 1] < threshold:
            return float(xs[n - 1 - at] if flipped else xs[at])
    return None


def knee_index(y: list[float], curve: str, direction: str, sensitivity: float = 1.0):
    """Knee of a curve sampled at x = 0, 1, 2, ..., as an index."""
    k = knee(list(range(len(y))), y, curve, direction, sensitivity)
    return None if k is None else int(round(k))


def sweep_table(spark, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        rows,
        "k int, inertia double, silhouette double, calinski_harabasz double, davies_bouldin double, "
        "elbow_k int, best_silhouette_k int",
    )

