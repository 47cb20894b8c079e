"""Full-covariance Gaussian mixtures fitted by EM, many starts per pass.

Each EM iteration is one Spark job: every task computes, for all
configurations (k, start) at once, the responsibilities of its points and the
weighted sufficient statistics (sum r, sum r x, sum r x x^T); a grouped
aggregate adds them, and the driver forms weights, means and covariances
(k x d x d numbers per configuration). Starts are seeded by k-means++ and a
hard assignment to the seeds; 1e-6 is added to covariance diagonals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.functions import round_half_even
from clientlens.operators.kmeans import arrays_of, kmeanspp_seeds, prepare_points, squared_distances
from clientlens.operators.vectors import vector_size
from clientlens.session import ensure_python_package

REG_COVAR = 1e-6
_LOG_2PI = float(np.log(2.0 * np.pi))


@dataclass
class GMMParams:
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @property
    def k(self) -> int:
        return len(self.weights)

    def precision_factors(self):
        """(inverse Cholesky factors, log-determinants) of the covariances."""
        inv_l, logdet = [], []
        for cov in self.covariances:
            L = np.linalg.cholesky(cov)
            inv_l.append(np.linalg.inv(L))
            logdet.append(2.0 * float(np.log(np.diag(L)).sum()))
        return np.array(inv_l), np.array(logdet)


@dataclass
class GMMResult:
    config: int
    k: int
    start: int
    params: GMMParams
    log_likelihood: float
    iterations: int


def log_joint(X: np.ndarray, weights, means, inv_l, logdet) -> np.ndarray:
    """log(w_c) + log N(x; mu_c, Sigma_c) for every row and component."""
    n, d = X.shape
    out = np.empty((n, len(weights)))
    for c in range(len(weights)):
        y = (X - means[c]) @ inv_l[c].T
        out[:, c] = np.log(weights[c]) - 0.5 * (d * _LOG_2PI + logdet[c] + (y * y).sum(1))
    return out


def log_posteriors(X: np.ndarray, params: GMMParams, factors=None) -> tuple[np.ndarray, np.ndarray]:
    inv_l, logdet = factors if factors is not None else params.precision_factors()
    lj = log_joint(X, params.weights, params.means, inv_l, logdet)
    m = lj.max(axis=1, keepdims=True)
    lse = m[:, 0] + np.log(np.exp(lj - m).sum(axis=1))
    return lj - lse[:, None], lse


def n_parameters(k: int, d: int) -> int:
    return k * d + k * d * (d + 1) // 2 + k - 1


def _params_from_stats(stats: np.ndarray, k: int, d: int, n_total: float) -> GMMParams:
    nk = stats[:, 0] + 10.0 * np.finfo(float).eps
    sx = stats[:, 1 : 1 + d]
    sxx = stats[:, 1 + d :].reshape(k, d, d)
    means = sx / nk[:, None]
    covs = sxx / nk[:, None, None] - np.einsum("ki,kj->kij", means, means)
    covs = (covs + np.transpose(covs, (0, 2, 1))) / 2.0
    covs += REG_COVAR * np.eye(d)[None, :, :]
    return GMMParams(weights=nk / nk.sum(), means=means, covariances=covs)


def _em_pass(points: DataFrame, dims: int, payload: list, hard: bool) -> dict[int, tuple[np.ndarray, float, float]]:
    """One pass: {config: (stats[k, 1 + d + d*d], sum of log-likelihood, n)}."""
    spark = points.sparkSession
    ensure_python_package(spark)
    bc = spark.sparkContext.broadcast(payload)
    width = 1 + dims + dims * dims

    def fn(batches):
        acc: dict[int, list] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            _, X = arrays_of(batch, dims)
            outer = np.einsum("ni,nj->nij", X, X).reshape(X.shape[0], dims * dims)
            for cid, spec in bc.value:
                if hard:
                    C = spec
                    lab = np.argmin(squared_distances(X, C), axis=1)
                    resp = np.zeros((X.shape[0], C.shape[0]))
                    resp[np.arange(X.shape[0]), lab] = 1.0
                    ll = 0.0
                else:
                    weights, means, inv_l, logdet = spec
                    lj = log_joint(X, weights, means, inv_l, logdet)
                    m = lj.max(axis=1, keepdims=True)
                    lse = m[:, 0] + np.log(np.exp(lj - m).sum(axis=1))
                    resp = np.exp(lj - lse[:, None])
                    ll = float(lse.sum())
                stats = np.concatenate([resp.sum(0)[:, None], resp.T @ X, resp.T @ outer], axis=1)
                a = acc.setdefault(cid, [np.zeros_like(stats), 0.0, 0])
                a[0] += stats
                a[1] += ll
                a[2] += X.shape[0]
        cids, comps, idx, vals = [], [], [], []
        for cid, (stats, ll, n) in acc.items():
            k = stats.shape[0]
            cids.append(np.full(k * width + 2, cid, dtype=np.int32))
            comps.append(np.concatenate([np.repeat(np.arange(k, dtype=np.int32), width), np.array([-1, -1], dtype=np.int32)]))
            idx.append(np.concatenate([np.tile(np.arange(width, dtype=np.int32), k), np.array([0, 1], dtype=np.int32)]))
            vals.append(np.concatenate([stats.reshape(-1), np.array([ll, float(n)])]))
        if cids:
            yield pa.RecordBatch.from_pydict(
                {
                    "cid": pa.array(np.concatenate(cids)),
                    "comp": pa.array(np.concatenate(comps)),
                    "i": pa.array(np.concatenate(idx)),
                    "x": pa.array(np.concatenate(vals), pa.float64()),
                }
            )

    rows = (
        points.mapInArrow(fn, "cid int, comp int, i int, x double")
        .groupBy("cid", "comp", "i")
        .agg(F.sum("x").alias("x"))
        .collect()
    )
    bc.unpersist()
    stats_by: dict[int, dict[int, np.ndarray]] = {}
    totals: dict[int, list] = {}
    for r in rows:
        if r["comp"] < 0:
            totals.setdefault(r["cid"], [0.0, 0.0])[r["i"]] = r["x"]
        else:
            stats_by.setdefault(r["cid"], {}).setdefault(r["comp"], np.zeros(width))[r["i"]] = r["x"]
    result = {}
    for cid, by_comp in stats_by.items():
        k = max(by_comp) + 1
        stats = np.zeros((k, width))
        for c, v in by_comp.items():
            stats[c] = v
        ll, n = totals.get(cid, [0.0, 0.0])
        result[cid] = (stats, ll, float(n))
    return result


def fit_many(
    df: DataFrame,
    vec: str,
    ks: list[int],
    n_init: int,
    seed: int = 42,
    max_iter: int = 5_000,
    tol: float = 1e-3,
    id_col: str = "customer_id",
    points: DataFrame | None = None,
) -> list[GMMResult]:
    """EM for n_init starts of every k in ``ks``, until the mean log-likelihood grows by less than ``tol``.

    A start for which that isn't so after ``max_iter`` iterations is an error.
    """
    dims = vector_size(df, vec)
    pts = points if points is not None else prepare_points(df, vec, id_col)
    configs = []
    for k in ks:
        for s in range(n_init):
            configs.append((len(configs), k, seed * 1_000_003 + 7_777 + s))
    seeds = kmeanspp_seeds(pts, dims, configs)
    first = _em_pass(pts, dims, [(cid, seeds[cid]) for cid, _, _ in configs], hard=True)
    params = {cid: _params_from_stats(first[cid][0], k, dims, first[cid][2]) for cid, k, _ in configs}
    previous = {cid: -np.inf for cid, _, _ in configs}
    done: dict[int, GMMResult] = {}
    meta = {cid: (k, start) for cid, k, start in configs}
    it = 0
    while len(done) < len(configs):
        it += 1
        payload = []
        for cid, p in params.items():
            if cid in done:
                continue
            inv_l, logdet = p.precision_factors()
            payload.append((cid, (p.weights, p.means, inv_l, logdet)))
        stats = _em_pass(pts, dims, payload, hard=False)
        for cid, _ in payload:
            st, ll, n = stats[cid]
            k, start = meta[cid]
            mean_ll = ll / n
            if abs(mean_ll - previous[cid]) < tol:
                done[cid] = GMMResult(cid, k, start, params[cid], ll, it)
            elif it >= max_iter:
                raise ArithmeticError(f"a mixture of {k} components still improves after {max_iter} iterations")
            else:
                previous[cid] = mean_ll
                params[cid] = _params_from_stats(st, k, dims, n)
    return [done[cid] for cid, _, _ in configs]


def best_per_k(results: list[GMMResult]) -> dict[int, GMMResult]:
    best: dict[int, GMMResult] = {}
    for r in results:
        if r.k not in best or r.log_likelihood > best[r.k].log_likelihood + 1e-9:
            best[r.k] = r
    return best


def order_components(params: GMMParams) -> GMMParams:
    """Components in ascending lexicographic order of their means (a stable numbering)."""
    order = sorted(range(params.k), key=lambda j: tuple(params.means[j]))
    return GMMParams(params.weights[order], params.means[order], params.covariances[order])


def fit_gmm(df: DataFrame, vec: str, k: int, n_init: int = 10, seed: int = 42, id_col: str = "customer_id") -> GMMResult:
    best = best_per_k(fit_many(df, vec, [k], n_init, seed, id_col=id_col))[k]
    best.params = order_components(best.params)
    return best


def posteriors(
    df: DataFrame,
    vec: str,
    params: GMMParams,
    id_col: str = "customer_id",
    component_ids: list[int] | None = None,
) -> DataFrame:
    """(id, gmm_cluster, gmm_confidence, probabilities) under fixed parameters.

    ``component_ids`` names the components (default 0..k-1); the cluster is the
    most probable one, ties to the first; confidence is the largest posterior
    rounded to 4 decimals.
    """
    dims = params.means.shape[1]
    ids = component_ids if component_ids is not None else list(range(params.k))
    factors = params.precision_factors()
    ensure_python_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast((params, factors, ids))
    src = df.select(F.col(id_col).alias("_id"), F.col(vec).cast("array<double>").alias("_v"))

    def fn(batches):
        p, fac, names = bc.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            flat = batch.column("_v").flatten().to_numpy(zero_copy_only=False)
            X = np.asarray(flat, dtype=np.float64).reshape(-1, dims)
            logp, _ = log_posteriors(X, p, fac)
            prob = np.exp(logp)
            best = np.argmax(prob, axis=1)
            offsets = pa.array(np.arange(0, (X.shape[0] + 1) * p.k, p.k, dtype=np.int32))
            yield pa.RecordBatch.from_pydict(
                {
                    "_id": batch.column("_id"),
                    "gmm_cluster": pa.array(np.asarray(names)[best].astype(np.int32), pa.int32()),
                    "_top": pa.array(prob[np.arange(X.shape[0]), best], pa.float64()),
                    "probabilities": pa.ListArray.from_arrays(offsets, pa.array(prob.reshape(-1), pa.float64())),
                }
            )

    out = src.mapInArrow(fn, "_id string, gmm_cluster int, _top double, probabilities array<double>")
    return out.select(
        F.col("_id").alias(id_col),
        "gmm_cluster",
        round_half_even(F.col("_top"), 4).alias("gmm_confidence"),
        "probabilities",
    )


def params_frame(spark, params: GMMParams) -> DataFrame:
    """Component weights, means and covariances as a small table."""
    rows = [
        (c, float(params.weights[c]), [float(x) for x in params.means[c]], [float(x) for x in params.covariances[c].reshape(-1)])
        for c in range(params.k)
    ]
    return spark.createDataFrame(rows, "component int, weight double, mean array<double>, covariance array<double>")


def confidence_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width bins of probabilities rounded to 4 decimals, empty bins kept.

    Bins are found in whole ten-thousandths, so a value on an inner edge always
    belongs to the upper bin. At most 10,001 distinct values remain after the
    first aggregate, whatever the number of rows.
    """
    steps = F.round(F.col(column) * F.lit(10_000)).cast("bigint")
    counted = df.where(F.col(column).isNotNull()).groupBy(steps.alias("step")).agg(F.count(F.lit(1)).alias("n"))
    whole = counted.agg(
        F.min("step").alias("lo"), F.max("step").alias("hi"), F.collect_list(F.struct("step", "n")).alias("seen")
    ).where(F.col("lo").isNotNull())
    span = F.col("hi") - F.col("lo")
    numbers = F.when(span == 0, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))
    grid = whole.select("lo", "hi", "seen", F.explode(numbers).alias("bin"))

    def first_step(b):
        """Smallest whole step at or above the lower edge of bin ``b``."""
        return F.col("lo") + F.ceil((b - F.lit(1)) * span / F.lit(bins))

    inside = F.filter(
        "seen",
        lambda x: (x["step"] >= first_step(F.col("bin")))
        & ((x["step"] < first_step(F.col("bin") + F.lit(1))) | (F.col("bin") == bins) | (span == 0)),
    )
    width = span / F.lit(10_000.0 * bins)
    low = F.col("lo") / F.lit(10_000.0)
    return grid.select(
        "bin",
        (low + (F.col("bin") - F.lit(1)) * width).alias("bin_low"),
        (low + F.col("bin") * width).alias("bin_high"),
        F.aggregate(inside, F.lit(0).cast("bigint"), lambda total, x: total + x["n"]).alias("customers"),
    )
