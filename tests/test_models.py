"""Model operators against brute force and planted structure, on vectors generated here."""

import math

import numpy as np
import pytest

from clientlens.operators import density, evaluation, kmeans, mixture, neighbors, ranking


def _frame(spark, X, labels=None):
    rows = []
    for i, x in enumerate(X):
        row = (f"p{i:05d}", [float(v) for v in x])
        rows.append(row + ((int(labels[i]),) if labels is not None else ()))
    schema = "customer_id string, v array<double>" + (", lab int" if labels is not None else "")
    return spark.createDataFrame(rows, schema)


def _ari(a, b):
    from collections import Counter

    n = len(a)
    def comb(x):
        return x * (x - 1) / 2

    cells = Counter(zip(a, b))
    i = sum(comb(v) for v in cells.values())
    sa = sum(comb(v) for v in Counter(a).values())
    sb = sum(comb(v) for v in Counter(b).values())
    e = sa * sb / comb(n)
    return (i - e) / ((sa + sb) / 2 - e)


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(3)
    centres = rng.normal(scale=20, size=(4, 20))
    X = np.concatenate([c + rng.normal(size=(500, 20)) for c in centres])
    truth = np.repeat(np.arange(4), 500)
    return X, truth


def test_kmeans_recovers_planted_blobs(spark, blobs):
    X, truth = blobs
    df = _frame(spark, X)
    model = kmeans.fit_kmeans(df, "v", 4, n_init=5)
    labels = kmeans.assign(df, "v", model.centres, label="k").orderBy("customer_id").collect()
    assert math.isclose(_ari([r.k for r in labels], truth), 1.0)
    means = np.array([X[np.array([r.k for r in labels]) == j].mean(0) for j in range(4)])
    assert np.allclose(means, model.centres, atol=1e-6)


def test_gmm_recovers_planted_blobs(spark, blobs):
    X, truth = blobs
    df = _frame(spark, X)
    model = mixture.fit_gmm(df, "v", 4, n_init=2)
    post = mixture.posteriors(df, "v", model.params).orderBy("customer_id").collect()
    assert math.isclose(_ari([r.gmm_cluster for r in post], truth), 1.0)
    assert all(abs(sum(r.probabilities) - 1.0) < 1e-9 for r in post)


@pytest.mark.parametrize("slice_rows", [200_000, 150])
def test_knn_matches_brute_force(spark, slice_rows):
    rng = np.random.default_rng(11)
    X = np.concatenate([rng.normal(size=(300, 5)), rng.normal(loc=4, size=(100, 5)), np.zeros((3, 5))])
    df = _frame(spark, X)
    got = {r.customer_id: r.knn_distance for r in neighbors.kth_neighbour_distance(df, "v", 10, tile_rows=64, slice_rows=slice_rows).collect()}
    d = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(2))
    expected = np.sort(d, axis=1)[:, 9]
    assert np.allclose([got[f"p{i:05d}"] for i in range(len(X))], expected)


def test_dbscan_small_case(spark):
    df = _frame(spark, np.array([[0.0], [1.0], [2.0], [10.0]]))
    got = {r.customer_id: (r.dbscan_cluster, r.is_core) for r in density.dbscan(df, "v", 1.0, 3).collect()}
    assert [got[f"p{i:05d}"] for i in range(4)] == [(0, False), (0, True), (0, False), (-1, False)]


def _brute_dbscan(X, eps, min_pts):
    n = len(X)
    d = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(2))
    core = (d <= eps).sum(1) >= min_pts
    comp = -np.ones(n, dtype=int)
    c = 0
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for k in np.nonzero((d[j] <= eps) & core & (comp < 0))[0]:
                    comp[k] = c
                    stack.append(k)
            c += 1
    labels = comp.copy()
    for i in range(n):
        if not core[i]:
            adj = comp[(d[i] <= eps) & core]
            labels[i] = adj.min() if len(adj) else -1
    return labels, core


@pytest.mark.parametrize("slice_rows", [200_000, 150])
def test_dbscan_matches_brute_force(spark, slice_rows):
    rng = np.random.default_rng(5)
    X = np.concatenate([rng.normal(size=(150, 3)) * 0.5, rng.normal(loc=5, size=(150, 3)) * 0.5 + 5, rng.uniform(-8, 14, size=(40, 3))])
    df = _frame(spark, X)
    got = {r.customer_id: (r.dbscan_cluster, r.is_core) for r in density.dbscan(df, "v", 0.6, 6, tile_rows=64, slice_rows=slice_rows).collect()}
    labels, core = _brute_dbscan(X, 0.6, 6)
    mine = np.array([got[f"p{i:05d}"][0] for i in range(len(X))])
    assert np.array_equal(np.array([got[f"p{i:05d}"][1] for i in range(len(X))]), core)
    # same partition of points (cluster numbers follow the smallest core id, which matches here)
    assert math.isclose(_ari(list(mine), list(labels)), 1.0)
    assert np.array_equal(mine == -1, labels == -1)


def test_distance_sums_match_every_single_distance():
    X = np.random.default_rng(5).normal(size=(300, 4))
    X[7] = X[8]  # equal points are exactly 0 apart
    member = np.eye(3)[np.arange(300) % 3]
    expected = np.sqrt(((X[:, None] - X[None]) ** 2).sum(2)) @ member
    np.testing.assert_allclose(evaluation.distance_sums(X, X, member), expected, rtol=1e-12)
    assert evaluation.distance_sums(X[7:8], X[8:9], np.ones((1, 1))).item() == 0


def test_cores_of_joined_groups_are_not_compared_again(monkeypatch):
    compared, within = [], density.within
    monkeypatch.setattr(density, "within", lambda q, t, eps: compared.append(len(q) * len(t)) or within(q, t, eps))
    X = np.random.default_rng(3).normal(size=(1_000, 2))
    joined, apart = density.JoinedGroups(), X + 100
    for _ in range(5):  # one dense group meets another again and again
        density.join_near(joined, X, np.full(1_000, 7), X, np.full(1_000, 2), 1.0)
    assert sum(compared) == density.FIRST_ROWS * 1_000
    density.join_near(joined, X, np.full(1_000, 7), apart, np.full(1_000, 9), 1.0)
    assert sorted(joined.links().to_pylist(), key=lambda r: r["node"]) == [{"node": 2, "hub": 2}, {"node": 7, "hub": 2}]


def test_dbscan_follows_a_long_chain(spark):
    """One winding cluster holds nearly all points and crosses every tile."""
    t = np.arange(1500) * 0.01
    X = np.column_stack([np.cos(t * 3) * t, np.sin(t * 3) * t])
    X = np.concatenate([X, [[40.0, 40.0]]])[np.random.default_rng(1).permutation(1501)]
    found = density.dbscan(_frame(spark, X), "v", 0.6, 3, tile_rows=32, slice_rows=400)
    counts = {r["dbscan_cluster"]: r["count"] for r in found.groupBy("dbscan_cluster").count().collect()}
    assert counts == {0: 1500, -1: 1}


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(120, 3))
    lab = rng.integers(0, 3, size=120)
    df = _frame(spark, X, lab)
    d = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(2))
    s = []
    for i in range(len(X)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    got = evaluation.silhouette_scores(df, "v", ["lab"])["lab"]
    assert math.isclose(got, float(np.mean(s)), abs_tol=1e-9)


def test_global_rank_is_unique_and_ordered(spark):
    rng = np.random.default_rng(9)
    rows = [(f"c{i:04d}", float(v)) for i, v in enumerate(rng.integers(0, 5, size=500))]
    df = spark.createDataFrame(rows, "customer_id string, v double")
    ranked = ranking.global_rank(df, ["v", "customer_id"]).collect()
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    order = {r[0]: i + 1 for i, r in enumerate(expected)}
    assert all(r["rank"] == order[r.customer_id] for r in ranked)


def test_assign_many_centres_matches_expressions(spark):
    rng = np.random.default_rng(12)
    X = rng.normal(size=(300, 6))
    C = rng.normal(size=(400, 6))
    df = _frame(spark, X)
    got = kmeans.assign(df, "v", C, label="c", distance="d").orderBy("customer_id").collect()
    d = np.sqrt(((X[:, None, :] - C[None, :, :]) ** 2).sum(2))
    assert [r.c for r in got] == list(d.argmin(1))
    assert np.allclose([r.d for r in got], d.min(1))


def test_seeds_of_a_start_do_not_depend_on_the_other_starts(spark):
    rng = np.random.default_rng(5)
    rows = [(str(i), [float(x) for x in rng.normal(size=3)]) for i in range(200)]
    points = kmeans.prepare_points(spark.createDataFrame(rows, "customer_id string, v array<double>"), "v")
    alone = kmeans.kmeanspp_seeds(points, 3, [(0, 4, 7)])[0]
    among = kmeans.kmeanspp_seeds(points, 3, [(0, 2, 7), (1, 4, 6), (2, 4, 7)])
    assert np.array_equal(alone, among[2])
    assert not np.array_equal(alone, among[1])
