"""The fitting jobs keep their laws on a small folder."""

import math

import numpy as np
import pytest

from clientlens.operators import kmeans, mixture
from clientlens.plans import models


@pytest.fixture(scope="module")
def fitted(spark, odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("fits")
    rows = models.kmeans_fit(spark, odd, out_dir=str(folder / "kmeans")).collect()
    centres = spark.read.parquet(str(folder / "kmeans" / "centres")).orderBy("kmeans_cluster").collect()
    return {r["customer_id"]: r["kmeans_cluster"] for r in rows}, np.array([r["centre"] for r in centres])


def test_kmeans_labels_are_those_of_the_nearest_means(spark, odd, fitted):
    labels, centres = fitted
    points = models.shared_run(spark, odd).points.collect()
    X, own = np.array([p["scaled"] for p in points]), np.array([labels[p["customer_id"]] for p in points])
    assert set(own) == set(range(len(centres)))
    means = np.array([X[own == j].mean(0) for j in range(len(centres))])
    assert np.allclose(means, centres)
    assert ((X[:, None] - means) ** 2).sum(2).argmin(1).tolist() == own.tolist()
    assert [tuple(m) for m in centres] == sorted(tuple(m) for m in centres)


def test_no_single_start_beats_the_result(spark, odd):
    run = models.shared_run(spark, odd)
    k = run.chosen_k
    alone = kmeans.fit_many(run.points, "scaled", [k], range(models.FINAL_STARTS), points=run.prepared)
    assert math.isclose(run.kmeans_model.inertia, min(r.inertia for r in alone), rel_tol=1e-9)
    assert len({round(r.inertia, 6) for r in alone}) > 1


def test_sweep_and_automatic_choice(spark, odd, fitted):
    table = models.kmeans_sweep(spark, odd).orderBy("k").collect()
    assert [r["k"] for r in table] == models.SWEEP_K
    assert all(a["inertia"] > b["inertia"] for a, b in zip(table, table[1:]))
    chosen = models.kmeans_auto(spark, odd).collect()
    assert {r["customer_id"]: r["kmeans_cluster"] for r in chosen} == fitted[0]
    best = max(table, key=lambda r: r["silhouette"])["k"]
    assert table[0]["best_silhouette_k"] == best
    k = max(table[0]["elbow_k"] or models.NO_ELBOW_K, best)
    assert {r["k"] for r in chosen} == {models.CAPPED_AUTO_K if k > models.MAX_AUTO_K else k}


def test_mixture_membership_is_a_distribution(spark, odd, tmp_path):
    rows = models.gmm_fit(spark, odd, k=3, out_dir=str(tmp_path)).collect()
    for r in rows:
        assert math.isclose(sum(r["probabilities"]), 1, abs_tol=1e-9)
        assert r["gmm_cluster"] == int(np.argmax(r["probabilities"]))
        assert math.isclose(r["gmm_confidence"], np.rint(max(r["probabilities"]) * 1e4) / 1e4)
    assert spark.read.parquet(str(tmp_path / "components")).count() == 3


def test_fits_that_do_not_converge_fail(spark, odd):
    run = models.shared_run(spark, odd)
    seeds = kmeans.kmeanspp_seeds(run.prepared, 20, [(0, 6, 1)])
    with pytest.raises(ArithmeticError):
        kmeans.lloyd(run.prepared, 20, seeds, max_iter=2)
    with pytest.raises(ArithmeticError):
        mixture.fit_many(run.points, "scaled", [4], 1, max_iter=2, points=run.prepared)
