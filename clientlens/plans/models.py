"""Segmentation-model jobs over the scaled customer features.

The stand-in labellings are the nine-rule RFM scores (R, F, M), so
the scores are defined without a fitted model; the fitting jobs run the
multi-start K-Means and Gaussian-mixture engines.
"""

from __future__ import annotations

import os
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.operators import density, evaluation, kmeans, mixture, pca
from clientlens.operators.moments import moments
from clientlens.plans.model import CustomerModel, shared_model
from clientlens.session import stable
from clientlens.sources.outputs import output_dir, write_table

# Model-selection settings.
SWEEP_K = list(range(2, 12))
SWEEP_STARTS = 15
FINAL_STARTS = 25
NO_ELBOW_K = 5
MAX_AUTO_K = 7
CAPPED_AUTO_K = 6
GMM_SWEEP_K = list(range(2, 10))
GMM_SWEEP_STARTS = 5
GMM_STARTS = 10
# Density clustering on the scaled features.
FIXED_EPS = 1.5
FIXED_MIN_POINTS = 10


class ModelRun:
    """Scaled features with RFM stand-in labels, plus the fitted models of one run."""

    def __init__(self, spark: SparkSession, source_dir: str, model: CustomerModel | None = None):
        self.m = model or shared_model(spark, source_dir)
        self.spark = spark

    @cached_property
    def points(self) -> DataFrame:
        return self.m.scaled

    @cached_property
    def labelled(self) -> DataFrame:
        rfm = self.m.rfm_nine.select("customer_id", "R", "F", "M")
        return self.points.join(rfm, "customer_id")

    @cached_property
    def prepared(self) -> DataFrame:
        return kmeans.prepare_points(self.points, "scaled")

    @cached_property
    def density_labels(self) -> DataFrame:
        """DBSCAN labels of the scaled features, found once for all reports on them."""
        return stable(density.dbscan(self.points, "scaled", FIXED_EPS, FIXED_MIN_POINTS))

    @cached_property
    def sweep(self) -> dict[int, kmeans.KMeansResult]:
        """The best of 15 starts for every k of the sweep."""
        results = kmeans.fit_many(self.points, "scaled", SWEEP_K, range(SWEEP_STARTS), points=self.prepared)
        return kmeans.best_per_k(results)

    @cached_property
    def sweep_table(self) -> DataFrame:
        best = self.sweep
        ks = sorted(best)
        labelled = kmeans.assign_many(self.points, "scaled", {f"k{k}": best[k].centres for k in ks}).persist()
        sil = evaluation.silhouette_scores(labelled, "scaled", [f"k{k}" for k in ks])
        stats = evaluation.cluster_stats_many(labelled, "scaled", [f"k{k}" for k in ks])
        rows = []
        inertias = [best[k].inertia for k in ks]
        elbow = kmeans.knee(ks, inertias, "convex", "decreasing")
        sil_values = [sil[f"k{k}"] for k in ks]
        best_sil_k = ks[int(np.nanargmax([(-1e9 if v is None else v) for v in sil_values]))]
        for k in ks:
            ch = evaluation.calinski_harabasz_value(stats[f"k{k}"])
            db = evaluation.davies_bouldin_value(stats[f"k{k}"])
            rows.append(
                {
                    "k": k,
                    "inertia": float(best[k].inertia),
                    "silhouette": sil[f"k{k}"],
                    "calinski_harabasz": ch,
                    "davies_bouldin": db,
                    "elbow_k": int(elbow) if elbow is not None else None,
                    "best_silhouette_k": int(best_sil_k),
                }
            )
        labelled.unpersist()
        return kmeans.sweep_table(self.spark, rows)

    @cached_property
    def chosen_k(self) -> int:
        row = self.sweep_table.first()
        elbow = row["elbow_k"] if row["elbow_k"] is not None else NO_ELBOW_K
        k = max(elbow, row["best_silhouette_k"])
        return CAPPED_AUTO_K if k > MAX_AUTO_K else k

    @cached_property
    def kmeans_model(self) -> kmeans.KMeansResult:
        """The best of 25 starts at the chosen k: those of the sweep and ten more."""
        k, more = self.chosen_k, range(SWEEP_STARTS, FINAL_STARTS)
        results = kmeans.fit_many(self.points, "scaled", [k], more, points=self.prepared)
        return kmeans.best_per_k([self.sweep[k], *results])[k]

    @cached_property
    def kmeans_labels(self) -> DataFrame:
        return kmeans.assign(self.points, "scaled", self.kmeans_model.centres, label="kmeans_cluster").select(
            "customer_id", "kmeans_cluster"
        )

    @cached_property
    def gmm_model(self) -> mixture.GMMResult:
        return mixture.fit_gmm(self.points, "scaled", self.chosen_k, GMM_STARTS)

    def lowest_id_centres(self, count: int = 5) -> list[list[float]]:
        rows = self.points.orderBy("customer_id").limit(count).collect()
        return [list(r["scaled"]) for r in rows]

    @cached_property
    def recency_groups_params(self) -> tuple[mixture.GMMParams, list[int]]:
        """Mixture parameters built from recency-score groups (share, mean, covariance + 1e-6)."""
        dims = len(self.points.first()["scaled"])
        stats = moments(self.labelled, "scaled", dims, label="R")
        ids = sorted(stats)
        total = sum(stats[c][0] for c in ids)
        params = mixture.GMMParams(
            weights=np.array([stats[c][0] / total for c in ids]),
            means=np.array([stats[c][1] for c in ids]),
            covariances=np.array([stats[c][2] + mixture.REG_COVAR * np.eye(dims) for c in ids]),
        )
        return params, ids


def shared_run(spark: SparkSession, source_dir: str) -> ModelRun:
    """The model run of the session's shared customer model (fitted models are kept with it)."""
    m = shared_model(spark, source_dir)
    if "_model_run" not in m.__dict__:
        m.__dict__["_model_run"] = ModelRun(spark, source_dir, m)
    return m.__dict__["_model_run"]


def _run(spark, source_dir) -> ModelRun:
    return shared_run(spark, source_dir)


def inertia(spark: SparkSession, source_dir: str) -> DataFrame:
    """Within-cluster sum of squares of the recency-score labelling of the scaled features."""
    r = _run(spark, source_dir)
    return evaluation.inertia(r.labelled, "scaled", "R")


def calinski_harabasz(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calinski-Harabasz score of the recency-score labelling."""
    r = _run(spark, source_dir)
    return evaluation.calinski_harabasz(r.labelled, "scaled", "R")


def davies_bouldin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Davies-Bouldin score of the recency-score labelling."""
    r = _run(spark, source_dir)
    return evaluation.davies_bouldin(r.labelled, "scaled", "R")


def _rf_table(r: ModelRun) -> DataFrame:
    return evaluation.contingency(r.m.rfm_nine, "R", "F")


def adjusted_rand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adjusted Rand index of recency score against frequency score."""
    return evaluation.adjusted_rand(_rf_table(_run(spark, source_dir)), "R", "F")


def normalized_mutual_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised mutual information of recency score against frequency score."""
    return evaluation.normalized_mutual_info(_rf_table(_run(spark, source_dir)), "R", "F")


def silhouette(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact Euclidean mean silhouette of the recency-score labelling."""
    r = _run(spark, source_dir)
    return evaluation.silhouette(r.labelled, "scaled", "R")


def silhouette_sampled(spark: SparkSession, source_dir: str, sample_size: int = 10_000, seed: int = 42) -> DataFrame:
    """Mean silhouette of a seeded sample scored against all customers."""
    r = _run(spark, source_dir)
    return evaluation.silhouette_sampled(r.labelled, "scaled", "R", sample_size, seed)


def compare_segmentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silhouette, CH and DB of each labelling and ARI/NMI of each pair (R, F, M stand-ins)."""
    r = _run(spark, source_dir)
    return compare_labellings(r.labelled, "scaled", ["R", "F", "M"])


def compare_labellings(labelled: DataFrame, vec: str, names: list[str]) -> DataFrame:
    """Silhouette, CH and DB per labelling and ARI/NMI per pair, in a fixed number of passes."""
    spark = labelled.sparkSession
    labelled = labelled.persist()
    sil = evaluation.silhouette_scores(labelled, vec, names)
    stats = evaluation.cluster_stats_many(labelled, vec, names)
    rows = []
    for n in names:
        rows.append((n, None, "silhouette", sil[n]))
        rows.append((n, None, "calinski_harabasz", evaluation.calinski_harabasz_value(stats[n])))
        rows.append((n, None, "davies_bouldin", evaluation.davies_bouldin_value(stats[n])))
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            ari, nmi = evaluation.agreement_values(evaluation.contingency(labelled, a, b), a, b)
            rows.append((a, b, "adjusted_rand", ari))
            rows.append((a, b, "normalized_mutual_info", nmi))
    labelled.unpersist()
    return spark.createDataFrame(rows, "method_a string, method_b string, metric string, value double")


def kmeans_fit(spark: SparkSession, source_dir: str, k: int | None = None, out_dir: str | None = None) -> DataFrame:
    """K-Means labels (best of 25 k-means++ starts) at k, by default the automatically chosen k.

    The fitted centres are kept as a small table (kmeans_cluster, centre) under the output folder.
    """
    r = _run(spark, source_dir)
    model = r.kmeans_model if k is None else kmeans.fit_kmeans(r.points, "scaled", k, FINAL_STARTS)
    target = out_dir or output_dir(spark, "kmeans_fit")
    write_table(kmeans.centres_frame(spark, model.centres, "kmeans_cluster"), os.path.join(target, "centres"))
    return kmeans.assign(r.points, "scaled", model.centres, label="kmeans_cluster").select("customer_id", "kmeans_cluster")


def kmeans_assign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest of five given centres (the vectors of the five lowest customer ids)."""
    r = _run(spark, source_dir)
    centres = r.lowest_id_centres(5)
    return kmeans.assign(r.points, "scaled", centres, label="kmeans_cluster", distance="distance").select(
        "customer_id", "kmeans_cluster", "distance"
    )


def kmeans_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inertia, silhouette, CH and DB for k = 2..11 (15 starts each), with elbow and best-silhouette k."""
    return _run(spark, source_dir).sweep_table


def kmeans_auto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final K-Means labels at the automatically chosen k, with that k."""
    r = _run(spark, source_dir)
    return r.kmeans_labels.withColumn("k", F.lit(r.chosen_k))


def gmm_fit(spark: SparkSession, source_dir: str, k: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Mixture posteriors (best of 10 starts) at k, by default the K-Means k.

    The component weights, means and covariances are kept as a small table under the output folder.
    """
    r = _run(spark, source_dir)
    model = r.gmm_model if k is None else mixture.fit_gmm(r.points, "scaled", k, GMM_STARTS)
    target = out_dir or output_dir(spark, "gmm_fit")
    write_table(mixture.params_frame(spark, model.params), os.path.join(target, "components"))
    return mixture.posteriors(r.points, "scaled", model.params).select(
        "customer_id", "gmm_cluster", "gmm_confidence", "probabilities"
    )


def gmm_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posteriors under parameters built from recency-score groups."""
    r = _run(spark, source_dir)
    params, ids = r.recency_groups_params
    return mixture.posteriors(r.points, "scaled", params, component_ids=ids).select(
        "customer_id", "gmm_cluster", "gmm_confidence", "probabilities"
    )


def low_confidence_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose rounded top posterior is below 0.5, and all customers."""
    m = gmm_membership(spark, source_dir)
    return m.agg(
        F.count_if(F.col("gmm_confidence") < 0.5).alias("low_confidence"), F.count(F.lit(1)).alias("customers")
    )


def gmm_confidence_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers in fifty equal-width bins of their top posterior; only bin 1 when all are equal."""
    confidence = gmm_membership(spark, source_dir).select("gmm_confidence")
    return mixture.confidence_histogram(confidence, "gmm_confidence", bins=50)


def gmm_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """BIC and AIC for k = 2..9 (5 starts each) and the first k of minimum BIC."""
    r = _run(spark, source_dir)
    results = mixture.fit_many(r.points, "scaled", GMM_SWEEP_K, GMM_SWEEP_STARTS, points=r.prepared)
    best = mixture.best_per_k(results)
    n = r.points.count()
    d = len(r.points.first()["scaled"])
    rows = []
    for k in sorted(best):
        p = mixture.n_parameters(k, d)
        ll = best[k].log_likelihood
        rows.append((k, float(ll), float(-2 * ll + p * np.log(n)), float(-2 * ll + 2 * p)))
    bics = [x[2] for x in rows]
    best_k = rows[int(np.argmin(bics))][0]
    return spark.createDataFrame(
        [(k, ll, bic, aic, best_k) for k, ll, bic, aic in rows],
        "k int, log_likelihood double, bic double, aic double, best_bic_k int",
    )


def pca_project(
    spark: SparkSession, source_dir: str, n_components: int = 2, labels: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """Each customer's coordinates on the leading principal components, with explained-variance ratios.

    With ``labels`` (customer_id, label), the projected cluster centres are
    written as a small table under the output folder.
    """
    r = _run(spark, source_dir)
    model = pca.fit_pca(r.points, "scaled", n_components)
    projected = pca.project(r.points, "scaled", model, keep=["customer_id"])
    if labels is not None:
        label = [c for c in labels.columns if c != "customer_id"][0]
        centres = pca.projected_centres(projected.join(labels, "customer_id"), "pcs", label, n_components)
        write_table(centres, os.path.join(out_dir or output_dir(spark, "pca_project"), "projected_centres"))
    cols = [F.col("pcs")[i].alias(f"pc{i + 1}") for i in range(n_components)]
    ratios = [F.lit(float(model.explained_ratio[i])).alias(f"explained_ratio_{i + 1}") for i in range(n_components)]
    return projected.select("customer_id", *cols, *ratios)
