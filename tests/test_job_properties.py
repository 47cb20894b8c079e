"""Jobs whose results are checked against NumPy on the same tables, or by their stated laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientlens.operators import features as feature_ops
from clientlens.operators import mixture
from clientlens.operators.transactions import transaction_rollup_basic, transaction_rollup_extended
from clientlens.plans import engagement, features, models, personas, value
from clientlens.plans.features import CAPPED_METRICS
from clientlens.plans.model import CustomerModel
from tests.compare import duck


@pytest.fixture(scope="module")
def small(sf0001):
    return sf0001


@pytest.fixture(scope="module")
def metrics(spark, sf001):
    m = CustomerModel(spark, sf001)
    return m.profile_metrics.toPandas().set_index("customer_id").sort_index()


@pytest.fixture(scope="module")
def scaled(spark, sf001):
    rows = CustomerModel(spark, sf001).scaled.orderBy("customer_id").collect()
    return [r.customer_id for r in rows], np.array([r.scaled for r in rows])


def test_standardize_laws(scaled):
    _, X = scaled
    assert np.allclose(X.mean(0), 0, atol=1e-9)
    var = X.var(0)
    assert np.all(np.isclose(var, 1) | np.isclose(var, 0))


def test_clv_tiers_approx_within_rank_error(spark, sf001):
    exact = {r.customer_id: r.clv_bin for r in value.clv_tiers(spark, sf001).collect()}
    approx = {r.customer_id: r.clv_bin for r in value.clv_tiers_approx(spark, sf001).collect()}
    diffs = [abs(exact[c] - approx[c]) for c in exact]
    assert max(diffs) <= 1
    assert sum(1 for d in diffs if d) <= 0.04 * len(diffs) + 1


def test_sample_customers_exact_size_and_stable(spark, sf001):
    a = {r.customer_id for r in features.sample_customers(spark, sf001).collect()}
    profiles = spark.read.parquet(f"{sf001}/profiles.parquet")
    assert len(a) == min(800, profiles.count())
    assert a <= {r.customer_id for r in profiles.select("customer_id").collect()}
    from clientlens.operators.statistics import sample_rows

    b = {r.customer_id for r in sample_rows(profiles.repartition(7), "customer_id", 800, 42).collect()}
    assert a == b


def test_samples_order_few_rows_whatever_the_tasks(spark):
    from clientlens.operators.statistics import lowest_hashes, sample_rows

    rows = spark.range(0, 50_000, 1, 40).select(F.col("id").cast("string").alias("id"))
    hashed = F.xxhash64(F.lit(7), F.col("id"))
    assert 1_000 <= lowest_hashes(rows, hashed, 1_000).count() < 1_500
    first = rows.orderBy(hashed, "id").limit(1_000).collect()
    assert sample_rows(rows, "id", 1_000, 7).collect() == first
    assert sample_rows(rows.limit(9), "id", 1_000, 7).count() == 9


def test_winsorize_matches_numpy(spark, sf001, metrics):
    got = features.winsorize(spark, sf001).toPandas().set_index("customer_id").sort_index()
    for c in CAPPED_METRICS:
        x = metrics[c].astype(float).to_numpy()
        cap = np.quantile(x, 0.99)
        assert np.allclose(got[c].to_numpy(), np.minimum(x, cap))


def test_histograms_count_everyone(spark, sf001, metrics):
    h = features.feature_histograms(spark, sf001).toPandas()
    n = len(metrics)
    for m, part in h.groupby("metric"):
        assert part.customers.sum() == n
        assert len(part) in (1, 50)
    capped = features.winsorize(spark, sf001).toPandas()
    for m, part in h.groupby("metric"):
        assert math.isclose(part.metric_median.iloc[0], float(np.median(capped[m])), abs_tol=1e-9)


def test_correlations_match_numpy(spark, sf001, metrics):
    got = features.feature_correlations(spark, sf001).toPandas()
    assert len(got) == 190
    names = feature_ops.FEATURE_NAMES
    X = metrics[names].astype(float).to_numpy()
    C = np.corrcoef(X, rowvar=False)
    for r in got.itertuples():
        i, j = names.index(r.feature_a), names.index(r.feature_b)
        assert i > j
        if r.correlation is None or (isinstance(r.correlation, float) and math.isnan(r.correlation)):
            assert np.std(X[:, i]) == 0 or np.std(X[:, j]) == 0
        else:
            assert math.isclose(r.correlation, C[i, j], abs_tol=1e-9)


def test_box_stats_match_numpy(spark, sf001, metrics):
    got = features.grouped_box_stats(spark, sf001).toPandas()
    for r in got.itertuples():
        x = metrics.loc[metrics[r.grouping] == r.group_value, r.metric].astype(float).to_numpy()
        q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
        assert r.customers == len(x)
        assert np.allclose([r.q1, r.median, r.q3], [q1, med, q3])
        assert math.isclose(r.whisker_low, x[x >= q1 - 1.5 * (q3 - q1)].min())
        assert math.isclose(r.whisker_high, x[x <= q3 + 1.5 * (q3 - q1)].max())


def test_pca_laws(spark, sf001, scaled):
    got = models.pca_project(spark, sf001).orderBy("customer_id").toPandas()
    _, X = scaled
    assert abs(got.pc1.mean()) < 1e-9 and abs(got.pc2.mean()) < 1e-9
    assert abs(np.corrcoef(got.pc1, got.pc2)[0, 1]) < 1e-9
    vals = np.sort(np.linalg.eigvalsh(np.cov(X, rowvar=False)))[::-1]
    assert math.isclose(got.explained_ratio_1[0], vals[0] / vals.sum(), rel_tol=1e-9)


def test_kmeans_assign_nearest(spark, sf001, scaled):
    ids, X = scaled
    got = models.kmeans_assign(spark, sf001).orderBy("customer_id").toPandas()
    C = X[:5]
    d = np.sqrt(((X[:, None, :] - C[None, :, :]) ** 2).sum(2))
    assert np.array_equal(got.kmeans_cluster.to_numpy(), d.argmin(1))
    assert np.allclose(got.distance.to_numpy(), d.min(1))
    assert np.allclose(got.distance.to_numpy()[:5], 0)


def test_gmm_membership_matches_numpy(spark, sf001, scaled):
    ids, X = scaled
    rfm = CustomerModel(spark, sf001).rfm_nine.orderBy("customer_id").toPandas()
    R = rfm.R.to_numpy()
    groups = sorted(set(R))
    logp = []
    for g in groups:
        Xg = X[R == g]
        mu = Xg.mean(0)
        cov = np.cov(Xg, rowvar=False, bias=True) + 1e-6 * np.eye(X.shape[1])
        sign, logdet = np.linalg.slogdet(cov)
        diff = X - mu
        maha = np.einsum("ij,ij->i", diff @ np.linalg.inv(cov), diff)
        logp.append(np.log(len(Xg) / len(X)) - 0.5 * (X.shape[1] * np.log(2 * np.pi) + logdet + maha))
    logp = np.array(logp).T
    post = np.exp(logp - logp.max(1, keepdims=True))
    post /= post.sum(1, keepdims=True)
    got = models.gmm_membership(spark, sf001).orderBy("customer_id").toPandas()
    P = np.array(got.probabilities.tolist())
    assert np.allclose(P.sum(1), 1, atol=1e-9)
    assert np.allclose(P, post, atol=1e-6)
    assert np.array_equal(got.gmm_cluster.to_numpy(), np.array(groups)[post.argmax(1)])


def test_scores_of_recency_labels_match_numpy(spark, sf001, scaled):
    ids, X = scaled
    R = CustomerModel(spark, sf001).rfm_nine.orderBy("customer_id").toPandas().R.to_numpy()
    w = sum(((X[R == g] - X[R == g].mean(0)) ** 2).sum() for g in set(R))
    assert math.isclose(models.inertia(spark, sf001).first().inertia, w, rel_tol=1e-9)
    mu = X.mean(0)
    b = sum((R == g).sum() * ((X[R == g].mean(0) - mu) ** 2).sum() for g in set(R))
    k, n = len(set(R)), len(X)
    assert math.isclose(models.calinski_harabasz(spark, sf001).first()[0], (b / (k - 1)) / (w / (n - k)), rel_tol=1e-9)


def test_sampled_silhouette_within_bound(spark, small):
    exact = models.silhouette(spark, small).first()[0]
    row = models.silhouette_sampled(spark, small, sample_size=60, seed=3).first()
    assert row.sample_size == 60
    assert abs(row.silhouette_estimate - exact) <= 4 * 1.0 / math.sqrt(60)


def test_persona_laws(spark, small):
    n = spark.read.parquet(f"{small}/profiles.parquet").count()
    cross = personas.persona_crosstab(spark, small).toPandas()
    for _, part in cross.groupby(["dimension", "dim_value"]):
        assert math.isclose(part.pct.sum(), 100.0)
    plan = personas.persona_playbook(spark, small)
    assert plan.select("customer_id").distinct().count() == n
    summary = personas.run_summary(spark, small).first()
    assert summary.customers == n
    assert personas.persona_summary(spark, small).agg(F.sum("customers")).first()[0] == n
    radar = personas.persona_radar(spark, small).toPandas()
    assert radar.scaled.dropna().between(0, 1).all()


def test_confidence_histogram_counts_every_customer_once(spark):
    rows = [(x,) for x in [0.5, 0.51, 0.5099, 0.52, 0.52, 0.75, 0.9999, 1.0, None]]
    out = mixture.confidence_histogram(spark.createDataFrame(rows, "p double"), "p", 50).orderBy("bin").collect()
    assert [r.bin for r in out] == list(range(1, 51))
    assert {r.bin: r.customers for r in out if r.customers} == {1: 2, 2: 1, 3: 2, 26: 1, 50: 2}
    assert out[0].bin_low == 0.5 and math.isclose(out[-1].bin_high, 1.0)


def test_confidence_histogram_of_equal_and_missing_values(spark):
    equal = mixture.confidence_histogram(spark.createDataFrame([(1.0,)] * 3, "p double"), "p", 50).collect()
    assert [tuple(r) for r in equal] == [(1, 1.0, 1.0, 3)]
    assert mixture.confidence_histogram(spark.createDataFrame([], "p double"), "p", 50).count() == 0


def test_mixture_confidence_job_covers_all_profiles(spark, small):
    bins = models.gmm_confidence_histogram(spark, small).collect()
    membership = models.gmm_membership(spark, small)
    top = np.array([r.gmm_confidence for r in membership.collect()])
    assert sum(r.customers for r in bins) == len(top)
    assert math.isclose(min(r.bin_low for r in bins), top.min())
    assert bins[-1].customers == int((top >= bins[-1].bin_low - 1e-9).sum())


def test_library_matrix_holds_activity_counts(spark, sf001):
    wide = features.unified_features_basic(spark, sf001)
    types = [r[0] for r in engagement.activity_counts(spark, sf001).select("type_key").distinct().collect()]
    assert types and set(types) <= set(wide.columns)
    expected = duck(sf001).execute("""
        SELECT p.customer_id, count(a.activity_id)
        FROM profiles p LEFT JOIN (SELECT DISTINCT activity_id, customer_id FROM activities
          WHERE lower(trim(activity_type)) = 'email opened') a ON p.customer_id = a.customer_id
        GROUP BY 1""").fetchall()
    assert {r[0]: r[1] for r in wide.select("customer_id", "email_opened_count").collect()} == dict(expected)


def test_rollups_do_not_copy_lines(spark, small):
    m = CustomerModel(spark, small)
    for rollup, rows in (
        (transaction_rollup_basic, m.signed_lines),
        (transaction_rollup_extended, m.gross_lines),
    ):
        plan = rollup(rows)._jdf.queryExecution().optimizedPlan().toString()
        assert "Expand" not in plan
