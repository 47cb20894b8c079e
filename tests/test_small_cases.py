"""Hand-worked cases for the formulas and edge cases, on small rows built here.

All customer, order and activity rows in this file are made up for the tests.
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientlens.functions import round_half_even, whole_days
from clientlens.operators import affinity, engagement, evaluation, lines, ranking, value
from clientlens.sources.schemas import ACTIVITIES, ORDER_LINES, PRODUCTS

TS = dt.datetime(2024, 6, 1, 10, 0, 0)


def order_line(order_id, line, customer, sku, qty, price, disc, ret, ts=TS, channel="Website Direct"):
    return (order_id, line, customer, ts, sku, "Made-up product", qty, price, disc, ret, channel, "Card", ts)


def activity(aid, customer, kind, ts=TS, score=50, device="Mobile", campaign="c1"):
    return (aid, customer, kind, ts, campaign, device, score, 50, None, ts)


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame(
        [
            ("A", "Alpha", "Serums", 40.0, 10.0, True),
            ("B", "Beta", "Toners", 50.0, 20.0, True),
            ("C", "Gamma", "Masks", 50.0, 20.0, True),
        ],
        PRODUCTS,
    )


def test_returned_line_amounts(spark, catalog):
    rows = spark.createDataFrame([order_line("o1", 1, "c1", "A", 2, 40.0, 0.25, True)], ORDER_LINES)
    signed = lines.line_amounts(rows, catalog, "signed").first()
    gross = lines.line_amounts(rows, catalog, "gross").first()
    assert (float(signed.line_total), float(signed.line_profit)) == (-60.0, -45.0)
    assert (float(gross.line_total), float(gross.line_profit)) == (60.0, 40.0)


def test_rounding_is_half_even_on_doubles(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 0.55, 1.01]


def test_whole_days_floor(spark):
    snap = dt.datetime(2024, 12, 31)
    df = spark.createDataFrame(
        [(snap - dt.timedelta(hours=12),), (snap + dt.timedelta(hours=12),)], "t timestamp_ntz"
    )
    got = [r[0] for r in df.select(whole_days("t", F.lit("2024-12-31 00:00:00").cast("timestamp_ntz"))).collect()]
    assert got == [0, -1]


@pytest.mark.parametrize(
    "spend,expected",
    [([50, 50], 1.0), ([100], 0.0), ([100, -50], -2.0), ([50, -50], 0.0)],
)
def test_category_entropy(spark, catalog, spend, expected):
    skus = ["A", "B"]
    rows = []
    for i, amount in enumerate(spend):
        rows.append(order_line(f"o{i}", 1, "c1", skus[i], 1, float(abs(amount)), 0.0, amount < 0))
    df = spark.createDataFrame(rows, ORDER_LINES)
    priced = lines.priced_lines(df, catalog, "signed")
    got = affinity.category_diversity(priced).first()["category_entropy"]
    assert math.isclose(got, expected, abs_tol=1e-12)
    if expected == 0.0 and len(spend) == 2:
        shares = [r["share"] for r in affinity.category_spend_share(priced).collect()]
        assert shares == [None, None]


def test_weighted_indices(spark):
    rows = [
        activity(1, "c1", "Email Opened"),
        activity(2, "c1", " email opened "),
        activity(3, "c1", "Email Bounced"),
        activity(4, "c1", "Cart Abandoned"),
        activity(4, "c1", "Cart Abandoned"),
    ]
    df = spark.createDataFrame(rows, ACTIVITIES)
    r = engagement.engagement_features(df).first()
    assert (r.engagement_index, r.purchase_intensity, r.total_activities) == (4, 3, 4)


def test_rank_bins_split_ties(spark):
    df = spark.createDataFrame([(f"c{i}", 1.0) for i in range(7)], "customer_id string, v double")
    got = ranking.rank_scores(df, "customer_id", {"v": "s"}).orderBy("customer_id").collect()
    assert [r.s for r in got] == [1, 1, 2, 3, 4, 5, 5]


def test_quantile_bins_share_ties(spark):
    values = [0, 0, 0, 5, 5, 9, 12, 12, 40, 41]
    df = spark.createDataFrame([(f"c{i}", v) for i, v in enumerate(values)], "customer_id string, v int")
    out = ranking.quantile_score(df, "v", 5, reverse=True, out_col="score").orderBy("customer_id").collect()
    edges = np.quantile(np.array(values, dtype=float), [0.2, 0.4, 0.6, 0.8])
    expected = [6 - (1 + int((np.array(edges) < v).sum())) for v in values]
    assert [r.score for r in out] == expected


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = [(f"g{g}", float(x)) for g in range(3) for x in rng.normal(size=37 + 10 * g).round(3)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = ranking.grouped_quantile_map(df, "x", probs, ["g"])
    for g in range(3):
        xs = np.array([x for k, x in rows if k == f"g{g}"])
        assert np.allclose(got[(f"g{g}",)], np.quantile(xs, probs))


def test_clv_examples(spark):
    rollup = spark.createDataFrame(
        [("new", 100.0, 10, 3.0), ("today", 100.0, 0, 0.0)],
        "customer_id string, total_revenue double, customer_tenure_days int, order_frequency double",
    )
    got = {r.customer_id: r for r in value.clv_frequency_scaled(rollup).collect()}
    assert got["new"].expected_lifetime_months == 48.0 and got["new"].estimated_clv == 3120.0
    assert got["today"].expected_lifetime_months == 12.0 and got["today"].estimated_clv == 780.0


@pytest.fixture
def four_points(spark):
    return spark.createDataFrame(
        [("a", [10.0], 0), ("b", [11.0], 0), ("c", [14.0], 1), ("d", [16.0], 1)],
        "customer_id string, v array<double>, lab int",
    )


def test_cluster_scores(four_points):
    assert math.isclose(evaluation.inertia(four_points, "v", "lab").first()["inertia"], 2.5)
    assert math.isclose(evaluation.silhouette(four_points, "v", "lab").first()[0], 0.653734, abs_tol=1e-6)
    assert math.isclose(evaluation.calinski_harabasz(four_points, "v", "lab").first()[0], 16.2)
    assert math.isclose(evaluation.davies_bouldin(four_points, "v", "lab").first()[0], 1 / 3)


def test_sampled_silhouette_is_exact_on_full_sample(four_points):
    row = evaluation.silhouette_sampled(four_points, "v", "lab", sample_size=10).first()
    assert row.sample_size == 4 and math.isclose(row.silhouette_estimate, 0.653734, abs_tol=1e-6)


@pytest.mark.parametrize("b,ari,nmi", [([1, 1, 0, 0], 1.0, 1.0), ([0, 1, 0, 1], -0.5, 0.0)])
def test_agreement(spark, b, ari, nmi):
    df = spark.createDataFrame(list(zip([0, 0, 1, 1], b)), "a int, b int")
    table = evaluation.contingency(df, "a", "b")
    assert math.isclose(evaluation.adjusted_rand(table, "a", "b").first()[0], ari, abs_tol=1e-12)
    assert math.isclose(evaluation.normalized_mutual_info(table, "a", "b").first()[0], nmi, abs_tol=1e-12)
