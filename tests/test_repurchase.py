import math
from dataclasses import astuple, replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientlens.operators import repurchase
from clientlens.operators.likelihood import log_gamma, log_gamma_growth, mean_log_likelihood
from clientlens.operators.repurchase import Purchasing, Spending
from clientlens.plans import value

PURCHASING = Purchasing(r=0.8, alpha=40.0, a=0.9, b=4.0)
SPENDING = Spending(p=5.0, q=4.0, v=60.0)


@pytest.fixture(scope="module")
def customers():
    """Histories drawn from the models themselves, and what the same customers buy in the year after."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(12_000):
        rate, leave = rng.gamma(PURCHASING.r, 1 / PURCHASING.alpha), rng.beta(PURCHASING.a, PURCHASING.b)
        age, at, bought, later = int(rng.integers(200, 900)), 0.0, [], 0
        while rng.random() >= leave or not (bought or later or at):
            at += rng.exponential(1 / max(rate, 1e-12))
            if at > age + 365:
                break
            if at <= age:
                bought.append(at)
            else:
                later += 1
        scale = rng.gamma(SPENDING.q, 1 / SPENDING.v)
        mean = float(rng.gamma(SPENDING.p * len(bought), 1 / scale) / len(bought)) if bought else None
        rows.append((str(i), len(bought), math.ceil(bought[-1]) if bought else 0, age, mean, later))
    return rows


@pytest.fixture(scope="module")
def histories(spark, customers):
    schema = "customer_id string, repeat_purchases long, recency_days int, age_days int, mean_value double, later int"
    return spark.createDataFrame(customers, schema).persist()


def test_log_gamma_equals_the_standard_library():
    for z in (1e-3, 0.5, 1.0, 2.5, 7.99, 30.25, 1e5):
        assert math.isclose(log_gamma(z), math.lgamma(z), rel_tol=1e-12, abs_tol=1e-12)
        for more in (0.0, 3.0, 40.5):
            grown = math.lgamma(z + more) - math.lgamma(z)
            assert math.isclose(log_gamma_growth(z, more), grown, rel_tol=1e-9, abs_tol=1e-11)
    assert math.isclose(log_gamma_growth(1e15, 2.0), 2 * math.log(1e15), rel_tol=1e-12)


def test_planted_parameters_are_recovered(histories):
    found = repurchase.fit_purchasing(histories)
    assert np.allclose(np.log(astuple(found)), np.log(astuple(PURCHASING)), atol=0.35)
    spending = repurchase.fit_spending(histories)
    assert np.allclose(np.log(astuple(spending)), np.log(astuple(SPENDING)), atol=0.25)
    assert math.isclose(spending.mean, SPENDING.mean, rel_tol=0.05)


def test_no_other_parameters_are_likelier(histories):
    found = np.array(astuple(repurchase.fit_purchasing(histories)))
    around = [found * np.exp(step * np.eye(4)[i]) for i in range(4) for step in (-0.02, 0.02)]
    columns = ["repeat_purchases", "recency_days", "age_days"]
    rows = histories.withColumn("n", F.lit(1))
    values = mean_log_likelihood(rows, columns, repurchase.purchasing_likelihood, np.array([found, *around]))
    assert values[0] > values[1:].max()


def test_forecast_equals_what_customers_do(histories):
    found = repurchase.lifetime_value(histories, PURCHASING, SPENDING)
    for many in (F.col("repeat_purchases") == 0, F.col("repeat_purchases").between(1, 5), F.col("repeat_purchases") > 5):
        expected, real = found.where(many).agg(F.avg("expected_purchases"), F.avg("later")).first()
        assert math.isclose(expected, real, rel_tol=0.12)
    assert found.where("repeat_purchases = 0 AND (p_alive <> 1 OR expected_value <> 100)").count() == 0
    assert found.where("p_alive NOT BETWEEN 0 AND 1 OR expected_purchases < 0").count() == 0


def test_dropout_of_one_is_no_gap(histories):
    three = (np.array([0.0, 2.0, 900.0]), np.array([0.0, 100.0, 700.0]), np.array([300.0, 400.0, 701.0]))
    models = [replace(PURCHASING, a=a) for a in (1 - 1e-4, 1.0, 1 + 1e-4)]
    below, at, above = (repurchase.future_purchases(m, 365, three)[1] for m in models)
    assert np.all(np.isfinite(at)) and np.allclose((below + above) / 2, at, rtol=1e-5)


def test_histories_count_days_with_purchases(spark):
    lines = [  # two lines of one day, a line without an amount, one after the snapshot, a guest
        ("a", "2024-01-01 09:00:00", 10), ("a", "2024-01-01 22:00:00", 5), ("a", "2024-01-11 08:00:00", 7),
        ("a", "2024-02-01 08:00:00", None), ("a", "2025-01-02 08:00:00", 99), ("b", "2024-12-30 23:59:59", None),
        (None, "2024-05-05 05:05:05", 3),
    ]
    priced = spark.createDataFrame(lines, "customer_id string, at string, amount int").select(
        "customer_id", F.col("at").cast("timestamp_ntz").alias("order_ts"), F.col("amount").cast("decimal(18,2)").alias("line_total")
    )
    found = sorted(map(tuple, repurchase.purchase_histories(priced).collect()))
    assert found == [("a", 2, 31, 365, 3.5), ("b", 0, 0, 1, None)]


def test_job_keeps_its_parameters(spark, odd, tmp_path):
    found = value.probabilistic_clv(spark, odd, str(tmp_path))
    rows = found.collect()
    assert len(rows) == len({r["customer_id"] for r in rows}) > 100
    for r in rows:
        expected = r["expected_purchases"] * r["expected_value"] * 0.65
        assert math.isclose(r["estimated_clv"], expected, rel_tol=1e-12)
    kept = {(r["model"], r["parameter"]) for r in spark.read.parquet(str(tmp_path / "parameters")).collect()}
    assert kept == {("purchasing", p) for p in ("r", "alpha", "a", "b")} | {("spending", p) for p in "pqv"}
