import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from clientlens.functions import snapshot_literal
from clientlens.operators.churn import churn_forecast, features, order_history
from clientlens.plans import forecasts
from tests.compare import duck

NOW = dt.datetime(2024, 12, 31)


def test_laws_of_the_forecast(spark, sf001, tmp_path):
    found = forecasts.churn_risk(spark, sf001, str(tmp_path)).persist()
    expected = duck(sf001).execute("""
        WITH bought AS (
          SELECT customer_id, max(order_ts) AS last, min(order_ts) AS first FROM order_lines
          WHERE order_ts < TIMESTAMP '2024-12-31' AND customer_id IN (SELECT customer_id FROM profiles) GROUP BY 1),
        acts AS (SELECT DISTINCT activity_id, customer_id, activity_ts AS ts FROM activities)
        SELECT customer_id, CASE WHEN first < TIMESTAMP '2024-10-02' THEN last < TIMESTAMP '2024-10-02' END,
          (SELECT count(*) FROM acts a WHERE a.customer_id = b.customer_id
             AND ts >= TIMESTAMP '2024-10-02' AND ts < TIMESTAMP '2024-12-31'),
          (SELECT count(*) FROM acts a WHERE a.customer_id = b.customer_id
             AND ts >= TIMESTAMP '2024-07-04' AND ts < TIMESTAMP '2024-10-02')
        FROM bought b""").fetchall()
    rows = found.collect()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(expected)
    assert all((r["heldout_risk"] is None) == (r["churned"] is None) for r in rows)
    assert all(0 <= r[c] <= 1 for r in rows for c in ("heldout_risk", "churn_risk") if r[c] is not None)
    labelled = [r for r in rows if r["churned"] is not None]
    assert len(labelled) >= 1000
    assert abs(sum(r["heldout_risk"] - r["churned"] for r in labelled) / len(labelled)) < 0.03
    quality = spark.read.parquet(str(tmp_path / "quality")).first()
    assert quality["labelled_customers"] == len(labelled)
    assert quality["heldout_auc"] > quality["silence_auc"] + 0.02
    assert PipelineModel.load(str(tmp_path / "model")).stages[1].numFeatures == len(features())


def tables(spark, orders):
    """Made-up orders as (customer, days before the snapshot)."""
    lines = [(f"{c}-{d}", 1, c, NOW - dt.timedelta(days=d)) for c, d in orders]
    order_lines = spark.createDataFrame(lines, "order_id string, line_number int, customer_id string, order_ts timestamp_ntz")
    profiles = order_lines.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    activities = spark.createDataFrame([], "activity_id long, customer_id string, activity_ts timestamp_ntz")
    return profiles, order_lines, activities


def test_borders_of_the_windows(spark):
    orders = [("last", 90), ("before", 90.001), ("new", 5), ("both", 200), ("both", 20), ("future", -1), ("now", 0), (None, 3)]
    found = churn_forecast(*tables(spark, orders))
    assert {r["customer_id"]: r["churned"] for r in found.customers.collect()} == {
        "last": None, "before": True, "new": None, "both": False
    }
    assert found.labelled_customers == 2


@pytest.mark.parametrize("orders", [[], [("new", 5)]])
def test_without_labels_there_is_no_model(spark, orders):
    found = churn_forecast(*tables(spark, orders))
    assert (found.model, found.heldout_auc, found.labelled_customers) == (None, None, 0)
    assert [(r["customer_id"], r["churn_risk"]) for r in found.customers.collect()] == [(c, None) for c, _ in orders]


def test_later_orders_do_not_change_the_past(spark):
    _, order_lines, _ = tables(spark, [("a", 300), ("a", 100)])
    _, more, _ = tables(spark, [("a", 300), ("a", 100), ("a", 2), ("a", -4)])
    moment = [snapshot_literal("2024-10-02")]
    assert order_history(order_lines, moment, 90).collect() == order_history(more, moment, 90).collect()
