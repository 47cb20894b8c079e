"""Recommendations for many customers. All rows are made up for the tests."""

import datetime as dt

from clientlens.operators import recommendations
from clientlens.sources.schemas import ORDER_LINES, PRODUCTS

TS = dt.datetime(2024, 6, 1, 10, 0, 0)


def test_a_task_scores_few_customers(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "TASK_CUSTOMERS", 2)
    products = spark.createDataFrame([(s, "P", "C", 10.0, 4.0, True) for s in "ABC"], PRODUCTS)
    bought = [(f"c{i:02}", s) for i in range(20) for s in ("AB" if i % 2 else "BC")]
    rows = [(f"O{i}", 1, who, TS, s, "P", 1, 10.0, 0.0, False, "Web", "Card", TS) for i, (who, s) in enumerate(bought)]
    customers = spark.createDataFrame([(f"c{i:02}",) for i in range(20)], "customer_id string")
    found = recommendations.recommend_products(spark.createDataFrame(rows, ORDER_LINES), products, customers)
    assert found.rdd.getNumPartitions() == 11
    # A and C have half of B's buyers each, and none in common
    assert sorted(map(tuple, found.collect())) == [(f"c{i:02}", 1, "C" if i % 2 else "A", "C", 0.707107) for i in range(20)]
