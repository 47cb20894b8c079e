"""Customer rollups keep a few numbers per customer. All rows are made up for the tests."""

import datetime as dt

from clientlens.operators import engagement, lines, transactions
from clientlens.sources.schemas import ACTIVITIES, ORDER_LINES, PRODUCTS

TS = dt.datetime(2024, 6, 1, 10, 0, 0)


def sorts_objects(df) -> bool:
    """Whether the plan gathers values per group, which is sorted as soon as a task has many groups."""
    return "ObjectHashAggregate" in df._jdf.queryExecution().executedPlan().toString()


def order_line(order, line, customer, sku, channel):
    return (order, line, customer, TS, sku, "Made-up product", 1, 10.0, 0.0, False, channel, "Card", TS)


def test_distinct_products_categories_and_channels(spark):
    # more products than a number has bits
    products = spark.createDataFrame([(f"S{i:03}", "P", f"C{i % 3}", 10.0, 4.0, True) for i in range(130)], PRODUCTS)
    rows = [order_line(f"O{i}", 1, "a", f"S{i:03}", "Web") for i in range(130)]
    rows += [order_line("O1", 1, "a", "S001", "Web"), order_line("P1", 1, "b", "S064", None)]
    rows += [order_line("P1", 2, "b", "S067", None), order_line("P2", 1, "b", "S064", "App"), order_line("P3", 1, "c", "S129", None)]
    order_lines = spark.createDataFrame(rows, ORDER_LINES)
    priced = lines.priced_lines(order_lines, products, "gross")
    rollup = transactions.transaction_rollup_extended(priced, None, lines.listed_values(order_lines, products))
    assert not sorts_objects(rollup)
    columns = ["customer_id", "total_orders", "total_items", "unique_products", "unique_categories", "unique_channels"]
    expected = [("a", 130, 130, 130, 3, 1), ("b", 2, 3, 2, 1, 1), ("c", 1, 1, 1, 1, 0)]
    assert sorted(map(tuple, rollup.select(columns).collect())) == expected
    assert sorted(map(tuple, transactions.transaction_rollup_extended(priced).select(columns).collect())) == expected


def test_campaigns_and_primary_device(spark):
    rows = [(1, "a", "x", "TV"), (2, "a", "y", "App"), (3, "a", "x", None), (3, "a", "x", None), (4, "b", None, None)]
    rows += [(5, "c", "z", "App"), (6, "c", "z", "TV"), (7, "c", None, "TV")]
    activities = spark.createDataFrame([(i, who, "Web Page Visited", TS, c, d, 5, 5, None, TS) for i, who, c, d in rows], ACTIVITIES)
    rollup = engagement.engagement_rollup_extended(activities)
    assert not sorts_objects(rollup)
    found = rollup.select("customer_id", "total_engagements", "unique_campaigns", "primary_device").collect()
    assert sorted(map(tuple, found)) == [("a", 3, 2, "App"), ("b", 1, 0, None), ("c", 3, 1, "TV")]
