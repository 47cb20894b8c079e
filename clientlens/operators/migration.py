"""How customers move between RFM segments from one date to the next."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions import exact_sum, snapshot_literal, whole_days
from clientlens.operators.rfm import rfm_segments_nine
from clientlens.session import stable


def order_totals_at(priced: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Orders, revenue and last order of every customer as of each date, from one pass over the lines.

    One row per customer with ``totals``, an array in the order of ``dates`` whose
    entries count only what was ordered before that date.
    """

    def before(column: str, date: str) -> Column:
        return F.when(F.col("order_ts") < snapshot_literal(date), F.col(column))

    lines = priced.where(F.col("customer_id").isNotNull())
    # an order counts from its first line on, its revenue line by line
    orders = lines.groupBy("customer_id", "order_id").agg(
        F.min("order_ts").alias("first"),
        *[F.sum(before("line_total", d)).alias(f"revenue_{i}") for i, d in enumerate(dates)],
        *[F.max(before("order_ts", d)).alias(f"last_{i}") for i, d in enumerate(dates)],
    )
    totals = [
        F.struct(
            F.count_if(F.col("first") < snapshot_literal(d)).alias("total_orders"),
            F.coalesce(F.sum(f"revenue_{i}").cast("double"), F.lit(0.0)).alias("total_revenue"),
            F.coalesce(whole_days(F.max(f"last_{i}"), snapshot_literal(d)), F.lit(0)).alias("days_since_last_order"),
        )
        for i, d in enumerate(dates)
    ]
    return orders.groupBy("customer_id").agg(F.array(*totals).alias("totals"))


def segments_at(profiles: DataFrame, priced: DataFrame, dates: Sequence[str]) -> DataFrame:
    """(date, customer_id, RFM_Segment, Monetary) of every profile signed up before each date, by the nine rules."""
    totals = stable(profiles.select("customer_id", "signup_date").join(order_totals_at(priced, dates), "customer_id", "left"))
    found = []
    for i, date in enumerate(dates):
        there = totals.where(F.col("signup_date") < snapshot_literal(date))
        names = ["total_orders", "total_revenue", "days_since_last_order"]
        own = there.select("customer_id", *[F.coalesce(F.col("totals")[i][n], F.lit(0)).alias(n) for n in names])
        scored = rfm_segments_nine(own).select("customer_id", "RFM_Segment", "Monetary")
        found.append(scored.select(F.to_date(snapshot_literal(date)).alias("date"), "*"))
    return reduce(DataFrame.unionByName, found)


def migration_report(segments: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Customers and revenue per pair of segments between consecutive dates, and the share of those that came from there.

    ``from_segment`` is null for customers who were not there at ``from_date``.
    """
    dates = [F.to_date(snapshot_literal(d)) for d in dates]
    following = F.create_map(*[d for pair in zip(dates, dates[1:]) for d in pair])
    then = segments.select(
        "customer_id", F.element_at(following, F.col("date")).alias("to_date"), F.col("RFM_Segment").alias("from_segment")
    )
    previous = F.create_map(*[d for pair in zip(dates[1:], dates) for d in pair])
    now = segments.select(
        F.element_at(previous, F.col("date")).alias("from_date"),
        F.col("date").alias("to_date"),
        "customer_id",
        F.col("RFM_Segment").alias("to_segment"),
        "Monetary",
    ).where(F.col("from_date").isNotNull())
    moves = now.join(then.where(F.col("to_date").isNotNull()), ["customer_id", "to_date"], "left")
    moves = moves.groupBy("from_date", "to_date", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"), exact_sum("Monetary", 2).alias("revenue")
    )
    origin = Window.partitionBy("from_date", "from_segment")
    return moves.withColumn("pct", F.lit(100.0) * F.col("customers") / F.sum("customers").over(origin))
