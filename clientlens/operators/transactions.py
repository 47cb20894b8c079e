"""Per-customer transaction rollups.

Lines are de-duplicated on their key, then aggregated by customer with
partial (map-side) aggregation, so a single very busy account is combined in
every task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.functions import round_half_even, snapshot_literal, whole_days
from clientlens.operators.common import count_known


def _money_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(28,2)")).cast("double")


def _count_values(c: str, values: dict | None):
    """Distinct non-null values of a column bounded by the catalog or the channel list.

    Without a list of its ``values`` they are gathered as a small set in every task. A second
    distinct count beside that of the orders would instead copy every line before the shuffle.
    """
    known = (values or {}).get(c)
    return F.size(F.collect_set(c)).cast("bigint") if known is None else count_known(c, known)


def _common_aggregates(values: dict | None):
    return [
        F.countDistinct("order_id").alias("total_orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_items"),
        _money_sum("line_total").alias("total_revenue"),
        _money_sum("line_profit").alias("total_profit"),
        (F.sum("line_total").cast("double") / F.count("line_total")).alias("avg_order_value"),
        F.avg("discount_pct").alias("avg_discount"),
        _count_values("sku", values).alias("unique_products"),
        _count_values("product_category", values).alias("unique_categories"),
        F.min("order_ts").alias("first_order_date"),
        F.max("order_ts").alias("last_order_date"),
    ]


def transaction_rollup_basic(priced: DataFrame, snapshot=None, values: dict | None = None) -> DataFrame:
    """Rollup over signed lines (returns negative).

    order_frequency is orders per 30 days of tenure (tenure measured from the
    first order), 0 for a customer whose tenure is not positive. ``values`` are
    those of ``lines.listed_values``; with them the rollup takes less time.
    """
    s = snapshot_literal(snapshot)
    agg = (
        priced.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*_common_aggregates(values), F.count_if(F.col("is_return")).alias("total_returns"))
    )
    tenure = whole_days("first_order_date", s)
    return agg.select(
        "customer_id",
        "total_orders",
        "total_items",
        "total_revenue",
        "total_profit",
        "avg_order_value",
        "avg_discount",
        "unique_products",
        "unique_categories",
        "first_order_date",
        "last_order_date",
        "total_returns",
        (F.col("total_returns").cast("double") / F.col("total_orders")).alias("return_rate"),
        whole_days("last_order_date", s).alias("days_since_last_order"),
        tenure.alias("customer_tenure_days"),
        F.when(
            tenure > 0,
            F.col("total_orders").cast("double") / (tenure.cast("double") / F.lit(30.0)),
        )
        .otherwise(F.lit(0.0))
        .alias("order_frequency"),
    )


def transaction_rollup_extended(priced: DataFrame, snapshot=None, values: dict | None = None) -> DataFrame:
    """Rollup over gross lines, with channels, margins and rounded rates; ``values`` as in the basic one."""
    s = snapshot_literal(snapshot)
    agg = (
        priced.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            *_common_aggregates(values),
            F.max("line_total").cast("double").alias("max_order_value"),
            F.avg("quantity").alias("avg_items_per_order"),
            _count_values("channel", values).alias("unique_channels"),
            F.count_if(F.col("is_return")).alias("return_count"),
        )
    )
    tenure = whole_days("first_order_date", s)
    months = F.greatest(tenure.cast("double") / F.lit(30.0), F.lit(1.0))
    revenue = F.col("total_revenue")
    return agg.select(
        "customer_id",
        "total_orders",
        "total_items",
        "total_revenue",
        "total_profit",
        "avg_order_value",
        "max_order_value",
        "avg_items_per_order",
        "avg_discount",
        "unique_products",
        "unique_categories",
        "unique_channels",
        "first_order_date",
        "last_order_date",
        "return_count",
        whole_days("last_order_date", s).alias("days_since_last_order"),
        tenure.alias("customer_tenure_days"),
        round_half_even(F.col("total_orders") / months, 3).alias("order_frequency"),
        round_half_even(
            F.col("return_count").cast("double") / F.col("total_orders") * F.lit(100.0), 2
        ).alias("return_rate"),
        round_half_even(
            F.col("total_profit") / F.greatest(revenue, F.lit(1.0)) * F.lit(100.0), 2
        ).alias("profit_margin"),
        round_half_even(revenue / F.greatest(tenure.cast("double"), F.lit(1.0)), 4).alias(
            "revenue_per_day"
        ),
    )
