"""Customer lifetime value (CLV) estimates and value tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.functions import exact_mean, exact_sum, round_half_even
from clientlens.operators.ranking import bin_by_edges, quantile_list

CLV_TIER_LABELS = ["Bottom 20%", "Low", "Mid", "High", "Top 20%"]


def clv_frequency_scaled(rollup: DataFrame, margin: float = 0.65) -> DataFrame:
    """Monthly revenue x a lifetime of 12 * (1 + monthly frequency) months, clamped to [6, 60].

    Monthly revenue divides by tenure in 30-day months only when tenure exceeds
    30 days; CLV keeps the sign of net revenue.
    """
    t = F.col("customer_tenure_days").cast("double")
    revenue = F.col("total_revenue")
    monthly = F.when(t > 30, revenue / (t / F.lit(30.0))).otherwise(revenue)
    lifetime = F.least(F.lit(60.0), F.greatest(F.lit(6.0), F.lit(12.0) * (F.lit(1.0) + F.col("order_frequency"))))
    return rollup.select(
        "customer_id",
        monthly.alias("monthly_revenue"),
        lifetime.alias("expected_lifetime_months"),
    ).withColumn(
        "estimated_clv",
        round_half_even(F.col("monthly_revenue") * F.col("expected_lifetime_months") * F.lit(margin), 2),
    )


def clv_median_split(rollup: DataFrame) -> DataFrame:
    """Own profit margin and a 24-month lifetime for customers ordering more often than the median.

    The median of monthly orders is an exact order statistic fetched by the
    distributed rank, not a single-task percentile buffer.
    """
    months = F.greatest(F.col("customer_tenure_days").cast("double") / F.lit(30.0), F.lit(1.0))
    base = rollup.select(
        "customer_id",
        (F.col("total_revenue") / months).alias("monthly_revenue"),
        (F.col("total_orders") / months).alias("monthly_orders"),
        "profit_margin",
    )
    (median,) = quantile_list(base, "monthly_orders", [0.5])
    lifetime = F.when(F.col("monthly_orders") > F.lit(median), F.lit(24)).otherwise(F.lit(12))
    return base.select(
        "customer_id",
        "monthly_revenue",
        "monthly_orders",
        lifetime.alias("expected_lifetime_months"),
        round_half_even(
            F.col("monthly_revenue") * lifetime * F.col("profit_margin") / F.lit(100.0), 2
        ).alias("estimated_clv"),
    )


def clv_tier_edges(clv: DataFrame, value_col: str = "estimated_clv", approximate: bool = False) -> list:
    """Quintile edges of CLV: exact by rank, or from ``percentile_approx`` with 0.1% rank error."""
    probs = [0.2, 0.4, 0.6, 0.8]
    if not approximate:
        return quantile_list(clv, value_col, probs)
    row = clv.agg(F.percentile_approx(value_col, probs, 1000).alias("edges")).first()
    return list(row["edges"]) if row["edges"] is not None else [None] * 4


def clv_tiers(clv: DataFrame, value_col: str = "estimated_clv", approximate: bool = False) -> DataFrame:
    """Five value tiers by CLV quintile; equal values share a tier."""
    edges = clv_tier_edges(clv, value_col, approximate)
    b = bin_by_edges(F.col(value_col), edges)
    labels = F.array(*[F.lit(x) for x in CLV_TIER_LABELS])
    return clv.select(
        "customer_id",
        F.col(value_col).alias("estimated_clv"),
        b.alias("clv_bin"),
        F.element_at(labels, b).alias("clv_tier"),
    )


def clv_tier_summary(tiers: DataFrame) -> DataFrame:
    """Count, mean and total CLV per tier, every tier listed, rounded to whole units."""
    spark = tiers.sparkSession
    all_tiers = spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(CLV_TIER_LABELS)], "clv_bin int, clv_tier string"
    )
    stats = tiers.groupBy("clv_bin").agg(
        F.count(F.lit(1)).alias("customers"),
        exact_mean("estimated_clv", 2).alias("mean_clv"),
        exact_sum("estimated_clv", 2).alias("total_clv"),
    )
    return (
        all_tiers.join(stats, "clv_bin", "left")
        .select(
            "clv_bin",
            "clv_tier",
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
            round_half_even(F.col("mean_clv"), 0).alias("mean_clv"),
            round_half_even(F.coalesce("total_clv", F.lit(0.0)), 0).alias("total_clv"),
        )
        .orderBy("clv_bin")
        .drop("clv_bin")
    )
