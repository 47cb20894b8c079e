"""Category affinity: spend shares, their entropy and the favourite category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions import round_half_even, safe_divide


def _spend_by_category(priced: DataFrame) -> DataFrame:
    """(customer_id, product_category, spend) with NULL categories kept as a group.

    The per-customer rows are bounded by the number of categories, so the
    window that totals them per customer never holds an unbounded partition
    slice, even for the busiest account.
    """
    spend = (
        priced.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "product_category")
        .agg(F.coalesce(F.sum("line_total"), F.lit(0).cast("decimal(28,2)")).cast("double").alias("spend"))
    )
    per_customer = Window.partitionBy("customer_id")
    total = F.sum(F.when(F.col("product_category").isNotNull(), F.col("spend"))).over(per_customer)
    return spend.withColumn("share", safe_divide(F.col("spend"), F.nullif(total, F.lit(0.0))))


def category_spend_share(priced: DataFrame) -> DataFrame:
    """Share of net spend per (customer, category); NULL when net spend is 0."""
    return _spend_by_category(priced).where(F.col("product_category").isNotNull()).select(
        "customer_id", F.col("product_category").alias("category"), "spend", "share"
    )


def category_diversity(priced: DataFrame) -> DataFrame:
    """Shannon entropy (bits) of positive spend shares; 0 when none is positive."""
    shares = _spend_by_category(priced)
    term = F.when(
        F.col("product_category").isNotNull() & (F.col("share") > 0),
        F.col("share") * F.log2(F.col("share")),
    )
    return shares.groupBy("customer_id").agg(
        (F.coalesce(-F.sum(term), F.lit(0.0)) + F.lit(0.0)).alias("category_entropy")
    )


def category_share_columns(
    priced: DataFrame, categories: list[str], prefix: str = "pct_", digits: int | None = None
) -> DataFrame:
    """Wide shares: one ``<prefix><category>`` column per known category, 0 when absent.

    ``categories`` come from the catalog, so the pivot needs no discovery pass.
    """
    shares = category_spend_share(priced)
    wide = shares.groupBy("customer_id").pivot("category", categories).agg(F.first("share"))
    out = []
    for cat in categories:
        name = prefix + cat.strip().lower().replace(" ", "_")
        value = F.coalesce(F.col(f"`{cat}`"), F.lit(0.0))
        if digits is not None:
            value = round_half_even(value, digits)
        out.append(value.alias(name))
    return wide.select("customer_id", *out)


def favorite_category(priced: DataFrame) -> DataFrame:
    """Category with the most lines (returns count); ties to the smallest name."""
    counts = (
        priced.where(F.col("customer_id").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("customer_id", "product_category")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    order_key = F.struct((-F.col("lines")).alias("neg_lines"), F.col("product_category").alias("cat"))
    return counts.groupBy("customer_id").agg(
        F.min_by("product_category", order_key).alias("favorite_category")
    )
