"""Product recommendations from what buyers of the same products also buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions import round_half_even
from clientlens.operators.common import broadcast_if_small
from clientlens.session import shuffle_partitions

#: Customers whose scores one task holds at once.
TASK_CUSTOMERS = 20_000


def product_similarity(baskets: DataFrame) -> DataFrame:
    """Cosine similarity of the buyers of each pair of different products bought together.

    ``baskets`` holds one row per customer with the distinct products in ``skus``.
    Pairs are counted in every task before the shuffle, so what travels grows with
    the catalog, not with the customers. The pairing of a product with itself counts its buyers.
    """
    pairs = (
        baskets.select("skus", F.explode("skus").alias("sku"))
        .select("sku", F.explode("skus").alias("other"))
        .groupBy("sku", "other")
        .agg(F.count(F.lit(1)).alias("both"))
    )
    buyers = pairs.where(F.col("sku") == F.col("other"))
    of_sku = buyers.select("sku", F.col("both").alias("buyers"))
    of_other = buyers.select("other", F.col("both").alias("other_buyers"))
    similarity = F.col("both") / F.sqrt(F.col("buyers").cast("double") * F.col("other_buyers"))
    together = pairs.where(F.col("sku") != F.col("other"))
    return together.join(of_sku, "sku").join(of_other, "other").select("sku", "other", similarity.alias("similarity"))


def recommend_products(
    order_lines: DataFrame, products: DataFrame, customers: DataFrame, size: int = 5
) -> DataFrame:
    """Up to ``size`` active products that each customer has not bought, most similar to their purchases first.

    Similarities are learned from all buyers; only ``customers`` get recommendations.
    Returned lines count as purchases, repeated ones once. Ties go to the smaller sku.
    """
    catalog = products.where(F.col("sku").isNotNull()).select("sku", "category", "is_active").distinct()
    baskets = (
        order_lines.where(F.col("customer_id").isNotNull())
        .select("customer_id", "sku")
        .join(broadcast_if_small(catalog.select("sku")), "sku", "left_semi")
        .groupBy("customer_id")
        .agg(F.collect_set("sku").alias("skus"))
    )
    offered = catalog.where("is_active").select(F.col("sku").alias("other"), "category")
    similar = product_similarity(baskets).join(broadcast_if_small(offered), "other")
    # baskets are small, but the scores of every customer and product are not
    tasks = max(shuffle_partitions(customers.sparkSession), customers.count() // TASK_CUSTOMERS + 1)
    scored = (
        baskets.join(customers.select("customer_id"), "customer_id", "left_semi")
        .repartition(tasks, "customer_id")
        .select("customer_id", "skus", F.explode("skus").alias("sku"))
        .join(broadcast_if_small(similar), "sku")
        .where(~F.array_contains("skus", F.col("other")))
        .groupBy("customer_id", "other", "category")
        .agg(round_half_even(F.sum("similarity"), 6).alias("score"))
        .where("score > 0")
    )
    best_first = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "other")
    return (
        scored.withColumn("position", F.row_number().over(best_first))
        .where(F.col("position") <= size)
        .select("customer_id", "position", F.col("other").alias("sku"), "category", "score")
    )
