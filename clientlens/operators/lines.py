"""Order lines: catalog enrichment and per-line amounts.

Two pricing conventions exist. The *signed* one discounts
revenue and margin and negates both for returned lines, so sums are net of
returns. The *gross* one keeps returned lines positive and
subtracts the full unit cost from the rounded line total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.functions import round_half_even
from clientlens.operators.common import broadcast_if_small, distinct_rows, few_values

LINE_KEY = ["order_id", "line_number"]
MONEY = "decimal(18,2)"


def enrich_order_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Attach category, list price and unit cost; lines with an unknown sku drop out.

    The catalog is a bounded dimension and is broadcast after a size check, so
    the (large) line table is never shuffled for this join.
    """
    catalog = products.select(
        "sku",
        F.col("category").alias("product_category"),
        "list_price",
        F.col("unit_cogs").alias("cogs"),
    )
    return order_lines.join(broadcast_if_small(catalog), on="sku", how="inner").select(
        "order_id",
        "line_number",
        "customer_id",
        "order_ts",
        "sku",
        "quantity",
        "unit_price",
        "discount_pct",
        "is_return",
        "product_category",
        "list_price",
        "cogs",
    )


def _discounted(price, quantity, discount):
    return price * quantity * (F.lit(1.0) - discount)


def signed_amount_columns(df: DataFrame) -> dict:
    """line_total and line_profit (doubles, rounded to cents), negated on returns."""
    p, c, q, d = (F.col(x) for x in ("unit_price", "cogs", "quantity", "discount_pct"))
    total = round_half_even(_discounted(p, q, d), 2)
    profit = round_half_even((p - c) * q * (F.lit(1.0) - d), 2)
    sign = F.when(F.col("is_return"), F.lit(-1.0)).otherwise(F.lit(1.0))
    return {"line_total": total * sign, "line_profit": profit * sign}


def gross_amount_columns(df: DataFrame) -> dict:
    """line_total and line_profit after full unit cost; returns stay positive."""
    p, c, q, d = (F.col(x) for x in ("unit_price", "cogs", "quantity", "discount_pct"))
    total = round_half_even(_discounted(p, q, d), 2)
    profit = round_half_even(total - c * q, 2)
    return {"line_total": total, "line_profit": profit}


def priced_lines(order_lines: DataFrame, products: DataFrame, variant: str = "signed") -> DataFrame:
    """Distinct catalog-matched lines with money columns as DECIMAL(18,2).

    Keeps the line attributes the rollups need (customer, time, sku, category,
    quantity, discount, return flag, channel). The lines of an order stay
    together, so its copies are dropped and its totals formed in one shuffle.
    """
    lines = distinct_rows(
        order_lines.repartition("order_id"),
        LINE_KEY,
        [
            "customer_id",
            "order_ts",
            "sku",
            "quantity",
            "unit_price",
            "discount_pct",
            "is_return",
            "channel",
        ],
    )
    enriched = lines.join(
        broadcast_if_small(
            products.select(
                "sku", F.col("category").alias("product_category"), F.col("unit_cogs").alias("cogs")
            )
        ),
        on="sku",
        how="inner",
    )
    amounts = signed_amount_columns(enriched) if variant == "signed" else gross_amount_columns(enriched)
    return enriched.withColumns({k: v.cast(MONEY) for k, v in amounts.items()})


def listed_values(order_lines: DataFrame, products: DataFrame) -> dict[str, list | None]:
    """The values that products, categories and channels of priced lines can take, None for too many."""
    return {
        "sku": few_values(products, "sku"),
        "product_category": few_values(products, "category"),
        "channel": few_values(order_lines, "channel"),
    }


def line_amounts(order_lines: DataFrame, products: DataFrame, variant: str = "signed") -> DataFrame:
    """Per distinct line: order_id, line_number, customer_id, line_total, line_profit."""
    return priced_lines(order_lines, products, variant).select(
        "order_id", "line_number", "customer_id", "line_total", "line_profit"
    )
