"""Jobs over order lines: enrichment, line amounts, rollups and category affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientlens.operators import affinity, lines, recommendations
from clientlens.plans.model import shared_model
from clientlens.sources.tables import Sources


def enrich_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line whose sku is in the catalog, with category, list price and cost."""
    s = Sources(spark, source_dir)
    return lines.enrich_order_lines(s.order_lines, s.products)


def line_amounts_signed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discounted revenue and profit per distinct line, negative for returns."""
    s = Sources(spark, source_dir)
    return lines.line_amounts(s.order_lines, s.products, "signed")


def line_amounts_gross(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discounted revenue and profit after full unit cost per distinct line, returns positive."""
    s = Sources(spark, source_dir)
    return lines.line_amounts(s.order_lines, s.products, "gross")


def transaction_rollup_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer counts, signed revenue and profit, dates, returns, recency and frequency."""
    return shared_model(spark, source_dir).rollup_basic


def transaction_rollup_extended(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer gross rollup with channels, margins, rounded rates and revenue per day."""
    return shared_model(spark, source_dir).rollup_extended


def category_spend_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of a customer's net spend."""
    return affinity.category_spend_share(shared_model(spark, source_dir).signed_lines)


def category_diversity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shannon entropy in bits of each customer's category spend shares."""
    return affinity.category_diversity(shared_model(spark, source_dir).signed_lines)


def favorite_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category with the most order lines per customer."""
    return shared_model(spark, source_dir).favorite


def cross_sell_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five active products per customer, judged by what buyers of the same products also buy."""
    s = Sources(spark, source_dir)
    return recommendations.recommend_products(s.order_lines, s.products, s.profiles)
