"""Jobs over marketing activities: counts, rollups and engagement indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientlens.operators import engagement
from clientlens.plans.model import shared_model
from clientlens.sources.tables import Sources


def activity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per customer and normalised activity type."""
    return engagement.activity_counts(Sources(spark, source_dir).activities)


def engagement_rollup_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity count, last activity, mean lead score and days since last activity."""
    return engagement.engagement_rollup_basic(Sources(spark, source_dir).activities)


def engagement_rollup_extended(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, scores, campaigns, dates, primary device, mobile share, recency and span."""
    return shared_model(spark, source_dir).engagement_extended


def engagement_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement rollup with weighted engagement index and purchase intensity."""
    return shared_model(spark, source_dir).engagement_basic


def engagement_index_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted sum of each customer's activity counts."""
    return engagement_features(spark, source_dir).select("customer_id", "engagement_index")


def purchase_intensity_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted count of cart abandonments, product reviews and page visits."""
    return engagement_features(spark, source_dir).select("customer_id", "purchase_intensity")


def engagement_index_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    """0-100 engagement index for every profile."""
    return shared_model(spark, source_dir).engagement_composite


def purchase_intensity_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    """0-100 purchase intensity for every profile."""
    return shared_model(spark, source_dir).purchase_composite
