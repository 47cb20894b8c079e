"""Jobs that load exports into tables, merge the change feed and run the streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientlens.sources import changes, ingest
from clientlens.streaming import engagement, revenue, rollup


def ingest_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order-line table with each line once; re-running adds nothing."""
    return ingest.ingest_order_lines(spark, source_dir)


def ingest_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed activity table with each activity once; re-running adds nothing."""
    return ingest.ingest_activities(spark, source_dir)


def profile_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile table after applying the change feed (its newest version)."""
    return changes.profile_upsert(spark, source_dir)


def incremental_transaction_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer order totals maintained batch by batch from the order-line exports."""
    return rollup.incremental_transaction_rollup(spark, source_dir)


def activity_stream_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming per-customer engagement totals."""
    return engagement.activity_stream_engagement(spark, source_dir)


def daily_channel_revenue_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming revenue per order day and channel."""
    return revenue.daily_channel_revenue_stream(spark, source_dir)
