"""RFM jobs: scores, segments and segment reports."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientlens.functions import exact_mean, exact_sum, round_half_even
from clientlens.operators import attribution, migration, ranking, statistics
from clientlens.operators.evaluation import agreement_values
from clientlens.plans.model import shared_model
from clientlens.sources.outputs import output_dir, write_table

#: Dates between which customers are followed.
QUARTER_ENDS = ["2024-03-31", "2024-06-30", "2024-09-30", "2024-12-31"]


def quantile_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency scored 5 (most recent) to 1 on interpolated value quintiles."""
    rollup = shared_model(spark, source_dir).rollup_basic.select("customer_id", "days_since_last_order")
    return ranking.quantile_score(rollup, "days_since_last_order", q=5, reverse=True, out_col="R_Score")


def rank_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts scored 1-5 by unique rank, ties split by customer id."""
    rollup = shared_model(spark, source_dir).rollup_basic.select("customer_id", "total_orders")
    scores = ranking.rank_scores(rollup, "customer_id", {"total_orders": "F_Score"})
    return rollup.join(scores, "customer_id")


def rfm_segments_7(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-rule RFM for every profile."""
    return shared_model(spark, source_dir).rfm_seven


def rfm_segments_9(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nine-rule RFM for every profile."""
    return shared_model(spark, source_dir).rfm_nine


def segment_revenue(rfm_rows: DataFrame, revenue: DataFrame) -> DataFrame:
    """Customers and revenue per segment, with the revenue share (2 decimals)."""
    joined = rfm_rows.select("customer_id", "RFM_Segment").join(revenue, "customer_id", "left")
    per_segment = joined.groupBy("RFM_Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_even(F.coalesce(exact_sum("total_revenue", 2), F.lit(0.0)), 2).alias("revenue"),
    )
    return statistics.share_of_total(per_segment, "revenue", "revenue_pct", digits=2)


def rfm_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per nine-rule segment: customers, mean R/F/M and percent of customers, richest first."""
    m = shared_model(spark, source_dir)
    rows = m.rfm_nine
    total = F.sum("customers").over(Window.partitionBy(F.lit(0)))
    out = rows.groupBy("RFM_Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_even(F.avg("Recency"), 1).alias("avg_recency"),
        round_half_even(F.avg("Frequency"), 1).alias("avg_frequency"),
        round_half_even(exact_mean("Monetary", 2), 1).alias("avg_monetary"),
    )
    out = out.withColumn("pct", round_half_even(F.col("customers") * F.lit(100.0) / total, 1))
    return out.orderBy(F.col("avg_monetary").desc(), "RFM_Segment")


def segment_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nine-rule segment counts and percentages, largest first."""
    rows = shared_model(spark, source_dir).rfm_nine
    out = rows.groupBy("RFM_Segment").agg(F.count(F.lit(1)).alias("customers"))
    out = statistics.share_of_total(out, "customers", "pct", digits=1)
    return out.orderBy(F.col("customers").desc(), "RFM_Segment")


def segment_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and percent of total revenue per nine-rule segment."""
    rows = shared_model(spark, source_dir).rfm_nine
    out = rows.groupBy("RFM_Segment").agg(F.sum("Monetary").alias("revenue"))
    out = statistics.share_of_total(out, "revenue", "revenue_pct")
    return out.orderBy("revenue", "RFM_Segment")


def rfm_variant_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crosstab of seven-rule against nine-rule segments, with their ARI and NMI."""
    m = shared_model(spark, source_dir)
    pairs = m.rfm_seven.select("customer_id", F.col("RFM_Segment").alias("segment_7")).join(
        m.rfm_nine.select("customer_id", F.col("RFM_Segment").alias("segment_9")), "customer_id"
    )
    table = pairs.groupBy("segment_7", "segment_9").agg(F.count(F.lit(1)).alias("customers"))
    table = table.persist()
    ari, nmi = agreement_values(table, "segment_7", "segment_9", "customers")
    return table.select(
        "segment_7",
        "segment_9",
        "customers",
        F.lit(ari).cast("double").alias("adjusted_rand"),
        F.lit(nmi).cast("double").alias("normalized_mutual_info"),
    )


def segment_migration(
    spark: SparkSession, source_dir: str, dates: Sequence[str] = QUARTER_ENDS, out_dir: str | None = None
) -> DataFrame:
    """How many customers moved from which nine-rule segment to which, between consecutive dates.

    Every customer's segment at each date is kept as a table under the output folder.
    """
    m = shared_model(spark, source_dir)
    target = os.path.join(out_dir or output_dir(spark, "segment_migration"), "segments")
    write_table(migration.segments_at(m.sources.profiles, m.gross_lines, dates), target)
    return migration.migration_report(spark.read.parquet(target), dates)


def campaign_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers and revenue per segment, channel and campaign, each order credited to the last contact before it."""
    m = shared_model(spark, source_dir)
    orders = attribution.credited_orders(m.gross_lines, m.sources.activities)
    return attribution.attribution_report(orders, m.rfm_nine)
