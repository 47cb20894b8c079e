"""Jobs estimating customer lifetime value and summarising it."""

from __future__ import annotations

import os
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.operators import repurchase, statistics, value
from clientlens.plans.model import shared_model
from clientlens.session import stable
from clientlens.sources.outputs import output_dir, write_table


def clv_frequency_scaled(spark: SparkSession, source_dir: str) -> DataFrame:
    """CLV at a fixed 65% margin with a lifetime growing with order frequency."""
    return shared_model(spark, source_dir).clv_scaled


def clv_median_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """CLV at each customer's own margin, 24 or 12 months by the median of monthly orders."""
    return shared_model(spark, source_dir).clv_split


def clv_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchasers in five tiers by exact CLV quintiles."""
    return shared_model(spark, source_dir).clv_tiers


def clv_tiers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchasers in five tiers by approximate CLV quintiles (bounded rank error)."""
    return value.clv_tiers(shared_model(spark, source_dir).clv_split, approximate=True)


def describe_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of CLV, rounded to cents."""
    clv = shared_model(spark, source_dir).clv_split.where(F.col("estimated_clv").isNotNull())
    return statistics.describe(clv, ["estimated_clv"], digits=2).select(
        "statistic", F.col("estimated_clv").alias("value")
    )


def clv_tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, mean and total CLV per tier."""
    return value.clv_tier_summary(shared_model(spark, source_dir).clv_tiers)


def probabilistic_clv(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every buyer's expected orders, spend and lifetime value for the next year, from models of repeat buying.

    The fitted parameters of both models are kept as a small table (model,
    parameter, value) under the output folder.
    """
    m = shared_model(spark, source_dir)
    histories = stable(repurchase.purchase_histories(m.gross_lines, m.snapshot))
    purchasing, spending = repurchase.fit_purchasing(histories), repurchase.fit_spending(histories)
    fitted = [
        (name, parameter, value)
        for name, model in (("purchasing", purchasing), ("spending", spending))
        for parameter, value in asdict(model).items()
    ]
    target = out_dir or output_dir(spark, "probabilistic_clv")
    parameters = spark.createDataFrame(fitted, "model string, parameter string, value double")
    write_table(parameters, os.path.join(target, "parameters"))
    return repurchase.lifetime_value(histories, purchasing, spending)
