"""Jobs building the unified customer matrices and the distribution reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.functions import exact_mean, round_half_even
from clientlens.operators import features, statistics
from clientlens.plans.model import CustomerModel, shared_model

# Profile metrics capped at their 99th percentile before plotting.
CAPPED_METRICS = [
    "total_revenue",
    "total_orders",
    "avg_order_value",
    "order_frequency",
    "return_rate",
    "days_since_last_order",
    "estimated_clv",
    "engagement_index",
    "purchase_intensity",
]


def unified_features_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every profile with signed transaction, weighted engagement, activity-count, category-share and CLV features."""
    return shared_model(spark, source_dir).unified_basic


def unified_features_extended(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every profile with gross transaction and extended engagement features, activity counts, shares, favourite category, CLV tier, encodings and indices."""
    return shared_model(spark, source_dir).unified_extended


def label_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer codes in binary text order for five categorical profile columns."""
    m = shared_model(spark, source_dir)
    base = m.sources.profiles.select(
        "customer_id", "age_group", "gender", "acquisition_channel", "loyalty_tier"
    ).join(m.favorite, "customer_id", "left")
    coded = features.label_encode(base, features.ENCODED_COLUMNS)
    return coded.select("customer_id", *[f"{c}_encoded" for c in features.ENCODED_COLUMNS])


def log_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20-feature clustering vector per profile, skewed money features logged."""
    return shared_model(spark, source_dir).feature_rows


def standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population z-scores of the 20 clustering features per profile."""
    return shared_model(spark, source_dir).scaled


def capped_metrics(m: CustomerModel) -> DataFrame:
    return statistics.winsorize(m.profile_metrics.select("customer_id", *CAPPED_METRICS), CAPPED_METRICS, 0.99)


def winsorize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nine profile metrics capped at their exact 99th percentile."""
    return capped_metrics(shared_model(spark, source_dir))


def feature_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifty equal-width bins and the median of each capped metric."""
    return statistics.histograms(capped_metrics(shared_model(spark, source_dir)), CAPPED_METRICS, 50)


def feature_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of each pair of the 20 raw clustering features (lower triangle)."""
    m = shared_model(spark, source_dir)
    raw = m.profile_metrics.select(
        *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for n in features.FEATURE_NAMES]
    )
    return statistics.correlations(raw, features.FEATURE_NAMES)


def grouped_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles and whiskers of CLV by age group and tier, and engagement by tier."""
    m = shared_model(spark, source_dir)
    pm = m.profile_metrics
    views = [("estimated_clv", "age_group"), ("estimated_clv", "loyalty_tier"), ("engagement_index", "loyalty_tier")]
    entries = F.array(
        *[
            F.struct(
                F.lit(metric).alias("metric"),
                F.lit(grouping).alias("grouping"),
                F.col(grouping).alias("group_value"),
                F.col(metric).cast("double").alias("value"),
            )
            for metric, grouping in views
        ]
    )
    long = pm.select(F.explode(entries).alias("_v")).select("_v.*").where(F.col("group_value").isNotNull())
    return statistics.box_stats(long, ["metric", "grouping", "group_value"]).select(
        "metric", "grouping", "group_value", "customers", "q1", "median", "q3", "whisker_low", "whisker_high"
    )


def revenue_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean customer revenue per acquisition channel over all profiles, ascending."""
    m = shared_model(spark, source_dir)
    per = m.sources.profiles.select("customer_id", "acquisition_channel").join(
        m.rollup_extended.select("customer_id", "total_revenue"), "customer_id", "left"
    )
    out = (
        per.where(F.col("acquisition_channel").isNotNull())
        .groupBy("acquisition_channel")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            round_half_even(exact_mean(F.coalesce("total_revenue", F.lit(0.0)), 2), 2).alias("avg_revenue"),
        )
    )
    return out.orderBy("avg_revenue", "acquisition_channel")


def sample_customers(spark: SparkSession, source_dir: str, size: int = 800, seed: int = 42) -> DataFrame:
    """min(size, n) distinct profiles drawn reproducibly from the seed."""
    profiles = shared_model(spark, source_dir).sources.profiles.select("customer_id")
    return statistics.sample_rows(profiles, "customer_id", size, seed)
