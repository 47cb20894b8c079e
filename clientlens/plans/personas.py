"""Persona jobs: cluster naming, profiles, comparisons and campaign plans.

The clusters are those of ``kmeans_assign`` (nearest of five given centres),
which stands in for a fitted K-Means model so the results are reproducible.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.functions import exact_sum
from clientlens.operators import personas, statistics
from clientlens.plans.model import CustomerModel
from clientlens.plans.models import shared_run


class PersonaRun:
    def __init__(self, spark: SparkSession, source_dir: str, labels: DataFrame | None = None):
        self.run = shared_run(spark, source_dir)
        self.m: CustomerModel = self.run.m
        self._labels = labels

    @cached_property
    def labels(self) -> DataFrame:
        if self._labels is not None:
            return self._labels
        from clientlens.operators import kmeans

        centres = self.run.lowest_id_centres(5)
        return kmeans.assign(self.run.points, "scaled", centres, label="kmeans_cluster").select(
            "customer_id", "kmeans_cluster"
        )

    @cached_property
    def personas(self) -> DataFrame:
        out = personas.assign_personas(
            self.labels, self.m.profile_metrics.select("customer_id", "estimated_clv"), self.m.sources.persona_names
        )
        return out.persist()

    @cached_property
    def metrics(self) -> DataFrame:
        return self.personas.join(self.m.profile_metrics, "customer_id")


def assign_personas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters ranked by mean CLV and named from the persona list (Segment i past its end)."""
    return PersonaRun(spark, source_dir).personas


def cluster_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, share, revenue, revenue share and thirteen metric means per cluster."""
    r = PersonaRun(spark, source_dir)
    return personas.cluster_profile(r.labels.join(r.m.profile_metrics, "customer_id"))


def persona_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, median and count of ten metrics per persona."""
    return personas.persona_profile(PersonaRun(spark, source_dir).metrics)


def persona_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, mean revenue, CLV and engagement per persona."""
    return personas.persona_summary(PersonaRun(spark, source_dir).metrics)


def persona_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persona shares within each age group and each acquisition channel."""
    r = PersonaRun(spark, source_dir)
    return personas.persona_crosstab(r.metrics, ["age_group", "acquisition_channel"])


def persona_radar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persona means of five metrics, min-max scaled across personas."""
    return personas.persona_radar(PersonaRun(spark, source_dir).metrics)


def persona_playbook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's campaign actions from the playbook, or a fallback note."""
    r = PersonaRun(spark, source_dir)
    return personas.persona_playbook(r.personas, r.m.sources.playbooks)


def campaign_audiences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audience size and actions per planned persona that has customers."""
    r = PersonaRun(spark, source_dir)
    return personas.campaign_audiences(r.personas, r.m.sources.playbooks)


def top_persona(spark: SparkSession, source_dir: str) -> DataFrame:
    """The persona holding the most revenue (ties to the smallest name)."""
    r = PersonaRun(spark, source_dir)
    per = r.metrics.groupBy("persona").agg(exact_sum("total_revenue", 2).alias("revenue"))
    return per.orderBy(F.col("revenue").desc(), F.col("persona")).limit(1)


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers segmented, number of personas and total revenue."""
    r = PersonaRun(spark, source_dir)
    return r.metrics.agg(
        F.count(F.lit(1)).alias("customers"),
        F.countDistinct("persona").alias("personas"),
        F.coalesce(exact_sum("total_revenue", 2), F.lit(0.0)).alias("total_revenue"),
    )


def persona_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, revenue and percent of all revenue per persona, smallest revenue first."""
    metrics = PersonaRun(spark, source_dir).metrics
    per = metrics.groupBy("persona").agg(
        F.count(F.lit(1)).alias("customers"), exact_sum("total_revenue", 2).alias("revenue")
    )
    return statistics.share_of_total(per, "revenue", "revenue_pct").orderBy("revenue", "persona")


def order_frequency_by_cluster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles and whiskers of monthly order frequency per customer cluster."""
    r = PersonaRun(spark, source_dir)
    frequency = r.m.profile_metrics.select("customer_id", F.col("order_frequency").alias("value"))
    return statistics.box_stats(r.labels.join(frequency, "customer_id"), ["kmeans_cluster"])
