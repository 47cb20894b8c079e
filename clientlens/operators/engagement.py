"""Marketing engagement: activity counts, rollups and weighted indices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.functions import snapshot_literal, type_key, whole_days
from clientlens.operators.common import count_known, distinct_rows, few_values, small_distinct_values

ACTIVITY_KEY = ["activity_id"]

# Engagement-index weight of each normalised activity type; unlisted types weigh 0.
ENGAGEMENT_WEIGHTS = {
    "email_opened_count": 1,
    "email_clicked_count": 3,
    "email_bounced_count": -2,
    "sms_delivered_count": 1,
    "sms_clicked_count": 3,
    "push_notification_opened_count": 2,
    "web_page_visited_count": 2,
    "cart_abandoned_count": 4,
    "product_reviewed_count": 5,
    "referral_sent_count": 5,
}

# Purchase-intensity weight of each normalised activity type; unlisted types weigh 0.
PURCHASE_WEIGHTS = {
    "cart_abandoned_count": 3,
    "product_reviewed_count": 4,
    "web_page_visited_count": 1,
}


def distinct_activities(activities: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per activity_id (exported copies are identical), known customers only."""
    return distinct_rows(activities, ACTIVITY_KEY, columns).where(F.col("customer_id").isNotNull())


def activity_counts(activities: DataFrame) -> DataFrame:
    """Events per (customer_id, type_key) for non-null types."""
    acts = distinct_activities(activities, ["customer_id", "activity_type"])
    return (
        acts.where(F.col("activity_type").isNotNull())
        .select("customer_id", type_key("activity_type").alias("type_key"))
        .groupBy("customer_id", "type_key")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def _weighted(weights: dict[str, int]):
    lookup = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(lookup, type_key("activity_type")), F.lit(0))


def weighted_index(activities_distinct: DataFrame, weights: dict[str, int]):
    """Aggregate expression: sum of per-activity weights (bigint, 0 when none weigh)."""
    return F.coalesce(F.sum(_weighted(weights)), F.lit(0)).cast("bigint")


def engagement_rollup_basic(activities: DataFrame, snapshot=None) -> DataFrame:
    s = snapshot_literal(snapshot)
    acts = distinct_activities(activities, ["customer_id", "activity_ts", "lead_score"])
    agg = acts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_activities"),
        F.max("activity_ts").alias("last_activity_date"),
        F.avg("lead_score").alias("avg_lead_score"),
    )
    return agg.withColumn("days_since_last_activity", whole_days("last_activity_date", s))


def engagement_features(
    activities: DataFrame,
    snapshot=None,
    engagement_weights: dict[str, int] | None = None,
    purchase_weights: dict[str, int] | None = None,
) -> DataFrame:
    """Engagement table: rollup plus weighted engagement index and purchase intensity.

    One aggregation pass computes everything; the weights are parameters.
    """
    s = snapshot_literal(snapshot)
    ew = ENGAGEMENT_WEIGHTS if engagement_weights is None else engagement_weights
    pw = PURCHASE_WEIGHTS if purchase_weights is None else purchase_weights
    acts = distinct_activities(activities, ["customer_id", "activity_ts", "lead_score", "activity_type"])
    agg = acts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_activities"),
        F.max("activity_ts").alias("last_activity_date"),
        F.avg("lead_score").alias("avg_lead_score"),
        weighted_index(acts, ew).alias("engagement_index"),
        weighted_index(acts, pw).alias("purchase_intensity"),
    )
    return agg.select(
        "customer_id",
        "total_activities",
        "last_activity_date",
        "avg_lead_score",
        whole_days("last_activity_date", s).alias("days_since_last_activity"),
        "engagement_index",
        "purchase_intensity",
    )


def _modal_value(column: str, known: list | None):
    """Aggregate expression: the most frequent value, ties to the smallest.

    ``known`` lists all values; each then has a counter, which spares a table of them per customer.
    """
    if known is None:
        return F.mode(column, True)
    if not known:
        return F.max(column)
    counts = F.array(*[F.count_if(F.col(column) == v) for v in known])
    most = F.array_max(counts)
    return F.when(most > 0, F.element_at(F.array(*map(F.lit, known)), F.array_position(counts, most).cast("int")))


def engagement_rollup_extended(activities: DataFrame, snapshot=None) -> DataFrame:
    """Extended engagement rollup; primary_device is the modal device, ties to the smallest."""
    s = snapshot_literal(snapshot)
    acts = distinct_activities(
        activities,
        ["customer_id", "activity_type", "activity_ts", "campaign", "device", "engagement_score"],
    )
    campaigns = few_values(activities, "campaign")
    agg = acts.groupBy("customer_id").agg(
        F.count("activity_type").alias("total_engagements"),
        F.avg("engagement_score").alias("avg_engagement_score"),
        F.max("engagement_score").alias("max_engagement_score"),
        (F.countDistinct("campaign") if campaigns is None else count_known("campaign", campaigns)).alias("unique_campaigns"),
        F.min("activity_ts").alias("first_engagement_date"),
        F.max("activity_ts").alias("last_engagement_date"),
        _modal_value("device", few_values(activities, "device", limit=16)).alias("primary_device"),
        (F.count_if(F.col("device") == "Mobile") * F.lit(100.0) / F.count(F.lit(1))).alias("mobile_pct"),
    )
    return agg.select(
        "customer_id",
        "total_engagements",
        "avg_engagement_score",
        "max_engagement_score",
        "unique_campaigns",
        "first_engagement_date",
        "last_engagement_date",
        "primary_device",
        "mobile_pct",
        whole_days("last_engagement_date", s).alias("days_since_last_engagement"),
        whole_days("first_engagement_date", "last_engagement_date").alias("engagement_span_days"),
    )


def activity_count_columns(activities: DataFrame, type_keys: list[str] | None = None) -> DataFrame:
    """Wide counts, one ``<type>_count`` column per type, 0 when absent."""
    counts = activity_counts(activities)
    if type_keys is None:
        type_keys = small_distinct_values(counts, "type_key", limit=1_000)
    wide = counts.groupBy("customer_id").pivot("type_key", type_keys).agg(F.first("events"))
    return wide.select(
        "customer_id", *[F.coalesce(F.col(f"`{k}`"), F.lit(0)).cast("bigint").alias(k) for k in type_keys]
    )
