"""Crediting orders to the marketing contacts that came before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.operators.asof import latest_before
from clientlens.operators.engagement import distinct_activities

#: The channel of each activity that reaches a customer; others are no contacts.
CONTACT_CHANNELS = {
    "email opened": "Email",
    "email clicked": "Email",
    "sms delivered": "SMS",
    "sms clicked": "SMS",
    "push notification opened": "Push",
}


def contacts(activities: DataFrame) -> DataFrame:
    """The activities by email, SMS or push: customer_id, activity_id, activity_ts, contact_channel, campaign."""
    found = distinct_activities(activities, ["customer_id", "activity_type", "activity_ts", "campaign"])
    channels = F.create_map(*[F.lit(x) for pair in CONTACT_CHANNELS.items() for x in pair])
    found = found.withColumn("contact_channel", F.element_at(channels, F.lower(F.trim("activity_type"))))
    return found.where(F.col("contact_channel").isNotNull()).drop("activity_type")


def credited_orders(priced: DataFrame, activities: DataFrame) -> DataFrame:
    """Every order with the contact_channel and campaign of its customer's last contact until then, both null if there was none."""
    zero = F.lit(0).cast("decimal(18,2)")
    orders = priced.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_id").agg(
        F.min("order_ts").alias("at"), F.coalesce(F.sum("line_total"), zero).alias("revenue")
    )
    made = contacts(activities).withColumnRenamed("activity_ts", "at")
    contact = F.struct("contact_channel", "campaign")
    found = latest_before(orders, made, "customer_id", "at", contact, tie="activity_id")
    return found.select("customer_id", "order_id", "at", "revenue", "event.contact_channel", "event.campaign")


def attribution_report(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """Orders, customers and revenue per RFM segment, contact channel and campaign, of the customers in ``segments``."""
    per_customer = orders.groupBy("customer_id", "contact_channel", "campaign").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    placed = per_customer.join(segments.select("customer_id", "RFM_Segment"), "customer_id")
    return placed.groupBy("RFM_Segment", "contact_channel", "campaign").agg(
        F.sum("orders").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
    )
