"""Declared schemas of the raw exports the analyses read."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampNTZType(),
)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PROFILES = _schema(
    ("customer_id", S),
    ("email", S),
    ("age_group", S),
    ("gender", S),
    ("city", S),
    ("region", S),
    ("acquisition_channel", S),
    ("preferred_channel", S),
    ("loyalty_tier", S),
    ("signup_date", TS),
    ("is_subscribed", B),
    ("has_app_installed", B),
    ("preferred_contact", S),
    ("updated_at", TS),
)

PRODUCTS = _schema(
    ("sku", S),
    ("product_name", S),
    ("category", S),
    ("list_price", D),
    ("unit_cogs", D),
    ("is_active", B),
)

ORDER_LINES = _schema(
    ("order_id", S),
    ("line_number", I),
    ("customer_id", S),
    ("order_ts", TS),
    ("sku", S),
    ("product_name", S),
    ("quantity", I),
    ("unit_price", D),
    ("discount_pct", D),
    ("is_return", B),
    ("channel", S),
    ("payment_method", S),
    ("exported_at", TS),
)

ACTIVITIES = _schema(
    ("activity_id", L),
    ("customer_id", S),
    ("activity_type", S),
    ("activity_ts", TS),
    ("campaign", S),
    ("device", S),
    ("engagement_score", I),
    ("lead_score", I),
    ("details", S),
    ("loaded_at", TS),
)

PROFILE_CHANGES = _schema(
    ("change_id", L),
    ("customer_id", S),
    ("changed_at", TS),
    ("op", S),
    ("email", S),
    ("city", S),
    ("loyalty_tier", S),
    ("is_subscribed", B),
    ("preferred_contact", S),
)

PLAYBOOKS = _schema(("persona", S), ("topic", S), ("action", S))

PERSONA_NAMES = _schema(("persona_rank", I), ("persona", S))

SCHEMAS = {
    "profiles": PROFILES,
    "products": PRODUCTS,
    "order_lines": ORDER_LINES,
    "activities": ACTIVITIES,
    "profile_changes": PROFILE_CHANGES,
    "playbooks": PLAYBOOKS,
    "persona_names": PERSONA_NAMES,
}

# Columns that identify one logical row; repeated rows share them.
ROW_KEYS = {
    "order_lines": ["order_id", "line_number"],
    "activities": ["activity_id"],
    "profile_changes": ["change_id"],
    "profiles": ["customer_id"],
    "products": ["sku"],
}
