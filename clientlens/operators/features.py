"""Per-profile feature matrices: unified tables, encodings, log features and scaling.

Every per-customer table is keyed by customer_id and has one row per key, so
the left joins from profiles are one-to-one and skew-free: the busiest account
is one row here, whatever its share of the raw facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions import clip, round_half_even

# The 20 clustering features in order; the names marked log are ln(1 + x) transformed.
CLUSTER_FEATURES = [
    ("total_orders", False),
    ("total_revenue", True),
    ("avg_order_value", True),
    ("order_frequency", False),
    ("unique_products", False),
    ("return_rate", False),
    ("days_since_last_order", False),
    ("total_engagements", False),
    ("avg_engagement_score", False),
    ("engagement_index", False),
    ("days_since_last_engagement", False),
    ("unique_campaigns", False),
    ("mobile_pct", False),
    ("estimated_clv", True),
    ("purchase_intensity", False),
    ("monthly_revenue", True),
    ("profit_margin", False),
    ("avg_discount", False),
    ("unique_categories", False),
    ("unique_channels", False),
]
FEATURE_NAMES = [name for name, _ in CLUSTER_FEATURES]

# Columns label-encoded for the extended unified matrix.
ENCODED_COLUMNS = ["age_group", "gender", "acquisition_channel", "loyalty_tier", "favorite_category"]


def left_join_all(base: DataFrame, tables: Sequence[DataFrame], key: str = "customer_id") -> DataFrame:
    out = base
    for t in tables:
        out = out.join(t, key, "left")
    return out


def fill_numeric(df: DataFrame, exclude: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Numeric NULLs become 0 (customers with no history); dates and text stay NULL."""
    from pyspark.sql import types as T

    cols = {}
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.NumericType):
            cols[f.name] = F.coalesce(F.col(f"`{f.name}`"), F.lit(0).cast(f.dataType))
    return df.withColumns(cols) if cols else df


def engagement_index_composite(profiles: DataFrame, engagement: DataFrame) -> DataFrame:
    """0-100 blend of mean score, event volume, recency and campaign reach, every profile."""
    e = profiles.select("customer_id").join(
        engagement.select(
            "customer_id",
            "avg_engagement_score",
            "total_engagements",
            "days_since_last_engagement",
            "unique_campaigns",
        ),
        "customer_id",
        "left",
    )
    return e.select("customer_id", engagement_index_expression().alias("engagement_index"))


def engagement_index_expression() -> Column:
    s = F.coalesce(F.col("avg_engagement_score").cast("double"), F.lit(0.0))
    n = F.coalesce(F.col("total_engagements").cast("double"), F.lit(0.0))
    d = F.coalesce(F.col("days_since_last_engagement").cast("double"), F.lit(0.0))
    c = F.coalesce(F.col("unique_campaigns").cast("double"), F.lit(0.0))
    raw = (
        s * F.lit(0.3)
        + F.log1p(n) * F.lit(10.0) * F.lit(0.3)
        + clip(F.lit(100.0) - d, 0.0, 100.0) * F.lit(0.2)
        + c * F.lit(5.0) * F.lit(0.2)
    )
    return round_half_even(clip(raw, 0.0, 100.0), 2)


def purchase_intensity_expression() -> Column:
    r = F.coalesce(F.col("total_revenue").cast("double"), F.lit(0.0))
    f = F.coalesce(F.col("order_frequency").cast("double"), F.lit(0.0))
    u = F.coalesce(F.col("unique_products").cast("double"), F.lit(0.0))
    raw = F.log1p(r) * F.lit(5.0) * F.lit(0.4) + f * F.lit(30.0) * F.lit(0.3) + u * F.lit(5.0) * F.lit(0.3)
    return round_half_even(clip(raw, 0.0, 100.0), 2)


def purchase_intensity_composite(profiles: DataFrame, rollup: DataFrame) -> DataFrame:
    """0-100 blend of revenue, order frequency and product variety, every profile."""
    t = profiles.select("customer_id").join(
        rollup.select("customer_id", "total_revenue", "order_frequency", "unique_products"),
        "customer_id",
        "left",
    )
    return t.select("customer_id", purchase_intensity_expression().alias("purchase_intensity"))


def label_encode(df: DataFrame, columns: Sequence[str], suffix: str = "_encoded") -> DataFrame:
    """Code each column's texts 0..m-1 in binary text order; NULL is coded as the text nan.

    One distinct pass builds every column's dictionary, which is ranked and
    joined; Spark ships the small ones to the tasks.
    """
    texts = {c: F.coalesce(F.col(c).cast("string"), F.lit("nan")) for c in columns}
    entries = F.array(*[F.struct(F.lit(c).alias("_c"), texts[c].alias("_t")) for c in columns])
    values = df.select(F.explode(entries).alias("_e")).select("_e._c", "_e._t").distinct()
    ranked = values.withColumn(
        "_code", (F.dense_rank().over(Window.partitionBy("_c").orderBy("_t")) - 1).cast("int")
    )
    out_df = df
    for c in columns:
        dictionary = ranked.where(F.col("_c") == c).select(F.col("_t").alias(f"_{c}_t"), F.col("_code").alias(f"{c}{suffix}"))
        out_df = out_df.join(dictionary, texts[c] == F.col(f"_{c}_t"), "left").drop(f"_{c}_t")
    return out_df


def feature_vector(df: DataFrame, logged: bool = True, features=CLUSTER_FEATURES) -> Column:
    """The clustering vector as array<double>, 0 for NULL; ln(1+x) on skewed money features.

    A logged value at or below -1 has no logarithm, and the job fails rather
    than emit NULL or NaN.
    """
    parts = []
    for name, is_log in features:
        x = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        if logged and is_log:
            x = F.when(
                x <= -1.0, F.raise_error(F.concat(F.lit(f"{name} <= -1 cannot be log-transformed: "), x.cast("string")))
            ).otherwise(F.log1p(x))
        parts.append(x)
    return F.array(*parts)


def standardize(df: DataFrame, col: str = "features", out_col: str = "scaled", dims: int | None = None) -> DataFrame:
    """Z-scores with the population deviation; a constant feature scales to 0.

    One aggregation computes every mean and deviation; the 2 x d numbers are
    inlined as literals, so scaling is a plain projection.
    """
    if dims is None:
        dims = len(FEATURE_NAMES)
    stats = df.agg(
        *[F.avg(F.col(col)[j]).alias(f"m{j}") for j in range(dims)],
        *[F.stddev_pop(F.col(col)[j]).alias(f"s{j}") for j in range(dims)],
    ).first()
    parts = []
    for j in range(dims):
        mu, sd = stats[f"m{j}"], stats[f"s{j}"]
        if sd is None or sd == 0.0 or mu is None:
            parts.append(F.lit(0.0))
        else:
            parts.append((F.col(col)[j] - F.lit(float(mu))) / F.lit(float(sd)))
    return df.withColumn(out_col, F.array(*parts))
