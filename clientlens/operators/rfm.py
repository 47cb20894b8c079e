"""Recency-frequency-monetary (RFM) scoring and rule-based segments.

Recency is scored on interpolated value quintiles (ties share a score, most
recent scores 5); frequency and monetary are scored on a unique rank so ties
split by customer id. Segment rules are ordered (condition, name) pairs; the
first match wins, and callers may pass their own rules.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.operators.ranking import bin_by_edges, quantiles_from_ranks, rank_table, scores_from_ranks

Rule = tuple[Callable[[Column, Column, Column], Column] | None, str]

# Seven segment rules, first match wins; None marks the fallback.
SEVEN_RULES: list[Rule] = [
    (lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4), "VIP Loyalists"),
    (lambda r, f, m: (r >= 4) & (f >= 3), "Active Regulars"),
    (lambda r, f, m: (r >= 4) & (f <= 2), "Promising Newcomers"),
    (lambda r, f, m: (r <= 2) & (f >= 4), "At-Risk High Value"),
    (lambda r, f, m: (r <= 2) & (m >= 4), "Big Spenders Fading"),
    (lambda r, f, m: (r <= 2) & (f <= 2), "Hibernating"),
    (None, "Needs Nurturing"),
]

# Nine segment rules, first match wins; None marks the fallback.
NINE_RULES: list[Rule] = [
    (lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4), "VIP / Loyalists"),
    (lambda r, f, m: (r >= 4) & (f >= 3) & (m >= 3), "Potential Loyalists"),
    (lambda r, f, m: (r >= 4) & (f <= 2), "Recent Converts"),
    (lambda r, f, m: (r >= 3) & (m >= 4), "Big Spenders"),
    (lambda r, f, m: (r <= 2) & (f >= 4), "At-Risk Loyalists"),
    (lambda r, f, m: (r <= 2) & (f >= 3) & (m >= 3), "Need Attention"),
    (lambda r, f, m: (r == 1) & (f == 1), "Hibernating"),
    (lambda r, f, m: (r <= 2) & (f <= 2), "About to Sleep"),
    (None, "Promising"),
]


def segment_expression(r: Column, f: Column, m: Column, rules: Sequence[Rule]) -> Column:
    expr = None
    fallback = None
    for cond, name in rules:
        if cond is None:
            fallback = name
            continue
        expr = F.when(cond(r, f, m), F.lit(name)) if expr is None else expr.when(cond(r, f, m), F.lit(name))
    if expr is None:
        return F.lit(fallback)
    return expr.otherwise(F.lit(fallback))


def rfm_score(
    customers: DataFrame,
    recency: str = "Recency",
    frequency: str = "Frequency",
    monetary: str = "Monetary",
    score_names: tuple[str, str, str] = ("R_Score", "F_Score", "M_Score"),
    rules: Sequence[Rule] = SEVEN_RULES,
    q: int = 5,
    id_col: str = "customer_id",
) -> DataFrame:
    """Score prepared (id, Recency, Frequency, Monetary) rows and attach the segment."""
    r_name, f_name, m_name = score_names
    ranked = rank_table(customers, id_col, [recency, frequency, monetary])
    edges = quantiles_from_ranks(ranked, recency, [i / q for i in range(1, q)])
    with_r = customers.withColumn(r_name, (F.lit(q + 1) - bin_by_edges(F.col(recency), edges)).cast("int"))
    ranks = scores_from_ranks(ranked, id_col, {frequency: f_name, monetary: m_name}, q)
    scored = with_r.join(ranks, id_col, "left")
    r, f, m = F.col(r_name), F.col(f_name), F.col(m_name)
    return scored.withColumn("RFM_Score", (r + f + m).cast("int")).withColumn(
        "RFM_Segment", segment_expression(r, f, m, rules)
    )


def rfm_segments_seven(customers: DataFrame, rules: Sequence[Rule] = SEVEN_RULES) -> DataFrame:
    """Seven-rule RFM over per-profile rollups (zero-filled): frequency >= 1, monetary >= 0.01."""
    prepared = customers.select(
        "customer_id",
        F.col("days_since_last_order").cast("int").alias("Recency"),
        F.greatest(F.col("total_orders"), F.lit(1)).cast("bigint").alias("Frequency"),
        F.greatest(F.col("total_revenue").cast("double"), F.lit(0.01)).alias("Monetary"),
    )
    return rfm_score(prepared, rules=rules).select(
        "customer_id", "Recency", "Frequency", "Monetary", "R_Score", "F_Score", "M_Score", "RFM_Score", "RFM_Segment"
    )


def rfm_segments_nine(customers: DataFrame, rules: Sequence[Rule] = NINE_RULES) -> DataFrame:
    """Nine-rule RFM: a recency of 0 becomes the largest recency; frequency >= 1."""
    max_recency = customers.agg(F.max("days_since_last_order")).first()[0]
    rec = F.col("days_since_last_order").cast("int")
    prepared = customers.select(
        "customer_id",
        F.when(rec == 0, F.lit(max_recency)).otherwise(rec).cast("int").alias("Recency"),
        F.greatest(F.col("total_orders"), F.lit(1)).cast("bigint").alias("Frequency"),
        F.col("total_revenue").cast("double").alias("Monetary"),
    )
    return rfm_score(prepared, score_names=("R", "F", "M"), rules=rules).select(
        "customer_id", "Recency", "Frequency", "Monetary", "R", "F", "M", "RFM_Score", "RFM_Segment"
    )
