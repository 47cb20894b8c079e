"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

The tables are registered as views under their export names (profiles,
products, order_lines, activities, profile_changes, playbooks,
persona_names). Tests run each statement and compare it with the Spark job of
the same name. The statements are built from shared common-table-expression
fragments; each fragment is named for what it computes.
"""

from __future__ import annotations

SNAPSHOT = "TIMESTAMP '2024-12-31 00:00:00'"


def r(x: str, digits: int) -> str:
    """Round a double half to even at ``digits`` decimals, as rint(x * 10^d) / 10^d."""
    scale = f"{10 ** digits}.0::DOUBLE"
    return f"(round_even(({x})::DOUBLE * {scale}, 0) / {scale})"


def days(start: str, end: str) -> str:
    """Whole days from start to end, floored."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0::DOUBLE) AS INTEGER)"


def esum(x: str, scale: int) -> str:
    """Exact sum of a double rounded to ``scale`` decimals (as DECIMAL), back to double."""
    return f"sum(({x})::DECIMAL(38,{scale}))::DOUBLE"


def emean(x: str, scale: int) -> str:
    return f"({esum(x, scale)} / count({x}))"


def type_key(c: str) -> str:
    return f"replace(lower(trim({c})), ' ', '_') || '_count'"


# Distinct order lines whose sku is in the catalog, with category and unit cost.
MATCHED_LINES = """
matched AS (
  SELECT l.order_id, l.line_number, l.customer_id, l.order_ts, l.sku, l.quantity, l.unit_price,
         l.discount_pct, l.is_return, l.channel, p.category AS product_category, p.unit_cogs AS cogs
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN products p ON l.sku = p.sku
)"""

_GROSS = "unit_price * quantity * (1.0::DOUBLE - discount_pct)"

# Signed line amounts: discounted revenue and margin, negated for returns.
SIGNED_LINES = f"""
signed AS (
  SELECT *,
    CAST((CASE WHEN is_return THEN -1.0::DOUBLE ELSE 1.0::DOUBLE END) * {r(_GROSS, 2)} AS DECIMAL(18,2)) AS line_total,
    CAST((CASE WHEN is_return THEN -1.0::DOUBLE ELSE 1.0::DOUBLE END)
         * {r("(unit_price - cogs) * quantity * (1.0::DOUBLE - discount_pct)", 2)} AS DECIMAL(18,2)) AS line_profit
  FROM matched
)"""

# Gross line amounts: returns stay positive; profit after full unit cost.
GROSS_LINES = f"""
gross AS (
  SELECT *, CAST({r(_GROSS, 2)} AS DECIMAL(18,2)) AS line_total,
         CAST({r(r(_GROSS, 2) + " - cogs * quantity", 2)} AS DECIMAL(18,2)) AS line_profit
  FROM matched
)"""

_COMMON_AGGS = """
    count(DISTINCT order_id) AS total_orders,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_items,
    CAST(coalesce(sum(line_total), 0) AS DOUBLE) AS total_revenue,
    CAST(coalesce(sum(line_profit), 0) AS DOUBLE) AS total_profit,
    CAST(sum(line_total) AS DOUBLE) / count(line_total) AS avg_order_value,
    avg(discount_pct) AS avg_discount,
    count(DISTINCT sku) AS unique_products,
    count(DISTINCT product_category) AS unique_categories,
    min(order_ts) AS first_order_date,
    max(order_ts) AS last_order_date"""

# Per-customer rollup over signed lines.
ROLLUP_BASIC = f"""
rb_agg AS (
  SELECT customer_id, {_COMMON_AGGS},
    count(*) FILTER (WHERE is_return) AS total_returns
  FROM signed WHERE customer_id IS NOT NULL GROUP BY customer_id
),
rollup_basic AS (
  SELECT customer_id, total_orders, total_items, total_revenue, total_profit, avg_order_value, avg_discount,
    unique_products, unique_categories, first_order_date, last_order_date, total_returns,
    total_returns::DOUBLE / total_orders AS return_rate,
    {days("last_order_date", SNAPSHOT)} AS days_since_last_order,
    {days("first_order_date", SNAPSHOT)} AS customer_tenure_days,
    CASE WHEN {days("first_order_date", SNAPSHOT)} > 0
         THEN total_orders::DOUBLE / ({days("first_order_date", SNAPSHOT)}::DOUBLE / 30.0::DOUBLE)
         ELSE 0.0::DOUBLE END AS order_frequency
  FROM rb_agg
)"""

_MONTHS = f"greatest({days('first_order_date', SNAPSHOT)}::DOUBLE / 30.0::DOUBLE, 1.0::DOUBLE)"

# Per-customer rollup over gross lines, with channels and rounded rates.
ROLLUP_EXTENDED = f"""
re_agg AS (
  SELECT customer_id, {_COMMON_AGGS},
    CAST(max(line_total) AS DOUBLE) AS max_order_value,
    avg(quantity) AS avg_items_per_order,
    count(DISTINCT channel) AS unique_channels,
    count(*) FILTER (WHERE is_return) AS return_count
  FROM gross WHERE customer_id IS NOT NULL GROUP BY customer_id
),
rollup_ext AS (
  SELECT customer_id, total_orders, total_items, total_revenue, total_profit, avg_order_value, max_order_value,
    avg_items_per_order, avg_discount, unique_products, unique_categories, unique_channels,
    first_order_date, last_order_date, return_count,
    {days("last_order_date", SNAPSHOT)} AS days_since_last_order,
    {days("first_order_date", SNAPSHOT)} AS customer_tenure_days,
    {r(f"total_orders / {_MONTHS}", 3)} AS order_frequency,
    {r("return_count::DOUBLE / total_orders * 100.0::DOUBLE", 2)} AS return_rate,
    {r("total_profit / greatest(total_revenue, 1.0::DOUBLE) * 100.0::DOUBLE", 2)} AS profit_margin,
    {r(f"total_revenue / greatest({days('first_order_date', SNAPSHOT)}::DOUBLE, 1.0::DOUBLE)", 4)} AS revenue_per_day
  FROM re_agg
)"""

# Distinct activities of known customers.
ACTIVITY_ROWS = """
acts AS (
  SELECT DISTINCT * FROM activities
),
known_acts AS (
  SELECT * FROM acts WHERE customer_id IS NOT NULL
)"""

_EW = {
    "email_opened_count": 1, "email_clicked_count": 3, "email_bounced_count": -2, "sms_delivered_count": 1,
    "sms_clicked_count": 3, "push_notification_opened_count": 2, "web_page_visited_count": 2,
    "cart_abandoned_count": 4, "product_reviewed_count": 5, "referral_sent_count": 5,
}
_PW = {"cart_abandoned_count": 3, "product_reviewed_count": 4, "web_page_visited_count": 1}


def _weight_case(weights: dict) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {v}" for k, v in weights.items())
    return f"CASE {type_key('activity_type')} {whens} ELSE 0 END"


# Engagement rollup with weighted indices.
ENGAGEMENT_BASIC = f"""
eng_basic AS (
  SELECT customer_id, count(*) AS total_activities, max(activity_ts) AS last_activity_date,
    avg(lead_score) AS avg_lead_score,
    {days("max(activity_ts)", SNAPSHOT)} AS days_since_last_activity,
    CAST(coalesce(sum({_weight_case(_EW)}), 0) AS BIGINT) AS engagement_index,
    CAST(coalesce(sum({_weight_case(_PW)}), 0) AS BIGINT) AS purchase_intensity
  FROM known_acts GROUP BY customer_id
)"""

# Extended engagement rollup (devices, campaigns, span).
ENGAGEMENT_EXTENDED = f"""
dev AS (
  SELECT customer_id, device, count(*) AS n FROM known_acts WHERE device IS NOT NULL GROUP BY customer_id, device
),
primary_dev AS (
  SELECT customer_id, arg_min(device, [(-n)::BIGINT]) AS primary_device FROM (
    SELECT customer_id, device, n, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, device) AS rn FROM dev
  ) WHERE rn = 1 GROUP BY customer_id
),
eng_ext AS (
  SELECT a.customer_id, count(activity_type) AS total_engagements, avg(engagement_score) AS avg_engagement_score,
    max(engagement_score) AS max_engagement_score, count(DISTINCT campaign) AS unique_campaigns,
    min(activity_ts) AS first_engagement_date, max(activity_ts) AS last_engagement_date,
    any_value(pd.primary_device) AS primary_device,
    (count(*) FILTER (WHERE device = 'Mobile'))::DOUBLE * 100.0::DOUBLE / count(*) AS mobile_pct,
    {days("max(activity_ts)", SNAPSHOT)} AS days_since_last_engagement,
    {days("min(activity_ts)", "max(activity_ts)")} AS engagement_span_days
  FROM known_acts a LEFT JOIN primary_dev pd ON a.customer_id = pd.customer_id
  GROUP BY a.customer_id
)"""


def with_(*fragments: str) -> str:
    return "WITH " + ",".join(fragments)


_LINES = with_(MATCHED_LINES, SIGNED_LINES)
_GLINES = with_(MATCHED_LINES, GROSS_LINES)
_RB = with_(MATCHED_LINES, SIGNED_LINES, ROLLUP_BASIC)
_RE = with_(MATCHED_LINES, GROSS_LINES, ROLLUP_EXTENDED)

ENRICH_ORDER_LINES = """
SELECT l.order_id, l.line_number, l.customer_id, l.order_ts, l.sku, l.quantity, l.unit_price, l.discount_pct,
       l.is_return, p.category AS product_category, p.list_price, p.unit_cogs AS cogs
FROM order_lines l JOIN products p ON l.sku = p.sku"""

LINE_AMOUNTS_SIGNED = _LINES + "\nSELECT order_id, line_number, customer_id, line_total, line_profit FROM signed"
LINE_AMOUNTS_GROSS = _GLINES + "\nSELECT order_id, line_number, customer_id, line_total, line_profit FROM gross"
TRANSACTION_ROLLUP_BASIC = _RB + "\nSELECT * FROM rollup_basic"
TRANSACTION_ROLLUP_EXTENDED = _RE + "\nSELECT * FROM rollup_ext"

# Spend per (customer, category) and shares of the customer's total over categories.
CATEGORY_SPEND = """
cat_spend AS (
  SELECT customer_id, product_category, CAST(coalesce(sum(line_total), 0) AS DOUBLE) AS spend
  FROM signed WHERE customer_id IS NOT NULL GROUP BY customer_id, product_category
),
cat_share AS (
  SELECT *, CASE WHEN product_category IS NULL THEN NULL
                 ELSE spend / nullif(sum(CASE WHEN product_category IS NOT NULL THEN spend END)
                                     OVER (PARTITION BY customer_id), 0.0::DOUBLE) END AS share
  FROM cat_spend
)"""

_SHARES = with_(MATCHED_LINES, SIGNED_LINES, CATEGORY_SPEND)
CATEGORY_SPEND_SHARE = _SHARES + """
SELECT customer_id, product_category AS category, spend, share FROM cat_share WHERE product_category IS NOT NULL"""
CATEGORY_DIVERSITY = _SHARES + """
SELECT customer_id,
  coalesce(-sum(CASE WHEN product_category IS NOT NULL AND share > 0 THEN share * log2(share) END), 0.0::DOUBLE)
    + 0.0::DOUBLE AS category_entropy
FROM cat_share GROUP BY customer_id"""

FAVORITE_CATEGORY = with_(MATCHED_LINES) + """
SELECT customer_id, product_category AS favorite_category FROM (
  SELECT customer_id, product_category,
         row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_category) AS rn
  FROM matched WHERE customer_id IS NOT NULL AND product_category IS NOT NULL
  GROUP BY customer_id, product_category
) WHERE rn = 1"""

ACTIVITY_COUNTS = with_(ACTIVITY_ROWS) + f"""
SELECT customer_id, {type_key('activity_type')} AS type_key, count(*) AS events
FROM known_acts WHERE activity_type IS NOT NULL GROUP BY 1, 2"""

ENGAGEMENT_ROLLUP_BASIC = with_(ACTIVITY_ROWS, ENGAGEMENT_BASIC) + """
SELECT customer_id, total_activities, last_activity_date, avg_lead_score, days_since_last_activity FROM eng_basic"""
ENGAGEMENT_FEATURES = with_(ACTIVITY_ROWS, ENGAGEMENT_BASIC) + "\nSELECT * FROM eng_basic"
ENGAGEMENT_INDEX_WEIGHTED = with_(ACTIVITY_ROWS, ENGAGEMENT_BASIC) + "\nSELECT customer_id, engagement_index FROM eng_basic"
PURCHASE_INTENSITY_WEIGHTED = with_(ACTIVITY_ROWS, ENGAGEMENT_BASIC) + "\nSELECT customer_id, purchase_intensity FROM eng_basic"
ENGAGEMENT_ROLLUP_EXTENDED = with_(ACTIVITY_ROWS, ENGAGEMENT_EXTENDED) + "\nSELECT * FROM eng_ext"


def _clip(x: str, lo: float, hi: float) -> str:
    return f"least(greatest({x}, {lo}::DOUBLE), {hi}::DOUBLE)"


_EI = (
    "coalesce(avg_engagement_score, 0)::DOUBLE * 0.3::DOUBLE"
    " + ln(1 + coalesce(total_engagements, 0)::DOUBLE) * 10.0::DOUBLE * 0.3::DOUBLE"
    f" + {_clip('100.0::DOUBLE - coalesce(days_since_last_engagement, 0)::DOUBLE', 0, 100)} * 0.2::DOUBLE"
    " + coalesce(unique_campaigns, 0)::DOUBLE * 5.0::DOUBLE * 0.2::DOUBLE"
)
_PI = (
    "ln(1 + coalesce(total_revenue, 0)::DOUBLE) * 5.0::DOUBLE * 0.4::DOUBLE"
    " + coalesce(order_frequency, 0)::DOUBLE * 30.0::DOUBLE * 0.3::DOUBLE"
    " + coalesce(unique_products, 0)::DOUBLE * 5.0::DOUBLE * 0.3::DOUBLE"
)

ENGAGEMENT_INDEX_COMPOSITE = with_(ACTIVITY_ROWS, ENGAGEMENT_EXTENDED) + f"""
SELECT p.customer_id, {r(_clip(_EI, 0, 100), 2)} AS engagement_index
FROM profiles p LEFT JOIN eng_ext e ON p.customer_id = e.customer_id"""

PURCHASE_INTENSITY_COMPOSITE = _RE + f"""
SELECT p.customer_id, {r(_clip(_PI, 0, 100), 2)} AS purchase_intensity
FROM profiles p LEFT JOIN rollup_ext t ON p.customer_id = t.customer_id"""

CLV_FREQUENCY_SCALED = _RB + f"""
, clv AS (
  SELECT customer_id,
    CASE WHEN customer_tenure_days > 30 THEN total_revenue / (customer_tenure_days::DOUBLE / 30.0::DOUBLE)
         ELSE total_revenue END AS monthly_revenue,
    least(60.0::DOUBLE, greatest(6.0::DOUBLE, 12.0::DOUBLE * (1.0::DOUBLE + order_frequency))) AS expected_lifetime_months
  FROM rollup_basic
)
SELECT customer_id, monthly_revenue, expected_lifetime_months,
  {r("monthly_revenue * expected_lifetime_months * 0.65::DOUBLE", 2)} AS estimated_clv
FROM clv"""

# CLV with the median split of monthly orders.
CLV_MEDIAN = f"""
clv_base AS (
  SELECT customer_id,
    total_revenue / greatest(customer_tenure_days::DOUBLE / 30.0::DOUBLE, 1.0::DOUBLE) AS monthly_revenue,
    total_orders / greatest(customer_tenure_days::DOUBLE / 30.0::DOUBLE, 1.0::DOUBLE) AS monthly_orders,
    profit_margin
  FROM rollup_ext
),
clv_n AS (
  SELECT customer_id, monthly_revenue, monthly_orders,
    CASE WHEN monthly_orders > (SELECT quantile_cont(monthly_orders, 0.5) FROM clv_base) THEN 24 ELSE 12 END
      AS expected_lifetime_months,
    profit_margin
  FROM clv_base
),
clv_m AS (
  SELECT customer_id, monthly_revenue, monthly_orders, expected_lifetime_months,
    {r("monthly_revenue * expected_lifetime_months * profit_margin / 100.0::DOUBLE", 2)} AS estimated_clv
  FROM clv_n
)"""

_CLV = with_(MATCHED_LINES, GROSS_LINES, ROLLUP_EXTENDED, CLV_MEDIAN)
CLV_MEDIAN_SPLIT = _CLV + "\nSELECT * FROM clv_m"

# Value quintile tiers of the median-split CLV.
CLV_TIER_ROWS = """
edges AS (
  SELECT quantile_cont(estimated_clv, [0.2, 0.4, 0.6, 0.8]) AS e FROM clv_m
),
tiers AS (
  SELECT customer_id, estimated_clv,
    1 + (CASE WHEN estimated_clv > e[1] THEN 1 ELSE 0 END) + (CASE WHEN estimated_clv > e[2] THEN 1 ELSE 0 END)
      + (CASE WHEN estimated_clv > e[3] THEN 1 ELSE 0 END) + (CASE WHEN estimated_clv > e[4] THEN 1 ELSE 0 END) AS clv_bin
  FROM clv_m, edges
)"""

_TIER_LABEL = "['Bottom 20%', 'Low', 'Mid', 'High', 'Top 20%'][clv_bin]"
CLV_TIERS = with_(MATCHED_LINES, GROSS_LINES, ROLLUP_EXTENDED, CLV_MEDIAN, CLV_TIER_ROWS) + f"""
SELECT customer_id, estimated_clv, clv_bin::INTEGER AS clv_bin, {_TIER_LABEL} AS clv_tier FROM tiers"""

CLV_TIER_SUMMARY = with_(MATCHED_LINES, GROSS_LINES, ROLLUP_EXTENDED, CLV_MEDIAN, CLV_TIER_ROWS) + f"""
SELECT t.label AS clv_tier, count(x.customer_id) AS customers, {r(emean("x.estimated_clv", 2), 0)} AS mean_clv,
       {r("coalesce(" + esum("x.estimated_clv", 2) + ", 0)", 0)} AS total_clv
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS b, unnest(['Bottom 20%', 'Low', 'Mid', 'High', 'Top 20%']) AS label) t
LEFT JOIN tiers x ON x.clv_bin = t.b
GROUP BY t.b, t.label ORDER BY t.b"""

DESCRIBE_METRICS = _CLV + f"""
, v AS (SELECT estimated_clv AS x FROM clv_m WHERE estimated_clv IS NOT NULL)
SELECT statistic, {r("value", 2)} AS value FROM (
  SELECT 'count' AS statistic, count(*)::DOUBLE AS value FROM v UNION ALL
  SELECT 'mean', {emean("x", 2)} FROM v UNION ALL
  SELECT 'std', stddev_samp(x) FROM v UNION ALL
  SELECT 'min', min(x) FROM v UNION ALL
  SELECT '25%', quantile_cont(x, 0.25) FROM v UNION ALL
  SELECT '50%', quantile_cont(x, 0.5) FROM v UNION ALL
  SELECT '75%', quantile_cont(x, 0.75) FROM v UNION ALL
  SELECT 'max', max(x) FROM v
)"""


def _bin_sql(value: str, edges: str) -> str:
    return "1 + " + " + ".join(f"(CASE WHEN {value} > {edges}[{i}] THEN 1 ELSE 0 END)" for i in range(1, 5))


def _rank_bin(rank: str, n: str) -> str:
    return f"CASE WHEN {n} <= 1 THEN 1 ELSE greatest(1, (({rank} - 1) * 5 + {n} - 2) // ({n} - 1)) END"


QUANTILE_SCORE = _RB + f"""
, e AS (SELECT quantile_cont(days_since_last_order, [0.2, 0.4, 0.6, 0.8]) AS q FROM rollup_basic)
SELECT customer_id, days_since_last_order, (6 - ({_bin_sql('days_since_last_order', 'q')}))::INTEGER AS R_Score
FROM rollup_basic, e"""

RANK_SCORE = _RB + f"""
, ranked AS (
  SELECT customer_id, total_orders, row_number() OVER (ORDER BY total_orders, customer_id) AS r, count(*) OVER () AS n
  FROM rollup_basic
)
SELECT customer_id, total_orders, ({_rank_bin('r', 'n')})::INTEGER AS F_Score FROM ranked"""


def _rfm(prepared: str, names: tuple[str, str, str], rules: list[tuple[str, str]], fallback: str) -> str:
    rn, fn, mn = names
    case = " ".join(f"WHEN {cond} THEN '{name}'" for cond, name in rules)
    return f"""
, prepared AS ({prepared}),
e AS (SELECT quantile_cont(Recency, [0.2, 0.4, 0.6, 0.8]) AS q FROM prepared),
ranked AS (
  SELECT p.*, row_number() OVER (ORDER BY Frequency, customer_id) AS rf,
         row_number() OVER (ORDER BY Monetary, customer_id) AS rm, count(*) OVER () AS n
  FROM prepared p
),
scored AS (
  SELECT customer_id, Recency, Frequency, Monetary,
    (6 - ({_bin_sql('Recency', 'q')}))::INTEGER AS r,
    ({_rank_bin('rf', 'n')})::INTEGER AS f,
    ({_rank_bin('rm', 'n')})::INTEGER AS m
  FROM ranked, e
)
SELECT customer_id, Recency, Frequency, Monetary, r AS {rn}, f AS {fn}, m AS {mn}, (r + f + m)::INTEGER AS RFM_Score,
  CASE {case} ELSE '{fallback}' END AS RFM_Segment
FROM scored"""


_RULES_7 = [
    ("r >= 4 AND f >= 4 AND m >= 4", "VIP Loyalists"),
    ("r >= 4 AND f >= 3", "Active Regulars"),
    ("r >= 4 AND f <= 2", "Promising Newcomers"),
    ("r <= 2 AND f >= 4", "At-Risk High Value"),
    ("r <= 2 AND m >= 4", "Big Spenders Fading"),
    ("r <= 2 AND f <= 2", "Hibernating"),
]
_RULES_9 = [
    ("r >= 4 AND f >= 4 AND m >= 4", "VIP / Loyalists"),
    ("r >= 4 AND f >= 3 AND m >= 3", "Potential Loyalists"),
    ("r >= 4 AND f <= 2", "Recent Converts"),
    ("r >= 3 AND m >= 4", "Big Spenders"),
    ("r <= 2 AND f >= 4", "At-Risk Loyalists"),
    ("r <= 2 AND f >= 3 AND m >= 3", "Need Attention"),
    ("r = 1 AND f = 1", "Hibernating"),
    ("r <= 2 AND f <= 2", "About to Sleep"),
]

_PREP_7 = """SELECT p.customer_id, coalesce(t.days_since_last_order, 0)::INTEGER AS Recency,
    greatest(coalesce(t.total_orders, 0), 1)::BIGINT AS Frequency,
    greatest(coalesce(t.total_revenue, 0.0)::DOUBLE, 0.01::DOUBLE) AS Monetary
  FROM profiles p LEFT JOIN rollup_basic t ON p.customer_id = t.customer_id"""

_PREP_9 = """SELECT p.customer_id,
    (CASE WHEN coalesce(t.days_since_last_order, 0) = 0
          THEN (SELECT max(coalesce(t2.days_since_last_order, 0)) FROM profiles p2
                LEFT JOIN rollup_ext t2 ON p2.customer_id = t2.customer_id)
          ELSE t.days_since_last_order END)::INTEGER AS Recency,
    greatest(coalesce(t.total_orders, 0), 1)::BIGINT AS Frequency,
    coalesce(t.total_revenue, 0.0)::DOUBLE AS Monetary
  FROM profiles p LEFT JOIN rollup_ext t ON p.customer_id = t.customer_id"""

RFM_SEGMENTS_7 = _RB + _rfm(_PREP_7, ("R_Score", "F_Score", "M_Score"), _RULES_7, "Needs Nurturing")
RFM_SEGMENTS_9 = _RE + _rfm(_PREP_9, ("R", "F", "M"), _RULES_9, "Promising")

SEVEN_RULE_RFM_RUN = f"""
WITH seg AS ({RFM_SEGMENTS_7}),
{MATCHED_LINES.strip()}, {SIGNED_LINES.strip()}, {ROLLUP_BASIC.strip()},
per AS (
  SELECT s.RFM_Segment, count(*) AS customers, {r("coalesce(" + esum("coalesce(t.total_revenue, 0.0)", 2) + ", 0.0)", 2)} AS revenue
  FROM seg s LEFT JOIN rollup_basic t ON s.customer_id = t.customer_id GROUP BY s.RFM_Segment
)
SELECT RFM_Segment, customers, revenue,
  {r("revenue * 100.0::DOUBLE / nullif(sum(revenue) OVER (), 0.0::DOUBLE)", 2)} AS revenue_pct
FROM per"""

_SEG9 = f"WITH seg AS ({RFM_SEGMENTS_9})"

RFM_SEGMENT_SUMMARY = _SEG9 + f"""
SELECT RFM_Segment, count(*) AS customers, {r("avg(Recency)", 1)} AS avg_recency, {r("avg(Frequency)", 1)} AS avg_frequency,
  {r(emean("Monetary", 2), 1)} AS avg_monetary, {r("count(*) * 100.0::DOUBLE / sum(count(*)) OVER ()", 1)} AS pct
FROM seg GROUP BY RFM_Segment ORDER BY avg_monetary DESC, RFM_Segment"""

SEGMENT_SIZES = _SEG9 + f"""
SELECT RFM_Segment, count(*) AS customers, {r("count(*) * 100.0::DOUBLE / sum(count(*)) OVER ()", 1)} AS pct
FROM seg GROUP BY RFM_Segment ORDER BY customers DESC, RFM_Segment"""

SEGMENT_REVENUE_SHARE = _SEG9 + """
SELECT RFM_Segment, sum(Monetary) AS revenue,
  sum(Monetary) * 100.0::DOUBLE / nullif(sum(sum(Monetary)) OVER (), 0.0::DOUBLE) AS revenue_pct
FROM seg GROUP BY RFM_Segment ORDER BY revenue, RFM_Segment"""

REVENUE_BY_CHANNEL = _RE + f"""
SELECT p.acquisition_channel, count(*) AS customers, {r(emean("coalesce(t.total_revenue, 0.0)", 2), 2)} AS avg_revenue
FROM profiles p LEFT JOIN rollup_ext t ON p.customer_id = t.customer_id
WHERE p.acquisition_channel IS NOT NULL GROUP BY p.acquisition_channel ORDER BY avg_revenue, acquisition_channel"""


def _null_profile(source: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{source}' AS source, '{c}' AS column_name, (SELECT count(*) FROM {source}) AS rows, "
            f"{len(columns)} AS columns, (SELECT count(*) FROM {source} WHERE \"{c}\" IS NULL) AS nulls"
        )
    return " UNION ALL ".join(parts)


_PROFILE_COLS = [
    "customer_id", "email", "age_group", "gender", "city", "region", "acquisition_channel", "preferred_channel",
    "loyalty_tier", "signup_date", "is_subscribed", "has_app_installed", "preferred_contact", "updated_at",
]
_LINE_COLS = [
    "order_id", "line_number", "customer_id", "order_ts", "sku", "product_name", "quantity", "unit_price",
    "discount_pct", "is_return", "channel", "payment_method", "exported_at",
]
_ACT_COLS = [
    "activity_id", "customer_id", "activity_type", "activity_ts", "campaign", "device", "engagement_score",
    "lead_score", "details", "loaded_at",
]

NULL_PROFILE = " UNION ALL ".join(
    [_null_profile("profiles", _PROFILE_COLS), _null_profile("order_lines", _LINE_COLS), _null_profile("activities", _ACT_COLS)]
)


def _key_profile(source: str) -> str:
    return (
        f"SELECT '{source}' AS source, count(DISTINCT customer_id) AS distinct_keys, "
        f"count(*) - (count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)) AS duplicates "
        f"FROM {source}"
    )


KEY_PROFILE = " UNION ALL ".join(_key_profile(s) for s in ("profiles", "order_lines", "activities"))


def _ranges(source: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{source}' AS source, '{c}' AS column_name, min({c})::DOUBLE AS min_value, "
        f"max({c})::DOUBLE AS max_value, avg({c})::DOUBLE AS mean_value FROM {source}"
        for c in cols
    )


NUMERIC_RANGES = (
    _ranges("order_lines", ["line_number", "quantity", "unit_price", "discount_pct"])
    + " UNION ALL "
    + _ranges("activities", ["activity_id", "engagement_score", "lead_score"])
)

SOURCE_TOTALS = f"""
SELECT (SELECT count(*) FROM order_lines) AS lines,
  (SELECT CAST(coalesce(sum(CAST({r(_GROSS, 2)} AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) FROM order_lines) AS revenue,
  (SELECT count(DISTINCT order_id) FROM order_lines) AS orders,
  (SELECT count(*) FROM activities) AS activities,
  (SELECT count(DISTINCT activity_type) FROM activities) AS activity_types"""

_KEYSETS = """
WITH p AS (SELECT DISTINCT customer_id FROM profiles WHERE customer_id IS NOT NULL),
o AS (SELECT DISTINCT customer_id FROM order_lines WHERE customer_id IS NOT NULL),
a AS (SELECT DISTINCT customer_id FROM activities WHERE customer_id IS NOT NULL)"""

KEY_COVERAGE = _KEYSETS + f"""
SELECT (SELECT count(*) FROM p) AS profile_keys, (SELECT count(*) FROM o) AS order_keys,
  (SELECT count(*) FROM a) AS activity_keys,
  (SELECT count(*) FROM o JOIN p USING (customer_id)) AS orders_in_profiles,
  (SELECT count(*) FROM a JOIN p USING (customer_id)) AS activities_in_profiles,
  {r("(SELECT count(*) FROM o JOIN p USING (customer_id)) * 100.0::DOUBLE / (SELECT count(*) FROM p)", 1)} AS orders_pct,
  {r("(SELECT count(*) FROM a JOIN p USING (customer_id)) * 100.0::DOUBLE / (SELECT count(*) FROM p)", 1)} AS activities_pct,
  (SELECT count(*) FROM p JOIN o USING (customer_id) JOIN a USING (customer_id)) AS all_three"""


def _validate(source: str, cols: list[str], keyset: str) -> str:
    nulls = " + ".join(f"count(*) FILTER (WHERE \"{c}\" IS NULL)" for c in cols)
    return (
        f"SELECT '{source}' AS source, count(*) AS rows, {len(cols)} AS columns, ({nulls}) AS null_cells, "
        f"count(DISTINCT customer_id) AS distinct_customers, "
        f"count(*) - (count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)) AS duplicate_customer_rows, "
        f"{r(f'(SELECT count(*) FROM {keyset} JOIN p USING (customer_id)) * 100.0::DOUBLE / (SELECT count(*) FROM p)', 1)} "
        f"AS customers_pct_of_profiles FROM {source}"
    )


VALIDATE_SOURCES = _KEYSETS + "\n" + " UNION ALL ".join(
    [_validate("profiles", _PROFILE_COLS, "p"), _validate("order_lines", _LINE_COLS, "o"), _validate("activities", _ACT_COLS, "a")]
)

INGEST_ORDER_LINES = "SELECT DISTINCT * FROM order_lines"
INGEST_ACTIVITIES = "SELECT DISTINCT * FROM activities"

PROFILE_UPSERT = """
WITH ch AS (SELECT DISTINCT * FROM profile_changes),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM ch
  ) WHERE rn = 1
)
SELECT coalesce(p.customer_id, l.customer_id) AS customer_id,
  CASE WHEN l.op = 'upsert' THEN l.email ELSE p.email END AS email,
  p.age_group, p.gender,
  CASE WHEN l.op = 'upsert' THEN l.city ELSE p.city END AS city,
  p.region, p.acquisition_channel, p.preferred_channel,
  CASE WHEN l.op = 'upsert' THEN l.loyalty_tier ELSE p.loyalty_tier END AS loyalty_tier,
  p.signup_date,
  CASE WHEN l.op = 'upsert' THEN l.is_subscribed ELSE p.is_subscribed END AS is_subscribed,
  p.has_app_installed,
  CASE WHEN l.op = 'upsert' THEN l.preferred_contact ELSE p.preferred_contact END AS preferred_contact,
  CASE WHEN l.op = 'upsert' THEN l.changed_at ELSE p.updated_at END AS updated_at
FROM profiles p FULL OUTER JOIN last l ON p.customer_id = l.customer_id
WHERE l.op IS NULL OR l.op = 'upsert'"""

INCREMENTAL_TRANSACTION_ROLLUP = f"""
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE customer_id IS NOT NULL)
SELECT customer_id, count(DISTINCT order_id) AS total_orders, count(*) AS total_lines,
  CAST(coalesce(sum(CAST({r(_GROSS, 2)} AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS total_revenue,
  min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM l GROUP BY customer_id"""

ACTIVITY_STREAM_ENGAGEMENT = f"""
WITH a AS (SELECT DISTINCT * FROM activities WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS events, max(activity_ts) AS last_activity_ts,
  {r("avg(engagement_score)", 2)} AS avg_engagement_score, count(DISTINCT campaign) AS campaigns,
  count(*) FILTER (WHERE device = 'Mobile') AS mobile_events
FROM a GROUP BY customer_id"""

DAILY_CHANNEL_REVENUE_STREAM = f"""
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(order_ts AS DATE) AS order_day, channel, count(*) AS lines,
  CAST(coalesce(sum(CAST({r(_GROSS, 2)} AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue,
  count(*) FILTER (WHERE is_return) AS returned_lines
FROM l GROUP BY 1, 2"""

LABEL_ENCODE = with_(MATCHED_LINES) + """
, fav AS (
  SELECT customer_id, product_category AS favorite_category FROM (
    SELECT customer_id, product_category,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_category) AS rn
    FROM matched WHERE customer_id IS NOT NULL AND product_category IS NOT NULL
    GROUP BY customer_id, product_category
  ) WHERE rn = 1
),
base AS (
  SELECT p.customer_id, coalesce(p.age_group, 'nan') AS a, coalesce(p.gender, 'nan') AS g,
    coalesce(p.acquisition_channel, 'nan') AS c, coalesce(p.loyalty_tier, 'nan') AS t,
    coalesce(f.favorite_category, 'nan') AS fc
  FROM profiles p LEFT JOIN fav f ON p.customer_id = f.customer_id
)
SELECT customer_id,
  (dense_rank() OVER (ORDER BY a COLLATE "binary") - 1)::INTEGER AS age_group_encoded,
  (dense_rank() OVER (ORDER BY g COLLATE "binary") - 1)::INTEGER AS gender_encoded,
  (dense_rank() OVER (ORDER BY c COLLATE "binary") - 1)::INTEGER AS acquisition_channel_encoded,
  (dense_rank() OVER (ORDER BY t COLLATE "binary") - 1)::INTEGER AS loyalty_tier_encoded,
  (dense_rank() OVER (ORDER BY fc COLLATE "binary") - 1)::INTEGER AS favorite_category_encoded
FROM base"""

REFERENCE_SQL = {
    "enrich_order_lines": ENRICH_ORDER_LINES,
    "line_amounts_signed": LINE_AMOUNTS_SIGNED,
    "line_amounts_gross": LINE_AMOUNTS_GROSS,
    "transaction_rollup_basic": TRANSACTION_ROLLUP_BASIC,
    "transaction_rollup_extended": TRANSACTION_ROLLUP_EXTENDED,
    "category_spend_share": CATEGORY_SPEND_SHARE,
    "category_diversity": CATEGORY_DIVERSITY,
    "favorite_category": FAVORITE_CATEGORY,
    "activity_counts": ACTIVITY_COUNTS,
    "engagement_rollup_basic": ENGAGEMENT_ROLLUP_BASIC,
    "engagement_rollup_extended": ENGAGEMENT_ROLLUP_EXTENDED,
    "engagement_features": ENGAGEMENT_FEATURES,
    "engagement_index_weighted": ENGAGEMENT_INDEX_WEIGHTED,
    "purchase_intensity_weighted": PURCHASE_INTENSITY_WEIGHTED,
    "engagement_index_composite": ENGAGEMENT_INDEX_COMPOSITE,
    "purchase_intensity_composite": PURCHASE_INTENSITY_COMPOSITE,
    "clv_frequency_scaled": CLV_FREQUENCY_SCALED,
    "clv_median_split": CLV_MEDIAN_SPLIT,
    "clv_tiers": CLV_TIERS,
    "clv_tier_summary": CLV_TIER_SUMMARY,
    "describe_metrics": DESCRIBE_METRICS,
    "quantile_score": QUANTILE_SCORE,
    "rank_score": RANK_SCORE,
    "rfm_segments_7": RFM_SEGMENTS_7,
    "rfm_segments_9": RFM_SEGMENTS_9,
    "rfm_segment_summary": RFM_SEGMENT_SUMMARY,
    "segment_sizes": SEGMENT_SIZES,
    "segment_revenue_share": SEGMENT_REVENUE_SHARE,
    "revenue_by_channel": REVENUE_BY_CHANNEL,
    "null_profile": NULL_PROFILE,
    "key_profile": KEY_PROFILE,
    "numeric_ranges": NUMERIC_RANGES,
    "source_totals": SOURCE_TOTALS,
    "key_coverage": KEY_COVERAGE,
    "validate_sources": VALIDATE_SOURCES,
    "label_encode": LABEL_ENCODE,
    "ingest_order_lines": INGEST_ORDER_LINES,
    "ingest_activities": INGEST_ACTIVITIES,
    "profile_upsert": PROFILE_UPSERT,
    "incremental_transaction_rollup": INCREMENTAL_TRANSACTION_ROLLUP,
    "activity_stream_engagement": ACTIVITY_STREAM_ENGAGEMENT,
    "daily_channel_revenue_stream": DAILY_CHANNEL_REVENUE_STREAM,
}


# Every profile with the gross-line, engagement and CLV metrics, 0 where a source has no row.
PROFILE_METRICS = f"""
pm AS (
  SELECT p.customer_id, p.age_group, p.gender, p.acquisition_channel, p.loyalty_tier,
    coalesce(t.total_orders, 0)::DOUBLE AS total_orders, coalesce(t.total_revenue, 0.0) AS total_revenue,
    coalesce(t.avg_order_value, 0.0) AS avg_order_value, coalesce(t.order_frequency, 0.0) AS order_frequency,
    coalesce(t.unique_products, 0)::DOUBLE AS unique_products, coalesce(t.return_rate, 0.0) AS return_rate,
    coalesce(t.days_since_last_order, 0)::DOUBLE AS days_since_last_order,
    coalesce(t.profit_margin, 0.0) AS profit_margin, coalesce(t.avg_discount, 0.0) AS avg_discount,
    coalesce(t.unique_categories, 0)::DOUBLE AS unique_categories, coalesce(t.unique_channels, 0)::DOUBLE AS unique_channels,
    coalesce(e.total_engagements, 0)::DOUBLE AS total_engagements,
    coalesce(e.avg_engagement_score, 0.0) AS avg_engagement_score,
    coalesce(e.days_since_last_engagement, 0)::DOUBLE AS days_since_last_engagement,
    coalesce(e.unique_campaigns, 0)::DOUBLE AS unique_campaigns, coalesce(e.mobile_pct, 0.0) AS mobile_pct,
    coalesce(c.estimated_clv, 0.0) AS estimated_clv, coalesce(c.monthly_revenue, 0.0) AS monthly_revenue,
    {r(_clip(_EI, 0, 100), 2)} AS engagement_index,
    {r(_clip(_PI, 0, 100), 2)} AS purchase_intensity
  FROM profiles p
  LEFT JOIN rollup_ext t ON p.customer_id = t.customer_id
  LEFT JOIN eng_ext e ON p.customer_id = e.customer_id
  LEFT JOIN clv_m c ON p.customer_id = c.customer_id
)"""

_PM = with_(MATCHED_LINES, GROSS_LINES, ROLLUP_EXTENDED, CLV_MEDIAN, ACTIVITY_ROWS, ENGAGEMENT_EXTENDED, PROFILE_METRICS)

_FEATURES = [
    ("total_orders", False), ("total_revenue", True), ("avg_order_value", True), ("order_frequency", False),
    ("unique_products", False), ("return_rate", False), ("days_since_last_order", False),
    ("total_engagements", False), ("avg_engagement_score", False), ("engagement_index", False),
    ("days_since_last_engagement", False), ("unique_campaigns", False), ("mobile_pct", False),
    ("estimated_clv", True), ("purchase_intensity", False), ("monthly_revenue", True), ("profit_margin", False),
    ("avg_discount", False), ("unique_categories", False), ("unique_channels", False),
]


def _feature(name: str, logged: bool) -> str:
    return f"ln(1 + {name}::DOUBLE)" if logged else f"{name}::DOUBLE"


LOG_FEATURES = _PM + f"""
SELECT customer_id, [{", ".join(_feature(n, lg) for n, lg in _FEATURES)}] AS features FROM pm"""

# Population z-scores of the 20 clustering features; a constant feature scales to 0.
SCALED_ROWS = f"""
feat AS (
  SELECT customer_id, {", ".join(f"{_feature(n, lg)} AS f{i}" for i, (n, lg) in enumerate(_FEATURES))} FROM pm
),
scaled_rows AS (
  SELECT customer_id, [{", ".join(
      f"CASE WHEN stddev_pop(f{i}) OVER () = 0 THEN 0.0::DOUBLE ELSE (f{i} - avg(f{i}) OVER ()) / stddev_pop(f{i}) OVER () END"
      for i in range(len(_FEATURES)))}] AS scaled
  FROM feat
)"""

_SCALED = _PM + "," + SCALED_ROWS
STANDARDIZE = _SCALED + "\nSELECT customer_id, scaled FROM scaled_rows"

_CAPPED = [
    "total_revenue", "total_orders", "avg_order_value", "order_frequency", "return_rate", "days_since_last_order",
    "estimated_clv", "engagement_index", "purchase_intensity",
]

# Nine profile metrics capped at their 99th percentile.
CAPPED_ROWS = f"""
caps AS (SELECT {", ".join(f"quantile_cont({c}::DOUBLE, 0.99) AS c_{c}" for c in _CAPPED)} FROM pm),
capped AS (
  SELECT customer_id, {", ".join(f"least({c}::DOUBLE, c_{c}) AS {c}" for c in _CAPPED)} FROM pm, caps
)"""

WINSORIZE = _PM + "," + CAPPED_ROWS + "\nSELECT * FROM capped"

FEATURE_HISTOGRAMS = _PM + "," + CAPPED_ROWS + f"""
, long AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS metric, {c} AS value FROM capped" for c in _CAPPED)}
),
rng AS (
  SELECT metric, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 50.0::DOUBLE AS width,
         median(value) AS metric_median
  FROM long GROUP BY metric
),
binned AS (
  SELECT l.metric, CASE WHEN r.hi = r.lo THEN 1 ELSE least(50, 1 + floor((l.value - r.lo) / r.width)::INTEGER) END AS bin,
         count(*) AS customers
  FROM long l JOIN rng r ON l.metric = r.metric GROUP BY 1, 2
),
grid AS (
  SELECT metric, lo, width, metric_median, b AS bin
  FROM rng, generate_series(1, 50) AS g(b) WHERE hi <> lo OR b = 1
)
SELECT g.metric, g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * g.width AS bin_low, g.lo + g.bin * g.width AS bin_high,
       coalesce(b.customers, 0) AS customers, g.metric_median
FROM grid g LEFT JOIN binned b ON g.metric = b.metric AND g.bin = b.bin"""

_RAW_FEATURES = [n for n, _ in _FEATURES]

FEATURE_CORRELATIONS = _PM + "\n" + " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    f"CASE WHEN stddev_pop({a}::DOUBLE) = 0 OR stddev_pop({b}::DOUBLE) = 0 THEN NULL "
    f"ELSE corr({a}::DOUBLE, {b}::DOUBLE) END AS correlation FROM pm"
    for i, a in enumerate(_RAW_FEATURES)
    for b in _RAW_FEATURES[:i]
)

_BOX_VIEWS = [("estimated_clv", "age_group"), ("estimated_clv", "loyalty_tier"), ("engagement_index", "loyalty_tier")]

GROUPED_BOX_STATS = _PM + f"""
, long AS (
  {" UNION ALL ".join(
      f"SELECT '{m}' AS metric, '{g}' AS grouping, {g} AS group_value, {m}::DOUBLE AS value FROM pm WHERE {g} IS NOT NULL"
      for m, g in _BOX_VIEWS)}
),
q AS (
  SELECT metric, grouping, group_value, count(*) AS customers, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY 1, 2, 3
)
SELECT q.metric, q.grouping, q.group_value, q.customers, q.q1, q.median, q.q3,
  min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
FROM q JOIN long l ON q.metric = l.metric AND q.grouping = l.grouping AND q.group_value = l.group_value
GROUP BY q.metric, q.grouping, q.group_value, q.customers, q.q1, q.median, q.q3"""


def _agreement(pairs: str, a: str, b: str, prefix: str = "") -> str:
    """ARI and NMI of the labellings a and b over the rows of ``pairs``; CTE names start with ``prefix``."""
    c, tot, ra, cb, sums, ent, scores = (prefix + n for n in ("cells", "tot", "ra", "cb", "sums", "ent", "scores"))
    return f"""
{c} AS (SELECT {a} AS a, {b} AS b, count(*)::DOUBLE AS n FROM {pairs} GROUP BY 1, 2),
{tot} AS (SELECT sum(n) AS n FROM {c}),
{ra} AS (SELECT a, sum(n) AS n FROM {c} GROUP BY a),
{cb} AS (SELECT b, sum(n) AS n FROM {c} GROUP BY b),
{sums} AS (
  SELECT (SELECT sum(n * (n - 1) / 2) FROM {c}) AS i, (SELECT sum(n * (n - 1) / 2) FROM {ra}) AS sa,
         (SELECT sum(n * (n - 1) / 2) FROM {cb}) AS sb, (SELECT n * (n - 1) / 2 FROM {tot}) AS c2
),
{ent} AS (
  SELECT (SELECT -sum(n / (SELECT n FROM {tot}) * ln(n / (SELECT n FROM {tot}))) FROM {ra}) AS ha,
         (SELECT -sum(n / (SELECT n FROM {tot}) * ln(n / (SELECT n FROM {tot}))) FROM {cb}) AS hb,
         (SELECT sum(x.n / t.n * ln(x.n * t.n / (r.n * k.n)))
            FROM {c} x JOIN {ra} r ON x.a = r.a JOIN {cb} k ON x.b = k.b, {tot} t) AS mi,
         (SELECT count(*) FROM {ra}) AS ka, (SELECT count(*) FROM {cb}) AS kb
),
{scores} AS (
  SELECT
    CASE WHEN (sa + sb) / 2 - sa * sb / c2 = 0 THEN 1.0
         ELSE (i - sa * sb / c2) / ((sa + sb) / 2 - sa * sb / c2) END AS adjusted_rand,
    CASE WHEN ka <= 1 AND kb <= 1 THEN 1.0 WHEN (ha + hb) / 2 <= 0 THEN 0.0
         ELSE least(greatest(mi, 0.0) / ((ha + hb) / 2), 1.0) END AS normalized_mutual_info
  FROM {sums}, {ent}
)"""


_SEG9_ROWS = f"seg9 AS ({RFM_SEGMENTS_9})"
ADJUSTED_RAND = f"WITH {_SEG9_ROWS}, {_agreement('seg9', 'R', 'F').strip()}\nSELECT adjusted_rand FROM scores"
NORMALIZED_MUTUAL_INFO = f"WITH {_SEG9_ROWS}, {_agreement('seg9', 'R', 'F').strip()}\nSELECT normalized_mutual_info FROM scores"

_SEG7_ROWS = f"seg7 AS ({RFM_SEGMENTS_7})"
RFM_VARIANT_AGREEMENT = f"""WITH {_SEG7_ROWS}, {_SEG9_ROWS},
both_segments AS (
  SELECT s7.RFM_Segment AS segment_7, s9.RFM_Segment AS segment_9 FROM seg7 s7 JOIN seg9 s9 ON s7.customer_id = s9.customer_id
), {_agreement('both_segments', 'segment_7', 'segment_9').strip()}
SELECT segment_7, segment_9, count(*) AS customers, any_value(adjusted_rand) AS adjusted_rand,
       any_value(normalized_mutual_info) AS normalized_mutual_info
FROM both_segments, scores GROUP BY segment_7, segment_9"""

# Nearest of the five lowest-id scaled vectors.
ASSIGNED_ROWS = """
centres AS (
  SELECT scaled AS centre, (row_number() OVER (ORDER BY customer_id COLLATE "binary") - 1)::INTEGER AS kmeans_cluster
  FROM scaled_rows ORDER BY customer_id COLLATE "binary" LIMIT 5
),
dists AS (
  SELECT s.customer_id, c.kmeans_cluster, list_distance(s.scaled, c.centre) AS distance,
         row_number() OVER (PARTITION BY s.customer_id ORDER BY list_distance(s.scaled, c.centre), c.kmeans_cluster) AS rn
  FROM scaled_rows s, centres c
),
assigned AS (SELECT customer_id, kmeans_cluster, distance FROM dists WHERE rn = 1)"""

_ASSIGNED = _SCALED + "," + ASSIGNED_ROWS
KMEANS_ASSIGN = _ASSIGNED + "\nSELECT customer_id, kmeans_cluster, distance FROM assigned"

# Clusters ranked by mean CLV and named from the persona list.
PERSONA_ROWS = """
ranked_clusters AS (
  SELECT kmeans_cluster, row_number() OVER (ORDER BY avg(pm.estimated_clv) DESC, kmeans_cluster)::INTEGER AS persona_rank
  FROM assigned a JOIN pm ON a.customer_id = pm.customer_id GROUP BY kmeans_cluster
),
personas AS (
  SELECT a.customer_id, a.kmeans_cluster, rc.persona_rank,
         coalesce(n.persona, 'Segment ' || rc.persona_rank::VARCHAR) AS persona
  FROM assigned a JOIN ranked_clusters rc ON a.kmeans_cluster = rc.kmeans_cluster
  LEFT JOIN persona_names n ON n.persona_rank = rc.persona_rank
),
pmet AS (SELECT pe.persona, pe.kmeans_cluster, pm.* EXCLUDE (customer_id), pe.customer_id FROM personas pe JOIN pm ON pe.customer_id = pm.customer_id)"""

_PERSONAS = _ASSIGNED + "," + PERSONA_ROWS
ASSIGN_PERSONAS = _PERSONAS + "\nSELECT customer_id, kmeans_cluster, persona_rank, persona FROM personas"

PERSONA_SUMMARY = _PERSONAS + """
SELECT persona, count(*) AS customers, avg(total_revenue) AS avg_revenue, avg(estimated_clv) AS avg_clv,
       avg(engagement_index) AS avg_engagement
FROM pmet GROUP BY persona"""

TOP_PERSONA = _PERSONAS + """
SELECT persona, sum(total_revenue) AS revenue FROM pmet GROUP BY persona ORDER BY revenue DESC, persona COLLATE "binary" LIMIT 1"""

RUN_SUMMARY = _PERSONAS + """
SELECT count(*) AS customers, count(DISTINCT persona) AS personas, coalesce(sum(total_revenue), 0.0) AS total_revenue FROM pmet"""

PERSONA_PLAYBOOK = _PERSONAS + """
SELECT p.customer_id, p.persona, coalesce(b.topic, 'Note') AS topic, coalesce(b.action, 'No playbook configured') AS action
FROM personas p LEFT JOIN (SELECT DISTINCT persona, topic, action FROM playbooks) b ON p.persona = b.persona"""

CAMPAIGN_AUDIENCES = _PERSONAS + """
SELECT a.persona, b.topic, a.audience, b.action
FROM (SELECT persona, count(*) AS audience FROM personas GROUP BY persona) a
JOIN (SELECT DISTINCT persona, topic, action FROM playbooks) b ON a.persona = b.persona"""

_RADAR = ["engagement_index", "purchase_intensity", "order_frequency", "avg_order_value", "estimated_clv"]

PERSONA_RADAR = _PERSONAS + f"""
, means AS (
  {" UNION ALL ".join(f"SELECT persona, '{m}' AS metric, avg({m}::DOUBLE) AS mean FROM pmet GROUP BY persona" for m in _RADAR)}
)
SELECT persona, metric, mean,
  CASE WHEN max(mean) OVER (PARTITION BY metric) = min(mean) OVER (PARTITION BY metric) THEN NULL
       ELSE (mean - min(mean) OVER (PARTITION BY metric)) / (max(mean) OVER (PARTITION BY metric) - min(mean) OVER (PARTITION BY metric)) END AS scaled
FROM means"""

PERSONA_CROSSTAB = _PERSONAS + """
, dims AS (
  SELECT 'age_group' AS dimension, age_group AS dim_value, persona FROM pmet WHERE age_group IS NOT NULL
  UNION ALL
  SELECT 'acquisition_channel', acquisition_channel, persona FROM pmet WHERE acquisition_channel IS NOT NULL
),
totals AS (SELECT dimension, dim_value, count(*) AS total FROM dims GROUP BY 1, 2),
all_personas AS (SELECT DISTINCT persona FROM personas WHERE persona IS NOT NULL),
cells AS (SELECT dimension, dim_value, persona, count(*) AS n FROM dims GROUP BY 1, 2, 3)
SELECT t.dimension, t.dim_value, p.persona, coalesce(c.n, 0) * 100.0::DOUBLE / t.total AS pct
FROM totals t, all_personas p
LEFT JOIN cells c ON c.dimension = t.dimension AND c.dim_value = t.dim_value AND c.persona = p.persona"""

_SCALES = {
    "total_revenue": 2, "total_profit": 2, "estimated_clv": 2, "order_frequency": 3, "return_rate": 2,
    "profit_margin": 2, "engagement_index": 2, "purchase_intensity": 2, "revenue_per_day": 4,
}


def _mean_of(m: str) -> str:
    return emean(f"pm.{m}", _SCALES[m]) if m in _SCALES else f"avg(pm.{m}::DOUBLE)"


_CLUSTER_METRICS = [
    "total_revenue", "total_orders", "avg_order_value", "order_frequency", "days_since_last_order", "unique_products",
    "return_rate", "avg_discount", "estimated_clv", "engagement_index", "purchase_intensity", "avg_engagement_score",
    "mobile_pct",
]

CLUSTER_PROFILE = _ASSIGNED + f"""
, per AS (
  SELECT a.kmeans_cluster, count(*) AS customers, {esum("pm.total_revenue", 2)} AS rev,
    {", ".join(f"{r(_mean_of(m), 2)} AS mean_{m}" for m in _CLUSTER_METRICS)}
  FROM assigned a JOIN pm ON a.customer_id = pm.customer_id GROUP BY a.kmeans_cluster
)
SELECT kmeans_cluster, customers, {r("customers * 100.0::DOUBLE / sum(customers) OVER ()", 1)} AS pct,
  {r("rev", 0)} AS revenue, {r(f"{r('rev', 0)} * 100.0::DOUBLE / sum({r('rev', 0)}) OVER ()", 1)} AS revenue_pct,
  {", ".join(f"mean_{m}" for m in _CLUSTER_METRICS)}
FROM per ORDER BY kmeans_cluster"""

_PROFILE_METRICS_10 = [
    "total_revenue", "total_orders", "avg_order_value", "estimated_clv", "order_frequency", "engagement_index",
    "purchase_intensity", "days_since_last_order", "unique_products", "return_rate",
]

PERSONA_PROFILE = _PERSONAS + f"""
, long AS (
  {" UNION ALL ".join(f"SELECT persona, '{m}' AS metric, {m}::DOUBLE AS value FROM pmet" for m in _PROFILE_METRICS_10)}
)
SELECT persona, metric, avg(value) AS mean, median(value) AS median, count(value) AS count FROM long GROUP BY 1, 2"""

# Recency-score labels of the scaled vectors, one row per (customer, feature index).
RECENCY_LONG = f"""
seg9 AS ({RFM_SEGMENTS_9}),
labelled AS (SELECT s.customer_id, g.R AS lab, s.scaled FROM scaled_rows s JOIN seg9 g ON s.customer_id = g.customer_id),
long AS (SELECT customer_id, lab, unnest(scaled) AS x, generate_subscripts(scaled, 1) AS j FROM labelled),
cent AS (SELECT lab, j, avg(x) AS m FROM long GROUP BY lab, j),
sizes AS (SELECT lab, count(*) AS n FROM labelled GROUP BY lab),
sq AS (SELECT l.customer_id, l.lab, sum((l.x - c.m) * (l.x - c.m)) AS d2 FROM long l JOIN cent c ON l.lab = c.lab AND l.j = c.j GROUP BY 1, 2)"""

_REC = _SCALED + "," + RECENCY_LONG

INERTIA = _REC + "\nSELECT sum(d2) AS inertia, (SELECT count(*) FROM sizes) AS clusters FROM sq"

CALINSKI_HARABASZ = _REC + """
, overall AS (SELECT j, avg(x) AS g FROM long GROUP BY j),
b AS (SELECT sum(s.n * (c.m - g.g) * (c.m - g.g)) AS between FROM cent c JOIN overall g ON c.j = g.j JOIN sizes s ON c.lab = s.lab),
w AS (SELECT sum(d2) AS within FROM sq),
kn AS (SELECT count(*) AS k, (SELECT count(*) FROM labelled) AS n FROM sizes)
SELECT CASE WHEN k < 2 OR k >= n THEN NULL WHEN within = 0 THEN 1.0
            ELSE (between / (k - 1)) / (within / (n - k)) END AS calinski_harabasz
FROM b, w, kn"""

DAVIES_BOULDIN = _REC + """
, spread AS (SELECT lab, avg(sqrt(d2)) AS s FROM sq GROUP BY lab),
cd AS (
  SELECT a.lab AS la, b.lab AS lb, sqrt(sum((a.m - b.m) * (a.m - b.m))) AS d
  FROM cent a JOIN cent b ON a.j = b.j AND a.lab <> b.lab GROUP BY 1, 2
),
ratios AS (
  SELECT cd.la, max(CASE WHEN cd.d = 0 THEN 0.0 ELSE (sa.s + sb.s) / cd.d END) AS r
  FROM cd JOIN spread sa ON cd.la = sa.lab JOIN spread sb ON cd.lb = sb.lab GROUP BY cd.la
)
SELECT CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN NULL ELSE avg(r) END AS davies_bouldin FROM ratios"""

REFERENCE_SQL.update(
    {
        "log_features": LOG_FEATURES,
        "standardize": STANDARDIZE,
        "winsorize": WINSORIZE,
        "feature_histograms": FEATURE_HISTOGRAMS,
        "feature_correlations": FEATURE_CORRELATIONS,
        "grouped_box_stats": GROUPED_BOX_STATS,
        "adjusted_rand": ADJUSTED_RAND,
        "normalized_mutual_info": NORMALIZED_MUTUAL_INFO,
        "rfm_variant_agreement": RFM_VARIANT_AGREEMENT,
        "kmeans_assign": KMEANS_ASSIGN,
        "assign_personas": ASSIGN_PERSONAS,
        "persona_summary": PERSONA_SUMMARY,
        "top_persona": TOP_PERSONA,
        "run_summary": RUN_SUMMARY,
        "persona_playbook": PERSONA_PLAYBOOK,
        "campaign_audiences": CAMPAIGN_AUDIENCES,
        "persona_radar": PERSONA_RADAR,
        "persona_crosstab": PERSONA_CROSSTAB,
        "cluster_profile": CLUSTER_PROFILE,
        "persona_profile": PERSONA_PROFILE,
        "inertia": INERTIA,
        "calinski_harabasz": CALINSKI_HARABASZ,
        "davies_bouldin": DAVIES_BOULDIN,
    }
)

SILHOUETTE = _SCALED + f""",
seg9 AS ({RFM_SEGMENTS_9}),
labelled AS (SELECT s.customer_id, g.R AS lab, s.scaled FROM scaled_rows s JOIN seg9 g ON s.customer_id = g.customer_id),
per AS (
  SELECT a.customer_id, a.lab AS own, b.lab AS other, sum(list_distance(a.scaled, b.scaled)) AS s, count(*) AS n
  FROM labelled a, labelled b GROUP BY 1, 2, 3
),
pt AS (
  SELECT customer_id,
    max(CASE WHEN other = own THEN s / nullif(n - 1, 0) END) AS a,
    max(CASE WHEN other = own THEN n END) AS own_n,
    min(CASE WHEN other <> own THEN s / n END) AS b
  FROM per GROUP BY customer_id
),
k AS (SELECT count(DISTINCT lab) AS k, count(*) AS n FROM labelled)
SELECT CASE WHEN k.k < 2 OR k.k > k.n - 1 THEN NULL ELSE avg(
  CASE WHEN own_n <= 1 OR b IS NULL THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
FROM pt, k GROUP BY k.k, k.n"""

REFERENCE_SQL["silhouette"] = SILHOUETTE


def _label_scores(label: str) -> str:
    """CTEs scoring the scaled vectors labelled by the nine-rule score ``label`` (R, F or M)."""
    p = label.lower()
    return f"""
{p}_lab AS (SELECT s.customer_id, g.{label} AS lab, s.scaled FROM scaled_rows s JOIN seg9 g ON s.customer_id = g.customer_id),
{p}_long AS (SELECT customer_id, lab, unnest(scaled) AS x, generate_subscripts(scaled, 1) AS j FROM {p}_lab),
{p}_cent AS (SELECT lab, j, avg(x) AS m FROM {p}_long GROUP BY lab, j),
{p}_sizes AS (SELECT lab, count(*) AS n FROM {p}_lab GROUP BY lab),
{p}_sq AS (SELECT l.customer_id, l.lab, sum((l.x - c.m) * (l.x - c.m)) AS d2
           FROM {p}_long l JOIN {p}_cent c ON l.lab = c.lab AND l.j = c.j GROUP BY 1, 2),
{p}_overall AS (SELECT j, avg(x) AS g FROM {p}_long GROUP BY j),
{p}_ch AS (
  SELECT CASE WHEN k < 2 OR k >= n THEN NULL WHEN within = 0 THEN 1.0
              ELSE (between / (k - 1)) / (within / (n - k)) END AS v
  FROM (SELECT sum(s.n * (c.m - o.g) * (c.m - o.g)) AS between
        FROM {p}_cent c JOIN {p}_overall o ON c.j = o.j JOIN {p}_sizes s ON c.lab = s.lab),
       (SELECT sum(d2) AS within FROM {p}_sq),
       (SELECT count(*) AS k, (SELECT count(*) FROM {p}_lab) AS n FROM {p}_sizes)
),
{p}_spread AS (SELECT lab, avg(sqrt(d2)) AS s FROM {p}_sq GROUP BY lab),
{p}_cd AS (
  SELECT a.lab AS la, b.lab AS lb, sqrt(sum((a.m - b.m) * (a.m - b.m))) AS d
  FROM {p}_cent a JOIN {p}_cent b ON a.j = b.j AND a.lab <> b.lab GROUP BY 1, 2
),
{p}_db AS (
  SELECT CASE WHEN (SELECT count(*) FROM {p}_sizes) < 2 THEN NULL ELSE avg(r) END AS v FROM (
    SELECT cd.la, max(CASE WHEN cd.d = 0 THEN 0.0 ELSE (sa.s + sb.s) / cd.d END) AS r
    FROM {p}_cd cd JOIN {p}_spread sa ON cd.la = sa.lab JOIN {p}_spread sb ON cd.lb = sb.lab GROUP BY cd.la
  )
),
{p}_per AS (
  SELECT a.customer_id, a.lab AS own, b.lab AS other, sum(list_distance(a.scaled, b.scaled)) AS s, count(*) AS n
  FROM {p}_lab a, {p}_lab b GROUP BY 1, 2, 3
),
{p}_pt AS (
  SELECT customer_id, max(CASE WHEN other = own THEN s / nullif(n - 1, 0) END) AS a,
         max(CASE WHEN other = own THEN n END) AS own_n, min(CASE WHEN other <> own THEN s / n END) AS b
  FROM {p}_per GROUP BY customer_id
),
{p}_sil AS (
  SELECT CASE WHEN (SELECT count(*) FROM {p}_sizes) < 2 OR (SELECT count(*) FROM {p}_sizes) > (SELECT count(*) FROM {p}_lab) - 1
              THEN NULL
              ELSE avg(CASE WHEN own_n <= 1 OR b IS NULL THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0
                            ELSE (b - a) / greatest(a, b) END) END AS v
  FROM {p}_pt
)"""


def _pair_scores(a: str, b: str) -> str:
    return _agreement("seg9", a, b, prefix=f"{a}{b}_".lower()).strip()


COMPARE_SEGMENTATIONS = (
    _SCALED
    + f",\nseg9 AS ({RFM_SEGMENTS_9}),"
    + ",".join(_label_scores(x) for x in ("R", "F", "M"))
    + ","
    + ",\n".join(_pair_scores(a, b) for a, b in (("R", "F"), ("R", "M"), ("F", "M")))
    + "\n"
    + " UNION ALL ".join(
        f"SELECT '{x}' AS method_a, NULL::VARCHAR AS method_b, '{metric}' AS metric, (SELECT v FROM {x.lower()}_{part}) AS value"
        for x in ("R", "F", "M")
        for metric, part in (("silhouette", "sil"), ("calinski_harabasz", "ch"), ("davies_bouldin", "db"))
    )
    + " UNION ALL "
    + " UNION ALL ".join(
        f"SELECT '{a}', '{b}', '{metric}', (SELECT {metric} FROM {(a + b).lower()}_scores)"
        for a, b in (("R", "F"), ("R", "M"), ("F", "M"))
        for metric in ("adjusted_rand", "normalized_mutual_info")
    )
)

REFERENCE_SQL["compare_segmentations"] = COMPARE_SEGMENTATIONS


# Density clustering of the scaled vectors: radius 1.5, ten points minimum (itself included).
DBSCAN_ROWS = """
pts AS (SELECT customer_id, scaled FROM scaled_rows),
near AS (
  SELECT a.customer_id AS src, b.customer_id AS dst
  FROM pts a, pts b WHERE list_distance(a.scaled, b.scaled) <= 1.5
),
core AS (SELECT src AS customer_id FROM near GROUP BY src HAVING count(*) >= 10),
core_edges AS (
  SELECT n.src, n.dst FROM near n JOIN core c1 ON n.src = c1.customer_id JOIN core c2 ON n.dst = c2.customer_id
),
reach(src, dst) AS (
  SELECT src, dst FROM core_edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN core_edges e ON r.dst = e.src
),
comp AS (SELECT src AS customer_id, min(dst COLLATE "binary") AS comp FROM reach GROUP BY src),
border AS (
  SELECT n.src AS customer_id, min(c.comp COLLATE "binary") AS comp
  FROM near n JOIN comp c ON n.dst = c.customer_id
  WHERE n.src NOT IN (SELECT customer_id FROM core)
  GROUP BY n.src
),
assigned AS (SELECT * FROM comp UNION ALL SELECT * FROM border),
numbered AS (
  SELECT comp, (row_number() OVER (ORDER BY comp COLLATE "binary") - 1)::INTEGER AS dbscan_cluster
  FROM (SELECT DISTINCT comp FROM assigned)
),
dbscan_rows AS (
  SELECT p.customer_id, coalesce(nb.dbscan_cluster, -1)::INTEGER AS dbscan_cluster,
         p.customer_id IN (SELECT customer_id FROM core) AS is_core
  FROM pts p LEFT JOIN assigned a ON p.customer_id = a.customer_id LEFT JOIN numbered nb ON a.comp = nb.comp
)"""

_DB = "WITH RECURSIVE " + (_SCALED + "," + DBSCAN_ROWS)[len("WITH "):]

DBSCAN = _DB + "\nSELECT customer_id, dbscan_cluster, is_core FROM dbscan_rows"

DENSITY_SUMMARY = _DB + f"""
SELECT count(DISTINCT dbscan_cluster) FILTER (WHERE dbscan_cluster <> -1) AS clusters,
       count(*) FILTER (WHERE dbscan_cluster = -1) AS outliers,
       {r("(count(*) FILTER (WHERE dbscan_cluster = -1)) * 100.0::DOUBLE / count(*)", 1)} AS outlier_pct
FROM dbscan_rows"""

_OUTLIER_METRICS = [("total_revenue", 2), ("total_orders", 0), ("estimated_clv", 2), ("engagement_index", 2)]


def _describe_cell(stat: str, m: str, scale: int) -> str:
    if stat == "count":
        return f"count({m})::DOUBLE"
    if stat == "mean":
        return emean(m, scale)
    if stat == "std":
        return f"stddev_samp({m})"
    if stat == "min":
        return f"min({m})"
    if stat == "max":
        return f"max({m})"
    return f"quantile_cont({m}, {int(stat[:-1]) / 100})"


OUTLIER_PROFILE = _DB + ",\nnoise AS (SELECT pm.* FROM pm JOIN dbscan_rows d ON pm.customer_id = d.customer_id WHERE d.dbscan_cluster = -1)\n" + " UNION ALL ".join(
    f"SELECT '{stat}' AS statistic, "
    + ", ".join(f"{r(_describe_cell(stat, m + '::DOUBLE', s), 1)} AS {m}" for m, s in _OUTLIER_METRICS)
    + " FROM noise"
    for stat in ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
)

REFERENCE_SQL.update({})

PERSONA_REVENUE_SHARE = _PERSONAS + """
SELECT persona, count(*) AS customers, sum(total_revenue) AS revenue,
  sum(total_revenue) * 100.0::DOUBLE / nullif(sum(sum(total_revenue)) OVER (), 0.0::DOUBLE) AS revenue_pct
FROM pmet GROUP BY persona ORDER BY revenue, persona"""

ORDER_FREQUENCY_BY_CLUSTER = _ASSIGNED + """,
frequency AS (SELECT a.kmeans_cluster, pm.order_frequency AS value FROM assigned a JOIN pm ON a.customer_id = pm.customer_id),
quartiles AS (
  SELECT kmeans_cluster, count(*) AS customers, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM frequency GROUP BY kmeans_cluster
)
SELECT q.kmeans_cluster, q.customers, q.q1, q.median, q.q3,
  min(f.value) FILTER (WHERE f.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(f.value) FILTER (WHERE f.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
FROM quartiles q JOIN frequency f ON q.kmeans_cluster = f.kmeans_cluster
GROUP BY ALL"""

CROSS_SELL_RECOMMENDATIONS = """
WITH catalog AS (SELECT DISTINCT sku, category, is_active FROM products WHERE sku IS NOT NULL),
bought AS (
  SELECT DISTINCT customer_id, sku FROM order_lines
  WHERE customer_id IS NOT NULL AND sku IN (SELECT sku FROM catalog)
),
buyers AS (SELECT sku, count(*) AS n FROM bought GROUP BY sku),
together AS (
  SELECT a.sku AS sku, b.sku AS other, count(*) AS n
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.sku <> b.sku GROUP BY 1, 2
),
scored AS (
  SELECT b.customer_id, t.other AS sku, round(sum(t.n / sqrt(x.n::DOUBLE * y.n)), 6) AS score
  FROM bought b JOIN together t ON b.sku = t.sku JOIN buyers x ON t.sku = x.sku JOIN buyers y ON t.other = y.sku
  WHERE b.customer_id IN (SELECT customer_id FROM profiles) GROUP BY 1, 2
),
ranked AS (
  SELECT s.customer_id, row_number() OVER (PARTITION BY s.customer_id ORDER BY s.score DESC, s.sku)::INTEGER AS position,
         s.sku, c.category, s.score
  FROM scored s JOIN catalog c ON s.sku = c.sku AND c.is_active
  LEFT JOIN bought o ON s.customer_id = o.customer_id AND s.sku = o.sku
  WHERE o.sku IS NULL AND s.score > 0
)
SELECT * FROM ranked WHERE position <= 5"""

REFERENCE_SQL.update(
    {
        "persona_revenue_share": PERSONA_REVENUE_SHARE,
        "order_frequency_by_cluster": ORDER_FREQUENCY_BY_CLUSTER,
        "cross_sell_recommendations": CROSS_SELL_RECOMMENDATIONS,
    }
)


def _segments_at(date: str) -> str:
    """Nine-rule segments as of a date, from what was known before it."""
    end = f"TIMESTAMP '{date} 00:00:00'"
    known = RFM_SEGMENTS_9.replace(SNAPSHOT, end).replace("FROM order_lines", f"FROM order_lines WHERE order_ts < {end}")
    for name in ("p", "p2"):
        known = known.replace(f"FROM profiles {name} ", f"FROM (SELECT * FROM profiles WHERE signup_date < {end}) {name} ")
        known = known.replace(f"FROM profiles {name}\n", f"FROM (SELECT * FROM profiles WHERE signup_date < {end}) {name}\n")
    return f"SELECT DATE '{date}' AS date, customer_id, Monetary, RFM_Segment FROM ({known})"


_QUARTER_ENDS = ["2024-03-31", "2024-06-30", "2024-09-30", "2024-12-31"]

SEGMENT_MIGRATION = f"""
WITH placed AS ({" UNION ALL ".join(_segments_at(d) for d in _QUARTER_ENDS)}),
dates AS (SELECT date AS from_date, lead(date) OVER (ORDER BY date) AS to_date FROM (SELECT DISTINCT date FROM placed)),
moves AS (
  SELECT d.from_date, d.to_date, f.RFM_Segment AS from_segment, t.RFM_Segment AS to_segment, count(*) AS customers,
         {esum("t.Monetary", 2)} AS revenue
  FROM placed t JOIN dates d ON t.date = d.to_date
  LEFT JOIN placed f ON f.customer_id = t.customer_id AND f.date = d.from_date GROUP BY ALL
)
SELECT *, 100.0::DOUBLE * customers / sum(customers) OVER (PARTITION BY from_date, from_segment) AS pct FROM moves"""

CAMPAIGN_ATTRIBUTION = f"""
WITH seg AS ({RFM_SEGMENTS_9}),
{MATCHED_LINES.strip()}, {GROSS_LINES.strip()},
orders AS (
  SELECT customer_id, order_id, min(order_ts) AS at, coalesce(sum(line_total), 0) AS revenue
  FROM gross WHERE customer_id IN (SELECT customer_id FROM profiles) GROUP BY ALL
),
channels(type, contact_channel) AS (
  VALUES ('email opened', 'Email'), ('email clicked', 'Email'), ('sms delivered', 'SMS'), ('sms clicked', 'SMS'),
         ('push notification opened', 'Push')
),
contacts AS (
  SELECT a.customer_id, a.activity_ts AS at, max_by({{'channel': c.contact_channel, 'campaign': a.campaign}}, a.activity_id) AS contact
  FROM activities a JOIN channels c ON lower(trim(a.activity_type)) = c.type GROUP BY ALL
)
SELECT s.RFM_Segment, c.contact.channel AS contact_channel, c.contact.campaign AS campaign, count(*) AS orders,
  count(DISTINCT o.customer_id) AS customers, sum(o.revenue)::DECIMAL(18,2) AS revenue
FROM orders o JOIN seg s ON o.customer_id = s.customer_id
ASOF LEFT JOIN contacts c ON o.customer_id = c.customer_id AND o.at >= c.at
GROUP BY ALL"""

REFERENCE_SQL.update({"segment_migration": SEGMENT_MIGRATION, "campaign_attribution": CAMPAIGN_ATTRIBUTION})
