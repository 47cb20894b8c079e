"""Scalar column expressions with the exact numeric semantics the analyses need.

All helpers return pyspark Columns built from built-in functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshot date of the analyses unless a caller passes another one.
DEFAULT_SNAPSHOT = "2024-12-31 00:00:00"

_MICROS_PER_DAY = 86_400_000_000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even, as rint(x * 10^d) / 10^d.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal
    expansion; both disagree with the binary-double rounding used by NumPy.
    """
    scale = float(10**digits)
    x = _col(c).cast("double")
    if digits == 0:
        return F.rint(x)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def clip(c, lower=None, upper=None) -> Column:
    """Clamp to [lower, upper]; NULL stays NULL (greatest/least alone skip NULLs)."""
    x = _col(c)
    out = x
    if lower is not None:
        out = F.greatest(out, F.lit(lower))
    if upper is not None:
        out = F.least(out, F.lit(upper))
    return F.when(x.isNull(), F.lit(None)).otherwise(out)


def safe_divide(a, b) -> Column:
    """Division that yields NULL instead of failing on a zero divisor."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def ln1p(c) -> Column:
    return F.log1p(_col(c).cast("double"))


def snapshot_literal(value=None) -> Column:
    """A TIMESTAMP_NTZ literal for the snapshot (string, date or datetime)."""
    if value is None:
        value = DEFAULT_SNAPSHOT
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def whole_days(start, end) -> Column:
    """Elapsed whole days from ``start`` to ``end``, floored (so -0.5 days is -1)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")


def type_key(c, suffix: str = "_count") -> Column:
    """Normalised activity-type column name: trimmed, lower case, spaces to underscores."""
    base = F.regexp_replace(F.lower(F.trim(_col(c))), " ", "_")
    return F.concat(base, F.lit(suffix))


# Decimal places to which each stored customer metric is already rounded.
METRIC_SCALES = {
    "total_revenue": 2,
    "total_profit": 2,
    "estimated_clv": 2,
    "order_frequency": 3,
    "return_rate": 2,
    "profit_margin": 2,
    "engagement_index": 2,
    "purchase_intensity": 2,
    "revenue_per_day": 4,
    "Monetary": 2,
}


def exact_sum(c, scale: int) -> Column:
    """Sum of a double already rounded to ``scale`` decimals, added exactly as DECIMAL(38, scale).

    Double sums depend on the order of addition, which depends on
    partitioning; summing the decimal values makes the result, and any
    rounding of it, independent of how the rows were split.
    """
    return F.sum(_col(c).cast(f"decimal(38,{scale})")).cast("double")


def exact_mean(c, scale: int | None) -> Column:
    """Mean of a column rounded to ``scale`` decimals, summed exactly; plain mean when scale is None."""
    if scale is None:
        return F.avg(_col(c))
    return exact_sum(c, scale) / F.count(_col(c))
