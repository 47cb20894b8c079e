"""Descriptive statistics over customer tables.

Quantiles are exact order statistics fetched through the distributed rank
(see ``ranking``); several metrics are unpivoted and ranked in one pass with
the metric as the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions import METRIC_SCALES, exact_mean, round_half_even
from clientlens.operators.common import broadcast_if_small
from clientlens.operators.ranking import exact_quantiles

DESCRIBE_STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def unpivot(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), name: str = "metric", value: str = "value") -> DataFrame:
    """(keep..., metric, value) rows, values as double; one row per input row and column."""
    entries = F.array(
        *[F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast("double").alias(value)) for c in columns]
    )
    return df.select(*keep, F.explode(entries).alias("_e")).select(*keep, f"_e.{name}", f"_e.{value}")


def describe(df: DataFrame, columns: Sequence[str], digits: int | None = None, scales: dict | None = None) -> DataFrame:
    """Eight statistics (count, mean, sample std, min, quartiles, max) per column.

    Returns one row per statistic and one column per input column. A column
    with no values has count 0 and NULL elsewhere.
    """
    spark = df.sparkSession
    long = unpivot(df, columns).where(F.col("value").isNotNull())
    scales = METRIC_SCALES if scales is None else scales
    mean = None
    for c in columns:
        m = exact_mean("value", scales.get(c))
        mean = F.when(F.col("metric") == c, m) if mean is None else mean.when(F.col("metric") == c, m)
    basic = long.groupBy("metric").agg(
        F.count(F.lit(1)).cast("double").alias("count"),
        mean.alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    basic_long = basic.select(
        "metric",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).alias("v")) for s in ["count", "mean", "std", "min", "max"]])
        ).alias("_s"),
    ).select("metric", "_s.statistic", "_s.v")
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["metric"])
    q_long = qs.select(
        "metric",
        F.element_at(F.array(F.lit("25%"), F.lit("50%"), F.lit("75%")), F.col("p_index") + 1).alias("statistic"),
        F.col("quantile").alias("v"),
    )
    grid = spark.createDataFrame(
        [(c, s, i) for c in columns for i, s in enumerate(DESCRIBE_STATISTICS)],
        "metric string, statistic string, _order int",
    )
    values = basic_long.unionByName(q_long)
    full = grid.join(values, ["metric", "statistic"], "left").withColumn(
        "v",
        F.when((F.col("statistic") == "count") & F.col("v").isNull(), F.lit(0.0)).otherwise(F.col("v")),
    )
    if digits is not None:
        full = full.withColumn("v", round_half_even(F.col("v"), digits))
    wide = full.groupBy("statistic", "_order").pivot("metric", list(columns)).agg(F.first("v"))
    return wide.orderBy("_order").drop("_order")


def winsorize(df: DataFrame, columns: Sequence[str], upper: float = 0.99, id_col: str = "customer_id") -> DataFrame:
    """Cap each column at its exact ``upper`` quantile; values become doubles."""
    long = unpivot(df, columns, keep=[id_col])
    caps = {r["metric"]: r["quantile"] for r in exact_quantiles(long, "value", [upper], ["metric"]).collect()}
    out = [id_col]
    for c in columns:
        x = F.col(f"`{c}`").cast("double")
        cap = caps.get(c)
        out.append((F.least(x, F.lit(cap)) if cap is not None else x).alias(c))
    return df.select(*out)


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width bins per column with empty bins kept, plus each column's median.

    A constant column has only bin 1. Bin edges are lo + (b-1) * width.
    """
    long = unpivot(df, columns).where(F.col("value").isNotNull())
    ranges = long.groupBy("metric").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    medians = exact_quantiles(long, "value", [0.5], ["metric"]).select(
        "metric", F.col("quantile").alias("metric_median")
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    ranges = ranges.withColumn("width", width)
    binned = (
        # one row per metric of the call
        long.join(F.broadcast(ranges), "metric")
        .withColumn(
            "bin",
            F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
                F.least(F.lit(bins), (F.floor((F.col("value") - F.col("lo")) / F.col("width")) + 1).cast("int"))
            ),
        )
        .groupBy("metric", "bin")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    grid = ranges.select(
        "metric",
        "lo",
        "width",
        F.explode(
            F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))
        ).alias("bin"),
    )
    return (
        grid.join(binned, ["metric", "bin"], "left")
        .join(medians, "metric", "left")
        .select(
            "metric",
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + (F.col("bin") - F.lit(1)) * F.col("width")).alias("bin_low"),
            (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_high"),
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
            "metric_median",
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair (later column, earlier column).

    Two passes: the column means, then the cross-product sums of the centred
    vectors (per-task NumPy sums added by a small grouped aggregate), which is
    the numerically stable form. NULL where either column is constant.
    """
    from clientlens.operators.moments import moments

    spark = df.sparkSession
    cols = [F.col(f"`{c}`").cast("double") for c in columns]
    means_row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    means = [float(means_row[f"m{i}"] or 0.0) for i in range(len(cols))]
    centred = df.select(F.array(*[c - F.lit(m) for c, m in zip(cols, means)]).alias("_x"))
    d = len(cols)
    _, _, cov = moments(centred, "_x", d)[None]
    rows = []
    for i in range(d):
        for j in range(i):
            sii, sjj, sij = cov[i, i], cov[j, j], cov[i, j]
            if sii <= 0 or sjj <= 0:
                value = None
            else:
                value = float(max(-1.0, min(1.0, sij / (sii**0.5 * sjj**0.5))))
            rows.append((columns[i], columns[j], value))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, correlation double")


def box_stats(long: DataFrame, group_by: Sequence[str], value: str = "value") -> DataFrame:
    """Quartiles and 1.5 IQR whiskers per group of (group..., value) rows."""
    group_by = list(group_by)
    qs = exact_quantiles(long, value, [0.25, 0.5, 0.75], group_by)
    wide = qs.groupBy(*group_by).agg(
        *[F.max(F.when(F.col("p_index") == i, F.col("quantile"))).alias(n) for i, n in enumerate(["q1", "median", "q3"])]
    )
    wide = wide.withColumn("_iqr", F.col("q3") - F.col("q1"))
    joined = long.join(broadcast_if_small(wide), group_by)
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("_iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("_iqr")
    return joined.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("customers"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col(value) >= lo_fence, F.col(value))).alias("whisker_low"),
        F.max(F.when(F.col(value) <= hi_fence, F.col(value))).alias("whisker_high"),
    )


def share_of_total(df: DataFrame, value: str, out: str, digits: int | None = None) -> DataFrame:
    """100 * value / total of value over the (small, aggregated) frame; NULL if the total is 0."""
    total = F.sum(F.col(value)).over(Window.partitionBy(F.lit(0)))
    pct = F.try_divide(F.col(value).cast("double") * F.lit(100.0), F.nullif(total.cast("double"), F.lit(0.0)))
    if digits is not None:
        pct = round_half_even(pct, digits)
    return df.withColumn(out, pct)


def lowest_hashes(df: DataFrame, hashed: Column, size: int) -> DataFrame:
    """The rows of least hash: at least ``size`` if there are as many, and seldom many more.

    Hashes are spread evenly, so their number tells where to draw the line.
    """
    share = 1.2 * (size + 100) / max(df.count(), 1)
    while share < 1:
        low = df.where(hashed < F.lit(int((share - 0.5) * 2**64)))
        if low.count() >= size:
            return low
        share *= 2
    return df


def sample_rows(df: DataFrame, id_col: str, size: int = 800, seed: int = 42) -> DataFrame:
    """Exactly min(size, n) distinct rows, reproducible from the seed.

    Rows are ordered by a seeded 64-bit hash of the id (ties by id) and the
    first ``size`` are kept. Only rows of low hash are ordered, so the driver sees
    little more than ``size`` rows, however many tasks there are.
    """
    hashed = F.xxhash64(F.lit(seed), F.col(id_col))
    return lowest_hashes(df, hashed, size).orderBy(hashed, F.col(id_col)).limit(size)
