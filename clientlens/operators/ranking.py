"""Distributed global ranks, exact quantiles and score bins.

A window with no PARTITION BY sorts the whole table in one task, and exact
``percentile`` buffers every distinct value of a group in one task. Both break
down for a large customer base. Instead, rows are range-partitioned on the
sort key (ties broken by a unique id), sorted inside each partition, numbered,
and checkpointed so the sampled range bounds can never be recomputed
differently. Per-partition counts (a table of #partitions x #groups rows) give
each partition its offset, which is broadcast back.

Quantiles then only need the two order statistics around each position, which
are fetched by rank: a handful of rows per group and probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.session import shuffle_partitions, stable

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_rank(
    df: DataFrame,
    order_by: Sequence[str | Column],
    group_by: Sequence[str] = (),
    rank_col: str = "rank",
    size_col: str = "group_size",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank_col`` in ascending ``order_by`` within each group, and the group size.

    ``order_by`` should end with a unique column when ranks must be
    reproducible row by row. Groups must be few (metrics, segments); the rows of
    one group may be arbitrarily many and are spread across partitions.
    """
    group_by = list(group_by)
    keys = [F.col(g) for g in group_by] + [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = num_partitions or shuffle_partitions(df.sparkSession)
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = stable(numbered).withColumn("_pidx", F.shiftright(F.col("_mid"), _PART_SHIFT))
    counts = numbered.groupBy("_pidx", *group_by).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    in_group = Window.partitionBy(*group_by) if group_by else Window.partitionBy(F.lit(0))
    offsets = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_cnt").over(in_group.orderBy("_pidx").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).withColumn(size_col, F.sum("_cnt").over(in_group))
    offsets = offsets.drop("_cnt")
    join_keys = ["_pidx"] + group_by
    cond = None
    for k in join_keys:
        c = numbered[k].eqNullSafe(offsets[k])
        cond = c if cond is None else cond & c
    # offsets has one row per (partition, group): bounded by the partition count for few groups
    joined = numbered.join(F.broadcast(offsets), cond, "inner")
    for k in join_keys:
        joined = joined.drop(offsets[k])
    return joined.withColumn(
        rank_col, (F.col("_before") + (F.col("_mid") - F.col("_first")) + F.lit(1)).cast("bigint")
    ).drop("_mid", "_pidx", "_first", "_before")


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_by: Sequence[str] = (),
    ranked: DataFrame | None = None,
) -> DataFrame:
    """Exact linearly interpolated quantiles per group.

    For n values sorted ascending, quantile p is taken at 0-based position
    (n - 1) * p, interpolating between the two neighbouring values. Returns
    (group..., p_index, p, quantile, group_size); NULL values are ignored.
    Pass ``ranked`` (output of ``global_rank`` on ``value_col``) to reuse ranks.
    """
    group_by = list(group_by)
    if ranked is None:
        # the row number lets range partitioning spread equal values over several tasks
        base = df.select(*group_by, value_col).where(F.col(value_col).isNotNull())
        base = base.withColumn("_tie", F.monotonically_increasing_id())
        ranked = global_rank(base, [value_col, "_tie"], group_by, rank_col="_r", size_col="_n").drop("_tie")
    else:
        ranked = ranked.withColumnRenamed("rank", "_r").withColumnRenamed("group_size", "_n")
    sizes = ranked.groupBy(*group_by).agg(F.max("_n").alias("_n")) if group_by else ranked.agg(
        F.max("_n").alias("_n")
    )
    prob_array = F.array(
        *[F.struct(F.lit(i).alias("p_index"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)]
    )
    positions = (
        sizes.where(F.col("_n").isNotNull())
        .select(*group_by, "_n", F.explode(prob_array).alias("_pp"))
        .select(*group_by, "_n", "_pp.p_index", "_pp.p")
        .withColumn("_pos", (F.col("_n") - F.lit(1)).cast("double") * F.col("p"))
        .withColumn("_lo", F.floor("_pos").cast("bigint") + 1)
        .withColumn("_hi", F.ceil("_pos").cast("bigint") + 1)
        .withColumn("_frac", F.col("_pos") - F.floor("_pos"))
    )
    wanted = positions.select(*group_by, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_r"))
    wanted = wanted.distinct()
    keys = group_by + ["_r"]
    cond = None
    for k in keys:
        c = ranked[k].eqNullSafe(wanted[k])
        cond = c if cond is None else cond & c
    # at most two ranks per (group, probability)
    picked = ranked.join(F.broadcast(wanted), cond, "left_semi").select(*group_by, "_r", value_col)
    renamed = [f"_g{i}" for i in range(len(group_by))]

    def side(rank_name: str, value_name: str) -> DataFrame:
        return picked.select(
            *[F.col(g).alias(r) for g, r in zip(group_by, renamed)],
            F.col("_r").alias(rank_name),
            F.col(value_col).cast("double").alias(value_name),
        )

    out = positions
    for rank_name, value_name in (("_lo", "_vlo"), ("_hi", "_vhi")):
        other = side(rank_name + "_k", value_name)
        cond = out[rank_name] == other[rank_name + "_k"]
        for g, r in zip(group_by, renamed):
            cond = cond & out[g].eqNullSafe(other[r])
        out = out.join(other, cond, "left").drop(rank_name + "_k", *renamed)
    q = F.when(F.col("_frac") == 0, F.col("_vlo")).otherwise(
        F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")
    )
    return out.select(*group_by, "p_index", "p", q.alias("quantile"), F.col("_n").alias("group_size"))


def quantile_list(df: DataFrame, value_col: str, probs: Sequence[float]) -> list[float | None]:
    """Exact quantiles of one ungrouped column as Python floats (a bounded, tiny result)."""
    rows = exact_quantiles(df, value_col, probs).orderBy("p_index").collect()
    out: list[float | None] = [None] * len(probs)
    for r in rows:
        out[r["p_index"]] = r["quantile"]
    return out


def grouped_quantile_map(
    df: DataFrame, value_col: str, probs: Sequence[float], group_by: Sequence[str]
) -> dict[tuple, list[float | None]]:
    """Exact quantiles per group as {group tuple: [q...]} for few groups."""
    rows = exact_quantiles(df, value_col, probs, group_by).collect()
    out: dict[tuple, list] = {}
    for r in rows:
        key = tuple(r[g] for g in group_by)
        out.setdefault(key, [None] * len(probs))[r["p_index"]] = r["quantile"]
    return out


def bin_by_edges(value: Column, edges: Sequence[float | None]) -> Column:
    """1 + number of edges strictly below the value (right-closed bins).

    A repeated edge leaves a bin empty; equal values always share a bin.
    """
    count = F.lit(0)
    for e in edges:
        if e is None:
            continue
        count = count + F.when(value > F.lit(float(e)), F.lit(1)).otherwise(F.lit(0))
    return F.when(value.isNull(), F.lit(None)).otherwise(count + F.lit(1)).cast("int")


def rank_bin(rank: Column, size: Column, q: int) -> Column:
    """Bin of a unique 1-based rank r among n rows: max(1, ceil((r-1)q/(n-1))), 1 when n = 1."""
    a = (rank - F.lit(1)) * F.lit(q)
    b = size - F.lit(1)
    ceil_div = F.when(b > 0, F.floor((a + b - F.lit(1)) / b)).otherwise(F.lit(1))
    return F.when(size <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div)).cast("int")


def quantile_score(df: DataFrame, value_col: str, q: int = 5, reverse: bool = False, out_col: str = "score") -> DataFrame:
    """Score on interpolated value quantiles; ``reverse`` makes the smallest values score q."""
    probs = [i / q for i in range(1, q)]
    edges = quantile_list(df, value_col, probs)
    b = bin_by_edges(F.col(value_col), edges)
    return df.withColumn(out_col, (F.lit(q + 1) - b).cast("int") if reverse else b)


def rank_table(df: DataFrame, id_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Rank several columns in one range-partitioned pass over unpivoted rows.

    Returns (id_col, _metric, _value, _rank, _n): ranks are 1-based within each
    metric in ascending (value, id) order, and _n is the metric's row count
    (NULL values excluded).
    """
    long = df.select(
        id_col,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("_metric"), F.col(m).cast("double").alias("_value"))
                    for m in value_cols
                ]
            )
        ).alias("_mv"),
    ).select(id_col, "_mv._metric", "_mv._value")
    long = long.where(F.col("_value").isNotNull())
    return global_rank(long, ["_value", id_col], ["_metric"], rank_col="_rank", size_col="_n")


def quantiles_from_ranks(ranked: DataFrame, metric: str, probs: Sequence[float]) -> list[float | None]:
    """Exact quantiles of one metric of a ``rank_table`` result."""
    one = ranked.where(F.col("_metric") == metric).select(
        F.col("_value"), F.col("_rank").alias("rank"), F.col("_n").alias("group_size")
    )
    rows = exact_quantiles(one, "_value", probs, ranked=one).orderBy("p_index").collect()
    out: list[float | None] = [None] * len(probs)
    for r in rows:
        out[r["p_index"]] = r["quantile"]
    return out


def scores_from_ranks(ranked: DataFrame, id_col: str, value_cols: dict[str, str], q: int = 5) -> DataFrame:
    """Pivot rank bins of a ``rank_table`` result back to (id_col, score columns...)."""
    scored = ranked.withColumn("_score", rank_bin(F.col("_rank"), F.col("_n"), q))
    return scored.groupBy(id_col).agg(
        *[
            F.max(F.when(F.col("_metric") == m, F.col("_score"))).cast("int").alias(out)
            for m, out in value_cols.items()
        ]
    )


def rank_scores(
    df: DataFrame,
    id_col: str,
    value_cols: dict[str, str],
    q: int = 5,
) -> DataFrame:
    """Rank-based scores for several columns at once: {value column: score column}.

    Ties are split by ``id_col`` in ascending order.
    """
    return scores_from_ranks(rank_table(df, id_col, list(value_cols)), id_col, value_cols, q)
