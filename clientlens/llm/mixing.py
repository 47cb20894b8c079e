"""Mixing sources to target weights without repeating any of them too often.

Every source should fill its share of the mix by weight, but a small source would
have to be repeated endlessly for that. Capped water-filling clamps such sources
at a maximum number of epochs and gives what they leave to the others by weight,
again and again until no source is above its cap. A source's target is then met to
the word: all its documents are taken a whole number of times, and a seeded random
part of them once more, the last of those in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from clientlens.operators.common import broadcast_if_small
from clientlens.session import stable

#: Slices of a source's random order; only the slice in which the target is reached is sorted.
_SLICE_BITS = 12
_MAX_BROADCAST_SOURCES = 100_000


def count_words(text: Column) -> Column:
    """Number of runs without space, tab or line break; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float = 3.0, share: float = 1.0) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    The targets add up to ``share`` of all sizes, or to all caps where those are
    less. A source without size or without a positive weight gets 0. Each round is
    one aggregate over the sources; it ends when no further source is clamped.
    """
    sources = stable(sources)
    weight = F.when((F.col("weight") > 0) & (F.col("source_size") > 0), F.col("weight").cast("double")).otherwise(0.0)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, clamped = 0.0, -1
    while True:
        free = (cap > weight * level) & (weight > 0)
        row = sources.agg(
            F.sum(F.when(free, weight)),
            F.sum(F.when(~free & (weight > 0), cap)),
            F.count(F.when(~free, 1)),
        ).first()
        if not row[0]:
            level = float("inf")
            break
        if row[2] == clamped:
            break
        clamped, level = row[2], (budget - (row[1] or 0.0)) / row[0]
    return sources.withColumn(
        "target", F.when(weight > 0, F.least(cap, weight * F.lit(level))).otherwise(F.lit(0.0))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: float = 3.0,
    share: float = 1.0,
    seed: int = 1,
    text: str = "text",
    source: str = "source",
    output: str = "mix",
) -> DataFrame:
    """All rows and columns of ``docs`` plus the struct ``output``; a column of that name is replaced.

    ``weights`` has one row (source, weight) for each source; a null source is a
    source of its own, and one without a weight is left out of the mix. The struct
    holds the document's ``size`` in words, its ``source_size`` and ``target``, the
    number of whole ``copies`` to take, the words of a last copy in ``part``, and
    both together as ``taken``. A document without words is never taken. A document's place in the random order depends on
    the seed and its whole row's text and source only, so reruns agree; rows that
    are equal in both share what falls on them.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != output]).alias("doc"),
        F.col(f"`{source}`").alias("source"),
        count_words(F.col(f"`{text}`")).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in _ids(docs, text)]), 1).alias("place"),
    )
    sizes = stable(rows.select("source", "size", "place"))
    slices = sizes.groupBy("source", F.shiftright("place", 63 - _SLICE_BITS).alias("slice")).agg(
        F.sum("size").alias("size")
    )
    totals = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("of"), "weight")
    plan = water_fill(
        totals.join(named, totals["source"].eqNullSafe(named["of"]), "left").drop("of"), max_epochs, share
    )
    size = F.greatest("source_size", F.lit(1))
    plan = plan.withColumn("copies", F.floor(F.col("target") / size + 1e-9)).withColumn(
        "rest", F.greatest(F.round(F.col("target")) - F.col("copies") * F.col("source_size"), F.lit(0)).cast("long")
    )
    plan = stable(_turning_points(sizes, slices, plan))
    plan = broadcast_if_small(plan.withColumnRenamed("source", "of"), _MAX_BROADCAST_SOURCES)
    extra = (
        F.when(F.col("place") < F.col("turn"), F.col("size"))
        .when(F.col("place") == F.col("turn"), F.least("size", "turn_part"))
        .otherwise(0)
    )
    whole = (extra == F.col("size")) & (F.col("size") > 0)
    joined = rows.join(plan, rows["source"].eqNullSafe(plan["of"]), "left")
    return joined.select(
        "doc.*",
        F.struct(
            "size",
            "source_size",
            "target",
            F.when(F.col("size") == 0, F.lit(0)).otherwise(F.col("copies") + whole.cast("long")).alias("copies"),
            F.when(whole, F.lit(0)).otherwise(extra).cast("long").alias("part"),
            (F.col("copies") * F.col("size") + extra).cast("long").alias("taken"),
        ).alias(output),
    )


def _ids(docs: DataFrame, text: str) -> list[str]:
    """Columns that place a row in the random order: its key, where there is one, and its text."""
    return [c for c in ("doc_id", text) if c in docs.columns]


def _turning_points(sizes: DataFrame, slices: DataFrame, plan: DataFrame) -> DataFrame:
    """Add where in its random order each source reaches its ``rest``, and the words still taken there.

    The sums per slice find the slice; only that slice of each source is sorted.
    """
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    named = plan.select(F.col("source").alias("of"), "rest")
    turning = slices.join(named, slices["source"].eqNullSafe(named["of"])).where(
        (F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest"))
    )
    turning = turning.select("of", "slice", "before", "rest")
    at = sizes["source"].eqNullSafe(turning["of"]) & (
        F.shiftright(sizes["place"], 63 - _SLICE_BITS) == turning["slice"]
    )
    # rows of one place (equal texts) are reached together
    places = sizes.join(broadcast_if_small(turning, _MAX_BROADCAST_SOURCES), at).groupBy(
        "of", "place", "before", "rest"
    ).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    so_far = Window.partitionBy("of").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    places = places.withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(so_far), F.lit(0)))
    turn = places.where(
        (F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest"))
    ).select(
        "of", F.col("place").alias("turn"), F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("turn_part")
    )
    return plan.join(turn, plan["source"].eqNullSafe(turn["of"]), "left").drop("of", "rest")


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), source: str = "source") -> DataFrame:
    """One row (source, weight) per source: the weights of ``cycle`` in turn, by source name, null last."""
    names = docs.select(F.col(f"`{source}`").alias("source")).distinct()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle)
    return names.select("source", F.element_at(F.array(*[F.lit(w) for w in cycle]), turn + 1).alias("weight"))


def materialise(mixed: DataFrame, text: str = "text", mix: str = "mix") -> DataFrame:
    """The training rows of a mix: every document as often as it is taken, the last copy cut to its part.

    The column ``copy`` counts a document's copies from 1; a column of that name
    is replaced, and the struct ``mix`` goes. Null texts and texts without words
    have nothing to train on and get no row.
    """
    columns = [c for c in mixed.columns if c not in (mix, "copy")]
    part = F.col(mix)["part"]
    copies = F.col(mix)["copies"] + (part > 0).cast("long")
    numbered = mixed.where(copies > 0).select(
        *[F.col(f"`{c}`") for c in columns], F.col(mix), F.explode(F.sequence(F.lit(1), copies)).alias("copy")
    )
    words = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    start = F.array_join(F.slice(words, F.lit(1), part.cast("int")), "")
    cut = F.when(F.col("copy") > F.col(mix)["copies"], start).otherwise(F.col(f"`{text}`"))
    return numbered.withColumn(text, cut).drop(mix)
