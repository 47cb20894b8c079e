"""As-of join: the latest earlier event of the same key for each row.

Rows and events are sorted together by key and time, and the last event seen is
carried forward. The sort is split by ranges of (key, time), so a key with a large
share of all rows lies in as many tasks as it needs; the event that a task has to
start with comes from a table with one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.session import shuffle_partitions, stable


def latest_before(rows: DataFrame, events: DataFrame, key: str, time: str, event: Column, tie: str) -> DataFrame:
    """All columns of ``rows`` plus ``event``: that of the last of ``events`` with the same key at or before ``time``.

    Both tables have ``key`` and ``time``. Of events at one time the one with the
    largest ``tie`` counts. Rows without an earlier event, or with a null key or
    time, get a null.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    known = rows[key].isNotNull() & rows[time].isNotNull()
    asked = rows.where(known).select(F.col(key).alias("key"), F.col(time).alias("time"), carried.alias("row"))
    happened = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("key"), F.col(time).alias("time"), F.col(tie).alias("tie"), event.alias("event")
    )
    both = happened.unionByName(asked, allowMissingColumns=True)
    # at one time events come before rows, so that they count for them
    order = [F.col("time"), F.col("row").isNotNull(), F.col("tie")]
    parts = shuffle_partitions(rows.sparkSession)
    placed = stable(both.repartitionByRange(parts, "key", *order).withColumn("part", F.spark_partition_id()))

    # what each part ends with, and thereby what the next one starts with
    newest = F.struct("time", "tie")
    ends = placed.groupBy("part", "key").agg(F.max_by("event", F.when(F.col("event").isNotNull(), newest)).alias("event"))
    ends = ends.groupBy("part").agg(F.max("key").alias("key"), F.max_by("event", "key").alias("event"))
    so_far = Window.partitionBy("key").orderBy("part")
    following = Window.partitionBy(F.lit(0)).orderBy("part")  # one row per part
    starts = ends.withColumn("event", F.last("event", ignorenulls=True).over(so_far)).select(
        F.lead("part").over(following).alias("part"), "key", F.col("event").alias("before")
    )

    here = Window.partitionBy("part", "key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = placed.withColumn("event", F.last("event", ignorenulls=True).over(here)).where(F.col("row").isNotNull())
    found = found.join(F.broadcast(starts.where("part IS NOT NULL")), ["part", "key"], "left")
    found = found.select("row.*", F.coalesce("event", "before").alias("event"))
    return found.unionByName(rows.where(~known), allowMissingColumns=True)
