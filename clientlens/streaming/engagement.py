"""Per-customer engagement totals maintained from a stream of activity exports.

Duplicated exports are removed by a stateful de-duplication on activity_id
(no watermark, so no event is ever dropped for arriving late; on a cluster
use the RocksDB state store for this state). The aggregation by customer is
partial in each task before the state shuffle, so the busiest account does
not concentrate raw events in one task. Results are written in update mode,
upserted into a versioned table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientlens.functions import round_half_even
from clientlens.sources.outputs import Resumed, read_latest
from clientlens.sources.schemas import ACTIVITIES
from clientlens.streaming.exports import arriving
from clientlens.streaming.results import upsert_writer

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("last_activity_ts", T.TimestampNTZType()),
        T.StructField("avg_engagement_score", T.DoubleType()),
        T.StructField("campaigns", T.LongType()),
        T.StructField("mobile_events", T.LongType()),
    ]
)


def engagement_totals(activities: DataFrame) -> DataFrame:
    """Streaming (or batch) per-customer totals; the batch result equals the final stream state."""
    distinct = activities.dropDuplicates(["activity_id"]).where(F.col("customer_id").isNotNull())
    agg = distinct.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("activity_ts").alias("last_activity_ts"),
        F.avg("engagement_score").alias("_avg"),
        F.collect_set("campaign").alias("_campaigns"),
        F.count_if(F.col("device") == "Mobile").alias("mobile_events"),
    )
    return agg.select(
        "customer_id",
        "events",
        "last_activity_ts",
        round_half_even(F.col("_avg"), 2).alias("avg_engagement_score"),
        F.size("_campaigns").cast("bigint").alias("campaigns"),
        "mobile_events",
    )


def run_activity_stream(
    spark: SparkSession, export_path: str, results: str, checkpoint: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Process every export file available now, then return the result table."""
    stream = arriving(spark, export_path, ACTIVITIES, files_per_batch)
    query = (
        engagement_totals(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_writer(results, ["customer_id"], RESULT_SCHEMA))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest(spark, results, RESULT_SCHEMA)


def activity_stream_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement totals per customer from the activity exports of ``source_dir``, streamed."""
    exports = os.path.join(source_dir, "activities*.parquet")
    run = Resumed(spark, "activity_stream", exports)
    found = run_activity_stream(spark, exports, run.folder("results"), run.folder("checkpoint"), None)
    run.finish()
    return found
