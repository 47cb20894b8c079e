"""Daily gross revenue per sales channel from a stream of order-line exports.

Duplicated lines are removed by a stateful de-duplication on the line key, and
revenue is aggregated by the line's own order day, so a late line updates
the day it belongs to (no watermark, nothing is dropped). Results are
upserted per (order_day, channel) in update mode.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientlens.functions import round_half_even
from clientlens.sources.outputs import Resumed, read_latest
from clientlens.sources.schemas import ORDER_LINES
from clientlens.streaming.exports import arriving
from clientlens.streaming.results import upsert_writer

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("order_day", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("revenue", T.DecimalType(18, 2)),
        T.StructField("returned_lines", T.LongType()),
    ]
)


def gross_amount():
    """round(price * quantity * (1 - discount), 2) half to even, as cents."""
    return round_half_even(
        F.col("unit_price") * F.col("quantity") * (F.lit(1.0) - F.col("discount_pct")), 2
    ).cast("decimal(18,2)")


def daily_channel_revenue(order_lines: DataFrame) -> DataFrame:
    distinct = order_lines.dropDuplicates(["order_id", "line_number"])
    agg = distinct.groupBy(F.to_date("order_ts").alias("order_day"), "channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(gross_amount()).alias("_revenue"),
        F.count_if(F.col("is_return")).alias("returned_lines"),
    )
    return agg.select(
        "order_day",
        "channel",
        "lines",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        "returned_lines",
    )


def run_revenue_stream(
    spark: SparkSession, export_path: str, results: str, checkpoint: str, files_per_batch: int | None = 1
) -> DataFrame:
    stream = arriving(spark, export_path, ORDER_LINES, files_per_batch)
    query = (
        daily_channel_revenue(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_writer(results, ["order_day", "channel"], RESULT_SCHEMA))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest(spark, results, RESULT_SCHEMA)


def daily_channel_revenue_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per order day and channel from the order-line exports of ``source_dir``, streamed."""
    exports = os.path.join(source_dir, "order_lines*.parquet")
    run = Resumed(spark, "revenue_stream", exports)
    found = run_revenue_stream(spark, exports, run.folder("results"), run.folder("checkpoint"), None)
    run.finish()
    return found
