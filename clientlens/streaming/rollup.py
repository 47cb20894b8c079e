"""Per-customer order totals kept current as order-line exports arrive.

The stream commits its progress after each micro-batch (Structured Streaming
checkpoint) and resumes after a stop from the last committed batch. Each batch
is merged with ``foreachBatch``:

1. its distinct lines minus lines already stored by earlier batches are
   written as the batch's partition of a seen-lines table (rewriting the same
   partition on a retry);
2. orders new to a customer are found against the earlier lines;
3. per-customer deltas are added to the previous totals snapshot and written
   as the batch's version of the totals table.

Every step reads only data older than the batch, so a retried batch rewrites
exactly the same files: lines are never lost or counted twice, and late lines
are simply new lines. The final totals equal the aggregate of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientlens.session import stable
from clientlens.sources.outputs import Resumed, latest_version, path_exists, read_latest, read_version, write_version
from clientlens.sources.schemas import ORDER_LINES
from clientlens.streaming.exports import arriving
from clientlens.streaming.revenue import gross_amount

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_lines", T.LongType()),
        T.StructField("total_revenue", T.DecimalType(18, 2)),
        T.StructField("first_order_ts", T.TimestampNTZType()),
        T.StructField("last_order_ts", T.TimestampNTZType()),
    ]
)

LINE_KEY = ["order_id", "line_number"]

SEEN_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("batch", T.LongType()),
    ]
)


def _earlier_lines(spark: SparkSession, lines_root: str, batch_id: int) -> DataFrame | None:
    """Lines stored by batches before ``batch_id`` (partition pruning on the batch column)."""
    if not path_exists(spark, lines_root):
        return None
    return spark.read.schema(SEEN_SCHEMA).parquet(lines_root).where(F.col("batch") < batch_id)


def merge_batch(batch: DataFrame, batch_id: int, state_root: str) -> None:
    spark = batch.sparkSession
    lines_root = os.path.join(state_root, "lines")
    totals_root = os.path.join(state_root, "totals")
    incoming = (
        batch.where(F.col("customer_id").isNotNull())
        .dropDuplicates(LINE_KEY)
        .select(*LINE_KEY, "customer_id", "order_ts", gross_amount().alias("amount"))
    )
    earlier = _earlier_lines(spark, lines_root, batch_id)
    new = incoming if earlier is None else incoming.join(earlier.select(*LINE_KEY), LINE_KEY, "left_anti")
    new = stable(new)
    (
        new.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(lines_root)
    )
    orders = new.select("customer_id", "order_id").distinct()
    if earlier is not None:
        orders = orders.join(earlier.select("customer_id", "order_id").distinct(), ["customer_id", "order_id"], "left_anti")
    new_orders = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("d_orders"))
    delta = (
        new.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("d_lines"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("d_revenue"),
            F.min("order_ts").alias("d_first"),
            F.max("order_ts").alias("d_last"),
        )
        .join(new_orders, "customer_id", "left")
    )
    base_version = latest_version(spark, totals_root, before=batch_id)
    if base_version is None:
        base = spark.createDataFrame([], TOTALS_SCHEMA)
    else:
        base = read_version(spark, totals_root, base_version, TOTALS_SCHEMA)
    merged = base.join(delta, "customer_id", "full").select(
        "customer_id",
        (F.coalesce("total_orders", F.lit(0)) + F.coalesce("d_orders", F.lit(0))).cast("bigint").alias("total_orders"),
        (F.coalesce("total_lines", F.lit(0)) + F.coalesce("d_lines", F.lit(0))).cast("bigint").alias("total_lines"),
        (F.coalesce("total_revenue", F.lit(0)) + F.coalesce("d_revenue", F.lit(0))).cast("decimal(18,2)").alias("total_revenue"),
        F.least("first_order_ts", "d_first").alias("first_order_ts"),
        F.greatest("last_order_ts", "d_last").alias("last_order_ts"),
    )
    write_version(stable(merged), totals_root, batch_id)


def run_incremental_rollup(
    spark: SparkSession, export_path: str, state_root: str, checkpoint: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Process every export file available now, resuming from ``checkpoint``; return the totals."""
    stream = arriving(spark, export_path, ORDER_LINES, files_per_batch)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, state_root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest(spark, os.path.join(state_root, "totals"), TOTALS_SCHEMA)


def incremental_transaction_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order totals per customer kept incrementally from the order-line exports of ``source_dir``."""
    exports = os.path.join(source_dir, "order_lines*.parquet")
    run = Resumed(spark, "incremental_rollup", exports)
    found = run_incremental_rollup(spark, exports, run.folder("state"), run.folder("checkpoint"), None)
    run.finish()
    return found


def batch_totals(order_lines: DataFrame) -> DataFrame:
    """The same totals computed in one batch pass over the whole table."""
    lines = order_lines.where(F.col("customer_id").isNotNull()).dropDuplicates(LINE_KEY)
    return lines.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_lines"),
        F.coalesce(F.sum(gross_amount()), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )
