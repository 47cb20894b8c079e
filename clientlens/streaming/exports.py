"""Export files as a stream, in batches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Files of one batch together. Each batch rewrites the results so far, so a backlog of
#: many small exports must not become as many batches.
BATCH_BYTES = 1 << 30


def arriving(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The export files of ``path``, ``files_per_batch`` at a time, by default as many as ``BATCH_BYTES`` hold."""
    name, most = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(name, most).parquet(path)
