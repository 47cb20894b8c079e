"""Upserting streaming results into a versioned Parquet table.

Each micro-batch writes a complete snapshot as version ``batch_id``, built from
the newest version older than that batch. Spark re-runs a failed batch with
the same id and the same input, so a retry simply rewrites the same version:
results are neither lost nor counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clientlens.session import stable
from clientlens.sources.outputs import latest_version, read_version, write_version


def upsert_batch(updates: DataFrame, root: str, key: Sequence[str], schema: T.StructType, batch_id: int) -> None:
    """Replace the rows of ``key`` present in ``updates`` and keep the others."""
    spark = updates.sparkSession
    base = latest_version(spark, root, before=batch_id)
    updates = updates.select(*[f.name for f in schema.fields])
    if base is None:
        merged = updates
    else:
        old = read_version(spark, root, base, schema)
        cond = None
        for k in key:
            c = old[k].eqNullSafe(updates[k])
            cond = c if cond is None else cond & c
        merged = old.join(updates, cond, "left_anti").unionByName(updates)
    write_version(stable(merged), root, batch_id)


def upsert_writer(root: str, key: Sequence[str], schema: T.StructType):
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, root, key, schema, batch_id)

    return write
