"""Bounded samples of labelled rows for fitting models, and the folds they come from."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its key written as text; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_sample(
    labelled: DataFrame, text: str, label: str, max_rows: int, max_characters: int
) -> pa.Table:
    """At most ``max_rows`` rows of (text, label), the same ones on every run.

    Rows come in the order of a hash of their text, so neither storage order nor a
    large source favours any, and copies count once. Null labels and texts are
    left out. Only hashes are ranked; texts travel once they are chosen.
    """
    rows = labelled.select(
        F.col(f"`{text}`").alias(text), F.col(f"`{label}`").alias(label), F.xxhash64(F.col(f"`{text}`")).alias("__hash")
    ).where(F.col(label).isNotNull() & (F.length(text) <= max_characters))
    first = rows.select("__hash").distinct().orderBy("__hash").limit(max_rows)
    last = first.agg(F.max("__hash")).first()[0]
    chosen = rows.where(F.col("__hash") <= F.lit(last)).dropDuplicates(["__hash", label])
    return chosen.orderBy("__hash", label).select(text, label).limit(max_rows).toArrow()
