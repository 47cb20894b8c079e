"""Loading raw exports into typed tables, each record once, safely re-runnable.

A load reads the exports with their declared schema (failing on a missing or
mistyped column), keeps distinct rows, drops rows already in the table and
appends the rest. Spark commits an append as a whole, so re-running a load or
retrying it after a failure never duplicates a record. Files that a finished load
has taken in are not read again; a replaced one starts the table anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clientlens.sources.outputs import Resumed, path_exists
from clientlens.sources.schemas import ACTIVITIES, ORDER_LINES, ROW_KEYS
from clientlens.sources.tables import read_typed, table_path


def load_into(
    spark: SparkSession, export_path: str | list[str], table: str, schema: T.StructType, key: list[str], name: str
) -> DataFrame:
    """Append the export's new distinct rows to the Parquet table at ``table``; return the table."""
    incoming = read_typed(spark, export_path, schema, name).distinct()
    if path_exists(spark, table):
        existing = spark.read.schema(schema).parquet(table)
        cond = None
        for f in schema.fields:
            c = incoming[f.name] == existing[f.name] if f.name in key else incoming[f.name].eqNullSafe(existing[f.name])
            cond = c if cond is None else cond & c
        incoming = incoming.join(existing, cond, "left_anti")
    incoming.write.mode("append").parquet(table)
    return spark.read.schema(schema).parquet(table)


def _ingest(spark: SparkSession, source_dir: str, name: str, schema: T.StructType, table: str | None) -> DataFrame:
    export = table_path(source_dir, name)
    if table:
        return load_into(spark, export, table, schema, ROW_KEYS[name], name)
    run = Resumed(spark, name, export)
    target = run.folder("table")
    if run.new_files or not path_exists(spark, target):
        load_into(spark, run.new_files or export, target, schema, ROW_KEYS[name], name)
        run.finish()
    return spark.read.schema(schema).parquet(target)


def ingest_order_lines(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Typed order-line table with every line once."""
    return _ingest(spark, source_dir, "order_lines", ORDER_LINES, table)


def ingest_activities(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Typed activity table with every activity once (long details text kept whole)."""
    return _ingest(spark, source_dir, "activities", ACTIVITIES, table)
