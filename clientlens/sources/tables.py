"""Reading the raw exports with their declared schemas.

A reader checks the stored schema first (a footer read, no data scan) and
fails on a missing or mistyped column, then scans with the declared schema so
Spark prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clientlens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    timestamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(stored, timestamps) and isinstance(declared, timestamps)


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    fields = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in fields:
            problems.append(f"missing column {field.name}")
        elif not _compatible(fields[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {fields[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_typed(
    spark: SparkSession, path: str | list[str], schema: T.StructType, name: str = "source"
) -> DataFrame:
    """Read Parquet at ``path`` (or several) with ``schema`` after checking the stored schema."""
    paths = [path] if isinstance(path, str) else path
    stored = spark.read.parquet(*paths).schema
    check_schema(stored, schema, name)
    stored_types = {f.name: f.dataType for f in stored.fields}
    needs_cast = any(stored_types[f.name] != f.dataType for f in schema.fields)
    if needs_cast:
        df = spark.read.parquet(*paths)
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(*paths)


def read_stored(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """An export with all columns that it has, undeclared ones too, once the declared ones are checked."""
    stored = spark.read.parquet(table_path(source_dir, name))
    check_schema(stored.schema, SCHEMAS[name], name)
    return stored


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the known exports (profiles, order_lines, ...) from ``source_dir``."""
    return read_typed(spark, table_path(source_dir, name), SCHEMAS[name], name)


class Sources:
    """The raw exports of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name)
        return self._cache[name]

    @property
    def profiles(self) -> DataFrame:
        return self.table("profiles")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def activities(self) -> DataFrame:
        return self.table("activities")

    @property
    def profile_changes(self) -> DataFrame:
        return self.table("profile_changes")

    @property
    def playbooks(self) -> DataFrame:
        return self.table("playbooks")

    @property
    def persona_names(self) -> DataFrame:
        return self.table("persona_names")
