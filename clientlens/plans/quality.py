"""Data-quality jobs over the three raw sources (profiles, order lines, activities)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clientlens.operators import quality
from clientlens.sources.outputs import output_dir, write_table
from clientlens.sources.tables import Sources, read_stored

SOURCE_NAMES = ["profiles", "order_lines", "activities"]


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    s = Sources(spark, source_dir)
    return {name: s.table(name) for name in SOURCE_NAMES}


def _stored(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_stored(spark, source_dir, name) for name in SOURCE_NAMES}


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of every stored column of the three sources, with row and column counts."""
    return quality.null_profile(_stored(spark, source_dir))


def key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer keys and duplicate key occurrences per source."""
    return quality.key_profile(_sources(spark, source_dir))


def numeric_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Min, max and mean of the first six numeric columns per source."""
    return quality.numeric_ranges(_sources(spark, source_dir))


def source_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line count, gross revenue, distinct orders, activities and activity types."""
    s = Sources(spark, source_dir)
    return quality.source_totals(s.order_lines, s.activities)


def key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-key overlap of order lines and activities with profiles."""
    src = _sources(spark, source_dir)
    return quality.key_coverage(src["profiles"], src["order_lines"], src["activities"])


def validate_sources(spark: SparkSession, source_dir: str, report_dir: str | None = None) -> DataFrame:
    """Validate the sources (typed read, counts, nulls, keys, coverage) and write the report.

    The numeric-range report is written beside the validation report.
    Returns the validation report read back from where it was written.
    """
    src = _sources(spark, source_dir)
    target = report_dir or output_dir(spark, "validation")
    report = quality.validate_sources(_stored(spark, source_dir))
    write_table(report, os.path.join(target, "validation_report"))
    write_table(quality.numeric_ranges(src), os.path.join(target, "numeric_ranges"))
    return spark.read.parquet(os.path.join(target, "validation_report"))
