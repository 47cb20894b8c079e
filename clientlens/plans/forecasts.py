"""Forecast jobs: what customers will do after the snapshot."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clientlens.operators.churn import churn_forecast
from clientlens.plans.model import shared_model
from clientlens.sources.outputs import output_dir, write_table


def churn_risk(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every buyer's risk not to order in the next 90 days, and the held-out risk for the last 90.

    The fitted model is kept in the folder ``model`` for later scoring, its
    held-out quality as the table ``quality``, both under the output folder.
    """
    sources = shared_model(spark, source_dir).sources
    found = churn_forecast(sources.profiles, sources.order_lines, sources.activities)
    target = out_dir or output_dir(spark, "churn_risk")
    if found.model is not None:
        found.model.write().overwrite().save(os.path.join(target, "model"))
    quality = [(found.labelled_customers, found.heldout_auc, found.silence_auc)]
    schema = "labelled_customers long, heldout_auc double, silence_auc double"
    write_table(spark.createDataFrame(quality, schema), os.path.join(target, "quality"))
    return found.customers
