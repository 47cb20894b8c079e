"""From raw documents to a training mix, in five stages.

Each stage takes all documents that its predecessor kept and is written before the
next one reads it, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.llm import jobs
from clientlens.llm.decontamination import with_leaks
from clientlens.llm.jaccard_join import near_duplicates
from clientlens.llm.mixing import cycled_weights, materialise, mix_sources
from clientlens.llm.quality import fit_quality, with_quality
from clientlens.llm.surrogates import replace_personal_data
from clientlens.session import ensure_checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read well; the classifier learns from the labelled documents of the folder.

    Null and blank texts are judged like any other, as texts without lines.
    """
    originals = jobs.read_table(spark, sf_dir, "documents")
    model = fit_quality(jobs.training_rows(spark, sf_dir, originals, 3, 1, "quality"))
    found = _unused(docs, "found")
    return with_quality(docs, model, output=found).where(F.col(found)["score"] >= 0.5).select(*_columns(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Documents without words have no duplicates. Of rows that repeat a doc_id with
    its text one stays; a null doc_id comes after all others.
    """
    found = near_duplicates(docs.select("doc_id", "text"), count=False)
    first = F.struct(F.col("key").isNull(), "key", "hash")
    kept = found.where("size > 0").groupBy("label").agg(F.min(first).alias("first"))
    kept = kept.select("first.key", "first.hash")
    columns = _columns(docs)
    hashed = _unused(docs, "hash")
    rows = docs.withColumn(hashed, F.xxhash64("text"))
    wordless = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    match = (rows[hashed] == kept["hash"]) & rows["doc_id"].eqNullSafe(kept["key"])
    chosen = rows.where(~wordless).join(kept, match, "left_semi").dropDuplicates(["doc_id", hashed])
    return chosen.select(*columns).unionByName(docs.where(wordless).select(*columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark; null and blank texts hold none and stay."""
    leaks = _unused(docs, "leaks")
    found = with_leaks(docs, jobs.benchmark_index(spark, sf_dir), output=leaks)
    return found.where(F.size(leaks) == 0).select(*_columns(docs))


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and ``n_chars`` of the new text."""
    replaced = _unused(docs, "replaced")
    found = replace_personal_data(docs, jobs.surrogate_key(spark), output=replaced)
    changed = F.when(F.col(replaced) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", changed).select(*_columns(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: every document as often as its source's target asks, copies numbered in ``copy``.

    Null and blank texts have nothing to train on and end here.
    """
    column = _unused(docs, "mix")
    return materialise(mix_sources(docs, cycled_weights(docs), output=column), mix=column)


def _unused(docs: DataFrame, name: str) -> str:
    """A name close to ``name`` that no column of ``docs`` has, whatever its case."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


STAGES = [
    ("quality_classifier", keep_good),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", replace_private_data),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage is written under ``spark.checkpoint.dir``."""
    folder = os.path.join(ensure_checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
