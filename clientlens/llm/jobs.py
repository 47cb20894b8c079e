"""The corpus operators with their production settings, each over the tables of one folder.

Labels are learnt only from the folds that a job leaves for training; its result
says which documents were held out.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.llm.chunk_dedup import remove_repeated_chunks
from clientlens.llm.decontamination import index_items, split_answer, with_leaks
from clientlens.llm.jaccard_join import near_duplicates
from clientlens.llm.language import fit_languages, with_language
from clientlens.llm.licenses import PHRASES, TEXTS, Notice, index_notices, with_license_notices
from clientlens.llm.mixing import cycled_weights, mix_sources
from clientlens.llm.nearest import nearest
from clientlens.llm.quality import fit_quality, with_quality
from clientlens.llm.samples import fold
from clientlens.llm.suffix_dedup import remove_repeated_strings
from clientlens.llm.surrogates import replace_personal_data
from clientlens.llm.toxicity import fit_toxicity, with_toxicity
from clientlens.session import stable


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def training_rows(
    spark: SparkSession, folder: str, docs: DataFrame, folds: int, held_out: int, label: str, max_labels: int = 10_000
) -> DataFrame:
    """(text, label) of at most ``max_labels`` labelled documents outside the fold ``held_out``.

    They are the first by a hash of doc_id, chosen among the labels alone, so the
    documents are read once and not shuffled.
    """
    labels = read_table(spark, folder, "labels").select("doc_id", label)
    labels = labels.where((fold(F.col("doc_id"), folds) != held_out) & F.col(label).isNotNull())
    chosen = labels.orderBy(F.xxhash64("doc_id"), label).limit(max_labels)
    return stable(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def _held_out(folds: int, held_out: int):
    return F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document reads (1 good, 0 bad), learnt from two of three folds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(training_rows(spark, folder, docs, 3, 1, "quality"))
    score = F.col("found.score")
    return with_quality(docs, model, output="found").select(
        "doc_id", _held_out(3, 1), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that weighs its sources 1, 2, 3 in turn, none above 3 epochs."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, cycled_weights(docs), max_epochs=3.0)
    return mixed.select("doc_id", *[F.col("mix")[c].alias(c) for c in ("size", "source_size", "target", "taken")])


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is (1 toxic, 0 clean), learnt from four of five folds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(training_rows(spark, folder, docs, 5, 0, "toxic"))
    score = F.col("found.score")
    return with_toxicity(docs, model, output="found").select(
        "doc_id", _held_out(5, 0), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the language column of four of five folds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(fold(F.col("doc_id"), 5) != 0))
    found = with_language(docs.select("doc_id", "text"), model, output="found")
    return found.select("doc_id", _held_out(5, 0), F.col("found.lang").alias("lang_pred"), F.col("found.score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, by cosine."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(rows.where(F.col("vec_id") % 50 == 0), rows)


def benchmark_index(spark: SparkSession, folder: str):
    """Index of the benchmark's items, whose last sentence is taken as their answer."""
    question, answer = split_answer(F.col("text"))
    items = read_table(spark, folder, "benchmark").select("item_id", question.alias("question"), answer.alias("answer"))
    return index_items(items)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document: 0.8 of their five-word shingles in common, directly or by links."""
    found = near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        F.col("key").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"), "links"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of earlier ones: the bytes removed, in how many runs, and earlier documents that have them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = remove_repeated_chunks(docs).where(F.col("removal.removed") > 0)
    return cleaned.select(
        "doc_id", F.octet_length("text").alias("n_bytes"), "removal.removed", "removal.runs", "removal.sources"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its retrieval score and how much of question and answer is there."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_leaks(docs, benchmark_index(spark, folder)).select("doc_id", F.explode("leaks").alias("leak"))
    return found.select("doc_id", "leak.*")


def replace_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates, and how many there were."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key(spark))


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates are drawn with, from ``spark.clientlens.surrogate.key``.

    Keep it the same for all corpora in which one person should stay one person.
    Where it is unset, every call draws a new one.
    """
    return spark.conf.get("spark.clientlens.surrogate.key", None) or secrets.token_hex(32)


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = remove_repeated_strings(docs, length=50)
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("removal.removed").alias("n_removed"),
        F.col("removal.runs").alias("n_spans"),
        F.sha2("removal.kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or quotes, and where it names three common ones by their usual phrase."""
    usual = [
        Notice("mit", "under the MIT License", 1),
        Notice("apache-2", "Apache License, Version 2", 1),
        Notice("cc-by-nc", "CC BY-NC", 1),
    ]
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    index = index_notices(docs, [*usual, *PHRASES, *TEXTS])
    found = with_license_notices(docs, index).select("doc_id", "licenses.*")
    found = found.withColumn("usual", F.filter("matches", lambda m: m.notice < len(usual)))

    def labels(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches}.label")), ",")

    return found.select(
        "doc_id",
        F.col("words").alias("n_words"),
        F.size("usual").cast("long").alias("n_base"),
        F.array_min("usual.word").alias("first_word"),
        F.array_max("usual.word").alias("last_word"),
        labels("usual").alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.share"), F.lit(0.0)).alias("score"),
    )
