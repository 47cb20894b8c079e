import os
import zlib

import pytest
from pyspark.sql import functions as F

from clientlens.llm import jobs
from clientlens.llm.language import fit_languages, with_language
from clientlens.llm.quality import fit_quality, with_quality
from clientlens.llm.toxicity import fit_toxicity, with_toxicity
from tests.llm.documents import SCHEMA, corpus


def in_fold(key: int, folds: int) -> int:
    return zlib.crc32(str(key).encode()) % folds


@pytest.mark.parametrize(
    "job, label, folds, held_out, least",
    [(jobs.score_quality, "quality", 3, 1, 0.95), (jobs.score_toxicity, "toxic", 5, 0, 0.93)],
)
def test_held_out_accuracy(spark, sf001, job, label, folds, held_out, least):
    found = {r["doc_id"]: r for r in job(spark, sf001).collect()}
    labels = jobs.read_table(spark, sf001, "labels").collect()
    fresh = [r for r in labels if in_fold(r["doc_id"], folds) == held_out]
    assert all(found[r["doc_id"]]["held_out"] for r in fresh)
    assert sum(found[r["doc_id"]]["predicted"] == r[label] for r in fresh) / len(fresh) >= least
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found.values())


def test_held_out_languages(spark, sf001):
    truth = {r["doc_id"]: r["lang"] for r in jobs.read_table(spark, sf001, "documents").select("doc_id", "lang").collect()}
    found = [r for r in jobs.identify_languages(spark, sf001).collect() if r["held_out"]]
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in found) / len(found) >= 0.97


def test_toxic_spans_point_at_the_words(spark):
    # made-up insults stand for toxic words
    clean = [(f"the {a} and the {b} went to {c}", 0) for a in "abcdefgh" for b in "klmnop" for c in "xyz"]
    toxic = [(f"the {a} and the grobian {b}{c} went to {c}", 1) for a in "abcdefgh" for b in "klmnop" for c in "xyz"]
    model = fit_toxicity(spark.createDataFrame(clean + toxic, "text string, toxic int"))
    text = "Ünder the tree a Grobian, slept."
    docs = spark.createDataFrame([(text,), ("the tree slept",), (None,), ("",)], "text string")
    found = with_toxicity(docs, model).collect()
    spans = found[0]["toxicity"]["spans"]
    assert [text.encode()[s["start"] : s["end"]].decode() for s in spans] == ["Grobian"]
    assert found[0]["toxicity"]["score"] > 0.5 > found[1]["toxicity"]["score"]
    assert found[2]["toxicity"]["score"] == found[3]["toxicity"]["score"] < 0.5


def test_bad_lines_are_named(spark):
    good = ["The garden lies behind the old house.", "Rain fell on the roof all night.", "We walked home slowly."]
    bad = ["BUY!! NOW!! $$$ ### BEST!!", "### $$$ %%% WIN!! WIN!! WIN!!"]
    rows = [("\n".join(good[i % 3 :] + good), 1) for i in range(30)] + [("\n".join(bad * (1 + i % 3)), 0) for i in range(30)]
    model = fit_quality(spark.createDataFrame(rows, "text string, quality int"))
    docs = spark.createDataFrame([("\n".join([good[0], good[1], "", bad[0], bad[1], bad[0]]),), (None,)], "text string")
    found = with_quality(docs, model).collect()
    assert found[0]["quality"]["bad_lines"] == [2, 3, 4]
    assert found[1]["quality"]["bad_lines"] == [] and found[1]["quality"]["score"] > 0.5


def test_odd_rows_and_untaught_models(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    nothing = spark.createDataFrame([], "text string, quality int, toxic int, lang string")
    quality, toxicity, languages = fit_quality(nothing), fit_toxicity(nothing), fit_languages(nothing)
    found = with_quality(docs, quality, output="size").select("size.score").collect()
    assert {r["score"] for r in found} == {0.5} and len(found) == len(corpus())
    assert {r[0] for r in with_toxicity(docs, toxicity).select("toxicity.score").collect()} == {0.5}
    assert {r[0] for r in with_language(docs, languages).select("language.lang").collect()} == {"und"}
    taught = fit_languages(spark.createDataFrame([("the house", "en"), ("das haus", "de")], "text string, lang string"))
    odd = spark.createDataFrame([("12 34",), (None,), ("",), ("дом",), ("the mouse",)], "text string")
    found = [r[0] for r in with_language(odd, taught).select("language.lang").collect()]
    assert found[:3] == ["und"] * 3 and found[3] in ("de", "en") and found[4] == "en"
    for attach, model in ((with_quality, quality), (with_toxicity, toxicity), (with_language, taught)):
        assert attach(docs.where(F.lit(False)), model).count() == 0


def test_scores_do_not_depend_on_the_folder_path(spark, odd):
    found = jobs.score_quality(spark, os.path.join(odd, ""))
    assert found.count() == jobs.read_table(spark, odd, "documents").count()


def test_seventy_languages(spark):
    rows = [(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + i % 7)}qa word{chr(97 + i // 26)}{chr(97 + i % 26)}", f"l{i:02}") for i in range(70)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    found = with_language(spark.createDataFrame(rows, "text string, truth string"), model).select("truth", "language.lang")
    assert found.where("truth = lang").count() == 70
