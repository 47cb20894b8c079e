import hashlib

import pytest
from pyspark.sql import functions as F

from clientlens.llm.manifest import fold, row_digest, with_proof
from tests.llm.documents import SCHEMA, corpus

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, place):
    found = []
    for nodes in levels[:-1]:
        beside = place ^ 1
        found.append((nodes[beside] if beside < len(nodes) else None, place % 2 == 1))
        place //= 2
    return found


@pytest.mark.parametrize("digits", [1, 3, 10])
def test_proofs_equal_a_tree_built_in_memory(spark, digits):
    languages = ["en", "de", None, "é", "z", "only one"]
    rows = [(r[0], r[1], languages[min(i * i % 37 % 5, 4)], *r[3:]) for i, r in enumerate(corpus())]
    rows.append((500, "a text", "only one", *[None] * 4))
    # a column of the name of an inner one must come through
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit("kept"))
    rows_in = docs.select("doc_id", "lang", "place", row_digest(*FIELDS).alias("leaf"))
    found = with_proof(rows_in, digits=digits).withColumn("folded", fold(F.col("leaf"), F.col("proof.steps")))
    assert found.columns == ["doc_id", "lang", "place", "leaf", "proof", "folded"]

    groups = {}
    for row in docs.collect():
        key = (row["doc_id"] is not None, row["doc_id"] or 0, leaf_of([row[c] for c in FIELDS]))
        groups.setdefault(row["lang"], []).append(key)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in order}
    top = tree([trees[lang][-1][0] for lang in order])
    expected = []
    for i, lang in enumerate(order):
        for place, (_, key, leaf) in enumerate(sorted(groups[lang])):
            path = siblings(trees[lang], place) + siblings(top, i)
            expected.append((key, leaf, trees[lang][-1][0], top[-1][0], path))
    found = found.collect()
    assert {r["folded"] for r in found} == {top[-1][0]} and {r["place"] for r in found} == {"kept"}
    found = [
        (r["doc_id"] or 0, r["leaf"], r["proof"]["subroot"], r["proof"]["root"], [tuple(s) for s in r["proof"]["steps"]])
        for r in found
    ]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("same").alias("text"))
    changed = F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text"))
    rows = docs.select("doc_id", "lang", row_digest("doc_id", "text").alias("leaf"), row_digest("doc_id", changed).alias("now"))
    found = with_proof(rows).where(fold(F.col("now"), F.col("proof.steps")) != F.col("proof.root"))
    assert [r["doc_id"] for r in found.collect()] == [7]


def test_no_rows_have_no_root(spark):
    assert with_proof(spark.createDataFrame([], "doc_id int, lang string, leaf string")).collect() == []
