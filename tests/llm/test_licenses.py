import random
import re

import pytest
from pyspark.sql import functions as F

from clientlens.llm.jobs import license_scan
from clientlens.llm.licenses import PHRASES, TEXTS, Notice, index_notices, with_license_notices
from tests.llm.documents import SCHEMA, corpus

LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def matches_by_force(text, notices):
    """Every block compared with every notice."""
    words, found = words_of(text), set()
    for number, notice in enumerate(notices):
        wanted = words_of(notice.text)
        if notice.share == 1:
            found |= {(number, i) for i in range(len(words)) if words[i : i + len(wanted)] == wanted}
            continue
        width = max(8, 1 << (len(wanted) - 1).bit_length())
        for start in range(0, len(words), width):
            if len(set(wanted) & set(words[start : start + 2 * width])) >= notice.share * len(set(wanted)) - 1e-9:
                found.add((number, None))
    return found


def test_matches_equal_brute_force(spark):
    rng = random.Random(2)
    vocabulary = [f"t{i}" for i in range(12)]
    notices = [Notice(f"n{i}", " ".join(rng.choices(vocabulary, k=k)), s) for i, (k, s) in enumerate([(2, 1), (3, 1), (6, 0.7), (9, 0.8), (20, 0.9)])]
    texts = [" ".join(rng.choices(vocabulary + [f"w{i}" for i in range(n)], k=rng.randrange(200))) for n in (0, 3, 10, 30) for _ in range(25)]
    texts += [f"start {n.text.upper()}, end" for n in notices] + [None, "", "--", notices[0].text]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = with_license_notices(docs, index_notices(docs, notices)).select("doc_id", "text", "licenses.*").collect()
    assert len(found) == len(texts)
    for row in found:
        assert row["words"] == len(words_of(row["text"]))
        matches = {(m["notice"], m["word"] if notices[m["notice"]].share == 1 else None) for m in row["matches"]}
        assert matches == matches_by_force(row["text"], notices)


def test_quoted_licenses_are_found_despite_changes(spark):
    filler = " ".join(f"word{i}" for i in range(70))
    # license texts with one word changed and other line breaks, made up for the test
    rows = [(n.label, f"{filler}\n{n.text.replace(' and', chr(10) + 'plus', 1)}. {filler}") for n in TEXTS]
    rows += [(n.label, f"{filler} {n.text.lower()} {filler}") for n in PHRASES] + [("", filler)]
    docs = spark.createDataFrame(rows, "expected string, text string")
    found = with_license_notices(docs, index_notices(docs, [*PHRASES, *TEXTS]))
    for row in found.select("expected", F.array_distinct("licenses.matches.label").alias("labels")).collect():
        assert row["labels"] == ([row["expected"]] if row["expected"] else [])


def test_odd_rows_and_empty_tables(spark, odd):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    index = index_notices(docs, PHRASES)
    found = with_license_notices(docs, index)
    assert found.count() == len(corpus()) and found.columns == [*docs.columns, "licenses"]
    assert with_license_notices(docs.limit(0), index).count() == 0
    assert index_notices(docs.limit(0), PHRASES).notices == tuple(PHRASES)
    assert with_license_notices(docs, index_notices(docs, [])).where(F.size("licenses.matches") > 0).count() == 0
    with pytest.raises(ValueError):
        index_notices(docs, [Notice("none", "--")])
    rows = license_scan(spark, odd).collect()
    assert all(0 <= r["score"] <= 1 and r["labels"] is not None for r in rows)
