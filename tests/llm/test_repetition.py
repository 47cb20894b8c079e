import random
import re

import numpy as np
import pytest

from clientlens.llm import repetition, texts
from clientlens.llm.repetition import COVER, CYCLE, Extensions, find_runs, strongest_run, with_repetition
from tests.llm.documents import SCHEMA, corpus


def runs_by_force(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def made_up(rng, longest=300):
    words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.randrange(longest))]
    if words and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randrange(1, 1 + max(1, len(words) // 4))
        words = [words[start + (i - start) % period] if i >= start else w for i, w in enumerate(words)]
    return words


def test_every_difference_meets_in_the_cover():
    assert {(x - y) % CYCLE for x in COVER for y in COVER} == set(range(CYCLE))


def test_extensions_equal_word_by_word_comparison():
    rng = random.Random(4)
    words = np.array(made_up(rng, 900) * 2 + [1, 2] * 300 + [99])
    common = Extensions(words)
    i, j = np.array([rng.sample(range(len(words)), 2) for _ in range(3000)]).T
    for a, b, length in zip(i, j, common(i, j)):
        assert (words[a : a + length] == words[b : b + length]).all()
        assert words[a + length] != words[b + length]


@pytest.mark.parametrize("places", [1 << 20, 7])
def test_runs_equal_brute_force(monkeypatch, places):
    monkeypatch.setattr(repetition, "_PLACES", places)
    rng = random.Random(places)
    for _ in range(60):
        some = [made_up(rng) for _ in range(rng.randrange(1, 5))]
        flat = np.array([w for text in some for w in text], np.uint64)
        found = find_runs(flat, np.append(0, np.cumsum([len(text) for text in some])))
        expected = [(t, s, length, p) for t, text in enumerate(some) for s, p, length in runs_by_force(text)]
        assert list(zip(*[column.tolist() for column in found])) == expected


def test_texts_keep_one_period_of_every_run(spark):
    rng = random.Random(6)
    rows = corpus() + [(100 + i, "\t".join(f"w{w}" for w in made_up(rng)), *[None] * 5) for i in range(40)]
    long = " ".join(["again and"] * 80_000)  # beyond the size at which texts are worked on in pieces
    assert len(long) > texts.PIECE_BYTES
    docs = spark.createDataFrame([*rows, (200, long, *[None] * 5)], SCHEMA)
    found = with_repetition(docs)
    assert found.columns == [*docs.columns, "repetition"]
    found = found.select("doc_id", "text", "repetition.*", strongest_run(found["repetition.runs"]).alias("best")).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        if row["doc_id"] == 200:
            assert [tuple(r) for r in row["runs"]] == [(0, 160_000, 2)]
            assert row["collapsed"] == "again and"
            continue
        runs = runs_by_force(words) if len(words) < 5000 else []
        assert row["words"] == len(words)
        assert [tuple(r) for r in row["runs"]] == [(s, length, p) for s, p, length in runs]
        gone = {i for s, p, length in runs for i in range(s + p, s + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda r: (-r[2] / r[1], r[0], r[1]), default=None)
        assert best is None and row["best"] is None or tuple(row["best"]) == (best[0], best[2], best[1])
    assert with_repetition(docs.limit(0)).count() == 0
