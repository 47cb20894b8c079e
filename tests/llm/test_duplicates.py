import re
from collections import defaultdict

import pytest

from clientlens.llm import jaccard_join
from clientlens.llm.chunk_dedup import remove_repeated_chunks
from clientlens.llm.components import components
from clientlens.llm.jaccard_join import near_duplicates, spanning_links, tree_pairs
from clientlens.llm.suffix_dedup import remove_repeated_strings
from tests.llm.documents import SCHEMA, corpus, words

LARGEST = 2**63 - 1


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def test_near_duplicates_equal_brute_force(docs):
    rows = [(r[0], shingles(r[1])) for r in corpus()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(lambda: LARGEST)
    for (key, _), g in zip(rows, group):
        least[g] = min(least[g], LARGEST if key is None else key)
    expected = sorted((str(k), len(s), least[g] if s else k) for (k, s), g in zip(rows, group))
    found = near_duplicates(docs).collect()
    assert sorted((str(r["key"]), r["size"], r["component"]) for r in found) == expected


@pytest.mark.parametrize("block", [1_000_000, 3_000])
def test_links_count_every_similar_text(spark, monkeypatch, block):
    import random

    monkeypatch.setattr(jaccard_join, "_BLOCK", block)
    rng = random.Random(8)
    base = words(rng, 120)
    texts = [" ".join(base[:i] + [f"other{i}"] + base[i + 1 :]) for i in range(0, 120, 6)]
    texts += [" ".join(base[:n]) for n in (70, 85, 100)] + [texts[0], " ".join(words(rng, 50))]
    sets = [shingles(t) for t in texts]
    expected = [len({frozenset(b) for b in sets if a != b and 100 * len(a & b) >= 80 * len(a | b)}) for a in sets]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert [r["links"] for r in found.orderBy("key").collect()] == expected
    assert max(expected) > 19


def test_texts_with_much_in_common_are_compared_in_turns(spark, monkeypatch):
    import random

    slices, turns = [], jaccard_join._turns
    monkeypatch.setattr(jaccard_join, "_turns", lambda *args: slices.append(turns(*args)) or slices[-1])
    monkeypatch.setattr(jaccard_join, "_BLOCK", 2_000)
    base = words(random.Random(3), 300)
    texts = [" ".join(base[:i] + [f"other{i}"] + base[i + 1 :]) for i in range(0, 300, 10)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {(r["component"], r["links"]) for r in found} == {(0, 29)}
    for counts in ([some.count() for some in kind] for kind in slices):
        assert len(counts) > 1 and max(counts) < sum(counts)
    assert len(slices) == 2


@pytest.mark.parametrize("percent", [50, 90])
def test_links_beside_frequent_passages_in_blocks(spark, monkeypatch, percent):
    import random

    monkeypatch.setattr(jaccard_join, "_FREQUENT", 4)
    monkeypatch.setattr(jaccard_join, "_BLOCK", 2_000)
    rng = random.Random(percent)
    passage = words(rng, 60)
    texts = []
    for _ in range(15):
        own = words(rng, rng.randrange(40, 160))
        texts += [" ".join(passage + own[: len(own) * part // 10]) for part in (10, 9, 7, 5)]
    sets = [shingles(t) for t in texts]
    expected = [sum(a != b and 100 * len(a & b) >= percent * len(a | b) for b in sets) for a in sets]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), percent=percent)
    assert [r["links"] for r in found.orderBy("key").collect()] == expected
    assert max(expected) > 0


def test_signature_tree_keeps_every_similar_pair():
    import random

    import numpy as np

    from clientlens.llm.jaccard_join import bitmap

    rng = random.Random(3)
    sets = [np.unique(np.array([rng.randrange(1 << 60) for _ in range(rng.randrange(5, 400))], np.uint64)) for _ in range(60)]
    sets += [s[: int(len(s) * rng.uniform(0.7, 1))] for s in sets]
    sizes = np.array([len(s) for s in sets])
    a, b = tree_pairs(sizes, np.array([bitmap(s) for s in sets]), 80)
    pairs = {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())}
    for i in range(len(sets)):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 80 * (sizes[i] + sizes[j] - both):
                assert (j, i) in pairs
    links = spanning_links(4, np.array([0, 1, 0]), np.array([1, 2, 2]))
    assert len(links) == 2


def test_components_are_their_smallest_node(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 3), (20, 21), (21, 20), (30, 30)] + [(100, i) for i in range(101, 140)]
    found = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert {found[i] for i in (1, 2, 3, 7, 8, 9)} == {1}
    assert (found[20], found[21], found[139]) == (20, 20, 100)


def test_repeated_strings_equal_brute_force(docs):
    first = {}
    rows = [(LARGEST if r[0] is None else r[0], (r[1] or "").encode()) for r in corpus()]
    for key, data in sorted(rows):
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(key, first.get(data[i : i + 50], key))
    expected = []
    for key, data in rows:
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < key:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected.append((key, kept, sum(gone), len(re.findall(b"\1+", bytes(gone)))))
    found = remove_repeated_strings(docs).select("doc_id", "removal.*").collect()
    found = [(LARGEST if r[0] is None else r[0], bytes(r["kept"]), r["removed"], r["runs"]) for r in found]
    assert sorted(found) == sorted(expected)
    assert sum(r[2] for r in expected) > 1000


def test_chunks_of_a_shared_passage_stay_once(spark):
    import random

    rng = random.Random(5)
    passage = " ".join(words(rng, 80))
    texts = [" ".join(words(rng, n)) + " " + passage + " " + " ".join(words(rng, 40)) for n in (30, 33, 57)]
    texts.append(" ".join(words(rng, 150)))
    docs = spark.createDataFrame(list(enumerate(texts)) + [(9, None), (10, "")], "doc_id int, text string")
    found = {r["doc_id"]: r for r in remove_repeated_chunks(docs).collect()}
    assert found[0]["text"] == texts[0] and found[3]["text"] == texts[3]
    for i in (1, 2):
        assert found[i]["removal"]["removed"] > len(passage) / 3
        assert found[i]["removal"]["sources"] and max(found[i]["removal"]["sources"]) < i
        assert len(found[i]["text"].encode()) == len(texts[i].encode()) - found[i]["removal"]["removed"]
    assert found[9]["text"] is None and found[10]["text"] == ""


def test_odd_rows_and_empty_tables(docs):
    for operator in (remove_repeated_chunks, remove_repeated_strings):
        found = operator(docs)
        assert found.count() == len(corpus())
        assert found.columns == [*docs.columns, "removal"]
        assert operator(docs.limit(0)).count() == 0
    assert near_duplicates(docs.limit(0)).count() == 0


def test_short_copies_and_repeats_within_a_text_go(spark):
    import random

    rng = random.Random(11)
    passage, other = " ".join(words(rng, 60)), " ".join(words(rng, 50))
    texts = ["yes", "no", "yes", "ünë", "ünë", f"{passage} {other} {passage} and {passage}", "no."]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, "yes")], "doc_id int, text string")
    found = [(r["doc_id"], r["text"], r["removal"]["removed"]) for r in remove_repeated_chunks(docs).collect()]
    short = sorted(f for f in found if f[0] != 5)
    assert short == [(0, "yes", 0), (0, "yes", 0), (1, "no", 0), (2, "", 3), (3, "ünë", 0), (4, "", 5), (6, "no.", 0)]
    left = next(f for f in found if f[0] == 5)
    assert left[1].startswith(f"{passage} {other}") and left[2] > len(passage)


def test_a_common_phrase_alone_does_not_bring_texts_together(spark, monkeypatch):
    import random

    for limit in ("_FREQUENT", "_COMMON"):
        monkeypatch.setattr(jaccard_join, limit, 8)
    loose, find = [], jaccard_join._loose_links
    monkeypatch.setattr(jaccard_join, "_loose_links", lambda *of: loose.append(find(*of)) or loose[0])
    rng = random.Random(21)
    phrase = words(rng, 24)
    texts = [" ".join(words(rng, 50) + phrase + words(rng, 50)) for _ in range(40)]
    texts.append(texts[0] + " end")
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r["key"]: r["component"] for r in found.collect()} == {i: i % 40 for i in range(41)}
    assert loose[0].distinct().count() == 1
