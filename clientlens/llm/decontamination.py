"""Finding benchmark questions in training texts.

The benchmark's items form a small inverted index with BM25 impacts. Every passage
of every training text is a query against it: passages overlap by half and are
twice as long as the items sought, so each copy of an item lies in one of them.
Block-max WAND leaves out what cannot reach the threshold: first passages, by the
best impact that each of their words has anywhere and by what common words can give
at all, then blocks of items, by the
best it has in the block. The items retrieved are verified by the word n-grams
that the passage shares with their question and with their answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.llm import texts
from clientlens.session import ensure_python_package, stable

_NOT_WORD = np.ones(256, bool)
_NOT_WORD[48:58] = _NOT_WORD[65:91] = _NOT_WORD[97:123] = False
_NOT_WORD[128:] = False
_K1, _B = 1.2, 0.75
_BLOCK = 8
_COMMON = 0.25
#: Pairs of a passage and a block that are bounded at a time.
_CELLS = 1 << 22
_GRAM = 5
#: Passages of at least this many words, so that short items don't make for tiny ones.
_SHORTEST = 32


@dataclass(frozen=True)
class ItemIndex:
    """Items of similar length. Impacts are shares of an item's own full score.

    ``words`` has the hashed vocabulary with the best impact of each word; its
    postings, sorted by item, start at ``starts``. Block postings likewise. The
    ``common`` words together give no item more than ``common_most``.
    """

    ids: np.ndarray
    span: int
    words: np.ndarray
    best: np.ndarray
    common: np.ndarray
    common_most: float
    starts: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    block_best: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    starts, ends, first = texts.word_spans(data, bounds, _NOT_WORD)
    return texts.RangeHasher(texts.lower_latin(data))(starts, ends), starts, ends, first


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashed runs of ``n`` words."""
    total = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for i in range(n):
        total = texts.mix(total + words[i : i + len(total)])
    return np.unique(total)


def _expand(starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all postings of the given words, and which word each belongs to."""
    count = starts[which + 1] - starts[which]
    place = np.repeat(starts[which] - np.cumsum(count) + count, count) + np.arange(count.sum())
    return place, np.repeat(np.arange(len(which)), count)


def _sum_pairs(a: np.ndarray, b: np.ndarray, width: int, value: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (a, b) with the sum of their values."""
    pair, inverse = np.unique(a * width + b, return_inverse=True)
    return pair // width, pair % width, np.bincount(inverse, value, len(pair))


def _index(ids, questions, answers, frequency, n_items, mean) -> ItemIndex:
    owner = np.repeat(np.arange(len(ids)), [len(q) + len(a) for q, a in zip(questions, answers)])
    words = np.concatenate([w for pair in zip(questions, answers) for w in pair])
    vocabulary, code = np.unique(words, return_inverse=True)
    code, item, times = _sum_pairs(code, owner, len(ids), np.ones(len(code)))
    known, count = frequency
    df = count[np.searchsorted(known, vocabulary)]
    idf = np.log1p((n_items - df + 0.5) / (df + 0.5))
    length = np.bincount(owner, minlength=len(ids))
    impact = idf[code] * times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * length[item] / mean))
    impact /= np.bincount(item, impact, len(ids))[item]
    starts = np.searchsorted(code, np.arange(len(vocabulary) + 1))
    # as many of the most frequent words as give no item a quarter of its score
    common, given = np.zeros(len(vocabulary), bool), np.zeros(len(ids))
    for word in np.argsort(-df, kind="stable").tolist():
        postings = slice(starts[word], starts[word + 1])
        more = given.copy()
        more[item[postings]] += impact[postings]
        if more.max() > _COMMON:
            break
        common[word], given = True, more
    heads = np.flatnonzero(np.diff(code * len(ids) + item // _BLOCK, prepend=-1))
    return ItemIndex(
        ids=ids,
        span=max(_SHORTEST, int(length.max())),
        words=vocabulary,
        best=np.maximum.reduceat(impact, starts[:-1]),
        common=common,
        common_most=float(given.max()),
        starts=starts,
        items=item,
        impacts=impact,
        block_starts=np.searchsorted(code[heads], np.arange(len(vocabulary) + 1)),
        blocks=item[heads] // _BLOCK,
        block_best=np.maximum.reduceat(impact, heads),
        questions=questions,
        answers=answers,
    )


def split_answer(text: Column) -> tuple[Column, Column]:
    """Question and answer of an item in one text: its last sentence is the answer, if there are several."""
    answer = F.regexp_extract(text, r"(?s)[.!?]\s+([^.!?]*\p{L}[^.!?]*[.!?]*\s*)$", 1)
    return F.substring(text, F.lit(1), F.length(text) - F.length(answer)), answer


def index_items(
    items: DataFrame, key: str = "item_id", question: str = "question", answer: str = "answer", slice_items: int = 50_000
) -> list[list[ItemIndex]]:
    """Indexes of all items, in slices of about ``slice_items``, each with one index per class of length.

    Word statistics cover all items whatever their slice. Items without key or
    without a word are left out; an answer may be null or empty.
    """
    rows = items.select(
        F.col(f"`{key}`").cast("long").alias("id"),
        F.coalesce(F.col(f"`{question}`"), F.lit("")).alias("question"),
        F.coalesce(F.col(f"`{answer}`"), F.lit("")).alias("answer"),
    )
    rows = stable(rows.where("id is not null").dropDuplicates())
    total = rows.count()
    n = max(1, -(-total // slice_items))

    def read(i: int):
        table = rows.where(F.pmod(F.xxhash64("id"), F.lit(n)) == i).sort("id", "question", "answer").toArrow()
        parts = []
        for name in ("question", "answer"):
            found = []
            for _, data, bounds in texts.pieces(table[name]):
                words, _, _, first = _words(data, bounds)
                found += [words[a:b] for a, b in zip(first[:-1], first[1:])]
            parts.append(found)
        full = [k for k, (q, a) in enumerate(zip(*parts)) if len(q) + len(a)]
        return np.asarray(table["id"])[full], [parts[0][k] for k in full], [parts[1][k] for k in full]

    known, count, words = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    for i in range(n):
        _, questions, answers = read(i)
        each = [np.unique(np.concatenate(pair)) for pair in zip(questions, answers)]
        words += sum(len(q) + len(a) for q, a in zip(questions, answers))
        fresh, times = np.unique(np.concatenate([known[:0], *each]), return_counts=True)
        both, inverse = np.unique(np.concatenate([known, fresh]), return_inverse=True)
        count = np.bincount(inverse, np.concatenate([count, times]), len(both)).astype(np.int64)
        known = both
    slices = []
    for i in range(n):
        ids, questions, answers = read(i)
        size = np.array([len(q) + len(a) for q, a in zip(questions, answers)], np.int64)
        # classes of length by powers of two
        group = np.ceil(np.log2(np.maximum(size, _SHORTEST)))
        slices.append(
            [
                _index(
                    ids[members],
                    [questions[k] for k in members],
                    [answers[k] for k in members],
                    (known, count),
                    total,
                    words / max(total, 1),
                )
                for members in (np.flatnonzero(group == g) for g in np.unique(group))
            ]
        )
    return slices


def _retrieve(index: ItemIndex, words: np.ndarray, first: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """(text, first word, last word, item, score) of every passage and item above the threshold."""
    at = np.minimum(np.searchsorted(index.words, words), len(index.words) - 1)
    known = index.words[at] == words
    # passages of two spans, one span apart
    count = np.maximum(-(-np.diff(first) // index.span) - 1, (np.diff(first) > 0).astype(np.int64))
    text = np.repeat(np.arange(len(count)), count)
    begin = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * index.span
    until = np.minimum(begin + 2 * index.span, first[text + 1])
    rare = np.append(0, np.cumsum(np.where(known & ~index.common[at], index.best[at], 0)))
    alive = np.flatnonzero(rare[until] - rare[begin] + index.common_most >= threshold - 1e-9)
    n_blocks = -(-len(index.ids) // _BLOCK)
    step = max(1, _CELLS // n_blocks)
    found = [
        _score(index, at, known, text[some], begin[some], until[some], n_blocks, threshold)
        for some in (alive[i : i + step] for i in range(0, max(len(alive), 1), step))
    ]
    return tuple(np.concatenate(column) for column in zip(*found))


def _score(index, at, known, text, begin, until, n_blocks: int, threshold: float) -> tuple[np.ndarray, ...]:
    """The items above the threshold among those of blocks that can reach it, for each passage."""
    size = until - begin
    place = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
    passage = np.repeat(np.arange(len(text)), size)
    held = known[place]
    pair = np.unique(passage[held] * len(index.words) + at[place[held]])
    passage, word = np.divmod(pair, len(index.words))
    posting, of = _expand(index.block_starts, word)
    cell = passage[of] * n_blocks + index.blocks[posting]
    reach = np.bincount(cell, index.block_best[posting], len(text) * n_blocks) >= threshold - 1e-9
    hopeful = reach.reshape(len(text), n_blocks).any(1)[passage]
    passage, word = passage[hopeful], word[hopeful]
    posting, of = _expand(index.starts, word)
    inside = reach[passage[of] * n_blocks + index.items[posting] // _BLOCK]
    posting, of = posting[inside], of[inside]
    who, item, score = _sum_pairs(passage[of], index.items[posting], len(index.ids), index.impacts[posting])
    hit = score >= threshold
    who, item, score = who[hit], item[hit], score[hit]
    return text[who], begin[who], until[who], item, score


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the n-grams of a question or answer that the passage has; 1 for an empty one.

    One of fewer than five words is a single, shorter n-gram.
    """
    n = min(_GRAM, len(part))
    return float(np.isin(_grams(part, n), _grams(passage, n)).mean()) if n else 1.0


_HIT = "item_id bigint, score double, question double, answer double, start bigint, end bigint"


def leaks(text: Column, index, threshold: float = 0.5, overlap: float = 0.5, alone: float = 0.8) -> Column:
    """Array of the benchmark items that a text holds, each once with its best passage.

    ``index`` is a broadcast slice of indexes. An item is retrieved when a passage
    reaches ``threshold`` of the item's full BM25 score. It counts when ``overlap``
    of the n-grams of its question and of its answer are in the passage, or when
    ``alone`` of the question's are and it has five words or more. ``start`` and ``end`` of the passage are UTF-8
    bytes. Null texts and texts without words hold nothing.
    """
    hit = pa.struct(
        [(c, pa.int64()) if kind == "bigint" else (c, pa.float64()) for c, kind in (x.split() for x in _HIT.split(", "))]
    )

    def search(column: pa.Array) -> list[list[dict]]:
        found: list[dict[int, dict]] = [{} for _ in range(len(column))]
        for row, data, bounds in texts.pieces(column):
            words, starts, ends, first = _words(data, bounds)
            for items in index.value if len(words) else ():
                for t, a, b, i, score in zip(*(x.tolist() for x in _retrieve(items, words, first, threshold))):
                    question, answer = items.questions[i], items.answers[i]
                    q, w = _overlap(question, words[a:b]), _overlap(answer, words[a:b])
                    if (q >= overlap and w >= overlap) or (len(question) >= _GRAM and q >= alone):
                        item, old = int(items.ids[i]), found[row + t].get(int(items.ids[i]))
                        if old is None or (old["question"] + old["answer"], old["score"]) < (q + w, score):
                            begin, end = int(starts[a] - bounds[t]), int(ends[b - 1] - bounds[t])
                            values = (item, score, q, w, begin, end)
                            found[row + t][item] = dict(zip(hit.names, values))
        return [[hits[i] for i in sorted(hits)] for hits in found]

    @F.arrow_udf(f"array<struct<{_HIT.replace(' ', ': ').replace(',:', ',')}>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(search(column), pa.list_(hit))

    return find(text)


def with_leaks(
    docs: DataFrame, slices: list[list[ItemIndex]], text: str = "text", output: str = "leaks", **limits: float
) -> DataFrame:
    """All rows and columns of ``docs`` plus the array ``output``; a column of that name is replaced."""
    ensure_python_package(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    return docs.withColumn(output, F.concat(*[leaks(F.col(f"`{text}`"), sc.broadcast(s), **limits) for s in slices]))
