"""Passages that repeat themselves: all runs of words with a period, in whole texts.

A run is a stretch of words in which words ``period`` apart are equal, at least
four periods long, and which no neighbouring word extends. Runs are found on a
harmonic grid: for every period p, a run holds several multiples of p at which
the next 2p pairs (i, i + p) are equal, so n / p places are tried per period and
n log n in all. From a place that a few comparisons leave open, the run reaches
as far as the common extensions of i and i + p to the right and to the left.

Extensions are answered by a difference cover: of every 31 places only 6 are
sampled, and only their suffixes are sorted. Any two places come to two samples
together within 30 words; those words are compared, the rest is a range minimum
over the sorted samples' common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.llm import texts
from clientlens.session import ensure_python_package

CYCLE = 31
#: Every difference modulo 31 is one of two of these.
COVER = np.array([1, 5, 11, 24, 25, 27])
#: Grid places that are held at once.
_PLACES = 1 << 20


def _meeting_points() -> np.ndarray:
    """``table[d]``: the residue x in the cover for which x + d is in it too."""
    table = np.zeros(CYCLE, np.int64)
    for x in COVER[::-1]:
        table[(COVER - x) % CYCLE] = x
    return table


_MEET = _meeting_points()


class Extensions:
    """How many words two different places of a sequence have in common from there on.

    The sequence must end with a number that it holds only once.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        n = len(words)
        place = np.concatenate([np.arange(r, n, CYCLE) for r in COVER])
        self.slot = np.zeros(n, np.int64)
        self.slot[place] = np.arange(len(place))
        # levels[k] ranks the samples by their first 31 * 2**k words; the next sample of a class is 31 words on
        levels = [self._first_ranks(place)]
        while len(place) and levels[-1].max() < len(place) - 1:
            rank, step = levels[-1], 1 << (len(levels) - 1)
            later = np.zeros(len(place), np.int64)
            inside = np.flatnonzero(place + step * CYCLE < n)
            later[inside] = rank[inside + step] + 1
            levels.append(_dense(rank * (len(place) + 1) + later))
        self.rank = levels[-1]
        order = np.argsort(self.rank, kind="stable")
        common = [self._common(place, order[:-1], order[1:], levels)]
        while 2 * (width := 1 << (len(common) - 1)) <= len(common[0]):
            common.append(np.minimum(common[-1][:-width], common[-1][width:]))
        self.common = common

    def _first_ranks(self, place: np.ndarray) -> np.ndarray:
        n, bits = len(self.words), int(self.words.max(initial=1) + 1).bit_length()
        padded = np.zeros(n + CYCLE, np.int64)
        padded[:n] = self.words + 1
        keys, each = [], 63 // bits
        for start in range(0, CYCLE, each):
            key = np.zeros(len(place), np.int64)
            for offset in range(start, min(start + each, CYCLE)):
                key = (key << bits) | padded[place + offset]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(place), bool)
        for key in keys:
            new[1:] |= np.diff(key[order]) != 0
        rank = np.zeros(len(place), np.int64)
        rank[order] = np.cumsum(new)
        return rank

    def _common(self, place: np.ndarray, a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common words of the suffixes of samples a and b, by the largest equal blocks first."""
        length = np.zeros(len(a), np.int64)
        a, b = a.copy(), b.copy()
        for k in range(len(levels) - 1, -1, -1):
            same = levels[k][a] == levels[k][b]
            a[same] += 1 << k
            b[same] += 1 << k
            length[same] += CYCLE << k
        return length + self._compare(place[a], place[b], np.full(len(a), CYCLE))

    def _compare(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Common words from i and j, at most ``limit`` (up to 31)."""
        length, open_ = np.zeros(len(i), np.int64), np.arange(len(i))
        for t in range(CYCLE):
            open_ = open_[limit[open_] > t]
            open_ = open_[self.words[i[open_] + t] == self.words[j[open_] + t]]
            length[open_] += 1
        return length

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        wait = (_MEET[(j - i) % CYCLE] - i) % CYCLE
        length = self._compare(i, j, wait)
        there = np.flatnonzero(length == wait)
        a, b = self.rank[self.slot[i[there] + wait[there]]], self.rank[self.slot[j[there] + wait[there]]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            at = level == k
            table = self.common[k]
            length[there[at]] += np.minimum(table[low[at]], table[high[at] - (1 << k)])
        return length


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def _grid(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i and periods p at which pairs of words p apart look equal up to i + 2p.

    ``first`` bounds the sequences within ``words``. What comes out still has to be extended.
    """
    size = np.diff(first)
    periods = size // 4
    begin = np.repeat(first[:-1], periods)
    period = np.arange(len(begin)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    count = np.repeat(size, periods) // period - 2
    total = np.cumsum(count)
    done = 0
    while done < len(count):
        before = total[done - 1] if done else 0
        until = max(int(np.searchsorted(total, before + _PLACES, "right")), done + 1)
        some = count[done:until]
        p = np.repeat(period[done:until], some)
        turn = np.arange(len(p)) - np.repeat(np.cumsum(some) - some, some)
        i = np.repeat(begin[done:until], some) + turn * p
        for periods_on, words_on in ((0, 0), (0, 1), (1, 0), (2, -1)):
            there = i + periods_on * p + words_on
            same = words[there] == words[there + p]
            i, p = i[same], p[same]
        yield i, p
        done = until


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int = 6) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of every run of at least ``min_words`` words and four periods.

    ``words`` are numbers that tell words apart, text t has ``words[first[t]:first[t + 1]]``;
    starts count from the text's first word. In the order of text, start and period.
    """
    none = np.zeros(0, np.int64)
    found = list(_grid(words, first))
    i = np.concatenate([none, *[f[0] for f in found]])
    p = np.concatenate([none, *[f[1] for f in found]])
    if not len(i):
        return none, none, none, none
    # only texts with an open place are indexed, each between numbers that no word has
    text = np.searchsorted(first, i, "right") - 1
    some, text = np.unique(text, return_inverse=True)
    size = first[some + 1] - first[some]
    at = np.cumsum(size + 1) - size
    inside = np.repeat(at - first[some], size)
    source = np.arange(len(inside)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first[some], size)
    numbers = _dense(words[source])
    sequence = np.zeros(len(source) + len(some) + 1, np.int64)
    walls = np.append(at - 1, len(sequence) - 1)
    sequence[walls] = numbers.max() + 1 + np.arange(len(walls))
    sequence[source + inside] = numbers

    i = i - first[some][text] + at[text]
    right = Extensions(sequence)(i, i + p)
    mirrored = len(sequence) - i
    left = Extensions(sequence[::-1])(mirrored, mirrored - p)
    start, length = i - left - at[text], left + right + p
    long_enough = length >= np.maximum(min_words, 4 * p)
    runs = np.unique(np.stack([text, start, length, p])[:, long_enough], axis=1)
    # of several periods of one stretch the smallest is its own
    own = np.ones(runs.shape[1], bool)
    own[1:] = (np.diff(runs[:3], axis=1) != 0).any(axis=0)
    text, start, length, p = runs[:, own]
    order = np.lexsort([p, start, text])
    return some[text[order]], start[order], length[order], p[order]


def _collapse(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, runs: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of the texts with one period left of every run and one space between words."""
    text, start, length, period = runs
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, first[text] + start + period, 1)
    np.add.at(change, first[text] + start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    number = np.flatnonzero(kept)
    owner = np.searchsorted(first, number, "right") - 1
    more = np.append(owner[1:] == owner[:-1], False)[: len(number)]  # another word of the text follows
    data = data.copy()
    data[ends[number[more]]] = 0x20
    edge = np.zeros(len(data) + 2, np.int64)
    np.add.at(edge, starts[number], 1)
    np.add.at(edge, ends[number] + more, -1)
    size = np.bincount(owner, ends[number] - starts[number] + more, len(first) - 1).astype(np.int64)
    return data[np.cumsum(edge[: len(data)]) > 0], np.append(0, np.cumsum(size))


def repetition(text: Column) -> Column:
    """Struct of ``words``, ``runs`` (start, length, period, in words) and the ``collapsed`` text.

    Words stand between white space. The collapsed text keeps the first period of
    every run and has one space between words. Null, empty and blank texts have
    no words, no runs and an empty collapsed text.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            counts, runs, left = [np.zeros(0, np.int64)], [], [pa.array([], pa.string())]
            per_text = [np.zeros(1, np.int64)]
            for _, data, bounds in texts.pieces(column):
                starts, ends, first = texts.word_spans(data, bounds)
                found = find_runs(texts.RangeHasher(data)(starts, ends), first)
                counts.append(np.diff(first))
                runs.append(np.stack(found[1:]))
                per_text.append(np.bincount(found[0], minlength=len(bounds) - 1))
                kept, edges = _collapse(data, starts, ends, first, found)
                buffers = [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(kept)]
                left.append(pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers))
            columns = np.hstack([np.zeros((3, 0), np.int64), *runs])
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum(np.concatenate(per_text)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(run)),
            )
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(counts)), lists, pa.concat_arrays(left)], ["words", "runs", "collapsed"]
            )

    return find(text)


def with_repetition(docs: DataFrame, text: str = "text", output: str = "repetition") -> DataFrame:
    """All rows and columns of ``docs`` plus ``output``; a column of that name is replaced."""
    ensure_python_package(docs.sparkSession)
    return docs.withColumn(output, repetition(F.col(f"`{text}`")))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first. Null where there is none."""
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    return F.aggregate(
        runs,
        none,
        lambda best, run: F.when(
            best.isNull() | (run.length * best.period > best.length * run.period), run
        ).otherwise(best),
    )
