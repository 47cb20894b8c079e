"""License notices in whole texts, by an exact containment join with a list of notices.

A text is cut into overlapping blocks of words, each so long that a notice which
the text holds lies whole in one of them. A block matches a notice if it holds at
least a given share of the notice's distinct words. Comparing every block with
every notice would be wasteful, so all words get one order: those of no notice
first, the others from rare to frequent in the corpus. Then

* prefix filter: a match shares one of the notice's first (rarest) words,
* length filter: the block has enough words that any notice has,
* positional filter: enough words of both follow the first shared one,

and only what passes all three is intersected. No match is lost on the way.
Notices that must stand word for word are matched the same way and then located.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.llm import texts
from clientlens.session import ensure_python_package


@dataclass(frozen=True)
class Notice:
    """A notice and the label it gives; ``share`` of its distinct words must be there, 1 for the exact wording."""

    label: str
    text: str
    share: float = 0.9


#: Short forms, which must stand word for word.
PHRASES = [
    Notice("gpl-3", "GNU General Public License version 3", 1),
    Notice("gpl-2", "GNU General Public License version 2", 1),
    Notice("lgpl", "GNU Lesser General Public License", 1),
    Notice("agpl", "GNU Affero General Public License", 1),
    Notice("mpl-2", "Mozilla Public License v 2", 1),
    Notice("cc-by-sa", "CC BY SA", 1),
    Notice("cc-by-sa", "Creative Commons Attribution ShareAlike", 1),
    Notice("cc-by-nc", "Creative Commons Attribution NonCommercial", 1),
    Notice("mit", "SPDX License Identifier MIT", 1),
    Notice("apache-2", "SPDX License Identifier Apache 2", 1),
]

#: Opening sentences of licenses and the headers that they ask for in files.
TEXTS = [
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files, to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    ),
    Notice(
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Notice("unlicense", "This is free and unencumbered software released into the public domain"),
]

#: What stands between words: all of ASCII but digits and letters.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in lower case, and the first word of each text."""
    data = texts.LOWER[data]
    starts, ends, first = texts.word_spans(data, bounds, _BETWEEN)
    return texts.RangeHasher(data)(starts, ends), first


class _Vocabulary:
    """Finds the words of the notices among all words."""

    def __init__(self, words: np.ndarray):
        self.order = np.argsort(words)
        self.words = words[self.order]
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[words & np.uint64(0xFFFF)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known words, and which word it is there."""
        place = np.flatnonzero(self.maybe[words & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self.words, words[place]), len(self.words) - 1)
        known = self.words[at] == words[place]
        return place[known], self.order[at[known]]


@dataclass(frozen=True)
class NoticeIndex:
    """The notices, and their words (as hashes) from rare to frequent in the corpus."""

    notices: tuple[Notice, ...]
    words: np.ndarray


def _notice_words(notice: Notice) -> np.ndarray:
    data = np.frombuffer(notice.text.encode(), np.uint8)
    return _words(data, np.array([0, len(data)]))[0]


def index_notices(docs: DataFrame, notices: Sequence[Notice], text: str = "text") -> NoticeIndex:
    """Order the words of the notices by how often all texts of ``docs`` have them.

    Every task sends one number per word, so what meets is bounded by the notices.
    """
    ensure_python_package(docs.sparkSession)
    if not all(len(_notice_words(notice)) for notice in notices):
        raise ValueError("a notice without words would match everywhere")
    words = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(_notice_words, notices)]))
    if not len(words):
        return NoticeIndex((), words)
    vocabulary = _Vocabulary(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for _, data, bounds in texts.pieces(batch.column(0)):
                total += np.bincount(vocabulary.find(_words(data, bounds)[0])[1], minlength=len(words))
        yield pa.record_batch({"word": pa.array(np.arange(len(words)), pa.int32()), "n": pa.array(total)})

    counts = docs.select(F.col(f"`{text}`")).mapInArrow(count, "word int, n bigint")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(len(words), np.int64)
    often[np.asarray(counts["word"])] = np.asarray(counts["n"])
    return NoticeIndex(tuple(notices), words[np.argsort(often, kind="stable")])


class _Join:
    """The notices of one block size, ready to be joined with the blocks of texts."""

    def __init__(self, notices: list[tuple[int, Notice, np.ndarray]], width: int):
        """``notices``: number, notice and its words as ranks in the common order."""
        self.width = width
        self.sets, self.first = {}, defaultdict(list)
        for number, notice, ranks in notices:
            own = np.unique(ranks)
            need = max(1, ceil(notice.share * len(own) - 1e-9))
            self.sets[number] = (own, need, ranks if notice.share >= 1 else None)
            for i, rank in enumerate(own[: len(own) - need + 1].tolist()):
                self.first[rank].append((number, i))
        self.least = min(need for _, need, _ in self.sets.values())

    def blocks(self, place: np.ndarray, rank: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text and bounds among ``place`` of every block with a rare word and enough words of notices."""
        rare = place[np.isin(rank, list(self.first))]
        text = np.searchsorted(first, rare, "right") - 1
        block = (rare - first[text]) // self.width
        text, block = np.tile(text, 2), np.concatenate([block, block - 1])  # blocks overlap by half
        text, block = np.unique(np.stack([text, block])[:, block >= 0], axis=1)
        begin = first[text] + block * self.width
        low = np.searchsorted(place, begin)
        high = np.searchsorted(place, np.minimum(begin + 2 * self.width, first[text + 1]))
        enough = high - low >= self.least
        return zip(text[enough].tolist(), low[enough].tolist(), high[enough].tolist())

    def match(self, ranks: np.ndarray) -> Iterator[tuple[int, float]]:
        """Notices that a block with these words of notices contains, and the share of their words."""
        seen = set()
        for j, rank in enumerate(ranks.tolist()):
            for number, i in self.first.get(rank, ()):
                own, need, _ = self.sets[number]
                if number in seen:
                    continue
                seen.add(number)
                if min(len(own) - i, len(ranks) - j) >= need:
                    shared = np.isin(own, ranks, assume_unique=True).sum()
                    if shared >= need:
                        yield number, float(shared / len(own))


def _joins(index: NoticeIndex) -> list[_Join]:
    vocabulary, by_width = _Vocabulary(index.words), defaultdict(list)
    for number, notice in enumerate(index.notices):
        words = _notice_words(notice)
        by_width[max(8, 1 << (len(words) - 1).bit_length())].append((number, notice, vocabulary.find(words)[1]))
    return [_Join(notices, width) for width, notices in by_width.items()]


def _search(
    words: np.ndarray, first: np.ndarray, vocabulary: _Vocabulary, joins: list[_Join]
) -> list[tuple[int, int, int, float]]:
    """(text, word, notice, share) of every match, sorted; words count from the text's first."""
    place, rank = vocabulary.find(words)
    found = {}
    for join in joins:
        for text, low, high in join.blocks(place, rank, first):
            for number, share in join.match(np.unique(rank[low:high])):
                wording = join.sets[number][2]
                if wording is None:
                    places = place[low : low + 1]
                else:  # all places where the words follow each other
                    at, has = place[low:high], rank[low:high]
                    begin = np.arange(len(at) - len(wording) + 1)
                    begin = begin[at[begin + len(wording) - 1] - at[begin] == len(wording) - 1]
                    for offset, word in enumerate(wording):
                        begin = begin[has[begin + offset] == word]
                    places = at[begin]
                for word in places.tolist():
                    key = (text, word - int(first[text]), number)
                    found[key] = max(share, found.get(key, 0))
    return sorted((*key, share) for key, share in found.items())


def license_notices(text: Column, index: NoticeIndex) -> Column:
    """Struct of ``words`` (how many the text has) and the ``matches`` in their order.

    A match has the ``notice`` (its number in the index), its ``label``, the
    ``word`` where it begins (for a notice that needn't be exact: the first word
    of any notice in the block) and the ``share`` of its words found. Null, empty
    and wordless texts have no match.
    """
    match = pa.struct([("notice", pa.int32()), ("label", pa.string()), ("word", pa.int64()), ("share", pa.float64())])
    labels = [notice.label for notice in index.notices]

    @F.arrow_udf("words bigint, matches array<struct<notice:int,label:string,word:bigint,share:double>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        joins, vocabulary = _joins(index), _Vocabulary(index.words)
        for column in batches:
            counts, found, per_text = [np.zeros(0, np.int64)], [], [np.zeros(1, np.int64)]
            for _, data, bounds in texts.pieces(column):
                words, first = _words(data, bounds)
                here = _search(words, first, vocabulary, joins) if joins else []
                counts.append(np.diff(first))
                found += here
                per_text.append(np.bincount([m[0] for m in here], minlength=len(bounds) - 1).astype(np.int64))
            columns = [
                pa.array([m[2] for m in found], pa.int32()),
                pa.array([labels[m[2]] for m in found], pa.string()),
                pa.array([m[1] for m in found], pa.int64()),
                pa.array([m[3] for m in found], pa.float64()),
            ]
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum(np.concatenate(per_text)), pa.int32()),
                pa.StructArray.from_arrays(columns, fields=list(match)),
            )
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), lists], ["words", "matches"])

    return find(text)


def with_license_notices(docs: DataFrame, index: NoticeIndex, text: str = "text", output: str = "licenses") -> DataFrame:
    """All rows and columns of ``docs`` plus ``output``; a column of that name is replaced."""
    ensure_python_package(docs.sparkSession)
    return docs.withColumn(output, license_notices(F.col(f"`{text}`"), index))
