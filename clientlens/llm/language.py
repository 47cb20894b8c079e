"""Language identification with Bloom filters of character n-grams.

Which languages use an n-gram is one bitmask. The masks of all n-grams live in a
bit-sliced Bloom filter: one table of slots, in which bit l of every slot belongs
to language l. A slot has as many 64-bit words as the languages need. ANDing the
slots of an n-gram returns all languages that may contain it at once. A text is
looked up n-gram by n-gram; the hits of each language are counted, the share that
the filter would give by chance is taken out, and the language with most left wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.llm import texts
from clientlens.session import ensure_python_package

#: N-grams are runs of this many bytes in lower-case text, word limits included.
_LENGTHS = (3, 5)
_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[65:91] = _NOT_LETTER[97:123] = False
_NOT_LETTER[128:] = False


@dataclass(frozen=True)
class LanguageModel:
    """Languages by bit, the slots of the filter, its hash functions, and its chance hits per language."""

    languages: list[str]
    slots: np.ndarray
    hashes: int
    chance: np.ndarray


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the words of each text, and the text of each."""
    spaced = texts.lower_latin(data)
    spaced[_NOT_LETTER[data]] = 32
    starts, ends, first = texts.word_spans(data, bounds, _NOT_LETTER)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    hashed = texts.RangeHasher(spaced)
    found, of = [], []
    for length in _LENGTHS:
        # every run inside a word that reaches one byte beyond it on either side
        begin, until = np.maximum(starts - 1, bounds[owner]), np.minimum(ends + 1, bounds[owner + 1])
        count = np.maximum(until - begin - length + 1, 0)
        shift = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(begin, count) + shift
        found.append(hashed(at, at + length) + np.uint64(length))
        of.append(np.repeat(owner, count))
    return np.concatenate(found), np.concatenate(of)


def _slots(grams: np.ndarray, size: int, hashes: int) -> Iterator[np.ndarray]:
    """The slots of each n-gram; ``size`` is a power of two."""
    step = (grams >> np.uint64(32)) | np.uint64(1)
    for i in range(hashes):
        yield (grams + np.uint64(i) * step) & np.uint64(size - 1)


def _bit(masks: np.ndarray, language: int) -> np.ndarray:
    """A language's bit of every mask; masks are columns of 64-bit words."""
    return masks[language // 64] >> np.uint64(language % 64) & np.uint64(1) == 1


def _gram_counts(labelled: DataFrame, text: str, language: str) -> DataFrame:
    """Occurrences of each n-gram in each language, summed inside every batch before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, codes = np.unique(np.array(batch.column(1).to_pylist(), object).astype(str), return_inverse=True)
            for row, data, bounds in texts.pieces(batch.column(0)):
                grams, owner = _grams(data, bounds)
                code = codes[row : row + len(bounds) - 1][owner]
                for i in np.unique(code):
                    gram, n = np.unique(grams[code == i], return_counts=True)
                    yield pa.record_batch(
                        {"language": pa.array([names[i]] * len(gram)), "gram": gram.view(np.int64), "n": n}
                    )

    rows = labelled.select(F.col(f"`{text}`"), F.col(f"`{language}`"))
    counts = rows.mapInArrow(count, "language string, gram bigint, n bigint")
    return counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    max_documents: int = 4000,
    max_characters: int = 20_000,
    max_grams: int = 1500,
    hashes: int = 4,
) -> LanguageModel:
    """Fit on about ``max_documents`` texts of at most ``max_characters`` for each language.

    They are those of least hash, copies once. A language owns its ``max_grams``
    most frequent n-grams, ties by hash. Rows without text or language are left
    out. There may be any number of languages.
    """
    ensure_python_package(labelled.sparkSession)
    known = labelled.select(F.col(f"`{text}`").alias(text), F.col(f"`{language}`").alias(language)).where(
        F.col(language).isNotNull()
    )
    counts = known.groupBy(language).count().collect()
    names = sorted(r[0] for r in counts)
    size = 1 << max(10, int(np.ceil(np.log2(max_grams * max(len(names), 1) * hashes * 4))))
    slots = np.zeros((len(names) // 64 + 1, size), np.uint64)
    if names:
        # the share of the range of hashes that holds about enough texts
        shares = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, max_documents / r[1]))])
        place = F.shiftrightunsigned(F.xxhash64(text), 1) / F.lit(float(2**63))
        sample = known.where((place <= shares[F.col(language)]) & (F.length(text) <= max_characters)).distinct()
        rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
        top = _gram_counts(sample, text, language).withColumn("rank", rank).where(F.col("rank") <= max_grams).collect()
        for bit, name in enumerate(names):
            grams = np.array([r["gram"] for r in top if r["language"] == name], np.int64).view(np.uint64)
            for slot in _slots(grams, size, hashes):
                np.bitwise_or.at(slots[bit // 64], slot, np.uint64(1 << bit % 64))
    filled = np.array([_bit(slots, b).mean() for b in range(len(names))])
    return LanguageModel(names, slots, hashes, filled**hashes)


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score``, the winner's part of all corrected hits (0 to 1).

    Null texts and texts without any letter are ``und`` with score 0. Equal counts
    go to the first language by name; letters without any known n-gram too, with
    score 0.
    """
    result = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def decide(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            names, scores = [np.zeros(0, object)], [np.zeros(0)]
            for row, data, bounds in texts.pieces(column):
                n = len(bounds) - 1
                grams, owner = _grams(data, bounds)
                mask = np.full((len(model.slots), len(grams)), 2**64 - 1, np.uint64)
                for slot in _slots(grams, model.slots.shape[1], model.hashes):
                    mask &= model.slots[:, slot]
                total = np.bincount(owner, minlength=n)
                hits = np.zeros((n, len(model.languages)))
                for bit in range(len(model.languages)):
                    hit = owner[_bit(mask, bit)]
                    hits[:, bit] = np.bincount(hit, minlength=n)
                chance = model.chance
                hits = np.maximum((hits - total[:, None] * chance) / np.maximum(1 - chance, 1e-9), 0)
                lettered = _has_letter(column.slice(row, n), data, bounds)
                name, score = np.full(n, "und", object), np.zeros(n)
                if model.languages:
                    best = hits.argmax(1)
                    name[lettered] = np.array(model.languages, object)[best[lettered]]
                    score = np.where(lettered, hits[np.arange(n), best] / np.maximum(hits.sum(1), 1e-9), 0)
                names.append(name)
                scores.append(np.clip(score, 0, 1))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(scores))], fields=list(result)
            )

    return decide(text)


def _has_letter(column: pa.Array, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each text holds a letter of any script; only texts without ASCII letters are looked at one by one."""
    plain = texts.range_sums(~_NOT_LETTER[data] & (data < 128), bounds) > 0
    for i in np.flatnonzero(~plain & (np.diff(bounds) > 0)):
        plain[i] = any(c.isalpha() for c in column[int(i)].as_py())
    return plain


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", output: str = "language") -> DataFrame:
    """All rows and columns of ``docs`` plus ``output``; a column of that name is replaced."""
    ensure_python_package(docs.sparkSession)
    return docs.withColumn(output, language(F.col(f"`{text}`"), model))
