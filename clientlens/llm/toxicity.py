"""Toxic spans and document toxicity.

A linear-chain conditional random field tags the words of a text as toxic or
not. Its labelled words come from labelled documents: a word, or the first
letters of a word (which catches its compounds and inflections), that turns up
far more often in toxic documents than in clean ones is labelled toxic where it
stands in a toxic document. The forward-backward marginals of all words add up
to the score of the document, and runs of words more likely toxic than not are
its offending spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.llm import crf, texts
from clientlens.llm.samples import labelled_sample
from clientlens.session import ensure_python_package

_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[65:91] = _NOT_LETTER[97:123] = False
_NOT_LETTER[128:] = False

#: Bytes of a word's beginning that count as a form of their own; 0 is the whole word.
_STEMS = (0, 5, 6, 7, 8)
#: Log-odds from which a form counts at all, and from which it labels a word toxic.
_TELLING, _STRONG = 2.5, 3.5
#: Word chains are long, and the more of them advance together the better.
_PIECE = 1 << 21


@dataclass(frozen=True)
class ToxicityModel:
    """Word forms with their log-odds, the tagger, and the curve from tagged words to a document score."""

    forms: np.ndarray
    odds: np.ndarray
    words: crf.ChainModel
    curve: np.ndarray


def _forms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(words, hashed form) for whole words and for each length of beginning they exceed."""
    hashed = texts.RangeHasher(texts.lower_latin(data))
    for stem in _STEMS:
        which = np.flatnonzero(ends - starts > stem) if stem else np.arange(len(starts))
        until = starts[which] + stem if stem else ends
        yield which, hashed(starts[which], until) + np.uint64(stem)


def _lexicon(column: pa.Array, toxic: np.ndarray, min_contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """Forms with at least ``min_contexts`` contexts in toxic texts, and their smoothed log-odds of toxicity.

    A context is a form with the word after it, counted once however often it
    occurs, so that copies of one toxic text don't make its ordinary words telling.
    """

    def contexts(rows: np.ndarray, among: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        found = [np.zeros((0, 2), np.uint64)]
        for _, data, bounds in texts.pieces(column.take(pa.array(rows))):
            starts, ends, _ = texts.word_spans(data, bounds, _NOT_LETTER)
            after = np.append(texts.RangeHasher(data)(starts, ends)[1:], np.uint64(0))
            for which, form in _forms(data, starts, ends):
                if among is not None:
                    kept = np.isin(form, among)
                    which, form = which[kept], form[kept]
                pairs = texts.mix(form * np.uint64(3) + after[which])
                found.append(np.column_stack([form, pairs])[np.unique(pairs, return_index=True)[1]])
        both = np.concatenate(found)
        return np.unique(both[np.unique(both[:, 1], return_index=True)[1], 0], return_counts=True)

    forms, in_toxic = contexts(np.flatnonzero(toxic), None)
    forms, in_toxic = forms[in_toxic >= min_contexts], in_toxic[in_toxic >= min_contexts]
    in_clean = np.zeros(len(forms))
    seen, count = contexts(np.flatnonzero(~toxic), forms)
    in_clean[np.searchsorted(forms, seen)] = count
    odds = np.log((in_toxic + 0.5) / (toxic.sum() + 1)) - np.log((in_clean + 0.5) / ((~toxic).sum() + 1))
    telling = odds > _TELLING
    return forms[telling], odds[telling]


def _word_odds(data, starts, ends, forms: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The strongest log-odds among the known forms of each word; 0 for words of no known form."""
    best = np.zeros(len(starts))
    if len(forms):
        for which, form in _forms(data, starts, ends):
            at = np.minimum(np.searchsorted(forms, form), len(forms) - 1)
            known = forms[at] == form
            which, value = which[known], odds[at[known]]
            best[which] = np.maximum(best[which], value)
    return best


def _features(best: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A word's own strength and that of its neighbours in the same text."""
    left, right = np.zeros(len(best)), np.zeros(len(best))
    left[1:], right[:-1] = best[:-1], best[1:]
    heads = first[:-1][np.diff(first) > 0]
    left[heads] = 0
    right[heads[1:] - 1] = 0
    return np.column_stack([np.ones(len(best)), best, best > 0, best > _STRONG, left > _STRONG, right > _STRONG])


def _summary(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: a constant, the expected number of toxic words in its spans (damped), and whether any is there.

    Words more likely clean stay out of the sum, or a long clean text would gather many small chances.
    """
    expected = texts.range_sums(np.where(toxic > 0.5, toxic, 0.0), first)
    return np.column_stack([np.ones(len(expected)), np.log1p(expected), np.minimum(expected, 1)])


def fit_toxicity(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    max_documents: int = 8000,
    max_characters: int = 20_000,
    max_tagged: int = 600,
    min_contexts: int = 6,
) -> ToxicityModel:
    """Fit on at most ``max_documents`` labelled documents of at most ``max_characters``.

    Three quarters of them give the word forms, of which a form needs
    ``min_contexts`` different next words in toxic documents; ``max_tagged`` of those train the tagger.
    The last quarter, whose words the forms have not seen, sets the curve of the
    document score. Rows without a label are left out; without any labelled row
    every document scores 0.5.
    """
    sample = labelled_sample(labelled, text, label, max_documents, max_characters)
    column = sample[text].combine_chunks()
    toxic = np.array([value == 1 for value in sample[label].to_pylist()], bool)
    place = np.arange(len(sample))
    known, fresh = place[place % 4 != 3], place[place % 4 == 3]
    forms, odds = _lexicon(column.take(pa.array(known)), toxic[known], min_contexts)

    each = max_tagged // 2
    tagged = np.concatenate([known[toxic[known]][:each], known[~toxic[known]][:each]])
    parts, states, chain, row = [np.zeros((0, 6))], [np.zeros(0, bool)], [0], 0
    for row, data, bounds in texts.pieces(column.take(pa.array(tagged, pa.int64()))):
        starts, ends, first = texts.word_spans(data, bounds, _NOT_LETTER)
        best = _word_odds(data, starts, ends, forms, odds)
        parts.append(_features(best, first))
        owner = np.repeat(toxic[tagged[row : row + len(bounds) - 1]], np.diff(first))
        states.append(owner & (best > _STRONG))
        chain.extend(chain[-1] + first[1:])
    words = crf.fit(np.vstack(parts), np.concatenate(states), np.array(chain), steps=120, rate=0.2)
    unset = ToxicityModel(forms, odds, words, np.zeros(3))
    summaries = [_summary(p, first) for _, _, _, p, first in _tag(column.take(pa.array(fresh, pa.int64())), unset)]
    curve = crf.fit_logistic(np.vstack([np.zeros((0, 3)), *summaries]), toxic[fresh].astype(float))
    return ToxicityModel(forms, odds, words, curve)


def _tag(column: pa.Array, model: ToxicityModel):
    """Per piece of the column: bounds, word starts and ends, marginals, and first word of each text."""
    for _, data, bounds in texts.pieces(column, _PIECE):
        starts, ends, first = texts.word_spans(data, bounds, _NOT_LETTER)
        best = _word_odds(data, starts, ends, model.forms, model.odds)
        toxic = crf.marginals(_features(best, first), first, model.words)
        yield bounds, starts, ends, toxic, first


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``spans``: start and end of each toxic run, in UTF-8 bytes.

    Null texts and texts without letters have no word and get the score of a
    text in which nothing is toxic.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    result = pa.struct([("score", pa.float64()), ("spans", pa.list_(span))])

    @F.arrow_udf("score double, spans array<struct<start: bigint, end: bigint>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            scores, counts, begins, finishes = [np.zeros(0)], [np.zeros(1, np.int64)], [], []
            for bounds, starts, ends, toxic, first in _tag(column, model):
                scores.append(1 / (1 + np.exp(-(_summary(toxic, first) @ model.curve))))
                hot = np.zeros(len(toxic) + 2, bool)
                hot[1:-1] = toxic > 0.5
                new_text = np.zeros(len(toxic) + 1, bool)
                new_text[first] = True
                opens = np.flatnonzero(hot[1:-1] & (~hot[:-2] | new_text[:-1]))
                closes = np.flatnonzero(hot[1:-1] & (~hot[2:] | new_text[1:]))
                owner = np.searchsorted(first, opens, "right") - 1
                counts.append(np.bincount(owner, minlength=len(bounds) - 1))
                begins.append(starts[opens] - bounds[owner])
                finishes.append(ends[closes] - bounds[owner])
            none = [np.zeros(0, np.int64)]
            spans = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(begins or none)), pa.array(np.concatenate(finishes or none))],
                fields=list(span),
            )
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), spans)
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), lists], fields=list(result))

    return score(text)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """All rows and columns of ``docs`` plus ``output``; a column of that name is replaced."""
    ensure_python_package(docs.sparkSession)
    return docs.withColumn(output, toxicity(F.col(f"`{text}`"), model))
