"""Document quality from good and bad lines.

A linear-chain conditional random field reads a document as its chain of lines.
Each line is described by simple measures of its characters and words and by the
same measures of its two neighbours; the forward-backward pass gives the
probability that it is bad. Weighted by line length, these probabilities make up
the badness of the document, which a one-variable logistic curve turns into the
probability that a reader would call the document good.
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


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars.encode(), np.uint8)] = True
    return table


_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _bytes("abcdefghijklmnopqrstuvwxyz")
_LETTER[128:] = True
_DIGIT = _bytes("0123456789")
_STOP = _bytes(".,;:'\"()-?")
_SYMBOL = ~(_LETTER | _DIGIT | _STOP | texts.IS_SPACE)
_BAR = _bytes("|<>{}[]\\/=_~^")
_CLASSES = (_UPPER, _DIGIT, _STOP, _SYMBOL, _BAR)
_N_FEATURES = len(_CLASSES) + 9


@dataclass(frozen=True)
class QualityModel:
    """The line model and the curve from length-weighted badness to document quality."""

    lines: crf.ChainModel
    curve: np.ndarray


def _lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of lines that hold a word, and the first line of each text."""
    cuts = np.union1d(np.flatnonzero(data == 10) + 1, bounds)
    starts, ends = cuts[:-1], cuts[1:]
    full = texts.range_sums(~texts.IS_SPACE[data], cuts) > 0
    starts, ends = starts[full], ends[full]
    return starts, ends, np.searchsorted(starts, bounds)


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, line sizes in bytes, and the texts' line bounds."""
    starts, ends, chain = _lines(data, bounds)
    n = len(starts)
    size = (ends - starts).astype(np.float64)

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=sums[1:])
        return sums[ends] - sums[starts]

    own = np.zeros((n, _N_FEATURES))
    own[:, 0] = 1
    for i, table in enumerate(_CLASSES, 1):
        own[:, i] = total(table[data]) / np.maximum(size, 1)
    word_starts, word_ends, _ = texts.word_spans(data, bounds)
    words = texts.RangeHasher(data)(word_starts, word_ends)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    first_word, last_word = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    count = np.maximum(last_word - first_word, 1)
    repeats = np.append(0, np.cumsum(again))
    k = len(_CLASSES) + 1
    own[:, k] = (repeats[last_word] - repeats[first_word]) / count
    own[:, k + 1] = np.minimum(size / count / 10, 3)
    own[:, k + 2] = np.log1p(count) / 5
    own[:, k + 3] = own[:, 4] > 0.08
    own[:, k + 4] = own[:, 1] > 0.4
    # words and lines that the same document has had before
    text_of = np.searchsorted(chain, np.arange(n), "right").astype(np.uint64)
    lines = texts.RangeHasher(data)(starts, ends)
    seen = np.ones(n, bool)
    seen[np.unique(texts.mix(lines + text_of), return_index=True)[1]] = False
    own[:, k + 5] = seen
    own[:, k + 6] = own[:, 5] > 0.03
    own[:, k + 7] = own[:, k] > 0.3
    sides = np.zeros((n, 2 * (_N_FEATURES - 1)))
    if n > 1:
        joined = np.ones(n, bool)
        joined[chain[:-1][chain[:-1] < n]] = False
        right = np.flatnonzero(joined)
        sides[right, : _N_FEATURES - 1] = own[right - 1, 1:]
        sides[right - 1, _N_FEATURES - 1 :] = own[right, 1:]
    return np.hstack([own, sides]), size, chain


def _badness(bad: np.ndarray, size: np.ndarray, chain: np.ndarray) -> np.ndarray:
    weight = texts.range_sums(size, chain)
    return texts.range_sums(bad * size, chain) / np.maximum(weight, 1)


def _curve_input(badness: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(badness)), badness, np.sqrt(badness)])


def fit_quality(
    labelled: DataFrame,
    text: str = "text",
    label: str = "quality",
    max_documents: int = 4000,
    max_characters: int = 50_000,
) -> QualityModel:
    """Fit on at most ``max_documents`` labelled documents of at most ``max_characters``.

    Every line takes the label of its document: 1 good, 0 bad. Rows without a
    label are left out. Without any labelled row every document scores 0.5.
    """
    sample = labelled_sample(labelled, text, label, max_documents, max_characters)
    bad = np.array([value == 0 for value in sample[label].to_pylist()], float)
    parts, sizes, chain = [np.zeros((0, 3 * _N_FEATURES - 2))], [np.zeros(0)], [0]
    for _, data, bounds in texts.pieces(sample[text]):
        features, size, lines = line_features(data, bounds)
        parts.append(features)
        sizes.append(size)
        chain.extend(chain[-1] + lines[1:])
    features, size, chain = np.vstack(parts), np.concatenate(sizes), np.array(chain)
    states = np.repeat(bad, np.diff(chain)) if len(bad) else np.zeros(0)
    model = crf.fit(features, states, chain)
    badness = _badness(crf.marginals(features, chain, model), size, chain)
    return QualityModel(model, crf.fit_logistic(_curve_input(badness), 1 - bad))


def quality(text: Column, model: QualityModel) -> Column:
    """Struct of ``score`` (0 bad to 1 good) and ``bad_lines`` (numbers of lines more likely bad than good).

    Lines count from 0 among those that hold a word. Null, empty and blank texts
    have no line and get the score of a document without badness.
    """
    result = pa.struct([("score", pa.float64()), ("bad_lines", pa.list_(pa.int32()))])

    @F.arrow_udf("score double, bad_lines array<int>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            scores, counts, numbers = [np.zeros(0)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
            for _, data, bounds in texts.pieces(column):
                features, size, chain = line_features(data, bounds)
                bad = crf.marginals(features, chain, model.lines)
                curve = _curve_input(_badness(bad, size, chain)) @ model.curve
                scores.append(1 / (1 + np.exp(-curve)))
                counts.append(texts.range_sums(bad > 0.5, chain))
                place = np.arange(len(bad)) - np.repeat(chain[:-1], np.diff(chain))
                numbers.append(place[bad > 0.5])
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                pa.array(np.concatenate(numbers), pa.int32()),
            )
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), lists], fields=list(result))

    return score(text)


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", output: str = "quality") -> DataFrame:
    """All rows and columns of ``docs`` plus ``output``; a column of that name is replaced."""
    ensure_python_package(docs.sparkSession)
    return docs.withColumn(output, quality(F.col(f"`{text}`"), model))
