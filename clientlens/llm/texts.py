"""Whole texts as byte arrays inside Arrow tasks: pieces, words and hashes.

Spark hands a task batches of up to ten thousand texts. ``pieces`` cuts such a
batch between texts, so the NumPy work of an operator holds some megabytes at a
time however long the texts are; only a single text longer than that is larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19

#: The six bytes that separate words: space, and tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RNG = np.random.default_rng(20240607)
BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds): text i of the piece is ``bytes[bounds[i]:bounds[i + 1]]``.

    A null text is an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, raw[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


class RangeHasher:
    """64-bit hashes of arbitrary byte ranges of one piece, after a single pass over it.

    A range hashes alike wherever it stands: the prefix sums of ``code * base**i``
    are shifted back by the inverse power of the range's start.
    """

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * _power_table(_BASE, len(data) + 1)[: len(data)], out=self.sums[1:])
        self.shift = _power_table(_BASE_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all ranges of one length, by start."""
        n = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:n]) * self.shift[:n])


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented capitals of Latin-1; every character keeps its length."""
    low = LOWER[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = data[accented]
    low[accented[(second >= 0x80) & (second <= 0x9E) & (second != 0x97)]] += 0x20
    return low


def sliding(values: np.ndarray, width: int, best=np.minimum) -> np.ndarray:
    """The least (or by ``best`` the largest) of every ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def word_spans(
    data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without separators), and the first word of each text.

    The last array has one more entry than there are texts, like ``bounds``.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = bounds[1:-1]  # a text's end also ends its last word
    touching = edges[inside[edges] & inside[edges + 1]]
    first[touching] = True
    last[touching] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, bounds)


def range_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds (0 for an empty range)."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
