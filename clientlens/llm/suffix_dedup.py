"""Exact removal of long strings that an earlier document has.

Every byte covered by a string of ``length`` bytes that also starts in a document
with a smaller key is to go. Listing all strings would multiply the corpus, so the
work is spread by anchors first: of the short q-grams in a string, the one of
least hash stands for it, and equal strings have equal anchors. Anchors that only
one document has are out. For the others, the strings around each anchor meet in
the anchor's bucket, where a suffix array in the manner of bucket-pointer
refinement settles exactly which are equal: suffixes start in buckets by their
first eight bytes, and every pass refines a bucket by the bucket identifiers at
later offsets, so each pass reuses the last and the compared depth doubles.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.llm import exchange, texts
from clientlens.session import stable

GRAM = 16
_PIECE = 1 << 19


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash and place, first and last start of its strings, and text, of all strings of ``length`` bytes.

    Strings that follow each other mostly share an anchor and form one entry.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none, none, none, none
    grams = texts.RangeHasher(data).every(GRAM)
    # the low bits hold the position, which makes the first of equal grams the anchor and tells where it is
    bits = max(22, int(len(data)).bit_length())
    low = np.uint64((1 << bits) - 1)
    marked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    place = (texts.sliding(marked, length - GRAM + 1) & low).astype(np.int64)
    across = np.zeros(len(place) + 1, np.int64)
    edges = bounds[1:-1]
    np.add.at(across, np.clip(edges - length + 1, 0, len(place)), 1)
    np.add.at(across, np.minimum(edges, len(place)), -1)
    inside = np.cumsum(across[:-1]) == 0
    fresh = inside.copy()
    fresh[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    fresh[edges[edges < len(place)]] = inside[edges[edges < len(place)]]
    last = inside.copy()
    last[:-1] &= fresh[1:] | ~inside[1:]
    starts, ends = np.flatnonzero(fresh), np.flatnonzero(last)
    return grams[place[starts]], place[starts], starts, ends, np.searchsorted(bounds, starts, "right") - 1


def _find_anchors(length: int) -> Callable[[exchange.Batches], exchange.Batches]:
    def find(batches: exchange.Batches) -> exchange.Batches:
        for batch in batches:
            keys = np.asarray(batch.column(0))
            for row, data, bounds in texts.pieces(batch.column(2), _PIECE):
                gram, _, _, _, owner = anchors(data, bounds, length)
                yield pa.record_batch({"gram": gram, "key": keys[row + owner], "shared": np.zeros(len(gram), bool)})

    return find


def _distinct_pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (gram, key) in order, whether any was known as shared, and the gram's first place among them."""
    gram, key, shared = (np.asarray(table[c]) for c in ("gram", "key", "shared"))
    order = np.lexsort([~shared, key, gram])
    gram, key, shared = gram[order], key[order], shared[order]
    fresh = np.ones(len(gram), bool)
    fresh[1:] = (gram[1:] != gram[:-1]) | (key[1:] != key[:-1])
    gram, key, shared = gram[fresh], key[fresh], shared[fresh]
    head = np.ones(len(gram), bool)
    head[1:] = gram[1:] != gram[:-1]
    return gram, key, shared, head


def _settle_anchors(table: pa.Table) -> pa.Table:
    """An anchor that several documents of a task have is shared; one of them tells the others elsewhere."""
    gram, key, shared, head = _distinct_pairs(table)
    alone = head & np.append(head[1:], True)
    speaks = np.flatnonzero(head & ~alone)
    part = np.where(alone, gram, texts.mix(key.view(np.uint64) + gram))
    return pa.table(
        {
            "gram": np.concatenate([gram, gram[speaks]]),
            "key": np.concatenate([key, key[speaks]]),
            "shared": np.concatenate([~alone, np.zeros(len(speaks), bool)]),
            "part": np.concatenate([part, gram[speaks]]),
        }
    )


def _shared_anchors(table: pa.Table) -> pa.Table:
    gram, key, shared, head = _distinct_pairs(table)
    shared |= ~(head & np.append(head[1:], True))
    return pa.table({"key": key[shared], "gram": gram[shared].view(np.int64)})


def _find_strings(length: int) -> Callable[[exchange.Batches], exchange.Batches]:
    def find(batches: exchange.Batches) -> exchange.Batches:
        for batch in batches:
            keys, hashes = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            shared = np.unique(np.asarray(batch.column(3).flatten())).view(np.uint64)
            shared.sort()
            for row, data, bounds in texts.pieces(batch.column(2), _PIECE):
                gram, place, first, last, owner = anchors(data, bounds, length)
                at = np.minimum(np.searchsorted(shared, gram), max(len(shared) - 1, 0))
                known = shared[at] == gram if len(shared) else np.zeros(len(gram), bool)
                gram, place, first, last, owner = (x[known] for x in (gram, place, first, last, owner))
                sizes = last - first + length
                offsets = np.append(0, np.cumsum(sizes))
                index = np.repeat(first - offsets[:-1], sizes) + np.arange(offsets[-1])
                strings = pa.Array.from_buffers(
                    pa.binary(), len(gram), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[index])]
                )
                yield pa.record_batch(
                    {
                        "gram": gram,
                        "key": keys[row + owner],
                        "hash": hashes[row + owner],
                        "start": (first - bounds[owner]).astype(np.int32),
                        "end": (last + length - bounds[owner]).astype(np.int32),
                        "anchor": (place - first).astype(np.int32),
                        "strings": strings,
                    }
                )

    return find


def _earlier_copy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Codes of equal runs of strings, and whether a smaller key has the same run."""
    codes = np.asarray(table["strings"].combine_chunks().dictionary_encode().indices.fill_null(-1)) + 1
    key = np.asarray(table["key"])
    return codes, (exchange.least_by(codes, key, int(codes.max(initial=0)) + 1)[codes] < key) & (codes > 0)


def _settle_strings(table: pa.Table) -> pa.Table:
    """Runs that an earlier document of the task has are decided, and travel without their bytes."""
    _, decided = _earlier_copy(table)
    strings = pc.if_else(pa.array(decided), pa.scalar(None, pa.binary()), table["strings"].combine_chunks())
    part = np.where(decided, texts.mix(np.asarray(table["hash"]).view(np.uint64)), np.asarray(table["gram"]))
    table = table.set_column(table.schema.get_field_index("strings"), "strings", strings)
    return table.append_column("part", pa.array(part))


def refine_buckets(data: np.ndarray, length: int) -> np.ndarray:
    """Bucket of the string of ``length`` bytes (8 at least) at every offset: equal numbers, equal strings.

    Suffixes are put into buckets by their first eight bytes. A bucket of depth d
    is refined by the identifiers at offset d (in the last pass nearer, so that the
    depth becomes ``length``); the new identifiers serve the next pass.
    """
    if len(data) < length:
        return np.zeros(0, np.int64)
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    ids = np.unique(np.ascontiguousarray(eight).view(np.uint64).ravel(), return_inverse=True)[1]
    depth = 8
    while depth < length:
        step = min(depth, length - depth)
        ids = np.unique(ids[:-step] * (ids.max() + 1) + ids[step:], return_inverse=True)[1]
        depth += step
    return ids


def _alike(gram: np.ndarray, anchor: np.ndarray, strings: pa.Array, length: int) -> np.ndarray:
    """Whether a run shares more than the anchor with another one of its bucket.

    A string reaches at least half of its other bytes to one side of the anchor,
    so runs that differ from all others on both sides have no string in common.
    """
    side = -(-(length - GRAM) // 2)
    alike = np.zeros(len(gram), bool)
    contexts: list[list[np.ndarray]] = [[], []]
    for row, data, bounds in texts.pieces(strings):
        hashed = texts.RangeHasher(data)
        at = bounds[:-1] + anchor[row : row + len(bounds) - 1]
        for found, start in zip(contexts, (at - side, at + GRAM)):
            there = (start >= bounds[:-1]) & (start + side <= bounds[1:])
            which = np.flatnonzero(there)
            context = hashed(start[which], start[which] + side)
            found.append(np.column_stack([row + which.astype(np.uint64), texts.mix(context + gram[row + which])]))
    for found in contexts:
        run, context = np.concatenate(found).T
        _, group, size = np.unique(context, return_inverse=True, return_counts=True)
        alike[run[size[group] > 1].astype(np.int64)] = True
    return alike


def _decide_strings(length: int) -> Callable[[pa.Table], pa.Table]:
    def decide(table: pa.Table) -> pa.Table:
        codes, repeated = _earlier_copy(table)
        repeated |= codes == 0
        key, start, gram = (np.asarray(table[c]) for c in ("key", "start", "gram"))
        spans = [(np.flatnonzero(repeated), start[repeated], np.asarray(table["end"])[repeated])]
        # what is left of each distinct run belongs to its first document; runs of one anchor may overlap in part
        left = np.flatnonzero(~repeated)
        one = left[np.unique(codes[left], return_index=True)[1]]
        _, bucket, size = np.unique(gram[one], return_inverse=True, return_counts=True)
        one = one[size[bucket] > 1]
        strings = table["strings"].combine_chunks()
        if len(one):
            one = one[_alike(gram[one], np.asarray(table["anchor"])[one], strings.take(pa.array(one)), length)]
        if len(one):
            order = one[np.argsort(gram[one], kind="stable")]
            for _, data, bounds in texts.pieces(strings.take(pa.array(order)), 1 << 62):
                ids = refine_buckets(data, length)
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(ids)]
                whole = np.arange(len(ids)) + length <= bounds[owner + 1]
                ids, owner, at = ids[whole], owner[whole], np.flatnonzero(whole)
                first = exchange.least_by(ids, key[order][owner], int(ids.max(initial=-1)) + 1)[ids]
                again = first < key[order][owner]
                owner, at = owner[again], at[again]
                # a run has the same repeated strings in every row of its first document
                begin = at - bounds[owner]
                fresh = np.ones(len(at), bool)
                fresh[1:] = (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1])
                opens = np.flatnonzero(fresh)
                closes = np.append(opens[1:], len(at))[: len(opens)] - 1
                by_code = np.argsort(codes[left], kind="stable")
                lo = np.searchsorted(codes[left][by_code], codes[order[owner[opens]]], "left")
                hi = np.searchsorted(codes[left][by_code], codes[order[owner[opens]]], "right")
                many = hi - lo
                each = np.repeat(lo, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                rows = left[by_code][each]
                spans.append(
                    (
                        rows,
                        start[rows] + np.repeat(begin[opens], many),
                        start[rows] + np.repeat(begin[closes] + length, many),
                    )
                )
        rows, begin, until = (np.concatenate(x) for x in zip(*spans))
        return pa.table(
            {
                "key": key[rows],
                "hash": np.asarray(table["hash"])[rows],
                "start": begin.astype(np.int32),
                "end": until.astype(np.int32),
            }
        )

    return decide


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(
        F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(exchange.LAST_KEY)).alias("key"),
        F.xxhash64(F.col(f"`{text}`")).alias("hash"),
        F.col(f"`{text}`").alias("text"),
    )


def repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that a document with a smaller key has.

    Rows (key, hash, start, end); ranges may overlap. ``hash`` tells rows of one
    key apart by their text. Rows of one key don't make each other's strings
    repeated, and a null key counts as the largest. ``length`` is 24 at least.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    rows = _keyed(docs, key, text).where(F.octet_length("text") >= length)
    shared = exchange.meet(rows, _find_anchors(length), _settle_anchors, _shared_anchors, "key bigint, gram bigint")
    grams = stable(shared.groupBy("key").agg(F.collect_list("gram").alias("grams")))
    return exchange.meet(
        rows.join(grams, "key").select("key", "hash", "text", "grams"),
        _find_strings(length),
        _settle_strings,
        _decide_strings(length),
        "key bigint, hash bigint, start int, end int",
    )


def remove_repeated_strings(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50, output: str = "removal"
) -> DataFrame:
    """All rows and columns of ``docs`` plus ``output``; a column of that name is replaced.

    The struct holds the bytes ``kept`` (binary, since a cut may fall inside a
    character), the number of bytes ``removed`` and the ``runs`` they formed. Null
    and short texts lose nothing; a null text keeps no bytes.
    """
    with exchange.freed_shuffles(docs.sparkSession):
        spans = repeated_strings(docs, key, text, length)
        spans = stable(spans.groupBy("key", "hash").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    columns = [c for c in docs.columns if c != output]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"),
        F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(exchange.LAST_KEY)).alias("key"),
        F.xxhash64(F.col(f"`{text}`")).alias("hash"),
    )
    joined = rows.join(spans, ["key", "hash"], "left")
    cut = exchange.cut(F.col("doc")[text], F.col("spans.start"), F.col("spans.end"))
    return joined.select("doc.*", cut.alias(output))
