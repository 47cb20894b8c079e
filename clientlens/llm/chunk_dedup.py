"""Removing repeated passages with content-defined chunks.

A gear hash rolls over the bytes of every document, and a chunk ends where its
value is the least of its surroundings. The limits depend on nearby content only,
so a passage has the same chunks in every document whatever precedes it, and an
insertion changes just the chunks around it. Chunks are compared by a 128-bit
digest; each stays where it first occurs, by document key and place, and goes from
everywhere else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.llm import exchange, texts
from clientlens.session import stable

#: The gear table: a random 32-bit number for every byte.
_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_limits(data: np.ndarray, bounds: np.ndarray, reach: int = 32) -> np.ndarray:
    """Sorted limits of all chunks; every text begins and ends with one.

    The hash takes in one byte at a time and shifts by two bits, so 16 bytes make
    it up; a limit is where it is least within ``reach`` bytes on either side. Two
    limits inside a text are thus more than ``reach`` bytes apart, and none splits
    a UTF-8 character.
    """
    gear = _GEAR[data]
    for done in (1, 2, 4, 8):
        grown = gear.copy()
        grown[done:] += gear[:-done] << np.uint32(2 * done)
        gear = grown
    # a limit after byte i; ties go to the first, so that runs of one value keep their distance
    value = gear.astype(np.uint64) | np.uint64(1 << 40)
    inside = np.ones(len(data), bool)
    inside[:-1] = (data[1:] & 0xC0) != 0x80
    value[~inside] = np.uint64(2**63)
    sides = np.full(reach, 2**63, np.uint64)
    least = texts.sliding(np.concatenate([sides, value, sides]), reach)
    before, after = least[: len(value)], least[reach + 1 : reach + 1 + len(value)]
    ends = np.flatnonzero((value < before) & (value <= after) & (value < 2**63)) + 1
    # near the edges of a text the hash and its surroundings still hold bytes of its neighbour
    owner = np.searchsorted(bounds, ends, "right") - 1
    owner = np.minimum(owner, len(bounds) - 2)
    clear = (ends - bounds[owner] >= reach + 16) & (bounds[owner + 1] - ends >= reach)
    return np.unique(np.concatenate([ends[clear], bounds]))


def _chunks(batches: exchange.Batches, reach: int) -> exchange.Batches:
    for batch in batches:
        keys, hashes = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        for row, data, bounds in texts.pieces(batch.column(2)):
            limits = chunk_limits(data, bounds, reach)
            starts, ends = limits[:-1], limits[1:]
            owner = np.searchsorted(bounds, starts, "right") - 1
            # short chunks only count where they are a text's end, or a whole text
            compared = (ends - starts > reach) | (ends == bounds[owner + 1])
            starts, ends, owner = starts[compared], ends[compared], owner[compared]
            raw = memoryview(data)
            digests = b"".join(
                hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(starts.tolist(), ends.tolist())
            )
            halves = np.frombuffer(digests, np.uint64).reshape(-1, 2)
            yield pa.record_batch(
                {
                    "digest": halves[:, 0].copy(),
                    "more": halves[:, 1].copy(),
                    "key": keys[row + owner],
                    "hash": hashes[row + owner],
                    "start": (starts - bounds[owner]).astype(np.int32),
                    "end": (ends - bounds[owner]).astype(np.int32),
                    "first": np.full(len(starts), exchange.LAST_KEY),
                    "gone": np.zeros(len(starts), bool),
                }
            )


def _mark_repeated(table: pa.Table) -> pa.Table:
    """Mark as ``gone`` every chunk that the table has at an earlier place, with the key of its ``first`` document."""
    digest = [np.asarray(table[c]) for c in ("digest", "more")]
    place = [np.asarray(table[c]) for c in ("key", "hash", "start")]
    order = np.lexsort([*place[::-1], *digest])
    opens = np.zeros(len(order), np.int64)
    for column in digest:
        opens[1:][np.diff(column[order]) != 0] = 1
    opens *= np.arange(len(order))
    leader = np.empty_like(order)
    leader[order] = order[np.maximum.accumulate(opens)]
    # equal rows have their chunks at the same place, and keep them
    again = np.zeros(len(order), bool)
    for column in place:
        again |= column != column[leader]
    gone = np.asarray(table["gone"])
    first = np.where(gone, np.asarray(table["first"]), place[0][leader])
    table = table.drop_columns(["first", "gone"])
    return table.append_column("first", pa.array(first)).append_column("gone", pa.array(gone | again))


def _settle(table: pa.Table) -> pa.Table:
    """Chunks that the same task has at an earlier place are decided; they needn't meet the others."""
    table = _mark_repeated(table)
    spread = texts.mix(np.asarray(table["hash"]).view(np.uint64))
    part = np.where(np.asarray(table["gone"]), spread, np.asarray(table["digest"]))
    return table.append_column("part", pa.array(part))


def _decide(table: pa.Table) -> pa.Table:
    table = _mark_repeated(table)
    return table.filter(table["gone"]).select(["key", "hash", "start", "end", "first"])


def repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text", reach: int = 32) -> DataFrame:
    """Every chunk that also occurs at an earlier place: (key, hash, start, end, first).

    Places are in the order of document key, text hash and byte. ``start`` and
    ``end`` are UTF-8 bytes, ``first`` is the key of a document that has the chunk
    earlier (and may itself lose it to a still earlier one), and ``hash`` tells
    rows of one key apart by their text. Texts of any length are compared, short
    ones as a whole. Equal rows count as one place. A null key counts as the
    largest.
    """
    rows = docs.select(
        F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(exchange.LAST_KEY)).alias("key"),
        F.xxhash64(F.col(f"`{text}`")).alias("hash"),
        F.col(f"`{text}`").alias("text"),
    ).where(F.octet_length("text") > 0)
    return exchange.meet(
        rows,
        lambda batches: _chunks(batches, reach),
        _settle,
        _decide,
        "key bigint, hash bigint, start int, end int, first bigint",
    )


def remove_repeated_chunks(
    docs: DataFrame, key: str = "doc_id", text: str = "text", output: str = "removal", reach: int = 32
) -> DataFrame:
    """All rows and columns of ``docs`` with ``text`` free of repeated chunks.

    The struct ``output`` (a column of that name is replaced) holds the bytes
    ``removed``, the ``runs`` they formed, and ``sources``, the keys of the
    documents that have them earlier, its own for what it repeats itself. Texts without repeated chunks stay as they are.
    """
    with exchange.freed_shuffles(docs.sparkSession):
        spans = repeated_chunks(docs, key, text, reach).groupBy("key", "hash").agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("first")).alias("sources"),
        )
        spans = stable(spans)
    columns = [c for c in docs.columns if c != output]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"),
        F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(exchange.LAST_KEY)).alias("key"),
        F.xxhash64(F.col(f"`{text}`")).alias("hash"),
    )
    joined = rows.join(spans, ["key", "hash"], "left")
    done = joined.withColumn("cut", exchange.cut(F.col("doc")[text], F.col("spans.start"), F.col("spans.end")))
    after = F.when(F.col("cut.removed") == 0, F.col("doc")[text]).otherwise(F.col("cut.kept").cast("string"))
    return done.select(
        *[after.alias(c) if c == text else F.col("doc")[c].alias(c) for c in columns],
        F.struct(F.col("cut.removed"), F.col("cut.runs"), F.col("sources")).alias(output),
    )
