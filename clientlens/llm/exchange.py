"""Meeting of equal keys from millions of documents, in compact batches.

Operators that compare small pieces of all documents (chunks, passages) have many
more pieces than documents. Here a task packs what it found into one compressed
Arrow table per destination, so Spark shuffles few rows, and every destination
works on whole columns. What a task can decide alone is decided before the
shuffle: a key held by a third of all documents reaches its destination once per
task, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.llm import texts
from clientlens.session import ensure_python_package, shuffle_partitions

#: Pieces that a task holds before it packs them.
_HELD = 1 << 20
#: Stands for a null document key, which thereby comes after all others.
LAST_KEY = 2**63 - 1

Batches = Iterator[pa.RecordBatch]


def meet(
    rows: DataFrame,
    find: Callable[[Batches], Batches],
    settle: Callable[[pa.Table], pa.Table],
    decide: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``find`` on the rows, bring equal ``part`` hashes together, and ``decide`` there.

    ``find`` yields the pieces of a task; ``settle`` sees up to about a million of
    them at once and gives each a ``part`` (uint64). ``decide`` gets all pieces of
    a number of parts and returns columns of ``schema``.
    """
    ensure_python_package(rows.sparkSession)
    n = 4 * shuffle_partitions(rows.sparkSession)

    def pack(held: list[pa.RecordBatch]) -> Batches:
        table = settle(pa.Table.from_batches(held).combine_chunks())
        part = (np.asarray(table["part"]) >> np.uint64(20)) % np.uint64(n)
        order = np.argsort(part, kind="stable")
        table, part = table.drop_columns("part").take(pa.array(order)), part[order]
        there, starts = np.unique(part, return_index=True)
        blobs, options = [], pa.ipc.IpcWriteOptions(compression="zstd")
        for start, end in zip(starts, [*starts[1:], len(part)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
                stream.write_table(table.slice(start, end - start).combine_chunks())
            blobs.append(sink.getvalue().to_pybytes())
        yield pa.record_batch({"part": pa.array(there.astype(np.int32)), "pieces": pa.array(blobs, pa.binary())})

    def send(batches: Batches) -> Batches:
        held, count = [], 0
        for batch in find(batches):
            held.append(batch)
            count += batch.num_rows
            if count >= _HELD:
                yield from pack(held)
                held, count = [], 0
        if count:
            yield from pack(held)

    def receive(table: pa.Table) -> pa.Table:
        return decide(pa.concat_tables([pa.ipc.open_stream(b.as_buffer()).read_all() for b in table["pieces"]]))

    return rows.mapInArrow(send, "part int, pieces binary").groupBy("part").applyInArrow(receive, schema)


@contextmanager
def freed_shuffles(spark: SparkSession):
    """Jobs started within delete their shuffle files at their end, not when the driver next collects garbage.

    For chains of large jobs that each write their result; the session's own
    setting is back afterwards.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def least_by(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The least value of each group 0 to n - 1."""
    least = np.full(n, np.iinfo(values.dtype).max, values.dtype)
    order = np.argsort(groups, kind="stable")
    if len(order):
        starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
        least[groups[order][starts]] = np.minimum.reduceat(values[order], starts)
    return least


def cut(text: Column, starts: Column, ends: Column) -> Column:
    """Struct of the bytes ``kept``, how many were ``removed``, and in how many ``runs``.

    The ranges may overlap. Null ranges remove nothing and keep the text out of Python.
    """
    result = pa.struct([("kept", pa.binary()), ("removed", pa.int64()), ("runs", pa.int64())])

    @F.arrow_udf("kept binary, removed bigint, runs bigint")
    def remove(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, first, last in batches:
            kept, removed, runs = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row, data, bounds in texts.pieces(column):
                n = len(bounds) - 1
                begin, until = first.slice(row, n), last.slice(row, n)
                count = np.diff(np.concatenate([[0], np.cumsum([len(x) if x.is_valid else 0 for x in begin])]))
                shift = np.repeat(bounds[:-1], count)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, np.asarray(begin.flatten()) + shift, 1)
                np.add.at(change, np.asarray(until.flatten()) + shift, -1)
                gone = np.cumsum(change[:-1]) > 0
                sizes = texts.range_sums(gone, bounds)
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                edges = bounds[1:-1]
                edges = edges[edges < len(data)]
                opens[edges] = gone[edges]
                left = np.append(0, np.cumsum(np.diff(bounds) - sizes)).astype(np.int32)
                kept.append(
                    pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
                )
                removed.append(sizes)
                runs.append(texts.range_sums(opens, bounds))
            yield pa.StructArray.from_arrays(
                [
                    pa.concat_arrays(kept) if kept else pa.array([], pa.binary()),
                    pa.array(np.concatenate(removed)),
                    pa.array(np.concatenate(runs)),
                ],
                fields=list(result),
            )

    given = starts.isNotNull()
    whole = F.struct(
        F.coalesce(text, F.lit("")).cast("binary").alias("kept"),
        F.lit(0).cast("long").alias("removed"),
        F.lit(0).cast("long").alias("runs"),
    )
    return F.when(given, remove(F.when(given, text), starts, ends)).otherwise(whole)
