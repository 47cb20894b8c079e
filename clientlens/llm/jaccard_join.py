"""Joining near-duplicate texts by the Jaccard similarity of their word n-grams.

Texts with the same n-grams are one node. A node is filed under a few of its
n-grams, and two similar nodes nearly surely share one. All nodes choose them in
one order: by hash, those that many texts have after all others, so that a common
phrase doesn't bring texts together that have nothing else in common. Under
each n-gram the nodes form a signature tree: a tree node holds the OR of its
members' bitmaps and the range of their sizes, which bound how much any member of
one subtree can overlap with any of another. A dual traversal drops pairs of
subtrees whose bound is too low. What it leaves joins nodes into loose groups, and
only these fetch their texts: there a second tree over each group proposes the
pairs whose n-grams are compared exactly.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from clientlens.llm import texts
from clientlens.llm.components import components
from clientlens.llm.exchange import freed_shuffles
from clientlens.session import ensure_python_package, shuffle_partitions, stable

_BITS = 2048
_FAN = 8
#: N-grams a node is filed under. Of the n-grams of two texts with similarity 0.8
#: the one of k-th least hash is missing in either with probability 0.2, so all of
#: 48 miss once in 10**33 pairs.
_FILED = 48
#: Enough other n-grams to leave the frequent ones out. Even where two texts differ
#: only in the others, and these are few, all miss less than once in 10**12 pairs.
_ENOUGH = 32
#: Nodes under one n-gram from which it counts as frequent.
_FREQUENT = 512
#: Texts filed under one n-gram from which it comes last in the order, and the
#: number of bits that remember such n-grams. Others that share a bit come last too,
#: which is as good: any order finds the same texts.
_COMMON = 128
_COMMON_BITS = 1 << 22
#: N-grams of all texts compared in one go; larger groups are split into blocks.
_BLOCK = 1_000_000
#: What a text adds to its n-grams there: the pairs of many short texts take memory too.
_TEXT = 200
#: N-grams per text that are looked through in one go, with a bitmap each. Where texts
#: have many in common, more turns follow, so that the disk holds a part at a time.
_AT_ONCE = 8


def ngram_sets(column: pa.Array, n: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text.

    Words are lower-cased (A-Z). A text of fewer than ``n`` words has its whole
    sequence as only member, and one without words has none.
    """
    mixed = np.random.default_rng(n).integers(1, 2**63, 2 * n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    sets = []
    for _, data, bounds in texts.pieces(column):
        starts, ends, first = texts.word_spans(data, bounds)
        words = texts.RangeHasher(texts.LOWER[data])(starts, ends)
        grams = np.zeros(max(len(words) - n + 1, 0), np.uint64)
        for i in range(n):
            grams += words[i : i + len(grams)] * mixed[i]
        grams = texts.mix(grams)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= n:
                sets.append(np.unique(grams[a : b - n + 1]))
            elif b > a:
                sets.append(texts.mix((words[a:b] * mixed[n : n + b - a]).sum(keepdims=True) + np.uint64(b - a)))
            else:
                sets.append(np.zeros(0, np.uint64))
    return sets


def bitmap(grams: np.ndarray) -> np.ndarray:
    bits = np.zeros(_BITS, bool)
    bits[(grams & np.uint64(_BITS - 1)).astype(np.int64)] = True
    return np.packbits(bits).view(np.uint64)


def tree_pairs(sizes: np.ndarray, bits: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets that may reach ``percent`` similarity, by dual traversal of a signature tree.

    Several n-grams of a set may share a bit; the largest such surplus of a
    subtree is added to the overlap of the bitmaps, so no similar pair is lost.
    """
    order = np.argsort(sizes, kind="stable")
    low = high = sizes[order].astype(np.int64)
    signature = bits[order]
    surplus = low - np.bitwise_count(signature).sum(1, dtype=np.int64)
    levels = [(signature, low, high, surplus)]
    while len(levels[-1][0]) > _FAN:
        signature, low, high, surplus = levels[-1]
        heads = np.arange(0, len(low), _FAN)
        levels.append(
            (
                np.bitwise_or.reduceat(signature, heads),
                np.minimum.reduceat(low, heads),
                np.maximum.reduceat(high, heads),
                np.maximum.reduceat(surplus, heads),
            )
        )
    i, j = np.triu_indices(len(levels[-1][0]))
    for depth in range(len(levels) - 1, -1, -1):
        signature, low, high, surplus = levels[depth]
        if depth < len(levels) - 1:
            fan = np.arange(_FAN)
            i = np.broadcast_to((i * _FAN)[:, None, None] + fan[:, None], (len(i), _FAN, _FAN)).ravel()
            j = np.broadcast_to((j * _FAN)[:, None, None] + fan, (len(j), _FAN, _FAN)).ravel()
            real = (i <= j) & (j < len(low))
            i, j = i[real], j[real]
        near = (100 * high[i] >= percent * low[j]) & (100 * high[j] >= percent * low[i])
        i, j = i[near], j[near]
        kept = []
        for start in range(0, len(i), 1 << 15):
            a, b = i[start : start + (1 << 15)], j[start : start + (1 << 15)]
            shared = np.bitwise_count(signature[a] & signature[b]).sum(1, dtype=np.int64)
            most = np.minimum(shared + np.minimum(surplus[a], surplus[b]), np.minimum(high[a], high[b]))
            kept.append((100 + percent) * most >= percent * (low[a] + low[b]))
        keep = np.concatenate(kept) if kept else np.zeros(0, bool)
        i, j = i[keep], j[keep]
    apart = i < j
    return order[i[apart]], order[j[apart]]


def spanning_links(n: int, a: np.ndarray, b: np.ndarray, linked=None) -> list[tuple[int, int]]:
    """Links that connect whatever the pairs connect, asking ``linked`` only across groups not yet joined."""
    group = np.arange(n)
    links = []
    while len(a):
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
        # one pair for every group that still has some
        turn = np.unique(np.maximum(group[a], group[b]), return_index=True)[1]
        for k in turn.tolist():
            x, y = int(a[k]), int(b[k])
            if group[x] != group[y] and (linked is None or linked(x, y)):
                links.append((x, y))
                group[group == max(group[x], group[y])] = min(group[x], group[y])
        left = np.ones(len(a), bool)
        left[turn] = False
        a, b = a[left], b[left]
    return links


def connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of 0 to n - 1 that each of them reaches over the pairs."""
    group = np.arange(n)
    while True:
        least = group.copy()
        np.minimum.at(least, a, group[b])
        np.minimum.at(least, b, group[a])
        least = least[least]
        if (least == group).all():
            return group
        group = least


def similar_pairs(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs (a, b) whose sets have at least ``percent`` in common, by exact comparison."""
    sizes = np.array([len(x) for x in sets], np.int64)
    ends = np.cumsum(sizes)
    grams, flat = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    marked = np.zeros(len(grams), bool)
    similar = np.zeros(len(a), bool)
    starts = np.flatnonzero(np.diff(a, prepend=-1))
    for s, e in zip(starts.tolist(), [*starts[1:].tolist(), len(a)]):
        x = a[s]
        own = flat[ends[x] - sizes[x] : ends[x]]
        marked[own] = True
        # as many partners at a time as keep their n-grams within a block
        for t in np.split(np.arange(s, e), np.flatnonzero(np.diff(np.cumsum(sizes[b[s:e]]) // _BLOCK)) + 1):
            y = b[t]
            until = np.cumsum(sizes[y])
            at = np.arange(until[-1]) + np.repeat(ends[y] - until, sizes[y])
            both = np.add.reduceat(marked[flat[at]], until - sizes[y], dtype=np.int64)
            similar[t] = 100 * both >= percent * (sizes[x] + sizes[y] - both)
        marked[own] = False
    return a[similar], b[similar]


def _common_bit(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(20)) & np.uint64(_COMMON_BITS - 1)


def filed_under(grams: np.ndarray, percent: int, common: np.ndarray | None = None) -> np.ndarray:
    """The n-grams of a set that come first in the order, as many as similar sets need to share one.

    ``common`` marks the bits of n-grams that come last. By the prefix filter,
    that many n-grams in one fixed order suffice for certain if ``_FILED`` allows them.
    """
    most = min(_FILED, len(grams) - -(-percent * len(grams) // 100) + 1) if len(grams) else 0
    if common is None:
        return grams[:most]
    last = common[_common_bit(grams)]
    first = grams[~last][:most]
    return np.concatenate([first, grams[last][: most - len(first)]])


def _common_ngrams(rows: DataFrame, n: int, percent: int) -> np.ndarray:
    """Bits of the n-grams that more than ``_COMMON`` texts would be filed under, or nearly so, by hash alone."""

    def file(batches):
        for batch in batches:
            # half as many more, which move up where common ones make room
            filed = [s[: 3 * len(filed_under(s, percent)) // 2] for s in ngram_sets(batch.column(0), n)]
            if filed:
                yield pa.record_batch({"gram": pa.array(np.concatenate(filed).view(np.int64))})

    counts = rows.select("text").mapInArrow(file, "gram bigint").groupBy("gram").agg(F.count(F.lit(1)).alias("texts"))
    # these functions number bits from 1
    bit = F.shiftrightunsigned("gram", 20).bitwiseAND(F.lit(_COMMON_BITS - 1)) + 1
    bits = counts.where(F.col("texts") > _COMMON).select(bit.alias("bit"))
    bits = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    common = np.zeros(_COMMON_BITS, bool)
    for bucket, found in bits.collect():
        found = np.unpackbits(np.frombuffer(found, np.uint8), bitorder="little")
        common[(bucket - 1) * len(found) : bucket * len(found)] = found
    return common


def _signatures(batches, n: int, percent: int, common: np.ndarray):
    common = np.unpackbits(common).view(bool)
    for batch in batches:
        sets = ngram_sets(batch.column(2), n)
        nodes = [int.from_bytes(hashlib.blake2b(s, digest_size=8).digest(), "little", signed=True) for s in sets]
        filed = [filed_under(s, percent, common).view(np.int64) for s in sets]
        yield pa.record_batch(
            {
                "key": batch.column(0),
                "hash": batch.column(1),
                "node": pa.array(nodes, pa.int64()),
                "size": pa.array([len(s) for s in sets], pa.int64()),
                "filed": pa.array(filed, pa.list_(pa.int64())),
                "bits": pa.array([bitmap(s).tobytes() for s in sets], pa.binary()),
            }
        )


def _bits(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, _BITS // 64)


def _turns(rows: DataFrame, by: str, amount: int, most: int) -> list[DataFrame]:
    """``rows`` in slices, each with about ``most`` of their ``amount`` and with all rows of a value of ``by``."""
    turns = max(1, -(-amount // max(most, 1)))
    turn = F.pmod(F.xxhash64(by, F.lit("turn")), F.lit(turns))
    return [rows.where(turn == i) for i in range(turns)]


def _loose_links(filed: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between nodes whose signatures allow the similarity, enough to connect all such nodes."""
    counts = filed.groupBy("gram").agg(F.count(F.lit(1)).alias("nodes"), F.min("node").alias("least"))
    shared = filed.join(counts.where("nodes > 1"), "gram")
    often = F.col("nodes") > _FREQUENT
    others = F.col("of") - F.count(F.when(often, 1)).over(Window.partitionBy("node"))
    shared = stable(shared.withColumn("others", others).where(~often | (F.col("others") < _ENOUGH)))
    # nodes made up of frequent n-grams are copies of each other for the most part
    hubs = shared.where(often).select(F.col("node").alias("a"), F.col("least").alias("b"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("gram")
        gram, node = np.asarray(table["gram"]), np.asarray(table["node"])
        size, bits = np.asarray(table["size"]), _bits(table["bits"])
        starts = np.flatnonzero(np.diff(gram, prepend=gram[:1] - 1))
        links = set()
        for s, e in zip(starts.tolist(), [*starts[1:].tolist(), len(gram)]):
            if e - s > 1:
                links.update((s + a, s + b) for a, b in spanning_links(e - s, *tree_pairs(size[s:e], bits[s:e], percent)))
        pairs = np.array(sorted(links), np.int64).reshape(-1, 2)
        return pa.table({"a": node[pairs[:, 0]], "b": node[pairs[:, 1]]})

    parts = 4 * shuffle_partitions(filed.sparkSession)
    rare = shared.where(~often).select("node", "gram")
    links = [hubs]
    for some in _turns(rare, "gram", rare.count(), _AT_ONCE * nodes.count()):
        signed = some.join(nodes.select("node", "size", "bits"), "node")
        signed = signed.withColumn("part", F.pmod(F.xxhash64("gram"), F.lit(parts)))
        links.append(stable(signed.groupBy("part").applyInArrow(link, "a bigint, b bigint").distinct()))
    return reduce(DataFrame.unionByName, links)


def _blocks(members: DataFrame, percent: int) -> DataFrame:
    """Add the ``task`` that compares each (node, component, size); members of large groups get several.

    A large group is cut into bands of sizes, which only need their neighbours (a band
    is a little wider than the ratio of sizes that ``percent`` allows),
    and a large band into blocks, of which every two meet. ``side`` tells the two
    blocks of a task apart (1 and 2): only pairs across them belong to it. It is 0
    where all pairs do, so that each pair belongs to one task.
    """
    parts = 4 * shuffle_partitions(members.sparkSession)
    width = F.log(F.lit(1.008 * 100 / percent))
    banded = members.withColumn("band", F.floor(F.log(F.col("size")) / width).cast("int"))
    bands = banded.groupBy("component", "band").agg(F.sum(F.col("size") + _TEXT).alias("weight"))
    total = bands.groupBy("component").agg(F.sum("weight").alias("weight"))
    small = total.where(F.col("weight") <= _BLOCK).select("component")
    large = bands.join(total.where(F.col("weight") > _BLOCK).select("component"), "component")
    large = stable(large.select("component", "band", F.ceil(F.col("weight") / (_BLOCK / 2)).alias("blocks")))
    whole = members.join(small, "component").select(
        "node",
        "component",
        "size",
        F.pmod(F.xxhash64("component"), F.lit(parts)).cast("string").alias("task"),
        F.lit(0).alias("side"),
    )
    mine = banded.join(large, ["component", "band"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    other = large.select("component", F.col("band").alias("to"), F.col("blocks").alias("there"))
    met = mine.join(other, "component").where(F.abs(F.col("band") - F.col("to")) <= 1)
    met = met.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("there") - 1)))
    here, there = F.struct("band", "block"), F.struct(F.col("to").alias("band"), F.col("with").alias("block"))
    pair = F.struct(F.col("component"), F.least(here, there), F.greatest(here, there))
    side = F.when(here == there, 0).when(here < there, 1).otherwise(2).alias("side")
    return whole.unionByName(met.select("node", "component", "size", F.to_json(pair).alias("task"), side).distinct())


def similar_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80, count: bool = True
) -> tuple[DataFrame, DataFrame]:
    """The nodes of all rows (key, hash, node, size), and (a, b, links) that connect all similar nodes.

    ``links`` over all rows of a node ``a`` add up to the number of nodes similar
    to it. Without ``count`` they don't: pairs already connected are not compared.

    Two texts are similar when their sets of word ``n``-grams have at least
    ``percent`` in common of what either has. ``hash`` tells rows of one key apart
    by their text. Rows without words have size 0 and no links. Sets are told
    apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    ensure_python_package(spark)
    rows = docs.select(
        F.col(f"`{key}`").cast("long").alias("key"),
        F.xxhash64(F.col(f"`{text}`")).alias("hash"),
        F.col(f"`{text}`").alias("text"),
    )
    common = spark.sparkContext.broadcast(np.packbits(_common_ngrams(rows, n, percent)))
    signed = stable(
        rows.mapInArrow(
            lambda batches: _signatures(batches, n, percent, common.value),
            "key bigint, hash bigint, node bigint, size bigint, filed array<bigint>, bits binary",
        )
    )
    nodes = signed.where("size > 0").dropDuplicates(["node"])
    filed = nodes.select("node", F.size("filed").alias("of"), F.explode("filed").alias("gram"))
    loose = components(_loose_links(filed, nodes, percent))
    tasks = stable(_blocks(stable(loose.join(nodes.select("node", "size"), "node")), percent))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("node", "ascending")]).combine_chunks()
        group, node = np.asarray(table["component"]), np.asarray(table["node"])
        fresh = np.flatnonzero(np.diff(node, prepend=node[:1] - 1))
        table, group, node = table.take(pa.array(fresh)), group[fresh], node[fresh]
        starts = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
        side = np.asarray(table["side"])
        near, least, links = [], [], []
        for s, e in zip(starts.tolist(), [*starts[1:].tolist(), len(group)]):
            sets = ngram_sets(table["text"].slice(s, e - s), n)
            sizes = np.array([len(x) for x in sets])

            def linked(x: int, y: int) -> bool:
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                return 100 * both >= percent * (sizes[x] + sizes[y] - both)

            a, b = tree_pairs(sizes, np.array([bitmap(x) for x in sets]), percent)
            mine = (side[s + a] != side[s + b]) | (side[s + a] == 0)
            a, b = a[mine], b[mine]
            if count:
                a, b = similar_pairs(sets, a, b, percent)
            else:
                a, b = np.array(spanning_links(e - s, a, b, linked), np.int64).reshape(-1, 2).T
            degree = np.bincount(a, minlength=e - s) + np.bincount(b, minlength=e - s)
            found = np.flatnonzero(degree)
            near.append(s + found)
            least.append(s + connected(e - s, a, b)[found])
            links.append(degree[found])
        near, least, links = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (near, least, links))
        return pa.table({"a": node[near], "b": node[least], "links": links})

    # one row stands for each node and fetches its text
    # the blocks of large groups take many copies of a text, but in one turn no more than there are
    # texts; small tables need no turns
    copied, whole = (x.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] for x in (tasks, signed))
    links = []
    for some in _turns(tasks.drop("size"), "task", copied, max(whole, 16 * _BLOCK)):
        where = nodes.select("node", "key", "hash").join(some, "node")
        found = where.join(rows, (where["hash"] == rows["hash"]) & where["key"].eqNullSafe(rows["key"]))
        found = found.select("task", "side", "component", "node", "text")
        links.append(stable(found.groupBy("task").applyInArrow(compare, "a bigint, b bigint, links bigint")))
    return signed.select("key", "hash", "node", "size"), reduce(DataFrame.unionByName, links)


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80, count: bool = True
) -> DataFrame:
    """One row (key, hash, size, label, component, links) per row of ``docs``.

    ``label`` is the same for all texts that can be reached over similar ones, and
    for no others. ``component`` is the smallest key among them, which groups may
    share if keys are null or repeated,
    ``links`` the number of different texts similar to the row's own (texts with
    the same n-grams are one). Where only the groups matter, ``count=False`` saves
    comparing texts that others already connect; ``links`` is then null.
    """
    with freed_shuffles(docs.sparkSession):
        signed, links = similar_texts(docs, key, text, n, percent, count)
        ends = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
        group = components(links).join(ends, "node")
    labelled = signed.join(group, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
    labelled = labelled.withColumn("links", F.coalesce("links", F.lit(0)) if count else F.lit(None).cast("long"))
    alone = F.col("size") == 0
    least = labelled.where(~alone).groupBy("label").agg(F.min("key").alias("component"))
    return (
        labelled.where(~alone)
        .join(least, "label")
        .select("key", "hash", "size", "label", "component", "links")
        .unionByName(labelled.where(alone).select("key", "hash", "size", "label", F.col("key").alias("component"), "links"))
    )
