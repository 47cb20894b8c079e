"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each row.

Rows are the leaves of one binary hash tree per group, in the order of their key;
the groups' roots are the leaves of the tree above them. A node's digest is that
of its children's digests, so equal digests stand for equal content, and any
changed row shows in the root.

The tree is stored as records from a digest to its children, a thousand leaves to
a segment, which one task builds. Proofs come from descending the records: a
request starts at the root, follows the binary digits of its row's rank and keeps
the child it doesn't take. All requests that enter a segment share the path above
it, so that path is found once per segment and not once per row.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientlens.llm.exchange import freed_shuffles
from clientlens.operators.ranking import global_rank
from clientlens.session import ensure_python_package, stable

_STEP = "struct<sibling:string,left:boolean>"
_RECORDS = "array<struct<digest:string,children:array<string>>>"
_PATH = pa.list_(pa.struct([("sibling", pa.string()), ("left", pa.bool_())]))


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as text behind its length in bytes, ``-`` for a null."""
    fields = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def _digest(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _height(places: int, digits: int) -> int:
    """Levels above the nodes of a segment, of a tree with so many nodes beside each other."""
    return min((places - 1).bit_length(), digits)


def _segments(nodes: DataFrame, digits: int) -> DataFrame:
    """One row per segment of (tree, place, places, digest): its own digest and place among those of its tree, and its records."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, place, places = (table[c][0].as_py() for c in ("tree", "place", "places"))
        digests, records = table["digest"].to_pylist(), {}
        for _ in range(_height(places, digits)):
            pairs = [digests[i : i + 2] for i in range(0, len(digests), 2)]
            digests = [_digest(pair) for pair in pairs]
            records.update(zip(digests, pairs))
        row = {
            "tree": tree,
            "place": place >> digits,
            "places": ((places - 1) >> digits) + 1,
            "digest": digests[0],
            "height": _height(places, digits),
            "records": [{"digest": d, "children": c} for d, c in records.items()],
        }
        return pa.Table.from_pylist([row], schema=result)

    record = pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))])
    numbers = [(c, pa.int64()) for c in ("tree", "place", "places")]
    result = pa.schema([*numbers, ("digest", pa.string()), ("height", pa.int32()), ("records", pa.list_(record))])
    segment = F.shiftright("place", digits).alias("segment")
    nodes = nodes.select("tree", "place", "places", "digest")
    return nodes.groupBy("tree", segment).applyInArrow(
        build, f"tree bigint, place bigint, places bigint, digest string, height int, records {_RECORDS}"
    )


def _grow(nodes: DataFrame, digits: int) -> list[DataFrame]:
    """Segments of every level, until each tree has one."""
    levels = [stable(_segments(nodes, digits))]
    while (levels[-1].agg(F.max("places")).first()[0] or 0) > 1:
        levels.append(stable(_segments(levels[-1], digits)))
    return levels


def _descend(requests: DataFrame, segments: DataFrame, digits: int) -> DataFrame:
    """``requests`` (with the ``tree`` and ``place`` they ask for) with the ``path`` down to that node, topmost step first.

    ``segments`` have the path down to themselves.
    """

    def answer(asked: pa.Table, segment: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return asked.append_column("path", pa.array([], _PATH))
        known = segment.to_pylist()[0]
        children = {r["digest"]: r["children"] for r in known["records"]}
        above = [(step["sibling"], step["left"]) for step in known["path"]]
        siblings, lefts, ends = [], [], [0]
        for place in asked["place"].to_pylist():
            siblings += [s for s, _ in above]
            lefts += [left for _, left in above]
            node = known["digest"]
            for level in range(known["height"] - 1, -1, -1):
                digit, pair = place >> level & 1, children[node]
                node = pair[digit]
                siblings.append(pair[1 - digit] if len(pair) > 1 else None)
                lefts.append(digit == 1)
            ends.append(len(siblings))
        steps = pa.StructArray.from_arrays(
            [pa.array(siblings, pa.string()), pa.array(lefts, pa.bool_())], fields=list(_PATH.value_type)
        )
        return asked.append_column("path", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))

    schema = T.StructType([*requests.schema.fields, T.StructField("path", T.DataType.fromDDL(f"array<{_STEP}>"))])
    asked = requests.groupBy("tree", F.shiftright("place", digits).alias("segment"))
    known = segments.select("tree", "place", "digest", "height", "records", "path")
    return asked.cogroup(known.groupBy("tree", "place")).applyInArrow(answer, schema)


def with_proof(
    rows: DataFrame,
    leaf: str = "leaf",
    key: str = "doc_id",
    group: str = "lang",
    output: str = "proof",
    digits: int = 10,
) -> DataFrame:
    """All rows and columns plus ``output``: struct of ``subroot``, ``root`` and the ``steps`` from the leaf to the root.

    ``leaf`` holds the rows' digests. Within a group (a null group is one, and the
    first) rows stand in the order of their key, null first, and of their digest
    where keys repeat; equal rows stay leaves of their own. A step has the digest
    of the node beside, null where there is none, and whether that stands left.
    Groups are few (languages, say), their rows any number. Rows travel through
    the search, so leave long texts out of them. ``digits`` is how many binary digits
    of a rank one segment resolves.
    """
    spark = rows.sparkSession
    ensure_python_package(spark)
    with freed_shuffles(spark):
        named = {"key": key, "digest": leaf, "group": group}
        carried = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
        # digests are computed once, not again for the sampling of the sort
        leaves = stable(rows.select(carried, *[F.col(f"`{c}`").alias(name) for name, c in named.items()]))
        ranked = global_rank(leaves, ["key", "digest"], ["group"], rank_col="place", size_col="places")
        groups = ranked.groupBy("group").agg(F.max("places").alias("rows"))
        groups = stable(global_rank(groups, ["group"], rank_col="tree", size_col="trees").drop("rows"))
        numbered = ranked.join(F.broadcast(groups), ranked["group"].eqNullSafe(groups["group"]))
        leaves = stable(numbered.select("row", "digest", "tree", (F.col("place") - 1).alias("place"), "places"))

        levels = _grow(leaves, digits)
        subroots = levels[-1].select("tree", F.col("digest").alias("subroot"))
        trees = groups.select("tree", "trees")
        top = levels[-1].join(F.broadcast(trees), "tree").select(
            F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.col("trees").alias("places"), "digest"
        )
        above = _grow(top, digits)
        root = above[-1].first()
        known = above[-1].withColumn("path", F.from_json(F.lit("[]"), f"array<{_STEP}>"))
        for segments in reversed(above[:-1]):
            known = stable(_descend(segments, known, digits))
        # a group's root is a leaf of the tree above
        entry = levels[-1].withColumn("own", F.col("tree"))
        entry = entry.withColumn("place", F.col("tree") - 1).withColumn("tree", F.lit(0).cast("long"))
        known = stable(_descend(entry, known, digits))
        known = known.withColumn("tree", F.col("own")).withColumn("place", F.lit(0).cast("long")).drop("own")
        for segments in reversed(levels[:-1]):
            known = stable(_descend(segments, known, digits))
    found = _descend(leaves.drop("digest", "places"), known, digits).join(F.broadcast(subroots), "tree")
    proof = F.struct(
        "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), F.reverse("path").alias("steps")
    )
    others = [F.col("row")[c].alias(c) for c in rows.columns if c != output]
    return found.select(*others, proof.alias(output))


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(
        steps,
        leaf,
        lambda node, step: F.sha2(
            F.when(step.sibling.isNull(), node)
            .when(step.left, F.concat(step.sibling, node))
            .otherwise(F.concat(node, step.sibling))
            .cast("binary"),
            256,
        ),
    )
