"""Merkle manifests: prove that a document belongs to a dataset, and that nobody changed it.

Every row is a leaf, the SHA-256 of its fields.  The leaves of a group (a language, say), in key order,
are hashed two by two until one node is left, and the groups' nodes are hashed in the same way to the
dataset's root.  The manifest stores each node's digest with those of its children.

A proof is found by going down from the root: at each level the leaf's rank says which child comes next,
and the other children are kept.  From the leaf upwards these are what is needed to compute the root.

Trees are built and searched in segments of twelve levels, so a task holds at most 4096 leaves of a tree
however large the tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.llm.shared import stored, table

FANOUT = 2
LEVELS = 12  # levels of a tree that one task holds
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TAMPERED = 7  # one in so many rows is changed to show that proofs fail

RECORDS = "tree string, segment long, digest binary, children array<binary>, top boolean, size long"
STEPS = "array<struct<digit: int, others: array<string>>>"
STEPS_ARROW = pa.list_(pa.struct([("digit", pa.int32()), ("others", pa.list_(pa.string()))]))


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 over the fields as text, each after its length in bytes; ``-`` stands for null."""
    text = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def join_digests(children: Sequence[bytes]) -> bytes:
    return hashlib.sha256(b"".join(children).hex().encode()).digest()


def numbered(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Store the rows in order and add ``place``, 0, 1, 2 and so on over the whole table."""
    ordered = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()),
        "in-order",
    )
    part = F.shiftright("at", 33)  # such an id is the task's number, then the row's number in it
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
        .select("part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.shiftleft("part", 33)).alias("shift"))
    )  # one row per task of the sort
    return ordered.join(F.broadcast(shifts), part == F.col("part")).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


@dataclass(frozen=True)
class Forest:
    """Nodes of several trees.  ``rounds`` holds the segments from the leaves up, ``roots`` has
    (tree, digest, round), the round being the last that the tree takes part in."""

    rounds: list[DataFrame]
    roots: DataFrame


def grow(leaves: DataFrame, fanout: int = FANOUT, levels: int = LEVELS) -> Forest:
    """Build trees over ``leaves``: tree, place (from 0 in each tree), digest and size (the tree's
    number of leaves)."""
    reach = fanout**levels

    def hash_segment(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        tree, segment, size = (rows.column(name)[0].as_py() for name in ("tree", "segment", "size"))
        nodes, found, level = rows.column("digest").to_pylist(), [], 0
        # below a tree's last segment even a node without others goes all the way up
        while level < levels if size > reach else len(nodes) > 1:
            groups = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
            nodes = [join_digests(group) for group in groups]
            found += zip(nodes, groups, strict=True)
            level += 1
        found = found or [(nodes[0], None)]
        n = len(found)
        return pa.table(
            {
                "tree": pa.array([tree] * n, pa.string()),
                "segment": pa.array([segment] * n, pa.int64()),
                "digest": pa.array([digest for digest, _ in found], pa.binary()),
                "children": pa.array([children for _, children in found], pa.list_(pa.binary())),
                "top": pa.array([False] * (n - 1) + [True]),
                "size": pa.array([-(-size // reach)] * n, pa.int64()),
            }
        )

    rounds, roots, now = [], [], leaves
    while True:
        segments = now.select("tree", "place", "digest", "size", F.floor(F.col("place") / reach).alias("segment"))
        built = stored(segments.groupBy("tree", "segment").applyInArrow(hash_segment, RECORDS), "manifest")
        tops = built.where("top")
        roots.append(tops.where("size = 1").select("tree", "digest", F.lit(len(rounds)).alias("round")))
        rounds.append(built)
        now = tops.where("size > 1").select("tree", F.col("segment").alias("place"), "digest", "size")
        if now.isEmpty():
            break
    every = roots[0]
    for more in roots[1:]:
        every = every.unionByName(more)
    return Forest(rounds, every)


def descend(forest: Forest, leaves: DataFrame, ways: DataFrame, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """The leaves with ``subroot``, their tree's root, and ``steps``, from the root down: which child
    leads to the leaf, and the digests of the others.

    ``leaves`` may be some of the trees' leaves, by tree and place.  ``ways`` has a row per tree (tree,
    digest of its root, round, steps) with the steps that lead to the tree's root.
    """
    reach = fanout**levels

    def find(records: pa.Table, asked: pa.Table) -> pa.Table:
        """Go down one segment.  Its records come with the way to its top node."""
        children, start = {}, None
        for row in records.select(["digest", "children", "subroot", "steps"]).to_pylist():
            if row["steps"] is None:
                children[row["digest"]] = row["children"]
            else:
                start = row
        depth = depth_of(start["digest"], children) if start else 0
        below = asked.column("place").to_numpy() % reach
        digits, others, ends, step_ends = [], [], [0], [0]
        for place in below.tolist() if start else []:
            for step in start["steps"]:
                digits.append(step["digit"])
                others += step["others"]
                ends.append(len(others))
            node = start["digest"]
            for level in reversed(range(depth)):
                digit = place // fanout**level % fanout
                family = children[node]
                digits.append(digit)
                others += [child.hex() for i, child in enumerate(family) if i != digit]
                ends.append(len(others))
                node = family[digit]
            step_ends.append(len(digits))
        steps = pa.StructArray.from_arrays(
            [pa.array(digits, pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(others, pa.string()))],
            fields=list(STEPS_ARROW.value_type),
        )
        found = pa.ListArray.from_arrays(pa.array(step_ends, pa.int32()), steps)
        asked = asked.drop_columns(["segment"]).slice(0, len(found))
        subroot = pa.array([start["subroot"] if start else None] * len(found), pa.binary())
        return asked.append_column("subroot", subroot).append_column("steps", found)

    above = None
    for number, built in reversed(list(enumerate(forest.rounds))):
        entering = ways.where(F.col("round") == number).select("tree", F.lit(0).cast("long").alias("segment"), "digest", F.col("digest").alias("subroot"), "steps")
        above = entering if above is None else above.unionByName(entering)
        records = built.where("children is not null").select("tree", "segment", "digest", "children").unionByName(above, allowMissingColumns=True)
        # above the leaves, all segments of the round below are asked for
        asked = leaves if number == 0 else forest.rounds[number - 1].where("top and size > 1").select("tree", F.col("segment").alias("place"), "digest")
        asked = asked.withColumn("segment", F.floor(F.col("place") / reach))
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in asked.schema.fields if f.name != "segment")
        found = records.groupBy("tree", "segment").cogroup(asked.groupBy("tree", "segment")).applyInArrow(find, f"{fields}, subroot binary, steps {STEPS}")
        above = found.select("tree", F.col("place").alias("segment"), "digest", "subroot", "steps") if number else found
    return above


def depth_of(node: bytes, children: dict[bytes, list[bytes]]) -> int:
    """Levels below a segment's top node."""
    depth = 0
    while node in children:
        node, depth = children[node][0], depth + 1
    return depth


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the steps to it, both as hexadecimal text."""

    def up(node: Column, step: Column) -> Column:
        left = F.slice(step["others"], F.lit(1), step["digit"])
        right = F.slice(step["others"], step["digit"] + 1, F.size(step["others"]))
        return F.sha2(F.concat(F.array_join(left, ""), node, F.array_join(right, "")), 256)

    return F.aggregate(F.reverse(steps), leaf, up)


def prove(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    key: str = "doc_id",
    group: str = "lang",
    received: Sequence[Column] | None = None,
    fanout: int = FANOUT,
    levels: int = LEVELS,
) -> DataFrame:
    """Build the manifest of ``docs`` and prove every row.

    Columns: ``key``, ``leaf``, ``subroot`` (of the row's group), ``root``, ``others`` (the digests
    that lead from the leaf to the root, lowest level first), ``folded_root`` and ``verified``.  The
    folded root comes from the fields as ``received``, which are the fields themselves unless given.

    Null keys come first in a group and a null group comes first of all.  Rows with equal keys are
    leaves of their own, in the order of their digests.  An empty table has no rows and no root.
    """
    leaf = row_digest([F.col(name) for name in fields])
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        leaf.alias("digest"),
        (row_digest(received) if received else leaf).alias("received"),
    )
    ordered = numbered(rows, F.col("tree"), F.col("key").asc_nulls_first(), F.col("digest"))
    trees = ordered.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    leaves = ordered.join(trees, "tree").withColumn("place", F.col("place") - F.col("first")).drop("first")
    leaves = stored(leaves, "leaves")
    forest = grow(leaves, fanout, levels)

    named = numbered(forest.roots.withColumnRenamed("tree", "name"), F.col("name")).withColumn("tree", F.lit("all"))
    top_leaves = stored(named.withColumn("size", F.lit(named.count())), "groups")
    top = grow(top_leaves, fanout, levels)
    start = top.roots.withColumn("steps", F.from_json(F.lit("[]"), STEPS))
    ways = descend(top, top_leaves.select("tree", "place", "digest", "name", "round"), start, fanout, levels)
    ways = stored(ways.select(F.col("name").alias("tree"), "digest", "round", "steps"), "ways")

    root = top.roots.first()
    root_text = F.lit(root["digest"].hex() if root else None).cast("string")
    found = descend(forest, leaves.select("tree", "place", "key", "digest", "received"), ways, fanout, levels)
    folded = fold(F.lower(F.hex("received")), F.col("steps"))
    return found.select(
        F.col("key").alias(key),
        F.lower(F.hex("digest")).alias("leaf"),
        F.lower(F.hex("subroot")).alias("subroot"),
        root_text.alias("root"),
        F.flatten(F.transform(F.reverse("steps"), lambda step: step["others"])).alias("others"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs of all documents, checked against texts of which some say a wrong length."""
    wrong = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED == 0
    received = [F.when(wrong, F.col(name) + 1).otherwise(F.col(name)) if name == "n_chars" else F.col(name) for name in FIELDS]
    proofs = prove(table(spark, tables_dir, "documents"), received=received)
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("others", ""), 256).alias("proof_sha256"), "folded_root", "verified"
    )
