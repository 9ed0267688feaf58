"""Merkle proofs against a plain version that hashes whole trees in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ingestkit.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes, fanout):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(*below[i : i + fanout]) for i in range(0, len(below), fanout)])
    return levels


def others_of(levels, place, fanout):
    found = []
    for nodes in levels[:-1]:
        first = place // fanout * fanout
        found += [node for i, node in enumerate(nodes[first : first + fanout], first) if i != place]
        place //= fanout
    return found


def plain_proofs(rows, fanout):
    """(doc_id, leaf, subroot, root, others) of rows (doc_id, text, lang, source, n_chars)."""
    groups = {}
    for doc, text, lang, source, size in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, size, text)]
        groups.setdefault((lang is not None, (lang or "").encode()), []).append((doc is not None, doc or 0, digest(*fields), doc))
    ordered = [sorted(groups[name]) for name in sorted(groups)]
    trees = [levels_of([leaf for _, _, leaf, _ in group], fanout) for group in ordered]
    top = levels_of([tree[-1][0] for tree in trees], fanout)
    return [
        (doc, leaf, tree[-1][0], top[-1][0], others_of(tree, i, fanout) + others_of(top, number, fanout))
        for number, (group, tree) in enumerate(zip(ordered, trees, strict=True))
        for i, (_, _, leaf, doc) in enumerate(group)
    ]


ROWS = (
    [(i * 7 % 101, f"text {i} Straße", ("en", "de", "\U0001f600", "￮")[min(i % 9, 3)], None if i % 5 else "a", i) for i in range(101)]
    + [(None, None, None, None, None), (None, "x", "en", "s", 1), (3, "", "en", "s", 0), (3, "", "en", "s", 0), (500, "alone", "fr", "s", 5)]
)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("fanout, levels", [(2, 2), (3, 2), (2, 12)])
def test_proofs_equal_those_of_whole_trees(spark, fanout, levels):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(4).withColumn("tree", F.lit("clash"))
    rows = merkle.prove(docs, fanout=fanout, levels=levels).collect()
    got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["others"]) for r in rows]
    assert sorted(got, key=str) == sorted(plain_proofs(ROWS, fanout), key=str)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in rows)


def test_changed_rows_do_not_verify(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    received = [F.when(F.col("doc_id") == 21, "other").otherwise(F.col(c)) if c == "text" else F.col(c) for c in merkle.FIELDS]
    rows = merkle.prove(docs, received=received).collect()
    assert [r["doc_id"] for r in rows if not r["verified"]] == [21]
    assert len(rows) == len(ROWS)


def test_an_empty_table_and_a_single_row(spark):
    assert merkle.prove(spark.createDataFrame([], SCHEMA)).collect() == []
    (row,) = merkle.prove(spark.createDataFrame(ROWS[:1], SCHEMA)).collect()
    assert row["leaf"] == row["root"] == row["folded_root"] and row["others"] == []
