"""As-of joins and differences between row sets, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from ingestkit.operators.asof import as_of_join
from ingestkit.operators.differences import changed_rows, miscounted_rows

START = dt.datetime(2026, 1, 1)


def test_as_of_join_equals_looking_through_all_versions(spark):
    rng = random.Random(7)

    def moment():
        return None if rng.random() < 0.05 else START + dt.timedelta(hours=rng.randrange(0, 240, 4))

    keys = ["hot"] * 6 + ["a", "b", "B", None, "only rows"]
    versions = [(rng.choice(keys[:-1]), moment(), rng.choice([None, 1, 2]), rng.choice([None, "x", "y"])) for _ in range(150)]
    rows = [(i % 140, rng.choice(keys), moment()) for i in range(400)]
    got = as_of_join(
        spark.createDataFrame(rows, "n int, k string, at timestamp").repartition(5),
        spark.createDataFrame(versions, "k string, since timestamp, size int, state string"),
        "k", "at", "since", ["size", "state"],
    )
    want = []
    for n, key, at in rows:
        valid = [v for v in versions if v[0] is not None and v[0] == key and v[1] and at and v[1] <= at]
        best = max(valid, key=lambda v: (v[1], v[2] is not None, v[2] or 0, v[3] is not None, v[3] or ""), default=(None,) * 4)
        want.append((n, key, at, best[2], best[3], best[1]))
    assert got.columns == ["n", "k", "at", "size", "state", "since"]
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_changed_rows_name_the_differing_columns(spark):
    schema = "id string, a int, b string"
    before = spark.createDataFrame([("same", 1, None), ("a ", 1, "x"), ("gone", 1, "x"), ("both", 1, None), ("null", None, "x")], schema)
    after = spark.createDataFrame([("same", 1, None), ("a", 1, "x"), ("both", 2, "y"), ("null", 0, "x")], schema)
    got = {r["id"]: (r["change"], r["changed_columns"]) for r in changed_rows(before, after, "id").collect()}
    assert got == {
        "a ": ("deleted", None), "a": ("inserted", None), "gone": ("deleted", None),
        "both": ("updated", ["a", "b"]), "null": ("updated", ["a"]),
    }
    assert changed_rows(after, after, "id").count() == 0


def test_lost_repeated_and_altered_rows_are_found(spark):
    schema = "uid string, v int, w int, tags array<string>"
    rows = [(f"u{i % 60}", i % 7 or None, None, ["t"] if i % 2 else None) for i in range(200)]
    expected = spark.createDataFrame(rows, schema).repartition(3)
    assert miscounted_rows(expected, spark.createDataFrame(rows[::-1], schema), "uid").count() == 0
    changed = [*rows[1:], rows[5], ("new", 1, 1, None)]
    place = next(i for i, r in enumerate(changed) if r[0] == "u9" and r[1])
    changed[place] = ("u9", None, changed[place][1], changed[place][3])  # the same value in another column
    got = {r["uid"]: (r["expected_rows"], r["actual_rows"]) for r in miscounted_rows(expected, spark.createDataFrame(changed, schema), "uid").collect()}
    n = Counter(r[0] for r in rows)
    assert got == {"u0": (n["u0"], n["u0"] - 1), "u5": (n["u5"], n["u5"] + 1), "new": (0, 1), "u9": (n["u9"], n["u9"])}


def test_repeats_do_not_cancel_out_other_rows(spark):
    one = spark.createDataFrame([("u", 1), ("u", 1), ("u", 2)], "uid string, v int")
    other = spark.createDataFrame([("u", 1), ("u", 2), ("u", 2)], "uid string, v int")
    assert miscounted_rows(one, other, "uid").select(F.struct("*")).count() == 1
