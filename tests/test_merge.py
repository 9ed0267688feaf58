"""Key matching, upserts and type-2 history merges on small made-up accounts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ingestkit.operators.merge import key_match_join, keyed_upsert, replay_history, scd2_merge

UTC = dt.timezone.utc
NOW = dt.datetime(2024, 9, 26, 17, 0, tzinfo=UTC)
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC)
HIST = "k string, r string, name string, iscurrent string, effective_start_date timestamp, effective_end_date timestamp"
KEYS = ["k", "r"]


def t(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, tzinfo=UTC)


def history(spark, rows):
    return spark.createDataFrame(rows, HIST)


def as_set(df, cols):
    rows = df.select(*cols).collect()
    return sorted(
        (tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows),
        key=str,
    )


def test_key_match_join_null_keys_never_match(spark):
    inc = spark.createDataFrame([("a", "EU", "x"), ("a", None, "y"), ("b", "EU", "z")], "k string, r string, name string")
    hist = history(spark, [("a", "EU", "old", "Y", t(1), OPEN_END), ("a", None, "old", "Y", t(1), OPEN_END),
                           ("a", "EU", "older", "N", t(1), t(2))])
    out = key_match_join(inc, hist, [" k ", "r "])
    assert sorted((r.inc_name, r.hist_name) for r in out.collect()) == [("x", "old"), ("x", "older")]
    with pytest.raises(ValueError):
        key_match_join(inc, hist, [])


def test_keyed_upsert_keeps_the_last_record_per_key(spark):
    rows = [("a", "EU", "v1", 1), ("a", "EU", "v2", 2), ("b", None, "x", 3), ("c", "US", "c1", 4)]
    inc = spark.createDataFrame(rows, "k string, r string, name string, pos int")
    target = spark.createDataFrame([("c", "US", "c0"), ("d", "US", "d0")], "k string, r string, name string")
    out = keyed_upsert(target, inc, KEYS, ["pos"])
    assert sorted(map(tuple, out.collect())) == [("a", "EU", "v2"), ("c", "US", "c1"), ("d", "US", "d0")]


def test_scd2_merge_closes_changed_opens_new_and_keeps_equal(spark):
    hist = history(spark, [
        ("a", "EU", "same", "Y", t(1), OPEN_END),
        ("b", "EU", "before", "Y", t(1), OPEN_END),
        ("b", "EU", "ancient", "N", t(1), t(1)),
        ("n", None, "nullkey", "Y", t(1), OPEN_END),
    ])
    inc = spark.createDataFrame(
        [("a", "EU", "same"), ("b", "EU", "after"), ("c", "US", "new"), ("n", None, "nullkey")],
        "k string, r string, name string",
    )
    out = scd2_merge(hist, inc, KEYS, ["name"], NOW)
    got = as_set(out, ["k", "r", "name", "iscurrent", "effective_start_date", "effective_end_date"])
    n, o = NOW.replace(tzinfo=None), OPEN_END.replace(tzinfo=None)
    d1 = t(1).replace(tzinfo=None)
    assert got == sorted([
        ("a", "EU", "same", "Y", d1, o),
        ("b", "EU", "before", "N", d1, n),
        ("b", "EU", "ancient", "N", d1, d1),
        ("b", "EU", "after", "Y", n, o),
        ("c", "US", "new", "Y", n, o),
        ("n", None, "nullkey", "Y", d1, o),
        ("n", None, "nullkey", "Y", n, o),
    ], key=str)


def test_replay_equals_merging_deliveries_one_by_one(spark):
    hist = history(spark, [("a", "EU", "h", "Y", t(1), OPEN_END), ("b", "EU", "h", "Y", t(1), OPEN_END),
                           ("z", "EU", "gone", "N", t(1), t(2)),
                           # two current versions of one key, one of them repeated
                           ("d", "EU", "d1", "Y", t(1), OPEN_END), ("d", "EU", "d2", "Y", t(2), OPEN_END),
                           ("d", "EU", "d2", "Y", t(2), OPEN_END), ("e", "EU", "e1", "Y", t(1), OPEN_END),
                           ("e", "EU", "e2", "Y", t(1), OPEN_END), ("y", None, "nk", "Y", t(1), OPEN_END)])
    deliveries = [
        # (k, r, name, delivery, position, merged_at)
        ("a", "EU", "h", 1, 1, t(10)),
        ("b", "EU", "b1", 1, 2, t(10)),
        ("b", "EU", "b2", 1, 3, t(10)),
        ("a", "EU", "a2", 2, 1, t(20)),
        ("b", "EU", "b2", 2, 2, t(20)),
        ("c", "US", "c1", 2, 3, t(20)),
        ("x", None, "nk", 2, 4, t(20)),
        ("d", "EU", "d2", 1, 4, t(10)),
        ("e", "EU", "e3", 2, 5, t(20)),
        ("a", "EU", "h", 3, 1, t(30)),
        ("d", "EU", None, 3, 2, t(30)),
        ("e", "EU", "e3", 3, 3, t(30)),
    ]
    rows = spark.createDataFrame(deliveries, "k string, r string, name string, delivery int, pos int, merged_at timestamp")
    replayed = replay_history(hist, rows, KEYS, ["name"], ["delivery"], ["pos"], "merged_at")

    # brute force: merge the deliveries one after another with the single-step merge
    state = hist
    for d in (1, 2, 3):
        batch = rows.where(F.col("delivery") == d)
        last = keyed_upsert(None, batch.select("k", "r", "name", "pos"), KEYS, ["pos"])
        nulls = batch.where(F.col("k").isNull() | F.col("r").isNull()).select("k", "r", "name")
        clock = [r.merged_at for r in batch.select("merged_at").limit(1).collect()][0]
        state = scd2_merge(state, last.unionByName(nulls), KEYS, ["name"], clock.replace(tzinfo=UTC)
                           if clock.tzinfo is None else clock)
    cols = ["k", "r", "name", "iscurrent", "effective_start_date", "effective_end_date"]
    assert as_set(replayed, cols) == as_set(state, cols)
