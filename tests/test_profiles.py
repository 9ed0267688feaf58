"""Profiles and redelivery detection against exact, brute-force answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from ingestkit.plans.landing_reports import size_quantiles
from ingestkit.plans.scan_reports import distinct_profile, null_profile


def test_distinct_profile_is_exact_when_small_and_close_when_large(spark):
    df = spark.range(0, 20000).select(
        (F.col("id") % 7).alias("small"),
        F.col("id").cast("string").alias("large"),
        F.when(F.col("id") % 2 == 0, None).otherwise(F.lit("x")).alias("half_null"),
        F.array(F.lit(1)).alias("skipped"),
    )
    got = {r.column_name: r.approx_distinct for r in distinct_profile(df).collect()}
    assert set(got) == {"small", "large", "half_null"}
    assert got["small"] == 7 and got["half_null"] == 1
    assert abs(got["large"] - 20000) <= 0.05 * 20000


def test_null_profile_counts_nulls_and_blanks(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("", None, [1]), ("  \t", 2, [2]), (None, 3, None)], "s string, n int, arr array<int>"
    )
    got = {r.column_name: (r.rows, r.nulls, r.blanks) for r in null_profile(df).collect()}
    assert got == {"s": (4, 1, 2), "n": (4, 1, 0), "arr": (4, 2, 0)}


def test_size_quantiles_rank_error_is_small(spark):
    sizes = list(range(1, 1001))
    df = spark.createDataFrame([("/f/", s) for s in sizes], "folder string, size_bytes bigint")
    row = size_quantiles(df).first()
    assert row.files == 1000
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert abs(sorted(sizes).index(value) + 1 - q * 1000) <= 10


def test_salted_lookup_join_equals_plain_join(spark):
    from ingestkit.operators.sizing import join_lookup

    big = spark.range(0, 5000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    lookup = spark.createDataFrame([(0, "zero"), (1, "one"), (5, "five")], "k long, name string")
    plain = sorted(map(tuple, big.join(lookup, "k").collect()))
    salted = sorted(map(tuple, join_lookup(big, lookup, "k", max_rows=0, salt_buckets=7, hot_rows=100).collect()))
    broadcast = sorted(map(tuple, join_lookup(big, lookup, "k").collect()))
    assert salted == plain == broadcast
    semi = join_lookup(big, lookup.select("k"), "k", "left_semi", max_rows=0, hot_rows=100).count()
    assert semi == big.join(lookup, "k", "left_semi").count()


def test_salting_only_hot_keys_keeps_every_match(spark):
    from ingestkit.operators.sizing import join_lookup

    hot = spark.range(0, 3000).select(F.lit(7).cast("long").alias("k"), F.col("id").alias("v"))
    cold = spark.range(0, 50).select(F.col("id").alias("k"), F.col("id").alias("v"))
    big = hot.unionByName(cold)
    lookup = spark.range(0, 60).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    plain = sorted(map(tuple, big.join(lookup, "k").collect()))
    salted = sorted(map(tuple, join_lookup(big, lookup, "k", max_rows=0, salt_buckets=5, hot_rows=1000).collect()))
    assert salted == plain
