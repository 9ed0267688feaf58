"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side broadcast to every task: about 100 bytes per row, so a few tens of MB.
BROADCAST_MAX_ROWS = 250_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it small; otherwise leave the join to
    adaptive execution, which sizes it at run time and splits skewed partitions.

    Broadcasting the lookup side (a file listing, a config) keeps a hot key -- one file holding a
    third of all rows -- from landing in one shuffle partition.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_lookup(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    max_rows: int = BROADCAST_MAX_ROWS,
    salt_buckets: int = 64,
    hot_rows: int = 1_000_000,
) -> DataFrame:
    """Join a large table to a lookup table on ``key`` without letting a hot key skew the join.

    A lookup proven small is broadcast.  Otherwise the keys holding at least ``hot_rows`` rows of
    the big side are found with one aggregate (there are at most ``rows / hot_rows`` of them, so
    that list is small by construction); only those keys are salted.  Their big-side rows get a
    deterministic salt (a hash of the row, so a retried task salts identically) and their lookup
    rows are copied once per salt value, so one hot key spreads over ``salt_buckets`` partitions
    while every other key joins as usual.
    """
    if lookup.count() <= max_rows:
        return big.join(F.broadcast(lookup), key, how)
    hot = (
        big.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= hot_rows)
        .select(key, F.lit(True).alias("_hot"))
    )
    hot = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns])
    salted_big = big.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salt_buckets))).otherwise(F.lit(0))
    ).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(
        F.array(F.lit(0))
    )
    salted_lookup = (
        lookup.join(hot, key, "left")
        .withColumn("_salt", F.explode(copies))
        .drop("_hot")
    )
    return salted_big.join(salted_lookup, [key, "_salt"], how).drop("_salt")
