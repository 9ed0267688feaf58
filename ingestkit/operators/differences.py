"""Differences between two sets of rows: what a load changed, and whether a target holds its files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per key that differs: ``change`` (inserted, updated or deleted) and ``changed_columns``.

    Both sides have one row per key and the same columns.  Nulls are equal to each other.  The names
    of the differing columns come in the order of ``after`` and are null unless the row was updated.
    """
    names = [c for c in after.columns if c != key]
    b, a = before.alias("b"), after.alias("a")
    both = b.join(a, F.col(f"b.{key}") == F.col(f"a.{key}"), "full")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"b.`{c}`").eqNullSafe(F.col(f"a.`{c}`")), F.lit(c)) for c in names]), lambda c: c.isNotNull()
    )
    change = F.when(F.col(f"b.{key}").isNull(), "inserted").when(F.col(f"a.{key}").isNull(), "deleted").when(F.size(differing) > 0, "updated")
    return both.select(
        F.coalesce(F.col(f"a.{key}"), F.col(f"b.{key}")).alias(key),
        change.alias("change"),
        F.when(change == "updated", differing).alias("changed_columns"),
    ).where("change is not null")


def miscounted_rows(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """Keys whose rows are not the same on both sides, with how many there are on each:
    ``expected_rows`` and ``actual_rows``.

    Rows are compared whole and as often as they occur, nulls equal.  The rows themselves are not
    shuffled: each side adds up two 64-bit hashes of its rows per key, the actual rows with a minus,
    so that equal rows cancel out.  The two counts may be equal where a row has other values.
    """
    columns = expected.columns

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        first = F.xxhash64(*[F.col(f"`{c}`") for c in columns])
        # nulls do not change a hash, so their places go in by themselves
        nulls = F.concat(*[F.col(f"`{c}`").isNull().cast("string") for c in columns])
        second = F.xxhash64(nulls, *[F.col(f"`{c}`") for c in reversed(columns)], F.lit(1))
        wide = "decimal(38,0)"
        return rows.select(
            F.col(f"`{key}`").alias(key), F.lit(int(sign > 0)).alias("e"), F.lit(int(sign < 0)).alias("a"),
            (sign * first.cast(wide)).cast(wide).alias("x"), (sign * second.cast(wide)).cast(wide).alias("y"),
        )

    sums = signed(expected, 1).unionByName(signed(actual, -1)).groupBy(key).agg(
        F.sum("e").alias("expected_rows"), F.sum("a").alias("actual_rows"), F.sum("x").alias("x"), F.sum("y").alias("y")
    )
    return sums.where("expected_rows != actual_rows or x != 0 or y != 0").select(key, "expected_rows", "actual_rows")
