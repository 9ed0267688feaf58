"""As-of joins: each row with the version that was valid at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.functions.columns import utc_date


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, values: list[str]) -> DataFrame:
    """Add to each row the ``values`` and ``since`` of the latest version of its ``key`` that starts at
    or before ``at``.

    A version holds until the next one of its key.  Of versions that start together the one with the
    greatest values counts, compared in the order of ``values``, nulls last.  Rows without a version, a
    key or a time keep nulls.  Repeated rows stay.  ``values`` and ``since`` must not be columns of ``rows``.

    Versions are cut into days, and rows meet only those of their own day and the one carried over
    into it.  So the join is by key and day, which adaptive execution can split, and no task walks
    through all rows of one key.
    """
    value = F.struct(*values)
    unique = (
        versions.where(F.col(since).isNotNull() & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_key"), F.col(since).alias("_since")).agg(F.max(value).alias("_value"))
        .withColumn("_day", utc_date(F.col("_since")))
    )
    in_day = Window.partitionBy("_key", "_day").orderBy("_since")
    today = unique.withColumn("_until", F.lead("_since").over(in_day))
    # the first start and the last version of each day, and the days on which rows ask
    days = unique.groupBy("_key", "_day").agg(F.min("_since").alias("_until"), F.max(F.struct("_since", "_value")).alias("_last"))
    asked = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(F.col(key).alias("_key"), utc_date(F.col(at)).alias("_day"))
    by_day = asked.distinct().unionByName(days, allowMissingColumns=True).groupBy("_key", "_day").agg(
        F.first("_until", ignorenulls=True).alias("_until"), F.first("_last", ignorenulls=True).alias("_last")
    )
    # one row per key and day, so the walk over a key is as long as the calendar
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_day.withColumn("_over", F.last("_last", ignorenulls=True).over(earlier)).where(F.col("_over").isNotNull())
    valid = today.unionByName(carried.select("_key", "_day", "_until", F.col("_over._since").alias("_since"), F.col("_over._value").alias("_value")))
    matched = rows.join(
        valid,
        (F.col(key) == F.col("_key")) & (utc_date(F.col(at)) == F.col("_day"))
        & (F.col("_since") <= F.col(at)) & (F.col("_until").isNull() | (F.col(at) < F.col("_until"))),
        "left",
    )
    return matched.select(*[F.col(f"`{c}`") for c in rows.columns], *[F.col(f"_value.{v}").alias(v) for v in values], F.col("_since").alias(since))
