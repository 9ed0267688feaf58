"""Keyed merges: key matching, upserts and type-2 history.

All merges are joins and ordered-struct aggregates keyed by the business key, so they partition
by key and aggregate partially before shuffling.  Key equality is plain: a null key value never
matches anything, so rows with null keys never update history and always open new versions.

Writing a merge back to the table it was read from goes through :func:`write_merged`, which first
writes the result under the cluster's shared checkpoint folder, because Spark refuses to overwrite
a table while reading it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.functions.columns import end_of_time, timestamp_literal


def clean_keys(keys) -> list[str]:
    """Key names with surrounding white space removed; an empty key is an error."""
    names = [k.strip() for k in keys if k is not None and k.strip()]
    if not names:
        raise ValueError("a key-based merge needs at least one key column")
    return names


def key_match_join(
    increment: DataFrame, history: DataFrame, keys, how: str = "inner"
) -> DataFrame:
    """Pair increment rows with history rows whose key values are equal and not null.

    Repeated rows on either side multiply, as in any equi-join.  The increment's columns keep
    their names with ``inc_`` prefixed, the history's with ``hist_``.
    """
    keys = clean_keys(keys)
    inc = increment.select(*[F.col(c).alias(f"inc_{c}") for c in increment.columns])
    hist = history.select(*[F.col(c).alias(f"hist_{c}") for c in history.columns])
    cond = None
    for k in keys:
        eq = F.col(f"inc_{k}") == F.col(f"hist_{k}")
        cond = eq if cond is None else cond & eq
    return inc.join(hist, cond, how)


def last_per_key(
    rows: DataFrame, keys, order: list[str], keep_order: bool = False, drop_null_keys: bool = True
) -> DataFrame:
    """The last row per key by ``order`` (ascending), as a ``max`` over structs.

    Rows with a null key part are dropped unless ``drop_null_keys`` is false, in which case a null
    groups as a value of its own.  The ordering columns are dropped unless ``keep_order``.
    """
    keys = clean_keys(keys)
    value_cols = [c for c in rows.columns if c not in keys and c not in order]
    non_null = rows
    for k in keys if drop_null_keys else ():
        non_null = non_null.where(F.col(k).isNotNull())
    picked = non_null.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in value_cols])).alias("_v")
    )
    kept = [F.col(f"_v.{c}").alias(c) for c in order] if keep_order else []
    return picked.select(*keys, *kept, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def keyed_upsert(target: DataFrame, increment: DataFrame, keys, order: list[str]) -> DataFrame:
    """Merge ``increment`` into ``target``: one row per key, the increment's last record
    (by ``order``) replacing the target's row.  Increment rows with a null key are not merged."""
    keys = clean_keys(keys)
    columns = [c for c in increment.columns if c not in order]
    if target is None:
        return last_per_key(increment, keys, order).select(*columns)
    ranked_target = target.select(*columns).withColumn("_src", F.lit(0))
    for c in order:
        ranked_target = ranked_target.withColumn(c, F.lit(None).cast(increment.schema[c].dataType))
    ranked_inc = increment.withColumn("_src", F.lit(1))
    both = ranked_target.unionByName(ranked_inc)
    return last_per_key(both, keys, ["_src", *order]).select(*columns)


def _differs(left: str, right: str, columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def scd2_merge(
    history: DataFrame,
    increment: DataFrame,
    keys,
    compare: list[str],
    now: datetime,
) -> DataFrame:
    """Merge one increment (one row per key) into type-2 history at clock ``now``.

    * a current version whose compared values differ from the increment is closed
      (``iscurrent='N'``, ``effective_end_date=now``);
    * the increment opens a new version (``'Y'``, ``now``, end of time) unless the key already has
      a current version with equal values;
    * keys new to history, and increments with a null key, open a version;
    * everything else stays as it is.
    """
    keys = clean_keys(keys)
    t = timestamp_literal(now)
    cols = history.columns
    business = [c for c in increment.columns]
    h = history.alias("h")
    inc = increment.alias("i")
    key_eq = None
    for k in keys:
        eq = F.col(f"h.{k}") == F.col(f"i.{k}")
        key_eq = eq if key_eq is None else key_eq & eq
    current = F.col("h.iscurrent") == "Y"
    # history side: close current versions whose values changed
    joined = h.join(inc, key_eq & current, "left")
    changed = F.col("i." + keys[0]).isNotNull() & _differs("h", "i", compare)
    closed = joined.select(
        *[
            F.when(changed, F.lit("N")).otherwise(F.col("h.iscurrent")).alias(c)
            if c == "iscurrent"
            else F.when(changed, t).otherwise(F.col("h.effective_end_date")).alias(c)
            if c == "effective_end_date"
            else F.col(f"h.{c}").alias(c)
            for c in cols
        ]
    )
    # increment side: open a version unless an equal current version exists
    equal_current = (
        history.where(F.col("iscurrent") == "Y")
        .select(*keys, *compare)
        .alias("e")
    )
    eq_cond = None
    for k in keys:
        eq = F.col(f"e.{k}") == F.col(f"i.{k}")
        eq_cond = eq if eq_cond is None else eq_cond & eq
    for c in compare:
        eq_cond = eq_cond & F.col(f"e.{c}").eqNullSafe(F.col(f"i.{c}"))
    to_open = inc.join(equal_current, eq_cond, "left_anti")
    opened = to_open.select(
        *[
            F.col(c).alias(c) if c in business
            else F.lit("Y").alias(c) if c == "iscurrent"
            else t.alias(c) if c == "effective_start_date"
            else end_of_time().alias(c) if c == "effective_end_date"
            else F.lit(None).cast(history.schema[c].dataType).alias(c)
            for c in cols
        ]
    )
    return closed.unionByName(opened)


def _version(columns, history: DataFrame, business, current: Column, start: Column, end: Column):
    """A new history row: business columns as they are, history columns as given, the rest null."""
    stamps = {"iscurrent": current, "effective_start_date": start, "effective_end_date": end}
    return [
        F.col(c) if c in business
        else stamps.get(c, F.lit(None).cast(history.schema[c].dataType)).alias(c)
        for c in columns
    ]


def replay_history(
    history: DataFrame,
    deliveries: DataFrame,
    keys,
    compare: list[str],
    delivery: list[str],
    position: list[str],
    clock: str,
) -> DataFrame:
    """Replay deliveries through the type-2 merge, one delivery after another, in one pass.

    ``deliveries`` holds every record of every delivery: the columns ``delivery`` name and order the
    deliveries, ``position`` orders the records of one, and ``clock`` is when it is merged.

    A delivery's last record per key counts.  Where a key's compared values change from one
    delivery to the next, a version starts, and it lasts until they change again.  A key's first
    delivery also meets the versions that are current in ``history``, of which there may be
    several: those with other values close at its clock, and those with equal values stand for
    its version and close when that would.  Records with a null key never match: every one of them
    opens its own version.

    The work is one window over each key's deliveries and one join with the history by key.
    """
    keys = clean_keys(keys)
    columns = history.columns
    business = [c for c in deliveries.columns if c not in (*delivery, *position, clock)]
    last = last_per_key(deliveries, [*keys, *delivery], [*position, clock], keep_order=True)
    by_key = Window.partitionBy(*keys).orderBy(*delivery)
    changed = F.lit(False)
    for c in compare:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_key))
    first = F.row_number().over(by_key) == 1
    versions = (
        last.select("*", first.alias("_first"), changed.alias("_changed"))
        .where(F.col("_first") | F.col("_changed"))
        .withColumn("_until", F.lead(clock).over(by_key))
    )

    h, v = history.alias("h"), versions.where("_first").alias("v")
    same_key = [F.col(f"h.{k}") == F.col(f"v.{k}") for k in keys]
    closes = F.when(_differs("h", "v", compare), F.col(f"v.{clock}")).otherwise(F.col("v._until"))
    ends = {
        "iscurrent": F.when(closes.isNotNull(), F.lit("N")).otherwise(F.col("h.iscurrent")),
        "effective_end_date": F.coalesce(closes, F.col("h.effective_end_date")),
    }
    matched = h.join(v, [*same_key, F.col("h.iscurrent") == "Y"], "left")
    kept = matched.select(
        *[
            F.when(F.col("v._first"), ends[c]).otherwise(F.col(f"h.{c}")).alias(c) if c in ends
            else F.col(f"h.{c}").alias(c)
            for c in columns
        ]
    )

    equal = [F.col(f"h.{c}").eqNullSafe(F.col(f"v.{c}")) for c in compare]
    standing = history.where(F.col("iscurrent") == "Y").alias("h")
    opened = versions.alias("v").join(standing, [F.col("v._first"), *same_key, *equal], "left_anti").select(
        *_version(
            columns, history, business,
            F.when(F.col("_until").isNull(), "Y").otherwise("N"),
            F.col(clock),
            F.coalesce(F.col("_until"), end_of_time()),
        )
    )
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    unmatched = deliveries.where(any_null).select(
        *_version(columns, history, business, F.lit("Y"), F.col(clock), end_of_time())
    )
    return kept.unionByName(opened).unionByName(unmatched)


def write_merged(merged: DataFrame, table: str, load_id: str) -> None:
    """Replace a table's rows with a merge result computed from the same table.

    The result is first written as Parquet to a fresh folder under the cluster's shared
    checkpoint folder, which cuts its lineage to the table, then loaded from there.
    """
    import uuid

    from ingestkit.operators.writes import write_batch
    from ingestkit.storage import shared_work_dir

    spark = merged.sparkSession
    staging = f"{shared_work_dir(spark)}/ingestkit-merges/{uuid.uuid4().hex}"
    merged.write.parquet(staging)
    write_batch(spark.read.parquet(staging), table, load_id, replace_all=True)
