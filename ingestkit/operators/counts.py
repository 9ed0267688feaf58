"""Row counts of a load and their reconciliation.

The source count is observed on the write itself (one scan of the landing files); the target is
counted before the write begins and after it ends.  Two verdicts are kept:

* ``status``: ``success`` when ``source <= after`` -- the rule older audit rows follow;
* ``balanced``: the counts add up exactly -- ``after = source`` when a load replaces the rows,
  ``after - before = source`` when it appends.  Only a balanced load archives its files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reconciliation:
    """Counts of one run.  ``rejected`` source records went to a quarantine table instead;
    ``replaced`` rows were already in the partitions this run rewrote (a replayed write).  A run is
    not ``complete`` if its rows were taken out again, whatever the table's count then is."""

    source: int
    before: int
    after: int
    replaces: bool
    rejected: int = 0
    replaced: int = 0
    complete: bool = True

    @property
    def processed(self) -> int:
        return abs(self.before - self.after)

    @property
    def status_by_count(self) -> str:
        return "success" if self.source <= self.after else "failure"

    @property
    def balanced(self) -> bool:
        if not self.complete:
            return False
        loaded = self.source - self.rejected
        if self.replaces:
            return self.after == loaded
        return self.after - (self.before - self.replaced) == loaded


def balanced_expr(load_type: Column, source: Column, before: Column, after: Column) -> Column:
    return F.when(load_type == "full_load", after == source).when(
        load_type == "incremental_load", (after - before) == source
    )


def reconcile_runs(runs: DataFrame) -> DataFrame:
    """Reconcile every recorded run with counts: processed count, count status, balanced.

    ``before`` is the target count of the previous run of the same dataset by start time (0 for
    the first), found by numbering each dataset's runs a month at a time and joining each run to
    its predecessor, so no dataset's runs gather in one task.
    """
    from ingestkit.operators.sequence import number_rows, with_previous

    counted = runs.where(
        F.col("source_count").isNotNull()
        & F.col("target_count").isNotNull()
        & F.col("load_type").isNotNull()
    ).dropDuplicates()
    group = ["dataset_name"]
    numbered = number_rows(counted, group, ["start_time"], F.date_trunc("month", F.col("start_time")))
    withb = with_previous(numbered, group, ["target_count"]).withColumn(
        "before", F.coalesce(F.col("prev_target_count"), F.lit(0)).cast("bigint")
    )
    return withb.select(
        "dataset_name",
        "start_time",
        F.abs(F.col("before") - F.col("target_count")).cast("bigint").alias("processed_count"),
        F.when(F.col("source_count") <= F.col("target_count"), "success")
        .otherwise("failure")
        .alias("status"),
        balanced_expr(
            F.col("load_type"), F.col("source_count"), F.col("before"), F.col("target_count")
        ).alias("balanced"),
    )
