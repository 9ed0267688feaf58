"""Changing what a target table stores: erasing rows and merging small files.

Rows are written to new files first, and then the catalog points to these: to each rewritten load
partition in turn, or to the whole of a table without load partitions.  Each such change leaves the
table right, so a run that stops midway loses and doubles nothing, and the next one does the rest.
Old files stay where they are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.operators.plain_tables import load_of, plain_table, replace_rows, table_data_files
from ingestkit.storage import list_names, new_run_dir
from ingestkit.tables import LOAD_ID, has_load_partition, quote_name

FILE_BYTES = 128 << 20


def _ready(spark: SparkSession, table: str, state_root: str | None):
    """How the table is stored.  Rows of a run that stopped before its end are found by load id, which a
    rewritten plain table no longer has, so such a run has to be finished first."""
    spark.catalog.refreshTable(table)
    if has_load_partition(spark, table):
        return None
    plain = plain_table(spark, table)
    if plain is None:
        raise ValueError(f"{table} has neither load partitions nor plain Parquet or ORC files")
    from ingestkit.plans.ingest import default_state_root, pending_run

    root = state_root or default_state_root(spark)
    pending = {pending_run(spark, f"{root}/{name}") for name in list_names(spark, root)}
    open_loads = pending & {load_of(path) for path in table_data_files(spark, plain)}
    if open_loads:
        raise ValueError(f"{table} holds rows of unfinished loads: {', '.join(sorted(open_loads))}")
    return plain


def replace_partitions(rows: DataFrame, table: str, loads: list[str]) -> None:
    """Store ``rows``, which have their load ids, as the new content of these load partitions."""
    spark = rows.sparkSession
    folder = new_run_dir(spark, "rewritten")
    rows.write.partitionBy(LOAD_ID).parquet(folder)
    filled = set(list_names(spark, folder))
    for load in loads:
        place = f"PARTITION (`{LOAD_ID}` = '{load}')"
        if f"{LOAD_ID}={load}" in filled:
            spark.sql(f"ALTER TABLE {quote_name(table)} {place} SET LOCATION '{folder}/{LOAD_ID}={load}'")
        else:
            spark.sql(f"ALTER TABLE {quote_name(table)} DROP IF EXISTS {place}")
    spark.catalog.refreshTable(table)


def erase_rows(spark: SparkSession, table: str, column: str, values: DataFrame, state_root: str | None = None) -> DataFrame:
    """Erase the rows whose ``column`` is one of ``values`` (a DataFrame of one column) and return how
    many went for each: ``column`` and ``rows_removed``.

    Only load partitions with such rows are written anew.  Null never matches.
    """
    plain = _ready(spark, table, state_root)
    stored = spark.table(table)
    wanted = values.select(F.col(values.columns[0]).alias("_value")).where("_value is not null").distinct()
    hit = F.col(column) == F.col("_value")
    load = F.lit("") if plain else F.col(LOAD_ID)
    report = new_run_dir(spark, "erased")
    stored.join(wanted, hit, "left_semi").groupBy(load.alias("load"), column).agg(F.count(F.lit(1)).alias("rows_removed")).write.parquet(report)
    removed = spark.read.parquet(report)
    loads = [r["load"] for r in removed.select("load").distinct().collect()]  # one per load, not per row
    if loads and plain:
        replace_rows(stored.join(wanted, hit, "left_anti"), plain)
    elif loads:
        replace_partitions(stored.where(F.col(LOAD_ID).isin(loads)).join(wanted, hit, "left_anti"), table, loads)
    return removed.groupBy(column).agg(F.sum("rows_removed").alias("rows_removed"))


def compact_table(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES, state_root: str | None = None) -> int:
    """Merge a table's small data files into files of about ``file_bytes``; returns how many were merged.

    Load partitions keep their rows, so that a load can still be undone; those with no more files than
    they need are left alone.
    """
    plain = _ready(spark, table, state_root)
    stored = spark.table(table)
    load = F.lit("") if plain else F.col(LOAD_ID)
    files = stored.select(load.alias("load"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).distinct()
    sizes = files.groupBy("load").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("size"))
    needed = F.ceil(F.col("size") / file_bytes).cast("int")
    small = {r["load"]: (r["files"], r["needed"]) for r in sizes.select("load", "files", needed.alias("needed")).where("files > needed").collect()}
    if not small:
        return 0
    if plain:
        replace_rows(stored.coalesce(small[""][1]), plain)
    else:
        parts = F.element_at(F.create_map(*[F.lit(x) for load, (_, n) in small.items() for x in (load, n)]), F.col(LOAD_ID))
        spread = F.pmod(F.monotonically_increasing_id(), parts)
        rows = stored.where(F.col(LOAD_ID).isin(list(small))).repartition(math.ceil(sum(n for _, n in small.values())), F.col(LOAD_ID), spread)
        replace_partitions(rows, table, list(small))
    return sum(n for n, _ in small.values())
