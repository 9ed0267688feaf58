"""Writing a loaded batch into its target table.

Every write goes through :func:`write_batch`:

* the batch is aligned to the target's columns by name (missing columns become typed nulls),
  because table inserts bind by position;
* on a load-partitioned target the batch replaces exactly its own ``_load_id`` partition, so a
  retried write never duplicates rows;
* a full load writes its new partition first and only then detaches the older ones, so a write
  that fails leaves the target's rows as they were.

Unpartitioned Parquet and ORC tables without load ids, such as those made by other tools, are written
exactly once too (``plain_tables``).  Other tables get ``insertInto`` appends and overwrites, which are
at-least-once unless their format is transactional.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.columns import LINEAGE_COLUMNS
from ingestkit.operators import plain_tables
from ingestkit.tables import LOAD_ID, data_schema, has_load_partition, quote_name


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, in order, with typed nulls for gaps."""
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    return df.select(*cols)


def evolve_schema(spark: SparkSession, table: str, incoming: T.StructType) -> list[str]:
    """Add columns of ``incoming`` that the table lacks, after its existing columns.

    Earlier rows read the new columns as null.  No column is dropped or retyped.  Returns the
    names added.
    """
    existing = {c.lower() for c in spark.table(table).columns}
    new = [f for f in incoming.fields if f.name.lower() not in existing]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {quote_name(table)} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(table)
    return [f.name for f in new]


def add_lineage_columns(table: str, batch: DataFrame) -> list[str]:
    """Add the lineage columns of ``batch`` that its target lacks."""
    return evolve_schema(batch.sparkSession, table, lineage_schema(batch))


def lineage_schema(batch: DataFrame) -> T.StructType:
    return T.StructType([f for f in batch.schema.fields if f.name in LINEAGE_COLUMNS])


def align_to_target(batch: DataFrame, table: str) -> DataFrame:
    """``batch`` with the columns its target has once :func:`add_lineage_columns` has run."""
    fields = data_schema(batch.sparkSession.table(table).schema).fields
    have = {f.name.lower() for f in fields}
    return align_to(batch, T.StructType(fields + [f for f in lineage_schema(batch) if f.name.lower() not in have]))


def keeps_load_ids(spark: SparkSession, table: str) -> bool:
    """Whether the rows of one load can be told from others in a table."""
    return has_load_partition(spark, table) or bool(plain_tables.plain_table(spark, table))


def load_partitions(spark: SparkSession, table: str) -> list[str]:
    """Load ids of the rows in a table.  In a plain table, rows that no load wrote have an empty id."""
    if plain := plain_tables.plain_table(spark, table):
        return sorted(plain_tables.loads_in(spark, plain))
    rows = spark.sql(f"SHOW PARTITIONS {quote_name(table)}").collect()
    prefix = LOAD_ID + "="
    return [r[0][len(prefix):] for r in rows if r[0].startswith(prefix)]


def partition_rows(spark: SparkSession, table: str, load_id: str) -> int:
    """Rows already stored under one load id (0 for a table that keeps no load ids).

    The filter prunes to one partition and Parquet answers the count from footers.
    """
    spark.catalog.refreshTable(table)
    df = spark.table(table)
    if LOAD_ID not in df.columns:
        plain = plain_tables.plain_table(spark, table)
        return plain_tables.load_rows(spark, plain, load_id) if plain else 0
    # a catalog lookup first: almost always the partition does not exist yet
    exists = spark.sql(
        f"SHOW PARTITIONS {quote_name(table)} PARTITION (`{LOAD_ID}` = '{load_id}')"
    ).collect()
    if not exists:
        return 0
    return df.where(F.col(LOAD_ID) == load_id).count()


def detach_partitions(spark: SparkSession, table: str, keep: set[str]) -> list[str]:
    """Detach the rows of every load not in ``keep``; readers stop seeing them at once."""
    if plain := plain_tables.plain_table(spark, table):
        gone = plain_tables.loads_in(spark, plain) - keep
        plain_tables.keep_loads(spark, plain, keep)
        return sorted(gone)
    gone = [p for p in load_partitions(spark, table) if p not in keep]
    if gone:
        specs = ", ".join(f"PARTITION (`{LOAD_ID}` = '{p}')" for p in gone)
        spark.sql(f"ALTER TABLE {quote_name(table)} DROP IF EXISTS {specs}")
        spark.catalog.refreshTable(table)
    return gone


def write_batch(df: DataFrame, table: str, load_id: str, *, replace_all: bool, aligned_before: bool = False) -> None:
    """Write one batch of rows to ``table`` under ``load_id``.

    ``replace_all`` makes this a full load: after the batch is stored, all other rows go.  An append
    ``aligned_before`` to a load-partitioned target (:func:`align_to_target`) is written as it is.
    """
    if aligned_before and not replace_all:
        write_partition(df, table, load_id)
        return
    spark = df.sparkSession
    spark.catalog.refreshTable(table)
    target = spark.table(table).schema
    partitioned = LOAD_ID in [f.name for f in target.fields]
    aligned = align_to(df, data_schema(target))
    if not partitioned:
        plain = plain_tables.plain_table(spark, table)
        if not plain:
            aligned.write.insertInto(table, overwrite=replace_all)
        elif replace_all:
            plain_tables.replace_rows(aligned, plain)
        else:
            plain_tables.append_once(aligned, plain, load_id)
        return
    write_partition(aligned, table, load_id)
    if replace_all:
        detach_partitions(spark, table, keep={load_id})
    spark.catalog.refreshTable(table)


def write_partition(aligned: DataFrame, table: str, load_id: str) -> None:
    """Store rows that already have the table's columns and types as one load partition, replacing what
    it held.  Columns added to the table since the rows were aligned become nulls."""
    spark = aligned.sparkSession
    view = f"ingest_batch_{uuid.uuid4().hex}"
    aligned.createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {quote_name(table)} PARTITION (`{LOAD_ID}` = '{load_id}') "
            f"BY NAME SELECT * FROM `{view}`"
        )
    finally:
        spark.catalog.dropTempView(view)


def empty_table(spark: SparkSession, table: str) -> None:
    """Remove every row of a target, managed or external."""
    target = spark.table(table).schema
    if LOAD_ID in [f.name for f in target.fields]:
        detach_partitions(spark, table, keep=set())
    else:
        spark.createDataFrame([], data_schema(target)).write.insertInto(table, overwrite=True)
