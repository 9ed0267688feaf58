"""Target tables: their schemas, creation and the load-id partition that makes writes idempotent.

Targets managed here are Parquet tables partitioned by one hidden column, ``_load_id``.  Every
batch run and every streaming micro-batch writes its own partition with a static
``INSERT OVERWRITE ... PARTITION``, so replaying a write after a failure replaces the partition
instead of adding a second copy, and a full load can swap partitions only once its new rows are
written.  ``_load_id`` is not part of a target's business schema and readers drop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.columns import HISTORY_COLUMNS, LINEAGE_COLUMNS
from ingestkit.storage import shared_listing

LOAD_ID = "_load_id"


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def schema_from_columns(target_columns: DataFrame, table_name: str) -> T.StructType:
    """The schema of one target from a column listing (table_name, position, column_name,
    data_type, nullable).  A listing is a few rows per table, so it is collected."""
    rows = (
        target_columns.where(F.col("table_name") == table_name)
        .select("position", "column_name", "data_type", "nullable")
        .distinct()
        .orderBy("position")
        .collect()
    )
    fields = [
        T.StructField(r["column_name"], T._parse_datatype_string(r["data_type"]), True)
        for r in rows
    ]
    return T.StructType(fields)


def ddl_type(dtype: T.DataType) -> str:
    """A type in DDL notation: ``STRUCT<name:TYPE,...>``, ``ARRAY<TYPE>``, ``DECIMAL(p,s)``."""
    if isinstance(dtype, T.StructType):
        return "STRUCT<" + ",".join(f"{f.name}:{ddl_type(f.dataType)}" for f in dtype.fields) + ">"
    if isinstance(dtype, T.ArrayType):
        return f"ARRAY<{ddl_type(dtype.elementType)}>"
    if isinstance(dtype, T.MapType):
        return f"MAP<{ddl_type(dtype.keyType)},{ddl_type(dtype.valueType)}>"
    return dtype.simpleString().upper()


def data_schema(schema: T.StructType) -> T.StructType:
    """A table schema without the load-id partition column."""
    return T.StructType([f for f in schema.fields if f.name != LOAD_ID])


def business_schema(schema: T.StructType) -> T.StructType:
    """The columns a landing file supplies: everything but lineage, history and load id."""
    skip = set(LINEAGE_COLUMNS) | set(HISTORY_COLUMNS) | {LOAD_ID}
    return T.StructType([f for f in schema.fields if f.name not in skip])


def ensure_database(spark: SparkSession, table: str, near: str) -> None:
    """Create the database of ``db.table`` if missing, with its folder beside ``near`` (a table
    location) rather than under the session's default warehouse."""
    if "." not in table:
        return
    db = table.split(".")[0]
    if spark.catalog.databaseExists(db):
        return
    parent = near.rstrip("/").rsplit("/", 1)[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{parent}/{db}.db'")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_schema(spark: SparkSession, name: str) -> T.StructType:
    return spark.table(name).schema


def has_load_partition(spark: SparkSession, name: str) -> bool:
    return LOAD_ID in spark.table(name).columns


def create_target_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    *,
    load_partitioned: bool = True,
    table_format: str = "parquet",
) -> None:
    """Create a target table at ``location`` (its database too, if missing).

    With ``load_partitioned`` the table gets the ``_load_id`` partition that idempotent loads
    use.  ``table_format`` stays a parameter so a transactional format can be chosen.
    """
    ensure_database(spark, name, location)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if load_partitioned:
        cols += f", `{LOAD_ID}` string"
    partition = f" PARTITIONED BY (`{LOAD_ID}`)" if load_partitioned else ""
    spark.sql(
        f"CREATE TABLE {quote_name(name)} ({cols}) USING {table_format}{partition} "
        f"LOCATION '{location}'"
    )


def read_target(spark: SparkSession, name: str) -> DataFrame:
    """A target table as users see it: every stored row, without the load-id column."""
    df = spark.table(name)
    return df.drop(LOAD_ID) if LOAD_ID in df.columns else df


def count_rows(spark: SparkSession, name: str) -> int:
    """Rows of a target (Parquet answers a count from file footers)."""
    spark.catalog.refreshTable(name)
    with shared_listing(spark):
        return spark.table(name).count()
