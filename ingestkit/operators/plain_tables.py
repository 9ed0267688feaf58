"""Exactly-once writes to file tables without load partitions, such as tables made by other tools.

An append is written to a hidden folder inside the table's folder first.  Its files then move into
place under names that carry the load id, so a repeated write finds what an earlier attempt left and
takes it out again.

A replacement is written to a new folder, to which the table then points.  Pointing is one change in
the catalog: a reader gets the old rows or the new ones, and one that has begun keeps its files.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.operators.archive import move_files
from ingestkit.storage import new_run_dir

FORMATS = ("parquet", "orc")
LOAD_FILE = re.compile(r"load-(?P<id>.+?)--")  # the start of a file name: which load wrote it
PLAN = "source string, destination string, source_file string, destination_file string"


@dataclass(frozen=True)
class PlainTable:
    """Where a table's files are and how they are written."""

    name: str
    location: str
    provider: str


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def plain_table(spark: SparkSession, name: str) -> PlainTable | None:
    """The table's folder, or None if it is partitioned or no plain file table."""
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        return None
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)}").collect()}
    provider = (about.get("Provider") or "").lower()
    if provider not in FORMATS or not about.get("Location"):
        return None
    return PlainTable(name, about["Location"].rstrip("/"), provider)


def file_prefix(load_id: str) -> str:
    return f"load-{load_id}--"


def load_of(path: str) -> str:
    """The load that wrote a data file; empty for files that no load of this library wrote."""
    found = LOAD_FILE.match(path.rsplit("/", 1)[-1])
    return found["id"] if found else ""


def data_files(df: DataFrame) -> list[str]:
    return [unquote(path) for path in df.inputFiles()]


def table_data_files(spark: SparkSession, table: PlainTable) -> list[str]:
    spark.catalog.refreshTable(table.name)
    return data_files(spark.table(table.name))


def _move(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move files on the executors from a saved list; a move that is run again changes nothing."""
    if not moves:
        return
    plan = new_run_dir(spark, "table-files")
    spark.createDataFrame([(a, b, a, b) for a, b in moves], PLAN).write.parquet(plan)
    lost = move_files(spark, plan).where(~F.col("moved")).select("source").collect()
    if lost:
        raise OSError(f"files to move are missing: {', '.join(r['source'] for r in lost[:3])}")


def loads_in(spark: SparkSession, table: PlainTable) -> set[str]:
    return {load_of(path) for path in table_data_files(spark, table)}


def keep_loads(spark: SparkSession, table: PlainTable, keep: set[str]) -> None:
    """Take the files of all other loads out of the table.  They stay in a hidden folder beside the
    others; nothing is deleted."""
    out = f"{table.location}/_removed-{uuid.uuid4().hex}"
    _move(spark, [(path, f"{out}/{path.rsplit('/', 1)[-1]}") for path in table_data_files(spark, table) if load_of(path) not in keep])
    spark.catalog.refreshTable(table.name)


def load_rows(spark: SparkSession, table: PlainTable, load_id: str) -> int:
    """Rows that a load has stored, counted in its own files only."""
    paths = [path for path in table_data_files(spark, table) if load_of(path) == load_id]
    return spark.read.format(table.provider).load(paths).count() if paths else 0


def append_once(df: DataFrame, table: PlainTable, load_id: str) -> None:
    """Append rows as one load.  Files of an earlier attempt of the same load are replaced."""
    spark = df.sparkSession
    staging = f"{table.location}/_load-{uuid.uuid4().hex}"
    df.write.format(table.provider).save(staging)
    if load_id in loads_in(spark, table):
        keep_loads(spark, table, loads_in(spark, table) - {load_id})
    written = data_files(spark.read.format(table.provider).schema(df.schema).load(staging))
    _move(spark, [(path, f"{table.location}/{file_prefix(load_id)}{path.rsplit('/', 1)[-1]}") for path in written])
    spark.catalog.refreshTable(table.name)


def point_to(spark: SparkSession, table: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {quoted(table)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def replace_rows(df: DataFrame, table: PlainTable) -> None:
    """Replace all rows at once.  ``df`` may read the table itself, whose old files stay."""
    location = f"{re.sub('-rows-[0-9a-f]{32}$', '', table.location)}-rows-{uuid.uuid4().hex}"
    df.write.format(table.provider).save(location)
    point_to(df.sparkSession, table.name, location)
